"""The sparse rating matrix and the statistics shared by all scoring formulas."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tastegrid.functions.aspects import per_aspect
from tastegrid.scale.joins import JoinKey, lookup_join
from tastegrid.scale.ranking import top_k
from tastegrid.scale.scratch import (
    materialize,
    materialize_with_count,
    materialize_measured,
)

# A transform that adds market-level aggregates to each row.
MarketAggregator = Callable[[DataFrame], DataFrame]


def rated_pairs(sentences: DataFrame) -> DataFrame:
    """Aggregate `rated_sentences` to one row per user and business, with a mean `score` per aspect."""
    score = per_aspect("avg(if(aspect = {aspect}, score, NULL))")
    return sentences.groupBy("user_id", "business_id").agg(score.alias("score"))


class RatingMatrix:
    """Ratings by user, business and aspect, for one market or several independently scored markets.

    Only rated pairs are stored, one row each, with aspect values in `per_aspect` arrays. All statistics
    are aggregated and joined back instead of using window functions, so that skewed businesses and
    users benefit from map-side aggregation.
    """

    def __init__(self, pairs: DataFrame, market: Sequence[str]) -> None:
        self.market = list(market)
        self.user_key = [*market, "user_id"]
        self.business_key = [*market, "business_id"]
        self.pairs = materialize(pairs)
        self.by_user = JoinKey(self.pairs, self.user_key)
        self.by_business = JoinKey(self.pairs, self.business_key)
        self.by_market = JoinKey(self.pairs, self.market)

    @staticmethod
    def of(sentences: DataFrame) -> "RatingMatrix":
        """Build a matrix that treats all `rated_sentences` as a single market."""
        return _SingleMarket(
            rated_pairs(sentences).withColumn("market", lit(0)), ["market"]
        )

    @classmethod
    def per_market(
        cls, sentences: DataFrame, business_markets: DataFrame
    ) -> "RatingMatrix":
        """Build a multi-market matrix. All `business_markets` columns except `business_id` form the market key."""
        pairs = lookup_join(
            materialize(rated_pairs(sentences)), business_markets, "business_id"
        )
        return cls(pairs, business_markets.drop("business_id").columns)

    @property
    def businesses(self) -> DataFrame:
        """Business statistics: distinct raters (`audience`), and per-aspect `business_score` and `rater_count`."""
        return self._counted_businesses[0]

    @property
    def users(self) -> DataFrame:
        """User statistics: the number of businesses rated on each aspect (`user_aspect_count`)."""
        return self._counted_users[0]

    @cached_property
    def _counted_businesses(self) -> tuple[DataFrame, int]:
        return materialize_with_count(
            self.pairs.groupBy(*self.business_key).agg(
                count("*").alias("audience"),
                per_aspect("avg(score[{i}])").alias("business_score"),
                per_aspect("count(score[{i}])").alias("rater_count"),
            )
        )

    @cached_property
    def _counted_users(self) -> tuple[DataFrame, int]:
        counts = per_aspect("count(score[{i}])").alias("user_aspect_count")
        return materialize_with_count(self.pairs.groupBy(*self.user_key).agg(counts))

    @cached_property
    def totals(self) -> DataFrame:
        """Market statistics: `user_count` and `business_count`."""
        users = self.users.selectExpr(*self.market, "true AS is_user")
        businesses = self.businesses.selectExpr(*self.market, "false AS is_user")
        counts = F.expr("count_if(is_user) AS user_count"), F.expr(
            "count_if(NOT is_user) AS business_count"
        )
        return materialize(users.union(businesses).groupBy(*self.market).agg(*counts))

    def with_businesses(self, df: DataFrame) -> DataFrame:
        """Add the columns of `businesses` to a DataFrame derived from `pairs`."""
        return self.by_business.join(df, self.businesses)

    def with_users(self, df: DataFrame) -> DataFrame:
        """Add the columns of `users` to a DataFrame derived from `pairs`."""
        return self.by_user.join(df, self.users)

    def with_totals(self, df: DataFrame) -> DataFrame:
        """Add the `totals` of each row's market."""
        return self.by_market.join(df, self.totals)

    def materialize_measured(
        self, df: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, MarketAggregator]:
        """Return the materialized `df` and a transform that adds its per-market `aggregates` to another DataFrame."""
        materialized = materialize(df)
        metrics = materialized.groupBy(*self.market).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return materialized, lambda target_df: self.by_market.join(target_df, metrics)

    def with_first_businesses(self, df: DataFrame, k: int) -> DataFrame:
        """Add `first_businesses`: the `k` smallest business IDs in each row's market, in ascending order."""
        first_businesses = top_k(
            self.businesses, self.market, ["business_id"], k
        ).groupBy(*self.market)
        return self.by_market.join(
            df,
            first_businesses.agg(
                F.expr("sort_array(collect_list(business_id)) first_businesses")
            ),
        )


class _SingleMarket(RatingMatrix):
    """Single-market matrix that avoids joins by adding market statistics, mostly observed on write, as literals."""

    def materialize_measured(
        self, df: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, MarketAggregator]:
        materialized, metrics = materialize_measured(df, **aggregates)
        return materialized, lambda target_df: target_df.withColumns(
            {name: lit(value) for name, value in metrics.items()}
        )

    def with_first_businesses(self, df: DataFrame, k: int) -> DataFrame:
        first_businesses = (
            self.businesses.select("business_id")
            .orderBy("business_id")
            .limit(k)
            .collect()
        )
        return df.withColumn(
            "first_businesses", lit([row.business_id for row in first_businesses])
        )

    def with_totals(self, df: DataFrame) -> DataFrame:
        user_count = self._counted_users[1]
        business_count = self._counted_businesses[1]
        return df.selectExpr(
            "*", f"{user_count}L AS user_count", f"{business_count}L AS business_count"
        )
