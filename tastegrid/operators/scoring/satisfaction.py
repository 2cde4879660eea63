"""The recommender: satisfaction per user and business, predicted scores and top-k recommendations."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, desc, expr, lit

from tastegrid.functions.aspects import explode_aspects, sum_over_aspects
from tastegrid.functions.stars import LOWEST, star_score
from tastegrid.functions.ties import round_for_comparison
from tastegrid.operators.scoring.matrix import RatingMatrix
from tastegrid.operators.scoring.weights import aspect_weights
from tastegrid.scale.joins import JoinKey
from tastegrid.scale.ranking import top_k
from tastegrid.scale.scratch import materialize

LIST_LENGTH = 5


class Recommender:
    """Ranks a market's businesses for each user by applying the user's weights to their aspect scores.

    A business that the user did not rate has no weight, so its satisfaction is 0. To recommend unrated
    businesses, see `scoring.discovery`.
    """

    def __init__(self, matrix: RatingMatrix) -> None:
        self.matrix = matrix
        self._weights = aspect_weights(matrix)
        self._pairs = materialize(
            self._weights.select(
                *matrix.user_key,
                "business_id",
                sum_over_aspects("weight[{i}]").alias("pair_weight"),
                sum_over_aspects("weight[{i}] * business_score[{i}]").alias(
                    "weighted_score"
                ),
            )
        )
        self._users, self._with_extremes = matrix.materialize_measured(
            self._pairs.groupBy(*matrix.user_key).agg(
                count("*").alias("pair_count"),
                F.sum("pair_weight").alias("weight_sum"),
                round_for_comparison(
                    F.min("weighted_score") / F.sum("pair_weight")
                ).alias("low"),
                round_for_comparison(
                    F.max("weighted_score") / F.sum("pair_weight")
                ).alias("high"),
            ),
            fewest_pairs=F.min("pair_count"),
            low=F.min("low"),
            high=F.max("high"),
        )

    def _with_weight_sum(self, pairs: DataFrame) -> DataFrame:
        return self.matrix.by_user.join(
            pairs, self._users.select(*self.matrix.user_key, "weight_sum")
        )

    @cached_property
    def satisfaction(self) -> DataFrame:
        """Each rated pair's weighted business score, normalized by the user's total weight across businesses."""
        normalized_score = round_for_comparison(
            col("weighted_score") / col("weight_sum")
        ).alias("satisfaction")
        return self._with_weight_sum(self._pairs).select(
            *self.matrix.user_key, "business_id", normalized_score
        )

    def _with_predicted_score(self, pairs: DataFrame) -> DataFrame:
        """Bin satisfaction into `predicted_score` over the market's range, which starts at 0 if any pair is unrated."""
        score = star_score(
            col("satisfaction"),
            expr("if(fewest_pairs < business_count, 0D, low)"),
            col("high"),
        )
        pairs_with_bounds = self.matrix.with_totals(self._with_extremes(pairs))
        return pairs_with_bounds.select(*pairs.columns, score.alias("predicted_score"))

    def predictions(self) -> DataFrame:
        """Return each rated pair's `satisfaction` and its binned `predicted_score` from 1 to 5."""
        return self._with_predicted_score(self.satisfaction)

    def recommend(
        self, k: int = LIST_LENGTH, users: DataFrame | None = None
    ) -> DataFrame:
        """Return each user's top `k` businesses by satisfaction, breaking ties by business id.

        `users`, with `user_id` and optionally the market columns, filters the users without changing their
        recommendations. The predicted score is monotonic in satisfaction, so it is not needed as a sort key.
        """
        user_key = self.matrix.user_key
        pairs = self.satisfaction
        if users is not None:
            pairs = JoinKey(self._pairs, users.columns).join(
                pairs, users.distinct(), "semi"
            )
        top_rated = (
            top_k(pairs, user_key, [desc("satisfaction"), "business_id"], k)
            .groupBy(*user_key)
            .agg(
                expr(
                    "sort_array(collect_list(struct(rank, business_id, satisfaction))) AS best"
                )
            )
            .withColumn("best", expr("filter(best, entry -> entry.satisfaction > 0)"))
        )
        # All other businesses tie at 0, so only the market's k smallest ids are needed to pad a short list.
        recommendations = (
            self.matrix.with_first_businesses(top_rated, k)
            .selectExpr(
                *user_key,
                "best",
                f"posexplode(slice(array_union(best.business_id, first_businesses), 1, {k})) AS (place, business_id)",
            )
            .selectExpr(
                *user_key,
                "place + 1 AS rank",
                "business_id",
                "coalesce(get(best, place).satisfaction, 0) AS satisfaction",
            )
        )
        return self._with_predicted_score(recommendations)

    def explain(self, k: int = LIST_LENGTH) -> DataFrame:
        """Return each aspect's contribution to the satisfaction of each recommendation."""
        pair_key = [*self.matrix.user_key, "business_id"]
        return (
            self._with_weight_sum(self.recommend(k).select(*pair_key, "rank"))
            .join(self._weights, pair_key)
            .select(
                *pair_key,
                "rank",
                "weight_sum",
                explode_aspects("score", "business_score", "weight"),
            )
            .filter("weight IS NOT NULL")
            .selectExpr(
                *self.matrix.user_key,
                "rank",
                "aspect",
                "business_id",
                "business_score",
                "score AS own_score",
                "weight * business_score / weight_sum AS contribution",
            )
        )

    def compact_matrix(self) -> DataFrame:
        """Return a sparse user-business matrix of predicted scores, listing only `cells` above the minimum of 1.

        A user's satisfaction values sum to at most 5, so few of them can exceed the lowest bin.
        """
        above_min = f"predicted_score > {LOWEST}"
        user_scores = (
            self.predictions()
            .groupBy(*self.matrix.user_key)
            .agg(
                expr(
                    f"sort_array(collect_list(if({above_min}, struct(business_id, predicted_score), NULL))) AS raised"
                ),
                expr(f"sum(predicted_score - {LOWEST}D) AS rise"),
            )
        )
        return self.matrix.with_totals(user_scores).selectExpr(
            *self.matrix.user_key,
            "array_join(transform(raised, cell -> concat(cell.business_id, ':', cell.predicted_score)), ' ') AS cells",
            "business_count - size(raised) AS floor_count",
            f"{LOWEST}D + rise / business_count AS mean_score",
        )

    def wide_matrix(self, business_ids: Sequence[str]) -> DataFrame:
        """Pivot predicted scores to one row per user and one column per given business."""
        # Ids may be arbitrary strings, so pivot on their positions to keep them out of column expressions.
        position = array_position(lit(list(business_ids)), col("business_id"))
        return (
            self.predictions()
            .withColumn("position", position)
            .groupBy(*self.matrix.user_key)
            .pivot("position", list(range(1, len(business_ids) + 1)))
            .max("predicted_score")
            .fillna(LOWEST)
            .toDF(*self.matrix.user_key, *business_ids)
        )

    def satisfaction_percentiles(self, relative_error: float = 0.0001) -> DataFrame:
        """Approximate percentiles 1 to 99 of the rated pairs' satisfaction using a mergeable sketch."""
        fractions = ", ".join(f"{percentile / 100}D" for percentile in range(1, 100))
        percentiles_sql = f"percentile_approx(satisfaction, array({fractions}), {round(1 / relative_error)})"
        return (
            self.satisfaction.groupBy(*self.matrix.market)
            .agg(expr(f"{percentiles_sql} AS estimates"))
            .selectExpr(
                *self.matrix.market, "posexplode(estimates) AS (place, satisfaction)"
            )
            .selectExpr(*self.matrix.market, "place + 1 AS percentile", "satisfaction")
        )


def rank_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the pairs that 'entered', 'left' or 'moved' between two sets of top-k recommendations."""
    join_keys = ["user_id", "business_id"]
    change_sql = "CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left' ELSE 'moved' END"
    return (
        old.selectExpr(*join_keys, "rank AS old_rank")
        .join(new.selectExpr(*join_keys, "rank AS new_rank"), join_keys, "full")
        .filter("old_rank IS DISTINCT FROM new_rank")
        .withColumn("change", expr(change_sql))
    )
