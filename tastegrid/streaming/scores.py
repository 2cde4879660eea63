"""Streaming jobs over scored sentences: current scores per business and sliding-window scores per cuisine."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from tastegrid.functions.aspects import explode_aspects, per_aspect
from tastegrid.functions.dates import utc_date
from tastegrid.functions.stars import is_complaint
from tastegrid.operators.places.restaurants import restaurant_cuisines
from tastegrid.operators.scoring.ratings import decimal_rating, rated_sentences
from tastegrid.scale.joins import prefiltered_lookup_join
from tastegrid.scale.scratch import materialize
from tastegrid.streaming.base import StreamJob
from tastegrid.streaming.batch_table import BatchTable
from tastegrid.streaming.sinks import for_each_batch, write_to_table
from tastegrid.streaming.state import with_previous_values

_RATING_KEY = ["user_id", "business_id"]


class BusinessScores(StreamJob):
    """Maintain each business's aspect scores as the mean of its users' ratings.

    A new sentence updates its user's rating, and the delta is added to the business's sum. Both are in the state
    store, so a batch's cost is independent of the number of ratings, whether per business or in total.
    A review's sentences stay in one task, which aggregates them into one row of the user's ratings for the business.
    """

    streamed_tables = ["scored_sentences"]

    def __init__(
        self, spark: SparkSession, output: str, state_partitions: int | None = None
    ) -> None:
        super().__init__(spark, output, state_partitions)
        self.scores = BatchTable(
            spark,
            f"{output}/scores",
            "business_id string, aspect string, rater_count bigint, sentence_count bigint, score double, "
            "last_posted_at timestamp",
            key=["business_id", "aspect"],
        )

    def start(
        self, scored_sentences: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        ratings = (
            rated_sentences(scored_sentences, dated=True, by_review=True)
            .groupBy(*_RATING_KEY)
            .agg(
                per_aspect("count_if(aspect = {aspect})").alias("count"),
                per_aspect("sum(if(aspect = {aspect}, score, 0))").alias("sum"),
                per_aspect("max(if(aspect = {aspect}, posted_at, NULL))").alias(
                    "posted_at"
                ),
            )
        )
        rating_updates = (
            with_previous_values(ratings, _RATING_KEY)
            .selectExpr(
                "business_id", "new.*", "old.count AS old_count", "old.sum AS old_sum"
            )
            .select(
                "business_id",
                explode_aspects("count", "sum", "posted_at", "old_count", "old_sum"),
            )
            .fillna(0, ["old_count", "old_sum"])
            .filter("count > old_count")
        )
        old_rating, new_rating = (
            decimal_rating(col(f"{prefix}sum"), col(f"{prefix}count"))
            for prefix in ("old_", "")
        )
        rater_count = count_if(col("old_count") == 0)
        scores = rating_updates.groupBy(*self.scores.key).agg(
            rater_count.alias("rater_count"),
            F.sum(col("count") - col("old_count")).alias("sentence_count"),
            (F.sum(new_rating - old_rating).cast("double") / rater_count).alias(
                "score"
            ),
            F.max("posted_at").alias("last_posted_at"),
        )
        return write_to_table(scores, self.scores, self.checkpoint, interval)

    def read(self) -> DataFrame:
        return self.scores.read()


class RollingCuisineScores(StreamJob):
    """Maintain each cuisine's aspect scores over four-week sliding windows that start every Monday (UTC)."""

    streamed_tables = ["scored_sentences"]
    static_tables = ["businesses"]

    def __init__(
        self, spark: SparkSession, output: str, state_partitions: int | None = None
    ) -> None:
        super().__init__(spark, output, state_partitions)
        self.periods = BatchTable(
            spark,
            f"{output}/periods",
            "cuisine string, aspect string, period_start date, sentence_count bigint, low_count bigint, "
            "score_sum double",
            key=["cuisine", "aspect", "period_start"],
        )

    def start(
        self,
        scored_sentences: DataFrame,
        businesses: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        process_batch = partial(self._apply, restaurant_cuisines(businesses))
        sentences = rated_sentences(scored_sentences, dated=True).select(
            "business_id", "aspect", "score", "posted_at"
        )
        return for_each_batch(sentences, process_batch, self.checkpoint, interval)

    def read(self) -> DataFrame:
        return self.periods.read().selectExpr(
            "* EXCEPT (score_sum)", "score_sum / sentence_count AS mean_score"
        )

    def _apply(self, cuisines: DataFrame, sentences: DataFrame, batch_id: int) -> None:
        # Windows are aligned to the Unix epoch, a Thursday, so a four-day offset starts them on Mondays.
        window = F.window("posted_at", "28 days", "7 days", startTime="4 days")
        deltas = materialize(
            prefiltered_lookup_join(sentences, cuisines, "business_id")
            .withColumn("period", window)
            .groupBy(
                "cuisine", "aspect", utc_date(col("period.start")).alias("period_start")
            )
            .agg(
                count("*").alias("sentence_count"),
                count_if(is_complaint(col("score"))).alias("low_count"),
                F.sum("score").alias("score_sum"),
            )
        )
        self.periods.write(self.periods.merged(deltas, batch_id), batch_id)
