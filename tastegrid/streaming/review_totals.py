"""Review counts and mean stars per business, with support for out-of-order updates and deletes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, unix_micros, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tastegrid.functions.stars import valid_score_or_null
from tastegrid.sources.tables import get_latest_version, write_version
from tastegrid.streaming.base import StreamJob
from tastegrid.streaming.batch_table import BatchTable
from tastegrid.streaming.sinks import write_to_table
from tastegrid.streaming.sources import read_stream
from tastegrid.streaming.state import with_previous_values

# Versions are ordered by their first three fields. A null business_id marks a delete, and 0 stars means no rating.
_VERSION_SCHEMA = (
    "is_change int, changed_at bigint, change_id bigint, business_id string, stars int"
)
_COUNTS_SCHEMA = (
    "review_count bigint, changed_count bigint, star_count bigint, star_sum bigint"
)


class ReviewTotals(StreamJob):
    """Maintain totals per business by retracting superseded review versions and adding new ones in each batch.

    The state store holds each review's current version and each business's totals. A deleted review remains as a
    tombstone, so that an older update cannot restore it.
    """

    streamed_tables = ["review_changes"]
    static_tables = ["reviews"]

    def __init__(
        self, spark: SparkSession, output: str, state_partitions: int | None = None
    ) -> None:
        super().__init__(spark, output, state_partitions)
        self.totals = BatchTable(
            spark,
            f"{output}/totals",
            f"business_id string, {_COUNTS_SCHEMA}",
            key=["business_id"],
        )

    def start(
        self,
        changes: DataFrame,
        initial_reviews: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Consume the `changes` stream. On the first start, snapshot `initial_reviews` to seed the first batch."""
        snapshot_table = f"{self.output}/initial_reviews"
        order_cols = [lit(1), unix_micros("changed_at"), col("change_id")]
        initial_versions = _select_review_versions(
            initial_reviews, [lit(0)] * len(order_cols), col("business_id")
        )
        snapshot = get_latest_version(self.spark, snapshot_table) or write_version(
            initial_versions.distinct(), snapshot_table
        )

        versions = _select_review_versions(
            changes, order_cols, when(~col("deleted"), col("business_id"))
        )
        versions = versions.union(
            read_stream(
                self.spark, snapshot.path, f"review_id string, {_VERSION_SCHEMA}"
            )
        )
        max_version = F.max(struct(*versions.drop("review_id").columns))
        latest_versions = (
            versions.groupBy("review_id")
            .agg(max_version.alias("winner"))
            .select("review_id", "winner.*")
        )
        deltas = (
            with_previous_values(latest_versions, ["review_id"])
            .filter("old IS DISTINCT FROM new")
            .selectExpr("stack(2, -1, old, 1, new) AS (sign, version)")
            .select("sign", "version.*")
            .filter("business_id IS NOT NULL")
        )
        totals = deltas.groupBy("business_id").agg(
            expr("sum(sign) AS review_count"),
            expr("sum(sign * is_change) AS changed_count"),
            expr("sum(if(stars > 0, sign, 0)) AS star_count"),
            expr("sum(sign * stars) AS star_sum"),
        )
        return write_to_table(
            totals,
            self.totals,
            self.checkpoint,
            interval,
            removed=col("review_count") == 0,
        )

    def read(self) -> DataFrame:
        return self.totals.read().selectExpr(
            "business_id",
            "review_count",
            "changed_count",
            "try_divide(star_sum, star_count) AS mean_stars",
        )


def _select_review_versions(
    df: DataFrame, order_cols: list[Column], business_id: Column
) -> DataFrame:
    version = struct(
        *order_cols, business_id, zeroifnull(valid_score_or_null(col("stars")))
    ).cast(f"struct<{_VERSION_SCHEMA}>")
    return df.select("review_id", version.alias("version")).select(
        "review_id", "version.*"
    )
