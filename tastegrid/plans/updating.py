"""Incremental update job: propagate new listings and review changes through every stage of an existing run.

The run's inputs are never copied or modified. The run stores the latest listing received for each business and the
latest change received for each review, and its stages apply those on top of the inputs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators.listings import latest_listings
from tastegrid.operators.reviews import (
    CHANGE_ORDER,
    filter_newer_changes,
    latest_changes,
)
from tastegrid.plans.end_to_end import (
    LISTINGS,
    REVIEW_CHANGES,
    Stage,
    recorded_run,
    run_end_to_end,
)
from tastegrid.plans.upkeep import parse_valid_listings
from tastegrid.scale.scratch import materialize, materialize_with_count, scratch_scope
from tastegrid.sources import schemas
from tastegrid.sources.merging import draft_merge
from tastegrid.sources.tables import (
    get_latest_version,
    publish,
    read_table,
    write_version,
)


def update_run(
    spark: SparkSession, run: str, feed: str | None = None, changes: str | None = None
) -> list[Stage]:
    """Apply a listings `feed` and review `changes` to an existing `run`.

    The result matches a full run on the merged tables, but only selected reviews that changed or are new to the
    selection are mined. Duplicate and out-of-order updates are safe. If the job is interrupted, every table remains
    readable, and rerunning it completes the update.
    """
    inputs, settings = recorded_run(spark, run)
    with scratch_scope():
        feed_df = read_table(spark, feed, schemas.FEED_COLUMNS) if feed else None
        changes_df = (
            read_table(spark, changes, schemas.CHANGE_COLUMNS) if changes else None
        )
        if feed:
            _upsert_latest(
                latest_listings(parse_valid_listings(feed_df)),
                f"{run}/{LISTINGS}",
                "business_id",
                ["line_id"],
            )
        if changes:
            _upsert_latest(
                latest_changes(changes_df),
                f"{run}/{REVIEW_CHANGES}",
                "review_id",
                CHANGE_ORDER,
            )
    return run_end_to_end(spark, inputs, run, settings)


def _upsert_latest(
    df: DataFrame, table: str, key: str, order_by: Sequence[str]
) -> None:
    """Upsert rows whose `key` is new, or that are newer than the existing row according to `order_by`."""
    spark = df.sparkSession
    version = get_latest_version(spark, table)
    if version is None:
        write_version(df, table)
        return
    upserts, upsert_count = materialize_with_count(
        filter_newer_changes(materialize(df), version.read(spark), key, order_by)
    )
    if upsert_count:
        publish(spark, draft_merge(version, upserts.select(key), upserts))
