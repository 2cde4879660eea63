"""Ingestion, validation and merge jobs for the business and review tables."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tastegrid.operators import reviews as review_rules
from tastegrid.operators.listings import upsert_listings
from tastegrid.scale.copies import deduplicate
from tastegrid.scale.joins import lookup_join
from tastegrid.scale.scratch import materialize, materialize_with_count, scratch_scope
from tastegrid.sources import schemas
from tastegrid.sources.buckets import get_session_bucket_count
from tastegrid.sources.business_csv import parse_feed
from tastegrid.sources.merging import draft_merge
from tastegrid.sources.tables import (
    LEDGER,
    Version,
    write_draft_at,
    write_bucketed_draft,
    get_latest_version,
    next_version_path,
    publish,
    read_table,
    write_table,
    write_version,
)

# Either `draft_merge` or a function that first derives the target table's rows from the upserted reviews.
ReviewMerger = Callable[[Version, DataFrame, DataFrame], Version]


class ValidationResult(NamedTuple):
    """Stored validation output: accepted rows, and quarantined rows with their rejection reason."""

    accepted: DataFrame
    quarantined: DataFrame


def import_table(
    spark: SparkSession,
    source: str,
    table: str,
    file_format: str = "parquet",
    schema: str | None = None,
    key: Sequence[str] = (),
) -> DataFrame:
    """Import files into a stored `table` that any job can read and the merge jobs can update.

    Pass a `schema` for JSON Lines input to avoid a schema inference pass. If `key` is given, rows are
    deduplicated on import so later merges can skip that step. A single-column key also buckets the table,
    with one bucket per shuffle partition, so merges can reuse the files regardless of how many keys change.
    """
    if file_format == "parquet" and schema is None:
        df = read_table(spark, source)
    else:
        df = spark.read.load(source, file_format, schema, mode="FAILFAST")
    return _write_deduplicated(df, table, list(key)).read(spark)


def _write_deduplicated(df: DataFrame, table: str, key: list[str]) -> Version:
    """Publish a new version, deduplicated by `key` if given. Deduplication and bucketing share one shuffle."""
    spark = df.sparkSession
    deduplicated = deduplicate(df, key) if key else df
    path = next_version_path(spark, table)
    draft = (
        write_bucketed_draft(deduplicated, path, *key, get_session_bucket_count(spark))
        if len(key) == 1
        else write_draft_at(deduplicated, path)
    )
    return publish(spark, draft, {"key": key})


@scratch_scope()
def ingest_feed(spark: SparkSession, feed: str, output: str) -> ValidationResult:
    """Write valid feed lines to `listings` as typed rows, and invalid lines to `quarantined_lines`."""
    lines = materialize(parse_feed(read_table(spark, feed, schemas.FEED_COLUMNS)))
    valid_lines = lines.filter("problem IS NULL").select(
        "line_id", *schemas.BUSINESS_FIELDS
    )
    invalid_lines = lines.filter("problem IS NOT NULL").select(
        *schemas.FEED_COLUMNS, "problem"
    )
    return ValidationResult(
        write_table(valid_lines, f"{output}/listings"),
        write_table(invalid_lines, f"{output}/quarantined_lines"),
    )


@scratch_scope()
def merge_feed(spark: SparkSession, feed: str, table: str) -> DataFrame:
    """Upsert valid feed lines into the stored business `table`. Idempotent for the business fields.

    Only businesses in the feed are written, each with its `origin` and a `merged_at` timestamp.
    All other businesses have `origin` set to 'kept' in the returned DataFrame.
    """
    lines = read_table(spark, feed, schemas.FEED_COLUMNS)
    businesses = read_table(spark, table, schemas.BUSINESS_FIELDS)
    version = get_latest_version(spark, table) or write_version(businesses, table)
    listings = parse_valid_listings(lines)
    now = lit(datetime.now(UTC))
    matched = lookup_join(
        version.read(spark), listings.select("business_id"), "business_id", "semi"
    )
    upserts = materialize(
        upsert_listings(matched, listings).withColumn("merged_at", now)
    )
    merged = publish(
        spark, draft_merge(version, upserts.select("business_id"), upserts)
    ).read(spark)
    origin = when(col("merged_at") == now, col("origin")).otherwise("kept")
    return merged.withColumn("origin", origin).drop("merged_at")


def parse_valid_listings(lines: DataFrame) -> DataFrame:
    """Parse feed lines into typed rows, dropping invalid lines."""
    return materialize(
        parse_feed(lines).select("line_id", *schemas.BUSINESS_FIELDS)
    ).dropna(subset="business_id")


@scratch_scope()
def check_reviews(
    spark: SparkSession, reviews: str, businesses: str, output: str
) -> ValidationResult:
    """Validate reviews and write each one once, with its `status`, to `valid_reviews` or `quarantined_reviews`."""
    validated = materialize(
        review_rules.validate_reviews(
            read_table(spark, reviews, schemas.REVIEW_COLUMNS),
            read_table(spark, businesses, ["business_id", "categories"]),
        )
    )
    return ValidationResult(
        write_table(validated.filter("status = 'ok'"), f"{output}/valid_reviews"),
        write_table(
            validated.filter("status != 'ok'"), f"{output}/quarantined_reviews"
        ),
    )


@scratch_scope()
def merge_review_changes(spark: SparkSession, changes: str, table: str) -> DataFrame:
    """Apply inserts, updates and deletes to the stored review `table`.

    Only the changes are written, and existing data files are reused. The exception is a table that was neither
    imported with its key nor previously merged, which is first rewritten to remove duplicates.
    """
    pending = read_table(spark, changes, schemas.CHANGE_COLUMNS)
    target = read_table(spark, table, ["review_id"])
    version = get_latest_version(spark, table)
    if version is None or (
        version.notes.get("key") != ["review_id"] and version.ledger(spark) is None
    ):
        version = _write_deduplicated(target, table, ["review_id"])
    return apply_review_changes(pending, version, draft_merge).read(spark)


def apply_review_changes(
    changes: DataFrame, version: Version, merge_fn: ReviewMerger
) -> Version:
    """Replace the changed reviews' rows in `version` using `merge_fn`, and publish the next version.

    Each version holds a ledger of the latest change applied to each review, including deletes. Replayed
    changes and stale, late-arriving changes are therefore ignored, and the table and its ledger are
    committed together. If every change is a no-op, nothing is written.
    """
    spark = changes.sparkSession
    ledger = version.ledger(spark)
    pending, pending_count = materialize_with_count(
        review_rules.latest_changes(changes)
    )
    if ledger:
        pending, pending_count = materialize_with_count(
            review_rules.filter_newer_changes(pending, ledger.read(spark))
        )
        if not pending_count:
            return version

    changed_keys = pending.select("review_id")
    ledger_entries = pending.select("review_id", *review_rules.CHANGE_ORDER)
    draft = merge_fn(
        version,
        changed_keys,
        pending.filter("NOT deleted").drop("deleted", "changed_at"),
    )
    ledger_path = f"{draft.path}/{LEDGER}"
    publish(
        spark,
        (
            draft_merge(ledger, changed_keys, ledger_entries, ledger_path)
            if ledger
            else write_draft_at(ledger_entries, ledger_path)
        ),
    )
    return publish(spark, draft)
