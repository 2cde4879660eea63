"""Queries that run the ingestion, validation and merge jobs for the business and review tables."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.plans import upkeep
from tastegrid.scale.scratch import create_scratch_folder
from tastegrid.sources.schemas import BUSINESS_FIELDS, REVIEW_COLUMNS
from tastegrid.sources.tables import input_path


def _copy_input_table(spark: SparkSession, data_dir: str, name: str, *key: str) -> str:
    table_path = f"{create_scratch_folder(spark)}/{name}"
    upkeep.import_table(spark, input_path(data_dir, name), table_path, key=key)
    return table_path


def ingest_business_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV feed and return each record with its typed fields or its rejection reason."""
    valid_df, rejected_df = upkeep.ingest_feed(
        spark, input_path(data_dir, "business_feed"), create_scratch_folder(spark)
    )
    return valid_df.unionByName(rejected_df, allowMissingColumns=True).select(
        "line_id", *BUSINESS_FIELDS, "problem"
    )


def upsert_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored business table and return each row with its merge action."""
    table_path = _copy_input_table(spark, data_dir, "businesses")
    return upkeep.merge_feed(
        spark, input_path(data_dir, "business_feed"), table_path
    ).select(*BUSINESS_FIELDS, "origin")


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate reviews for mining and return each review's occurrence count and validation status."""
    input_paths = [input_path(data_dir, name) for name in ("reviews", "businesses")]
    valid_df, rejected_df = upkeep.check_reviews(
        spark, *input_paths, create_scratch_folder(spark)
    )
    return valid_df.unionByName(rejected_df).select("review_id", "copies", "status")


def merge_review_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored review table after applying inserts, updates and deletes."""
    table_path = _copy_input_table(spark, data_dir, "reviews", "review_id")
    merged_df = upkeep.merge_review_changes(
        spark, input_path(data_dir, "review_changes"), table_path
    )
    return merged_df.select(*REVIEW_COLUMNS, "stars", "posted_at", "change_id")
