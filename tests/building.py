"""Helpers for building small test DataFrames."""

from collections.abc import Iterable
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.sources.schemas import STREAM_SCHEMAS
from tastegrid.sources.tables import write_table
from tests.awkward_rows import NEW_YEAR

POINTS_SCHEMA = "business_id string, latitude double, longitude double"
VISITS_SCHEMA = "user_id string, business_id string"
RATINGS_SCHEMA = "user_id string, business_id string, aspect string, score double"
LEXICON_SCHEMA = "word string, pos string, lemma string, polarity double, subjectivity double, intensity double"
STOP_WORDS_SCHEMA = "word string, list_name string"
TOPIC_TERMS_SCHEMA = "topic int, term string, weight double"


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow, so that reading it starts no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_points(
    spark: SparkSession, coordinates: Iterable[tuple[float, float]]
) -> DataFrame:
    """Create one business per coordinate pair, with IDs ascending in input order."""
    return table(
        spark,
        POINTS_SCHEMA,
        [(f"b{i:06d}", lat, lon) for i, (lat, lon) in enumerate(coordinates)],
    )


def write_review_changes(spark, path, *changes, business="b"):
    """Write synthetic review changes, given as (change_id, review_id, days after NEW_YEAR, text or None to delete)."""
    rows = [
        (
            change_id,
            review_id,
            text is None,
            "u",
            business,
            text,
            3,
            NEW_YEAR,
            NEW_YEAR + timedelta(days=days),
        )
        for change_id, review_id, days, text in changes
    ]
    write_table(table(spark, STREAM_SCHEMAS["review_changes"], rows), path)
    return path
