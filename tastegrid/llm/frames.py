"""DataFrame helpers shared by several operators, such as lookup joins and text hash keys."""

import string
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, sha2, substring, translate, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.scale.joins import lookup_join

ROW_BATCH_SIZE = 1_000


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df` where `join_key` equals the lookup's `key` column. `df` may have any column names.

    The other lookup columns are appended and replace input columns of the same name. Skewed keys are handled safely.
    """
    added = (
        []
        if how in ("semi", "anti")
        else [name for name in lookup_df.columns if name != "key"]
    )
    aliases = {f"column_{i}": name for i, name in enumerate(df.columns)}
    joined = lookup_join(
        df.select("*", join_key).toDF(*aliases, "key"), lookup_df, "key", how
    )
    return joined.select(
        *(
            F.col(tmp).alias(col)
            for tmp, col in aliases.items()
            if col.lower() not in added
        ),
        *added,
    )


def columns_except(df: DataFrame, excluded: Collection[str]) -> list[Column]:
    """Return the columns whose lowercased name is not in `excluded`, quoted to allow special characters."""
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_key(text: Column | str = "text") -> Column:
    """Return a 16-byte hash of the text. Null is hashed as the empty string."""
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32))


def with_default_configs(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Return `df` in a cloned session that applies `defaults` to any configs the caller has not set."""
    spark = df.sparkSession
    view = f"tastegrid_{uuid.uuid4().hex}"
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in defaults.items():
        session.conf.set(name, spark.conf.get(name, None) or value)
    df.createGlobalTempView(view)
    try:
        return session.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count, for small but compute-heavy data that must not be coalesced by size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a task's rows as dictionaries, converting them in small chunks to limit memory use."""
    for batch in batches:
        for start in range(0, len(batch), ROW_BATCH_SIZE):
            yield from batch.slice(start, ROW_BATCH_SIZE).to_pylist()


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    schema: StructType,
) -> DataFrame:
    """Stream the rows of each partition through `transform`, preserving their order."""
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = transform(iter_rows(batches))
        while chunk := list(islice(rows, ROW_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(transform_batches, schema)
