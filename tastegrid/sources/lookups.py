"""Stored tables that support point lookups by key without a full scan.

Rows are partitioned into folders by key hash, so a lookup lists and reads only the relevant buckets. Each bucket is
sorted by key and written in small pages, so Parquet's page index can skip the pages that do not match.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tastegrid.scale.joins import lookup_join
from tastegrid.sources import files
from tastegrid.sources.tables import (
    Version,
    get_latest_version,
    next_version_path,
    read_table,
)

_BUCKET_COLUMN = "_bucket"
_PAGE_ROWS = 1_000

# Up to this threshold, Spark pushes IN values down to Parquet individually. Above it, pages between the values
# cannot be skipped.
_IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"

# Maximum number of keys to push down as scan filters. More would make the query plan too large.
_MAX_PUSHDOWN_KEYS = 200


def write_lookup_draft(
    df: DataFrame, table: str, key: str, then_by: Sequence[str] = ()
) -> Version:
    """Write a draft version optimized for lookups by `key`.

    Uses one bucket per shuffle partition if that setting is configured, otherwise one per core.
    """
    spark = df.sparkSession
    num_buckets = int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    draft = Version(
        next_version_path(spark, table),
        df.schema,
        notes={"lookup_key": key, "buckets": num_buckets},
    )
    bucketed_df = df.repartition(num_buckets, key).withColumn(
        _BUCKET_COLUMN, _bucket(col(key), num_buckets)
    )
    writer = bucketed_df.sortWithinPartitions(
        _BUCKET_COLUMN, key, *then_by
    ).write.option("parquet.page.row.count.limit", _PAGE_ROWS)
    writer.parquet(draft.path, partitionBy=_BUCKET_COLUMN)
    return draft


def lookup_by_keys(spark: SparkSession, table: str, keys_df: DataFrame) -> DataFrame:
    """Return the rows of any table whose key is in the single-column `keys_df`. Null keys never match.

    In a lookup-optimized table, a request for up to 200 keys reads a few pages per key. Larger requests are
    semi-joined to the buckets that contain the keys.
    """
    (key,), version = keys_df.columns, get_latest_version(spark, table)
    keys_df = keys_df.dropna().distinct()
    if not version or version.notes.get("lookup_key") != key:
        df = read_table(spark, table, [key])
        key_values = [value for (value,) in keys_df.take(_MAX_PUSHDOWN_KEYS + 1)]
        return (
            df.filter(col(key).isin(key_values))
            if len(key_values) <= _MAX_PUSHDOWN_KEYS
            else _semi_join_keys(df, keys_df)
        )

    bucket_expr = _bucket(
        col(key).cast(version.schema[key].dataType), version.notes["buckets"]
    )
    bucket_key_pairs = sorted(
        keys_df.select(bucket_expr, key).take(_MAX_PUSHDOWN_KEYS + 1)
    )
    if not 0 < len(bucket_key_pairs) <= _MAX_PUSHDOWN_KEYS:
        bucket_ids = [
            bucket_id
            for (bucket_id,) in keys_df.select(bucket_expr).distinct().collect()
        ]
        return _semi_join_keys(_scan_buckets(spark, version, bucket_ids), keys_df)

    # Every bucket spans the full key range, so it reads a page for each key in the filter, even keys from other
    # buckets. Limit each scan to the buckets of its own chunk of keys.
    scans = []
    chunk_size = max(1, int(spark.conf.get(_IN_FILTER_THRESHOLD_SETTING)))
    for start in range(0, len(bucket_key_pairs), chunk_size):
        bucket_ids, key_values = zip(
            *bucket_key_pairs[start : start + chunk_size], strict=True
        )
        scans.append(
            _scan_buckets(spark, version, bucket_ids).filter(col(key).isin(*key_values))
        )
    return reduce(DataFrame.union, scans)


def _scan_buckets(
    spark: SparkSession, version: Version, bucket_ids: Sequence[int]
) -> DataFrame:
    folders = (
        f"{version.name}/{_BUCKET_COLUMN}={bucket_id}"
        for bucket_id in sorted(set(bucket_ids))
    )
    return version.scan(
        spark,
        [name for name in folders if files.exists(spark, f"{version.table}/{name}")],
    )


def _semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return lookup_join(df, keys_df, keys_df.columns, "semi").select(*df.columns)


def _bucket(key: Column, num_buckets: int) -> Column:
    """Return the bucket ID for `key`. This matches Spark's hash partitioning, so each task writes one folder."""
    return pmod(F.hash(key), lit(num_buckets))
