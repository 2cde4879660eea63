"""Parquet folders bucketed by a key, so that a join on that key shuffles only the other side.

Bucketing metadata requires a catalog table. An external table is registered just long enough to write or load
the files, and dropping it does not delete them.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastegrid.sources import files


def get_session_bucket_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, capped at Spark's bucket limit.

    With one bucket per partition, data last grouped by the bucket key is written as one file per bucket.
    """
    conf_keys = "spark.sql.shuffle.partitions", "spark.sql.sources.bucketing.maxBuckets"
    return min(int(spark.conf.get(conf_key)) for conf_key in conf_keys)


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write bucketed Parquet to a new folder. Each task writes one file per bucket that it has rows for."""
    spark = df.sparkSession
    with _temp_catalog_table(spark) as table_name:
        df.write.bucketBy(num_buckets, key).saveAsTable(
            table_name, format="parquet", path=_qualify_path(spark, path)
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read the output of `write_bucketed` in any session. Columns missing from the files are null."""
    table_ddl = f"({schema.toNullable().toDDL()}) USING parquet CLUSTERED BY (`{key}`) INTO {num_buckets} BUCKETS"
    with _temp_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} {table_ddl} LOCATION :location",
            {"location": _qualify_path(spark, path)},
        )
        return spark.table(table_name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"tastegrid_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified path, since the catalog resolves relative paths against its warehouse directory."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()
