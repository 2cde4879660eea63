"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a reused result truncates its lineage and lets it survive executor loss. Parquet
is used instead of `checkpoint()` because later steps can then prune columns, and because the
table's actual size is known before anything is broadcast.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tastegrid.sources import files

# Dictionary encoding slows down writes and makes file sizes understate the in-memory size of the rows.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_scoped_scratch_folders: ContextVar[list | None] = ContextVar(
    "scratch folders of the open scope", default=None
)
_scratch_folder_by_table: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tastegrid-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when its `scratch_scope` exits, or on application exit if unscoped."""
    path = f"{_get_scratch_root(spark).rstrip('/')}/tastegrid-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_folders.append((fs, hadoop_path))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits. Also usable as a decorator.

    Results that must outlive the block have to be written to a stored table before it exits.
    """
    scoped_folders: list = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for fs, hadoop_path in scoped_folders:
            fs.delete(hadoop_path, True)


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `frame` to a scratch table once and return that table, by default in the same session."""
    if frame in _scratch_folder_by_table:
        return frame
    spark = spark or frame.sparkSession
    return _write_scratch_table(frame, spark, create_scratch_folder(spark))


def materialize_with_cleanup(
    build_fn: Callable[..., DataFrame], spark: SparkSession, *args: Any
) -> DataFrame:
    """Materialize `build_fn(spark, *args)` and delete the intermediate scratch tables that it created."""
    path = create_scratch_folder(spark)
    with scratch_scope():
        return _write_scratch_table(build_fn(spark, *args), spark, path)


def materialize_bucketed(
    frame: DataFrame, key_cols: Sequence[str], num_buckets: int, rows_per_file: int = 0
) -> DataFrame:
    """Materialize `frame` as a bucketed table so that joins on `key_cols` do not shuffle it.

    Repartition it to match the buckets first to keep the file count low. Bucketing metadata requires a catalog
    table, so one is registered just long enough to write and load the files.
    """
    spark = frame.sparkSession
    table_name = f"tastegrid_{uuid.uuid4().hex}"
    writer = frame.write.options(
        **_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file
    ).bucketBy(num_buckets, *key_cols)
    writer.saveAsTable(
        table_name, format="parquet", path=f"{create_scratch_folder(spark)}/buckets"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _write_scratch_table(frame: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    frame.write.options(**_WRITE_OPTIONS).mode("append").parquet(path)
    table = spark.read.schema(frame.schema).parquet(path)
    _scratch_folder_by_table[table] = path
    return table


def materialize_measured(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `frame` and compute global aggregates in the same pass."""
    observation = Observation()
    table = materialize(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return table, observation.get


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `frame` and count its rows in the same pass."""
    table, metrics = materialize_measured(frame, rows=count("*"))
    return table, metrics["rows"]


def release(table: DataFrame) -> None:
    """Delete a table returned by `materialize`, so that an iterative job keeps only its latest state."""
    fs, hadoop_path = files.resolve_hadoop_path(
        table.sparkSession, _scratch_folder_by_table.pop(table)
    )
    fs.delete(hadoop_path, True)
