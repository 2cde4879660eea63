"""Versioned tables that a stream appends to or upserts into, exactly once per batch."""

import posixpath
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tastegrid.scale.joins import lookup_join
from tastegrid.scale.ranking import top_k
from tastegrid.sources.tables import (
    Version,
    get_latest_version,
    next_version_path,
    publish,
    versions,
)

# Tiered compaction merges this many batches into a segment, this many segments into a larger one, and so on.
# Both the number of rewrites per row and the number of segments per read therefore stay logarithmic.
COMPACTION_THRESHOLD = 16

# Files are sorted by hash bucket and use small pages, so Parquet's page index can locate a bucket's rows.
_NUM_BUCKETS = 2**20
_PAGE_ROWS = 2_000

# Above this many buckets, predicate pushdown skips too few pages to be worthwhile.
_MAX_PUSHDOWN_BUCKETS = 5_000


class _Segment(NamedTuple):
    """A version directory and the ID of the last batch it contains."""

    name: str
    batch: int


class BatchTable:
    """A versioned table in which each batch adds one version containing only that batch's rows.

    With a `key`, rows are upserted; without one, they are appended. Rows can be looked up by the `found_by`
    columns, which default to the key, without a full scan. Writes are idempotent per batch, and each batch
    reads the snapshot that preceded it, so a batch that updates several tables can be retried after an
    interruption at any point.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        found_by: Sequence[str] | None = None,
        compact_after: int = COMPACTION_THRESHOLD,
    ) -> None:
        if compact_after < 2:
            raise ValueError("compaction merges at least two batches")
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.found_by = list(key if found_by is None else found_by)
        self.compact_after = compact_after
        self._schema = StructType.fromDDL(schema)
        self._stored_schema = f"{schema}, _bucket int, _batch bigint, _removed boolean"

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or those `before` a batch. If given, semi-join with `among` on `found_by`."""
        segments = self._parts(before)
        if not segments:
            return self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in self._schema)
            )
        return (
            self._latest_rows(segments, among)
            .filter("NOT _removed")
            .select(*self._schema.names)
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch has already been committed."""
        latest = get_latest_version(self.spark, self.path)
        return latest is not None and latest.notes["batch"] >= batch_id

    def write(
        self, rows: DataFrame, batch_id: int, removed: Column | None = None
    ) -> None:
        """Write a batch's rows. Rows where `removed` is true become tombstones that delete their key."""
        if self.has_batch(batch_id):
            return
        typed_df = rows.select(
            *(col(field.name).cast(field.dataType) for field in self._schema),
            self._bucket().alias("_bucket"),
            lit(batch_id).cast("bigint").alias("_batch"),
            (lit(False) if removed is None else removed).alias("_removed"),
        )
        segments = self._add_part(typed_df, batch_id, self._parts(before=None))
        if batch_id > 0 and batch_id % self.compact_after == 0:
            self._compact(segments, batch_id)

    def merged(self, deltas: DataFrame, batch_id: int) -> DataFrame:
        """Return updated rows for the keys in `deltas`, adding the deltas to each column's stored value.

        This suits tables with a bounded number of keys. State that grows with the input belongs in the state store.
        """
        stored_df = self.read(before=batch_id, among=deltas)
        sum_exprs = [
            F.sum(name).alias(name) for name in stored_df.drop(*self.key).columns
        ]
        return stored_df.unionByName(deltas).groupBy(*self.key).agg(*sum_exprs)

    def _bucket(self) -> Column:
        columns = (
            col(name).cast(self._schema[name].dataType) for name in self.found_by
        )
        return pmod(xxhash64(lit(0), *columns), _NUM_BUCKETS).cast("int")

    def _latest_rows(
        self, segments: list[_Segment], among: DataFrame | None = None
    ) -> DataFrame:
        rows = self.spark.read.schema(self._stored_schema).parquet(
            *(f"{self.path}/{seg.name}" for seg in segments)
        )
        if among is not None:
            buckets = (
                among.select(self._bucket())
                .distinct()
                .limit(_MAX_PUSHDOWN_BUCKETS + 1)
                .collect()
            )
            if len(buckets) <= _MAX_PUSHDOWN_BUCKETS:
                rows = rows.filter(
                    f"_bucket IN ({', '.join(str(bucket) for (bucket,) in buckets) or -1})"
                )
            rows = lookup_join(
                rows, among.select(*self.found_by).distinct(), self.found_by, "semi"
            )
        return (
            top_k(rows, self.key, [desc("_batch")], 1).drop("rank")
            if self.key and len(segments) > 1
            else rows
        )

    def _compact(self, segments: list[_Segment], batch_id: int) -> None:
        """Compact the last n batches, where n is the highest power of `compact_after` that divides `batch_id`."""
        num_batches = self.compact_after
        while batch_id % (num_batches * self.compact_after) == 0:
            num_batches *= self.compact_after
        older_segments = (
            [seg for seg in segments if seg.batch <= batch_id - num_batches]
            if num_batches < batch_id
            else []
        )
        rows = self._latest_rows(segments[len(older_segments) :])
        # Tombstones must be retained while an older segment may still contain their keys.
        rows = rows if older_segments else rows.filter("NOT _removed")
        self._add_part(
            rows.repartitionByRange("_bucket", xxhash64(*self._schema.names)),
            batch_id,
            older_segments,
        )

    def _add_part(
        self, rows: DataFrame, batch_id: int, older_segments: list[_Segment]
    ) -> list[_Segment]:
        """Write and commit a segment. Its marker lists all of the table's segments, so a read needs only one marker."""
        draft = Version(next_version_path(self.spark, self.path), rows.schema, notes={})
        sorted_df = rows.sortWithinPartitions("_bucket") if self.found_by else rows
        sorted_df.write.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(
            draft.path
        )
        segments = [*older_segments, _Segment(posixpath.basename(draft.path), batch_id)]
        publish(
            self.spark,
            draft,
            {
                "batch": batch_id,
                "whole": batch_id > 0 and not older_segments,
                "parts": segments,
            },
        )
        return segments

    def _parts(self, before: int | None) -> list[_Segment]:
        prior_versions = (
            v
            for v in versions(self.spark, self.path)
            if before is None or v.notes["batch"] < before
        )
        latest = next(prior_versions, None)
        return [_Segment(*seg) for seg in latest.notes["parts"]] if latest else []
