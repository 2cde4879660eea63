"""Merge-on-read upserts and deletes for stored tables, with cost proportional to the change, not the table.

A merge leaves the files of earlier versions untouched. It writes a patch: the new rows, and the keys whose earlier
rows are superseded. Readers drop those rows with an anti join that never shuffles the table, because either the keys
are few enough to broadcast or the table is bucketed by key.

Patches that grow too large are compacted. The files that contain their keys are rewritten, and all others are
reused. If a large key set forces most files to be rewritten, the table is bucketed, so that this cost is paid
only once.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_extract, xxhash64

from tastegrid.scale.joins import estimated_bytes, fits_broadcast, lookup_join
from tastegrid.scale.scratch import materialize, materialize_with_count
from tastegrid.sources import files
from tastegrid.sources.buckets import get_session_bucket_count
from tastegrid.sources.tables import (
    PATCHED_KEYS,
    VERSION_PATTERN,
    Version,
    write_draft_at,
    write_bucketed_draft,
    next_version_path,
)

# Patches are compacted once their total size exceeds this fraction of the bottom layer's size.
_MAX_PATCH_FRACTION = 1 / 4


def draft_merge(
    base: Version, changed: DataFrame, rows: DataFrame, path: str | None = None
) -> Version:
    """Write a draft of `base` in which `rows` replace all existing rows for the `changed` keys.

    `changed` has a single column, the merge key, and must include every key in `rows`. New columns are null in
    existing rows. The draft is written to `path`, which defaults to the table's next version.
    """
    spark, (key,) = rows.sparkSession, changed.columns
    if base.patched_key not in (None, key):
        raise ValueError(
            f"{base.table} was last merged by {base.patched_key}, not by {key}"
        )
    changed, change_count = materialize_with_count(_cast_to_base_schema(base, changed))
    planner = _MergePlanner(
        base,
        changed,
        materialize(_cast_to_base_schema(base, rows)),
        path or next_version_path(spark, base.table),
    )
    return (
        planner.draft()
        if change_count
        else replace(planner.draft(), same_as=base.identity)
    )


def find_changed_keys(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the keys inserted, deleted or updated between two tables. Only keys and row hashes are shuffled."""
    union_df = old_df.unionByName(new_df, allowMissingColumns=True)
    row_hash = xxhash64(
        *(
            expr
            for name in union_df.columns
            for expr in (union_df[name].isNull(), union_df[name].cast("string"))
        )
    )
    is_changed = ((count("*") == 1) | (F.min("digest") != F.max("digest"))).alias(
        "differs"
    )
    return (
        union_df.select(key, row_hash.alias("digest"))
        .groupBy(key)
        .agg(is_changed)
        .filter("differs")
        .select(key)
    )


def read_version_diff(
    spark: SparkSession, old: Version, new: Version
) -> tuple[DataFrame, DataFrame]:
    """Return the old and new rows for all keys that may differ between two versions of a table.

    If `new` differs only by its latest patch, only that patch's keys are included. Otherwise all keys are.
    """
    shares_lower_layers = (
        new.bottom == old.bottom
        and list(new.carried) == old.patches[: len(new.carried)]
    )
    if not (new.patched_key and shares_lower_layers):
        return old.read(spark), new.read(spark)
    replaced_df = lookup_join(
        old.read(spark), new.patched_keys(spark, [new.name]), new.patched_key, "semi"
    )
    return replaced_df, new.scan(spark, [new.name])


class _MergePlanner:
    """Write strategies for one merge. `draft` picks the cheapest one that keeps reads efficient."""

    def __init__(
        self, base: Version, changed: DataFrame, rows: DataFrame, path: str
    ) -> None:
        self._spark, (self._key,) = rows.sparkSession, changed.columns
        self._base = base
        self._changed = changed
        self._path = path
        self._new_bytes = estimated_bytes(rows) + estimated_bytes(changed)
        self._rows = _union_by_name([base.scan(self._spark, []), rows])
        self._bottom_bytes = estimated_bytes(base.scan(self._spark, base.bottom))
        self._buckets = base.bucket_count(base.bottom, self._key)
        self._has_few_keys = fits_broadcast(self._keys_with(base.patches))

    def draft(self) -> Version:
        spark, base = self._spark, self._base
        if files.list_names(spark, base.path, "*=*"):
            # Rewrite a partitioned version in full, because its data files lack the partition columns.
            unchanged_df = lookup_join(
                base.read(spark), self._changed, self._key, "anti"
            )
            return write_draft_at(
                _union_by_name([self._rows, unchanged_df]), self._path
            )
        patch_bytes = {
            name: estimated_bytes(base.scan(spark, [name]))
            + estimated_bytes(base.patched_keys(spark, [name]))
            for name in base.patches
        }
        within_patch_limit = (
            sum(patch_bytes.values()) + self._new_bytes
            <= _MAX_PATCH_FRACTION * self._bottom_bytes
        )
        if within_patch_limit and (self._buckets or self._has_few_keys):
            return self._patch(patch_bytes)
        return self._fold_into_buckets() if self._buckets else self._fold_by_file()

    def _patch(self, patch_bytes: Mapping[str, int]) -> Version:
        """Write a new patch, compacting the latest patches into it unless they are more than twice its size.

        This keeps both the patch count and the number of times an unchanged row is rewritten logarithmic.
        """
        retained_patches = self._base.patches
        merged_bytes = self._new_bytes
        while (
            retained_patches and patch_bytes[retained_patches[-1]] <= 2 * merged_bytes
        ):
            merged_bytes += patch_bytes[retained_patches.pop()]
        patch_df = self._rows_from(layer=1 + len(retained_patches))
        keys_df = self._keys_with(self._base.patches[len(retained_patches) :])
        if fits_broadcast(keys_df):
            draft = write_draft_at(patch_df, self._path)
        else:
            num_buckets = math.ceil(self._buckets * merged_bytes / self._bottom_bytes)
            draft = write_bucketed_draft(
                patch_df.repartition(num_buckets, self._key),
                self._path,
                self._key,
                num_buckets,
            )
        keys_df.distinct().write.parquet(f"{self._path}/{PATCHED_KEYS}")
        reused = self._base.bottom
        bucket_specs = {
            name: spec
            for name, spec in self._base.bucketed.items()
            if name in (*reused, *retained_patches)
        }
        return replace(
            draft,
            reused=reused,
            patched_key=self._key,
            carried=retained_patches,
            bucketed=bucket_specs | draft.bucketed,
        )

    def _fold_by_file(self) -> Version:
        rewrite_dfs, reused_file_sizes = [self._rows], {}
        for paths, patches in self._base.layers:
            keys_df = self._keys_with(patches)
            affected_files, unaffected_file_sizes = _split_affected_files(
                self._base, paths, keys_df
            )
            rewrite_dfs.append(self._base.scan_without(affected_files, keys_df))
            reused_file_sizes |= unaffected_file_sizes
        if (
            not self._has_few_keys
            and 2 * sum(reused_file_sizes.values()) < self._bottom_bytes
        ):
            return self._fold_into_buckets()
        return replace(
            write_draft_at(_union_by_name(rewrite_dfs), self._path),
            reused=list(reused_file_sizes),
        )

    def _fold_into_buckets(self) -> Version:
        """Compact all rows into a bucketed version. Rows already in the correct buckets are not shuffled."""
        base = self._base
        num_buckets = max(self._buckets, get_session_bucket_count(self._spark))
        if num_buckets == self._buckets:
            bucketed_df = base.buckets_without(
                *base.bottom, self._keys_with(base.patches)
            )
            merged_df = _union_by_name(
                [
                    self._rows_from(layer=1).repartition(num_buckets, self._key),
                    bucketed_df,
                ]
            )
        else:
            merged_df = self._rows_from(layer=0).repartition(num_buckets, self._key)
        return write_bucketed_draft(merged_df, self._path, self._key, num_buckets)

    def _rows_from(self, layer: int) -> DataFrame:
        """Return the new rows plus the base version's live rows from `layer` upwards."""
        layers = self._base.layers[layer:]
        return _union_by_name(
            [
                self._rows,
                *(
                    self._base.scan_without(paths, self._keys_with(patches))
                    for paths, patches in layers
                ),
            ]
        )

    def _keys_with(self, patches: Sequence[str]) -> DataFrame:
        """Return the union of the changed keys and the keys of the given earlier patches."""
        return (
            self._changed.union(self._base.patched_keys(self._spark, patches))
            if patches
            else self._changed
        )


def _cast_to_base_schema(base: Version, rows: DataFrame) -> DataFrame:
    common_fields = [
        field for field in base.schema.toNullable() if field.name in rows.columns
    ]
    return rows.withColumns(
        {field.name: rows[field.name].cast(field.dataType) for field in common_fields}
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _split_affected_files(
    base: Version, paths: Sequence[str], keys_df: DataFrame
) -> tuple[list[str], dict[str, int]]:
    """Return the files that contain a key in `keys_df`, and a mapping of the other files to their size in bytes.

    Only the key column is read.
    """
    (key,) = keys_df.columns
    if not paths:
        return [], {}
    metadata_cols = col("_metadata.file_path").alias("_file"), col(
        "_metadata.file_size"
    ).alias("_bytes")
    stored_keys_df = base.scan(keys_df.sparkSession, paths).select(key, *metadata_cols)
    file_stats = sorted(
        lookup_join(
            stored_keys_df, keys_df.withColumn("_changed", lit(True)), key, "left"
        )
        .groupBy("_file", "_bytes")
        .agg(count("_changed").alias("changes"))
        .select(
            regexp_extract("_file", f".*/({VERSION_PATTERN}/.*)", 1),
            "_bytes",
            "changes",
        )
        .collect()
    )
    affected_files = [name for name, _, change_count in file_stats if change_count]
    return affected_files, {
        name: size for name, size, change_count in file_stats if not change_count
    }
