"""Versioned tables that can be overwritten safely.

A versioned table is a directory of numbered Parquet versions. A version is committed only once its marker file
exists, and the marker is written last. A job can therefore read a table while overwriting it, an interrupted
job leaves the previous version readable, and no committed version is ever deleted. A version written by
`merging` stores only the changes in its own directory, and references the earlier files that it reuses.
"""

import json
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import reduce
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from tastegrid.scale.joins import fits_broadcast
from tastegrid.sources import files
from tastegrid.sources.buckets import read_bucketed, write_bucketed
from tastegrid.sources.schemas import require_columns

COMMIT_MARKER = "_COMPLETE.json"
_VERSION_DIGITS = 8
VERSION_PATTERN = "v" + "[0-9]" * _VERSION_DIGITS

# Subdirectories of a version: the keys whose earlier rows are superseded, and the version of a second table that must
# be committed atomically with it. Data readers skip directories that start with an underscore.
PATCHED_KEYS = "_changes/keys"
LEDGER = "_changes/ledger"

# Custom metadata that a writer attaches to a version. Must be JSON-serializable.
VersionMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class Version:
    """A single table version and its commit metadata.

    It contains its own rows plus those of the `reused` files and directories. If `patched_key` is set, it is a
    patch applied on top of the `carried` patches from earlier versions: each patch lists the values of that column
    whose rows in lower layers are superseded. `bucketed` maps each bucketed directory to its key and bucket count.
    `same_as` is the identity of an earlier version with identical rows.
    """

    path: str
    schema: StructType
    notes: VersionMetadata
    completed_at: str | None = None
    reused: Sequence[str] = ()
    patched_key: str | None = None
    carried: Sequence[str] = ()
    bucketed: Mapping[str, tuple[str, int]] = field(default_factory=dict)
    same_as: str | None = None

    @property
    def table(self) -> str:
        return re.match(f"(.*)/{VERSION_PATTERN}", self.path)[1]

    @property
    def name(self) -> str:
        """The version's directory, relative to the table root."""
        return self.path.removeprefix(f"{self.table}/")

    @property
    def identity(self) -> str:
        """A content identifier that stays unique even if the table is dropped and rebuilt."""
        return self.same_as or f"{self.path}, completed {self.completed_at}"

    @property
    def is_whole(self) -> bool:
        """False for an incremental version that holds one micro-batch and depends on earlier versions."""
        return self.notes.get("whole", True)

    @property
    def bottom(self) -> list[str]:
        """The files and directories of the base layer, below all patches."""
        return list(self.reused) if self.patched_key else [self.name, *self.reused]

    @property
    def patches(self) -> list[str]:
        """The patch directories, oldest first."""
        return [*self.carried, self.name] if self.patched_key else []

    @property
    def layers(self) -> list[tuple[list[str], list[str]]]:
        """A (paths, later patches) pair for the base layer and then for each patch."""
        layer_paths = [self.bottom, *([name] for name in self.patches)]
        return [
            (names, self.patches[level:]) for level, names in enumerate(layer_paths)
        ]

    def read(self, spark: SparkSession) -> DataFrame:
        *lower_layers, (top_paths, _) = self.layers
        lower_dfs = (
            self.scan_without(names, self.patched_keys(spark, patches))
            for names, patches in lower_layers
        )
        return reduce(DataFrame.unionByName, lower_dfs, self.scan(spark, top_paths))

    def scan(self, spark: SparkSession, names: Sequence[str]) -> DataFrame:
        """Read all rows from the given files and directories of the table, using this version's schema."""
        df = spark.read.schema(self.schema).parquet(
            *(f"{self.table}/{name}" for name in names)
        )
        # Spark moves partition columns to the end.
        return df if df.columns == self.schema.names else df.select(*self.schema.names)

    def scan_without(self, names: Sequence[str], keys: DataFrame) -> DataFrame:
        """Scan `names` and anti-join `keys`. Rows shuffle only if neither a broadcast nor a bucketed join applies."""
        (key,), can_broadcast = keys.columns, fits_broadcast(keys)
        if not can_broadcast and self.bucket_count(names, key):
            return self.buckets_without(*names, keys)
        return self.scan(keys.sparkSession, names).join(
            broadcast(keys) if can_broadcast else keys, key, "anti"
        )

    def buckets_without(self, name: str, keys: DataFrame) -> DataFrame:
        """Read a directory as one partition per bucket and anti-join `keys`. A task holds only its bucket's keys."""
        df = read_bucketed(
            keys.sparkSession, f"{self.table}/{name}", self.schema, *self.bucketed[name]
        )
        return df.join(keys.hint("shuffle_hash"), keys.columns, "anti")

    def bucket_count(self, names: Sequence[str], key: str) -> int:
        """Return the number of buckets if `names` is a single directory bucketed by `key`, otherwise 0."""
        bucket_key, num_buckets = (
            self.bucketed.get(*names, (None, 0)) if len(names) == 1 else (None, 0)
        )
        return num_buckets if bucket_key == key else 0

    def patched_keys(self, spark: SparkSession, patches: Sequence[str]) -> DataFrame:
        """Read the keys of the given `patches`. A key appears once per patch that lists it."""
        reader = spark.read.schema(StructType([self.schema[self.patched_key]]))
        return reader.parquet(
            *(f"{self.table}/{name}/{PATCHED_KEYS}" for name in patches)
        )

    def ledger(self, spark: SparkSession) -> "Version | None":
        return load_version(spark, f"{self.path}/{LEDGER}")


# `write_draft`, or a variant that does extra processing while writing the DataFrame.
DraftWriter = Callable[[DataFrame, str], Version]


def _list_version_names(spark: SparkSession, table: str) -> list[str]:
    """List version directories, committed or not, newest first."""
    return sorted(files.list_names(spark, table, VERSION_PATTERN), reverse=True)


def next_version_path(spark: SparkSession, table: str) -> str:
    """Return the path for the next version. Directories left by interrupted writes are never reused."""
    names = _list_version_names(spark, table)
    number = int(names[0][1:]) + 1 if names else 1
    return f"{table}/v{number:0{_VERSION_DIGITS}d}"


def load_version(spark: SparkSession, path: str) -> Version | None:
    """Load the version at `path`, or return None if it is missing or uncommitted."""
    marker = files.read_text(spark, f"{path}/{COMMIT_MARKER}")
    if marker is None:
        return None
    content = json.loads(marker)
    return Version(path, StructType.fromJson(content.pop("schema")), **content)


def versions(spark: SparkSession, table: str) -> Iterator[Version]:
    """Iterate over the table's committed versions, newest first."""
    return filter(
        None,
        (
            load_version(spark, f"{table}/{name}")
            for name in _list_version_names(spark, table)
        ),
    )


def get_latest_version(spark: SparkSession, table: str) -> Version | None:
    """Return the latest committed version, or None if there is none."""
    return next(versions(spark, table), None)


def identity(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes whenever the content of a versioned table or of plain files changes."""
    version = get_latest_version(spark, path)
    return version.identity if version else files.fingerprint(spark, path)


def list_superseded_paths(spark: SparkSession, table: str, keep: int = 2) -> list[str]:
    """List the paths that the last `keep` snapshots do not reference, for the owner to archive or delete.

    Retain at least two while jobs are running or may restart: they may need the current or previous snapshot.
    """
    if keep < 1:
        raise ValueError("the current content must be kept")
    retained = list(
        islice(
            (version for version in versions(spark, table) if version.is_whole), keep
        )
    )
    if len(retained) < keep:
        return []
    ledgers = filter(None, (version.ledger(spark) for version in retained))
    referenced = {
        name
        for version in (*retained, *ledgers)
        for name in (*version.reused, *version.carried)
    }
    referenced_dirs = {
        posixpath.dirname(name) if name.endswith(".parquet") else name
        for name in referenced
    }

    def list_unreferenced_paths(name: str) -> list[str]:
        if referenced_dirs.isdisjoint([name, f"{name}/{LEDGER}"]):
            return [name]
        subdirs = [
            subdir for subdir in (name, f"{name}/{LEDGER}") if subdir not in referenced
        ]
        listings = (
            (subdir, files.list_names(spark, f"{table}/{subdir}", "*.parquet"))
            for subdir in subdirs
        )
        return sorted(
            {
                f"{subdir}/{file}"
                for subdir, file_names in listings
                for file in file_names
            }
            - referenced
        )

    older_names = [
        name
        for name in reversed(_list_version_names(spark, table))
        if name < retained[-1].name
    ]
    return [
        f"{table}/{path}"
        for name in older_names
        for path in list_unreferenced_paths(name)
    ]


def write_draft(
    frame: DataFrame, table: str, partition_by: Sequence[str] = ()
) -> Version:
    """Write the files of a new version. Readers do not see it until it is published."""
    return write_draft_at(
        frame, next_version_path(frame.sparkSession, table), partition_by
    )


def write_draft_at(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> Version:
    """Write a draft version to `path`."""
    frame.write.parquet(path, partitionBy=list(partition_by) or None)
    return Version(path, frame.schema, notes={})


def write_bucketed_draft(
    frame: DataFrame, path: str, key: str, num_buckets: int
) -> Version:
    """Write a draft bucketed by `key`, for merges of any size. Partition `frame` to match first, for fewer files."""
    write_bucketed(frame, path, key, num_buckets)
    draft = Version(path, frame.schema, notes={})
    return replace(draft, bucketed={draft.name: (key, num_buckets)})


def write_revised_draft(
    frame: DataFrame, table: str, revise: Callable[[DataFrame], DataFrame | None]
) -> Version:
    """Write a draft and pass its rows to `revise`. If that returns a DataFrame, write it as a replacement draft."""
    spark = frame.sparkSession
    initial_draft = write_draft(frame, table)
    revised_df = revise(initial_draft.read(spark))
    if revised_df is None:
        return initial_draft
    revised_draft = write_draft(revised_df, table)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, initial_draft.path)
    file_system.delete(hadoop_path, True)
    return revised_draft


def publish(
    spark: SparkSession, draft: Version, metadata: VersionMetadata | None = None
) -> Version:
    """Commit a draft by writing its marker, making it the table's current version."""
    version = replace(
        draft,
        notes={**draft.notes, **(metadata or {})},
        completed_at=str(datetime.now(UTC)),
    )
    marker = vars(version) | {"schema": version.schema.jsonValue()}
    del marker["path"]
    files.write_text(spark, f"{version.path}/{COMMIT_MARKER}", json.dumps(marker))
    return version


def write_version(
    frame: DataFrame, table: str, metadata: VersionMetadata | None = None
) -> Version:
    """Write and commit `frame` as the table's latest version."""
    return publish(frame.sparkSession, write_draft(frame, table), metadata)


def write_table(
    frame: DataFrame, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table with `frame` and return the data as read back from storage.

    `partition_by` enables partition pruning for readers that filter on those columns.
    """
    return publish(frame.sparkSession, write_draft(frame, table, partition_by)).read(
        frame.sparkSession
    )


def read_table(
    spark: SparkSession, path: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read a versioned table or plain Parquet files, and validate that the required columns exist."""
    version = get_latest_version(spark, path)
    if version is None and _list_version_names(spark, path):
        raise FileNotFoundError(
            f"{path} has no complete version; run the job that writes it again"
        )
    if version is not None and not version.is_whole:
        raise ValueError(f"{path} is kept by a streaming job; read it through that job")
    frame = version.read(spark) if version else spark.read.parquet(path)
    return require_columns(frame, required_columns, path)


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name` in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `name` from `data_dir`."""
    return read_table(spark, input_path(data_dir, name))


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables from `data_dir`, in the order of `names`."""
    return [read_input(spark, data_dir, name) for name in names]
