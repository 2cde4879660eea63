"""Read ZIP-packaged web archives (WACZ) without extracting them.

A package stores its WARC files uncompressed under `archive/` and their record indexes under `indexes/`.
Each record is therefore a byte range in the package, starting at the member's data offset plus the indexed offset.
`locate_records` returns these ranges as a DataFrame that can be filtered or joined, and `read_records`
fetches the remaining records. Reads of a large package are split across many tasks.
"""

import posixpath
from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tastegrid.llm import storage, warc
from tastegrid.llm.frames import (
    ROW_BATCH_SIZE,
    join_lookup,
    iter_rows,
    get_shuffle_partitions,
)
from tastegrid.llm.zip_directory import (
    GZIP_WINDOW,
    STORED,
    BrokenArchiveError,
    inflate,
    read_directory,
)
from tastegrid.scale.joins import lookup_join
from tastegrid.scale.scratch import materialize

_WARC_FIELD_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "original_id": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(_WARC_FIELD_BY_COLUMN, pa.string())
    | {"page_id": pa.int64(), "payload": pa.binary()}
)
_RANGE_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "url": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")

# Each split of a package is read by one task, which coalesces adjacent records into size-bounded range requests.
_STRETCH_BYTES = 32 * 2**20
_REQUEST_BYTES = 2 * 2**20


def find_packages(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the WACZ files in a directory written by another tool, as a `package` column of paths."""
    files = spark.read.load(
        directory, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files.select(col("_metadata.file_path").alias("package"))


def locate_records(packages: DataFrame) -> DataFrame:
    """Return the `package`, `url`, `offset` and `length` of every indexed record. Corrupt packages raise an error."""

    def locate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = (
            byte_range
            for row in iter_rows(batches)
            for byte_range in _read_indexed_ranges(row["package"])
        )
        while batch := list(islice(ranges, ROW_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(batch, _RANGE_SCHEMA)

    repartitioned = (
        packages.select("package")
        .dropna()
        .repartition(get_shuffle_partitions(packages), "package")
    )
    return repartitioned.mapInArrow(locate_partition, from_arrow_schema(_RANGE_SCHEMA))


def read_records(ranges: DataFrame) -> DataFrame:
    """Read the records at `ranges`: `record_id`, `record_type`, `url`, `date`, `original_id`, `page_id` and `payload`.

    A revisit record has an empty payload and references the original record through `original_id`. Records are
    never truncated, so each must fit in a single row.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for package, rows in groupby(iter_rows(batches), lambda row: row["package"]):
            with storage.open_random_access(package) as file:
                for request in _coalesce_ranges(rows):
                    start = request[0].start
                    content = file.read_at(request[-1].stop - start, start)
                    raw_records = (
                        content[span.start - start : span.stop - start]
                        for span in request
                    )
                    yield pa.RecordBatch.from_pylist(
                        [_record_to_row(warc.parse_record(raw)) for raw in raw_records],
                        _RECORD_SCHEMA,
                    )

    return (
        ranges.select("package", "offset", "length")
        .repartition(
            get_shuffle_partitions(ranges),
            "package",
            expr(f"offset div {_STRETCH_BYTES}"),
        )
        .sortWithinPartitions("package", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's `columns` from its original record and set `refers_to` to the original's page id.

    These values are null if the original is not in `records`. To resolve only a column derived from the payload,
    compute it first and pass it in `columns`. An existing `refers_to` column is replaced. Empty input produces
    empty output.
    """
    records = materialize(records)
    is_revisit = col("record_type").eqNullSafe("revisit")
    referenced_ids = materialize(
        records.where(is_revisit)
        .select(col("original_id").alias("record_id"))
        .distinct()
    )
    originals = (
        lookup_join(records, referenced_ids, "record_id", "semi")
        .dropDuplicates(["record_id"])
        .select(
            col("record_id").alias("key"),
            struct("page_id", *columns).alias("refers_to"),
        )
    )
    revisits = join_lookup(
        records.where(is_revisit), col("original_id"), materialize(originals)
    ).withColumns(
        {name: col("refers_to")[name] for name in columns}
        | {"refers_to": col("refers_to.page_id")}
    )
    return (
        records.where(~is_revisit)
        .withColumn("refers_to", lit(None).cast("long"))
        .unionByName(revisits)
    )


def _read_indexed_ranges(package: str) -> Iterator[dict]:
    with storage.open_random_access(package) as file:
        members = read_directory(file)
        data_offsets = {
            name: member.data_at(file)
            for name, member in members.items()
            if name.startswith("archive/") and member.method == STORED
        }
        indexes = [
            name
            for name in members
            if name.startswith("indexes/") and name.endswith(_INDEX_SUFFIXES)
        ]
        if not indexes:
            raise BrokenArchiveError(f"{package} has no index")
        for index in indexes:
            chunks = members[index].chunks(file)
            for entry in warc.parse_index_entries(
                inflate(chunks, GZIP_WINDOW) if index.endswith(".gz") else chunks
            ):
                name = f"archive/{posixpath.basename(entry['filename'])}"
                offset, length = int(entry["offset"]), int(entry["length"])
                if (
                    name not in data_offsets
                    or not 0 <= offset < offset + length <= members[name].size
                ):
                    raise BrokenArchiveError(
                        f"{package} does not store {length} bytes at {offset} of {name} uncompressed"
                    )
                yield {
                    "package": package,
                    "url": entry.get("url"),
                    "offset": data_offsets[name] + offset,
                    "length": length,
                }


def _coalesce_ranges(rows: Iterator[dict]) -> Iterator[list[range]]:
    """Coalesce sorted byte ranges into contiguous groups, one per range request."""
    group: list[range] = []
    for row in rows:
        if group and (
            row["offset"] != group[-1].stop
            or group[-1].stop - group[0].start >= _REQUEST_BYTES
        ):
            yield group
            group = []
        group.append(range(row["offset"], row["offset"] + row["length"]))
    yield group


def _record_to_row(record: warc.Record) -> dict:
    page_id = record.fields.get("warc-page-id", "")
    row = {
        column: record.fields.get(field)
        for column, field in _WARC_FIELD_BY_COLUMN.items()
    }
    return row | {
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "payload": record.payload,
    }
