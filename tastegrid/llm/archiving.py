"""Write crawled pages as ZIP-packaged web archives (WACZ), deduplicating identical payloads."""

import hashlib
import json
import posixpath
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
)

from tastegrid.llm import storage, warc
from tastegrid.llm.frames import iter_rows
from tastegrid.scale.joins import lookup_join
from tastegrid.scale.scratch import materialize

_WARC_NAME = "data.warc.gz"


def write_packages(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_dedup_bytes: int = 100,
    package_bytes: int = 128 * 2**20,
    compression_level: int = 1,
) -> DataFrame:
    """Write a WARC record for each row of `page_id`, `url` and `html`, and return the `package` paths.

    Identical payloads of at least `min_dedup_bytes` are deduplicated: the page with the smallest id gets a
    response record, and the others get revisit records that reference it. Null ids sort last, and the URL breaks
    ties. Null HTML is an empty payload. Duplicate rows produce identical records. Other columns are ignored, and
    empty input produces no packages. A page is never split across packages, even if it exceeds `package_bytes`.
    """
    spark = pages_df.sparkSession
    uri, captured_at = storage.create_output_folder(spark, output_dir), (
        captured_at or datetime.now(UTC)
    ).astimezone(UTC)
    captures_df = pages_df.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    canonical_page = F.min(
        struct(isnull("page_id").alias("nameless"), "page_id", "url")
    )
    originals_df = (
        captures_df.filter(length("payload") >= min_dedup_bytes)
        .groupBy("digest")
        .agg(canonical_page.alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(batches)
        for first_row in rows:
            filename = storage.generate_unique_name(".wacz")
            _write_package(
                f"{uri}/{filename}",
                chain([first_row], rows),
                captured_at,
                package_bytes,
                compression_level,
            )
            yield pa.record_batch({"name": [filename]})

    manifest_df = lookup_join(
        captures_df, materialize(originals_df), "digest", "left"
    ).mapInArrow(write_partition, "name string")
    manifest_df.write.parquet(storage.manifest_path(output_dir))
    return list_written_packages(spark, output_dir)


def list_written_packages(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the manifest in `output_dir` and return the path of each `package` completed by `write_packages`."""
    prefix = lit(f"{storage.qualify_path(spark, output_dir)}/")
    return spark.read.parquet(storage.manifest_path(output_dir)).select(
        concat(prefix, "name").alias("package")
    )


def _build_capture_record(capture: dict, date: str) -> tuple[dict, bytes]:
    """Build the WARC header fields and content block for a page's response or revisit record."""
    record_id, original_id = (
        warc.record_id(page["page_id"], page["url"], capture["digest"], date)
        for page in (capture, capture["original"] or capture)
    )
    warc_headers = {
        "WARC-Type": "response" if record_id == original_id else "revisit",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": warc.target_uri(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    http_headers %= len(capture["payload"])
    if record_id == original_id:
        return warc_headers, http_headers + capture["payload"]
    revisit_headers = {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": warc.target_uri(capture["original"]["url"]),
        "WARC-Refers-To-Date": date,
    }
    return warc_headers | revisit_headers, http_headers


def _write_package(
    uri: str,
    captures: Iterator[dict],
    captured_at: datetime,
    target_bytes: int,
    compression_level: int,
) -> None:
    """Write captures until their records reach `target_bytes`. Only the index and page list are held in memory."""
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    timestamp = captured_at.strftime("%Y%m%d%H%M%S")
    index_lines = []
    page_lines = [
        json.dumps({"format": "json-pages-1.0", "id": "pages", "title": "All Pages"})
        + "\n"
    ]
    bytes_written, digest = 0, hashlib.sha256()
    with storage.create(uri) as file, zipfile.ZipFile(file, "w") as package:
        with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc_file:
            for capture in captures:
                headers, block = _build_capture_record(capture, date)
                record, target_uri = (
                    warc.compress_record(headers, block, compression_level),
                    headers["WARC-Target-URI"],
                )
                mime = (
                    "text/html"
                    if headers["WARC-Type"] == "response"
                    else "warc/revisit"
                )
                metadata = {
                    "mime": mime,
                    "status": 200,
                    "digest": headers["WARC-Payload-Digest"],
                }
                location = {
                    "filename": _WARC_NAME,
                    "offset": bytes_written,
                    "length": len(record),
                }
                index_lines.append(
                    warc.format_index_line(target_uri, timestamp, metadata | location)
                )
                page_lines.append(json.dumps({"url": target_uri, "ts": date}) + "\n")
                bytes_written += warc_file.write(record)
                digest.update(record)
                if bytes_written >= target_bytes:
                    break
        resources = [
            _build_resource_entry(
                f"archive/{_WARC_NAME}", digest.hexdigest(), bytes_written
            )
        ]
        for path, lines in (
            ("indexes/index.cdxj", sorted(index_lines)),
            ("pages/pages.jsonl", page_lines),
        ):
            content = "".join(lines).encode()
            package.writestr(path, content, zipfile.ZIP_DEFLATED, compression_level)
            resources.append(
                _build_resource_entry(
                    path, hashlib.sha256(content).hexdigest(), len(content)
                )
            )
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))


def _build_resource_entry(path: str, digest: str, size: int) -> dict:
    return {
        "name": posixpath.basename(path),
        "path": path,
        "hash": f"sha256:{digest}",
        "bytes": size,
    }
