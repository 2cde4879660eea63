"""Tests for ZIP-packaged web archives. Pages are synthetic, and some packages are deliberately corrupted."""

import gzip
import http.client
import io
import json
import zipfile

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.llm import queries, queries_sql
from tastegrid.llm.archiving import write_packages
from tastegrid.llm.web_archives import (
    find_packages,
    locate_records,
    read_records,
    resolve_revisits,
)
from tastegrid.llm.zip_directory import BrokenArchiveError, read_directory
from tests.building import table
from tests.comparing import assert_matches_sql, rows
from tests.llm.corpus import sort_rows, prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def build_zip_archive(members, comment=b""):
    """Return ZIP archive bytes, storing members under `archive/` uncompressed and deflating the rest."""
    with io.BytesIO() as file:
        with zipfile.ZipFile(file, "w") as package:
            package.comment = comment
            for name, content in members.items():
                package.writestr(
                    name,
                    content,
                    zipfile.ZIP_STORED if "archive/" in name else zipfile.ZIP_DEFLATED,
                )
        return file.getvalue()


@pytest.mark.parametrize("zip64", [False, True])
def test_central_directory_locates_every_member(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    members = {
        "archive/ä.warc": b"stored bytes" * 9,
        "empty": b"",
        "large": b"squeezed " * 500_000,
    }
    content = build_zip_archive(
        members, comment=b"PK\x05\x06 also stands in this comment"
    )
    file = pa.BufferReader(content)
    assert (b"PK\x06\x06" in content) == zip64
    assert {
        name: b"".join(member.chunks(file))
        for name, member in read_directory(file).items()
    } == members


@pytest.mark.parametrize(
    "damage",
    [
        lambda z: b"",
        lambda z: z[:-5],
        lambda z: z[9:],
        lambda z: z.replace(b"some", b"none"),
    ],
)
def test_rejects_corrupt_package(damage):
    file = pa.BufferReader(damage(build_zip_archive({"archive/a": b"some bytes"})))
    with pytest.raises(BrokenArchiveError):
        list(read_directory(file)["archive/a"].chunks(file))


def test_reads_only_requested_record_from_third_party_package(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: a:wanted\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    locations = {
        "a:broken": ("one.warc", 0, 7),
        "a:wanted": ("two.warc", 7, len(record)),
    }
    index_lines = [
        f"{url} 20240101 {json.dumps({'url': url, 'filename': name, 'offset': str(offset), 'length': str(length)})}\n"
        for url, (name, offset, length) in locations.items()
    ]
    index = b"".join(gzip.compress(line.encode()) for line in index_lines)
    members = {
        "archive/one.warc": b"rubbish",
        "archive/two.warc": b"rubbish" + record,
        "indexes/index.cdx.gz": index,
    }
    (tmp_path / "a crawl.wacz").write_bytes(build_zip_archive(members))
    target_location = locate_records(find_packages(spark, str(tmp_path))).filter(
        "url = 'a:wanted'"
    )
    assert rows(read_records(target_location), "record_type", "url", "payload") == [
        ("resource", "a:wanted", b"hello")
    ]


def test_edge_case_pages_round_trip_with_full_payloads(spark, tmp_path):
    large_html = "é" * 50
    small_html = "x" * 99
    huge_html = prose(np.random.default_rng(14), 400_000)
    cases = [
        (7, "http://a.example/", large_html, "revisit", 3),
        (3, "http://b.example/\r\nWARC-Type: forged", large_html, "response", None),
        (3, "http://b.example/\r\nWARC-Type: forged", large_html, "response", None),
        (None, "http://c.example/", large_html, "revisit", 3),
        (1, None, small_html, "response", None),
        (2, "", small_html, "response", None),
        (-4, "no scheme", None, "response", None),
        (5, "http://d.example/ü", "\r\n\r\nWARC/1.1\r\n\r\n", "response", None),
        (6, "http://e.example/", huge_html, "response", None),
    ]
    pages = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [row[:3] for row in cases])
    )
    packages = write_packages(pages.coalesce(2), str(tmp_path), package_bytes=600)
    records = resolve_revisits(read_records(locate_records(packages)))
    expected = [
        (page_id, (html or "").encode(), *record) for page_id, _, html, *record in cases
    ]
    assert rows(records, "page_id", "payload", "record_type", "refers_to") == sort_rows(
        expected
    )

    assert packages.count() > 2
    for path in tmp_path.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )


def test_range_reads_match_sequential_scan(spark, tmp_path):
    rng = np.random.default_rng(23)
    texts = [prose(rng, size) for size in range(0, 60, 2)]
    pages = table(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://example.org/{n}", rng.choice(texts)) for n in range(200)],
    )
    actual = read_records(
        locate_records(write_packages(pages, str(tmp_path), package_bytes=3_000))
    )

    expected = []
    for path in tmp_path.glob("*.wacz"):
        with zipfile.ZipFile(path) as package, gzip.open(
            package.open("archive/data.warc.gz")
        ) as archive:
            while archive.readline():
                headers = http.client.parse_headers(archive)
                block, _ = archive.read(int(headers["Content-Length"])), archive.read(4)
                expected.append(
                    (
                        headers["WARC-Target-URI"],
                        headers["WARC-Type"],
                        block.partition(b"\r\n\r\n")[2],
                    )
                )
    assert (
        rows(actual, "url", "record_type", "payload") == sorted(expected)
        and len(expected) == 200
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    packages = write_packages(table(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert resolve_revisits(read_records(locate_records(packages))).isEmpty()


def test_sample_pages_round_trip_matches_sql(spark, tiny_dir):
    assert_matches_sql(
        queries.web_archive_round_trip(spark, tiny_dir),
        queries_sql.WEB_ARCHIVE_ROUND_TRIP,
        tiny_dir,
    )
