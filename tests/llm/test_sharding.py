import zlib
from collections import Counter
from itertools import groupby
from operator import itemgetter

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit, xxhash64

from tastegrid.llm import queries
from tastegrid.llm.sharding import assign_shards, write_shards
from tastegrid.scale.scratch import materialize
from tests.building import table
from tests.comparing import rows, run_sql, to_pandas
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    with_conflicting_columns,
)

SOURCED_DOCUMENTS_SCHEMA = f"{DOCUMENTS_SCHEMA}, source string"


def test_shards_are_stratified_by_source(spark, fixed_partitions):
    sizes = {"hot": 1200, "middling": 403, None: 90, "small": 10}
    sources = [*Counter(sizes).elements(), *(f"single{i}" for i in range(300))]
    df = table(
        spark,
        SOURCED_DOCUMENTS_SCHEMA,
        [(doc_id, "text", source) for doc_id, source in enumerate(sources)],
    )
    assignments = rows(assign_shards(df, 10), "shard", "slot", "source")
    for shard in range(10):
        slots, shard_sources = zip(
            *(row[1:] for row in assignments if row[0] == shard), strict=True
        )
        assert list(slots) in (list(range(200)), list(range(201)))
        assert all(
            abs(shard_sources.count(source) - size / 10) <= 1 + size / 150
            for source, size in sizes.items()
        )
        assert abs(shard_sources[:50].count("hot") - 30) <= 5


def test_assignments_match_range_partitioning_by_fractional_rank(spark):
    df = table(
        spark,
        "doc_id long, source string",
        [(doc_id, str(doc_id % 7 // 4)) for doc_id in range(103)],
    )
    fields = [
        part
        for name in ("source", *df.columns)
        for part in (lit(False), col(name).cast("string"))
    ]
    row_hash, source_hash, ranked = (
        xxhash64(lit("draw"), lit(0), *fields),
        xxhash64(lit(0), "source"),
        [],
    )
    for _, members in groupby(
        rows(df.select("source", row_hash, source_hash, "doc_id")), itemgetter(0)
    ):
        members = list(members)
        ranked += [
            ((rank + row[2] % 2**30 / 2**30) / len(members), row[3])
            for rank, row in enumerate(members)
        ]
    shards = [position * 10 // 103 for position in range(103)]
    expected = [
        (row[1], shards[i], i - shards.index(shards[i]))
        for i, row in enumerate(sorted(ranked))
    ]
    assert rows(assign_shards(df, 10), "doc_id", "shard", "slot") == sorted(expected)


def test_assignments_depend_on_seed_but_not_input_partitioning(spark):
    df = table(
        spark,
        SOURCED_DOCUMENTS_SCHEMA,
        [(doc_id, "text", str(doc_id % 3)) for doc_id in range(60)],
    )
    baseline = rows(assign_shards(df, 4))
    assert baseline == rows(assign_shards(df.repartition(5), 4))
    assert baseline != rows(assign_shards(df, 4, seed=1))


def test_edge_case_rows_are_assigned_and_written_in_slot_order(spark, tmp_path):
    df = with_conflicting_columns(
        table(
            spark,
            SOURCED_DOCUMENTS_SCHEMA,
            [(*row, None) for row in EDGE_CASE_DOCUMENTS],
        )
    )
    assigned_df = materialize(assign_shards(df, 5))
    assert sorted(assigned_df.columns) == sorted(df.columns)
    assert rows(assigned_df, "doc_id", "text") == sort_rows(EDGE_CASE_DOCUMENTS)

    write_shards(assigned_df, f"{tmp_path}/shards")
    for shard in range(5):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] in ([0, 1], [0, 1, 2])


def test_empty_input_returns_no_assignments(spark):
    assert assign_shards(table(spark, SOURCED_DOCUMENTS_SCHEMA, []), 3).isEmpty()


def test_sample_documents_split_into_forty_equal_shards(spark, tiny_dir):
    shards_pdf = to_pandas(queries.stratified_shards(spark, tiny_dir)).sort_values(
        "doc_id"
    )
    texts = [
        text.encode()
        for text in run_sql("FROM documents ORDER BY doc_id", tiny_dir)[
            "text"
        ].to_pylist()
    ]
    assert list(shards_pdf["size"]) == [len(text) + 16 for text in texts]
    assert list(shards_pdf.text_crc32) == list(map(zlib.crc32, texts))
    assert shards_pdf.shard.value_counts().to_dict() == dict.fromkeys(
        range(40), len(texts) // 40
    )
