import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, get, lit

from tastegrid.llm import queries
from tastegrid.llm.mixing import SourceMix, assign_cyclic_weights
from tastegrid.llm.pivotal import pivotal_sample
from tastegrid.scale import running
from tastegrid.scale.scratch import materialize
from tests.building import table
from tests.comparing import rows, run_sql, to_pandas
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    with_conflicting_columns,
)
from tests.observing import executed_plans

SOURCED = f"{DOCUMENTS_SCHEMA}, source string"
WEIGHTS = "source string, weight double"


def reference_targets(sizes):
    """Allocate 150% of total size by cyclic weights 5, 2, 1, cap each source at 2x and redistribute the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, excess = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values())
    while excess > 1e-9:
        active = {
            source: weight
            for source, weight in weights.items()
            if targets[source] < 2 * sizes[source]
        }
        quotas = {
            source: targets[source] + excess * weight / sum(active.values())
            for source, weight in active.items()
        }
        targets |= {
            source: min(quota, 2 * sizes[source]) for source, quota in quotas.items()
        }
        excess = sum(quota - targets[source] for source, quota in quotas.items())
    return targets


def assert_valid_mix_plan(plan_df, corpus):
    sizes = Counter()
    for _, text, source in corpus:
        sizes[source] += len((text or "").encode().split())
    actual = rows(
        plan_df, "doc_id", "size", "source", "source_size", "target", "copies"
    )
    assert [row[:3] for row in actual] == sort_rows(
        (i, len((text or "").encode().split()), s) for i, text, s in corpus
    )
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in actual if row[2] == source]
        _, size, _, source_size, targets, copies = map(
            np.array, zip(*source_rows, strict=True)
        )
        assert set(source_size) == {sizes[source]} and targets == pytest.approx(target)
        assert abs(size @ copies - target) <= size.max() / 2 + 1e-6
        assert (
            abs(copies - target / max(sizes[source], 1))[size > 0] < 1
        ).all() and not copies[size == 0].any()


@pytest.fixture(scope="module")
def corpus():
    rng = np.random.default_rng(22)
    sources = rng.choice(["hot"] * 8 + ["a", "B", "é", "z", "z", None], 1500)
    records = [
        (doc_id, "word " * int(rng.pareto(2) * 50), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *records,
        *((*row, "odd") for row in EDGE_CASE_DOCUMENTS),
        (8000, "", "wordless"),
        *[(None, "a copy", "hot")] * 500,
    ]


def make_source_mix(df, **options):
    return SourceMix(
        df, assign_cyclic_weights(df, queries.SOURCE_WEIGHTS), 1.5, 2, **options
    )


def test_pivotal_sample_preserves_inclusion_probability_regardless_of_size(spark):
    sizes = [1, 30, 2, 7, 1, 30] * 10
    probabilities = [0.9, 0.1, 0.5, 0.25, 0.05, 0.7] * 10
    units_df = spark.range(2000 * 60).selectExpr(
        "id div 60 AS group", "id % 60 AS rank"
    )
    index = col("rank").cast("int")
    units_df = units_df.withColumns(
        {"size": get(lit(sizes), index), "chance": get(lit(probabilities), index)}
    )
    sample_pdf = to_pandas(pivotal_sample(units_df, seed=0, fan_in=4))
    assert np.bincount(sample_pdf["rank"] % 6) / 20_000 == pytest.approx(
        probabilities[:6], abs=0.02
    )
    totals = np.bincount(sample_pdf.group, np.take(sizes, sample_pdf["rank"]))
    assert abs(totals - np.dot(sizes, probabilities)).max() <= 15


def test_plan_meets_source_targets_and_is_deterministic(spark, corpus):
    df = with_conflicting_columns(table(spark, SOURCED, corpus))
    plan_df = make_source_mix(df, fan_in=16).plan()
    assert_valid_mix_plan(plan_df, corpus)
    assert rows(plan_df) == rows(make_source_mix(df.repartition(7), fan_in=16).plan())
    assert rows(plan_df) != rows(make_source_mix(df, fan_in=16, seed=1).plan())


def test_mix_replicates_full_rows_as_planned(spark, corpus, as_if_huge):
    corpus = [*corpus, (None, "as many words and no id either", "odd")]
    df = with_conflicting_columns(table(spark, SOURCED, corpus)).withColumn(
        "copy", lit("replaced")
    )
    mix = SourceMix(
        df,
        table(spark, WEIGHTS, [("odd", 1.0), ("a", 0.0), ("B", None), ("absent", 9.0)]),
        9,
        3,
    )
    assert rows(
        mix.targets().where("target > 0").selectExpr("source", "target / source_size")
    ) == [("odd", 3.0)]
    mixed_df = mix.rows()
    assert sorted(mixed_df.columns) == sorted(df.columns)
    expected = [
        (*row[:2], copy)
        for row in corpus
        if row[2] == "odd" and (row[1] or "").strip()
        for copy in range(3)
    ]
    assert rows(mixed_df, "doc_id", "text", "copy") == sort_rows(expected)


def test_pooling_samples_single_document_sources_and_meets_total_target(spark):
    columns = (
        "id AS doc_id",
        "repeat('word ', int(id % 3) + 1) AS text",
        "nullif(string(id), '7') AS source",
    )
    docs_df = spark.range(6000).selectExpr(*columns)
    weights_df = docs_df.selectExpr("source", "doc_id % 3 + 1D AS weight")
    plan_pdf = to_pandas(SourceMix(docs_df, weights_df, scale=0.3, pooled=True).plan())
    assert (
        set(plan_pdf.copies) == {0, 1}
        and abs(plan_pdf["size"] @ plan_pdf.copies - 0.3 * 12_000) <= 1.5
    )
    assert plan_pdf.groupby("size").copies.mean().tolist() == pytest.approx(
        [0.3] * 3, abs=0.04
    )


def test_ranking_duplicate_rows_avoids_partition_skew(
    spark, fixed_partitions, monkeypatch
):
    materialized = []
    monkeypatch.setattr(
        running,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    duplicates_df = spark.range(4000).selectExpr(
        "bigint(NULL) AS doc_id", "'two words' AS text", "'only' AS source"
    )
    plan_df = SourceMix(
        duplicates_df, table(spark, WEIGHTS, [("only", 1.0)]), scale=1.25
    ).plan()
    assert rows(plan_df.groupBy("copies").count()) == [(1, 3000), (2, 1000)]
    assert (
        max(count for _, count in rows(materialized[-1].groupBy("_range").count()))
        < 1000
    )


def test_non_finite_weights_do_not_affect_other_targets(spark):
    weights = [("a", 1.0), ("b", float("nan")), ("c", float("inf"))]
    df = table(spark, SOURCED, [(1, "two words", source) for source, _ in weights])
    targets_df = SourceMix(df, table(spark, WEIGHTS, weights)).targets()
    assert rows(targets_df, "source", "target") == [("a", 6.0), ("b", 0.0), ("c", 0.0)]


def test_empty_input_returns_empty_plan(spark):
    assert make_source_mix(table(spark, SOURCED, [])).plan().isEmpty()


def test_sample_documents_are_mixed_without_python_udfs(spark, tiny_dir):
    sample = run_sql("SELECT doc_id, text, source FROM documents", tiny_dir)
    corpus = [tuple(row.values()) for row in sample.to_pylist()]
    with executed_plans(spark) as plans:
        assert_valid_mix_plan(queries.source_mix(spark, tiny_dir), corpus)
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", plans.text)
