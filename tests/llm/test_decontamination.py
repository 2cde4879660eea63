import re

import numpy as np
import pytest

from tastegrid.llm import queries, queries_sql
from tastegrid.llm.decontamination import BenchmarkIndex
from tests.building import table
from tests.comparing import assert_matches_sql, rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    edited,
    sort_rows,
    prose,
    with_conflicting_columns,
)
from tests.observing import executed_plans

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(text):
    words = split_words(text)
    return {
        " ".join(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    } - {""}


def test_contamination_matches_brute_force_across_item_sizes(spark):
    rng = np.random.default_rng(11)
    boilerplate = "which of the following is true of"
    texts = [prose(rng, size) for size in (5, 6, 9, 14, 30, 54, 120, 400)]
    texts += [f"{boilerplate} {prose(rng, 20)}" for _ in range(5)]
    texts += [prose(rng, size) for size in (1, 2, 3, 4)]
    items = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[4]),
        (90, None),
        (91, "?!"),
        (92, "two words"),
    ]

    passages = [boilerplate, "two words", texts[4].upper().replace(" ", ",\n")]
    passages += [
        edited(rng, text, num_edits) for text in texts for num_edits in (0, 1, 2, 4)
    ]
    passages += [" ".join(texts[5].split()[:num_words]) for num_words in (43, 44)]
    corpus = [
        *enumerate(
            f"{prose(rng, 300)} {passage} {prose(rng, 5)}" for passage in passages
        ),
        *EDGE_CASE_DOCUMENTS,
    ]
    corpus += [
        (None, f"{prose(rng, 30_000)} {texts[0]}. {texts[3]}"),
        (9007, texts[2]),
        (9007, texts[2]),
    ]

    expected, contaminated = [], set()
    for row in set(corpus):
        normalized_text = f" {' '.join(split_words(row[1]))} "
        for item_id, item in set(items):
            overlap = sum(
                f" {shingle} " in normalized_text for shingle in shingles(item)
            )
            if overlap and 100 * overlap >= 80 * len(shingles(item)):
                expected.append(
                    (row[0], item_id, overlap, overlap / len(shingles(item)))
                )
                contaminated.add(row)

    index = BenchmarkIndex(with_conflicting_columns(table(spark, ITEMS_SCHEMA, items)))
    df = documents(spark, corpus)
    assert (
        rows(index.matches(df)) == sort_rows(expected) and (1, 92, 1, 1.0) in expected
    )
    assert index.matches(df.limit(0)).isEmpty()
    clean_df = index.drop_contaminated(df)
    assert clean_df.columns == df.columns
    assert rows(clean_df, "doc_id", "text") == sort_rows(
        row for row in corpus if row not in contaminated
    )


def test_each_partition_filters_hashes_by_its_own_ceiling(spark):
    rng = np.random.default_rng(19)
    index = BenchmarkIndex(
        table(spark, ITEMS_SCHEMA, [(0, prose(rng, 6)), (1, prose(rng, 1_000))])
    )
    short_fraction, long_fraction = (
        (partition.ceiling + 2**63) / 2**64 for partition in sorted(index.partitions)
    )
    with executed_plans(spark) as plans:
        assert not index.matches(documents(spark, [(0, prose(rng, 20_000))])).collect()
    assert long_fraction < 0.25 < short_fraction
    assert plans.most_rows("Filter", "ceiling") / 20_000 == pytest.approx(
        short_fraction + long_fraction, abs=0.02
    )


def test_empty_benchmark_keeps_all_documents(spark):
    clean_df = BenchmarkIndex(table(spark, ITEMS_SCHEMA, [])).drop_contaminated(
        documents(spark, EDGE_CASE_DOCUMENTS)
    )
    assert rows(clean_df, "doc_id", "text") == sort_rows(EDGE_CASE_DOCUMENTS)


def test_benchmark_leaks_match_sql_on_sample_documents(spark, tiny_dir):
    assert_matches_sql(
        queries.benchmark_leaks(spark, tiny_dir), queries_sql.BENCHMARK_LEAKS, tiny_dir
    )
