from itertools import combinations

import numpy as np
import pytest

from tastegrid.llm import queries, queries_sql
from tastegrid.llm.near_duplicates import JaccardJoin
from tastegrid.llm.prefix_filter import (
    Cell,
    choose_min_matches,
    candidate_pair_mask,
    slack,
)
from tests.comparing import assert_matches_sql, rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, edited, sort_rows, prose
from tests.observing import executed_plans


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    } - {()}


@pytest.fixture(scope="module")
def corpus():
    """Build a near-duplicate cluster with outliers, a chain, threshold pairs, a shared passage and edge cases."""
    rng = np.random.default_rng(10)
    base = prose(rng, 120)
    passage = prose(rng, 60)
    words = prose(rng, 400).split()
    texts = [edited(rng, base, rng.integers(0, 5)) for _ in range(80)]
    texts += [" ".join(words[start : start + 104]) for start in range(0, 100, 10)]
    texts += [
        " ".join(words[start:stop])
        for start, stop in [(250, 304), (250, 294), (320, 374), (320, 363)]
    ]
    texts += [f"{passage} {prose(rng, rng.integers(1, 40))}" for _ in range(40)]
    return [
        *zip(rng.permutation(len(texts)).tolist(), texts, strict=True),
        *EDGE_CASE_DOCUMENTS,
    ]


@pytest.fixture(scope="module")
def true_links(corpus):
    sets = [shingles(text) for _, text in corpus]
    pairs = combinations(range(len(corpus)), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]


@pytest.fixture(scope="module")
def true_components(corpus, true_links):
    labels = [doc_id for doc_id, _ in corpus]
    while any(labels[a] != labels[b] for a, b in true_links):
        for a, b in true_links:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.fixture(scope="module")
def join(spark, corpus):
    """Build a join with small cells so that the near-duplicate cluster spans many of them."""
    return JaccardJoin(documents(spark, corpus), cell_weight=3_000)


def test_prefix_extends_over_rare_shingles_and_stops_at_frequent_shingles():
    assert choose_min_matches(np.array([1] * 21 + [10**6] * 79), 80) == 1
    assert choose_min_matches(np.array([1] * 25 + [10**6] * 75), 80) == 5
    assert choose_min_matches(np.ones(100, int), 80) > 5
    assert choose_min_matches(np.ones(1, int), 80) == 1


def test_links_match_brute_force(join, corpus, true_links):
    min_id_by_key = dict(reversed(rows(join.members, "text_key", "doc_id")))
    text_by_id = dict(corpus)
    actual = [
        frozenset(text_by_id[min_id_by_key[key]] for key in pair)
        for pair in rows(join.links())
    ]
    expected = {
        frozenset((corpus[a][1], corpus[b][1]))
        for a, b in true_links
        if corpus[a][1] != corpus[b][1]
    }
    assert set(actual) == expected and len(actual) == len(expected)


def test_components_match_brute_force(join, corpus, true_components):
    expected = [
        (row[0], len(shingles(row[1])), label)
        for row, label in zip(corpus, true_components, strict=True)
    ]
    assert rows(join.components()) == sort_rows(expected)


def test_deduplicates_each_component_without_broadcasts(
    spark, join, corpus, true_components, as_if_huge
):
    deduplicated_df = join.one_of_each_class()
    expected = {
        row
        for row, label in zip(corpus, true_components, strict=True)
        if row[0] == label
    }
    assert deduplicated_df.columns == documents(spark, []).columns
    assert rows(deduplicated_df, "doc_id", "text") == sort_rows(expected)


def test_large_cluster_is_not_replicated_per_overlapping_small_group(spark):
    rng = np.random.default_rng(16)
    base = prose(rng, 150)
    suffixes = [prose(rng, 6) for _ in range(100)]
    cluster_texts = [f"{base} {suffix}" for suffix in suffixes]
    paired_texts = [f"{suffix}{space}" for suffix in suffixes for space in ("", " ")]
    join = JaccardJoin(
        documents(spark, list(enumerate([*cluster_texts, *paired_texts])))
    )
    with executed_plans(spark) as plans:
        actual = rows(join.components(), "doc_id", "component_id")
    assert actual == [
        (doc_id, 0 if doc_id < 100 else doc_id - doc_id % 2) for doc_id in range(300)
    ]
    assert len(actual) <= plans.most_rows("Generate", "sequence") <= 2 * len(actual)


def make_templated_documents(spark, count, suffix_length_sql):
    """Build documents from a shared 260-word template plus `suffix_length_sql` (a SQL expression) unique words."""
    template = prose(np.random.default_rng(17), 260)
    suffix_sql = f"array_join(transform(sequence(1, {suffix_length_sql}), word -> id || 'w' || word), ' ')"
    return spark.range(count).selectExpr(
        "id AS doc_id", f"'{template} ' || {suffix_sql} AS text"
    )


def test_unlinked_templated_documents_get_no_cell_assignments(spark):
    join = JaccardJoin(make_templated_documents(spark, 16_000, "44"))
    with executed_plans(spark) as plans:
        assert rows(join.components()) == [
            (doc_id, 300, doc_id) for doc_id in range(16_000)
        ]
    assert plans.most_rows("Generate", "sequence(first") == 0


def test_variable_length_templated_documents_average_under_one_cell_assignment(spark):
    join = JaccardJoin(
        make_templated_documents(spark, 4_000, "1 + id % 100"), cell_weight=20_000
    )
    with executed_plans(spark) as plans:
        actual = rows(join.components(), "doc_id", "component_id")
    # Two documents are near duplicates if their unique suffixes total at most 64 words.
    assert actual == [
        (doc_id, 0 if doc_id % 100 < 63 else doc_id) for doc_id in range(4_000)
    ]
    assert plans.most_rows("Generate", "sequence(first") < len(actual)


def test_longer_prefix_prunes_more_candidates_without_false_negatives():
    rng = np.random.default_rng(18)
    sets = [np.flatnonzero(rng.random(120) < rng.uniform(0.7, 0.95)) for _ in range(60)]
    expected = np.array(
        [
            [
                100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
                for b in sets
            ]
            for a in sets
        ]
    )
    counts = []
    for min_matches in (1, 10, 40, 120):
        prefixes = [
            shingles[: slack(len(shingles), 80) + min_matches] for shingles in sets
        ]
        sizes, lengths = (
            np.array(list(map(len, arrays))) for arrays in (sets, prefixes)
        )
        cell = Cell(np.arange(len(sets)), sizes, lengths, np.concatenate(prefixes))
        candidates = candidate_pair_mask(cell, cell, 80, same_cell=False)
        assert candidates[expected].all()
        counts.append(candidates.sum())
    assert counts[0] > counts[1] > counts[2] > counts[3] == expected.sum()


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin(documents(spark, [])).components().isEmpty()


def test_near_duplicate_classes_match_sql_on_sample_documents(spark, tiny_dir):
    assert_matches_sql(
        queries.near_duplicate_classes(spark, tiny_dir),
        queries_sql.NEAR_DUPLICATE_CLASSES,
        tiny_dir,
    )
