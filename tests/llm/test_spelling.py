"""Tests for spelling variants. All words and misspellings are synthetic."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastegrid.llm.fm_index import VocabularyIndex
from tastegrid.llm.spelling import (
    SpellingVariants,
    normalize_spelling,
    extract_word_occurrences,
)
from tests.building import table
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    with_conflicting_columns,
)
from tests.llm.plain_spelling import find_similar_words, spelling_groups

WORD_STRATEGY = st.text("ab", min_size=1, max_size=7) | st.text(
    "a\x00é🍕", min_size=1, max_size=3
)


def make_word_occurrences(spark, counts):
    return with_conflicting_columns(
        table(spark, "word string", zip(Counter(counts).elements()))
    )


def find_candidate_pairs(words, **options):
    lengths = np.array(list(map(len, words)))
    midpoints = (lengths + 1) // 2
    windows = np.concatenate([0 * lengths, midpoints]), np.concatenate(
        [midpoints, lengths + 1]
    )
    pair_indices = VocabularyIndex(words, **options).near_pairs(
        np.tile(np.arange(len(words)), 2), *windows
    )
    return zip(*pair_indices, strict=True)


@pytest.mark.parametrize("long_stretch", [1, 3, 1024])
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(WORD_STRATEGY, min_size=1, unique=True))
def test_searching_both_word_halves_finds_each_similar_pair_once(long_stretch, words):
    pairs = find_candidate_pairs(words, long_stretch=long_stretch)
    expected = [
        [word, other]
        for word, others in find_similar_words(words).items()
        for other in others
        if word < other
    ]
    assert sorted(
        sorted([words[first], words[second]]) for first, second in pairs
    ) == sorted(expected)


def test_very_long_words_need_few_search_steps(monkeypatch):
    steps = []
    original_extend = VocabularyIndex._extend
    monkeypatch.setattr(
        VocabularyIndex,
        "_extend",
        lambda *args: steps.append(args[-1]) or original_extend(*args),
    )
    base = "".join(np.random.default_rng(23).choice(list("acgt"), 100_000))
    one_substitution = f"{base[:70_000]}x{base[70_001:]}"
    two_substitutions = f"y{base[1:20_000]}y{base[20_001:]}"
    words = [
        base,
        base[:9_000] + base[9_001:],
        one_substitution,
        two_substitutions,
        "a" * 100_000,
        "a" * 99_999,
    ]
    assert (
        sorted(map(sorted, find_candidate_pairs(words))) == [[0, 1], [0, 2], [4, 5]]
        and len(steps) < 50
    )


def test_canonical_forms_match_hand_computed_example_with_ties_and_chains(spark):
    counts = {
        "colour": 625,
        "colours": 125,
        "colourz": 25,
        "kolourz": 5,
        "flavor": 5,
        "flavour": 25,
        "flavors": 25,
    }
    counts |= {
        "letter": 24,
        "letters": 5,
        "etlters": 5,
        "color": 9999,
        "colouur": 4,
        None: 9,
        "": 9,
    }
    assert rows(SpellingVariants(make_word_occurrences(spark, counts)).groups()) == [
        ("colour", None, "colour", 625, 2, None),
        ("colours", "colour", "colour", 125, 2, 625),
        ("colourz", "colour", "colour", 25, 3, 625),
        ("etlters", None, "etlters", 5, 0, None),
        ("flavor", "flavors", "flavors", 5, 2, 25),
        ("flavors", None, "flavors", 25, 1, None),
        ("flavour", None, "flavour", 25, 1, None),
        ("kolourz", "colourz", "colour", 5, 1, 25),
        ("letter", None, "letter", 24, 1, None),
        ("letters", None, "letters", 5, 1, None),
    ]


@pytest.mark.parametrize("shard_letters", [300, 2**17])
def test_groups_match_brute_force_across_shard_sizes(spark, shard_letters):
    rng = np.random.default_rng(21)
    words = [
        "".join(rng.choice(list("abÉ🍕"), rng.integers(1, 8))) for _ in range(1500)
    ]
    words += [
        "ab" * 300,
        "ab" * 300 + "a",
        "b" + "ab" * 299,
        *("a" * length for length in range(40, 48)),
    ]
    counts = dict(
        zip(
            words,
            rng.choice([1, 1, 1, 2, 5, 25, 130], len(words)).tolist(),
            strict=True,
        )
    )
    variants = SpellingVariants(
        make_word_occurrences(spark, counts),
        min_letters=1,
        min_count=1,
        shard_letters=shard_letters,
    )
    assert rows(variants.groups()) == spelling_groups(
        counts, min_letters=1, min_count=1
    )


def test_words_with_shared_prefix_are_distributed_across_shards(spark, as_if_huge):
    words = ["international" + "".join(suffix) for suffix in product("abcd", repeat=5)]
    variants = SpellingVariants(
        make_word_occurrences(spark, words), min_count=1, shard_letters=2_000
    )
    assert (
        variants.postings().groupBy("shard").count().agg(F.max("count")).first()[0]
        < len(words) / 3
    )
    assert variants.near_pairs().count() == len(words) * 5 * 3 / 2


def test_extracts_whole_words_and_lowercases_only_ascii(spark):
    words_df = extract_word_occurrences(
        documents(
            spark, [(1, "ÉCOLES, écoles-SCHOOL's 12fourteen"), *EDGE_CASE_DOCUMENTS]
        )
    )
    assert rows(words_df.filter("doc_id = 1"), "word") == [
        ("fourteen",),
        ("school",),
        ("Écoles",),
        ("écoles",),
    ]
    variants = SpellingVariants(
        words_df.filter("doc_id > 9000"),
        min_letters=100,
        min_count=1,
        shard_letters=1_000,
    )
    assert variants.postings().count() == 4 and rows(
        variants.groups(), "word", "n_near"
    ) == [("long" * 20_000, 0)]


def test_empty_input_returns_no_variants(spark):
    assert (
        SpellingVariants(extract_word_occurrences(documents(spark, [])))
        .groups()
        .isEmpty()
    )


def test_normalize_spelling_preserves_case_and_other_content(spark):
    # The typos are synthetic.
    texts = {
        "Kitchn, KITCHN;\tkitchn\n😀kitchns 2kitchn": "Kitchen, KITCHEN;\tkitchen\n😀kitchns 2kitchen",
        "entrés " * 5
        + "x" * 100_000
        + " kitchn": "entrées " * 5
        + "x" * 100_000
        + " kitchen",
        **{text: text for text in (None, "", "kitchen entrées " * 60)},
    }
    records = [(doc_id, text) for text in texts for doc_id in (None, 1, 1)]
    docs_df = table(spark, "doc_id long, text string", records).selectExpr(
        "*", "1 AS key", "2 AS respellings"
    )
    groups_df = SpellingVariants(extract_word_occurrences(docs_df)).groups()
    result_df = normalize_spelling(docs_df, groups_df)
    assert rows(result_df, "doc_id", "text", "key") == sort_rows(
        (doc_id, texts[text], 1) for doc_id, text in records
    )
    assert result_df.filter("text LIKE 'Kitchen%'").first().respellings == {
        "kitchn": "kitchen"
    }
    assert normalize_spelling(docs_df.limit(0), groups_df.limit(0)).isEmpty()
