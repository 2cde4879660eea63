"""Tests for URL filtering. All URLs are synthetic."""

from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import collect_list

from tastegrid.llm import queries
from tastegrid.llm.association_rules import AssociationRules, PruningConfig
from tastegrid.llm.urls import evaluate_learnt_rules, classify_urls, build_site_rules
from tastegrid.sources.tables import read_input
from tests.building import table
from tests.comparing import rows, to_pandas
from tests.llm.corpus import sort_rows, with_conflicting_columns
from tests.observing import executed_plans


def test_site_rules_take_precedence_over_learnt_rules(spark):
    expected = [
        (
            "https://A.Example.NET/en/x?q=/de/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("x://org/fr/#://b.net/", "org", "/fr/", "org/fr/", "allow"),
        ("http://É.planet?/", "É.planet", "", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (f"http://{'a.' * 5000}info/", f"{'a.' * 5000}info", "/", None, "allow"),
        ("http://new.info/cheap-pills", "new.info", "/cheap-pills", None, "block"),
        ("http://new.info/cheap-flights", "new.info", "/cheap-flights", None, "allow"),
        ("http://new.info/pills", "new.info", "/pills", None, "allow"),
    ]
    suffixes = [".net/cheap/pills", ".org/fr/cheap", ".org/fr/pills"]
    train_urls = [f"http://example{i}{suffix}" for i in range(8) for suffix in suffixes]
    pages = with_conflicting_columns(
        table(spark, "url string", zip([*(row[0] for row in expected), *train_urls]))
    )
    classified = classify_urls(pages, build_site_rules(spark, queries.SITE_RULES))
    assert set(classified.columns) == {
        *pages.columns,
        "host",
        "path",
        "rule",
        "verdict",
        "learnt_rule",
        "confidence",
    }
    actual = [
        row
        for row in rows(classified, "url", "host", "path", "rule", "verdict")
        if row[0] not in train_urls
    ]
    assert actual == sort_rows(expected)


def test_mined_rules_and_best_matches_equal_brute_force_with_large_baskets(spark):
    rng = np.random.default_rng(6)
    large_basket = [f"t{i:02}" for i in range(30)]
    baskets = [[token for token in "abcdef" if rng.random() < 0.5] for _ in range(150)]
    examples = [
        (tokens, str({"a", "b"} <= set(tokens) or {"c", "d", "e"} <= set(tokens)))
        for tokens in baskets
    ]
    examples = [
        (tokens + ["twin of a"] * ("a" in tokens), label) for tokens, label in examples
    ] + [(large_basket, "True")] * 5
    examples += [
        ([f"u{n:02}" for n in range(20) if rng.random() < 0.6], str(row % 2 == 0))
        for row in range(20)
    ]

    counts = Counter(
        (itemset, label)
        for tokens, label in examples
        for n in (1, 2, 3)
        for itemset in combinations(tokens, n)
    )
    confidences = {
        (itemset, label): n / (counts[itemset, "True"] + counts[itemset, "False"])
        for (itemset, label), n in counts.items()
    }
    strong_rules = {
        rule: confidence
        for rule, confidence in confidences.items()
        if counts[rule] >= 4 and confidence >= 0.9
    }
    expected = [
        (list(itemset), label, counts[itemset, label] / len(examples), confidence)
        for (itemset, label), confidence in strong_rules.items()
        if all(
            strong_rules.get((subset, label), 0) < confidence
            for n in range(1, len(itemset))
            for subset in combinations(itemset, n)
        )
    ]
    model = AssociationRules.mine(
        table(spark, "tokens array<string>, label string", examples),
        PruningConfig(min_count=4),
    )
    equivalent_tokens = dict(
        rows(model.twins.groupBy("stand_in").agg(collect_list("token")))
    )
    rules = rows(model.table.drop("index_token"))
    expanded_rules = [
        (sorted(tokens), *rest)
        for itemset, *rest in rules
        for tokens in product(*map(equivalent_tokens.get, itemset))
    ]
    assert sorted(expanded_rules) == sorted(expected) and len(rules) < len(expected)

    vocab = sorted({token for tokens, _ in examples for token in tokens})
    test_baskets = [
        [
            token
            for token in vocab
            if rng.random() < (0.02 if token in large_basket else 0.3)
        ]
        for _ in range(200)
    ]
    matching_rules = (
        [rule[::-1] for rule in expected if set(rule[0]) <= set(tokens)]
        for tokens in test_baskets
    )
    best_rules = [
        (row, max(rules)) for row, rules in enumerate(matching_rules) if rules
    ]
    matches = model.best_matches(
        table(spark, "row int, tokens array<string>", enumerate(test_baskets)), "row"
    )
    assert rows(matches) == [
        (row, tokens, label, confidence)
        for row, (confidence, _, label, tokens) in best_rules
    ]


@pytest.mark.parametrize("sites", [(".net/",), (".net/", ".org/fr/")])
def test_baskets_per_url_stay_bounded_with_many_shared_tokens(spark, sites):
    tracking_params = "&".join(f"key{i}=value{i}" for i in range(100))
    urls = [
        f"http://shop{i}{sites[i % len(sites)]}?{tracking_params}" for i in range(20)
    ]
    urls += [
        f"http://site{i}{suffix}"
        for i in range(115)
        for suffix in (".net/a", ".org/fr/b")
    ]
    pages = table(spark, "url string", zip([*urls, "http://new.info/?value99"]))
    with executed_plans(spark) as plans:
        actual = rows(
            classify_urls(pages, build_site_rules(spark, queries.SITE_RULES)).where(
                "rule IS NULL"
            ),
            "learnt_rule",
        )
    assert actual == [("query:value99" if len(sites) == 1 else None,)]
    assert 0 < plans.most_rows("Generate", "sequence") <= 4 * len(urls)
    assert 0 < plans.most_rows("Scan ExistingRDD") < 100


def test_learnt_rules_generalize_to_unseen_hosts(spark, samples_dir):
    pages = read_input(spark, f"{samples_dir}/sf0.1", "pages")
    metrics = rows(
        evaluate_learnt_rules(pages, build_site_rules(spark, queries.SITE_RULES))
    )
    assert len(metrics) == 2 and all(
        num_predictions > 20 and precision > 0.9
        for _, num_predictions, precision in metrics
    )


def test_empty_pages_and_rules_return_no_verdicts(spark):
    assert classify_urls(
        table(spark, "url string", []), build_site_rules(spark, {})
    ).isEmpty()


def test_every_sample_page_gets_a_verdict(spark, tiny_dir):
    actual = to_pandas(queries.url_verdicts(spark, tiny_dir))
    matched = actual.dropna(subset="rule")
    assert (
        sorted(actual.page_id) == list(range(len(actual)))
        and actual.verdict.isin(["allow", "block"]).all()
    )
    assert (
        matched.verdict == matched.rule.map(queries.SITE_RULES)
    ).all() and actual.learnt_rule.notna().any()
