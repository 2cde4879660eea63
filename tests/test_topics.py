import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tastegrid import cli
from tastegrid.functions.aspects import STORED_TOPIC_ASPECTS
from tastegrid.operators.topics.fitting import ModelSpec, compare_models, fit_topics
from tastegrid.operators.topics.lda import LdaModel, fit_lda
from tastegrid.operators.topics.naming import aspects_from_seed_words
from tastegrid.operators.topics.nmf import fit_nmf, model_from_topic_terms
from tastegrid.operators.topics.nnls import solve_nonnegative
from tastegrid.operators.topics.nouns import related_terms
from tastegrid.operators.topics.sentence_matrix import SentenceMatrix
from tastegrid.operators.topics.vocabulary import (
    Vocabulary,
    VocabularyLimits,
    build_corpus,
)
from tastegrid.plans.topics import apply_saved_model, save_stored_topics
from tastegrid.queries import text_sql, topics, topics_sql
from tastegrid.scale.convergence import NotConvergedError
from tastegrid.sources.tables import COMMIT_MARKER, input_path, read_table
from tests.brute_force import (
    dominant_topics,
    nmf_objective,
    stored_topic_weights,
    tfidf_matrix,
    topic_weights,
)
from tests.building import STOP_WORDS_SCHEMA, TOPIC_TERMS_SCHEMA, table
from tests.comparing import assert_same_rows, rows, run_sql, to_pandas
from tests.observing import executed_plans

KEY = ["review_id", "sentence_idx"]
THEMES = {
    "food": ["pizza", "crust", "cheese"],
    "service": ["waiter", "smile", "tray"],
    "price": ["bill", "tip", "tax"],
}


def make_corpus(spark, noun_lists, limits=VocabularyLimits(min_sentences=1)):
    records = [("r", i, nouns) for i, nouns in enumerate(noun_lists)]
    corpus = build_corpus(
        table(spark, "review_id string, sentence_idx int, nouns array<string>", records)
    )
    return corpus, Vocabulary.fit(
        corpus, table(spark, STOP_WORDS_SCHEMA, [("thing", "vocabulary")]), limits
    )


@pytest.fixture(scope="module")
def themed(spark):
    """Build a corpus and vocabulary where each sentence samples one of three themes, plus a few with no terms."""
    rng = np.random.default_rng(0)
    noun_lists = [
        rng.choice(words, 3).tolist() for _ in range(400) for words in THEMES.values()
    ]
    return make_corpus(spark, [*noun_lists, None, [], ["thing"]])


@pytest.fixture(scope="module")
def expected_weights(data_dir):
    return stored_topic_weights(data_dir)


@pytest.fixture(scope="module")
def expected_sentences(data_dir, expected_weights):
    sentences = to_pandas(
        run_sql("SELECT DISTINCT * EXCLUDE (nouns) FROM noun_sentences", data_dir)
    )
    sentences = sentences.join(dominant_topics(expected_weights), on=KEY).sort_values(
        KEY
    )
    aspects = sentences.topic.map(
        lambda topic: STORED_TOPIC_ASPECTS.by_topic.get(topic, "ambiance")
    )
    return sentences.assign(aspect=aspects.where(sentences.topic.notna(), None))


@settings(deadline=None)
@given(
    arrays(float, (6, 4), elements=st.floats(0, 30)),
    arrays(float, (20, 6), elements=st.floats(-5, 5, width=32)),
)
def test_nnls_solutions_are_optimal(topic_matrix, targets):
    gram = topic_matrix @ topic_matrix.T + 0.05 * np.eye(6)
    solutions = solve_nonnegative(gram, targets)
    gradient = solutions @ gram - targets
    assert solutions.min() >= 0 and gradient.min() > -1e-6
    assert np.abs(gradient[solutions > 0]).max(initial=0) < 1e-6


@pytest.mark.parametrize("difference", [0, 1e-8, 1e-6])
def test_unregularized_nnls_converges_or_raises_on_near_duplicate_topics(
    difference, monkeypatch
):
    rng = np.random.default_rng(0)
    base_topics, sentences = (
        rng.random((count, 30)) * (rng.random((count, 30)) < 0.4) for count in (5, 1000)
    )
    topic_matrix = np.vstack(
        [base_topics, base_topics * (1 + difference * rng.random(base_topics.shape))]
    )
    gram = topic_matrix @ topic_matrix.T + 1e-11 * np.eye(10)
    targets = sentences @ topic_matrix.T
    solutions = solve_nonnegative(gram, targets)
    gradient = solutions @ gram - targets
    assert (
        solutions.min() >= 0
        and np.where(solutions > 0, np.abs(gradient), -gradient).max() < 1e-10
    )

    monkeypatch.setattr("tastegrid.operators.topics.nnls._TOLERANCE", -1)
    with pytest.raises(NotConvergedError):
        solve_nonnegative(gram, targets[:1])


def test_vocabulary_limits_are_inclusive_and_ties_break_alphabetically(spark):
    noun_lists = [
        nouns.split()
        for nouns in (
            "all most bb aa rare rare rare",
            "all most bb aa",
            "all most",
            "all",
        )
    ]
    _, vocabulary = make_corpus(
        spark,
        noun_lists,
        VocabularyLimits(min_sentences=2, max_share=0.75, max_terms=2),
    )
    assert vocabulary.terms == ["aa", "most"]


def test_tfidf_matches_hand_computed_values(spark):
    corpus, vocabulary = make_corpus(
        spark,
        [["pizza", "Pizza", "sauce"], ["pizza", "waiter"], ["waiter", "price"], []],
    )
    weights = [row[-1] for row in rows(vocabulary.term_rows(corpus, "tfidf"))]
    assert weights == pytest.approx(
        [0.844493, 0.535566, 0.707107, 0.707107, 0.785288, 0.619130], abs=1e-6
    )


def test_identical_topics_break_tie_by_highest_topic_id(spark):
    corpus, vocabulary = make_corpus(spark, [["pizza"], ["waiter"], None])
    model = model_from_topic_terms(
        table(
            spark,
            TOPIC_TERMS_SCHEMA,
            [(7, "pizza", 9.0), (4, "pizza", 9.0), (8, "x", 1.0)],
        ),
        vocabulary,
    )
    assert rows(model.with_heaviest_topic(corpus), "sentence_idx", "topic") == [
        (0, 7),
        (1, None),
        (2, None),
    ]


def test_sentence_weights_match_brute_force(spark, data_dir, expected_weights):
    expected = (
        expected_weights.stack().rename("weight").reset_index().query("weight > 0")
    )
    assert_same_rows(topics.sentence_topic_weights(spark, data_dir), expected)


def test_dominant_topics_and_margins_match_brute_force(
    spark, data_dir, expected_sentences, expected_weights
):
    weights = expected_weights[expected_weights.any(axis=1)]
    runner_up, best = np.sort(weights)[:, -2:].T
    margins = pd.DataFrame({"weight": best, "lead": best - runner_up}, weights.index)
    assert_same_rows(
        topics.dominant_topic(spark, data_dir),
        expected_sentences[[*KEY, "topic"]].join(margins, on=KEY),
    )


def test_assigned_aspects_match_brute_force(spark, data_dir, expected_sentences):
    assert_same_rows(
        topics.assign_aspects(spark, data_dir),
        expected_sentences.drop(columns="aspect_label"),
    )


def test_review_topics_are_in_sentence_order(spark, data_dir, expected_sentences):
    labels = expected_sentences.topic.map("{:.0f}".format).replace("nan", "-")
    expected = labels.groupby(expected_sentences.review_id).agg(
        sentence_count="size", topics=",".join
    )
    assert_same_rows(topics.review_topics(spark, data_dir), expected.reset_index())


def test_business_means_match_brute_force(
    spark, data_dir, expected_sentences, expected_weights
):
    sentences = expected_sentences.set_index(KEY)
    groups = expected_weights.reindex(sentences.index, fill_value=0).groupby(
        sentences.business_id
    )
    expected = groups.mean().stack().rename("mean_weight").reset_index()
    expected.insert(2, "sentence_count", expected.business_id.map(groups.size()))
    assert_same_rows(topics.business_topic_means(spark, data_dir), expected)


def test_label_shares_match_brute_force(spark, data_dir, expected_sentences):
    expected = []
    for (topic, aspect), group in expected_sentences.dropna(
        subset="aspect_label"
    ).groupby(["topic", "aspect"]):
        shares = group.aspect_label.value_counts(normalize=True).sort_index()
        expected.append(
            (
                topic,
                len(group),
                shares.idxmax(),
                shares.max(),
                aspect,
                shares.get(aspect, 0),
            )
        )
    actual = topics.map_topics_to_aspects(spark, data_dir)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


@pytest.mark.parametrize(
    "spec",
    [ModelSpec("nmf", 3), ModelSpec("nmf", 3, "counts"), ModelSpec("lda", 3)],
    ids=str,
)
def test_synthetic_topics_are_recovered_and_mapped_to_aspects(themed, spec):
    model = fit_topics(*themed, spec)
    aspects = aspects_from_seed_words(model).by_topic
    terms = np.array(model.vocabulary.terms)
    actual = {
        aspects[topic]: set(terms[np.argsort(-row)[:3]])
        for topic, row in enumerate(model.matrix)
    }
    assert actual == {aspect: set(words) for aspect, words in THEMES.items()}


@pytest.mark.parametrize("kind", ["nmf", "lda"])
def test_fit_is_independent_of_partitioning(themed, kind):
    corpus, vocabulary = themed
    first, second = (
        fit_topics(df, vocabulary, ModelSpec(kind, 3))
        for df in (corpus, corpus.repartition(7))
    )
    np.testing.assert_allclose(first.matrix, second.matrix, atol=2e-9)


@pytest.mark.parametrize("kind", ["nmf", "lda"])
def test_empty_vocabulary_produces_no_topics(spark, kind):
    corpus, vocabulary = make_corpus(spark, [["pizza"], None], VocabularyLimits())
    model = fit_topics(corpus, vocabulary, ModelSpec(kind))
    assert model.topic_terms().isEmpty()
    assert (
        rows(model.with_heaviest_topic(corpus), "topic", "weight") == [(None, None)] * 2
    )


def test_fitted_topics_beat_single_term_baseline_and_agree_with_manual_labels(
    spark, data_dir, expected_sentences
):
    x = tfidf_matrix(data_dir)
    fitted = to_pandas(topics.nmf_topics(spark, data_dir)).pivot(
        index="topic", columns="term", values="weight"
    )
    top_doc_freqs = (x > 0).sum().nlargest(10)
    baseline = pd.DataFrame(np.diag(top_doc_freqs**0.25), columns=top_doc_freqs.index)
    assert fitted.shape == (10, x.shape[1]) and (fitted >= 0).all(axis=None)
    assert nmf_objective(x, fitted) < nmf_objective(x, baseline)

    sentences = to_pandas(topics.model_review_topics(spark, data_dir))
    with_topic = sentences.dropna(subset="topic")[[*KEY, "topic"]]
    assert len(sentences) == len(expected_sentences) and len(with_topic) > 0.85 * len(x)
    assert_same_rows(
        with_topic, dominant_topics(topic_weights(x, fitted)).reset_index()
    )
    label_counts = with_topic.merge(
        expected_sentences[[*KEY, "aspect_label"]]
    ).value_counts(["topic", "aspect_label"])
    assert label_counts.groupby("topic").max().sum() > 0.75 * label_counts.sum()


def test_lda_topics_are_distinct_distributions(spark, data_dir):
    actual = to_pandas(topics.lda_topics(spark, data_dir))
    probabilities = actual.pivot(
        index="topic", columns="rank", values="probability"
    ).to_numpy()
    counts = to_pandas(run_sql(topics_sql.VOCABULARY, data_dir)).total_count
    unigram_probs = counts / counts.sum()
    assert (
        probabilities.shape == (10, len(counts)) and (np.diff(probabilities) <= 0).all()
    )
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert actual[actual["rank"] == 1].term.nunique() >= 5
    assert (
        -(probabilities * np.log(probabilities)).sum() / 10
        < -0.9 * (unigram_probs * np.log(unigram_probs)).sum()
    )


def test_lda_infers_topic_distributions_for_new_sentences(spark, themed):
    model = fit_topics(*themed, ModelSpec("lda", 3))
    topic_ids = {
        aspect: topic
        for topic, aspect in aspects_from_seed_words(model).by_topic.items()
    }
    corpus, _ = make_corpus(
        spark, [["pizza", "crust", "Cheese", "bill", "unheard"], ["unheard"], None]
    )
    mixed, unknown, empty = (
        row[1]
        for row in rows(model.with_weights(corpus), "sentence_idx", "topic_weights")
    )
    # Each topic's weight is proportional to its term count plus the prior of 0.1.
    assert [mixed[topic_ids[aspect]] for aspect in THEMES] == pytest.approx(
        [3.1 / 4.3, 0.1 / 4.3, 1.1 / 4.3], abs=1e-3
    )
    assert unknown == empty == [0, 0, 0]


def test_model_selection_recovers_true_topic_count(themed):
    specs = [ModelSpec("nmf", count) for count in (1, 2, 3)]
    comparison = to_pandas(compare_models(*themed, specs).orderBy("topic_count"))
    assert (
        comparison.explained_share.is_monotonic_increasing
        and comparison.explained_share.between(0, 1).all()
    )
    assert list(comparison.chosen) == [False, False, True]


def test_related_terms_share_a_theme(themed):
    related = rows(related_terms(*themed, k=2), "noun", "related_noun")
    assert related == sorted(
        (a, b) for words in THEMES.values() for a in words for b in words if a != b
    )


def test_related_nouns_are_deterministic_across_runs_and_partitionings(
    spark, data_dir, fixed_partitions
):
    corpus = build_corpus(
        read_table(spark, input_path(data_dir, "noun_sentences")), keep=[]
    )
    vocabulary = Vocabulary.fit(
        corpus, read_table(spark, input_path(data_dir, "stop_words"))
    )
    expected = rows(topics.related_nouns(spark, data_dir))
    assert len(expected) == 5 * len(vocabulary.terms)
    assert all(
        expected == rows(related_terms(corpus.repartition(partitions), vocabulary))
        for partitions in (1, 7)
    )


@pytest.mark.parametrize("fit", [fit_nmf, fit_lda])
def test_fit_raises_if_not_converged_within_max_passes(themed, fit):
    with pytest.raises(NotConvergedError):
        fit(SentenceMatrix(*themed, "counts"), 3, tolerance=1e-12, max_passes=1)


def test_lda_inference_converges_for_long_sentence_with_similar_topics(spark):
    corpus, vocabulary = make_corpus(spark, [["aa"] * 110 + ["bb"] * 90, []])
    model = LdaModel(
        vocabulary, "counts", [0, 1], np.array([[0.55, 0.45], [0.45, 0.55]])
    )
    assert (
        rows(model.with_weights(corpus), "sentence_idx", "topic_weights")[0][1][0]
        > 0.95
    )


def test_topic_without_seed_words_is_logged(spark, caplog):
    _, vocabulary = make_corpus(spark, [["pizza"], ["gadget"]])
    weights = [(0, "pizza", 1.0), (1, "gadget", 1.0), (1, "pizza", 0.001)]
    model = model_from_topic_terms(
        table(spark, TOPIC_TERMS_SCHEMA, weights), vocabulary
    )
    assert aspects_from_seed_words(model).by_topic == {0: "food"}
    assert "topics [1]" in caplog.text


def test_model_selection_chooses_exactly_one_model(spark, tiny_dir):
    comparison = to_pandas(topics.choose_topic_count(spark, tiny_dir))
    assert (
        len(comparison) == len(topics.COMPARED_MODELS) and comparison.chosen.sum() == 1
    )


def test_tuning_reports_correct_vocabulary_and_objective_per_setting(spark, tiny_dir):
    results = to_pandas(topics.tune_topic_model(spark, tiny_dir))
    corpus = build_corpus(read_table(spark, input_path(tiny_dir, "noun_sentences")))
    for name, (limits, penalty) in topics.COMPARED_SETTINGS.items():
        vocabulary = Vocabulary.fit(
            corpus, read_table(spark, input_path(tiny_dir, "stop_words")), limits
        )
        x = (
            to_pandas(vocabulary.term_rows(corpus, "tfidf"))
            .pivot(index=KEY, columns="term", values="weight")
            .fillna(0)
        )
        actual = results[results.setting == name]
        fitted = actual.pivot(index="topic", columns="term", values="weight")
        assert fitted.shape == (10, x.shape[1]) and set(actual.covered_count) == {
            len(x)
        }
        assert actual.objective.to_numpy() == pytest.approx(
            nmf_objective(x, fitted, penalty.l1, penalty.l2), rel=1e-6
        )


def test_tuning_reports_setting_with_empty_vocabulary(
    spark, tiny_dir, tmp_path, caplog
):
    inputs = f"--sentences {input_path(tiny_dir, 'noun_sentences')} --stop-words {input_path(tiny_dir, 'stop_words')}"
    cli.main(
        f"tune-topics strict=99999,0.5,10,0.2,1 {inputs} --output {tmp_path}".split()
    )
    assert rows(read_table(spark, f"{tmp_path}/settings")) == [
        ("strict", 99999, 0.5, 10, 0.2, 1.0, 0, 0, 0.0)
    ]
    assert "'strict' leaves the vocabulary empty" in caplog.text


@pytest.mark.parametrize(
    "options", ["--kind lda", "--weighting counts --alpha 0.7 --l1-ratio 1"]
)
def test_saved_model_reproduces_training_assignments(
    spark, tiny_dir, tmp_path, options
):
    sentences_path = input_path(tiny_dir, "noun_sentences")
    model_dir = str(tmp_path)
    inputs = f"--sentences {sentences_path} --stop-words {input_path(tiny_dir, 'stop_words')}"
    with pytest.raises(FileNotFoundError, match="no complete topic model"):
        apply_saved_model(spark, sentences_path, model_dir, model_dir)

    cli.main(
        f"fit-topics {inputs} --output {model_dir} --topic-count 3 --min-sentences 3 --max-terms 40 {options}".split()
    )
    assert read_table(spark, f"{model_dir}/vocabulary").count() == 40
    columns = [*KEY, "topic", "weight"]
    expected = read_table(spark, f"{model_dir}/topic_sentences").select(*columns)
    assert_same_rows(
        apply_saved_model(spark, sentences_path, model_dir, model_dir).select(*columns),
        expected,
    )

    next((tmp_path / "vocabulary").rglob(COMMIT_MARKER)).unlink()
    with pytest.raises(FileNotFoundError, match="incomplete"):
        apply_saved_model(spark, sentences_path, model_dir, model_dir)


def test_saved_model_shuffles_only_duplicate_sentences(spark, tmp_path):
    records = [(f"r{i}", 0, ["pizza"] * (i % 2)) for i in [*range(200), 7, 7, 8]]
    inputs = {
        f"{tmp_path}/sentences": table(
            spark, "review_id string, sentence_idx int, nouns array<string>", records
        ),
        f"{tmp_path}/stop_words": table(
            spark, STOP_WORDS_SCHEMA, [("thing", "vocabulary")]
        ),
        f"{tmp_path}/topic_terms": table(
            spark, TOPIC_TERMS_SCHEMA, [(2, "pizza", 1.0)]
        ),
    }
    for path, df in inputs.items():
        df.write.parquet(path)
    save_stored_topics(spark, *inputs, f"{tmp_path}/model")
    with executed_plans(spark) as plans:
        assignments = apply_saved_model(
            spark, f"{tmp_path}/sentences", f"{tmp_path}/model", f"{tmp_path}/out"
        )
    assert rows(assignments, "review_id", "topic") == sorted(
        (f"r{i}", 2 if i % 2 else None) for i in range(200)
    )
    assert (
        2
        <= sum(plans.row_counts("Exchange", "review_id", "shuffle records written"))
        <= 5
    )


def test_new_reviews_are_weighted_with_saved_idf(spark, data_dir):
    idf = to_pandas(run_sql(topics_sql.VOCABULARY, data_dir)).set_index("term").idf
    nouns = to_pandas(run_sql(text_sql.EXTRACT_NOUNS, data_dir)).set_index(KEY).nouns
    bags_of_words = [
        Counter(term for term in re.findall(r"\w\w+", line.lower()) if term in idf)
        for line in nouns
    ]
    counts = (
        pd.DataFrame(bags_of_words, nouns.index).reindex(columns=idf.index).fillna(0)
    )
    x = (counts * idf).div(np.linalg.norm(counts * idf, axis=1).clip(1e-9), axis=0)
    stored = to_pandas(run_sql("FROM topic_terms", data_dir)).pivot(
        index="topic", columns="term", values="weight"
    )
    weights = topic_weights(x, stored)
    expected = {
        "known_count": counts.sum(axis=1),
        "topic": dominant_topics(weights),
        "weight": weights.max(axis=1),
    }
    expected = pd.DataFrame(expected).replace({"weight": {0: np.nan}}).reset_index()
    assert_same_rows(
        topics.apply_saved_topic_model(spark, data_dir).drop("aspect"), expected
    )
