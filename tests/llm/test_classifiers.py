"""Tests for the quality and toxicity classifiers. The insults and low-quality texts are synthetic test data."""

import shutil
import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from tastegrid.llm import queries
from tastegrid.llm.classifiers import Calibration, LabelledSample, SampleLimits, sigmoid
from tastegrid.llm.passages import Passages
from tastegrid.llm.quality import QualityModel
from tastegrid.llm.string_kernel import KernelMachine, SubsequenceKernel
from tastegrid.llm.toxicity import ToxicityModel
from tastegrid.sources.tables import input_path
from tests.building import table
from tests.comparing import rows, run_sql, to_pandas
from tests.llm.corpus import (
    INSULTS,
    LABELS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    junk,
    prose,
    insert_words,
)


def make_labelled_documents(spark, negatives, positives):
    labels = [0] * len(negatives) + [1] * len(positives)
    return documents(spark, list(enumerate([*negatives, *positives]))), table(
        spark, LABELS_SCHEMA, enumerate(labels)
    )


@pytest.fixture(scope="module")
def quality(spark):
    random = np.random.default_rng(1)
    bad, good = (
        [make_text(random, random.integers(20, 300)) for _ in range(80)]
        for make_text in (junk, prose)
    )
    return QualityModel.fit(*make_labelled_documents(spark, bad, good))


@pytest.fixture(scope="module")
def toxicity(spark):
    random = np.random.default_rng(2)
    clean = [prose(random, 12) for _ in range(300)]
    toxic = [
        insert_words(random, prose(random, 12), [insult]) for insult in INSULTS * 15
    ]
    return ToxicityModel.fit(
        *make_labelled_documents(spark, clean, toxic), landmarks=64
    )


def test_sample_respects_limits_regardless_of_partitioning(spark):
    texts, labels = make_labelled_documents(
        spark, [f"{i:04}" for i in range(50)], ["long " * 4, None, "", "same", "same"]
    )
    labels = labels.union(table(spark, LABELS_SCHEMA, [(None, 1), (1, None), (2, 7)]))
    first, second = (
        LabelledSample.draw(
            texts.repartition(partitions),
            labels.repartition(partitions),
            SampleLimits(rows=6, text_bytes=17),
        )
        for partitions in (1, 5)
    )
    assert first.texts == second.texts
    assert (
        list(first.labels) == [False] * 4 + [True] and first.texts[-1].as_py() == "same"
    )
    assert first.prior == pytest.approx(6 / 57)


def test_heavily_duplicated_id_does_not_dominate_sample(spark):
    texts = documents(
        spark, [(1, "one"), (2, "two"), *((0, f"text {i}") for i in range(100))]
    )
    labels = table(spark, LABELS_SCHEMA, [(0, 1), (1, 1), (2, 1)])
    sample = LabelledSample.draw(texts, labels, SampleLimits(text_bytes=50))
    assert sorted(sample.texts.to_pylist()) == ["one", "two"]


def test_calibration_recovers_coefficients_and_corrects_for_downsampling():
    random = np.random.default_rng(3)
    features = random.normal(size=(40_000, 1))
    labels = random.random(len(features)) < sigmoid(2 * features[:, 0] - 3)
    sample_mask = labels | (random.random(len(labels)) < 0.2)
    calibration = Calibration.fit(
        features[sample_mask], labels[sample_mask], labels.mean()
    )
    assert [*calibration.weights, calibration.intercept] == pytest.approx(
        [2, -3], abs=0.1
    )


def test_kernel_matrix_and_margins_match_brute_force():
    kernel = SubsequenceKernel()
    words = ["dimwit", "dimxwit", "banana", "ananas", "a", "", "größe"]

    def to_unit_vector(word):
        padded = f"^{word}$".ljust(kernel.length, "$")
        weights = Counter()
        for indices in combinations(range(len(padded)), kernel.length):
            if (gap := indices[-1] - indices[0] + 1 - kernel.length) <= kernel.max_gap:
                weights["".join(padded[index] for index in indices)] += (
                    kernel.decay**gap
                )
        return {
            subseq: weight / np.linalg.norm(list(weights.values()))
            for subseq, weight in weights.items()
        }

    vectors = list(map(to_unit_vector, words))
    expected = np.array(
        [
            [sum(a[subseq] * b.get(subseq, 0) for subseq in a) for b in vectors]
            for a in vectors
        ]
    )
    np.testing.assert_allclose(kernel.matrix(words, words), expected)
    alphas = np.arange(len(words)) - 2.0
    np.testing.assert_allclose(
        KernelMachine.of(kernel, words, alphas, 0.5).margins(words),
        expected @ alphas + 0.5,
    )


def test_fit_matches_exact_kernel_svm_when_all_words_are_landmarks():
    kernel = SubsequenceKernel()
    words = [*INSULTS, "dimxwit", *set(prose(np.random.default_rng(6), 30).split())]
    signs = np.where(np.arange(len(words)) < 5, 1, -1)
    costs = 1.0 + np.arange(len(words)) % 3
    gram = (kernel.matrix(words, words) + 1) * np.outer(signs, signs)
    alphas = np.zeros(len(words))
    for row in list(range(len(words))) * 500:
        gradient = 1 - gram[row] @ alphas - alphas[row] / costs[row]
        alphas[row] = max(0, alphas[row] + gradient / (gram[row, row] + 1 / costs[row]))
    model = KernelMachine.fit(kernel, words, words, signs > 0, costs)
    np.testing.assert_allclose(model.margins(words), signs * (gram @ alphas), atol=1e-3)


def test_texts_are_tokenized_into_normalised_words():
    texts = [
        "",
        "He's  a D.I.M\twit!",
        "a b c",
        "d i m w i t x",
        "?",
        "Größe 中文 " + "z" * 49,
    ]
    passages = Passages.of(pa.array(texts))
    words = passages.spelt(2 * np.arange(passages.bounds[-1]))
    assert words == [
        "hes",
        "a",
        "dim",
        "wit",
        "a",
        "b",
        "c",
        "dimwitx",
        "größe",
        "中文",
        "z" * 24,
        "z" * 24,
        "z",
    ]
    assert passages.bounds.tolist() == [0, 0, 4, 7, 8, 8, 13]


def test_toxicity_scores_match_per_passage_scoring(toxicity):
    random = np.random.default_rng(7)
    spellings = [*INSULTS, "dim wit", "scoun", "head", "numb", "dimdimdimdimwit"]
    texts = [
        insert_words(random, prose(random, size), random.choice(spellings, size // 9))
        for size in range(1, 60)
    ]
    features = []
    for words in map(str.split, texts):
        unigram_scores, bigram_scores = (
            np.clip(toxicity.machine.margins(passages) + 0.5, 0, 1)
            for passages in (words, list(map(" ".join, pairwise(words))))
        )
        evidence = unigram_scores + np.append(
            np.maximum(bigram_scores - unigram_scores[:-1] - unigram_scores[1:], 0), 0
        )
        features.append(
            [np.log1p(np.convolve(evidence, np.ones(toxicity.stretch_words)).max())]
        )
    expected = sigmoid(toxicity.calibration.log_odds(np.array(features)))
    np.testing.assert_allclose(toxicity.scores(pa.array(texts)), expected, atol=1e-5)


def disguised_sentences(random):
    """Return a (clean, toxic) pair. Two random letters are inserted into the insult, so spellings rarely repeat."""
    letters = list(random.choice(INSULTS))
    for _ in range(2):
        letters.insert(random.integers(1, len(letters)), chr(random.integers(97, 123)))
    return prose(random, 13), insert_words(
        random, prose(random, 12), ["".join(letters)]
    )


def two_word_sentences(random):
    """Return a (clean, toxic) pair. Both contain the insult's two words, but only the toxic one has them adjacent."""
    first, second = random.choice(
        ["drop dead", "get lost", "shut up", "go away"]
    ).split()
    clean = f"{prose(random, 3)} {first} {prose(random, 6)} {second} {prose(random, 3)}"
    return clean, insert_words(random, prose(random, 12), [f"{first} {second}"])


@pytest.mark.parametrize("make", [disguised_sentences, two_word_sentences])
def test_learns_obfuscated_and_two_word_insults(spark, make):
    random = np.random.default_rng(8)
    clean, toxic = zip(*(make(random) for _ in range(1_000)), strict=True)
    model = ToxicityModel.fit(*make_labelled_documents(spark, clean[:900], toxic[:300]))
    assert np.mean(model.scores(pa.array(toxic[900:])) >= 0.5) >= 0.9
    assert np.mean(model.scores(pa.array(clean[900:])) >= 0.5) <= 0.02


def test_warns_when_model_has_no_predictive_skill(spark, caplog):
    random = np.random.default_rng(9)
    model = ToxicityModel.fit(
        *make_labelled_documents(
            spark, *([prose(random, 12) for _ in range(size)] for size in (300, 100))
        )
    )
    assert (
        model.skill < 0.05
        and "learnt nothing from 100 toxic texts among 400" in caplog.text
    )


def test_quality_feature_is_normalised_difference_of_compressed_sizes(quality):
    pair = quality.members[0][0]
    text = prose(np.random.default_rng(10), 400)[:1500]
    sizes = []
    for dictionary in map(zstandard.ZstdCompressionDict, (pair.bad, pair.good)):
        compressor = zstandard.ZstdCompressor(
            3, dictionary, write_dict_id=False, write_content_size=False
        )
        sizes.append(
            sum(
                len(compressor.compress(text[start : start + 500].encode()))
                for start in (0, 500, 1000)
            )
        )
    bad, good = sizes
    assert pair.measures(pa.array([text]))[0, :2] == pytest.approx(
        [(bad - good) / (bad + good), good / 1500]
    )
    assert quality.scores(pa.array([""]))[0] == quality.prior == 0.5


def test_quality_model_separates_unseen_prose_from_junk_using_full_text(quality):
    random = np.random.default_rng(4)
    assert (
        quality.scores(
            pa.array([prose(random, size) for size in (30, 200, 20_000)])
        ).min()
        > 0.7
    )
    assert (
        quality.scores(
            pa.array([junk(random, size) for size in (30, 200, 20_000) * 3])
        ).max()
        < 0.3
    )
    assert (
        quality.scores(pa.array([f"{prose(random, 1000)} {junk(random, 20_000)}"]))[0]
        < 0.3
    )


@pytest.mark.parametrize(
    "disguise",
    [
        "DIMWIT!",
        "d.i.m.w.i.t",
        "d i m w i t",
        "numbxskull",
        "scouundrel",
        "block-head",
        "blockheads",
    ],
)
def test_detects_obfuscated_insult_at_end_of_long_text(toxicity, disguise):
    text = prose(np.random.default_rng(5), 5_000)
    clean_score, toxic_score = toxicity.scores(pa.array([text, f"{text} {disguise}"]))
    assert clean_score < 0.5 <= toxic_score


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_edge_case_rows_are_scored_independently(spark, request, name):
    model = request.getfixturevalue(name)
    corpus = documents(spark, EDGE_CASE_DOCUMENTS)
    expected = [
        (*row, model.scores(pa.array([row[1] or ""]))[0]) for row in EDGE_CASE_DOCUMENTS
    ]
    assert all(0 <= score <= 1 for *_, score in expected)
    assert rows(model.classify(corpus, 0.5), "doc_id", "text", "score") == sort_rows(
        expected
    )

    filtered_df = model.keep(corpus, 0.5, predicted=0)
    assert filtered_df.columns == corpus.columns
    assert rows(filtered_df, "doc_id", "text") == sort_rows(
        row[:2] for row in expected if row[2] < 0.5
    )
    assert model.classify(corpus.limit(0), 0.5).isEmpty()


@pytest.mark.parametrize("kind", [QualityModel, ToxicityModel])
@pytest.mark.parametrize(
    ("ones", "share"), [([], 1 / 2), (["some text", "more text"], 3 / 4)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, kind, ones, share):
    assert kind.fit(*make_labelled_documents(spark, [], ones)).scores(
        pa.array(["", "any text"])
    ) == pytest.approx(share)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.compression_quality, "quality"), (queries.kernel_toxicity, "toxic")],
)
def test_per_class_recall_is_high_on_held_out_documents(
    spark, samples_dir, query, label
):
    data_dir = f"{samples_dir}/sf0.1"
    held_out = to_pandas(query(spark, data_dir).where("held_out")).merge(
        to_pandas(run_sql("FROM labels", data_dir))
    )
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() > 0.9


@pytest.mark.parametrize(
    "query", [queries.compression_quality, queries.kernel_toxicity]
)
def test_held_out_labels_do_not_leak_into_scores(spark, tiny_dir, tmp_path, query):
    labels = pq.read_table(input_path(tiny_dir, "labels")).to_pandas()
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.doc_id
    ]
    labels.loc[is_held_out, ["quality", "toxic"]] ^= 1
    labels.to_parquet(input_path(tmp_path, "labels"))
    shutil.copyfile(
        input_path(tiny_dir, "documents"), input_path(tmp_path, "documents")
    )
    assert any(is_held_out) and rows(query(spark, str(tmp_path))) == rows(
        query(spark, tiny_dir)
    )
