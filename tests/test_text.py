"""Test text mining. The review texts in this module are synthetic."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, crc32

from tastegrid import cli
from tastegrid.operators.text import opinions
from tastegrid.operators.text.context_tagger import (
    ContextTagger,
    tokenize_labeled_sentences,
)
from tastegrid.operators.text.keywords import mine_keyword_opinions
from tastegrid.operators.text.lexicon import propagate_polarity
from tastegrid.operators.text.reports import frequent_nouns
from tastegrid.operators.text.sentences import split_sentences, tokenize
from tastegrid.operators.text.tagging import lexicon_tagger, python_tagger
from tastegrid.queries import text, text_sql
from tastegrid.scale.joins import BROADCAST_BYTES_SETTING
from tastegrid.scale.scratch import materialize
from tastegrid.sources.tables import input_path, read_input, read_inputs, read_table
from tests.building import LEXICON_SCHEMA, STOP_WORDS_SCHEMA, TOPIC_TERMS_SCHEMA, table
from tests.comparing import assert_same_rows, rows, run_sql, to_pandas
from tests.observing import executed_plans


@pytest.fixture
def lexicon(spark):
    polarities = {"awful": -1.0, "good": 0.5, "great": 0.75, "superb": 1.0}
    words = [
        *(
            (word, "ADJ", word, polarity, 0.75, None)
            for word, polarity in polarities.items()
        ),
        *((word, "OTHER", word, None, None, None) for word in ("the", "and", "we")),
        ("thing", "NOUN", "thing", None, None, None),
        ("hated", "VERB", "hate", -0.75, None, None),
        ("was", "VERB", "be", None, None, None),
        ("really", "ADV", "really", None, None, 1.25),
        ("not", "ADV", "not", None, None, None),
    ]
    return table(spark, LEXICON_SCHEMA, words)


@pytest.fixture
def stop_words(spark):
    return table(
        spark,
        STOP_WORDS_SCHEMA,
        [(word, "opinion") for word in ("was", "not", "not", "thing")],
    )


def split_review_text(spark, review):
    return split_sentences(
        table(spark, "review_id string, text string", [("r", review)])
    )


def fit_tagger_from_lexicon(sentences, lexicon):
    return ContextTagger.fit(tokenize(sentences).join(lexicon, "word"))


def test_mined_opinions_match_hand_computed_values(spark, lexicon, stop_words):
    review = "The pizzas and the thing was really great. We hated the café.. Not good. Superb. awful. 4.?"
    mined = opinions.with_scores(
        opinions.mine_sentences(split_review_text(spark, review), lexicon, stop_words)
    )
    assert rows(
        mined,
        "sentence_idx",
        "nouns",
        "features",
        "adjectives",
        "adverbs",
        "verbs",
        "polarity",
        "score",
    ) == [
        (0, ["pizza", "thing"], ["pizza"], ["great"], ["really"], [], 0.9375, 5.0),
        (1, ["caf"], ["caf"], [], [], ["hated"], -0.75, 1.5),
        (3, [], [], ["good"], [], [], -0.25, 2.5),
        (4, [], [], ["Superb"], [], [], 1.0, 5.0),
        (5, [], [], ["awful"], [], [], -1.0, 1.0),
        (6, [], [], [], [], [], 0.0, 3.0),
        (7, [], [], [], [], [], 0.0, 3.0),
    ]


def test_negation_scope_extends_only_across_intensifier(spark, lexicon):
    review = "not really superb. not the good. isn't not good. really. good"
    sentiment = opinions.with_sentiment(split_review_text(spark, review), lexicon)
    assert [row[1] for row in rows(sentiment, "sentence_idx", "polarity")] == [
        -0.5,
        0.5,
        -0.25,
        0.0,
        0.5,
    ]


def test_keyword_ties_resolve_to_higher_topic_id(spark, lexicon):
    topic_terms = table(
        spark,
        TOPIC_TERMS_SCHEMA,
        [(2, "pizza", 0.1), (8, "bill", 0.3), (3, "waiter", 0.0)],
    )
    tagged = mine_keyword_opinions(
        split_review_text(spark, "pizza pizzas pizza bill. pizza. waiter"),
        lexicon,
        topic_terms,
    )
    assert rows(tagged, "sentence_idx", "aspect", "strength") == [
        (0, "price", 0.3),
        (1, "food", 0.1),
        (2, None, 0.0),
    ]


def test_python_model_can_replace_lexicon_tagger(spark, lexicon, stop_words):
    def tag_by_previous_token(sentences):
        return [
            [
                ("NOUN" if prev == "the" else "VERB", token.upper())
                for prev, token in zip(["", *tokens], tokens)
            ]
            for tokens in sentences
        ]

    tagger = python_tagger(lambda: tag_by_previous_token)
    mined = opinions.mine_sentences(
        split_review_text(spark, "book the book good. !"), lexicon, stop_words, tagger
    )
    assert rows(mined, "nouns", "verbs", "polarity") == [
        ([], [], 0.0),
        (["BOOK"], ["book", "the", "good"], 0.5),
    ]


def test_context_tagger_tags_unknown_words_from_context(spark, lexicon):
    training_text = (
        "the thing was good. we hated the thing. the thing was really great. " * 5
    )
    tagger = fit_tagger_from_lexicon(split_review_text(spark, training_text), lexicon)
    tagged = tagger(
        split_review_text(spark, "The blorks was really blorks. We blorks the 12. !")
    )
    actual = rows(
        tagged.where("word IN ('blorks', '12')"),
        "sentence_idx",
        "token_idx",
        "pos",
        "lemma",
    )
    assert [row[2:] for row in actual] == [
        ("NOUN", "blork"),
        ("ADJ", "blorks"),
        ("VERB", "blorks"),
        ("NUM", "12"),
    ]


def test_context_tagger_outperforms_suffix_rules_on_unseen_words(
    spark, data_dir, tmp_path
):
    reviews, lexicon = read_inputs(spark, data_dir, "reviews", "lexicon")
    sentences = split_sentences(reviews.select("review_id", "text"))
    is_held_out = (crc32("word") % 5 == 0) & (col("pos") != "OTHER")
    train = lexicon.where(~is_held_out)
    held_out = lexicon.where(is_held_out).selectExpr("word", "pos AS truth")
    fit_tagger_from_lexicon(sentences, train).save(str(tmp_path))

    def accuracy(tagger):
        return (
            tagger(sentences)
            .join(held_out, "word")
            .selectExpr("avg(int(pos = truth))")
            .first()[0]
        )

    assert accuracy(ContextTagger.load(spark, str(tmp_path))) > max(
        0.8, accuracy(lexicon_tagger(train)) + 0.1
    )


def test_context_tagger_tags_every_token_and_matches_training_labels(spark, data_dir):
    predictions = to_pandas(text.statistical_pos_tagging(spark, data_dir))
    assert_same_rows(
        predictions.iloc[:, :4],
        to_pandas(run_sql(text_sql.TAG_TOKENS, data_dir)).iloc[:, :4],
    )
    assert predictions.notna().all(axis=None)

    train = to_pandas(
        tokenize_labeled_sentences(
            read_input(spark, data_dir, "tagged_sentences").where("split = 'train'")
        )
    )
    train["phrase"] = train.previous_token.str.lower() + " " + train.word
    bigrams = train.dropna(subset=["pos", "lemma"]).groupby("phrase")
    majority_tags = bigrams[["pos", "lemma"]].agg(lambda tags: tags.mode()[0])[
        bigrams.size() >= 3
    ]
    words = predictions.sort_values("token_idx").token.str.lower()
    predictions["phrase"] = (
        words.groupby([predictions.review_id, predictions.sentence_idx]).shift()
        + " "
        + words
    )
    joined = predictions.join(majority_tags, on="phrase", how="inner", rsuffix="_usual")
    assert (joined.pos == joined.pos_usual).mean() > 0.99 and (
        joined.lemma == joined.lemma_usual
    ).mean() > 0.99


def test_context_tagger_codegen_stays_under_jit_method_size_limit(
    spark, lexicon, fixed_partitions, capsys
):
    sentences = split_review_text(spark, "We hated the thing")
    fit_tagger_from_lexicon(sentences, lexicon)(sentences).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_large_context_tagger_returns_same_tags_and_shuffles_few_tokens(spark, lexicon):
    sentences = split_review_text(
        spark, "We hated the thing. " * 1000 + "The 2 pizzas was not really good. ?"
    )
    small_tagger = fit_tagger_from_lexicon(sentences, lexicon)
    unused_features = spark.range(20_000).selectExpr(
        "'neighbors' AS feature", "md5(string(id)) AS value"
    )
    large_tagger = ContextTagger(
        materialize(
            small_tagger.model.unionByName(unused_features, allowMissingColumns=True)
        )
    )
    columns = ["sentence_idx", "token_idx", "token", "pos", "lemma"]
    expected = rows(small_tagger(sentences), *columns)
    spark.conf.set(BROADCAST_BYTES_SETTING, 100_000)
    try:
        with executed_plans(spark) as plans:
            assert rows(large_tagger(sentences), *columns) == expected
    finally:
        spark.conf.unset(BROADCAST_BYTES_SETTING)
    assert 0 < plans.most_rows("Join", "_value") < 20


def test_tagger_accuracy_on_held_out_sentences(spark, data_dir):
    sentences = read_input(spark, data_dir, "tagged_sentences")
    train, test = (
        to_pandas(tokenize_labeled_sentences(sentences.where(col("split") == s)))
        for s in ("train", "test")
    )
    predictions = to_pandas(text.train_pos_tagger(spark, data_dir))
    joined = test.merge(
        predictions, on=["sentence_id", "token_idx", "token"], suffixes=("", "_found")
    )
    assert len(joined) == len(predictions) == len(test) and predictions.notna().all(
        axis=None
    )

    joined = joined.dropna(subset=["pos", "lemma"])
    tags_per_word = (
        (train.groupby("word").pos.value_counts(normalize=True) >= 0.2)
        .groupby("word")
        .sum()
    )
    is_correct = joined.pos == joined.pos_found
    tag_count = joined.word.map(tags_per_word)
    assert (
        is_correct.mean() > 0.96 and (joined.lemma == joined.lemma_found).mean() > 0.98
    )
    assert (
        is_correct[tag_count > 1].mean() > 0.85
        and is_correct[tag_count.isna()].mean() > 0.85
    )


def test_saved_tagger_disambiguates_pos_without_lexicon(
    spark, lexicon, stop_words, tmp_path
):
    as_verb = [("We", "OTHER", "we"), ("saw", "VERB", "see"), ("it", "OTHER", "it")]
    as_noun = [
        ("The", "OTHER", "the"),
        ("saw", "NOUN", "saw"),
        ("broke", "VERB", "break"),
    ]
    schema = "sentence_id long, split string, tokens array<struct<token string, pos string, lemma string>>"
    examples = [
        *(("train", tokens) for tokens in [as_verb, as_noun] * 3),
        *[("test", [("saw", "ADJ", "x")])] * 9,
    ]
    table(
        spark, schema, [(n, *example) for n, example in enumerate(examples)]
    ).write.parquet(f"{tmp_path}/tagged")
    reviews_path = input_path(f"{tmp_path}/data", "reviews")
    model_path = f"{tmp_path}/model"
    schema = "review_id string, user_id string, business_id string, text string"
    table(spark, schema, [("r", "u", "b", "we saw the saw")]).write.parquet(
        reviews_path
    )
    with pytest.raises(FileNotFoundError, match="no complete tagger"):
        text.statistical_pos_tagging(spark, f"{tmp_path}/data", model_path)

    cli.main(
        f"train-tagger --tagged-sentences {tmp_path}/tagged --model {model_path}".split()
    )
    tagged = text.statistical_pos_tagging(spark, f"{tmp_path}/data", model_path).where(
        "token = 'saw'"
    )
    assert rows(tagged, "token_idx", "pos", "lemma") == [
        (1, "VERB", "see"),
        (3, "NOUN", "saw"),
    ]

    lexicon.write.parquet(f"{tmp_path}/lexicon")
    stop_words.write.parquet(f"{tmp_path}/stops")
    vocab_args = f"--lexicon {tmp_path}/lexicon --stop-words {tmp_path}/stops"
    cli.main(
        f"mine --reviews {reviews_path} {vocab_args} --tagger {model_path} --output {tmp_path}".split()
    )
    assert rows(read_table(spark, f"{tmp_path}/sentences"), "nouns", "verbs") == [
        (["saw"], ["saw"])
    ]
    assert len(list((tmp_path / "sentences").iterdir())) == 1


def test_polarity_propagates_linearly_along_chain(spark, lexicon):
    chain = ["awful", *(f"{letter}ous" for letter in "abcdefg"), "superb"]
    actual = rows(
        propagate_polarity(
            split_review_text(spark, " and ".join(chain) + ". xful and yful"), lexicon
        )
    )
    assert actual == [
        (word, 2, pytest.approx(i / 4 - 1, abs=1e-9))
        for i, word in enumerate(chain[1:-1], start=1)
    ]


def test_polarity_propagation_matches_direct_linear_solve(spark, data_dir):
    edges = to_pandas(run_sql(text_sql.ADJECTIVE_LINKS, data_dir))
    seed_polarity = (
        to_pandas(run_sql("FROM lexicon", data_dir))
        .set_index("word")
        .polarity.fillna(0)
    )
    adjacency = pd.crosstab(
        np.r_[edges.word, edges.other], np.r_[edges.other, edges.word]
    )
    is_reachable = is_seed = adjacency.index.isin(seed_polarity.index)
    for _ in adjacency.index:
        is_reachable = is_reachable | (adjacency.to_numpy() @ is_reachable > 0)
    is_unlabeled = is_reachable & ~is_seed
    degrees = adjacency.sum(axis=1)[is_unlabeled]
    rhs = adjacency.loc[is_unlabeled, is_seed] @ seed_polarity[adjacency.index[is_seed]]
    polarity = np.linalg.solve(
        np.diag(degrees) - adjacency.loc[is_unlabeled, is_unlabeled], rhs
    )
    expected = pd.DataFrame(
        {"word": degrees.index, "link_count": degrees.to_numpy(), "polarity": polarity}
    )
    assert_same_rows(text.spread_polarity(spark, data_dir), expected)


def test_frequent_noun_estimates_are_within_error_bounds(spark, data_dir):
    exact = (
        to_pandas(run_sql(text_sql.EXACT_NOUN_COUNTS, data_dir)).set_index("noun").uses
    )
    estimates = (
        to_pandas(text.approx_frequent_nouns(spark, data_dir))
        .set_index("noun")
        .count_estimate
    )
    assert set(exact.index[exact >= 0.002 * exact.sum()]) <= set(estimates.index)
    assert exact[estimates.index].min() >= 0.001 * exact.sum()
    assert (estimates - exact[estimates.index]).abs().max() <= 0.001 * exact.sum()


def test_frequent_nouns_are_detected_when_long_tail_overflows_sketch(spark, lexicon):
    long_tail = [
        "".join(letters) + "x" for letters in product("bcdfghjklmnpq", repeat=4)
    ][:19_000]
    counts = {"pizza": 941, "waiter": 40, "napkin": 19}
    words = np.random.default_rng(14).permutation(
        [*long_tail, *Counter(counts).elements()]
    )
    reviews = table(
        spark,
        "review_id string, text string",
        [("r", " ".join(words))] * 2 + [("blank", None)],
    )
    actual = dict(rows(frequent_nouns(reviews, lexicon)))
    assert actual == {
        "pizza": pytest.approx(941, abs=20),
        "waiter": pytest.approx(40, abs=20),
    }
