"""Topic modelling jobs: fit topics to sentence nouns, tune hyperparameters, or apply stored topics and saved models."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from tastegrid.functions import text
from tastegrid.functions.aspects import STORED_TOPIC_ASPECTS, AspectMapping
from tastegrid.operators.topics.fitting import ModelSpec, fit_topics
from tastegrid.operators.topics.model import TopicModel
from tastegrid.operators.topics.naming import SEED_WORDS, aspects_from_seed_words
from tastegrid.operators.topics.nmf import Penalty, fit_nmf, model_from_topic_terms
from tastegrid.operators.topics.saving import SavedModel, load_model, save_model
from tastegrid.operators.topics.sentence_matrix import SentenceMatrix
from tastegrid.operators.topics.vocabulary import (
    Vocabulary,
    VocabularyLimits,
    build_corpus,
    deduplicate_sentences,
    with_documents,
    with_terms,
)
from tastegrid.scale.copies import drop_rare_duplicates
from tastegrid.scale.scratch import scratch_scope
from tastegrid.sources import schemas
from tastegrid.sources.tables import read_table, write_table

logger = logging.getLogger(__name__)


class NmfHyperparameters(NamedTuple):
    """Vocabulary limits and regularization for an NMF topic model."""

    limits: VocabularyLimits = VocabularyLimits()
    penalty: Penalty = Penalty()


class FittedTopics(NamedTuple):
    """Output tables of a topic modelling run: the topic terms, and the sentences with their topic weights."""

    topic_terms: DataFrame
    sentences: DataFrame


def with_stored_topics(
    corpus: DataFrame,
    stop_words: DataFrame,
    topic_terms: DataFrame,
    mapping: AspectMapping = STORED_TOPIC_ASPECTS,
    limits: VocabularyLimits = VocabularyLimits(),
    penalty: Penalty = Penalty(),
) -> DataFrame:
    """Add each sentence's dominant `topic` and its `aspect`, using the stored `topic_terms`."""
    model = model_from_topic_terms(
        topic_terms, Vocabulary.fit(corpus, stop_words, limits), penalty
    )
    return _with_aspects(corpus, model, mapping).drop("weight")


def with_fitted_topics(
    corpus: DataFrame,
    stop_words: DataFrame,
    model_folder: str,
    spec: ModelSpec = ModelSpec(),
    limits: VocabularyLimits = VocabularyLimits(),
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
) -> DataFrame:
    """Like `with_stored_topics`, but fit and save a new model, mapping its topics to aspects with `seed_words`."""
    model = fit_topics(corpus, Vocabulary.fit(corpus, stop_words, limits), spec)
    mapping = aspects_from_seed_words(model, seed_words)
    save_model(model, model_folder, mapping)
    return _with_aspects(corpus, model, mapping).drop("weight")


def with_saved_topics(sentences: DataFrame, saved_model: SavedModel) -> DataFrame:
    """Add `known_count` (in-vocabulary terms in `nouns`) and the dominant `topic` with its `weight` and `aspect`.

    Sentences are processed independently, with no refitting or shuffle.
    """
    known_count = size(
        text.filter_known_terms("terms", saved_model.model.vocabulary.terms)
    ).cast("bigint")
    return _with_aspects(
        with_terms(sentences).withColumn("known_count", known_count), *saved_model
    )


def _with_aspects(
    corpus: DataFrame, model: TopicModel, mapping: AspectMapping
) -> DataFrame:
    if not model.vocabulary.terms:
        logger.warning(
            "the vocabulary is empty, so no sentence gets an aspect; lower its least sentence count"
        )
    sentences = model.with_heaviest_topic(corpus).drop("terms", "topic_weights")
    return sentences.withColumn("aspect", mapping.aspect_of(col("topic")))


@scratch_scope()
def run_topic_modelling(
    spark: SparkSession,
    sentences: str,
    stop_words: str,
    output: str,
    spec: ModelSpec = ModelSpec(),
    limits: VocabularyLimits = VocabularyLimits(),
) -> FittedTopics:
    """Fit and save a model, and write `topic_sentences` with each sentence's topic weights and dominant topic."""
    stop_words_df = read_table(spark, stop_words, schemas.STOP_WORD_COLUMNS)
    corpus = build_corpus(read_table(spark, sentences, schemas.NOUN_SENTENCE_COLUMNS))
    model = fit_topics(corpus, Vocabulary.fit(corpus, stop_words_df, limits), spec)
    topic_sentences = with_documents(model.with_heaviest_topic(corpus)).drop("terms")
    return FittedTopics(
        save_model(model, output),
        write_table(topic_sentences, f"{output}/topic_sentences"),
    )


@scratch_scope()
def run_aspect_assignment(
    spark: SparkSession,
    sentences: str,
    stop_words: str,
    topic_terms: str,
    output: str,
    mapping: AspectMapping = STORED_TOPIC_ASPECTS,
    limits: VocabularyLimits = VocabularyLimits(),
    penalty: Penalty = Penalty(),
) -> DataFrame:
    """Assign each sentence a stored topic and its aspect, and write the `aspects` table for the recommender."""
    stop_words_df = read_table(spark, stop_words, schemas.STOP_WORD_COLUMNS)
    topic_terms_df = read_table(spark, topic_terms, schemas.TOPIC_TERM_COLUMNS)
    corpus = build_corpus(read_table(spark, sentences, schemas.NOUN_SENTENCE_COLUMNS))
    return write_table(
        with_stored_topics(
            corpus, stop_words_df, topic_terms_df, mapping, limits, penalty
        ),
        f"{output}/aspects",
    )


@scratch_scope()
def save_stored_topics(
    spark: SparkSession,
    sentences: str,
    stop_words: str,
    topic_terms: str,
    model: str,
    mapping: AspectMapping = STORED_TOPIC_ASPECTS,
    limits: VocabularyLimits = VocabularyLimits(),
    penalty: Penalty = Penalty(),
) -> None:
    """Save manually curated topics as a model, with the vocabulary and IDF weights fitted on `sentences`."""
    stop_words_df = read_table(spark, stop_words, schemas.STOP_WORD_COLUMNS)
    topic_terms_df = read_table(spark, topic_terms, schemas.TOPIC_TERM_COLUMNS)
    corpus = with_terms(
        deduplicate_sentences(
            read_table(spark, sentences, schemas.NOUN_SENTENCE_COLUMNS)
        )
    )
    save_model(
        model_from_topic_terms(
            topic_terms_df, Vocabulary.fit(corpus, stop_words_df, limits), penalty
        ),
        model,
        mapping,
    )


@scratch_scope()
def apply_saved_model(
    spark: SparkSession, sentences: str, model: str, output: str
) -> DataFrame:
    """Assign each sentence a topic and aspect using a saved model, and write the `aspects` table."""
    saved_model = load_model(spark, model)
    deduplicated_df = drop_rare_duplicates(
        read_table(spark, sentences, schemas.NOUN_SENTENCE_COLUMNS),
        schemas.SENTENCE_KEY,
    )
    return write_table(
        with_saved_topics(deduplicated_df, saved_model), f"{output}/aspects"
    )


@scratch_scope()
def tune_topics(
    spark: SparkSession,
    sentences: str,
    stop_words: str,
    output: str,
    settings: Mapping[str, NmfHyperparameters],
) -> DataFrame:
    """Fit and save a model under `models/<name>` for each hyperparameter set, and write a `settings` comparison table.

    The table has each model's hyperparameters, `term_count`, number of covered sentences and `objective`.
    Returns the topics of all models, with those columns added.
    """
    stop_words_df = read_table(spark, stop_words, schemas.STOP_WORD_COLUMNS)
    corpus = build_corpus(
        read_table(spark, sentences, schemas.NOUN_SENTENCE_COLUMNS), keep=[]
    )
    summaries, topics = [], []
    for name, (limits, penalty) in settings.items():
        matrix = SentenceMatrix(
            corpus, Vocabulary.fit(corpus, stop_words_df, limits), "tfidf"
        )
        model = fit_nmf(matrix, penalty=penalty)
        term_count = len(matrix.vocabulary.terms)
        if not term_count:
            logger.warning("setting %r leaves the vocabulary empty", name)
        metrics = {
            "term_count": term_count,
            "covered_count": matrix.covered_count,
            "objective": model.objective(matrix),
        }
        summary = {"setting": name, **asdict(limits), **asdict(penalty), **metrics}
        columns = {column: lit(value) for column, value in summary.items()}
        columns["covered_count"] = columns["covered_count"].cast("bigint")
        summaries.append(
            spark.range(1, numPartitions=1).withColumns(columns).drop("id")
        )
        topics.append(save_model(model, f"{output}/models/{name}").withColumns(columns))
    write_table(reduce(DataFrame.union, summaries), f"{output}/settings")
    return reduce(DataFrame.union, topics)
