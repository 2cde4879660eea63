"""Topic modelling queries over sentence nouns: term statistics, stored topics and model fitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, get, sort_array, zeroifnull

from tastegrid.functions.aspects import STORED_TOPIC_ASPECTS
from tastegrid.operators.topics import naming, nouns, reports
from tastegrid.operators.topics.fitting import ModelSpec, compare_models, fit_topics
from tastegrid.operators.topics.nmf import NmfModel, Penalty, model_from_topic_terms
from tastegrid.operators.topics.saving import save_model
from tastegrid.operators.topics.vocabulary import (
    Vocabulary,
    VocabularyLimits,
    build_corpus,
    deduplicate_sentences,
    with_documents,
    with_terms,
)
from tastegrid.plans.mining import run_mining
from tastegrid.plans.topics import (
    FittedTopics,
    NmfHyperparameters,
    apply_saved_model,
    run_aspect_assignment,
    run_topic_modelling,
    save_stored_topics,
    tune_topics,
)
from tastegrid.scale.scratch import materialize, create_scratch_folder
from tastegrid.sources.schemas import SENTENCE_KEY
from tastegrid.sources.tables import input_path, read_input, read_inputs

COMPARED_MODELS = [
    ModelSpec("nmf", 4),
    ModelSpec("nmf", 10),
    ModelSpec("nmf", 14),
    ModelSpec("lda", 4),
    ModelSpec("lda", 10),
]

COMPARED_SETTINGS = {
    "default": NmfHyperparameters(),
    "wide": NmfHyperparameters(
        VocabularyLimits(min_sentences=5), Penalty(l1_ratio=0.0)
    ),
    "narrow": NmfHyperparameters(
        VocabularyLimits(min_sentences=5, max_share=0.0625, max_terms=100),
        Penalty(1.0, 0.75),
    ),
}


def _load_corpus(
    spark: SparkSession, data_dir: str, *keep: str
) -> tuple[DataFrame, Vocabulary]:
    sentences, stop_words = read_inputs(spark, data_dir, "noun_sentences", "stop_words")
    corpus = build_corpus(sentences, keep)
    return corpus, Vocabulary.fit(corpus, stop_words)


def _fit_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    sentences, stop_words = read_inputs(spark, data_dir, "noun_sentences", "stop_words")
    return Vocabulary.fit(with_terms(deduplicate_sentences(sentences)), stop_words)


def _load_corpus_and_model(
    spark: SparkSession, data_dir: str, *keep: str
) -> tuple[DataFrame, NmfModel]:
    corpus, vocab = _load_corpus(spark, data_dir, *keep)
    return corpus, model_from_topic_terms(
        read_input(spark, data_dir, "topic_terms"), vocab
    )


def _run_modelling(spark: SparkSession, data_dir: str, spec: ModelSpec) -> FittedTopics:
    input_paths = [
        input_path(data_dir, name) for name in ("noun_sentences", "stop_words")
    ]
    return run_topic_modelling(spark, *input_paths, create_scratch_folder(spark), spec)


def noun_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each sentence's nouns into one document, dropping numeric tokens."""
    sentences = deduplicate_sentences(read_input(spark, data_dir, "noun_sentences"))
    return with_documents(sentences).select(*SENTENCE_KEY, "document", "word_count")


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic modelling vocabulary, filtered by document frequency."""
    return _fit_vocabulary(spark, data_dir).table


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each vocabulary term in each sentence."""
    corpus, vocab = _load_corpus(spark, data_dir, *SENTENCE_KEY)
    return vocab.term_rows(corpus, "counts").selectExpr(
        *SENTENCE_KEY, "term", "bigint(weight) AS term_count"
    )


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each sentence, using smoothed IDF."""
    corpus, vocab = _load_corpus(spark, data_dir, *SENTENCE_KEY)
    return vocab.term_rows(corpus, "tfidf")


def sentence_topic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sentence's non-negative weights over the stored topics."""
    corpus, model = _load_corpus_and_model(spark, data_dir, *SENTENCE_KEY)
    return model.weight_rows(corpus)


def dominant_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sentence's dominant stored topic and its margin over the next, to find ambiguous assignments."""
    corpus, model = _load_corpus_and_model(spark, data_dir, *SENTENCE_KEY)
    second_highest_weight = zeroifnull(get(sort_array("topic_weights", asc=False), 1))
    margin = (col("weight") - second_highest_weight).alias("lead")
    return model.with_heaviest_topic(corpus).select(
        *SENTENCE_KEY, "topic", "weight", margin
    )


def assign_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the topic job with the stored topics and return each sentence's dominant topic and aspect."""
    input_paths = [
        input_path(data_dir, name)
        for name in ("noun_sentences", "stop_words", "topic_terms")
    ]
    assignments = run_aspect_assignment(
        spark, *input_paths, create_scratch_folder(spark)
    )
    return assignments.select(
        *SENTENCE_KEY, "user_id", "business_id", "score", "topic", "aspect"
    )


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each review's stored topics in sentence order, e.g. '6,-,3', where '-' means no topic."""
    corpus, model = _load_corpus_and_model(spark, data_dir, *SENTENCE_KEY)
    topic_sequence = array_join(col("topics").cast("array<string>"), ",", "-")
    return reports.review_topics(model.with_heaviest_topic(corpus)).withColumn(
        "topics", topic_sequence
    )


def business_topic_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean weight of each stored topic across each business's sentences."""
    corpus, model = _load_corpus_and_model(spark, data_dir, "business_id")
    return model.mean_weights(corpus, "business_id")


def map_topics_to_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored topic's default aspect with the aspect inferred from manual labels."""
    corpus, model = _load_corpus_and_model(spark, data_dir, "aspect_label")
    return naming.compare_with_labels(model.with_heaviest_topic(corpus))


def topic_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored topic's top 15 terms by weight with their document frequency, for manual labelling."""
    top_terms = reports.top_terms(
        read_input(spark, data_dir, "topic_terms"), _fit_vocabulary(spark, data_dir)
    )
    return top_terms.withColumn("aspect", STORED_TOPIC_ASPECTS.aspect_of(col("topic")))


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored topic's coherence from the sentence-level co-occurrence of its top terms."""
    corpus, vocab = _load_corpus(spark, data_dir)
    top_terms = materialize(
        reports.top_terms(read_input(spark, data_dir, "topic_terms"), vocab)
    )
    return reports.topic_coherence(corpus, top_terms)


def model_review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the topic job to fit ten topics and return each sentence with its dominant topic."""
    fitted_topics = _run_modelling(spark, data_dir, ModelSpec("nmf"))
    return fitted_topics.sentences.select(*SENTENCE_KEY, "document", "topic", "weight")


def nmf_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ten-topic NMF model to the TF-IDF matrix and return the saved topics."""
    return save_model(
        fit_topics(*_load_corpus(spark, data_dir)), create_scratch_folder(spark)
    )


def lda_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ten-topic LDA model to the term counts and rank each topic's terms by probability."""
    return _run_modelling(spark, data_dir, ModelSpec("lda")).topic_terms.selectExpr(
        "topic",
        "term",
        "weight AS probability",
        "row_number() OVER (PARTITION BY topic ORDER BY weight DESC, term) AS rank",
    )


def choose_topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fit, coherence and diversity across algorithms and topic counts, and flag the selected model."""
    return compare_models(*_load_corpus(spark, data_dir), COMPARED_MODELS)


def tune_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted topics, coverage and objective for the default, wide and narrow hyperparameter settings."""
    input_paths = [
        input_path(data_dir, name) for name in ("noun_sentences", "stop_words")
    ]
    tuning_results = tune_topics(
        spark, *input_paths, create_scratch_folder(spark), COMPARED_SETTINGS
    )
    return tuning_results.select(
        "setting", "topic", "term", "weight", "covered_count", "objective"
    )


def apply_saved_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign topics and aspects to the sentences of unseen reviews using a saved model."""
    model_dir = create_scratch_folder(spark)
    output_dir = create_scratch_folder(spark)
    training_paths = [
        input_path(data_dir, name)
        for name in ("noun_sentences", "stop_words", "topic_terms")
    ]
    save_stored_topics(spark, *training_paths, model_dir)
    run_mining(
        spark,
        *(input_path(data_dir, name) for name in ("reviews", "lexicon", "stop_words")),
        output_dir,
    )
    assignments = apply_saved_model(
        spark, f"{output_dir}/sentences", model_dir, output_dir
    )
    return assignments.select(*SENTENCE_KEY, "known_count", "topic", "aspect", "weight")


def signature_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's top five terms by TF-IDF, such as signature dishes, with their mean scores."""
    return nouns.top_tfidf_terms(
        *read_inputs(spark, data_dir, "noun_sentences", "stop_words")
    )


def frequent_noun_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of terms that co-occur in at least 0.2% of sentences."""
    return nouns.frequent_term_sets(*_load_corpus(spark, data_dir))


def related_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each term's five nearest neighbours by learned word embeddings, to expand the topic term lists."""
    return nouns.related_terms(*_load_corpus(spark, data_dir))
