"""Review text queries: sentence splitting, part-of-speech (POS) tagging, sentiment and business reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join

from tastegrid.operators.text import keywords, lexicon, opinions, reports, sentences
from tastegrid.operators.text.context_tagger import (
    ContextTagger,
    tokenize_labeled_sentences,
)
from tastegrid.operators.text.tagging import lexicon_tagger
from tastegrid.plans.mining import (
    refresh_sentences,
    run_mining,
    tag_review_tokens,
    train_tagger,
)
from tastegrid.scale.scratch import create_scratch_folder
from tastegrid.sources.schemas import SENTENCE_KEY
from tastegrid.sources.tables import input_path, read_input, read_inputs


def _load_sentences(
    spark: SparkSession, data_dir: str, *review_columns: str
) -> DataFrame:
    reviews = read_input(spark, data_dir, "reviews").select(
        "review_id", *review_columns, "text"
    )
    return sentences.split_sentences(reviews)


def _load_sentence_words(
    spark: SparkSession, data_dir: str, *word_lists: str
) -> DataFrame:
    lexicon_df, stop_words = read_inputs(spark, data_dir, "lexicon", "stop_words")
    words_df = opinions.with_word_lists(
        _load_sentences(spark, data_dir),
        lexicon_tagger(lexicon_df),
        stop_words,
        word_lists,
    )
    return words_df.select(*SENTENCE_KEY, *_join_word_arrays(*word_lists))


def _join_word_arrays(*word_lists: str) -> list[Column]:
    return [array_join(name, " ").alias(name) for name in word_lists]


def _train_and_save_tagger(spark: SparkSession, data_dir: str) -> str:
    model_dir = create_scratch_folder(spark)
    train_tagger(spark, input_path(data_dir, "tagged_sentences"), model_dir)
    return model_dir


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip non-ASCII characters from review text and split it into indexed sentences."""
    return _load_sentences(spark, data_dir, "user_id", "business_id")


def tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each token a POS tag and lemma from the lexicon, falling back to suffix rules."""
    tagger = lexicon_tagger(read_input(spark, data_dir, "lexicon"))
    tokens = tagger(_load_sentences(spark, data_dir)).filter("token IS NOT NULL")
    return tokens.select(*SENTENCE_KEY, "token_idx", "token", "pos", "lemma")


def train_pos_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a tagger, then return its predicted POS tags and lemmas for the test split."""
    test_df = read_input(spark, data_dir, "tagged_sentences").filter("split = 'test'")
    tagged_df = ContextTagger.load(spark, _train_and_save_tagger(spark, data_dir)).tag(
        tokenize_labeled_sentences(test_df)
    )
    return tagged_df.select("sentence_id", "token_idx", "token", "pos", "lemma")


def statistical_pos_tagging(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Assign each token a POS tag and lemma using a saved context-aware model.

    If no `model` directory is given, train a model on the manually tagged sentences first.
    """
    return tag_review_tokens(
        spark,
        input_path(data_dir, "reviews"),
        model or _train_and_save_tagger(spark, data_dir),
    )


def extract_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each sentence's noun lemmas and features (noun lemmas excluding stop words)."""
    return _load_sentence_words(spark, data_dir, "nouns", "features")


def opinion_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each sentence's opinion words: adjectives, adverbs and verbs."""
    return _load_sentence_words(spark, data_dir, "adjectives", "adverbs", "verbs")


def sentence_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sentence's sentiment, accounting for intensifiers and negation."""
    sentiment_df = opinions.with_sentiment(
        _load_sentences(spark, data_dir), read_input(spark, data_dir, "lexicon")
    )
    return sentiment_df.drop("sentence")


def mine_opinions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mining job and return the stored sentences with nouns, opinion words, sentiment and a 1-5 score."""
    input_paths = [
        input_path(data_dir, name) for name in ("reviews", "lexicon", "stop_words")
    ]
    word_columns = _join_word_arrays("nouns", "adjectives", "adverbs", "verbs")
    return run_mining(spark, *input_paths, create_scratch_folder(spark)).select(
        *SENTENCE_KEY,
        "user_id",
        "business_id",
        "sentence",
        *word_columns,
        "polarity",
        "subjectivity",
        "score"
    )


def refresh_sentence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored sentence scores after an incremental refresh that mines only the changed reviews."""
    job_kwargs = {
        "lexicon": input_path(data_dir, "lexicon"),
        "stop_words": None,
        "output": create_scratch_folder(spark),
    }
    run_mining(spark, input_path(data_dir, "reviews"), **job_kwargs)
    refreshed_df = refresh_sentences(
        spark, input_path(data_dir, "review_changes"), **job_kwargs
    )
    return refreshed_df.selectExpr(
        *SENTENCE_KEY, "polarity", "score", "change_id IS NOT NULL AS changed"
    )


def keyword_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sentence a topic and aspect by keyword matching against the topic terms."""
    lookup_tables = read_inputs(spark, data_dir, "lexicon", "topic_terms")
    tagged_df = keywords.mine_keyword_opinions(
        _load_sentences(spark, data_dir), *lookup_tables
    )
    return tagged_df.select(*SENTENCE_KEY, "topic", "aspect", "strength")


def star_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentences per cuisine in each of the nine polarity bins used for scoring."""
    return reports.score_histogram(
        *read_inputs(spark, data_dir, "businesses", "reviews", "lexicon")
    )


def sentiment_vs_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between mined sentiment and users' star ratings."""
    return reports.sentiment_vs_stars(
        *read_inputs(spark, data_dir, "reviews", "lexicon")
    )


def noun_opinion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent feature-adjective pairs for each business."""
    return reports.noun_opinion_pairs(
        *read_inputs(spark, data_dir, "reviews", "lexicon", "stop_words")
    )


def aspect_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most positive and most negative sentence for each business and aspect."""
    return reports.aspect_evidence(
        *read_inputs(spark, data_dir, "reviews", "lexicon", "topic_terms")
    )


def approx_frequent_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nouns that account for at least 0.2% of all noun occurrences, with approximate counts."""
    return reports.frequent_nouns(*read_inputs(spark, data_dir, "reviews", "lexicon"))


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review words missing from the lexicon, with their inferred POS tag and mean star rating."""
    return lexicon.find_missing_words(
        *read_inputs(spark, data_dir, "reviews", "lexicon")
    )


def spread_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate polarity to unknown adjectives from the adjectives linked to them by "and"."""
    return lexicon.propagate_polarity(
        _load_sentences(spark, data_dir), read_input(spark, data_dir, "lexicon")
    )
