"""Lexicon expansion: find out-of-vocabulary (OOV) words and infer the polarity of OOV adjectives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count

from tastegrid.functions.stars import valid_score_or_null
from tastegrid.functions.text import guess_word_class, is_number
from tastegrid.operators.graphs.harmonic import propagate_values
from tastegrid.operators.text.sentences import split_sentences, tokenize
from tastegrid.scale.joins import lookup_join


def find_missing_words(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the words missing from the lexicon, with their guessed class, counts and mean review stars."""
    words = tokenize(
        split_sentences(reviews.select("review_id", "stars", "text"))
    ).filter(~is_number(col("word")))
    return (
        lookup_join(words, lexicon.select("word"), "word", "anti")
        .groupBy("review_id", "stars", "word")
        .agg(count("*").alias("uses"))
        .groupBy("word")
        .agg(
            guess_word_class(col("word")).alias("pos"),
            F.sum("uses").alias("token_count"),
            count("*").alias("review_count"),
            avg(valid_score_or_null(col("stars"))).alias("mean_stars"),
        )
    )


def propagate_polarity(sentences: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Infer the polarity of OOV adjectives from the adjectives conjoined to them by "and".

    Each word gets the weighted mean polarity of its neighbors. Lexicon words are anchors with a fixed polarity,
    or 0 if they have none. Words with no path to an anchor are excluded.
    """
    edges = _build_adjective_edges(sentences, lexicon).toDF(
        "node", "other", "weight", "anchor"
    )
    return propagate_values(edges).toDF("word", "link_count", "polarity")


def _build_adjective_edges(sentences: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count how often each OOV adjective `word` is conjoined with `other`, and add the latter's `anchor` polarity."""
    edges = (
        tokenize(sentences.filter("contains(lower(sentence), 'and')"))
        .filter("word = 'and'")
        .selectExpr("lower(previous_token) AS a", "lower(next_token) AS b")
        .filter("a != b")
        .selectExpr("stack(2, a, b, b, a) AS (word, other)")
        .groupBy("word", "other")
        .agg(count("*").alias("links"))
        .filter(guess_word_class(col("word")) == "ADJ")
    )
    anchors = lexicon.selectExpr(
        "word AS other", "pos", "coalesce(polarity, 0) AS anchor"
    )
    oov_edges = lookup_join(edges, lexicon.select("word"), "word", "anti")
    return (
        lookup_join(oov_edges, anchors, "other", "left")
        .filter(coalesce("pos", guess_word_class(col("other"))) == "ADJ")
        .select("word", "other", "links", "anchor")
    )
