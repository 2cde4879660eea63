"""Summaries of mined review text, per cuisine, business and star rating."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    spark_partition_id,
    split,
    zeroifnull,
)

from tastegrid.functions.stars import STAR_SCALE, is_valid_score, star_score
from tastegrid.operators.places.restaurants import restaurant_cuisines
from tastegrid.operators.text.keywords import mine_keyword_opinions
from tastegrid.operators.text.opinions import (
    mine_sentences,
    with_sentiment,
    with_scores,
)
from tastegrid.operators.text.sentences import split_sentences, text_task_bytes
from tastegrid.operators.text.tagging import lexicon_tagger
from tastegrid.scale.copies import estimate_task_count
from tastegrid.scale.joins import JoinKey, lookup_join
from tastegrid.scale.ranking import top_k
from tastegrid.scale.scratch import materialize

# Sketches are merged in this many groups first, so that no task receives one from every partition.
_SKETCH_GROUPS = 256

# Mined rows are much smaller than their tokens, so one task aggregates the output of this many mining tasks.
_MINING_TASKS_PER_SUMMARY = 4

_Transform = Callable[[DataFrame], DataFrame]


def _business_sentences(reviews: DataFrame) -> DataFrame:
    return split_sentences(
        reviews.filter("business_id IS NOT NULL").select(
            "review_id", "business_id", "text"
        )
    )


def _summarize_per_business(
    reviews: DataFrame, extract: _Transform, aggregate: _Transform
) -> DataFrame:
    """Apply `extract` to the reviews' sentences, then `aggregate`, whose grouping keys must include the business.

    Extracted rows are shuffled once, by business, with a partition count based on the input size. Only skewed
    businesses, with too many reviews for one task, use map-side partial aggregation followed by a merge.
    """
    non_skewed, skewed = JoinKey(
        reviews.filter("business_id IS NOT NULL"), "business_id"
    ).split()
    num_partitions = estimate_task_count(
        reviews, _MINING_TASKS_PER_SUMMARY * text_task_bytes(reviews)
    )
    num_partitions = (
        num_partitions or reviews.sparkSession.sparkContext.defaultParallelism
    )
    summary = aggregate(
        extract(_business_sentences(non_skewed)).repartition(
            num_partitions, "business_id"
        )
    )
    return (
        summary
        if skewed is None
        else summary.unionByName(aggregate(extract(_business_sentences(skewed))))
    )


def score_histogram(
    businesses: DataFrame, reviews: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Count each cuisine's sentences in all nine score bins, which span that cuisine's polarity range."""
    sentences = with_sentiment(_business_sentences(reviews), lexicon)
    business_counts = materialize(sentences.groupBy("business_id", "polarity").count())
    histogram = materialize(
        lookup_join(business_counts, restaurant_cuisines(businesses), "business_id")
        .groupBy("cuisine", "polarity")
        .agg(F.sum("count").alias("count"))
    )
    ranges = histogram.groupBy("cuisine").agg(
        F.min("polarity").alias("low"), F.max("polarity").alias("high")
    )
    non_empty_bins = (
        lookup_join(histogram, ranges, "cuisine")
        .groupBy(
            "cuisine",
            star_score(col("polarity"), col("low"), col("high")).alias("score"),
        )
        .agg(
            F.sum("count").alias("sentence_count"),
            F.min("polarity").alias("min_polarity"),
            F.max("polarity").alias("max_polarity"),
        )
    )
    all_bins = ranges.select("cuisine", explode(lit(STAR_SCALE)).alias("score"))
    return all_bins.join(non_empty_bins, ["cuisine", "score"], "left").fillna(
        {"sentence_count": 0}
    )


def sentiment_vs_stars(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Summarize the distribution of per-review mean sentence scores for each star rating.

    The exact median is computed from a histogram of those means, so no task holds all of a rating's reviews.
    """
    sentences = with_sentiment(
        split_sentences(reviews.select("review_id", "stars", "text")), lexicon
    )
    return (
        with_scores(sentences.select("review_id", "stars", "polarity"))
        .filter(is_valid_score(col("stars")))
        .groupBy("review_id", "stars")
        .agg(avg("score").alias("text_score"))
        .groupBy("stars", "text_score")
        .agg(count("*").alias("reviews"))
        .groupBy("stars")
        .agg(
            expr("sum(reviews) AS review_count"),
            expr("sum(text_score * reviews) / sum(reviews) AS mean_score"),
            expr("percentile(text_score, 0.5, reviews) AS median_score"),
            expr("sum(if(abs(text_score - stars) <= 1, reviews, 0)) AS within_one"),
        )
    )


def noun_opinion_pairs(
    reviews: DataFrame, lexicon: DataFrame, stop_words: DataFrame, k: int = 10
) -> DataFrame:
    """Return each business's top `k` feature-adjective pairs by sentence co-occurrence count."""

    def extract_word_lists(sentences: DataFrame) -> DataFrame:
        return (
            mine_sentences(sentences, lexicon, stop_words)
            .filter("size(features) > 0 AND size(adjectives) > 0")
            .selectExpr(
                "business_id",
                "features",
                "lower(array_join(adjectives, ' ')) AS adjectives",
                "polarity",
            )
        )

    # There are more pairs than words, so explode into pairs only after the shuffle.
    def count_pairs(word_lists: DataFrame) -> DataFrame:
        return (
            word_lists.withColumn("features", array_distinct("features"))
            .withColumn("adjective", explode(array_distinct(split("adjectives", " "))))
            .withColumn("noun", explode("features"))
            .groupBy("business_id", "noun", "adjective")
            .agg(count("*").alias("sentence_count"), avg("polarity").alias("polarity"))
        )

    pairs = _summarize_per_business(reviews, extract_word_lists, count_pairs)
    return top_k(
        pairs, ["business_id"], [desc("sentence_count"), "noun", "adjective"], k
    ).selectExpr(
        "business_id",
        "rank",
        "noun",
        "adjective",
        "sentence_count",
        "round(polarity, 12) AS mean_polarity",
    )


def aspect_evidence(
    reviews: DataFrame, lexicon: DataFrame, topic_terms: DataFrame
) -> DataFrame:
    """Count positive and negative sentences per business and aspect, and return the strongest of each."""
    count_cols = ["sentence_count", "positive_count", "negative_count"]
    quote_cols = ["best", "worst"]

    def extract_review_evidence(sentences: DataFrame) -> DataFrame:
        return (
            mine_keyword_opinions(sentences, lexicon, topic_terms)
            .filter("topic IS NOT NULL")
            .groupBy("review_id", "business_id", "aspect")
            .agg(
                expr("count(*) AS sentence_count"),
                expr("count_if(polarity > 0) AS positive_count"),
                expr("count_if(polarity < 0) AS negative_count"),
                expr(
                    f"min(if(polarity > 0, struct(-polarity AS place, sentence_idx, sentence), NULL)) AS best"
                ),
                expr(
                    f"min(if(polarity < 0, struct(polarity AS place, sentence_idx, sentence), NULL)) AS worst"
                ),
            )
            .selectExpr(
                "* EXCEPT (review_id, best, worst)",
                "if(positive_count + negative_count > 0, review_id, NULL) AS review_id",
                *(
                    f"{quote}.{field} AS {quote}_{field}"
                    for quote in quote_cols
                    for field in ("place", "sentence")
                ),
            )
        )

    def merge_evidence(evidence: DataFrame) -> DataFrame:
        top_sentence_sql = "min(if({0}_place IS NULL, NULL, struct({0}_place, review_id, {0}_sentence))).{0}_sentence"
        return evidence.groupBy("business_id", "aspect").agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in count_cols),
            *(
                expr(top_sentence_sql.format(quote)).alias(f"{quote}_sentence")
                for quote in quote_cols
            ),
        )

    return _summarize_per_business(reviews, extract_review_evidence, merge_evidence)


def frequent_nouns(
    reviews: DataFrame, lexicon: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return every noun lemma making up at least `min_support` of all noun tokens, and none below half of that.

    A frequent-items sketch avoids counting the long tail exactly. It is sized so that its error
    bound, 3.5 / capacity as a fraction of the tokens, stays below a quarter of `min_support`.
    """
    capacity = int(16 / min_support)
    max_results = int(2 / min_support)
    tokens = lexicon_tagger(lexicon)(
        split_sentences(reviews.select("review_id", "text"))
    )
    return (
        tokens.filter("pos = 'NOUN'")
        .groupBy(spark_partition_id() % _SKETCH_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(lemma, {capacity}) AS sketch"),
            count("*").alias("tokens"),
        )
        .groupBy(lit("all nouns"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
            F.sum("tokens").alias("tokens"),
        )
        .selectExpr(
            "tokens",
            f"inline(approx_top_k_estimate(sketch, {max_results})) AS (noun, count_estimate)",
        )
        .filter(col("count_estimate") >= 0.75 * min_support * col("tokens"))
        .drop("tokens")
    )
