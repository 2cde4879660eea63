"""Topic reports: top terms, coherence scores and per-review topic sequences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, desc, explode, expr, sort_array

from tastegrid.functions.text import filter_known_terms
from tastegrid.operators.topics.vocabulary import Vocabulary
from tastegrid.scale.joins import lookup_join
from tastegrid.scale.ranking import top_k

TOP_TERM_COUNT = 15


def top_terms(
    topic_terms: DataFrame, vocabulary: Vocabulary, k: int = TOP_TERM_COUNT
) -> DataFrame:
    """Return each topic's top `k` vocabulary terms by weight, with the number of sentences containing each."""
    known_terms = lookup_join(
        topic_terms.filter("weight > 0"),
        vocabulary.table.select("term", "doc_count"),
        "term",
    )
    ranked_terms = top_k(known_terms, ["topic"], [desc("weight"), "term"], k)
    return ranked_terms.select("topic", "rank", "term", "weight", "doc_count")


def topic_coherence(
    corpus: DataFrame, ranked_terms: DataFrame, topic_key: Sequence[str] = ("topic",)
) -> DataFrame:
    """Compute the UMass coherence of each topic's `top_terms` (Mimno et al., 2011), averaged over term pairs.

    Sentences are filtered to the ranked terms, whose number is bounded by the vocabulary size, and
    identical term sets are pre-aggregated before being exploded into pairs.
    """
    distinct_terms = (
        ranked_terms.select("term").distinct().toArrow()["term"].to_pylist()
    )
    cooccurrences = (
        corpus.select(filter_known_terms("terms", distinct_terms).alias("terms"))
        .groupBy(sort_array(array_distinct("terms")).alias("terms"))
        .count()
        .withColumn("term", explode("terms"))
        .withColumn("later_term", explode("terms"))
        .groupBy("term", "later_term")
        .agg(F.sum("count").alias("together"))
    )
    later_terms = ranked_terms.selectExpr(
        *topic_key, "term AS later_term", "rank AS later_rank"
    )
    return (
        ranked_terms.join(later_terms, list(topic_key))
        .filter("rank < later_rank")
        .join(cooccurrences, ["term", "later_term"], "left")
        .groupBy(*topic_key)
        .agg(
            expr("count(*) AS pair_count"),
            expr("avg(ln((coalesce(together, 0) + 1) / doc_count)) AS coherence"),
        )
    )


def review_topics(sentences: DataFrame) -> DataFrame:
    """Return one row per review with a `topics` array in sentence order, including nulls."""
    return sentences.groupBy("review_id").agg(
        expr("count(*) AS sentence_count"),
        expr("sort_array(collect_list(struct(sentence_idx, topic))).topic AS topics"),
    )
