"""Keyword-based aspect assignment from topic terms. It needs no corpus statistics, so it suits streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
)

from tastegrid.functions.aspects import STORED_TOPIC_ASPECTS, AspectMapping
from tastegrid.functions.ties import round_for_comparison
from tastegrid.operators.text.opinions import (
    has_opinion,
    sentiment_aggregates,
    with_opinions,
)
from tastegrid.operators.text.sentences import aggregate_per_sentence
from tastegrid.operators.text.tagging import lexicon_tagger
from tastegrid.operators.topics.model import get_topic_ids
from tastegrid.scale.joins import lookup_join


def mine_keyword_opinions(
    sentences: DataFrame,
    lexicon: DataFrame,
    topic_terms: DataFrame,
    mapping: AspectMapping = STORED_TOPIC_ASPECTS,
) -> DataFrame:
    """Add each sentence's strongest `topic`, its `strength` and `aspect`, and the sentiment metrics.

    A topic's strength is the sum of its weights for the sentence's nouns. Ties resolve to the higher
    topic id. If no topic has a positive strength, topic and aspect are null.
    """
    strength_cols = {
        topic: f"_strength_{i}" for i, topic in enumerate(get_topic_ids(topic_terms))
    }
    keywords = topic_terms.groupBy(col("term").alias("noun")).agg(
        lit(True).alias("is_keyword"),
        *(
            expr(f"max(weight) FILTER (WHERE topic = {topic}) AS {name}")
            for topic, name in strength_cols.items()
        ),
    )
    tokens = with_opinions(lexicon_tagger(lexicon)(sentences), lexicon)
    tokens = lookup_join(
        tokens.withColumn("noun", expr("if(pos = 'NOUN', lemma, NULL)")),
        keywords,
        "noun",
        "left",
    )
    agg_exprs = sentiment_aggregates() + [
        F.sum(name).alias(name) for name in strength_cols.values()
    ]
    # Explode a one-element array to evaluate it once. A plain column would be inlined into each topic or aspect filter.
    strongest = explode(array(_strongest(strength_cols)))
    return (
        aggregate_per_sentence(
            sentences, tokens, agg_exprs, col("is_keyword") | has_opinion()
        )
        .withColumn("_strongest", strongest)
        .selectExpr(
            "*", "_strongest.topic", "coalesce(_strongest.strength, 0) AS strength"
        )
        .withColumn("aspect", mapping.aspect_of(col("topic")))
        .drop("_strongest", *strength_cols.values())
    )


def _strongest(strength_cols: dict[int, str]) -> Column:
    struct_type = "struct<compared: double, topic: int, strength: double>"
    candidates = [
        when(
            col(name) > 0,
            struct(round_for_comparison(name), lit(topic), col(name)).cast(struct_type),
        )
        for topic, name in strength_cols.items()
    ]
    return array_max(array(*candidates).cast(f"array<{struct_type}>"))
