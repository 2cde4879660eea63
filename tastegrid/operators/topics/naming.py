"""Map topics to aspects using labelled sentences or seed words."""

import logging
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from tastegrid.functions.aspects import STORED_TOPIC_ASPECTS, AspectMapping
from tastegrid.operators.topics.model import NEGLIGIBLE_WEIGHT, TopicModel

# Nouns that strongly indicate a sentence's aspect.
SEED_WORDS = {
    "food": [
        "food",
        "dish",
        "meal",
        "flavor",
        "pizza",
        "pasta",
        "sauce",
        "salad",
        "steak",
        "dessert",
        "wine",
    ],
    "service": [
        "service",
        "staff",
        "waiter",
        "waitress",
        "server",
        "manager",
        "host",
        "order",
        "reservation",
    ],
    "price": [
        "price",
        "cost",
        "bill",
        "value",
        "money",
        "dollar",
        "deal",
        "discount",
        "coupon",
    ],
    "ambiance": [
        "ambiance",
        "atmosphere",
        "decor",
        "music",
        "noise",
        "room",
        "table",
        "patio",
        "view",
    ],
}

# A topic maps to an aspect only if the aspect's seed words account for at least this fraction of its weight.
MIN_SEED_SHARE = 0.01

logger = logging.getLogger(__name__)


def seed_shares(
    model: TopicModel, seed_words: Mapping[str, Sequence[str]] = SEED_WORDS
) -> dict[int, dict[str, float]]:
    """Return the fraction of each topic's weight that comes from each aspect's seed words."""
    shares = model.matrix / np.maximum(
        model.matrix.sum(axis=1, keepdims=True), NEGLIGIBLE_WEIGHT
    )
    seed_masks = {
        aspect: np.isin(model.vocabulary.terms, words)
        for aspect, words in seed_words.items()
    }
    return {
        topic: {
            aspect: float(row[is_seed].sum()) for aspect, is_seed in seed_masks.items()
        }
        for topic, row in zip(model.topics, shares, strict=True)
    }


def aspects_from_seed_words(
    model: TopicModel, seed_words: Mapping[str, Sequence[str]] = SEED_WORDS
) -> AspectMapping:
    """Map each topic to the aspect with the highest seed share. Log and omit topics below `MIN_SEED_SHARE`."""
    topic_shares = seed_shares(model, seed_words).items()
    mapping = AspectMapping(
        {
            topic: max(shares, key=shares.get)
            for topic, shares in topic_shares
            if max(shares.values()) >= MIN_SEED_SHARE
        }
    )
    if unmapped_topics := [
        topic for topic in model.topics if topic not in mapping.by_topic
    ]:
        logger.warning(
            "no seed words name the topics %s, so they count as %s",
            unmapped_topics,
            mapping.otherwise,
        )
    return mapping


def compare_with_labels(
    sentences: DataFrame, mapping: AspectMapping = STORED_TOPIC_ASPECTS
) -> DataFrame:
    """Compare each topic's most frequent `aspect_label` with the aspect assigned by `mapping`."""
    return (
        sentences.filter("aspect_label IS NOT NULL")
        .groupBy("topic", "aspect_label")
        .agg(count("topic").alias("sentences"))
        .filter("sentences > 0")
        .withColumn("default_aspect", mapping.aspect_of(col("topic")))
        .groupBy("topic")
        .agg(
            expr("sum(sentences) AS labelled_count"),
            expr("min(struct(-sentences, aspect_label)).aspect_label AS best_aspect"),
            expr("max(sentences) / sum(sentences) AS best_share"),
            expr("min(default_aspect) AS default_aspect"),
            expr(
                "sum(if(aspect_label = default_aspect, sentences, 0)) / sum(sentences) AS default_share"
            ),
        )
    )
