"""Aspect classification trained on hand-labelled sentences, as an alternative to topic modelling."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat_ws,
    count,
    explode_outer,
    expr,
    lit,
    md5,
    sort_array,
    struct,
    unhex,
    when,
)

from tastegrid.functions.aspects import ASPECTS, per_aspect
from tastegrid.scale.joins import lookup_join
from tastegrid.scale.scratch import materialize_measured

# Log counts are summed in fixed point so that summation order cannot affect ties.
_FIXED_POINT_SCALE = 10**6


def with_split(sentences: DataFrame) -> DataFrame:
    """Add `split`: labelled first sentences are 'test', other labelled ones 'train', the rest 'unlabelled'."""
    split = when(col("sentence_idx") == 0, "test").otherwise("train")
    return sentences.withColumn(
        "split", when(col("aspect_label").isin(ASPECTS), split).otherwise("unlabelled")
    )


@dataclass(frozen=True)
class AspectClassifier:
    """Multinomial naive Bayes with add-one smoothing, stored as a DataFrame to support any vocabulary size.

    `counts` has each `term` with its frequency per aspect (`uses`). The list fields hold totals in `ASPECTS` order.
    """

    counts: DataFrame
    term_count: int
    uses: list[int]
    sentences: list[int]

    def transform(self, sentences: DataFrame) -> DataFrame:
        """Predict each sentence's `aspect` from its `terms`, using the most frequent label if no term is known."""
        keyed = sentences.withColumn(
            "_bag", unhex(md5(concat_ws(" ", sort_array("terms"))))
        )
        distinct_bags = keyed.select("_bag", "terms").dropDuplicates(["_bag"])
        log_counts = per_aspect(
            f"coalesce(sum(bigint(log1p(uses[{{i}}]) * {_FIXED_POINT_SCALE})), 0) / {_FIXED_POINT_SCALE}"
        )
        class_scores = [
            struct(
                col("evidence")[i]
                + math.log(sentence_count)
                - col("known") * math.log(max(1, token_count + self.term_count)),
                lit(aspect).alias("aspect"),
            )
            for i, (aspect, token_count, sentence_count) in enumerate(
                zip(ASPECTS, self.uses, self.sentences, strict=True)
            )
            if sentence_count
        ]
        predicted_aspect = (
            array_max(array(*class_scores))["aspect"]
            if class_scores
            else lit(ASPECTS[0])
        )
        predictions = (
            lookup_join(
                distinct_bags.select("_bag", explode_outer("terms").alias("term")),
                self.counts,
                "term",
                "left",
            )
            .groupBy("_bag")
            .agg(log_counts.alias("evidence"), count("uses").alias("known"))
            .select("_bag", predicted_aspect.alias("aspect"))
        )
        return lookup_join(keyed.drop("aspect"), predictions, "_bag").drop("_bag")


def fit_aspect_classifier(labelled_sentences: DataFrame) -> AspectClassifier:
    """Fit the classifier by counting `terms` per `aspect_label` in a single pass."""
    # Append an empty sentinel term to every sentence so that the same pass also counts sentences.
    counts, metrics = materialize_measured(
        labelled_sentences.selectExpr(
            "explode(array_append(terms, '')) AS term", "aspect_label"
        )
        .groupBy("term")
        .agg(per_aspect("count_if(aspect_label = {aspect})").alias("uses")),
        term_count=expr("count_if(term != '')"),
        uses=per_aspect("coalesce(sum(if(term != '', uses[{i}], 0)), 0)"),
        sentences=per_aspect("coalesce(sum(if(term = '', uses[{i}], 0)), 0)"),
    )
    return AspectClassifier(counts.filter("term != ''"), **metrics)
