"""Offline evaluation of personalized recommendations against non-personalized baselines."""

import math
from datetime import datetime
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    element_at,
    explode,
    least,
    lit,
    log2,
    try_divide,
    when,
)

from tastegrid.functions.aspects import per_aspect
from tastegrid.functions.stars import MIDDLE
from tastegrid.functions.ties import round_for_comparison
from tastegrid.operators.scoring.discovery import top_k_unrated, eligible_businesses
from tastegrid.operators.scoring.matrix import RatingMatrix
from tastegrid.operators.scoring.preferences import preference_weights
from tastegrid.operators.scoring.ratings import TRAINING_END
from tastegrid.operators.scoring.satisfaction import LIST_LENGTH
from tastegrid.scale.scratch import materialize, materialize_with_count


def evaluate_top_k_lists(
    sentences: DataFrame, training_end: datetime = TRAINING_END, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute hits, recall and NDCG for three methods trained on the dated `rated_sentences` before `training_end`.

    A business is relevant to a user who first rates it in the test period, with a mean score above the midpoint.
    Test users have training ratings and a relevant business. The methods rank unrated businesses by user weights
    ('preference'), mean aspect score ('average') or rater count ('popular'). `business_count` is catalog coverage.
    """
    sentences = materialize(
        sentences.select("user_id", "business_id", "aspect", "score", "posted_at")
    )
    matrix = RatingMatrix.of(sentences.filter(col("posted_at") < training_end))
    relevant_pairs = materialize(
        sentences.groupBy("user_id", "business_id")
        .agg(
            (
                (F.min("posted_at") >= training_end)
                & (round_for_comparison(avg("score")) > MIDDLE)
            ).alias("is_hit")
        )
        .filter("is_hit")
    )
    relevant_counts = relevant_pairs.groupBy("user_id").agg(count("*").alias("likes"))
    test_users, user_count = materialize_with_count(
        preference_weights(matrix).join(relevant_counts, "user_id")
    )

    candidates = eligible_businesses(matrix)
    uniform_weight_users = test_users.withColumn("weight", per_aspect("1D"))
    method_inputs = {
        "preference": (test_users, candidates),
        "average": (uniform_weight_users, candidates),
        "popular": (
            uniform_weight_users,
            candidates.withColumn("business_score", per_aspect("double(audience)")),
        ),
    }
    recommendations = (
        top_k_unrated(matrix, *inputs, k).withColumn("method", lit(name))
        for name, inputs in method_inputs.items()
    )
    idcg_by_rank = lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    idcg = element_at(idcg_by_rank, least("likes", lit(k)).cast("int"))
    totals = (
        reduce(DataFrame.unionByName, recommendations)
        .join(test_users.select("user_id", "likes"), "user_id")
        .join(relevant_pairs, ["user_id", "business_id"], "left")
        .groupBy("method")
        .agg(
            count("is_hit").alias("hit_count"),
            count_distinct("business_id").alias("business_count"),
            F.sum(when(col("is_hit"), 1 / col("likes"))).alias("recall"),
            F.sum(when(col("is_hit"), 1 / log2(col("rank") + 1) / idcg)).alias("ndcg"),
        )
    )
    methods = sentences.sparkSession.range(1).select(
        explode(lit(list(method_inputs))).alias("method"),
        lit(user_count).cast("bigint").alias("user_count"),
    )
    mean_metrics = {name: try_divide(name, "user_count") for name in ("recall", "ndcg")}
    return methods.join(totals, "method", "left").fillna(0).withColumns(mean_metrics)
