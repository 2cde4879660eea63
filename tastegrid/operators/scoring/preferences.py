"""Preference weights per user and aspect, which also apply to businesses the user has never rated."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from tastegrid.functions.aspects import per_aspect, sum_over_aspects
from tastegrid.operators.scoring.matrix import RatingMatrix
from tastegrid.operators.scoring.ratings import TRAINING_END
from tastegrid.operators.scoring.weights import UNRATED_REQUIREMENT, rating_deltas
from tastegrid.scale.joins import JoinKey, lookup_join
from tastegrid.scale.scratch import materialize, materialize_measured


def preference_weights(matrix: RatingMatrix) -> DataFrame:
    """Compute each user's `visit_count` and `per_aspect` arrays `concern`, `requirement` and their product `weight`.

    `concern` compares how often the user rates an aspect with how often businesses are rated on it.
    `requirement` is the user's mean delta, or a small fallback value if they never rated the aspect.
    Weights are positive, or null for an aspect with no ratings in the market.
    """
    market_stats = matrix.businesses.groupBy(*matrix.market).agg(
        per_aspect("count(*) / (count(business_score[{i}]) + 1)").alias("rarity"),
        per_aspect(f"avg({UNRATED_REQUIREMENT}D / business_score[{{i}}])").alias(
            "stand_in"
        ),
    )
    user_stats = (
        rating_deltas(matrix)
        .groupBy(*matrix.user_key)
        .agg(
            count("*").alias("visit_count"),
            per_aspect("(count(score[{i}]) + 1) / count(*)").alias("habit"),
            per_aspect("avg(delta[{i}])").alias("mean_delta"),
        )
    )
    return (
        lookup_join(user_stats, market_stats, matrix.market)
        .select(
            *matrix.user_key,
            "visit_count",
            per_aspect("habit[{i}] * rarity[{i}]").alias("concern"),
            per_aspect("coalesce(mean_delta[{i}], stand_in[{i}])").alias("requirement"),
        )
        .withColumn("weight", per_aspect("concern[{i}] * requirement[{i}]"))
    )


def weighted_business_score(weight_expr: str = "weight[{i}]") -> Column:
    """Return the mean of the non-null `business_score` values, weighted by a `per_aspect` SQL expression."""
    weighted_sum = sum_over_aspects(f"({weight_expr}) * business_score[{{i}}]")
    return weighted_sum / sum_over_aspects(
        f"if(business_score[{{i}}] IS NULL, 0, {weight_expr})"
    )


def evaluate_predictions(
    sentences: DataFrame, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Compute MAE and RMSE for three predictors on user-business pairs first rated at or after `training_end`.

    The predictors are the global mean training score, the business's mean aspect score, and that mean
    weighted by the user's preferences. Pairs with a cold-start user or business are excluded.
    """
    is_training = col("is_training")
    sentences, metrics = materialize_measured(
        sentences.select(
            "user_id",
            "business_id",
            "aspect",
            "score",
            (col("posted_at") < training_end).alias("is_training"),
        ),
        mean=avg(when(is_training, col("score"))),
    )
    matrix = RatingMatrix.of(sentences.filter(is_training))
    new_pairs = materialize(
        sentences.filter(~is_training)
        .groupBy("user_id", "business_id")
        .agg(avg("score").alias("actual"))
        .join(matrix.pairs, ["user_id", "business_id"], "anti")
    )
    test_pairs = lookup_join(new_pairs, preference_weights(matrix), "user_id")
    test_pairs = JoinKey(new_pairs, "business_id").join(test_pairs, matrix.businesses)
    predictions = {
        "global_mean": lit(metrics["mean"]).cast("double"),
        "business_mean": weighted_business_score("1"),
        "preference": weighted_business_score(),
    }
    results = [
        _error_metrics(method, predicted - col("actual"))
        for method, predicted in predictions.items()
    ]
    return test_pairs.agg(array(*results).alias("results")).select(inline("results"))


def _error_metrics(method: str, error: Column) -> Column:
    return struct(
        lit(method).alias("method"),
        count("*").alias("pair_count"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(F.pow(error, 2))).alias("rmse"),
    )
