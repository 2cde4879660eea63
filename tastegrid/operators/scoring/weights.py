"""A user's weight on each aspect of each business they rated: concern times requirement.

The formulas are defined on the cross product of users, businesses and aspects, but it is never
materialized. Concern is 0 wherever the user did not rate the business, and the contribution of
non-raters to a business's sum of deltas has a closed form.

Each function adds `per_aspect` arrays, whose elements are null where the metric does not apply.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.aspects import per_aspect, sum_over_aspects
from tastegrid.operators.scoring.matrix import RatingMatrix
from tastegrid.scale.scratch import materialize

# Fallback for the delta's numerator when a user has never rated an aspect.
UNRATED_REQUIREMENT = 0.1

# How far a rating is below the business's score; null if there is no rating.
_SHORTFALL_SQL = (
    "if(score[{i}] >= business_score[{i}], 0, business_score[{i}] - score[{i}])"
)


def rating_deltas(matrix: RatingMatrix) -> DataFrame:
    """Return the rated pairs with `delta`, which increases as a rating falls below the business's score."""
    delta = per_aspect(f"({_SHORTFALL_SQL} + 1) / business_score[{{i}}]")
    return matrix.with_businesses(matrix.pairs).withColumn("delta", delta)


def delta_sums(matrix: RatingMatrix) -> DataFrame:
    """Compute each business's `delta_sum` and `fallback_sum` over all users in the market, including non-raters."""
    # Pass the business-level columns through the aggregation to avoid a second join.
    passthrough_cols = (
        per_aspect(f"max({name}[{{i}}])").alias(name)
        for name in ("business_score", "rater_count")
    )
    shortfalls = (
        matrix.with_businesses(matrix.pairs)
        .groupBy(*matrix.business_key)
        .agg(per_aspect(f"sum({_SHORTFALL_SQL})").alias("shortfall"), *passthrough_cols)
    )
    return matrix.with_totals(shortfalls).withColumns(
        {
            "delta_sum": per_aspect(
                "(user_count + shortfall[{i}]) / business_score[{i}]"
            ),
            "fallback_sum": per_aspect(
                f"{UNRATED_REQUIREMENT}D * user_count / business_score[{{i}}]"
            ),
        }
    )


def with_pair_aspect_count(pairs: DataFrame) -> DataFrame:
    """Add `pair_aspect_count`, the number of aspects the user rated for the business."""
    return pairs.withColumn(
        "pair_aspect_count", sum_over_aspects("bigint(score[{i}] IS NOT NULL)")
    )


def compute_concerns(matrix: RatingMatrix) -> DataFrame:
    """Compute `concern` per rated pair: high if the user often rates an aspect few others rate for the business."""
    return _with_concern(
        matrix.with_totals(matrix.with_users(matrix.with_businesses(matrix.pairs)))
    )


def _with_concern(pairs: DataFrame) -> DataFrame:
    concern = per_aspect("""
        ((nullif(user_aspect_count[{i}], 0) + 1) / pair_aspect_count)
        * (business_count / (nullif(rater_count[{i}], 0) + 1))""")
    return with_pair_aspect_count(pairs).withColumn("concern", concern)


def compute_requirements(matrix: RatingMatrix) -> DataFrame:
    """Compute `requirement` per rated pair. `fallback` flags the aspects that the user never rated."""
    business_sums = materialize(delta_sums(matrix).drop("shortfall"))
    requirement = per_aspect("""
        if(user_aspect_count[{i}] > 0,
           delta_sum[{i}] / user_aspect_count[{i}],
           try_divide(fallback_sum[{i}], rater_count[{i}]))""")
    return matrix.with_users(
        matrix.by_business.join(matrix.pairs, business_sums)
    ).withColumns(
        {
            "requirement": requirement,
            "fallback": per_aspect("user_aspect_count[{i}] = 0"),
        }
    )


def aspect_weights(matrix: RatingMatrix) -> DataFrame:
    """Return the rated pairs with `score`, `business_score` and `weight`.

    A pair also has weights for aspects that the user rated only for other businesses.
    """
    weight = per_aspect("concern[{i}] * requirement[{i}]").alias("weight")
    pairs = _with_concern(compute_requirements(matrix))
    return pairs.select(
        *matrix.user_key, "business_id", "score", "business_score", weight
    )


def with_weight_sums(weights: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Add `weight_sum`, the user's total over all businesses and aspects, to the output of `aspect_weights`."""
    weights = materialize(weights)
    user_sums = weights.groupBy(*matrix.user_key).agg(
        F.sum(sum_over_aspects("weight[{i}]")).alias("weight_sum")
    )
    return matrix.by_user.join(weights, user_sums)
