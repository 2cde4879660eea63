"""Matrix factorization of user-business scores, with user and business bias terms.

MLlib's ALS does not learn biases, which carry most of the signal in sparse ratings, and it shuffles all
ratings of a business to one task. Here the normal equations are built from sums, which Spark
partially aggregates map-side, and tasks only solve one small linear system per user or business.
"""

from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, coalesce, col, expr, lit, when

from tastegrid.functions.stars import MIDDLE, clamp_to_scale
from tastegrid.scale.convergence import iterate_with_limit
from tastegrid.scale.joins import JoinKey, lookup_join
from tastegrid.scale.scratch import materialize, materialize_measured, release

_BIAS_PENALTY = 3.0
_FACTOR_PENALTY = 10.0


@dataclass(frozen=True)
class LatentFactorModel:
    """Fitted model. The `taste` column of `users` and `businesses` holds a bias followed by `rank` latent factors."""

    mean: float
    rank: int
    users: DataFrame
    businesses: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted` (1 to 5) and `cold`, which flags an unseen user or business, whose terms default to zero."""
        joined = lookup_join(
            pairs, self.users.withColumnRenamed("taste", "_user"), "user_id", "left"
        )
        joined = lookup_join(
            joined,
            self.businesses.withColumnRenamed("taste", "_business"),
            "business_id",
            "left",
        )
        terms = [
            "_user[0]",
            "_business[0]",
            *(f"_user[{i}] * _business[{i}]" for i in range(1, self.rank + 1)),
        ]
        score = self.mean + expr(" + ".join(f"coalesce({term}, 0)" for term in terms))
        is_cold_start = expr("_user IS NULL OR _business IS NULL")
        return joined.select(
            *pairs.columns,
            is_cold_start.alias("cold"),
            clamp_to_scale(score).alias("predicted"),
        )


def fit_latent_factors(
    scores: DataFrame,
    rank: int = 3,
    seed: int = 1,
    tolerance: float = 1e-3,
    max_sweeps: int = 200,
) -> LatentFactorModel:
    """Fit the model by alternating least squares. Expects one `score` per `user_id` and `business_id`.

    Iterates until the relative decrease in regularized squared error is at most `tolerance`.
    """
    scores, metrics = materialize_measured(
        scores.select("user_id", "business_id", "score"),
        mean=coalesce(avg("score"), lit(MIDDLE)),
    )
    centered = scores.withColumn("score", col("score") - metrics["mean"])
    initial_factors = ", ".join(
        f"xxhash64({seed}, {i}, user_id) / {2.0**64}D" for i in range(rank)
    )
    users = materialize(
        scores.select("user_id")
        .distinct()
        .selectExpr("user_id", f"array(0D, {initial_factors}) AS taste")
    )
    user_key = JoinKey(scores, "user_id")
    business_key = JoinKey(scores, "business_id")
    loss = np.inf
    for _ in iterate_with_limit("the taste model", max_sweeps):
        businesses, business_metrics = _solve_factors(
            user_key.join(centered, users.drop("loss")), "business_id", rank
        )
        release(users)
        users, user_metrics = _solve_factors(
            business_key.join(centered, businesses.drop("loss")), "user_id", rank
        )
        previous_loss = loss
        loss = user_metrics["loss"] + business_metrics["penalty"]
        if previous_loss - loss <= tolerance * abs(loss):
            break
        release(businesses)
    return LatentFactorModel(
        metrics["mean"], rank, users.drop("loss"), businesses.drop("loss")
    )


def predict_new_pairs(sentences: DataFrame, training_end: datetime) -> DataFrame:
    """Train on mean user-business scores before `training_end` and predict the pairs first rated on or after it."""
    training_score = when(col("posted_at") < training_end, col("score"))
    pairs = materialize(
        sentences.groupBy("user_id", "business_id").agg(
            avg("score").alias("actual"), avg(training_score).alias("score")
        )
    )
    return fit_latent_factors(pairs.filter("score IS NOT NULL")).predict(
        pairs.filter("score IS NULL").drop("score")
    )


def _solve_factors(
    scores: DataFrame, key: str, rank: int
) -> tuple[DataFrame, dict[str, float]]:
    """Solve one ridge regression per key, holding the other side's bias and factors (`taste`) fixed.

    Also returns the solved side's total L2 `penalty` and its `loss` (penalty plus squared error).
    """
    features = ["1D", *(f"taste[{i}]" for i in range(1, rank + 1))]
    gram = ", ".join(f"sum({a} * {b})" for a in features for b in features)
    moments = ", ".join(f"sum({a} * (score - taste[0]))" for a in features)
    explained = " + ".join(f"taste[{i}] * moments[{i}]" for i in range(rank + 1))
    penalty = " + ".join(
        f"{weight}D * pow(taste[{i}], 2)" for i, weight in enumerate(_penalties(rank))
    )
    normal_equations = scores.groupBy(key).agg(
        expr(f"array({gram}) AS gram"),
        expr(f"array({moments}) AS moments"),
        expr("sum(pow(score - taste[0], 2)) AS squares"),
    )
    return materialize_measured(
        normal_equations.withColumn("taste", _ridge_solution(rank)).selectExpr(
            key, "taste", f"squares - ({explained}) AS loss"
        ),
        loss=expr("coalesce(sum(loss), 0)"),
        penalty=expr(f"coalesce(sum({penalty}), 0)"),
    )


def _penalties(rank: int) -> list[float]:
    return [_BIAS_PENALTY] + [_FACTOR_PENALTY] * rank


def _ridge_solution(rank: int) -> Column:
    size = rank + 1
    penalty = np.diag(_penalties(rank))

    @arrow_udf("array<double>")
    def solve(gram: pa.Array, moments: pa.Array) -> pa.Array:
        regularized_gram = gram.flatten().to_numpy().reshape(-1, size, size) + penalty
        solutions = np.linalg.solve(
            regularized_gram, moments.flatten().to_numpy().reshape(-1, size, 1)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(gram) + 1, dtype=np.int32) * size, solutions.ravel()
        )

    return solve("gram", "moments")
