"""Business scores adjusted for rater bias and small sample sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tastegrid.operators.graphs.linear_system import solve
from tastegrid.operators.scoring.ratings import business_ratings
from tastegrid.scale.joins import JoinKey, lookup_join
from tastegrid.scale.ranking import with_unique_id
from tastegrid.scale.scratch import materialize, materialize_measured

SHRINKAGE = 5.0

_TOLERANCE = 1e-8


def debiased_scores(ratings: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """Compute `adjusted_score` per business and aspect: the global mean of the `user_ratings` plus a bias term.

    Ridge regression models each rating as the global mean plus a user bias and a business-aspect bias.
    The optimal user bias has a closed form given the business-aspect biases. Substituting it leaves a
    smaller system over business aspects only, which needs half as many iterations.
    """
    ratings, metrics = materialize_measured(
        ratings, mean=expr("coalesce(avg(score), 0)")
    )
    centered_score = col("score") - metrics["mean"]
    business_aspects = with_unique_id(
        business_ratings(ratings).withColumnRenamed("score", "raw_score"), "key"
    )
    users = with_unique_id(
        ratings.groupBy("user_id").agg(
            (count("*") + shrinkage).alias("inertia"),
            F.sum(centered_score).alias("user_surplus"),
        ),
        "user",
    )
    keyed_ratings = lookup_join(
        ratings,
        business_aspects.select("business_id", "aspect", "key"),
        ["business_id", "aspect"],
    )
    edges = materialize(
        JoinKey(ratings, "user_id")
        .join(keyed_ratings, users)
        .select(
            "user",
            "key",
            "inertia",
            (centered_score - col("user_surplus") / col("inertia")).alias("target"),
        )
    )
    by_key = JoinKey(edges, "key")
    by_user = JoinKey(edges, "user")

    def apply_user_coupling(biases: DataFrame) -> DataFrame:
        user_means = (
            by_key.join(edges, biases)
            .groupBy("user")
            .agg(expr("sum(value / inertia) AS value"))
        )
        return by_user.join(edges, user_means).select("key", "value")

    equations = edges.groupBy("key").agg(
        (count("*") + shrinkage).alias("diagonal"), F.sum("target").alias("target")
    )
    biases = solve(materialize(equations), apply_user_coupling, _TOLERANCE)
    return business_aspects.join(biases, "key").select(
        "business_id",
        "aspect",
        "rater_count",
        "raw_score",
        (metrics["mean"] + col("value")).alias("adjusted_score"),
    )
