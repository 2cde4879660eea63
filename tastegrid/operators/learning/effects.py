"""Estimate the effect of aspect sentiment on a review's star rating, with one ridge regression per cuisine.

Each regression needs only the sums of pairwise products of its five features and the rating. These are aggregated by
business and then by cuisine, so reviews are never duplicated per cuisine and each model is solved from one small row.
"""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, lit, when, zeroifnull

from tastegrid.functions.aspects import ASPECTS
from tastegrid.functions.stars import MIDDLE, is_valid_score
from tastegrid.scale.joins import lookup_join
from tastegrid.scale.scratch import materialize

_FITTED_COLUMNS = ["intercept", *ASPECTS, "rmse"]


def review_opinions(sentences: DataFrame) -> DataFrame:
    """Return each review's mean polarity per aspect, or 0 for aspects it does not mention.

    Only reviews with valid `stars` and at least one sentence with an `aspect` are included.
    """
    polarities = {
        aspect: when(col("aspect") == aspect, col("polarity")) for aspect in ASPECTS
    }
    return (
        sentences.filter(is_valid_score(col("stars")) & col("aspect").isNotNull())
        .groupBy("review_id", "business_id", "stars")
        .agg(
            *(
                zeroifnull(avg(polarity)).alias(aspect)
                for aspect, polarity in polarities.items()
            )
        )
    )


def fit_aspect_effects(
    opinions: DataFrame, cuisines: DataFrame, ridge: float = 1.0
) -> DataFrame:
    """Fit a regression per cuisine and return its `review_count`, `intercept`, aspect coefficients and `rmse`.

    The fit minimises the squared error on the output of `review_opinions` plus `ridge` times the squared coefficients.
    """
    if ridge <= 0:
        raise ValueError(
            "without a positive ridge, an aspect that nobody mentions would have no defined effect"
        )
    terms = [lit(1.0), *map(col, ASPECTS), col("stars") - MIDDLE]
    products = {
        f"product_{i}": a * b
        for i, (a, b) in enumerate(combinations_with_replacement(terms, 2))
    }
    by_business = opinions.groupBy("business_id").agg(
        *(F.sum(value).alias(name) for name, value in products.items())
    )
    by_cuisine = (
        lookup_join(materialize(by_business), cuisines, "business_id")
        .groupBy("cuisine")
        .agg(array(*map(F.sum, products)).alias("products"))
    )

    @arrow_udf(", ".join(f"{name} double" for name in _FITTED_COLUMNS))
    def fit(sums: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            _solve_ridge(sums.flatten().to_numpy().reshape(len(sums), -1), ridge),
            _FITTED_COLUMNS,
        )

    fitted = materialize(by_cuisine).withColumn("fit", fit("products"))
    return fitted.selectExpr("cuisine", "bigint(products[0]) AS review_count", "fit.*")


def _solve_ridge(sums: np.ndarray, ridge: float) -> list[np.ndarray]:
    """Solve ridge regressions from the upper triangles of Gram matrices, with the rating in the last row and column."""
    size = len(ASPECTS) + 2
    gram, (rows, columns) = np.zeros((len(sums), size, size)), np.triu_indices(size)
    gram[:, rows, columns] = gram[:, columns, rows] = sums
    penalty = np.diag([0.0] + [ridge] * len(ASPECTS))
    weights = np.linalg.solve(gram[:, :-1, :-1] + penalty, gram[:, :-1, -1:])[:, :, 0]
    residual_weights = np.column_stack([-weights, np.ones(len(sums))])
    squared_error = np.einsum("ni,nij,nj->n", residual_weights, gram, residual_weights)
    return [
        weights[:, 0] + MIDDLE,
        *weights[:, 1:].T,
        np.sqrt(np.maximum(squared_error, 0) / gram[:, 0, 0]),
    ]
