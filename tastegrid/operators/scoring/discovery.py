"""Top-k unrated businesses per user, ranked by preference weights without scoring every pair.

Users with similar weights have similar rankings, so they are bucketed into progressively finer grid
cells in weight space. Each cell inherits its parent's shortlist of candidates. A candidate is pruned
when the lower bounds of `depth` others outrank its upper bound in that cell. Users are then scored
only against their own cell's shortlist. The few who have rated most of it are retried at a greater depth.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, greatest, least, lit

from tastegrid.functions.aspects import ASPECTS, per_aspect, sum_over_aspects
from tastegrid.functions.ties import round_for_comparison
from tastegrid.operators.scoring.matrix import RatingMatrix
from tastegrid.operators.scoring.preferences import (
    preference_weights,
    weighted_business_score,
)
from tastegrid.operators.scoring.satisfaction import LIST_LENGTH
from tastegrid.scale.joins import lookup_join
from tastegrid.scale.ranking import top_k
from tastegrid.scale.scratch import materialize, materialize_with_count

MIN_RATERS = 5

# Shortlist depth beyond k on the first attempt, to allow for businesses that a user has already rated,
# and its multiplier on each retry. The cost per user therefore scales with their own rating count.
_INITIAL_EXTRA_DEPTH = 11
_EXTRA_DEPTH_GROWTH = 32

# A cell ID packs the bucket index of each aspect into one bigint.
_BITS_PER_ASPECT = 15
_MAX_RESOLUTION = 2**_BITS_PER_ASPECT - 1

# Widens a cell's bounds by more than the floating-point error of a weighted mean.
_EPSILON = 1e-12


def recommend_unrated(
    matrix: RatingMatrix,
    k: int = LIST_LENGTH,
    min_raters: int = MIN_RATERS,
    tolerance: float = 0.0,
) -> DataFrame:
    """Return each user's top `k` unrated businesses among those with at least `min_raters` raters.

    Results are exact by default. A positive `tolerance` prunes more candidates: satisfaction scores are
    still exact, but each may be up to `tolerance` below the score at the same rank in the exact result.
    """
    return top_k_unrated(
        matrix,
        preference_weights(matrix),
        eligible_businesses(matrix, min_raters),
        k,
        tolerance,
    )


def eligible_businesses(
    matrix: RatingMatrix, min_raters: int = MIN_RATERS
) -> DataFrame:
    """Return the businesses with enough raters to be recommended."""
    return matrix.businesses.filter(col("audience") >= min_raters)


def top_k_unrated(
    matrix: RatingMatrix,
    users: DataFrame,
    candidates: DataFrame,
    k: int = LIST_LENGTH,
    tolerance: float = 0.0,
) -> DataFrame:
    """Rank as in `recommend_unrated`, for any `users` with a `weight` and `candidates` with a `business_score`."""
    candidates = candidates.select(*matrix.business_key, "business_score")
    users, user_count = materialize_with_count(
        users.withColumn("total", sum_over_aspects("weight[{i}]")).select(
            *matrix.user_key,
            "visit_count",
            "weight",
            per_aspect("weight[{i}] / total").alias("share"),
        )
    )
    results = []
    extra_depth = _INITIAL_EXTRA_DEPTH
    candidate_count = math.inf
    while True:
        scored_pairs, shortlisted = _score_shortlisted_pairs(
            users, user_count, candidates, matrix.market, k + extra_depth, tolerance
        )
        top_pairs = materialize(
            _top_k_unrated_pairs(scored_pairs, shortlisted, matrix, k)
        )
        # A user with fewer than k results only needs a retry if they may have rated more than `extra_depth` candidates.
        retryable_users = users.filter(
            least("visit_count", lit(candidate_count)) > extra_depth
        )
        users, user_count = materialize_with_count(
            retryable_users.join(
                top_pairs.filter(col("rank") == k), matrix.user_key, "anti"
            )
        )
        if user_count == 0:
            return reduce(DataFrame.unionByName, results, top_pairs)
        results.append(
            lookup_join(
                top_pairs, users.select(*matrix.user_key), matrix.user_key, "anti"
            )
        )
        candidates, candidate_count = materialize_with_count(
            _drop_fully_rated_candidates(candidates, users, matrix)
        )
        extra_depth *= _EXTRA_DEPTH_GROWTH


def _drop_fully_rated_candidates(
    candidates: DataFrame, users: DataFrame, matrix: RatingMatrix
) -> DataFrame:
    """Drop candidates rated by all `users` in their market, so retries end for a user who has rated everything."""
    user_pairs = matrix.by_user.join(
        matrix.pairs, users.select(*matrix.user_key), "semi"
    )
    rater_counts = user_pairs.groupBy(*matrix.business_key).count()
    user_counts = users.groupBy(*matrix.market).count()
    return candidates.join(
        lookup_join(rater_counts, user_counts, user_counts.columns, "semi"),
        matrix.business_key,
        "anti",
    )


def _top_k_unrated_pairs(
    scored_pairs: DataFrame, shortlisted: DataFrame, matrix: RatingMatrix, k: int
) -> DataFrame:
    """Return each user's top `k` unrated pairs. Only ratings of the few `shortlisted` businesses need checking."""
    pair_key = [*matrix.user_key, "business_id"]
    rated = matrix.by_business.join(matrix.pairs.select(*pair_key), shortlisted, "semi")
    unrated = scored_pairs.join(materialize(rated), pair_key, "anti")
    top_pairs = top_k(
        unrated, matrix.user_key, [desc("satisfaction"), "business_id"], k
    )
    return top_pairs.select(*matrix.user_key, "rank", "business_id", "satisfaction")


def _score_shortlisted_pairs(
    users: DataFrame,
    user_count: int,
    candidates: DataFrame,
    market_cols: list[str],
    depth: int,
    tolerance: float,
) -> tuple[DataFrame, DataFrame]:
    """Return scored pairs covering each user's top `depth` candidates, and the distinct shortlisted businesses.

    Only pairs that meet their cell's cutoff are kept, so they outrank all pruned candidates, within `tolerance`.
    """
    cell_key = [*market_cols, "cell"]
    resolutions = _resolutions(user_count)
    shortlists, users = (df.withColumn("cell", lit(0)) for df in (candidates, users))
    for resolution in resolutions:
        users = users.withColumns(
            {"parent": col("cell"), "cell": _cell_id(resolution, resolutions[-1])}
        )
        cells = users.groupBy(*market_cols, "parent", "cell").agg(
            per_aspect("min(share[{i}])").alias("least"),
            per_aspect("max(share[{i}])").alias("most"),
        )
        parent_shortlists = shortlists.selectExpr(
            *market_cols, "cell AS parent", "business_id", "business_score"
        )
        candidate_bounds = lookup_join(
            parent_shortlists, cells, [*market_cols, "parent"]
        ).select(*cell_key, "business_id", "business_score", *_score_bounds())
        shortlists = _prune_candidates(
            materialize(candidate_bounds), cell_key, depth, tolerance
        )
    shortlists = materialize(shortlists)
    scored_pairs = lookup_join(users, shortlists, cell_key).withColumn(
        "satisfaction", round_for_comparison(weighted_business_score())
    )
    return (
        scored_pairs.filter(_meets_cutoff("satisfaction")),
        shortlists.select(*market_cols, "business_id").distinct(),
    )


def _resolutions(user_count: int) -> list[int]:
    """Return the number of cells per axis at each grid level. Refinement stops before cells outnumber users."""
    resolution_limit = min(user_count ** (1 / (len(ASPECTS) - 1)), _MAX_RESOLUTION)
    resolutions = [2]
    while 3 * resolutions[-1] < resolution_limit:
        resolutions.append(3 * resolutions[-1])
    return resolutions


def _cell_id(resolution: int, finest_resolution: int) -> Column:
    """Return a user's grid cell ID. Bucket indices derive from `finest_resolution`, so that cells nest exactly.

    The square root gives small weight shares finer cells, as they can dominate when a business lacks an aspect.
    """
    bucket_expr = f"floor(sqrt(share[{{i}}]) * {finest_resolution}) DIV {finest_resolution // resolution}"
    return sum_over_aspects(f"shiftleft({bucket_expr}, {_BITS_PER_ASPECT} * {{i}})")


def _score_bounds() -> list[Column]:
    """Return a business's score bounds, `worst_case` and `best_case`, over all weights from `least` to `most`.

    A weighted mean reaches its extremes when scores on one side of some threshold get their maximum weight
    and the rest get their minimum, so it is enough to try each score as the threshold.
    """

    def build_threshold_means(comparison_op: str) -> list[Column]:
        weight_template = "if(business_score[{{i}}] {0} business_score[{1}], most[{{i}}], least[{{i}}])"
        return [
            weighted_business_score(weight_template.format(comparison_op, j))
            for j in range(len(ASPECTS))
        ]

    return [
        round_for_comparison(least(*build_threshold_means("<=")) - _EPSILON).alias(
            "worst_case"
        ),
        round_for_comparison(greatest(*build_threshold_means(">=")) + _EPSILON).alias(
            "best_case"
        ),
    ]


def _prune_candidates(
    candidate_bounds: DataFrame, cell_key: list[str], depth: int, tolerance: float
) -> DataFrame:
    """Add each cell's `cutoff`, its `depth`-th highest lower bound, and keep the candidates that can reach it."""
    cutoffs = (
        top_k(candidate_bounds, cell_key, [desc("worst_case"), "business_id"], depth)
        .filter(col("rank") == depth)
        .selectExpr(*cell_key, "struct(-worst_case AS order, business_id) AS cutoff")
    )
    can_reach_cutoff = _meets_cutoff("worst_case") | _meets_cutoff(
        f"best_case - {float(tolerance)}D"
    )
    return (
        lookup_join(candidate_bounds, cutoffs, cell_key, "left")
        .filter(can_reach_cutoff)
        .drop("worst_case", "best_case")
    )


def _meets_cutoff(score_expr: str) -> Column:
    """Check a score against `cutoff`. IDs break ties as in the final ranking, so tied businesses can be pruned."""
    return expr(
        f"cutoff IS NULL OR struct(-({score_expr}) AS order, business_id) <= cutoff"
    )
