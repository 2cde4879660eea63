"""User segmentation by the aspects mentioned in reviews.

Runs k-means initialized by grouping users on their dominant aspect. Iterations never increase the
within-cluster sum of squared errors (SSE), so the result is at least as good as that baseline. MLlib's
k-means does not accept initial centroids and could converge to a higher SSE.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tastegrid.functions.aspects import ASPECTS
from tastegrid.scale.convergence import iterate_with_limit
from tastegrid.scale.scratch import materialize

SEGMENT_COUNT = 5

_SHARE_COLUMNS = [f"{aspect}_share" for aspect in ASPECTS]
_TOLERANCE = 0.005


def segment_users(
    sentences: DataFrame, segment_count: int = SEGMENT_COUNT, max_steps: int = 500
) -> DataFrame:
    """Return each user's share of `rated_sentences` per aspect and a `segment` based only on those shares."""
    if segment_count < len(ASPECTS):
        raise ValueError(
            f"there must be at least one segment per aspect, got {segment_count}"
        )
    shares = (
        F.expr(f"count_if(aspect = '{aspect}') / count(*) AS {name}")
        for aspect, name in zip(ASPECTS, _SHARE_COLUMNS)
    )
    users = materialize(sentences.groupBy("user_id").agg(*shares))
    profiles = materialize(
        users.groupBy(*_SHARE_COLUMNS).agg(count("*").alias("users"))
    )

    segment = _argmin([f"-{name}" for name in sorted(_SHARE_COLUMNS)])
    sse = float("inf")
    for _ in iterate_with_limit("k-means", max_steps):
        summaries = _summarize_segments(profiles, segment)
        previous_sse = sse
        sse = sum(summary.spread for summary in summaries)
        new_centroids = (
            _choose_split_centroid(summaries) if len(summaries) < segment_count else []
        )
        converged = not new_centroids and previous_sse - sse <= _TOLERANCE * abs(sse)
        if converged or not summaries:
            break
        segment = _argmin(
            [
                _squared_distance_sql(c)
                for c in [summary.centre for summary in summaries] + new_centroids
            ]
        )
    return users.withColumn("segment", segment)


def _argmin(expressions: list[str]) -> Column:
    candidates_sql = ", ".join(
        f"struct({expr} AS value, {i} AS position)"
        for i, expr in enumerate(expressions)
    )
    return F.expr(f"array_min(array({candidates_sql})).position")


def _squared_distance_sql(centroid: list[float]) -> str:
    return " + ".join(
        f"pow({name} - {value}D, 2)" for name, value in zip(_SHARE_COLUMNS, centroid)
    )


def _summarize_segments(profiles: DataFrame, segment: Column) -> list[Row]:
    """Collect each non-empty segment's centroid (`centre`), SSE (`spread`), `profiles` count and one `outlier`."""
    centroid_sql = ", ".join(
        f"sum(users * {name}) / sum(users)" for name in _SHARE_COLUMNS
    )
    sse_sql = " + ".join(
        f"sum(users * {name} * {name}) - pow(sum(users * {name}), 2) / sum(users)"
        for name in _SHARE_COLUMNS
    )
    shares_sql = ", ".join(_SHARE_COLUMNS)
    summaries = profiles.groupBy(segment.alias("segment")).agg(
        F.expr(f"array({centroid_sql}) AS centre"),
        F.expr(f"{sse_sql} AS spread"),
        F.expr("count(*) AS profiles"),
        F.expr(
            f"min(struct(greatest({shares_sql}), array({shares_sql}) AS point)).point AS outlier"
        ),
    )
    return sorted(summaries.collect())


def _choose_split_centroid(summaries: list[Row]) -> list[list[float]]:
    """Return at most one new centroid: the most balanced profile in the splittable segment with the highest SSE."""
    splittable = [summary for summary in summaries if summary.profiles > 1]
    return (
        [max(splittable, key=lambda summary: summary.spread).outlier]
        if splittable
        else []
    )
