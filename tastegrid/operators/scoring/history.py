"""Point-in-time business aspect scores, for training and testing without data leakage.

Joining every row to all earlier sentences of its business would be quadratic for a hot key. Instead, each user's
posts at a timestamp become an increment to the business's rating sum and count. Query rows are sorted together with
those increments and read their scores from a running total. Only hot keys are range-partitioned for this, as that
takes several more passes over their rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull

from tastegrid.functions.aspects import ASPECTS
from tastegrid.operators.scoring.ratings import decimal_rating
from tastegrid.scale.joins import JoinKey
from tastegrid.scale.running import with_exclusive_running_totals
from tastegrid.scale.scratch import materialize

_RATER_KEY = ["business_id", "user_id"]
_POST_STAT_COLUMNS = [
    f"{aspect}_{stat}" for aspect in ASPECTS for stat in ("count", "sum")
]

# These rows are wide and must be sorted, so the hot-key threshold is a tenth of the one used for joins.
_ROW_WEIGHT = 10


def with_point_in_time_scores(
    df: DataFrame, sentences: DataFrame, instant: str = "posted_at"
) -> DataFrame:
    """Add `rater_count` and the four aspect scores for each row's `business_id`, from strictly before its `instant`.

    Scores match `business_ratings` over the dated `rated_sentences` posted before that time, and are null if there
    are no ratings. Rows with a null business or timestamp have no history. Columns with the same names are replaced.
    """
    payload = struct(*df.drop("rater_count", *ASPECTS).columns).alias("row")
    query_rows = df.select(
        "business_id",
        col(instant).alias("posted_at"),
        payload,
        lit(False).alias("is_post"),
    )
    posts = _aggregate_posts(sentences.filter("posted_at IS NOT NULL")).withColumn(
        "is_post", lit(True)
    )
    timeline = materialize(query_rows.unionByName(posts, allowMissingColumns=True))
    regular_rows, hot_rows = JoinKey(timeline, "business_id", _ROW_WEIGHT).split()
    scored = _compute_cumulative_scores(regular_rows, small_groups=True)
    return (
        scored
        if hot_rows is None
        else scored.unionByName(
            _compute_cumulative_scores(hot_rows, small_groups=False)
        )
    )


def _aggregate_posts(sentences: DataFrame) -> DataFrame:
    """Compute the count and sum of each aspect's scores per business, user and timestamp."""
    aggregates = []
    for aspect in ASPECTS:
        score = when(col("aspect") == aspect, col("score"))
        aggregates += [
            count(score).alias(f"{aspect}_count"),
            zeroifnull(F.sum(score)).alias(f"{aspect}_sum"),
        ]
    return sentences.groupBy(*_RATER_KEY, "posted_at").agg(*aggregates)


def _compute_cumulative_scores(timeline: DataFrame, small_groups: bool) -> DataFrame:
    """Return the query rows with scores accumulated from earlier posts for the same business."""
    timeline_cols = ["business_id", "posted_at", "is_post"]
    maybe_materialize = (lambda df: df) if small_groups else materialize
    posts = maybe_materialize(timeline.filter("is_post").drop("row"))
    rater_sum_cols = {f"old_{name}": col(name) for name in _POST_STAT_COLUMNS}
    posts = with_exclusive_running_totals(
        posts, rater_sum_cols, ["posted_at"], _RATER_KEY, small_groups
    )

    # Query rows sort before posts with the same timestamp. A hash tiebreaker lets tied rows spread across tasks.
    increments = _rating_increments()
    changes = posts.withColumns(increments).select(
        *timeline_cols, F.hash("user_id").alias("turn"), *increments
    )
    query_rows = timeline.filter("NOT is_post").select(
        *timeline_cols, F.hash("row").alias("turn"), "row"
    )
    combined = maybe_materialize(
        query_rows.unionByName(changes, allowMissingColumns=True)
    )
    business_sum_cols = {f"total_{name}": col(name) for name in increments}
    running_totals = with_exclusive_running_totals(
        combined,
        business_sum_cols,
        ["posted_at", "is_post", "turn"],
        ["business_id"],
        small_groups,
    )

    # Summing across ranges loses one decimal place. Round to that scale so hot and regular keys get identical scores.
    scores = (
        f"try_divide(double(round(total_{name}_ratings, 14)), total_{name}_raters) AS {name}"
        for name in ASPECTS
    )
    return running_totals.filter("NOT is_post").selectExpr(
        "row.*", "total_raters AS rater_count", *scores
    )


def _rating_increments() -> dict[str, Column]:
    """Return a post's increments to its business's rater count and to each aspect's rater count and rating sum."""

    def is_first_rating(aspects: list[str]) -> Column:
        prior_count, post_count = (
            sum(col(f"{prefix}{aspect}_count") for aspect in aspects)
            for prefix in ("old_", "")
        )
        return ((prior_count == 0) & (post_count > 0)).cast("long")

    increments = {"raters": is_first_rating(ASPECTS)}
    for aspect in ASPECTS:
        old_sum = col(f"old_{aspect}_sum")
        old_count = col(f"old_{aspect}_count")
        new_rating = decimal_rating(
            old_sum + col(f"{aspect}_sum"), old_count + col(f"{aspect}_count")
        )
        increments[f"{aspect}_ratings"] = new_rating - decimal_rating(
            old_sum, old_count
        )
        increments[f"{aspect}_raters"] = is_first_rating([aspect])
    return increments
