"""Validation and binning for the star rating scale, which runs from 1 to 5 in steps of 0.5."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, when

STAR_SCALE = [1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
LOWEST, MIDDLE, HIGHEST = 1.0, 3.0, 5.0
MAX_COMPLAINT_SCORE = 2.0


def is_valid_score(score: Column) -> Column:
    """Check whether the score is between 1 and 5, inclusive. NaN is invalid."""
    return score.between(LOWEST, HIGHEST)


def is_complaint(score: Column) -> Column:
    """Check whether the score is at or below the complaint threshold."""
    return score <= MAX_COMPLAINT_SCORE


def valid_score_or_null(score: Column) -> Column:
    """Replace out-of-range scores with null so that aggregates ignore them."""
    return when(is_valid_score(score), score)


def clamp_to_scale(score: Column) -> Column:
    """Clamp the score to the range 1 to 5."""
    return greatest(least(score, lit(HIGHEST)), lit(LOWEST))


def star_score(value: Column, low: Column, high: Column) -> Column:
    """Assign `value` to one of nine equal-width bins from `low` to `high`, labelled 1 to 5.

    Bins are right-inclusive, which rules out `width_bucket`. Each edge is compared separately, because
    dividing by the bin width can put boundary values in the wrong bin. Returns null for a null value,
    and 3 if `low` equals `high`.
    """
    bin_width = (high - low) / len(STAR_SCALE)
    score = when(value.isNull(), None).when(low == high, MIDDLE)
    for edge_index, label in enumerate(STAR_SCALE[:-1], start=1):
        score = score.when(value <= low + edge_index * bin_width, label)
    return score.otherwise(HIGHEST)
