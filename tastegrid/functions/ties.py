"""Rounding of computed doubles so that floating-point error does not break ties."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARISON_DECIMALS = 9


def round_for_comparison(
    value: Column | str, decimals: int = COMPARISON_DECIMALS
) -> Column:
    """Round off the trailing digits, which depend on summation order. Use before ranking or binning."""
    return F.round(value, decimals)
