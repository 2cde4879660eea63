"""Column expressions for parsing and matching a business's comma-separated `categories` string."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_except,
    lit,
    split,
    trim,
    try_reflect,
    when,
)

RESTAURANT_LABEL = "Restaurants"


def is_restaurant(categories: Column) -> Column:
    """Check whether the categories contain the restaurant label (case-sensitive). Null input returns null."""
    return categories.contains(RESTAURANT_LABEL)


def cuisines(categories: Column) -> Column:
    """Return the distinct trimmed labels, excluding empty strings and the restaurant label."""
    return array_except(split(trim(categories), " *, *"), lit(["", RESTAURANT_LABEL]))


def is_literal_pattern(pattern: Column) -> Column:
    """Check whether a regex is a literal, or an alternation of literals, that can only match within one label."""
    return pattern.rlike(r"\A[\p{L}\p{N} &'/_|-]+\z") & ~array_contains(
        split(pattern, r"\|"), ""
    )


def valid_pattern(pattern: Column) -> Column:
    """Return the regex if it compiles, otherwise null, so that an invalid pattern matches nothing."""
    compiled = try_reflect(lit("java.util.regex.Pattern"), lit("compile"), pattern)
    return when(compiled.isNotNull(), pattern)
