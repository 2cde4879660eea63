"""Tests that every query with reference SQL matches DuckDB on the sample tables and edge-case rows."""

import importlib
import importlib.util

import pytest

from tastegrid.queries.catalog import QUERIES
from tests.comparing import assert_matches_sql


def get_reference_sql(name: str) -> str | None:
    """Return the SQL constant `name.upper()` from the query's sibling `_sql` module, or None if there is none."""
    sql_module = f"{QUERIES[name].__module__}_sql"
    return importlib.util.find_spec(sql_module) and getattr(
        importlib.import_module(sql_module), name.upper(), None
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "geo_clusters",
        "recommend_per_cuisine",
        "sentence_polarity",
        "stream_cuisine_reviews",
    ],
)
def test_query_matches_sql_without_broadcasts(spark, data_dir, as_if_huge, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
    )
