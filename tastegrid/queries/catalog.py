"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tastegrid.queries import (
    graphs,
    learning,
    places,
    recommendations,
    scoring,
    streams,
    text,
    topics,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        upkeep,
        places,
        text,
        topics,
        scoring,
        recommendations,
        graphs,
        learning,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and not name.startswith("_")
}
