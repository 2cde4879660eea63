"""The four restaurant aspects and the mapping from topic ids to aspects."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, inline, when

ASPECTS = ["food", "service", "price", "ambiance"]


@dataclass(frozen=True)
class AspectMapping:
    """Mapping from topic id to aspect. Unmapped topics default to `otherwise`."""

    by_topic: Mapping[int, str]
    otherwise: str = "ambiance"

    def __post_init__(self) -> None:
        unknown = {*self.by_topic.values(), self.otherwise} - set(ASPECTS)
        if unknown:
            raise ValueError(
                f"unknown aspects {sorted(unknown)}; choose from {ASPECTS}"
            )

    def aspect_of(self, topic: Column) -> Column:
        """Return the topic's aspect, or null if the topic is null."""
        aspect = when(topic.isNull(), None)
        for topic_id, aspect_name in self.by_topic.items():
            aspect = aspect.when(topic == topic_id, aspect_name)
        return aspect.otherwise(self.otherwise)


# Aspect mapping for the ten stored topics. A newly fitted model assigns different topic ids.
STORED_TOPIC_ASPECTS = AspectMapping(
    {
        2: "food",
        3: "service",
        4: "service",
        6: "food",
        7: "food",
        8: "price",
        9: "price",
    }
)


def per_aspect(sql_template: str) -> Column:
    """Build an array column with one element for each of `ASPECTS`.

    `sql_template` is a scalar or aggregate SQL expression, with the placeholders `{i}` for the aspect's
    array index and `{aspect}` for its name. Unrolling the elements keeps them eligible for codegen,
    whereas `transform` and `zip_with` fall back to interpreted evaluation.
    """
    return expr(f"array({', '.join(_expand_formula(sql_template))})")


def sum_over_aspects(sql_template: str) -> Column:
    """Sum a `per_aspect` SQL template over all aspects, treating nulls as zero."""
    return expr(
        " + ".join(f"coalesce({term}, 0)" for term in _expand_formula(sql_template))
    )


def explode_aspects(*array_cols: str) -> Column:
    """Explode per-aspect arrays into rows with an `aspect` column followed by one column per array."""
    fields = ", ".join(f"{name}[{{i}}] AS {name}" for name in array_cols)
    return inline(per_aspect(f"struct({{aspect}} AS aspect, {fields})"))


def _expand_formula(sql_template: str) -> list[str]:
    return [
        sql_template.format(i=i, aspect=f"'{aspect}'")
        for i, aspect in enumerate(ASPECTS)
    ]
