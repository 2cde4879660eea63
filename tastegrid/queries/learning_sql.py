"""DuckDB SQL reference queries for the parts of `learning` that can be expressed in SQL."""

from itertools import combinations, permutations

from tastegrid.functions.aspects import ASPECTS
from tastegrid.queries.places_sql import RESTAURANT_CUISINES
from tastegrid.queries.text_sql import build_mining_ctes


def _determinant_sql(columns: list[str]) -> str:
    """Build SQL for a normal-equations determinant: aspects as rows, mean-centred, ridge penalty on the diagonal."""
    terms = []
    for permutation in permutations(range(len(ASPECTS))):
        sign = (-1) ** sum(i > j for i, j in combinations(permutation, 2))
        entries = zip(ASPECTS, (columns[index] for index in permutation), strict=True)
        terms.append(
            " * ".join(
                [
                    str(sign),
                    *(
                        f"(count(*) * covar_pop({a}, {b}) + {int(a == b)})"
                        for a, b in entries
                    ),
                ]
            )
        )
    return f"({' + '.join(terms)})"


def _effect(aspect: str) -> str:
    """Build SQL for the regression coefficient of `aspect` using Cramer's rule."""
    return f"{_determinant_sql(['stars' if column == aspect else column for column in ASPECTS])} / {_determinant_sql(ASPECTS)}"


_RESIDUAL = " - ".join(
    ["stars", *(f"o.{aspect} * {aspect}_effect" for aspect in ASPECTS)]
)

ASPECT_EFFECTS_ON_STARS = f"""
WITH {build_mining_ctes()},
per_review AS (
    SELECT cuisine, review_id, stars,
           {", ".join(f"coalesce(avg(polarity) FILTER (aspect = '{aspect}'), 0) AS {aspect}" for aspect in ASPECTS)}
    FROM keyworded JOIN ({RESTAURANT_CUISINES}) USING (business_id)
    WHERE stars BETWEEN 1 AND 5 AND aspect IS NOT NULL GROUP BY ALL),
effects AS (
    SELECT cuisine, {", ".join(f"{_effect(aspect)} AS {aspect}_effect" for aspect in ASPECTS)}
    FROM per_review GROUP BY cuisine)
SELECT cuisine, count(*) AS review_count, avg({_RESIDUAL}) AS intercept,
       {", ".join(f"first({aspect}_effect) AS {aspect}" for aspect in ASPECTS)},
       stddev_pop({_RESIDUAL}) AS rmse
FROM per_review o JOIN effects USING (cuisine) GROUP BY cuisine"""
