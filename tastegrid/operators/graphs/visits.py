"""The bipartite graph that links users to the businesses they reviewed."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from tastegrid.operators.graphs.components import connected_components
from tastegrid.scale.joins import JoinKey, lookup_join
from tastegrid.scale.ranking import with_unique_id
from tastegrid.scale.scratch import materialize


def distinct_visits(df: DataFrame) -> DataFrame:
    """Return the distinct non-null (`user_id`, `business_id`) pairs."""
    return df.select("user_id", "business_id").dropna().distinct()


@dataclass(frozen=True)
class VisitGraph:
    """Visits with numeric surrogate keys in place of IDs, which keeps rows narrow in pairwise joins.

    `users` has `user_id`, `user` and `user_degree`; `businesses` has the equivalent columns; `links` has
    both surrogate keys and both degrees.
    """

    users: DataFrame
    businesses: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, visits: DataFrame, min_degree: int) -> "VisitGraph":
        """Compute degrees over all distinct `visits`, then keep the nodes with a degree of at least `min_degree`."""
        visits = materialize(visits)
        users, businesses = (
            with_unique_id(degrees(visits, side, min_degree), side)
            for side in ("user", "business")
        )
        links = JoinKey(visits, "business_id").join(
            lookup_join(visits, users, "user_id"), businesses
        )
        return cls(users, businesses, materialize(links.drop("user_id", "business_id")))

    @cached_property
    def by_user(self) -> JoinKey:
        return JoinKey(self.links, "user")

    @cached_property
    def by_business(self) -> JoinKey:
        return JoinKey(self.links, "business")


def degrees(visits: DataFrame, side: str, min_degree: int = 1) -> DataFrame:
    """Count deduplicated `visits` per node of `side` ('user' or 'business'), dropping nodes below `min_degree`."""
    degree_column = f"{side}_degree"
    return (
        visits.groupBy(f"{side}_id")
        .agg(count("*").alias(degree_column))
        .filter(col(degree_column) >= min_degree)
    )


def audience_groups(reviews: DataFrame) -> DataFrame:
    """Label every user and business with its connected component, identified by its smallest business ID."""
    edges = reviews.selectExpr(
        "'u' || user_id AS source", "'b' || business_id AS target"
    )
    nodes = connected_components(edges).selectExpr(
        "if(startswith(node, 'u'), 'user', 'business') AS kind",
        "substring(node, 2) AS node_id",
        "component AS label",
    )
    component_stats = nodes.groupBy("label").agg(
        expr("min(node_id) FILTER (WHERE kind = 'business') AS component"),
        expr("count_if(kind = 'user') AS user_count"),
        expr("count_if(kind = 'business') AS business_count"),
    )
    return lookup_join(nodes, component_stats, "label").drop("label")
