"""Find up to `k` similar users per user by the Jaccard similarity of their business sets.

Two users can only match if enough of their businesses are at least as popular as the rarest one they
share (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). This prefix filter
keeps most users out of the posting lists of popular businesses. Those who remain tend to have many
matches, and any `k` are sufficient, so they are first compared only with the most promising entries of a
long list. Only users with fewer than `k` matches then scan the long lists in full, so no required match is missed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, least, lit

from tastegrid.operators.graphs.visits import VisitGraph
from tastegrid.scale.joins import JoinKey, lookup_join
from tastegrid.scale.ranking import top_k
from tastegrid.scale.scratch import materialize

HIGH_DEGREE_THRESHOLD = 50

# Prevents floating-point error from filtering out a pair that is exactly on the threshold.
_TOLERANCE = 1e-9


def similar_users(
    visits: DataFrame,
    k: int = 5,
    min_similarity: float = 0.3,
    crowded_degree: int = HIGH_DEGREE_THRESHOLD,
) -> DataFrame:
    """Return up to `k` matches, with their exact similarity, for each user with two or more businesses."""
    graph = VisitGraph.of(visits, min_degree=2)
    threshold = min_similarity - _TOLERANCE
    postings = materialize(_build_prefix_postings(graph.links, threshold))
    low_degree = postings.filter(col("business_degree") < crowded_degree)
    high_degree = postings.filter(col("business_degree") >= crowded_degree)

    banded = high_degree.withColumn("band", least("ahead", lit(3)))
    top_postings = top_k(banded, ["business", "band"], ["user_degree", "user"], k + 1)
    initial_candidates = _candidates(low_degree, low_degree, threshold).union(
        _candidates(high_degree, top_postings, threshold)
    )
    matches = materialize(_verified(initial_candidates, graph, min_similarity))

    completed_users = (
        matches.groupBy("user").count().filter(col("count") >= k).select("user")
    )
    fallback_candidates = _candidates(
        high_degree, graph.by_user.join(high_degree, completed_users, "anti"), threshold
    )
    matches = matches.union(
        _verified(fallback_candidates, graph, min_similarity)
    ).distinct()

    top_matches = materialize(
        top_k(matches, ["user"], [desc("similarity"), "other"], k)
    )
    other_ids = graph.users.selectExpr("user AS other", "user_id AS similar_user_id")
    with_ids = JoinKey(top_matches, "other").join(
        top_matches.join(graph.users, "user"), other_ids
    )
    return with_ids.select("user_id", "similar_user_id", "similarity")


def _build_prefix_postings(links: DataFrame, threshold: float) -> DataFrame:
    """Return the links whose business could be the rarest one shared by a matching pair.

    `ahead` counts the user's businesses that are at least as popular, which bounds the overlap. The
    window runs over a user's distinct business degrees, not over individual businesses.
    """
    by_popularity = Window.partitionBy("user").orderBy(desc("business_degree"))
    min_other_degree = greatest(lit(2), threshold * col("user_degree"))
    prefix_degrees = (
        links.groupBy("user", "user_degree", "business_degree")
        .count()
        .withColumn("ahead", F.sum("count").over(by_popularity))
        .filter(
            col("ahead") * (1 + threshold)
            >= threshold * (col("user_degree") + min_other_degree)
        )
        .select("user", "business_degree", "ahead")
    )
    return lookup_join(links, prefix_degrees, ["user", "business_degree"])


def _candidates(postings: DataFrame, probes: DataFrame, threshold: float) -> DataFrame:
    """Pair each business's `postings` with its `probes` where the similarity could reach `threshold`.

    The bound is checked per distinct (`business`, `user_degree`, `ahead`), which is also the join key, so users who
    cannot match are never joined. The user with the smaller set is returned as `user`.
    """
    join_keys = ["business", "user_degree", "ahead"]
    other_postings = probes.selectExpr(
        "business",
        "user AS other",
        "user_degree AS other_degree",
        "ahead AS other_ahead",
    )
    feasible = (
        lookup_join(other_postings, postings.select(*join_keys).distinct(), "business")
        .withColumn("sizes", expr("user_degree + other_degree"))
        .filter(
            least("ahead", "other_ahead") * (1 + threshold) >= threshold * col("sizes")
        )
    )
    is_smaller = "(user_degree, user) < (other_degree, other)"
    return (
        lookup_join(postings, feasible, join_keys)
        .filter("user != other")
        .selectExpr(
            f"if({is_smaller}, user, other) AS user",
            f"if({is_smaller}, other, user) AS other",
            "sizes",
        )
    )


def _verified(
    candidates: DataFrame, graph: VisitGraph, min_similarity: float
) -> DataFrame:
    """Return the pairs that reach `min_similarity`, in both directions. The smaller set is looked up in the larger."""
    candidates = materialize(candidates.distinct())
    links = graph.links.select("user", "business")
    smaller_sets = graph.by_user.join(
        links, candidates.select("user").distinct(), "semi"
    )
    return (
        lookup_join(candidates, smaller_sets, "user")
        .join(links.toDF("other", "business"), ["other", "business"], "semi")
        .groupBy("user", "other", "sizes")
        .agg(expr("count(*) / (sizes - count(*)) AS similarity"))
        .filter(col("similarity") >= min_similarity)
        .selectExpr("stack(2, user, other, other, user) AS (user, other)", "similarity")
    )
