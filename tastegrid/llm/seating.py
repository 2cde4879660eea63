"""Candidate generation for a set similarity join, computed on narrow postings before any full set is shuffled.

The overlap of two sets is bounded by the length of either suffix starting at their first common shingle (the
positional filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Each posting thus
has a `reach`: the maximum size of a set that can still be similar if this is their first common shingle. A posting is
`early` if its reach is at least its own set's size. The smaller set of a similar pair always has such an early posting,
so sets that share only late postings, such as pages generated from one template, never need to be compared.

A set is a host in the group of the longest posting list in which it is early. It is a guest in each larger group with
which it shares a posting list within reach. A group's hosts and guests are partitioned into cells of bounded weight,
and each pair of cells that must be compared forms a tile.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    try_mod,
    when,
    xxhash64,
)

from tastegrid.scale.joins import JoinKey, lookup_join
from tastegrid.scale.scratch import materialize

TILE_KEY = ("venue", "left_cell", "right_cell")

# A set's weight is its shingle count plus this overhead for its row in a tile's pair count matrix.
_SET_OVERHEAD_WEIGHT = 2**8

# Member kinds in cell order, each mapped to the first and last kind that it is compared with.
# Guests are not compared with each other, nor are settled sets (those already known to be connected).
_CELL_RANGES_BY_KIND = {
    "is_host AND settled": (1, 2),
    "is_host AND NOT settled": (0, 3),
    "NOT is_host AND NOT settled": (0, 1),
    "NOT is_host AND settled": (1, 1),
}


def assign_candidate_groups(nodes: DataFrame, threshold_percent: int) -> DataFrame:
    """Return one row per `node` and group (`venue`): its own group (`is_host`) and larger ones where it is a guest.

    All guests of a group are processed together, so a large group is not replicated for each small one overlapping it.
    """
    postings = _filter_candidate_postings(nodes, threshold_percent)
    anchor = F.max(struct("early_count", "shingle"))["shingle"].alias("anchor")
    anchors = materialize(postings.filter("early").groupBy("node").agg(anchor))
    anchors_with_counts = lookup_join(
        anchors, anchors.groupBy("anchor").agg(count("*").alias("hosts")), "anchor"
    )
    home_groups = materialize(
        anchors_with_counts.select("node", struct("hosts", "anchor").alias("home"))
    )
    postings_with_home = materialize(
        lookup_join(postings.drop("early_count"), home_groups, "node", "left")
    )

    host_postings = postings_with_home.filter("home IS NOT NULL").withColumnRenamed(
        "home", "venue"
    )
    group_bounds = host_postings.groupBy("shingle", "early", "venue").agg(
        *_size_bound_aggregates(lit(True))
    )
    # An early posting probes all hosts in its posting list; a late posting probes only the early ones.
    probes = postings_with_home.withColumn(
        "early", expr("explode(if(early, array(true, false), array(true)))")
    )
    matches = JoinKey(probes, ["shingle", "early"]).shuffle_join(probes, group_bounds)
    matches = matches.filter(
        _passes_size_filter() & (col("home").isNull() | (col("home") < col("venue")))
    )
    member_cols = ("node", "size", "rare", "venue")
    hosts = host_postings.selectExpr(*member_cols, "true AS is_host")
    guests = matches.selectExpr(*member_cols, "false")
    return materialize(hosts.union(guests).distinct())


def cell_count(condition: Column, cell_weight: int) -> Column:
    """Return an aggregate for the number of cells needed by a group's nodes that match `condition`."""
    total_weight = F.sum(
        when(condition, col("size") + _SET_OVERHEAD_WEIGHT).otherwise(0)
    )
    return least(ceil(total_weight / cell_weight), count_if(condition))


def assign_cells(members: DataFrame, cell_weight: int) -> DataFrame:
    """Assign each `node` a `cell` in its `venue` and the range of cells, `first` to `last`, to compare it with."""
    cell_counts = [cell_count(expr(kind), cell_weight) for kind in _CELL_RANGES_BY_KIND]
    starts_agg = array(
        *(sum(cell_counts[:i], lit(0)) for i in range(len(cell_counts) + 1))
    ).alias("starts")
    starts, assignments_by_kind = col("starts"), []
    for i, (kind, (first, last)) in enumerate(_CELL_RANGES_BY_KIND.items()):
        cell = starts[i] + try_mod(
            shiftrightunsigned(xxhash64("node"), 1), starts[i + 1] - starts[i]
        )
        partner_range = starts[first].alias("first"), (starts[last + 1] - 1).alias(
            "last"
        )
        assignments_by_kind.append(
            when(expr(kind), struct(cell.alias("cell"), *partner_range))
        )
    layouts = (
        members.groupBy("venue")
        .agg(starts_agg, count("*").alias("count"))
        .filter("count > 1")
    )
    assigned = lookup_join(members, layouts, "venue").select(
        "node", "venue", coalesce(*assignments_by_kind).alias("seat")
    )
    return materialize(
        assigned.select("node", "venue", "seat.*").filter("first <= last")
    )


def replicate_to_tiles(cell_assignments: DataFrame) -> DataFrame:
    """Replicate each row from `assign_cells` to each of its tiles, with `is_left` marking its side of the tile."""
    replicated = cell_assignments.withColumn(
        "partner", explode(sequence("first", "last"))
    )
    tile_cols = {
        "left_cell": least("cell", "partner"),
        "right_cell": greatest("cell", "partner"),
    }
    return replicated.withColumns(tile_cols).withColumn(
        "is_left", col("cell") == col("left_cell")
    )


def _filter_candidate_postings(nodes: DataFrame, threshold_percent: int) -> DataFrame:
    """Return postings that can be the first common shingle of a similar pair, with their list's `early_count`."""
    prefix = expr(
        f"slice(shingles, 1, int(size * {100 - threshold_percent} div 100) + 1)"
    )
    postings = (
        nodes.select(
            "node", "size", "rare", posexplode(prefix).alias("place", "shingle")
        )
        .withColumn(
            "reach",
            expr(
                f"(size - place) * {100 + threshold_percent} div {threshold_percent} - size"
            ),
        )
        .withColumn("early", col("reach") >= col("size"))
        .drop("place")
    )
    shingle_stats = (
        postings.groupBy("shingle")
        .agg(
            count("*").alias("count"),
            count_if("early").alias("early_count"),
            *_size_bound_aggregates(col("early")),
        )
        .filter("count > 1 AND early_count > 0")
    )
    joined = JoinKey(postings, "shingle").shuffle_join(postings, shingle_stats)
    return materialize(
        joined.filter(_passes_size_filter()).select(*postings.columns, "early_count")
    )


def _size_bound_aggregates(condition: Column) -> list[Column]:
    size, reach = (when(condition, col(name)) for name in ("size", "reach"))
    return [F.min(size).alias("smallest"), F.max(reach).alias("widest")]


def _passes_size_filter() -> Column:
    """Check a posting's size and reach against the `_size_bound_aggregates` joined to it."""
    return (col("smallest") <= col("reach")) & (col("size") <= col("widest"))
