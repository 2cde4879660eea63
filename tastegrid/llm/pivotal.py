"""Pivotal dependent rounding (Deville and Tille, 1998; Srinivasan, 2001) as a tree reduction, entirely in the JVM.

A unit's mass is its size times its inclusion probability. Each pivotal step pairs two units and transfers as much
mass as possible to one of them, chosen so that both expected masses are preserved. One unit is then either full
(selected) or empty (rejected), and the other carries the residual mass forward. Mass is conserved, so the sizes of
the selected units sum to the expected total, except for one final residual unit.

Each tree node reduces a bounded number of units and passes a single residual to its parent.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tastegrid.scale.running import with_exclusive_running_total
from tastegrid.scale.scratch import materialize

_DRAW_RANGE = 2**53


def pivotal_sample(
    units: DataFrame, seed: int, fan_in: int, pooled: bool = False
) -> DataFrame:
    """Sample `units` and return the `group` and `rank` of those selected.

    Each unit must have a positive `size` and an inclusion probability (`chance`) below 1. Ranks start at 0 within
    each group, and adjacent units are paired first. The residual at a group's root is rounded to full or empty,
    whichever is nearer, so the error in the group's total is at most half that unit's size.

    These errors can accumulate over many small groups. If `pooled` is set, the residuals are reduced in one more
    tree instead: the error is then less than one unit per group, and at most half a unit overall.
    """
    if fan_in < 2:
        raise ValueError("a node must join at least two units")
    max_rank = units.agg(zeroifnull(F.max("rank"))).first()[0]
    unit = _unit_struct(
        col("rank"), col("size").cast("double"), col("chance") * col("size")
    )
    residuals = units.select("group", col("rank").alias("node"), unit.alias("open"))
    selected_dfs = []
    level = 0
    while max_rank >= fan_in**level:
        nodes = materialize(
            residuals.groupBy("group", expr(f"node div {fan_in} AS node"))
            .agg(sort_array(collect_list("open")).alias("units"))
            .select(
                "group",
                "node",
                _run_pivotal_steps(xxhash64(lit(seed), lit(level), "group")).alias(
                    "outcome"
                ),
            )
        )
        selected_dfs.append(
            nodes.select("group", explode("outcome.full").alias("rank"))
        )
        residuals = nodes.select("group", "node", "outcome.open")
        level = level + 1
    roots = residuals.select("group", "open.*")
    selected_roots = (
        _sample_pooled_residuals(roots, seed, fan_in)
        if pooled
        else roots.filter("2 * mass >= size")
    )
    return reduce(DataFrame.union, selected_dfs, selected_roots.select("group", "rank"))


def _sample_pooled_residuals(roots: DataFrame, seed: int, fan_in: int) -> DataFrame:
    """Sample the residuals of all groups together, in a seeded order and with independent random draws."""
    shuffled = roots.filter("mass > 0").withColumn("lot", xxhash64(lit(seed), "group"))
    ranked = materialize(
        with_exclusive_running_total(shuffled, "place", lit(1), order=["lot", "group"])
    )
    pooled_units = ranked.selectExpr(
        "0 AS group", "place AS rank", "size", "mass / size AS chance"
    )
    return ranked.join(
        pivotal_sample(pooled_units, ~seed, fan_in).selectExpr("rank AS place"),
        "place",
        "semi",
    )


def _unit_struct(rank: Column, size: Column, mass: Column) -> Column:
    return struct(rank.alias("rank"), size.alias("size"), mass.alias("mass"))


def _outcome_struct(residual: Column, mass: Column, selected_ranks: Column) -> Column:
    return struct(
        _unit_struct(residual["rank"], residual["size"], mass).alias("open"),
        selected_ranks.alias("full"),
    )


def _run_pivotal_steps(seed: Column) -> Column:
    """Reduce a node's `units` sequentially to the selected ranks (`full`) and one residual unit (`open`)."""

    def pivotal_step(acc: Column, incoming: Column) -> Column:
        residual = acc["open"]
        selected_ranks = acc["full"]
        mass = residual["mass"] + incoming["mass"]

        def transfer_mass(receiver: Column, donor: Column) -> Column:
            overflow = _outcome_struct(
                donor,
                mass - receiver["size"],
                array_append(selected_ranks, receiver["rank"]),
            )
            return when(mass >= receiver["size"], overflow).otherwise(
                _outcome_struct(receiver, mass, selected_ranks)
            )

        max_mass = least(mass, residual["size"])
        min_mass = greatest(mass - incoming["size"], lit(0.0))
        draw = pmod(xxhash64(seed, incoming["rank"]), lit(_DRAW_RANGE)) / _DRAW_RANGE
        residual_receives = min_mass + draw * (max_mass - min_mass) < residual["mass"]
        return when(residual_receives, transfer_mass(residual, incoming)).otherwise(
            transfer_mass(incoming, residual)
        )

    first_unit = col("units")[0]
    initial_outcome = _outcome_struct(
        first_unit, first_unit["mass"], array().cast("array<long>")
    )
    return aggregate(
        F.slice("units", 2, F.size("units")), initial_outcome, pivotal_step
    )
