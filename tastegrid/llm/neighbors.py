"""Nearest neighbor search by Euclidean distance, with one vantage-point tree per shard.

The top levels of a global tree are fitted to a bounded sample and partition the space into regions. An oversized
region, such as one with many identical vectors, is hash-partitioned by id into several shards. Each shard has its own
tree. The trees are stored bucketed, so they are shuffled once at build time and never during a search.

A query first searches one shard of its own region. The resulting distance bound prunes other regions by the triangle
inequality, and only the remaining ones are searched. Queries are deduplicated and shuffled to the trees in blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tastegrid.llm.frames import get_shuffle_partitions, text_key
from tastegrid.llm.vantage_tree import Router, KnnSearch, VantageTree, build_tree_layout
from tastegrid.llm.words import lengths_to_offsets
from tastegrid.scale.joins import lookup_join
from tastegrid.scale.ranking import top_k
from tastegrid.scale.scratch import (
    materialize,
    materialize_bucketed,
    materialize_with_count,
)

_REGION = ["length", "region"]
_SHARD = ["length", "region", "part"]

# This many sampled rows per shard are enough to estimate the split points.
_SAMPLES_PER_SHARD = 64

# Nodes with at most this many sampled rows are not split. On large tables, a region then spans many shards.
_MIN_SPLIT_SIZE = 16


@dataclass(frozen=True)
class VantageIndex:
    """A sharded vantage-point tree index.

    `trees` has one row per shard, `regions` has each region's shard count (`parts`), and `routers` holds the top
    tree levels for each vector dimension.

    Indexed rows and queries both have `vec_id` and `embedding`; other columns are ignored. A row is dropped
    if its id is null, or its vector is null, empty, all zeros or has a null or non-finite component. For
    duplicate ids, the lexicographically smallest vector is used. Only vectors of the same dimension are compared.
    An empty index or an empty query set returns no results.
    """

    trees: DataFrame
    buckets: int
    regions: DataFrame
    routers: Broadcast

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        shard_rows: int = 16_384,
        leaf_size: int = 64,
        sample_values: int = 2**22,
    ) -> "VantageIndex":
        """Index all valid rows in shards of up to about `shard_rows` rows.

        The top levels are fitted to a sample with at most `sample_values` vector components in total.
        """
        valid_df = _filter_valid_embeddings(embeddings)
        num_buckets = get_shuffle_partitions(embeddings)
        routers = valid_df.sparkSession.sparkContext.broadcast(
            _fit_routers(valid_df, shard_rows, sample_values)
        )
        routed = valid_df.withColumn("region", _candidate_regions(routers, lit(0.0))[0])
        regions = materialize(
            routed.groupBy(*_REGION).agg(ceil(count("*") / shard_rows).alias("parts"))
        )
        sharded = lookup_join(routed, regions, _REGION).withColumn(
            "part", pmod(xxhash64("vec_id"), "parts")
        )

        def build_tree(shard: pa.Table) -> pa.Table:
            members = shard.select(["vec_id", "embedding"]).sort_by("vec_id")
            order, radii = build_tree_layout(
                _to_matrix(members["embedding"].combine_chunks()), leaf_size
            )
            columns = [
                column.combine_chunks().take(order) for column in members.columns
            ]
            nodes = pa.StructArray.from_arrays(
                [*columns, radii], [*members.column_names, "radius"]
            )
            return shard.select(_SHARD)[:1].append_column(
                "tree", pa.ListArray.from_arrays([0, len(nodes)], nodes)
            )

        schema = sharded.selectExpr(
            *_SHARD, "array(struct(vec_id, embedding, 0D AS radius)) AS tree"
        ).schema
        trees = (
            sharded.repartition(num_buckets, *_SHARD)
            .groupBy(*_SHARD)
            .applyInArrow(build_tree, schema.toNullable())
        )
        return cls(
            materialize_bucketed(trees, _SHARD, num_buckets, rows_per_file=1),
            num_buckets,
            regions,
            routers,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        relaxation: float = 1.5,
        block_rows: int = 2_048,
    ) -> DataFrame:
        """Return each query's `k` nearest neighbors, excluding itself: `query_id`, `rank`, `vec_id` and `distance`.

        Ranks start at 1. Distances are exact, in double precision, and ties go to the smaller id. The n-th distance is
        at most `relaxation` times the true n-th, so 1 gives an exact search. With fewer than `k` rows, all are returned.
        """
        if relaxation < 1:
            raise ValueError("relaxation must be at least 1")
        keyed = materialize(
            _filter_valid_embeddings(queries).withColumn(
                "query", text_key(col("embedding").cast("string"))
            )
        )
        distinct = keyed.dropDuplicates(["query"]).drop("vec_id")
        distinct = materialize(
            distinct.withColumn("home", _candidate_regions(self.routers, lit(0.0))[0])
        )
        # Fetch one extra neighbor, since a query may match its own row.
        fetch_k = k + 1
        home_part = pmod(xxhash64("query"), "parts")

        home_probes = lookup_join(
            distinct.withColumn("region", col("home")), self.regions, _REGION
        )
        home_probes = home_probes.withColumns(
            {"part": home_part, "limit": lit(math.inf)}
        )
        home_hits = materialize(
            self._visit(home_probes, fetch_k, relaxation, block_rows)
        )
        limits = home_hits.groupBy("query").agg(
            when(count("*") == fetch_k, F.max("distance")).alias("limit")
        )
        bounded = distinct.join(limits, "query", "left").withColumn(
            "limit", coalesce("limit", lit(math.inf))
        )

        routed = materialize(
            bounded.withColumn(
                "region", _candidate_regions(self.routers, col("limit") / relaxation)
            )
        )
        remaining_probes = (
            lookup_join(
                routed.withColumn("region", explode("region")), self.regions, _REGION
            )
            .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
            .filter((col("region") != col("home")) | (col("part") != home_part))
        )
        candidates = home_hits.union(
            self._visit(remaining_probes, fetch_k, relaxation, block_rows)
        )
        nearest = materialize(
            top_k(candidates, ["query"], ["distance", "vec_id"], fetch_k)
        )
        neighbors = lookup_join(
            keyed.selectExpr("query", "vec_id AS query_id"), nearest, "query"
        )
        ranked = top_k(
            neighbors.filter("vec_id != query_id"),
            ["query_id"],
            ["distance", "vec_id"],
            k,
        )
        return ranked.select("query_id", "rank", "vec_id", "distance")

    def _visit(
        self, probes: DataFrame, k: int, relaxation: float, block_rows: int
    ) -> DataFrame:
        """For each `query` and shard in `probes`, return the shard's `k` nearest rows within the distance `limit`."""

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for nodes, block in (
                pair for batch in batches for pair in zip(*batch.columns, strict=True)
            ):
                (ids, vectors, radii), (keys, queries, limits) = (
                    nodes.values.flatten(),
                    block.values.flatten(),
                )
                tree = VantageTree(
                    ids.to_numpy(), _to_matrix(vectors), radii.to_numpy()
                )
                query_indices, *hits = KnnSearch(
                    tree, _to_matrix(queries), limits.to_numpy(), k, relaxation
                ).found()
                yield pa.record_batch(
                    [keys.take(query_indices), *hits],
                    names=["query", "vec_id", "distance"],
                )

        block_counts = materialize(
            probes.groupBy(*_SHARD).agg(ceil(count("*") / block_rows).alias("blocks"))
        )
        blocks = (
            lookup_join(probes, block_counts, _SHARD)
            .repartition(self.buckets, *_SHARD)
            .groupBy(*_SHARD, pmod(F.hash("query"), "blocks"))
            .agg(collect_list(struct("query", "embedding", "limit")).alias("block"))
        )
        joined = blocks.join(self.trees.hint("merge"), _SHARD).select("tree", "block")
        return joined.mapInArrow(
            search_shards, "query binary, vec_id long, distance double"
        )


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    """Return one valid row per id, with its vector's `length`. Only rows with duplicate ids are shuffled."""
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    df = df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    nullable_type = df.schema["embedding"].dataType.toNullable()
    df = df.select(col("vec_id").cast("long"), col("embedding").cast(nullable_type))
    duplicate_ids, num_duplicates = materialize_with_count(
        df.groupBy("vec_id").count().filter("count > 1")
    )
    if num_duplicates:
        deduplicated = (
            lookup_join(df, duplicate_ids, "vec_id", "semi")
            .groupBy("vec_id")
            .agg(F.min("embedding"))
        )
        df = lookup_join(df, duplicate_ids, "vec_id", "anti").union(
            materialize(deduplicated.toDF(*df.columns))
        )
    return df.withColumn("length", F.size("embedding"))


def _fit_routers(
    df: DataFrame, shard_rows: int, sample_values: int
) -> dict[int, Router]:
    num_rows, max_dim = df.agg(count("*"), F.max("length")).first()
    if num_rows <= shard_rows:
        return {}
    size = min(
        num_rows, _SAMPLES_PER_SHARD * num_rows // shard_rows, sample_values // max_dim
    )
    sample_key = xxhash64("vec_id", lit("sample")) / 2.0**64 + 0.5
    sample = (
        df.filter(sample_key <= 2 * size / num_rows)
        .orderBy(sample_key, "vec_id")
        .limit(size)
        .toArrow()["embedding"]
    )
    region_rows = max(shard_rows * size / num_rows, _MIN_SPLIT_SIZE)
    return {
        dim: Router.fit(vectors, region_rows)
        for dim, _, vectors in _group_by_dimension(sample.combine_chunks())
    }


def _candidate_regions(routers: Broadcast, radius: Column) -> Column:
    """Return the regions that may contain a row within `radius` of `embedding`, starting with its own region."""

    @arrow_udf("array<long>")
    def route(embeddings: pa.Array, limits: pa.Array) -> pa.Array:
        assignments = [np.zeros((2, 0), np.int64)]
        for dim, row_indices, vectors in _group_by_dimension(embeddings):
            selected, regions = routers.value.get(dim, Router({})).regions(
                vectors, limits.to_numpy()[row_indices]
            )
            assignments.append(np.stack([row_indices[selected], regions]))
        row_indices, regions = np.hstack(assignments)
        offsets = lengths_to_offsets(np.bincount(row_indices)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, regions[np.argsort(row_indices, kind="stable")]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in the null filter of a downstream join.
    return route.asNondeterministic()("embedding", radius)


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each distinct dimension with its row indices and their vectors."""
    dims = pc.list_value_length(embeddings).to_numpy()
    for dim in np.unique(dims).tolist():
        row_indices = np.flatnonzero(dims == dim)
        yield dim, row_indices, _to_matrix(embeddings.take(row_indices))


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
