"""An exact Jaccard self-join of documents on word shingles, using adaptive prefix filtering.

1. Identical texts are deduplicated into one node. Texts with too many unique shingles to reach the similarity
   threshold are pruned, which in most corpora leaves a small fraction of the nodes.
2. Each remaining node's shingles are sorted by frequency, and its prefix length is chosen (`prefix_filter`).
3. `seating` applies a positional filter and partitions the candidate nodes into tiles of bounded size.
4. Only prefixes are sent to the tiles, where their overlaps are counted. Full sets are then sent for verification,
   but only for nodes with a candidate in that tile. Document pairs are therefore never shuffled.
5. Connected components group the linked nodes into clusters.

No step introduces false negatives. Shingles are compared by 64-bit hash, so distinct shingles collide about
once in 10**19 comparisons.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from tastegrid.llm.frames import join_lookup, text_key
from tastegrid.llm.prefix_filter import (
    Cell,
    all_links,
    as_lists,
    choose_min_matches,
    candidate_pair_mask,
    shingle_sets,
    spanning_links,
)
from tastegrid.llm.seating import (
    TILE_KEY,
    assign_candidate_groups,
    cell_count,
    replicate_to_tiles,
    assign_cells,
)
from tastegrid.llm.words import text_slices
from tastegrid.operators.graphs.components import connected_components
from tastegrid.scale.joins import lookup_join
from tastegrid.scale.ranking import with_unique_id
from tastegrid.scale.scratch import (
    materialize,
    materialize_with_count,
    materialize_measured,
    release,
)

# Shingles unique to a text are counted only in the lowest third of the hash range. Undercounting is safe because
# it can only pass more texts to the join.
_SAMPLE_HASH_CEILING = -(2**63) + 2**64 // 3
_NO_CEILING = 2**63 - 1

# Shingles with a document frequency below this are treated as equally rare. Any fixed order gives the same links.
_MIN_COMMON_FREQUENCY = 8

# Approximate number of shingles per cell.
_CELL_WEIGHT = 2**17


class JaccardJoin:
    """Links documents (`doc_id`, `text`) whose shingle sets have a Jaccard similarity of at least `percent`.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than `width` words has one
    shingle. A null or blank text has none and is never linked. Every row is compared on its own full text, even if
    its id is null or duplicated. Other columns are ignored, and empty input produces empty output.
    """

    def __init__(
        self,
        documents: DataFrame,
        percent: int = 80,
        width: int = 5,
        cell_weight: int = _CELL_WEIGHT,
    ):
        if not 0 < percent <= 100:
            raise ValueError("percent must be from 1 to 100")
        self._documents = documents
        self._percent = percent
        self._width = width
        self._cell_weight = cell_weight
        self._slack = expr(f"size * {100 - percent} div 100")
        self.members, candidate_keys = self._sieve()
        self._nodes = self._with_prefixes(candidate_keys)

    def links(self) -> DataFrame:
        """Return each pair of distinct similar texts once, as `text_key` and `other_key`. `members` maps keys to rows.

        A cluster of n near-duplicates has up to n squared links. `components` avoids enumerating them.
        """
        memberships = assign_candidate_groups(self._nodes, self._percent).withColumn(
            "settled", lit(False)
        )
        links = self._verified_links(memberships, all_links)
        for end, name in (("source", "text_key"), ("target", "other_key")):
            links = lookup_join(
                materialize(links),
                self._nodes.select("node", "text_key").toDF(end, name),
                end,
            )
        return links.select("text_key", "other_key")

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

        An unlinked row gets its own id. Null ids are ignored unless every id in the cluster is null.
        """
        clustered = self._classed()
        clusters = clustered.groupBy("class").agg(
            F.min("doc_id").alias("first"), count("*").alias("rows")
        )
        return lookup_join(
            clustered, clusters.filter("rows > 1"), "class", "left"
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("first", "doc_id").alias("component_id"),
        )

    def one_of_each_class(self) -> DataFrame:
        """Deduplicate the documents, keeping the row with the smallest id in each cluster. Columns are unchanged.

        Blank texts with different ids are all kept. Among rows with the same id and text, only one is kept.
        """
        clustered = self._classed().withColumn("key", _row_key(col("text_key")))
        clusters = clustered.groupBy("class").agg(
            F.min("key").alias("first"), count("*").alias("rows")
        )
        duplicates, metrics = materialize_measured(
            lookup_join(clustered, clusters.filter("rows > 1"), "class")
            .groupBy("key", (col("key") == col("first")).alias("stays"))
            .count()
            .filter("NOT stays OR count > 1"),
            repeats=count_if("stays"),
        )
        join_key = _row_key(text_key())
        unique_docs = join_lookup(
            self._documents, join_key, duplicates.select("key"), "anti"
        )
        if not metrics["repeats"]:
            return unique_docs
        exact_duplicates = join_lookup(
            self._documents, join_key, duplicates.filter("stays").select("key"), "semi"
        )
        deduplicated = exact_duplicates.groupBy(join_key).agg(
            first(struct("*")).alias("row")
        )
        return unique_docs.union(deduplicated.select("row.*"))

    def _shingled(self, texts: DataFrame, max_hash: int) -> DataFrame:
        """Replace `text` with the `size` of its shingle set and the `shingles` whose hash is at most `max_hash`."""
        width = self._width

        def compute_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in (
                batch[part] for batch in batches for part in text_slices(batch["text"])
            ):
                sets = shingle_sets(rows["text"], width)
                sampled = as_lists(
                    [
                        hashes[: hashes.searchsorted(max_hash, "right")]
                        for hashes in sets
                    ]
                )
                with_size = rows.drop_columns("text").append_column(
                    "size", pa.array(list(map(len, sets)))
                )
                yield with_size.append_column("shingles", sampled)

        schema = (
            StructType(list(texts.drop("text").schema))
            .add("size", "long")
            .add("shingles", ArrayType(LongType()))
        )
        return texts.mapInArrow(compute_shingles, schema)

    def _sieve(self) -> tuple[DataFrame, DataFrame]:
        """Return each row's `doc_id`, `text_key` and `size`, and the keys of texts that may have a near-duplicate."""
        texts = self._documents.select("doc_id", text_key().alias("text_key"), "text")
        sampled = materialize(self._shingled(texts, _SAMPLE_HASH_CEILING))
        members = materialize(sampled.drop("shingles"))
        owner = xxhash64("text_key").alias("owner")
        unique_shingle_counts = (
            sampled.select(owner, "shingles")
            .select("owner", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
            .filter("owner = last_owner")
            .groupBy("owner")
            .count()
        )
        candidate_keys = materialize(
            members.filter("size > 0")
            .select(owner, "text_key", "size")
            .distinct()
            .join(unique_shingle_counts, "owner", "left")
            .filter(zeroifnull("count") <= self._slack)
            .select("text_key")
        )
        release(sampled)
        return members, candidate_keys

    def _with_prefixes(self, text_keys: DataFrame) -> DataFrame:
        """Build one `node` per text with its `shingles` in prefix order, required `matches` and `rare` count."""
        percent = self._percent
        texts = lookup_join(
            self._documents.select(text_key().alias("text_key"), "text"),
            text_keys,
            "text_key",
            "semi",
        )
        sets = with_unique_id(
            self._shingled(texts.dropDuplicates(["text_key"]), _NO_CEILING), "node"
        )
        occurrences = sets.select(
            "node", posexplode("shingles").alias("place", "shingle")
        )
        common_shingles = (
            occurrences.groupBy("shingle")
            .count()
            .filter(col("count") >= _MIN_COMMON_FREQUENCY)
        )
        common_positions = (
            lookup_join(occurrences, materialize(common_shingles), "shingle")
            .groupBy("node")
            .agg(collect_list(struct("place", "count")).alias("common"))
        )

        def sort_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ordered, matches, num_rare = [], [], []
                for shingles, common in zip(
                    batch["shingles"], batch["common"], strict=True
                ):
                    frequencies = np.ones(len(shingles), np.int64)
                    if common.is_valid:
                        positions, counts = common.values.flatten()
                        frequencies[positions.to_numpy()] = counts.to_numpy()
                    sort_order = np.argsort(frequencies, kind="stable")
                    ordered.append(shingles.values.to_numpy()[sort_order])
                    matches.append(choose_min_matches(frequencies[sort_order], percent))
                    num_rare.append(np.count_nonzero(frequencies == 1))
                columns = {name: batch[name] for name in ("node", "text_key", "size")}
                yield pa.record_batch(
                    columns
                    | {
                        "rare": num_rare,
                        "matches": matches,
                        "shingles": as_lists(ordered),
                    }
                )

        schema = "node long, text_key binary, size long, rare long, matches long, shingles array<long>"
        nodes = materialize(
            sets.join(common_positions, "node", "left").mapInArrow(
                sort_shingles, schema
            )
        )
        release(sets)
        return nodes

    def _connecting_links(self) -> DataFrame:
        """Return enough links to connect every cluster.

        When a candidate group's `is_host` nodes span several cells, all members are first compared with a pivot, the
        `is_host` node with the fewest rare shingles. Members similar to it are marked `settled` and need not be
        compared with each other. A large cluster therefore costs one comparison per node, apart from its outliers.
        """
        members = assign_candidate_groups(self._nodes, self._percent)
        pivot = F.min(struct("rare", "node"))["node"].alias("node")
        num_cells = cell_count(lit(True), self._cell_weight).alias("cells")
        groups = members.filter("is_host").groupBy("venue").agg(num_cells, pivot)
        pivots, num_large_groups = materialize_with_count(groups.filter("cells > 1"))
        if not num_large_groups:
            return self._verified_links(
                members.withColumn("settled", lit(False)), spanning_links
            )
        matched = self._like_their_pivot(members, pivots)
        members = members.join(matched, ["venue", "node"], "left").withColumn(
            "settled", col("pivot").isNotNull()
        )
        return self._verified_links(materialize(members), spanning_links).union(
            matched.select("pivot", "node")
        )

    def _like_their_pivot(self, members: DataFrame, pivots: DataFrame) -> DataFrame:
        """Return each `node` similar to the `pivot` of one of its candidate groups (`venue`), including the pivot."""
        pivot_sets = lookup_join(self._nodes, pivots, "node").selectExpr(
            "venue", "node AS pivot", "size AS pivot_size", "shingles AS pivot_shingles"
        )
        candidates = materialize(
            lookup_join(
                members.select("node", "venue"), pivots.select("venue"), "venue", "semi"
            )
        )
        overlap = size(array_intersect("shingles", "pivot_shingles")).cast("long")
        return materialize(
            lookup_join(
                lookup_join(self._nodes, candidates, "node"),
                materialize(pivot_sets),
                "venue",
            )
            .filter(
                (100 + self._percent) * overlap
                >= self._percent * (col("size") + col("pivot_size"))
            )
            .select("venue", "node", "pivot")
        )

    def _classed(self) -> DataFrame:
        """Return `members` with a cluster label, `class`, that is shared by connected rows."""
        components = connected_components(materialize(self._connecting_links()))
        text_components = materialize(
            self._nodes.join(components, "node").select("text_key", "component")
        )
        label = struct(
            "component",
            when(col("component").isNull(), col("text_key")).alias("text"),
            when(col("size") == 0, col("doc_id")).alias("blank"),
        )
        clustered = lookup_join(self.members, text_components, "text_key", "left")
        return materialize(
            clustered.select(*self.members.columns, label.alias("class"))
        )

    def _verified_links(self, members: DataFrame, select_links: Callable) -> DataFrame:
        """Return the links (`source`, `target`) that `select_links` chooses from each tile's similar pairs."""
        percent = self._percent

        def filter_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tiles = _compare_tiles(batch, percent)
                matched = (
                    (left[pairs.any(axis=1)], right[pairs.any(axis=0)])
                    for left, right, pairs in tiles
                )
                yield pa.record_batch(
                    [batch["tile"], *map(as_lists, zip(*matched, strict=True))],
                    batch.column_names,
                )

        def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                links = [select_links(*tile) for tile in _compare_tiles(batch, percent)]
                yield pa.record_batch(
                    list(np.concatenate(links, axis=1)), names=["source", "target"]
                )

        prefix = F.slice(
            "shingles", 1, (self._slack + col("matches")).cast("int")
        ).alias("shingles")
        assigned = lookup_join(
            self._nodes.select("node", "size", prefix),
            assign_cells(members, self._cell_weight),
            "node",
        )
        prefix_tiles = _group_by_tile(
            replicate_to_tiles(assigned).withColumn("tile", struct(*TILE_KEY))
        )
        schema = prefix_tiles.selectExpr(
            "tile", "lefts.node AS lefts", "rights.node AS rights"
        ).schema
        candidates = materialize(
            prefix_tiles.mapInArrow(filter_candidates, schema.toNullable())
            .selectExpr(
                "tile",
                "stack(2, true, lefts, tile.left_cell = tile.right_cell, rights) AS (is_left, nodes)",
            )
            .select("tile", "is_left", explode("nodes").alias("node"))
            .distinct()
        )
        return _group_by_tile(lookup_join(self._nodes, candidates, "node")).mapInArrow(
            verify, "source long, target long"
        )


def _group_by_tile(members: DataFrame) -> DataFrame:
    """Return one row per `tile` with the sets or prefixes of its two cells. Diagonal tiles only have `lefts`."""
    member = struct("node", "size", "shingles")
    is_left = col("is_left")
    lefts, rights = (collect_list(when(side, member)) for side in (is_left, ~is_left))
    tiles = (
        members.repartition("tile")
        .groupBy("tile")
        .agg(lefts.alias("lefts"), rights.alias("rights"))
    )
    return tiles.filter(
        "size(lefts) > 0 AND (size(rights) > 0 OR tile.left_cell = tile.right_cell)"
    )


def _compare_tiles(
    tiles: pa.RecordBatch, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the left nodes, right nodes and candidate pair mask of each tile."""
    for lefts, rights in zip(tiles["lefts"], tiles["rights"], strict=True):
        same_cell = len(rights) == 0
        left = Cell.of(lefts.values)
        right = left if same_cell else Cell.of(rights.values)
        yield left.nodes, right.nodes, candidate_pair_mask(
            left, right, percent, same_cell
        )


def _row_key(text_hash: Column) -> Column:
    """Build a composite key of id and text hash that sorts by id with nulls last."""
    return struct(
        col("doc_id").isNull().alias("nameless"), "doc_id", text_hash.alias("text_key")
    )
