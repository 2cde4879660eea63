"""Mix sources to target weights by downsampling or upsampling documents. Everything runs in the JVM.

A source's target divided by its size is the expected number of copies of each of its documents. The integer part is
guaranteed. Sampling the fractional parts independently would miss the target by about the square root of the source's
size, so they are rounded jointly with pivotal sampling (`pivotal`).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tastegrid.llm.frames import columns_except
from tastegrid.llm.pivotal import pivotal_sample
from tastegrid.scale.joins import JoinKey, lookup_join
from tastegrid.scale.ranking import with_unique_id
from tastegrid.scale.running import with_exclusive_running_total
from tastegrid.scale.scratch import materialize

_DOCUMENT_COLUMNS = ["doc_id", "digest", "size"]


def word_count(text: Column | str = "text") -> Column:
    """Count the words in the full text, split on ASCII whitespace. Null counts as 0."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")))


def assign_cyclic_weights(df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the distinct `source` values, sorted by code point with nulls last."""
    sources = materialize(
        df.select("source").distinct().withColumn("nameless", col("source").isNull())
    )
    numbered = with_exclusive_running_total(
        sources, "number", lit(1), order=["nameless", "source"]
    )
    weight = get(
        lit(list(map(float, weights))), (col("number") % len(weights)).cast("int")
    )
    return numbered.select("source", weight.alias("weight"))


class SourceMix:
    """Resamples documents (`doc_id`, `source`, `text`) to `scale` times their total size, allocated by `weights`.

    `weights` has one `weight` per `source`. Each document is sampled at most `max_copies` times, and a source's
    shortfall is redistributed to the others by weight. `size` measures a document and defaults to its word count.

    Each source is rounded as close to its target as its last undecided document allows. Set `pooled` when many sources
    have only one or two documents, as with web hosts. It rounds these residual documents jointly across sources, so
    that even the smallest source can be sampled and the mix reaches its total size.

    A null source is treated as a separate source. Sources without a finite positive weight are excluded, as are
    documents whose size is null or 0. Documents are never truncated. Rows with null or duplicate ids are treated as
    ordinary documents, and other columns do not affect sampling. The result depends only on the rows and the seed,
    not on row order or partitioning. Empty input produces an empty mix.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame,
        scale: float = 1.0,
        max_copies: int = 4,
        size: Column | None = None,
        seed: int = 0,
        fan_in: int = 128,
        pooled: bool = False,
    ) -> None:
        if scale < 0 or max_copies < 1:
            raise ValueError(
                "the scale must not be negative, and one copy at least must be allowed"
            )
        self._documents = documents
        self._seed = seed
        self._fan_in = fan_in
        self._pooled = pooled
        size = greatest((word_count() if size is None else size).cast("long"), lit(0))
        self._key = struct(
            _group(), "doc_id", xxhash64("text").alias("digest"), size.alias("size")
        )
        self._sized = with_unique_id(
            documents.select(self._key.alias("key")).select("key.*"), "row_id"
        )
        self._sources = materialize(
            _with_target_sizes(
                _join_source_weights(self._sized, weights), scale, max_copies
            )
        )

    def targets(self) -> DataFrame:
        """Return each `source` with its `weight`, `source_size` and `target`."""
        return self._sources.select("group.source", "weight", "source_size", "target")

    def plan(self) -> DataFrame:
        """Return one row per document with `doc_id`, `source`, `size`, `source_size`, `target` and `copies`.

        A source's sampled size is within half a document's size of its target, or less than one document if pooled.
        """
        return self._planned().select(
            "doc_id", "group.source", "size", "source_size", "target", "copies"
        )

    def rows(self) -> DataFrame:
        """Return the sampled documents with all their columns, one row per zero-based `copy` index.

        An existing `copy` column is replaced. Rows with the same id, source and text are assumed to be identical.
        """
        join_key = struct("group", *_DOCUMENT_COLUMNS).alias("key")
        sampled = materialize(
            self._planned().filter("copies > 0").select(join_key, "copies")
        )
        row = struct(*columns_except(self._documents, ["copy"]))
        deduplicated = self._documents.groupBy(self._key.alias("key")).agg(
            first(row).alias("row")
        )
        joined = JoinKey(sampled, "key").shuffle_join(sampled, deduplicated)
        return joined.select(
            "row.*", explode(sequence(lit(0), col("copies") - 1)).alias("copy")
        )

    def _planned(self) -> DataFrame:
        """Compute `copies` per document. A seeded permutation of each source sets the grouping in the sampling tree.

        The row id only breaks ties between identical rows. It spreads them across tasks without affecting the result.
        """
        hashed = self._sized.withColumn(
            "lot", xxhash64(lit(self._seed), *_DOCUMENT_COLUMNS)
        )
        ranked = with_exclusive_running_total(
            hashed,
            "rank",
            lit(1),
            ["lot", *_DOCUMENT_COLUMNS, "row_id"],
            within=["group"],
        )
        ranked = materialize(ranked.drop("lot", "row_id"))
        rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
        rates = lookup_join(ranked, self._sources, "group").withColumns(
            {"certain": floor(rate), "chance": rate % 1}
        )
        rounded_up = pivotal_sample(
            rates.filter("chance > 0"), self._seed, self._fan_in, self._pooled
        )
        rounded_up = rounded_up.withColumn("extra", lit(1))
        copies = (col("certain") + zeroifnull("extra")).cast("int")
        return rates.join(rounded_up, ["group", "rank"], "left").withColumn(
            "copies", copies
        )


def _group() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return struct("source").alias("group")


def _join_source_weights(document_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each source's `group`, `source_size` and `weight`. Multiple weights for a source are summed."""
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < math.inf))
    weight_sums = valid_weights.groupBy(_group()).agg(F.sum("weight").alias("weight"))
    sources = (
        document_sizes.groupBy("group")
        .agg(F.sum("size").alias("source_size"))
        .join(weight_sums, "group", "left")
    )
    return materialize(
        sources.withColumn("weight", zeroifnull("weight").cast("double"))
    )


def _with_target_sizes(sources: DataFrame, scale: float, max_copies: int) -> DataFrame:
    """Add `target` by water-filling: raise the size per unit of weight until uncapped sources absorb the remainder."""
    capacity = (col("source_size") * max_copies).cast("double")
    size_per_weight = 0.0
    prev_num_capped = -1
    while True:
        is_capped = size_per_weight * col("weight") > capacity
        num_capped, remaining_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            scale * F.sum("source_size")
            - max_copies * F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(size_per_weight * col("weight"), capacity)
            )
        size_per_weight = remaining_size / uncapped_weight
        prev_num_capped = num_capped
