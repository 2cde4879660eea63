"""Benchmark contamination detection using MinHash containment search. Everything runs in the JVM.

Jaccard similarity is unsuitable because a short item is a tiny part of the long document that contains it.
The relevant metric is containment: the fraction of the item's shingles present in the document. It is estimated
from the fraction of the item's smallest hashes (its bottom-k MinHash signature) present in the document.

Items are partitioned by size (after Zhu et al., "LSH Ensemble", 2016), and each partition is probed with its own
search parameters. A partition's signatures are longer than the number of missing shingles allowed for its largest
item, so there are no false negatives. Document hashes above its largest signature value are filtered out, and
documents too short to contain its smallest item skip the partition. Candidates are verified against the actual
shingle text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from tastegrid.llm.frames import join_lookup
from tastegrid.scale.joins import lookup_join
from tastegrid.scale.ranking import with_unique_id
from tastegrid.scale.scratch import materialize

# Minimum signature matches for a candidate, so that a single common phrase does not produce one.
_MIN_MATCHES = 3

_PROBE_SCHEMA = "struct<partition long, width int, fewest_words long, ceiling long>"


class BenchmarkIndex:
    """Index of benchmark `items` (`item_id`, `text`) that matches documents with at least `percent` of an item's shingles.

    Words are lower-cased runs of letters and digits, so matching ignores case, punctuation and layout. An item with
    fewer than `width` words is a single shingle and matches wherever those words appear consecutively, so exclude
    items too short to be distinctive. Texts are never truncated, and null or wordless texts match nothing. Duplicate
    rows count once, ids may be null, and other columns are ignored. Empty inputs produce no matches.
    """

    def __init__(self, items: DataFrame, percent: int = 80, width: int = 5) -> None:
        if not 0 < percent <= 100:
            raise ValueError("percent must be from 1 to 100")
        self._width = width
        starts = sequence(lit(1), size("words") - col("width") + 1)
        shingles = array_distinct(
            transform(starts, lambda start: F.slice("words", start, col("width")))
        )
        self._items = with_unique_id(
            items.select("item_id", _words().alias("words"))
            .filter("size(words) > 0")
            .distinct()
            .withColumn("width", least(size("words"), lit(width)))
            .select("item_id", "width", shingles.alias("shingles"))
            .withColumn("size", size("shingles").cast("long"))
            .withColumn("slack", expr(f"size * {100 - percent} div 100"))
            .withColumn("partition", col("width") + floor(log2("size"))),
            "item",
        )
        self._signatures = materialize(self._sign())
        # There is one partition for each length below `width`, and then one for each power of two.
        self.partitions = (
            self._signatures.groupBy("partition", "width")
            .agg(
                F.min("fewest_words").alias("fewest_words"),
                F.max("hash").alias("ceiling"),
            )
            .collect()
        )

    def matches(self, documents: DataFrame) -> DataFrame:
        """Return one row per matching document and item: `doc_id`, `item_id`, `shared_shingles` and `containment`."""
        return self._verified(documents).select(
            "key.doc_id",
            "item_id",
            "shared_shingles",
            (col("shared_shingles") / col("size")).alias("containment"),
        )

    def drop_contaminated(self, documents: DataFrame) -> DataFrame:
        """Return the rows that contain no benchmark item, with their columns unchanged."""
        return join_lookup(
            documents,
            _document_key(),
            materialize(self._verified(documents).select("key")),
            "anti",
        )

    def _sign(self) -> DataFrame:
        """Return one row per item and signature `hash`, with the minimum `matches` for a document containing the item.

        Shingles shared by many items, such as task instructions, are selected last. They would create long
        posting lists in the index, and the recall guarantee holds for any choice of shingles.
        """
        hashes = self._items.select(
            "item", explode("shingles").alias("hash")
        ).withColumn("hash", xxhash64("hash"))
        ranked_hashes = (
            lookup_join(hashes, materialize(hashes.groupBy("hash").count()), "hash")
            .groupBy("item")
            .agg(
                array_sort(collect_list(struct("count", "hash")))["hash"].alias(
                    "hashes"
                )
            )
        )
        signature_lengths = self._items.groupBy("partition").agg(
            (F.max("slack") + _MIN_MATCHES).cast("int").alias("length")
        )
        return (
            self._items.join(ranked_hashes, "item")
            .join(broadcast(signature_lengths), "partition")
            .selectExpr(
                "item",
                "partition",
                "width",
                "size - slack + width - 1 AS fewest_words",
                "least(size, length) - slack AS matches",
                "explode(slice(hashes, 1, length)) AS hash",
            )
        )

    def _shingles(self, documents: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Return one row per document `key` and shingle of each indexed `width`, and null-padded columns for its words."""
        widths = lit(
            sorted({partition["width"] for partition in self.partitions})
        ).cast("array<int>")
        # A non-outer explode would add an inferred filter on the words, tokenizing each text twice.
        word_positions = documents.select(
            _document_key().alias("key"), _words().alias("words")
        ).select("*", posexplode_outer("words").alias("start", "word"))
        shingles = word_positions.withColumn("width", explode(widths)).filter(
            "start + width <= size(words)"
        )
        return shingles, [
            expr(f"if({offset} < width, get(words, start + {offset}), NULL)")
            for offset in range(self._width)
        ]

    def _candidates(self, documents: DataFrame) -> DataFrame:
        """Return the pairs of document `key` and `item` with enough matching signature hashes."""
        probes = array(
            *(
                struct(*map(lit, partition)).cast(_PROBE_SCHEMA)
                for partition in self.partitions
            )
        )
        shingles, word_cols = self._shingles(documents)
        sketches = (
            shingles.select(
                "key",
                "width",
                size("words").alias("word_count"),
                xxhash64(*word_cols).alias("hash"),
            )
            .withColumn("probe", explode(probes.cast(f"array<{_PROBE_SCHEMA}>")))
            .filter(
                "hash <= probe.ceiling AND width = probe.width AND word_count >= probe.fewest_words"
            )
            .select("key", "hash", _entry("probe.partition"))
        )
        return (
            lookup_join(
                sketches,
                self._signatures.select(_entry("partition"), "item", "matches"),
                "entry",
            )
            .groupBy("key", "item", "matches")
            .agg(count_distinct("hash").alias("found"))
            .filter("found >= matches")
            .select("key", "item")
        )

    def _verified(self, documents: DataFrame) -> DataFrame:
        """Return the verified candidates. Their shingles grow with the corpus, so they are shuffle-joined by document."""
        candidates = materialize(self._candidates(documents))
        item_shingle = explode(
            transform("shingles", lambda words: array_join(words, " "))
        ).alias("shingle")
        expected_shingles = lookup_join(candidates, self._items, "item").select(
            "key", "item", item_shingle
        )
        candidate_docs = join_lookup(
            documents.select("doc_id", "text"),
            _document_key(),
            candidates.select("key"),
            "semi",
        )
        shingles, word_cols = self._shingles(candidate_docs)
        doc_shingles = shingles.select(
            "key", concat_ws(" ", *word_cols).alias("shingle")
        )
        matched_shingles = lookup_join(
            doc_shingles,
            materialize(self._items.select(item_shingle)),
            "shingle",
            "semi",
        ).distinct()
        overlap_counts = (
            matched_shingles.join(expected_shingles.hint("merge"), ["key", "shingle"])
            .groupBy("key", "item")
            .agg(count("*").alias("shared_shingles"))
        )
        overlaps = lookup_join(
            materialize(overlap_counts), self._items.drop("shingles"), "item"
        )
        return overlaps.filter("shared_shingles >= size - slack")


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def _entry(partition_col: str) -> Column:
    """Combine the partition and `hash` into a single numeric join key, the fastest kind to look up."""
    return xxhash64(partition_col, "hash").alias("entry")


def _document_key() -> Column:
    """Return a key that distinguishes documents even when ids are null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))
