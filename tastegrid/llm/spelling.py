"""Spelling variant detection: a rare word at edit distance 1 from a much more frequent word is treated as its variant.

The vocabulary is never collected on one machine. Two words at edit distance 1 match outside any window of positions
containing the edit, so each word gets a posting for each of its halves, and for those of a word one letter shorter.
Words that match outside a window form a group, groups are hash-partitioned into shards, and each shard is searched
with its own `fm_index`. A group that is too large for a shard is split by halving its window again.
"""

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    left,
    lit,
    make_valid_utf8,
    map_from_entries,
    overlay,
    pmod,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tastegrid.llm.fm_index import VocabularyIndex
from tastegrid.llm.frames import (
    ascii_lower,
    join_lookup,
    get_shuffle_partitions,
    text_key,
)
from tastegrid.scale.joins import JoinKey, lookup_join
from tastegrid.scale.scratch import (
    materialize,
    materialize_with_count,
    materialize_measured,
)

# Regex character class for ASCII letters and the upper quarter of Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]"

MIN_LETTERS, MIN_COUNT, DOMINANCE = 6, 5, 5

# Groups with at most this many words are never split, however long the words. Splitting would only keep replicating them.
_SMALL_GROUP_SIZE = 16


def extract_word_occurrences(
    documents: DataFrame, min_letters: int = MIN_LETTERS, letter_class: str = LETTERS
) -> DataFrame:
    """Return a (`doc_id`, `word`) row for each maximal run of at least `min_letters` letters in the full `text`.

    ASCII letters are lowercased. Null or empty texts yield no words, and duplicate rows yield duplicate occurrences.
    """
    words = regexp_extract_all("text", lit(f"{letter_class}{{{min_letters},}}"), 0)
    return documents.select("doc_id", explode(words).alias("word")).withColumn(
        "word", ascii_lower("word")
    )


class SpellingVariants:
    """Finds variants among the distinct `word` values with at least `min_letters` letters and `min_count` occurrences.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. Words may have any
    length and characters. Null and empty words are dropped, other columns are ignored, and empty input gives empty
    results. `shard_letters` is the approximate index size per shard and does not affect the results.
    """

    def __init__(
        self,
        occurrences: DataFrame,
        min_letters: int = MIN_LETTERS,
        min_count: int = MIN_COUNT,
        shard_letters: int = 2**17,
    ) -> None:
        word_counts = occurrences.groupBy(make_valid_utf8("word").alias("word")).agg(
            count("*").alias("n")
        )
        self.vocabulary, metrics = materialize_measured(
            word_counts.filter(
                (F.length("word") >= max(min_letters, 1)) & (col("n") >= min_count)
            ),
            letters=zeroifnull(F.sum(_letters())),
        )
        self._letters = metrics["letters"]
        self._shard_letters = shard_letters

    def near_pairs(self) -> DataFrame:
        """Return each pair of neighbours once, as `word` and `other` with their counts `n` and `other_n`.

        A word's neighbour count is bounded by its number of positions times twice the alphabet size.
        """
        postings = self.postings()
        shards = postings.repartition(
            get_shuffle_partitions(postings), "shard"
        ).groupBy("shard")
        return shards.applyInArrow(
            _search_shard, "word string, n long, other string, other_n long"
        )

    def groups(self, min_frequency_ratio: float = DOMINANCE) -> DataFrame:
        """Return each `word` with its `form`, `root`, count `n`, neighbour count `n_near` and form count `form_n`.

        The form is the most frequent neighbour (ties broken by code point order) if that is at least
        `min_frequency_ratio` times as frequent, and null otherwise. The root is the last word in the chain of forms.
        """
        if min_frequency_ratio <= 1:
            raise ValueError(
                "a form must be commoner than its variant, or forms could go in a circle"
            )
        neighbour_stats = (
            self.near_pairs()
            .selectExpr(
                "stack(2, word, other, other_n, other, word, n) AS (word, form, form_n)"
            )
            .groupBy("word")
            .agg(
                count("*").alias("n_near"),
                F.min(struct(-col("form_n"), "form", "form_n")).alias("best"),
            )
        )
        dominant = when(
            col("best.form_n") >= min_frequency_ratio * col("n"), col("best")
        )
        words = materialize(
            self.vocabulary.join(neighbour_stats, "word", "left")
            .withColumns(
                {
                    "form": dominant["form"],
                    "form_n": dominant["form_n"],
                    "n_near": zeroifnull("n_near"),
                }
            )
            .drop("best")
        )
        with_roots = words.join(
            _resolve_roots(
                words.filter("form IS NOT NULL").selectExpr("word", "form AS root")
            ),
            "word",
            "left",
        )
        return with_roots.select(
            "word",
            "form",
            coalesce("root", "word").alias("root"),
            "n",
            "n_near",
            "form_n",
        )

    def postings(self) -> DataFrame:
        """Return postings by `shard`, `group` and `word`, with `asks` marking queries for edits from `low` to `high`.

        A single-position window cannot be split, but only two letters can vary, so the alphabet bounds its group size.
        """
        length = explode(
            array_remove(array(F.length("word"), F.length("word") - 1), 0)
        ).alias("length")
        pending = _split_postings(
            self.vocabulary.select("*", length).selectExpr(
                "*", "0 AS low", "length + 1 AS high"
            )
        )
        completed = pending.limit(0)
        total_letters = 4 * self._letters
        while True:
            groups = pending.filter("high - low > 1").groupBy("group")
            group_sizes = groups.agg(
                when(count("*") > _SMALL_GROUP_SIZE, F.sum(_letters())).alias("letters")
            )
            oversized = group_sizes.filter(col("letters") > self._shard_letters)
            oversized, metrics = materialize_measured(
                oversized, letters=F.sum("letters")
            )
            if not metrics["letters"]:
                break
            join_key = JoinKey(pending, "group")
            completed = completed.unionByName(join_key.join(pending, oversized, "anti"))
            total_letters = total_letters + metrics["letters"]
            pending = materialize(
                _split_postings(join_key.join(pending, oversized, "semi"))
            )
        shard = pmod(
            "group", lit(max(1, math.ceil(total_letters / self._shard_letters)))
        ).alias("shard")
        is_query = (F.length("word") == col("length")).alias("asks")
        return completed.unionByName(pending).select(
            shard, "group", "word", "n", is_query, "low", "high"
        )


def normalize_spelling(
    documents: DataFrame, groups: DataFrame, letter_class: str = LETTERS
) -> DataFrame:
    """Replace each variant listed in `groups` with its root throughout the `text` of `documents`.

    The root follows the variant's upper or title case (ASCII only). Text between words, null and empty texts,
    duplicate rows and other columns are preserved. Adds or replaces `respellings`, a map from a text's variants to
    their roots, or null if it has none. Empty input gives an empty result.
    """
    variants, metrics = materialize_measured(
        groups.filter("word != root").select("word", "root"),
        shortest=F.min(F.length("word")),
    )
    texts = documents.select(text_key().alias("doc_id"), "text")
    occurrences = extract_word_occurrences(
        texts, metrics["shortest"] or 1, letter_class
    )
    respellings = map_from_entries(
        sort_array(collect_set(struct("word", "root")))
    ).alias("respellings")
    respellings_by_text = (
        lookup_join(occurrences, variants, "word")
        .groupBy(col("doc_id").alias("key"))
        .agg(respellings)
    )

    def normalize_token(token: Column) -> Column:
        root = try_element_at("respellings", ascii_lower(token))
        upper_root = translate(root, string.ascii_lowercase, string.ascii_uppercase)
        return (
            when(root.isNull(), token)
            .when(token.rlike("[A-Z]") & ~token.rlike("[a-z]"), upper_root)
            .when(token.rlike("^[A-Z]"), overlay(root, left(upper_root, lit(1)), 1))
            .otherwise(root)
        )

    tokens = regexp_extract_all("text", lit(f"{letter_class}+|[^{letter_class}]+"), 0)
    text = when(isnull("respellings"), col("text")).otherwise(
        array_join(transform(tokens, normalize_token), "")
    )
    return join_lookup(
        documents, text_key(), materialize(respellings_by_text)
    ).withColumn("text", text)


def _letters() -> Column:
    """Return a word's size in the index, including its delimiter."""
    return F.length("word").cast("long") + 1


def _split_postings(postings: DataFrame) -> DataFrame:
    """Split each posting's window in half. Words that match outside the new window share a `group`."""
    midpoint = "int((low + high) div 2)"
    affixes = left("word", "low"), right("word", col("length") - col("high"))
    halves = postings.selectExpr(
        "word",
        "n",
        "length",
        f"stack(2, low, {midpoint}, {midpoint}, high) AS (low, high)",
    )
    return halves.withColumn("group", xxhash64("length", "low", "high", *affixes))


def _search_shard(shard: pa.Table) -> pa.Table:
    """Find the neighbour pairs for a shard's query postings, skipping single-word groups."""
    _, group_ids, group_sizes = np.unique(
        shard["group"], return_inverse=True, return_counts=True
    )
    shard = shard.filter(group_sizes[group_ids] > 1)
    words = shard["word"].combine_chunks().dictionary_encode()
    word_ids = words.indices.to_numpy()
    is_query = shard["asks"].to_numpy()
    pairs = np.zeros((2, 0), int)
    if is_query.any():
        windows = (shard[bound].to_numpy()[is_query] for bound in ("low", "high"))
        pairs = VocabularyIndex(words.dictionary.to_pylist()).near_pairs(
            word_ids[is_query], *windows
        )
    vocabulary = shard.select(["word", "n"]).take(
        np.unique(word_ids, return_index=True)[1]
    )
    columns = [column for side in pairs for column in vocabulary.take(side).columns]
    return pa.table(columns, names=["word", "n", "other", "other_n"])


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve each `word` to its final `root` by pointer jumping. Chains are short, as counts grow geometrically."""
    while True:
        next_hops = lookup_join(links, links.toDF("root", "onward"), "root")
        updates, update_count = materialize_with_count(
            next_hops.select("word", "onward")
        )
        if not update_count:
            return links
        links = materialize(
            links.join(updates, "word", "left").selectExpr(
                "word", "coalesce(onward, root) AS root"
            )
        )
