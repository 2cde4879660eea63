"""Class association rules (Liu, Hsu and Ma, 1998) from token sets to labels, mined with FP-growth entirely in the JVM.

FP-growth enumerates every subset of a frequent basket, and a long URL has hundreds of tokens. Three optimizations
limit the search without changing any match. Tokens that occur in exactly the same examples are equivalent, and are
collapsed into one representative. A token that determines the label on its own is never combined with others, since
no longer rule can be better. Examples that are still long are split into short baskets, which bounds the search depth.
"""

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_sort,
    bit_xor,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tastegrid.llm.frames import get_shuffle_partitions
from tastegrid.scale.joins import lookup_join
from tastegrid.scale.scratch import materialize, materialize_with_count

# Labels and tokens are both basket items; this prefix distinguishes the label.
_LABEL_PREFIX = "\x00"

# The maximum tokens in a single-basket example, and the chunk size used to split longer examples.
_BASKET_TOKENS, _STRETCH_TOKENS = 8, 2


@dataclass(frozen=True)
class PruningConfig:
    """A rule has at most `max_tokens` tokens and must meet both `min_support` (a fraction) and `min_count`."""

    min_support: float = 0.01
    min_count: int = 3
    min_confidence: float = 0.9
    max_tokens: int = 3


@dataclass(frozen=True)
class AssociationRules:
    """`table` holds each rule's `antecedent`, `label`, `support`, `confidence` and `index_token` (its rarest token).

    `twins` maps each frequent `token` to the representative token (`stand_in`) used for it in the rules.
    """

    table: DataFrame
    twins: DataFrame

    @classmethod
    def mine(
        cls, examples: DataFrame, pruning: PruningConfig = PruningConfig()
    ) -> "AssociationRules":
        """Mine rules from all `examples` (any number of distinct `tokens`, a string `label`), skipping null labels.

        FP-growth generates candidate antecedents, which are then counted exactly. A rule is pruned if its support
        or confidence is too low, or if it is no more confident than a rule on a subset of its tokens.
        """
        examples, num_examples = materialize_with_count(
            examples.filter("label IS NOT NULL").select(
                "tokens", "label", monotonically_increasing_id().alias("row")
            )
        )
        min_count = max(
            pruning.min_count, math.ceil(pruning.min_support * num_examples), 1
        )
        occurrences = examples.select("row", "label", explode("tokens").alias("token"))
        frequent_tokens = _find_frequent_tokens(occurrences, min_count)
        representatives = frequent_tokens.filter("token = stand_in").drop("stand_in")
        reduced_examples = materialize(
            lookup_join(occurrences, representatives, "token")
            .groupBy("row", "label", when(col("decides"), col("token")).alias("alone"))
            .agg(array_sort(collect_list("token")).alias("tokens"))
        )

        candidates = _mine_frequent_antecedents(
            reduced_examples, min_count, pruning.max_tokens
        )
        indexed_candidates = materialize(
            lookup_join(
                candidates.withColumn("token", explode("antecedent")),
                representatives,
                "token",
            )
            .groupBy("antecedent")
            .agg(F.min(struct("count", "token"))["token"].alias("index_token"))
        )
        strong_rules = materialize(
            _match_rules(
                reduced_examples.groupBy("tokens", "label").count(), indexed_candidates
            )
            .groupBy("antecedent", "index_token", "label")
            .agg(F.sum("count").alias("count"))
            .withColumn(
                "confidence", expr("count / sum(count) OVER (PARTITION BY antecedent)")
            )
            .filter(
                (col("count") >= min_count)
                & (col("confidence") >= pruning.min_confidence)
            )
            .select(
                "antecedent",
                "label",
                (col("count") / num_examples).alias("support"),
                "confidence",
                "index_token",
            )
        )
        rules_as_examples = strong_rules.selectExpr(
            "antecedent AS tokens", "label AS own_label", "confidence AS own_confidence"
        )
        shorter_rules = strong_rules.filter(size("antecedent") < pruning.max_tokens)
        redundant_rules = _match_rules(rules_as_examples, shorter_rules).filter(
            "label = own_label AND size(antecedent) < size(tokens) AND confidence >= own_confidence"
        )
        rules = strong_rules.join(
            redundant_rules.selectExpr("tokens AS antecedent", "label"),
            ["antecedent", "label"],
            "anti",
        )
        return cls(materialize(rules), frequent_tokens.select("token", "stand_in"))

    def best_matches(self, df: DataFrame, key: str) -> DataFrame:
        """Return the best rule's `antecedent`, `label` and `confidence` for each unique `key` whose `tokens` match one.

        The antecedent is mapped back to the row's original tokens. Rules are ranked by confidence, then support,
        then label and tokens, all descending.
        """
        rule_tokens = materialize(
            self.table.select(explode("antecedent").alias("stand_in")).distinct()
        )
        token_mapping = materialize(
            lookup_join(self.twins, rule_tokens, "stand_in", "semi")
        )
        mapped_df = (
            lookup_join(
                df.select(key, explode("tokens").alias("token")), token_mapping, "token"
            )
            .groupBy(key)
            .agg(
                sort_array(collect_list(struct("token", "stand_in")), asc=False).alias(
                    "known"
                )
            )
            .selectExpr(key, "known.token AS written", "known.stand_in AS tokens")
        )
        original_tokens = expr(
            "array_sort(transform(antecedent, token -> written[int(array_position(tokens, token)) - 1]))"
        )
        best_rule = F.max(
            struct(
                "confidence", "support", "label", original_tokens.alias("antecedent")
            )
        ).alias("best")
        matched_df = _match_rules(mapped_df, self.table).groupBy(key).agg(best_rule)
        return matched_df.select(
            key, "best.antecedent", "best.label", "best.confidence"
        )


def _find_frequent_tokens(occurrences: DataFrame, min_count: int) -> DataFrame:
    """Return each `token` seen at least `min_count` times with one label, its `count` and representative (`stand_in`).

    `decides` flags tokens that determine the label on their own. Equivalent tokens are identified by a 128-bit
    digest of the examples they occur in.
    """
    hash_cols = ("low", "high")
    digest = struct(*(bit_xor(name).alias(name) for name in hash_cols)).alias("digest")
    token_stats = materialize(
        occurrences.groupBy("token", "label")
        .agg(
            count("*").alias("rows"),
            *(bit_xor(xxhash64(lit(name), "row")).alias(name) for name in hash_cols)
        )
        .groupBy("token")
        .agg(F.sum("rows").alias("count"), F.max("rows").alias("most"), digest)
        .filter(col("most") >= min_count)
    )
    representatives = token_stats.groupBy("digest").agg(
        F.min("token").alias("stand_in")
    )
    mapped_tokens = lookup_join(token_stats, representatives, "digest")
    return materialize(
        mapped_tokens.selectExpr(
            "token", "count", "stand_in", "most = count AS decides"
        )
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose antecedent it contains, using an inverted index on each rule's rarest token."""
    candidates = lookup_join(
        df.withColumn("index_token", explode(array_distinct("tokens"))),
        rules,
        "index_token",
    )
    return candidates.filter(
        forall("antecedent", lambda token: array_contains("tokens", token))
    )


def _build_baskets(examples: DataFrame, max_tokens: int) -> DataFrame:
    """Build short baskets such that any `max_tokens` tokens of an example co-occur in at least one.

    An example of typical length is a single basket. A longer one is split into chunks and yields a basket for every
    combination of `max_tokens` chunks. This overcounts some itemsets but misses none.
    """
    chunk_size = when(size("tokens") <= _BASKET_TOKENS, _BASKET_TOKENS).otherwise(
        _STRETCH_TOKENS
    )
    baskets = examples.select(
        "tokens",
        greatest(ceil(size("tokens") / chunk_size), lit(max_tokens))
        .cast("int")
        .alias("stretches"),
        array(concat(lit(_LABEL_PREFIX), "label")).alias("items"),
        lit(-1).alias("last"),
    )
    for remaining_chunks in range(max_tokens, 0, -1):
        next_chunk_indices = sequence(
            col("last") + 1, col("stretches") - remaining_chunks
        )
        items = concat(
            "items", F.slice("tokens", col("last") * chunk_size + 1, chunk_size)
        )
        baskets = baskets.withColumn("last", explode(next_chunk_indices)).withColumn(
            "items", items
        )
    return baskets.select("items")


def _mine_frequent_antecedents(
    examples: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Return every token set that occurs with one label in at least `min_count` examples, possibly with false positives."""
    baskets, num_baskets = materialize_with_count(_build_baskets(examples, max_tokens))
    if num_baskets < min_count:
        return baskets.limit(0).toDF("antecedent")
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / num_baskets,
        numPartitions=get_shuffle_partitions(baskets),
    )
    tokens = array_sort(F.filter("items", lambda item: ~item.startswith(_LABEL_PREFIX)))
    return materialize(
        fp_growth.fit(baskets)
        .freqItemsets.filter(size("items").between(2, max_tokens + 1))
        .filter(size(tokens) < size("items"))
        .select(tokens.alias("antecedent"))
        .distinct()
    )
