"""A context-aware part-of-speech (POS) tagger: naive Bayes over a word, its suffix and its neighbors.

If the bigram of the previous and current word is frequent in training, its most common tag takes precedence.
Training is a count aggregation and tagging is a few lookup joins, so the model can be of any size.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count_if,
    desc,
    expr,
    greatest,
    length,
    lit,
    log1p,
    lower,
    mode,
    transform,
    when,
    zeroifnull,
)

from tastegrid.functions.text import is_number
from tastegrid.operators.text.sentences import tokenize
from tastegrid.operators.text.tagging import with_guessed_lemmas
from tastegrid.scale.joins import fits_broadcast, lookup_join
from tastegrid.scale.scratch import materialize, materialize_measured
from tastegrid.sources.tables import get_latest_version, write_table

# Ties resolve to the first class, so an empty model tags every word as a noun.
WORD_CLASSES = ["NOUN", "ADJ", "ADV", "VERB", "OTHER", "NUM"]

# Closed classes (articles, pronouns, number words) have a fixed vocabulary, so unseen words cannot belong to them.
_CLOSED_CLASSES = ["OTHER", "NUM"]

# Features counted over all tokens in the corpus.
_TOKEN_FEATURES = {
    "word": "word",
    "previous": "coalesce(lower(previous_token), '')",
    "next": "coalesce(lower(next_token), '')",
    "neighbors": "lower(concat_ws(' ', previous_token, '_', next_token))",
    "phrase": "concat(coalesce(lower(previous_token), ''), ' ', word)",
}

# Suffixes are counted over distinct words. Counting tokens would let a few very frequent words
# dominate the suffix statistics used for unseen words.
_ENDING = "right(word, 2)"

_CLASS_AND_WORD = "concat(pos, ' ', word)"
_CLASS_AND_ENDING = f"concat(pos, ' ', {_ENDING})"

# Additive smoothing: the pseudocount for each feature value, split by the overall class distribution.
# The word feature needs much less smoothing, because a word rarely changes class.
_SMOOTHING = 1.0
_WORD_SMOOTHING = 0.001

# A bigram seen at least this often gives its most frequent classes log odds that override all other features.
_MIN_DECISIVE_COUNT = 3
_DECISIVE_ODDS = 1000.0

# The features whose log odds are added to the prior, in this order.
_ALL_FEATURES = {"ending": _ENDING, **_TOKEN_FEATURES}
_FEATURES_PER_CODEGEN_METHOD = 3

# For a large model, tags are precomputed for up to this many contexts, the most frequent in a sample of the
# tokens. The sample fraction affects only performance.
_MAX_COMMON_CONTEXTS = 500_000
_CONTEXT_SAMPLE_FRACTION = 0.02


def tokenize_labeled_sentences(tagged_sentences: DataFrame) -> DataFrame:
    """Deduplicate sentences and explode them into token rows like those of `tokenize`, with `pos` and `lemma`."""
    return (
        tagged_sentences.dropDuplicates(["sentence_id"])
        .selectExpr(
            "sentence_id", "tokens", "posexplode(tokens) AS (token_idx, tagged)"
        )
        .selectExpr(
            "sentence_id",
            "token_idx",
            "tagged.*",
            "lower(tagged.token) AS word",
            "get(tokens, token_idx - 1).token AS previous_token",
            "get(tokens, token_idx + 1).token AS next_token",
        )
        .filter("token IS NOT NULL")
    )


@dataclass(frozen=True)
class ContextTagger:
    """A `Tagger` whose `model` is a single table with one row per `feature` and `value`.

    Most features have `log_odds` per word class; 'prior' has the single value ''. The 'lemma' feature maps a class and
    word to its `lemma`. 'inflection' maps a class and suffix to `cut`, the number of characters to strip from an
    unseen word.
    """

    model: DataFrame

    @classmethod
    def fit(cls, tokens: DataFrame) -> "ContextTagger":
        """Train on token rows with a `pos` and a `lemma`, either of which may be null."""
        word_counts = materialize(
            tokens.groupBy("word", "pos", lower("lemma").alias("lemma")).count()
        )
        feature_counts, totals = materialize_measured(
            _count_features(tokens, word_counts),
            tokens=_class_totals("prior"),
            entries=_class_totals("ending"),
        )
        feature = col("feature")
        log_odds = (
            when(feature == "prior", transform("counts", lambda count: log1p(count)))
            .when(feature == "word", _log_odds(totals["tokens"], _WORD_SMOOTHING))
            .when(feature == "ending", _log_odds(totals["entries"], _SMOOTHING))
            .when(feature == "phrase", _decisive_odds())
            .otherwise(_log_odds(totals["tokens"], _SMOOTHING))
        )
        weights = feature_counts.select(
            "feature", "value", log_odds.alias("log_odds")
        ).dropna()
        return cls(
            materialize(
                weights.unionByName(
                    _learn_lemma_rules(word_counts), allowMissingColumns=True
                )
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ContextTagger":
        """Load the latest model that `save` wrote to `model_dir`."""
        version = get_latest_version(spark, f"{model_dir}/tagger")
        if version is None:
            raise FileNotFoundError(f"{model_dir} holds no complete tagger")
        return cls(version.read(spark))

    def save(self, model_dir: str) -> None:
        write_table(self.model, f"{model_dir}/tagger")

    def __call__(self, sentences: DataFrame) -> DataFrame:
        return self.tag(tokenize(sentences))

    def tag(self, tokens: DataFrame) -> DataFrame:
        """Predict `pos` and `lemma` for token rows, ignoring any existing labels.

        If the model is too large to broadcast, the most frequent contexts are tagged once and broadcast instead,
        so only the unmatched tokens need a shuffle join with the model.
        """
        tokens = tokens.drop("pos", "lemma")
        lookups = self._lookups()
        if all(map(fits_broadcast, lookups.values())):
            return self._tag_each(tokens, lookups)
        context = expr(
            "struct(lower(previous_token) AS previous_token, word, lower(next_token) AS next_token)"
        )
        tokens = tokens.withColumn("_context", context)
        context_counts = (
            tokens.select("_context")
            .sample(_CONTEXT_SAMPLE_FRACTION, seed=0)
            .groupBy("_context")
            .count()
        )
        top_contexts = materialize(
            context_counts.orderBy(desc("count")).limit(_MAX_COMMON_CONTEXTS)
        )
        tags = self._tag_each(
            top_contexts.select("_context", "_context.*"), lookups
        ).select("_context", "pos", "lemma")
        joined = tokens.join(broadcast(materialize(tags)), "_context", "left").drop(
            "_context"
        )
        unmatched = materialize(joined.filter("pos IS NULL").drop("pos", "lemma"))
        return joined.filter("pos IS NOT NULL").unionByName(
            self._tag_each(unmatched, lookups)
        )

    def _lookups(self) -> dict[str, DataFrame]:
        """Split the model into one lookup table per feature, keyed by `_value`."""
        lookups = {}
        for name, column in {
            **dict.fromkeys(_ALL_FEATURES, "log_odds"),
            "lemma": "lemma",
            "inflection": "cut",
        }.items():
            lookup = self.model.filter(col("feature") == name).selectExpr(
                "value AS _value", f"{column} AS _{name}"
            )
            lookups[name] = lookup if fits_broadcast(lookup) else materialize(lookup)
        return lookups

    def _tag_each(self, tokens: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
        def join_feature(df: DataFrame, feature: str, value_sql: str) -> DataFrame:
            keyed = df.withColumn("_value", expr(value_sql))
            return lookup_join(keyed, lookups[feature], "_value", "left").drop("_value")

        prior = self.model.filter("feature = 'prior'").select("log_odds").scalar()
        score_cols = [f"_score_{i}" for i in range(len(WORD_CLASSES))]
        tokens = tokens.withColumn("_prior", prior)
        tokens = tokens.withColumns(
            {
                score: expr(f"coalesce(_prior[{i}], 0)")
                for i, score in enumerate(score_cols)
            }
        )
        for position, (name, value_sql) in enumerate(_ALL_FEATURES.items(), 1):
            new_scores = {
                score: expr(f"{score} + coalesce(_{name}[{i}], 0)")
                for i, score in enumerate(score_cols)
            }
            is_known = {"_is_known": col("_word").isNotNull()} if name == "word" else {}
            tokens = (
                join_feature(tokens, name, value_sql)
                .withColumns(new_scores | is_known)
                .drop(f"_{name}")
            )
            if position % _FEATURES_PER_CODEGEN_METHOD == 0:
                tokens = _add_codegen_barrier(tokens)
        tagged = tokens.withColumn("pos", _predict_class(score_cols)).drop(
            "_prior", "_is_known", *score_cols
        )
        tagged = join_feature(
            join_feature(tagged, "lemma", _CLASS_AND_WORD),
            "inflection",
            _CLASS_AND_ENDING,
        )
        lemma = expr(
            "coalesce(_lemma, nullif(left(word, length(word) - _inflection), ''))"
        )
        return _add_codegen_barrier(
            with_guessed_lemmas(
                tagged.withColumn("lemma", lemma).drop("_lemma", "_inflection")
            )
        )


def _add_codegen_barrier(tokens: DataFrame) -> DataFrame:
    """Split whole-stage codegen at this point by observing a row count. The rows are unchanged.

    The JVM does not JIT-compile methods over 8,000 bytes, and interpreting them is many times slower.
    """
    return tokens.observe(f"tokens_{uuid.uuid4().hex}", F.count("*").alias("rows"))


def _count_features(tokens: DataFrame, words: DataFrame) -> DataFrame:
    """Compute per-class `counts` for each `feature` and `value`, as an array in `WORD_CLASSES` order."""
    stack_args = ", ".join(
        f"'{name}', {value_sql}"
        for name, value_sql in {"prior": "''", **_TOKEN_FEATURES}.items()
    )
    suffixes = (
        words.select("word", "pos")
        .distinct()
        .selectExpr("pos", "'ending' AS feature", f"{_ENDING} AS value")
    )
    counts = array(*(count_if(col("pos") == word_class) for word_class in WORD_CLASSES))
    return (
        tokens.selectExpr(
            "pos",
            f"stack({len(_TOKEN_FEATURES) + 1}, {stack_args}) AS (feature, value)",
        )
        .unionByName(suffixes)
        .filter(col("pos").isin(WORD_CLASSES))
        .groupBy("feature", "value")
        .agg(counts.alias("counts"))
    )


def _learn_lemma_rules(word_counts: DataFrame) -> DataFrame:
    """Learn the most frequent lemma per class and word, and the most frequent strip length per class and suffix."""
    lemmas = (
        word_counts.dropna()
        .groupBy("word", "pos")
        .agg(expr("min(struct(-count, lemma)).lemma AS lemma"))
    )
    inflections = (
        lemmas.filter("startswith(word, lemma)")
        .groupBy(
            lit("inflection").alias("feature"), expr(_CLASS_AND_ENDING).alias("value")
        )
        .agg(mode(length("word") - length("lemma"), deterministic=True).alias("cut"))
    )
    known_lemmas = lemmas.selectExpr(
        "'lemma' AS feature", f"{_CLASS_AND_WORD} AS value", "lemma"
    )
    return known_lemmas.unionByName(inflections, allowMissingColumns=True)


def _decisive_odds() -> Column:
    counts = [col("counts")[i] for i in range(len(WORD_CLASSES))]
    odds = (
        when(count == array_max("counts"), _DECISIVE_ODDS).otherwise(0.0)
        for count in counts
    )
    return when(sum(counts) >= _MIN_DECISIVE_COUNT, array(*odds))


def _class_totals(feature: str) -> Column:
    """Sum one feature's counts per class, with add-one smoothing to avoid zero probabilities."""
    counts = when(col("feature") == feature, col("counts"))
    return array(*(1 + zeroifnull(F.sum(counts[i])) for i in range(len(WORD_CLASSES))))


def _log_odds(totals: list[int], smoothing: float) -> Column:
    """Return the per-class log-likelihood ratio of a feature value relative to an unseen value."""
    pseudocounts = [smoothing * total / sum(totals) for total in totals]
    return array(
        *(
            log1p(col("counts")[i] / pseudocount)
            for i, pseudocount in enumerate(pseudocounts)
        )
    )


def _predict_class(score_cols: list[str]) -> Column:
    candidates = []
    for i, (word_class, score) in enumerate(zip(WORD_CLASSES, score_cols, strict=True)):
        candidate = expr(
            f"struct({score} AS score, {-i} AS precedence, '{word_class}' AS pos)"
        )
        candidates.append(
            when(col("_is_known"), candidate)
            if word_class in _CLOSED_CLASSES
            else candidate
        )
    word = col("word")
    return when(is_number(word), "NUM").when(
        word.isNotNull(), greatest(*candidates)["pos"]
    )
