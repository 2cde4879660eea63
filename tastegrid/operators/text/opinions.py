"""Sentence-level opinion mining: nouns, opinion words, sentiment and scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, lower, sort_array, when

from tastegrid.functions.stars import star_score
from tastegrid.functions.text import is_negator
from tastegrid.operators.text.sentences import aggregate_per_sentence, tokenize
from tastegrid.operators.text.tagging import Tagger, lexicon_tagger
from tastegrid.scale.joins import lookup_join
from tastegrid.scale.scratch import materialize_measured

# Negation flips and dampens polarity: "not good" is less negative than "good" is positive.
NEGATION_FACTOR = -0.5

# Lower and upper bounds of sentence polarity.
FULL_POLARITY_RANGE = (-1.0, 1.0)

# The SQL predicate that selects the tokens for each word list.
_WORD_LIST_FILTERS = {
    "nouns": "pos = 'NOUN'",
    "features": "pos = 'NOUN' AND NOT is_stop_word",
    "adjectives": "pos = 'ADJ' AND NOT is_stop_word",
    "adverbs": "pos = 'ADV' AND NOT is_stop_word",
    "verbs": "pos = 'VERB' AND NOT is_stop_word",
}
_ALL_LIST_NAMES = tuple(_WORD_LIST_FILTERS)


def with_word_lists(
    sentences: DataFrame,
    tagger: Tagger,
    stop_words: DataFrame,
    list_names: Sequence[str] = _ALL_LIST_NAMES,
) -> DataFrame:
    """Add the arrays `nouns`, `features`, `adjectives`, `adverbs` and `verbs`, in token order.

    Nouns are lemmatized; other words keep their surface form. Duplicates are kept. Words on the 'opinion' stop list
    are excluded from all but `nouns`. Pass a subset in `list_names` to sort and aggregate only those lists' tokens.
    """
    tokens = _with_list_entries(tagger(sentences), stop_words)
    return aggregate_per_sentence(
        sentences,
        tokens,
        _collect_word_lists(list_names),
        _in_any_word_list(list_names),
    )


def with_sentiment(sentences: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add `opinion_count`, `polarity` and `subjectivity`; all are 0 if the sentence has no opinion word."""
    tokens = with_opinions(tokenize(sentences), lexicon)
    return aggregate_per_sentence(
        sentences, tokens, sentiment_aggregates(), has_opinion()
    )


def mine_sentences(
    sentences: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    tagger: Tagger | None = None,
) -> DataFrame:
    """Add the columns of `with_word_lists` and `with_sentiment` in one pass. Defaults to the lexicon tagger."""
    tokens = (tagger or lexicon_tagger(lexicon))(sentences)
    tokens = with_opinions(_with_list_entries(tokens, stop_words), lexicon)
    return aggregate_per_sentence(
        sentences,
        tokens,
        _collect_word_lists() + sentiment_aggregates(),
        _in_any_word_list() | has_opinion(),
    )


def with_scores(sentences: DataFrame) -> DataFrame:
    """Bin `polarity` into a `score` from 1 to 5 over the polarity range of the input sentences."""
    df, bounds = materialize_measured(
        sentences.drop("score"), low=F.min("polarity"), high=F.max("polarity")
    )
    return with_scores_between(df, bounds["low"], bounds["high"])


def with_scores_between(
    sentences: DataFrame, low: float | None, high: float | None
) -> DataFrame:
    """Bin `polarity` into a `score` from 1 to 5 over the range `low` to `high`."""
    bounds = (lit(bound).cast("double") for bound in (low, high))
    return sentences.withColumn("score", star_score(col("polarity"), *bounds))


def with_opinions(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add `opinion`, from -1 to 1, and `word_subjectivity` to tokens that have a polarity in the lexicon.

    An intensifier immediately before the token scales the polarity. A negator immediately before either
    of them multiplies it by `NEGATION_FACTOR`.
    """
    opinion_words = lexicon.filter("polarity IS NOT NULL").selectExpr(
        "word", "polarity AS opinion", "subjectivity AS word_subjectivity"
    )
    intensifiers = lexicon.filter("intensity IS NOT NULL").selectExpr(
        "word AS modifier", "intensity"
    )
    tokens = lookup_join(tokens, opinion_words, "word", "left")
    tokens = tokens.withColumn("modifier", when(has_opinion(), lower("previous_token")))
    is_negated = is_negator(col("modifier")) | (
        col("intensity").isNotNull() & is_negator(lower("second_previous_token"))
    )
    scaled_polarity = expr("greatest(-1, least(1, opinion * coalesce(intensity, 1)))")
    opinion = when(
        has_opinion(), scaled_polarity * when(is_negated, NEGATION_FACTOR).otherwise(1)
    )
    return (
        lookup_join(tokens, intensifiers, "modifier", "left")
        .withColumn("opinion", opinion)
        .drop("modifier", "intensity")
    )


def has_opinion() -> Column:
    """Return whether a token from `with_opinions` has a non-null `opinion`."""
    return col("opinion").isNotNull()


def sentiment_aggregates() -> list[Column]:
    """Return the per-sentence aggregate expressions for the output of `with_opinions`."""
    return [
        expr("count(opinion) AS opinion_count"),
        expr("coalesce(avg(opinion), 0) AS polarity"),
        expr("coalesce(avg(word_subjectivity), 0) AS subjectivity"),
    ]


def _with_list_entries(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add an entry column per word list, null for tokens not in that list. Nouns match stop words by lemma.

    Computing entries before `collect_list` keeps them in whole-stage codegen and the aggregation input narrow.
    """
    opinion_stop_words = stop_words.filter("list_name = 'opinion'").selectExpr(
        "word AS form", "true AS is_stop_word"
    )
    keyed_tokens = tokens.withColumn("form", expr("if(pos = 'NOUN', lemma, word)"))
    entry = expr("struct(token_idx, if(pos = 'NOUN', lemma, token) AS word)")
    return (
        lookup_join(keyed_tokens, opinion_stop_words.distinct(), "form", "left")
        .fillna({"is_stop_word": False})
        .withColumns(
            {
                f"{name}_entry": when(expr(cond), entry)
                for name, cond in _WORD_LIST_FILTERS.items()
            }
        )
    )


def _in_any_word_list(list_names: Sequence[str] = _ALL_LIST_NAMES) -> Column:
    return expr(" OR ".join(_WORD_LIST_FILTERS[name] for name in list_names))


def _collect_word_lists(list_names: Sequence[str] = _ALL_LIST_NAMES) -> list[Column]:
    return [
        sort_array(collect_list(f"{name}_entry"))["word"].alias(name)
        for name in list_names
    ]
