r"""Column expressions for splitting review text into sentences, tokens and terms.

In Java, \p{Alpha}, \d, \w and \s match only ASCII characters and are several times faster than explicit ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    is_valid_utf8,
    left,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

TOKEN_PATTERN = r"\p{Alpha}+(?:'\p{Alpha}+)?|\d+"

# Suffix rules for part-of-speech (POS) tagging of words missing from the lexicon. The default tag is NOUN.
CLASS_BY_SUFFIX = {
    "ly": "ADV",
    "ing": "VERB",
    "ed": "VERB",
    "ble": "ADJ",
    "ful": "ADJ",
    "ous": "ADJ",
    "ive": "ADJ",
    "less": "ADJ",
}

# Words that flip the polarity of the next opinion word, in addition to those ending in "n't".
NEGATORS = ["no", "not", "never"]


def strip_non_ascii(text: Column) -> Column:
    """Remove non-ASCII characters. Most texts have none, so a much cheaper check runs before the regex."""
    is_ascii = (F.length(text) == octet_length(text)) & is_valid_utf8(text)
    return when(is_ascii, text).otherwise(regexp_replace(text, r"\P{ASCII}", ""))


def sentence_pieces(text: Column) -> Column:
    """Strip non-ASCII characters and split the text on full stops, keeping blank segments."""
    return split(strip_non_ascii(text), r"\.")


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only ASCII whitespace."""
    return ~text.rlike(r"\S")


def has_sentence(text: Column) -> Column:
    """Check whether `sentence_pieces` would return at least one non-blank segment."""
    return text.isNotNull() & text.rlike(r"[\p{ASCII}&&[^.\s]]")


def tokens(sentence: Column) -> Column:
    """Tokenize a sentence into numbers and words with at most one inner apostrophe, preserving case."""
    return regexp_extract_all(sentence, lit(TOKEN_PATTERN), 0)


def is_number(token: Column) -> Column:
    """Check whether a token is numeric. Tokens never mix digits and letters, so the first character is enough."""
    return (token >= "0") & (token < ":")


def is_negator(word: Column) -> Column:
    """Check whether a lowercase token negates the next opinion word."""
    return word.isin(NEGATORS) | word.endswith("n't")


def guess_word_class(word: Column) -> Column:
    """Infer the POS tag of a lowercase token using only digit and suffix rules."""
    pos_tag = when(is_number(word), "NUM")
    for suffix, suffix_tag in CLASS_BY_SUFFIX.items():
        pos_tag = pos_tag.when(word.endswith(suffix), suffix_tag)
    return pos_tag.when(word.isNotNull(), "NOUN")


def guess_lemma(word: Column, pos_tag: Column) -> Column:
    """Lemmatize a lowercase token by singularizing regular plural nouns. Other words are unchanged."""
    length = F.length(word)
    return (
        when(
            (pos_tag != "NOUN")
            | ~word.endswith("s")
            | word.endswith("ss")
            | (length <= 3),
            word,
        )
        .when(word.endswith("ies"), concat(left(word, length - 3), lit("y")))
        .otherwise(left(word, length - 1))
    )


def _join_nouns(nouns: Column) -> Column:
    return concat_ws(" ", nouns)


def document_words(nouns: Column) -> Column:
    """Split an array of nouns into words on whitespace, dropping digit-only words."""
    return regexp_extract_all(_join_nouns(nouns), lit(r"(?<!\S)\d*+\S+"), 0)


def terms(nouns: Column) -> Column:
    """Extract lowercased runs of two or more ASCII word characters from the `document_words`."""
    # Remove non-ASCII characters first, because lowercasing maps a few of them to ASCII letters.
    cleaned = regexp_replace(_join_nouns(nouns), r"(?<!\S)\d++(?!\S)|\P{ASCII}", " ")
    return regexp_extract_all(lower(cleaned), lit(r"\w{2,}"), 0)


def filter_known_terms(terms_col: str, vocabulary: Sequence[str]) -> Column:
    """Filter the array column `terms_col` to the terms in `vocabulary`, which must be bounded in size."""
    return expr(
        f"filter({terms_col}, term -> {_build_in_predicate('term', vocabulary)})"
    )


def is_known_term(term_col: str, vocabulary: Sequence[str]) -> Column:
    """Check whether the value of `term_col` is in `vocabulary`, which must be bounded in size."""
    return expr(_build_in_predicate(term_col, vocabulary))


def _build_in_predicate(term_col: str, vocabulary: Sequence[str]) -> str:
    """Build a SQL IN predicate. Terms must not contain quotes.

    Passing one SQL string to the JVM is much faster than passing thousands of literals.
    """
    in_list = "', '".join(vocabulary)
    return f"{term_col} IN ('{in_list}')" if vocabulary else "false"
