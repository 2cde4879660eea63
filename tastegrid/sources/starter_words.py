"""A small English lexicon and stop word lists, for mining reviews before custom tables are available.

Out-of-vocabulary words are POS-tagged by suffix. `operators.text.lexicon` shows which to add first.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from tastegrid.functions.text import NEGATORS

# Common opinion words in restaurant reviews, keyed by polarity.
_ADJECTIVES = {
    1.0: "amazing awesome best delicious excellent fantastic outstanding perfect superb wonderful",
    0.75: "attentive beautiful charming friendly generous great lovely tasty",
    0.5: "affordable clean comfortable cozy fresh good helpful nice pleasant polite reasonable tender",
    0.25: "cheap decent fair fast fine okay quick quiet warm",
    -0.25: "average busy cold dry mediocre pricey salty",
    -0.5: "bland cramped expensive greasy loud noisy poor slow soggy stale",
    -0.75: "bad burnt dirty disappointing nasty overpriced rude",
    -1.0: "awful disgusting horrible inedible rotten terrible worst",
}
_VERBS = {
    0.75: "love loved recommend recommended",
    0.5: "enjoy enjoyed liked",
    -0.5: "avoid dislike disliked",
    -0.75: "hate hated",
}

# Adverbs, keyed by the multiplier that they apply to the next word.
_INTENSIFIERS = {
    1.5: "absolutely extremely incredibly",
    1.25: "really so too very",
    0.75: "fairly rather",
    0.5: "slightly somewhat",
}

# Common verb forms that cannot be identified by suffix.
_PLAIN_VERBS = "ate came come eat feel felt gave get give go got left made make said take thought took try went"

_LEXICON_SCHEMA = "word string, pos string, lemma string, polarity double, subjectivity double, intensity double"


def starter_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's English stop words as both the 'opinion' and the 'vocabulary' list."""
    rows = [
        (word, list_name)
        for word in _function_words()
        for list_name in ("opinion", "vocabulary")
    ]
    return spark.createDataFrame(rows, "word string, list_name string")


def starter_lexicon(spark: SparkSession) -> DataFrame:
    """Build a lexicon of function words, intensifiers and common opinion words. Subjectivity is absolute polarity."""
    entries = {}

    def add_entries(
        words: list[str],
        pos: str,
        polarity: float | None = None,
        intensity: float | None = None,
    ) -> None:
        subjectivity = None if polarity is None else abs(polarity)
        entries.update(
            {
                word: (word, pos, None, polarity, subjectivity, intensity)
                for word in words
            }
        )

    add_entries(_function_words(), "OTHER")
    add_entries(NEGATORS, "ADV")
    add_entries(_PLAIN_VERBS.split(), "VERB")
    for intensity, words in _INTENSIFIERS.items():
        add_entries(words.split(), "ADV", intensity=intensity)
    for pos, words_by_polarity in (("ADJ", _ADJECTIVES), ("VERB", _VERBS)):
        for polarity, words in words_by_polarity.items():
            add_entries(words.split(), pos, polarity)
    return spark.createDataFrame(list(entries.values()), _LEXICON_SCHEMA)


def _function_words() -> list[str]:
    return StopWordsRemover.loadDefaultStopWords("english")
