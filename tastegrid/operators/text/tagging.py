"""Part-of-speech tagging and lemmatization. A tagger tokenizes sentences and adds `pos` and `lemma` columns."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr

from tastegrid.functions import text
from tastegrid.operators.text.sentences import tokenize
from tastegrid.scale.joins import lookup_join

Tagger = Callable[[DataFrame], DataFrame]

# Takes a batch of tokenized sentences and returns a (pos, lemma) pair for every token.
LanguageModel = Callable[[list[list[str]]], list[list[tuple[str, str]]]]


def lexicon_tagger(lexicon: DataFrame) -> Tagger:
    """Build a tagger that looks words up in the lexicon and falls back to suffix rules."""

    def tag(sentences: DataFrame) -> DataFrame:
        tokens = lookup_join(
            tokenize(sentences), lexicon.select("word", "pos", "lemma"), "word", "left"
        )
        return with_guessed_lemmas(
            tokens.withColumn(
                "pos", coalesce("pos", text.guess_word_class(col("word")))
            )
        )

    return tag


def with_guessed_lemmas(tokens: DataFrame) -> DataFrame:
    """Fill each null `lemma` from the token's `word` and `pos`."""
    return tokens.withColumn(
        "lemma", coalesce("lemma", text.guess_lemma(col("word"), col("pos")))
    )


def python_tagger(load_model: Callable[[], LanguageModel]) -> Tagger:
    """Build a tagger from a Python language model, loaded once per task and applied to batches of sentences."""

    def annotate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            sentences = batch.to_pylist()
            tags = model(sentences)
            if list(map(len, tags)) != list(map(len, sentences)):
                raise ValueError(
                    "the language model must return one (pos, lemma) pair per token"
                )
            yield pa.array(
                tags,
                pa.list_(pa.struct([("pos", pa.string()), ("lemma", pa.string())])),
            )

    def tag(sentences: DataFrame) -> DataFrame:
        annotate_udf = arrow_udf(annotate, "array<struct<pos: string, lemma: string>>")
        annotated = sentences.withColumn(
            "_tags", annotate_udf(text.tokens(col("sentence")))
        )
        tag_columns = {
            name: expr(f"_tags[token_idx].{name}") for name in ("pos", "lemma")
        }
        return tokenize(annotated).withColumns(tag_columns).drop("_tags")

    return tag
