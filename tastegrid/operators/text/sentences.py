"""Split reviews into sentences, tokenize them, and aggregate the tokens back to one row per sentence.

Deduplicating reviews partitions the rows by `review_id`. Word lists are broadcast-joined to the tokens,
so the aggregation reuses that partitioning and the tokens are never shuffled. It does sort the tokens,
which are much larger than the stored text. Each task therefore gets only a few megabytes of reviews,
regardless of the total input size, so that the sort fits in memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, posexplode, struct, when
from pyspark.sql.types import IntegralType, StringType

from tastegrid.functions import text
from tastegrid.operators.reviews import deduplicate_reviews
from tastegrid.sources.schemas import SENTENCE_KEY

TEXT_TASK_BYTES_SETTING = "spark.tastegrid.textTaskBytes"
_DEFAULT_TEXT_TASK_BYTES = 2 * 2**20


def text_task_bytes(reviews: DataFrame) -> int:
    """Return the target input size per text mining task, in bytes of review files."""
    return int(
        reviews.sparkSession.conf.get(
            TEXT_TASK_BYTES_SETTING, str(_DEFAULT_TEXT_TASK_BYTES)
        )
    )


def split_sentences(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews and explode their `text` into rows of `sentence_idx` and `sentence`.

    Non-ASCII characters are removed and the text is split at every period. Blank segments are
    dropped after indexing, so `sentence_idx` can have gaps.
    """
    segments = posexplode(text.sentence_pieces(col("text"))).alias(
        "sentence_idx", "sentence"
    )
    other_cols = reviews.drop("review_id", "text").columns
    return (
        deduplicate_reviews(
            reviews.filter("text IS NOT NULL"), text_task_bytes(reviews)
        )
        .select("review_id", *other_cols, segments)
        .filter(~text.is_blank(col("sentence")))
        .select(*SENTENCE_KEY, *other_cols, "sentence")
    )


def tokenize(sentences: DataFrame) -> DataFrame:
    """Return one row per `token`, with its `token_idx`, its lowercase `word` and the neighboring tokens.

    Only a sentence's first row keeps the `sentence` text. A sentence without tokens has just that row,
    with a null token.
    """
    context_offsets = {
        "second_previous_token": -2,
        "previous_token": -1,
        "next_token": 1,
    }
    return (
        sentences.withColumn("_tokens", text.tokens(col("sentence")))
        .selectExpr("*", "posexplode_outer(_tokens) AS (token_idx, token)")
        .selectExpr(
            "* EXCEPT (sentence, _tokens)",
            "if(token_idx > 0, NULL, sentence) AS sentence",
            "lower(token) AS word",
            *(
                f"get(_tokens, token_idx + {offset}) AS {name}"
                for name, offset in context_offsets.items()
            ),
        )
    )


def aggregate_per_sentence(
    sentences: DataFrame,
    tokens: DataFrame,
    agg_exprs: Sequence[Column],
    token_filter: Column,
) -> DataFrame:
    """Return the columns of `sentences`, plus `agg_exprs` computed over the tokens matching `token_filter`.

    `tokens` must derive from `tokenize(sentences)`. Every sentence's first row is kept, which avoids
    joining the result back to the sentences.
    """
    is_first_row = expr("coalesce(token_idx, 0) = 0")
    other_cols = sentences.drop(*SENTENCE_KEY, "sentence").columns
    # A passthrough column forces a sort of the tokens, while sums by grouping columns need only a hash aggregate. But
    # grouping columns are repeated for every token, so beyond two it is cheaper to pass them through with the text.
    all_key_types = all(
        isinstance(sentences.schema[name].dataType, StringType | IntegralType)
        for name in other_cols
    )
    group_cols, passthrough_cols = (
        (other_cols, [])
        if len(other_cols) <= (2 if all_key_types else 1)
        else ([], other_cols)
    )
    # `first` would copy the text for every token, which is quadratic in the sentence length.
    passthrough_agg = collect_list("_once")[0].alias("_once")
    aggregated = (
        tokens.filter(is_first_row | token_filter)
        .withColumn("_once", when(is_first_row, struct(*passthrough_cols, "sentence")))
        .groupBy(*SENTENCE_KEY, *group_cols)
        .agg(passthrough_agg, *agg_exprs)
    )
    return aggregated.select(
        *SENTENCE_KEY, *group_cols, "_once.*", *aggregated.columns[-len(agg_exprs) :]
    )
