"""Opinion mining jobs that turn reviews into a table of scored sentences."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tastegrid.operators.reviews import replace_by_review
from tastegrid.operators.text.context_tagger import (
    ContextTagger,
    tokenize_labeled_sentences,
)
from tastegrid.operators.text.opinions import (
    FULL_POLARITY_RANGE,
    mine_sentences,
    with_sentiment,
    with_scores_between,
)
from tastegrid.operators.text.sentences import split_sentences
from tastegrid.operators.text.tagging import Tagger
from tastegrid.plans.upkeep import apply_review_changes
from tastegrid.scale.joins import lookup_join
from tastegrid.scale.scratch import materialize, scratch_scope
from tastegrid.sources import schemas
from tastegrid.sources.merging import draft_merge
from tastegrid.sources.starter_words import starter_lexicon, starter_stop_words
from tastegrid.sources.tables import (
    Version,
    get_latest_version,
    publish,
    read_table,
    write_draft,
    write_revised_draft,
    write_table,
    write_version,
)


def mine_reviews(
    reviews: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame | None,
    tagger: Tagger | None = None,
) -> DataFrame:
    """Split reviews into sentences and add sentiment, plus word lists if `stop_words` is provided.

    Review columns other than `text` are passed through. Scoring is deferred to `draft_scored`, because it
    depends on all sentences in the table.
    """
    sentences = split_sentences(reviews)
    if stop_words is None:
        return with_sentiment(sentences, lexicon)
    return mine_sentences(sentences, lexicon, stop_words, tagger).drop("features")


def draft_scored(sentences: DataFrame, table: str) -> Version:
    """Write a draft version with each sentence's polarity min-max scaled to a `score` from 1 to 5.

    A large corpus spans the full polarity range, so the first pass assumes that range while observing the
    actual one. A second pass is needed only if the two differ.
    """
    observation = Observation()
    observed_df = sentences.observe(
        observation, F.min("polarity").alias("low"), F.max("polarity").alias("high")
    )

    def rescore(draft_df: DataFrame) -> DataFrame | None:
        actual_range = observation.get["low"], observation.get["high"]
        return (
            None
            if actual_range == FULL_POLARITY_RANGE
            else with_scores_between(draft_df, *actual_range)
        )

    return write_revised_draft(
        with_scores_between(observed_df, *FULL_POLARITY_RANGE), table, rescore
    )


def draft_rescored(
    base: Version, changed_ids: DataFrame, sentences: DataFrame
) -> Version:
    """Write a draft that merges the newly mined `sentences` of the reviews in `changed_ids` into `base`.

    The remaining sentences are rescored and rewritten only if the polarity range has changed.
    """
    existing_df = base.read(sentences.sparkSession)
    sentences = materialize(sentences)
    merged_df = replace_by_review(existing_df, changed_ids, sentences)
    old_range, new_range = _polarity_ranges(existing_df, changed_ids, sentences)
    if new_range == old_range:
        return draft_merge(
            base, changed_ids, with_scores_between(sentences, *new_range)
        )
    return write_draft(with_scores_between(merged_df, *new_range), base.table)


def _polarity_ranges(
    existing_df: DataFrame, changed_ids: DataFrame, sentences: DataFrame
) -> tuple[tuple, tuple]:
    """Compute, in one pass, the (min, max) polarity before and after replacing the changed reviews' sentences."""
    replaced_flags = changed_ids.selectExpr("review_id", "true AS replaced")
    flagged_df = lookup_join(
        existing_df.select("review_id", "polarity"), replaced_flags, "review_id", "left"
    )
    polarities = flagged_df.selectExpr(
        "polarity AS old", "if(replaced, NULL, polarity) AS new"
    ).unionByName(sentences.selectExpr("polarity AS new"), allowMissingColumns=True)
    bounds = polarities.agg(
        F.min("old"), F.max("old"), F.min("new"), F.max("new")
    ).first()
    return bounds[:2], bounds[2:]


@scratch_scope()
def run_mining(
    spark: SparkSession,
    reviews: str,
    lexicon: str,
    stop_words: str | None,
    output: str,
    tagger: Tagger | str | None = None,
) -> DataFrame:
    """Write `sentences`: every review's sentences with their word lists, sentiment and score.

    Word lists are omitted without `stop_words`. If `tagger` is provided, as an instance or a saved model path,
    it supplies the part-of-speech tags and lemmas instead of the lexicon.
    """
    all_reviews = read_table(spark, reviews, schemas.REVIEW_COLUMNS)
    sentences = mine_reviews(
        all_reviews,
        *_read_word_tables(spark, lexicon, stop_words),
        _resolve_tagger(spark, tagger),
    )
    return publish(spark, draft_scored(sentences, f"{output}/sentences")).read(spark)


@scratch_scope()
def refresh_sentences(
    spark: SparkSession,
    changes: str,
    lexicon: str,
    stop_words: str | None,
    output: str,
    tagger: Tagger | str | None = None,
) -> DataFrame:
    """Incrementally update the `sentences` table, mining only new and edited reviews.

    Newly mined sentences include the `change_id`. If the polarity range changes, all scores are recomputed.
    """
    word_tables, tagger = _read_word_tables(
        spark, lexicon, stop_words
    ), _resolve_tagger(spark, tagger)
    changes_df = read_table(spark, changes, schemas.CHANGE_COLUMNS)
    table = f"{output}/sentences"
    version = get_latest_version(spark, table) or write_version(
        read_table(spark, table, ["review_id", "polarity"]), table
    )

    def mine_and_merge(
        base: Version, changed_ids: DataFrame, reviews: DataFrame
    ) -> Version:
        return draft_rescored(
            base, changed_ids, mine_reviews(reviews, *word_tables, tagger)
        )

    return apply_review_changes(changes_df, version, mine_and_merge).read(spark)


@scratch_scope()
def train_tagger(spark: SparkSession, tagged_sentences: str, model: str) -> None:
    """Train a context-aware tagger on the hand-labeled sentences in the 'train' split, and save it."""
    sentences = read_table(spark, tagged_sentences, schemas.TAGGED_SENTENCE_COLUMNS)
    ContextTagger.fit(
        tokenize_labeled_sentences(sentences.filter("split = 'train'"))
    ).save(model)


def tag_review_tokens(spark: SparkSession, reviews: str, model: str) -> DataFrame:
    """Return every review token with the part-of-speech tag and lemma predicted by a saved tagger."""
    tagger = ContextTagger.load(spark, model)
    columns = ["review_id", "text"]
    tokens = tagger(
        split_sentences(read_table(spark, reviews, columns).select(*columns))
    )
    return tokens.filter("token IS NOT NULL").select(
        *schemas.SENTENCE_KEY, "token_idx", "token", "pos", "lemma"
    )


@scratch_scope()
def run_tagging(
    spark: SparkSession, reviews: str, model: str, output: str
) -> DataFrame:
    """Tag the reviews with a saved tagger and write the `tokens` table."""
    return write_table(tag_review_tokens(spark, reviews, model), f"{output}/tokens")


def write_starter_words(spark: SparkSession, output: str) -> None:
    """Write small English `lexicon` and `stop_words` tables as a starting point for mining."""
    write_table(starter_lexicon(spark), f"{output}/lexicon")
    write_table(starter_stop_words(spark), f"{output}/stop_words")


def _resolve_tagger(spark: SparkSession, tagger: Tagger | str | None) -> Tagger | None:
    return ContextTagger.load(spark, tagger) if isinstance(tagger, str) else tagger


def _read_word_tables(
    spark: SparkSession, lexicon: str, stop_words: str | None
) -> tuple[DataFrame, DataFrame | None]:
    stop_words_df = (
        read_table(spark, stop_words, schemas.STOP_WORD_COLUMNS) if stop_words else None
    )
    return read_table(spark, lexicon, schemas.LEXICON_COLUMNS), stop_words_df
