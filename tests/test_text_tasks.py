"""Test that text mining bounds task size so tokens can be sorted in memory. The reviews are synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tastegrid.operators.text import reports
from tastegrid.operators.text.sentences import TEXT_TASK_BYTES_SETTING, split_sentences
from tastegrid.queries.catalog import QUERIES
from tastegrid.scale.joins import HOT_KEY_ROWS_SETTING, source_bytes
from tastegrid.sources.tables import input_path, read_input, read_inputs
from tests.building import LEXICON_SCHEMA, STOP_WORDS_SCHEMA, TOPIC_TERMS_SCHEMA, table
from tests.comparing import rows
from tests.observing import executed_plans

REVIEWS_SCHEMA = (
    "review_id string, user_id string, business_id string, stars int, text string"
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return a directory of input tables with 100 distinct reviews plus 5,000 duplicates of the first."""
    review_numbers = [*range(100), *[0] * 5000]
    tables = {
        "reviews": (
            REVIEWS_SCHEMA,
            [(f"r{n}", "u", "b", 4, "Good pizzas. Bad pizza") for n in review_numbers],
        ),
        "businesses": (
            "business_id string, categories string",
            [("b", "Italian, Restaurants")],
        ),
        "lexicon": (
            LEXICON_SCHEMA,
            [
                ("good", "ADJ", "good", 1.0, 1.0, None),
                ("bad", "ADJ", "bad", -1.0, 1.0, None),
            ],
        ),
        "stop_words": (STOP_WORDS_SCHEMA, [("thing", "opinion")]),
        "topic_terms": (TOPIC_TERMS_SCHEMA, [(2, "pizza", 1.0)]),
    }
    path = str(tmp_path_factory.mktemp("tables"))
    for name, schema_and_rows in tables.items():
        table(spark, *schema_and_rows).coalesce(1).write.parquet(input_path(path, name))
    return path


@pytest.fixture
def tasks(spark, folder):
    """Lower the per-task byte limit so the reviews need two tasks per core, and yield the task count."""
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    spark.conf.set(
        TEXT_TASK_BYTES_SETTING,
        source_bytes(read_input(spark, folder, "reviews")) // num_tasks + 1,
    )
    yield num_tasks
    spark.conf.unset(TEXT_TASK_BYTES_SETTING)


@pytest.fixture
def in_small_tasks(spark, folder, tasks):
    def run_query(query_name, *columns):
        with executed_plans(spark) as plans:
            result = rows(QUERIES[query_name](spark, folder), *columns)
        assert plans.row_counts(
            "Exchange", "hashpartitioning(review_id", "number of partitions"
        ) == [tasks]
        return result

    return run_query


@pytest.fixture
def summary_tasks(spark, folder, tasks):
    """Lower the per-task byte limit further so even the summaries need two tasks per core."""
    spark.conf.set(
        TEXT_TASK_BYTES_SETTING,
        source_bytes(read_input(spark, folder, "reviews")) // (4 * tasks) + 1,
    )
    return tasks


@pytest.fixture
def skewed_reviews(spark, folder):
    """Yield reviews for a hot-key business, a low-volume business and a null business ID."""
    others = [
        *[("q", "u", "quiet", 4, "Good pizza")] * 2,
        *((f"n{n}", "u", None, 1, "Bad pizza") for n in range(30)),
    ]
    spark.conf.set(HOT_KEY_ROWS_SETTING, 20)
    yield read_input(spark, folder, "reviews").unionByName(
        table(spark, REVIEWS_SCHEMA, others)
    )
    spark.conf.unset(HOT_KEY_ROWS_SETTING)


def test_split_sentences_scales_partitions_with_input_and_deduplicates_before_shuffle(
    spark, folder, tasks
):
    sentences = split_sentences(read_input(spark, folder, "reviews"))
    with executed_plans(spark) as plans:
        partition_ids = rows(sentences.select(spark_partition_id()))
    assert len(partition_ids) == 200 and tasks / 2 <= max(partition_ids)[0] < tasks
    assert plans.largest_shuffle == 100


def test_source_bytes_is_zero_when_size_is_unknown(spark):
    assert (
        source_bytes(
            spark.createDataFrame(spark.sparkContext.emptyRDD(), REVIEWS_SCHEMA)
        )
        == 0
    )


def test_mine_opinions_runs_in_small_tasks(in_small_tasks):
    mined = in_small_tasks(
        "mine_opinions", "sentence_idx", "nouns", "adjectives", "score"
    )
    assert mined == [(0, "pizza", "Good", 5.0)] * 100 + [(1, "pizza", "Bad", 1.0)] * 100


def test_aspect_evidence_runs_in_small_tasks(in_small_tasks):
    assert in_small_tasks("aspect_evidence") == [
        ("b", "food", 200, 100, 100, "Good pizzas", " Bad pizza")
    ]


def test_noun_opinion_pairs_runs_in_small_tasks(in_small_tasks):
    pairs = in_small_tasks("noun_opinion_pairs")
    assert pairs == [
        ("b", 1, "pizza", "bad", 100, -1.0),
        ("b", 2, "pizza", "good", 100, 1.0),
    ]


def test_aspect_effects_on_stars_runs_in_small_tasks(in_small_tasks):
    effects = in_small_tasks(
        "aspect_effects_on_stars", "cuisine", "review_count", "intercept", "food"
    )
    assert effects == [("Italian", 100, pytest.approx(4), pytest.approx(0))]


def test_opinion_words_runs_in_small_tasks(in_small_tasks):
    assert (
        in_small_tasks("opinion_words", "sentence_idx", "adjectives")
        == [(0, "Good")] * 100 + [(1, "Bad")] * 100
    )


def test_aspect_evidence_scales_partitions_with_input_size(
    spark, folder, summary_tasks
):
    with executed_plans(spark) as plans:
        evidence = rows(QUERIES["aspect_evidence"](spark, folder))
    assert evidence == [("b", "food", 200, 100, 100, "Good pizzas", " Bad pizza")]
    _hot_key_sample, *shuffles = plans.row_counts(
        "Exchange", "hashpartitioning(business_id", "number of partitions"
    )
    assert shuffles == [summary_tasks]


def test_aspect_evidence_avoids_shuffling_hot_key_to_one_partition(
    spark, folder, skewed_reviews
):
    with executed_plans(spark) as plans:
        evidence = rows(
            reports.aspect_evidence(
                skewed_reviews, *read_inputs(spark, folder, "lexicon", "topic_terms")
            )
        )
    assert evidence == [
        ("b", "food", 200, 100, 100, "Good pizzas", " Bad pizza"),
        ("quiet", "food", 1, 1, 0, "Good pizza", None),
    ]
    assert plans.row_counts(
        "Exchange", "REPARTITION_BY_NUM", "shuffle records written"
    ) == [1]


def test_noun_opinion_pairs_scales_partitions_with_input_size(
    spark, folder, summary_tasks
):
    with executed_plans(spark) as plans:
        pairs = rows(QUERIES["noun_opinion_pairs"](spark, folder))
    assert pairs == [
        ("b", 1, "pizza", "bad", 100, -1.0),
        ("b", 2, "pizza", "good", 100, 1.0),
    ]
    _hot_key_sample, *shuffles = plans.row_counts(
        "Exchange", "hashpartitioning(business_id", "number of partitions"
    )
    assert shuffles == [summary_tasks]


def test_noun_opinion_pairs_does_not_shuffle_exploded_pairs(spark, folder):
    reviews = table(
        spark,
        REVIEWS_SCHEMA,
        [("r", "u", "b", 4, " ".join(f"{a}ful {a}x" for a in "abcdefghij"))],
    )
    with executed_plans(spark) as plans:
        pairs = rows(
            reports.noun_opinion_pairs(
                reviews, *read_inputs(spark, folder, "lexicon", "stop_words"), k=2
            )
        )
    assert pairs == [("b", 1, "ax", "aful", 1, 0.0), ("b", 2, "ax", "bful", 1, 0.0)]
    assert plans.largest_shuffle == 1


def test_noun_opinion_pairs_avoids_shuffling_hot_key_to_one_partition(
    spark, folder, skewed_reviews
):
    with executed_plans(spark) as plans:
        pairs = rows(
            reports.noun_opinion_pairs(
                skewed_reviews, *read_inputs(spark, folder, "lexicon", "stop_words")
            )
        )
    assert pairs == [
        ("b", 1, "pizza", "bad", 100, -1.0),
        ("b", 2, "pizza", "good", 100, 1.0),
        ("quiet", 1, "pizza", "good", 1, 1.0),
    ]
    assert plans.row_counts(
        "Exchange", "REPARTITION_BY_NUM", "shuffle records written"
    ) == [1]


def test_aspect_effects_on_stars_does_not_sort_tokens(spark, folder):
    with executed_plans(spark) as plans:
        effects = rows(
            QUERIES["aspect_effects_on_stars"](spark, folder),
            "cuisine",
            "review_count",
            "intercept",
        )
    assert effects == [("Italian", 100, pytest.approx(4))]
    assert plans.most_rows("HashAggregate", "sentence_idx") == 200
    assert not plans.row_counts("ObjectHashAggregate") and not plans.row_counts(
        "SortAggregate", "sentence_idx"
    )


def test_opinion_words_filters_out_nouns_before_sorting(spark, folder):
    with executed_plans(spark) as plans:
        words = rows(
            QUERIES["opinion_words"](spark, folder),
            "sentence_idx",
            "adjectives",
            "adverbs",
            "verbs",
        )
    assert words == [(0, "Good", "", "")] * 100 + [(1, "Bad", "", "")] * 100
    assert plans.row_counts("Filter", "token_idx") == [200]
