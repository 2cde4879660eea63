"""Tests that an incremental update matches a full recompute on the merged tables while processing less data."""

import shutil

import pyarrow.parquet as pq
import pytest

from tastegrid import cli
from tastegrid.functions.aspects import AspectMapping
from tastegrid.operators.topics.vocabulary import VocabularyLimits
from tastegrid.plans import end_to_end
from tastegrid.plans.end_to_end import (
    RunInputs,
    RunSettings,
    recorded_run,
    run_end_to_end,
)
from tastegrid.plans.mining import draft_rescored, draft_scored
from tastegrid.plans.selection import revise_market, select_market
from tastegrid.plans.updating import update_run
from tastegrid.queries import recommendations, upkeep_sql
from tastegrid.scale.scratch import materialize
from tastegrid.sources.tables import (
    input_path,
    publish,
    read_input,
    read_table,
    write_table,
    write_version,
)
from tests.brute_force import run_reference_pipeline
from tests.building import write_review_changes, table
from tests.comparing import assert_same_rows, rows, run_sql, to_pandas
from tests.observing import executed_plans, get_file_mtimes

SETTINGS = RunSettings(
    limits=VocabularyLimits(min_sentences=5),
    mapping=AspectMapping({2: "price"}, "food"),
)


@pytest.fixture(scope="module")
def merged_dir(data_dir, tmp_path_factory):
    """Copy the input tables, merge in the business feed and review changes with SQL, and return the directory."""
    output_dir = shutil.copytree(data_dir, tmp_path_factory.mktemp("merged") / "tables")
    pq.write_table(
        run_sql(upkeep_sql.UPSERT_BUSINESSES, data_dir).drop("origin"),
        input_path(output_dir, "businesses"),
    )
    pq.write_table(
        run_sql(upkeep_sql.MERGE_REVIEW_CHANGES, data_dir),
        input_path(output_dir, "reviews"),
    )
    return str(output_dir)


@pytest.fixture
def mined(monkeypatch):
    """Capture the review IDs passed to the most recent `mine_reviews` call."""
    review_ids = []
    mine_reviews = end_to_end.mine_reviews

    def spy(reviews, *word_tables):
        review_ids[:] = [review_id for (review_id,) in rows(reviews, "review_id")]
        return mine_reviews(reviews, *word_tables)

    monkeypatch.setattr(end_to_end, "mine_reviews", spy)
    return review_ids


def test_updated_recommendations_match_brute_force_on_merged_tables(
    spark, data_dir, merged_dir, tmp_path
):
    topic_terms = pq.read_table(input_path(data_dir, "topic_terms"))
    old, new = (
        to_pandas(run_reference_pipeline(path, str(tmp_path), topic_terms))
        for path in (data_dir, merged_dir)
    )
    old_ranks = old[["user_id", "business_id", "rank"]].rename(
        columns={"rank": "old_rank"}
    )
    assert_same_rows(
        recommendations.update_stored_run(spark, data_dir),
        new.merge(old_ranks, how="left"),
    )


def test_out_of_order_and_interrupted_updates_match_full_recompute_at_every_stage(
    spark, data_dir, merged_dir, tmp_path, monkeypatch
):
    run_dir = f"{tmp_path}/run"
    initial_recommendations = rows(
        run_end_to_end(spark, RunInputs.in_folder(data_dir), run_dir, SETTINGS)[-1].rows
    )
    assert recorded_run(spark, run_dir) == (RunInputs.in_folder(data_dir), SETTINGS)
    for batch in range(2):
        for name, id_col in (
            ("business_feed", "line_id"),
            ("review_changes", "change_id"),
        ):
            write_table(
                read_input(spark, data_dir, name).where(f"{id_col} & 1 = {batch}"),
                f"{tmp_path}/{name}{batch}",
            )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(end_to_end, "mine_reviews", lambda *tables: 1 / 0)
        update_run(
            spark, run_dir, f"{tmp_path}/business_feed1", f"{tmp_path}/review_changes1"
        )
    assert (
        rows(read_table(spark, f"{run_dir}/recommendations")) == initial_recommendations
    )

    updated_stages = update_run(
        spark, run_dir, f"{tmp_path}/business_feed0", f"{tmp_path}/review_changes0"
    )
    recomputed_stages = run_end_to_end(
        spark, RunInputs.in_folder(merged_dir), f"{tmp_path}/new", SETTINGS
    )
    for actual, expected in zip(updated_stages, recomputed_stages, strict=True):
        columns = [
            f"string({name}) AS {name}" if "array" in dtype else name
            for name, dtype in expected.rows.dtypes
        ]
        assert_same_rows(
            actual.rows.selectExpr(*columns), expected.rows.selectExpr(*columns)
        )

    mtimes_before = get_file_mtimes(run_dir)
    cli.main(
        f"update --run {run_dir} --feed {tmp_path}/business_feed1 --changes {tmp_path}/review_changes1".split()
    )
    assert get_file_mtimes(run_dir) == mtimes_before


def test_update_mines_and_reads_only_affected_reviews(spark, tiny_dir, tmp_path, mined):
    run_dir = f"{tmp_path}/run"
    restaurants, selected, *_ = run_end_to_end(
        spark, RunInputs.in_folder(tiny_dir), run_dir
    )
    (edited_id, business_id), (deleted_id, _) = rows(
        selected.rows, "review_id", "business_id"
    )[:2]

    # These review changes and the business listing below are synthetic.
    changes = [
        (1, edited_id, 1, "Good pizza."),
        (2, deleted_id, 1, None),
        (3, "new", 1, "Slow waiter."),
    ]
    with executed_plans(spark) as plans:
        update_run(
            spark,
            run_dir,
            changes=write_review_changes(
                spark, f"{tmp_path}/changes", *changes, business=business_id
            ),
        )
    assert (
        mined == sorted([edited_id, "new"])
        and input_path(tiny_dir, "reviews") not in plans.text
    )
    assert 0 < plans.most_rows("HashAggregate", "digest") <= 2 * len(changes)

    stages = update_run(
        spark,
        run_dir,
        changes=write_review_changes(
            spark, f"{tmp_path}/changes", (4, "other", 1, "Fine.")
        ),
    )
    assert [stage.reused for stage in stages] == [True, False, True, True, True]

    unselected_reviews = (
        read_input(spark, tiny_dir, "reviews")
        .join(selected.rows, "business_id", "anti")
        .dropna()
    )
    added_id = rows(unselected_reviews, "business_id")[0][0]
    location = restaurants.rows.where(f"business_id = '{business_id}'").first()
    line = f'{added_id},New,"Italian, Restaurants",{location.latitude},{location.longitude}'
    write_table(
        table(
            spark, "line_id long, file_name string, line string", [(1, "a.csv", line)]
        ),
        f"{tmp_path}/feed",
    )
    update_run(spark, run_dir, feed=f"{tmp_path}/feed")
    expected_reviews = run_sql(
        f"SELECT DISTINCT review_id FROM reviews WHERE business_id = '{added_id}'",
        tiny_dir,
    )
    assert mined == sorted(expected_reviews["review_id"].to_pylist())


def test_revise_market_scans_each_restaurant_table_once(spark, tmp_path):
    schema = "business_id string, categories string, location string"
    common = [
        ("stays", "Thai", "NV"),
        ("stays", "Thai", "NV"),
        (None, "Thai", "NV"),
        ("vague", None, None),
    ]
    before, after = (
        materialize(table(spark, schema, [*common, (name, "Thai", "NV")]))
        for name in ("leaves", "enters")
    )
    review_rows = [
        ("r1", "stays"),
        ("r2", "leaves"),
        ("r3", "enters"),
        ("r3", "enters"),
        ("r4", None),
        ("r5", "stays"),
    ]
    reviews = table(spark, "review_id string, business_id string", review_rows)
    changes = [
        ("r5", None, 1, True),
        ("r6", "stays", 2, False),
        ("r7", "vague", 3, False),
    ]
    updates = table(
        spark,
        "review_id string, business_id string, change_id long, deleted boolean",
        changes,
    )
    base = write_version(select_market(before, reviews, "Thai", "NV"), str(tmp_path))
    with executed_plans(spark) as plans:
        revised = revise_market(base, before, after, reviews, "Thai", "NV", updates)
    assert rows(revised.read(spark), "review_id") == [("r1",), ("r3",), ("r6",)]
    assert len(plans.row_counts("Scan parquet", "categories")) == 2


@pytest.mark.parametrize(
    "edited, polarity, scores",
    [
        ("mid", 0.9, [1, 5, 5, 5, 3]),
        ("mid", -0.9, [3, 5, 5, 1, 4]),
        ("high", 0.45, [1, 5, 5, 5]),
    ],
    ids=["range stays", "range widens", "range narrows"],
)
def test_rescoring_computes_old_and_new_polarity_ranges_in_one_pass(
    spark, tmp_path, edited, polarity, scores
):
    schema = "review_id string, polarity double"
    base_rows = [
        ("low", 0.0),
        ("high", 0.9),
        ("high", 0.9),
        ("mid", 0.45),
        (None, 0.45),
        ("blank", None),
    ]
    base = publish(spark, draft_scored(table(spark, schema, base_rows), str(tmp_path)))
    changed_ids = table(spark, "review_id string", [(edited,), (edited,), (None,)])
    with executed_plans(spark) as plans:
        merged = draft_rescored(
            base, changed_ids, table(spark, schema, [(edited, polarity)])
        ).read(spark)
    assert rows(merged.where("polarity IS NOT NULL"), "score") == sorted(zip(scores))
    assert len(plans.row_counts("HashAggregate", "partial_min")) == 1


def test_update_raises_if_run_does_not_exist(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="holds no run"):
        update_run(spark, str(tmp_path))
