"""Tests for batch job outputs and rerun behavior."""

import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tastegrid import cli
from tastegrid.plans import mining, selection, upkeep
from tastegrid.plans.end_to_end import (
    RunInputs,
    RunSettings,
    describe_stages,
    run_end_to_end,
)
from tastegrid.queries import places_sql, recommendations, recommendations_sql
from tastegrid.sources.schemas import STREAM_SCHEMAS, MissingColumnsError
from tastegrid.sources.tables import (
    input_path,
    next_version_path,
    read_input,
    read_table,
    write_table,
)
from tests.awkward_rows import NEW_YEAR
from tests.brute_force import run_reference_pipeline
from tests.building import write_review_changes, table
from tests.comparing import assert_same_rows, rows, run_sql, to_pandas
from tests.observing import get_file_mtimes


@pytest.fixture(scope="module")
def expected_lists(tiny_dir, tmp_path_factory):
    topic_terms = pq.read_table(input_path(tiny_dir, "topic_terms"))
    return run_reference_pipeline(
        tiny_dir, str(tmp_path_factory.mktemp("chain")), topic_terms
    )


def test_end_to_end_pipeline_matches_reference(spark, tiny_dir, expected_lists):
    assert expected_lists.num_rows > 0
    assert_same_rows(
        recommendations.recommend_from_raw_reviews(spark, tiny_dir), expected_lists
    )


def test_pipeline_with_refitted_topics_matches_reference(spark, data_dir, tmp_path):
    *_, aspect_stage, recommendation_stage = run_end_to_end(
        spark, RunInputs.in_folder(data_dir, refit_topics=True), f"{tmp_path}/out"
    )
    aspect_by_topic = dict(
        rows(aspect_stage.rows.where("topic IS NOT NULL"), "topic", "aspect")
    )
    stored_topic_ids = {"food": 2, "service": 3, "price": 8, "ambiance": 0}
    assert set(aspect_by_topic.values()) == set(stored_topic_ids)

    topic_terms = read_table(spark, f"{tmp_path}/out/model/topic_terms").toArrow()
    expected = run_reference_pipeline(
        data_dir,
        str(tmp_path),
        topic_terms,
        lambda topic: stored_topic_ids[aspect_by_topic[topic]],
    )
    assert_same_rows(recommendation_stage.rows, expected)


def test_rerun_recomputes_only_incomplete_or_stale_stages(
    spark, tiny_dir, expected_lists, tmp_path
):
    inputs = RunInputs.in_folder(tiny_dir)
    output = str(tmp_path)
    sentences = run_end_to_end(spark, inputs, output, last_stage="sentences")[-1].rows
    mtimes_before = get_file_mtimes(output)
    sentences.limit(3).write.parquet(next_version_path(spark, f"{output}/aspects"))

    resumed_run = run_end_to_end(spark, inputs, output)
    report = rows(describe_stages(resumed_run))
    assert [row[2] for row in report] == [True, True, True, False, False]
    assert report[3] == (4, "aspects", False, sentences.count())
    assert mtimes_before.items() <= get_file_mtimes(output).items()
    assert_same_rows(resumed_run[-1].rows, expected_lists)
    assert all(stage.reused for stage in run_end_to_end(spark, inputs, output))

    refitted_run = run_end_to_end(spark, replace(inputs, topic_terms=None), output)
    assert [stage.reused for stage in refitted_run] == [True, True, True, False, False]
    assert (
        not refitted_run[-1].rows.isEmpty()
        and not read_table(spark, f"{output}/model/top_terms").isEmpty()
    )

    empty_selection_run = run_end_to_end(
        spark, inputs, output, RunSettings(cuisine="Moon Cheese")
    )
    assert [stage.reused for stage in empty_selection_run] == [
        True,
        False,
        False,
        False,
        False,
    ]
    assert read_table(spark, f"{output}/recommendations").isEmpty()


def test_input_schemas_are_validated_before_writing(spark, tiny_dir, tmp_path):
    businesses = input_path(tiny_dir, "businesses")
    gazetteer = input_path(tiny_dir, "gazetteer")
    with pytest.raises(MissingColumnsError, match="review_id"):
        selection.run_selection(
            spark, businesses, gazetteer, reviews=businesses, output=str(tmp_path)
        )
    with pytest.raises(MissingColumnsError, match="weight"):
        run_end_to_end(
            spark,
            replace(RunInputs.in_folder(tiny_dir), topic_terms=gazetteer),
            str(tmp_path),
        )
    assert not get_file_mtimes(tmp_path)


def test_locate_preserves_csv_columns_and_reports_unnamed_cities(
    spark, tiny_dir, tmp_path
):
    (tmp_path / "in.csv").write_text(
        "business_id,name,categories,latitude,longitude,phone\n"
        'a,"Al, Bo","Thai, Restaurants",0.5,0,1\nb,B,Restaurants,-0.5,0,2\nc,C,Gyms,0,0,3\n'
    )
    path_args = f"--business-csv {tmp_path}/in.csv --gazetteer {input_path(tiny_dir, 'gazetteer')} --output {tmp_path}"
    cli.main(f"locate {path_args} --min-points 2".split())
    actual = read_table(spark, f"{tmp_path}/restaurants")
    assert rows(actual, "name", "phone", "location") == [
        ("Al, Bo", "1", "0.0000,0.0000"),
        ("B", "2", "0.0000,0.0000"),
    ]
    assert rows(read_table(spark, f"{tmp_path}/unnamed_centers")) == [
        (0, "0.0000,0.0000", 0.0, 0.0, 2)
    ]


def test_mine_then_assign_aspects_with_custom_mapping(spark, tiny_dir, tmp_path):
    reviews, lexicon, topics = (
        input_path(tiny_dir, name) for name in ("reviews", "lexicon", "topic_terms")
    )
    common_args = (
        f"--stop-words {input_path(tiny_dir, 'stop_words')} --output {tmp_path}"
    )
    cli.main(f"mine --reviews {reviews} --lexicon {lexicon} {common_args}".split())
    topic_args = f"--topic-terms {topics} --mapping 2=price"
    cli.main(
        f"assign-aspects --sentences {tmp_path}/sentences {topic_args} {common_args}".split()
    )
    aspects = read_table(
        spark, f"{tmp_path}/aspects", ["stars", "posted_at", "adjectives"]
    )
    assert dict(aspects.dtypes)["nouns"] == "array<string>"
    assert set(rows(aspects.where("aspect != 'ambiance'"), "topic", "aspect")) == {
        (2, "price")
    }


def test_mines_json_reviews_with_starter_word_lists(spark, tmp_path):
    # Synthetic review.
    review = {
        "review_id": "r",
        "user_id": "u",
        "business_id": "b",
        "text": "The pizzas were very good. Never polite.",
    }
    (tmp_path / "in.json").write_text(json.dumps(review))
    cli.main(
        f"import --source {tmp_path}/in.json --file-format json --table {tmp_path}/reviews".split()
    )
    cli.main(f"starter-words --output {tmp_path}".split())
    inputs = (f"{tmp_path}/{name}" for name in ("reviews", "lexicon", "stop_words"))
    actual = rows(
        mining.run_mining(spark, *inputs, str(tmp_path)),
        "sentence_idx",
        "nouns",
        "adjectives",
        "polarity",
    )
    assert actual == [(0, ["pizza"], ["good"], 0.625), (1, [], ["polite"], -0.25)]


def test_recommend_for_user_subset_matches_and_preserves_full_output(
    spark, tiny_dir, tmp_path
):
    all_recs = to_pandas(run_sql(recommendations_sql.RECOMMEND_RESTAURANTS, tiny_dir))
    user_id = all_recs.user_id.max()
    path_args = (
        f"--sentences {input_path(tiny_dir, 'scored_sentences')} --output {tmp_path}"
    )
    cli.main(f"recommend {path_args}".split())
    cli.main(
        f"recommend {path_args} --list-length 3 --users {user_id} nobody {user_id}".split()
    )
    expected = all_recs[(all_recs.user_id == user_id) & (all_recs["rank"] <= 3)]
    assert_same_rows(read_table(spark, f"{tmp_path}/chosen_recommendations"), expected)
    assert_same_rows(read_table(spark, f"{tmp_path}/recommendations"), all_recs)


def test_lookup_prints_user_recommendations_and_is_read_only(spark, tmp_path, capsys):
    recommendation_rows = [
        ("a", 2, "y", 1.0, 2.0),
        ("a", 1, "x", 3.0, 5.0),
        ("A", 1, "x", 2.0, 3.0),
    ]
    schema = "user_id string, rank int, business_id string, satisfaction double, predicted_score double"
    write_table(table(spark, schema, recommendation_rows), str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    cli.main(f"lookup a nobody --recommendations {tmp_path}".split())
    cli.main(f"current --table {tmp_path}".split())
    assert (
        capsys.readouterr().out
        == f"a\t1\tx\t3.0\t5.0\na\t2\ty\t1.0\t2.0\n{tmp_path}/v00000001\n"
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_discover_command_writes_preference_recommendations(spark, tiny_dir, tmp_path):
    cli.main(
        f"discover --sentences {input_path(tiny_dir, 'scored_sentences')} --output {tmp_path}".split()
    )
    expected = run_sql(recommendations_sql.RECOMMEND_BY_PREFERENCE, tiny_dir)
    assert_same_rows(read_table(spark, f"{tmp_path}/discoveries"), expected)


def test_query_command_writes_results_and_rejects_unknown_query(
    spark, tiny_dir, tmp_path
):
    cli.main(f"query cuisine_reviews --data-dir {tiny_dir} --output {tmp_path}".split())
    assert_same_rows(
        read_table(spark, str(tmp_path)), run_sql(places_sql.CUISINE_REVIEWS, tiny_dir)
    )
    with pytest.raises(SystemExit):
        cli.main(f"query nonsense --data-dir {tiny_dir} --output {tmp_path}".split())


def test_merge_feed_is_idempotent_except_for_origin(spark, tiny_dir, tmp_path):
    write_table(read_input(spark, tiny_dir, "businesses"), str(tmp_path))
    first_merge, second_merge = (
        upkeep.merge_feed(spark, input_path(tiny_dir, "business_feed"), str(tmp_path))
        for _ in range(2)
    )
    assert_same_rows(second_merge.drop("origin"), first_merge.drop("origin"))


def test_handles_out_of_order_changes_across_merges(spark, tmp_path):
    reviews = f"{tmp_path}/reviews"
    write_table(
        table(
            spark,
            STREAM_SCHEMAS["reviews"],
            [(r, "u", "b", "first", 3, NEW_YEAR) for r in "aabc"],
        ),
        reviews,
    )
    newer = write_review_changes(
        spark, f"{tmp_path}/newer", (1, "b", 5, None), (2, "c", 5, "newest")
    )
    older = write_review_changes(
        spark,
        f"{tmp_path}/older",
        (3, "b", 1, "stale"),
        (4, "c", 1, "stale"),
        (5, "d", 1, "new"),
    )
    for changes in (newer, older, older):
        merged = upkeep.merge_review_changes(spark, changes, reviews)
    assert rows(merged, "review_id", "text", "change_id") == [
        ("a", "first", None),
        ("c", "newest", 2),
        ("d", "new", 5),
    ]


def test_incremental_refresh_mines_only_changed_reviews_and_rescores_all(
    spark, tiny_dir, tmp_path
):
    texts = {"kept": "Good.", "gone": "Amazing.", "edited": "Awful. Awful again."}
    reviews = table(
        spark,
        STREAM_SCHEMAS["reviews"],
        [(r, "u", "b", text, 3, NEW_YEAR) for r, text in texts.items()],
    )
    write_table(reviews, f"{tmp_path}/reviews")
    stop_words = input_path(tiny_dir, "stop_words")
    output = str(tmp_path)
    before = mining.run_mining(
        spark,
        f"{tmp_path}/reviews",
        input_path(tiny_dir, "lexicon"),
        stop_words,
        output,
    )
    assert before.where("review_id = 'kept'").first().score < 5

    # This lexicon has no polarity values, so any reprocessed sentence loses its polarity.
    write_table(
        read_input(spark, tiny_dir, "lexicon").where("polarity IS NULL"),
        f"{tmp_path}/bland",
    )
    changes = write_review_changes(
        spark, f"{tmp_path}/changes", (1, "gone", 1, None), (2, "edited", 1, "Pizzas")
    )
    for _ in range(2):
        after = mining.refresh_sentences(
            spark, changes, f"{tmp_path}/bland", stop_words, output
        )
        assert rows(after, "review_id", "nouns", "score") == [
            ("edited", ["pizza"], 1.0),
            ("kept", [], 5.0),
        ]
