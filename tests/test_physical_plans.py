"""Tests for physical plan properties that affect scalability."""

import io
import re
from contextlib import redirect_stdout

import pytest

from tastegrid.operators.graphs.similar_users import similar_users
from tastegrid.plans import upkeep
from tastegrid.queries import graphs, places, recommendations, scoring, text, topics
from tastegrid.sources.tables import input_path
from tests.observing import executed_plans


def explain_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_shuffle_keys(df):
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?)\),", explain_plan(df))
    ]


@pytest.mark.parametrize(
    "query", [text.sentence_polarity, text.extract_nouns, text.keyword_aspects]
)
def test_text_queries_avoid_python_udfs_and_token_shuffles(spark, tiny_dir, query):
    result = query(spark, tiny_dir)
    assert [keys for keys in get_shuffle_keys(result) if "review_id" in keys] == [
        ["review_id"]
    ]
    assert "Python" not in explain_plan(result) and "SortMergeJoin" not in explain_plan(
        result
    )


@pytest.mark.parametrize(
    ("query", "list_count"), [(text.sentence_polarity, 0), (text.extract_nouns, 2)]
)
def test_only_required_word_lists_are_collected(spark, tiny_dir, query, list_count):
    assert (
        explain_plan(query(spark, tiny_dir)).count("partial_collect_list") == list_count
    )


def test_topic_weights_use_one_arrow_udf_without_shuffle(spark, tiny_dir):
    plan = explain_plan(topics.sentence_topic_weights(spark, tiny_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan and "Exchange" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    ratings_plan = explain_plan(
        scoring.user_aspect_scores(spark, tiny_dir), "formatted"
    )
    assert (
        "GreaterThanOrEqual(score,1.0)" in ratings_plan
        and "posted_at" not in ratings_plan
    )
    assert "StringContains(categories,Restaurants)" in explain_plan(
        places.cuisine_reviews(spark, tiny_dir), "formatted"
    )


def test_top_k_limits_rows_before_shuffle_and_avoids_cross_join(spark, tiny_dir):
    plan = explain_plan(recommendations.recommend_per_cuisine(spark, tiny_dir))
    assert re.search(r"WindowGroupLimit \[cuisine#\d+, user_id#\d+\].*Partial", plan)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize(
    "query",
    [recommendations.recommend_with_refitted_topics, graphs.similar_restaurants],
)
def test_executed_plans_avoid_cross_joins_and_row_at_a_time_udfs(
    spark, tiny_dir, query
):
    with executed_plans(spark) as plans:
        assert query(spark, tiny_dir).collect()
    assert plans.text.count("InsertIntoHadoopFsRelationCommand") > 5
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plans.text)


def test_single_market_scoring_avoids_joining_totals(spark, tiny_dir):
    with executed_plans(spark) as plans:
        assert recommendations.recommend_restaurants(spark, tiny_dir).collect()
    assert plans.job_count <= 22


def test_similarity_join_prunes_dissimilar_users_sharing_popular_businesses(spark):
    visits_expr = "explode(array('popular', 'famous', 'a' || id, 'b' || id, 'c' || id)) AS business_id"
    with executed_plans(spark) as plans:
        assert not similar_users(
            spark.range(3000).selectExpr("'u' || id AS user_id", visits_expr)
        ).collect()
    assert re.search(
        r"Left keys \[3\]: \[business#\w+, user_degree#\w+, ahead#", plans.text
    )
    assert plans.most_rows("Join") <= 5 * 3000


def test_merge_does_not_shuffle_unchanged_reviews(spark, tiny_dir, tmp_path):
    upkeep.import_table(
        spark, input_path(tiny_dir, "reviews"), str(tmp_path), key=["review_id"]
    )
    with executed_plans(spark) as plans:
        merged = upkeep.merge_review_changes(
            spark, input_path(tiny_dir, "review_changes"), str(tmp_path)
        )
    assert 0 < plans.most_rows(
        "Aggregate"
    ) < merged.count() / 5 and not plans.most_rows("SortMergeJoin")
