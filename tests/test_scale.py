import os
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, spark_partition_id

from tastegrid.scale.joins import (
    HOT_KEY_ROWS_SETTING,
    block_join,
    fits_broadcast,
    lookup_join,
)
from tastegrid.scale.ranking import top_k, with_unique_id
from tastegrid.scale.running import with_exclusive_running_total
from tastegrid.scale.scratch import (
    materialize,
    materialize_measured,
    release,
    create_scratch_folder,
    scratch_scope,
)
from tests.building import table
from tests.comparing import assert_same_rows, rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows have key 0 and a third have a null key."""
    return spark.range(900, numPartitions=8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, facts, as_if_huge, how):
    lookup = spark.range(400).selectExpr("id DIV 2 AS key", "id AS value")
    assert_same_rows(
        lookup_join(facts, lookup, "key", how), facts.join(lookup, "key", how)
    )


def test_hot_and_null_keys_are_spread_across_partitions(
    spark, facts, as_if_huge, fixed_partitions
):
    joined = lookup_join(facts, spark.range(900).toDF("key"), "key", "left")
    partition_counts = (
        joined.withColumn("task", spark_partition_id())
        .groupBy("key")
        .agg(count_distinct("task"))
    )
    partitions_per_key = dict(rows(partition_counts))
    assert partitions_per_key[0] >= 3 and partitions_per_key[None] >= 3


def test_sampling_detects_hot_key_in_large_table(spark, as_if_huge, fixed_partitions):
    spark.conf.unset(HOT_KEY_ROWS_SETTING)
    facts = spark.range(3_000_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    joined = lookup_join(facts, spark.range(1000).toDF("key"), "key").withColumn(
        "task", spark_partition_id()
    )
    hot_rows_per_partition = dict(
        rows(joined.filter("key = 0").groupBy("task").count())
    )
    assert (
        sum(hot_rows_per_partition.values()) == 1_002_000
        and len(hot_rows_per_partition) > 1
    )


def test_block_join_matches_plain_join(spark, facts):
    right_df = facts.toDF("other", "key")
    joined = block_join(facts, right_df, ["key"], block_rows=20)
    assert_same_rows(joined, facts.join(right_df, "key"))


def test_broadcast_check_uses_actual_size_of_materialized_table(spark):
    filtered = spark.range(5_000_000).filter("id < 10")
    assert not fits_broadcast(filtered)
    assert fits_broadcast(materialize(filtered))


@pytest.mark.parametrize("k", [2, 1200])
def test_top_k_returns_first_k_rows_per_group(spark, k):
    numbers = spark.range(5000, numPartitions=3).selectExpr("id", "id % 2 AS parity")
    expected = [(4999 - i, (4999 - i) % 2, i // 2 + 1) for i in range(2 * k)]
    assert rows(top_k(numbers, ["parity"], [desc("id")], k)) == sorted(expected)


def test_unique_ids_are_stable_across_reads(spark):
    numbered = with_unique_id(spark.range(100).repartition(5), "number")
    assert rows(numbered) == rows(numbered.repartition(3))
    assert numbered.select("number").distinct().count() == 100


def test_materialize_measured_returns_metrics_for_empty_table(spark):
    materialized, metrics = materialize_measured(
        spark.range(5).filter("id > 9"), size=count("*"), most=F.max("id")
    )
    assert materialized.isEmpty()
    assert metrics == {"size": 0, "most": None}


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    scratch_dir = create_scratch_folder(spark)
    assert scratch_dir.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_dir = create_scratch_folder(spark).removeprefix("file:")
    with pytest.raises(RuntimeError), scratch_scope():
        inner_dir = create_scratch_folder(spark).removeprefix("file:")
        assert os.path.isdir(inner_dir)
        raise RuntimeError("the job failed")
    assert os.path.isdir(outer_dir) and not os.path.exists(inner_dir)


def test_only_scratch_tables_can_be_released(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/input")
    input_df = spark.read.parquet(f"{tmp_path}/input")
    with pytest.raises(KeyError):
        release(input_df)
    materialized = materialize(input_df)
    assert materialize(materialized) is materialized
    scratch_file = urlparse(materialized.inputFiles()[0]).path
    release(materialized)
    assert input_df.count() == 3 and not os.path.exists(scratch_file)


def test_running_totals_handle_groups_spanning_partitions(spark, fixed_partitions):
    records = [
        (None if number % 3 == 0 else number % 7, number, number % 5)
        for number in range(400)
    ]
    df = table(spark, "kind int, number int, weight int", records)
    expected = [
        (n, sum(w for k, m, w in records if k == kind and m < n))
        for kind, n, _ in records
    ]
    result = with_exclusive_running_total(
        df, "before", col("weight"), ["number"], ["kind"]
    )
    assert rows(result, "number", "before") == expected
