"""The streaming jobs under restarts, crashes, and late or repeated rows."""

import shutil
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tastegrid.queries import streams_sql
from tastegrid.sources import files
from tastegrid.sources.schemas import STREAM_SCHEMAS
from tastegrid.sources.tables import (
    input_path,
    get_latest_version,
    read_input,
    read_table,
    list_superseded_paths,
)
from tastegrid.streaming.batch_table import BatchTable
from tastegrid.streaming.jobs import STREAM_JOBS, run_stream
from tastegrid.streaming.reviews import CuisineFeeds
from tastegrid.streaming.sinks import Checkpoint, ChainedQuery, for_each_batch
from tastegrid.streaming.sources import read_stream, replay_as_stream
from tastegrid.streaming.state import with_previous_values
from tests.awkward_rows import NEW_YEAR
from tests.building import table
from tests.comparing import assert_matches_sql, rows
from tests.observing import executed_plans, last_batch_shuffle_counts

EXPECTED_SQL = {
    "cuisine-feeds": streams_sql.STREAM_CUISINE_REVIEWS,
    "sentence-opinions": streams_sql.STREAM_SENTENCE_OPINIONS,
    "request-follow-ups": streams_sql.STREAM_REQUEST_FOLLOWUPS,
    "review-totals": streams_sql.STREAM_REVIEW_CHANGES,
    "business-scores": streams_sql.STREAM_RESTAURANT_SCORES,
    "rolling-scores": streams_sql.STREAM_ROLLING_SCORES,
    "complaint-alerts": streams_sql.STREAM_COMPLAINT_ALERTS,
}


def write_stream_inputs(job_name, source_dir, input_dir, batch_idx):
    """Write a shuffled 60% of each streamed table to the job's input directory. Batches 0 and 1 cover all rows."""
    for streamed_table in STREAM_JOBS[job_name].streamed_tables:
        all_rows = pq.read_table(input_path(source_dir, streamed_table))
        indices = np.random.default_rng(9).permutation(len(all_rows))[
            :: 1 - 2 * batch_idx
        ]
        table_dir = Path(input_path(input_dir, streamed_table))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            all_rows.take(indices[: len(indices) * 6 // 10]),
            table_dir / f"{batch_idx}.parquet",
        )
    for static_table in STREAM_JOBS[job_name].static_tables:
        shutil.copyfile(
            input_path(source_dir, static_table), input_path(input_dir, static_table)
        )


@pytest.mark.parametrize(
    "name", ["sentence-opinions", "request-follow-ups", "rolling-scores"]
)
def test_restart_resumes_from_checkpoint(spark, tiny_dir, tmp_path, name):
    for batch_idx in range(2):
        write_stream_inputs(name, tiny_dir, f"{tmp_path}/in", batch_idx)
        result = run_stream(spark, name, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_matches_sql(result, EXPECTED_SQL[name], tiny_dir)


def test_single_cuisine_feed_is_readable_after_restart(spark, tiny_dir, tmp_path):
    for batch_idx in range(2):
        write_stream_inputs("cuisine-feeds", tiny_dir, f"{tmp_path}/in", batch_idx)
        run_stream(
            spark,
            "cuisine-feeds",
            f"{tmp_path}/in",
            f"{tmp_path}/out",
            state_partitions=3,
        )
    assert sorted(
        path.name for path in tmp_path.glob("out/checkpoint/state/0/[0-9]*")
    ) == ["0", "1", "2"]
    feed = CuisineFeeds(spark, f"{tmp_path}/out").read("Italian").drop("cuisine")
    italian_ids_sql = f"SELECT review_id FROM ({EXPECTED_SQL['cuisine-feeds']}) WHERE cuisine = 'Italian'"
    assert_matches_sql(
        feed,
        f"SELECT DISTINCT * FROM reviews WHERE review_id IN ({italian_ids_sql})",
        tiny_dir,
    )


@pytest.mark.parametrize(
    "name", ["review-totals", "business-scores", "complaint-alerts", "rolling-scores"]
)
def test_output_is_exactly_once_after_mid_batch_crash(
    spark, tiny_dir, tmp_path, monkeypatch, name
):
    original_write = BatchTable.write

    def write_then_crash(self, batch, batch_id, **options):
        original_write(self, batch, batch_id, **options)
        if batch_id == 1:
            raise RuntimeError("lost power")

    for batch_idx in range(2):
        write_stream_inputs(name, tiny_dir, f"{tmp_path}/in", batch_idx)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost power"
    ):
        patch.setattr(BatchTable, "write", write_then_crash)
        run_stream(spark, name, f"{tmp_path}/in", f"{tmp_path}/out", files_per_batch=1)
    assert_matches_sql(
        run_stream(spark, name, f"{tmp_path}/in", f"{tmp_path}/out"),
        EXPECTED_SQL[name],
        tiny_dir,
    )


def test_late_complaint_merges_two_alerts(spark, tmp_path):
    def ingest_complaints(*days):
        complaints = [
            (f"r{day}", 0, f"u{day % 2}", "b", 2, 1.0, NEW_YEAR + timedelta(days=day))
            for day in days
        ]
        complaints_df = table(spark, STREAM_SCHEMAS["scored_sentences"], complaints)
        complaints_df.write.mode("append").parquet(
            input_path(str(tmp_path), "scored_sentences")
        )
        alerts = run_stream(spark, "complaint-alerts", str(tmp_path), f"{tmp_path}/out")
        return rows(alerts, "complaint_count", "user_count")

    assert ingest_complaints(0, 2, 4, 64, 65, 66, 200) == [(3, 1), (3, 2)]
    assert ingest_complaints(34) == [(7, 2)]


def test_complaint_alerts_call_pandas_udf_once_per_business(spark, tmp_path):
    job = STREAM_JOBS["complaint-alerts"](spark, f"{tmp_path}/out", 2)
    schema = STREAM_SCHEMAS["scored_sentences"]
    records = [
        (f"r{i}", topic, f"u{i}", f"b{i % 2}", topic, 1.0, NEW_YEAR)
        for i in range(200)
        for topic in (2, 3)
    ]
    table(spark, schema, records).write.parquet(f"{tmp_path}/in")
    job_query = job.start(read_stream(spark, f"{tmp_path}/in", schema))
    job_query.awaitTermination()
    state_ops = [
        op
        for query in job_query
        for progress in query.recentProgress
        for op in progress.stateOperators
    ]
    assert (
        sum(op.numRowsUpdated for op in state_ops if "Pandas" in op.operatorName) == 2
    )
    assert rows(job.read(), "complaint_count", "user_count") == [(100, 100)] * 4


def test_business_scores_preaggregate_sentences_to_one_row_per_review(spark, tmp_path):
    job = STREAM_JOBS["business-scores"](spark, f"{tmp_path}/out", 4)
    schema = STREAM_SCHEMAS["scored_sentences"]
    records = [
        (f"r{i}", topic, f"u{i}", "b", topic, 3.0, NEW_YEAR)
        for i in range(100)
        for topic in range(10)
    ]
    table(spark, schema, records).write.parquet(f"{tmp_path}/in")
    job_query = job.start(read_stream(spark, f"{tmp_path}/in", schema))
    job_query.awaitTermination()
    assert (
        rows(job.read(), "rater_count", "sentence_count")
        == [(100, 200)] * 2 + [(100, 300)] * 2
    )
    assert last_batch_shuffle_counts(job_query) == [1_000, 100, 4 * 4]


def test_business_scores_handle_edge_cases_and_write_only_changed_rows(spark, tmp_path):
    next_day = NEW_YEAR + timedelta(days=1)
    input_dir = str(tmp_path)
    output_dir = f"{tmp_path}/out"
    # Synthetic sentences with edge-case indices; some rows are invalid. The second batch overlaps the first.
    indices = [None, -(2**31), -33, -1, *range(300), 2**31 - 1]
    long_review = [
        ("long", idx, "ann", "a", 2, 1.0 + i % 5, next_day)
        for i, idx in enumerate(indices)
    ]
    others = [
        ("r1", 0, "ann", "a", 3, 2.0, NEW_YEAR),
        (None, 0, "bob", "a", 8, 4.0, None),
    ] * 2
    others += [
        ("r2", 0, None, "a", 2, 1.0, next_day),
        ("r3", 0, "bob", None, 2, 1.0, next_day),
    ]
    others += [
        ("r4", 0, "bob", "a", None, 1.0, next_day),
        ("r4", 1, "bob", "a", 2, None, next_day),
    ]
    batches = [
        long_review[:200] + others,
        [*long_review[100:], *others, ("r4", 2, "bob", "a", 2, 5.0, NEW_YEAR)],
    ]
    table_dir = Path(input_path(input_dir, "scored_sentences"))
    table_dir.mkdir()
    for i, batch in enumerate(batches):
        pq.write_table(
            table(spark, STREAM_SCHEMAS["scored_sentences"], batch).toArrow(),
            table_dir / f"{i}.parquet",
        )
        scores = run_stream(
            spark, "business-scores", input_dir, output_dir, state_partitions=2
        )
        assert_matches_sql(scores, EXPECTED_SQL["business-scores"], input_dir)
    assert rows(
        get_latest_version(spark, f"{output_dir}/scores").read(spark),
        "aspect",
        "rater_count",
    ) == [("food", 2)]


def test_each_update_includes_previous_values(spark, tmp_path):
    schema = "name string, amount int"
    input_dir = f"{tmp_path}/in"
    actual = []
    batches = [
        [("a", 5), ("a", 1), (None, 2)],
        [("a", -9)],
        [("b", 4), (None, 1)],
        [("a", 0)],
        [("a", 1), ("b", 1)],
    ]
    for batch in batches:
        table(spark, schema, batch).coalesce(1).write.mode("append").parquet(input_dir)
    amounts = read_stream(spark, input_dir, schema, files_per_batch=1)
    totals = amounts.groupBy("name").agg(
        F.count("*").alias("count"), F.sum("amount").alias("total")
    )
    updates = with_previous_values(totals, ["name"]).selectExpr(
        "name", "old.total AS before", "new.total AS after"
    )

    def collect_batch(batch, _):
        actual.append(
            {name: (before, after) for name, before, after in batch.collect()}
        )

    for_each_batch(
        updates, collect_batch, Checkpoint(f"{tmp_path}/checkpoint", 2), None
    ).awaitTermination()
    assert actual == [
        {"a": (None, 6), None: (None, 2)},
        {"a": (6, -3)},
        {"b": (None, 4), None: (2, 3)},
        {"a": (-3, -3)},
        {"a": (-3, -2), "b": (4, 5)},
    ]


@pytest.mark.parametrize(
    "name, steps",
    [("business-scores", 4), ("review-totals", 4), ("complaint-alerts", 2)],
)
def test_batch_reads_state_only_for_its_own_keys(
    spark, tmp_path, all_state_reads, name, steps
):
    # Synthetic rows with unique user, business and review IDs, followed by a batch skewed toward one hot key.
    job = STREAM_JOBS[name](spark, f"{tmp_path}/out")
    input_dir = f"{tmp_path}/in"
    schema = STREAM_SCHEMAS[job.streamed_tables[0]]
    reviews = [table(spark, STREAM_SCHEMAS["reviews"], [])] * len(job.static_tables)

    def run_batch(ids_df, key_expr):
        exprs = dict.fromkeys(["review_id", "user_id", "business_id"], key_expr) | {
            "deleted": "0"
        }
        exprs |= dict.fromkeys(["change_id", "sentence_idx"], "id")
        dtypes = table(spark, schema, []).dtypes
        columns = (
            f"CAST({exprs.get(column, 2)} AS {dtype}) AS {column}"
            for column, dtype in dtypes
        )
        ids_df.selectExpr(*columns).write.mode("append").parquet(input_dir)
        job_query = job.start(read_stream(spark, input_dir, schema), *reviews)
        job_query.awaitTermination()
        queries = job_query if isinstance(job_query, ChainedQuery) else [job_query]
        return [
            op
            for query in queries
            for progress in query.recentProgress
            for op in progress.stateOperators
        ]

    run_batch(spark.range(10_000), "id")
    with executed_plans(spark) as plans:
        state_ops = run_batch(
            spark.range(10_000, 11_000, numPartitions=1), "least(id - 10000, 99)"
        )
    read_counts = [
        op.customMetrics["rocksdbGetCount"]
        for op in state_ops
        if op.operatorName != "dedupe"
    ]
    assert len(read_counts) == steps and all(
        100 <= count <= 1_000 for count in read_counts
    )
    assert plans.most_rows("Scan") <= 1_000
    assert any("Pandas" in op.operatorName for op in state_ops) == (
        name == "complaint-alerts"
    )
    assert job.read().count() == (1 if name == "complaint-alerts" else 10_000)


def test_keyed_table_compaction_preserves_history(spark, tmp_path):
    schema = "name string, total bigint"
    totals = BatchTable(spark, str(tmp_path), schema, key=["name"], compact_after=2)
    batches = [
        (0, [("a", 1), ("b", 1)]),
        (1, [("a", 2)]),
        (1, [("a", 2)]),
        (2, [("b", -1)]),
        (3, [("c", 5)]),
    ]
    for batch_id, deltas in batches:
        totals.write(
            totals.merged(table(spark, schema, deltas), batch_id),
            batch_id,
            removed=col("total") == 0,
        )
    assert rows(totals.read()) == [("a", 3), ("c", 5)]
    assert rows(totals.read(before=2)) == [("a", 3), ("b", 1)]
    assert len({Path(file).parent for file in totals.read().inputFiles()}) == 2


def test_single_batch_is_not_treated_as_full_snapshot(spark, tmp_path):
    log = BatchTable(spark, str(tmp_path), "id bigint", compact_after=2)
    for batch_id in range(6):
        log.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert rows(log.read()) == rows(spark.range(6))
    referenced = {
        Path(file).parent.name
        for df in (log.read(), log.read(before=4))
        for file in df.inputFiles()
    }
    superseded = {
        Path(path).name for path in list_superseded_paths(spark, str(tmp_path))
    }
    assert len(superseded) == 3 and not superseded & referenced
    with pytest.raises(ValueError, match="streaming job"):
        read_table(spark, str(tmp_path))


def test_replay_emits_all_rows_across_multiple_batches(spark, tiny_dir, tmp_path):
    reviews = read_input(spark, tiny_dir, "reviews")
    batch_sizes = []
    stream = replay_as_stream(reviews, STREAM_SCHEMAS["reviews"])
    checkpoint = Checkpoint(str(tmp_path))
    for_each_batch(
        stream, lambda batch, _: batch_sizes.append(batch.count()), checkpoint, None
    ).awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == reviews.count()


def test_merging_few_keys_avoids_full_table_scan(spark, tmp_path):
    state = BatchTable(spark, str(tmp_path), "id bigint, total bigint", key=["id"])
    state.write(
        spark.range(1_000_000, numPartitions=2).selectExpr("id", "id AS total"), 0
    )
    with executed_plans(spark) as plans:
        assert rows(
            state.merged(table(spark, "id int, total bigint", [(77, 1)]), 1)
        ) == [(77, 78)]
    assert 0 < plans.most_rows("Scan parquet") <= 10_000


def test_compaction_preserves_old_files_and_tombstones(spark, tmp_path, monkeypatch):
    state = BatchTable(spark, str(tmp_path), "id bigint", key=["id"], compact_after=2)
    for batch_id, key in enumerate([0, 1, 2, 3, 4, 0, 6]):
        state.write(spark.range(key, key + 1), batch_id, removed=lit(batch_id == 5))
    assert set(state.read(before=5).inputFiles()) < set(state.read().inputFiles())

    monkeypatch.setattr(files, "read_text", marker_reads := Mock(wraps=files.read_text))
    assert (
        rows(state.read()) == [(1,), (2,), (3,), (4,), (6,)]
        and marker_reads.call_count == 1
    )
