"""Tests that merges and lookups return correct rows at a cost proportional to the affected data."""

import shutil
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from tastegrid.plans import upkeep
from tastegrid.plans.recommendation import draft_lists, look_up_lists
from tastegrid.sources import files
from tastegrid.sources.merging import find_changed_keys, draft_merge, read_version_diff
from tastegrid.sources.tables import (
    COMMIT_MARKER,
    get_latest_version,
    publish,
    read_table,
    list_superseded_paths,
    write_table,
    write_version,
)
from tests.building import write_review_changes, table
from tests.comparing import rows
from tests.observing import executed_plans, get_file_mtimes

KEY_VALUE_SCHEMA = "key long, value string"


def total_parquet_bytes(directory):
    return sum(path.stat().st_size for path in Path(directory).rglob("*.parquet"))


def write_synthetic_reviews(spark, path, count):
    """Write synthetic reviews with IDs `r0`, `r1`, ... to ten files and return the table path."""
    columns = [
        "'r' || id AS review_id",
        "'u' AS user_id",
        "'b' AS business_id",
        "sha(string(id)) AS text",
    ]
    write_version(
        spark.range(count, numPartitions=10).selectExpr(*columns),
        path,
        {"key": ["review_id"]},
    )
    return path


def make_labelled_rows(keys, label):
    return keys.selectExpr(
        "id AS key", f"'{label}' AS label", f"sha2('{label}' || id, 512) AS value"
    )


def merge_labelled(path, keys, label):
    spark = keys.sparkSession
    new_rows = make_labelled_rows(keys, label)
    return publish(
        spark,
        draft_merge(get_latest_version(spark, path), new_rows.select("key"), new_rows),
    )


def copy_active_files(spark, path, destination):
    """Copy a table, including only the files required by its latest version."""
    superseded = list_superseded_paths(spark, path, keep=1)
    return shutil.copytree(
        path,
        destination,
        ignore=lambda parent, names: [
            n for n in names if f"{parent}/{n}" in superseded
        ],
    )


def test_sequential_merges_match_reference_dict_across_patches_and_compaction(
    spark, tmp_path
):
    rng = np.random.default_rng(30)
    compaction_flags = []
    expected = {key: [rng.bytes(50).hex()] for key in range(2_000)}
    version = write_version(
        table(
            spark,
            KEY_VALUE_SCHEMA,
            [(key, *values) for key, values in expected.items()],
        ),
        str(tmp_path),
    )
    for batch_size in (3, 40, 900, 5, 5):
        changed_keys = rng.choice(2_200, batch_size, replace=False).tolist() + [-1]
        expected |= {
            key: [rng.bytes(50).hex() for _ in range(rng.integers(3))]
            for key in changed_keys
        }
        new_rows = table(
            spark,
            KEY_VALUE_SCHEMA,
            [(key, value) for key in changed_keys for value in expected[key]],
        )
        version = publish(
            spark,
            draft_merge(version, table(spark, "key long", zip(changed_keys)), new_rows),
        )
        compaction_flags.append(version.patched_key is None)
        assert rows(read_table(spark, str(tmp_path))) == sorted(
            (key, value) for key in expected for value in expected[key]
        )
    assert compaction_flags == [False, False, True, False, False]


def test_merge_adds_columns_and_preserves_types_on_partitioned_table(spark, tmp_path):
    write_table(
        table(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")]),
        str(tmp_path),
        partition_by=["value"],
    )
    new_rows = table(spark, "note string, key int", [("new", 2)])
    changed_keys = new_rows.selectExpr("bigint(key) AS key")
    merged = publish(
        spark,
        draft_merge(get_latest_version(spark, str(tmp_path)), changed_keys, new_rows),
    )
    assert rows(merged.read(spark)) == [(1, "a", None), (2, None, "new")]
    assert (
        draft_merge(merged, changed_keys.limit(0), new_rows.limit(0)).identity
        == merged.identity
    )


def test_change_detection_compares_values_and_null_positions(spark):
    old = table(
        spark,
        "key int, a string, b string",
        [(1, "x", None), (2, "x", None), (3, "x", None)],
    )
    new = table(
        spark,
        "key int, a string, b string",
        [(1, "x", None), (2, None, "x"), (4, "x", "y")],
    )
    assert rows(
        find_changed_keys(old, new.selectExpr("*", "int(NULL) AS c"), "key")
    ) == [(2,), (3,), (4,)]


def test_version_diff_across_one_patch_reads_only_patched_keys(spark, tmp_path):
    path = str(tmp_path)
    base = write_version(make_labelled_rows(spark.range(5_000), "first"), path)
    large = merge_labelled(path, spark.range(500, numPartitions=1), "large")
    small = merge_labelled(path, spark.range(4_999, 5_001, numPartitions=1), "small")
    combined = merge_labelled(path, spark.range(1, numPartitions=1), "joined")
    assert small.carried == combined.carried == [large.name]

    def count_diff(old, new):
        return [df.count() for df in read_version_diff(spark, old, new)]

    assert [
        count_diff(base, large),
        count_diff(large, small),
        count_diff(small, combined),
    ] == [[500, 500], [1, 2], [3, 3]]
    assert rows(
        find_changed_keys(*read_version_diff(spark, small, combined), "key")
    ) == [(0,)]
    assert count_diff(base, small) == [5_000, 5_001]
    assert count_diff(
        combined, write_version(make_labelled_rows(spark.range(7), "anew"), path)
    ) == [5_001, 7]


def test_single_row_merge_writes_small_patch_and_reads_without_shuffle(spark, tmp_path):
    reviews_path = write_synthetic_reviews(spark, f"{tmp_path}/reviews", 100_000)
    base_bytes = total_parquet_bytes(reviews_path)
    base_mtimes = get_file_mtimes(reviews_path)
    for i in range(2):
        changes = write_review_changes(
            spark, f"{tmp_path}/changes", (i, f"r{i}", 1, "edited")
        )
        merged = upkeep.merge_review_changes(spark, changes, reviews_path)
    assert (
        total_parquet_bytes(reviews_path) < 1.01 * base_bytes
        and base_mtimes.items() <= get_file_mtimes(reviews_path).items()
    )
    with executed_plans(spark) as plans:
        assert (
            rows(merged.filter("review_id IN ('r0', 'r1')"), "text")
            == [("edited",)] * 2
        )
    assert merged.count() == 100_000 and "hashpartitioning" not in plans.text

    merged_mtimes = get_file_mtimes(reviews_path)
    upkeep.merge_review_changes(spark, changes, reviews_path)
    assert get_file_mtimes(reviews_path) == merged_mtimes


def test_small_merges_reuse_large_patch_and_keep_patch_count_bounded(spark, tmp_path):
    path = f"{tmp_path}/table"
    merge = partial(merge_labelled, path)
    base_bytes = total_parquet_bytes(
        write_version(
            make_labelled_rows(spark.range(100_000, numPartitions=10), "first"), path
        ).path
    )
    merge(spark.range(0, 100_000, 5, numPartitions=8), "large")
    small_versions = [
        merge(spark.range(key, key + 1, numPartitions=1), "small")
        for key in (1, 2, 3, 4, 6, 5)
    ]
    assert all(version.patched_key for version in small_versions)
    assert (
        max(total_parquet_bytes(version.path) for version in small_versions)
        < 0.005 * base_bytes
    )
    assert len(small_versions[-1].carried) <= 3

    def count_by_label(table_path):
        return dict(rows(read_table(spark, table_path).groupBy("label").count()))

    pruned_path = copy_active_files(spark, path, f"{tmp_path}/trimmed")
    assert (
        count_by_label(path)
        == count_by_label(pruned_path)
        == {"first": 79_995, "large": 19_999, "small": 6}
    )

    compacted = merge(spark.range(100_000, 107_000), "added")
    assert compacted.patched_key is None and any(
        name.startswith("v00000002/") for name in compacted.reused
    )
    assert count_by_label(path) == {
        "first": 79_995,
        "large": 19_999,
        "small": 6,
        "added": 7_000,
    }


def test_non_broadcast_merge_rewrites_only_affected_files_and_retains_others(
    spark, tmp_path, as_if_huge
):
    reviews_path = write_synthetic_reviews(spark, f"{tmp_path}/reviews", 10_000)
    base_bytes = total_parquet_bytes(reviews_path)
    for change in [(1, "r5", 5, None), (2, "r9999", 5, "edited")]:
        upkeep.merge_review_changes(
            spark,
            write_review_changes(spark, f"{tmp_path}/changes", change),
            reviews_path,
        )
    assert total_parquet_bytes(reviews_path) < 1.3 * base_bytes

    assert (
        sum(
            "/v00000001/" in path
            for path in list_superseded_paths(spark, reviews_path, keep=1)
        )
        == 2
    )
    pruned_path = copy_active_files(spark, reviews_path, f"{tmp_path}/trimmed")
    stale_changes = write_review_changes(
        spark, f"{tmp_path}/changes", (3, "r5", 1, "stale")
    )
    assert rows(upkeep.merge_review_changes(spark, stale_changes, pruned_path)) == rows(
        read_table(spark, reviews_path)
    )


def test_non_broadcast_merge_of_scattered_keys_does_not_rewrite_or_shuffle_keyed_table(
    spark, tmp_path, as_if_huge
):
    path, expected = f"{tmp_path}/it's a table", dict.fromkeys(range(40_000), "first")
    make_labelled_rows(spark.range(40_000), "first").write.parquet(f"{tmp_path}/source")
    upkeep.import_table(spark, f"{tmp_path}/source", path, key=["key"])
    base_bytes = total_parquet_bytes(path)
    base_mtimes = get_file_mtimes(path)

    for step in (10, 100):
        version = merge_labelled(path, spark.range(0, 41_000, step), f"every {step}")
        expected |= dict.fromkeys(range(0, 41_000, step), f"every {step}")
        assert total_parquet_bytes(version.path) < 1.3 * base_bytes / step
    assert (
        len(version.patches) == 2
        and base_mtimes.items() <= get_file_mtimes(path).items()
    )

    pruned_path = copy_active_files(spark, path, f"{tmp_path}/trimmed")
    with executed_plans(spark) as read_plans:
        assert rows(read_table(spark, pruned_path), "key", "label") == sorted(
            expected.items()
        )
    assert (
        read_plans.largest_shuffle == 4_100 + 410 and "Broadcast" not in read_plans.text
    )

    with executed_plans(spark) as compaction_plans:
        compacted = merge_labelled(path, spark.range(38_000, 45_000), "last")
    assert (
        not compacted.patches
        and not compacted.reused
        and compaction_plans.largest_shuffle < 12_000
    )
    assert list_superseded_paths(spark, path, keep=1) == [
        f"{path}/v0000000{number}" for number in (1, 2, 3)
    ]

    deleted_keys = spark.range(0, 45_000, 7).selectExpr("int(id) AS key")
    latest = publish(
        spark,
        draft_merge(
            compacted,
            deleted_keys,
            deleted_keys.limit(0).selectExpr("key", "'new' AS note"),
        ),
    )
    expected |= dict.fromkeys(range(38_000, 45_000), "last")
    assert latest.reused == [compacted.name] and not spark.catalog.listTables(
        pattern="tastegrid_*"
    )
    assert rows(latest.read(spark), "key", "label", "note") == sorted(
        (k, v, None) for k, v in expected.items() if k % 7
    )


def test_scattered_key_merges_rewrite_unkeyed_table_only_once(
    spark, tmp_path, as_if_huge
):
    path = str(tmp_path)
    base_bytes = total_parquet_bytes(
        write_version(
            make_labelled_rows(spark.range(20_000, numPartitions=5), "first"), path
        ).path
    )
    rewritten, patched = (
        merge_labelled(path, spark.range(start, 20_000, 50), "edited")
        for start in (0, 1)
    )
    assert (
        not rewritten.reused and total_parquet_bytes(patched.path) < 0.03 * base_bytes
    )
    assert rows(patched.read(spark).groupBy("label").count()) == [
        ("edited", 800),
        ("first", 19_200),
    ]


def test_interrupted_merge_leaves_table_readable_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    reviews_path = write_synthetic_reviews(spark, f"{tmp_path}/reviews", 3)
    original_write_text = files.write_text
    original_rows = rows(read_table(spark, reviews_path))

    def fail_on_commit_marker(session, path, text):
        if path.endswith(f"v00000002/{COMMIT_MARKER}"):
            raise OSError("lost power")
        original_write_text(session, path, text)

    changes = write_review_changes(spark, f"{tmp_path}/changes", (1, "r0", 1, None))
    monkeypatch.setattr(files, "write_text", fail_on_commit_marker)
    with pytest.raises(OSError, match="lost power"):
        upkeep.merge_review_changes(spark, changes, reviews_path)
    assert rows(read_table(spark, reviews_path)) == original_rows
    assert rows(
        upkeep.merge_review_changes(spark, changes, reviews_path), "review_id"
    ) == [("r1",), ("r2",)]


def test_recommendation_lookup_prunes_files_and_rows(spark, tmp_path):
    columns = [
        "'u' || id % 200000 AS user_id",
        "int(id div 200000) + 1 AS rank",
        "'b' || id AS business_id",
    ]
    recommendations = spark.range(1_000_000).selectExpr(
        *columns, "1D AS satisfaction", "1D AS predicted_score"
    )
    publish(spark, draft_lists(recommendations, str(tmp_path)))
    with executed_plans(spark) as plans:
        result = look_up_lists(spark, str(tmp_path), "u77")
        assert rows(result, "rank", "business_id") == [
            (rank + 1, f"b{200_000 * rank + 77}") for rank in range(5)
        ]
    assert (
        len(result.inputFiles()) == 1 and 0 < plans.most_rows("Scan parquet") <= 2_000
    )

    small_batch = table(
        spark,
        "user_id string",
        zip([None, "nobody", "u1", *(f"u{i}" for i in range(50))]),
    )
    with executed_plans(spark) as plans:
        result = rows(
            look_up_lists(spark, str(tmp_path), small_batch), "user_id", "business_id"
        )
    assert result == sorted(
        (f"u{user}", f"b{200_000 * rank + user}")
        for user in range(50)
        for rank in range(5)
    )
    assert 0 < sum(plans.row_counts("Scan parquet")) <= 50 * 3_000

    large_batch = spark.range(199_000, 201_000).selectExpr("'u' || id AS user_id")
    assert look_up_lists(spark, str(tmp_path), large_batch).count() == 5_000
    assert look_up_lists(spark, str(tmp_path), []).isEmpty()
