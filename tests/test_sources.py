import os

import pytest
from pyspark.sql.functions import col

from tastegrid.sources.business_csv import (
    parse_feed,
    read_business_csv,
    write_business_csv,
)
from tastegrid.sources.schemas import MissingColumnsError
from tastegrid.sources.tables import (
    identity,
    next_version_path,
    read_input,
    read_table,
    list_superseded_paths,
    write_table,
)
from tests.building import table
from tests.comparing import assert_same_rows, rows


def test_table_can_be_overwritten_from_its_own_data(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path))
    write_table(read_table(spark, str(tmp_path)).filter("id > 0"), str(tmp_path))
    assert rows(read_table(spark, str(tmp_path))) == [(1,), (2,)]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    write_table(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="disk on fire"):
        write_table(
            spark.range(9).selectExpr(
                "if(id = 8, raise_error('disk on fire'), id) AS id"
            ),
            str(tmp_path),
        )
    assert rows(read_table(spark, str(tmp_path))) == [(0,), (1,)]
    assert rows(write_table(spark.range(1), str(tmp_path))) == [(0,)]


def test_read_table_requires_commit_marker(spark, tmp_path):
    spark.range(2).write.parquet(next_version_path(spark, str(tmp_path)))
    with pytest.raises(FileNotFoundError, match="no complete version"):
        read_table(spark, str(tmp_path))


def test_all_but_the_last_two_versions_are_superseded(spark, tmp_path):
    for expected in ([], [], [f"{tmp_path}/v00000001"]):
        write_table(spark.range(1), str(tmp_path))
        assert list_superseded_paths(spark, str(tmp_path)) == expected
    assert [
        len(list_superseded_paths(spark, str(tmp_path), keep)) for keep in (1, 3, 4)
    ] == [2, 0, 0]


def test_partitioned_write_preserves_columns_and_values(spark, tmp_path):
    locations = table(
        spark,
        "location string, id int",
        [("Nevada", 1), ("0.5000,-1.0000", 2), (None, 3)],
    )
    assert rows(write_table(locations, str(tmp_path), ["location"])) == rows(locations)
    assert list(tmp_path.glob("v*/location=Nevada"))


def test_identity_changes_when_nested_file_is_rewritten_with_same_size(spark, tmp_path):
    nested_file = tmp_path / "day=1" / "part.parquet"
    nested_file.parent.mkdir()
    nested_file.write_bytes(b"old")
    os.utime(nested_file, (1, 1))
    original_identity = identity(spark, str(tmp_path))
    assert identity(spark, str(tmp_path)) == original_identity
    nested_file.write_bytes(b"new")
    assert identity(spark, str(tmp_path)) != original_identity


def test_read_table_error_lists_missing_columns(spark, tmp_path):
    write_table(spark.range(0), str(tmp_path))
    with pytest.raises(MissingColumnsError, match=r"\['text'\]"):
        read_table(spark, str(tmp_path), ["id", "text"])


def test_business_csv_round_trip(spark, data_dir, tmp_path):
    businesses = read_input(spark, data_dir, "businesses")
    write_business_csv(businesses, f"{tmp_path}/csv")
    assert_same_rows(
        read_business_csv(spark, f"{tmp_path}/csv", multiline=True), businesses
    )


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'longitude,city,categories,latitude,business_id\n2,X,"Thai, Restaurants",n/a,007\n'
    )
    assert rows(read_business_csv(spark, str(tmp_path))) == [
        (2.0, "X", "Thai, Restaurants", None, "007")
    ]


def test_csv_missing_required_column_is_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("business_id,categories,latitude\nb,Thai,1\n")
    with pytest.raises(MissingColumnsError, match="longitude"):
        read_business_csv(spark, str(tmp_path))


def test_parse_feed_reports_first_validation_error_per_line(spark):
    # Synthetic lines, most of them intentionally invalid.
    errors = {
        'a,"b ""c""",,-1.5,': None,
        ",b,c,north,2": "no_id",
        "a,b,c,91,2": "bad_coordinate",
        ',b"': "malformed",
    }
    lines = [*errors, "", "business_id,name,categories,latitude,longitude"]
    parsed = parse_feed(table(spark, "line string", zip(lines)))
    assert dict(rows(parsed, "line", "problem")) == errors
    assert rows(parsed.filter(col("problem").isNull()).drop("line")) == [
        ("a", 'b "c"', None, -1.5, None, None)
    ]
