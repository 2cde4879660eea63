import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tastegrid.scale.joins import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from tastegrid.session import build_session
from tests.awkward_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a non-UTC time zone on purpose: results must not depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.ui.retainedExecutions": "80",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def samples_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(samples_dir: str) -> str:
    return os.path.join(samples_dir, "sf0.001")


@pytest.fixture(scope="session")
def data_dir(samples_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a folder containing the sample tables with the edge-case rows appended."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(os.path.join(samples_dir, "sf0.01", f"{name}.parquet"))
        edge_cases = pa.Table.from_pylist(
            [dict(zip(sample.column_names, row, strict=True)) for row in rows],
            sample.schema,
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths: disable broadcast joins and treat keys with more than 20 rows as hot."""
    settings = {
        BROADCAST_BYTES_SETTING: "-1",
        HOT_KEY_ROWS_SETTING: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    yield from _override_settings(spark, settings)


@pytest.fixture
def fixed_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable adaptive query execution so small partitions are not coalesced and tests can inspect partitioning."""
    yield from _override_settings(spark, {"spark.sql.adaptive.enabled": "false"})


@pytest.fixture
def small_blocks(spark: SparkSession) -> Iterator[None]:
    """Limit each task to blocks of 50 rows to simulate a graph distributed across many executors."""
    yield from _override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    )


@pytest.fixture
def all_state_reads(spark: SparkSession) -> Iterator[None]:
    """Prevent the state store from resetting its read metrics when a task reloads it for writing."""
    yield from _override_settings(
        spark, {"spark.sql.streaming.stateStore.rocksdb.resetStatsOnLoad": "false"}
    )


def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
