"""Shared fixtures: a Spark session and a data directory with the sample tables plus edge-case rows."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests import awkward, brute_force
from tests.builders import write_tree
from uncrate.operators.members import PIECE_BYTES_CONF
from uncrate.operators.skew import BROADCAST_BYTES_CONF
from uncrate.plans.data import SCHEMAS
from uncrate.scratch import scratch_table
from uncrate.session import build_session

# Force small inputs through the large-data code paths: salted joins, multiple sorted runs and chunked archives.
LARGE_DATA_SETTINGS = {
    BROADCAST_BYTES_CONF: "-1",
    PIECE_BYTES_CONF: "600",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
)


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder of sample tables, within TEST_DATA_DIR",
    )
    parser.addoption(
        "--as-large-data",
        action="store_true",
        help="run every test by the routes of large data",
    )


@pytest.fixture(scope="session")
def spark(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[SparkSession]:
    # Tests run many small plans once each, so the optimising JIT compiler would only double the runtime.
    os.environ.setdefault("JAVA_TOOL_OPTIONS", _FAST_JVM_OPTIONS)
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a non-UTC zone to check that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            **(
                LARGE_DATA_SETTINGS
                if request.config.getoption("--as-large-data", False)
                else {}
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_large_data(configure: Callable[[dict[str, str]], None]) -> None:
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture
def table(spark: SparkSession) -> str:
    return scratch_table(spark, "test")


@pytest.fixture
def quarantine(spark: SparkSession) -> str:
    return scratch_table(spark, "quarantine")


@pytest.fixture(scope="session")
def data_dir(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    sample_dir = os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables", "sf0.01")
    )
    output_dir = tmp_path_factory.mktemp("tables")
    for name in SCHEMAS:
        sample = pq.read_table(f"{sample_dir}/{name}.parquet")
        edge_case_rows = [
            dict(zip(sample.column_names, row, strict=True))
            for row in getattr(awkward, name)()
        ]
        combined = pa.concat_tables(
            [sample, pa.Table.from_pylist(edge_case_rows, sample.schema)]
        )
        pq.write_table(combined, output_dir / f"{name}.parquet", row_group_size=1000)
    return str(output_dir)


def _write_temp_tree(
    data_dir: str, table_name: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    files = {
        file.path: file.content for file in brute_force.table(data_dir, table_name)
    }
    return write_tree(tmp_path_factory.mktemp(table_name), files)


@pytest.fixture(scope="session")
def image_tree(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return _write_temp_tree(data_dir, "imaging_files", tmp_path_factory)


@pytest.fixture(scope="session")
def text_tree(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return _write_temp_tree(data_dir, "text_archives", tmp_path_factory)
