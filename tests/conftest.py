"""Shared fixtures for the Spark session and test catalogues."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from reelbook.session import session_builder
from tests.odd_catalogue import generate_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, SCHEMAS, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        # A time zone with daylight saving time exposes code that localizes naive timestamps.
        .config("spark.sql.session.timeZone", "America/New_York")
        # Keep the plans of thousands of past queries from filling the small default heap.
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture every Parquet table Spark writes during the test, reading it back before cleanup."""
    tables = []
    original_write = DataFrameWriter.parquet

    def write_and_capture(writer, path, **options):
        original_write(writer, path, **options)
        tables.append(pq.read_table(path))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture)
    return tables


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(params=["typical", "odd", "empty"])
def data_dir(request) -> str:
    """Parametrize over the test catalogues. The edge-case one also uses the large-data settings."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
