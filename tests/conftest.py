"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallymill import schemas
from tallymill.session import build_session, changed_settings
from tallymill.sources.records import from_records
from tests.awkward_data import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    # Small test queries finish long before the JVM's optimizing JIT compiler would pay off.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{jvm_options} -Dderby.system.home={folder}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with changed_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def mixed_dir(data_root, tmp_path_factory):
    """Write the smallest sample tables with edge-case rows appended and return their folder."""
    source_dir = data_root / "sf0.001"
    tables = {
        name: pq.read_table(source_dir / f"{name}.parquet").to_pylist() + edge_case_rows
        for name, edge_case_rows in generate_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("mixed"), tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def table(spark):
    return lambda schema, *rows: from_records(spark, rows, schema)


@pytest.fixture(scope="session")
def records(table):
    return lambda *rows: table(schemas.ORDER_RECORD, *rows)


@pytest.fixture(scope="session")
def customers(table):
    return lambda *rows: table(schemas.CUSTOMER, *rows)


@pytest.fixture(scope="session")
def refunds(table):
    return lambda *rows: table(schemas.REFUND, *rows)
