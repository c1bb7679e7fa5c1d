"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest

from tallywire.session import build_session
from tallywire.sources.schemas import SCHEMAS
from tests.awkward_tables import write_edge_case_tables, write_table
from tests.model.network import Network


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tests", "local[*]", **spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_network():
    """Provide the sample tables stored under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/",
            pytrace=False,
        )
    return Network(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_network(spark, tmp_path_factory):
    """Provide small tables with a high proportion of edge cases and malformed rows."""
    return Network(write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=8))


@pytest.fixture(scope="session")
def empty_network(spark, tmp_path_factory):
    """Provide an empty table for each input schema."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(data_dir, name, [])
    return Network(data_dir)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs are partitioned like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
