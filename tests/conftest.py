import os
from pathlib import Path

import pytest

from fleetpulse.session import build_session
from tests.support.odd_fleet import generate_edge_case_tables
from tests.support.rows import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xms2g"
        ),
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("tests", spark_conf) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


def get_sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            f"set TEST_DATA_DIR to the folder that holds the sample data {name}"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_fleet():
    """Return a data directory with about 20 devices."""
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_fleet():
    """Return a data directory with about 200 devices, enough for model training."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_fleet(tmp_path_factory):
    """Return a data directory with boundary timestamps, ties, nulls and malformed records."""
    return write_data_folder(
        tmp_path_factory.mktemp("odd_fleet"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def no_fleet(tmp_path_factory):
    """Return a data directory whose tables are all empty."""
    return write_data_folder(tmp_path_factory.mktemp("no_fleet"))
