"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pandas as pd
import pytest
from tallyfold.operators.core.groups import MAX_GROUP_ROWS_CONF_KEY
from tallyfold.operators.core.joins import MAX_BROADCAST_SETTING
from tallyfold.session import build_session
from tallyfold.sources.tables import read_table
from tests import rough_tables


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose results that wrongly depend on the session time zone.
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(spark, tmp_path_factory) -> str:
    """Return a data folder of small tables that cover edge cases."""
    return rough_tables.write_tables(
        tmp_path_factory.mktemp("rough"), rough_tables.build_all_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a data folder in which every table is empty."""
    return rough_tables.write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(rough_tables.build_all_tables(), []),
    )


@pytest.fixture
def split_groups(spark):
    """Lower the group size limit so that all but the smallest groups are split across tasks."""
    spark.conf.set(MAX_GROUP_ROWS_CONF_KEY, "6")
    yield
    spark.conf.unset(MAX_GROUP_ROWS_CONF_KEY)


@pytest.fixture
def shuffled_joins(spark, split_groups):
    """Treat every table as too large to broadcast, and all but the rarest join keys as skewed."""
    spark.conf.set(MAX_BROADCAST_SETTING, "0")
    yield
    spark.conf.unset(MAX_BROADCAST_SETTING)


@pytest.fixture(params=["whole groups", "split groups"])
def either_way(request):
    """Run a test both with and without group splitting."""
    if request.param == "split groups":
        request.getfixturevalue("split_groups")
