"""Shared fixtures for the local Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from hypothesis import settings

from tabflow.session import build_session
from tests.support import made_up

settings.register_profile(
    "spark", max_examples=8, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tabflow tests",
        {
            "spark.master": "local[4]",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.driver.memory": "3g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "1",
            "spark.sql.shuffle.partitions": "3",
            # AQE would coalesce tiny shuffles into one partition and hide partition boundary bugs.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory of sample tables at the smallest scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir, tmp_path_factory):
    """Return a copy of the sample data directory with edge-case rows added."""
    return made_up.copy_with_edge_case_rows(data_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory in which every table is empty."""
    return made_up.create_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path):
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(spark, request):
    """Yield the Spark session once with ANSI mode enabled and once with it disabled."""
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.unset("spark.sql.ansi.enabled")
