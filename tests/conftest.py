"""Shared fixtures for the Spark session and the test input and output directories."""

import os
from pathlib import Path

import pytest

from orderflow.operators.timeline import HOT_KEY_ROWS_CONF
from orderflow.session import build_session
from orderflow.sources.location import Location
from orderflow.sources.warehouse import Warehouse
from tests import awkward_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "orderflow-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests plan many queries over few rows, so favor fast JIT compilation over optimization.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session that exercises large-data code paths on small inputs, in a DST time zone.

    The hot-key threshold is 12 rows. Partition coalescing and auto broadcast joins are disabled.
    """
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_CONF, "12")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward_archive.build(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


@pytest.fixture
def tables(folder):
    return Warehouse(folder)
