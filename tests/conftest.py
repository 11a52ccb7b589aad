import os
from pathlib import Path

import pytest

from barflow import build_session
from barflow.settings import BLOCK_ROWS
from barflow.sources.files import Location
from tests.compare import tuned
from tests.market_data import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A zone with a UTC offset and daylight saving time exposes any dependency on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small edge-case input tables with dirty and skewed data."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def small_blocks(spark):
    """Split series into blocks of a few dozen rows to simulate how long series are split at full scale."""
    with tuned(spark, {BLOCK_ROWS: 40}):
        yield
