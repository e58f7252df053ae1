"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from cardwatch.operators.slices import SLICE_ROWS_SETTING
from cardwatch.session import build_session, session_settings
from cardwatch.sources.warehouse import Warehouse
from tests.support.messy import write_messy_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "2g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Tiny inputs gain nothing from large memory pages, or from being spread over many files.
        "spark.default.parallelism": "2",
        "spark.buffer.pageSize": "1m",
        # Per-query compilation costs more time than it saves on tiny inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseSerialGC -XX:ReservedCodeCacheSize=400m",
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("cardwatch-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def small_slices(spark):
    """Lower the slice size so that a card with a few dozen rows counts as a hot key."""
    with session_settings(spark, {SLICE_ROWS_SETTING: "16"}):
        yield


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory):
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(params=["sample", "messy"])
def tables_folder(request):
    """Parametrize a test over the sample tables and small messy tables where several cards are split into slices."""
    if request.param == "messy":
        request.getfixturevalue("small_slices")
    return request.getfixturevalue(f"{request.param}_folder")
