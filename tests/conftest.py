import os

import pytest
from pyspark.sql import SparkSession

from rankshelf.session import apply_defaults
from rankshelf.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*,2]")
        .appName("rankshelf tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        # This time zone has a DST gap (02:00 to 03:00 on 2025-03-09) within the test data's date range.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return apply_defaults(session)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Return the sample dataset path: four weeks of history for about 30 search phrases."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    """Return the large dataset path: the same four weeks as `sample_dir` for about 300 search phrases."""
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
