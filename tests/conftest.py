import os
from pathlib import Path

import pytest

from ratewright.session import get_session
from ratewright.sinks.warehouse import Warehouse
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to expose expressions that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # Many tests run the same plans, so share the codegen cache to compile each only once.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "3000",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root():
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def small(data_root):
    """Directory of realistic tables with a few properties."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root):
    """Directory of realistic tables with several markets."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root):
    """Directory of realistic tables with enough properties to measure model accuracy."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Directory of small edge-case tables with many ties, nulls, duplicates and extreme values."""
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Directory of empty tables."""
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["medium", "awkward", "empty"])
def tables(request):
    """Parametrize a test over the realistic, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
