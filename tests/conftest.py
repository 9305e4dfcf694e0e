import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoptrail.sources.scratch import release_scratch
from shoptrail.sources.tables import Warehouse
from tests import samples
from tests.helpers import write_archive


@pytest.fixture(scope="session")
def spark():
    """Create a plain session in a time zone far from UTC to catch time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    release_scratch()
    session.stop()


@pytest.fixture(scope="session")
def archives(tmp_path_factory) -> dict[str, str]:
    """Return archive paths by name: three shared datasets and two generated ones."""
    shared_dir = Path(os.environ["TEST_DATA_DIR"])
    tmp_dir = tmp_path_factory.mktemp("archives")
    return {
        "small": str(shared_dir / "sf0.001"),
        "medium": str(shared_dir / "sf0.01"),
        "odd": str(shared_dir / "odd"),
        "awkward": write_archive(
            tmp_dir / "awkward", **samples.make_edge_case_tables()
        ),
        "empty": write_archive(tmp_dir / "empty"),
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def every_group_hot(monkeypatch):
    """Force every group, regardless of size, through the hot-key path of the ordered operators."""
    monkeypatch.setattr("shoptrail.operators.running.ROWS_PER_TASK", 1)
    monkeypatch.setattr("shoptrail.operators.running._ESTIMATE_FROM_ONE_IN", 1)


@pytest.fixture
def fixed_partitions(spark):
    """Disable partition coalescing and auto-broadcast to expose how small data is distributed."""
    options = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in options.items():
        spark.conf.set(name, value)
    yield
    for name in options:
        spark.conf.unset(name)
