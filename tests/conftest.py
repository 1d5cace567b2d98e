"""Fixtures shared by all tests."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tripmill import Catalog, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local SparkSession that rejects implicit cross joins and runs outside UTC to expose time zone bugs."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tripmill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.catalogImplementation": "in-memory",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    return session


@pytest.fixture
def catalog(spark: SparkSession) -> Catalog:
    """Return a catalog backed by an empty temporary database."""
    return Catalog.temporary(spark)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, str], None]) -> None:
    """Simulate large inputs by disabling AQE partition coalescing and automatic broadcast joins."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path of a small dataset that consists mostly of edge cases."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
