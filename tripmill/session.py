"""Spark session creation, default configuration and helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # The in-memory catalog loses table metadata on exit, and the leftover files cause conflicts on later runs.
    "spark.sql.catalogImplementation": "hive",
    # Recording a Python call site for each column expression costs more than planning a wide projection.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Optimize skewed joins even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str = "tripmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session. The library works with any session and leaves its settings unchanged."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def temporary_setting(
    spark: SparkSession, key: str, value: str | int
) -> Iterator[None]:
    """Override a session setting and restore its previous value when the block exits."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for stages that are compute-heavy for their data size.

    Adaptive query execution coalesces small shuffle partitions unless the count is given explicitly.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_in_threads(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int = 8
) -> list:
    """Map ``func`` over ``items`` in a thread pool so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
