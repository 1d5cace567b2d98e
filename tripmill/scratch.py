"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tripmill.filesystem import join_path, resolve
from tripmill.session import temporary_setting

# Row groups are the unit of read parallelism. Small ones let many tasks read a file written by a single task.
ROW_GROUP_BYTES = 4 * 1024 * 1024

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"

Transform = Callable[[DataFrame], DataFrame]

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "passing_folder", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else one in the warehouse, which executors share too."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return folder or join_path(
        spark.conf.get("spark.sql.warehouse.dir"), "tripmill-scratch"
    )


@cache
def _create_session_folder(spark: SparkSession) -> str:
    """Create a folder for this session's intermediate files that is deleted when the application exits."""
    filesystem, path = resolve(
        spark, join_path(get_scratch_root(spark), f"tripmill-{uuid.uuid4().hex}")
    )
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return filesystem.makeQualified(path).toString()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return join_path(_create_session_folder(spark), f"{prefix}_{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to shared storage and read them back.

    This truncates the lineage and prevents non-deterministic values from being recomputed. It also gives the
    planner the actual size, so that a join broadcasts the result only below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    return _materialize_to_parquet(
        rows, _scoped_scratch_folder.get() or _create_session_folder(rows.sparkSession)
    )


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    path = join_path(folder, f"rows_{uuid.uuid4().hex}")
    rows.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[Transform]:
    """Yield a scoped ``materialize`` for intermediate results, whose files are deleted when the block exits.

    Within the block, regardless of the session's configuration, Spark also deletes each step's shuffle files as soon
    as the step is written, and optimizes skewed joins even if that adds a shuffle. Anything read after the block must
    be written with the module-level ``materialize`` or to a table.
    """
    with (
        temporary_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"),
        temporary_setting(spark, _FORCE_SKEW_JOIN_CONF, "true"),
        _temporary_folder(spark) as folder,
    ):
        yield lambda rows: _materialize_to_parquet(rows, folder)


@contextmanager
def passing_results(spark: SparkSession) -> Iterator[None]:
    """Redirect this thread's ``materialize`` output to a folder that is deleted when the block exits.

    Intended for jobs that only write their results to tables.
    """
    with _temporary_folder(spark) as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


@contextmanager
def _temporary_folder(spark: SparkSession) -> Iterator[str]:
    folder = scratch_path(spark, "steps")
    try:
        yield folder
    finally:
        filesystem, path = resolve(spark, folder)
        filesystem.delete(path, True)
