"""Utilities for running this package's NumPy code on executors."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmill.filesystem import write_bytes
from tripmill.scratch import Transform, intermediates, scratch_path
from tripmill.session import temporary_setting

# Working arrays are about 10x the size of the input text. This chunk size keeps them close to the CPU cache size.
CHUNK_BYTES = 1024 * 1024

# Arrow batch size for Python workers. Spark defaults to 64 MB, and the JVM and the worker each hold several copies.
BATCH_BYTES = 5 * 1024 * 1024


@cache
def ship_package(spark: SparkSession) -> None:
    """Zip and distribute the package so that current and future executors can import it without installing it."""
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = scratch_path(spark, package_dir.name) + ".zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


@contextmanager
def python_steps(spark: SparkSession) -> Iterator[Transform]:
    """Open an ``intermediates`` context that limits Arrow batches sent to Python to about ``BATCH_BYTES``."""
    with temporary_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES
    ):
        with intermediates(spark) as checkpoint:
            yield checkpoint


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty chunks, each with at most ``chunk_bytes`` of ``text`` excluding its first row."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        split_indices = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
        for start, end in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()


def map_texts(
    texts: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply a function to size-limited chunks of rows. ``text`` must be non-null and is never split or truncated."""
    ship_package(texts.sparkSession)
    return texts.mapInArrow(
        lambda batches: map(function, text_chunks(batches, chunk_bytes)), schema
    )
