"""Table storage interface used by load jobs."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession

DEFAULT_CHUNK_SIZE = 100_000


class TableStore(Protocol):
    """Interface for reading, replacing and appending to tables, implemented by ``Catalog`` and ``Database``.

    ``chunk_size`` is the maximum number of rows that a write task buffers before flushing to the store.
    """

    spark: SparkSession

    def read(self, table: str) -> DataFrame:
        """Read a table as a DataFrame."""

    def replace(
        self, table: str, df: DataFrame, *, chunk_size: int | None = None
    ) -> None:
        """Replace a table's schema and data, creating the table if it does not exist."""

    def replace_with_quarantine(
        self,
        table: str,
        df: DataFrame,
        is_rejected: Column,
        columns: Sequence[str],
        rejected_columns: Sequence[str],
        *,
        chunk_size: int | None = None,
    ) -> None:
        """Replace a table with accepted rows and its quarantine table with rejected rows, evaluating ``df`` once."""

    def append(
        self, table: str, df: DataFrame, *, chunk_size: int | None = None
    ) -> None:
        """Append rows to a table without deduplicating, matching columns by name."""


def get_quarantine_name(table: str) -> str:
    """Return the name of the table or directory that holds a load's rejected records."""
    return f"{table}_rejected"


def validate_chunk_size(chunk_size: int) -> int:
    """Validate that ``chunk_size`` is positive, so that a bad value fails before any table is modified."""
    if chunk_size < 1:
        raise ValueError(f"chunk_size must be at least 1, got {chunk_size}")
    return chunk_size
