"""Manage Parquet tables and views in a Spark catalog database."""

from __future__ import annotations

import atexit
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from tripmill.filesystem import base_name, join_path, make_folder, qualify_path
from tripmill.functions.columns import column, quoted
from tripmill.scratch import scratch_path
from tripmill.sinks.store import validate_chunk_size, get_quarantine_name

# Partition column that splits the output of a single write between a table and its quarantine table.
_REJECTED = "tripmill_rejected"


class Catalog:
    """A Spark catalog database. If it does not exist, it is created, at ``location`` if given."""

    def __init__(
        self,
        spark: SparkSession,
        database: str = "default",
        location: str | None = None,
    ) -> None:
        self.spark = spark
        self.database = database
        statement = f"CREATE DATABASE IF NOT EXISTS {quoted(database)}"
        if location:
            spark.sql(
                f"{statement} LOCATION :location",
                {"location": qualify_path(spark, location)},
            )
        else:
            spark.sql(statement)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Catalog:
        """Create an empty database on shared storage for the lifetime of the application."""
        location = scratch_path(spark, "run")
        catalog = cls(spark, base_name(location), location)

        def drop_database() -> None:
            if SparkSession.getActiveSession():
                spark.sql(f"DROP DATABASE IF EXISTS {quoted(catalog.database)} CASCADE")

        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(drop_database)
        return catalog

    def name(self, table: str) -> str:
        """Return the qualified table name for use in SQL."""
        return f"{quoted(self.database)}.{quoted(table)}"

    def exists(self, table: str) -> bool:
        """Return whether a table or view with this name exists."""
        return self.spark.catalog.tableExists(self.name(table))

    def kind(self, table: str) -> str | None:
        """Return the object type, ``table`` or ``view``, or ``None`` if it does not exist."""
        if not self.exists(table):
            return None
        return "view" if self.describe(table)["type"] == "VIEW" else "table"

    def editions_folder(self, table: str) -> str:
        """Return the directory where ``replace`` writes each new version of a table."""
        database_info = self.spark.sql(
            f"DESCRIBE DATABASE {quoted(self.database)}"
        ).collect()
        return join_path(dict(database_info)["Location"], f"{table.lower()}.editions")

    def read(self, table: str) -> DataFrame:
        """Read a table or view as a DataFrame."""
        return self.spark.table(self.name(table))

    def describe(self, table: str) -> dict:
        """Return a table's catalog metadata, such as its ``location`` and ``partition_columns``."""
        return json.loads(
            self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.name(table)} AS JSON"
            ).first()[0]
        )

    def refresh(self, table: str) -> None:
        """Invalidate a table's cached file listing so that it and its dependent views pick up new files."""
        self.spark.catalog.refreshTable(self.name(table))

    def replace(
        self,
        table: str,
        df: DataFrame,
        *,
        chunk_size: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Replace a table or view with a table containing ``df``, which may be derived from the existing one.

        The data is written to a new directory before the catalog is updated, so a failed job leaves the old table
        intact. Old files are retained for in-flight readers; see ``list_superseded_files``. ``chunk_size`` limits
        the number of rows per Parquet row group.
        """
        self._point(
            table,
            self._write_edition(table, df, chunk_size, partition_by),
            df,
            partition_by,
        )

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
        """Replace a table and its quarantine table as in ``replace``, populating both directories in one write."""
        version_dir = self._write_edition(
            table, df.withColumn(_REJECTED, is_rejected), chunk_size, [_REJECTED]
        )
        for name, flag, cols in (
            (get_quarantine_name(table), "true", rejected_columns),
            (table, "false", columns),
        ):
            location = make_folder(
                self.spark, join_path(version_dir, f"{_REJECTED}={flag}")
            )
            self._point(name, location, df.select(*map(column, cols)))

    def _write_edition(
        self,
        table: str,
        df: DataFrame,
        chunk_size: int | None,
        partition_by: Sequence[str],
    ) -> str:
        version_dir = join_path(self.editions_folder(table), uuid.uuid4().hex)
        _chunked_writer(df, chunk_size).partitionBy(*partition_by).parquet(version_dir)
        return version_dir

    def _point(
        self,
        table: str,
        location: str,
        template_df: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Register a table at ``location``, validating the DDL under a temporary name before dropping the old one."""
        ddl = f"{_build_table_ddl(template_df, partition_by)} LOCATION :folder"
        if self.exists(table):
            validation_table = self.name(f"trial_{uuid.uuid4().hex}")
            self.spark.sql(
                f"CREATE TABLE {validation_table} {ddl}", {"folder": location}
            )
            self.spark.sql(f"DROP TABLE {validation_table}")
            self._drop(table)
        self.spark.sql(f"CREATE TABLE {self.name(table)} {ddl}", {"folder": location})
        if partition_by:
            self.spark.catalog.recoverPartitions(self.name(table))

    def _drop(self, table: str) -> None:
        if object_type := self.kind(table):
            self.spark.sql(f"DROP {object_type} {self.name(table)}")

    def ensure(
        self, table: str, template_df: DataFrame, *, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table with the schema of ``template_df`` (batch or streaming) if it does not exist."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} {_build_table_ddl(template_df, partition_by)}"
        )

    def append(
        self, table: str, df: DataFrame, *, chunk_size: int | None = None
    ) -> None:
        """Append rows to a table without deduplicating, matching columns by name."""
        self._insert(table, df, chunk_size, overwrite=False)

    def overwrite_partitions(self, table: str, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, making the write idempotent."""
        if (
            self.describe(table)
            .get("storage_properties", {})
            .get("partitionOverwriteMode")
            != "dynamic"
        ):
            raise ValueError(
                f"{self.name(table)} wasn't created for overwriting single partitions"
            )
        self._insert(table, df, None, overwrite=True)

    def _insert(
        self, table: str, df: DataFrame, chunk_size: int | None, overwrite: bool
    ) -> None:
        columns = self.read(table).columns
        if sorted(map(str.lower, columns)) != sorted(map(str.lower, df.columns)):
            raise ValueError(
                f"{self.name(table)} has the columns {columns}, not {df.columns}"
            )
        _chunked_writer(df.select(*map(column, columns)), chunk_size).insertInto(
            self.name(table), overwrite
        )
        # A micro-batch DataFrame belongs to a cloned session, which has its own cache.
        self.refresh(table)

    def create_external(self, table: str, pattern: str) -> None:
        """Create or replace an external table over the Parquet files matching a glob.

        The schema is merged across all files. If no files match or their types conflict, the old table is kept.
        """
        # The catalog would resolve a relative path against the database location.
        pattern = qualify_path(self.spark, pattern)
        schema = self.spark.read.option("mergeSchema", "true").parquet(pattern).schema
        self._drop(table)
        self.spark.catalog.createTable(
            self.name(table), path=pattern, source="parquet", schema=schema
        )

    def create_view(self, view: str, query: str) -> None:
        """Replace a table or view with a permanent view. An invalid query leaves the existing object intact."""
        if self.kind(view) == "table":
            validation_view = self.name(f"trial_{uuid.uuid4().hex}")
            self.spark.sql(f"CREATE VIEW {validation_view} AS {query}")
            self.spark.sql(f"DROP VIEW {validation_view}")
            self._drop(view)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {query}")


def _build_table_ddl(template_df: DataFrame, partition_by: Sequence[str]) -> str:
    """Build the column, format and partitioning clauses of a ``CREATE TABLE`` statement."""
    ddl = f"({template_df.schema.toNullable().toDDL()}) USING parquet"
    if not partition_by:
        return ddl
    partition_columns = ", ".join(map(quoted, partition_by))
    # Persist dynamic overwrite mode with the table so that later overwrites replace only the partitions they write.
    return f"{ddl} OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({partition_columns})"


def _chunked_writer(df: DataFrame, chunk_size: int | None) -> DataFrameWriter:
    if chunk_size is None:
        return df.write
    return df.write.option(
        "parquet.block.row.count.limit", validate_chunk_size(chunk_size)
    )
