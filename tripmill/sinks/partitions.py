"""Rewrite partitions of a live table without exposing readers to missing rows."""

import re
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.filesystem import (
    base_name,
    list_data_paths,
    exists,
    join_path,
    make_folder,
)
from tripmill.functions.columns import ColumnOrName, column, quoted
from tripmill.sinks.catalog import Catalog

# Sanity limit that no table should reach: over 250 years of daily partitions.
MAX_PARTITIONS = 100_000

# Characters that Spark escapes as %XX in partition directory names.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def partition_folder(partition_column: str, value: str) -> str:
    """Return the directory name that Spark uses for a partition."""
    return f"{partition_column}=" + _ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value
    )


def partition_values(df: DataFrame, partition_expr: ColumnOrName) -> list:
    """Collect the distinct values of a partition expression for use in a partition pruning filter."""
    values = [
        row[0]
        for row in df.select(column(partition_expr)).distinct().take(MAX_PARTITIONS + 1)
    ]
    if len(values) > MAX_PARTITIONS:
        raise ValueError(
            f"{partition_expr} has more than {MAX_PARTITIONS} values and cannot partition a table"
        )
    return values


def swap_partitions(
    catalog: Catalog,
    table: str,
    df: DataFrame,
    *,
    replacing: Iterable = (),
    max_file_rows: int = 0,
) -> None:
    """Replace the contents of the partitions present in ``df``.

    ``df``, which may be derived from the table itself, is written to a new version directory under the table
    location. Each partition is then pointed at its new files in a single catalog operation, so the swap is
    atomic per partition. Partitions listed in ``replacing`` that receive no rows are emptied.

    Old files are retained for in-flight readers; see ``list_superseded_files``. Concurrent writes to the table
    are not supported.
    """
    spark = catalog.spark
    metadata = catalog.describe(table)
    (partition_column,) = metadata["partition_columns"]
    version_dir = join_path(metadata["location"], "versions", uuid.uuid4().hex)
    df.write.partitionBy(partition_column).option(
        "maxRecordsPerFile", max_file_rows
    ).parquet(version_dir)
    partition_paths = {
        _parse_partition_value(path): path
        for path in list_data_paths(spark, version_dir)
    }
    for value in set(map(str, replacing)).difference(partition_paths):
        partition_paths[value] = make_folder(
            spark, join_path(version_dir, partition_folder(partition_column, value))
        )
    _set_partition_locations(catalog, table, partition_column, partition_paths)


def _set_partition_locations(
    catalog: Catalog, table: str, partition_column: str, paths: dict[str, str]
) -> None:
    """Set the location of each partition, adding any partitions that do not exist yet."""
    spark = catalog.spark
    qualified_name = catalog.name(table)
    existing = {
        _parse_partition_value(row.partition)
        for row in spark.sql(f"SHOW PARTITIONS {qualified_name}").collect()
    }
    add_clauses, add_params = [], {}
    for index, (value, path) in enumerate(paths.items()):
        partition = f"PARTITION ({quoted(partition_column)} = :value{index})"
        location = f"LOCATION :path{index}"
        params = {f"value{index}": value, f"path{index}": path}
        if value in existing:
            spark.sql(
                f"ALTER TABLE {qualified_name} {partition} SET {location}", params
            )
        else:
            add_clauses.append(f"{partition} {location}")
            add_params |= params
    if add_clauses:
        spark.sql(
            f"ALTER TABLE {qualified_name} ADD {' '.join(add_clauses)}", add_params
        )
    catalog.refresh(table)


def _parse_partition_value(path: str) -> str:
    return unquote(base_name(path).partition("=")[2])


def list_superseded_files(catalog: Catalog, table: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of files from replaced partitions and table versions.

    The files are not deleted here. A retention job can remove them once no active reader or writer could use them.
    """
    spark = catalog.spark
    location = catalog.describe(table)["location"]
    versions_dir = catalog.editions_folder(table)
    version_paths = (
        list_data_paths(spark, versions_dir) if exists(spark, versions_dir) else []
    )
    scan_paths = [
        location,
        *(path for path in version_paths if base_name(path) not in location),
    ]
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files_df = reader.load(scan_paths).select(
        F.col("_metadata.file_path").alias("path"), "length", "modificationTime"
    )
    active_files_df = (
        catalog.read(table)
        .select(F.col("_metadata.file_path").alias("path"))
        .distinct()
    )
    return files_df.join(active_files_df, "path", "left_anti")
