"""Readers for a data directory that stores each table as ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.filesystem import join_path
from tripmill.operators.combine import labelled_union
from tripmill.schema import SERVICES, Service, with_common_names
from tripmill.sources.csv_text import CsvText


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in the data directory, either a single file or a directory of part files."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory without transforming it."""
    return spark.read.parquet(table_path(data_dir, name))


def read_trips(
    spark: SparkSession, data_dir: str, service: Service, suffix: str = "trips"
) -> DataFrame:
    """Read the ``<service>_<suffix>`` table and rename its columns to the common names."""
    return with_common_names(read_table(spark, data_dir, f"{service.name}_{suffix}"))


def read_all_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the trips of all services using the common column names, adding a ``service`` column."""
    trips_by_service = {
        service.name: read_trips(spark, data_dir, service) for service in SERVICES
    }
    return labelled_union("service", trips_by_service)


def read_csv_tables(spark: SparkSession, data_dir: str, service: Service) -> CsvText:
    """Read a service's raw CSV text from the header and line tables in the data directory."""
    headers_df = read_table(spark, data_dir, "csv_headers")
    return CsvText(headers_df, read_table(spark, data_dir, f"{service.name}_csv_lines"))


def source_year_filter(service: Service, year: int) -> Column:
    """Build a predicate matching records whose ``source_file`` belongs to ``year``, regardless of their timestamps."""
    prefix, suffix = service.year_pattern(year).split("*")
    return F.col("source_file").startswith(prefix) & F.col("source_file").endswith(
        suffix
    )
