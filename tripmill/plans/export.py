"""Export trips as monthly Parquet folders."""

from pyspark.sql import DataFrame

from tripmill.filesystem import join_path
from tripmill.functions.columns import replace_nan_with_null
from tripmill.functions.times import in_time_range
from tripmill.periods import Month
from tripmill.schema import Service


def export_month(
    trips: DataFrame, service: Service, month: Month, output_folder: str
) -> str:
    """Write the trips picked up in a month, regardless of source file, and return the output path.

    The path uses that month's source file name, so a rerun overwrites only this month's export.
    """
    path = join_path(output_folder, service.file_name(month))
    replace_nan_with_null(
        trips.filter(in_time_range(service.pickup, month.start, month.end))
    ).write.parquet(path, mode="overwrite")
    return path
