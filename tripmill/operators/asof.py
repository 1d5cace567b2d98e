"""Forward as-of join: match each row to the next event with the same key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.columns import all_not_null
from tripmill.operators.combine import union_all
from tripmill.operators.ordered import running_min, with_running_aggregates


def with_next_event(
    df: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str, id_col: str
) -> DataFrame:
    """Add ``next_event``: the time and ID of the earliest event with the same key at or after each row's time.

    Both DataFrames need the key, time and ID columns. Ties go to the smallest ID, and the result is null
    if no event matches. To avoid a range join, rows and events are unioned into one timeline, and a
    running minimum over the events is computed in descending time order.
    """
    valid_events = events.filter(all_not_null(*keys, time_col)).select(
        *keys, time_col, id_col, F.lit(True).alias("_is_event")
    )
    timeline = union_all([df.withColumn("_is_event", F.lit(False)), valid_events])
    matched = with_running_aggregates(
        timeline,
        keys,
        [F.desc_nulls_first(time_col), F.desc("_is_event"), id_col],
        next_event=running_min(F.when(F.col("_is_event"), F.struct(time_col, id_col))),
    )
    return matched.filter(~F.col("_is_event")).drop("_is_event")
