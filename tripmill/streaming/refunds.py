"""Join refunds to charges for the same trip, regardless of arrival order or delay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripmill.functions.columns import all_not_null
from tripmill.functions.money import to_cents, to_amount
from tripmill.schema import PICKUP, TRIP_KEY
from tripmill.scratch import materialize
from tripmill.session import get_shuffle_partitions
from tripmill.sinks.catalog import Catalog
from tripmill.sinks.monthly import (
    DAY_KEY,
    MONTH_KEY,
    affected_days_filter,
    with_date_keys,
)
from tripmill.sources.literals import create_literal_df
from tripmill.streaming.batches import (
    BATCH_ID_COLUMN,
    foreach_batch_writer,
    with_batch_id,
)

# Trip keys with more charges than this are salted to spread the join across multiple tasks.
CHARGES_PER_PART = 1_000

_PAIR_SCHEMA = "charge_row_id bigint, refund_row_id bigint, net_amount double"


def link_refunds(
    trips: DataFrame, catalog: Catalog, table: str, checkpoint: str
) -> DataStreamWriter:
    """Append one row per charge-refund pair for the same trip, in the batch where the later record arrives.

    Trip keys and amounts seen so far are logged in ``<table>_payments``. Each batch reads only the days
    of that log on which it has trips.
    """
    log_table = f"{table}_payments"
    amounts = trips.filter(all_not_null(*TRIP_KEY)).select(
        *TRIP_KEY, "row_id", to_cents("total_amount").alias("cents")
    )
    side = F.when(F.col("cents") > 0, "charge").when(F.col("cents") < 0, "refund")
    payments = with_date_keys(
        amounts.withColumn("side", side).filter(all_not_null("side")), PICKUP
    )
    # Partition by side so Spark can tell the refunds are small enough to broadcast and avoid shuffling the charges.
    catalog.ensure(
        log_table,
        with_batch_id(payments),
        partition_by=["side", MONTH_KEY, BATCH_ID_COLUMN],
    )
    catalog.ensure(
        table,
        with_batch_id(create_literal_df(catalog.spark, [], _PAIR_SCHEMA)),
        partition_by=[BATCH_ID_COLUMN],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        catalog.overwrite_partitions(
            log_table,
            with_batch_id(
                batch.sortWithinPartitions("side", MONTH_KEY, DAY_KEY), batch_id
            ),
        )
        payment_log = catalog.read(log_table).filter(affected_days_filter(batch))
        refunded_keys = (
            payment_log.filter(F.col("side") == "refund").select(*TRIP_KEY).distinct()
        )
        matched_payments = materialize(
            payment_log.join(refunded_keys, list(TRIP_KEY), "left_semi")
        )
        catalog.overwrite_partitions(
            table, with_batch_id(_find_new_pairs(matched_payments, batch_id), batch_id)
        )

    return foreach_batch_writer(payments, checkpoint, process_batch)


def _find_new_pairs(payments: DataFrame, batch_id: int) -> DataFrame:
    """Return the charge-refund pairs where at least one side arrived in this batch.

    To handle skew, each trip's charges are salted and its refunds are replicated to every salt bucket.
    """
    join_keys = list(TRIP_KEY)
    is_charge = F.col("side") == "charge"
    is_new = F.col(BATCH_ID_COLUMN) == batch_id
    bucket_counts = (
        payments.filter(is_charge)
        .groupBy(join_keys)
        .agg(F.ceil(F.count("*") / CHARGES_PER_PART).alias("parts"))
    )
    row_salt = F.array(F.pmod(F.xxhash64("row_id"), "parts"))
    all_salts = F.sequence(F.lit(0), F.col("parts") - 1)
    salt = F.explode(F.when(is_charge, row_salt).otherwise(all_salts))
    salted = materialize(
        payments.join(bucket_counts, join_keys).withColumn("part", salt)
    )

    def select_side(side: str, condition: Column) -> DataFrame:
        filtered = salted.filter((F.col("side") == side) & condition)
        renamed = filtered.select(
            *join_keys,
            "part",
            F.col("row_id").alias(f"{side}_row_id"),
            F.col("cents").alias(side),
        )
        return renamed.repartition(
            get_shuffle_partitions(payments.sparkSession), *join_keys, "part"
        )

    new_refund_pairs = select_side("charge", F.lit(True)).join(
        select_side("refund", is_new), [*join_keys, "part"]
    )
    pairs = new_refund_pairs.union(
        select_side("charge", is_new).join(
            select_side("refund", ~is_new), [*join_keys, "part"]
        )
    )
    return pairs.select(
        "charge_row_id",
        "refund_row_id",
        to_amount(F.expr("charge + refund")).alias("net_amount"),
    )
