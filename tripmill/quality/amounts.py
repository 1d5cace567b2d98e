"""Billing audits: total reconciliation, refund matching and fare outlier detection."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.columns import (
    all_not_null,
    finite_or_null,
    replace_nan_with_null,
)
from tripmill.functions.money import to_cents, is_positive, nearest_cent, to_amount
from tripmill.functions.times import month_start
from tripmill.operators.combine import join_null_safe, labelled_union
from tripmill.operators.ordered import row_number, with_running_aggregates
from tripmill.operators.quantiles import nearest_rank_quantiles
from tripmill.operators.records import to_trip_records
from tripmill.schema import CHARGE_COLUMNS, PICKUP, ROUTE, TRIP_KEY, TRIP_TYPES
from tripmill.scratch import materialize


def find_unreconciled_totals(trips: DataFrame) -> DataFrame:
    """Return records whose billed total differs from the sum of their charges by at least one cent."""
    charge_cents = reduce(
        operator.add,
        (nearest_cent(F.zeroifnull(finite_or_null(name))) for name in CHARGE_COLUMNS),
    )
    difference_cents = nearest_cent(finite_or_null("total_amount")) - charge_cents
    return (
        to_trip_records(trips)
        .filter(difference_cents != 0)
        .select(
            "row_id",
            "vendorid",
            "total_amount",
            (charge_cents / 100).alias("charges"),
            (difference_cents / 100).alias("difference"),
        )
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Match each refund to the charge it reverses, or to null if no unmatched charge remains.

    A refund matches a charge with the same trip key and amount. Both sides are numbered in delivery order
    and paired by row number, which avoids a many-to-many join explosion on duplicate trips.
    """
    match_keys = [*TRIP_KEY, "amount"]
    records = to_trip_records(trips).select(
        "row_id", *TRIP_KEY, "total_amount", F.abs("total_amount").alias("amount")
    )
    refunds = materialize(records.filter(F.col("total_amount") < 0))
    refund_keys = refunds.select(match_keys).distinct()
    charges = join_null_safe(
        records.filter(is_positive("total_amount")),
        refund_keys,
        match_keys,
        "left_semi",
    )
    transactions = materialize(
        labelled_union("side", {"refund": refunds, "charge": charges}).drop(
            "total_amount"
        )
    )
    row_id_aggregates = [
        F.max(F.when(F.col("side") == side, F.col("row_id"))).alias(f"{side}_row_id")
        for side in ("refund", "charge")
    ]
    return (
        with_running_aggregates(
            transactions, [*match_keys, "side"], ["row_id"], turn=row_number()
        )
        .groupBy(*match_keys, "turn")
        .agg(*row_id_aggregates)
        .filter(all_not_null("refund_row_id"))
        .select(
            "refund_row_id", "charge_row_id", (-F.col("amount")).alias("refund_amount")
        )
    )


def revenue_bridge(all_trips: DataFrame) -> DataFrame:
    """Reconcile delivered revenue to deduplicated net revenue by service and pickup month.

    ``delivered_revenue`` is what the standard reports show. Subtracting ``repeated_revenue``, which comes from
    duplicate records, gives ``net_revenue``: the sum of ``charges`` and negative ``refunds``.
    """
    record_counts = (
        replace_nan_with_null(all_trips)
        .groupBy("service", *TRIP_TYPES)
        .agg(F.count("*").alias("copies"))
    )
    amount_cents = to_cents("total_amount")
    occurrences = F.col("copies")
    metrics = {
        "delivered_revenue": amount_cents * occurrences,
        "repeated_revenue": F.when(occurrences > 1, amount_cents * (occurrences - 1)),
        "net_revenue": amount_cents,
        "charges": F.when(amount_cents > 0, amount_cents),
        "refunds": F.when(amount_cents < 0, amount_cents),
    }
    return record_counts.groupBy(
        "service", month_start(PICKUP).alias("pickup_month")
    ).agg(
        F.sum(occurrences).alias("delivered_records"),
        F.sum(occurrences - 1).alias("repeated_records"),
        *[
            to_amount(F.zeroifnull(F.sum(metric))).alias(name)
            for name, metric in metrics.items()
        ],
    )


def route_fare_outliers(trips: DataFrame, min_trips: int, spreads: float) -> DataFrame:
    """Return positive fares more than ``spreads`` interquartile ranges outside their route's quartiles.

    Routes with fewer than ``min_trips`` positive fares are skipped.
    """
    eligible_trips = to_trip_records(trips).filter(
        all_not_null(*ROUTE) & (finite_or_null("fare_amount") > 0)
    )
    fares = eligible_trips.select("row_id", *ROUTE, "fare_amount")
    quartiles = nearest_rank_quantiles(
        fares, ROUTE, "fare_amount", lower_quartile=0.25, upper_quartile=0.75
    )
    q1_cents = nearest_cent("lower_quartile")
    q3_cents = nearest_cent("upper_quartile")
    margin = (q3_cents - q1_cents) * spreads
    outlier_bounds = quartiles.filter(F.col("group_size") >= min_trips).withColumns(
        {"lowest_cents": q1_cents - margin, "highest_cents": q3_cents + margin}
    )
    return (
        fares.join(materialize(outlier_bounds), list(ROUTE))
        .filter(
            ~nearest_cent("fare_amount").between(
                F.col("lowest_cents"), F.col("highest_cents")
            )
        )
        .select("row_id", *ROUTE, "fare_amount", "lower_quartile", "upper_quartile")
    )
