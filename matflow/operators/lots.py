"""Lot-level consumption reports. `family` is the output of `lineage.trace_origin`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matflow.functions.aggregates import (
    group_by_non_null,
    sum_abs,
    measure_columns,
    sum_columns,
)
from matflow.functions.text import is_not_blank
from matflow.operators.orders import get_family_order_issues
from matflow.operators.status import with_status
from matflow.spec import DEFAULT_FAMILY, FamilySpec, is_issue

MAX_IDLE_DAYS = 7


def lot_summary(family: DataFrame) -> DataFrame:
    """Aggregate order count, usage period and consumption per lot, material, description and lineage."""
    return group_by_non_null(family, "lot", "material", "description", "lineage").agg(
        *measure_columns("first_date", "last_date"),
        F.datediff(F.max("entry_date"), F.min("entry_date")).alias("days_in_use"),
        *measure_columns("n_orders", "n_movements", "quantity", "amount"),
    )


def lot_orders(family: DataFrame, notifications: DataFrame) -> DataFrame:
    """Return the quantity of each lot consumed by each order, with the order's pre-packing status."""
    keys = ("lot", "description", "order_id", "warehouse")
    usage = group_by_non_null(family, *keys).agg(
        F.min("entry_date").alias("order_date"),
        sum_abs("quantity").alias("family_quantity"),
    )
    return with_status(usage, notifications).select(
        *keys, "status", "order_date", "family_quantity"
    )


def companion_materials(
    movements: DataFrame, family: DataFrame, spec: FamilySpec = DEFAULT_FAMILY
) -> DataFrame:
    """Aggregate the non-family materials consumed by the family's orders.

    Family membership is based on the description alone, so the carrier also counts as a companion.
    """
    companion_issues = get_family_order_issues(
        movements.where(~spec.names_family()), family, spec
    )
    return group_by_non_null(companion_issues, "material", "description").agg(
        *measure_columns("n_orders", "quantity", "amount", "n_movements")
    )


def build_stock_ledger(movements: DataFrame) -> DataFrame:
    """Compute the daily inflow, outflow and closing balance of each lot.

    The running sum is over one row per lot and day, so the date range bounds the window size even for hot lots.
    """
    quantity = F.col("quantity")
    daily_totals = group_by_non_null(
        movements.where(is_not_blank(F.col("lot"))), "lot", "entry_date"
    ).agg(
        sum_abs("quantity", quantity > 0).alias("quantity_in"),
        F.sum(quantity).alias("change"),
    )
    lot_window = Window.partitionBy("lot").orderBy("entry_date")
    return daily_totals.where(F.col("change").isNotNull()).select(
        "lot",
        "entry_date",
        "quantity_in",
        (F.col("quantity_in") - F.col("change")).alias("quantity_out"),
        F.sum("change").over(lot_window).alias("balance"),
    )


def get_usage_days(movements: DataFrame) -> DataFrame:
    """Return each day on which a lot was issued as a one-day interval for `merge_usage_intervals`."""
    issues = movements.where(is_issue() & is_not_blank(F.col("lot")))
    daily_usage = group_by_non_null(issues, "lot", "entry_date").agg(
        *measure_columns("n_rows", "quantity")
    )
    entry_date = F.col("entry_date")
    return daily_usage.select(
        "lot",
        entry_date.alias("first_date"),
        entry_date.alias("last_date"),
        "n_rows",
        "quantity",
    )


def merge_usage_intervals(
    intervals: DataFrame, max_idle_days: int = MAX_IDLE_DAYS
) -> DataFrame:
    """Merge each lot's usage intervals that overlap or are at most `max_idle_days` apart.

    Input and output share a schema, so stored intervals can be merged incrementally with new days.
    """
    lot_window = Window.partitionBy("lot").orderBy("first_date", "last_date")
    max_previous_end = F.max("last_date").over(
        lot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "follows_gap", F.datediff("first_date", max_previous_end) > max_idle_days
        )
        .withColumn("spell", F.count_if("follows_gap").over(lot_window))
        .groupBy("lot", "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            *sum_columns("n_rows", "quantity"),
        )
        .drop("spell")
    )
