"""Derive each order's status and product from the pre-packing notifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matflow.functions.aggregates import sum_columns
from matflow.operators.joins import lookup_join
from matflow.operators.ranking import top_n_per_group
from matflow.spec import PENDING, PREPACKED


def status_label(is_notified: Column) -> Column:
    return F.when(is_notified, PREPACKED).otherwise(PENDING)


def has_product() -> Column:
    """Return a predicate matching rows whose product is neither null nor empty."""
    return F.col("product") != ""


def get_latest_order_product(notifications: DataFrame) -> DataFrame:
    """Return `order_id, product, notified_at` from the latest notification of each order.

    A null timestamp counts as the oldest. Ties are broken by product ascending, nulls last.
    """
    order_by = [F.desc_nulls_last("notified_at"), F.asc_nulls_last("product")]
    return top_n_per_group(notifications, ["order_id"], order_by, 1).drop("rank")


def _join_notification_status(
    df: DataFrame, notified_orders: DataFrame, one_per_order: bool
) -> DataFrame:
    flagged_orders = notified_orders.withColumn("status", F.lit(True))
    joined = (
        df.join(flagged_orders, "order_id", "left")
        if one_per_order
        else lookup_join(df, flagged_orders, "order_id")
    )
    return joined.withColumn("status", status_label(F.col("status")))


def with_status(
    df: DataFrame, notifications: DataFrame, one_per_order: bool = False
) -> DataFrame:
    """Add `status`: pre-packed if the row's order has any notification, else pending.

    With `one_per_order` there is no hot key, so a plain join reuses the partitioning of the upstream aggregation.
    """
    return _join_notification_status(
        df, notifications.select("order_id").distinct(), one_per_order
    )


def with_product(
    df: DataFrame, latest_products: DataFrame, one_per_order: bool = False
) -> DataFrame:
    """Add `product` and `status` from `get_latest_order_product`. Pending orders have a null product."""
    return _join_notification_status(
        df, latest_products.select("order_id", "product"), one_per_order
    )


def merge_partial_order_rows(partial_rows: DataFrame) -> DataFrame:
    """Merge partial order board rows into one row per order. The merge is associative and commutative."""
    # The minimum sort key is the latest notification, with ties broken by product ascending, nulls last.
    notified_at = F.col("notified_at")
    product = F.col("product")
    negated_timestamp = F.lit("1970-01-01").cast("timestamp_ntz") - notified_at
    sort_key = F.struct(
        notified_at.isNull(), negated_timestamp, product.isNull(), product, notified_at
    )
    latest_notification = F.min(F.when(F.col("status") == PREPACKED, sort_key))
    return partial_rows.groupBy("order_id").agg(
        status_label(latest_notification.isNotNull()).alias("status"),
        latest_notification["product"].alias("product"),
        latest_notification["notified_at"].alias("notified_at"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *sum_columns("n_rows", "amount"),
    )
