"""A streaming order board with each order's consumption, pre-packing status and product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matflow.operators.cleaning import clean_movements, clean_notifications
from matflow.operators.status import merge_partial_order_rows
from matflow.sources.layout import TableLayout
from matflow.sources.table_folder import TableFolder
from matflow.spec import PREPACKED, has_real_order, is_issue
from matflow.streaming.sink import maintain_summary

ORDERS = "orders"


def maintain_order_board(
    raw_movements: DataFrame,
    raw_notifications: DataFrame,
    target: TableFolder,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update one row per order from both streams. Read the result with `order_board`.

    Each issue and notification is a partial aggregate, and these can be merged in any order. The streams
    are therefore unioned rather than joined, so neither has to wait for the other.
    """
    issues_df = (
        clean_movements(raw_movements)
        .where(is_issue())
        .select(
            "order_id",
            F.col("entry_date").alias("first_date"),
            F.col("entry_date").alias("last_date"),
            F.lit(1).alias("n_rows"),
            F.abs("amount").alias("amount"),
        )
    )
    notifications_df = clean_notifications(raw_notifications).withColumn(
        "status", F.lit(PREPACKED)
    )
    events_df = issues_df.unionByName(notifications_df, allowMissingColumns=True).where(
        has_real_order()
    )
    return maintain_summary(
        events_df,
        target,
        ORDERS,
        merge_partial_order_rows,
        TableLayout(merge_rule="order_board"),
        interval,
    )


def order_board(target: TableFolder) -> DataFrame:
    """Return the orders with consumption. Orders with only notifications so far are stored but filtered out."""
    return target.read(ORDERS).where(F.col("n_rows") > 0)
