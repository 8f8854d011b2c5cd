"""Drill-down queries for individual orders and lots.

The summaries here work on any subset of movements. Filter with `find_order_movements` or `find_lot_movements`
for a single search, or use `answer` to process a batch of search requests in one job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matflow.functions.aggregates import (
    LIST_SEPARATOR,
    group_by_non_null,
    concat_sorted,
    measure_columns,
    sum_columns,
    total,
)
from matflow.functions.text import WHITE_SPACE, strip_whitespace
from matflow.operators.cleaning import normalize_order_key
from matflow.operators.genealogy import find_reachable_lots
from matflow.operators.joins import many_to_many_join, semi_join, lookup_join
from matflow.operators.ranking import top_n_per_group
from matflow.operators.status import with_product, with_status
from matflow.session import materialize
from matflow.spec import DEFAULT_FAMILY, FamilySpec, has_real_order, is_issue

# Search request types: by order and by lot.
ORDER_SEARCH = "ORDEN"
LOT_SEARCH = "LOTE"

_RESULT_ROWS_PER_TASK = 100
_RECENT_ISSUE_COLUMNS = (
    "description",
    "order_id",
    "movement_type",
    "warehouse",
    "quantity",
    "amount",
)


def find_order_movements(movements: DataFrame, search_text: str) -> DataFrame:
    """Return the movements of one order, given with or without leading zeros. Blank text matches nothing."""
    # A filter on the padded ID cannot be pushed down to a raw table scan, but one on its significant digits can.
    pushdown_filter = F.col("orden").contains(
        search_text.strip(WHITE_SPACE).lstrip("0")
    )
    return movements.where(
        pushdown_filter
        & (F.col("order_id") == normalize_order_key(F.lit(search_text)))
        & has_real_order()
    )


def find_lot_movements(movements: DataFrame, search_text: str) -> DataFrame:
    """Return the movements of one lot, matched by its full number. Blank text matches nothing."""
    return movements.where(
        (F.col("lot") == strip_whitespace(F.lit(search_text))) & (F.col("lot") != "")
    )


def get_requested_orders(requests: DataFrame) -> DataFrame:
    """Return `request_id, order_id` for the order searches that specify a real order."""
    searches = requests.where(F.col("kind") == ORDER_SEARCH)
    orders = searches.select(
        "request_id", normalize_order_key(F.col("search_text")).alias("order_id")
    )
    return orders.where(has_real_order())


def get_requested_lots(requests: DataFrame) -> DataFrame:
    """Return `request_id, lot` for the lot searches that specify a non-blank lot."""
    searches = requests.where(F.col("kind") == LOT_SEARCH)
    return searches.select(
        "request_id", strip_whitespace(F.col("search_text")).alias("lot")
    ).where(F.col("lot") != "")


def answer(
    requests: DataFrame,
    movements: DataFrame,
    key: str,
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join each request to the summary of its `key`. Each key is summarized once, even if requested repeatedly."""
    return lookup_join(
        requests, summarize(semi_join(movements, requests, key)), key, "inner"
    )


def run_partitioned_lookup(
    requests: DataFrame,
    movements: DataFrame,
    key: str,
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Like `answer`, but for summaries with unbounded rows per key, whose output must be spread across tasks."""
    summaries = materialize(summarize(semi_join(movements, requests, key)), "answers")
    return many_to_many_join(requests, summaries, key, _RESULT_ROWS_PER_TASK)


def get_order_status(rows: DataFrame, notifications: DataFrame) -> DataFrame:
    """Return each order's pre-packing status and its first and last activity dates."""
    periods = group_by_non_null(rows, "order_id").agg(
        *measure_columns("first_date", "last_date")
    )
    return with_status(periods, notifications, one_per_order=True).select(
        "order_id", "status", "first_date", "last_date"
    )


def get_order_detail(rows: DataFrame, spec: FamilySpec = DEFAULT_FAMILY) -> DataFrame:
    """Return every material and lot that each order moved. Here `is_family` depends only on the description."""
    lines = group_by_non_null(
        rows, "order_id", "material", "description", "lot", "unit"
    )
    return lines.agg(*measure_columns("quantity", "n_movements")).withColumn(
        "is_family", spec.names_family()
    )


def get_lot_origin(
    rows: DataFrame, n: int = 5, spec: FamilySpec = DEFAULT_FAMILY
) -> DataFrame:
    """Return each lot's `n` most frequent descriptions in the origin warehouse.

    `is_family` considers all of the lot's descriptions there, including those outside the top `n`.
    """
    description_counts = group_by_non_null(
        rows.where(spec.in_origin()), "lot", "description"
    ).agg(*measure_columns("n_rows"))
    top_descriptions = top_n_per_group(
        description_counts, ["lot"], [F.desc("n_rows"), F.asc("description")], n
    )
    family_flags = description_counts.groupBy("lot").agg(
        F.bool_or(spec.names_family()).alias("is_family")
    )
    return top_descriptions.join(family_flags, "lot").select(
        "lot", "rank", "description", "n_rows", "is_family"
    )


def get_lot_consumption(rows: DataFrame) -> DataFrame:
    """Summarize each lot's issues: booked descriptions, order count, totals and row counts per warehouse.

    Grouping sets reduce the issues to distinct values in one pass, and the lists are built from those.
    """
    dimensions = ("warehouse", "description", "order_id")
    subtotals = (
        rows.where(is_issue() & F.col("lot").isNotNull())
        .groupingSets(
            [["lot", dimension] for dimension in dimensions], "lot", *dimensions
        )
        .agg(
            (F.grouping("warehouse") == 0).alias("by_warehouse"),
            *measure_columns("n_rows", "quantity", "amount"),
        )
    )

    def sum_across_warehouses(name: str) -> Column:
        return total(F.when(F.col("by_warehouse"), F.col(name))).alias(name)

    warehouse_count = F.struct(
        "warehouse", F.concat_ws("=", "warehouse", "n_rows").alias("text")
    )
    warehouse_counts = F.sort_array(
        F.collect_list(F.when(F.col("warehouse").isNotNull(), warehouse_count))
    )
    return subtotals.groupBy("lot").agg(
        concat_sorted("description").alias("descriptions"),
        sum_across_warehouses("n_rows"),
        F.count("order_id").alias("n_orders"),
        sum_across_warehouses("quantity"),
        sum_across_warehouses("amount"),
        F.array_join(warehouse_counts["text"], LIST_SEPARATOR).alias("warehouses"),
    )


def get_recent_lot_issues(rows: DataFrame, n: int = 30) -> DataFrame:
    """Return each lot's `n` most recent issues, with signed quantities and amounts."""
    sort_order = [
        F.desc_nulls_last("entry_date"),
        *map(F.asc_nulls_last, ("movement_id", *_RECENT_ISSUE_COLUMNS)),
    ]
    recent_issues = top_n_per_group(rows.where(is_issue()), ["lot"], sort_order, n)
    return recent_issues.select(
        "lot", "rank", "movement_id", "entry_date", *_RECENT_ISSUE_COLUMNS
    )


def _aggregate_lot_order_usage(rows: DataFrame) -> DataFrame:
    issues = rows.where(is_issue() & has_real_order())
    return group_by_non_null(issues, "lot", "order_id").agg(
        *measure_columns("first_date", "quantity")
    )


def get_recall_impact(rows: DataFrame, latest_notifications: DataFrame) -> DataFrame:
    """Return the orders and products that consumed each lot, with their pre-packing status."""
    orders = with_product(_aggregate_lot_order_usage(rows), latest_notifications)
    return orders.select(
        "lot", "order_id", "product", "status", "first_date", "quantity"
    )


def get_transitive_recall_impact(
    movements: DataFrame, recalled_lots: DataFrame, latest_notifications: DataFrame
) -> DataFrame:
    """Compute `get_recall_impact` for `recalled_lots`, including the lots that they were transferred into.

    `hops` is the minimum number of transfers between the recalled lot and a lot that the order consumed, or 0
    for the recalled lot itself. The other measures are aggregated over all such lots.
    """
    affected_lots = find_reachable_lots(movements, recalled_lots)
    affected_orders = (
        many_to_many_join(
            _aggregate_lot_order_usage(semi_join(movements, affected_lots, "lot")),
            affected_lots,
            "lot",
        )
        .groupBy(F.col("ancestor_lot").alias("lot"), "order_id")
        .agg(
            F.min("hops").alias("hops"),
            F.min("first_date").alias("first_date"),
            *sum_columns("quantity"),
        )
    )
    orders = with_product(affected_orders, latest_notifications)
    return orders.select(
        "lot", "order_id", "hops", "product", "status", "first_date", "quantity"
    )
