"""Batch lookups for all orders and lots in the request table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matflow.functions.aggregates import decimals_to_doubles
from matflow.operators import lookups
from matflow.operators.joins import semi_join
from matflow.operators.status import get_latest_order_product
from matflow.sources.plant import PlantTables


def _run_order_lookups(
    plant: PlantTables, summarize_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    requests_df = lookups.get_requested_orders(plant.requests)
    return decimals_to_doubles(
        lookups.answer(requests_df, plant.movements, "order_id", summarize_fn)
    )


def _run_lot_lookups(
    plant: PlantTables, summarize_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return decimals_to_doubles(
        lookups.answer(
            lookups.get_requested_lots(plant.requests),
            plant.movements,
            "lot",
            summarize_fn,
        )
    )


def order_lookup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pre-packing status and activity date range of each requested order."""
    plant = PlantTables(spark, data_dir)
    return _run_order_lookups(
        plant, lambda df: lookups.get_order_status(df, plant.notifications)
    )


def order_lookup_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all materials and lots moved by each requested order."""
    plant = PlantTables(spark, data_dir)
    requests_df = lookups.get_requested_orders(plant.requests)
    return decimals_to_doubles(
        lookups.run_partitioned_lookup(
            requests_df, plant.movements, "order_id", lookups.get_order_detail
        )
    )


def lot_lookup_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested lot's description in the origin warehouse and whether it belongs to the family."""
    return _run_lot_lookups(PlantTables(spark, data_dir), lookups.get_lot_origin)


def lot_lookup_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each requested lot's consumption: descriptions, orders, totals and warehouses."""
    return _run_lot_lookups(PlantTables(spark, data_dir), lookups.get_lot_consumption)


def lot_lookup_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most recent goods issues for each requested lot."""
    return _run_lot_lookups(PlantTables(spark, data_dir), lookups.get_recent_lot_issues)


def lot_recall_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders and products that consumed each requested lot, with their pre-packing status."""
    plant = PlantTables(spark, data_dir)
    lot_movements_df = semi_join(
        plant.movements, lookups.get_requested_lots(plant.requests), "lot"
    )
    return decimals_to_doubles(
        lookups.get_recall_impact(
            lot_movements_df, get_latest_order_product(plant.notifications)
        )
    )


def lot_recall_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders and products affected by each requested lot, directly or through lot-to-lot transfers."""
    plant = PlantTables(spark, data_dir)
    recalled_lots_df = lookups.get_requested_lots(plant.requests)
    latest_products_df = get_latest_order_product(plant.notifications)
    return decimals_to_doubles(
        lookups.get_transitive_recall_impact(
            plant.movements, recalled_lots_df, latest_products_df
        )
    )
