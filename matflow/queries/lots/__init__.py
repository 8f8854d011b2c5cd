"""Lot usage queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matflow.functions.aggregates import decimals_to_doubles
from matflow.operators import lots
from matflow.operators.lineage import trace_origin
from matflow.sources.plant import PlantTables


def lot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, usage period and total consumption of each family lot."""
    return decimals_to_doubles(
        lots.lot_summary(trace_origin(PlantTables(spark, data_dir).movements))
    )


def lot_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumption per family lot and order, with the order's pre-packing status."""
    plant = PlantTables(spark, data_dir)
    return decimals_to_doubles(
        lots.lot_orders(trace_origin(plant.movements), plant.notifications)
    )


def companion_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the other materials consumed by orders that used family material."""
    movements_df = PlantTables(spark, data_dir).movements
    return decimals_to_doubles(
        lots.companion_materials(movements_df, trace_origin(movements_df))
    )


def lot_stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily inflow, outflow and running balance of each lot."""
    return decimals_to_doubles(
        lots.build_stock_ledger(PlantTables(spark, data_dir).movements)
    )
