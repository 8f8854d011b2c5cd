"""Queries on order consumption, recipes and lead times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matflow.functions.aggregates import decimals_to_doubles
from matflow.operators import baskets, orders, recipes, timing
from matflow.operators.lineage import trace_consumption, trace_origin
from matflow.operators.status import get_latest_order_product
from matflow.sources.plant import PlantTables


def _build_material_lines(plant: PlantTables) -> DataFrame:
    return orders.order_materials(
        plant.movements,
        orders.materialize_family_usage(trace_consumption(plant.movements)),
    )


def _build_recipes(plant: PlantTables) -> DataFrame:
    return recipes.build_order_recipes(plant.movements)


def order_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumption per family order and material, with family materials flagged."""
    return decimals_to_doubles(_build_material_lines(PlantTables(spark, data_dir)))


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each family order: materials, cost, family and total quantity, and pre-packing status."""
    plant = PlantTables(spark, data_dir)
    return decimals_to_doubles(
        orders.order_summary(_build_material_lines(plant), plant.notifications)
    )


def net_order_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumption per order and material, net of reversals."""
    return decimals_to_doubles(
        orders.compute_net_consumption(PlantTables(spark, data_dir).movements)
    )


def order_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family order's recipe: the set of materials it actually consumed."""
    return _build_recipes(PlantTables(spark, data_dir)).select("order_id", "recipe")


def recipe_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the family orders that used each exact combination of materials."""
    return recipes.recipe_frequency(_build_recipes(PlantTables(spark, data_dir)))


def product_recipe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect recipe changes between consecutive family orders for the same product."""
    plant = PlantTables(spark, data_dir)
    return recipes.detect_recipe_changes(
        _build_recipes(plant), get_latest_order_product(plant.notifications)
    )


def similar_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate recipes, which exact matching counts separately."""
    return recipes.find_similar_recipes(_build_recipes(PlantTables(spark, data_dir)))


def frequent_material_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four materials with at least 1% support among family orders."""
    return baskets.frequent_sets(_build_recipes(PlantTables(spark, data_dir)))


def material_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of materials that are consumed together, with their lift."""
    return baskets.compute_material_affinity(PlantTables(spark, data_dir).movements)


def order_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly lead times, in days from first consumption to pre-packing, for family and non-family orders."""
    plant = PlantTables(spark, data_dir)
    milestones_df = timing.order_milestones(plant.movements, plant.notifications)
    return timing.compute_lead_time_stats(milestones_df, trace_origin(plant.movements))


def pending_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count of orders that had started consuming but not yet reached pre-packing."""
    plant = PlantTables(spark, data_dir)
    return timing.backlog(timing.order_milestones(plant.movements, plant.notifications))


def stage_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order transitions between production stages, their durations, and the stages where orders stop."""
    plant = PlantTables(spark, data_dir)
    return timing.stage_flow(plant.raw_notifications, trace_origin(plant.movements))
