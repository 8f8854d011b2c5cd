"""Approximate queries with known error bounds, computed from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matflow.operators import sketches
from matflow.plans.preparation import store_usage_sketches
from matflow.queries import create_scratch_table_folder
from matflow.sources.plant import PlantTables


def approx_distinct_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and lots per material, by year and overall, from stored monthly sketches."""
    sketches_df = store_usage_sketches(
        PlantTables(spark, data_dir).movements,
        create_scratch_table_folder(spark, "sketches"),
    )
    return sketches.estimate_usage_by_year(sketches_df)


def approx_quantity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and tail percentiles of goods issue quantity per material and unit."""
    return sketches.estimate_quantity_percentiles(
        PlantTables(spark, data_dir).movements
    )


def approx_busiest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: materials, lots and orders that account for at least 0.2% of all goods issues."""
    return sketches.find_heavy_hitters(PlantTables(spark, data_dir).movements)
