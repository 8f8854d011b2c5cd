"""Data quality checks on the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matflow.functions.aggregates import decimals_to_doubles
from matflow.operators import quality
from matflow.plans import preparation
from matflow.queries import create_scratch_table_folder
from matflow.sources.plant import PlantTables


def validate_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine movements that reports would silently drop or undercount, and return them with the reasons."""
    target = create_scratch_table_folder(spark, "validated")
    preparation.validate_movements(PlantTables(spark, data_dir).raw_movements, target)
    return target.read(preparation.QUARANTINE)


def dedupe_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the snapshot to one row per material document line."""
    raw_df = PlantTables(spark, data_dir).raw_movements
    return preparation.store_document_lines(
        raw_df, create_scratch_table_folder(spark, "document-lines")
    )


def source_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find broken or ambiguous references between movements, notifications, headers and layers."""
    plant = PlantTables(spark, data_dir)
    return quality.audit_referential_integrity(
        plant.movements, plant.notifications, plant.headers, plant.layers
    )


def unit_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find goods issues whose unit cost is more than five times, or less than one fifth of, the typical unit cost."""
    return decimals_to_doubles(
        quality.find_unit_cost_outliers(PlantTables(spark, data_dir).movements)
    )
