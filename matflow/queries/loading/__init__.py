"""Queries that extract, clean and update stored tables. Each reads back and returns the table it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matflow.functions.aggregates import decimals_to_doubles
from matflow.operators import versions
from matflow.operators.cleaning import CLEANED_COLUMNS
from matflow.plans import extract, incremental, preparation
from matflow.queries import create_scratch_table_folder
from matflow.sources.plant import (
    BOM_LAYERS,
    MOVEMENTS,
    NOTIFICATIONS,
    PRODUCT_HEADERS,
    PlantTables,
)


def extract_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full movements table to a Parquet snapshot with a manifest."""
    target = create_scratch_table_folder(spark, "snapshots")
    extract.extract_movements(PlantTables(spark, data_dir).source(MOVEMENTS), target)
    return target.read(MOVEMENTS)


def extract_movements_resumable(
    spark: SparkSession, data_dir: str, num_chunks: int = 3, chunks_per_attempt: int = 2
) -> DataFrame:
    """Extract the movements table in chunks, stopping and resuming the run until it completes."""
    source = PlantTables(spark, data_dir).source(MOVEMENTS)
    target = create_scratch_table_folder(spark, "snapshots")
    manifest = None
    while manifest is None:
        manifest = extract.extract_movements_in_chunks(
            source, target, "first", num_chunks, chunks_per_attempt
        )
    return target.read(MOVEMENTS)


def extract_prepack_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract pre-packing notifications, with normalized order IDs, to a snapshot with a manifest."""
    target = create_scratch_table_folder(spark, "snapshots")
    extract.extract_notifications(
        PlantTables(spark, data_dir).source(NOTIFICATIONS), target
    )
    return target.read(NOTIFICATIONS)


def extract_family_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the headers and layers of family products to two snapshots and return their union."""
    target = create_scratch_table_folder(spark, "catalogue")
    extract.extract_family_catalogue(PlantTables(spark, data_dir), target)
    headers_df, layers_df = (
        target.read(table).select(F.lit(table).alias("source_table"), "*")
        for table in (PRODUCT_HEADERS, BOM_LAYERS)
    )
    return headers_df.unionByName(
        layers_df.drop("tipo_posicion"), allowMissingColumns=True
    )


def clean_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the movements' order IDs, signed numeric strings and compact dates into typed values."""
    raw_df = PlantTables(spark, data_dir).raw_movements
    cleaned_df = preparation.store_clean_movements(
        raw_df, create_scratch_table_folder(spark, "cleaned")
    )
    return decimals_to_doubles(cleaned_df.select(*CLEANED_COLUMNS))


def upsert_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot into a table keyed by ID, then upsert the update batches."""
    plant = PlantTables(spark, data_dir)
    target = create_scratch_table_folder(spark, "keyed")
    with target.update() as txn:
        incremental.load_movements(txn, plant.raw_movements)
    with target.update() as txn:
        incremental.merge_movements(txn, plant.raw_updates)
    return target.read(MOVEMENTS)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movements that the update batches insert or modify, with their deltas."""
    plant = PlantTables(spark, data_dir)
    return decimals_to_doubles(
        versions.snapshot_changes(plant.raw_movements, plant.raw_updates)
    )


def lot_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the lot summary, then incrementally refresh the lots affected by the update batches."""
    plant = PlantTables(spark, data_dir)
    target = create_scratch_table_folder(spark, "lot-summary")
    with target.update() as txn:
        incremental.load_lot_summary(txn, plant.raw_movements)
    with target.update() as txn:
        incremental.merge_lot_summary(txn, plant.raw_updates)
    return decimals_to_doubles(target.read(incremental.LOT_SUMMARY))
