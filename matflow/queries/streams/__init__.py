"""Queries that replay historical tables through the streaming jobs in micro-batches and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matflow.functions.aggregates import decimals_to_doubles
from matflow.operators.cleaning import CLEANED_COLUMNS
from matflow.plans.incremental import load_movements
from matflow.queries import create_scratch_table_folder
from matflow.session import new_scratch_path
from matflow.sources.plant import (
    MOVEMENT_UPDATES,
    MOVEMENTS,
    NOTIFICATIONS,
    SCHEMAS,
    PlantTables,
)
from matflow.streaming import lots, movements, orders
from matflow.streaming.arrivals import replay

DEFAULT_BATCHES = 3


def _replay_table(plant: PlantTables, table: str, num_batches: int) -> DataFrame:
    return replay(plant.spark, plant.source(table), SCHEMAS[table], num_batches)


def stream_clean_movements(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Clean movements and append them to the typed movements table as files arrive."""
    plant = PlantTables(spark, data_dir)
    output_path = new_scratch_path(spark, "cleaned")
    movements.append_clean_movements(
        _replay_table(plant, MOVEMENTS, num_batches), output_path
    ).awaitTermination()
    return decimals_to_doubles(
        spark.read.schema(plant.movements.schema)
        .parquet(output_path)
        .select(*CLEANED_COLUMNS)
    )


def stream_upsert_movements(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Load the snapshot into a table keyed by ID, then upsert new and corrected movements as they arrive."""
    plant = PlantTables(spark, data_dir)
    target = create_scratch_table_folder(spark, "keyed")
    with target.update() as txn:
        load_movements(txn, plant.raw_movements)
    movements.merge_update_stream(
        _replay_table(plant, MOVEMENT_UPDATES, num_batches), target
    ).awaitTermination()
    return target.read(MOVEMENTS)


def stream_daily_consumption(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Incrementally maintain daily consumption per material, including late-arriving movements."""
    plant = PlantTables(spark, data_dir)
    target = create_scratch_table_folder(spark, "daily")
    movements.maintain_daily_consumption(
        _replay_table(plant, MOVEMENTS, num_batches), target
    ).awaitTermination()
    return decimals_to_doubles(target.read(movements.DAILY_CONSUMPTION))


def stream_family_trace(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Incrementally trace family consumption, even when a lot's origin row arrives after its consumption."""
    plant = PlantTables(spark, data_dir)
    target = create_scratch_table_folder(spark, "trace")
    lots.maintain_family_trace(
        _replay_table(plant, MOVEMENTS, num_batches), target
    ).awaitTermination()
    return decimals_to_doubles(target.read(lots.FAMILY_MOVEMENTS))


def stream_lot_usage_spells(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Incrementally maintain each lot's intervals of continuous usage."""
    plant = PlantTables(spark, data_dir)
    target = create_scratch_table_folder(spark, "spells")
    lots.maintain_usage_intervals(
        _replay_table(plant, MOVEMENTS, num_batches), target
    ).awaitTermination()
    return decimals_to_doubles(target.read(lots.USAGE_INTERVALS))


def stream_order_status(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Maintain each order's consumption, status and product from the movement and notification streams."""
    plant = PlantTables(spark, data_dir)
    target = create_scratch_table_folder(spark, "board")
    streams = _replay_table(plant, MOVEMENTS, num_batches), _replay_table(
        plant, NOTIFICATIONS, num_batches
    )
    orders.maintain_order_board(*streams, target).awaitTermination()
    return decimals_to_doubles(orders.order_board(target))
