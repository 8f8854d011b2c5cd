"""Prediction, clustering and inference queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matflow.models import (
    composition,
    family_quantity,
    forecast,
    misbooked_lots,
    prepack_days,
)
from matflow.models.recipe_families import cluster_recipes
from matflow.operators.as_built import build_as_built_layers
from matflow.operators.recipes import build_order_recipes
from matflow.operators.status import get_latest_order_product
from matflow.queries import create_scratch_table_folder
from matflow.sources.plant import PlantTables


def _load_prediction_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    plant = PlantTables(spark, data_dir)
    return plant.movements, get_latest_order_product(plant.notifications), plant.layers


def recipe_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster family orders into eight recipe families by the materials they consumed."""
    recipes_df = build_order_recipes(PlantTables(spark, data_dir).movements)
    return cluster_recipes(
        recipes_df, create_scratch_table_folder(spark, "recipe-families")
    )


def predict_order_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the layer composition of recent and pending family orders from their consumption."""
    target = create_scratch_table_folder(spark, "composition")
    return composition.predict_composition(
        *_load_prediction_inputs(spark, data_dir), target
    ).rows


def expected_family_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and booked quantity of family material for each recent order."""
    target = create_scratch_table_folder(spark, "family-quantity")
    return family_quantity.predict_family_quantity(
        *_load_prediction_inputs(spark, data_dir), target
    ).rows


def predict_prepack_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the days from first consumption to pre-packing for recent orders, including pending ones."""
    plant = PlantTables(spark, data_dir)
    target = create_scratch_table_folder(spark, "prepack-days")
    return prepack_days.predict_prepack_days(
        plant.movements, plant.notifications, target
    ).rows


def forecast_material_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of consumption per regularly used material, with actual and prior-year values."""
    movements_df = PlantTables(spark, data_dir).movements
    return forecast.forecast_consumption(
        movements_df, create_scratch_table_folder(spark, "forecast")
    ).rows


def misbooked_lot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score lots with no origin record by how likely they are to be family material booked under another name."""
    target = create_scratch_table_folder(spark, "misbooked-lots")
    return misbooked_lots.score_lots(
        *_load_prediction_inputs(spark, data_dir), target
    ).rows


def as_built_layer_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order's consumed lots to the layer positions of its product."""
    return build_as_built_layers(*_load_prediction_inputs(spark, data_dir))
