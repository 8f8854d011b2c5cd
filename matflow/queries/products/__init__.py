"""Queries on products, their layer stacks, and the family orders that produced them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matflow.functions.aggregates import decimals_to_doubles
from matflow.operators import layers, products, status
from matflow.operators.lineage import trace_origin
from matflow.session import materialize
from matflow.sources.plant import PlantTables


def _load_family_and_latest_products(plant: PlantTables) -> tuple[DataFrame, DataFrame]:
    return trace_origin(plant.movements), status.get_latest_order_product(
        plant.notifications
    )


def _build_order_products(plant: PlantTables) -> DataFrame:
    return products.order_products(
        *_load_family_and_latest_products(plant), plant.headers
    )


def _filter_to_family_products(df: DataFrame, plant: PlantTables) -> DataFrame:
    return products.filter_by_products(
        df, products.get_family_products(*_load_family_and_latest_products(plant))
    )


def latest_order_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's product from its latest pre-packing notification."""
    return status.get_latest_order_product(PlantTables(spark, data_dir).notifications)


def bom_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each product's bill of materials (BOM) in one row: layer types, classes, thicknesses and formulas."""
    return layers.summarize_bom(PlantTables(spark, data_dir).layers)


def layers_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's layers between its first polycarbonate sheet and the last glass sheet before it."""
    return layers.get_layers_between_sheets(PlantTables(spark, data_dir).layers)


def layer_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each product by the layers between its glass and polycarbonate sheets."""
    return layers.layer_composition(PlantTables(spark, data_dir).layers)


def order_family_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's family consumption and lots. Does not require the notification or product tables."""
    return decimals_to_doubles(
        products.aggregate_order_consumption(
            trace_origin(PlantTables(spark, data_dir).movements)
        )
    )


def order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family order's consumption and lots, joined with its product, formula and status."""
    return decimals_to_doubles(_build_order_products(PlantTables(spark, data_dir)))


def product_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layers and header of each product made by a family order."""
    plant = PlantTables(spark, data_dir)
    return products.with_product_headers(
        _filter_to_family_products(plant.layers, plant), plant.headers
    )


def order_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family order's actual consumption, joined with its product's BOM summary."""
    plant = PlantTables(spark, data_dir)
    return decimals_to_doubles(
        products.order_bom(_build_order_products(plant), plant.layers)
    )


def product_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layer composition, name and formula of each product made by a family order."""
    plant = PlantTables(spark, data_dir)
    return products.product_compositions(
        _filter_to_family_products(plant.layers, plant), plant.headers
    )


def order_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layer composition produced by each family order, with its date, consumption and lots."""
    plant = PlantTables(spark, data_dir)
    orders_df = materialize(_build_order_products(plant), "order-products")
    product_layers_df = products.filter_by_products(
        plant.layers, orders_df.select("product").distinct()
    )
    return decimals_to_doubles(
        products.order_compositions(
            orders_df, products.product_compositions(product_layers_df, plant.headers)
        )
    )


def composition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the orders, products and usage period of each layer composition."""
    plant = PlantTables(spark, data_dir)
    return products.summarize_compositions(
        products.label_orders_by_composition(
            *_load_family_and_latest_products(plant), plant.layers
        )
    )


def composition_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each layer composition among family products."""
    return products.composition_frequency(product_compositions(spark, data_dir))


def planned_vs_actual_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each order consumed family material if and only if its product's BOM requires it."""
    plant = PlantTables(spark, data_dir)
    return decimals_to_doubles(
        products.compare_planned_to_actual(
            *_load_family_and_latest_products(plant), plant.layers
        )
    )
