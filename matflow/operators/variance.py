"""Variance between actual and planned sheet area, used to detect waste and missing postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matflow.functions.aggregates import group_by_non_null, sum_abs, sum_columns, total
from matflow.operators.joins import many_to_many_join, lookup_join
from matflow.session import run_concurrently, materialize, estimate_num_partitions
from matflow.spec import (
    AREA_UNIT,
    ISSUE_TYPES,
    RECEIPT_TYPE,
    REVERSAL_TYPES,
    has_real_order,
    is_issue,
)

SHEET_KIND_COLUMNS = ("layer_type", "thickness")


def get_material_kinds(material_master: DataFrame) -> DataFrame:
    """Return `material, layer_type, thickness` from the raw material master, taking the minimum kind on conflict."""
    sheets = material_master.select(
        F.col("material").cast("string"),
        F.col("tipo").alias("layer_type"),
        F.col("espesor").alias("thickness"),
    )
    valid_sheets = sheets.where(
        F.col("layer_type").isNotNull() & F.col("thickness").isNotNull()
    )
    return (
        group_by_non_null(valid_sheets, "material")
        .agg(F.min(F.struct(*SHEET_KIND_COLUMNS)).alias("kind"))
        .select("material", "kind.*")
    )


def usage_variance(
    movements: DataFrame,
    latest_products: DataFrame,
    layers: DataFrame,
    material_kinds: DataFrame,
) -> DataFrame:
    """Compare planned and consumed area for each finished order and sheet kind.

    `pieces` is the quantity the order received of its own product, and planned area is `pieces` times the
    product's layer area. Consumption is in square metres, net of reversals. Orders with no pieces, or whose
    product has no layers, are excluded. `usage_ratio` is consumed / planned, or null if nothing was planned.
    """
    receipts = movements.where(
        (F.col("movement_type") == RECEIPT_TYPE) & has_real_order()
    )
    pieces = receipts.groupBy("order_id", F.col("material").alias("product")).agg(
        total("quantity").alias("pieces")
    )
    finished_orders = pieces.where(F.col("pieces") > 0).join(
        latest_products.select("order_id", "product"), ["order_id", "product"]
    )
    area_per_piece = layers.groupBy("product", *SHEET_KIND_COLUMNS).agg(
        total("quantity").alias("area")
    )
    orders, area_per_piece = run_concurrently(
        movements.sparkSession,
        lambda: materialize(
            lookup_join(
                finished_orders, layers.select("product").distinct(), "product", "inner"
            ),
            "orders",
        ),
        lambda: materialize(
            area_per_piece.dropna(subset=list(SHEET_KIND_COLUMNS)), "stacks"
        ),
    )
    order_columns = ("order_id", "product", "pieces")
    planned = many_to_many_join(orders, area_per_piece, "product").select(
        *order_columns,
        *SHEET_KIND_COLUMNS,
        (F.col("pieces") * F.col("area")).alias("planned_quantity"),
    )

    postings = movements.where(
        F.col("movement_type").isin(*ISSUE_TYPES, *REVERSAL_TYPES)
        & (F.col("unit") == AREA_UNIT)
        & has_real_order()
    )
    net_quantity = sum_abs("quantity", is_issue()) - sum_abs("quantity", ~is_issue())
    grouped_postings = lookup_join(
        postings, material_kinds, "material", "inner"
    ).groupBy("order_id", *SHEET_KIND_COLUMNS)
    actual = lookup_join(
        grouped_postings.agg(net_quantity.alias("actual_quantity")),
        orders,
        "order_id",
        "inner",
    )
    # Each side has one row per order and kind, so map-side aggregation would only take memory from the joins.
    n_kinds, n_products = area_per_piece.agg(
        F.count("*"), F.approx_count_distinct("product")
    ).first()
    estimated_rows = 2 * orders.count() * max(n_kinds, 1) // max(n_products, 1)
    return (
        planned.unionByName(actual, allowMissingColumns=True)
        .repartition(
            estimate_num_partitions(movements.sparkSession, estimated_rows),
            "order_id",
            *SHEET_KIND_COLUMNS,
        )
        .groupBy("order_id", "product", *SHEET_KIND_COLUMNS, "pieces")
        .agg(*sum_columns("planned_quantity", "actual_quantity"))
        .withColumn("usage_ratio", F.try_divide("actual_quantity", "planned_quantity"))
    )
