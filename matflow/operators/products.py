"""Join the family's orders to the products they made and to those products' bills of materials.

`family` is the output of `lineage.trace_origin`, and `latest_products` that of `status.get_latest_order_product`.
A product with several distinct headers yields one row per header; `quality.audit_referential_integrity`
reports such products.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matflow.functions.aggregates import (
    group_by_non_null,
    sum_abs,
    concat_sorted,
    sum_columns,
)
from matflow.operators.joins import lookup_join
from matflow.operators.layers import (
    summarize_bom,
    layer_composition,
    count_planned_family_layers,
)
from matflow.operators.status import has_product, with_product
from matflow.session import materialize
from matflow.spec import DEFAULT_FAMILY, FamilySpec, has_real_order


def _aggregate_family_usage(family: DataFrame, *keys: str) -> DataFrame:
    grouped = family.where(F.col("order_id").isNotNull()).groupBy(*keys)
    return grouped.agg(
        F.min("entry_date").alias("order_date"),
        F.count("*").alias("family_rows"),
        sum_abs("quantity").alias("family_quantity"),
        sum_abs("amount").alias("amount"),
    )


def aggregate_order_consumption(family: DataFrame) -> DataFrame:
    """Aggregate each order's family consumption and list its lots.

    Pre-aggregating by order and lot spreads the skewed pseudo-order across the cluster. The `lots` list is
    only computed if it is used downstream; `n_lots` does not depend on it.
    """
    by_order = _aggregate_family_usage(family, "order_id", "lot").groupBy("order_id")
    return by_order.agg(
        F.min("order_date").alias("order_date"),
        *sum_columns("family_rows", "family_quantity", "amount"),
        concat_sorted("lot").alias("lots"),
        F.count("lot").alias("n_lots"),
    )


def order_products(
    family: DataFrame, latest_products: DataFrame, headers: DataFrame
) -> DataFrame:
    """Join each family order's consumption and lots to its status, product and product header."""
    orders = with_product(
        aggregate_order_consumption(family), latest_products, one_per_order=True
    )
    return lookup_join(orders, headers, "product").select(
        "order_id",
        "lots",
        "product",
        "product_text",
        "formula_id",
        "status",
        "order_date",
        "family_quantity",
        "amount",
        "n_lots",
    )


def get_family_products(family: DataFrame, latest_products: DataFrame) -> DataFrame:
    """Return the distinct products made by the family's orders."""
    order_ids = family.select("order_id").distinct()
    return (
        latest_products.where(has_product())
        .join(order_ids, "order_id", "left_semi")
        .select("product")
        .distinct()
    )


def filter_by_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Filter headers or layers to `products`, which must be distinct but can be of any size."""
    return lookup_join(df, products, "product", "inner")


def with_product_headers(df: DataFrame, headers: DataFrame) -> DataFrame:
    """Add `product_text` and `formula_id` after `product`; both are null if the product has no header."""
    other_columns = [name for name in df.columns if name != "product"]
    return lookup_join(df, headers, "product").select(
        "product", "product_text", "formula_id", *other_columns
    )


def order_bom(orders: DataFrame, layers: DataFrame) -> DataFrame:
    """Join each row of `order_products` to the summarised bill of materials of its product."""
    consumption = orders.select(
        "order_id", "product", "formula_id", "status", "order_date", "family_quantity"
    )
    return lookup_join(consumption, summarize_bom(layers), "product")


def product_compositions(
    layers: DataFrame, headers: DataFrame, spec: FamilySpec = DEFAULT_FAMILY
) -> DataFrame:
    """Return the layer composition, name and formula of each product in `layers`."""
    return with_product_headers(layer_composition(layers, spec), headers)


def order_compositions(orders: DataFrame, compositions: DataFrame) -> DataFrame:
    """Left join `order_products` to `product_compositions`, keeping orders without a composition."""
    composition_lookup = compositions.select(
        "product", "composition", "n_family", "n_carrier"
    )
    return lookup_join(orders, composition_lookup, "product").select(
        "order_id",
        "product",
        "product_text",
        "composition",
        "n_family",
        "n_carrier",
        "status",
        "order_date",
        "family_quantity",
        "amount",
        "lots",
        "n_lots",
    )


def label_orders_by_composition(
    family: DataFrame,
    latest_products: DataFrame,
    layers: DataFrame,
    spec: FamilySpec = DEFAULT_FAMILY,
) -> DataFrame:
    """Return one `order_id, order_date, product, composition` row per family order; the last two are nullable."""
    orders = _aggregate_family_usage(family, "order_id").select(
        "order_id", "order_date"
    )
    orders_with_product = orders.join(
        latest_products.select("order_id", "product"), "order_id", "left"
    )
    return lookup_join(
        orders_with_product,
        layer_composition(layers, spec).select("product", "composition"),
        "product",
    )


def summarize_compositions(orders: DataFrame) -> DataFrame:
    """Return the product count, order count and date range of each composition.

    `orders` is the output of `label_orders_by_composition` or `order_compositions`.
    """
    return group_by_non_null(orders, "composition").agg(
        F.count_distinct("product").alias("n_products"),
        F.count_distinct("order_id").alias("n_orders"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def composition_frequency(compositions: DataFrame) -> DataFrame:
    """Count the rows of `product_compositions` per composition label, and add the grand totals to each row."""
    label_counts = materialize(
        compositions.groupBy("composition").agg(F.count("*").alias("n_rows")), "labels"
    )
    totals = label_counts.agg(
        F.struct(
            F.sum("n_rows").alias("total_rows"), F.count("*").alias("n_compositions")
        )
    )
    return label_counts.withColumn("totals", totals.scalar()).select(
        "composition", "n_rows", "totals.*"
    )


def filter_compositions(compositions: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the rows of `product_compositions` that exactly match one of `labels`, sorted by label."""
    return (
        compositions.where(F.col("composition").isin(*labels))
        .drop("n_between", "n_other", "classes")
        .orderBy("composition", "product")
    )


def compare_planned_to_actual(
    family: DataFrame,
    latest_products: DataFrame,
    layers: DataFrame,
    spec: FamilySpec = DEFAULT_FAMILY,
) -> DataFrame:
    """Classify each pre-packed order with planned or actual family consumption.

    The `verdict` is 'AS_PLANNED' if it has both, 'MISSING' if consumption was only planned, and
    'UNPLANNED' if it appears only in the movements. Orders whose product has no layers are excluded.
    """
    order_usage = latest_products.where(has_real_order()).join(
        _aggregate_family_usage(family, "order_id"), "order_id", "left"
    )
    is_planned = F.col("planned_layers") > 0
    is_used = F.col("family_rows").isNotNull()
    verdict = (
        F.when(is_planned & is_used, "AS_PLANNED")
        .when(is_planned, "MISSING")
        .otherwise("UNPLANNED")
    )
    return (
        lookup_join(
            order_usage, count_planned_family_layers(layers, spec), "product", "inner"
        )
        .where(is_planned | is_used)
        .select(
            "order_id",
            "product",
            "planned_layers",
            F.coalesce("family_rows", F.lit(0)).alias("family_rows"),
            F.coalesce("family_quantity", F.lit(0)).alias("family_quantity"),
            verdict.alias("verdict"),
        )
    )
