"""Traceability reports by lot, order and product, and the material usage report.

A report is a folder of sorted tables, using the plant's own table names. Its tables are published
atomically, so a rerun replaces the whole report and a failed run leaves the previous one intact.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matflow.operators import lineage, lots, orders, products, recipes, variance
from matflow.operators.status import get_latest_order_product, has_product
from matflow.session import run_concurrently, materialize
from matflow.sources.plant import MATERIAL_MASTER, PlantTables
from matflow.sources.table_folder import Transaction, TableFolder
from matflow.spec import DEFAULT_FAMILY, PENDING, PREPACKED, FamilySpec

log = logging.getLogger(__name__)

# Table names of the lot report.
LOT_SUMMARY = "lotes"
LOT_ORDERS = "lotes_ordenes"
COMPANIONS = "acompañantes"
FAMILY_MOVEMENTS = "movimientos"

# Table names of the order report.
ORDER_SUMMARY = "resumen_ordenes"
ORDER_MATERIALS = "detalle"
RECIPE_FREQUENCY = "recetas"

# Table names of the product report.
ORDER_PRODUCTS = "ordenes_zfer"
PRODUCT_BOM = "bom_por_zfer"
ORDER_BOM = "receta_orden"
PRODUCT_COMPOSITIONS = "composicion_sl_pc"
ORDER_COMPOSITIONS = "ordenes_composicion"
COMPOSITION_SUMMARY = "resumen_composicion"

USAGE_VARIANCE = "usage_variance"

N_HIGHLIGHTS = 10


@dataclass(frozen=True)
class Report:
    """Summary of a report run: a single row of metrics (`figures`) and the top-ranked rows (`highlights`)."""

    figures: DataFrame
    highlights: DataFrame


def lot_report(
    plant: PlantTables,
    target: TableFolder,
    spec: FamilySpec = DEFAULT_FAMILY,
    run_id: str | None = None,
) -> Report:
    """Trace the family's lots from the origin warehouse to the orders that consumed them.

    The highlights are the top companion materials by order count.
    """
    movements = plant.movements
    notifications = plant.notifications
    n_orders = F.col("n_orders")
    origin_lots = materialize(lineage.get_origin_lots(movements, spec), "seeds")
    with target.update() as txn:
        family = txn.replace(
            FAMILY_MOVEMENTS, lineage.trace_origin(movements, spec, origin_lots)
        )
        by_order_count = (n_orders.desc(), "material", "description")
        summary, lot_orders, companions = run_concurrently(
            plant.spark,
            lambda: _write_sorted_table(
                txn,
                LOT_SUMMARY,
                lots.lot_summary(family),
                n_orders.desc(),
                "lot",
                *by_order_count[1:],
            ),
            lambda: _write_sorted_table(
                txn,
                LOT_ORDERS,
                lots.lot_orders(family, notifications),
                "lot",
                "order_id",
            ),
            lambda: _write_sorted_table(
                txn,
                COMPANIONS,
                lots.companion_materials(movements, family, spec),
                *by_order_count,
            ),
        )
        txn.note("run_id", run_id)

    metrics = _cross_join_single_rows(
        _aggregate_metrics(origin_lots, seed_lots=F.count("*")),
        _aggregate_metrics(
            family,
            family_movements=F.count("*"),
            direct_movements=F.count_if("is_direct"),
            inherited_movements=F.count_if("is_inherited"),
            family_lots=F.count_distinct("lot"),
            family_orders=F.count_distinct("order_id"),
        ),
        _aggregate_metrics(summary, lot_summary_rows=F.count("*")),
        _aggregate_metrics(lot_orders, lot_order_rows=F.count("*")),
        _aggregate_metrics(companions, companion_rows=F.count("*")),
        _aggregate_metrics(
            summary,
            single_order_rows=F.count_if(n_orders == 1),
            over_ten_order_rows=F.count_if(n_orders > 10),
            max_orders=F.max(n_orders),
        ),
    )
    return _log_highlights(
        Report(metrics, companions.orderBy(*by_order_count).limit(N_HIGHLIGHTS))
    )


def order_report(
    plant: PlantTables,
    target: TableFolder,
    spec: FamilySpec = DEFAULT_FAMILY,
    run_id: str | None = None,
) -> Report:
    """Report all materials consumed by the family's orders, and the frequency of each recipe.

    The highlights are the most frequent recipes.
    """
    movements = plant.movements
    notifications = plant.notifications
    family = orders.materialize_family_usage(lineage.trace_consumption(movements, spec))
    by_order_count = (F.desc("n_orders"), "recipe")
    newest_first = (F.desc("order_date"), "order_id")
    with target.update() as txn:
        materials = orders.order_materials(movements, family, spec)
        detail = _write_sorted_table(
            txn, ORDER_MATERIALS, materials, *orders.MATERIAL_LINE_KEYS
        )
        recipe_counts = recipes.recipe_frequency(
            recipes.build_recipes(detail, "first_date")
        )
        summary, frequency = run_concurrently(
            plant.spark,
            lambda: _write_sorted_table(
                txn,
                ORDER_SUMMARY,
                orders.order_summary(detail, notifications),
                *newest_first,
            ),
            lambda: _write_sorted_table(
                txn, RECIPE_FREQUENCY, recipe_counts, *by_order_count
            ),
        )
        txn.note("run_id", run_id)

    metrics = _cross_join_single_rows(
        _aggregate_metrics(
            family,
            direct_orders=_count_orders_where(F.col("is_direct")),
            inherited_orders=_count_orders_where(F.col("is_inherited")),
            family_orders=F.count_distinct("order_id"),
        ),
        _aggregate_metrics(detail, detail_rows=F.count("*")),
        _aggregate_metrics(summary, summary_rows=F.count("*")),
        _aggregate_metrics(frequency, recipe_rows=F.count("*")),
    )
    return _log_highlights(
        Report(metrics, frequency.orderBy(*by_order_count).limit(N_HIGHLIGHTS))
    )


def product_report(
    plant: PlantTables,
    target: TableFolder,
    spec: FamilySpec = DEFAULT_FAMILY,
    run_id: str | None = None,
) -> Report:
    """Link the family's orders to products, bills of materials and layer compositions.

    The highlights are the composition summary, sorted by descending order count, which is also stored. Headers
    and layers are read from their sources only once, which matters when those are database tables.
    """

    def trace_family() -> tuple[DataFrame, DataFrame]:
        seed_lots = materialize(lineage.get_origin_lots(plant.movements, spec), "seeds")
        traced = lineage.trace_origin(plant.movements, spec, seed_lots)
        return seed_lots, materialize(
            traced.select("order_id", "lot", "entry_date", "quantity", "amount"),
            "family",
        )

    (origin_lots, family), latest_products, headers = run_concurrently(
        plant.spark,
        trace_family,
        lambda: materialize(
            get_latest_order_product(plant.notifications), "order-products"
        ),
        lambda: materialize(plant.headers, "headers"),
    )
    family_products = products.get_family_products(family, latest_products)
    by_order_count = (F.desc("n_orders"), "composition")
    with target.update() as txn:
        order_products, layers = run_concurrently(
            plant.spark,
            lambda: _write_sorted_table(
                txn,
                ORDER_PRODUCTS,
                products.order_products(family, latest_products, headers),
                "order_id",
            ),
            lambda: materialize(
                products.filter_by_products(plant.layers, family_products), "layers"
            ),
        )

        def write_compositions() -> None:
            by_product = products.product_compositions(layers, headers, spec)
            product_compositions = _write_sorted_table(
                txn, PRODUCT_COMPOSITIONS, by_product, "composition", "product"
            )
            by_order = products.order_compositions(order_products, product_compositions)
            order_compositions = _write_sorted_table(
                txn, ORDER_COMPOSITIONS, by_order, "composition", "order_id"
            )
            _write_sorted_table(
                txn,
                COMPOSITION_SUMMARY,
                products.summarize_compositions(order_compositions),
                *by_order_count,
            )

        run_concurrently(
            plant.spark,
            write_compositions,
            lambda: _write_sorted_table(
                txn,
                PRODUCT_BOM,
                products.with_product_headers(layers, headers),
                "product",
                "position",
            ),
            lambda: _write_sorted_table(
                txn, ORDER_BOM, products.order_bom(order_products, layers), "order_id"
            ),
        )
        txn.note("run_id", run_id)

    n_products = F.count_distinct(F.when(has_product(), F.col("product")))
    metrics = _cross_join_single_rows(
        _aggregate_metrics(origin_lots, seed_lots=F.count("*")),
        _aggregate_metrics(
            family,
            family_movements=F.count("*"),
            family_orders=F.count_distinct("order_id"),
        ),
        _aggregate_metrics(
            latest_products, notified_orders=F.count("*"), notified_products=n_products
        ),
        _aggregate_metrics(
            order_products,
            family_orders_notified=_count_orders_where(F.col("status") == PREPACKED),
            family_orders_pending=_count_orders_where(F.col("status") == PENDING),
            family_products=n_products,
        ),
        _aggregate_metrics(
            products.filter_by_products(headers, family_products),
            headers_with_formula=F.count("formula_id"),
        ),
        _aggregate_metrics(layers, layer_rows=F.count("*")),
        _aggregate_metrics(order_products, order_product_rows=F.count("*")),
        _aggregate_metrics(target.read(PRODUCT_BOM), product_bom_rows=F.count("*")),
        _aggregate_metrics(target.read(ORDER_BOM), order_bom_rows=F.count("*")),
        _aggregate_metrics(
            target.read(PRODUCT_COMPOSITIONS), product_composition_rows=F.count("*")
        ),
        _aggregate_metrics(
            target.read(ORDER_COMPOSITIONS), order_composition_rows=F.count("*")
        ),
        _aggregate_metrics(
            target.read(PRODUCT_COMPOSITIONS),
            n_compositions=F.count_distinct("composition"),
        ),
    )
    return _log_highlights(
        Report(metrics, target.read(COMPOSITION_SUMMARY).orderBy(*by_order_count))
    )


def usage_report(plant: PlantTables, target: TableFolder) -> DataFrame:
    """Write the actual versus planned sheet area for each finished order, and return the stored table."""
    latest_products = get_latest_order_product(plant.notifications)
    material_kinds = variance.get_material_kinds(plant.read(MATERIAL_MASTER))
    variance_df = variance.usage_variance(
        plant.movements, latest_products, plant.layers, material_kinds
    )
    with target.update() as txn:
        return _write_sorted_table(
            txn, USAGE_VARIANCE, variance_df, "order_id", *variance.SHEET_KIND_COLUMNS
        )


def search_compositions(report_folder: TableFolder, labels: Sequence[str]) -> DataFrame:
    """Find products by composition in a saved product report. Raises `MissingTableError` if there is no report."""
    return products.filter_compositions(
        report_folder.read(PRODUCT_COMPOSITIONS), labels
    )


def _write_sorted_table(
    txn: Transaction, name: str, df: DataFrame, *sort_keys: Column | str
) -> DataFrame:
    """Write a table that is globally sorted in file name order. String keys sort ascending, nulls last."""
    return txn.replace(
        name,
        df.orderBy(
            [
                F.asc_nulls_last(key) if isinstance(key, str) else key
                for key in sort_keys
            ]
        ),
    )


def _log_highlights(report: Report) -> Report:
    """Log the first `N_HIGHLIGHTS` highlights. The full ranking is stored in one of the report's tables."""
    for row in report.highlights.take(N_HIGHLIGHTS):
        log.info(
            "%s", ", ".join(f"{name}={value}" for name, value in row.asDict().items())
        )
    return report


def _count_orders_where(condition: Column) -> Column:
    return F.count_distinct(F.when(condition, F.col("order_id")))


def _aggregate_metrics(df: DataFrame, **aggregates: Column) -> DataFrame:
    return df.agg(*[expr.alias(name) for name, expr in aggregates.items()])


def _cross_join_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row with all of their columns."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        single_row_dfs,
    )
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])
