"""Queries that write, read back and export complete reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matflow.functions.aggregates import decimals_to_doubles
from matflow.plans import reports
from matflow.plans.refresh import Refresh
from matflow.queries import products, create_scratch_table_folder
from matflow.session import new_scratch_path
from matflow.sources.csv_export import overwrite_with_csv
from matflow.sources.plant import PlantTables

# The plant's most frequently searched compositions: two family layers, with or without one carrier layer.
DOUBLE_FAMILY_COMPOSITIONS = ("Y3x2+MODMEDx1", "Y3x2")


def lot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four lot report tables and return the run metrics."""
    return reports.lot_report(
        PlantTables(spark, data_dir), create_scratch_table_folder(spark, "lot-report")
    ).figures


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three order report tables and return the run metrics."""
    return reports.order_report(
        PlantTables(spark, data_dir), create_scratch_table_folder(spark, "order-report")
    ).figures


def bom_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five product report tables and the composition summary, and return the coverage metrics."""
    return reports.product_report(
        PlantTables(spark, data_dir),
        create_scratch_table_folder(spark, "product-report"),
    ).figures


def material_usage_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the usage report: actual versus planned sheet area for each completed order."""
    return decimals_to_doubles(
        reports.usage_report(
            PlantTables(spark, data_dir),
            create_scratch_table_folder(spark, "usage-report"),
        )
    )


def saved_composition_search(
    spark: SparkSession,
    data_dir: str,
    labels: Sequence[str] = DOUBLE_FAMILY_COMPOSITIONS,
) -> DataFrame:
    """Publish the composition table, then search it for products with the given labels."""
    report_folder = create_scratch_table_folder(spark, "product-report")
    report_folder.publish(
        reports.PRODUCT_COMPOSITIONS, products.product_compositions(spark, data_dir)
    )
    return reports.search_compositions(report_folder, labels)


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export family orders and their products to CSV for spreadsheet users, and read the result back."""
    with create_scratch_table_folder(spark, "export").update() as txn:
        return overwrite_with_csv(
            txn, reports.ORDER_PRODUCTS, products.order_products(spark, data_dir)
        )


def full_refresh_restartable(
    spark: SparkSession, data_dir: str, stop_after: str = "lot_report"
) -> DataFrame:
    """Run both extracts and the three reports, stopping and resuming once, and return the output row counts."""
    plant = PlantTables(spark, data_dir)
    target_path = new_scratch_path(spark, "refresh")
    Refresh(plant, target_path, "first").run(stop_after=stop_after)
    resumed_refresh = Refresh(plant, target_path, "first")
    resumed_refresh.run()
    return resumed_refresh.row_counts()
