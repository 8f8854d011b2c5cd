"""Queries that identify family movements and trace lot lineage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matflow.functions.aggregates import decimals_to_doubles
from matflow.operators import genealogy, lineage
from matflow.operators.lineage import TRACE_COLUMNS
from matflow.sources.plant import PlantTables
from matflow.spec import DEFAULT_FAMILY, FamilySpec

# Interlayer film families that the plant tracks together.
FILM_FAMILIES = ("y3", "pvb", "modmed")


def trace_origin(
    spark: SparkSession, data_dir: str, spec: FamilySpec = DEFAULT_FAMILY
) -> DataFrame:
    """Return production consumption of the family under any description, based on origin warehouse records."""
    family_df = lineage.trace_origin(PlantTables(spark, data_dir).movements, spec)
    return decimals_to_doubles(
        family_df.select(*TRACE_COLUMNS, "is_direct", "is_inherited", "lineage")
    )


def trace_consumption(
    spark: SparkSession, data_dir: str, spec: FamilySpec = DEFAULT_FAMILY
) -> DataFrame:
    """Return production consumption booked as the family, plus carrier consumption from the same lots."""
    family_df = lineage.trace_consumption(PlantTables(spark, data_dir).movements, spec)
    return decimals_to_doubles(
        family_df.select(*TRACE_COLUMNS, "is_direct", "is_inherited")
    )


def trace_any(
    spark: SparkSession, data_dir: str, spec: FamilySpec = DEFAULT_FAMILY
) -> DataFrame:
    """Return the full movement history of every lot whose description ever matched the family."""
    history_df = lineage.trace_full_history(
        PlantTables(spark, data_dir).movements, spec
    )
    return decimals_to_doubles(history_df.select(*TRACE_COLUMNS, "is_direct"))


def lineage_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per material, where the three rules for tracing family movements disagree."""
    return decimals_to_doubles(
        lineage.compare_trace_rules(PlantTables(spark, data_dir).movements)
    )


def multi_family_trace(
    spark: SparkSession, data_dir: str, families: Sequence[str] = FILM_FAMILIES
) -> DataFrame:
    """Return monthly consumption per family, split by whether it was booked under its own name or another."""
    return decimals_to_doubles(
        lineage.trace_families(PlantTables(spark, data_dir).movements, families)
    )


def lot_rebooking_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find materials consumed under a code that differs from their lot's code in the origin warehouse."""
    return decimals_to_doubles(
        lineage.build_rebooking_matrix(PlantTables(spark, data_dir).movements)
    )


def lot_genealogy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ancestors of each lot: the transitive closure of lot-to-lot transfers."""
    return genealogy.lot_genealogy(PlantTables(spark, data_dir).movements)


def trace_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return family consumption that the origin rule misses because the material was transferred to new lots."""
    return decimals_to_doubles(
        genealogy.trace_transfers(PlantTables(spark, data_dir).movements)
    )


def family_lot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of family lots linked by shared orders, to scope a quality investigation."""
    return genealogy.cluster_lots(
        lineage.trace_origin(PlantTables(spark, data_dir).movements)
    )
