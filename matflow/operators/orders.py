"""Consumption reports by production order. `family` is the output of a tracing rule in `lineage`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matflow.functions.aggregates import (
    group_by_non_null,
    sum_abs,
    concat_sorted,
    measure_columns,
    total,
)
from matflow.operators.joins import semi_join, lookup_join
from matflow.operators.status import with_status
from matflow.session import materialize
from matflow.spec import (
    DEFAULT_FAMILY,
    ISSUE_TYPES,
    REVERSAL_TYPES,
    FamilySpec,
    is_issue,
)

MATERIAL_LINE_KEYS = ("order_id", "material", "description", "unit")


def get_family_order_issues(
    movements: DataFrame, family: DataFrame, spec: FamilySpec = DEFAULT_FAMILY
) -> DataFrame:
    """Return all issues, from any warehouse, to the orders in `family`."""
    return semi_join(movements.where(spec.is_issue()), family, "order_id")


def materialize_family_usage(family: DataFrame) -> DataFrame:
    """Materialize the `family` columns that `order_materials` needs, so its two reads don't recompute the trace."""
    return materialize(
        family.select("order_id", "material", "is_direct", "is_inherited"), "family"
    )


def order_materials(
    movements: DataFrame, family: DataFrame, spec: FamilySpec = DEFAULT_FAMILY
) -> DataFrame:
    """Return one row per family order and consumed material.

    `is_family` flags family descriptions and every material code that inherited a family lot in any order.
    """
    material_lines = group_by_non_null(
        get_family_order_issues(movements, family, spec), *MATERIAL_LINE_KEYS
    ).agg(
        *measure_columns(
            "quantity", "amount", "n_lots", "n_movements", "first_date", "last_date"
        )
    )
    carriers = family.where("is_inherited").select("material").distinct()
    flagged_lines = lookup_join(
        material_lines, carriers.withColumn("is_family", F.lit(True)), "material"
    )
    return flagged_lines.withColumn(
        "is_family", F.coalesce("is_family", spec.names_family())
    )


def order_summary(materials: DataFrame, notifications: DataFrame) -> DataFrame:
    """Aggregate `order_materials` to one row per order, with its materials, cost, quantities and status."""
    is_family = F.col("is_family")
    description = F.col("description")
    orders = materials.groupBy("order_id").agg(
        F.min("first_date").alias("order_date"),
        F.count("*").alias("n_materials"),
        concat_sorted(F.when(is_family, description)).alias("family_materials"),
        concat_sorted(F.when(~is_family, description)).alias("other_materials"),
        total("amount").alias("amount"),
        sum_abs("quantity", is_family).alias("family_quantity"),
        total("quantity").alias("total_quantity"),
    )
    return with_status(orders, notifications, one_per_order=True)


def compute_net_consumption(movements: DataFrame) -> DataFrame:
    """Compute consumption per order and material net of reversals, which the gross reports do not subtract."""
    issues_and_reversals = movements.where(
        F.col("movement_type").isin(*ISSUE_TYPES, *REVERSAL_TYPES)
    )
    issued_quantity = sum_abs("quantity", is_issue())
    reversed_quantity = sum_abs("quantity", ~is_issue())
    return group_by_non_null(issues_and_reversals, "order_id", "material").agg(
        issued_quantity.alias("issued_quantity"),
        reversed_quantity.alias("reversed_quantity"),
        (issued_quantity - reversed_quantity).alias("net_quantity"),
        (sum_abs("amount", is_issue()) - sum_abs("amount", ~is_issue())).alias(
            "net_amount"
        ),
    )
