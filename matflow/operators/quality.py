"""Data quality checks for source rows that would silently distort reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matflow import schemas
from matflow.operators.cleaning import parsed_movement_columns
from matflow.operators.joins import lookup_join
from matflow.operators.ranking import exact_median
from matflow.operators.status import has_product
from matflow.session import materialize
from matflow.spec import has_real_order, is_issue

CHECKS = ("missing_id", "bad_date", "bad_quantity", "bad_amount", "missing_key")

# Source columns that reports group or filter by; a null in any of them drops the row from some report.
_KEY_COLUMNS = (
    "material",
    "texto_mate",
    "almacen",
    "lote",
    "orden",
    "clase_mov",
    "unidad",
)

_PRICE_GROUP_KEYS = ("material", "unit", "currency", "year")

# Keeps floating-point error in the division from flagging a cost that is exactly at the threshold.
_DIVISION_TOLERANCE = 1 + 2e-15


def _label_true_conditions(conditions: dict[str, Column]) -> list[Column]:
    return [F.when(condition, name) for name, condition in conditions.items()]


def check_movements(raw_movements: DataFrame) -> DataFrame:
    """Add `reasons`: the comma-separated `CHECKS` that a raw movement fails, or an empty string if it passes."""
    schemas.require_columns(raw_movements, schemas.MOVEMENTS, "The movement table")
    parsed_columns = parsed_movement_columns()
    failure_conditions = (
        F.col("id").isNull(),
        parsed_columns["entry_date"].isNull(),
        parsed_columns["quantity"].isNull(),
        parsed_columns["amount"].isNull(),
        F.greatest(*[F.col(name).isNull() for name in _KEY_COLUMNS]),
    )
    return raw_movements.withColumn(
        "reasons",
        F.concat_ws(
            ",", *_label_true_conditions(dict(zip(CHECKS, failure_conditions)))
        ),
    )


def count_failures_per_check(checked_df: DataFrame) -> DataFrame:
    """Count the failures in the output of `check_movements`, returning one row with a column per check."""
    return checked_df.agg(
        *[
            F.count_if(F.find_in_set(F.lit(name), "reasons") > 0).alias(name)
            for name in CHECKS
        ]
    )


def audit_referential_integrity(
    movements: DataFrame,
    notifications: DataFrame,
    headers: DataFrame,
    layers: DataFrame,
) -> DataFrame:
    """Return `problem, subject` for each notified order or product that makes report joins drop or duplicate rows."""

    def find_violations(
        df: DataFrame, subject_column: str, **conditions: Column
    ) -> DataFrame:
        violation = F.explode(F.array(_label_true_conditions(conditions))).alias(
            "problem"
        )
        return df.select(violation, F.col(subject_column).alias("subject")).where(
            F.col("problem").isNotNull()
        )

    def count_by_key(df: DataFrame, key: str, count_column: str) -> DataFrame:
        return df.groupBy(key).agg(F.count("*").alias(count_column))

    order_notifications = notifications.where(has_real_order())
    orders = (
        order_notifications.groupBy("order_id")
        .agg(
            F.count_distinct(F.when(has_product(), F.col("product"))).alias(
                "n_products"
            )
        )
        .join(count_by_key(movements, "order_id", "n_movements"), "order_id", "left")
    )
    products = (
        order_notifications.where(has_product())
        .select("product")
        .distinct()
        .join(count_by_key(headers, "product", "n_headers"), "product", "left")
        .join(count_by_key(layers, "product", "n_layers"), "product", "left")
    )
    order_violations = find_violations(
        orders,
        "order_id",
        order_without_movements=F.col("n_movements").isNull(),
        order_many_products=F.col("n_products") > 1,
    )
    product_violations = find_violations(
        products,
        "product",
        product_without_header=F.col("n_headers").isNull(),
        product_many_headers=F.col("n_headers") > 1,
        product_without_layers=F.col("n_layers").isNull(),
    )
    return order_violations.union(product_violations)


def find_unit_cost_outliers(movements: DataFrame, factor: float = 5) -> DataFrame:
    """Return issues whose unit cost is more than `factor` times above or below the median.

    The median is exact and is computed per material, unit, currency and year.
    """
    unit_cost = F.col("unit_cost")
    median_cost = F.col("median_cost")
    issues = movements.where(is_issue()).withColumnRenamed("moneda", "currency")
    unit_cost_expr = F.abs(
        F.try_divide(F.col("amount").cast("double"), F.col("quantity").cast("double"))
    )
    output_columns = (
        "movement_id",
        *_PRICE_GROUP_KEYS,
        "order_id",
        "lot",
        "quantity",
        "amount",
    )
    costs = issues.select(*output_columns, unit_cost_expr.alias("unit_cost"))
    # Materialize so that the source strings are parsed once rather than in each of the three passes below.
    valid_costs = materialize(costs, "unit-costs").dropna(
        subset=[*_PRICE_GROUP_KEYS, "unit_cost"]
    )
    medians = exact_median(
        valid_costs, _PRICE_GROUP_KEYS, "unit_cost"
    ).withColumnRenamed("median", "median_cost")
    max_ratio = factor * _DIVISION_TOLERANCE
    return lookup_join(valid_costs, medians, _PRICE_GROUP_KEYS, "inner").where(
        (unit_cost > max_ratio * median_cost) | (max_ratio * unit_cost < median_cost)
    )
