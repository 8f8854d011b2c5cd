"""Aggregation helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Delimiters for lists in report cells and for recipe components.
LIST_SEPARATOR = " | "
RECIPE_SEPARATOR = " + "


def group_by_non_null(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys`, excluding rows with a null in any key. All reports follow this convention."""
    return df.dropna(subset=list(keys)).groupBy(*keys)


def total(column: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    # Coalesce the input too: sum evaluates a nullable argument twice, and it is often a costly parsing expression.
    return F.coalesce(F.sum(F.coalesce(column, F.lit(0))), F.lit(0))


def sum_abs(column: str, where: Column | None = None) -> Column:
    """Return the sum of absolute values, optionally filtered by `where`, or 0 if there are no non-null values."""
    return total(F.abs(column) if where is None else F.when(where, F.abs(column)))


_MEASURES = {
    "n_rows": lambda: F.count("*"),
    "n_movements": lambda: F.count("movement_id"),
    "quantity": lambda: sum_abs("quantity"),
    "amount": lambda: sum_abs("amount"),
    "n_orders": lambda: F.count_distinct("order_id"),
    "n_lots": lambda: F.count_distinct("lot"),
    "first_date": lambda: F.min("entry_date"),
    "last_date": lambda: F.max("entry_date"),
}


def measure_columns(*names: str) -> list[Column]:
    """Return the named standard measures over cleaned movements, so that all reports share the same definitions."""
    return [_MEASURES[name]().alias(name) for name in names]


def sum_columns(*names: str) -> list[Column]:
    """Sum each additive column, keeping its original name."""
    return [total(name).alias(name) for name in names]


def sorted_set(column: Column | str) -> Column:
    """Collect the distinct non-null values in ascending order. Strings sort by code point."""
    return F.sort_array(F.collect_set(column))


def concat_distinct(column: Column | str) -> Column:
    """Concatenate the sorted distinct non-null values into a delimited string, which is empty if there are none."""
    return F.array_join(sorted_set(column), LIST_SEPARATOR)


def concat_sorted(column: Column | str) -> Column:
    """Concatenate values like `concat_distinct`, but keep duplicates."""
    return F.array_join(F.sort_array(F.collect_list(column)), LIST_SEPARATOR)


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for presentation. Apply only after all aggregations and comparisons."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return (
        df.withColumns({name: F.col(name).cast("double") for name in decimal_columns})
        if decimal_columns
        else df
    )
