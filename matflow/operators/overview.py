"""Standard reports over the full movement table: profile, comparisons, time series, pivot and cube."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matflow.functions.aggregates import (
    group_by_non_null,
    measure_columns,
    sorted_set,
    sum_columns,
)
from matflow.functions.parsing import parse_compact_date
from matflow.operators.explorer import DEFAULT_TOP, filter_movements, top_n_by_metrics
from matflow.operators.joins import lookup_join
from matflow.operators.ranking import with_running_total
from matflow.session import materialize_measured
from matflow.spec import DEFAULT_FAMILY, FamilySpec, is_issue

CUBE_DIMENSIONS = ("year", "warehouse", "movement_type", "material")
DAILY_KEYS = ("entry_date", "material", "movement_type")

# Pivots with more descriptions are split into multiple tables, as Spark is slow to plan much wider ones.
COLUMNS_PER_BLOCK = 1_000

_TOTAL_COLUMNS = ("n_movements", "quantity", "amount")


def profile_movements(raw_movements: DataFrame) -> DataFrame:
    """Return each source column's data type and null count, with the row count and entry date range."""
    entry_date = parse_compact_date(F.col("registrado_el"))
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(name)).alias("n_null"),
        )
        for name, data_type in raw_movements.dtypes
    ]
    profile = raw_movements.withColumn("entry_date", entry_date).agg(
        F.array(column_stats).alias("columns"),
        *measure_columns("first_date", "last_date"),
    )
    return profile.select(F.inline("columns"), "first_date", "last_date")


def compare_issue_types(movements: DataFrame) -> DataFrame:
    """Compare the totals of issues to production orders and issues to cost centres."""
    return (
        movements.where(is_issue())
        .groupBy("movement_type")
        .agg(*measure_columns(*_TOTAL_COLUMNS))
    )


def top_materials(movements: DataFrame, n: int = DEFAULT_TOP) -> DataFrame:
    """Return the top `n` issued material codes, ranked separately by quantity and by amount."""
    totals = group_by_non_null(filter_movements(movements), "material").agg(
        *measure_columns(*_TOTAL_COLUMNS)
    )
    ranked = top_n_by_metrics(
        totals, {"quantity": "quantity", "amount": "amount"}, "material", n
    )
    return ranked.select("metric", "rank", "material", *_TOTAL_COLUMNS)


def daily_consumption(movements: DataFrame) -> DataFrame:
    """Aggregate issues by day, material and movement type. Also supports streaming DataFrames."""
    issues = movements.where(is_issue())
    return group_by_non_null(issues, *DAILY_KEYS).agg(*measure_columns(*_TOTAL_COLUMNS))


def merge_daily_totals(totals: DataFrame) -> DataFrame:
    """Merge partial `daily_consumption` aggregates from different batches."""
    return totals.groupBy(*DAILY_KEYS).agg(*sum_columns(*_TOTAL_COLUMNS))


def compute_consumption_trend(movements: DataFrame) -> DataFrame:
    """Aggregate issues per `period` at the 'day' `grain`, and roll the daily totals up to 'month'."""
    daily_totals = (
        movements.where(is_issue())
        .groupBy("entry_date")
        .agg(*measure_columns(*_TOTAL_COLUMNS))
    )
    period_by_grain = F.create_map(
        F.lit("day"), "entry_date", F.lit("month"), F.trunc("entry_date", "month")
    )
    exploded = daily_totals.select(
        F.explode(period_by_grain).alias("grain", "period"), *_TOTAL_COLUMNS
    )
    return group_by_non_null(exploded, "grain", "period").agg(
        *sum_columns(*_TOTAL_COLUMNS)
    )


def monthly_grid(
    movements: DataFrame, months: int = 24, spec: FamilySpec = DEFAULT_FAMILY
) -> DataFrame:
    """Return the quantity moved per family description in each of the last `months` months with data.

    The grid is dense: every description in the full history gets a row for each month, with gaps filled with 0.
    """
    monthly_totals = group_by_non_null(
        movements.where(spec.names_family()), "month", "description"
    ).agg(*measure_columns("quantity"))
    recent_months = (
        monthly_totals.select("month").distinct().orderBy(F.desc("month")).limit(months)
    )
    return (
        monthly_totals.groupBy("description")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "quantity"))).alias(
                "series"
            )
        )
        .withColumn("months", recent_months.agg(F.collect_list("month")).scalar())
        .select(F.explode("months").alias("month"), "description", "series")
        .select(
            "month",
            "description",
            F.coalesce(F.col("series")[F.col("month")], F.lit(0)).alias("quantity"),
        )
    )


def pivot_monthly_grid(
    grid: DataFrame, columns_per_block: int = COLUMNS_PER_BLOCK
) -> Iterator[DataFrame]:
    """Pivot `monthly_grid` to one row per month, oldest first, and one column per description.

    The sorted descriptions are split into blocks, and one DataFrame is yielded per block.
    """
    for descriptions, block_df in _split_column_blocks(grid, columns_per_block):
        by_month = block_df.groupBy("month").agg(
            F.sort_array(F.collect_list(F.struct("description", "quantity")))[
                "quantity"
            ].alias("cells")
        )
        pivoted = by_month.orderBy("month").selectExpr(
            "month", *(f"cells[{i}]" for i in range(len(descriptions)))
        )
        yield pivoted.toDF(
            "month", *_make_unique_column_names(descriptions, taken={"month"})
        )


def _split_column_blocks(
    grid: DataFrame, columns_per_block: int
) -> Iterator[tuple[list[str], DataFrame]]:
    """Yield each block's sorted descriptions and rows. Numbering is skipped if everything fits in one block."""

    def collect_descriptions(df: DataFrame) -> list[str]:
        return sorted(
            row.description
            for row in df.select("description").distinct().take(columns_per_block + 1)
        )

    if len(descriptions := collect_descriptions(grid)) <= columns_per_block:
        yield descriptions, grid
        return
    # A running count over the single `is_named` group is distributed across tasks, unlike a global window.
    distinct_descriptions = grid.select(
        F.col("description").isNotNull().alias("is_named"), "description"
    ).distinct()
    numbered = with_running_total(
        distinct_descriptions, ["is_named"], ["description"], F.lit(1)
    )
    block_lookup = numbered.select(
        "description",
        F.floor((F.col("running") - 1) / columns_per_block).alias("block"),
    )
    grid_with_blocks = lookup_join(grid, block_lookup, "description", "inner").orderBy(
        "block"
    )
    grid_with_blocks, metrics = materialize_measured(
        grid_with_blocks, "pivot", last=F.max("block")
    )
    for block in range(metrics["last"] + 1):
        block_df = grid_with_blocks.where(F.col("block") == block)
        yield collect_descriptions(block_df), block_df


def _make_unique_column_names(names: Sequence[str], taken: set[str]) -> list[str]:
    """Add a numeric suffix to names that collide ignoring case, since column names are case-insensitive."""
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in taken:
            suffix += 1
            candidate = f"{name} ({suffix})"
        taken.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names


def consumption_cube(movements: DataFrame) -> DataFrame:
    """Compute issue totals and exact distinct order counts for every subset of `CUBE_DIMENSIONS`.

    `rolled_up` is a bitmask of the dimensions outside the grouping set: 8 for year, down to 1 for material.

    Spark's `cube` with a distinct count would shuffle sixteen copies of every issue. This expands only
    small pre-aggregated tables: the finest-grain totals and the order counts per set of cube cells.
    """
    issues = movements.where(is_issue())
    totals = _expand_rollup_levels(
        issues.groupBy(*CUBE_DIMENSIONS).agg(*measure_columns(*_TOTAL_COLUMNS)),
        range(16),
    )
    orders_by_material = _expand_rollup_levels(
        _count_orders_by_cell_set(issues), range(0, 16, 2)
    )
    issues_without_material = issues.withColumn("material", F.lit(None).cast("string"))
    orders_overall = _expand_rollup_levels(
        _count_orders_by_cell_set(issues_without_material), range(1, 16, 2)
    )
    order_counts = orders_by_material.union(orders_overall).distinct()
    return (
        totals.unionByName(order_counts, allowMissingColumns=True)
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(*sum_columns(*_TOTAL_COLUMNS, "n_orders"))
    )


def _count_orders_by_cell_set(issues: DataFrame) -> DataFrame:
    """Count orders per material and set of cube cells they appear in, returning one row per set and cell.

    Nearly all orders share a few cell sets. `footprint` is a hash that identifies each set.
    """
    cell = F.struct("year", "warehouse", "movement_type")
    return (
        issues.where(F.col("order_id").isNotNull())
        .groupBy("order_id", "material")
        .agg(sorted_set(cell).alias("cells"))
        .groupBy("material", "cells")
        .agg(F.count("*").alias("n_orders"))
        .withColumn("footprint", F.sha2(F.to_json("cells"), 256))
        .select("material", "footprint", "n_orders", F.inline("cells"))
    )


def _expand_rollup_levels(df: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Replicate each row once per `rolled_up` level, setting the rolled-up dimensions to null."""

    def null_if_rolled_up(dimension: str) -> Column:
        bit = CUBE_DIMENSIONS[::-1].index(dimension)
        return F.when(F.getbit("rolled_up", F.lit(bit)) == 0, F.col(dimension))

    expanded = df.withColumn("rolled_up", F.explode(F.lit(list(levels))))
    return expanded.withColumns(
        {dimension: null_if_rolled_up(dimension) for dimension in CUBE_DIMENSIONS}
    )
