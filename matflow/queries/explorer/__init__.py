"""Exploratory queries on movements: rankings, overviews and ad-hoc SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matflow.functions.aggregates import decimals_to_doubles
from matflow.operators import explorer, overview
from matflow.operators.lineage import trace_full_history
from matflow.plans.preparation import store_monthly_pivot
from matflow.queries import create_scratch_table_folder
from matflow.sources.plant import PlantTables

# Default search: recent goods issues of family and carrier materials to production orders.
SEARCH_PATTERN = "y3|modmed"
SEARCH_TYPES = ("261",)
SEARCH_YEARS = (2022, 2025)

MATERIAL_MONTH_AMOUNT_SQL = """
    SELECT material, month, CAST(SUM(ABS(amount)) AS DOUBLE) AS amount
    FROM movements
    GROUP BY material, month
    ORDER BY amount DESC, material, month
"""


def explorer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values for each explorer filter, with the dataset's size and year range."""
    plant = PlantTables(spark, data_dir)
    return explorer.list_filter_facets(plant.movements, plant.notifications)


def explore_movements(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the top 20 descriptions by issued quantity.

    `options` are passed to `explorer.explore_movements`: types, years, pattern, group key, metric and N.
    """
    return decimals_to_doubles(
        explorer.explore_movements(PlantTables(spark, data_dir).movements, **options)
    )


def explore_movements_search(
    spark: SparkSession,
    data_dir: str,
    pattern: str = SEARCH_PATTERN,
    movement_types: tuple[str, ...] = SEARCH_TYPES,
    years: explorer.YearRange = SEARCH_YEARS,
) -> DataFrame:
    """Rank the results of a material search in every explorer view: seven group keys by three metrics."""
    matched_df = explorer.filter_movements(
        PlantTables(spark, data_dir).movements, movement_types, years, pattern
    )
    return decimals_to_doubles(explorer.rank_all_views(matched_df))


def explore_family(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the top 20 family lots by quantity moved through the assembly warehouse.

    `options` are passed to `explorer.explore_family`: descriptions, warehouses, years, key, metric and N.
    """
    return decimals_to_doubles(
        explorer.explore_family(PlantTables(spark, data_dir).movements, **options)
    )


def explore_family_views(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Rank family movements in every family explorer view: five group keys by three metrics.

    `filters` are passed to `explorer.filter_family`: descriptions, warehouses and years.
    """
    family_df = explorer.filter_family(
        trace_full_history(PlantTables(spark, data_dir).movements), **filters
    )
    return decimals_to_doubles(
        explorer.rank_all_views(family_df, explorer.FAMILY_GROUP_KEYS).drop("n_lots")
    )


def explorer_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movements and groups matched by each explorer's default ranking and by the default search."""
    movements_df = PlantTables(spark, data_dir).movements
    matched_df = explorer.filter_movements(
        movements_df, SEARCH_TYPES, SEARCH_YEARS, SEARCH_PATTERN
    )
    counts_by_ranking = {
        "explore_movements": explorer.count_matches(
            explorer.filter_movements(movements_df), ["description"]
        ),
        "explore_family": explorer.count_matches(
            explorer.filter_family(trace_full_history(movements_df)), ["lot"]
        ),
        "explore_movements_search": explorer.count_matches(
            matched_df, explorer.GROUP_KEYS
        ),
    }
    labeled_dfs = [
        counts_df.select(F.lit(name).alias("ranking"), "*")
        for name, counts_df in counts_by_ranking.items()
    ]
    return reduce(DataFrame.union, labeled_dfs)


def monthly_family_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return family quantity per description for the last 24 months with data, and store the wide-format pivot."""
    return store_monthly_pivot(
        PlantTables(spark, data_dir).movements,
        create_scratch_table_folder(spark, "pivot"),
    )


def movement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the movements snapshot: row count, type and null count per column, plus the date range."""
    return overview.profile_movements(PlantTables(spark, data_dir).raw_movements)


def compare_issue_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare goods issues to production orders and to cost centres by count, quantity and amount."""
    return decimals_to_doubles(
        overview.compare_issue_types(PlantTables(spark, data_dir).movements)
    )


def top_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 consumed materials by quantity and by amount."""
    return decimals_to_doubles(
        overview.top_materials(PlantTables(spark, data_dir).movements)
    )


def movement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and monthly consumption time series over the full history."""
    return decimals_to_doubles(
        overview.compute_consumption_trend(PlantTables(spark, data_dir).movements)
    )


def consumption_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate consumption over every combination of year, warehouse, movement type and material."""
    return decimals_to_doubles(
        overview.consumption_cube(PlantTables(spark, data_dir).movements)
    )


def material_month_amount_sql(
    spark: SparkSession, data_dir: str, query: str = MATERIAL_MONTH_AMOUNT_SQL
) -> DataFrame:
    """Run a SQL query against the `movements` view. The default query sums the amount per material and month."""
    PlantTables(spark, data_dir).register_views("movements")
    return spark.sql(query)
