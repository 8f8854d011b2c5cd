"""Interactive queries: filter the movements, group them by one key and rank the groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matflow.errors import SettingsError
from matflow.functions.aggregates import group_by_non_null, measure_columns
from matflow.functions.text import matches
from matflow.operators.lineage import seeded_lots, trace_full_history, with_seed_flag
from matflow.operators.ranking import top_n, top_n_per_group
from matflow.spec import DEFAULT_FAMILY, ISSUE_TYPES, FamilySpec

GROUP_KEYS = (
    "description",
    "material",
    "year",
    "month",
    "movement_type",
    "lot",
    "order_id",
)
FAMILY_GROUP_KEYS = ("lot", "order_id", "year", "month", "description")

# Maps each ranking metric to the unrounded total used as its sort key.
METRICS = {
    "quantity": "quantity",
    "amount_billions": "amount",
    "n_movements": "n_movements",
}

DEFAULT_TOP = 20
DEFAULT_FAMILY_WAREHOUSES = ("PP04",)

# The top N groups are broadcast, so N must be bounded.
MAX_TOP = 1_000

YearRange = tuple[int, int] | None
_TOTAL_MEASURES = ("n_movements", "quantity", "amount")


def _in_years(years: YearRange) -> Column:
    if not years:
        return F.col("entry_date").isNotNull()
    # A filter on the parsed year cannot be pushed down to a raw table scan, but one on the source string can.
    first_year, last_year = (f"{min(max(year, 0), 9_999):04d}" for year in years)
    return F.col("registrado_el").between(
        f"{first_year}0101", f"{last_year}1231"
    ) & F.col("year").between(*years)


def filter_movements(
    movements: DataFrame,
    movement_types: Sequence[str] = ISSUE_TYPES,
    years: YearRange = None,
    pattern: str = "",
) -> DataFrame:
    """Return dated movements of the given types and years (inclusive) whose description matches `pattern`."""
    filtered = movements.where(F.col("movement_type").isin(*movement_types))
    if pattern.strip():
        filtered = filtered.where(matches(F.col("description"), pattern.strip()))
    return filtered.where(_in_years(years))


def filter_family(
    history: DataFrame,
    descriptions: Sequence[str] | None = None,
    warehouses: Sequence[str] = DEFAULT_FAMILY_WAREHOUSES,
    years: YearRange = None,
) -> DataFrame:
    """Return dated rows of `trace_full_history` in the given warehouses and years.

    By default, any non-null description is accepted.
    """
    description = F.col("description")
    is_selected = (
        description.isNotNull()
        if descriptions is None
        else description.isin(*descriptions)
    )
    return history.where(
        F.col("warehouse").isin(*warehouses) & is_selected & _in_years(years)
    )


def _validate_ranking_args(
    group_keys: Sequence[str], metrics: Sequence[str], n: int
) -> None:
    for selected, allowed in ((group_keys, GROUP_KEYS), (metrics, METRICS)):
        if not selected or not set(selected) <= set(allowed):
            raise SettingsError(
                f"Choose among {', '.join(allowed)}; got {list(selected)}."
            )
    if not 0 < n <= MAX_TOP:
        raise SettingsError(f"A ranking has from 1 to {MAX_TOP} places; got {n}.")


def _rounded_totals() -> list[Column | str]:
    """Round totals half-even to four decimal places. The amount is rounded before dividing, to stay exact."""
    return [
        "n_movements",
        F.bround("quantity", 4).alias("quantity"),
        (F.bround("amount", -5) / 10**9).alias("amount_billions"),
    ]


def rank_groups(
    df: DataFrame, group_by: str, metric: str = "quantity", n: int = DEFAULT_TOP
) -> DataFrame:
    """Return the top `n` groups by `metric`, with their totals and distinct order and lot counts.

    Ties are broken by ascending key. Totals benefit from map-side aggregation but distinct counts barely
    do, so the groups are ranked first and distinct counts are computed only for the top `n`.
    """
    _validate_ranking_args([group_by], [metric], n)
    totals = group_by_non_null(df, group_by).agg(*measure_columns(*_TOTAL_MEASURES))
    top_groups = top_n(totals, [F.desc(METRICS[metric]), F.asc(group_by)], n)
    return (
        df.drop(*_TOTAL_MEASURES)
        .join(F.broadcast(top_groups), group_by)
        .groupBy(top_groups.columns)
        .agg(*measure_columns("n_orders", "n_lots"))
        .select("rank", group_by, *_rounded_totals(), "n_orders", "n_lots")
        .orderBy("rank")
        .limit(n)
    )


def rank_all_views(
    df: DataFrame,
    group_keys: Sequence[str] = GROUP_KEYS,
    metrics: Sequence[str] = tuple(METRICS),
    n: int = DEFAULT_TOP,
) -> DataFrame:
    """Compute `rank_groups` for every key and metric at once, still in two passes over `df`.

    `group_by` holds the key name, and `group_value` holds its value as a string.
    """
    _validate_ranking_args(group_keys, metrics, n)
    key_exprs = {
        key: F.date_format(key, "yyyy-MM") if key == "month" else F.col(key)
        for key in group_keys
    }
    group_cols = ["group_by", "group_value"]
    unpivoted = df.select(
        _unpivot(key_exprs, *group_cols),
        "movement_id",
        "quantity",
        "amount",
        "order_id",
        "lot",
    )
    totals = group_by_non_null(unpivoted, *group_cols).agg(
        *measure_columns(*_TOTAL_MEASURES)
    )
    top_groups = top_n_by_metrics(
        totals,
        {name: METRICS[name] for name in metrics},
        "group_value",
        n,
        ["group_by"],
    )
    return (
        unpivoted.drop(*_TOTAL_MEASURES)
        .join(F.broadcast(_collect_ranks_per_group(top_groups, group_cols)), group_cols)
        .groupBy(*group_cols, *_TOTAL_MEASURES, "places")
        .agg(*measure_columns("n_orders", "n_lots"))
        .select(
            "group_by",
            F.inline("places"),
            "group_value",
            *_rounded_totals(),
            "n_orders",
            "n_lots",
        )
    )


def _collect_ranks_per_group(top_groups: DataFrame, group_cols: list[str]) -> DataFrame:
    """Collect ranks into one row per group, so that a group ranked under several metrics is counted once."""
    return top_groups.groupBy(*group_cols, *_TOTAL_MEASURES).agg(
        F.collect_list(F.struct("metric", "rank")).alias("places")
    )


def top_n_by_metrics(
    totals: DataFrame,
    metrics: dict[str, str],
    key: str,
    n: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the top `n` rows per metric, adding `metric` and `rank`. `metrics` maps names to columns."""
    scores = [
        F.struct(
            F.lit(name).alias("metric"),
            F.col(column).cast("decimal(38,6)").alias("score"),
        )
        for name, column in metrics.items()
    ]
    scored = totals.select("*", F.inline(F.array(scores)))
    return top_n_per_group(
        scored, [*partition_by, "metric"], [F.desc("score"), F.asc(key)], n
    ).drop("score")


def explore_movements(
    movements: DataFrame,
    movement_types: Sequence[str] = ISSUE_TYPES,
    years: YearRange = None,
    pattern: str = "",
    group_by: str = "description",
    metric: str = "quantity",
    n: int = DEFAULT_TOP,
) -> DataFrame:
    """Run the movement explorer query: `filter_movements`, then `rank_groups`."""
    return rank_groups(
        filter_movements(movements, movement_types, years, pattern), group_by, metric, n
    )


def explore_family(
    movements: DataFrame,
    descriptions: Sequence[str] | None = None,
    warehouses: Sequence[str] = DEFAULT_FAMILY_WAREHOUSES,
    years: YearRange = None,
    group_by: str = "lot",
    metric: str = "quantity",
    n: int = DEFAULT_TOP,
    spec: FamilySpec = DEFAULT_FAMILY,
) -> DataFrame:
    """Group and rank the movements of the family's lots, including receipts and reversals."""
    filtered = filter_family(
        trace_full_history(movements, spec), descriptions, warehouses, years
    )
    return rank_groups(filtered, group_by, metric, n).drop("n_lots")


def count_matches(
    df: DataFrame, group_keys: Sequence[str], n: int = DEFAULT_TOP
) -> DataFrame:
    """Count the rows, groups and displayed groups per ranking key: `group_by, n_rows, n_groups, n_shown`."""
    _validate_ranking_args(group_keys, list(METRICS), n)
    group_cols = ["group_by", "group_value"]
    groups = (
        df.select(_unpivot({key: F.col(key) for key in group_keys}, *group_cols))
        .groupBy(group_cols)
        .count()
    )
    zero_counts = df.sparkSession.range(1).select(
        F.explode(F.lit(list(group_keys))), F.lit(None), F.lit(0)
    )
    by_key = groups.union(zero_counts).groupBy("group_by")
    counts = by_key.agg(
        F.sum("count").alias("n_rows"), F.count("group_value").alias("n_groups")
    )
    return counts.withColumn("n_shown", F.least("n_groups", F.lit(n)))


def list_filter_facets(
    movements: DataFrame, notifications: DataFrame, spec: FamilySpec = DEFAULT_FAMILY
) -> DataFrame:
    """Return the `facet, facet_value` pairs that initialize a session: filter options and dataset statistics.

    The movements are scanned twice: once for the family's lots, and once for everything else.
    """
    year = F.col("year")
    description = F.col("description")
    in_family = F.col("is_seeded")
    facets = {
        "year": year,
        "description": description,
        "family_description": F.when(in_family, description),
        "family_warehouse": F.when(in_family, F.col("warehouse")),
    }
    stats = {
        "n_rows": F.sum("count"),
        "first_year": F.min(year),
        "last_year": F.max(year),
    }
    flagged = with_seed_flag(movements, seeded_lots(movements, spec.seeds_lot()))
    group_counts = flagged.groupBy(year, description, "warehouse", in_family).count()
    zero_count = movements.sparkSession.range(1).toDF("count")
    stat_values = [
        F.when(F.col("facet") == name, stat.cast("string"))
        for name, stat in stats.items()
    ]
    notified_count = notifications.agg(
        F.lit("notified_orders"), F.count_distinct("order_id").cast("string")
    )
    return (
        group_counts.unionByName(zero_count, allowMissingColumns=True)
        .select(
            _unpivot(facets | dict.fromkeys(stats, F.lit(None)), "facet", "choice"),
            year,
            "count",
        )
        .groupBy("facet", "choice")
        .agg(F.coalesce("choice", *stat_values).alias("facet_value"))
        .drop("choice")
        .dropna()
        .union(notified_count)
    )


def _unpivot(values: dict[str, Column], name_column: str, value_column: str) -> Column:
    """Unpivot `values` into one row per entry, casting each value to string."""
    pairs = [
        F.struct(
            F.lit(name).alias(name_column), value.cast("string").alias(value_column)
        )
        for name, value in values.items()
    ]
    return F.inline(F.array(pairs))
