"""Monthly consumption forecasts for regularly used materials.

A single material's history is too noisy to estimate trend or seasonality, but all materials follow the
plant's workload. Trend and seasonality are therefore fitted on the pooled data, and only the level is
estimated per material.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matflow.functions.aggregates import group_by_non_null, sum_abs
from matflow.models.fitting import Predictions, publish_estimates
from matflow.session import materialize
from matflow.sources.table_folder import TableFolder
from matflow.spec import is_issue

DEFAULT_FIRST_MONTH = datetime.date(2026, 1, 1)


@dataclass(frozen=True)
class SeasonalTrend:
    """Relative plant activity, modeled as a linear trend times a seasonal factor per calendar month.

    Months are offsets from the first forecast month, so historical months are negative.
    """

    intercept: float
    slope: float
    season: dict[int, float]

    @classmethod
    def fit(cls, history: dict[int, float]) -> SeasonalTrend:
        """Fit trend and seasonality using medians, which are robust to shutdowns and data entry errors."""
        yoy_changes = [
            value - history[month - 12]
            for month, value in history.items()
            if month - 12 in history
        ]
        slope = median(yoy_changes or [0.0]) / 12
        trend = cls(
            median(
                [value - slope * month for month, value in history.items()] or [1.0]
            ),
            slope,
            {},
        )
        ratios: dict[int, list[float]] = {}
        for month, value in history.items():
            if trend.at(month) > 0:
                ratios.setdefault(month % 12, []).append(value / trend.at(month))
        return cls(
            trend.intercept,
            slope,
            {month: median(values) for month, values in ratios.items()},
        )

    def at(self, month: int) -> float:
        return max(self.intercept + self.slope * month, 0.0) * self.season.get(
            month % 12, 1.0
        )


def _build_monthly_series(
    movements: DataFrame, first_month: datetime.date, min_months: int
) -> DataFrame:
    """Map month offset to quantity per regularly used material, for all months (`series`) and history (`past`)."""
    month_offset = F.months_between("month", F.lit(first_month)).cast("int")
    return (
        group_by_non_null(movements.where(is_issue()), "material", "month")
        .agg(sum_abs("quantity").cast("double").alias("quantity"))
        .groupBy("material")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(month_offset, "quantity"))
            ).alias("series")
        )
        .withColumn("past", F.map_filter("series", lambda month, quantity: month < 0))
        .where(F.size("past") >= min_months)
    )


def _compute_monthly_activity(
    materials: DataFrame, max_relative_use: float
) -> dict[int, float]:
    """Compute a plant activity index for each historical month with consumption.

    Units differ between materials, so each is normalized by its median monthly quantity. Materials used
    in more months get a higher weight.
    """
    relative_use = F.least(F.col("quantity") / F.col("usual"), F.lit(max_relative_use))
    monthly_activity = (
        materials.withColumn("usual", _array_median(F.map_values("past")))
        .where(F.col("usual") > 0)
        .select(
            F.explode("past").alias("number", "quantity"),
            "usual",
            F.size("past").alias("months_used"),
        )
        .groupBy("number")
        .agg(F.sum(F.col("months_used") ** 2 * relative_use).alias("activity"))
    )
    return {
        row.number: row.activity
        for row in monthly_activity.where(F.col("activity") > 0).collect()
    }


def _array_median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    last_index = F.size(values) - 1
    return (
        F.get(sorted_values, F.floor(last_index / 2).cast("int"))
        + F.get(sorted_values, F.ceil(last_index / 2).cast("int"))
    ) / 2


def forecast_consumption(
    movements: DataFrame,
    target: TableFolder,
    first_month: datetime.date = DEFAULT_FIRST_MONTH,
    horizon: int = 6,
    min_months: int = 24,
    level_months: int = 24,
    max_relative_use: float = 5.0,
) -> Predictions:
    """Forecast `horizon` months from `first_month` for materials issued in at least `min_months` prior months.

    Only movements before `first_month` are used for training. The baseline is a seasonal naive forecast
    (the same month of the previous year).

    A material's level is estimated from the plant's last `level_months` active months. When computing the
    workload, monthly usage is capped at `max_relative_use` times the material's median, since larger
    values are likely data entry errors.
    """
    first_month = first_month.replace(day=1)
    materials = materialize(
        _build_monthly_series(movements, first_month, min_months), "series"
    )
    activity = _compute_monthly_activity(materials, max_relative_use)
    workload = SeasonalTrend.fit(activity)

    def get_quantity(series_col: str, month: Column | int) -> Column:
        return F.coalesce(F.col(series_col)[month], F.lit(0.0))

    recent_months = [month for month in sorted(activity) if workload.at(month) > 0][
        -level_months:
    ]
    levels = [
        get_quantity("past", month) / workload.at(month) for month in recent_months
    ] or [F.lit(0.0)]
    future_workload = F.posexplode(
        F.lit([workload.at(month) for month in range(horizon)])
    ).alias("number", "workload")
    month_offset = F.col("number")
    forecasts = (
        materials.withColumn("levels", F.array(levels))
        .select(
            "material",
            "series",
            _array_median(F.col("levels")).alias("level"),
            future_workload,
        )
        .select(
            "material",
            F.add_months(F.lit(first_month), month_offset).alias("month"),
            get_quantity("series", month_offset).alias("actual_quantity"),
            get_quantity("series", month_offset - 12).alias("baseline_quantity"),
            (F.col("level") * F.col("workload")).alias("forecast_quantity"),
        )
    )
    with target.update() as txn:
        return publish_estimates(
            txn,
            forecasts,
            "actual_quantity",
            "forecast_quantity",
            F.col("baseline_quantity"),
        )
