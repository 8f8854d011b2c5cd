"""Approximate aggregations using small mergeable sketches, for metrics that are expensive to compute exactly."""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matflow.functions.aggregates import group_by_non_null, measure_columns, sum_columns
from matflow.spec import is_issue

# A HyperLogLog sketch has 2 ** 13 registers: at most 8 KB, with a standard error of about 1.2%.
DISTINCT_PRECISION = 13

# Frequent-item sketches are merged in this many groups first, so that no task receives all of them.
_MERGE_GROUPS = 256


def build_monthly_usage_sketches(
    movements: DataFrame, precision: int = DISTINCT_PRECISION
) -> DataFrame:
    """Return the issue count and HyperLogLog sketches of distinct orders and lots per material and month."""

    def build_hll_sketch(column: str) -> Column:
        # Hash the values first: the sketch ignores empty strings, but a blank lot must be counted.
        return F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), precision
        )

    return group_by_non_null(movements.where(is_issue()), "material", "month").agg(
        *measure_columns("n_rows"),
        build_hll_sketch("order_id").alias("orders"),
        build_hll_sketch("lot").alias("lots"),
    )


def _merged_usage_aggregates() -> list[Column]:
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("orders", "lots")
    ]
    return [*sum_columns("n_rows"), *estimates]


def estimate_usage_by_year(sketches: DataFrame) -> DataFrame:
    """Estimate each material's distinct orders and lots per `period`: each year, plus 'all'."""
    periods = F.explode(F.array(F.year("month").cast("string"), F.lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("material", "period")
        .agg(*_merged_usage_aggregates())
    )


def estimate_usage_between(
    sketches: DataFrame, first_month: datetime.date, last_month: datetime.date
) -> DataFrame:
    """Estimate each material's distinct orders and lots over an inclusive range of months."""
    sketches_in_range = sketches.where(
        F.col("month").between(first_month.replace(day=1), last_month)
    )
    return sketches_in_range.groupBy("material").agg(*_merged_usage_aggregates())


def estimate_quantity_percentiles(
    movements: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate percentiles of absolute issue quantity per material and unit, with rank error at most `1 / accuracy`."""
    issues = movements.where(is_issue()).withColumn(
        "size", F.abs("quantity").cast("double")
    )
    estimates = F.percentile_approx(
        "size", [percentile / 100 for percentile in percentiles], accuracy
    )
    percentile_columns = [
        estimates[i].alias(f"p{percentile}") for i, percentile in enumerate(percentiles)
    ]
    stats = group_by_non_null(issues, "material", "unit").agg(
        F.count("size").alias("n_rows"), *percentile_columns
    )
    return stats.where(F.col("n_rows") > 0)


def find_heavy_hitters(
    movements: DataFrame,
    keys: Sequence[str] = ("material", "lot", "order_id"),
    min_share: float = 0.002,
) -> DataFrame:
    """Return the values of each key that account for at least `min_share` of all issues, with estimated row counts.

    Values with over half that share may also appear, but none with less. Only fixed-size sketches are
    shuffled. They track enough values to keep the count error under a quarter of `min_share`.
    """
    max_items_tracked = F.lit(math.ceil(16 / min_share))
    k = F.lit(math.ceil(2 / min_share))
    values_by_key = F.create_map(
        [expr for key in keys for expr in (F.lit(key), F.col(key))]
    )
    sketches = (
        movements.where(is_issue())
        .select(
            F.explode(values_by_key).alias("group_by", "value"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("part"),
        )
        .groupBy("group_by", "part")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("value"), max_items_tracked
            ).alias("sketch"),
            *measure_columns("n_rows"),
        )
        .groupBy("group_by")
        .agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_items_tracked
            ).alias("sketch"),
            *sum_columns("n_rows"),
        )
    )
    top_items = F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), k))
    return (
        sketches.select(
            "group_by", top_items.alias("group_value", "approx_rows"), "n_rows"
        )
        .where(
            F.col("group_value").isNotNull()
            & (F.col("approx_rows") >= 0.75 * min_share * F.col("n_rows"))
        )
        .drop("n_rows")
    )
