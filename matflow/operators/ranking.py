"""Skew-resistant ranking and window operations that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matflow.operators.joins import lookup_join
from matflow.session import materialize

RANGE_BUCKET = "_run"


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first `n` rows with a 1-based `rank`. Only those `n` rows reach the unpartitioned window."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group with a 1-based `rank`.

    Spark applies the limit in every task before the shuffle, so hot keys are reduced on the map side.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def with_range_bucket(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows into buckets of similar size and add the bucket ID as `RANGE_BUCKET`.

    The ID acts as a salt that splits a hot key while keeping adjacent rows together.
    """
    return df.repartitionByRange(*order_by).withColumn(
        RANGE_BUCKET, F.spark_partition_id()
    )


def with_lag(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add `previous`: the `value` of the preceding row in the group, or null for the group's first row.

    `lag` is first computed within each range bucket. A second window then brings together only the first and
    last row of each bucket to fill in values across boundaries. `order_by` must be unique within a group.
    """
    bucket_window = Window.partitionBy(*keys, RANGE_BUCKET).orderBy(*order_by)
    bucketed = with_range_bucket(df, [*keys, *order_by]).withColumns(
        {
            "previous": F.lag(value).over(bucket_window),
            "_opens_run": F.lag(RANGE_BUCKET).over(bucket_window).isNull(),
            "_closes_run": F.lead(RANGE_BUCKET).over(bucket_window).isNull(),
        }
    )
    is_interior = ~F.col("_opens_run") & ~F.col("_closes_run")
    boundary_window = Window.partitionBy(
        *keys, F.when(is_interior, F.col(RANGE_BUCKET))
    ).orderBy(*order_by)
    previous_value = F.when(
        F.col("_opens_run"), F.lag(value).over(boundary_window)
    ).otherwise(F.col("previous"))
    return bucketed.withColumn("previous", previous_value).drop(
        RANGE_BUCKET, "_opens_run", "_closes_run"
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add `running`, the inclusive cumulative sum of the non-null `value`, and the group's `total`.

    Each range bucket is summed independently, then offset by the sum of the group's preceding buckets.
    """
    running_window = (
        Window.partitionBy(*keys, RANGE_BUCKET)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Range boundaries are sampled, so materialize to keep the buckets identical in both uses below.
    bucketed = materialize(
        with_range_bucket(df, [*keys, *order_by]).withColumn(
            "running", F.sum(value).over(running_window)
        ),
        "runs",
    )
    group_window = Window.partitionBy(*keys)
    bucket_offsets = (
        bucketed.groupBy(*keys, RANGE_BUCKET)
        .agg(F.sum(value).alias("_sum"))
        .select(
            *keys,
            RANGE_BUCKET,
            (
                F.sum("_sum").over(group_window.orderBy(RANGE_BUCKET)) - F.col("_sum")
            ).alias("_earlier"),
            F.sum("_sum").over(group_window).alias("total"),
        )
    )
    joined = lookup_join(
        bucketed, bucket_offsets, [*keys, RANGE_BUCKET], "inner", match_null=True
    )
    return joined.withColumn("running", F.col("running") + F.col("_earlier")).drop(
        RANGE_BUCKET, "_earlier"
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_column: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute each group's exact `median` of the non-null `value_column`, averaging the middle two for even counts.

    Spark's `median` collects all values of a group in one task's memory. Here a quantile sketch first
    finds lower and upper bounds guaranteed to contain the median. A second pass counts the rows below them
    and ranks only the distinct values between them, about `4 / accuracy` of the group.
    """
    margin = 2 / accuracy
    quantiles = [max(0.5 - margin, 0.0), min(0.5 + margin, 1.0)]
    bounds = df.groupBy(*keys).agg(
        F.percentile_approx(value_column, quantiles, accuracy).alias("_bracket")
    )
    value = F.col(value_column)
    lower_bound = F.col("_bracket")[0]
    upper_bound = F.col("_bracket")[1]

    # Each tail outside the bounds collapses to one row, represented by its value closest to the bounds.
    bin_value = F.coalesce(F.min(F.when(value > upper_bound, value)), F.max(value))
    histogram = (
        lookup_join(
            df.select(*keys, value_column), bounds, keys, "inner", match_null=True
        )
        .groupBy(
            *keys,
            value > upper_bound,
            F.when(value.between(lower_bound, upper_bound), value),
        )
        .agg(bin_value.alias("_value"), F.count("*").alias("_count"))
    )
    cumulative_counts = with_running_total(
        histogram.select(*keys, "_value", "_count"), keys, ["_value"], F.col("_count")
    )
    lower_middle = F.min(
        F.when(2 * F.col("running") >= F.col("total"), F.col("_value"))
    )
    upper_middle = F.min(F.when(2 * F.col("running") > F.col("total"), F.col("_value")))
    return cumulative_counts.groupBy(*keys).agg(
        ((lower_middle + upper_middle) / 2).alias("median")
    )
