"""Order lead times from first consumption to pre-packing, and transition times between production stages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matflow.functions.aggregates import group_by_non_null, total
from matflow.operators.cleaning import normalize_order_key
from matflow.operators.ranking import with_running_total
from matflow.spec import has_real_order, is_issue


def order_milestones(
    movements: DataFrame, notifications: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return `start_date` (first issue) and `packed_date` (first dated notification) for each real order.

    `extra_aggs` are additional aggregates computed over the order's issues.
    """
    start_dates = (
        movements.where(is_issue() & has_real_order())
        .groupBy("order_id")
        .agg(F.min("entry_date").alias("start_date"), *extra_aggs)
        .where(F.col("start_date").isNotNull())
    )
    packed_dates = notifications.groupBy("order_id").agg(
        F.min("notified_at").cast("date").alias("packed_date")
    )
    return start_dates.join(packed_dates, "order_id", "left")


def compute_lead_time_stats(milestones: DataFrame, family: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile lead time by start month and family membership.

    Percentiles are exact, computed from a histogram with one row per lead time in days.
    """
    family_orders = (
        family.select("order_id").distinct().withColumn("is_family", F.lit(True))
    )
    days, order_count = F.col("days"), F.col("count")
    histogram = (
        milestones.join(family_orders, "order_id", "left")
        .groupBy(
            F.trunc("start_date", "month").alias("month"),
            F.col("is_family").isNotNull().alias("is_family"),
            F.datediff("packed_date", "start_date").alias("days"),
        )
        .count()
        .withColumn("packed", F.when(days.isNotNull(), order_count))
    )
    cohort_window = Window.partitionBy("month", "is_family")
    cumulative = histogram.withColumns(
        {
            "within": F.sum("packed").over(cohort_window.orderBy("days")),
            "all_packed": F.sum("packed").over(cohort_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("within") >= percent * F.col("all_packed"), days)
        )

    return cumulative.groupBy("month", "is_family").agg(
        total(order_count).alias("n_orders"),
        total("packed").alias("n_packed"),
        (F.sum(days * order_count) / F.sum("packed")).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def backlog(milestones: DataFrame) -> DataFrame:
    """Count the orders started, closed and pending at end of day, for each day with a start or a close.

    An order packed before its first issue closes on its start date. The running sum uses an unpartitioned
    window, but its input has only one row per calendar day.
    """
    closed_date = F.when(
        F.col("packed_date").isNotNull(), F.greatest("start_date", "packed_date")
    )
    events = milestones.select(
        F.posexplode(F.array("start_date", closed_date)).alias("event", "day")
    )
    daily_counts = (
        events.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count_if(F.col("event") == 0).alias("n_started"),
            F.count_if(F.col("event") == 1).alias("n_closed"),
        )
    )
    net_change = F.col("n_started") - F.col("n_closed")
    return daily_counts.withColumn(
        "n_pending", F.sum(net_change).over(Window.orderBy("day"))
    )


def stage_flow(raw_notifications: DataFrame, family: DataFrame) -> DataFrame:
    """Compute order counts and durations in hours for each stage transition, by family membership.

    An order reaches a stage at its first notification for that stage. For its last stage, `to_stage` and the
    durations are null. Percentiles are exact, and ranking stays distributed even for a transition that most
    orders share.
    """
    notifications = raw_notifications.select(
        normalize_order_key(F.col("orden")).alias("order_id"),
        F.col("clv_model").alias("from_stage"),
        "date_notif",
    ).where(has_real_order() & F.col("date_notif").isNotNull())
    arrivals = group_by_non_null(notifications, "order_id", "from_stage").agg(
        F.min("date_notif").alias("reached_at")
    )
    order_window = Window.partitionBy("order_id").orderBy("reached_at", "from_stage")
    seconds = (F.lead("reached_at").over(order_window) - F.col("reached_at")).cast(
        "decimal(20,6)"
    )
    family_orders = (
        family.select("order_id").distinct().withColumn("is_family", F.lit(True))
    )
    transition_keys = ["is_family", "from_stage", "to_stage"]
    histogram = (
        arrivals.withColumns(
            {"to_stage": F.lead("from_stage").over(order_window), "seconds": seconds}
        )
        .join(family_orders, "order_id", "left")
        .fillna({"is_family": False})
        .groupBy(*transition_keys, "seconds")
        .count()
    )
    order_count = F.col("count")

    def percentile(percent: int) -> Column:
        return (
            F.min(
                F.when(
                    100 * F.col("running") >= percent * F.col("total"), F.col("seconds")
                )
            ).cast("double")
            / 3600
        )

    by_transition = with_running_total(
        histogram, transition_keys, ["seconds"], order_count
    ).groupBy(transition_keys)
    return by_transition.agg(
        F.sum(order_count).alias("n_orders"),
        (
            F.sum(F.col("seconds") * order_count).cast("double")
            / F.sum(order_count)
            / 3600
        ).alias("mean_hours"),
        percentile(50).alias("median_hours"),
        percentile(90).alias("p90_hours"),
    )
