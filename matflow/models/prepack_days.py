"""Predict an order's lead time in days from first consumption to pre-packing."""

from __future__ import annotations

import datetime
import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matflow.functions.aggregates import sum_abs
from matflow.models.fitting import (
    DEFAULT_CUTOFF,
    Predictions,
    fit_and_reload,
    make_feature_hasher,
    publish_estimates,
)
from matflow.operators.timing import order_milestones
from matflow.session import materialize_measured
from matflow.sources.table_folder import TableFolder

# Hash buckets for the categorical features; few enough to fit the regression in a single pass over the orders.
_NUM_HASHED_FEATURES = 512


def build_order_features(movements: DataFrame, notifications: DataFrame) -> DataFrame:
    """Return `actual_days` per order, with features derived only from its start date, materials and quantities."""
    orders = order_milestones(
        movements,
        notifications,
        F.collect_set("material").alias("materials"),
        F.log1p(F.count("*")).alias("log_issues"),
        F.log1p(sum_abs("quantity")).alias("log_quantity"),
    )
    days = F.datediff("packed_date", "start_date")
    calendar_features = F.array(F.monthname("start_date"), F.dayname("start_date"))
    return orders.withColumns(
        {
            "actual_days": F.when(days >= 0, days),
            "traits": F.concat("materials", calendar_features),
        }
    ).drop("materials")


def predict_prepack_days(
    movements: DataFrame,
    notifications: DataFrame,
    target: TableFolder,
    cutoff: datetime.date = DEFAULT_CUTOFF,
) -> Predictions:
    """Train on orders packed before `cutoff` and predict those started on or after it, including pending ones.

    The model is a ridge regression on log-transformed days, so that the few orders delayed for months
    do not bias every prediction upward. The baseline always predicts the training median.
    """
    train_days = F.when(F.col("packed_date") < cutoff, F.col("actual_days"))
    orders, train_stats = materialize_measured(
        build_order_features(movements, notifications),
        "orders",
        median=F.median(train_days),
        most=F.max(train_days),
    )
    test_df = orders.where(F.col("start_date") >= cutoff)
    with target.update() as txn:
        if train_stats["most"] is None:
            scored = test_df.withColumn("prediction", F.lit(0.0))
        else:
            train_df = orders.withColumn("label", F.log1p(train_days)).dropna(
                subset=["label"]
            )
            stages = [
                make_feature_hasher("traits", "has_trait", _NUM_HASHED_FEATURES),
                VectorAssembler(
                    inputCols=["has_trait", "log_issues", "log_quantity"],
                    outputCol="features",
                ),
                LinearRegression(
                    solver="normal", regParam=0.001, standardization=False
                ),
            ]
            scored = fit_and_reload(txn, stages, train_df).transform(test_df)
        clipped_log_days = F.least(
            F.greatest("prediction", F.lit(0.0)),
            F.lit(math.log1p(train_stats["most"] or 0)),
        )
        predictions = scored.select(
            "order_id",
            "start_date",
            "actual_days",
            F.expm1(clipped_log_days).alias("predicted_days"),
        )
        return publish_estimates(
            txn,
            predictions,
            "actual_days",
            "predicted_days",
            F.lit(train_stats["median"]),
        )
