"""Predict each order's expected family material consumption to detect over- and under-booking."""

from __future__ import annotations

import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matflow.functions.aggregates import sum_abs
from matflow.models.fitting import (
    DEFAULT_CUTOFF,
    Predictions,
    fit_and_reload,
    publish_estimates,
    estimate_sheet_area,
)
from matflow.operators.joins import lookup_join
from matflow.operators.lineage import get_origin_lots, with_seed_flag
from matflow.session import materialize_measured
from matflow.sources.table_folder import TableFolder
from matflow.spec import DEFAULT_FAMILY, FamilySpec, has_real_order

_FEATURE_COLUMNS = [
    "family_layers",
    "carrier_layers",
    "plans_no_family",
    "family_elsewhere",
    "carrier_issued",
]


def _to_layer_equivalents(quantity_col: str, max_stacks: float) -> Column:
    """Convert a quantity to layer equivalents, capped at `max_stacks` times the product's layer count."""
    return F.least(
        F.col(quantity_col) / F.col("area"), max_stacks * F.col("all_layers")
    )


def build_order_features(
    movements: DataFrame,
    latest_notifications: DataFrame,
    layers: DataFrame,
    max_stacks: float,
    spec: FamilySpec = DEFAULT_FAMILY,
) -> DataFrame:
    """Return `family_quantity`, layer `area` and features for each dated family order with a known layer stack.

    The area and features are derived from the product's layers and the issues that `trace_origin` excludes.
    """
    is_traced = F.col("traced")
    is_untraced = ~F.col("traced")
    issues = with_seed_flag(
        movements.where(spec.is_issue() & has_real_order()),
        get_origin_lots(movements, spec),
    ).withColumn(
        "traced",
        F.coalesce(
            spec.is_consumption() & (F.col("is_seeded") | spec.names_family()),
            F.lit(False),
        ),
    )
    orders = issues.groupBy("order_id").agg(
        F.min(F.when(is_traced, F.col("entry_date"))).alias("order_date"),
        sum_abs("quantity", is_traced).cast("double").alias("family_quantity"),
        estimate_sheet_area(is_untraced).alias("area"),
        sum_abs("quantity", is_untraced & spec.names_family()).alias(
            "family_elsewhere"
        ),
        sum_abs("quantity", is_untraced & spec.names_carrier()).alias("carrier_issued"),
    )
    piece_quantity = F.col("quantity")
    layer_stats = layers.groupBy("product").agg(
        F.count("*").alias("all_layers"),
        F.count_if(spec.is_family_layer()).alias("family_layers"),
        F.count_if(spec.is_carrier_layer()).alias("carrier_layers"),
        F.avg(F.when(piece_quantity.between(1e-6, 1e18), piece_quantity)).alias(
            "piece_area"
        ),
    )
    dated_orders = orders.where(F.col("order_date").isNotNull()).join(
        latest_notifications.select("order_id", "product"), "order_id"
    )
    return (
        lookup_join(dated_orders, layer_stats, "product", "inner")
        .withColumn("area", F.coalesce("area", "piece_area", F.lit(1.0)))
        .withColumns(
            {
                name: _to_layer_equivalents(name, max_stacks)
                for name in ("family_elsewhere", "carrier_issued")
            }
        )
        .withColumn("plans_no_family", F.col("family_layers") == 0)
    )


def predict_family_quantity(
    movements: DataFrame,
    latest_notifications: DataFrame,
    layers: DataFrame,
    target: TableFolder,
    cutoff: datetime.date = DEFAULT_CUTOFF,
    spec: FamilySpec = DEFAULT_FAMILY,
    max_stacks: float = 2.0,
) -> Predictions:
    """Train on orders dated before `cutoff` and predict `expected_quantity` for the remaining orders.

    A linear model predicts family consumption in layer equivalents, which is independent of order size.
    Multiplying by the order's layer area converts that to a quantity. The baseline is the training median.
    Quantities are capped at `max_stacks` full layer stacks so that data entry errors cannot skew the fit.
    """
    is_training = F.col("order_date") < cutoff
    orders, train_stats = materialize_measured(
        build_order_features(movements, latest_notifications, layers, max_stacks, spec),
        "orders",
        median=F.percentile_approx(F.when(is_training, F.col("family_quantity")), 0.5),
    )
    test_df = orders.where(~is_training)
    with target.update() as txn:
        if train_stats["median"] is None:
            scored = test_df.withColumn("prediction", F.col("family_layers"))
        else:
            train_df = orders.where(is_training).withColumn(
                "label", _to_layer_equivalents("family_quantity", max_stacks)
            )
            stages = [
                VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features"),
                LinearRegression(solver="normal", regParam=0.001),
            ]
            scored = fit_and_reload(txn, stages, train_df).transform(test_df)
        expected = F.greatest("prediction", F.lit(0.0)) * F.col("area")
        predictions = scored.select(
            "order_id",
            "product",
            "family_quantity",
            expected.alias("expected_quantity"),
        )
        return publish_estimates(
            txn,
            predictions,
            "family_quantity",
            "expected_quantity",
            F.lit(train_stats["median"]),
        )
