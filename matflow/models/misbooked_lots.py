"""Detect lots without an origin record that are likely family material booked under another name.

The origin rule cannot classify these lots. Lots that do have an origin record provide labeled examples
of how misbooked family material is consumed, so a classifier trained on them can score the rest.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matflow.functions.aggregates import sum_abs
from matflow.functions.text import is_not_blank
from matflow.models.fitting import PREDICTIONS, Predictions, evaluate, fit_and_reload
from matflow.operators.joins import lookup_join
from matflow.operators.layers import count_planned_family_layers
from matflow.session import materialize_measured
from matflow.sources.table_folder import TableFolder
from matflow.spec import DEFAULT_FAMILY, FamilySpec, has_real_order

FEATURE_COLUMNS = [
    "named_family_share",
    "named_carrier_share",
    "planned_share",
    "shortfall_share",
]

# One in every N lots with an origin record is held out for evaluation.
_HOLDOUT_MODULUS = 5


def build_lot_features(
    movements: DataFrame,
    latest_notifications: DataFrame,
    layers: DataFrame,
    spec: FamilySpec = DEFAULT_FAMILY,
) -> DataFrame:
    """Compute `FEATURE_COLUMNS` for each lot that was consumed under a non-family name.

    `n_rows` and `quantity` measure that non-family consumption. `named_family_share` is the fraction of
    the lot's consumption rows that name the family. The other shares are fractions of its non-family rows:
    those that name the carrier, those for products with planned family layers, and those for orders that
    booked fewer family layers than planned.
    `is_family` is the label from the origin warehouse, or null if the lot has no record there.
    """
    is_family_named = F.col("is_named")
    is_other_named = ~F.col("is_named")
    issues = movements.where(spec.is_issue()).withColumn(
        "is_named", spec.names_family()
    )
    booked_counts = (
        issues.where(is_family_named)
        .groupBy("order_id")
        .agg(F.count("*").alias("booked_layers"))
    )
    orders = latest_notifications.where(has_real_order()).join(
        booked_counts, "order_id", "left"
    )
    family_orders = lookup_join(
        orders,
        count_planned_family_layers(layers, spec).where(F.col("planned_layers") > 0),
        "product",
        "inner",
    )
    has_shortfall = F.coalesce("booked_layers", F.lit(0)) < F.col("planned_layers")

    def non_family_share(condition: Column) -> Column:
        return F.try_divide(
            F.count_if(is_other_named & condition), F.count_if(is_other_named)
        )

    consumption = issues.where(spec.is_consumption() & is_not_blank(F.col("lot")))
    lots = (
        lookup_join(
            consumption,
            family_orders.select("order_id", has_shortfall.alias("is_short")),
            "order_id",
        )
        .groupBy("lot")
        .agg(
            F.count_if(is_other_named).alias("n_rows"),
            sum_abs("quantity", is_other_named).cast("double").alias("quantity"),
            F.avg(is_family_named.cast("double")).alias("named_family_share"),
            non_family_share(spec.names_carrier()).alias("named_carrier_share"),
            non_family_share(F.col("is_short").isNotNull()).alias("planned_share"),
            non_family_share(F.col("is_short")).alias("shortfall_share"),
        )
        .where(F.col("n_rows") > 0)
    )
    labels = (
        movements.where(spec.in_origin())
        .groupBy("lot")
        .agg(F.bool_or(spec.names_family()).alias("is_family"))
    )
    return lots.join(labels, "lot", "left")


def score_lots(
    movements: DataFrame,
    latest_notifications: DataFrame,
    layers: DataFrame,
    target: TableFolder,
    spec: FamilySpec = DEFAULT_FAMILY,
) -> Predictions:
    """Predict the family probability (`score`) of each lot from `build_lot_features` with no origin record.

    The metric is the Brier score. The baseline predicts the base rate of family lots in the training set,
    which is also the fallback score if the training set contains only one class.
    """
    label = F.col("is_family").cast("double")
    is_held_out = F.pmod(F.xxhash64("lot"), F.lit(_HOLDOUT_MODULUS)) == 0
    lots, train_stats = materialize_measured(
        build_lot_features(movements, latest_notifications, layers, spec),
        "lots",
        share=F.avg(F.when(~is_held_out, label)),
    )
    base_rate = train_stats["share"] or 0.0
    with target.update() as txn:
        if 0 < base_rate < 1:
            train_df = lots.where(~is_held_out & label.isNotNull()).withColumn(
                "label", label
            )
            stages = [
                VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features"),
                LogisticRegression(regParam=0.003, tol=1e-4),
            ]
            scored = fit_and_reload(txn, stages, train_df).transform(lots)
            scored = scored.withColumn("score", vector_to_array("probability")[1])
        else:
            scored = lots.withColumn("score", F.lit(base_rate))
        unlabeled = scored.where(label.isNull()).select(
            "lot", "score", "n_rows", "quantity", *FEATURE_COLUMNS
        )
        errors = (
            (label - prediction) ** 2 for prediction in (F.col("score"), base_rate)
        )
        evaluation = evaluate(txn, scored.where(is_held_out), "Brier score", *errors)
        return Predictions(txn.replace(PREDICTIONS, unlabeled), evaluation)
