"""Predict an order's layer composition from the materials it consumed, so that pending orders are covered too."""

from __future__ import annotations

import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matflow.functions.aggregates import total
from matflow.models import fitting
from matflow.models.fitting import DEFAULT_CUTOFF, PREDICTIONS, Predictions
from matflow.operators.as_built import parse_sheet_kind, get_sheet_patterns
from matflow.operators.joins import semi_join
from matflow.operators.lineage import trace_origin
from matflow.operators.products import label_orders_by_composition
from matflow.session import materialize, materialize_measured
from matflow.sources.table_folder import Transaction, TableFolder
from matflow.spec import DEFAULT_FAMILY, FamilySpec, has_real_order

# Number of hash buckets for the material code features.
_NUM_MATERIAL_FEATURES = 256


def build_order_features(
    issues: DataFrame, spec: FamilySpec = DEFAULT_FAMILY
) -> DataFrame:
    """Build per-order features: the issue count and equivalent number of layers for each sheet kind.

    Family and carrier are also aggregated together, since one is often booked as the other. `materials` lists
    the order's material codes, which identify the most frequently made products.
    """
    kind = F.col("kind")
    conditions = [kind == name for name in get_sheet_patterns(spec)] + [
        kind.isin(spec.name, spec.carrier_name)
    ]
    abs_quantity = F.abs("quantity").cast("double")
    sheet_area = fitting.estimate_sheet_area(kind.isNotNull())
    features = []
    for idx, condition in enumerate(conditions):
        features.append(F.count_if(condition).alias(f"issues_{idx}"))
        features.append(
            F.coalesce(
                total(F.when(condition, abs_quantity)) / sheet_area, F.lit(0)
            ).alias(f"layers_{idx}")
        )
    materials = F.collect_set(F.coalesce("material", F.lit(""))).alias("materials")
    return (
        issues.withColumn("kind", parse_sheet_kind(spec))
        .groupBy("order_id")
        .agg(materials, *features)
    )


def predict_composition(
    movements: DataFrame,
    latest: DataFrame,
    layers: DataFrame,
    target: TableFolder,
    cutoff: datetime.date = DEFAULT_CUTOFF,
    spec: FamilySpec = DEFAULT_FAMILY,
) -> Predictions:
    """Train on the labelled family orders dated before `cutoff`, and predict all other family orders.

    The model is a random forest that uses only an order's own issues as features. The baseline always predicts
    the majority class of the training set.
    """
    labelled = label_orders_by_composition(
        trace_origin(movements, spec).where(has_real_order()), latest, layers, spec
    )
    label = F.col("composition")
    is_training = F.coalesce(
        label.isNotNull() & (F.col("order_date") < cutoff), F.lit(False)
    )
    labelled, label_stats = materialize_measured(
        labelled,
        "labels",
        n_training=F.count_if(is_training),
        commonest=F.mode(F.when(is_training, label), deterministic=True),
    )
    features = build_order_features(
        semi_join(movements.where(spec.is_issue()), labelled, "order_id"), spec
    )
    orders = materialize(features.join(labelled, "order_id"), "orders")

    with target.update() as txn:
        if label_stats["n_training"]:
            training = fitting.repartition_deterministically(
                orders.where(is_training), "order_id", label_stats["n_training"]
            )
            scored = _fit_forest(
                txn, training, features.drop("order_id", "materials").columns
            ).transform(orders)
        else:
            scored = orders.withColumn(
                "predicted_composition", F.lit(None).cast("string")
            )
        held_out = scored.where(~is_training).withColumnRenamed(
            "composition", "actual_composition"
        )
        predictions = txn.replace(
            PREDICTIONS,
            held_out.select("order_id", "actual_composition", "predicted_composition"),
        )
        actual = F.col("actual_composition")
        accuracy_exprs = (
            actual == F.col("predicted_composition"),
            actual == label_stats["commonest"],
        )
        return Predictions(
            predictions, fitting.evaluate(txn, predictions, "accuracy", *accuracy_exprs)
        )


def _fit_forest(
    txn: Transaction, training: DataFrame, numeric_cols: list[str]
) -> PipelineModel:
    label_indexer = StringIndexer(inputCol="composition", outputCol="label").fit(
        training
    )
    stages = [
        label_indexer,
        fitting.make_feature_hasher(
            "materials", "has_material", _NUM_MATERIAL_FEATURES
        ),
        VectorAssembler(
            inputCols=["has_material", *numeric_cols], outputCol="features"
        ),
        RandomForestClassifier(
            numTrees=16, maxDepth=8, maxBins=16, featureSubsetStrategy="0.3", seed=1
        ),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_composition",
            labels=label_indexer.labels,
        ),
    ]
    return fitting.fit_and_reload(txn, stages, training)
