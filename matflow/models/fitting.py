"""Shared utilities for training, persisting and evaluating models."""

from __future__ import annotations

import datetime
import logging
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matflow.sources.table_folder import Transaction, FolderSnapshot

log = logging.getLogger(__name__)

PREDICTIONS = "predictions"
MODEL = "model"

# Train/test split date: order models are trained on earlier data and evaluated on the rest.
DEFAULT_CUTOFF = datetime.date(2025, 1, 1)

_ROWS_PER_PARTITION = 50_000
_MIN_PARTITIONS = 4


@dataclass(frozen=True)
class Evaluation:
    """Model and baseline values of a metric on the holdout set; both are None if the set is empty."""

    metric: str
    n_held_out: int
    model: float | None
    baseline: float | None


@dataclass(frozen=True)
class Predictions:
    rows: DataFrame
    evaluation: Evaluation


def repartition_deterministically(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition by the unique `key` and sort by it within each partition.

    A seeded model samples by row position, so reproducible training requires a deterministic row order.
    """
    num_partitions = max(n_rows // _ROWS_PER_PARTITION, _MIN_PARTITIONS)
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


def make_feature_hasher(
    input_col: str, output_col: str, num_features: int
) -> HashingTF:
    """Create a stage that hashes the values of an array column into a count vector of size `num_features`.

    Hashing avoids collecting or maintaining a vocabulary. Colliding values are summed rather than overwritten.
    """
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def fit_and_reload(
    txn: Transaction, stages: list, train_df: DataFrame
) -> PipelineModel:
    """Fit a pipeline, save it in the transaction and reload it, so that scoring validates the saved model."""
    Pipeline(stages=stages).fit(train_df).save(txn.attach(MODEL))
    return load_model(txn)


def load_model(folder: FolderSnapshot) -> PipelineModel:
    """Load the model most recently saved in the folder."""
    return PipelineModel.load(folder.attachment(MODEL))


def evaluate(
    txn: Transaction,
    df: DataFrame,
    metric: str,
    model_score: Column,
    baseline_score: Column,
) -> Evaluation:
    """Average the per-row scores, which must be null outside the holdout set, then record and log the result."""
    stats = df.agg(
        F.count(model_score),
        F.avg(model_score.cast("double")),
        F.avg(baseline_score.cast("double")),
    ).first()
    evaluation = Evaluation(metric, *stats)
    txn.note("evaluation", asdict(evaluation))
    log.info("%s: %s", txn.path, evaluation)
    return evaluation


def publish_estimates(
    txn: Transaction,
    df: DataFrame,
    actual_col: str,
    prediction_col: str,
    baseline: Column,
) -> Predictions:
    """Write numeric predictions and compute the mean absolute error over rows where `actual_col` is not null."""
    stored = txn.replace(PREDICTIONS, df)
    errors = (
        F.abs(F.col(actual_col) - prediction)
        for prediction in (F.col(prediction_col), baseline)
    )
    return Predictions(stored, evaluate(txn, stored, "mean absolute error", *errors))


def estimate_sheet_area(condition: Column) -> Column:
    """Return an aggregate that estimates an order's total area per layer from the issues matching `condition`.

    Most issues cover exactly one layer of glass or film, so the median issued quantity is used.
    """
    abs_quantity = F.abs("quantity").cast("double")
    return F.percentile_approx(
        F.when(condition & (abs_quantity > 0), abs_quantity), 0.5, 100
    )
