"""Save and load fitted models as `.npz` files on any file system that Spark supports.

The files contain only plain arrays and no pickles, so loading one cannot execute code.
"""

from __future__ import annotations

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from matflow.errors import SettingsError
from matflow.sources.filesystem import ClusterPath

_MODEL_KIND_KEY = "kind"


def save_arrays(
    spark: SparkSession, path: str, kind: str, /, **arrays: ArrayLike
) -> None:
    """Write the arrays to `path` atomically. Raises `ConflictError` if the file already exists."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **{_MODEL_KIND_KEY: kind}, **arrays)
    ClusterPath(spark, ClusterPath(spark, path).qualified()).create(buffer.getvalue())


def load_arrays(spark: SparkSession, path: str, kind: str) -> dict[str, np.ndarray]:
    """Load the arrays written by `save_arrays`. Raises `SettingsError` if the model is not of the given `kind`."""
    content = spark.read.format("binaryFile").load(str(path)).first()["content"]
    arrays = dict(np.load(io.BytesIO(content)))
    if arrays.pop(_MODEL_KIND_KEY, None) != kind:
        raise SettingsError(f"{path} does not hold a {kind} model.")
    return arrays
