"""Spark session setup, and shared scratch storage that jobs use to truncate lineage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from matflow.errors import SettingsError
from matflow.sources.filesystem import ClusterPath

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# This many rows of the widest table (movements) use about 100 MB in a sort or aggregation task.
ROWS_PER_TASK = 250_000

_scratch_folders: list[str] = []


def build_session(
    app_name: str = "matflow",
    master: str | None = None,
    spark_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library defaults. If `master` is omitted, `spark-submit` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(spark_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses every core and limits each partition to about `ROWS_PER_TASK` rows.

    Adaptive query execution never exceeds the configured count for a sort or aggregation, regardless of input size.
    """
    return max(spark.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK))


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise SettingsError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="matflow-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared checkpoint directory. `cleanup_scratch` does not delete it."""
    return (
        f"{_get_checkpoint_root(spark).rstrip('/')}/matflow-{label}-{uuid.uuid4().hex}"
    )


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared checkpoint directory, registered for deletion by `cleanup_scratch`."""
    folder = new_checkpoint_path(spark, label)
    _scratch_folders.append(folder)
    return folder


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete the scratch directories created by this process. DataFrames that read from them become unusable."""
    while _scratch_folders:
        ClusterPath(spark, _scratch_folders.pop()).remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss and truncates the query plan, which iterative jobs
    need. It also gives Spark accurate size statistics for planning the next join.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, label))


def materialize_measured(
    rows: DataFrame, label: str, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and return the result with the values of `aggregates`, observed in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return materialize(observed_df, label), observation.get


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` and delete the files on exit, so long-running streams don't accumulate scratch data."""
    spark = rows.sparkSession
    folder = new_checkpoint_path(spark, "staged")
    try:
        yield _write_and_read(rows, folder)
    finally:
        ClusterPath(spark, folder).remove()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
