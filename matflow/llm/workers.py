"""Helpers for running NumPy and Arrow code on the executors in size-bounded batches of text."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import matflow
from matflow.llm.arrays import slice_by_size
from matflow.llm.corpus import sanitized_text
from matflow.session import new_checkpoint_path
from matflow.sources.filesystem import ClusterPath

# Maps column names to NumPy arrays, Arrow arrays or lists.
ColumnBatch = Mapping[str, Sequence]

# Intermediate arrays take tens of times as much memory as the input text.
CHUNK_BYTES = 2 << 20

# Spark's default allows 64 MB per Arrow batch, which is copied several times across the JVM and Python. The
# limit is lowered unless the session sets it explicitly.
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make matflow importable on every executor, including those that join the cluster later."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(matflow.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = ClusterPath(spark, f"{new_checkpoint_path(spark, 'code')}.zip")
    archive_path.create(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.qualified())
    _contexts_with_package.add(spark.sparkContext)


def _prepare_arrow_udf(df: DataFrame, schema: str) -> pa.Schema:
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(2 * CHUNK_BYTES))
    return to_arrow_schema(StructType.fromDDL(schema))


def _text_slices(texts: pa.StringArray) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks with about `CHUNK_BYTES` in the `text` column. Individual texts are never split."""
    for batch in batches:
        for row_slice in _text_slices(batch["text"]):
            yield batch[row_slice]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Stream each partition through `func`."""
    arrow_schema = _prepare_arrow_udf(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(dict(columns), arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], ColumnBatch], schema: str
) -> DataFrame:
    """Apply `func` to each chunk from `iter_text_chunks`. The `text` column must not contain nulls."""
    return map_partitions(
        df, lambda batches: map(func, iter_text_chunks(batches)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group. The caller must ensure that every group fits in memory."""
    arrow_schema = _prepare_arrow_udf(df, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(dict(func(group)), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def with_text_columns(
    documents: DataFrame, func: Callable[[pa.StringArray], ColumnBatch], schema: str
) -> DataFrame:
    """Add the columns that `func` derives from `text`, replacing existing columns with the same names.

    Only the text is sent to the Python workers, with nulls as empty strings, and no shuffle is needed.
    """
    arrow_schema = _prepare_arrow_udf(documents, schema)

    def process_texts(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(dict(func(texts[row_slice])), arrow_schema)
            for row_slice in _text_slices(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not inline it into downstream filters and reprocess the text.
    text_udf = F.arrow_udf(process_texts, schema).asNondeterministic()
    temp_col = "_" * (1 + max(map(len, [*documents.columns, *arrow_schema.names])))
    derived = documents.withColumn(temp_col, text_udf(sanitized_text()))
    return derived.withColumns(
        {name: F.col(temp_col)[name] for name in arrow_schema.names}
    ).drop(temp_col)
