"""File-based streaming sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matflow.session import new_scratch_path
from matflow.sources.readers import FileSource, Source

# A replayed micro-batch has one file per core, unless that would leave fewer rows per file than this.
_MIN_ROWS_PER_FILE = 20_000


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that land in `folder` as a stream with the given schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def replay(
    spark: SparkSession, source: Source, schema: StructType, n_batches: int
) -> DataFrame:
    """Replay an existing table, unchanged, as a stream of about `n_batches` micro-batches.

    Use this to test a streaming job on historical data before pointing it at a live folder. A folder with
    enough Parquet files is read in place; any other source is first copied to files in the scratch space.
    """
    source_df = source.load(spark)
    is_streamable = (
        isinstance(source, FileSource)
        and source.file_format == "parquet"
        and source_df.schema == schema
    )
    if is_streamable and len(source_df.inputFiles()) >= n_batches:
        folder = str(source.path)
    else:
        folder = _split_into_files(source.read(spark, schema), n_batches)
    n_files = len(spark.read.schema(schema).parquet(folder).inputFiles())
    return read_file_stream(spark, folder, schema, math.ceil(n_files / n_batches))


def _split_into_files(df: DataFrame, n_batches: int) -> str:
    spark = df.sparkSession
    rows_per_batch = math.ceil(df.count() / n_batches)
    rows_per_core = math.ceil(rows_per_batch / spark.sparkContext.defaultParallelism)
    rows_per_file = min(rows_per_batch, max(rows_per_core, _MIN_ROWS_PER_FILE))
    folder = new_scratch_path(spark, "replay")
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    return folder
