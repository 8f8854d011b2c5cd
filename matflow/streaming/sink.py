"""Exactly-once streaming writes to a `TableFolder`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from matflow.errors import ConflictError
from matflow.sources.layout import TableLayout
from matflow.sources.table_folder import Transaction, TableFolder

CHECKPOINT = "_checkpoint"

_PROGRESS_KEY = "stream_progress"


def configure_trigger(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> DataStreamWriter:
    """Trigger every `interval` (e.g. '1 minute'), or process the available files and stop if it is not set.

    The checkpoint is stored inside the output folder so that both are retained or deleted together.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", f"{folder}/{CHECKPOINT}").trigger(
        **trigger
    )


def create_table_if_not_exists(
    target: TableFolder,
    name: str,
    schema: StructType,
    layout: TableLayout | None = None,
) -> None:
    """Commit an empty table unless a previous run has already created it."""
    if name not in target.names():
        with target.update() as txn:
            txn.adopt(name, [], schema, layout)


def start_foreach_batch(
    stream_df: DataFrame,
    target: TableFolder,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that runs `process_batch(txn, batch_df)` in one transaction per micro-batch.

    The batch ID is stored in the commit to make writes idempotent. On restart, Spark replays the last
    batch that its checkpoint does not mark as complete; that batch is skipped if it was already committed.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        progress = target.notes().get(
            _PROGRESS_KEY, {"query_id": query_id, "batch_id": -1}
        )
        if progress["query_id"] != query_id:
            raise ConflictError(
                f"{target.path} was filled under another checkpoint; its rows would be doubled."
            )
        if batch_id > progress["batch_id"]:
            with target.update() as txn:
                process_batch(txn, batch_df)
                txn.note(_PROGRESS_KEY, {"query_id": query_id, "batch_id": batch_id})

    return configure_trigger(
        stream_df.writeStream.foreachBatch(commit_batch), target.path, interval
    ).start()


def maintain_summary(
    stream_df: DataFrame,
    target: TableFolder,
    name: str,
    aggregate: Callable[[DataFrame], DataFrame],
    layout: TableLayout,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges `aggregate(batch_df)` into a table without reading or rewriting historical data."""
    create_table_if_not_exists(target, name, aggregate(stream_df).schema, layout)
    return start_foreach_batch(
        stream_df,
        target,
        lambda txn, batch_df: txn.merge(name, aggregate(batch_df)),
        interval,
    )
