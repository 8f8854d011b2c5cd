"""Streaming jobs that maintain the movements table and its daily totals.

`raw` is a stream of movements in the source schema. Each function returns the started query; restarting
it on the same folder resumes from its checkpoint.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from matflow import schemas
from matflow.operators.cleaning import clean_movements
from matflow.operators.overview import DAILY_KEYS, daily_consumption
from matflow.plans.incremental import MOVEMENTS_LAYOUT, merge_update_batch
from matflow.sources.layout import TableLayout
from matflow.sources.plant import MOVEMENTS
from matflow.sources.table_folder import TableFolder
from matflow.spec import DEFAULT_FAMILY, FamilySpec
from matflow.streaming.sink import (
    start_foreach_batch,
    create_table_if_not_exists,
    maintain_summary,
    configure_trigger,
)

DAILY_CONSUMPTION = "daily_consumption"


def append_clean_movements(
    raw: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append cleaned movements to a plain Parquet table. Spark's file sink guarantees exactly-once writes."""
    return (
        configure_trigger(clean_movements(raw).writeStream, folder, interval)
        .format("parquet")
        .start(str(folder))
    )


def merge_update_stream(
    raw: DataFrame,
    target: TableFolder,
    interval: str | None = None,
    spec: FamilySpec = DEFAULT_FAMILY,
) -> StreamingQuery:
    """Upsert each micro-batch by id into the movements table, which `incremental.load_movements` may have created."""
    create_table_if_not_exists(target, MOVEMENTS, schemas.MOVEMENTS, MOVEMENTS_LAYOUT)
    return start_foreach_batch(
        raw, target, partial(merge_update_batch, spec=spec), interval
    )


def maintain_daily_consumption(
    raw: DataFrame, target: TableFolder, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the totals per day, material and movement type."""
    movements_df = clean_movements(raw).select(
        *DAILY_KEYS, "movement_id", "quantity", "amount"
    )
    return maintain_summary(
        movements_df,
        target,
        DAILY_CONSUMPTION,
        daily_consumption,
        TableLayout(merge_rule="daily_totals"),
        interval,
    )
