"""Deduplication and upserts for movements loaded more than once. All inputs use the raw source schema.

The most recently loaded version is kept, and a null load date sorts as the oldest. Ties are broken by taking
the greatest row, comparing columns in schema order. This is a total order, so the result does not depend on
how versions are split into batches, on their arrival order, or on duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matflow import schemas
from matflow.functions.parsing import parse_signed_number
from matflow.operators.joins import semi_join, anti_join

DOCUMENT_LINE_KEYS = ("mandt", "doc_material", "posicion")

_LOADED_AT_COLUMN = "processdate"
_CONTENT_COLUMNS = [
    name for name in schemas.MOVEMENTS.names if name != _LOADED_AT_COLUMN
]


def _build_version_struct() -> Column:
    """Pack a row into a struct whose `max` is the latest version. Unlike a window, `max` aggregates map-side."""
    return F.struct(_LOADED_AT_COLUMN, *_CONTENT_COLUMNS)


def _unpack_version_columns(struct_name: str) -> list[str]:
    return [f"{struct_name}.{name}" for name in schemas.MOVEMENTS.names]


def filter_null_ids(raw_df: DataFrame) -> DataFrame:
    """Return the rows with a null id, which a table keyed by id must reject."""
    return raw_df.where(F.col("id").isNull())


def deduplicate_by_id(raw_df: DataFrame) -> DataFrame:
    """Return the latest version of each non-null id."""
    latest = (
        raw_df.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(_build_version_struct()).alias("winner"))
    )
    # Select the grouping key itself so that Spark preserves the input's range partitioning by id.
    return latest.select(
        [name if name == "id" else f"winner.{name}" for name in schemas.MOVEMENTS.names]
    )


def upsert_by_id(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `stored`, which has one row per id. Only ids present in `updates` are aggregated."""
    candidates = semi_join(stored, updates, "id").unionByName(updates)
    return anti_join(stored, updates, "id").unionByName(deduplicate_by_id(candidates))


def dedupe_document_lines(raw_df: DataFrame) -> DataFrame:
    """Return the latest version of each document line, with `n_copies`. Rows with an incomplete key pass through."""
    has_line_key = F.least(*[F.col(name).isNotNull() for name in DOCUMENT_LINE_KEYS])
    deduplicated = (
        raw_df.where(has_line_key)
        .groupBy(*DOCUMENT_LINE_KEYS)
        .agg(
            F.max(_build_version_struct()).alias("winner"),
            F.count("*").alias("n_copies"),
        )
        .select(*_unpack_version_columns("winner"), "n_copies")
    )
    return deduplicated.unionByName(
        raw_df.where(~has_line_key).withColumn("n_copies", F.lit(1))
    )


def snapshot_changes(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the ids that `updates` insert ('NEW') or modify ('CHANGED'), with changed columns and net deltas."""
    existing = semi_join(snapshot, updates, "id").select(
        "id", _build_version_struct().alias("row"), F.lit(True).alias("known")
    )
    incoming = updates.where(F.col("id").isNotNull()).select(
        "id", _build_version_struct(), F.lit(False)
    )
    version_pairs = (
        existing.union(incoming)
        .groupBy("id")
        .agg(
            F.max(F.when(F.col("known"), F.col("row"))).alias("old"),
            F.max("row").alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    changed_columns = [
        F.when(old.isNotNull() & ~old[name].eqNullSafe(new[name]), name)
        for name in _CONTENT_COLUMNS
    ]

    def compute_delta(column: str) -> Column:
        before, after = (
            F.coalesce(parse_signed_number(version[column]), F.lit(0))
            for version in (old, new)
        )
        return after - before

    return version_pairs.select(
        "id",
        F.when(old.isNull(), "NEW").otherwise("CHANGED").alias("change_type"),
        F.concat_ws(",", *changed_columns).alias("changed_columns"),
        compute_delta("cantidad").alias("quantity_change"),
        compute_delta("importe").alias("amount_change"),
    ).where((F.col("change_type") == "NEW") | (F.col("changed_columns") != ""))
