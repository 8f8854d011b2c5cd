"""Streaming jobs for lot tracing and lot usage. `raw` is a stream of movements in the source schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matflow.operators.cleaning import clean_movements
from matflow.operators.joins import lookup_join
from matflow.operators.lineage import (
    TRACE_COLUMNS,
    lineage_label,
    get_origin_lots,
    with_seed_flag,
)
from matflow.operators.lots import MAX_IDLE_DAYS, get_usage_days
from matflow.session import run_concurrently, staged
from matflow.sources.layout import TableLayout
from matflow.sources.table_folder import Transaction, TableFolder
from matflow.spec import DEFAULT_FAMILY, FamilySpec
from matflow.streaming.sink import (
    start_foreach_batch,
    create_table_if_not_exists,
    maintain_summary,
)

FAMILY_MOVEMENTS = "family_movements"
SEEDED_LOTS = "seeded_lots"
PENDING_MOVEMENTS = "undecided_movements"
USAGE_INTERVALS = "usage_spells"


def maintain_family_trace(
    raw: DataFrame,
    target: TableFolder,
    interval: str | None = None,
    spec: FamilySpec = DEFAULT_FAMILY,
) -> StreamingQuery:
    """Append each `trace_origin` row to `family_movements` in the first micro-batch that can identify it.

    Consumption not yet matched to the family is buffered in `undecided_movements` and emitted when its lot's
    first origin row arrives. That table is sorted by lot, so only key ranges covering new seed lots are read.
    A lot is seeded only once, so emitted rows can safely stay in the buffer until their files are compacted.
    """
    movements_df = clean_movements(raw).select(*TRACE_COLUMNS)
    create_table_if_not_exists(
        target, FAMILY_MOVEMENTS, _with_lineage_label(movements_df, spec).schema
    )
    create_table_if_not_exists(
        target, PENDING_MOVEMENTS, movements_df.schema, TableLayout("lot")
    )
    create_table_if_not_exists(
        target, SEEDED_LOTS, movements_df.select("lot").schema, TableLayout("lot")
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        with staged(batch_df) as staged_df:
            _trace_batch(txn, staged_df, spec)

    return start_foreach_batch(
        movements_df.where(spec.is_consumption() | spec.in_origin()),
        target,
        process_batch,
        interval,
    )


def _trace_batch(txn: Transaction, batch_df: DataFrame, spec: FamilySpec) -> None:
    def drop_seeded_lots(df: DataFrame) -> DataFrame:
        return lookup_join(df, previous_seeds, "lot", "left_anti", match_null=True)

    previous_seeds = txn.read(SEEDED_LOTS)
    seeds_in_range = txn.read(SEEDED_LOTS, near=batch_df)
    with staged(
        lookup_join(
            get_origin_lots(batch_df, spec),
            seeds_in_range,
            "lot",
            "left_anti",
            match_null=True,
        )
    ) as new_seeds:
        consumption_df = with_seed_flag(
            batch_df.where(spec.is_consumption()), seeds_in_range.union(new_seeds)
        )
        is_family = F.col("is_seeded") | spec.names_family()
        pending_df = txn.read(PENDING_MOVEMENTS, near=new_seeds)
        matched_df = lookup_join(
            pending_df, new_seeds, "lot", "left_semi", match_null=True
        )
        family_df = (
            consumption_df.where(is_family).drop("is_seeded").unionByName(matched_df)
        )
        run_concurrently(
            txn.spark,
            lambda: txn.append(FAMILY_MOVEMENTS, _with_lineage_label(family_df, spec)),
            lambda: txn.append(
                PENDING_MOVEMENTS,
                consumption_df.where(~is_family).drop("is_seeded"),
                drop_seeded_lots,
            ),
            lambda: txn.append(SEEDED_LOTS, new_seeds),
        )


def _with_lineage_label(family_df: DataFrame, spec: FamilySpec) -> DataFrame:
    return family_df.withColumn("lineage", lineage_label(spec.names_family(), spec))


def maintain_usage_intervals(
    raw: DataFrame,
    target: TableFolder,
    interval: str | None = None,
    max_idle_days: int = MAX_IDLE_DAYS,
) -> StreamingQuery:
    """Incrementally update each lot's continuous usage intervals. A late row can extend an interval or merge two."""
    movements_df = clean_movements(raw).select(
        "lot", "movement_type", "entry_date", "quantity"
    )
    layout = TableLayout(
        merge_rule="usage_spells", rule_settings={"max_idle_days": max_idle_days}
    )
    return maintain_summary(
        movements_df, target, USAGE_INTERVALS, get_usage_days, layout, interval
    )
