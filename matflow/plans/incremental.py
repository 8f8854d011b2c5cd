"""Incrementally update stored tables from batches of new and corrected movements.

A merge writes only the rows its batch changes, regardless of table or batch size. Changes are merged on read
and visible immediately (see `sources.layout`); run `Transaction.compact` when reads become too slow.

Every function operates on a `Transaction`, so the caller decides which changes are committed together::

    with folder.update() as txn:
        merge_movements(txn, updates)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matflow.operators import versions
from matflow.operators.cleaning import clean_movements
from matflow.operators.joins import semi_join, lookup_join, bloom_prefilter
from matflow.operators.lineage import trace_origin
from matflow.operators.lots import lot_summary
from matflow.session import run_concurrently, estimate_num_partitions, staged
from matflow.sources.layout import REVISION, TableLayout
from matflow.sources.plant import MOVEMENTS
from matflow.sources.table_folder import Transaction
from matflow.spec import DEFAULT_FAMILY, FamilySpec

QUARANTINE = "quarantine"
LOT_SUMMARY = "lot_summary"

# Secondary index of the movements that affect the lot summary, sorted by lot, with only the columns cleaning needs.
LOT_INDEX = "lot_index"
_INDEXED_COLUMNS = (
    "id",
    "registrado_el",
    "material",
    "texto_mate",
    "almacen",
    "lote",
    "orden",
    "clase_mov",
    "cantidad",
    "unidad",
    "importe",
)

MOVEMENTS_LAYOUT = TableLayout("id", "latest_load")
_LOT_INDEX_LAYOUT = TableLayout(
    "lote", "latest_revision", {"key": "id", "required": "almacen"}
)
_LOT_SUMMARY_LAYOUT = TableLayout(
    "lot", "latest_revision", {"key": "lot", "required": "material"}
)


def load_movements(draft: Transaction, snapshot: DataFrame) -> DataFrame:
    """Initialize the table keyed by id from a raw snapshot, and the quarantine table from rows with a null id."""
    # A single range shuffle on id serves both deduplication and the table's sort order.
    partitioned = snapshot.dropna(subset="id").repartitionByRange(
        estimate_num_partitions(draft.spark, snapshot.count()), "id"
    )
    movements, _ = run_concurrently(
        draft.spark,
        lambda: draft.replace(
            MOVEMENTS, versions.deduplicate_by_id(partitioned), MOVEMENTS_LAYOUT
        ),
        lambda: draft.replace(QUARANTINE, versions.filter_null_ids(snapshot)),
    )
    return movements


def merge_movements(draft: Transaction, updates: DataFrame) -> None:
    """Upsert raw `updates` into the keyed table; see `versions` for the conflict resolution rules.

    The merge is idempotent for the keyed table. The quarantine table is an append-only log, and
    records a row each time it is rejected.
    """
    run_concurrently(
        draft.spark,
        lambda: draft.merge(MOVEMENTS, versions.deduplicate_by_id(updates)),
        lambda: draft.append(QUARANTINE, versions.filter_null_ids(updates)),
    )


def _summarize_lots(raw_df: DataFrame, spec: FamilySpec) -> DataFrame:
    return lot_summary(trace_origin(clean_movements(raw_df), spec))


def _build_lot_index_entries(raw_df: DataFrame, spec: FamilySpec) -> DataFrame:
    in_tracked_warehouse = F.col("almacen").isin(
        *spec.origin_warehouses, *spec.production_warehouses
    )
    return raw_df.where(in_tracked_warehouse & F.col("lote").isNotNull()).select(
        *_INDEXED_COLUMNS
    )


def load_lot_summary(
    draft: Transaction, snapshot: DataFrame, spec: FamilySpec = DEFAULT_FAMILY
) -> None:
    """Run `load_movements`, then build the lot index and lot summary from the keyed table."""
    lot_index = draft.replace(
        LOT_INDEX,
        _build_lot_index_entries(load_movements(draft, snapshot), spec),
        _LOT_INDEX_LAYOUT,
    )
    draft.replace(LOT_SUMMARY, _summarize_lots(lot_index, spec), _LOT_SUMMARY_LAYOUT)


def merge_lot_summary(
    draft: Transaction, updates: DataFrame, spec: FamilySpec = DEFAULT_FAMILY
) -> None:
    """Run `merge_movements`, then recompute the summary for the old and new lots of the updated movements.

    The origin rule depends only on a movement's own lot, so no other lot can change. Recomputing the whole
    lot lets a late-arriving origin row add earlier consumption, and a correction remove it. When a movement
    changes lot, a tombstone is written under its previous lot to supersede the old index entry.
    If the stored index has different columns, it is rebuilt first.
    """
    if tuple(draft.read(LOT_INDEX).columns) != _INDEXED_COLUMNS:
        draft.replace(
            LOT_INDEX,
            _build_lot_index_entries(draft.read(MOVEMENTS), spec),
            _LOT_INDEX_LAYOUT,
        )

    valid_updates = updates.where(F.col("id").isNotNull())
    candidates = semi_join(
        bloom_prefilter(draft.read(MOVEMENTS, near=valid_updates), valid_updates, "id"),
        valid_updates,
        "id",
    ).unionByName(valid_updates)
    merge_movements(draft, updates)
    with staged(candidates) as staged_candidates:
        id_lot_pairs = staged_candidates.select("id", "lote").dropna().distinct()
        index_entries = _build_lot_index_entries(
            versions.deduplicate_by_id(staged_candidates), spec
        ).unionByName(id_lot_pairs, allowMissingColumns=True)
        draft.merge(
            LOT_INDEX,
            index_entries.withColumn(REVISION, F.lit(draft.n_merges(LOT_INDEX))),
        )

        affected_lots = id_lot_pairs.select("lote").distinct()
        lot_movements = lookup_join(
            draft.read(LOT_INDEX, near=affected_lots), affected_lots, "lote", "inner"
        )
        summary_updates = _summarize_lots(lot_movements, spec).unionByName(
            affected_lots.toDF("lot"), allowMissingColumns=True
        )
        draft.merge(
            LOT_SUMMARY,
            summary_updates.withColumn(REVISION, F.lit(draft.n_merges(LOT_SUMMARY))),
        )


def merge_update_batch(
    draft: Transaction, updates: DataFrame, spec: FamilySpec = DEFAULT_FAMILY
) -> None:
    """Merge `updates` into the keyed table, and into the lot summary if it exists."""
    if LOT_SUMMARY in draft.names():
        merge_lot_summary(draft, updates, spec)
    else:
        merge_movements(draft, updates)
