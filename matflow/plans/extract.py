"""Extract source tables into Snappy Parquet snapshots, each with a run manifest."""

from __future__ import annotations

import logging
import time
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matflow import schemas
from matflow.errors import ConflictError, SettingsError
from matflow.operators.cleaning import stage_notifications
from matflow.operators.lineage import trace_origin
from matflow.operators.products import get_family_products
from matflow.operators.status import get_latest_order_product
from matflow.session import run_concurrently, materialize
from matflow.sources.filesystem import ClusterPath
from matflow.sources.plant import (
    BOM_LAYERS,
    MOVEMENTS,
    NOTIFICATIONS,
    PRODUCT_HEADERS,
    SCHEMAS,
    PlantTables,
)
from matflow.sources.readers import KeyRange, Source
from matflow.sources.table_folder import Transaction, TableFolder
from matflow.spec import DEFAULT_FAMILY, LAYER_ITEM_CATEGORY, PREPACK_STAGE, FamilySpec

log = logging.getLogger(__name__)

MANIFESTS = "manifests"
DEFAULT_CHUNKS = 64

# Completed chunks are staged in this table so that snapshot readers never see them.
_STAGING_TABLE = f"{MOVEMENTS}_unfinished"
_CHUNK_KEY = "id"


def get_manifest(target: TableFolder, table: str) -> dict | None:
    """Return the manifest of a published snapshot. Every run's manifest is also stored as JSON under `manifests`."""
    return target.notes().get(f"{table}_manifest")


def extract_movements(
    source: Source, target: TableFolder, run_id: str | None = None
) -> dict:
    """Replace the movement snapshot with an exact copy of the source, and return the manifest."""
    start_time = time.monotonic()
    df = source.read(target.spark, schemas.MOVEMENTS)
    source_rows = source.count(target.spark)
    with target.update() as txn:
        copied_rows = txn.replace(MOVEMENTS, df).count()
        if copied_rows != source_rows:
            log.warning(
                "The source had %d rows when counted, but %d were copied.",
                source_rows,
                copied_rows,
            )
        run_metadata = {
            "run_id": run_id,
            "source_rows": source_rows,
            "rows": copied_rows,
        }
        _record_manifest(
            txn, MOVEMENTS, source, time.monotonic() - start_time, run_metadata
        )
    return _write_manifest(target, MOVEMENTS)


def extract_notifications(
    source: Source,
    target: TableFolder,
    run_id: str | None = None,
    stage: str = PREPACK_STAGE,
) -> dict:
    """Replace the snapshot of one stage's notifications, with normalized order ids, and return the manifest."""
    start_time = time.monotonic()
    df = stage_notifications(source.read(target.spark, schemas.NOTIFICATIONS), stage)
    with target.update() as txn:
        run_metadata = {
            "run_id": run_id,
            "stage": stage,
            "rows": txn.replace(NOTIFICATIONS, df).count(),
        }
        _record_manifest(
            txn, NOTIFICATIONS, source, time.monotonic() - start_time, run_metadata
        )
    return _write_manifest(target, NOTIFICATIONS)


def extract_family_catalogue(
    plant: PlantTables, target: TableFolder, spec: FamilySpec = DEFAULT_FAMILY
) -> None:
    """Replace the header and layer snapshots with the distinct rows for products made by the family's orders.

    The product filter is pushed down to database sources. Product codes that are not plain integers are skipped.
    """
    family_products = get_family_products(
        trace_origin(plant.movements, spec),
        get_latest_order_product(plant.notifications),
    )
    numeric_code = F.col("product").try_cast("long")
    product_keys = materialize(
        family_products.where(numeric_code.cast("string") == F.col("product")).select(
            numeric_code.alias("material")
        ),
        "products",
    )

    def read_product_rows(table: str) -> DataFrame:
        return (
            plant.source(table)
            .read_keys(plant.spark, SCHEMAS[table], product_keys)
            .distinct()
        )

    with target.update() as txn:
        run_concurrently(
            plant.spark,
            lambda: txn.replace(PRODUCT_HEADERS, read_product_rows(PRODUCT_HEADERS)),
            lambda: txn.replace(
                BOM_LAYERS,
                read_product_rows(BOM_LAYERS).where(
                    F.col("tipo_posicion") == LAYER_ITEM_CATEGORY
                ),
            ),
        )


def _record_manifest(
    txn: Transaction,
    table: str,
    source: Source,
    elapsed_seconds: float,
    run_metadata: dict,
) -> None:
    (snapshot_path,) = txn.locations(table)
    manifest = {
        "extracted_at": datetime.now(UTC).isoformat(timespec="seconds"),
        "source": source.describe(),
        **run_metadata,
        "seconds": round(elapsed_seconds, 2),
        "megabytes": round(
            ClusterPath(txn.spark, snapshot_path).size_in_bytes() / 2**20, 2
        ),
        "path": snapshot_path,
        "manifest": f"{txn.path}/{MANIFESTS}/{txn.new_subfolder(table)}.json",
    }
    txn.note(f"{table}_manifest", manifest)


def _write_manifest(target: TableFolder, table: str) -> dict:
    """Write the manifest file if missing. Call after the commit, so a manifest never exists without its snapshot."""
    manifest = get_manifest(target, table)
    manifest_path = ClusterPath(target.spark, manifest["manifest"])
    if not manifest_path.exists():
        manifest_path.create_json(manifest)
        log.info(
            "Copied %d rows from %s in %.1f s.",
            manifest["rows"],
            manifest["source"],
            manifest["seconds"],
        )
    return manifest


def extract_movements_in_chunks(
    source: Source,
    target: TableFolder,
    run_id: str,
    portions: int = DEFAULT_CHUNKS,
    max_portions: int | None = None,
) -> dict | None:
    """Extract the movements in id-range chunks of similar row count, so that an interrupted run can resume.

    Call again with the same `run_id` to resume; this is a no-op once the run is complete. `max_portions`
    limits the number of chunks copied per call, for example to fit a maintenance window. Returns the
    manifest, or None while chunks remain.

    Readers see the previous snapshot until all chunks are copied and their total row count matches the
    source count at the start of the run. A mismatch means the source has changed and raises `ConflictError`.
    """
    if portions < 1:
        raise SettingsError(f"An extract has at least one portion; got {portions}.")
    manifest = get_manifest(target, MOVEMENTS)
    if manifest and manifest["run_id"] == run_id:
        return _write_manifest(target, MOVEMENTS)
    if target.notes().get(_STAGING_TABLE, {}).get("run_id") != run_id:
        _plan_chunks(source, target, run_id, portions)

    plan = target.notes()[_STAGING_TABLE]
    pending_chunks = range(len(plan["copied"]), len(plan["ranges"]))
    for chunk_index in pending_chunks[:max_portions]:
        _copy_chunk(source, target, chunk_index)
    return (
        None
        if pending_chunks[:max_portions] != pending_chunks
        else _publish_chunks(source, target)
    )


def _plan_chunks(
    source: Source, target: TableFolder, run_id: str, portions: int
) -> None:
    schemas.require_columns(
        source.load(target.spark), schemas.MOVEMENTS, source.describe()
    )
    key_range = source.key_range(target.spark, _CHUNK_KEY) or KeyRange(0, 0)
    lower_bounds = sorted(
        {
            key_range.lowest,
            *source.key_cuts(target.spark, _CHUNK_KEY, key_range, portions),
        }
    )
    ranges = list(
        zip(
            lower_bounds,
            [*(bound - 1 for bound in lower_bounds[1:]), key_range.highest],
        )
    )
    plan = {
        "run_id": run_id,
        "source_rows": source.count(target.spark),
        "ranges": ranges,
        "copied": [],
    }
    with target.update() as txn:
        txn.adopt(_STAGING_TABLE, [], schemas.MOVEMENTS)
        txn.note(_STAGING_TABLE, plan)


def _read_chunk(
    spark: SparkSession, source: Source, ranges: list, chunk_index: int
) -> DataFrame:
    key_range = KeyRange(*ranges[chunk_index])
    key = F.col(_CHUNK_KEY)
    in_chunk = (
        key.between(*key_range) | key.isNull()
        if chunk_index == 0
        else key.between(*key_range)
    )
    return source.read(spark, schemas.MOVEMENTS, focus=key_range).where(in_chunk)


def _copy_chunk(source: Source, target: TableFolder, chunk_index: int) -> None:
    """Stage one chunk. Each attempt writes to a new subfolder, so partial output from a failure is never read."""
    start_time = time.monotonic()
    with target.update() as txn:
        plan = txn.notes()[_STAGING_TABLE]
        subfolder = txn.write_files(
            MOVEMENTS, _read_chunk(target.spark, source, plan["ranges"], chunk_index)
        )
        copied_chunks = [
            *plan["copied"],
            {"subfolder": subfolder, "seconds": time.monotonic() - start_time},
        ]
        txn.adopt(
            _STAGING_TABLE,
            [chunk["subfolder"] for chunk in copied_chunks],
            schemas.MOVEMENTS,
        )
        txn.note(_STAGING_TABLE, {**plan, "copied": copied_chunks})
    log.info("Copied portion %d of %d.", len(copied_chunks), len(plan["ranges"]))


def _consolidate_chunk_files(
    target: TableFolder, first_subfolder: str, other_subfolders: list[str]
) -> None:
    """Move all part files into the first chunk's subfolder. Safe to retry after an interruption."""
    root = ClusterPath(target.spark, target.path)
    for subfolder in other_subfolders:
        for name in (root / subfolder).children():
            if name.startswith("part-"):
                (root / subfolder / name).move_to(root / first_subfolder / name)


def _publish_chunks(source: Source, target: TableFolder) -> dict:
    with target.update() as txn:
        plan = txn.notes()[_STAGING_TABLE]
        first_subfolder, *other_subfolders = (
            chunk["subfolder"] for chunk in plan["copied"]
        )
        _consolidate_chunk_files(target, first_subfolder, other_subfolders)
        copied_rows = txn.adopt(MOVEMENTS, [first_subfolder], schemas.MOVEMENTS).count()
        if copied_rows != plan["source_rows"]:
            raise ConflictError(
                f"Run {plan['run_id']} copied {copied_rows} rows, but the source had {plan['source_rows']} when it "
                "began. The source has changed; start a run with a new id."
            )
        txn.drop(_STAGING_TABLE)
        txn.note(_STAGING_TABLE, {})
        run_metadata = {
            "run_id": plan["run_id"],
            "source_rows": copied_rows,
            "rows": copied_rows,
            "portions": len(plan["copied"]),
        }
        elapsed_seconds = sum(chunk["seconds"] for chunk in plan["copied"])
        _record_manifest(txn, MOVEMENTS, source, elapsed_seconds, run_metadata)
    return _write_manifest(target, MOVEMENTS)
