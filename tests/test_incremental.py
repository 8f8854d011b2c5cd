from datetime import datetime

import pytest

from matflow import TableFolder
from matflow.errors import ConflictError
from matflow.plans import incremental
from matflow.sources.layout import TableLayout
from matflow.sources.plant import MOVEMENTS
from tests.builders import movement, origin_receipt, raw_movements_df, values

MONDAY = datetime(2024, 1, 1)
TUESDAY = datetime(2024, 1, 2)


def merge(folder: TableFolder, rows: list[dict]) -> None:
    with folder.update() as txn:
        incremental.merge_update_batch(txn, raw_movements_df(folder.spark, rows))


def compact_all_tables(folder: TableFolder) -> None:
    with folder.update() as txn:
        for table_name in txn.names():
            txn.compact(table_name)


@pytest.mark.parametrize("settle_between", [False, True])
def test_upsert_keeps_latest_record_regardless_of_batching_and_order(
    spark, folder, settle_between
):
    snapshot = [
        movement(id=movement_id, lote="old", processdate=MONDAY)
        for movement_id in (1, 2, 3, None)
    ]
    updates = [
        movement(id=1, lote=None, processdate=TUESDAY),
        movement(id=2, lote="undated", processdate=None),
        movement(id=3, lote="tie", processdate=MONDAY),
        movement(id=9_000, lote="new"),
        movement(id=None, lote="rejected"),
    ]
    with folder.update() as txn:
        incremental.load_movements(txn, raw_movements_df(spark, snapshot))
    merge(folder, updates[2:])
    if settle_between:
        compact_all_tables(folder)
    merge(folder, updates[:3])
    assert values(folder.read(MOVEMENTS), "id", "lote") == [
        (1, None),
        (2, "old"),
        (3, "tie"),
        (9_000, "new"),
    ]
    assert values(folder.read(incremental.QUARANTINE), "lote") == ["old", "rejected"]


def test_upserts_are_visible_immediately_and_only_compaction_rewrites_base_files(
    spark, folder
):
    with folder.update() as txn:
        incremental.load_movements(
            txn,
            raw_movements_df(
                spark, [movement(id=n, processdate=MONDAY) for n in range(2)]
            ),
        )
    (base_path,) = folder.locations(MOVEMENTS)
    merge(
        folder, [movement(id=n, lote="new", processdate=TUESDAY) for n in range(1, 30)]
    )
    assert values(folder.read(MOVEMENTS), "lote") == ["L", *["new"] * 29]
    assert base_path in folder.locations(MOVEMENTS) and sorted(folder.names()) == [
        MOVEMENTS,
        incremental.QUARANTINE,
    ]

    compact_all_tables(folder)
    assert values(spark.read.parquet(*folder.locations(MOVEMENTS)), "lote") == [
        "L",
        *["new"] * 29,
    ]
    assert base_path in folder.superseded() and folder.n_merges(MOVEMENTS) == 0


def test_unkeyed_snapshot_rejects_upserts(spark, folder):
    folder.publish(MOVEMENTS, raw_movements_df(spark, [movement(), movement()]))
    with pytest.raises(ConflictError, match="takes no changes"):
        merge(folder, [movement()])


def test_updates_add_and_remove_lots_in_summary(spark, folder):
    snapshot = [
        movement(id=1, lote="late"),
        origin_receipt("revoked", id=2),
        movement(id=3, lote="revoked"),
        movement(id=4, lote="wrong", texto_mate="PU Y3"),
        movement(id=5, lote="steady", texto_mate="PU Y3"),
    ]
    updates = [
        origin_receipt("late", id=6),
        origin_receipt("revoked", id=2, almacen="PP01", processdate=TUESDAY),
        movement(id=4, lote="right", texto_mate="PU Y3", processdate=TUESDAY),
    ]
    with folder.update() as txn:
        incremental.load_lot_summary(txn, raw_movements_df(spark, snapshot))
    assert values(folder.read(incremental.LOT_SUMMARY), "lot") == [
        "revoked",
        "steady",
        "wrong",
    ]
    for _ in range(2):
        merge(folder, updates)
        summary_df = folder.read(incremental.LOT_SUMMARY)
        assert values(summary_df, "lot", "n_movements") == [
            ("late", 1),
            ("right", 1),
            ("steady", 1),
        ]

    merge(
        folder,
        [
            movement(
                id=4, lote="wrong", texto_mate="PU Y3", processdate=datetime(2024, 1, 3)
            )
        ],
    )
    assert values(folder.read(incremental.LOT_SUMMARY), "lot") == [
        "late",
        "steady",
        "wrong",
    ]


def test_full_movement_rows_are_shuffled_only_once(spark, folder, write_plans):
    with folder.update() as txn:
        incremental.load_lot_summary(
            txn,
            raw_movements_df(
                spark, [origin_receipt("L", id=1), movement(id=2), movement(id=2)]
            ),
        )
    assert write_plans[MOVEMENTS].count("Exchange") == 1
    assert "usuario" not in folder.read(incremental.LOT_INDEX).columns
    assert values(folder.read(incremental.LOT_SUMMARY), "lot", "n_movements") == [
        ("L", 1)
    ]


def test_movement_removed_from_lot_stays_excluded_when_lot_is_recomputed(spark, folder):
    with folder.update() as txn:
        incremental.load_lot_summary(
            txn,
            raw_movements_df(
                spark, [origin_receipt("L", id=1), movement(id=2), movement(id=3)]
            ),
        )
        # Write an index with all movement columns, which the first merge must rebuild.
        txn.replace(incremental.LOT_INDEX, txn.read(MOVEMENTS), TableLayout("lote"))
    merge(
        folder,
        [
            movement(id=2, lote=None, processdate=MONDAY),
            movement(id=4, processdate=MONDAY),
        ],
    )
    merge(folder, [movement(id=2), movement(id=4, lote="other", processdate=TUESDAY)])
    assert values(folder.read(incremental.LOT_SUMMARY), "lot", "n_movements") == [
        ("L", 1)
    ]
    compact_all_tables(folder)
    assert values(folder.read(incremental.LOT_INDEX), "id", "lote") == [
        (1, "L"),
        (3, "L"),
        (4, "other"),
    ]
