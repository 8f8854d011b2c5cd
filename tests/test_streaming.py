"""Streaming job tests. Each `deliver` call adds input files and restarts the job, which also tests checkpoint recovery."""

import uuid
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from matflow import TableFolder, schemas
from matflow.plans.incremental import QUARANTINE
from matflow.sources.csv_export import export_tables
from matflow.sources.filesystem import ClusterPath
from matflow.sources.plant import MOVEMENTS
from matflow.sources.readers import FileSource
from matflow.streaming import lots, movements, orders, sink
from matflow.streaming.arrivals import read_file_stream, replay
from tests.builders import (
    movement,
    notification,
    order_id,
    origin_receipt,
    values,
    write_file,
)


def stage_and_read_stream(
    spark, landing_dir: Path, rows: list[dict], schema=schemas.MOVEMENTS
):
    write_file(landing_dir / f"{uuid.uuid4().hex}.parquet", rows, schema)
    return read_file_stream(spark, landing_dir, schema)


@pytest.fixture
def deliver(spark, tmp_path, folder):
    def run_job(job, rows: list[dict]) -> None:
        job(
            stage_and_read_stream(spark, tmp_path / "landing", rows),
            TableFolder(spark, folder.path),
        ).awaitTermination()

    return run_job


@pytest.mark.parametrize("n_files", [1, 6])
def test_replay_splits_input_into_micro_batches(spark, tmp_path, n_files):
    for file_index in range(n_files):
        write_file(
            tmp_path / "history" / f"{file_index}.parquet",
            [movement()] * (12 // n_files),
        )
    stream = replay(spark, FileSource(tmp_path / "history"), schemas.MOVEMENTS, 3)
    query = movements.append_clean_movements(stream, tmp_path / "clean")
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [4, 4, 4]


def test_cleaned_rows_are_appended_exactly_once(spark, tmp_path):
    for rows in ([movement(), movement()], [movement(cantidad="2")]):
        stream = stage_and_read_stream(spark, tmp_path / "landing", rows)
        movements.append_clean_movements(stream, tmp_path / "clean").awaitTermination()
    assert values(spark.read.parquet(str(tmp_path / "clean")), "quantity") == [
        -1,
        -1,
        2,
    ]


def test_consumption_is_emitted_when_its_origin_row_arrives(deliver, folder):
    def read_traced_ids() -> list[int]:
        return values(folder.read(lots.FAMILY_MOVEMENTS), "movement_id")

    early_rows = [
        movement(id=1),
        movement(id=1),
        movement(id=2, lote=None),
        movement(id=3, texto_mate="y3"),
    ]
    deliver(lots.maintain_family_trace, early_rows)
    assert read_traced_ids() == [3]
    deliver(lots.maintain_family_trace, [origin_receipt("L"), movement(id=4)])
    assert read_traced_ids() == [1, 1, 3, 4]
    deliver(
        lots.maintain_family_trace,
        [origin_receipt("L"), origin_receipt(None), movement(id=5)],
    )
    assert read_traced_ids() == [1, 1, 2, 3, 4, 5]


def test_late_row_merges_two_usage_intervals(deliver, folder):
    deliver(
        lots.maintain_usage_intervals,
        [movement(registrado_el=day) for day in ("20240101", "20240115", "20240123")],
    )
    assert folder.read(lots.USAGE_INTERVALS).count() == 3
    deliver(lots.maintain_usage_intervals, [movement(registrado_el="20240108")])
    assert values(folder.read(lots.USAGE_INTERVALS)) == [
        ("L", date(2024, 1, 1), date(2024, 1, 15), 3, 3),
        ("L", date(2024, 1, 23), date(2024, 1, 23), 1, 1),
    ]


def test_order_board_retains_early_notifications_and_ignores_stale_ones(
    spark, tmp_path, folder
):
    def run_order_board(
        movement_rows: list[dict], notification_rows: list[dict]
    ) -> list[tuple]:
        streams = stage_and_read_stream(
            spark, tmp_path / "m", movement_rows
        ), stage_and_read_stream(
            spark, tmp_path / "n", notification_rows, schemas.NOTIFICATIONS
        )
        orders.maintain_order_board(
            *streams, TableFolder(spark, folder.path)
        ).awaitTermination()
        return values(
            orders.order_board(folder), "order_id", "status", "product", "n_rows"
        )

    pending_row = (order_id(2), "PENDIENTE", None, 1)
    assert run_order_board(
        [movement(orden="2")], [notification("1", "702", datetime(2024, 2, 1))]
    ) == [pending_row]
    stale_notifications = [
        notification("1", "701", datetime(2024, 1, 1)),
        notification("1", "700"),
    ]
    assert run_order_board([movement()] * 2, stale_notifications) == [
        (order_id(1), "PREEMPAQUE", "702", 2),
        pending_row,
    ]


@pytest.mark.parametrize("published", [False, True])
@pytest.mark.parametrize(
    ("job", "name", "column", "expected"),
    [
        (
            movements.maintain_daily_consumption,
            movements.DAILY_CONSUMPTION,
            "quantity",
            [3],
        ),
        (movements.merge_update_stream, QUARANTINE, "lote", ["L"] * 3),
        (lots.maintain_usage_intervals, lots.USAGE_INTERVALS, "n_rows", [3]),
    ],
)
def test_batch_is_applied_exactly_once_after_crash(
    deliver, folder, monkeypatch, job, name, column, expected, published
):
    def simulate_crash(path: ClusterPath, record: dict) -> None:
        if published:
            original_create_json(path, record)
        raise OSError("machine lost")

    original_create_json = ClusterPath.create_json
    deliver(job, [movement(id=None)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="machine lost"
    ):
        patch.setattr(ClusterPath, "create_json", simulate_crash)
        deliver(job, [movement(id=None)])
    deliver(job, [movement(id=None)])
    assert values(folder.read(name), column) == expected


def test_sink_rejects_writes_from_different_checkpoint(deliver, folder, monkeypatch):
    deliver(movements.merge_update_stream, [movement()])
    monkeypatch.setattr(sink, "CHECKPOINT", "_other_checkpoint")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        deliver(movements.merge_update_stream, [movement(id=2)])
    assert folder.read(MOVEMENTS).count() == 1


def test_export_contains_merged_rows_after_each_batch(spark, deliver, folder, tmp_path):
    export_folder = TableFolder(spark, tmp_path / "export")
    for day, lot in enumerate(["first", "corrected"], start=1):
        deliver(
            movements.merge_update_stream,
            [movement(lote=lot, processdate=datetime(2024, 1, day))],
        )
        assert sorted(export_tables(folder, export_folder)) == [MOVEMENTS, QUARANTINE]
        assert values(export_folder.read(MOVEMENTS), "lote") == [lot]


@pytest.mark.parametrize(
    "job",
    [
        movements.merge_update_stream,
        lots.maintain_usage_intervals,
        lots.maintain_family_trace,
    ],
)
def test_write_amplification_for_scattered_keys_does_not_grow_with_history(
    spark, tmp_path, job
):
    def measure_bytes_written(n_history_rows: int) -> int:
        base_dir = tmp_path / str(n_history_rows)
        total_sizes = []
        for batch_keys in (
            range(n_history_rows),
            range(0, n_history_rows, n_history_rows // 20),
        ):
            stream = stage_and_read_stream(
                spark,
                base_dir / "landing",
                [movement(id=n * 1_000, lote=f"{n:07d}000") for n in batch_keys],
            )
            job(stream, TableFolder(spark, base_dir / "tables")).awaitTermination()
            total_sizes.append(
                sum(
                    file.stat().st_size
                    for file in (base_dir / "tables").rglob("*.parquet")
                )
            )
        return total_sizes[1] - total_sizes[0]

    assert measure_bytes_written(20_000) < 1.1 * measure_bytes_written(2_000)
