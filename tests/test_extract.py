from pathlib import Path

import pyarrow.parquet as pq
import pytest

from matflow import TableFolder
from matflow.errors import ConflictError, MissingTableError
from matflow.plans.extract import (
    MANIFESTS,
    extract_movements,
    extract_movements_in_chunks,
    extract_notifications,
)
from matflow.sources.filesystem import ClusterPath
from matflow.sources.plant import MOVEMENTS, NOTIFICATIONS
from matflow.sources.readers import FileSource
from tests.builders import movement, raw_movements_df, values, write_file

MOVEMENT_ROWS = [
    movement(id=movement_id)
    for movement_id in (None, None, -(2**63), 1, 1, 40, 41, 42, 2**62, 2**63 - 1)
]


@pytest.fixture
def source(tmp_path) -> FileSource:
    return FileSource(write_file(tmp_path / "source.parquet", MOVEMENT_ROWS))


def list_paths(folder: TableFolder) -> set[Path]:
    return set(Path(folder.path).rglob("*"))


def test_extract_is_idempotent_and_writes_snappy_parquet(spark, source, folder):
    extract_movements(source, folder)
    manifest = extract_movements(source, folder)
    assert values(folder.read(MOVEMENTS)) == values(
        raw_movements_df(spark, MOVEMENT_ROWS)
    )
    assert all(
        file.endswith(".snappy.parquet") for file in folder.read(MOVEMENTS).inputFiles()
    )
    assert manifest["rows"] == len(MOVEMENT_ROWS)
    assert {"extracted_at", "source", "seconds", "megabytes", "path"} < set(manifest)


def test_interrupted_run_resumes_from_last_completed_chunk(spark, source, folder):
    assert (
        extract_movements_in_chunks(
            source, folder, "monday", portions=4, max_portions=2
        )
        is None
    )
    with pytest.raises(MissingTableError):
        folder.read(MOVEMENTS)

    reopened_folder = TableFolder(spark, folder.path)
    manifest = extract_movements_in_chunks(
        source, reopened_folder, "monday", portions=4
    )
    assert values(reopened_folder.read(MOVEMENTS)) == values(
        raw_movements_df(spark, MOVEMENT_ROWS)
    )
    assert (
        len(list(Path(folder.path, MOVEMENTS).iterdir())) == manifest["portions"] == 4
    )

    paths_before_rerun = list_paths(folder)
    assert (
        extract_movements_in_chunks(source, TableFolder(spark, folder.path), "monday")
        == manifest
    )
    assert list_paths(folder) == paths_before_rerun


def test_ignores_output_of_uncommitted_chunk(spark, source, folder, monkeypatch):
    def raise_os_error(*_):
        raise OSError("machine lost")

    extract_movements_in_chunks(source, folder, "monday", portions=2, max_portions=1)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ClusterPath, "create_json", raise_os_error)
        extract_movements_in_chunks(source, folder, "monday")
    extract_movements_in_chunks(source, folder, "monday")
    assert values(folder.read(MOVEMENTS)) == values(
        raw_movements_df(spark, MOVEMENT_ROWS)
    )
    assert (
        sum(any(Path(stale_dir).glob("part-*")) for stale_dir in folder.superseded())
        == 1
    )


def test_keeps_previous_snapshot_when_source_changes_mid_run(source, folder):
    extract_movements(source, folder)
    extract_movements_in_chunks(source, folder, "tuesday", portions=2, max_portions=1)
    write_file(Path(source.path), MOVEMENT_ROWS[:-1])
    with pytest.raises(ConflictError, match="source has changed"):
        extract_movements_in_chunks(source, folder, "tuesday")
    assert folder.read(MOVEMENTS).count() == len(MOVEMENT_ROWS)


@pytest.mark.parametrize(
    ("table", "copy"),
    [
        (MOVEMENTS, extract_movements),
        (MOVEMENTS, lambda *args: extract_movements_in_chunks(*args, portions=3)),
        (NOTIFICATIONS, extract_notifications),
    ],
)
def test_manifest_path_contains_exactly_the_current_snapshot(
    spark, example, folder, table, copy
):
    copy(example.source(table), folder, "monday")
    manifest = copy(example.source(table), folder, "tuesday")
    assert values(spark.read.parquet(manifest["path"])) == values(folder.read(table))
    assert pq.read_table(manifest["path"]).num_rows == manifest["rows"]


def test_failed_commit_writes_no_manifest(source, folder, monkeypatch):
    def fail_on_commit(path: ClusterPath, record: dict) -> None:
        if "_commits" in str(path):
            raise OSError("machine lost")
        original_create_json(path, record)

    original_create_json = ClusterPath.create_json
    monkeypatch.setattr(ClusterPath, "create_json", fail_on_commit)
    with pytest.raises(OSError):
        extract_movements(source, folder)
    assert not Path(folder.path, MANIFESTS).exists()


def test_chunks_are_balanced_despite_outlier_id(tmp_path, folder):
    source = FileSource(
        write_file(
            tmp_path / "source.parquet", [movement(id=n) for n in (*range(299), 10**12)]
        )
    )
    manifest = extract_movements_in_chunks(source, folder, "monday", portions=3)
    assert sorted(
        pq.read_metadata(file).num_rows
        for file in Path(manifest["path"]).glob("part-*")
    ) == [99, 100, 101]
