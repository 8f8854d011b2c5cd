from pathlib import Path

import pytest
from pyspark.sql import functions as F

from matflow import TableFolder
from matflow.errors import ConflictError, MissingTableError
from matflow.sources import table_folder
from matflow.sources.csv_export import export_tables
from matflow.sources.layout import TableLayout
from tests.builders import table, values


def test_republish_replaces_table_and_retains_old_files(spark, folder):
    folder.publish("numbers", spark.range(3))
    old_locations = folder.locations("numbers")
    reader = TableFolder(spark, folder.path)
    assert reader.read("numbers").count() == 3
    folder.publish("numbers", spark.range(2))
    assert values(reader.read("numbers"), "id") == [0, 1]
    assert folder.superseded() == old_locations
    assert Path(old_locations[0]).exists()


def test_multi_table_update_is_atomic(spark, folder):
    folder.publish("left", spark.range(1))
    with pytest.raises(Exception, match="task lost"), folder.update() as txn:
        txn.replace("left", spark.range(5))
        assert folder.read("left").count() == 1
        assert folder.superseded() == []
        txn.replace(
            "right", spark.range(5).where(F.raise_error(F.lit("task lost")).isNull())
        )
    reopened = TableFolder(spark, folder.path)
    assert reopened.names() == ["left"]
    assert reopened.read("left").count() == 1


def test_concurrent_write_raises_conflict_on_later_commit(spark, folder):
    with pytest.raises(ConflictError), folder.update() as txn:
        txn.replace("numbers", spark.range(5))
        TableFolder(spark, folder.path).publish("numbers", spark.range(1))
    assert folder.read("numbers").count() == 1


def test_sorted_table_read_is_pruned_by_lookup_keys(spark, folder):
    with folder.update() as txn:
        txn.replace(
            "numbers",
            spark.range(20_000).select(F.nullif("id", F.lit(0)).alias("id")),
            TableLayout("id"),
        )
    keys_df = table(spark, [(7,), (19_000,), (None,)], "id long")
    assert values(folder.read("numbers", near=keys_df), "id") == [7, 19_000, None]
    assert set(range(1, 9_000, 10)) <= set(
        values(folder.read("numbers", near=spark.range(1, 9_000, 10)), "id")
    )
    assert folder.read("numbers", near=keys_df.limit(0)).isEmpty()


def test_appends_trigger_tiered_compaction(spark, folder, monkeypatch):
    monkeypatch.setattr(table_folder, "_FOLDERS_PER_TIER", 3)
    folder.publish("numbers", spark.range(-1, 0))
    folder_counts = []
    for row_id in range(10):
        with folder.update() as txn:
            txn.append(
                "numbers",
                spark.range(row_id, row_id + 1),
                lambda df: df.where("id <> 4"),
            )
        folder_counts.append(len(folder.locations("numbers")))
    assert folder_counts == [2, 3, 2, 3, 4, 3, 4, 5, 2, 3]
    assert values(folder.read("numbers"), "id") == [-1, 0, 1, 2, 3, 5, 6, 7, 8, 9]


def test_compaction_merges_folders_and_preserves_rows(spark, folder):
    for _ in range(3):
        with folder.update() as txn:
            txn.append("numbers", spark.range(2))
    with folder.update() as txn:
        txn.compact("numbers")
    assert len(folder.locations("numbers")) == 1
    assert values(folder.read("numbers"), "id") == [0, 0, 0, 1, 1, 1]


def test_missing_table_error_includes_table_name(folder):
    with pytest.raises(MissingTableError, match="no table 'numbers'"):
        folder.read("numbers")


def test_csv_export_round_trips_edge_case_strings(spark, folder, tmp_path):
    # Synthetic edge cases for CSV quoting, escaping and parsing.
    texts = [
        None,
        "",
        " ",
        '""',
        '"',
        "007",
        " a ",
        "\tb\t",
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "a\\",
        '\\"',
    ]
    texts += ["ñ€", "#1", "null", "NaN", "\\N", "x" * 300_000]
    df = table(
        spark,
        [(left, 0.1 + 0.2, right) for left in texts for right in texts],
        "a string, b double, c string",
    )
    export_folder = TableFolder(spark, tmp_path / "export")
    for version_df in (df.limit(1), df):
        folder.publish("texts", version_df)
        locations = export_tables(folder, export_folder)
    assert values(TableFolder(spark, export_folder.path).read("texts")) == values(df)
    for file in Path(locations["texts"]).glob("*.csv"):
        assert file.read_text(encoding="utf-8").startswith("a,b,c\n")
