import json
import re

import pytest

from matflow import PlantTables, cli
from tests.builders import movement, values, write_file


@pytest.fixture
def matflow(spark, capsys):
    """Return a helper that runs a CLI command, asserts its exit code and returns its stdout and stderr."""

    def run(*args, exit_code: int = 0) -> str:
        assert (
            cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))
            == exit_code
        )
        return "".join(capsys.readouterr())

    return run


def test_extract_to_csv_report_end_to_end(matflow, example_dir, tmp_path):
    snapshot_dir = tmp_path / "snapshots"
    report_dir = tmp_path / "report"
    assert (
        json.loads(
            matflow(
                "extract-movements", "--data", example_dir, "--target", snapshot_dir
            )
        )["rows"]
        == 12
    )
    assert (
        json.loads(
            matflow(
                "extract-notifications", "--data", example_dir, "--target", snapshot_dir
            )
        )["rows"]
        == 4
    )
    summary = matflow(
        "report", "orders", "--data", snapshot_dir, "--target", report_dir
    )
    assert re.search(r"family_orders +\| 5", summary) and "PU Y3 + VIDRIO" in summary
    assert "recetas" in json.loads(
        matflow("export-csv", report_dir, "--target", tmp_path / "csv")
    )
    assert "current\tdetalle" in matflow("tables", report_dir)


def test_query_commands(matflow, example_dir):
    ranking = matflow(
        "explore", "--data", example_dir, "--years", 2024, 2024, "--top", 1
    )
    assert "VIDRIO" in ranking and "9 movements match; 1 of 4 groups" in ranking
    assert "PREEMPAQUE" in matflow("order", "1", "--data", example_dir)
    assert "No movement" in matflow("order", "99", "--data", example_dir)
    assert "PP04=6" in matflow("lot", "LA", "--data", example_dir)
    assert "705" in matflow(
        "sql",
        "SELECT max(product) FROM layers",
        "--views",
        "layers",
        "--data",
        example_dir,
    )
    assert "OTROSx2" in matflow("query", "layer_composition", "--data", example_dir)


def test_loads_custom_family_spec_from_file(matflow, example_dir, tmp_path):
    (tmp_path / "glass.json").write_text(
        json.dumps({"pattern": "vidrio", "origin_warehouses": ["PP01"]})
    )
    options = ("--data", example_dir, "--warehouses", "PP01")
    assert "LZ" in matflow(
        "explore-family", *options, "--family", tmp_path / "glass.json"
    )


def test_batch_and_streaming_merges_upsert_into_keyed_table(
    spark, matflow, example_dir, tmp_path
):
    keyed_dir = tmp_path / "keyed"
    write_file(tmp_path / "monday" / "movement_updates.parquet", [movement(id=13)])
    write_file(tmp_path / "landing" / "tuesday.parquet", [movement(id=14)])
    matflow("load-keyed", "--data", example_dir, "--target", keyed_dir)
    matflow("merge", "--data", tmp_path / "monday", "--target", keyed_dir)
    matflow(
        "stream", "merge", "--movements", tmp_path / "landing", "--target", keyed_dir
    )
    assert values(PlantTables(spark, keyed_dir).raw_movements, "id") == list(
        range(1, 15)
    )
    assert "unsettled\tmaterial_movements" in matflow("tables", keyed_dir)
    matflow("compact", "material_movements", "--target", keyed_dir)
    assert "unsettled" not in matflow("tables", keyed_dir)


def test_user_errors_print_message_instead_of_stack_trace(
    matflow, example_dir, tmp_path
):
    target_args = ("--target", tmp_path)
    assert "No source is set" in matflow(
        "extract-notifications", *target_args, exit_code=1
    )
    jdbc_args = ("--jdbc", "stage_notifications=notices@UNSET")
    assert "UNSET_PASSWORD" in matflow(
        "extract-notifications", *jdbc_args, *target_args, exit_code=1
    )
    assert "Extract it first" in matflow(
        "report", "lots", "--data", tmp_path, *target_args, exit_code=1
    )
    assert "Run the job that writes it" in matflow(
        "compositions", tmp_path, "Y3x2", exit_code=1
    )
    assert "places" in matflow(
        "explore", "--data", example_dir, "--top", 0, exit_code=1
    )
