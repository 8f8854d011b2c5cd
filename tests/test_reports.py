import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from matflow import PlantTables, TableFolder, schemas, session
from matflow.errors import MissingTableError, SchemaError
from matflow.operators import variance
from matflow.plans import preparation, refresh, reports
from matflow.sources.table_folder import Transaction
from tests import example_plant
from tests.builders import (
    cleaned,
    layer,
    movement,
    notification,
    order_id,
    raw_movements_df,
    table,
    values,
    write_file,
)


def read_column_in_file_order(
    folder: TableFolder, table_name: str, column: str
) -> list:
    files = sorted(Path(folder.locations(table_name)[0]).glob("*.parquet"))
    return [
        value for file in files for value in pq.read_table(file)[column].to_pylist()
    ]


def test_lot_report(example, folder):
    folder.publish(reports.LOT_SUMMARY, example.headers)
    report = reports.lot_report(example, folder)
    assert set(folder.names()) == {
        "lotes",
        "lotes_ordenes",
        "acompañantes",
        "movimientos",
    }
    assert tuple(report.figures.first()) == (1, 7, 4, 6, 2, 5, 4, 5, 3, 3, 0, 2)
    assert [row["description"] for row in report.highlights.collect()] == [
        "VIDRIO",
        "PU MODMED",
        "PVB",
    ]
    assert read_column_in_file_order(folder, "lotes", "n_orders") == [2, 1, 1, 1]
    assert read_column_in_file_order(folder, "lotes_ordenes", "order_id") == [
        order_id(n) for n in (0, 1, 2, 5, 3)
    ]
    assert set(example.movements.columns) < set(folder.read("movimientos").columns)


def test_order_report(example, folder):
    report = reports.order_report(example, folder)
    assert tuple(report.figures.first()) == (3, 2, 5, 7, 5, 4)
    assert report.highlights.first().asDict() == {"recipe": "PU Y3", "n_orders": 2}
    assert read_column_in_file_order(folder, "resumen_ordenes", "order_id") == [
        order_id(n) for n in (4, 3, 0, 2, 1)
    ]
    assert read_column_in_file_order(folder, "detalle", "material") == list("AACBCAB")
    assert read_column_in_file_order(folder, "recetas", "n_orders") == [2, 1, 1, 1]


def test_product_report_and_composition_search_on_saved_output(spark, example, folder):
    with pytest.raises(MissingTableError, match="composicion_sl_pc"):
        reports.search_compositions(folder, ["Y3x2"])
    report = reports.product_report(example, folder)
    assert tuple(report.figures.first()) == (
        1,
        7,
        5,
        3,
        3,
        3,
        2,
        3,
        1,
        14,
        5,
        14,
        5,
        2,
        5,
        2,
    )
    assert [row["composition"] for row in report.highlights.collect()] == [
        "OTROSx2",
        "Y3x2+MODMEDx1",
    ]
    assert read_column_in_file_order(folder, "ordenes_composicion", "order_id") == [
        order_id(n) for n in (3, 1, 0, 2, 5)
    ]

    reopened_folder = TableFolder(spark, folder.path)
    assert values(
        reports.search_compositions(reopened_folder, ["Y3x2", "OTROSx2"]), "product"
    ) == ["703"]
    assert reports.search_compositions(reopened_folder, []).isEmpty()


def test_composition_summary_is_written_without_truncation(spark, tmp_path, folder):
    products = range(1, 102)
    film_rows = [
        layer(product, position, "PU")
        for product in products
        for position in range(1, product + 1)
    ]
    sheet_rows = [
        layer(product, *layer_spec)
        for product in products
        for layer_spec in ((0, "SL"), (999, "PC"))
    ]
    write_file(
        tmp_path / "bom_layers.parquet", film_rows + sheet_rows, schemas.BOM_ITEMS
    )
    write_file(tmp_path / "product_headers.parquet", [], schemas.PRODUCT_HEADERS)
    write_file(
        tmp_path / "material_movements.parquet",
        [movement(orden=str(n), texto_mate="y3") for n in products],
    )
    notification_rows = [notification(str(n), str(n)) for n in products]
    write_file(
        tmp_path / "stage_notifications.parquet",
        notification_rows,
        schemas.NOTIFICATIONS,
    )
    reports.product_report(PlantTables(spark, tmp_path), folder)
    assert read_column_in_file_order(
        folder, reports.COMPOSITION_SUMMARY, "composition"
    ) == sorted(f"OTROSx{n}" for n in products)


def test_missing_notifications_yield_pending_orders_and_empty_product_tables(
    spark, tmp_path, folder
):
    plant = PlantTables(
        spark, example_plant.write(tmp_path / "data", with_notifications=False)
    )
    for write_report in (
        reports.lot_report,
        reports.order_report,
        reports.product_report,
    ):
        write_report(plant, folder)
    for table_name in (
        "lotes_ordenes",
        "resumen_ordenes",
        "ordenes_zfer",
        "ordenes_composicion",
    ):
        assert values(folder.read(table_name), "status") == ["PENDIENTE"] * 5
    assert folder.read("bom_por_zfer").isEmpty()
    assert ("thickness", "double") in folder.read("bom_por_zfer").dtypes


def test_refresh_reruns_only_incomplete_steps(example, tmp_path, monkeypatch):
    def create_job(run_id: str = "monday") -> refresh.Refresh:
        return refresh.Refresh(example, tmp_path, run_id)

    def fail_on_order_summary(txn, table_name, *args):
        if table_name == reports.ORDER_SUMMARY:
            raise OSError("machine lost")
        return original_replace(txn, table_name, *args)

    original_replace = Transaction.replace
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Transaction, "replace", fail_on_order_summary)
        create_job().run()
    assert create_job().run() == ["order_report", "bom_report"]
    assert create_job().run() == []
    row_counts = dict(create_job().row_counts().collect())
    assert (
        len(row_counts),
        row_counts["extract_movements"],
        row_counts["order_materials"],
    ) == (14, 12, 7)
    assert create_job("tuesday").run(stop_after="extract_movements") == [
        "extract_movements"
    ]


def test_validation_quarantines_invalid_rows_and_counts_failures_per_check(
    spark, folder
):
    rows = [
        movement(),
        movement(lote=""),
        *[movement(id=None, cantidad="n/a", unidad=None)] * 2,
        movement(importe=""),
    ]
    failure_counts = preparation.validate_movements(
        raw_movements_df(spark, rows), folder
    )
    assert failure_counts == {
        "missing_id": 2,
        "bad_date": 0,
        "bad_quantity": 2,
        "bad_amount": 1,
        "missing_key": 2,
    }
    valid_df = folder.read(preparation.ACCEPTED)
    quarantined_df = folder.read(preparation.QUARANTINE)
    assert valid_df.schema == schemas.MOVEMENTS
    assert values(quarantined_df, "reasons") == [
        "bad_amount",
        *["missing_id,bad_quantity,missing_key"] * 2,
    ]
    assert values(valid_df.union(quarantined_df.drop("reasons"))) == values(
        raw_movements_df(spark, rows)
    )
    with pytest.raises(SchemaError, match="hora"):
        preparation.validate_movements(
            raw_movements_df(spark, rows).drop("hora"), folder
        )


def test_usage_variance_repartitions_between_join_and_aggregation_to_bound_task_size(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 4, raising=False)
    receipts = [
        movement(orden=str(n), material="P", clase_mov="101", cantidad="2")
        for n in range(1, 41)
    ]
    movements_df = cleaned(
        spark,
        [*receipts, *(movement(orden=str(n), cantidad="3-") for n in range(1, 41))],
    )
    latest_product_df = table(
        spark,
        [(order_id(n), "P") for n in range(1, 41)],
        "order_id string, product string",
    )
    layer_key_ddl = "layer_type string, thickness double"
    layers_df = table(
        spark,
        [("P", "SL", 3.0, 1.0), ("P", "PC", 4.0, 0.5)],
        f"product string, {layer_key_ddl}, quantity double",
    )
    material_layers_df = table(
        spark, [("M", "SL", 3.0)], f"material string, {layer_key_ddl}"
    )
    variance_df = variance.usage_variance(
        movements_df, latest_product_df, layers_df, material_layers_df
    )
    assert (
        values(variance_df, "layer_type", "usage_ratio")
        == [("PC", 0.0)] * 40 + [("SL", 1.5)] * 40
    )
    plan = variance_df._jdf.queryExecution().executedPlan().toString()
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), .*\n.*Union", plan
    )
    assert len(partition_counts) == 1 and int(partition_counts[0]) >= 40
