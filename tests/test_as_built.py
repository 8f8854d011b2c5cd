from matflow import schemas
from matflow.operators.as_built import build_as_built_layers
from matflow.operators.cleaning import clean_layers, clean_notifications
from matflow.operators.status import get_latest_order_product
from tests.builders import (
    cleaned,
    layer,
    movement,
    notification,
    origin_receipt,
    table,
    values,
)


def test_assigns_lots_by_kind_thickness_and_issue_order(spark):
    bom_rows = [
        layer(7, 10, "SL", 4, "Z_GLASS_4"),
        layer(7, 20, "SL", 4, "Z_GLASS_4"),
        layer(7, 30, "SL", None, "Z_GLASS_4"),
        layer(7, 40, "PU", 0.63, "Z_Y3_A"),
        layer(7, 50, "PU", 0.63, "Z_PUMED_A"),
        layer(7, 60, "PC", 3),
        layer(7, None, "PVB", 0.76),
    ]
    movement_rows = [
        movement(id=1, texto_mate="VIDRIO 4 MM", lote="G2", cantidad="2.1-"),
        movement(id=2, texto_mate="vidrio verde 4 mm", lote="G1"),
        movement(id=3, texto_mate="VIDRIO 4 MM", lote="returned"),
        movement(
            id=4,
            texto_mate="VIDRIO 4 MM",
            lote="returned",
            clase_mov="262",
            cantidad="1",
        ),
        origin_receipt("hidden"),
        movement(texto_mate="PU MODMED 0.63 MM", lote="hidden"),
        movement(texto_mate="PU MODMED 0.63 MM", lote="carrier"),
        movement(texto_mate="PVB 0.38 MM", lote="extra"),
        movement(texto_mate="POLICARBONATO 3 MM", lote=None),
        movement(texto_mate="CINTA 19 MM", lote="tape"),
        movement(texto_mate="VIDRIO", lote="unmeasured"),
        movement(texto_mate=None, lote="unnamed"),
        movement(texto_mate="VIDRIO 4 MM", lote="pending", orden="2"),
    ]
    order_products_df = get_latest_order_product(
        clean_notifications(
            table(spark, [notification("1", "7")], schemas.NOTIFICATIONS)
        )
    )
    as_built_df = build_as_built_layers(
        cleaned(spark, movement_rows),
        order_products_df,
        clean_layers(table(spark, bom_rows, schemas.BOM_ITEMS)),
    )
    assert values(as_built_df, "position", "kind", "lot", "quantity", "match") == [
        (10, "SL", "G2", 1.05, "BY_SEQUENCE"),
        (20, "SL", "G2", 1.05, "BY_SEQUENCE"),
        (30, "SL", "G1", 1, "BY_SEQUENCE"),
        (40, "Y3", "hidden", 1, "ONLY_LOT"),
        (50, "MODMED", "carrier", 1, "ONLY_LOT"),
        (60, "PC", None, None, "NO_LOT"),
        (None, "PVB", "extra", 1, "NO_LAYER"),
        (None, "SL", "unmeasured", 1, "UNKNOWN_SHEET"),
        (None, None, "tape", 1, "UNKNOWN_SHEET"),
        (None, None, "unnamed", 1, "UNKNOWN_SHEET"),
    ]
