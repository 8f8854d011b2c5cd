"""A synthetic plant dataset, small enough to compute every expected result by hand."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from matflow import schemas
from tests.builders import layer, movement, notification, write_file

_COLUMNS = "id registrado_el material texto_mate almacen lote orden clase_mov cantidad importe".split()

MOVEMENTS = [
    movement(**dict(zip(_COLUMNS, row)))
    for row in [
        (1, "20240102", "A", "PU Y3", "IM02", "LA", "", "101", "100", "1,000.00"),
        (2, "20240105", "A", "PU Y3", "PP04", "LA", "1", "261", "10.5-", "105-"),
        (3, "20240110", "B", "PU MODMED", "PP04", "LA", "2", "261", "4-", "40-"),
        (4, "20240105", "C", "VIDRIO", "PP01", "LZ", "1", "261", "20-", "1,200.50-"),
        # Lot LB has no movement in the origin warehouse, so row 6 matches only the consumption rule.
        (5, "20240201", "A", "PU Y3", "IM01", "LB", " 3 ", "261", "2-", "20-"),
        (6, "20240203", "B", "PU MODMED", "IM01", "LB", "4", "261", "3-", "30-"),
        # Row 7 is not the carrier material, so it matches only the origin rule.
        (7, "20240115", "D", "PVB", "PP04", "LA", "5", "261", "1-", "10-"),
        (8, "20240106", "A", "PU Y3", "PP04", "LA", "1", "262", "0.5", "5"),
        (9, "20240120", "A", "PU Y3", "PP04", "LA", "", "201", "1-", "10-"),
        (10, "20240110", "C", "VIDRIO", "PP01", "LZ", "2", "261", "n/a", "7-"),
        (11, "00000000", "A", "PU Y3", "PP04", "LA", "1", "261", "1.5-", "15-"),
        (12, "20240401", "E", None, "PP04", "LA", "2", "261", "6-", "60-"),
    ]
]

NOTIFICATIONS = [
    notification("1", "700", datetime(2024, 1, 6)),
    notification("1", "701", datetime(2024, 1, 9), anulado="X"),
    notification("2", "0702", datetime(2024, 1, 11)),
    notification("3", "703", datetime(2024, 2, 2)),
    notification("5", "703", datetime(2024, 2, 2), clv_model="CORTE"),
]

HEADERS = [(701, "801", "front"), (702, None, "side")]

LAYERS = [
    layer(701, 10, "SL", 10),
    layer(701, 20, "PVB", 0.76, "Z_STD"),
    layer(701, 30, "SL", 4),
    layer(701, 40, "PU", 0.63, "Z_Y3_A"),
    layer(701, 50, "PU", 0.63, "Z_Y3_A"),
    layer(701, 50, "PU", 0.63, "Z_Y3_A"),
    layer(701, 60, "PU", 1.25, "Z_PUMED_B"),
    layer(701, 70, "PU", 1, "Z_Y3_A", tipo_posicion="L"),
    layer(701, 100, "PC", 3),
    layer(701, 110, "SL", 4),
    layer(702, 10, "SL", 4),
    layer(702, 20, "PC", 3),
    layer(703, 10, "SL", 4),
    layer(703, 20, "PVB", 0.76),
    layer(703, 30, "PU", 1, "ZAY3B"),
    layer(703, 40, "PC", 3),
    layer(704, 10, "PC", 3),
    layer(704, 20, "SL", 4),
    layer(705, 10, "SL", 4),
    layer(705, 20, "PU", 1, "Z_Y3_A"),
]


def write(output_dir: Path, with_notifications: bool = True) -> str:
    write_file(output_dir / "material_movements.parquet", MOVEMENTS)
    write_file(output_dir / "product_headers.parquet", HEADERS, schemas.PRODUCT_HEADERS)
    write_file(output_dir / "bom_layers.parquet", LAYERS, schemas.BOM_ITEMS)
    if with_notifications:
        write_file(
            output_dir / "stage_notifications.parquet",
            NOTIFICATIONS,
            schemas.NOTIFICATIONS,
        )
    return str(output_dir)
