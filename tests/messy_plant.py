"""Synthetic plant data with deliberately dirty values: nulls, duplicates, ties and malformed text in every column.

Values are sampled from low-cardinality lists to force the key collisions and ties that expose join and ranking bugs.
"""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

from matflow import schemas
from tests.builders import write_file

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

_ORDERS = [
    *map(str, range(1, 70)),
    "",
    " ",
    "0",
    "0007",
    f"\t8{NO_BREAK_SPACE}",
    "1234567890123",
    "Ñ1",
]
_LOTS = [
    *(f"L{number:02d}" for number in range(45)),
    "",
    " ",
    WIDE_SPACE,
    "L01 ",
    "l02",
]
_PRODUCTS = list(range(700, 722))
_TIMESTAMPS = [datetime(2024, month, day, 8) for month in (1, 3) for day in (2, 20)]
_NUMBER_STRINGS = [
    "1-",
    "2.5-",
    "0.125-",
    "7",
    "1,200.50-",
    "0",
    " 3- ",
    "-5-",
    "1.234,56",
    "1e2",
    "0.00005",
    "n/a",
    "",
]
_DATE_STRINGS = [
    f"{year}{month:02d}{day:02d}"
    for year in (2021, 2023, 2024)
    for month in range(1, 12)
    for day in (1, 8, 16)
]

_MOVEMENT_VALUES = {
    "id": list(range(-3, 900)),
    "mandt": ["1", "1", "2"],
    "doc_material": [str(number) for number in range(40)],
    "posicion": ["1", "2", "3"],
    "registrado_el": [
        *_DATE_STRINGS,
        "00000000",
        "20230229",
        "2024-01-15",
        "",
        "00010101",
        "99991231",
    ],
    "material": ["A", "B", "C", "D", "E", "F", "a", ""],
    "texto_mate": [
        *[
            "GLASS",
            "GLASS ",
            "glass",
            "PVB",
            "PU MODMED",
            "ModMed pvb",
            "",
            "Éter",
            "\N{GRINNING FACE}",
        ]
        * 2,
        *[
            "PU Y3",
            "pu y3",
            'XY30 "note",\nmodmed',
            "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        ],
    ],
    "almacen": ["PP04", "PP04", "PP04", "IM01", "IM01", "IM02", "PP01", "pp04"],
    "lote": _LOTS,
    "orden": _ORDERS,
    "clase_mov": [*["261"] * 7, "201", "201", "262", "202", "101", "309", "309"],
    "cantidad": _NUMBER_STRINGS,
    "unidad": ["M2", "M2", "KG"],
    "importe": [*_NUMBER_STRINGS, "50,000", "150,000-", "2,000,000,000"],
    "moneda": ["COP", "COP", "USD"],
    "processdate": _TIMESTAMPS,
}

_TABLE_SPECS = {
    "material_movements": (schemas.MOVEMENTS, 1500, _MOVEMENT_VALUES),
    "movement_updates": (schemas.MOVEMENTS, 200, _MOVEMENT_VALUES),
    "stage_notifications": (
        schemas.NOTIFICATIONS,
        150,
        {
            "orden": [*_ORDERS, "900", "901"],
            "clv_model": ["PREEMPQ", "PREEMPQ", "PREEMPQ", "PREEMPQ2"],
            "date_notif": _TIMESTAMPS,
            "anulado": ["", "X"],
            "zfer": [*map(str, _PRODUCTS), "00700", " 701 ", "", "000", "7E2", "999"],
        },
    ),
    "product_headers": (
        schemas.PRODUCT_HEADERS,
        30,
        {
            "material": _PRODUCTS,
            "zfor": ["08", ""],
            "texto_breve_material": [' a, "b"\n', "", "techo ñ"],
        },
    ),
    "bom_layers": (
        schemas.BOM_ITEMS,
        400,
        {
            "material": _PRODUCTS,
            "posicion": [-5, *range(0, 130, 10)],
            "tipo": ["SL", "SL", "PC", *["PU", "PVB"] * 4],
            "espesor": [0.63, 3.0, 10.0, 0.0005, 0.00001234, 25000000.0],
            "clave_formula": ["F1", "f1"],
            "cantidad": [1.0, 0.5],
            "clase": ["Z_Y3_1", "Z_Y3_1", "Z_Y3_2", "Z_PUMED_1", "ZAY3B", "z_y3_1"],
            "tipo_posicion": ["K", "K", "K", "L"],
        },
    ),
    "material_master": (
        schemas.MATERIAL_MASTER,
        30,
        {"material": _PRODUCTS, "tipo": ["SL", "PU"], "espesor": [3.0]},
    ),
}


def write(output_dir: Path, scale: float = 1, seed: int = 1) -> str:
    """Write all tables to `output_dir` as Parquet. A `scale` of 0 produces empty tables."""
    rng = random.Random(seed)

    def generate_rows(count: int, values_by_column: dict[str, list]) -> list[dict]:
        rows = [
            {
                column: rng.choice(values) if rng.random() > 0.04 else None
                for column, values in values_by_column.items()
            }
            for _ in range(int(count * scale))
        ]
        return rows + rows[::15]

    for name, (schema, count, values_by_column) in _TABLE_SPECS.items():
        write_file(
            output_dir / f"{name}.parquet",
            generate_rows(count, values_by_column),
            schema,
        )
    searches = generate_rows(
        200, {"kind": ["ORDEN", "LOTE"], "search_text": _ORDERS + _LOTS}
    )
    requests = [
        {**search, "request_id": request_id}
        for request_id, search in enumerate(searches)
    ]
    write_file(
        output_dir / "lookup_requests.parquet", requests, schemas.LOOKUP_REQUESTS
    )
    return str(output_dir)
