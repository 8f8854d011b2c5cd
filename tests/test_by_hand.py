"""Test the built-in queries on small synthetic inputs against hand-computed expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from matflow.queries import all_queries
from matflow.sources import plant
from tests.builders import (
    layer,
    movement,
    notification,
    order_id,
    origin_receipt,
    values,
    write_file,
)
from tests.comparison import assert_same_rows

PSEUDO, FIRST, SECOND, THIRD = map(order_id, range(4))
PACKED, PENDING = "PREEMPAQUE", "PENDIENTE"
CASES = {}


def register_case(
    query_name,
    expected,
    movements,
    notifications=(),
    columns=(),
    where="true",
    **tables,
):
    CASES[query_name] = (
        {plant.MOVEMENTS: movements, plant.NOTIFICATIONS: notifications, **tables},
        where,
        columns,
        expected,
    )


def family(**overrides):
    return movement(**{"texto_mate": "PU Y3", **overrides})


def day(day_of_month, month=1):
    return date(2024, month, day_of_month)


def january_day(day_of_month, hour=0):
    return datetime(2024, 1, day_of_month, hour)


def make_transfer_movements(document, source_lots, target_lots, **overrides):
    lines = [(lot, "1-") for lot in source_lots] + [(lot, "1") for lot in target_lots]
    return [
        movement(
            doc_material=document,
            clase_mov="309",
            lote=lot,
            cantidad=quantity,
            **overrides,
        )
        for lot, quantity in lines
    ]


def make_search_rows(kind, *search_texts):
    return [
        (request_id, kind, text)
        for request_id, text in enumerate(search_texts, start=1)
    ]


def make_product_layers(product, layer_class):
    return [
        layer(product, 10, "SL", 4),
        layer(product, 20, "PU", 0.5, layer_class),
        layer(product, 30, "PC", 10),
    ]


register_case(
    "lineage_rule_comparison",
    [
        ("M", False, False, 2, 1, 2, 2),
        ("M", True, False, 1, 1, 1, 1),
        ("M", True, True, 1, 1, 1, 1),
    ]
    + [(None, False, True, 2, 1, 1, 2)],
    [
        origin_receipt("A"),
        movement(lote="A"),
        family(lote="B"),
        movement(lote="B"),
        movement(lote="C"),
    ]
    + [
        movement(lote="B", texto_mate="modmed", material=None, orden=order)
        for order in ("", None)
    ],
)
register_case(
    "lot_rebooking_matrix",
    [("A", "B", 2, 1, 2, 2, 20)],
    [origin_receipt("L", material=code) for code in ("B", "A", None, None)]
    + [
        movement(material="B"),
        movement(material="B", orden=""),
        movement(material="B", almacen="PP01"),
    ]
    + [movement(material="A"), origin_receipt(" ", material="A"), movement(lote=" ")],
)
register_case(
    "lot_stock_ledger",
    [("L", day(1), 0.3, 0.1, 0.2), ("L", day(2), 0, 0.2, 0), ("L", day(4), 0, 1, -1)],
    [
        movement(cantidad="0.3"),
        movement(cantidad="0.1-"),
        movement(lote=" "),
        movement(registrado_el="00000000"),
    ]
    + [
        movement(registrado_el=f"2024010{n}", cantidad=quantity)
        for n, quantity in ((2, "0.2-"), (3, "n/a"), (4, "1-"))
    ],
)
register_case(
    "order_lead_times",
    [(day(1), False, 5, 4, 3.0, 1, 9), (day(1, 2), True, 1, 0, None, None, None)],
    [
        movement(orden=order, registrado_el="20240102")
        for order in ("1", "2", "3", "4", "5", "", None)
    ]
    + [family(orden="6", registrado_el="20240229")],
    [
        notification(order, "7", january_day(n))
        for order, n in (("1", 1), ("2", 3), ("2", 30), ("3", 5), ("4", 11), ("", 9))
    ]
    + [notification("5", "7")],
)
register_case(
    "pending_order_backlog",
    [(day(2), 3, 1, 2), (day(5), 0, 1, 1)],
    [
        movement(orden=order, registrado_el="20240102")
        for order in ("1", "1", "2", "3", "")
    ],
    [
        notification("1", "7", january_day(1)),
        notification("2", "7", january_day(5, 23)),
        notification("9", "7", january_day(6)),
    ],
)
register_case(
    "product_recipe_changes",
    [
        ("7", SECOND, day(1), FIRST, "a + b", "GLASS"),
        ("7", order_id(4), day(1), THIRD, "", "a + b"),
    ],
    [family(orden=order) for order in ("1", "2", "3", "4", "5", "")]
    + [
        movement(),
        *(movement(orden=order, texto_mate=text) for order in "23" for text in "bab"),
    ],
    [notification(order, "7") for order in ("1", "2", "3", "4", "")]
    + [notification("5", "8")],
)
register_case(
    "planned_vs_actual_family",
    [
        (FIRST, "7", 2, 2, 2, "AS_PLANNED"),
        (SECOND, "7", 2, 0, 0, "MISSING"),
        (THIRD, "8", 0, 1, 1, "UNPLANNED"),
    ],
    [family(orden=order) for order in ("1", "1", "3", "5", "6", "")],
    [
        notification(order, product)
        for order, product in zip(("1", "2", "3", "4", "5", ""), "778897")
    ],
    bom_layers=make_product_layers(7, "Z_Y3_A") * 2
    + [layer(7, None, "PU", 1, "Z_Y3_B")]
    + make_product_layers(8, "z_y3_a"),
)
register_case(
    "source_link_audit",
    [
        ("order_many_products", FIRST),
        ("order_without_movements", SECOND),
        ("product_many_headers", "7"),
    ]
    + [("product_without_header", "8"), ("product_without_layers", "8")],
    [movement()],
    [
        notification(*pair)
        for pair in (
            ("1", "007"),
            ("1", "8"),
            ("2", "7"),
            ("2", ""),
            ("", "9"),
            (None, "9"),
        )
    ],
    product_headers=[(7, "F", "front"), (7, "F", "front"), (7, None, "front")],
    bom_layers=[layer(7, 10, "SL"), layer(8, 10, "SL", tipo_posicion="L")],
)
register_case(
    "dedupe_document_lines",
    [(2, 4), (5, 1), (5, 1)],
    [
        movement(id=n, doc_material="D", posicion="1", processdate=january_day(2))
        for n in (1, 2, None)
    ]
    + [
        movement(id=9, doc_material="D", posicion="1"),
        *[movement(id=5, posicion="1")] * 2,
    ],
    columns=("id", "n_copies"),
)
register_case(
    "snapshot_changes",
    [(1, "CHANGED", "lote,cantidad", 1, 0), (4, "NEW", "", -1, -10)],
    [movement(id=movement_id, processdate=january_day(2)) for movement_id in (1, 2, 3)],
    movement_updates=[
        movement(id=1, lote=None, cantidad="n/a", processdate=january_day(3)),
        movement(id=2, processdate=january_day(3)),
    ]
    + [
        movement(id=3, lote="older", processdate=january_day(1)),
        movement(id=4),
        movement(id=None),
    ],
)
register_case(
    "consumption_cube",
    [(7, 2024, 2, 2, 1), (7, None, 1, 2, 2), (15, None, 3, 4, 2)],
    [
        movement(),
        movement(material="N"),
        movement(registrado_el=None),
        movement(clase_mov="262"),
    ]
    + [movement(id=None, registrado_el=None, orden="")],
    columns=("rolled_up", "year", "n_movements", "quantity", "n_orders"),
    where="rolled_up IN (7, 15)",
)
register_case(
    "movement_profile",
    [
        ("id", "bigint", 3, 1, day(1), day(29, 2)),
        ("lote", "string", 3, 0, day(1), day(29, 2)),
    ],
    [
        movement(id=None),
        movement(lote="", registrado_el="20240229"),
        movement(lote=" ", registrado_el="20230229"),
    ],
    where="column_name IN ('id', 'lote')",
)
register_case(
    "compare_issue_types",
    [("201", 1, 0, 10), ("261", 1, 3.5, 20)],
    [
        movement(),
        movement(id=None, cantidad="2.5", registrado_el=None, almacen=None),
        movement(clase_mov="262"),
    ]
    + [movement(clase_mov="201", cantidad="n/a")],
)
register_case(
    "top_materials",
    [
        ("amount", 1, "m00"),
        ("amount", 20, "m19"),
        ("quantity", 1, "m21"),
        ("quantity", 20, "m18"),
    ],
    [
        movement(material=f"m{n:02d}", cantidad="9-" if n == 21 else "1-")
        for n in range(22)
    ]
    + [
        movement(material=None, cantidad="99"),
        movement(material="undated", cantidad="99", registrado_el=""),
    ],
    columns=("metric", "rank", "material"),
    where="rank = 1 OR rank >= 20",
)
register_case(
    "movement_trend",
    [
        ("day", day(1), 1, 2, 20),
        ("day", day(31), 1, 1, 10),
        ("month", day(1), 2, 3, 30),
    ],
    [
        movement(),
        movement(id=None),
        movement(registrado_el="20240131"),
        movement(registrado_el=None),
    ]
    + [origin_receipt("L")],
)
register_case(
    "explorer_load",
    [("description", text) for text in ("GLASS", "PU Y3", "other")]
    + [
        ("family_description", "GLASS"),
        ("family_description", "PU Y3"),
        ("family_warehouse", "PP04"),
    ]
    + [
        ("first_year", "2021"),
        ("last_year", "2024"),
        ("year", "2021"),
        ("year", "2024"),
    ]
    + [("n_rows", "4"), ("notified_orders", "2")],
    [
        family(almacen=None),
        movement(registrado_el="20210101"),
        movement(texto_mate=None, registrado_el=""),
    ]
    + [movement(lote="K", texto_mate="other", almacen="PP01")],
    [notification(order, "7") for order in ("1", "001", "", None)],
)
register_case(
    "composition_frequency",
    [("OTROSx1", 1, 4, 2), ("Y3x1", 3, 4, 2)],
    [family(orden=order) for order in "1234"],
    [notification(order, product) for order, product in zip("12345", "77896")],
    product_headers=[(7, "F", "front"), (7, "G", "front"), (7, "G", "front")],
    bom_layers=make_product_layers(6, "Z_Y3_A")
    + make_product_layers(7, "Z_Y3_A")
    + make_product_layers(8, "Z_Y3_B")
    + make_product_layers(9, None),
)
register_case(
    "order_bom",
    [(FIRST, "7", PACKED, 2, 3, "0.5 | 4.0 | 10.0")] * 2
    + [(SECOND, "8", PACKED, 1, None, None), (PSEUDO, None, PENDING, 1, None, None)],
    [family(orden=order) for order in ("1", "1", "2", "", None)],
    [notification("1", "7"), notification("2", "8")],
    columns=(
        "order_id",
        "product",
        "status",
        "family_quantity",
        "n_layers",
        "thicknesses",
    ),
    product_headers=[(7, "F", "front"), (7, "F", "rear")],
    bom_layers=make_product_layers(7, "Z_Y3_A"),
)
register_case(
    "order_lookup_detail",
    [(n, FIRST, "M", "GLASS", "L", "M2", 2, 1, False) for n in (1, 2)]
    + [(n, FIRST, "M", "PU Y3", "", "M2", 1, 1, True) for n in (1, 2)],
    [movement(), movement(id=None, clase_mov="262", cantidad="1"), family(lote="")]
    + [movement(lote=None), movement(orden="")],
    lookup_requests=make_search_rows(
        "ORDEN", " 1\t", "000000000001", "0", "", None, "99"
    ),
)
register_case(
    "lot_lookup_origin",
    [
        (1, "L", rank, text, n, True)
        for rank, text, n in zip(range(1, 6), "eabcd", (2, 1, 1, 1, 1))
    ],
    [
        origin_receipt("L", texto_mate=text)
        for text in (*"abcdee", "y3", None, None, None)
    ]
    + [origin_receipt("L ")],
    lookup_requests=make_search_rows("LOTE", " L ", "l", None),
)
register_case(
    "lot_lookup_recent",
    [(1, 99, -1), (2, 1, -1), (3, 1, -1), (30, 28, -1)],
    [movement(id=movement_id) for movement_id in (None, 1, *range(1, 30))]
    + [
        movement(id=99, registrado_el="20240102"),
        movement(id=0, registrado_el=""),
        origin_receipt("L", id=0),
    ],
    columns=("rank", "movement_id", "quantity"),
    where="rank <= 3 OR rank >= 30",
    lookup_requests=make_search_rows("LOTE", "L"),
)
register_case(
    "lot_recall_impact",
    [("L", FIRST, "7", PACKED, day(1), 2), ("L", SECOND, None, PENDING, None, 1)],
    [
        movement(),
        movement(almacen="PP01"),
        movement(clase_mov="262"),
        movement(orden="2", registrado_el=None),
    ]
    + [movement(orden=""), movement(orden="3", lote="K")],
    [notification("1", "7")],
    lookup_requests=make_search_rows("LOTE", "L", "L"),
)
register_case(
    "lot_recall_reach",
    [("A", FIRST, 0, 2), ("A", SECOND, 1, 1), ("B", FIRST, 1, 2), ("B", SECOND, 0, 1)],
    [
        *make_transfer_movements("1", "A", "B"),
        *make_transfer_movements("2", "B", "C"),
        *make_transfer_movements("3", "C", "A"),
        *make_transfer_movements("4", "X", "A"),
    ]
    + [movement(lote=lot, orden=order) for lot, order in zip("ABCX", "1213")],
    columns=("lot", "order_id", "hops", "quantity"),
    lookup_requests=make_search_rows("LOTE", "A", "A", "B"),
)
register_case(
    "lot_genealogy",
    [("A", "B", 2), ("A", "C", 1), ("C", "A", 1), ("C", "B", 1)],
    [
        *make_transfer_movements("1", "AB", "C ") * 2,
        *make_transfer_movements("2", "C", "AC"),
        *make_transfer_movements("2", "", "D", mandt="2"),
    ]
    + make_transfer_movements(None, "A", "E"),
)
register_case(
    "trace_transfers",
    [("C", "A", 1, 2, 2, 2), ("D", "A", 2, 0, 0, 0)],
    [
        origin_receipt("B"),
        origin_receipt("A"),
        *make_transfer_movements("1", "AB", "C"),
        *make_transfer_movements("2", "C", "DB"),
    ]
    + [
        movement(lote="C"),
        movement(lote="C", orden="", texto_mate=None),
        family(lote="C"),
        *make_transfer_movements("3", "X", "Y"),
    ],
)
register_case(
    "family_lot_clusters",
    [("A", "A", 3, 2), ("B", "A", 3, 2), ("C", "A", 3, 2), ("D", "D", 1, 1)],
    [family(lote=lot, orden=order) for lot, order in zip("ABBC D ", "1122233")]
    + [family(lote=lot, orden="") for lot in "ADE"],
)
register_case(
    "stage_flow",
    [(False, "A", "B", 3, 4.0, 2.0, 10.0), (False, "B", None, 3, None, None, None)]
    + [(True, "B", None, 1, None, None, None)],
    [family(orden="4")],
    [
        notification(order, None, january_day(1), clv_model="A")
        for order in ("1", "2", "03", "")
    ]
    + [
        notification(order, None, january_day(1, hour), clv_model="B")
        for order, hour in zip("122344", (0, 2, 9, 10, 1, 1))
    ]
    + [notification("4", None, clv_model="A")],
)
register_case(
    "material_usage_variance",
    [(FIRST, "7", "PC", 3.0, 2, 0, 1, None), (FIRST, "7", "PU", 1.0, 2, 1, 0, 0)]
    + [(FIRST, "7", "SL", 4.0, 2, 4, 5, 1.25)],
    [
        movement(material="7", clase_mov="101", cantidad=quantity)
        for quantity in ("3", "1-")
    ]
    + [
        movement(material="1", cantidad="6-"),
        movement(material="1", clase_mov="262"),
        movement(material="2"),
    ]
    + [
        movement(material="1", unidad="KG"),
        movement(material="3"),
        movement(material="1", orden="2"),
    ],
    [notification("1", "7"), notification("2", "7")],
    bom_layers=[layer(7, n, "SL", 4, cantidad=1) for n in (1, 2, 2)]
    + [layer(7, 3, "PU", 1, cantidad=0.5), layer(7, 4, "PU")],
    material_master=[
        {"material": code, "tipo": kind, "espesor": thickness}
        for code, kind, thickness in (
            (1, "SL", 5),
            (1, "SL", 4),
            (1, "PC", None),
            (2, "PC", 3),
        )
    ],
)
register_case(
    "extract_family_catalogue",
    [("bom_layers", 7, 10), ("product_headers", 8, None)],
    [family(orden=order) for order in ("1", "2", "3", "")],
    [
        notification(*pair)
        for pair in (("1", "007"), ("2", "9E0"), ("3", "+9"), ("", "8"), ("4", "9"))
    ],
    columns=("source_table", "material", "posicion"),
    product_headers=[(8, "F", "front"), (8, "F", "front"), (9, "F", "rear")],
    bom_layers=[
        layer(7, 10, "SL"),
        layer(7, 10, "SL"),
        layer(7, 20, "SL", tipo_posicion="L"),
        layer(9, 10, "SL"),
    ],
)
register_case(
    "explorer_match_counts",
    [
        ("explore_family", "lot", 0, 0, 0),
        ("explore_movements", "description", 24, 22, 20),
    ]
    + [
        ("explore_movements_search", "lot", 2, 1, 1),
        ("explore_movements_search", "description", 2, 1, 1),
    ],
    [movement(texto_mate=text) for text in (*map(str, range(21)), None)]
    + [movement(texto_mate="modmed", lote=lot) for lot in ("", None)]
    + [movement(registrado_el=None)],
    where="group_by IN ('lot', 'description')",
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently, since a single query leaves most cores idle."""

    def run_case(name, data_dir):
        tables, where, columns, _ = CASES[name]
        for table_name, schema in plant.SCHEMAS.items():
            write_file(
                data_dir / f"{table_name}.parquet", tables.get(table_name, ()), schema
            )
        return values(all_queries()[name](spark, str(data_dir)).where(where), *columns)

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    def cast_ints_to_float(rows):
        return [
            tuple(float(value) if type(value) is int else value for value in row)
            for row in rows
        ]

    assert_same_rows(
        cast_ints_to_float(results[name].result()), cast_ints_to_float(CASES[name][-1])
    )
