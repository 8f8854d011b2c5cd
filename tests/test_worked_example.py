"""Check operator output against hand-calculated results for the example plant."""

from datetime import date

from matflow.operators import (
    layers,
    lineage,
    lookups,
    lots,
    orders,
    overview,
    products,
    recipes,
)
from matflow.operators.status import get_latest_order_product
from tests.builders import order_id, values


def test_lineage_rules_select_different_rows(example):
    origin_df = lineage.trace_origin(example.movements)
    assert values(origin_df, "movement_id") == [2, 3, 5, 7, 9, 11, 12]
    assert values(origin_df.where("lineage = 'DIRECTO'"), "movement_id") == [
        2,
        5,
        9,
        11,
    ]
    assert values(lineage.trace_consumption(example.movements), "movement_id") == [
        2,
        3,
        5,
        6,
        9,
        11,
    ]
    assert values(lineage.trace_full_history(example.movements), "movement_id") == [
        1,
        2,
        3,
        5,
        6,
        7,
        8,
        9,
        11,
        12,
    ]


def test_lot_summary_drops_rows_without_description(example):
    summary_df = lots.lot_summary(lineage.trace_origin(example.movements))
    assert values(
        summary_df,
        "lot",
        "material",
        "days_in_use",
        "n_orders",
        "n_movements",
        "quantity",
        "amount",
    ) == [
        ("LA", "A", 15, 2, 3, 13, 130),
        ("LA", "B", 0, 1, 1, 4, 40),
        ("LA", "D", 0, 1, 1, 1, 10),
        ("LB", "A", 0, 1, 1, 2, 20),
    ]


def test_companion_materials_include_carrier_material(example):
    companions_df = lots.companion_materials(
        example.movements, lineage.trace_origin(example.movements)
    )
    assert values(
        companions_df, "material", "n_orders", "quantity", "amount", "n_movements"
    ) == [
        ("B", 1, 4, 40, 1),
        ("C", 2, 20, 1207.5, 2),
        ("D", 1, 1, 10, 1),
    ]


def test_order_summary(example):
    order_lines_df = orders.order_materials(
        example.movements, lineage.trace_consumption(example.movements)
    )
    summary_df = orders.order_summary(order_lines_df, example.notifications)
    assert values(
        summary_df,
        "order_id",
        "n_materials",
        "family_quantity",
        "total_quantity",
        "amount",
        "status",
    ) == [
        (order_id(0), 1, 1, 1, 10, "PENDIENTE"),
        (order_id(1), 2, 12, 32, 1320.5, "PREEMPAQUE"),
        (order_id(2), 2, 4, 4, 47, "PREEMPAQUE"),
        (order_id(3), 1, 2, 2, 20, "PREEMPAQUE"),
        (order_id(4), 1, 3, 3, 30, "PENDIENTE"),
    ]


def test_recipe_frequency(example):
    assert values(
        recipes.recipe_frequency(recipes.build_order_recipes(example.movements))
    ) == [
        ("PU MODMED", 1),
        ("PU MODMED + VIDRIO", 1),
        ("PU Y3", 2),
        ("PU Y3 + VIDRIO", 1),
    ]


def test_order_products_use_latest_notification_even_if_cancelled(example):
    family_df = lineage.trace_origin(example.movements)
    latest_product_df = get_latest_order_product(example.notifications)
    order_products_df = products.order_products(
        family_df, latest_product_df, example.headers
    )
    assert values(
        order_products_df,
        "order_id",
        "family_quantity",
        "amount",
        "product",
        "product_text",
        "formula_id",
    ) == [
        (order_id(0), 1, 10, None, None, None),
        (order_id(1), 12, 120, "701", "front", "801"),
        (order_id(2), 10, 100, "702", "side", None),
        (order_id(3), 2, 20, "703", None, None),
        (order_id(5), 1, 10, None, None, None),
    ]


def test_layer_composition(example):
    composition_df = layers.layer_composition(example.layers)
    assert values(
        composition_df,
        "product",
        "start_position",
        "end_position",
        "composition",
        "layers",
    ) == [
        (
            "701",
            30,
            100,
            "Y3x2+MODMEDx1",
            "P40:PU/0.63(Y3) | P50:PU/0.63(Y3) | P60:PU/1.25(MODMED)",
        ),
        ("703", 10, 40, "OTROSx2", "P20:PVB/0.76(OTRO) | P30:PU/1.0(OTRO)"),
    ]


def test_thicknesses_are_sorted_numerically(example):
    summary_df = layers.summarize_bom(example.layers).where("product = '701'")
    assert values(summary_df, "thicknesses") == [
        "0.63 | 0.76 | 1.25 | 3.0 | 4.0 | 10.0"
    ]


def test_monthly_grid_includes_receipts_and_reversals(example):
    assert values(overview.monthly_grid(example.movements)) == [
        (date(2024, 1, 1), "PU Y3", 112),
        (date(2024, 2, 1), "PU Y3", 2),
    ]


def test_net_consumption_subtracts_reversals(example):
    net_df = orders.compute_net_consumption(example.movements).where(
        f"order_id = '{order_id(1)}' AND material = 'A'"
    )
    assert values(
        net_df, "issued_quantity", "reversed_quantity", "net_quantity", "net_amount"
    ) == [(12, 0.5, 11.5, 115)]


def test_point_lookups_zero_pad_order_ids_but_not_lots(example):
    assert values(
        lookups.find_order_movements(example.movements, " 01 "), "movement_id"
    ) == [2, 4, 8, 11]
    assert values(
        lookups.find_lot_movements(example.movements, " LB\t"), "movement_id"
    ) == [5, 6]
    assert lookups.find_order_movements(example.movements, "0").isEmpty()
    assert lookups.find_lot_movements(example.movements, "B").isEmpty()
