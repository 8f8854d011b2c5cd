import pytest

from matflow import FamilySpec
from matflow.operators import lineage
from tests.builders import cleaned, movement, origin_receipt, values


@pytest.mark.parametrize("lot", [None, "", " "])
def test_null_or_blank_lot_is_traced_unless_ignore_blank_lots_is_set(spark, lot):
    blank_lot_rows = [
        movement(id=i, lote=value) for i, value in enumerate([None, "", " "])
    ]
    movements_df = cleaned(spark, [origin_receipt(lot), *blank_lot_rows])
    assert values(lineage.trace_origin(movements_df), "lot") == [lot]
    assert lineage.trace_origin(
        movements_df, FamilySpec(ignore_blank_lots=True)
    ).isEmpty()


def test_duplicate_seeds_do_not_fan_out_and_duplicate_rows_are_preserved(spark):
    movements_df = cleaned(spark, [origin_receipt("L")] * 3 + [movement()] * 2)
    assert lineage.trace_origin(movements_df).count() == 2


def test_pattern_warehouses_and_movement_types_are_configurable(spark):
    spec = FamilySpec(
        pattern="pvb",
        origin_warehouses=("W1",),
        production_warehouses=("W2",),
        issue_types=("9",),
    )
    rows = [
        movement(id=1, texto_mate="PVB", almacen="W1"),
        movement(id=2, almacen="W2", clase_mov="9"),
        movement(id=3, almacen="W2"),
        movement(id=4, texto_mate="PU Y3"),
    ]
    assert values(lineage.trace_origin(cleaned(spark, rows), spec), "movement_id") == [
        2
    ]


def test_row_can_match_multiple_families(spark):
    movements_df = cleaned(spark, [origin_receipt("L"), movement(texto_mate="PVB")])
    traced_df = lineage.trace_families(movements_df, ["y3", "pvb", "pvb", "modmed"])
    assert values(traced_df, "family", "n_direct", "n_hidden") == [
        ("pvb", 1, 0),
        ("y3", 0, 1),
    ]
    assert lineage.trace_families(movements_df, []).isEmpty()
