from datetime import date

import pyarrow.parquet as pq
import pytest

from matflow.operators import explorer
from matflow.plans import preparation
from matflow.queries.explorer import material_month_amount_sql
from tests.builders import cleaned, movement, values


@pytest.mark.parametrize(
    ("group_by", "metric"), list(zip(explorer.GROUP_KEYS, [*explorer.METRICS] * 3))
)
def test_single_view_matches_rank_all_views(example, group_by, metric):
    single_view_df = explorer.explore_movements(
        example.movements, group_by=group_by, metric=metric, n=3
    )
    all_views_df = explorer.rank_all_views(
        explorer.filter_movements(example.movements), [group_by], [metric], 3
    )
    value_columns = [name for name in single_view_df.columns if name != group_by]
    assert (
        values(single_view_df, *value_columns)
        == values(all_views_df, *value_columns)
        != []
    )


def test_filters(example):
    def get_matching_ids(**filters) -> list[int]:
        return values(
            explorer.filter_movements(example.movements, **filters), "movement_id"
        )

    assert get_matching_ids(pattern=" y3|PVB ") == [2, 5, 7, 9]
    assert get_matching_ids(movement_types=["201"], years=(2024, 2024)) == [9]
    assert (
        get_matching_ids(movement_types=[])
        == get_matching_ids(years=(2019, 2023))
        == []
    )
    assert (
        explorer.explore_movements(example.movements, pattern="nothing").collect() == []
    )


def test_family_explorer_options(example):
    ranked_df = explorer.explore_family(
        example.movements,
        ["PU MODMED"],
        ["PP04", "IM01"],
        group_by="month",
        metric="n_movements",
        n=1,
    )
    assert values(ranked_df, "rank", "month", "quantity") == [(1, date(2024, 1, 1), 4)]
    assert explorer.explore_family(example.movements, descriptions=[]).collect() == []


def test_totals_are_ranked_before_rounding_half_to_even(spark):
    rows = [
        movement(texto_mate="A", cantidad="0.00015", importe="150000"),
        movement(texto_mate="B", cantidad="0.00025", importe="250000.000001"),
    ]
    ranked_df = explorer.explore_movements(cleaned(spark, rows))
    assert values(ranked_df, "rank", "description", "quantity", "amount_billions") == [
        (1, "B", 0.0002, 0.0003),
        (2, "A", 0.0002, 0.0002),
    ]


@pytest.mark.parametrize(
    "choice", [{"group_by": "unit"}, {"metric": "weight"}, {"n": 0}, {"n": 10**6}]
)
def test_rejects_invalid_options(example, choice):
    with pytest.raises(ValueError):
        explorer.explore_movements(example.movements, **choice)


def test_pivot_skips_empty_months_and_keeps_old_and_case_variant_descriptions(
    spark, folder
):
    entries = [
        ("20190105", "old y3 0.5"),
        ("20240105", "PU Y3"),
        ("20240605", "pu y3"),
        ("20240606", "pu y3"),
    ]
    movements_df = cleaned(
        spark, [movement(registrado_el=day, texto_mate=text) for day, text in entries]
    )
    assert preparation.store_monthly_pivot(movements_df, folder, months=2).count() == 6
    pivot_df = folder.read(preparation.MONTHLY_PIVOT)
    assert pivot_df.columns == ["month", "PU Y3", "old y3 0.5", "pu y3 (2)"]
    assert sorted(map(tuple, pivot_df.collect())) == [
        (date(2024, 1, 1), 1, 0, 0),
        (date(2024, 6, 1), 0, 0, 2),
    ]


def test_wide_pivot_is_written_in_column_blocks(spark, folder):
    rows = [movement(texto_mate=f"y3 {i:05d}", cantidad=str(i)) for i in range(10_001)]
    preparation.store_monthly_pivot(cleaned(spark, rows), folder)
    cells = {}
    for table_name in set(folder.names()) - {preparation.MONTHLY_GRID}:
        (month_row,) = pq.read_table(*folder.locations(table_name)).to_pylist()
        cells |= month_row
    assert cells == {
        "month": date(2024, 1, 1),
        **{f"y3 {i:05d}": i for i in range(10_001)},
    }
    preparation.store_monthly_pivot(cleaned(spark, rows[:1]), folder)
    assert folder.names() == [preparation.MONTHLY_GRID, preparation.MONTHLY_PIVOT]


def test_runs_custom_sql_and_sorts_default_query(spark, example_dir):
    amounts = [
        row.amount for row in material_month_amount_sql(spark, example_dir).collect()
    ]
    assert amounts == sorted(amounts, reverse=True)
    assert (
        material_month_amount_sql(
            spark, example_dir, "SELECT max(year) FROM movements"
        ).first()[0]
        == 2024
    )
