"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

from matflow.operators import sketches
from matflow.queries import estimates
from tests.builders import cleaned, movement, values
from tests.comparison import select


def test_distinct_orders_and_lots_are_within_five_percent(spark, medium_dir):
    query = """
        SELECT material, coalesce(year::VARCHAR, 'all'), count(*), count(DISTINCT order_id), count(DISTINCT lot)
        FROM typed_movements
        WHERE is_issue AND year IS NOT NULL AND material IS NOT NULL
        GROUP BY material, ROLLUP (year)
    """
    exact_rows = sorted(select(medium_dir, query, "typed_movements"))
    for approx_row, exact_row in zip(
        values(estimates.approx_distinct_usage(spark, medium_dir)),
        exact_rows,
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        assert all(
            abs(approx - exact) <= 0.05 * exact
            for approx, exact in zip(approx_row[3:], exact_row[3:])
        )


def test_usage_over_month_range_counts_empty_lots_and_ignores_nulls(spark):
    dates_and_lots = [
        ("20240105", ""),
        ("20240205", ""),
        ("20240206", None),
        ("20240305", "L"),
    ]
    movements_df = cleaned(
        spark,
        [
            movement(registrado_el=day, lote=lot, orden=None)
            for day, lot in dates_and_lots
        ],
    )
    usage_df = sketches.estimate_usage_between(
        sketches.build_monthly_usage_sketches(movements_df),
        date(2024, 1, 9),
        date(2024, 2, 1),
    )
    assert values(usage_df) == [("M", 3, 0, 1)]


def test_percentiles_are_observed_values_within_rank_tolerance(spark, medium_dir):
    query = """
        SELECT material, unit, list_sort(list(abs(quantity)::DOUBLE))
        FROM typed_movements
        WHERE is_issue AND material IS NOT NULL AND unit IS NOT NULL AND quantity IS NOT NULL
        GROUP BY ALL
    """
    exact_rows = sorted(select(medium_dir, query, "typed_movements"))
    approx_rows = values(estimates.approx_quantity_percentiles(spark, medium_dir))
    for approx_row, (material, unit, quantities) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert approx_row[:3] == (material, unit, len(quantities))
        tolerance = 1 + 0.002 * len(quantities)
        for quantile, quantity in zip((0.5, 0.9, 0.99), approx_row[3:], strict=True):
            assert quantity in quantities
            assert (
                bisect_left(quantities, quantity) + 1 - tolerance
                <= quantile * len(quantities)
                <= bisect_right(quantities, quantity) + tolerance
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    n_rows = 300_000
    issues_df = spark.range(0, n_rows, 1, 8).selectExpr(
        "'261' AS movement_type",
        "CASE WHEN id % 3 = 0 THEN '' WHEN id % 3 = 1 THEN NULL ELSE string(id % 150) END AS material",
        "CASE WHEN id % 500 = 0 THEN 'busy' WHEN id % 1002 = 1 THEN 'quiet' ELSE string(id) END AS lot",
    )
    actual = values(sketches.find_heavy_hitters(issues_df, ["material", "lot"]))
    expected = [("lot", "busy", 600), ("material", "", 100_000)]
    expected += sorted(
        ("material", str(material_id), 2_000) for material_id in range(2, 150, 3)
    )
    for approx_row, exact_row in zip(actual, expected, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert abs(approx_row[2] - exact_row[2]) <= 0.0005 * n_rows
