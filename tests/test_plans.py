"""Test scans and shuffles in the interactive and product queries, with broadcast joins disabled to simulate scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matflow.operators import explorer, graphs, layers, lookups, products
from matflow.operators.lineage import trace_origin
from matflow.plans import preparation
from tests.builders import cleaned, movement, order_id, table, values


@pytest.fixture(autouse=True)
def as_at_scale(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_pushed_filters(df: DataFrame) -> list[str]:
    return re.findall(r"PushedFilters: (.*?), ReadSchema", get_executed_plan(df))


def test_layer_composition_uses_one_scan_and_two_shuffles(example):
    plan = get_executed_plan(layers.layer_composition(example.layers))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)


def test_filter_facets_scan_movements_twice(example):
    plan = get_executed_plan(
        explorer.list_filter_facets(example.movements, example.notifications)
    )
    assert plan.count("material_movements.parquet") == 2


def test_year_and_order_filters_are_pushed_down(example, folder):
    (year_filters,) = get_pushed_filters(
        explorer.filter_movements(example.movements, years=(2022, 2025))
    )
    assert (
        "GreaterThanOrEqual(registrado_el,20220101)" in year_filters
        and "LessThanOrEqual(registrado_el,20251231)" in year_filters
    )
    assert (
        "StringContains(orden,3)"
        in get_pushed_filters(lookups.find_order_movements(example.movements, " 03"))[0]
    )
    result_df = lookups.find_order_movements(
        preparation.store_clean_movements(example.raw_movements, folder), " 03"
    )
    assert f"EqualTo(order_id,{order_id(3)})" in get_pushed_filters(result_df)[0]
    assert values(result_df, "movement_id") == [5]


def test_lot_count_avoids_collect_aggregates(example):
    assert "collect_" not in get_executed_plan(
        products.aggregate_order_consumption(trace_origin(example.movements)).drop(
            "lots"
        )
    )


def test_join_key_skewed_on_both_sides_is_spread_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    requests_df = spark.range(300).select(
        F.col("id").alias("request_id"), F.lit(order_id(1)).alias("order_id")
    )
    movements_df = cleaned(spark, [movement(lote=str(i)) for i in range(3_000)])
    result_df = lookups.run_partitioned_lookup(
        requests_df, movements_df, "order_id", lookups.get_order_detail
    )
    partition_sizes = values(result_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 900_000 and max(partition_sizes) < 300_000


def test_shortest_paths_from_skips_unreachable_nodes(spark, monkeypatch):
    def materialize_spy(df, label, /, **aggregates):
        materialized_df, metrics = original_materialize(df, label, **aggregates)
        row_counts.append(metrics["rows"])
        return materialized_df, metrics

    original_materialize = graphs.materialize_measured
    row_counts = []
    monkeypatch.setattr(graphs, "materialize_measured", materialize_spy)
    edges_df = table(
        spark,
        [(n, n + 1) for n in (*range(10), *range(100, 5_000))],
        "source long, target long",
    )
    assert values(
        graphs.shortest_paths_from(edges_df, table(spark, [(0,)], "source long"))
    ) == [(0, n, n) for n in range(11)]
    assert row_counts == [1] * 10 + [0]
