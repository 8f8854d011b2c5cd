"""Test that the skew-handling operators return correct results and distribute hot keys across tasks."""

import random
from statistics import median

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matflow.operators import joins, ranking
from matflow.operators.lineage import trace_origin
from matflow.operators.lots import lot_summary
from matflow.operators.quality import find_unit_cost_outliers
from matflow.session import materialize
from tests.builders import cleaned, movement, table, values


@pytest.fixture
def hot(spark) -> DataFrame:
    """Return a skewed DataFrame in which half of the rows have key 0 and some have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 11 > 0, row_id % 400).cast("string")
    return spark.range(0, 20_000, 1, 8).select(
        key.alias("key"), F.hash("id").alias("value"), "id"
    )


@pytest.fixture
def as_if_large(settings):
    """Lower Spark's size thresholds so that small tables get the same query plans as large ones."""
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        }
    )


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partitions_between_aggregations_on_join_key(
    hot, as_if_large, how
):
    joined_df = joins.lookup_join(hot, hot.groupBy("key").count(), "key", how)
    assert "skew=true" in get_executed_plan(joined_df.groupBy("key").sum())


@pytest.mark.parametrize("how", ["left", "inner"])
def test_chained_lookup_joins_on_same_key_each_split_skewed_partitions(
    hot, as_if_large, how
):
    first_join_df = joins.lookup_join(hot, hot.groupBy("key").count(), "key", how)
    second_join_df = joins.lookup_join(
        first_join_df, hot.groupBy("key").agg(F.max("id").alias("last")), "key"
    )
    assert get_executed_plan(second_join_df).count("skew=true") == 2


def test_null_keys_match_only_when_match_null_is_set(spark):
    keys_df = table(spark, [("a",), (None,)], "key string")
    assert values(joins.semi_join(keys_df, keys_df, "key"), "key") == ["a"]
    assert values(joins.anti_join(keys_df, keys_df, "key"), "key") == [None]
    assert values(joins.semi_join(keys_df, keys_df, "key", match_null=True), "key") == [
        "a",
        None,
    ]


def test_bloom_prefilter_keeps_all_matches_without_sort_merge_join(
    spark, hot, as_if_large
):
    keys_df = table(spark, [(7,), (7,), (19_999,), (-1,), (None,)], "id int")
    filtered_df = joins.bloom_prefilter(hot.union(hot), keys_df, "id")
    assert values(filtered_df, "id") == [7, 7, 19_999, 19_999]
    assert "SortMergeJoin" not in get_executed_plan(filtered_df)


def test_many_to_many_join_distributes_hot_key_across_partitions(hot, as_if_large):
    left_df = hot.where("id < 10").select("key", F.col("id").alias("left_id"))
    joined_df = joins.many_to_many_join(left_df, hot, "key", partners=100)
    assert values(joined_df) == values(left_df.join(hot, "key"))
    partition_ids_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .where("key = '0'")
        .select("task")
    )
    assert partition_ids_df.distinct().count() > 3


def test_with_previous_is_lag(hot):
    expected_df = hot.withColumn(
        "previous", F.lag("value").over(Window.partitionBy("key").orderBy("id"))
    )
    assert values(ranking.with_lag(hot, ["key"], ["id"], F.col("value"))) == values(
        expected_df
    )


def test_lag_and_running_total_are_correct_across_range_buckets(hot, as_if_large):
    assert (
        ranking.with_range_bucket(hot, ["key", "id"])
        .where("key = '0'")
        .select(ranking.RANGE_BUCKET)
        .distinct()
        .count()
        > 2
    )
    test_with_previous_is_lag(hot)
    window = Window.partitionBy("key")
    expected_sums = {
        "running": F.sum("value").over(window.orderBy("id")),
        "total": F.sum("value").over(window),
    }
    assert values(
        ranking.with_running_total(hot, ["key"], ["id"], F.col("value"))
    ) == values(hot.withColumns(expected_sums))


def test_top_n_per_group_applies_partial_limit_before_shuffle(hot):
    assert "Partial" in get_executed_plan(
        ranking.top_n_per_group(hot, ["key"], [F.desc("value")], 3)
    )


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(accuracy)
    groups = {
        str(size): [rng.lognormvariate(0, 3) for _ in range(size)]
        for size in (1, 2, 3, 4, 99, 30_000)
    }
    groups |= {
        "ties": [1.0] * 500 + [2.0] * 500,
        None: [float(rng.randrange(5)) for _ in range(1_001)],
    }
    df = table(
        spark,
        [(key, value) for key, group in groups.items() for value in group],
        "key string, value double",
    )
    medians_df = ranking.exact_median(df.repartition(8), ["key"], "value", accuracy)
    assert dict(medians_df.collect()) == {
        key: median(group) for key, group in groups.items()
    }


def test_unit_cost_exactly_at_5x_threshold_is_not_an_outlier(spark):
    amounts = ["0.07"] * 5 + ["0.35", "0.014", "0.350001", "0.013999"]
    movements_df = cleaned(
        spark, [movement(cantidad="3", importe=amount) for amount in amounts]
    )
    assert values(find_unit_cost_outliers(movements_df), "amount") == [
        0.013999,
        0.350001,
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(example, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_executed_plan(lot_summary(trace_origin(example.movements)))
    assert "In(clase_mov, [201,261])" in plan and "EqualTo(almacen,IM02)" in plan
    assert "usuario" not in plan


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)
