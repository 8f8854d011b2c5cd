"""Market basket analysis of materials consumed together: pair affinities and frequent itemsets."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matflow.errors import SettingsError
from matflow.functions.aggregates import sorted_set
from matflow.operators.joins import many_to_many_join, lookup_join
from matflow.operators.recipes import format_recipe
from matflow.session import materialize, materialize_measured
from matflow.spec import has_real_order, is_issue

# Baskets with more materials than this are never collected into a single row.
MAX_SMALL_BASKET_SIZE = 64


def compute_material_affinity(
    movements: DataFrame, max_small_basket_size: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return the material pairs issued together to at least two real orders, with their `lift`.

    An order's basket is its set of material codes. A lift above 1 means that two materials co-occur more
    often than expected by chance. Counts are exact for baskets of any size:

    - Identical small baskets are merged, and their pair counts are pre-aggregated before the shuffle.
    - Large baskets keep one row per material and are distributed across tasks by `many_to_many_join`.
    - The largest basket is excluded from pair generation. Every qualifying pair also occurs in another
      basket, so it is enough to check afterwards whether the largest basket contains both materials.
    """
    issues = movements.where(
        is_issue() & has_real_order() & F.col("material").isNotNull()
    )
    basket_items = materialize(
        issues.select("order_id", "material").distinct(), "basket-lines"
    )
    basket_size = F.col("count")
    basket_sizes, stats = materialize_measured(
        basket_items.groupBy("order_id").count(),
        "basket-sizes",
        baskets=F.count("*"),
        largest=F.max_by("order_id", basket_size),
    )
    in_largest = F.col("order_id") == F.lit(stats["largest"]).cast("string")
    large_orders = basket_sizes.where(basket_size > max_small_basket_size).select(
        "order_id"
    )
    small_basket_items = lookup_join(
        basket_items.where(~in_largest), large_orders, "order_id", "left_anti"
    )
    large_basket_items = lookup_join(
        basket_items.where(~in_largest), large_orders, "order_id", "left_semi"
    )
    pairs = (
        _pairs_in_small_baskets(small_basket_items)
        .unionByName(_pairs_in_large_baskets(large_basket_items))
        .groupBy("material_a", "material_b")
        .agg(F.sum("weight").alias("shared"))
    )

    material_stats = basket_items.groupBy("material").agg(
        F.count("*"), F.bool_or(in_largest)
    )
    for side in "ab":
        side_stats = material_stats.toDF(
            f"material_{side}", f"orders_{side}", f"in_largest_{side}"
        )
        pairs = lookup_join(pairs, side_stats, f"material_{side}", "inner")
    n_orders = F.col("shared") + (F.col("in_largest_a") & F.col("in_largest_b")).cast(
        "long"
    )
    lift = (
        n_orders
        * float(stats["baskets"])
        / (F.col("orders_a").cast("double") * F.col("orders_b"))
    )
    return pairs.where(n_orders >= 2).select(
        "material_a",
        "material_b",
        n_orders.alias("n_orders"),
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


def _pairs_in_small_baskets(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("order_id").agg(sorted_set("material").alias("rest"))
    weighted_baskets = baskets.groupBy("rest").agg(F.count("*").alias("weight"))
    return _explode_next_item(
        _explode_next_item(weighted_baskets, "material_a"), "material_b"
    ).drop("rest")


def _pairs_in_large_baskets(basket_items: DataFrame) -> DataFrame:
    left, right = (
        basket_items.withColumnRenamed("material", name)
        for name in ("material_a", "material_b")
    )
    pairs = many_to_many_join(left, right, "order_id").where(
        F.col("material_a") < F.col("material_b")
    )
    return pairs.select("material_a", "material_b", F.lit(1).alias("weight"))


def _explode_next_item(df: DataFrame, item_col: str) -> DataFrame:
    """Explode the sorted array `rest` into `item_col`, keeping only the subsequent items in `rest`."""
    remaining_items = F.slice("rest", F.col("place") + 2, F.size("rest"))
    return (
        df.select("*", F.posexplode("rest").alias("place", item_col))
        .withColumn("rest", remaining_items)
        .drop("place")
    )


def frequent_sets(
    recipes: DataFrame,
    min_support: float = 0.01,
    min_orders: int = 2,
    max_size: int = 4,
) -> DataFrame:
    """Return the frequent itemsets of two to `max_size` descriptions in the recipes of real orders.

    Itemsets are extended one item at a time, and infrequent ones are pruned at each step. Spark's FP-growth
    has no size limit, so a few long, similar recipes would make it generate exponentially many itemsets.
    """
    if max_size < 2 or min_support <= 0:
        raise SettingsError(
            "Frequent sets need a positive support and at least two members."
        )
    weighted_recipes = (
        recipes.where(has_real_order())
        .groupBy("members")
        .agg(F.count("*").alias("weight"))
    )
    distinct_recipes, stats = materialize_measured(
        weighted_recipes, "recipes", orders=F.sum("weight")
    )
    n_orders = stats["orders"] or 0
    min_count = max(min_orders, math.ceil(Fraction(str(min_support)) * n_orders))

    def count_frequent(df: DataFrame, keys: list[str]) -> DataFrame:
        return (
            df.groupBy(keys)
            .agg(F.sum("weight").alias("n_orders"))
            .where(F.col("n_orders") >= min_count)
        )

    # At most (mean recipe length / min_support) descriptions are frequent, which bounds the collect. IDs are
    # assigned by ascending frequency, so each itemset starts with the item most likely to get it pruned.
    frequent_items = count_frequent(
        distinct_recipes.select(F.explode("members").alias("text"), "weight"), ["text"]
    ).collect()
    vocabulary = F.lit(
        [text for _, text in sorted((row.n_orders, row.text) for row in frequent_items)]
    ).cast("array<string>")
    item_ids = F.array_remove(
        F.transform(
            "members", lambda text: F.array_position(vocabulary, text).cast("int")
        ),
        0,
    )
    candidates = _explode_next_item(
        distinct_recipes.select(F.sort_array(item_ids).alias("rest"), "weight"),
        "member_1",
    )

    itemsets_by_size = []
    for size in range(2, max_size + 1):
        member_cols = [f"member_{i}" for i in range(1, size + 1)]
        candidates = _explode_next_item(candidates, member_cols[-1])
        itemsets = count_frequent(candidates, member_cols)
        if size < max_size:
            itemsets = materialize(itemsets, "frequent-sets")
            candidates = lookup_join(
                candidates, itemsets.select(member_cols), member_cols, "left_semi"
            )
        itemsets_by_size.append(
            itemsets.select(F.array(member_cols).alias("numbers"), "n_orders")
        )

    descriptions = F.sort_array(
        F.transform("numbers", lambda item_id: F.element_at(vocabulary, item_id))
    )
    return reduce(DataFrame.union, itemsets_by_size).select(
        format_recipe(descriptions).alias("materials"),
        F.size("numbers").alias("n_materials"),
        "n_orders",
        F.try_divide("n_orders", F.lit(n_orders)).alias("support"),
    )
