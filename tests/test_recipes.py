import random
from collections import Counter
from itertools import combinations

import pytest

from matflow import PlantTables
from matflow.operators import baskets, recipes
from tests.builders import cleaned, movement, table, values
from tests.comparison import assert_same_rows, select


@pytest.fixture(scope="module")
def orders() -> dict[str, list[str]]:
    rng = random.Random(1)
    materials = [f"m{i:02d}" for i in range(25)]
    basket_sizes = [25, 20, 12, *rng.choices(range(1, 7), k=60)]
    return {
        str(i): sorted(rng.sample(materials, size))
        for i, size in enumerate(basket_sizes, 1)
    }


@pytest.fixture(scope="module")
def issues(spark, orders):
    rows = [
        movement(orden=order, material=item, texto_mate=item)
        for order, items in orders.items()
        for item in items
    ]
    missing_key_rows = [
        movement(orden=order, material="m01", texto_mate="m01") for order in ("", None)
    ] + [movement(material=None)]
    return cleaned(spark, rows + rows[:40] + missing_key_rows)


@pytest.mark.parametrize("small_basket", [0, 4, 64])
def test_pair_counts_are_independent_of_basket_size_threshold(
    issues, orders, small_basket
):
    item_counts = Counter(item for items in orders.values() for item in items)
    pair_counts = Counter(
        pair for items in orders.values() for pair in combinations(items, 2)
    )
    expected = [
        (
            a,
            b,
            n,
            item_counts[a],
            item_counts[b],
            n * len(orders) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]
    assert_same_rows(
        values(baskets.compute_material_affinity(issues, small_basket)), expected
    )


def test_frequent_itemsets(issues, orders):
    counts = Counter(
        itemset
        for items in orders.values()
        for size in (2, 3)
        for itemset in combinations(items, size)
    )
    expected = [
        (" + ".join(itemset), len(itemset), n)
        for itemset, n in counts.items()
        if n >= 0.05 * len(orders)
    ]
    result_df = baskets.frequent_sets(
        recipes.build_recipes(issues, "entry_date"), min_support=0.05, max_size=3
    )
    assert values(result_df, "materials", "n_materials", "n_orders") == sorted(expected)


def test_finds_similar_recipes_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "200",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = [("1", "short", list("abcdefgh")), ("2", "long", list("abcdefghi"))]
    result_df = recipes.find_similar_recipes(
        table(spark, rows, "order_id string, recipe string, members array<string>")
    )
    assert values(result_df) == [
        ("long", "short", 8 / 9, 1),
        ("short", "long", 8 / 9, 1),
    ]
