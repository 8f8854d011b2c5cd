"""Build and compare recipes: the sets of materials that orders actually consumed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matflow.functions.aggregates import RECIPE_SEPARATOR, sorted_set
from matflow.operators.joins import lookup_join
from matflow.operators.lineage import trace_consumption
from matflow.operators.orders import MATERIAL_LINE_KEYS, get_family_order_issues
from matflow.operators.ranking import with_lag
from matflow.operators.status import has_product
from matflow.session import materialize
from matflow.spec import DEFAULT_FAMILY, FamilySpec, has_real_order


def format_recipe(members: Column | str) -> Column:
    return F.array_join(members, RECIPE_SEPARATOR)


def build_recipes(material_lines: DataFrame, date_column: str) -> DataFrame:
    """Return each order's earliest date, sorted distinct descriptions (`members`) and `recipe` string.

    `material_lines` can be issues or the output of `orders.order_materials`; both give the same recipes.
    """
    orders = (
        material_lines.dropna(subset=list(MATERIAL_LINE_KEYS))
        .groupBy("order_id")
        .agg(
            F.min(date_column).alias("order_date"),
            sorted_set("description").alias("members"),
        )
    )
    return orders.withColumn("recipe", format_recipe("members"))


def build_order_recipes(
    movements: DataFrame, spec: FamilySpec = DEFAULT_FAMILY
) -> DataFrame:
    """Apply `build_recipes` to the orders found by `trace_consumption`."""
    return build_recipes(
        get_family_order_issues(movements, trace_consumption(movements, spec), spec),
        "entry_date",
    )


def recipe_frequency(recipes: DataFrame) -> DataFrame:
    """Count the orders for each distinct recipe."""
    return recipes.groupBy("recipe").agg(F.count("*").alias("n_orders"))


def detect_recipe_changes(recipes: DataFrame, latest_products: DataFrame) -> DataFrame:
    """Return orders whose recipe differs from the product's previous order, with the materials added and removed."""
    dated_recipes = recipes.where(
        has_real_order() & F.col("order_date").isNotNull()
    ).drop("recipe")
    product_recipes = dated_recipes.join(
        latest_products.where(has_product()).select("order_id", "product"), "order_id"
    )
    members = F.col("members")
    previous_members = F.col("previous.members")
    return (
        with_lag(
            product_recipes,
            ["product"],
            ["order_date", "order_id"],
            F.struct("order_id", "members"),
        )
        .where(members != previous_members)
        .select(
            "product",
            "order_id",
            "order_date",
            F.col("previous.order_id").alias("previous_order_id"),
            format_recipe(F.array_except(members, previous_members)).alias("added"),
            format_recipe(F.array_except(previous_members, members)).alias("removed"),
        )
    )


def _jaccard_similarity(left: Column, right: Column) -> Column:
    union_size = F.size(F.array_union(left, right))
    return (F.size(left) + F.size(right) - union_size) / union_size


def find_similar_recipes(
    recipes: DataFrame, threshold: float = 0.7, num_permutations: int = 24
) -> DataFrame:
    """Match each distinct recipe of a real order to an approximate nearest neighbour with similarity >= `threshold`.

    Similarity is the Jaccard index of the two recipes' descriptions. The search uses the sorted neighbourhood
    method and is linear in the number of recipes: they are sorted lexicographically under `num_permutations`
    hash permutations of the descriptions, and each is compared with the recipe on either side. Similar recipes
    tend to share a long prefix and therefore to be adjacent. The similarity reported for each match is exact.
    """
    distinct_recipes = materialize(
        recipes.where(has_real_order())
        .groupBy("recipe")
        .agg(
            F.min("order_id").alias("id"),
            F.min("members").alias("members"),
            F.count("*").alias("n_orders"),
        ),
        "recipes",
    )
    neighbor_lookup = distinct_recipes.select(
        F.col("id").alias("partner"),
        F.col("recipe").alias("similar_recipe"),
        F.col("members").alias("others"),
    )
    matches = lookup_join(
        _find_nearest_neighbors(distinct_recipes, threshold, num_permutations),
        neighbor_lookup,
        "partner",
        "inner",
    )
    similarity = _jaccard_similarity(F.col("members"), F.col("others"))
    return (
        distinct_recipes.join(matches, "id")
        .select("recipe", "similar_recipe", similarity.alias("similarity"), "n_orders")
        .where(F.col("similarity") >= threshold)
    )


def _find_nearest_neighbors(
    distinct_recipes: DataFrame, threshold: float, num_permutations: int
) -> DataFrame:
    """Return `id, partner`, pairing each recipe with its most similar adjacent recipe across all permutations."""
    signature = F.col("word")
    signatures = (
        distinct_recipes.select(
            "id",
            F.transform("members", lambda description: F.hash(description)).alias(
                "codes"
            ),
        )
        .withColumn(
            "ordering", F.explode(F.sequence(F.lit(1), F.lit(num_permutations)))
        )
        .withColumn(
            "word",
            F.sort_array(
                F.transform("codes", lambda hash_code: F.hash("ordering", hash_code))
            ),
        )
        .drop("codes")
    )
    current_id = F.col("id")
    previous_id = F.col("previous.id")
    return (
        with_lag(signatures, ["ordering"], ["word", "id"], F.struct("id", "word"))
        .withColumn("score", _jaccard_similarity(signature, F.col("previous.word")))
        .where(previous_id.isNotNull() & (F.col("score") >= threshold))
        .select(
            F.stack(F.lit(2), current_id, previous_id, previous_id, current_id).alias(
                "id", "partner"
            ),
            "score",
        )
        .groupBy("id")
        .agg(F.max(F.struct("score", "partner"))["partner"].alias("partner"))
    )
