"""Cluster orders into families of similar recipes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matflow.functions.aggregates import LIST_SEPARATOR, sum_columns
from matflow.models.fitting import repartition_deterministically, make_feature_hasher
from matflow.operators.joins import lookup_join
from matflow.operators.ranking import top_n_per_group
from matflow.session import materialize, materialize_measured
from matflow.sources.table_folder import TableFolder
from matflow.spec import has_real_order

RECIPES = "recipes"
FAMILIES = "families"

# Each description is hashed to two dimensions, so two descriptions are very unlikely to collide on both.
_N_DIMENSIONS = 1 << 14


def cluster_recipes(
    recipes: DataFrame, target: TableFolder, k: int = 8, n_typical: int = 10
) -> DataFrame:
    """Return `order_id, recipe, family_id` for the real orders from `recipes.build_order_recipes`.

    Also writes each distinct recipe's family, and each family's size and `n_typical` most common descriptions.
    K-means runs on the distinct recipes, weighted by order count. This has the same optimum as clustering
    the orders, is much cheaper, and keeps identical recipes in the same cluster.
    """
    orders = materialize(
        recipes.where(has_real_order()).select("order_id", "recipe", "members"),
        "recipes",
    )
    distinct_recipes, stats = materialize_measured(
        orders.groupBy("recipe").agg(
            F.min("members").alias("members"), F.count("*").alias("n_orders")
        ),
        "recipes",
        recipes=F.count("*"),
    )
    with target.update() as txn:
        assignments = txn.replace(
            RECIPES, _assign_families(distinct_recipes, stats["recipes"], k)
        )
        txn.replace(FAMILIES, _describe_families(assignments, n_typical))
    order_families = lookup_join(
        orders, assignments.select("recipe", "family_id"), "recipe", "inner"
    )
    return order_families.select("order_id", "recipe", "family_id")


def _assign_families(distinct_recipes: DataFrame, n_recipes: int, k: int) -> DataFrame:
    if n_recipes < 2:
        return distinct_recipes.withColumn("family_id", F.lit(0))
    hashes = F.flatten(
        F.transform(
            "members",
            lambda text: F.array(F.xxhash64(text), F.xxhash64(text, F.lit(1))),
        )
    )
    vectors = make_feature_hasher("marks", "features", _N_DIMENSIONS).transform(
        distinct_recipes.withColumn("marks", hashes)
    )
    # The default solver can fail if there are fewer distinct recipes than clusters.
    kmeans = KMeans(
        k=k,
        solver="row",
        weightCol="n_orders",
        predictionCol="family_id",
        tol=0.02,
        seed=1,
    )
    return (
        kmeans.fit(repartition_deterministically(vectors, "recipe", n_recipes))
        .transform(vectors)
        .drop("marks", "features")
    )


def _describe_families(assignments: DataFrame, n_typical: int) -> DataFrame:
    members = assignments.withColumn("description", F.explode("members"))
    description_counts = members.groupBy("family_id", "description").agg(
        *sum_columns("n_orders")
    )
    ranked = F.sort_array(F.collect_list(F.struct("rank", "description")))
    top_descriptions = (
        top_n_per_group(
            description_counts,
            ["family_id"],
            [F.desc("n_orders"), F.asc("description")],
            n_typical,
        )
        .groupBy("family_id")
        .agg(F.array_join(ranked["description"], LIST_SEPARATOR).alias("descriptions"))
    )
    family_sizes = assignments.groupBy("family_id").agg(
        *sum_columns("n_orders"), F.count("*").alias("n_recipes")
    )
    return family_sizes.join(top_descriptions, "family_id")
