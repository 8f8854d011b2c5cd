"""Multi-hop relationships between lots, through lot-to-lot transfers and shared orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matflow.functions.aggregates import measure_columns, sum_columns
from matflow.functions.text import is_not_blank
from matflow.operators import graphs
from matflow.operators.joins import many_to_many_join, lookup_join
from matflow.operators.lineage import get_origin_lots
from matflow.session import materialize
from matflow.spec import DEFAULT_FAMILY, LOT_TRANSFER_TYPE, FamilySpec, has_real_order

# Lots and documents are nodes of the same graph, distinguished by a one-character prefix.
_LOT_NODE = "L"
_DOCUMENT_NODE = "D"


def extract_transfer_lines(movements: DataFrame) -> DataFrame:
    """Return distinct `document, lot, is_source` transfer lines. A document's source lots feed its other lots."""
    lines = movements.where(
        (F.col("movement_type") == LOT_TRANSFER_TYPE)
        & is_not_blank(F.col("lot"))
        & (F.col("quantity") != 0)
    ).dropna(subset=["mandt", "doc_material"])
    document = F.to_json(F.array("mandt", "doc_material"))
    return lines.select(
        document.alias("document"), "lot", (F.col("quantity") < 0).alias("is_source")
    ).distinct()


def _build_transfer_edges(movements: DataFrame) -> DataFrame:
    lines = materialize(extract_transfer_lines(movements), "transfers")
    sources = lines.where(F.col("is_source")).select(
        "document", F.col("lot").alias("source")
    )
    targets = lines.where(~F.col("is_source")).select(
        "document", F.col("lot").alias("target")
    )
    return many_to_many_join(sources, targets, "document")


def _paths_to_ancestry(paths: DataFrame) -> DataFrame:
    return paths.select(
        F.col("target").alias("lot"), F.col("source").alias("ancestor_lot"), "hops"
    )


def lot_genealogy(movements: DataFrame) -> DataFrame:
    """Return every `lot` with each upstream `ancestor_lot` and the shortest path length in `hops`."""
    return _paths_to_ancestry(
        graphs.all_pairs_shortest_paths(_build_transfer_edges(movements))
    )


def find_reachable_lots(movements: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Return the `lot_genealogy` rows that start from a `lot` in `ancestors`, plus those lots at 0 hops."""
    return _paths_to_ancestry(
        graphs.shortest_paths_from(
            _build_transfer_edges(movements),
            ancestors.select(F.col("lot").alias("source")),
        )
    )


def find_descendants(movements: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return `lot, seed_lot, hops` for each non-seed lot reachable by transfers from the distinct `seeds`.

    `seed_lot` is the nearest seed, with ties broken by the smallest lot. Documents are traversed as graph
    nodes, which avoids a cross product of the lots in a large document.
    """

    def strip_lot_prefix(node_col: str) -> Column:
        return F.substr(node_col, F.lit(len(_LOT_NODE) + 1))

    lot_node = F.concat(F.lit(_LOT_NODE), "lot")
    document_node = F.concat(F.lit(_DOCUMENT_NODE), "document")
    is_source = F.col("is_source")
    edges = extract_transfer_lines(movements).select(
        F.when(is_source, lot_node).otherwise(document_node).alias("source"),
        F.when(is_source, document_node).otherwise(lot_node).alias("target"),
        (~is_source).cast("int").alias("hops"),
    )
    nodes = graphs.find_nearest_roots(edges, seeds.select(lot_node.alias("node")))
    lots = nodes.where(F.col("node").startswith(_LOT_NODE))
    return lots.select(
        strip_lot_prefix("node").alias("lot"),
        strip_lot_prefix("root").alias("seed_lot"),
        F.col("hops").cast("int"),
    )


def trace_transfers(
    movements: DataFrame, spec: FamilySpec = DEFAULT_FAMILY
) -> DataFrame:
    """Return the descendants of the family's origin lots, with the consumption that the origin rule misses."""
    descendants = find_descendants(movements, get_origin_lots(movements, spec))
    other_consumption = movements.where(spec.is_consumption() & ~spec.names_family())
    measures = ("n_rows", "n_orders", "quantity")
    usage = (
        lookup_join(other_consumption, descendants.select("lot"), "lot", "left_semi")
        .groupBy("lot")
        .agg(*measure_columns(*measures))
    )
    return descendants.join(usage, "lot", "left").withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in measures}
    )


def cluster_lots(family: DataFrame) -> DataFrame:
    """Cluster the lots that share a real order, directly or transitively.

    `cluster_id` is the smallest lot in the cluster; `n_lots` and `n_orders` are the cluster's size. Each lot
    is linked only to the smallest lot of its order, which yields the same components as linking all pairs.
    """
    usage = materialize(
        family.where(has_real_order() & is_not_blank(F.col("lot")))
        .select("order_id", "lot")
        .distinct(),
        "lot-usage",
    )
    min_lot_per_order = usage.groupBy("order_id").agg(F.min("lot").alias("target"))
    edges = lookup_join(
        usage.withColumnRenamed("lot", "source"), min_lot_per_order, "order_id", "inner"
    )
    components = graphs.connected_components(edges).withColumnRenamed("node", "lot")

    # Count each order only at its smallest lot, so the counts can be summed per cluster.
    lots = edges.groupBy(F.col("source").alias("lot")).agg(
        F.count_if(F.col("source") == F.col("target")).alias("n_orders")
    )
    members = lots.join(components, "lot", "left").withColumn(
        "cluster_id", F.coalesce("component", "lot")
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("n_lots"), *sum_columns("n_orders")
    )
    return lookup_join(
        members.select("lot", "cluster_id"), cluster_sizes, "cluster_id", "inner"
    )
