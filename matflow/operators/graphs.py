"""Iterative graph algorithms implemented with joins and aggregations.

Each runs to convergence with no depth limit, and checkpoints every iteration to shared storage so that
losing an executor costs at most that iteration. No iteration collects a node's neighbours in one task.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matflow.operators.joins import PARTNERS_PER_TASK, many_to_many_join, lookup_join
from matflow.session import materialize, materialize_measured

_CHECKPOINT_INTERVAL = 8


def all_pairs_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return `source, target, hops` for all pairs of distinct nodes connected by a path of `source, target` edges.

    Each iteration extends the frontier, the longest paths found so far. A small frontier is extended by all
    known paths, which doubles the depth and converges quickly on long chains. Where the graph fans out,
    path doubling would produce many duplicates, so the frontier is extended by single edges.
    """
    is_self_loop = F.col("source") == F.col("target")
    one_hop = (
        edges.where(~is_self_loop)
        .select("source", "target")
        .distinct()
        .withColumn("hops", F.lit(1))
    )
    one_hop, metrics = materialize_measured(one_hop, "paths", rows=F.count("*"))
    n_edges = n_paths = n_frontier = metrics["rows"]
    paths, frontier, depth = one_hop, one_hop, 1

    while n_frontier:
        extensions, n_extensions, depth_increment = (
            (paths, n_paths, depth) if n_frontier <= n_edges else (one_hop, n_edges, 1)
        )
        prefixes = frontier.select("source", F.col("target").alias("via"))
        suffixes = extensions.withColumnRenamed("source", "via")
        joined = (
            many_to_many_join(prefixes, suffixes, "via")
            if n_extensions > PARTNERS_PER_TASK
            else prefixes.join(suffixes, "via")
        )
        extended = (
            joined.where(~is_self_loop)
            .groupBy("source", "target")
            .agg((F.min("hops") + depth).alias("hops"))
        )
        depth += depth_increment
        is_frontier = F.col("hops") == depth
        new_paths, metrics = materialize_measured(
            extended.join(paths, ["source", "target"], "left_anti"),
            "paths",
            rows=F.count("*"),
            longest=F.count_if(is_frontier),
        )
        paths = paths.union(new_paths)
        frontier = new_paths.where(is_frontier)
        n_paths = n_paths + metrics["rows"]
        n_frontier = metrics["longest"]
    return paths


def shortest_paths_from(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return `source, target, hops` from each `source` in `sources` to itself and to every reachable node.

    Uses breadth-first search, one hop per iteration, so unreachable parts of the graph are never traversed.
    """
    distinct_edges = materialize(
        edges.select(F.col("source").alias("via"), "target").distinct(), "paths"
    )
    has_hot_keys = (
        not distinct_edges.groupBy("via")
        .count()
        .where(F.col("count") > PARTNERS_PER_TASK)
        .isEmpty()
    )
    zero_hop = sources.select(
        "source", F.col("source").alias("target"), F.lit(0).alias("hops")
    )
    paths = frontier = materialize(zero_hop.distinct(), "paths")
    for depth in count(1):
        prefixes = frontier.select("source", F.col("target").alias("via"))
        joined = (
            many_to_many_join(prefixes, distinct_edges, "via")
            if has_hot_keys
            else prefixes.join(distinct_edges, "via")
        )
        new_paths = (
            joined.select("source", "target")
            .distinct()
            .join(paths, ["source", "target"], "left_anti")
        )
        frontier, metrics = materialize_measured(
            new_paths.withColumn("hops", F.lit(depth)), "paths", rows=F.count("*")
        )
        if not metrics["rows"]:
            return paths
        paths = paths.union(frontier)
        if depth % _CHECKPOINT_INTERVAL == 0:
            paths = materialize(paths, "paths")


def find_nearest_roots(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return `node, root, hops` for each non-root node reachable from a root over `source, target, hops` edges.

    `roots` must have distinct values of `node`. The nearest root is returned, with ties broken by the smallest.

    The state holds two kinds of row: a node's best known root, and open edges that lead to it `via`
    another node. Each iteration propagates the best roots along the open edges. An edge from a node with
    in-degree 1 is also rewired to that node's predecessor (pointer jumping), halving every unbranched chain.
    """
    root_lookup = roots.select(
        F.col("node").alias("source"), F.col("node").alias("root")
    )
    in_edges = lookup_join(
        edges.withColumnRenamed("target", "node"), roots, "node", "left_anti"
    )
    via = F.when(F.col("root").isNull(), F.col("source"))
    initial_link = _build_link_struct(
        via, "root", F.col("hops").cast("long"), is_new=True
    )
    state, metrics = _deduplicate_links(
        lookup_join(in_edges, root_lookup, "source").select(
            "node", F.inline(F.array(initial_link))
        )
    )

    # An edge longer than the sum of all edges must contain a cycle, and would keep doubling.
    max_hops = metrics["hops"]
    while metrics["open"] and metrics["improved"]:
        state, metrics = _deduplicate_links(
            _propagate_roots(state).where(F.col("hops") <= max_hops)
        )
    return state.where(F.col("via").isNull()).select("node", "root", "hops")


def _build_link_struct(
    via: Column | str | None,
    root: Column | str | None,
    hops: Column | str,
    is_new: bool,
) -> Column:
    def to_column(value: Column | str | None) -> Column:
        return F.col(value) if isinstance(value, str) else F.lit(value)

    fields = {"via": via, "hops": hops, "root": root, "is_new": F.lit(is_new)}
    return F.struct([to_column(value).alias(name) for name, value in fields.items()])


def _deduplicate_links(links: DataFrame) -> tuple[DataFrame, dict]:
    """Return the best link per `node, via`, with counts of `open` edges and `improved` roots and total `hops`."""
    is_open = F.col("via").isNotNull()
    best_links = (
        links.where(~F.col("via").eqNullSafe(F.col("node")))
        .groupBy("node", "via")
        .agg(F.min(F.struct("hops", "root", "is_new")).alias("best"))
        .select("node", "via", "best.*")
    )
    return materialize_measured(
        best_links,
        "roots",
        open=F.count_if(is_open),
        improved=F.count_if(~is_open & F.col("is_new")),
        hops=F.sum("hops"),
    )


def _propagate_roots(state: DataFrame) -> DataFrame:
    """Keep or rewire each link, and emit the candidate root it leads from. Inapplicable rows have null `hops`."""
    is_open = F.col("via").isNotNull()
    hops = F.col("hops")
    in_degree = F.col("ways_in")
    upstream = state.groupBy("node").agg(
        F.min(F.when(~is_open, F.struct("hops", "root"))).alias("reached"),
        F.min(F.when(is_open, F.struct("hops", "via"))).alias("way_in"),
        F.count("via").alias("ways_in"),
    )
    links = F.array(
        F.when(
            ~is_open | (in_degree > 1),
            _build_link_struct("via", "root", hops, is_new=False),
        ),
        F.when(
            in_degree == 1,
            _build_link_struct(
                "way_in.via", None, hops + F.col("way_in.hops"), is_new=False
            ),
        ),
        _build_link_struct(
            None, "reached.root", hops + F.col("reached.hops"), is_new=True
        ),
    )
    return lookup_join(state, upstream.withColumnRenamed("node", "via"), "via").select(
        "node", F.inline(links)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, component` for undirected `source, target` edges. The component ID is its smallest node.

    That node has no row of its own. This is the alternating large-star, small-star algorithm of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). It never increases the number of edges.
    """
    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("lowest")

    def with_min_parent(links: DataFrame, join_key: str) -> DataFrame:
        return lookup_join(
            links,
            links.groupBy(node.alias(join_key)).agg(F.min(parent).alias("lowest")),
            join_key,
        )

    endpoints = [
        F.greatest("source", "target").alias("node"),
        F.least("source", "target").alias("parent"),
    ]
    links = materialize(
        edges.select(endpoints).where(node != parent).distinct(), "components"
    )
    while True:
        large_star = with_min_parent(links, join_key="parent").select(
            node,
            F.coalesce(min_parent, parent).alias("parent"),
            min_parent.isNotNull().alias("moved"),
        )
        small_star = (
            with_min_parent(large_star, join_key="node")
            .groupBy(
                F.when(parent == min_parent, node).otherwise(parent).alias("node"),
                min_parent.alias("parent"),
            )
            .agg(F.bool_or(F.col("moved") | (parent != min_parent)).alias("moved"))
        )
        links, metrics = materialize_measured(
            small_star, "components", moved=F.count_if("moved")
        )
        if not metrics["moved"]:
            return links.select(node, parent.alias("component"))
