"""Cluster near-duplicate texts with an exact similarity join in the metric space of their shingle sets.

Pivots partition the sets into Voronoi regions, and sets that the triangle inequality places near a boundary
are replicated to the neighboring region. Each region is then joined recursively, as in Jacox and Samet,
"Metric Space Similarity Joins" (2008). The initial pivots are single shingles (`shingles`), and all later ones
are sampled documents (`voronoi`). Regions are split across the cluster until they fit in a task, and then
split further within that task.

`find_jaccard_links` returns the full join result. `cluster_by_jaccard` returns only its connected components,
so it can skip pairs of near-duplicates that are already connected.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matflow.llm.arrays import from_list_array, to_list_array
from matflow.llm.corpus import (
    TILE_COLUMNS,
    select_texts_with_id,
    join_on_doc_id,
    replicate_to_tiles,
)
from matflow.llm.shingles import (
    assign_initial_regions,
    profile_shingle_sets,
    hash_shingle_sets,
    compute_shingle_sets,
)
from matflow.llm.voronoi import (
    MAX_SPLIT_COST_RATIO,
    SAMPLED_PIVOTS,
    SetSpace,
    find_all_links,
    merge_linked_components,
    split_voronoi_regions,
)
from matflow.llm.workers import ColumnBatch, map_groups, map_texts
from matflow.operators.graphs import connected_components
from matflow.operators.joins import lookup_join
from matflow.operators.ranking import top_n_per_group
from matflow.session import materialize, materialize_measured

_DIGEST_COLUMNS = ["set_key", "set_check"]

# Minimum load per set, in shingles, so that limiting a task's load also limits its number of sets.
_MIN_SET_LOAD = 256


class JaccardLinks(NamedTuple):
    # `doc_id, n_shingles, representative, n_links` for every document.
    members: DataFrame
    # `source, target, similarity` for each linked pair of representatives, with the smaller id first.
    pairs: DataFrame


def cluster_by_jaccard(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    task_shingles: int = 500_000,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id, n_shingles, component_id` for every document.

    A document's shingle set holds its distinct n-grams of `width` words, with A-Z lowercased; a shorter text is
    a single shingle. Two documents are linked if the Jaccard similarity of their sets is at least `threshold`,
    and `component_id` is the smallest id in the connected component. The join is exact, except that shingles
    are compared by 64-bit hash. A task holds at most about twice `task_shingles` shingles; this setting does
    not affect the result.

    A text that is null or has no words has an empty set and no links. Rows with a null id are dropped. Rows
    with a duplicate id each produce an output row and belong to the same component. Other columns are
    ignored, and empty input returns no rows.
    """
    profiles, representatives, links = _join_sets(
        documents, width, threshold, task_shingles, every_link=False
    )
    duplicate_edges = (
        lookup_join(profiles, representatives, _DIGEST_COLUMNS, "inner")
        .select("doc_id", "original")
        .toDF("source", "target")
    )
    components = connected_components(links.union(duplicate_edges)).withColumnRenamed(
        "node", "doc_id"
    )
    component_id = F.coalesce("component", "doc_id").alias("component_id")
    return profiles.join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", component_id
    )


def find_jaccard_links(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    task_shingles: int = 500_000,
) -> JaccardLinks:
    """Return all links, as defined in `cluster_by_jaccard`, and each document's number of direct neighbors.

    Documents with identical sets use their smallest id as `representative`. They count toward each other's
    `n_links` but produce no pairs, so exact duplicates add no cost. The number of pairs grows quadratically
    with the number of near-duplicates.

    A document with an empty set is its own representative and has no links. Rows with a duplicate id count as
    one document if their sets are equal, and as separate documents otherwise. Other edge cases are handled as
    in `cluster_by_jaccard`.
    """
    profiles, representatives, links = _join_sets(
        documents, width, threshold, task_shingles, every_link=True
    )
    links = materialize(links.distinct(), "jaccard")
    source_cols = ["source", "source_key"]
    target_cols = ["target", "target_key"]
    symmetric_links = links.select(*source_cols, *target_cols).union(
        links.select(*target_cols, *source_cols)
    )
    copy_counts = representatives.select("original", "set_key", "copies").toDF(
        *target_cols, "copies"
    )
    neighbor_counts = (
        lookup_join(symmetric_links, copy_counts, target_cols, "inner")
        .groupBy(source_cols)
        .sum("copies")
    )
    set_stats = representatives.join(
        neighbor_counts.toDF("original", "set_key", "partners"),
        ["original", "set_key"],
        "left",
    )
    members = lookup_join(profiles, set_stats, _DIGEST_COLUMNS).select(
        "doc_id",
        "n_shingles",
        F.coalesce("original", "doc_id").alias("representative"),
        (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("partners")).alias("n_links"),
    )
    return JaccardLinks(members, links.select("source", "target", "similarity"))


def deduplicate_by_group(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the row of `documents` with the smallest id in each `cluster_by_jaccard` group, unchanged.

    If several rows share that id, one with the longest text is kept. Rows with a null id are dropped.
    """
    is_representative = F.col("doc_id") == F.col("component_id")
    duplicates = (
        groups.groupBy("doc_id", "component_id")
        .count()
        .where(~is_representative | (F.col("count") > 1))
    )
    duplicates, metrics = materialize_measured(
        duplicates, "jaccard", ids=F.count("*"), repeated=F.count_if(is_representative)
    )
    valid_docs = documents.where(F.col("doc_id").isNotNull())
    deduplicated = join_on_doc_id(
        valid_docs, duplicates.select("doc_id"), metrics["ids"], "left_anti"
    )
    if metrics["repeated"]:
        duplicate_id_rows = join_on_doc_id(
            valid_docs,
            duplicates.where(is_representative).select("doc_id"),
            metrics["repeated"],
            "left_semi",
        )
        longest_row = F.max_by(F.struct("*"), F.struct(F.length("text"), "text"))
        deduplicated = deduplicated.union(
            duplicate_id_rows.groupBy("doc_id")
            .agg(longest_row.alias("row"))
            .select("row.*")
        )
    return deduplicated.select(
        [f"`{name.replace('`', '``')}`" for name in documents.columns]
    )


def _join_sets(
    documents: DataFrame,
    width: int,
    threshold: float,
    task_shingles: int,
    every_link: bool,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run the similarity self-join on the distinct shingle sets.

    Returns the output of `profile_shingle_sets`, the representative (`original`) and document count (`copies`)
    of each distinct set, and the links between representatives.
    """
    if width < 1 or not 0 < threshold <= 1 or task_shingles < 1:
        raise ValueError(
            "width and task_shingles must be at least 1, and threshold above 0 and at most 1."
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_texts_with_id(documents)
    profiles, totals = materialize_measured(
        profile_shingle_sets(texts, width), "jaccard", shingles=F.sum("n_shingles")
    )
    # Deduplicate identical sets, keeping one representative document for each.
    grouped_by_digest = profiles.where(F.col("n_shingles") > 0).groupBy(_DIGEST_COLUMNS)
    representatives = grouped_by_digest.agg(
        F.min("doc_id").alias("original"), F.count_distinct("doc_id").alias("copies")
    )

    regions = assign_initial_regions(
        texts, profiles, totals["shingles"] or 0, width, exact_threshold
    )
    assignments = (
        regions.groupBy("set_key")
        .agg(F.collect_set("region").alias("regions"))
        .join(representatives, "set_key")
    )
    members = _attach_shingle_sets(
        texts, assignments.select(F.col("original").alias("doc_id"), "regions"), width
    )
    return (
        profiles,
        representatives,
        _join_regions(members, exact_threshold, task_shingles, every_link),
    )


def _attach_shingle_sets(
    texts: DataFrame, assignments: DataFrame, width: int
) -> DataFrame:
    """Return `region, doc_id, load, shingles` for the `doc_id, regions` rows in `assignments`.

    These are the only shingle sets that are ever materialized.
    """

    def shingle_batch(batch: pa.RecordBatch) -> ColumnBatch:
        shingles, offsets = compute_shingle_sets(batch["text"], width)
        return {
            "doc_id": batch["doc_id"],
            "regions": batch["regions"],
            "size": np.diff(offsets),
            "shingles": to_list_array(shingles.view(np.int64), offsets),
        }

    assignments, assignment_metrics = materialize_measured(
        assignments, "jaccard", rows=F.count("*"), ids=F.sum(F.size("regions") + 1)
    )
    assigned_texts = join_on_doc_id(texts, assignments, assignment_metrics["ids"] or 0)
    shingle_sets = map_texts(
        assigned_texts,
        shingle_batch,
        "doc_id long, regions array<long>, size long, shingles array<long>",
    )
    nonempty_sets, set_metrics = materialize_measured(
        shingle_sets.where(F.col("size") > 0), "jaccard", rows=F.count("*")
    )
    load = F.greatest("size", F.lit(_MIN_SET_LOAD)).alias("load")
    members = nonempty_sets.select(
        F.explode("regions").alias("region"), "doc_id", load, "shingles"
    )
    # More sets than assignments implies duplicate ids. Salting cannot separate identical rows, so deduplicate here.
    return (
        materialize(members.distinct(), "jaccard")
        if set_metrics["rows"] > assignment_metrics["rows"]
        else members
    )


def _join_regions(
    members: DataFrame, threshold: Fraction, task_load: int, every_link: bool
) -> DataFrame:
    """Self-join each region and return the `source, target` edges.

    Returns all links if `every_link` is set, and otherwise just enough edges to preserve connectivity.

    A member with an `anchor` already has an edge to its region's pivot, so regions with only anchored members
    are skipped. An oversized region is split repeatedly as long as that reduces the number of candidate pairs.
    """
    members = members.withColumns(
        dict.fromkeys(("anchor", "parent", "parent_load"), F.lit(None).cast("long"))
    )
    split_cost_ratio = F.sum((F.col("region_load") / F.col("parent_load")) ** 2)
    parent_window = Window.partitionBy(F.coalesce("parent", "region"))
    should_split = (F.col("region_load") > task_load) & (
        F.coalesce(split_cost_ratio.over(parent_window), F.lit(0))
        <= MAX_SPLIT_COST_RATIO
    )
    edges = []
    while True:
        region_loads = members.groupBy("region", "parent", "parent_load").agg(
            F.sum("load").alias("region_load"),
            F.sum(F.when(F.col("anchor").isNull(), F.col("load"))).alias("loose_load"),
        )
        region_loads = (
            region_loads.dropna(subset="loose_load")
            .withColumn("splits", should_split)
            .drop("parent", "parent_load")
        )
        region_loads, metrics = materialize_measured(
            region_loads, "jaccard", splitting=F.count_if("splits")
        )
        leaf_members = lookup_join(
            members, region_loads.where(~F.col("splits")), "region", "inner"
        )
        edges.append(_join_in_tasks(leaf_members, threshold, task_load, every_link))
        if not metrics["splitting"]:
            return reduce(DataFrame.union, edges)
        members_to_split = lookup_join(
            members, region_loads.where("splits"), "region", "inner"
        )
        members = materialize(
            _split_regions(members_to_split, threshold, task_load), "jaccard"
        )
        if every_link:
            members = members.withColumn("anchor", F.lit(None).cast("long"))
        else:
            edges.append(members.select("doc_id", "anchor").dropna())


def _sampling_hash() -> Column:
    return F.xxhash64("region", "doc_id", "shingles")


def _split_regions(
    members: DataFrame, threshold: Fraction, task_load: int
) -> DataFrame:
    """Split each region into Voronoi subregions, replicating its sampled pivots to all of its partitions."""
    n_partitions = F.ceil(F.col("region_load") / task_load)
    pivot_sample = top_n_per_group(
        members, ["region"], [_sampling_hash()], SAMPLED_PIVOTS
    )
    partitioned = members.withColumn(
        "part", F.pmod(_sampling_hash(), n_partitions)
    ).unionByName(
        pivot_sample.withColumn(
            "part", F.explode(F.sequence(F.lit(0), n_partitions - 1))
        ),
        allowMissingColumns=True,
    )

    def split_partition(partition: pa.Table) -> ColumnBatch:
        partition = partition.sort_by("rank")
        n_sampled = len(partition) - partition["rank"].null_count
        space = SetSpace(*from_list_array(partition["shingles"]), threshold)
        regions = list(
            split_voronoi_regions(
                space, np.arange(n_sampled), np.arange(n_sampled, len(partition))
            )
        )
        anchors = np.concatenate([region.anchors for region in regions])
        assigned_rows = partition.take(
            np.concatenate([region.members for region in regions])
        )
        return {
            **{
                name: assigned_rows[name]
                for name in ("region", "doc_id", "load", "shingles")
            },
            "pivot": np.repeat(
                np.arange(len(regions)), [len(region.members) for region in regions]
            ),
            "anchor": pa.array(
                partition["doc_id"].to_numpy()[anchors], mask=anchors < 0
            ),
            "parent_load": assigned_rows["region_load"],
        }

    schema = "region long, pivot long, doc_id long, load long, shingles array<long>, anchor long, parent_load long"
    subregions = map_groups(partitioned, ["region", "part"], split_partition, schema)
    return subregions.withColumns(
        {"parent": F.col("region"), "region": F.xxhash64("region", "pivot")}
    ).drop("pivot")


def _join_in_tasks(
    members: DataFrame, threshold: Fraction, task_load: int, every_link: bool
) -> DataFrame:
    """Self-join each region in one task, or in tiles if it is too large and pivots could not split it.

    Anchored members go into separate partitions, which are never joined with each other.
    """
    is_unanchored = F.col("anchor").isNull()
    n_unanchored_parts = F.ceil(F.col("loose_load") / task_load)
    n_anchored_parts = F.ceil((F.col("region_load") - F.col("loose_load")) / task_load)
    part_id = F.when(
        is_unanchored, F.pmod(_sampling_hash(), n_unanchored_parts)
    ).otherwise(n_unanchored_parts + F.pmod(_sampling_hash(), n_anchored_parts))
    tiles = replicate_to_tiles(
        members,
        part_id,
        F.when(is_unanchored, n_unanchored_parts + n_anchored_parts).otherwise(
            n_unanchored_parts
        ),
    )
    if every_link:
        projected = tiles.select("region", *TILE_COLUMNS, "doc_id", "part", "shingles")
        schema = "source long, source_key long, target long, target_key long, similarity double"
        return map_groups(
            projected, ["region", *TILE_COLUMNS], partial(_link_tile, threshold), schema
        )
    projected = tiles.select("region", *TILE_COLUMNS, "doc_id", "anchor", "shingles")
    return map_groups(
        projected,
        ["region", *TILE_COLUMNS],
        partial(_connect_tile, threshold),
        "source long, target long",
    )


def _connect_tile(threshold: Fraction, tile: pa.Table) -> ColumnBatch:
    tile = tile.sort_by("doc_id")
    doc_ids = tile["doc_id"].to_numpy()
    roots = np.arange(len(tile))
    anchored_indices = np.flatnonzero(tile["anchor"].is_valid())
    roots[anchored_indices] = anchored_indices[:1]
    merge_linked_components(
        SetSpace(*from_list_array(tile["shingles"]), threshold), roots
    )
    is_non_root = doc_ids[roots] != doc_ids
    return {"source": doc_ids[is_non_root], "target": doc_ids[roots[is_non_root]]}


def _link_tile(threshold: Fraction, tile: pa.Table) -> ColumnBatch:
    """Return the links between a tile's two partitions, or within the partition if there is only one."""
    tile = tile.append_column(
        "set_key", pa.array(hash_shingle_sets(*from_list_array(tile["shingles"])))
    )
    tile = tile.sort_by([("doc_id", "ascending"), ("set_key", "ascending")])
    doc_ids = tile["doc_id"].to_numpy()
    set_keys = tile["set_key"].to_numpy()
    low_part, high_part = (tile[name][0].as_py() for name in TILE_COLUMNS)
    join_sides = (
        np.arange(len(tile)) if low_part == high_part else tile["part"].to_numpy()
    )
    source_indices, target_indices, distances = find_all_links(
        SetSpace(*from_list_array(tile["shingles"]), threshold), join_sides
    )
    return {
        "source": doc_ids[source_indices],
        "source_key": set_keys[source_indices],
        "target": doc_ids[target_indices],
        "target_key": set_keys[target_indices],
        "similarity": 1 - distances,
    }
