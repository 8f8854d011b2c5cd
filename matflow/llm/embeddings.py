"""Find near-duplicate embeddings with an exact similarity join, using pigeonhole filtering over subspaces.

Unit vectors with a cosine similarity of at least `t` have a squared distance of at most `2 - 2t`. When they
are split into low-dimensional blocks, at least one block must be within its proportional share of that bound.
A random rotation first balances the variance across blocks. Each block is range-joined, and candidate pairs
are verified against the original vectors in the same task, so pairs are never shuffled.

When the bound is tight enough for a grid to be selective, each block is partitioned by grid cell. Otherwise a
grid would only increase shuffle volume, so each task joins all blocks of the vectors it receives. In that
case it first extracts cliques of near-duplicates that are guaranteed to link with each other, and counts
their links without enumerating the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import chain
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matflow.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    splitmix64,
    to_list_array,
    union_pairs,
)
from matflow.llm.corpus import TILE_COLUMNS, replicate_to_tiles
from matflow.llm.workers import ColumnBatch, map_groups, map_partitions
from matflow.operators.graphs import connected_components
from matflow.operators.joins import lookup_join
from matflow.session import materialize

# Rotated coordinates are quantized to multiples of 1 / _QUANTIZATION_SCALE so all tasks compute the same distances.
_QUANTIZATION_SCALE = 1 << 14
_SWEEP_ROWS = 128
_SWEEP_COLUMNS = 4_096
_MAX_CHUNK_ELEMENTS = 1 << 21
_CELL_COLUMNS = ["space", "block", "cell"]
_DIGEST_COLUMNS = ["vector_key", "vector_check"]
_ALL_BLOCKS = -1

# Each vector is shuffled once per part of its cell, so a large cell is split into only a few parts for
# parallelism, and further only when needed to fit in task memory.
_MIN_PART_ROWS = 4_096
_MIN_PARALLEL_PARTS = 4

# Maximum number of vectors probed for cliques per task. Undetected cliques fall back to the regular join.
_CLIQUE_PROBES = 64
_MIN_CLIQUE_SIZE = 32
_EPSILON = 1e-9


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    label: str | None = "label",
    block_dims: int = 8,
    task_numbers: int = 1 << 22,
    seed: int = 0,
) -> DataFrame:
    """Cluster `vec_id, embedding` rows by similarity and return `vec_id, n_links, component_id, kept`.

    Two vectors are linked if they have the same `label` and dimensionality, and their double-precision cosine
    similarity is at least `threshold`. `n_links` is the number of other vectors linked to a vector,
    `component_id` is the smallest id in its connected component, and `kept` is true only for that id. If
    `label` is None, all vectors are compared.

    A task holds at most about twice `task_numbers` vector elements. The result does not depend on
    `task_numbers`, `block_dims` or the rotation `seed`. Identical vectors are deduplicated by a 128-bit hash
    before the join.

    A vector has no links if its label is null, or if it is null, empty, all zeros, or contains a null or
    non-finite element. Rows with a null id are dropped. Duplicate rows count once, and an id with multiple
    vectors gets the links of all of them. Other columns are ignored, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1 or block_dims < 1 or task_numbers < 1:
        raise ValueError(
            "threshold must be from -1 to 1, and block_dims and task_numbers at least 1."
        )
    element_type = (
        "float" if dict(vectors.dtypes)["embedding"] == "array<float>" else "double"
    )
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        (F.col(label) if label else F.lit(0)).alias("label"),
        F.col("embedding").cast(f"array<{element_type}>"),
    ).dropna(subset="vec_id")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid = rows.where(
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    hashes = {
        name: F.xxhash64(F.lit(name), "label", "embedding") for name in _DIGEST_COLUMNS
    }
    valid = valid.withColumns({**hashes, "dims": F.size("embedding")})

    # Deduplicate identical vectors into one representative point. Counting them shuffles only ids and hashes.
    id_digests = materialize(
        valid.select("vec_id", *_DIGEST_COLUMNS).distinct(), "embeddings"
    )
    digest_counts = id_digests.groupBy(_DIGEST_COLUMNS).agg(
        F.min("vec_id").alias("point"), F.count("*").alias("copies")
    )
    deduplicated = valid.drop("vec_id").dropDuplicates(_DIGEST_COLUMNS)
    points = materialize(
        deduplicated.join(digest_counts, _DIGEST_COLUMNS).drop(*_DIGEST_COLUMNS),
        "embeddings",
    )
    matches = materialize(
        _join_points(points, element_type, threshold, block_dims, task_numbers, seed),
        "embeddings",
    )

    id_to_point = lookup_join(id_digests, digest_counts, _DIGEST_COLUMNS, "inner")
    neighbor_counts = matches.groupBy("point").agg(F.sum("n_links").alias("others"))
    n_links = F.sum(F.col("copies") - 1 + F.coalesce("others", F.lit(0)))
    degrees = (
        lookup_join(id_to_point, neighbor_counts, "point")
        .groupBy("vec_id")
        .agg(n_links.alias("n_links"))
    )
    edges = (
        matches.select("point", "root")
        .union(id_to_point.select("vec_id", "point"))
        .toDF("source", "target")
    )
    components = connected_components(edges).withColumnRenamed("node", "vec_id")
    return (
        rows.select("vec_id")
        .distinct()
        .join(degrees, "vec_id", "left")
        .join(components, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
            F.col("component").isNull().alias("kept"),
        )
    )


def _join_points(
    points: DataFrame,
    element_type: str,
    threshold: float,
    block_dims: int,
    task_numbers: int,
    seed: int,
) -> DataFrame:
    """Self-join the points and return `point, n_links, root` per linked point and tile; `root` is in its component."""
    spaces = points.groupBy("label", "dims").agg(
        F.min("point").alias("space"), F.count("*").alias("n_points")
    )
    schema = (
        f"point long, copies long, space long, dims int, depth int, embedding array<{element_type}>, "
        "rotated array<short>, cells array<struct<block: int, cell: long>>"
    )
    assign_cells_fn = partial(_assign_cells, threshold, block_dims, task_numbers, seed)
    # Materialize the counts first so that Spark knows their size and can broadcast them when they are small.
    with_counts = lookup_join(
        points, materialize(spaces, "embeddings"), ["label", "dims"], "inner"
    ).drop("label")
    with_cells = materialize(
        map_partitions(with_counts, assign_cells_fn, schema), "embeddings"
    )
    exploded = with_cells.select("*", F.inline("cells")).drop("cells")

    parts_for_memory = F.ceil(F.sum("dims") / task_numbers)
    parts_for_parallelism = F.least(
        F.ceil(F.count("*") / _MIN_PART_ROWS), F.lit(_MIN_PARALLEL_PARTS)
    )
    large_cells = (
        exploded.groupBy(_CELL_COLUMNS)
        .agg(F.greatest(parts_for_memory, parts_for_parallelism).alias("n_parts"))
        .where("n_parts > 2")
    )
    large_cells = materialize(large_cells, "embeddings")
    n_parts = F.coalesce("n_parts", F.lit(1))
    tiles = replicate_to_tiles(
        lookup_join(exploded, large_cells, _CELL_COLUMNS),
        F.pmod(F.xxhash64("point"), n_parts),
        n_parts,
    )
    join_tile_fn = partial(_join_tile, threshold, block_dims, seed)
    return map_groups(
        tiles,
        [*_CELL_COLUMNS, *TILE_COLUMNS],
        join_tile_fn,
        "point long, n_links long, root long",
    )


@dataclass(frozen=True)
class _Subspaces:
    """Block layout for rotated `dims`-dimensional vectors, with a grid over each block's leading coordinates.

    A pair is owned by the cell that contains its element-wise maximum on the grid axes. Each vector is therefore
    assigned to its own cell and replicated to the next cell on any axis where that starts within the block's radius.
    """

    dims: int
    block_dims: int
    threshold: float

    @cached_property
    def blocks(self) -> list[slice]:
        return [
            slice(start, min(start + self.block_dims, self.dims))
            for start in range(0, self.dims, self.block_dims)
        ]

    def budget(self, block: slice) -> int:
        # Quantization increases the distance between two vectors by at most sqrt(dims).
        max_distance = (
            _QUANTIZATION_SCALE * math.sqrt(2 - 2 * self.threshold)
            + math.sqrt(self.dims)
            + 1
        )
        return math.ceil(max_distance**2 * (block.stop - block.start) / self.dims)

    def radius(self, block: slice) -> int:
        return math.isqrt(self.budget(block))

    def depth(self, n_points: np.ndarray, rows_per_task: int) -> np.ndarray:
        """Return the number of grid axes that minimizes replication of uniformly distributed vectors; 0 means no grid.

        Each extra axis replicates a vector to more cells, but leaves fewer rows per cell, so fewer tiles are needed.
        """
        radius = self.radius(self.blocks[0])
        coordinate_dist = NormalDist(0, _QUANTIZATION_SCALE / math.sqrt(self.dims))
        starts = range(-radius // 2, _QUANTIZATION_SCALE, 2 * radius)
        cell_probs = np.array(
            [
                coordinate_dist.cdf(start + 3 * radius) - coordinate_dist.cdf(start)
                for start in starts
            ]
        )
        # Double the sums because the cells are symmetric around zero.
        n_cells = 2 * cell_probs.sum()
        overlap = 2 * (cell_probs**2).sum()
        axis_counts = np.arange(self.blocks[0].stop + 1)
        replication = np.maximum(
            n_cells**axis_counts,
            np.outer(n_points / rows_per_task, overlap**axis_counts),
        )
        replication[:, 1:] *= len(self.blocks)
        return replication.argmin(axis=1).astype(np.int32)

    def _step(self, values: np.ndarray, block: slice) -> np.ndarray:
        radius = self.radius(block)
        return ((values - radius // 2) // (2 * radius)).view(np.uint64)

    def cell_of(self, values: np.ndarray, block: slice) -> np.ndarray:
        """Return the cell id for each row of grid-axis coordinates."""
        cells = np.ones(len(values), np.uint64)
        for axis_values in values.T:
            cells = splitmix64(cells) + self._step(axis_values, block)
        return cells.view(np.int64)

    def cells_near(
        self, values: np.ndarray, block: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and cell ids for every cell that could own a pair containing that row."""
        rows, corners = np.arange(len(values)), values
        for axis in range(values.shape[1]):
            shifted = corners.copy()
            shifted[:, axis] += self.radius(block)
            crosses_boundary = self._step(shifted[:, axis], block) != self._step(
                corners[:, axis], block
            )
            rows = np.concatenate([rows, rows[crosses_boundary]])
            corners = np.concatenate([corners, shifted[crosses_boundary]])
        return rows, self.cell_of(corners, block)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_list_array(list_array)[0].reshape(len(list_array), -1)


def _rescale_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64 and scale each by a power of two to avoid overflow and underflow when squaring."""
    vectors = _to_matrix(embeddings).astype(np.float64)
    max_abs = np.maximum(vectors.max(axis=1), -vectors.min(axis=1))
    return np.ldexp(vectors, -np.frexp(max_abs)[1][:, None], out=vectors)


@lru_cache(maxsize=4)
def _random_rotation_matrix(dims: int, seed: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims))).Q


def _rotate_and_quantize(vectors: np.ndarray, seed: int) -> np.ndarray:
    rotation = _QUANTIZATION_SCALE * _random_rotation_matrix(vectors.shape[1], seed)
    chunks = np.array_split(vectors, 1 + vectors.size // _MAX_CHUNK_ELEMENTS)
    normalized_chunks = (
        chunk / np.linalg.norm(chunk, axis=1, keepdims=True) for chunk in chunks
    )
    return np.concatenate(
        [np.rint(chunk @ rotation).astype(np.int16) for chunk in normalized_chunks]
    )


def _assign_cells(
    threshold: float,
    block_dims: int,
    task_numbers: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    for batch in batches:
        row_dims = batch["dims"].to_numpy()
        for dims in np.unique(row_dims).tolist():
            subspaces = _Subspaces(dims, block_dims, threshold)
            depths = subspaces.depth(
                batch["n_points"].to_numpy(), max(task_numbers // dims, 1)
            )
            for depth in np.unique(depths[row_dims == dims]).tolist():
                group = batch.filter((row_dims == dims) & (depths == depth))
                yield {
                    **{
                        name: group[name]
                        for name in ("point", "copies", "space", "dims", "embedding")
                    },
                    "depth": np.full(len(group), depth, np.int32),
                    **(
                        _assign_grid_cells(group["embedding"], subspaces, depth, seed)
                        if depth
                        else _assign_single_cell(len(group))
                    ),
                }


def _assign_single_cell(n_points: int) -> ColumnBatch:
    """Assign one cell for all blocks. Each pair is then compared in only one task, so rotation is deferred to it."""
    return {"rotated": [None] * n_points, "cells": [[(_ALL_BLOCKS, 0)]] * n_points}


def _assign_grid_cells(
    embeddings: pa.Array, subspaces: _Subspaces, depth: int, seed: int
) -> ColumnBatch:
    rotated = _rotate_and_quantize(_rescale_vectors(embeddings), seed).astype(np.int64)
    rows, cells = zip(
        *(
            subspaces.cells_near(rotated[:, block][:, :depth], block)
            for block in subspaces.blocks
        )
    )
    blocks = np.repeat(np.arange(len(rows), dtype=np.int32), list(map(len, rows)))
    rows = np.concatenate(rows)
    cells = np.concatenate(cells)
    order = np.argsort(rows, kind="stable")
    entries = pa.StructArray.from_arrays(
        [blocks[order], cells[order]], ["block", "cell"]
    )
    return {
        "rotated": to_list_array(
            rotated.astype(np.int16).ravel(),
            np.arange(len(rotated) + 1) * subspaces.dims,
        ),
        "cells": to_list_array(entries, lengths_to_offsets(np.bincount(rows))),
    }


def _is_within_distance(
    values: np.ndarray, pairs: np.ndarray, max_squared_distance: int
) -> np.ndarray:
    diffs = np.subtract(values[pairs[0]], values[pairs[1]], dtype=np.int64)
    return np.einsum("ij,ij->i", diffs, diffs) <= max_squared_distance


def _range_join(
    values: np.ndarray, left: np.ndarray, right: np.ndarray, max_squared_distance: int
) -> Iterator[np.ndarray]:
    """Yield pairs of `left` and `right` rows within `max_squared_distance`, sweeping along the last coordinate.

    The two sides must be disjoint or identical. A self-join yields each pair of distinct rows once.
    """
    is_self_join = np.array_equal(left, right)
    sweep_keys = values[:, -1]
    radius = math.isqrt(max_squared_distance)
    left, right = (
        side[np.argsort(sweep_keys[side], kind="stable")] for side in (left, right)
    )
    # A single float32 matrix product gives the squared distances, with rounding error below `tolerance`.
    squared_norms = (values**2).sum(axis=1)
    ones = np.ones(len(values))
    left_terms = np.column_stack([-2 * values, squared_norms, ones])[left].astype(
        np.float32
    )
    right_terms = np.column_stack([values, ones, squared_norms])[right].astype(
        np.float32
    )
    tolerance = (
        8 * left_terms.shape[1] * _QUANTIZATION_SCALE**2 * np.finfo(np.float32).eps
    )
    right_keys = sweep_keys[right]
    for left_start in range(0, len(left), _SWEEP_ROWS):
        left_slice = slice(left_start, left_start + _SWEEP_ROWS)
        right_start, right_end = np.searchsorted(
            right_keys, sweep_keys[left[left_slice][[0, -1]]] + [-radius, radius + 1]
        )
        for window_start in range(
            left_start if is_self_join else right_start, right_end, _SWEEP_COLUMNS
        ):
            window = right_terms[
                window_start : min(window_start + _SWEEP_COLUMNS, right_end)
            ]
            flat_indices = np.flatnonzero(
                left_terms[left_slice] @ window.T <= max_squared_distance + tolerance
            )
            positions = np.stack(np.divmod(flat_indices, len(window))) + [
                [left_start],
                [window_start],
            ]
            positions = (
                positions[:, positions[0] < positions[1]] if is_self_join else positions
            )
            pairs = np.stack([left[positions[0]], right[positions[1]]])
            yield pairs[:, _is_within_distance(values, pairs, max_squared_distance)]


def _candidates(
    tile: pa.Table,
    joins: list[tuple[np.ndarray, np.ndarray]],
    rotated: np.ndarray,
    subspaces: _Subspaces,
) -> Iterator[np.ndarray]:
    """Yield candidate pairs. To avoid duplicates, a pair is emitted only by its owning cell in its first matching block."""
    tile_block, cell, depth = (
        tile[name][0].as_py() for name in ("block", "cell", "depth")
    )
    for block_index, block in enumerate(subspaces.blocks):
        if tile_block not in (block_index, _ALL_BLOCKS):
            continue
        values = rotated[:, block].astype(np.int64)
        for pairs in chain.from_iterable(
            _range_join(values, *sides, subspaces.budget(block)) for sides in joins
        ):
            for earlier_block in subspaces.blocks[:block_index]:
                pairs = pairs[
                    :,
                    ~_is_within_distance(
                        rotated[:, earlier_block],
                        pairs,
                        subspaces.budget(earlier_block),
                    ),
                ]
            yield (
                pairs[
                    :,
                    subspaces.cell_of(values[pairs, :depth].max(axis=0), block) == cell,
                ]
                if depth
                else pairs
            )


def _find_cliques(
    vectors: np.ndarray, lengths: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Yield masks of disjoint cliques. Members are within half the threshold angle of a center, so all pairs link."""
    is_unassigned, half_angle_cosine = (
        np.ones(len(vectors), bool),
        math.sqrt((1 + threshold) / 2) + _EPSILON,
    )

    def find_neighbors(center: np.ndarray, min_cosine: float) -> np.ndarray:
        return is_unassigned & (
            vectors @ center > min_cosine * np.linalg.norm(center) * lengths
        )

    for probe in np.random.default_rng(0).permutation(len(vectors))[
        : min(_CLIQUE_PROBES, len(vectors) // _MIN_CLIQUE_SIZE)
    ]:
        is_neighbor = find_neighbors(vectors[probe], threshold)
        if is_neighbor.sum() < _MIN_CLIQUE_SIZE:
            continue
        is_member = find_neighbors((is_neighbor / lengths) @ vectors, half_angle_cosine)
        if is_member.sum() >= _MIN_CLIQUE_SIZE:
            is_unassigned &= ~is_member
            yield is_member


def _join_tile(
    threshold: float, block_dims: int, seed: int, tile: pa.Table
) -> ColumnBatch:
    tile = tile.sort_by("point")
    points = tile["point"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = _rescale_vectors(tile["embedding"])
    uses_grid = tile["depth"][0].as_py() > 0
    rotated = (
        _to_matrix(tile["rotated"])
        if uses_grid
        else _rotate_and_quantize(vectors, seed)
    )
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    subspaces = _Subspaces(vectors.shape[1], block_dims, threshold)
    low_part, high_part = (tile[name][0].as_py() for name in TILE_COLUMNS)
    left, right = (
        np.flatnonzero(tile["part"].to_numpy() == part)
        for part in (low_part, high_part)
    )

    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    joins = []
    # Skip clique detection on a grid: a clique's pairs are owned by different cells and would be double-counted.
    for is_member in (
        () if uses_grid else _find_cliques(vectors, np.sqrt(squared_norms), threshold)
    ):
        left_rows = left[is_member[left]]
        right_rows = right[is_member[right]]
        left = left[~is_member[left]]
        right = right[~is_member[right]]
        roots[is_member] = is_member.argmax()
        if low_part == high_part:
            n_links[left_rows] = copies[left_rows].sum() - copies[left_rows]
            joins += [(left_rows, right)]
        else:
            n_links[left_rows], n_links[right_rows] = (
                copies[right_rows].sum(),
                copies[left_rows].sum(),
            )
            joins += [(left_rows, right), (left, right_rows)]

    for pairs in _candidates(tile, [*joins, (left, right)], rotated, subspaces):
        for left_rows, right_rows in np.array_split(
            pairs, 1 + pairs.shape[1] * subspaces.dims // _MAX_CHUNK_ELEMENTS, axis=1
        ):
            cosines = np.einsum(
                "ij,ij->i", vectors[left_rows], vectors[right_rows]
            ) / np.sqrt(squared_norms[left_rows] * squared_norms[right_rows])
            left_rows = left_rows[cosines >= threshold]
            right_rows = right_rows[cosines >= threshold]
            np.add.at(n_links, left_rows, copies[right_rows])
            np.add.at(n_links, right_rows, copies[left_rows])
            union_pairs(roots, left_rows, right_rows)
    is_linked = n_links > 0
    return {
        "point": points[is_linked],
        "n_links": n_links[is_linked],
        "root": points[roots[is_linked]],
    }
