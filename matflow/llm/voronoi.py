"""Voronoi partitioning under Jaccard distance, and exact similarity joins for regions that fit in one task."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from matflow.llm.arrays import lengths_to_offsets, ranges, row_sums, union_pairs

SAMPLED_PIVOTS = 16

# Recurse into subregions only if together they contain at most this fraction of their parent's pairs.
# Otherwise they overlap so much that the recursion would multiply the work.
MAX_SPLIT_COST_RATIO = 0.75

# Distance from every set to a virtual pivot, whose region collects the sets that are far from all real pivots.
_FAR_DISTANCE = 0.5
_EPSILON = 1e-9


class SetSpace:
    """Non-empty sets indexed by row number. Two sets are linked if their Jaccard similarity is at least `threshold`."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray, threshold: Fraction):
        self.radius = float(1 - threshold) + _EPSILON
        self._threshold = threshold
        self._sizes = np.diff(offsets)
        # Elements that occur in only one set count toward its size but are skipped when computing intersections.
        _, codes, element_counts = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        is_shared = element_counts[codes] > 1
        self._codes = codes[is_shared]
        self._offsets = lengths_to_offsets(is_shared)[offsets]
        self._n_shared = np.diff(self._offsets)
        self._marks = np.zeros(len(element_counts), bool)

    def compare(
        self, queries: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Jaccard distance matrix and exact link mask, with a row per query and a column per candidate."""
        lengths = self._n_shared[candidates]
        codes = self._codes[ranges(self._offsets[candidates], lengths)]
        offsets = lengths_to_offsets(lengths)
        intersection_sizes = np.empty((len(queries), len(candidates)), np.int64)
        for row, query in enumerate(queries):
            query_codes = self._codes[self._offsets[query] : self._offsets[query + 1]]
            self._marks[query_codes] = True
            intersection_sizes[row] = np.where(
                candidates == query,
                self._sizes[query],
                row_sums(self._marks[codes], offsets),
            )
            self._marks[query_codes] = False
        union_sizes = (
            self._sizes[queries, None] + self._sizes[candidates] - intersection_sizes
        )
        return 1 - intersection_sizes / union_sizes, self._reaches(
            intersection_sizes, union_sizes
        )

    def may_link(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask that is False for candidates whose shared-element counts already rule out a link."""
        max_overlap = np.minimum(self._n_shared[query], self._n_shared[candidates])
        return self._reaches(
            max_overlap, self._sizes[query] + self._sizes[candidates] - max_overlap
        )

    def _reaches(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        return (
            intersection_sizes * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )


class Region(NamedTuple):
    """The sets nearest to one pivot, plus those replicated from the surrounding boundary window."""

    members: np.ndarray
    # For each member, the pivot if they are connected through sampled sets; otherwise -1. A region has a single
    # anchor, so the edges to it are enough to connect all anchored members.
    anchors: np.ndarray


def split_voronoi_regions(
    space: SetSpace, sample: np.ndarray, members: np.ndarray
) -> Iterator[Region]:
    """Split `members` into overlapping regions so that every linked pair shares one. Pivots depend only on `sample`.

    If `x` is nearest to pivot `p` and is linked to `y`, which is nearest to `q`, the triangle inequality gives
    `d(y, p) - d(y, q) <= 2 * radius`. So `y` is replicated to the region of every earlier pivot that satisfies
    this bound.
    """
    sample_distances, linked = space.compare(sample, sample)
    components = np.arange(len(sample))
    union_pairs(components, *np.nonzero(linked))
    # Keep pivots more than 2 * radius apart; otherwise their windows would cover each other's entire regions.
    pivots: list[int] = []
    for candidate in np.argsort(sample_distances.sum(axis=1), kind="stable"):
        if (sample_distances[candidate, pivots] > 2 * space.radius).all():
            pivots.append(candidate)

    distances, linked = space.compare(sample, members)
    min_distances = distances[pivots].min(axis=0)
    nearest_pivot = np.where(
        min_distances < _FAR_DISTANCE, distances[pivots].argmin(axis=0), -1
    )

    # The virtual pivot comes first. Its distance is the constant `_FAR_DISTANCE`, so its window is half as wide.
    in_region = min_distances >= _FAR_DISTANCE - space.radius
    yield Region(members[in_region], np.full(in_region.sum(), -1))
    for pivot_idx, pivot in enumerate(pivots):
        in_region = (nearest_pivot >= pivot_idx) & (
            distances[pivot] - min_distances <= 2 * space.radius
        )
        component_links = (
            linked[:, in_region] & (components == components[pivot])[:, None]
        )
        anchors = np.where(component_links.any(axis=0), sample[pivot], -1)
        yield Region(members[in_region], anchors)


def _sample_evenly(members: np.ndarray) -> np.ndarray:
    return members[np.arange(SAMPLED_PIVOTS) * len(members) // SAMPLED_PIVOTS]


def _is_effective_split(members: np.ndarray, parts: list[np.ndarray]) -> bool:
    return (
        sum(len(part) ** 2 for part in parts)
        <= MAX_SPLIT_COST_RATIO * len(members) ** 2
    )


def find_all_links(
    space: SetSpace, sides: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lower index, higher index and distance of every link across `sides`, using recursive partitioning."""
    n_sets = len(sides)
    pending = [np.arange(n_sets)]
    pair_keys = [np.zeros(0, np.int64)]
    pair_distances = [np.zeros(0)]
    while pending:
        members = pending.pop()
        pivots = members[:1]
        if len(members) > SAMPLED_PIVOTS:
            pivots = _sample_evenly(members)
            parts = [
                region.members
                for region in split_voronoi_regions(space, pivots, members)
                if len(region.members) > 1
            ]
            if _is_effective_split(members, parts):
                pending += parts
                continue
        pivot_distances = space.compare(pivots, members)[0].T
        for idx, query in enumerate(members):
            eligible = np.flatnonzero(
                (members > query)
                & (sides[members] != sides[query])
                & space.may_link(query, members)
            )
            candidates = members[
                eligible[
                    np.abs(pivot_distances[eligible] - pivot_distances[idx]).max(axis=1)
                    <= space.radius
                ]
            ]
            if len(candidates):
                (distances,), (linked,) = space.compare(members[[idx]], candidates)
                pair_keys.append(query * n_sets + candidates[linked])
                pair_distances.append(distances[linked])
    # Deduplicate, since the same pair can occur in several overlapping regions.
    unique_keys, first_indices = np.unique(np.concatenate(pair_keys), return_index=True)
    return (
        *np.divmod(unique_keys, n_sets),
        np.concatenate(pair_distances)[first_indices],
    )


def merge_linked_components(space: SetSpace, roots: np.ndarray) -> None:
    """Merge the union-find components in `roots` in place for every link in `space`, using recursive partitioning.

    Sets already known to be in the same component are not compared, so near-duplicates take roughly linear time.
    """
    pending = [np.arange(len(roots))]
    while pending:
        members = pending.pop()
        if len(members) <= SAMPLED_PIVOTS:
            _, linked = space.compare(members, members)
            union_pairs(
                roots, *(members[endpoints] for endpoints in np.nonzero(linked))
            )
            continue
        sample = _sample_evenly(members)
        regions = list(split_voronoi_regions(space, sample, members))
        for region in regions:
            anchored = region.anchors >= 0
            union_pairs(roots, region.members[anchored], region.anchors[anchored])
        unresolved = [
            region.members
            for region in regions
            if len(np.unique(roots[region.members])) > 1
        ]
        if _is_effective_split(members, unresolved):
            pending += unresolved
        else:
            _merge_without_splitting(space, sample, members, roots)


def _merge_without_splitting(
    space: SetSpace, pivots: np.ndarray, members: np.ndarray, roots: np.ndarray
) -> None:
    """Merge components in a region that cannot be split, pruning candidate pairs by their distances to the pivots.

    Any missing link has an endpoint outside the largest component, so only those sets are used as queries.
    """
    pivot_distances = space.compare(pivots, members)[0].T
    components, sizes = np.unique(roots[members], return_counts=True)
    unvisited = np.ones(len(members), bool)
    for idx in np.flatnonzero(roots[members] != components[sizes.argmax()]):
        query, unvisited[idx] = members[idx], False
        eligible = np.flatnonzero(
            unvisited
            & (roots[members] != roots[query])
            & space.may_link(query, members)
        )
        candidates = members[
            eligible[
                np.abs(pivot_distances[eligible] - pivot_distances[idx]).max(axis=1)
                <= space.radius
            ]
        ]
        if len(candidates):
            neighbors = candidates[space.compare(members[[idx]], candidates)[1][0]]
            union_pairs(roots, np.full(len(neighbors), query), neighbors)
