"""Hashed word shingle sets and their Voronoi partitioning by single-shingle pivots.

Unrelated texts are all at Jaccard distance 1 from each other, so sampled texts cannot partition a corpus:
nearly every text would fall in every region's boundary window. The initial pivots are therefore
single-shingle sets. A set is nearest to its own shingles, with ties broken in favor of the rarest.

The intersection of two matching sets lies between them, within the radius of both, and belongs to the region
of their rarest shared shingle. A set of `n` shingles is at distance `k / n` from the region of a shingle
preceded by `k` rarer ones. It therefore falls in the windows of its `radius * n + 1` rarest shingles, the same
bound as in prefix filtering. Most texts share none of these with another text and need no further comparison.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matflow.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    ranges,
    row_sums,
    run_offsets,
    splitmix64,
    to_list_array,
)
from matflow.llm.words import split_words
from matflow.llm.workers import ColumnBatch, map_groups, map_texts
from matflow.operators.joins import lookup_join

# Any shingle ordering yields the same matches, so frequencies are only computed where they save work.
# Shingles in this fraction of the hash range are counted exactly and ordered before the rest.
SHINGLE_SAMPLE_RATE = 0.4

# The most frequent shingles are ordered last and not counted, since each would be a hot key that overloads
# one task. They are detected by appearing repeatedly in a 1-in-DRAW_ONE_IN sample of all occurrences.
DRAW_ONE_IN = 256
MIN_SAMPLED_SHINGLES = 3
MAX_COMMON_SHINGLES = 1_000_000

_ENTRIES_PER_BUCKET = 500_000


def compute_shingle_sets(
    texts: pa.StringArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes, along with row offsets.

    Only ASCII letters are lowercased. A text with fewer than `width` words yields a single shingle of all
    its words, and a text with no words yields none.
    """
    words = split_words(texts)
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(bytes.lower, word_bytes)), np.uint64
    )

    # Zero-pad each text so that short texts still produce a full-width shingle.
    starts = lengths_to_offsets(words.counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[ranges(starts[:-1], words.counts)] = word_hashes[words.codes]
    rolling_hashes = padded[:-width]
    for shift in range(1, width):
        rolling_hashes = splitmix64(rolling_hashes) + padded[shift : shift - width]

    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    shingles = rolling_hashes[ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def profile_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each text's `doc_id, n_shingles`, set hashes `set_key, set_check`, and sampled shingles `drawn`."""

    def profile_chunk(chunk: pa.RecordBatch) -> ColumnBatch:
        shingles, offsets = compute_shingle_sets(chunk["text"], width)
        sizes = np.diff(offsets)
        rehashed = splitmix64(shingles)
        salts = splitmix64(chunk["doc_id"].to_numpy().view(np.uint64))
        is_sampled = (rehashed + np.repeat(salts, sizes)) % DRAW_ONE_IN == 0
        return {
            "doc_id": chunk["doc_id"],
            "n_shingles": sizes,
            "set_key": hash_shingle_sets(shingles, offsets),
            "set_check": hash_shingle_sets(rehashed, offsets),
            "drawn": to_list_array(
                shingles[is_sampled].view(np.int64),
                lengths_to_offsets(is_sampled)[offsets],
            ),
        }

    return map_texts(
        texts,
        profile_chunk,
        "doc_id long, n_shingles long, set_key long, set_check long, drawn array<long>",
    )


def assign_initial_regions(
    texts: DataFrame,
    profiles: DataFrame,
    n_shingles: int,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Return `region, set_key` rows such that any two distinct sets that meet `threshold` share a region.

    `profiles` is the output of `profile_shingle_sets` for `texts`, and `n_shingles` is the total shingle count.
    Near-duplicates share dozens of pivots, so regions with the same minimum `set_key` are merged.
    """
    top_shingles = (
        profiles.select(F.explode("drawn").alias("shingle"))
        .groupBy("shingle")
        .count()
        .where(F.col("count") >= MIN_SAMPLED_SHINGLES)
        .orderBy(F.desc("count"), "shingle")
        .limit(min(MAX_COMMON_SHINGLES, n_shingles // DRAW_ONE_IN))
        .toArrow()
    )
    common = top_shingles["shingle"].to_numpy().view(np.uint64)
    n_buckets = 1 + int(
        n_shingles * max(SHINGLE_SAMPLE_RATE, 1 - threshold) / _ENTRIES_PER_BUCKET
    )
    pivots = _ShinglePivots(
        width, threshold, n_buckets, np.sort(common), len(common) - np.argsort(common)
    )

    candidates = map_texts(
        texts,
        pivots.offer,
        "bucket long, shingle array<long>, set_key array<long>, spare array<int>",
    )
    shared_candidates = map_groups(
        candidates,
        ["bucket"],
        pivots.count,
        "set_key long, spare int, n_sets long, pivot long",
    )
    by_frequency_desc = Window.partitionBy("set_key", "spare").orderBy(
        F.desc("n_sets"), F.desc("pivot")
    )
    prefix_pivots = (
        shared_candidates.groupBy("set_key", "spare", "n_sets", "pivot")
        .count()
        .withColumn("from_end", F.sum("count").over(by_frequency_desc))
        .where(F.col("from_end") > F.col("spare"))
        .select("pivot", "set_key")
    )
    regions = (
        prefix_pivots.groupBy("pivot")
        .agg(F.min("set_key").alias("region"), F.max("set_key").alias("last"))
        .where(F.col("region") != F.col("last"))
    )
    return lookup_join(prefix_pivots, regions, "pivot", "inner").select(
        "region", "set_key"
    )


def hash_shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return an order-independent 64-bit hash of each shingle set."""
    return row_sums(shingles, offsets).view(np.int64)


@dataclass(frozen=True)
class _ShinglePivots:
    width: int
    threshold: Fraction
    n_buckets: int
    # The most frequent shingles, sorted by hash, and their frequency ranks (1 is the least frequent).
    common: np.ndarray
    common_ranks: np.ndarray

    def _commonness(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.common):
            return np.zeros(len(shingles), np.int64)
        indices = np.searchsorted(self.common[:-1], shingles)
        return np.where(self.common[indices] == shingles, self.common_ranks[indices], 0)

    def offer(self, chunk: pa.RecordBatch) -> ColumnBatch:
        """Emit each set's candidate prefix shingles by bucket; `spare` is the excess over the prefix length."""
        shingles, offsets = compute_shingle_sets(chunk["text"], self.width)
        sizes = np.diff(offsets)
        set_keys = hash_shingle_sets(shingles, offsets)
        ranks = self._commonness(shingles)
        is_counted = (shingles < int(SHINGLE_SAMPLE_RATE * 2**64)) & (ranks == 0)
        for row in np.flatnonzero(row_sums(ranks, offsets)):
            row_slice = slice(offsets[row], offsets[row + 1])
            order = np.argsort(ranks[row_slice], kind="stable")
            shingles[row_slice], ranks[row_slice] = (
                shingles[row_slice][order],
                ranks[row_slice][order],
            )

        radius = 1 - self.threshold
        prefix_lengths = np.minimum(
            sizes * radius.numerator // radius.denominator + 1, sizes
        )
        n_candidates = np.maximum(prefix_lengths, row_sums(is_counted, offsets))
        unique_rows = np.unique(set_keys, return_index=True)[1]
        rows = np.repeat(unique_rows, n_candidates[unique_rows])
        indices = ranges(offsets[unique_rows], n_candidates[unique_rows])

        buckets = (
            np.where(
                ranks[indices] > 0, set_keys[rows].view(np.uint64), shingles[indices]
            )
            % self.n_buckets
        )
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self.n_buckets)), kind="stable"
        )
        bucket_offsets = run_offsets(buckets[order])
        return {
            "bucket": buckets[order[bucket_offsets[:-1]]].view(np.int64),
            "shingle": to_list_array(
                shingles[indices[order]].view(np.int64), bucket_offsets
            ),
            "set_key": to_list_array(set_keys[rows[order]], bucket_offsets),
            "spare": to_list_array(
                (n_candidates - prefix_lengths).astype(np.int32)[rows[order]],
                bucket_offsets,
            ),
        }

    def count(self, bucket: pa.Table) -> ColumnBatch:
        """Count the sets per shingle and keep the candidates whose shingle is common or occurs in several sets.

        The pivot of an exactly counted shingle is the minimum `set_key` among those sets.
        """
        shingles, set_keys, spare_counts = (
            from_list_array(bucket[name])[0] for name in ("shingle", "set_key", "spare")
        )
        order = np.argsort(shingles)
        counts = np.diff(run_offsets(shingles[order]))
        order = order[
            np.repeat(counts > 1, counts)
            | (self._commonness(shingles[order].view(np.uint64)) > 0)
        ]
        order = order[np.lexsort((set_keys[order], shingles[order]))]
        order = order[run_offsets(shingles[order], set_keys[order])[:-1]]
        shingles = shingles[order]
        set_keys = set_keys[order]
        spare_counts = spare_counts[order]

        offsets = run_offsets(shingles)
        n_sets = np.repeat(np.diff(offsets), np.diff(offsets))
        min_keys = np.repeat(set_keys[offsets[:-1]], np.diff(offsets))
        is_common = self._commonness(shingles.view(np.uint64)) > 0
        is_shared = is_common | (n_sets > 1)
        return {
            "set_key": set_keys[is_shared],
            "spare": spare_counts[is_shared],
            "n_sets": n_sets[is_shared],
            "pivot": np.where(is_common, shingles, min_keys)[is_shared],
        }
