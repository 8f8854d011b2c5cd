from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as limits
from hypothesis import strategies as st

from matflow.llm import packing, queries
from matflow.llm.bin_completion import (
    best_fit_decreasing,
    solve_bin_packing,
    min_bins_lower_bound,
)
from tests.llm.texts import documents, generate_text, with_conflicting_columns


def compute_optimal_packing(sizes, capacity):
    """Return the optimal bin count, using a bitmask DP that minimizes (bin count, last bin fill) per subset."""
    best = {0: (0, capacity)}
    for subset in range(1, 1 << len(sizes)):
        candidates = [
            (*best[subset ^ 1 << n], size)
            for n, size in enumerate(sizes)
            if subset >> n & 1
        ]
        best[subset] = min(
            (n, fill + size) if fill + size <= capacity else (n + 1, size)
            for n, fill, size in candidates
        )
    return best[len(best) - 1][0]


def assert_valid_packing(bins, sizes, capacity):
    assert sorted(size for sizes_in_bin in bins for size in sizes_in_bin) == sorted(
        sizes
    )
    assert all(0 < sum(sizes_in_bin) <= capacity for sizes_in_bin in bins)


@given(
    st.lists(st.integers(1, 40), max_size=11)
    | st.lists(st.integers(7, 19), min_size=8, max_size=11)
)
@limits(max_examples=300, deadline=None)
def test_completed_search_is_optimal(sizes):
    bins = solve_bin_packing(sizes, 40, max_steps=10**7)
    assert_valid_packing(bins, sizes, 40)
    assert (
        min_bins_lower_bound(sizes, 40)
        <= len(bins)
        == compute_optimal_packing(sizes, 40)
    )


def test_search_improves_on_best_fit_decreasing():
    sizes = [51, 27, 26, 23, 23] * 60
    assert (
        len(best_fit_decreasing(sizes, 100)),
        len(solve_bin_packing(sizes, 100, max_steps=10**5)),
    ) == (110, 90)


@pytest.mark.parametrize("max_steps", [0, 50, 5_000])
@pytest.mark.parametrize("low, high", [(1, 2), (1_000, 1_010), (900, 2_000)])
def test_step_limited_search_packs_every_item(low, high, max_steps):
    sizes = np.random.default_rng(0).integers(low, high + 1, 5_000).tolist()
    bins = solve_bin_packing(sizes, 4_096, max_steps)
    assert_valid_packing(bins, sizes, 4_096)
    assert len(bins) <= len(best_fit_decreasing(sizes, 4_096))


def assert_gapless(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and total <= capacity
    return len(sequences)


@pytest.mark.parametrize("keep_order", [False, True])
def test_packs_edge_case_rows_without_losing_tokens(
    spark, vocabulary, encode, keep_order
):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, "twice"),
        (5, "twice"),
        (6, generate_text(6, 30_000)),
    ]
    rows += [(n, generate_text(n, n % 30)) for n in range(10, 200)]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, "no id"), *rows]),
        "piece",
        "length",
        "offset",
        "sequence_id",
    )
    pieces = packing.pack_documents(
        docs_df, vocabulary, 1, capacity=64, keep_order=keep_order, pool_size=20
    ).collect()

    expected = []
    for doc_id, text in rows:
        ids = [*encode(text), 1]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    assert (
        sorted(
            (*piece[:3], np.frombuffer(piece.token_ids, "<u4").tolist())
            for piece in pieces
        )
        == expected
    )
    assert_gapless(pieces, 64)
    assert (
        packing.pack_documents(
            documents(spark, []), vocabulary, 1, keep_order=keep_order
        ).count()
        == 0
    )


def test_sample_sequence_count_matches_lower_bound(spark, medium_dir):
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    assert assert_gapless(pieces, 4_096) == min_bins_lower_bound(
        [piece.length for piece in pieces], 4_096
    )
