import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as limits
from hypothesis import strategies as st

from matflow.llm import corpus, jaccard, queries, shingles, voronoi
from matflow.llm.arrays import lengths_to_offsets
from tests.llm.texts import (
    assert_matches_sql,
    documents,
    frame,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)


def build_shingle_sets(rows, width):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1)) if words else []
        sets[doc_id] = {tuple(words[start : start + width]) for start in starts}
    return sets


def brute_force_clusters(rows, width, threshold):
    sets = build_shingle_sets(rows, width)
    components = reference_connected_components(
        sets, find_similar_pairs(sets, Fraction(str(threshold)))
    )
    return sorted((doc_id, len(sets[doc_id]), components[doc_id]) for doc_id in sets)


def find_similar_pairs(sets, threshold):
    pairs = combinations([key for key in sets if sets[key]], 2)
    return [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(50)}"
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build near-duplicates on both sides of the threshold, a chain of edits, and texts sharing a long prefix."""
    texts = [apply_random_edits(generate_text(n % 3, 90), n, n % 5) for n in range(150)]
    for step in range(60):
        texts.append(apply_random_edits(texts[-1], step, 1))
    texts += [
        f"{generate_text(1_000, 70)} {generate_text(n, n % 40)}" for n in range(100)
    ]
    texts += [generate_text(n, n % 9) for n in range(2_000, 2_060)] + [
        generate_text(7, 30).upper(),
        *[generate_text(7, 30)] * 20,
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, start=-50))


def test_sample_data_matches_reference_sql(spark, medium_dir):
    df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    assert_matches_sql(
        queries.similar_documents(spark, medium_dir), "similar_documents", documents=df
    )


@pytest.mark.parametrize(
    "width, threshold, task_shingles, one_in",
    [(4, 0.85, 6_000, 4), (5, 0.8, 500_000, 256)],
)
def test_dense_regions_match_brute_force(
    spark, monkeypatch, width, threshold, task_shingles, one_in
):
    monkeypatch.setattr(shingles, "DRAW_ONE_IN", one_in)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", task_shingles // 1_000)
    rows = make_near_duplicate_corpus()
    result_df = jaccard.cluster_by_jaccard(
        documents(spark, rows), width, threshold, task_shingles
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_clusters(
        rows, width, threshold
    )


def make_bridged_clusters(group_id):
    """Build two clusters of near-duplicates that are connected only through a few bridge texts."""
    core, left, right = (
        " ".join(f"{prefix}{group_id}x{n}" for n in range(n_words))
        for prefix, n_words in (("c", 104), ("a", 23), ("b", 23))
    )
    return [
        f"{core} {suffix} own{n}"
        for n, suffix in enumerate([left] * 10 + [right] * 10 + [""] * 2)
    ]


def test_oversized_region_with_only_anchored_members_stays_one_component(
    spark, monkeypatch
):
    monkeypatch.setattr(shingles, "DRAW_ONE_IN", 1)
    rows = list(
        enumerate(
            text for group_id in range(8) for text in make_bridged_clusters(group_id)
        )
    )
    actual = sorted(
        map(
            tuple,
            jaccard.cluster_by_jaccard(
                documents(spark, rows), task_shingles=4_000
            ).collect(),
        )
    )
    assert len({component for _, _, component in actual}) == 8
    assert actual == brute_force_clusters(rows, 5, 0.8)


def test_lists_and_counts_each_similar_pair_once(spark):
    rows = make_near_duplicate_corpus()
    sets = build_shingle_sets(rows, 4)
    links = find_similar_pairs(sets, Fraction(85, 100))
    canonical_ids = {
        doc_id: min(other_id for other_id in sets if sets[other_id] == sets[doc_id])
        for doc_id in sets
        if sets[doc_id]
    }
    n_links = Counter(doc_id for link in links for doc_id in link)

    members_df, pairs_df = jaccard.find_jaccard_links(
        documents(spark, rows), 4, 0.85, task_shingles=12_000
    )
    assert sorted(members_df.collect()) == [
        (n, len(sets[n]), canonical_ids.get(n, n), n_links[n]) for n in sets
    ]
    assert sorted(pairs_df.collect()) == [
        (a, b, pytest.approx(len(sets[a] & sets[b]) / len(sets[a] | sets[b])))
        for a, b in links
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]


def test_find_jaccard_links_handles_edge_case_rows(spark):
    text = generate_text(1, 60)
    long_text = generate_text(2, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (3, f"{text} more"),
        (4, text),
        (None, text),
    ]
    df = with_conflicting_columns(
        documents(spark, [*rows, (5, long_text), (6, f"{long_text} more")]),
        "source",
        "n_links",
    )
    members_df, pairs_df = jaccard.find_jaccard_links(df)
    actual = sorted(members_df.drop("n_shingles").collect())
    assert actual == [
        (1, 1, 0),
        (2, 2, 0),
        *[(3, 3, 2)] * 3,
        (4, 3, 2),
        (5, 5, 1),
        (6, 6, 1),
    ]
    assert sorted(pairs_df.drop("similarity").collect()) == [(3, 3), (5, 6)]
    assert [
        result_df.count()
        for result_df in jaccard.find_jaccard_links(documents(spark, []))
    ] == [0, 0]


def test_heavily_duplicated_row_appears_once_per_region(spark):
    assignments_df = frame(spark, [(1, [7, 8])], "doc_id long, regions array<long>")
    members_df = jaccard._attach_shingle_sets(
        documents(spark, [(1, generate_text(1, 20))] * 5_000), assignments_df, 5
    )
    assert sorted(members_df.select("region", "doc_id").collect()) == [(7, 1), (8, 1)]


@given(seed=st.integers(0, 10**6), percent=st.sampled_from([50, 70, 80, 85, 95, 100]))
@limits(max_examples=40, deadline=None)
def test_similar_sets_share_a_region_and_component(seed, percent):
    rng = random.Random(seed)
    threshold = Fraction(percent, 100)
    sets = {n: set(rng.sample(range(60), rng.randint(1, 30))) for n in range(6)}
    for n in range(6, 120):
        sets[n] = sets[rng.randrange(n)] ^ set(
            rng.sample(range(60), rng.randint(0, 4))
        ) or {0}
    elements = np.array(
        [element for shingle_set in sets.values() for element in shingle_set]
    )
    space = voronoi.SetSpace(
        elements, lengths_to_offsets(np.array(list(map(len, sets.values())))), threshold
    )
    links = find_similar_pairs(sets, threshold)

    regions = [
        set(region.members)
        for region in voronoi.split_voronoi_regions(
            space, np.arange(16), np.arange(120)
        )
    ]
    assert all(any({a, b} <= region for region in regions) for a, b in links)
    roots = np.arange(120)
    voronoi.merge_linked_components(space, roots)
    assert dict(enumerate(roots)) == reference_connected_components(sets, links)
    assert list(zip(*voronoi.find_all_links(space, np.arange(120))[:2])) == links


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(23)]
    long_text = generate_text(0, 400_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One  two"),
        (5, "one\tTWO"),
        (6, "É a"),
        (7, "é a"),
    ]
    rows += [
        (8, " ".join(words)),
        (9, " ".join(words[:20])),
        (10, " ".join(words[4:])),
        (None, "one two"),
    ]
    rows += [
        (11, long_text),
        (12, f"{long_text} more"),
        (4, "One  two"),
        (6, "a longer text"),
    ]
    df = with_conflicting_columns(
        documents(spark, rows), "n_shingles", "component_id", "region", "row"
    )
    clusters_df = jaccard.cluster_by_jaccard(df, width=4, threshold=0.85)

    actual = sorted(map(tuple, clusters_df.collect()))
    assert actual[:-2] == [
        *[(1, 0, 1), (2, 0, 2), (3, 0, 3)],
        *[(4, 1, 4), (4, 1, 4), (5, 1, 4), (6, 1, 6), (6, 1, 6), (7, 1, 7)],
        *[(8, 20, 8), (9, 17, 8), (10, 16, 10)],
    ]
    assert [component for _, _, component in actual[-2:]] == [11, 11]
    deduplicated_df = jaccard.deduplicate_by_group(df, clusters_df)
    assert deduplicated_df.columns == df.columns
    texts = [
        (row.doc_id, row.text) for row in deduplicated_df.orderBy("doc_id").collect()
    ]
    assert [doc_id for doc_id, _ in texts] == [1, 2, 3, 4, 6, 7, 8, 10, 11] and (
        6,
        "a longer text",
    ) in texts


def test_handles_empty_input(spark):
    assert jaccard.cluster_by_jaccard(documents(spark, [])).count() == 0
