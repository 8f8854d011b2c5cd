from collections import Counter
from fractions import Fraction

import pyarrow as pa
from hypothesis import given
from hypothesis import settings as limits
from hypothesis import strategies as st

from matflow.llm import mixing, queries
from tests.llm.texts import frame, with_conflicting_columns

SCHEMA = "doc_id long, source string"


def reference_edf_schedule(quotas):
    """Return `(task, block)` for each slot, using a single sequential earliest-deadline-first pass."""
    total = sum(quotas)
    scheduled = [0] * len(quotas)
    order = []
    for slot in range(total):
        released = [
            task
            for task, quota in enumerate(quotas)
            if quota and scheduled[task] * total // quota <= slot
        ]
        task = min(
            released, key=lambda task: -(-(scheduled[task] + 1) * total // quotas[task])
        )
        order.append((task, scheduled[task]))
        scheduled[task] += 1
    return order


def assert_within_one_block(sources_by_slot):
    quotas = Counter(sources_by_slot)
    counts = Counter()
    for length, source in enumerate(sources_by_slot, start=1):
        counts[source] += 1
        assert all(
            abs(counts[key] - Fraction(length * quota, len(sources_by_slot))) < 1
            for key, quota in quotas.items()
        )


@given(
    st.lists(st.integers(0, 4) | st.integers(0, 90), min_size=1, max_size=12),
    st.integers(1, 40),
)
@limits(max_examples=200, deadline=None)
def test_per_frame_schedule_matches_sequential_edf(quotas, frame_slots):
    scheduler, min_backlogs, order = (
        mixing._PfairScheduler(tuple(quotas), frame_slots),
        {},
        [],
    )
    frames = pa.record_batch({"id": list(range(-(-sum(quotas) // frame_slots)))})
    for state in scheduler.lowest_backlogs([frames]):
        jobs = list(zip(state["task"], state["block"]))
        min_backlogs |= {
            job: min(backlog, min_backlogs.get(job, backlog))
            for job, backlog in zip(jobs, state["backlog"])
        }
        filled = scheduler.fill(
            pa.table(state | {"backlog": [min_backlogs[job] for job in jobs]})
        )
        order += zip(filled["task"], filled["block"])
    assert order == reference_edf_schedule(quotas)
    assert_within_one_block([task for task, _ in order])


def test_distributed_schedule_matches_sequential_edf(spark):
    quotas = [500, 1, 0, 37, 37, 2, 211, 1, 5]
    schedule = (
        mixing.pfair_schedule(spark, quotas, frame_slots=13).orderBy("slot").collect()
    )
    assert [(row.task, row.block) for row in schedule] == reference_edf_schedule(quotas)
    assert all(row.release <= row.slot < row.deadline for row in schedule)


def test_target_weights_hold_in_every_prefix(spark):
    rows = list(
        enumerate(["web"] * 600 + ["books"] * 60 + ["code"] * 20 + ["unwanted"] * 5)
    )
    weights = {"web": 0.5, "books": 0.3, "code": 0.2, "absent": 0.4}
    mixture = mixing.mix_sources(
        frame(spark, rows, SCHEMA), weights, block_size=2, epochs=2
    ).collect()
    selected = sorted(
        (row for row in mixture if row.selected), key=lambda row: row.position
    )

    assert Counter(row.source for row in selected) == {
        "web": 100,
        "books": 60,
        "code": 40,
    }
    assert [row.position for row in selected] == list(range(200))
    assert_within_one_block([row.source for row in selected[::2]])
    assert sorted(row.doc_id for row in mixture if row.epoch == 0) == list(range(685))
    assert sorted(row.doc_id for row in mixture if row.epoch == 1) == list(
        range(660, 680)
    )


def test_mixes_sources_by_token_count(spark):
    rows = [(n, "books", 70 + n % 60) for n in range(100)] + [
        (n, "chat", n % 20) for n in range(100, 3_000)
    ]
    rows += [(3_000, "chat", None), (3_001, "chat", -5), (0, "books", 1)]
    docs_df = frame(spark, rows, f"{SCHEMA}, n_tokens int")
    mixture_df = mixing.mix_sources(
        docs_df, {"books": 1, "chat": 1}, block_size=500, size="n_tokens"
    )
    selected = mixture_df.where("selected").orderBy("position").collect()

    sizes = {doc_id: max(size or 1, 1) for doc_id, _, size in reversed(rows)}
    token_counts = Counter()
    for row in selected:
        token_counts[row.source] += sizes[row.doc_id]
        assert abs(token_counts["books"] - token_counts["chat"]) < 500 + max(
            sizes.values()
        )
    assert token_counts["books"] == sum(sizes[n] for n in range(100))
    assert len({row.position for row in selected}) == len(
        selected
    ) and mixture_df.count() == len(sizes)


def test_small_source_caps_quotas_unless_within_short_weight():
    assert mixing.compute_block_quotas([1_000, 100, 1], [12, 7, 1], short_weight=0) == [
        12,
        7,
        1,
    ]
    assert mixing.compute_block_quotas(
        [1_000, 700, 1], [12, 7, 1], short_weight=0.1
    ) == [1_000, 584, 1]
    assert mixing.compute_block_quotas([5, 5], [0, 0], short_weight=0.1) == [0, 0]


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, None), (3, "a"), (3, "a"), (4, "a"), (None, "a")]
    docs_df = with_conflicting_columns(
        frame(spark, rows, SCHEMA), "slot", "position", "running", "name", "task"
    )
    mixture_df = mixing.mix_sources(docs_df, block_size=1)
    assert [row.source for row in mixture_df.orderBy("position").collect()] == [
        None,
        "a",
        None,
        "a",
    ]
    sorted_df = mixing.sort_by_mixture_position(docs_df, mixture_df)
    assert sorted_df.columns == docs_df.columns and sorted(
        row.doc_id for row in sorted_df.collect()
    ) == [1, 2, 3, 3, 4]
    assert mixing.mix_sources(frame(spark, [], SCHEMA)).count() == 0


def test_equal_size_sources_are_fully_selected(spark, small_dir):
    mixture = queries.source_mixture(spark, small_dir).collect()
    assert len({row.position for row in mixture if row.selected}) == len(mixture) == 200
