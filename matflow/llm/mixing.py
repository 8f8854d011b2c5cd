"""Interleave sources so that every prefix of the training data matches the target weights.

This uses Pfair scheduling (Baruah et al., "Proportionate Progress", 1996). Block `j` of a source with weight
`w` is released at slot `floor(j / w)` and has deadline `ceil((j + 1) / w)`. Each slot is assigned to the
released block with the earliest deadline, so every source stays less than one block from its target share.

The algorithm is sequential, but its state at any slot can be derived from the weights. The schedule is
therefore partitioned into frames that are computed in parallel, with the same result as a sequential pass.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_right
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matflow.llm.workers import ColumnBatch, map_groups, map_partitions
from matflow.operators.ranking import with_running_total
from matflow.session import materialize

# The source list is collected to the driver and sent to every task, so inputs with more sources are rejected.
MAX_SOURCES = 100_000


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Callable[[int], float] = math.sqrt,
    block_size: int = 4,
    epochs: int = 1,
    short_weight: float = 0.1,
    seed: int = 0,
    frame_slots: int = 1 << 15,
    size: str | None = None,
) -> DataFrame:
    """Assign each document (`doc_id, source`) a position in a weighted mixture of the sources.

    `weights` gives each source's relative share of the documents, either as a mapping or as a function of the
    source's document count; the default downweights large sources. Sources missing from a mapping are not
    selected. Each source is shuffled using `seed`, repeated up to `epochs` times and split into blocks of
    `block_size` documents.

    If `size` names a column, such as a token count, shares and blocks are measured in that unit instead; choose
    a `block_size` that spans several documents. A document belongs to the block in which it starts, so a source
    can also exceed its share by the remainder of its latest document. Sizes that are null or below 1 count as 1.

    The mixture ends when the sources can no longer fill their shares. To keep a tiny source from ending it
    early, sources totaling up to `short_weight` of the weight may be exhausted and fall short of their shares;
    0 disables this.

    Returns one row per document, plus one for each additional `epoch` in which it is used, with `doc_id, source,
    epoch`, the source's effective `weight` in the schedule, `block`, and `selected`. Selected rows also have the
    block's `release, deadline, slot` and their own `position`, which is the sort key; these columns are null for
    other rows.

    A null source is treated as a separate source. Rows with a null id are dropped, and duplicate rows count
    once, using their largest size. Text and other columns are not read, and empty input returns no rows.
    `frame_slots` sets the amount of work per task and does not affect the result.
    """
    if min(block_size, epochs, frame_slots) < 1 or not 0 <= short_weight < 1:
        raise ValueError(
            "block_size, epochs and frame_slots must be at least 1, and short_weight from 0 to below 1."
        )
    spark = documents.sparkSession
    units = F.greatest(F.col(size).cast("long"), F.lit(1)) if size else F.lit(1)
    valid_docs = documents.select(
        "doc_id", F.col("source").cast("string"), units.alias("units")
    ).dropna(subset="doc_id")
    unique_docs = materialize(
        valid_docs.groupBy("doc_id", "source").agg(F.max("units").alias("units")),
        "mixing",
    )

    source_totals = (
        unique_docs.groupBy("source")
        .sum("units")
        .orderBy("source")
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(source_totals) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources. Group them first."
        )
    target_weights = [
        weights(total) if callable(weights) else weights.get(source, 0)
        for source, total in source_totals
    ]
    quotas = compute_block_quotas(
        [-(-total * epochs // block_size) for _, total in source_totals],
        target_weights,
        short_weight,
    )
    n_slots = max(sum(quotas), 1)
    sources = pa.table(
        {
            "source": pa.array([source for source, _ in source_totals], pa.string()),
            "task": pa.array(range(len(source_totals)), pa.int32()),
            "weight": pa.array([quota / n_slots for quota in quotas], pa.float64()),
        }
    )
    sources = spark.createDataFrame(sources).withColumnRenamed("source", "name")

    docs_with_sort_key = unique_docs.withColumn(
        "draw", F.xxhash64("doc_id", F.lit(seed))
    )
    docs_with_totals = with_running_total(
        docs_with_sort_key, ["source"], ["draw", "doc_id"], F.col("units")
    )
    docs_with_blocks = (
        docs_with_totals.join(
            F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
        .withColumn(
            "place", F.col("epoch") * F.col("total") + F.col("running") - F.col("units")
        )
        .withColumn("block", F.expr(f"place div {block_size}"))
    )
    is_selected = F.col("slot").isNotNull()
    scheduled_docs = docs_with_blocks.join(
        pfair_schedule(spark, quotas, frame_slots).hint("shuffle_hash"),
        ["task", "block"],
        "left",
    )
    return scheduled_docs.where(is_selected | (F.col("epoch") == 0)).select(
        "doc_id",
        "source",
        "epoch",
        "weight",
        "block",
        is_selected.alias("selected"),
        "release",
        "deadline",
        "slot",
        (F.col("slot") * block_size + F.col("place") % block_size).alias("position"),
    )


def sort_by_mixture_position(documents: DataFrame, mixture: DataFrame) -> DataFrame:
    """Return the rows of `documents` selected by `mix_sources`, sorted by position and otherwise unchanged."""
    temp_col_name = "_" * (1 + max(map(len, documents.columns)))
    assignment = F.col(temp_col_name)
    assignments = mixture.where("selected").select(
        F.struct("doc_id", "source", "position").alias(temp_col_name)
    )
    join_condition = (F.col("doc_id") == assignment["doc_id"]) & F.col("source").cast(
        "string"
    ).eqNullSafe(assignment["source"])
    return (
        documents.join(assignments.hint("shuffle_hash"), join_condition)
        .orderBy(assignment["position"])
        .drop(temp_col_name)
    )


def compute_block_quotas(
    available_blocks: Sequence[int], weights: Sequence[float], short_weight: float
) -> list[int]:
    """Return the number of blocks each source contributes to the longest mixture that `mix_sources` allows."""
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("Weights must be finite and not negative.")
    exact_weights = [Fraction(str(weight)) for weight in weights]
    exhaustion_points = sorted(
        (n_blocks / weight, weight)
        for n_blocks, weight in zip(available_blocks, exact_weights)
        if weight
    )
    if not exhaustion_points:
        return [0] * len(available_blocks)
    cumulative_weights = list(accumulate(weight for _, weight in exhaustion_points))
    blocks_per_weight, _ = exhaustion_points[
        bisect_right(
            cumulative_weights, Fraction(str(short_weight)) * cumulative_weights[-1]
        )
    ]
    shares = [
        min(n_blocks, blocks_per_weight * weight)
        for n_blocks, weight in zip(available_blocks, exact_weights)
    ]
    return [
        math.ceil(end) - math.ceil(start)
        for start, end in pairwise(accumulate(shares, initial=0))
    ]


def pfair_schedule(
    spark: SparkSession, quotas: Sequence[int], frame_slots: int
) -> DataFrame:
    """Schedule `quotas[task]` blocks per task and return `task, block, release, deadline, slot`.

    Ties are broken by the lowest task index.
    """
    scheduler = _PfairScheduler(tuple(quotas), frame_slots)
    n_frames = -(-scheduler.n_slots // frame_slots)
    frames = spark.range(n_frames, numPartitions=1 + n_frames // 256)
    min_backlogs = map_partitions(
        frames,
        scheduler.lowest_backlogs,
        "frame long, task int, block long, backlog long",
    )
    # Take a running minimum, because a low-weight source's block can span many frames from release to deadline.
    block_window = Window.partitionBy("task", "block").orderBy("frame")
    frame_states = min_backlogs.withColumn(
        "backlog", F.min("backlog").over(block_window)
    ).repartition(1 + n_frames // 16, "frame")
    return map_groups(
        frame_states,
        ["frame"],
        scheduler.fill,
        "task int, block long, release long, deadline long, slot long",
    )


@dataclass(frozen=True)
class _PfairScheduler:
    """Computes a Pfair schedule one frame at a time.

    The backlog at a slot is the number of blocks released before that slot that have not been scheduled yet.
    """

    quotas: tuple[int, ...]
    frame_slots: int

    @cached_property
    def n_slots(self) -> int:
        return sum(self.quotas)

    def _release(self, task: int, block: int) -> int:
        return block * self.n_slots // self.quotas[task]

    def _deadline(self, task: int, block: int) -> int:
        return -(-(block + 1) * self.n_slots // self.quotas[task])

    def _released_before(self, task: int, slot: int) -> int:
        return -(-slot * self.quotas[task] // self.n_slots)

    def lowest_backlogs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[ColumnBatch]:
        """Yield each task's last block released before each frame, along with its minimum backlog.

        The minimum is taken over the slots of the previous frame that follow the block's release.
        """
        tasks = [task for task, quota in enumerate(self.quotas) if quota]
        for frame in (frame for batch in batches for frame in batch["id"].to_pylist()):
            start, end = max(frame - 1, 0) * self.frame_slots, frame * self.frame_slots
            block_ranges = [
                range(
                    self._released_before(task, start), self._released_before(task, end)
                )
                for task in tasks
            ]
            arrival_offsets = [
                self._release(task, block) + 1 - start
                for task, block_range in zip(tasks, block_ranges)
                for block in block_range
            ]
            cumulative_arrivals = np.bincount(
                np.array(arrival_offsets, np.int64), minlength=end - start + 1
            ).cumsum()
            backlog = (
                sum(block_range.start for block_range in block_ranges)
                + cumulative_arrivals
                - np.arange(start, end + 1)
            )
            suffix_min_backlog = np.minimum.accumulate(backlog[::-1])[::-1]
            last_blocks = [block_range.stop - 1 for block_range in block_ranges]
            last_arrival_offsets = [
                max(self._release(task, block) + 1 - start, 0)
                for task, block in zip(tasks, last_blocks)
            ]
            yield {
                "frame": [frame] * len(tasks),
                "task": tasks,
                "block": last_blocks,
                "backlog": suffix_min_backlog[last_arrival_offsets],
            }

    def fill(self, state: pa.Table) -> ColumnBatch:
        """Schedule one frame using earliest-deadline-first."""
        last_released = list(
            zip(*(state[name].to_pylist() for name in ("task", "block", "backlog")))
        )
        ready_queue = self._waiting(last_released)
        release_queue = sorted(
            (self._release(task, block + 1), task, block + 1)
            for task, block, _ in last_released
        )

        start = state["frame"][0].as_py() * self.frame_slots
        rows = []
        for slot in range(start, min(start + self.frame_slots, self.n_slots)):
            while release_queue[0][0] <= slot:
                _, task, block = release_queue[0]
                heapq.heapreplace(
                    release_queue, (self._release(task, block + 1), task, block + 1)
                )
                heapq.heappush(ready_queue, (self._deadline(task, block), task, block))
            deadline, task, block = heapq.heappop(ready_queue)
            rows.append((task, block, self._release(task, block), deadline, slot))
        return dict(zip(("task", "block", "release", "deadline", "slot"), zip(*rows)))

    def _waiting(
        self, last_released: list[tuple[int, int, int]]
    ) -> list[tuple[int, int, int]]:
        """Reconstruct the heap of pending `deadline, task, block` entries carried over from earlier frames.

        At most `n` blocks can have remained pending through a backlog of `n`, and they are the ones with the
        latest deadlines.
        """
        free_positions = list(
            range(1, max(backlog for _, _, backlog in last_released) + 1)
        )
        candidates = [
            (self._deadline(task, block), task, block, backlog)
            for task, block, backlog in last_released
        ]
        pending = []
        for deadline, task, block, backlog in sorted(candidates, reverse=True):
            if n_available := bisect_right(free_positions, backlog):
                del free_positions[n_available - 1]
                pending.append((deadline, task, block))
        return pending[::-1]
