"""Pack tokenized documents into training sequences, minimizing padding and avoiding unnecessary splits.

Each task tokenizes its documents as a stream and packs them in bounded-size pools; see `bin_completion`
for the bin packing search. Rounding wastes less than one sequence per pool, out of thousands.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, count, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matflow.llm.arrays import lengths_to_offsets, to_binary_array
from matflow.llm.bin_completion import solve_bin_packing
from matflow.llm.corpus import select_texts_with_id
from matflow.llm.tokens import Vocabulary
from matflow.llm.workers import ColumnBatch, map_partitions, iter_text_chunks

_SCHEMA = "doc_id long, piece int, start long, length long, sequence_id long, offset long, token_ids binary"
_SEQUENCES_PER_BATCH = 256
_SEQUENCE_BITS = 36


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 4_096,
    keep_order: bool = False,
    pool_size: int = 8_192,
    max_steps: int = 300_000,
) -> DataFrame:
    """Tokenize each document in full, append `end_id`, and pack into sequences of up to `capacity` tokens.

    Only documents longer than `capacity` are split, into full-length pieces and a remainder. Returns one row
    per piece: `doc_id`, the zero-based `piece` index, its `start` in the document, its `length`, its
    `sequence_id`, its `offset` in that sequence, and `token_ids` as little-endian uint32 values. The rows of
    a sequence are contiguous and ordered.

    Up to `pool_size` pieces are packed together with a search budget of `max_steps`; neither limit drops data.
    Documents are hash-partitioned into pools by id, which gives each pool a mix of lengths and makes the
    result independent of the input partitioning. With `keep_order`, pools consist of consecutive rows
    instead: there is no shuffle, and each pool preserves the proportions of an interleaved mixture.

    Null or empty text is encoded as just `end_id`. Rows with a null id are dropped, and duplicate rows are
    packed once per occurrence. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1 or pool_size < 1:
        raise ValueError("capacity and pool_size must be at least 1.")
    vocabulary.encoder().require_id(end_id)

    texts = select_texts_with_id(documents)
    if not keep_order:
        # Target slightly less than pool_size so that random skew does not overflow into a tiny extra pool.
        n_pools = max(math.ceil(texts.count() / (0.95 * pool_size)), 1)
        doc_hash = F.xxhash64("doc_id")
        pool_id = F.pmod(doc_hash, F.lit(n_pools))
        texts = texts.repartition(2 * n_pools, pool_id).sortWithinPartitions(
            doc_hash, "text"
        )
    return map_partitions(
        texts,
        _SequencePacker(vocabulary, end_id, capacity, pool_size, max_steps),
        _SCHEMA,
    )


class _Piece(NamedTuple):
    doc_id: int
    number: int
    ids: np.ndarray


@dataclass(frozen=True)
class _SequencePacker:
    vocabulary: Vocabulary
    end_id: int
    capacity: int
    pool_size: int
    max_steps: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        indexed_sequences = zip(
            count(TaskContext.get().partitionId() << _SEQUENCE_BITS),
            self._sequences(batches),
        )
        while sequences := list(islice(indexed_sequences, _SEQUENCES_PER_BATCH)):
            rows = [
                (sequence_id, offset, *piece)
                for sequence_id, pieces in sequences
                for piece, offset in zip(
                    pieces, accumulate((len(piece.ids) for piece in pieces), initial=0)
                )
            ]
            sequence_ids, offsets, doc_ids, piece_indices, token_ids = zip(*rows)
            lengths = np.fromiter(map(len, token_ids), np.int64)
            yield {
                "doc_id": doc_ids,
                "piece": piece_indices,
                "start": np.array(piece_indices) * self.capacity,
                "length": lengths,
                "sequence_id": sequence_ids,
                "offset": offsets,
                "token_ids": to_binary_array(
                    np.concatenate(token_ids, dtype="<u4"), lengths_to_offsets(lengths)
                ),
            }

    def _pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_Piece]:
        for chunk in iter_text_chunks(batches):
            token_ids, offsets = self.vocabulary.encoder().encode(
                chunk["text"], self.end_id
            )
            for doc_id, (doc_start, doc_end) in zip(
                chunk["doc_id"].to_pylist(), pairwise(offsets.tolist())
            ):
                for piece_index, start in enumerate(
                    range(doc_start, doc_end, self.capacity)
                ):
                    # Copy the slice so that a buffered piece does not keep its whole chunk in memory.
                    yield _Piece(
                        doc_id,
                        piece_index,
                        token_ids[start : min(start + self.capacity, doc_end)].copy(),
                    )

    def _sequences(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list[_Piece]]:
        pool: list[_Piece] = []
        for piece in self._pieces(batches):
            if len(piece.ids) == self.capacity:
                yield [piece]
                continue
            pool.append(piece)
            if len(pool) == self.pool_size:
                yield from self._pack(pool)
                pool = []
        yield from self._pack(pool)

    def _pack(self, pool: list[_Piece]) -> Iterator[list[_Piece]]:
        pieces_by_length = defaultdict(list)
        for piece in pool:
            pieces_by_length[len(piece.ids)].append(piece)
        for lengths in solve_bin_packing(
            [len(piece.ids) for piece in pool], self.capacity, self.max_steps
        ):
            yield [pieces_by_length[length].pop() for length in lengths]
