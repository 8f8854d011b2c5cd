"""Deduplicate boilerplate lines shared by many documents, such as menus, licenses and signatures.

Only line hashes are shuffled. They are globally sorted by hash, document and position, so each task sees a
line's first occurrence before the others and can process its rows in a single streaming pass. Range
partitioning on both hash and document avoids skew by spreading even the most frequent line over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matflow.llm.arrays import (
    lengths_to_offsets,
    positions_in_rows,
    offsets_to_row_indices,
    run_offsets,
    to_list_array,
)
from matflow.llm.corpus import select_texts_with_id, sanitized_text
from matflow.llm.words import split_lines
from matflow.llm.workers import ColumnBatch, map_partitions, map_texts
from matflow.session import materialize

_HASH_COLUMNS = ("hash_high", "hash_low")
_DOCUMENT_KEY = ("doc_id", "text_hash")
_HASHED_SCHEMA = "doc_id long, text_hash long, n_lines int, lines array<struct<hash_high: long, hash_low: long, position: int>>"
_STREAMED_SCHEMA = "hash_high long, hash_low long, doc_id long, text_hash long, position int, undecided boolean"


def build_keep_bitmaps(
    documents: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    keeper: Literal["largest", "smallest"] = "largest",
) -> DataFrame:
    """Return the lines to keep in each document, as `doc_id, text_hash, n_lines, n_dropped, keep`.

    Texts are split on line feeds, and lines are compared after trimming ASCII whitespace and lowercasing A-Z.
    A normalized line that has at least `min_length` code points and occurs in at least `min_documents`
    documents is kept only in the document with the largest or smallest id, depending on `keeper`. That
    document retains all occurrences of the line.

    `keep` is a run-length encoded bitmap with the zero-based `start` and the `length` of each run of kept
    lines. It takes only a few bytes to store or transfer. Use `apply_bitmaps` to produce the filtered text.

    A null or empty text counts as one empty line. Rows with a null id are dropped. Rows with a duplicate id
    count as one document and get one bitmap per distinct text, identified by `text_hash`. Other columns are
    ignored, and empty input returns no rows. Lines are compared by 128-bit hash.
    """
    if keeper not in ("largest", "smallest") or min_documents < 1:
        raise ValueError(
            "keeper must be 'largest' or 'smallest', and min_documents at least 1."
        )
    doc_order = F.desc("doc_id") if keeper == "largest" else F.asc("doc_id")

    texts = select_texts_with_id(documents).withColumn("text_hash", F.xxhash64("text"))
    # Materialize because range partitioning reads its input twice.
    hashed_docs = materialize(
        map_texts(texts, partial(_hash_lines, min_length), _HASHED_SCHEMA), "lines"
    )
    sorted_lines = (
        hashed_docs.select(*_DOCUMENT_KEY, F.inline("lines"))
        .repartitionByRange(*_HASH_COLUMNS, doc_order)
        .sortWithinPartitions(*_HASH_COLUMNS, doc_order, "position")
    )
    drop_candidates = materialize(
        map_partitions(
            sorted_lines,
            partial(_scan_sorted_partition, min_documents),
            _STREAMED_SCHEMA,
        ),
        "lines",
    )

    line_window = Window.partitionBy(*_HASH_COLUMNS)
    boundary_duplicates = (
        drop_candidates.where("undecided")
        .withColumn("rank", F.dense_rank().over(line_window.orderBy(doc_order)))
        .withColumn("n_documents", F.max("rank").over(line_window))
        .where((F.col("rank") > 1) & (F.col("n_documents") >= min_documents))
    )
    dropped_lines = (
        drop_candidates.where(~F.col("undecided"))
        .unionByName(boundary_duplicates.select(drop_candidates.columns))
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set("position")).alias("positions"))
    )
    dropped_positions = F.coalesce("positions", F.array().cast("array<int>"))
    line_counts = hashed_docs.groupBy(*_DOCUMENT_KEY).agg(
        F.max("n_lines").alias("n_lines")
    )
    return line_counts.join(dropped_lines, list(_DOCUMENT_KEY), "left").select(
        *_DOCUMENT_KEY,
        F.col("n_lines").cast("long"),
        F.size(dropped_positions).cast("long").alias("n_dropped"),
        _kept_line_ranges(dropped_positions, F.col("n_lines")).alias("keep"),
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove the dropped lines from each row's `text`, and add `n_lines` and `n_dropped`.

    The two counts overwrite any existing columns with those names. A text with no dropped lines or no bitmap
    is returned unchanged, even if it is null.
    """
    temp_col_name = "_" * (1 + max(map(len, documents.columns)))
    bitmap = F.col(temp_col_name)
    bitmaps_with_drops = bitmaps.where(F.col("n_dropped") > 0).select(
        F.struct(*_DOCUMENT_KEY, "n_dropped", "keep").alias(temp_col_name)
    )
    join_condition = (F.col("doc_id") == bitmap["doc_id"]) & (
        F.xxhash64(sanitized_text()) == bitmap["text_hash"]
    )

    def join_kept_lines(lines: Column) -> Column:
        runs = F.transform(
            bitmap["keep"], lambda run: F.slice(lines, run["start"] + 1, run["length"])
        )
        return F.array_join(F.flatten(runs), "\n")

    lines = F.split(sanitized_text(), "\n")
    # Wrap in a single-element array so that Spark splits each text once rather than once per run.
    filtered_text = F.transform(F.array(lines), join_kept_lines)[0]
    updated_columns = {
        "text": F.when(bitmap.isNull(), F.col("text")).otherwise(filtered_text),
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(bitmap["n_dropped"], F.lit(0)),
    }
    return (
        documents.join(bitmaps_with_drops.hint("shuffle_hash"), join_condition, "left")
        .withColumns(updated_columns)
        .drop(temp_col_name)
    )


def _kept_line_ranges(dropped_positions: Column, n_lines: Column) -> Column:
    runs = F.zip_with(
        F.array_prepend(dropped_positions, -1),
        F.array_append(dropped_positions, n_lines),
        lambda prev_dropped, next_dropped: F.struct(
            (prev_dropped + 1).alias("start"),
            (next_dropped - prev_dropped - 1).alias("length"),
        ),
    )
    return F.filter(runs, lambda run: run["length"] > 0)


def _hash_lines(min_length: int, documents: pa.RecordBatch) -> ColumnBatch:
    lines = split_lines(documents["text"])
    normalized_lines = pc.ascii_lower(pc.ascii_trim_whitespace(lines.distinct))
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            normalized_lines.cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
    )
    meets_min_length = (pc.utf8_length(normalized_lines).to_numpy() >= min_length)[
        lines.codes
    ]
    hash_high, hash_low = (
        np.frombuffer(digests, "<i8").reshape(-1, 2)[lines.codes[meets_min_length]].T
    )
    positions = positions_in_rows(lines.offsets)[meets_min_length].astype(np.int32)
    entries = pa.StructArray.from_arrays(
        [hash_high, hash_low, positions], [*_HASH_COLUMNS, "position"]
    )
    return {
        "doc_id": documents["doc_id"],
        "text_hash": documents["text_hash"],
        "n_lines": lines.counts,
        "lines": to_list_array(
            entries, lengths_to_offsets(meets_min_length)[lines.offsets]
        ),
    }


def _scan_sorted_partition(
    min_documents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Yield the line occurrences to drop from one sorted partition, plus boundary rows flagged as `undecided`.

    A partition's first and last line hashes may also occur in adjacent partitions, so their first
    `min_documents` documents are deferred to a second pass. At most that many documents of one line are
    buffered between batches.
    """

    def with_undecided_flag(rows: pa.RecordBatch, undecided: bool) -> ColumnBatch:
        return dict(
            zip(rows.schema.names, rows.columns),
            undecided=np.full(len(rows), undecided),
        )

    buffered_rows, first_hash = None, None
    for batch in batches:
        rows = (
            batch
            if buffered_rows is None
            else pa.concat_batches([buffered_rows, batch])
        )
        hash_high, hash_low, doc_ids = (
            rows[name].to_numpy() for name in (*_HASH_COLUMNS, "doc_id")
        )
        first_hash = first_hash or (hash_high[0], hash_low[0])

        line_offsets = run_offsets(hash_high, hash_low)
        line_index = offsets_to_row_indices(line_offsets)
        doc_index = offsets_to_row_indices(run_offsets(hash_high, hash_low, doc_ids))
        doc_rank = doc_index - doc_index[line_offsets[:-1]][line_index]
        is_frequent = (doc_rank[line_offsets[1:] - 1] + 1 >= min_documents)[line_index]
        should_buffer = (doc_rank < min_documents) & (line_index == line_index[-1])
        at_partition_start = (
            (doc_rank < min_documents)
            & (hash_high == first_hash[0])
            & (hash_low == first_hash[1])
            & ~should_buffer
        )

        yield with_undecided_flag(
            rows.filter(
                is_frequent & (doc_rank > 0) & ~should_buffer & ~at_partition_start
            ),
            False,
        )
        yield with_undecided_flag(rows.filter(at_partition_start), True)
        buffered_rows = rows.filter(should_buffer)
    if buffered_rows is not None:
        yield with_undecided_flag(buffered_rows, True)
