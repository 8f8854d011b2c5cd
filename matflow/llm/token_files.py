"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

Each task writes one shard of three headerless, little-endian files:

| File             | Content                                                                      |
| ---------------- | ---------------------------------------------------------------------------- |
| `<name>.tokens`  | token ids of the shard's documents; uint16 if they fit, otherwise uint32     |
| `<name>.offsets` | start offset of each document, followed by the final end offset; uint64      |
| `<name>.docs`    | `doc_id` of each document; int64                                             |

The `manifest` Parquet table lists the shards in order, each with its `base`: the total number of tokens in
all preceding shards. Each task attempt writes under a unique name and the manifest is written last, so
partial files left by a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matflow.errors import ConflictError
from matflow.llm.arrays import slice_by_size, to_binary_array
from matflow.llm.corpus import select_texts_with_id
from matflow.llm.tokens import Vocabulary
from matflow.llm.workers import ColumnBatch, map_partitions, iter_text_chunks
from matflow.session import materialize
from matflow.sources.filesystem import ClusterPath

MANIFEST = "manifest"

_SHARD_SCHEMA = (
    "shard int, name string, token_bytes int, n_documents long, n_tokens long"
)
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    documents: DataFrame, folder: str, vocabulary: Vocabulary, end_id: int
) -> DataFrame:
    """Tokenize each document in full, append `end_id`, and write the token ids ordered by `doc_id`.

    Returns the manifest: `shard, name, token_bytes, n_documents, n_tokens, base`. There is roughly one
    shard per shuffle partition, and each task holds only a few megabytes of its shard in memory. `folder`
    must be shared by all executors and must not already contain a manifest.

    Null or empty text is stored as just `end_id`. Rows with a null id are dropped, and rows with duplicate
    ids are all stored, ordered by text. Other columns are ignored. Empty input produces an empty
    manifest.
    """
    spark = documents.sparkSession
    target = ClusterPath(spark, folder)
    if (target / MANIFEST).exists():
        raise ConflictError(f"{folder} already holds token files.")
    vocabulary.encoder().require_id(end_id)

    sorted_texts = (
        select_texts_with_id(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    write_partition = partial(_write_shard, target.qualified(), vocabulary, end_id)
    shards = materialize(
        map_partitions(sorted_texts, write_partition, _SHARD_SCHEMA), "shards"
    )
    # This unpartitioned window runs in a single task, but only over one row per partition.
    base_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.withColumn("base", base_offset).write.parquet(str(target / MANIFEST))
    return spark.read.parquet(str(target / MANIFEST))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as one `doc_id, start, n_tokens, token_ids` row per document.

    `start` is the total number of tokens in all preceding documents. `token_ids` holds little-endian uint32
    values regardless of the stored width. Files on a mounted file system are memory-mapped; other files
    are fetched with range reads.
    """
    source = ClusterPath(spark, folder)
    manifest = spark.read.parquet(str(source / MANIFEST))
    repartitioned = manifest.repartition(max(manifest.count(), 1))
    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    return map_partitions(
        repartitioned, partial(_read_shards, source.qualified()), schema
    )


def _open_folder(uri: str) -> fs.SubTreeFileSystem:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.SubTreeFileSystem(path, fs.LocalFileSystem(use_mmap=True))
    # Hadoop uses the s3a scheme, while Arrow expects s3.
    filesystem, path = fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
    return fs.SubTreeFileSystem(path, filesystem)


def _write_shard(
    uri: str, vocabulary: Vocabulary, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}"
    folder = _open_folder(uri)
    encoder = vocabulary.encoder()
    folder.base_fs.create_dir(folder.base_path)

    n_documents = n_tokens = 0
    with (
        folder.open_output_stream(f"{name}.tokens") as token_file,
        folder.open_output_stream(f"{name}.offsets") as offset_file,
        folder.open_output_stream(f"{name}.docs") as doc_id_file,
    ):
        offset_file.write(np.zeros(1, "<u8").tobytes())
        for chunk in iter_text_chunks(chain([first_batch], batches)):
            token_ids, offsets = encoder.encode(chunk["text"], end_id)
            token_file.write(token_ids.astype(f"<u{token_ids.itemsize}").tobytes())
            offset_file.write((n_tokens + offsets[1:]).astype("<u8").tobytes())
            doc_id_file.write(chunk["doc_id"].to_numpy().astype("<i8").tobytes())
            n_documents, n_tokens = n_documents + len(chunk), n_tokens + len(token_ids)
    yield {
        "shard": [shard_id],
        "name": [name],
        "token_bytes": [encoder.dtype.itemsize],
        "n_documents": [n_documents],
        "n_tokens": [n_tokens],
    }


def _read_shards(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    folder = _open_folder(uri)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        name = shard["name"]
        token_bytes = shard["token_bytes"]
        with (
            folder.open_input_file(f"{name}.tokens") as token_file,
            folder.open_input_file(f"{name}.offsets") as offset_file,
            folder.open_input_file(f"{name}.docs") as doc_id_file,
        ):
            file_sizes = (token_file.size(), offset_file.size(), doc_id_file.size())
            if file_sizes != (
                token_bytes * shard["n_tokens"],
                8 * shard["n_documents"] + 8,
                8 * shard["n_documents"],
            ):
                raise ConflictError(
                    f"The files of {name} do not have the sizes that the manifest states."
                )
            offsets = np.frombuffer(offset_file.read_buffer(), "<i8")
            doc_ids = np.frombuffer(doc_id_file.read_buffer(), "<i8")
            for doc_slice in slice_by_size(np.diff(offsets), _TOKENS_PER_BATCH):
                bounds = offsets[doc_slice.start : doc_slice.stop + 1]
                token_ids = np.frombuffer(
                    token_file.read_buffer(token_bytes * (bounds[-1] - bounds[0])),
                    f"<u{token_bytes}",
                )
                yield {
                    "doc_id": doc_ids[doc_slice],
                    "start": shard["base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "token_ids": to_binary_array(
                        token_ids.astype("<u4"), bounds - bounds[0]
                    ),
                }
