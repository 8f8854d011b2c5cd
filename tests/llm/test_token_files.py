import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as limits
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from matflow.errors import ConflictError
from matflow.llm import queries, token_files
from matflow.llm.tokens import Vocabulary
from tests.llm.texts import documents, generate_text, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x0c\r\x00\x1c\x85 ́ ΣİßÉ😀漢1'.",
    "'s",
    "word",
    "Wörd",
    "µÿª",
    "!",
    "<|endoftext|>",
    "<|endof",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
    ).map("".join),
    min_size=1,
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizers_library_on_full_texts(name):
    vocabulary = Vocabulary.load(name)
    tokenizer = Tokenizer.from_buffer(vocabulary.content)

    @given(TEXTS)
    @limits(max_examples=150, deadline=None)
    def assert_encodings_match(texts):
        ids, offsets = vocabulary.encoder(50).encode(pa.array(texts), end_id=2)
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_encodings_match()


def test_sample_round_trips_in_doc_id_order(spark, small_dir, encode):
    docs = sorted(
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    token_arrays = [np.array([*encode(text), 2], "<u4") for _, text in docs]
    starts = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (row.doc_id, start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(docs, starts, token_arrays)
    ]
    assert (
        sorted(map(tuple, queries.stored_tokens(spark, small_dir).collect()))
        == expected
    )


def test_sharded_edge_case_rows_can_be_memory_mapped(
    spark, settings, tmp_path, vocabulary, encode
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (-5, None),
        (0, ""),
        (1, "b"),
        (1, "b"),
        (1, "c"),
        (7, generate_text(0, 60_000)),
    ]
    rows += [(10**12 + n, generate_text(n, 9)) for n in range(40)]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, "no id"), *rows[::-1]]), "start", "n_tokens", "shard"
    )
    output_dir = tmp_path / "token files"
    shards = (
        token_files.write_token_files(docs_df, str(output_dir), vocabulary, end_id=2)
        .orderBy("shard")
        .collect()
    )

    expected = [[*encode(text), 2] for _, text in rows]
    token_memmaps = [
        np.memmap(output_dir / f"{shard.name}.tokens", "<u2", "r") for shard in shards
    ]
    starts = [
        shard.base + np.memmap(output_dir / f"{shard.name}.offsets", "<u8", "r")[:-1]
        for shard in shards
    ]
    assert len(shards) > 2
    assert np.concatenate(token_memmaps).tolist() == sum(expected, [])
    assert np.concatenate(starts).tolist() == list(
        accumulate(map(len, expected[:-1]), initial=0)
    )

    # Orphaned files from a lost executor are not in the manifest, so the reader ignores them.
    (output_dir / "shard-000000-abandoned.tokens").write_bytes(b"\x01")
    stored_df = token_files.read_token_files(spark, str(output_dir))
    actual = [
        (row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist())
        for row in stored_df.orderBy("start").collect()
    ]
    assert actual == [(doc_id, ids) for (doc_id, _), ids in zip(rows, expected)]

    with pytest.raises(ConflictError):
        token_files.write_token_files(docs_df, str(output_dir), vocabulary, end_id=2)
    (output_dir / f"{shards[-1].name}.docs").write_bytes(b"")
    with pytest.raises(PythonException, match="sizes that the manifest states"):
        stored_df.collect()


def test_rejects_unknown_end_id_and_accepts_empty_input(spark, tmp_path, vocabulary):
    with pytest.raises(ValueError):
        token_files.write_token_files(
            documents(spark, []), str(tmp_path), vocabulary, end_id=70_000
        )
    assert (
        token_files.write_token_files(
            documents(spark, []), str(tmp_path), vocabulary, end_id=2
        ).count()
        == 0
    )
    assert token_files.read_token_files(spark, str(tmp_path)).count() == 0
