"""Corpus operators with their production settings, each exposed as `query(spark, data_dir)`.

`data_dir` contains the Parquet tables `documents`, `labels`, `embeddings` and `conversations`. For operators
that produce text or token ids, the query returns their size and checksum so that runs are easy to compare.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matflow.llm import (
    chat,
    embeddings,
    fertility,
    jaccard,
    language,
    lines,
    mixing,
    packing,
    token_files,
    toxicity,
)
from matflow.llm.corpus import sanitized_text
from matflow.llm.tokens import Vocabulary
from matflow.session import new_scratch_path

TRAINING_VOCABULARY = "word_bpe_49k.json"
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")


def load_reference_sql(name: str) -> str:
    """Load `<name>.sql`, an independent DuckDB reference implementation of a query."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and tokenizer fertility, and whether they are typical of its language."""
    vocabularies = [Vocabulary.load(name) for name in FERTILITY_VOCABULARIES]
    return fertility.evaluate_quality(
        _table(spark, data_dir, "documents"), vocabularies
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity of four-word shingles, with a threshold of 0.85."""
    return jaccard.cluster_by_jaccard(
        _table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and the loss-masked training text parsed back from the output."""
    formatted = chat.format_conversations(turns)
    parsed = F.struct(
        chat.parse_turns(F.col("formatted")).alias("turns"),
        chat.extract_masked_text(F.col("formatted"), F.col("loss_mask")).alias(
            "trained"
        ),
    )
    turn_strings = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return formatted.select("*", F.inline(F.array(parsed))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turn_strings, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_escaped",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files in scratch space, then read back each document's offset and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    documents = _table(spark, data_dir, "documents")
    token_files.write_token_files(
        documents, output_dir, Vocabulary.load(TRAINING_VOCABULARY), end_id=2
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mixture that weights sources by the square root of their size."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% `held_out` split."""
    documents = _table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = toxicity.fit_toxicity_model(
        documents, _table(spark, data_dir, "labels").where(~held_out)
    )
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "worst_word"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and return each piece's position and checksum."""
    documents = _table(spark, data_dir, "documents")
    pieces = packing.pack_documents(
        documents, Vocabulary.load(TRAINING_VOCABULARY), end_id=1
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and cluster, matching within a label at a cosine similarity threshold of 0.93."""
    return embeddings.cluster_embeddings(
        _table(spark, data_dir, "embeddings"), threshold=0.93
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    documents = _table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = language.identify_languages(
        documents, language.fit_language_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a hash of the remaining text."""
    documents = _table(spark, data_dir, "documents")
    deduplicated = lines.apply_bitmaps(documents, lines.build_keep_bitmaps(documents))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(sanitized_text(), 256).alias("kept_sha256"),
    )
