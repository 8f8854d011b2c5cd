"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function `(spark, docs, sf_dir) -> DataFrame` that processes the previous stage's full output.
All stages except the last preserve their input columns. Null or empty text is filtered out by the first stage
and tolerated by the others, rows with a null `doc_id` are dropped no later than the third stage, and empty
input produces empty output. See the operators in `matflow.llm` for details.

    spark-submit corpus_pipeline.py --data FOLDER --target FOLDER --run-id ID
"""

from __future__ import annotations

import argparse
from itertools import dropwhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matflow.llm import jaccard, language, lines, mixing, packing
from matflow.llm.queries import TRAINING_VOCABULARY
from matflow.llm.tokens import Vocabulary
from matflow.session import build_session, materialize, cleanup_scratch
from matflow.sources.table_folder import TableFolder


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and the full row as a `row` struct, avoiding name collisions with operator columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _unwrap_rows(wrapped_df: DataFrame, **overrides: Column) -> DataFrame:
    column_names = wrapped_df.schema["row"].dataType.names
    return wrapped_df.select(
        [overrides.get(name, F.col("row")[name]).alias(name) for name in column_names]
    )


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, and fill null `lang` values with the prediction."""
    predictions_df = language.identify_languages(
        _wrap_rows(docs), language.fit_language_model(docs)
    )
    return _unwrap_rows(
        predictions_df.where(~F.col("rejected")),
        lang=F.coalesce("row.lang", "lang_pred"),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines shared by three or more documents in only one of them, and drop documents that become blank."""
    deduplicated_df = lines.apply_bitmaps(
        _wrap_rows(docs), lines.build_keep_bitmaps(docs)
    )
    filtered_df = deduplicated_df.where(
        (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    )
    return _unwrap_rows(
        filtered_df, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster, linking pairs whose five-word shingles have Jaccard similarity >= 0.8."""
    return jaccard.deduplicate_by_group(
        docs, jaccard.cluster_by_jaccard(docs, width=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources weighted by the square root of their size, dropping documents beyond each source's share."""
    return mixing.sort_by_mixture_position(docs, mixing.mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mixture and pack each contiguous range into 4,096-token sequences, one row per document chunk."""
    return packing.pack_documents(
        docs, Vocabulary.load(TRAINING_VOCABULARY), end_id=1, keep_order=True
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared scratch space."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def publish(
    spark: SparkSession, sf_dir: str, target: TableFolder, run_id: str
) -> list[str]:
    """Run the pipeline, publish each stage's output to `target` under its name, and return the executed stages.

    Each output is committed together with `run_id`, so reusing an id resumes after the last completed stage,
    while a new id restarts from the first.
    """
    stage_names = [name for name, _ in STAGES]
    pending_stages = list(
        dropwhile(lambda name: target.notes().get(name) == run_id, stage_names)
    )
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        if name in pending_stages:
            with target.update() as transaction:
                transaction.replace(name, stage(spark, docs, sf_dir))
                transaction.note(name, run_id)
        docs = target.read(name)
    return pending_stages


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="folder that holds documents.parquet",
    )
    parser.add_argument(
        "--target",
        required=True,
        metavar="FOLDER",
        help="folder to publish each stage's table in",
    )
    parser.add_argument(
        "--run-id",
        required=True,
        metavar="ID",
        help="the same id skips finished stages",
    )
    options = parser.parse_args()
    spark = build_session("matflow-corpus")
    try:
        target = TableFolder(spark, options.target)
        publish(spark, options.data, target, options.run_id)
        for name, _ in STAGES:
            print(
                f"{name}: {target.read(name).count()} rows in", *target.locations(name)
            )
    finally:
        cleanup_scratch(spark)
        spark.stop()


if __name__ == "__main__":
    main()
