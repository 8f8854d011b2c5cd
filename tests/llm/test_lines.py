import random

from pyspark.sql import functions as F

from matflow.llm import lines, queries
from tests.llm.texts import (
    assert_matches_sql,
    collect_by_id,
    documents,
    with_conflicting_columns,
)

BOILERPLATE_LINE = "Exactly twenty chars"


def test_sample_data_matches_reference_sql(spark, medium_dir):
    df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    assert_matches_sql(
        queries.deduplicated_lines(spark, medium_dir),
        "deduplicated_lines",
        documents=df,
    )


def test_deduplicates_lines_across_partitions_and_arrow_batches(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "41",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        }
    )
    rng = random.Random(0)
    texts = [
        "\n".join(
            f"{BOILERPLATE_LINE} {max(rng.randrange(-90, 180), 0)}" for _ in range(7)
        )
        for _ in range(100)
    ]
    df = documents(spark, enumerate(texts))
    deduplicated_df = lines.apply_bitmaps(df, lines.build_keep_bitmaps(df))
    assert_matches_sql(
        deduplicated_df.withColumn("kept_sha256", F.sha2("text", 256)),
        "deduplicated_lines",
        documents=df,
    )


def test_handles_edge_case_rows(spark):
    short_line = "é" * 19
    accented_line = "É is not lower-cased here"
    rare_line = "found in only two documents"
    rows = [
        (
            1,
            f"{short_line}\n\t{BOILERPLATE_LINE.upper()} \r\n\n{accented_line}\n{rare_line}\n{rare_line}",
        ),
        (2, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
        (3, f"{short_line}\n{accented_line}\n{rare_line}"),
        (3, f"{short_line}\n{accented_line}\n{rare_line}"),
        (4, None),
        (5, ""),
        (6, f"a\n{BOILERPLATE_LINE}\n" * 50_000),
        (7, f"{BOILERPLATE_LINE}\nfirst text"),
        (7, f"second text\n{BOILERPLATE_LINE}"),
        (
            9,
            f"{BOILERPLATE_LINE}\n{short_line}\n{accented_line.lower()}\n{BOILERPLATE_LINE}",
        ),
        (None, BOILERPLATE_LINE),
    ]
    df = with_conflicting_columns(
        documents(spark, rows), "n_lines", "keep", "text_hash", "position"
    )
    bitmaps_df = lines.build_keep_bitmaps(df)
    keep_runs = {row.doc_id: row.keep for row in bitmaps_df.collect()}
    assert (keep_runs[1], keep_runs[2], keep_runs[4], keep_runs[9]) == (
        [(0, 1), (2, 4)],
        [],
        [(0, 1)],
        [(0, 4)],
    )

    result_df = lines.apply_bitmaps(df, bitmaps_df).select(
        "doc_id", "text", "n_lines", "n_dropped"
    )
    assert list(map(tuple, result_df.orderBy("doc_id", "text").collect())) == [
        (None, BOILERPLATE_LINE, 1, 0),
        (1, f"{short_line}\n\n{accented_line}\n{rare_line}\n{rare_line}", 6, 1),
        (2, "", 2, 2),
        (*rows[2], 3, 0),
        (*rows[3], 3, 0),
        (4, None, 1, 0),
        (5, "", 1, 0),
        (6, "a\n" * 50_000, 100_001, 50_000),
        (7, "first text", 2, 1),
        (7, "second text", 2, 1),
        (*rows[9], 4, 0),
    ]
    assert lines.build_keep_bitmaps(documents(spark, [])).count() == 0


def test_can_keep_duplicate_line_in_smallest_doc_id(spark):
    bitmaps_df = lines.build_keep_bitmaps(
        documents(spark, [(1, "a\nb"), (2, "b\nc")]), 1, 2, keeper="smallest"
    )
    assert {doc_id: row.keep for doc_id, row in collect_by_id(bitmaps_df).items()} == {
        1: [(0, 2)],
        2: [(1, 1)],
    }
