from collections import Counter

from pyspark.sql import functions as F

from matflow.llm.corpus import collect_training_sample


def make_labeled_texts(spark, n_rows, doc_id_col):
    df = spark.range(n_rows).select(doc_id_col.alias("doc_id"))
    return df.withColumns(
        {
            "text": F.format_string("text %05d", "doc_id"),
            "label": F.col("doc_id") % 10 == 0,
        }
    )


def test_sample_is_class_balanced_and_independent_of_partitioning(spark):
    df = make_labeled_texts(spark, 5_000, F.col("id"))
    sample = collect_training_sample(df, df, max_texts=400, max_bytes=3_000)
    assert Counter(sample["label"].to_pylist()) == {True: 150, False: 150}
    assert sample == collect_training_sample(
        df.repartition(5), df.coalesce(1), max_texts=400, max_bytes=3_000
    )


def test_heavily_duplicated_row_is_sampled_once(spark):
    # Without deduplication, joining the texts to their labels would produce 90 billion rows.
    df = make_labeled_texts(spark, 300_000, F.least("id", F.lit(3)))
    sample = collect_training_sample(df, df, max_texts=100, max_bytes=1_000)
    assert sorted(sample["text"].to_pylist()) == [f"text {n:05d}" for n in range(4)]
