"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matflow.operators.ranking import top_n_per_group

# Broadcast up to this many ids (a few hundred megabytes in memory) to avoid shuffling the texts.
MAX_BROADCAST_IDS = 4_000_000

TILE_COLUMNS = ("low_part", "high_part")

_TEXTS_PER_STRIPE = 50


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and the sanitized `text`, dropping rows with a null id."""
    return documents.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    ).dropna(subset="doc_id")


def join_on_doc_id(
    documents: DataFrame, lookup: DataFrame, n_ids: int, how: str = "inner"
) -> DataFrame:
    """Join on `doc_id` to a narrow table holding `n_ids` values in total, using a hash join to avoid sorting texts."""
    return documents.join(
        lookup.hint("broadcast" if n_ids <= MAX_BROADCAST_IDS else "shuffle_hash"),
        "doc_id",
        how,
    )


def replicate_to_tiles(
    rows: DataFrame, part: Column, n_paired_parts: Column
) -> DataFrame:
    """Distribute the self-join of a skewed group across tasks, with one tile per pair of its parts.

    Each row belongs to `part` and is replicated once for every part number below `n_paired_parts`. Tiles are
    keyed by `TILE_COLUMNS`.
    """
    own_part = F.col("part")
    other_part = F.col("other_part")
    replicated = rows.select(
        "*",
        part.alias("part"),
        F.explode(F.sequence(F.lit(0), n_paired_parts - 1)).alias("other_part"),
    )
    return replicated.withColumns(
        dict(
            zip(
                TILE_COLUMNS,
                (F.least(own_part, other_part), F.greatest(own_part, other_part)),
            )
        )
    ).drop("other_part")


def collect_training_sample(
    documents: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> pa.Table:
    """Collect a bounded, stratified `label, text` sample of the documents listed in `labels` (`doc_id, label`).

    Each label gets an equal quota of `max_texts` and `max_bytes`; its last text may exceed the byte quota.
    Texts are deduplicated, never truncated, and sampled by hash, so the result does not depend on row order
    or partitioning. Null labels and empty texts are excluded.
    """
    # Deduplicate the labels so that duplicate rows do not fan out in the join.
    labels = labels.select("doc_id", "label").dropna().distinct()
    n_labels = max(labels.select("label").distinct().count(), 1)
    if n_labels > max_texts:
        raise ValueError(
            f"A sample of {max_texts} texts cannot cover {n_labels} labels."
        )

    texts = select_texts_with_id(documents).withColumn("draw", F.xxhash64("text"))
    sizes = texts.select("doc_id", "draw", F.octet_length("text").alias("size"))
    deduplicated = (
        sizes.join(labels, "doc_id")
        .groupBy("label", "draw", "size")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    # Spark pushes a top-N limit below the shuffle only for small N, so prefilter each label in hash stripes.
    texts_per_label = max_texts // n_labels
    text_hash = F.col("draw")
    stripe = F.pmod(text_hash, F.lit(1 + texts_per_label // _TEXTS_PER_STRIPE))
    striped = deduplicated.where(F.col("size") > 0).withColumn("stripe", stripe)
    candidates = top_n_per_group(
        striped, ["label", "stripe"], [text_hash], 2 * _TEXTS_PER_STRIPE
    )
    ranked = top_n_per_group(candidates, ["label"], [text_hash], texts_per_label)
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("label").orderBy("rank")
    ) - F.col("size")
    selected = ranked.withColumn("fits", preceding_bytes < max_bytes / n_labels).where(
        "fits"
    )
    sample = texts.join(
        F.broadcast(selected.select("doc_id", "draw", "label")), ["doc_id", "draw"]
    )
    table = sample.select("label", "draw", "text").distinct().toArrow()
    return table.sort_by([("draw", "ascending"), ("label", "ascending")]).select(
        ["label", "text"]
    )
