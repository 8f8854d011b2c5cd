"""Skew-resistant joins for data in which one key holds a large share of the rows.

Known hot keys include the blank lot, the pseudo-order, the null product of pending orders and a few
best-selling products.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JoinKeys = str | Sequence[str]

# Target number of matches per row in one task of a many-to-many join. The rest go to other tasks.
PARTNERS_PER_TASK = 2_000

# Maximum number of 64-bit words in the `bloom_prefilter` filter, enough for a few million keys.
_BLOOM_FILTER_WORDS = 1 << 19


def _normalize_keys(keys: JoinKeys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: JoinKeys,
    how: str = "left",
    match_null: bool = False,
) -> DataFrame:
    """Equi-join `df`, which may have hot keys, to `lookup_df`, which has few rows per key.

    Adaptive query execution (AQE) broadcasts `lookup_df` if its runtime size allows, and otherwise splits
    skewed partitions across tasks. It only splits them if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning, which rules out a plain join next to an aggregation or
    another join on the same key. A null-safe comparison of temporary copies of the keys gives a partitioning
    that no other operator shares, which keeps the join splittable. The optimizer eliminates the copies in
    a semi join, so use 'inner' instead if another lookup on the same key follows directly.

    Null keys match each other only if `match_null` is set.
    """
    key_names = _normalize_keys(keys)
    left_keys, right_keys = (
        [f"_{side}_{name}" for name in key_names] for side in ("sought", "offered")
    )
    left = df.withColumns(dict(zip(left_keys, map(F.col, key_names))))
    right = (
        lookup_df if match_null else lookup_df.dropna(subset=key_names)
    ).withColumnsRenamed(dict(zip(key_names, right_keys)))
    condition = [
        F.col(left_key).eqNullSafe(F.col(right_key))
        for left_key, right_key in zip(left_keys, right_keys)
    ]
    return left.join(right, condition, how).drop(*left_keys, *right_keys)


def semi_join(
    df: DataFrame, other: DataFrame, keys: JoinKeys, match_null: bool = False
) -> DataFrame:
    """Return the rows of `df` whose key occurs in `other`, preserving duplicates."""
    return lookup_join(
        df,
        other.select(_normalize_keys(keys)).distinct(),
        keys,
        "left_semi",
        match_null,
    )


def anti_join(
    df: DataFrame, other: DataFrame, keys: JoinKeys, match_null: bool = False
) -> DataFrame:
    """Return the rows of `df` whose key does not occur in `other`."""
    return lookup_join(
        df,
        other.select(_normalize_keys(keys)).distinct(),
        keys,
        "left_anti",
        match_null,
    )


def bloom_prefilter(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose key occurs in `other`, plus a few false positives, without shuffling `df`.

    Broadcasts a Bloom filter of bounded size, so that a subsequent exact join shuffles only likely matches.
    """
    key_hash = F.xxhash64(F.col(key).cast(df.schema[key].dataType))
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (40, 46, 52)
    )
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: JoinKeys, partners: int = PARTNERS_PER_TASK
) -> DataFrame:
    """Perform a salted inner join on keys that may be frequent on both sides.

    AQE detects skew from a partition's input size, so it misses a key whose modest input explodes into
    a huge output. The rows of `right` with such a key are salted into buckets of about `partners` rows,
    and each matching row of `left` is replicated to every bucket.
    """
    key_names = _normalize_keys(keys)
    hot_keys = (
        right.groupBy(key_names)
        .agg(F.ceil(F.count("*") / partners).alias("_groups"))
        .where(F.col("_groups") > 1)
    )
    n_buckets = F.coalesce("_groups", F.lit(1))
    salted = lookup_join(right, hot_keys, key_names).withColumn(
        "_salt", F.pmod(F.xxhash64(*right.columns), n_buckets)
    )
    replicated = lookup_join(left, hot_keys, key_names).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    joined = lookup_join(
        replicated.drop("_groups"),
        salted.drop("_groups").hint("merge"),
        [*key_names, "_salt"],
        "inner",
    )
    return joined.drop("_salt")
