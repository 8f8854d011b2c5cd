"""Text quality rules based on tokenizer fertility.

Public vocabularies are trained on natural prose, so tokenization statistics show how closely a text resembles
it. Noise splits into short tokens, broken encodings trigger byte fallback, and spam repeats a few tokens.
Typical values vary by language, so each language gets its own quality bands (accepted ranges).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matflow.llm.arrays import (
    lengths_to_offsets,
    positions_in_rows,
    row_sums,
    offsets_to_row_indices,
    run_offsets,
)
from matflow.llm.tokens import Vocabulary
from matflow.llm.words import EncodedWords, split_lines, split_words
from matflow.llm.workers import ColumnBatch, with_text_columns
from matflow.operators.joins import lookup_join
from matflow.session import materialize

MEASURES = ("chars_per_token", "byte_fallback_share", "token_entropy")
SYMBOLS = "[#*$%&|<>]"
NO_SCRIPT = "NONE"

# Full-text entropy grows with length, so entropy is averaged over windows of about this many tokens instead.
ENTROPY_WINDOW = 128

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_WORD_CACHE_SIZE = 170_000


@dataclass(frozen=True)
class QualityRules:
    """Text quality thresholds. Each band extends at least the given margin from its language's median."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # A fraction of the median, applied in both directions.
    chars_per_token_margin: float = 0.25
    byte_fallback_margin: float = 0.10
    token_entropy_margin: float = 0.065
    # For high-variance languages, the margin widens to this multiple of the distance from median to nearer quartile.
    quartile_distances: float = 6.0
    # Absolute lower bound, which applies even if most texts in a language are spam.
    min_token_entropy: float = 0.5


def evaluate_quality(
    documents: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules = QualityRules(),
    language: str | None = "lang",
    bands: DataFrame | None = None,
) -> DataFrame:
    """Evaluate whether the text in each row of `documents` is suitable for training.

    Returns `doc_id`, the columns from `compute_text_metrics`, and:

    - `base_failed`: whether the text has too few words, or too many words in repeated n-grams;
    - `outside`: comma-separated names of the metrics that fall outside their bands;
    - `kept`: whether the text passes both checks.

    By default, `bands` are fitted on all of `documents` with `fit_quality_bands`. If a text's group has no
    bands, only the base rules apply. Null or empty texts have zero counts and fail the base rules. Duplicate
    rows and null ids are evaluated normally, other columns are ignored, and empty input returns no rows.
    """
    metrics = compute_text_metrics(documents, vocabularies, language)
    if bands is None:
        metrics = materialize(metrics, "fertility")
        bands = fit_quality_bands(metrics, rules)
    band_checks = [
        F.when(~F.col(name).between(F.col(f"min_{name}"), F.col(f"max_{name}")), name)
        for name in MEASURES
    ]
    failed_metrics = F.array_compact(F.array(*band_checks))
    return lookup_join(metrics, bands, "band_group").select(
        "doc_id",
        *_COUNT_COLUMNS,
        _fails_base_rules(rules).alias("base_failed"),
        (~_fails_base_rules(rules) & (F.size(failed_metrics) == 0)).alias("kept"),
        "band_group",
        *MEASURES,
        F.array_join(failed_metrics, ",").alias("outside"),
    )


def compute_text_metrics(
    documents: DataFrame,
    vocabularies: Sequence[Vocabulary],
    language: str | None = "lang",
) -> DataFrame:
    """Compute word counts and tokenization metrics over each document's full text. Returns `doc_id` and:

    - `n_words`, `word_chars` and `n_symbols`: counts of words, their code points, and those matching `SYMBOLS`;
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: the number of words in a trigram that occurs more than once;
    - `chars_per_token`, `byte_fallback_share` and `token_entropy`, pooled across the vocabularies. Entropy
      is 1 if no token repeats within a window, and 0 if all tokens are identical;
    - `band_group`: the `language` column or, if null, the most common script among the words' first letters.
    """
    if not vocabularies:
        raise ValueError("Fertility needs at least one vocabulary.")
    fields = [
        *(f"{name} long" for name in _COUNT_COLUMNS),
        *(f"{name} double" for name in MEASURES),
        "script string",
    ]
    with_language = documents.select(
        "doc_id",
        "text",
        (F.col(language) if language else F.lit(None)).alias("language"),
    )
    metrics = with_text_columns(
        with_language,
        partial(_compute_batch_metrics, tuple(vocabularies)),
        ", ".join(fields),
    )
    band_group = F.coalesce(F.col("language").cast("string"), F.col("script"))
    return metrics.select(
        "doc_id", *_COUNT_COLUMNS, *MEASURES, band_group.alias("band_group")
    )


def fit_quality_bands(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit `min_` and `max_` bounds for each metric per `band_group`, using all texts that pass the base rules.

    Quartiles are computed from a histogram of the values rounded to three decimals. This makes them
    deterministic and reduces each group to a few thousand rows before the shuffle.
    """
    unpivoted = metrics.where(~_fails_base_rules(rules)).unpivot(
        "band_group", list(MEASURES), "measure", "value"
    )
    histogram = unpivoted.groupBy(
        "band_group", "measure", F.round("value", 3).alias("value")
    ).count()
    window = Window.partitionBy("band_group", "measure")
    cdf = histogram.withColumn(
        "share",
        F.sum("count").over(window.orderBy("value")) / F.sum("count").over(window),
    )

    def quantile(metric: str, probability: float) -> Column:
        return F.min(
            F.when(
                (F.col("measure") == metric) & (F.col("share") >= probability),
                F.col("value"),
            )
        )

    def compute_margin(metric: str, min_margin: Column | float) -> Column:
        q1, median, q3 = (
            quantile(metric, probability) for probability in (0.25, 0.5, 0.75)
        )
        return F.greatest(
            F.lit(min_margin),
            rules.quartile_distances * F.least(median - q1, q3 - median),
        )

    median_length, median_fallback, median_entropy = (
        quantile(metric, 0.5) for metric in MEASURES
    )
    length_margin = compute_margin(
        "chars_per_token", rules.chars_per_token_margin * median_length
    )
    min_entropy = median_entropy - compute_margin(
        "token_entropy", rules.token_entropy_margin
    )
    return cdf.groupBy("band_group").agg(
        (median_length - length_margin).alias("min_chars_per_token"),
        (median_length + length_margin).alias("max_chars_per_token"),
        F.lit(0.0).alias("min_byte_fallback_share"),
        (
            median_fallback
            + compute_margin("byte_fallback_share", rules.byte_fallback_margin)
        ).alias("max_byte_fallback_share"),
        F.greatest(min_entropy, F.lit(rules.min_token_entropy)).alias(
            "min_token_entropy"
        ),
        F.lit(1.0).alias("max_token_entropy"),
    )


def _fails_base_rules(rules: QualityRules) -> Column:
    n_words = F.col("n_words")
    return (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )


def _compute_batch_metrics(
    vocabularies: Sequence[Vocabulary], texts: pa.StringArray
) -> ColumnBatch:
    words = split_words(texts)

    def sum_per_text(distinct_word_values: pa.Array) -> np.ndarray:
        return row_sums(distinct_word_values.to_numpy()[words.codes], words.offsets)

    n_tokens = n_fallback = entropy_sum = 0
    for vocabulary in vocabularies:
        encoder = vocabulary.encoder(_WORD_CACHE_SIZE)
        token_ids, offsets = encoder.encode_words(words)
        n_tokens += np.diff(offsets)
        n_fallback += row_sums(encoder.is_fallback[token_ids], offsets)
        entropy_sum += _window_entropy(token_ids, offsets)

    word_chars = sum_per_text(pc.utf8_length(words.distinct))
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": sum_per_text(pc.count_substring_regex(words.distinct, SYMBOLS)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "chars_per_token": len(vocabularies) * word_chars / np.maximum(n_tokens, 1),
        "byte_fallback_share": n_fallback / np.maximum(n_tokens, 1),
        "token_entropy": entropy_sum / len(vocabularies),
        "script": _detect_dominant_script(words),
    }


def _window_entropy(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Split each text into evenly sized windows and return their mean entropy, normalized by the maximum possible."""
    lengths = np.diff(offsets)
    n_windows = np.maximum(np.rint(lengths / ENTROPY_WINDOW), 1).astype(np.int64)
    window_offsets = lengths_to_offsets(n_windows)
    window_sizes = (
        np.repeat(lengths, n_windows) + positions_in_rows(window_offsets)
    ) // np.repeat(n_windows, n_windows)

    keys = np.sort(
        offsets_to_row_indices(lengths_to_offsets(window_sizes)) << 32 | token_ids
    )
    run_boundaries = run_offsets(keys)
    token_counts = np.diff(run_boundaries)
    redundant_bits = np.bincount(
        keys[run_boundaries[:-1]] >> 32,
        token_counts * np.log2(token_counts),
        len(window_sizes),
    )
    max_bits = window_sizes * np.log2(np.maximum(window_sizes, 1))
    return (
        row_sums((max_bits - redundant_bits) / np.maximum(max_bits, 1), window_offsets)
        / n_windows
    )


def _count_duplicate_lines(texts: pa.StringArray) -> np.ndarray:
    lines = split_lines(texts)
    lines = lines.where(pc.not_equal(pc.ascii_trim_whitespace(lines.distinct), ""))
    distinct_keys = np.unique(offsets_to_row_indices(lines.offsets) << 32 | lines.codes)
    return lines.counts - np.bincount(distinct_keys >> 32, minlength=len(texts))


def _count_repeated_ngram_words(words: EncodedWords, ngram_size: int = 3) -> np.ndarray:
    text_indices = offsets_to_row_indices(words.offsets)
    starts = np.flatnonzero(
        text_indices[: 1 - ngram_size] == text_indices[ngram_size - 1 :]
    )
    ngram_ids = text_indices[starts]
    for offset in range(ngram_size):
        prefix_keys = pa.array(ngram_ids << 32 | words.codes[starts + offset])
        ngram_ids = prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    in_repeated_ngram = np.zeros(len(text_indices), bool)
    in_repeated_ngram[repeated_starts[:, None] + np.arange(ngram_size)] = True
    return row_sums(in_repeated_ngram, words.offsets)


def _detect_dominant_script(words: EncodedWords) -> np.ndarray:
    first_chars = pc.utf8_slice_codeunits(words.distinct, 0, 1).dictionary_encode()
    # The Unicode name of a letter starts with its script, as in CYRILLIC SMALL LETTER A.
    script_names = [
        unicodedata.name(char, NO_SCRIPT).split()[0] if char.isalpha() else NO_SCRIPT
        for char in first_chars.dictionary.to_pylist()
    ]
    scripts, script_indices = np.unique([*script_names, NO_SCRIPT], return_inverse=True)
    flat_indices = (
        offsets_to_row_indices(words.offsets) * len(scripts)
        + script_indices[first_chars.indices.to_numpy()][words.codes]
    )
    script_counts = np.bincount(
        flat_indices, minlength=len(words.counts) * len(scripts)
    ).reshape(-1, len(scripts))
    script_counts[:, script_indices[-1]] = 0
    return np.where(
        script_counts.any(axis=1), scripts[script_counts.argmax(axis=1)], NO_SCRIPT
    )
