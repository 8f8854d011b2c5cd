"""Toxicity scoring that detects insults even when they are obfuscated with spaces or inserted characters.

A string-kernel support vector machine (`string_kernel`) is trained on labelled sentences. Each sentence is
represented in training by its highest-scoring window, as in Andrews et al.,
"Support Vector Machines for Multiple-Instance Learning" (2002). This keeps one insult from being diluted in
a long text. There is no blocklist; insults are learned entirely from the labels.

A window is a word, or any run of adjacent words with up to `_MAX_WORD_LENGTH` letters, with spaces removed.
An insult is therefore detected however it is split, and phrases made of harmless words can be learned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matflow.llm.arrays import (
    lengths_to_offsets,
    ranges,
    reduce_rows,
    row_argmax,
    offsets_to_row_indices,
    run_offsets,
    to_list_array,
)
from matflow.llm.corpus import collect_training_sample
from matflow.llm.model_files import load_arrays, save_arrays
from matflow.llm.string_kernel import (
    KernelMachine,
    SubsequenceKernel,
    WordWindows,
    fit_kernel_machine,
    concat_word_spans,
)
from matflow.llm.words import (
    EncodedWords,
    extend_hashes,
    normalize_to_letters,
    spell,
    split_words,
)
from matflow.llm.workers import ColumnBatch, with_text_columns

# Number of highest window margins used, together with the text length, to calibrate a text's score.
N_TOP_WINDOWS = 3

_SENTENCE_END = r"[.!?]+\s|\n"
_MAX_WORD_LENGTH = 32
_TRAINING_ROUNDS = 3
_SVM_COST = 10.0
_MAX_NEW_NEGATIVES = 3_000

# Sample weights of augmented examples, relative to the original: insults with an inserted character, and
# toxic texts reduced to their top window.
_OBFUSCATION_WEIGHT = 0.3
_SINGLE_WORD_WEIGHT = 0.04

# A sentence in a toxic text is initially labelled toxic if it has a character n-gram above this odds ratio.
_INDICATIVE_ODDS_RATIO = 8.0
_INDICATIVE_NGRAM_LENGTHS = range(4, 9)
_PRIOR_COUNT = 8.0


@dataclass(frozen=True)
class ToxicityModel:
    machine: KernelMachine
    # Logistic regression weights for the top margins, the log word count and the intercept.
    calibration: np.ndarray

    def judge(self, texts: pa.StringArray) -> ColumnBatch:
        words = _normalize_words(texts)
        features, top_windows = _calibration_features(words, self.machine)
        score = np.where(words.counts > 0, _sigmoid(features @ self.calibration), 0.0)
        worst_word = pc.if_else(score >= 0.5, top_windows, None)
        return {
            "score": score,
            "predicted": (score >= 0.5).astype(np.int32),
            "worst_word": worst_word,
        }

    def save(self, spark: SparkSession, path: str) -> None:
        save_arrays(
            spark,
            path,
            "toxicity",
            **vars(self.machine.kernel),
            landmarks=self.machine.landmarks.to_pylist(),
            coefficients=self.machine.coefficients,
            bias=self.machine.bias,
            calibration=self.calibration,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        saved = load_arrays(spark, path, "toxicity")
        kernel = SubsequenceKernel(
            tuple(saved["lengths"].tolist()),
            saved["max_gap"].item(),
            saved["decay"].item(),
        )
        landmarks = pa.array(saved["landmarks"].tolist(), pa.string())
        return cls(
            KernelMachine(
                kernel, landmarks, saved["coefficients"], saved["bias"].item()
            ),
            saved["calibration"],
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_texts: int = 8_000,
    max_bytes: int = 16_000_000,
    n_landmarks: int = 768,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Fit a toxicity model. `labels` has columns `doc_id` and `toxic` (1 or 0); null labels are skipped.

    Documents may be single sentences. In longer documents, a clean label applies to every sentence, and a
    toxic label to the sentences with words that are typical of toxic texts. The model is fitted on a
    class-balanced sample of about `max_bytes` and at most `max_texts` whole texts. If either class is missing
    from the sample, the model predicts every text as clean.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).alias("label")
    )
    sample = collect_training_sample(documents, binary_labels, max_texts, max_bytes)
    return _fit_model(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), n_landmarks, kernel
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full `text` of every row in `documents`, adding or replacing these columns:

    - `score`: from 0 to 1, where higher means more likely to be toxic;
    - `predicted`: 1 if the score is at least 0.5, else 0;
    - `worst_word`: for a toxic text, its highest-scoring window in normalized form.

    A text that is null, empty or without letters scores 0. The score depends only on the text, so duplicate
    rows get the same result. Empty input gives empty output.
    """
    return with_text_columns(
        documents, model.judge, "score double, predicted int, worst_word string"
    )


def _normalize_words(texts: pa.StringArray) -> EncodedWords:
    """Split texts into the normalized, letters-only words that the model takes as input."""
    words = _split_long_words(
        _join_single_letters(normalize_to_letters(split_words(texts)))
    )
    deduplicated = words.distinct.dictionary_encode()
    return EncodedWords(
        deduplicated.dictionary,
        deduplicated.indices.to_numpy()[words.codes],
        words.offsets,
    )


def _split_long_words(words: EncodedWords) -> EncodedWords:
    """Split words longer than `_MAX_WORD_LENGTH` into chunks of that length with 50% overlap."""
    lengths = pc.utf8_length(words.distinct).to_numpy()
    stride = _MAX_WORD_LENGTH // 2
    n_extra_chunks = np.maximum((lengths - 1) // stride - 1, 0)
    extra_chunks = [
        word[start : start + _MAX_WORD_LENGTH]
        for word in words.distinct.filter(n_extra_chunks > 0).to_pylist()
        for start in range(stride, len(word) - stride, stride)
    ]
    if not extra_chunks:
        return words
    chunk_offsets = lengths_to_offsets(n_extra_chunks[words.codes] + 1)
    codes = ranges(
        len(lengths) - 1 + lengths_to_offsets(n_extra_chunks)[words.codes],
        np.diff(chunk_offsets),
    )
    codes[chunk_offsets[:-1]] = words.codes
    first_chunks = pc.utf8_slice_codeunits(words.distinct, 0, _MAX_WORD_LENGTH)
    return EncodedWords(
        pa.concat_arrays([first_chunks, pa.array(extra_chunks, first_chunks.type)]),
        codes,
        chunk_offsets[words.offsets],
    )


def _join_single_letters(words: EncodedWords) -> EncodedWords:
    """Merge each run of four or more single-letter words into one word."""
    letter_indices = np.flatnonzero(
        (pc.utf8_length(words.distinct).to_numpy() == 1)[words.codes]
    )
    run_lengths = np.diff(
        run_offsets(
            letter_indices - np.arange(len(letter_indices)),
            np.searchsorted(words.offsets, letter_indices, "right"),
        )
    )
    merge_indices = letter_indices[np.repeat(run_lengths >= 4, run_lengths)]
    merge_offsets = lengths_to_offsets(run_lengths[run_lengths >= 4])
    joined = pc.binary_join(
        to_list_array(words.distinct.take(words.codes[merge_indices]), merge_offsets),
        "",
    )

    codes = words.codes.copy()
    keep_mask = np.ones(len(words.codes), bool)
    run_starts = merge_indices[merge_offsets[:-1]]
    codes[run_starts] = len(words.distinct) + np.arange(len(joined))
    keep_mask[np.setdiff1d(merge_indices, run_starts)] = False
    return EncodedWords(
        pa.concat_arrays([words.distinct, joined]),
        codes[keep_mask],
        lengths_to_offsets(keep_mask)[words.offsets],
    )


def _calibration_features(
    words: EncodedWords, machine: KernelMachine
) -> tuple[np.ndarray, pa.StringArray]:
    """Return each text's calibration features and highest-scoring window. The selected windows do not overlap."""
    has_words = words.counts > 0
    word_margins = machine.margins(words.distinct)[words.codes]
    margins, n_words = machine.windows(words, word_margins, _MAX_WORD_LENGTH)
    top_margins = np.zeros((len(has_words), N_TOP_WINDOWS))
    top_spans = np.zeros((2, len(has_words)), np.int64)
    for rank in range(N_TOP_WINDOWS):
        starts = row_argmax(margins, words.offsets)
        top_margins[has_words, rank] = np.clip(margins[starts], -1, 1)
        if rank == 0:
            top_spans[:, has_words] = starts, n_words[starts]
        covered = ranges(starts, n_words[starts])
        margins[covered], n_words[covered] = -np.inf, 1
        for lookback in range(1, _MAX_WORD_LENGTH):
            earlier_starts = starts[starts >= lookback] - lookback
            overlapping = earlier_starts[n_words[earlier_starts] > lookback]
            margins[overlapping], n_words[overlapping] = word_margins[overlapping], 1
    return np.column_stack(
        [top_margins, np.log1p(words.counts) / 10, np.ones(len(has_words))]
    ), concat_word_spans(words, *top_spans)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_model(
    texts: pa.StringArray,
    is_toxic: np.ndarray,
    n_landmarks: int,
    kernel: SubsequenceKernel,
) -> ToxicityModel:
    sentence_lists = pc.split_pattern_regex(texts, _SENTENCE_END)
    sentences = _normalize_words(sentence_lists.flatten())
    first_sentence = lengths_to_offsets(pc.list_value_length(sentence_lists).to_numpy())
    words = sentences._replace(offsets=sentences.offsets[first_sentence])
    has_words = words.counts > 0
    if len(set(is_toxic[has_words])) < 2:
        empty_machine = KernelMachine(
            kernel, pa.array([], pa.string()), np.zeros(0), -1.0
        )
        return ToxicityModel(
            empty_machine, np.array([*[0.0] * (N_TOP_WINDOWS + 1), -10.0])
        )

    first_sentence = lengths_to_offsets(sentences.counts > 0)[first_sentence]
    sentences = sentences._replace(offsets=np.unique(sentences.offsets))
    in_toxic_text = is_toxic[offsets_to_row_indices(first_sentence)]
    clean_freqs = _document_frequencies(words, ~is_toxic)
    margins = _max_ngram_log_odds(
        words.distinct, _document_frequencies(words, is_toxic), clean_freqs
    ) - np.log(_INDICATIVE_ODDS_RATIO)
    windows = _initial_candidate_windows(
        sentences, words.offsets, is_toxic, margins[words.codes]
    )

    top_clean_codes = np.argsort(-clean_freqs, kind="stable")[
        : min(_MAX_NEW_NEGATIVES // 3, np.count_nonzero(clean_freqs))
    ]
    negative_weights = dict(
        zip(
            words.distinct.take(top_clean_codes).to_pylist(),
            clean_freqs[top_clean_codes],
        )
    )
    for rounds_left in reversed(range(_TRAINING_ROUNDS)):
        starts = row_argmax(windows.margins, sentences.offsets)
        margins = windows.margins[starts]
        top_windows = concat_word_spans(
            words, starts, windows.n_words[starts]
        ).dictionary_encode()
        window_codes = top_windows.indices.to_numpy()
        distinct = top_windows.dictionary
        # A toxic text has at least one toxic sentence.
        is_positive = margins > 0
        is_positive[row_argmax(margins, first_sentence)] = True
        insult_codes, n_sentences = np.unique(
            window_codes[in_toxic_text & is_positive], return_counts=True
        )

        negatives, first_indices, n_clean = np.unique(
            window_codes[~in_toxic_text], return_index=True, return_counts=True
        )
        hardest_first = np.argsort(
            -margins[~in_toxic_text][first_indices], kind="stable"
        )
        negatives = distinct.take(negatives[hardest_first])
        word_freqs = (
            pa.array(clean_freqs)
            .take(pc.index_in(negatives, words.distinct))
            .fill_null(0)
            .to_numpy()
        )
        negative_weights.update(
            zip(
                negatives[:_MAX_NEW_NEGATIVES].to_pylist(),
                np.where(word_freqs, word_freqs, n_clean[hardest_first]),
            )
        )
        positives, positive_weights = _augment_with_obfuscations(
            distinct.take(insult_codes), n_sentences
        )
        top_positives = positives.take(
            np.argsort(-positive_weights, kind="stable")[: -(-2 * n_landmarks // 3)]
        )
        machine = fit_kernel_machine(
            kernel,
            landmarks=pa.concat_arrays(
                [top_positives, negatives[: n_landmarks - len(top_positives)]]
            ),
            words=pa.concat_arrays(
                [positives, pa.array(list(negative_weights), positives.type)]
            ),
            signs=np.repeat([1, -1], [len(positives), len(negative_weights)]),
            costs=_SVM_COST
            * np.concatenate([positive_weights, list(negative_weights.values())]),
        )
        if rounds_left:
            windows = machine.windows(
                sentences,
                machine.margins(words.distinct)[words.codes],
                _MAX_WORD_LENGTH,
            )
    return ToxicityModel(
        machine,
        _fit_calibration(
            _calibration_features(words, machine)[0][has_words], is_toxic[has_words]
        ),
    )


def _initial_candidate_windows(
    sentences: EncodedWords,
    text_offsets: np.ndarray,
    is_toxic: np.ndarray,
    word_margins: np.ndarray,
) -> WordWindows:
    """Initialize the windows from odds ratios. A word n-gram replaces its first word if it is more indicative of toxicity."""
    windows = WordWindows.of_single_words(word_margins)
    codes = sentences.codes
    lengths = pc.utf8_length(sentences.distinct).to_numpy()
    toxic_fraction = np.diff(text_offsets)[is_toxic].sum() / len(codes)
    text_ids = np.repeat(
        np.arange(len(is_toxic), dtype=np.int32), np.diff(text_offsets)
    )
    continues_sentence = np.ones(len(codes) + 1, bool)
    continues_sentence[sentences.offsets] = False

    starts = np.arange(len(codes), dtype=np.int32)
    ngram_ids = codes
    n_letters = lengths[codes]
    n_words = 1
    while len(starts):
        pair_keys = np.sort(ngram_ids * np.int64(len(is_toxic)) + text_ids[starts])
        pair_ngrams, pair_texts = np.divmod(
            pair_keys[run_offsets(pair_keys)[:-1]], len(is_toxic)
        )
        toxic_counts = (
            np.bincount(pair_ngrams, is_toxic[pair_texts]) / toxic_fraction
            + _PRIOR_COUNT
        )
        clean_counts = (
            np.bincount(pair_ngrams, ~is_toxic[pair_texts]) / (1 - toxic_fraction)
            + _PRIOR_COUNT
        )
        if n_words > 1:
            is_indicative = (toxic_counts > _INDICATIVE_ODDS_RATIO * clean_counts)[
                ngram_ids
            ]
            windows.offer(
                starts[is_indicative],
                n_words,
                np.log(toxic_counts / clean_counts / _INDICATIVE_ODDS_RATIO)[
                    ngram_ids[is_indicative]
                ],
            )
        # Prune rare n-grams: an extension occurs in no more toxic texts than its prefix, so it cannot become indicative.
        extendable = np.flatnonzero(
            (toxic_counts > _INDICATIVE_ODDS_RATIO * _PRIOR_COUNT)[ngram_ids]
            & continues_sentence[starts + n_words]
        )
        extendable = extendable[
            n_letters[extendable] + lengths[codes[starts[extendable] + n_words]]
            <= _MAX_WORD_LENGTH
        ]
        next_codes = codes[starts[extendable] + n_words]
        ngram_ids = (
            pa.array(ngram_ids[extendable] * np.int64(len(lengths)) + next_codes)
            .dictionary_encode()
            .indices.to_numpy()
        )
        starts = starts[extendable]
        n_letters = n_letters[extendable] + lengths[next_codes]
        n_words = n_words + 1
    return windows


def _augment_with_obfuscations(
    insults: pa.StringArray, weights: np.ndarray
) -> tuple[pa.StringArray, np.ndarray]:
    """Return the insults plus variants with a placeholder inserted at each interior position, and their sample weights."""
    variants = [
        f"{word[:pos]}*{word[pos:]}"
        for word in insults.to_pylist()
        for pos in range(1, len(word))
    ]
    n_variants = pc.utf8_length(insults).to_numpy() - 1
    variant_weights = np.repeat(
        _OBFUSCATION_WEIGHT * weights / np.maximum(n_variants, 1), n_variants
    )
    return pa.concat_arrays(
        [insults, pa.array(variants, insults.type)]
    ), np.concatenate([weights, variant_weights])


def _document_frequencies(words: EncodedWords, text_mask: np.ndarray) -> np.ndarray:
    """Return the document frequency of each distinct word among the texts selected by `text_mask`."""
    freqs = np.zeros(len(words.distinct))
    for text_idx in np.flatnonzero(text_mask):
        freqs[words.codes[words.offsets[text_idx] : words.offsets[text_idx + 1]]] += 1
    return freqs


def _max_ngram_log_odds(
    words: pa.StringArray, toxic_freqs: np.ndarray, clean_freqs: np.ndarray
) -> np.ndarray:
    """Return the highest toxic-to-clean log odds ratio among each word's character n-grams."""
    code_points, offsets = spell(words)
    word_indices = offsets_to_row_indices(offsets)
    n_remaining = offsets[1:][word_indices] - np.arange(len(code_points))
    class_fractions = np.array([toxic_freqs.sum(), clean_freqs.sum()]) / (
        toxic_freqs.sum() + clean_freqs.sum()
    )
    hashes = np.zeros_like(code_points)
    max_log_odds = np.zeros(len(code_points), np.float32)
    for length in range(1, _INDICATIVE_NGRAM_LENGTHS.stop):
        hashes = extend_hashes(hashes, np.roll(code_points, 1 - length))
        if length in _INDICATIVE_NGRAM_LENGTHS:
            in_bounds = n_remaining >= length
            ngram_ids = (
                pa.array(hashes[in_bounds]).dictionary_encode().indices.to_numpy()
            )
            toxic_counts, clean_counts = (
                np.bincount(ngram_ids, freqs[word_indices[in_bounds]]) / fraction
                + _PRIOR_COUNT
                for freqs, fraction in zip((toxic_freqs, clean_freqs), class_fractions)
            )
            max_log_odds[in_bounds] = np.maximum(
                max_log_odds[in_bounds], np.log(toxic_counts / clean_counts)[ngram_ids]
            )
    return reduce_rows(np.maximum, max_log_odds, offsets, 0)


def _fit_calibration(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression with Newton's method."""
    augmented = features[is_toxic]
    augmented[:, 1:N_TOP_WINDOWS] = np.median(
        features[~is_toxic, 1:N_TOP_WINDOWS], axis=0
    )
    sample_weights = np.repeat(
        [1, _SINGLE_WORD_WEIGHT], [len(features), len(augmented)]
    )
    features = np.concatenate([features, augmented])
    targets = np.concatenate([is_toxic, np.ones(len(augmented))])

    weights = np.zeros(features.shape[1])
    ridge = 0.1 * np.eye(features.shape[1])
    for _ in range(25):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * sample_weights * probs * (1 - probs)) @ features + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (sample_weights * (probs - targets)) + ridge @ weights
        )
    return weights
