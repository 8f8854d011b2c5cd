"""A support vector machine over words, using a gap-weighted subsequence kernel and the Nystrom approximation.

Two words are similar if they share character subsequences, which need not be contiguous; each skipped
character lowers the weight of a match (Lodhi et al., "Text Classification using String Kernels", 2002).
The SVM is fitted in the span of a few landmark words (Williams and Seeger, 2001). Its kernel expansion then
reduces to one weight per subsequence, so the scoring cost is independent of the number of landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matflow.llm.arrays import (
    lengths_to_offsets,
    ranges,
    row_sums,
    offsets_to_row_indices,
    slice_by_size,
    to_list_array,
)
from matflow.llm.words import (
    EncodedWords,
    extend_hashes,
    finalize_hashes,
    spell,
    premix_hashes,
)

HASH_BITS = 20

_CHARS_PER_BATCH = 32_000
_MATCH_BATCH_SIZE = 250
_WORDS_AT_ONCE = 8_000
_SHORT_SPAN_BATCH_SIZE = 400_000
_NEWTON_STEPS = 25

# Prefix sums use fixed-point arithmetic with this step, so rounding errors do not carry over between texts.
_QUANTIZATION_STEP = 2.0**-24


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel over subsequences of the given `lengths`, counting both word boundaries as characters.

    Up to `max_gap` characters may be skipped between two matched characters, and each skip multiplies the
    weight by `decay`. Features are normalized by word length, so a word with no repeated subsequences has a
    self-similarity of 1. Subsequences are identified by hashes of `HASH_BITS` bits.
    """

    lengths: tuple[int, ...] = (3, 4, 5)
    max_gap: int = 1
    decay: float = 0.7

    def patterns(
        self, words: pa.StringArray
    ) -> tuple[Iterator[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """Return each gap pattern's subsequence hashes and weights by start position, plus the word offsets."""
        characters, offsets = spell(words)
        n_remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(characters)
        )
        lookahead = max(self.lengths) * (self.max_gap + 1)
        padded = np.pad(characters, (0, lookahead))
        in_bounds = [
            (n_remaining > last_pos).astype(np.float32) for last_pos in range(lookahead)
        ]

        def extend_pattern(
            hashes: np.ndarray, length: int, last_pos: int
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            hashes = extend_hashes(
                hashes, padded[last_pos : last_pos + len(characters)]
            )
            if length in self.lengths:
                yield hashes >> (32 - HASH_BITS), in_bounds[last_pos] * self.decay ** (
                    last_pos + 1 - length
                )
            if length < max(self.lengths):
                for step in range(1, self.max_gap + 2):
                    yield from extend_pattern(hashes, length + 1, last_pos + step)

        return extend_pattern(np.zeros_like(characters), 1, 0), offsets

    def features(
        self, words: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, hash and normalized weight of every subsequence occurrence."""
        patterns, offsets = self.patterns(words)
        hashes, weights = (np.stack(arrays, axis=1) for arrays in zip(*patterns))
        norms = np.sqrt(row_sums((weights**2).sum(axis=1), offsets))
        is_present = weights > 0
        word_indices = np.repeat(
            offsets_to_row_indices(offsets), is_present.sum(axis=1)
        )
        return (
            word_indices,
            hashes[is_present],
            weights[is_present] / norms[word_indices],
        )

    def matrix(self, words: pa.StringArray, landmarks: pa.StringArray) -> np.ndarray:
        """Compute the kernel matrix, with one row per word and one column per landmark."""
        landmark_indices, landmark_hashes, landmark_weights = self.features(landmarks)
        hash_order = np.argsort(landmark_hashes)
        hash_offsets = lengths_to_offsets(
            np.bincount(landmark_hashes, minlength=1 << HASH_BITS)
        )
        similarity = np.zeros((len(words), len(landmarks)))
        for batch in iter_word_slices(words, _MATCH_BATCH_SIZE):
            word_indices, hashes, weights = self.features(words[batch])
            n_matches = hash_offsets[hashes + 1] - hash_offsets[hashes]
            matches = hash_order[ranges(hash_offsets[hashes], n_matches)]
            flat_indices = (
                np.repeat(word_indices, n_matches) * len(landmarks)
                + landmark_indices[matches]
            )
            products = np.repeat(weights, n_matches) * landmark_weights[matches]
            similarity[batch] = np.bincount(
                flat_indices, products, similarity[batch].size
            ).reshape(-1, len(landmarks))
        return similarity

    def project(self, words: pa.StringArray, weight_vector: np.ndarray) -> np.ndarray:
        """Compute the inner product of each word's features with `weight_vector`, which is indexed by hash."""
        products = np.zeros(len(words))
        shifts = np.arange(self.span + 1)
        squared_weights = np.zeros(len(shifts), np.float32)
        for _, weight, last_pos in self._subsequences(
            [np.zeros(0, np.uint32)] * len(shifts)
        ):
            squared_weights[last_pos:] += np.square(np.float32(weight))
        for batch in iter_word_slices(words):
            characters, offsets = spell(words[batch])
            n_remaining = np.minimum(
                np.repeat(offsets[1:] - 1, np.diff(offsets))
                - np.arange(len(characters)),
                self.span,
            )
            # Sort by remaining characters, descending, so the positions where a pattern fits its word form a prefix.
            positions = np.argsort(-n_remaining.astype(np.int16), kind="stable")
            columns = [
                characters.take(
                    positions[: np.count_nonzero(n_remaining >= shift)] + shift
                )
                for shift in shifts
            ]
            sorted_scores, scores = np.zeros((2, len(characters)), np.float32)
            for hashes, weight, _ in self._subsequences(columns):
                sorted_scores[: len(hashes)] += _lookup_weighted_entries(
                    weight_vector, hashes, weight
                )
            scores[positions] = sorted_scores
            products[batch] = row_sums(scores, offsets) / np.sqrt(
                np.maximum(row_sums(squared_weights[n_remaining], offsets), 1)
            )
        return products

    def running_sums(
        self, characters: np.ndarray, boundaries: np.ndarray, weight_vector: np.ndarray
    ) -> np.ndarray:
        """Return two rows of prefix sums, `start_sums` and `end_sums`, to project all substrings in one pass.

        Treated as one word, the substring from `boundaries[i]` to `boundaries[j]` has the unnormalized inner
        product `end_sums[j] - start_sums[i]`, provided it is at least `span` long. This is the sum over
        subsequences that end before its end, minus the sum over those that start before its start.
        """
        n, span = len(characters), self.span
        padded = np.pad(characters, span)
        start_scores, end_scores = np.zeros((2, n + span), np.int64)

        def quantize_scores(hashes: np.ndarray, weight: float) -> np.ndarray:
            return _lookup_weighted_entries(
                weight_vector, hashes, weight / _QUANTIZATION_STEP
            ).astype(np.int64)

        for hashes, weight, last_pos in self._subsequences(
            [padded[span + shift :][:n] for shift in range(span + 1)]
        ):
            scores = quantize_scores(hashes, weight)
            start_scores[:n] += scores
            end_scores[last_pos : last_pos + n] += scores
        start_sums = lengths_to_offsets(start_scores)[boundaries]
        end_sums = lengths_to_offsets(end_scores)[boundaries]

        delimiter = np.full(len(boundaries), ord(" "), np.uint32)
        context = [padded[boundaries + shift] for shift in range(2 * span)]
        start_sums -= sum(
            quantize_scores(hashes, weight)
            for hashes, weight, _ in self._subsequences([delimiter, *context[span:]])
        )
        for lookback in range(1, span + 1):
            suffixes = self._subsequences([*context[span - lookback : span], delimiter])
            end_sums += sum(
                quantize_scores(hashes, weight)
                for hashes, weight, last_pos in suffixes
                if last_pos == lookback
            )
        if 1 in self.lengths:
            end_sums += quantize_scores(
                extend_hashes(np.zeros_like(delimiter), delimiter), 1.0
            )
        return np.stack([start_sums, end_sums]) * _QUANTIZATION_STEP

    def norms(self, word_lengths: np.ndarray) -> np.ndarray:
        """Return the normalization factor for each word length."""
        patterns = self._subsequences([np.zeros(0, np.uint32)] * (self.span + 1))
        return np.sqrt(
            sum(
                weight**2 * np.maximum(word_lengths + 2 - last_pos, 0)
                for _, weight, last_pos in patterns
            )
        )

    @property
    def span(self) -> int:
        """Maximum distance between the first and last characters of a subsequence."""
        return (max(self.lengths) - 1) * (self.max_gap + 1)

    def _subsequences(
        self, columns: list[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, float, int]]:
        """Yield the full hashes, weight and last column index of each gap pattern starting at `columns[0]`.

        Later columns may be shorter; a pattern has one hash per character in its last column.
        """

        def extend_pattern(
            prefix_hashes: np.ndarray, length: int, last_pos: int
        ) -> Iterator[tuple[np.ndarray, float, int]]:
            hashes = finalize_hashes(
                prefix_hashes[: len(columns[last_pos])], columns[last_pos]
            )
            if length in self.lengths:
                yield hashes, self.decay ** (last_pos + 1 - length), last_pos
            if length < max(self.lengths) and last_pos + 1 < len(columns):
                prefix_hashes = premix_hashes(hashes)
                for next_pos in range(
                    last_pos + 1, min(last_pos + self.max_gap + 2, len(columns))
                ):
                    yield from extend_pattern(prefix_hashes, length + 1, next_pos)

        return extend_pattern(np.zeros_like(columns[0]), 1, 0)


def _lookup_weighted_entries(
    weight_vector: np.ndarray, hashes: np.ndarray, weight: float
) -> np.ndarray:
    """Look up the `weight_vector` entries for full hashes and scale them by `weight`.

    The indices are always in range; 'wrap' mode only avoids the slower bounds check.
    """
    entries = weight_vector.take(
        (hashes >> (32 - HASH_BITS)).astype(np.intp), mode="wrap"
    )
    entries *= weight
    return entries


class WordWindows(NamedTuple):
    """The highest-margin span of consecutive words starting at each word in a batch of texts."""

    margins: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of_single_words(cls, margins: np.ndarray) -> WordWindows:
        return cls(margins.copy(), np.ones(len(margins), np.int32))

    def offer(self, starts: np.ndarray, n_words: int, margins: np.ndarray) -> None:
        is_higher = margins > self.margins[starts]
        self.margins[starts[is_higher]], self.n_words[starts[is_higher]] = (
            margins[is_higher],
            n_words,
        )


def concat_word_spans(
    words: EncodedWords, starts: np.ndarray, n_words: np.ndarray
) -> pa.StringArray:
    """Concatenate each span of consecutive words without separators."""
    return pc.binary_join(
        to_list_array(
            words.distinct.take(words.codes[ranges(starts, n_words)]),
            lengths_to_offsets(n_words),
        ),
        "",
    )


def _iter_short_spans(
    words: EncodedWords, lengths: np.ndarray, longest: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the start indices of two-word spans with up to `longest` characters, then three-word spans, and so on.

    Short spans repeat as words do, so they are yielded in large batches to score each distinct string once.
    """
    continues_text = np.ones(len(words.codes) + 1, bool)
    continues_text[words.offsets] = False
    for batch_start in range(0, len(words.codes), _SHORT_SPAN_BATCH_SIZE):
        starts = np.arange(
            batch_start, min(batch_start + _SHORT_SPAN_BATCH_SIZE, len(words.codes))
        )
        span_lengths = lengths[words.codes[starts]]
        for n_words in range(2, longest + 1):
            span_lengths = (
                span_lengths
                + lengths[words.codes.take(starts + n_words - 1, mode="clip")]
            )
            is_valid = continues_text[starts + n_words - 1] & (span_lengths <= longest)
            starts = starts[is_valid]
            span_lengths = span_lengths[is_valid]
            if len(starts):
                yield starts, n_words


def iter_word_slices(
    words: pa.StringArray, chars_per_batch: int = _CHARS_PER_BATCH
) -> Iterator[slice]:
    """Yield slices of `words` small enough for their subsequences to fit in the CPU cache."""
    return slice_by_size(pc.binary_length(words).to_numpy() + 2, chars_per_batch)


@dataclass(frozen=True)
class KernelMachine:
    """Kernel SVM. A word's margin is `bias` plus the coefficient-weighted sum of its landmark similarities."""

    kernel: SubsequenceKernel
    landmarks: pa.StringArray
    coefficients: np.ndarray
    bias: float

    def margins(self, words: pa.StringArray) -> np.ndarray:
        return self.kernel.project(words, self._direction()) + self.bias

    def windows(
        self, words: EncodedWords, word_margins: np.ndarray, longest: int
    ) -> WordWindows:
        """Score each text's word spans of up to `longest` characters, given the single-word `word_margins`."""
        windows = WordWindows.of_single_words(word_margins)
        weight_vector = self._direction()
        characters, offsets = spell(words.distinct)
        lengths = np.diff(offsets) - 2
        norms = self.kernel.norms(np.arange(longest + 1))
        for starts, n_words in _iter_short_spans(
            words, lengths, min(self.kernel.span - 1, longest)
        ):
            encoded_spans = concat_word_spans(
                words, starts, np.full(len(starts), n_words)
            ).dictionary_encode()
            products = self.kernel.project(encoded_spans.dictionary, weight_vector)[
                encoded_spans.indices.to_numpy()
            ]
            windows.offer(starts, n_words, products + self.bias)
        for batch_start in range(0, len(words.codes), _WORDS_AT_ONCE):
            codes = words.codes[batch_start : batch_start + _WORDS_AT_ONCE + longest]
            batch_chars = characters[ranges(offsets[codes] + 1, lengths[codes])]
            boundaries = lengths_to_offsets(lengths[codes])
            start_sums, end_sums = self.kernel.running_sums(
                batch_chars, boundaries, weight_vector
            )
            positions = np.arange(min(_WORDS_AT_ONCE, len(codes)))
            text_ends = (
                words.offsets[
                    np.searchsorted(words.offsets, batch_start + positions, "right")
                ]
                - batch_start
            )
            max_words = (
                np.minimum(
                    text_ends,
                    np.searchsorted(
                        boundaries, boundaries[positions] + longest, "right"
                    )
                    - 1,
                )
                - positions
            )
            for n_words in range(2, max_words.max() + 1):
                starts = np.flatnonzero(max_words >= n_words)
                span_lengths = boundaries[starts + n_words] - boundaries[starts]
                products = (
                    end_sums[starts + n_words] - start_sums[starts]
                ) / np.maximum(norms[span_lengths], 1)
                products[span_lengths < self.kernel.span] = -np.inf
                windows.offer(batch_start + starts, n_words, products + self.bias)
        return windows

    def _direction(self) -> np.ndarray:
        landmark_indices, hashes, weights = self.kernel.features(self.landmarks)
        return np.bincount(
            hashes, weights * self.coefficients[landmark_indices], 1 << HASH_BITS
        ).astype(np.float32)


def fit_kernel_machine(
    kernel: SubsequenceKernel,
    landmarks: pa.StringArray,
    words: pa.StringArray,
    signs: np.ndarray,
    costs: np.ndarray,
) -> KernelMachine:
    """Fit an SVM with L2 regularization and squared hinge loss weighted by `costs`; `signs` are -1 or 1 labels.

    The bias is fixed at -1, so a word with no similarity to any landmark lies on the negative margin.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
    is_significant = eigenvalues > 1e-4
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    features = kernel.matrix(words, landmarks).astype(np.float32) @ whitening.astype(
        np.float32
    )
    features *= (signs * np.sqrt(costs))[:, None]
    targets = ((1 + signs) * np.sqrt(costs)).astype(np.float32)

    def objective(coef: np.ndarray) -> float:
        return coef @ coef + (np.maximum(targets - features @ coef, 0) ** 2).sum()

    # Newton's method: run ridge regression on the active set (words inside the margin) until it stops changing.
    coef, is_active = np.zeros(features.shape[1], np.float32), np.ones(len(words), bool)
    for _ in range(_NEWTON_STEPS):
        active = features[is_active]
        ridge_coef = np.linalg.solve(
            active.T @ active + np.eye(len(coef)), active.T @ targets[is_active]
        ).astype(np.float32)
        coef = min(
            (
                coef + step_size * (ridge_coef - coef)
                for step_size in (1, 0.5, 0.25, 0.1)
            ),
            key=objective,
        )
        is_active, was_active = features @ coef < targets, is_active
        if (is_active == was_active).all():
            break
    return KernelMachine(kernel, landmarks, whitening @ coef, -1.0)
