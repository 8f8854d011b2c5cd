"""Language identification with error-correcting output codes.

Each language has a codeword, and a binary classifier on character n-grams predicts each bit. The codewords
have a large Hamming distance, so a few bit errors do not change the prediction (Dietterich and Bakiri, 1995).
Decoding weights each bit's loss by the reliability of its classifier for that language (Escalera et al., 2008).
A text that matches two codewords about equally well, such as mixed-language text or text in an unknown script,
is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matflow.llm.arrays import row_sums, offsets_to_row_indices, slice_by_size
from matflow.llm.corpus import collect_training_sample
from matflow.llm.model_files import load_arrays, save_arrays
from matflow.llm.words import (
    EncodedWords,
    extend_hashes,
    normalize_to_letters,
    spell,
    split_words,
)
from matflow.llm.workers import ColumnBatch, with_text_columns

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 17
# Padding index for n-grams that would extend past the end of a word. Its weights are always zero.
_NO_NGRAM = 1 << _HASH_BITS
_CHARS_PER_BATCH = 50_000

_EPOCHS = 3
_MIN_STEPS = 60
_WORDS_PER_STEP = 1_000
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    # Both have shape (languages, bits): the bit value as -1 or 1, and its decoding weight.
    codewords: np.ndarray
    reliability: np.ndarray
    # Classifier weights, with shape (hashed n-grams, bits).
    weights: np.ndarray

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss of each row of bit margins against each codeword."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        is_positive = self.codewords > 0
        return (
            positive_loss @ (self.reliability * is_positive).T
            + negative_loss @ (self.reliability * ~is_positive).T
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_arrays(spark, path, "language", **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        arrays = load_arrays(spark, path, "language")
        return cls(tuple(arrays.pop("languages").tolist()), **arrays)


def fit_language_model(
    documents: DataFrame,
    language: str = "lang",
    max_texts: int = 4_000,
    max_bytes: int = 3_000_000,
) -> LanguageModel:
    """Train a language identification model on the rows with a non-null label in the `language` column.

    The classifiers are fitted on a sample of about `max_bytes` and at most `max_texts` complete texts, split
    evenly across languages. A language whose sample contains no letters is excluded from the model.
    """
    labels = documents.select("doc_id", F.col(language).cast("string").alias("label"))
    sample = collect_training_sample(documents, labels, max_texts, max_bytes)
    words = normalize_to_letters(split_words(sample["text"].combine_chunks()))
    has_words = words.counts > 0
    languages, label_indices = np.unique(
        sample["label"].to_numpy()[has_words], return_inverse=True
    )
    code_matrix = codewords(len(languages))

    word_counts = np.zeros((len(words.distinct), len(languages)), np.float32)
    np.add.at(
        word_counts, (words.codes, np.repeat(label_indices, words.counts[has_words])), 1
    )
    weights = _fit_bit_classifiers(words.distinct, np.sqrt(word_counts), code_matrix)

    is_correct = (
        _text_margins(words, weights)[has_words] * code_matrix[label_indices] > 0
    )
    n_correct = np.ones(code_matrix.shape)
    np.add.at(n_correct, label_indices, is_correct)
    return LanguageModel(
        tuple(languages),
        code_matrix,
        n_correct / n_correct.sum(axis=1, keepdims=True),
        weights,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_gap: float = 0.3
) -> DataFrame:
    """Predict the language of each row's full `text`, adding or replacing these columns:

    - `lang_pred`: the language with the nearest codeword;
    - `score`: its likelihood, normalized over all codewords, from 0 to 1;
    - `ambiguous`: whether the losses of the two nearest codewords differ by less than `min_gap`;
    - `rejected`: whether the text is ambiguous or contains no letters.

    A text that is null, empty or has no letters is labeled `und` with score 0. If the model has no languages,
    every text is labeled that way, but only those without letters are rejected. Ties are broken alphabetically.
    Only `text` is read, so duplicate rows get the same prediction. Empty input returns no rows.
    """
    labels = np.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.StringArray) -> ColumnBatch:
        words = normalize_to_letters(split_words(texts))
        is_scorable = (words.counts > 0) & bool(model.languages)
        label_indices = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        loss_gap = np.full(len(texts), np.inf)
        if is_scorable.any():
            losses = model.losses(_text_margins(words, model.weights)[is_scorable])
            excess_losses = np.sort(losses, axis=1) - losses.min(axis=1, keepdims=True)
            label_indices[is_scorable] = losses.argmin(axis=1)
            # Two codewords differ in about half their bits, so twice the loss gap is the log odds of one such bit.
            score[is_scorable] = 1 / np.exp(-2 * excess_losses).sum(axis=1)
            loss_gap[is_scorable] = excess_losses[:, 1:].min(axis=1, initial=np.inf)
        ambiguous = loss_gap < min_gap
        rejected = ambiguous | (words.counts == 0)
        return {
            "lang_pred": labels[label_indices],
            "score": score,
            "ambiguous": ambiguous,
            "rejected": rejected,
        }

    return with_text_columns(
        documents,
        predict_batch,
        "lang_pred string, score double, ambiguous boolean, rejected boolean",
    )


def codewords(n_languages: int) -> np.ndarray:
    """Return codewords from a Hadamard code of at least seven bits. Any two differ in more than half their bits."""
    size = max(8, 1 << (n_languages - 1).bit_length())
    # Rows whose index has few set bits are the most independent, which minimizes duplicate columns.
    row_indices = np.argsort(np.bitwise_count(np.arange(size)), kind="stable")[
        :n_languages
    ]
    code_matrix = 1.0 - 2.0 * (
        np.bitwise_count(row_indices[:, None] & np.arange(1, size)) % 2
    )
    # Drop bits that are constant across languages, since they carry no information.
    return code_matrix[:, (code_matrix < 0).any(axis=0)]


def _hash_ngrams(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams starting at each character, and each word's offsets into that array."""
    characters, offsets = spell(words)
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(characters)
    )
    ngrams = np.empty((len(characters), _MAX_NGRAM_LENGTH), np.uint32)
    hashes = np.zeros(len(characters), np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = extend_hashes(hashes, np.roll(characters, -shift))
        ngrams[:, shift] = np.where(
            remaining_chars > shift, hashes >> (32 - _HASH_BITS), _NO_NGRAM
        )
    # Mask the word-boundary unigram: it is uninformative and would bias all unknown scripts toward one language.
    ngrams[characters == ord(" "), 0] = _NO_NGRAM
    return ngrams.ravel(), offsets * _MAX_NGRAM_LENGTH


def _text_margins(words: EncodedWords, weights: np.ndarray) -> np.ndarray:
    """Return each bit's mean log odds over the words of each text, shrunk toward zero for short texts."""
    word_margins = np.zeros((len(words.distinct), weights.shape[1]), np.float32)
    ngrams, offsets = _hash_ngrams(words.distinct)
    for batch in slice_by_size(np.diff(offsets), _CHARS_PER_BATCH * _MAX_NGRAM_LENGTH):
        batch_offsets = offsets[batch.start : batch.stop + 1]
        word_margins[batch] = row_sums(
            weights.take(ngrams[batch_offsets[0] : batch_offsets[-1]], axis=0),
            batch_offsets - batch_offsets[0],
        )
    totals = np.zeros((len(words.counts), weights.shape[1]))
    # Clip the margins so that a single long word cannot dominate a sentence.
    for bit, margins in enumerate(
        np.clip(word_margins, -10, 10).T.astype(np.float64, order="C")
    ):
        totals[:, bit] = row_sums(margins[words.codes], words.offsets)
    return totals / (words.counts[:, None] + 1)


def _word_batches(n_words: int) -> Iterator[np.ndarray]:
    rng = np.random.default_rng(0)
    n_batches = 1 + n_words // _WORDS_PER_STEP
    for _ in range(max(_EPOCHS, _MIN_STEPS // n_batches)):
        yield from np.array_split(rng.permutation(n_words), n_batches)


def _fit_bit_classifiers(
    words: pa.StringArray, sample_weights: np.ndarray, code_matrix: np.ndarray
) -> np.ndarray:
    """Fit one logistic regression per bit with AdaGrad. `sample_weights` has shape (words, languages)."""
    weights = np.zeros((_NO_NGRAM + 1, code_matrix.shape[1]), np.float32)
    if not code_matrix.size:
        return weights
    # Balance each bit's positive and negative classes, and weight languages equally within each class.
    sample_weights = sample_weights / sample_weights.mean(axis=0)
    positive_weights, negative_weights = (
        sample_weights @ (class_mask / class_mask.sum(axis=0))
        for class_mask in (code_matrix > 0, code_matrix < 0)
    )

    squared_gradient_sums = np.ones_like(weights)
    for batch in _word_batches(len(words)):
        ngrams, offsets = _hash_ngrams(words.take(batch))
        probabilities = (
            1 + np.tanh(row_sums(weights.take(ngrams, axis=0), offsets) / 2)
        ) / 2
        errors = (
            probabilities * negative_weights[batch]
            - (1 - probabilities) * positive_weights[batch]
        )
        (unique_ngrams, inverse_indices), word_indices = np.unique(
            ngrams, return_inverse=True
        ), offsets_to_row_indices(offsets)
        gradient = np.column_stack(
            [
                np.bincount(inverse_indices, bit_errors[word_indices])
                for bit_errors in errors.T
            ]
        )
        squared_gradient_sums[unique_ngrams] += gradient**2
        weights[unique_ngrams] -= (
            _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sums[unique_ngrams])
        )
        weights[_NO_NGRAM] = 0
    return weights
