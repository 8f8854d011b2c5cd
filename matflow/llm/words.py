"""Dictionary encoding of the words in a batch of a few megabytes of text.

Most words repeat, so anything that depends only on the word is computed once per distinct word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matflow.llm.arrays import lengths_to_offsets


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text `i` consists of `distinct[codes[offsets[i] : offsets[i + 1]]]`."""

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.StringArray, offsets: np.ndarray) -> EncodedWords:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def where(self, distinct_mask: pa.BooleanArray) -> EncodedWords:
        """Filter the words of each text using a boolean mask over `distinct`."""
        keep_mask = distinct_mask.to_numpy(zero_copy_only=False)[self.codes]
        return (
            self
            if keep_mask.all()
            else EncodedWords(
                self.distinct,
                self.codes[keep_mask],
                lengths_to_offsets(keep_mask)[self.offsets],
            )
        )


def _lists_to_words(lists: pa.ListArray) -> EncodedWords:
    return EncodedWords.of(
        lists.flatten(), lengths_to_offsets(pc.list_value_length(lists).to_numpy())
    )


def split_words(texts: pa.StringArray) -> EncodedWords:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D), dropping empty strings."""
    parts = _lists_to_words(pc.ascii_split_whitespace(texts))
    return parts.where(pc.not_equal(parts.distinct, ""))


def split_lines(texts: pa.StringArray) -> EncodedWords:
    """Split texts on line feeds. An empty text yields one empty line."""
    return _lists_to_words(pc.split_pattern(texts, "\n"))


def normalize_to_letters(words: EncodedWords) -> EncodedWords:
    """Lowercase the words, keep only their letters and combining marks, and drop words without a letter."""
    encoded = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pM]+", ""
    ).dictionary_encode()
    normalized = EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy()[words.codes], words.offsets
    )
    return normalized.where(pc.match_substring_regex(normalized.distinct, r"\pL"))


def spell(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the words, each padded with a space on both sides as a boundary marker."""
    padded = (
        f" {'  '.join(words.to_numpy(zero_copy_only=False))} " if len(words) else ""
    )
    return np.frombuffer(padded.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(words).to_numpy() + 2
    )


def extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Extend the 32-bit hashes of character sequences by one character. The high bits are the best mixed."""
    return finalize_hashes(premix_hashes(hashes), code_points)


def premix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the first step of `extend_hashes`, which is independent of the next character and can be reused."""
    return hashes ^ (hashes >> 15)


def finalize_hashes(premixed: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    hashes = premixed + code_points
    hashes *= np.uint32(0x9E3779B1)
    return hashes
