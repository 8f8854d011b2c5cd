"""Load public tokenizer vocabularies and tokenize text with them on the executors."""

from __future__ import annotations

import base64
import os
import re
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cache, cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from matflow.errors import SettingsError
from matflow.llm.arrays import lengths_to_offsets, row_sums
from matflow.llm.words import EncodedWords, split_words

# Pre-tokenization regex applied before the BPE merges of a rank file, which does not store its own pattern.
RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each cached word takes about 150 bytes per Python worker.
WORD_CACHE_SIZE = 690_000

_WORDS_PER_CALL = 2_000

# "Plain" words are Latin-1 letters with optional trailing punctuation, which covers most words in Western languages.
_PLAIN_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_PLAIN_PUNCTUATION = ".,:;!?#$%&*)"
_PLAIN_WORD = re.compile(f"([{_PLAIN_LETTERS}]+)([{_PLAIN_PUNCTUATION}]{{0,4}})")

_WHITE_SPACE_PROBE = " It's  a\ttest,\r\n\n12 .\x0b\x0cÉ "


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a vocabulary file, serialized with the job so that executors need no local copy."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Vocabulary:
        """Load a Hugging Face tokenizers `.json` file, a SentencePiece `.model` or a `.tiktoken` rank file.

        A relative `name` is resolved against `directory`, which defaults to the TOKENIZER_DIR environment variable.
        """
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in _ENCODERS:
            raise SettingsError(
                f"{name} is none of these kinds of vocabulary: {', '.join(_ENCODERS)}."
            )
        if not path.is_file():
            raise SettingsError(
                f"{path} does not exist. Name its folder, or set TOKENIZER_DIR."
            )
        return cls(path.suffix, path.read_bytes())

    def encoder(self, remembered_words: int = WORD_CACHE_SIZE) -> Encoder:
        """Return the per-process encoder. Later tasks reuse it along with its word cache."""
        return _get_cached_encoder(self, remembered_words)


class Encoder(ABC):
    """Encodes texts as flat token ids and offsets, using the narrowest dtype that fits the vocabulary."""

    def __init__(self, n_ids: int, remembered_words: int):
        self.n_ids = n_ids
        self.dtype = np.dtype(np.uint16 if n_ids <= 1 << 16 else np.uint32)
        self._room = remembered_words
        self._known: dict[str, bytes] = {}

    @abstractmethod
    def _ids(self, texts: list[str]) -> Iterable[list[int]]:
        """Tokenize each text with the underlying library, without adding special tokens."""

    @abstractmethod
    def _is_raw_bytes(self, token_id: int) -> bool: ...

    @cached_property
    def is_fallback(self) -> np.ndarray:
        """Boolean mask of the byte-fallback ids, which encode raw bytes of out-of-vocabulary characters."""
        return np.fromiter(map(self._is_raw_bytes, range(self.n_ids)), bool)

    @cached_property
    def _drops_white_space(self) -> bool:
        text_ids, *word_ids = self._ids(
            [_WHITE_SPACE_PROBE, *_WHITE_SPACE_PROBE.split()]
        )
        return text_ids == list(chain.from_iterable(word_ids))

    @cached_property
    def _word_prefix(self) -> str:
        phrase_ids, first_ids, second_ids = self._ids(["a test", "a", "test"])
        return "" if phrase_ids == first_ids + second_ids else " "

    def encode(
        self, texts: pa.StringArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each full text, append `end_id` to it, and return the flat ids and offsets.

        If the tokenizer treats whitespace only as a separator, encoding word by word gives the same ids and is
        several times faster.
        """
        if self._drops_white_space:
            ids, offsets = self.encode_words(split_words(texts))
        else:
            encoded = list(self._ids(texts.to_pylist()))
            ids = np.fromiter(chain.from_iterable(encoded), self.dtype)
            offsets = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def encode_words(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word as if it followed a space, and return the flat ids and per-text offsets."""
        distinct = words.distinct.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, distinct))
        cache_misses = [idx for idx, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
            for idx, ids in zip(
                batch_indices,
                self._encode_new([distinct[idx] for idx in batch_indices]),
            ):
                encoded[idx] = ids
            self._remember((distinct[idx], encoded[idx]) for idx in batch_indices)

        ids_by_word = pa.array(encoded, pa.large_binary())
        lengths = pc.binary_length(ids_by_word).to_numpy() // self.dtype.itemsize
        offsets = lengths_to_offsets(row_sums(lengths[words.codes], words.offsets))
        return (
            np.frombuffer(
                ids_by_word.take(words.codes).buffers()[2], self.dtype, offsets[-1]
            ),
            offsets,
        )

    def _encode_new(self, words: list[str]) -> list[bytes]:
        prefixed = [self._word_prefix + word for word in words]
        return [array(self.dtype.char, ids).tobytes() for ids in self._ids(prefixed)]

    def _remember(self, entries: Iterable[tuple[str, bytes]]) -> None:
        # Frequent words appear early, so nothing is evicted once the cache is full.
        if len(self._known) < self._room:
            self._known.update((word, ids) for word, ids in entries if len(word) <= 32)

    def require_id(self, token: int) -> None:
        if not 0 <= token < self.n_ids:
            raise ValueError(f"The vocabulary has no id {token}.")


class _JsonEncoder(Encoder):
    def __init__(self, content: bytes, remembered_words: int):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        super().__init__(self._tokenizer.get_vocab_size(), remembered_words)
        self._encode_punctuation = cache(
            lambda punctuation: Encoder._encode_new(self, [punctuation])[0]
        )

    @cached_property
    def _plain_spelling(self) -> dict[int, str] | None:
        """Translation table from plain letters to their normalized, pre-tokenized form.

        None unless the tokenizer always passes a run of plain letters to its model as a single piece.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if not (
            normalizer
            and pre_tokenizer
            and all(token.strip(_PLAIN_LETTERS + _PLAIN_PUNCTUATION) for token in added)
        ):
            return None
        char_map = {
            ord(letter): "".join(
                piece
                for piece, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(letter)
                )
            )
            for letter in _PLAIN_LETTERS
        }
        stems = [
            _PLAIN_LETTERS,
            *(f"{letter}a{letter}{letter}" for letter in _PLAIN_LETTERS),
        ]
        probes = [
            stem + punctuation
            for stem in stems
            for punctuation in ("", "?!..", *_PLAIN_PUNCTUATION)
        ]
        return (
            char_map
            if self._encode_plain(probes, char_map) == super()._encode_new(probes)
            else None
        )

    def _encode_new(self, words: list[str]) -> list[bytes]:
        return (
            self._encode_plain(words, self._plain_spelling)
            if self._plain_spelling
            else super()._encode_new(words)
        )

    def _encode_plain(self, words: list[str], char_map: dict[int, str]) -> list[bytes]:
        """Fast path: pass plain words directly to the tokenizer's model. The skipped stages take twice as long as it does."""
        tokenize = self._tokenizer.model.tokenize
        typecode = self.dtype.char
        get_cached = self._known.get

        def encode_word(letters: str, punctuation: str) -> bytes:
            stem_ids = get_cached(letters) or array(
                typecode, [token.id for token in tokenize(letters.translate(char_map))]
            )
            return bytes(stem_ids) + self._encode_punctuation(punctuation)

        matches = list(map(_PLAIN_WORD.fullmatch, words))
        slow_path_ids = iter(
            super()._encode_new(
                [word for word, match in zip(words, matches) if not match]
            )
        )
        return [
            encode_word(*match.groups()) if match else next(slow_path_ids)
            for match in matches
        ]

    def _ids(self, texts: list[str]) -> Iterable[list[int]]:
        return (
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        )

    def _is_raw_bytes(self, token_id: int) -> bool:
        return "\N{REPLACEMENT CHARACTER}" in self._tokenizer.decode([token_id])


class _SentencePieceEncoder(Encoder):
    def __init__(self, content: bytes, remembered_words: int):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        super().__init__(self._processor.vocab_size(), remembered_words)

    def _ids(self, texts: list[str]) -> Iterable[list[int]]:
        return self._processor.encode(texts, num_threads=1)

    def _is_raw_bytes(self, token_id: int) -> bool:
        return self._processor.is_byte(token_id)


class _RankFileEncoder(Encoder):
    def __init__(self, content: bytes, remembered_words: int):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        super().__init__(self._encoding.n_vocab, remembered_words)

    def _ids(self, texts: list[str]) -> Iterable[list[int]]:
        return map(self._encoding.encode_ordinary, texts)

    def _is_raw_bytes(self, token_id: int) -> bool:
        return "\N{REPLACEMENT CHARACTER}" in self._encoding.decode([token_id])


_ENCODERS = {
    ".json": _JsonEncoder,
    ".model": _SentencePieceEncoder,
    ".tiktoken": _RankFileEncoder,
}


@lru_cache(maxsize=8)
def _get_cached_encoder(vocabulary: Vocabulary, remembered_words: int) -> Encoder:
    return _ENCODERS[vocabulary.suffix](vocabulary.content, remembered_words)
