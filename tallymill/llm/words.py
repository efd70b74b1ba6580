"""Vectorized tokenization and word n-gram hashing, without a Python object per word.

A word is a run of any characters other than ASCII spaces, tabs and line breaks.
"""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallymill.llm.arrays import lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# The Unicode ranges of Latin-1, general and East Asian punctuation and spaces.
_WIDE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD_BYTES = 32


class Words:
    """A tokenized text column, with words indexed across all texts. Null texts have no words.

    `raw` holds the texts as UTF-8, each followed by a space, and text i begins at `offsets[i]`.
    Word j is `raw[starts[j]:ends[j]]`. Text i has `counts[i]` words, starting at index `bounds[i]`.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, translation: bytes | None = None
    ):
        encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.offsets = lengths_to_offsets([len(text) + 1 for text in encoded_texts])
        self.raw = b" ".join([*encoded_texts, b" " * 8])
        if translation:
            self.raw = self.raw.translate(translation)
        self._bytes = np.frombuffer(self.raw, np.uint8)
        self._in_word = (self._bytes != 0x20) & (
            (self._bytes < 0x09) | (self._bytes > 0x0D)
        )
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self._place(boundaries[0::2], boundaries[1::2])

    def _place(self, starts: np.ndarray, ends: np.ndarray) -> None:
        self.starts, self.ends = starts, ends
        self.bounds = np.searchsorted(starts, self.offsets)
        self.counts = np.diff(self.bounds)

    @classmethod
    def plain(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Lowercase the texts and split on both whitespace and punctuation."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _WIDE_PUNCTUATION, " "
        )
        return cls(normalized, _PUNCTUATION_TO_SPACE)

    def detach_stops(self) -> None:
        """Split a word's trailing period or comma into its own token if it follows a-z."""
        last_byte = self._bytes[self.ends - 1]
        prev_byte = self._bytes[self.ends - 2]
        is_period_or_comma = (last_byte == ord(".")) | (last_byte == ord(","))
        word_indices = np.flatnonzero(
            is_period_or_comma & (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
        )
        split_offsets = self.ends[word_indices] - 1
        self._place(
            np.insert(self.starts, word_indices + 1, split_offsets),
            np.insert(self.ends, word_indices, split_offsets),
        )

    def rows(self) -> np.ndarray:
        """Return the row index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spans(self) -> Iterator[tuple[int, int]]:
        """Return the half-open range of word indices for each text."""
        return pairwise(self.bounds.tolist())

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or its first `stem_bytes` bytes, to 64 bits."""
        lengths = self.ends - self.starts
        if stem_bytes:
            lengths = np.minimum(lengths, stem_bytes)
        uint64_windows = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        hashes = uint64_windows[self.starts] & _BYTE_MASKS.take(lengths, mode="clip")
        hashes = _splitmix64_finalize(
            hashes + lengths.view(np.uint64) * _ODD_MULTIPLIER
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = uint64_windows[self.starts[pending] + offset]
            chunk &= _BYTE_MASKS.take(remaining_bytes, mode="clip")
            hashes[pending] = _splitmix64_finalize(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.cut(pending)), np.uint64
        )
        return hashes

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based codes. Unlike hashes, codes cannot collide."""
        offsets = pa.py_buffer(lengths_to_offsets(self.ends - self.starts))
        data = pa.py_buffer(self._bytes[self._in_word])
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, offsets, data]
        )
        return words.dictionary_encode().indices.to_numpy()

    def cut(
        self, first_indices: np.ndarray, last_indices: np.ndarray | None = None
    ) -> list[bytes]:
        """Return the bytes of single words, or of inclusive spans if `last_indices` is given."""
        ends = self.ends[
            first_indices if last_indices is None else last_indices
        ].tolist()
        return [
            self.raw[start:end]
            for start, end in zip(self.starts[first_indices].tolist(), ends)
        ]

    def byte_counts(self) -> np.ndarray:
        """Return a histogram of the 256 byte values for each text."""
        counts = np.zeros((len(self.counts), 256))
        for row, (start, end) in enumerate(pairwise(self.offsets.tolist())):
            counts[row] = np.bincount(self._bytes[start : end - 1], minlength=256)
        return counts


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every word n-gram. The caller must exclude n-grams that cross text boundaries."""
    n_ngrams = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:n_ngrams].copy()
    for offset in range(1, n):
        ngram_hashes *= _ODD_MULTIPLIER
        ngram_hashes += hashes[offset : offset + n_ngrams]
    return _splitmix64_finalize(ngram_hashes)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer in place."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
