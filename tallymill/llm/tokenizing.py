"""Batch tokenization using a tokenizer file from the `tokenizers` library."""

import string
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tallymill.llm.arrays import lengths_to_offsets, concat_ranges
from tallymill.llm.words import Words

_CACHE_SLOT_BITS = 22
_CACHE_IDS = 1 << 23
_WORDS_PER_CALL = 64
_SEPARATOR = "~"


class TextEncoder:
    """Encodes whole texts, without special tokens, padding or truncation.

    If the tokenizer splits off punctuation and drops whitespace, a word's token ids do not depend on
    context. Words are then encoded once and stored in a 100 MB cache keyed by their 64-bit hash.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = _supports_per_word_encoding(self._tokenizer)
        # Words containing only a-z can skip normalization and splitting, half the cost of encoding.
        self._model_alone = Tokenizer(self._tokenizer.model)
        self._model_alone.pre_tokenizer = WhitespaceSplit()
        # Each cache slot holds a word's hash and the packed offset and count of its ids in the pool.
        self._slots = np.zeros((1 << _CACHE_SLOT_BITS, 2), np.int64)
        self._pool = np.empty(_CACHE_IDS, np.int32)
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self.by_word:
            return _encode_each(self._tokenizer, texts.fill_null("").to_pylist())
        if self._used > _CACHE_IDS * 0.9:
            self._slots[:], self._used = 0, 0
        words = Words(texts)
        words.detach_stops()
        hashes = words.hashes().view(np.int64)
        slots = hashes & (len(self._slots) - 1)
        cached_hashes, pool_refs = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(cached_hashes != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        new_refs = self._add_to_pool(words.cut(unique_misses))
        self._slots[slots[unique_misses]] = np.column_stack(
            [hashes[unique_misses], new_refs]
        )
        pool_refs[misses] = new_refs[inverse]
        counts = pool_refs & 0xFFFFFFFF
        ids = self._pool.take(concat_ranges(pool_refs >> 32, counts))
        return ids, np.diff(lengths_to_offsets(counts)[words.bounds])

    def _add_to_pool(self, words: list[bytes]) -> np.ndarray:
        is_lower_alpha = np.array(
            [word.isalpha() and word.islower() for word in words], bool
        )
        pool_refs = np.empty(len(words), np.int64)
        for tokenizer, mask in (
            (self._model_alone, is_lower_alpha),
            (self._tokenizer, ~is_lower_alpha),
        ):
            ids, counts = _encode_words(tokenizer, list(compress(words, mask.tolist())))
            start, self._used = self._used, self._used + len(ids)
            if self._used > len(self._pool):
                self._pool = np.pad(self._pool, (0, self._used - len(self._pool)))
            self._pool[start : self._used] = ids
            pool_refs[mask] = (start + lengths_to_offsets(counts)[:-1]) << 32 | counts
        return pool_refs


def _encode_words(
    tokenizer: Tokenizer, words: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode words in delimited batches, or individually if the separator's id occurs in a word."""
    delimiter = f" {_SEPARATOR} ".encode()
    batch_starts = range(0, len(words), _WORDS_PER_CALL)
    lines = [
        delimiter.join([*words[start : start + _WORDS_PER_CALL], b""]).decode()
        for start in batch_starts
    ]
    ids, _ = _encode_each(tokenizer, lines)
    separator_ids, _ = _encode_each(tokenizer, [_SEPARATOR])
    ends = np.flatnonzero(np.isin(ids, separator_ids))
    if len(ends) != len(words):
        return _encode_each(tokenizer, [word.decode() for word in words])
    return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1


def _encode_each(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    # Encode one text per call so the library only uses the single core allocated to the task.
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(
        map(len, ids), np.int64
    )


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Probe whether the tokenizer can encode words independently.

    It must split on and drop whitespace, isolate periods and commas, and leave a-z unchanged.
    """
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    separators = [*string.whitespace, "  \n\n"]
    has_conflicting_tokens = any(
        token.isalpha() or set(token) & {*separators, ".", ","}
        for token in added_tokens
    )
    if has_conflicting_tokens or tokenizer.pre_tokenizer is None:
        return False

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    words = ["Ab", "cd", "'s", "12", "3", ".", "!", "é", "\u0301", "字", "字"]
    expected = [
        piece for word in [*words, "a", ".", "b", ","] for piece in pre_tokenize(word)
    ]
    return pre_tokenize(string.ascii_lowercase) == [string.ascii_lowercase] and all(
        pre_tokenize(separator.join(["", *words, "a.", "b,", ""])) == expected
        for separator in separators
    )
