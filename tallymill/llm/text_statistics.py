"""Language-independent document statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from tallymill.llm.arrays import distinct, find_run_starts, slice_by_text_size
from tallymill.llm.words import Words, hash_ngrams

# Each class yields one statistic, based on the fraction of a text's bytes in that class.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "clause_marks": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+=@^_~",
    "separators": b"|/\\<>[]{}\t",
    "line_breaks": b"\n",
}
STATISTICS = (
    *BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "log_word_length",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_trigrams",
    "distinct_lines",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute the `STATISTICS` of each text, one row per text. Null text is treated as empty."""
    batch_stats = [
        _compute_batch_statistics(Words(texts[rows]))
        for rows in slice_by_text_size(texts)
    ]
    return np.vstack([np.empty((0, len(STATISTICS))), *batch_stats])


def _compute_batch_statistics(words: Words) -> np.ndarray:
    counts = words.byte_counts()
    fractions = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    word_bytes = counts.sum(axis=1) - counts[:, list(string.whitespace.encode())].sum(
        axis=1
    )
    hashes = words.hashes()
    trigrams = hash_ngrams(hashes, 3)
    repetition_stats = [
        _compute_repetition_statistics(
            hashes[start:end],
            trigrams[start : max(end - 2, start)],
            words.raw[byte_start:byte_end],
        )
        for (start, end), byte_start, byte_end in zip(
            words.spans(), words.offsets, words.offsets[1:] - 1
        )
    ]
    return np.column_stack(
        [
            # The square root spreads out small fractions, where prose and low-quality text differ.
            *(
                np.sqrt(fractions[:, list(byte_class)].sum(axis=1))
                for byte_class in BYTE_CLASSES.values()
            ),
            -(fractions * np.log2(np.maximum(fractions, 1e-12))).sum(axis=1),
            np.log1p(words.counts),
            np.log1p(word_bytes / np.maximum(words.counts, 1)),
            repetition_stats,
        ]
    )


def _compute_repetition_statistics(
    word_hashes: np.ndarray, trigrams: np.ndarray, text: bytes
) -> tuple[float, ...]:
    if not len(word_hashes):
        return 0, 0, 0, 0, 0
    frequencies = np.diff(
        find_run_starts(np.sort(word_hashes)), append=len(word_hashes)
    )
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(frequencies) / len(word_hashes),
        (frequencies.max() - 1) / len(word_hashes),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / len(word_hashes),
        (len(distinct(trigrams)) + 1) / (len(trigrams) + 1),
        len(set(lines)) / len(lines),
    )
