"""Sparse word-level suffix trees, built from groups of suffixes that fit in memory.

A full suffix tree would require shuffling each word once for every window that contains it.
Instead, each window is represented by the suffix that starts at its anchor: the position in the
window of the short prefix with the minimum hash (winnowing; Schleimer et al., 2003). Identical
windows select the same anchor, and adjacent windows usually share one.

Two windows that start b words before their anchors are identical if and only if their suffixes
share an ancestor of depth at least `window - b` and the b words before the anchors also match.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallymill.llm.arrays import (
    to_list_column,
    flatten_list_column,
    concat_ranges,
    find_run_starts,
)
from tallymill.llm.words import Words, hash_ngrams


class Anchors(NamedTuple):
    """Each selected suffix's start position, prefix hash, and first and last window."""

    place: np.ndarray
    prefix: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray


def choose_anchors(words: Words, window: int, prefix_words: int) -> Anchors:
    """Select the suffix that represents each window, breaking ties by earliest position."""
    prefixes = hash_ngrams(words.hashes(), prefix_words).view(np.int64)
    rolling_min = prefixes << 32 | np.arange(len(prefixes))
    width = 1
    prefixes_per_window = window - prefix_words + 1
    while width < prefixes_per_window:
        step = min(width, prefixes_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
    )
    positions = rolling_min[window_starts] & 0xFFFFFFFF
    run_starts = find_run_starts(positions)
    run_ends = run_starts + np.diff(run_starts, append=len(window_starts)) - 1
    return Anchors(
        positions[run_starts],
        prefixes[positions[run_starts]],
        window_starts[run_starts],
        window_starts[run_ends],
    )


class SuffixTree:
    """A compacted trie stored as suffix ranks and a longest common prefix (LCP) array.

    The leaves under an internal node of depth d form a contiguous run with LCP values of at least
    d. Words are compared exactly. Paths are truncated at `depth`, since no query goes deeper.
    """

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int
    ):
        paths = sliding_window_view(np.pad(symbols, (0, depth)), depth)[starts]
        paths[np.arange(depth) >= (ends - starts)[:, None]] = -1
        order = np.argsort(
            paths.view(f"S{depth * paths.itemsize}").ravel(), kind="stable"
        )
        paths = paths[order]
        mismatches = paths[1:] != paths[:-1]
        self._branch_depths = np.append(
            0, np.where(mismatches.any(1), mismatches.argmax(1), depth)
        )
        self._ranks = np.argsort(order)

    def nodes(self, leaves: np.ndarray, depth: int) -> np.ndarray:
        """Return an id for each leaf's shallowest ancestor at `depth` or deeper."""
        return np.cumsum(self._branch_depths < depth)[self._ranks[leaves]]


def find_repeats_in_group(leaves: pa.Table, window: int) -> pa.Table:
    """Build the subtrees for a group of prefixes and return the repeated passages.

    Each leaf holds the `words` around its `anchor` and represents the windows up to `last_window`.
    Both offsets are relative to the start of `words`, and `starts` lists where those words occur
    in the document. Each returned passage has its own `starts` and `length`.
    """
    words = Words(leaves["words"])
    symbols = words.codes()
    n_words = len(words.starts)
    anchor = leaves["anchor"].to_numpy()
    last_window = leaves["last_window"].to_numpy()
    starts, occurrences = flatten_list_column(leaves["starts"])
    positions = words.bounds[:-1] + anchor
    forward_tree = SuffixTree(symbols, positions, words.bounds[1:], window)
    backward_tree = SuffixTree(
        symbols[::-1], n_words - positions, n_words - words.bounds[:-1], window
    )

    # All windows of a leaf overlap, so its first and last repeated windows define a single span.
    first_repeat = np.full(len(anchor), -1)
    last_repeat = np.full(len(anchor), -1)
    for lookback in range(anchor.max() + 1):
        candidates = np.flatnonzero(
            (lookback <= anchor) & (anchor - lookback <= last_window)
        )
        node_keys = forward_tree.nodes(
            candidates, window - lookback
        ) << 32 | backward_tree.nodes(candidates, lookback)
        _, node_ids = np.unique(node_keys, return_inverse=True)
        repeated = candidates[
            np.bincount(node_ids, occurrences[candidates])[node_ids] > 1
        ]
        first_repeat[repeated] = anchor[repeated] - lookback
        last_repeat[repeated] = np.maximum(
            last_repeat[repeated], first_repeat[repeated]
        )

    passages = {
        "doc_key": leaves["doc_key"],
        "text_hash": leaves["text_hash"],
        "starts": to_list_column(
            starts + np.repeat(first_repeat, occurrences), occurrences
        ),
        "length": last_repeat - first_repeat + window,
    }
    return pa.table(passages).filter(last_repeat >= 0)
