"""A BM25 inverted index that uses block-max WAND to find all entries above a score threshold.

Follows Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011), with
fixed thresholds. Block boundaries are aligned on the same entry IDs across all posting lists, so
each entry range is searched independently and cursor updates are vectorized across queries.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallymill.llm.arrays import (
    lookup,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)

BLOCK_ENTRIES = 8

# Number of (query, entry range) pairs searched per batch.
_SEARCH_BATCH_SIZE = 8_192
# Allows for floating-point error when weights are summed in a different order.
_ROUNDING_TOLERANCE = 1e-9


class CollectionStats(NamedTuple):
    """Collection-wide statistics. `spread` is the document frequency of each term in `words`."""

    size: int
    mean_length: float
    words: np.ndarray
    spread: np.ndarray


class BlockMaxIndex:
    """An inverted index of entries, each an array of word hashes.

    A score is an entry's BM25 score for a query's distinct terms, normalized by its score for its
    own terms. It is 1 if the query contains all of them, regardless of entry length.

    If the entries are a subset of a larger `collection`, they are scored using its statistics. A
    query containing `sure_run` consecutive words of an entry matches it at any threshold.
    """

    def __init__(
        self,
        entries: Sequence[np.ndarray],
        collection: CollectionStats | None = None,
        *,
        sure_run: int | None = None,
        k1: float = 1.2,
        b: float = 0.75,
    ):
        n_entries = len(entries)
        lengths = np.array([len(entry) for entry in entries])
        self._vocabulary, terms = np.unique(
            np.concatenate(entries), return_inverse=True
        )
        posting_keys = terms * n_entries + np.repeat(np.arange(n_entries), lengths)
        postings, posting_ids, term_freqs = np.unique(
            posting_keys, return_inverse=True, return_counts=True
        )
        terms, entry_ids = np.divmod(postings, n_entries)

        local_stats = CollectionStats(
            n_entries, lengths.mean(), self._vocabulary, np.bincount(terms)
        )
        collection_size, mean_length, words, doc_freqs = collection or local_stats
        doc_freqs = doc_freqs[lookup(words, self._vocabulary)]
        idf = np.log1p((collection_size - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norms = k1 * (1 - b + b * lengths / mean_length)
        weights = (
            idf[terms] * term_freqs * (k1 + 1) / (term_freqs + length_norms[entry_ids])
        )
        weights /= np.bincount(entry_ids, weights)[entry_ids]

        entry_ranges, slots = np.divmod(entry_ids, BLOCK_ENTRIES)
        starts = find_run_starts(terms, entry_ranges)
        blocks = np.searchsorted(starts, np.arange(len(postings)), "right") - 1
        self._n_ranges = -(-n_entries // BLOCK_ENTRIES)
        self._first_block = np.searchsorted(
            terms[starts], np.arange(len(self._vocabulary) + 1)
        )
        self._block_range = entry_ranges[starts]
        self._block_max = np.maximum.reduceat(weights, starts)
        # A cursor is a slot index within a block. The extra sentinel slot marks it as exhausted.
        self._weight_at = np.zeros((len(starts), BLOCK_ENTRIES + 1))
        self._weight_at[blocks, slots] = weights
        occupied_slots = np.where(
            self._weight_at > 0, np.arange(BLOCK_ENTRIES + 1), BLOCK_ENTRIES
        )
        self._next_from = np.minimum.accumulate(occupied_slots[:, ::-1], axis=1)[
            :, ::-1
        ].astype(np.int8)
        self._sure_scores = np.full((self._n_ranges, BLOCK_ENTRIES), np.inf)
        if sure_run:
            min_scores = _min_window_scores(posting_ids, weights, lengths, sure_run)
            self._sure_scores.flat[:n_entries] = min_scores * (1 - _ROUNDING_TOLERANCE)

    def terms(self, hashes: np.ndarray) -> np.ndarray:
        """Map each word hash to its term ID, or -1 if it is out of vocabulary."""
        return lookup(self._vocabulary, hashes)

    def search(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return (query ID, entry ID, score) for all matches at or above a positive `threshold`.

        `query_ids` and `terms` are parallel arrays of distinct pairs, sorted by query ID.
        """
        thresholds = np.minimum(self._sure_scores, threshold)
        min_thresholds = thresholds.min(axis=1)
        queries_per_batch = max(_SEARCH_BATCH_SIZE // self._n_ranges, 1)
        batch_starts = find_run_starts(query_ids // queries_per_batch)
        matches = []
        for start, end in zip(batch_starts, [*batch_starts[1:], len(query_ids)]):
            first_query_id = query_ids[start]
            search_ids, blocks = self._open_blocks(
                query_ids[start:end] - first_query_id, terms[start:end], min_thresholds
            )
            matches += self._wand(
                search_ids + first_query_id * self._n_ranges, blocks, thresholds
            )
        return matches

    def _open_blocks(
        self, query_ids: np.ndarray, terms: np.ndarray, min_thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select candidate blocks, pruning ranges whose block-max sum is below the threshold."""
        first_blocks = self._first_block[terms]
        counts = self._first_block[terms + 1] - first_blocks
        blocks = concat_ranges(first_blocks, counts)
        search_ids = np.repeat(
            query_ids * self._n_ranges, counts
        ) + self._block_range.take(blocks)
        upper_bounds = np.bincount(search_ids, self._block_max.take(blocks))
        is_candidate = (
            upper_bounds
            >= min_thresholds[np.arange(len(upper_bounds)) % self._n_ranges]
        )
        selected = np.flatnonzero(is_candidate.take(search_ids))
        return search_ids[selected], blocks[selected]

    def _wand(
        self, search_ids: np.ndarray, blocks: np.ndarray, thresholds: np.ndarray
    ) -> list[tuple[int, int, float]]:
        """Score only pivots: each search's next entry whose upper bound meets its threshold."""
        unique_ids, search_ids = np.unique(search_ids, return_inverse=True)
        query_ids, entry_ranges = np.divmod(unique_ids, self._n_ranges)
        thresholds = thresholds[entry_ranges]
        row_indices = np.arange(len(unique_ids))
        cursors = self._next_from[blocks, 0]
        width = BLOCK_ENTRIES + 1
        matches = []
        while len(blocks):
            flat_indices = search_ids * width + cursors
            slot_bounds = np.bincount(
                flat_indices, self._block_max[blocks], len(unique_ids) * width
            )
            is_candidate = (
                slot_bounds.reshape(-1, width)[:, :-1].cumsum(axis=1) >= thresholds
            )
            pivots = is_candidate.argmax(axis=1)
            active = np.flatnonzero(is_candidate.any(axis=1)[search_ids])
            search_ids = search_ids[active]
            blocks = blocks[active]
            block_pivots = pivots[search_ids]
            scores = np.bincount(
                search_ids, self._weight_at[blocks, block_pivots], len(unique_ids)
            )
            hits = np.flatnonzero(scores >= thresholds[row_indices, pivots])
            entry_ids = entry_ranges[hits] * BLOCK_ENTRIES + pivots[hits]
            matches += zip(
                query_ids[hits].tolist(), entry_ids.tolist(), scores[hits].tolist()
            )
            cursors = self._next_from[blocks, block_pivots + 1]
        return matches


def _min_window_scores(
    posting_ids: np.ndarray, weights: np.ndarray, lengths: np.ndarray, window_size: int
) -> np.ndarray:
    """Return each entry's minimum score over sliding windows of `window_size` words.

    Shorter entries are scored as a single window. `posting_ids` holds the posting index of every
    word in every entry. Duplicate words within a window count once.
    """
    order = np.argsort(posting_ids, kind="stable")
    last_seen = np.full(len(posting_ids), -1)
    last_seen[order[1:]] = np.where(np.diff(posting_ids[order]) == 0, order[:-1], -1)
    n_windows = np.maximum(lengths - window_size + 1, 1)
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], n_windows)
    sizes = np.repeat(lengths, n_windows)
    scores = np.zeros(len(starts))
    for offset in range(window_size):
        indices = starts + np.minimum(offset, sizes - 1)
        scores += weights[posting_ids[indices]] * (
            (offset < sizes) & (last_seen[indices] < starts)
        )
    return np.minimum.reduceat(scores, lengths_to_offsets(n_windows)[:-1])
