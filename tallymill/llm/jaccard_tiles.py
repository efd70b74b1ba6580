"""Exact similarity join within a single size-bounded tile of shingle sets.

Uses two optimizations from Wang et al., "Leveraging Set Relations in Exact Set Similarity Join"
(2017): skipping index block entries by position, and reusing the results of a very similar set.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.arrays import (
    contains,
    distinct,
    to_list_column,
    flatten_list_column,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from tallymill.llm.words import Words, hash_ngrams


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles.

    Only ASCII letters are lowercased. A text with fewer than `shingle_words` words has one
    shingle, and a text with no words has none.
    """
    words = Words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    ngram_hashes = hash_ngrams(word_hashes, shingle_words).view(np.int64)
    return [
        (
            distinct(ngram_hashes[start : end - shingle_words + 1])
            if end - start >= shingle_words
            else hash_ngrams(word_hashes[start:end], end - start).view(np.int64)
        )
        for start, end in words.spans()
    ]


def join_tile(tile: pa.Table, shingle_words: int, threshold: Fraction) -> pa.Table:
    """Find the links within one slice of a family, or between the tile's two slices.

    Pairs of visitors are skipped because they are compared in one of their own families. Each
    linked set is returned once, with the minimum reachable set id (`root`) and the total `copies`
    of its matches.
    """
    tile = tile.sort_by("set_id")
    set_ids, copies, slices, is_visitor = (
        tile[name].to_numpy() for name in ("set_id", "copies", "slice", "visitor")
    )
    probe_rows = np.flatnonzero(slices == tile["high_slice"][0].as_py())
    indexed_rows = np.flatnonzero(slices == tile["low_slice"][0].as_py())
    sets = build_shingle_sets(tile["text"], shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    index = _PositionIndex(tile, sizes, indexed_rows, threshold)
    overlaps = _OverlapCounter(sets, sizes)

    roots = np.arange(len(sets))
    link_counts = np.zeros(len(sets), np.int64)
    # Similar sets usually share their smallest hashes, so this sort order keeps them adjacent.
    for probe in sorted(probe_rows, key=lambda row: sets[row][:4].tolist()):
        candidates = index.candidates(probe)
        is_new_pair = (candidates < probe) | (slices[candidates] != slices[probe])
        candidates = candidates[
            is_new_pair & ~(is_visitor[probe] & is_visitor[candidates])
        ]
        if not len(candidates):
            continue
        min_overlap = _min_required_overlap(sizes[probe] + sizes[candidates], threshold)
        matches = candidates[overlaps.between(sets[probe], candidates) >= min_overlap]
        link_counts[probe] += copies[matches].sum()
        link_counts[matches] += copies[probe]
        roots_to_merge = distinct(roots[np.append(matches, probe)])
        if len(roots_to_merge) > 1:
            roots[contains(roots_to_merge, roots)] = roots_to_merge[0]
    return pa.table(
        {"set_id": set_ids, "root": set_ids[roots], "links": link_counts}
    ).filter(link_counts > 0)


def compute_centre(members: pa.Table, shingle_words: int) -> pa.Table:
    """Compute a family's `centre`: the shingles present in more than half of the given members."""
    all_shingles = np.concatenate(build_shingle_sets(members["text"], shingle_words))
    shingles, counts = np.unique(all_shingles, return_counts=True)
    centre = shingles[2 * counts > members.num_rows]
    return pa.table(
        {
            "family": members["family"][:1],
            "centre": to_list_column(centre, [len(centre)]),
        }
    )


def select_core_members(
    members: pa.Table, centre: pa.Table, shingle_words: int, threshold: Fraction
) -> pa.Table:
    """Select the members close enough to the centre C that any two are guaranteed to match.

    Sets A and B share at least |A & C| + |B & C| - |C| shingles, and a match requires an overlap
    of t / (1 + t) * (|A| + |B|). Both expressions split into one term per set, so each set can be
    checked independently against its half of the inequality.
    """
    centre_shingles, _ = flatten_list_column(centre["centre"])
    overlap_ratio = threshold / (1 + threshold)
    is_core = [
        2 * int(contains(centre_shingles, shingles).sum()) - len(centre_shingles)
        >= 2 * overlap_ratio * len(shingles)
        for shingles in build_shingle_sets(members["text"], shingle_words)
    ]
    return members.select(["set_id", "family"]).filter(pa.array(is_core, pa.bool_()))


def _min_required_overlap(size_sums: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(
        -threshold.numerator
        * size_sums
        // (threshold.numerator + threshold.denominator)
    )


class _PositionIndex:
    """Inverted index from prefix shingles to sets, blocked by set size and sorted by position.

    If a pair's first common shingle is at position p of a set, their overlap is at most size - p.
    Once an entry's bound is below the required overlap, the rest of its block can be skipped.
    """

    def __init__(
        self,
        tile: pa.Table,
        sizes: np.ndarray,
        indexed_rows: np.ndarray,
        threshold: Fraction,
    ):
        self._sizes, self._threshold = sizes, threshold
        self._shingles, lengths = flatten_list_column(tile["prefix"])
        self._offsets = lengths_to_offsets(lengths)
        self._positions = concat_ranges(tile["n_private"].to_numpy(), lengths)

        entries = concat_ranges(self._offsets[indexed_rows], lengths[indexed_rows])
        entry_rows = np.repeat(indexed_rows, lengths[indexed_rows])
        order = np.lexsort(
            (self._positions[entries], sizes[entry_rows], self._shingles[entries])
        )
        entries = entries[order]
        self._holders = entry_rows[order]
        self._block_starts = find_run_starts(
            self._shingles[entries], sizes[self._holders]
        )
        self._block_shingles = self._shingles[entries[self._block_starts]]
        self._block_sizes = sizes[self._holders[self._block_starts]]
        blocks = (
            np.searchsorted(self._block_starts, np.arange(len(entries)), "right") - 1
        )
        self._block_and_position = blocks << 32 | self._positions[entries]

    def candidates(self, probe: int) -> np.ndarray:
        prefix_slice = slice(self._offsets[probe], self._offsets[probe + 1])
        blocks, counts = _find_positions(
            self._block_shingles, self._shingles[prefix_slice]
        )
        size = self._sizes[probe]
        block_sizes = self._block_sizes[blocks]
        min_overlap = _min_required_overlap(size + block_sizes, self._threshold)
        can_match = (
            np.minimum(
                size - np.repeat(self._positions[prefix_slice], counts), block_sizes
            )
            >= min_overlap
        )
        blocks = blocks[can_match]
        max_position = (block_sizes - min_overlap)[can_match]
        starts = self._block_starts[blocks]
        ends = np.searchsorted(
            self._block_and_position, blocks << 32 | max_position, "right"
        )
        is_candidate = np.zeros(len(self._sizes), bool)
        is_candidate[self._holders[concat_ranges(starts, ends - starts)]] = True
        return np.flatnonzero(is_candidate)


class _OverlapCounter:
    """Compute exact intersection sizes, incrementally from a very similar set when possible.

    Caches the overlaps of the base set, the last one compared in full. For a set close to the
    base, only the added and removed shingles are looked up.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self._sizes = sizes
        self._offsets = lengths_to_offsets(sizes)
        self._shingles = np.concatenate(sets)
        self._base = self._shingles[:0]
        self._base_overlaps = np.full(len(sets), -1)
        self._ordered = self._holders = None

    def between(self, shingles: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        added = shingles[~contains(self._base, shingles)]
        removed = self._base[~contains(shingles, self._base)]
        if 2 * (len(added) + len(removed)) > len(shingles):
            self._base, self._base_overlaps[:] = shingles, -1
            return self._with_base(candidates)
        return (
            self._with_base(candidates)
            + (self._held(added) - self._held(removed))[candidates]
        )

    def _with_base(self, candidates: np.ndarray) -> np.ndarray:
        uncached = candidates[self._base_overlaps[candidates] < 0]
        uncached_shingles = self._shingles[
            concat_ranges(self._offsets[uncached], self._sizes[uncached])
        ]
        cumulative_overlap = lengths_to_offsets(contains(self._base, uncached_shingles))
        self._base_overlaps[uncached] = np.diff(
            cumulative_overlap[lengths_to_offsets(self._sizes[uncached])]
        )
        return self._base_overlaps[candidates]

    def _held(self, shingles: np.ndarray) -> np.ndarray:
        """Count how many shingles from a small array occur in each set of the tile."""
        if self._ordered is None:
            order = np.argsort(self._shingles)
            self._ordered = self._shingles[order]
            self._holders = np.repeat(np.arange(len(self._sizes)), self._sizes)[order]
        positions, _ = _find_positions(self._ordered, shingles)
        return np.bincount(self._holders[positions], minlength=len(self._sizes))


def _find_positions(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all indices of `values` in a sorted array, and the match count for each value."""
    starts = np.searchsorted(sorted_array, values)
    counts = np.searchsorted(sorted_array, values, "right") - starts
    return concat_ranges(starts, counts), counts
