"""NumPy and Arrow array helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text per slice, small enough for the derived arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 128


def slice_by_text_size(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about `SLICE_BYTES` of text each. A single text is never split."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    starts = find_run_starts((np.cumsum(sizes) - sizes) // SLICE_BYTES).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their `text` column."""
    return (
        batch[rows] for batch in batches for rows in slice_by_text_size(batch["text"])
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate integers; several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def contains(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of which values are present in the sorted array."""
    if not len(sorted_array):
        return np.zeros(len(values), bool)
    return (
        sorted_array.take(np.searchsorted(sorted_array, values), mode="clip") == values
    )


def lookup(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `keys`, or -1 if it is not found."""
    return pc.index_in(pa.array(values), pa.array(keys)).fill_null(-1).to_numpy()


def to_list_column(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.Array:
    """Build a list column from flat values and per-row lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_list_column(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flat values and per-row lengths, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(), lengths


def matrix_to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    return to_list_column(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_column_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack equal-length lists into a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)
