"""Track JSON quotes and brace depth within the task that reads an input split.

Each task receives batches of `file_name`, `split_start`, `file_size` and `value` (the bytes up to
the next `}`), in file order.
"""

import re
import sys
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize this module with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_KEY_COLUMNS = ("file_name", "split_start", "file_size")

Batches = Iterator[pa.RecordBatch]


class SplitStartState(NamedTuple):
    """Quote count and brace depth at the start of a split, and whether it is last in its file."""

    quotes: int
    depth: int
    is_last: bool


def totals(batches: Batches) -> Batches:
    """Compute per-split statistics.

    `depths` holds the net depth change for both cases: starting outside a string and inside one.
    """
    for split_key, texts in _iter_splits(batches):
        size = 0
        quote_count = 0
        depth_deltas = [0, 0]
        opens_array = False
        for text in texts:
            if not size:
                opens_array = bool(re.match(rb"\s*\[", text))
            _, deltas, in_string, quote_count = _scan_braces(text, quote_count)
            depth_deltas = [
                depth_deltas[0] + int(deltas[~in_string].sum()),
                depth_deltas[1] + int(deltas[in_string].sum()),
            ]
            size += len(text)
        yield _make_single_row_batch(
            split_key,
            bytes=size,
            quotes=quote_count,
            depths=depth_deltas,
            opens_array=opens_array,
        )


def edges(starts: Mapping[tuple, SplitStartState], batches: Batches) -> Batches:
    """Count the `records` that end in each split and extract the text at its boundaries.

    `head` is the text through the first record end plus a closing `]`, or the whole split if no
    record ends in it. `tail` is the text after the last record end.
    """
    for split_key, texts in _iter_known_splits(starts, batches):
        record_count, head, tail = 0, [], []
        for text, ends in _iter_record_ends(texts, starts[split_key]):
            if len(ends):
                head = head or [*tail, text[: ends[0]], b"]"]
                record_count = record_count + len(ends)
                tail = [text[ends[-1] :]]
            else:
                tail.append(text)
        if starts[split_key].is_last:
            tail[-1] = tail[-1].removesuffix(b"}")
        if not record_count:
            head, tail = tail, []
        yield _make_single_row_batch(
            split_key, records=record_count, head=b"".join(head), tail=b"".join(tail)
        )


def inner_parts(
    starts: Mapping[tuple, SplitStartState],
    before: Mapping[tuple, int],
    part_bytes: int,
    batches: Batches,
) -> Batches:
    """Yield the records between each split's head and tail as JSON arrays of about `part_bytes`."""
    for split_key, texts in _iter_known_splits(starts, batches):
        record_count, buffer = 0, []
        for text, ends in _iter_record_ends(texts, starts[split_key]):
            offset, next_index = 0, 0
            if len(ends) and not record_count:
                record_count, offset, next_index = 1, ends[0], 1
            for last_index in np.flatnonzero(
                np.diff(ends // part_bytes, append=-1)
            ).tolist():
                if last_index >= next_index:
                    body = b"".join(
                        [b"[{}", *buffer, text[offset : ends[last_index]], b"]"]
                    )
                    yield _make_single_row_batch(
                        split_key,
                        body=body,
                        records_before=before[split_key] + record_count,
                    )
                    record_count += last_index + 1 - next_index
                    buffer = []
                    offset = ends[last_index]
                    next_index = last_index + 1
            if record_count:
                buffer.append(text[offset:])


def _iter_known_splits(
    starts: Mapping[tuple, SplitStartState], batches: Batches
) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    """Yield the splits of the files in `starts`, raising if their split boundaries have changed."""
    file_names = {name for name, *_ in starts}
    for split_key, texts in _iter_splits(batches):
        if split_key in starts:
            yield split_key, texts
        elif split_key[0] in file_names:
            raise RuntimeError(
                f"The splits of {split_key[0]} changed while it was read."
            )


def _iter_splits(batches: Batches) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    """Yield each split's key and text, batch by batch, restoring the `}` after every fragment."""

    def iter_segments() -> Iterator[tuple[tuple, bytes]]:
        for batch in filter(len, batches):
            name_changed, start_changed = (
                pc.not_equal(batch[key][1:], batch[key][:-1])
                for key in SPLIT_KEY_COLUMNS[:2]
            )
            boundaries = (
                np.flatnonzero(
                    pc.or_(name_changed, start_changed).to_numpy(zero_copy_only=False)
                )
                + 1
            )
            fragments = batch["value"].to_numpy(zero_copy_only=False)
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                split_key = tuple(
                    batch[key][start].as_py() for key in SPLIT_KEY_COLUMNS
                )
                yield split_key, b"}".join(fragments[start:end]) + b"}"

    for split_key, segments in groupby(iter_segments(), itemgetter(0)):
        yield split_key, map(itemgetter(1), segments)


def _scan_braces(
    text: bytes, quotes_before: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return each brace's position, depth delta and in-string flag, and the updated quote count."""
    codes = np.frombuffer(text.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8)
    quote_positions = np.flatnonzero(codes == ord('"'))
    brace_positions = np.flatnonzero((codes == ord("{")) | (codes == ord("}")))
    in_string = (
        quotes_before + np.searchsorted(quote_positions, brace_positions)
    ) % 2 == 1
    return (
        brace_positions,
        np.where(codes[brace_positions] == ord("{"), 1, -1),
        in_string,
        quotes_before + len(quote_positions),
    )


def _iter_record_ends(
    texts: Iterable[bytes], start_state: SplitStartState
) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield each text segment with the exclusive end offsets of the records that end in it."""
    quote_count, depth, _ = start_state
    for text in texts:
        positions, deltas, in_string, quote_count = _scan_braces(text, quote_count)
        positions = positions[~in_string]
        deltas = deltas[~in_string]
        yield text, positions[(deltas < 0) & (depth + np.cumsum(deltas) == 0)] + 1
        depth += int(deltas.sum())


def _make_single_row_batch(split_key: tuple, **fields: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(SPLIT_KEY_COLUMNS, split_key), **fields)]
    )
