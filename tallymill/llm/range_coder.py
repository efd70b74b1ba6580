"""Adaptive context-mixing range coder for blocks of token ids.

An id's probability is a weighted sum of three predictions: the frequencies of all ids seen so far
(order 0), the most likely id given the previous id (order 1), and the most likely id given the
previous two (order 2). Predictions and weights are learned during coding and reset for every
block, so each block can be decoded independently.

The ids are split into equal-length lanes. Each lane has its own coder state and all lanes share
the model, so each step codes one id per lane with a few vectorized operations.

Block layout (little-endian):

    4 bytes   "TMC1"
    uint32    number of ids
    uint32    vocabulary size
    uint32    CRC-32 of the ids as uint32
    uint16    number of code words, one entry per lane
    uint32    code words, concatenated in lane order
    uint32    CRC-32 of all preceding bytes
"""

import struct
import zlib

import numpy as np

from tallymill.llm.arrays import lengths_to_offsets

MAX_VOCABULARY = 1 << 19

_MAGIC = b"TMC1"
_HEADER = "<4sIII"
_LANE_IDS = 512

_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_PROBABILITY_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_ORDER2_SLOTS = 1 << 17
_REFRESH_STEPS = 128

_FULL_RANGE = 1 << 63
_MIN_RANGE = 1 << 31

# Predictions are packed as id * 4 + confidence. These are the (miss, hit) deltas per confidence.
_CONFIDENCE_STEP = np.array([0, 1, -1, 1, -1, 1, -1, 0])


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress token ids in the range [0, `vocab_size`) into a block."""
    if not 0 < vocab_size <= MAX_VOCABULARY:
        raise ValueError(
            f"A vocabulary must have 1 to {MAX_VOCABULARY} ids, not {vocab_size}."
        )
    if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
        raise ValueError(f"Ids must be at least 0 and below {vocab_size}.")
    n_lanes, n_steps = _lane_shape(len(ids))
    ids_by_step = (
        np.pad(ids, (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T.copy()
    )
    model = _MixingModel(vocab_size, n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    range_size = np.full(n_lanes, _FULL_RANGE, np.uint64)
    code_words = np.zeros((n_steps + 1, n_lanes), np.uint64)
    n_written = np.zeros(n_lanes, np.int64)
    for step_ids in ids_by_step:
        model.predict()
        start, width = model.observe(step_ids.astype(np.int64))
        range_size >>= _PROBABILITY_BITS
        low += range_size * start
        range_size *= width
        renorm_lanes = np.flatnonzero(range_size < _MIN_RANGE)
        renorm_low = low[renorm_lanes]
        positions = n_written[renorm_lanes]
        code_words.put(positions * n_lanes + renorm_lanes, renorm_low >> 31)
        n_written[renorm_lanes] = positions + 1
        low[renorm_lanes] = (renorm_low & (_MIN_RANGE - 1)) << 32
        range_size[renorm_lanes] <<= 32
    code_words[n_written, np.arange(n_lanes)] = (low + (_MIN_RANGE - 1)) >> 31

    code = code_words.T[np.arange(n_steps + 1) <= n_written[:, None]]
    while (carries := code >> 32).any():
        code &= 0xFFFFFFFF
        code[:-1] += carries[1:]
    header = struct.pack(_HEADER, _MAGIC, len(ids), vocab_size, _checksum(ids))
    body = (
        header + (n_written + 1).astype("<u2").tobytes() + code.astype("<u4").tobytes()
    )
    return body + struct.pack("<I", zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into uint32 token ids, or raise `ValueError` if it is corrupt."""
    if block[:4] != _MAGIC or struct.pack("<I", zlib.crc32(block[:-4])) != block[-4:]:
        raise ValueError("Damaged token block: its bytes do not match their checksum.")
    _, n_ids, vocab_size, checksum = struct.unpack_from(_HEADER, block)
    n_lanes, n_steps = _lane_shape(n_ids)
    body = block[struct.calcsize(_HEADER) : -4]
    offsets = lengths_to_offsets(np.frombuffer(body, "<u2", n_lanes))
    # The decoder reads one word past the end of each lane, and that word must be zero.
    code_words = np.insert(
        np.frombuffer(body, "<u4", offset=2 * n_lanes), offsets[1:], 0
    )
    cursor = offsets[:-1] + np.arange(n_lanes) + 2
    code = code_words[cursor - 2].astype(np.uint64) << 32 | code_words[cursor - 1]

    model = _MixingModel(vocab_size, n_lanes)
    range_size = np.full(n_lanes, _FULL_RANGE, np.uint64)
    ids_by_step = np.empty((n_steps, n_lanes), "<u4")
    for step in range(n_steps):
        model.predict()
        range_size >>= _PROBABILITY_BITS
        # Two code words are one bit wider than the encoder's 63-bit window.
        scale = range_size << 1
        ids_by_step[step] = step_ids = model.id_at((code // scale).view(np.int64))
        start, width = model.observe(step_ids)
        code -= scale * start
        range_size *= width
        renorm_lanes = np.flatnonzero(range_size < _MIN_RANGE)
        positions = cursor[renorm_lanes]
        code[renorm_lanes] = code[renorm_lanes] << 32 | code_words[positions]
        cursor[renorm_lanes] = positions + 1
        range_size[renorm_lanes] <<= 32
    ids = ids_by_step.T.ravel()[:n_ids]
    if _checksum(ids) != checksum:
        raise ValueError("Damaged token block: its ids do not match their checksum.")
    return ids


class _ContextPredictor:
    """Predicts the next id for each context using a streaming majority vote."""

    def __init__(self, n_contexts: int, n_lanes: int):
        self._table = np.zeros(n_contexts, np.int64)
        self.context = np.zeros(n_lanes, np.int64)

    def predict(self) -> None:
        self._entry = self._table.take(self.context)
        self.guess, self.confidence = self._entry >> 2, self._entry & 3

    def observe(self, ids: np.ndarray) -> np.ndarray:
        """Update the table with the observed ids and return a mask of correct predictions."""
        hit = ids == self.guess
        transition = self.confidence * 2 + hit
        updated = self._entry + _CONFIDENCE_STEP.take(transition)
        self._table.put(self.context, updated + (transition == 0) * (ids * 4 - updated))
        return hit


class _MixingModel:
    """Assigns each id a probability interval within [0, 2 ** `_PROBABILITY_BITS`), in id order.

    The mixing weights depend on a lane's state: the confidence of the order-1 and order-2
    predictions, and whether they agree.
    """

    def __init__(self, vocab_size: int, n_lanes: int):
        self._order1 = _ContextPredictor(vocab_size, n_lanes)
        self._order2 = _ContextPredictor(_ORDER2_SLOTS, n_lanes)
        self._id_counts = np.zeros(vocab_size, np.int64)
        # Hit counts per state: neither prediction, order 1 only, order 2 only, and both.
        self._outcome_counts = np.tile(np.array([4, 1, 1, 0]), (32, 1))
        self._recent_ids = []
        self._recent_outcomes = []
        self._steps = 0
        self._refresh()

    def predict(self) -> None:
        """Look up the predictions and mixing weights for the next id in every lane."""
        order1, order2 = self._order1, self._order2
        order1.predict()
        order2.predict()
        self._state = (
            order1.confidence * 8
            + order2.confidence * 2
            + (order1.guess == order2.guess)
        )
        self._mass1, self._mass2 = self._masses1.take(self._state), self._masses2.take(
            self._state
        )
        self._weight0 = (1 << _WEIGHT_BITS) - (
            (self._mass1 + self._mass2) >> _FREQUENCY_BITS
        )

    def id_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain `targets`.

        Subtracting the probability mass of both predictions reduces this to an order-0 lookup.
        """
        if self._owners is None:
            ids = np.arange(
                len(self._widths), dtype=np.min_scalar_type(len(self._widths))
            )
            self._owners = np.repeat(ids, self._widths)
        pred1 = self._order1.guess
        pred2 = self._order2.guess
        start1 = self._weight0 * self._starts.take(pred1) + self._mass2 * (
            pred1 > pred2
        )
        start2 = self._weight0 * self._starts.take(pred2) + self._mass1 * (
            pred1 <= pred2
        )
        predicted_mass = np.minimum(np.maximum(targets - start1, 0), self._mass1)
        predicted_mass += np.minimum(np.maximum(targets - start2, 0), self._mass2)
        return self._owners.take((targets - predicted_mass) // self._weight0).astype(
            np.int64
        )

    def observe(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and width of each observed id, and update the model."""
        order1, order2 = self._order1, self._order2
        hit1 = order1.observe(ids)
        hit2 = order2.observe(ids)
        start = self._weight0 * self._starts.take(ids)
        start += self._mass1 * (ids > order1.guess) + self._mass2 * (ids > order2.guess)
        width = (
            self._weight0 * self._widths.take(ids)
            + self._mass1 * hit1
            + self._mass2 * hit2
        )

        order1.context, order2.context = ids, (order1.context * 40503 + ids) & (
            _ORDER2_SLOTS - 1
        )
        self._recent_ids.append(ids)
        self._recent_outcomes.append(self._state * 4 + (hit2 * np.uint8(2) + hit1))
        self._steps += 1
        if self._steps % _REFRESH_STEPS == 0 or self._steps in (1, 2, 4, 8, 16, 32, 64):
            self._count_recent()
            self._refresh()
        return start.view(np.uint64), width.view(np.uint64)

    def _count_recent(self) -> None:
        ids = np.concatenate(self._recent_ids)
        outcomes = np.concatenate(self._recent_outcomes)
        self._id_counts += np.bincount(ids, minlength=len(self._id_counts))
        self._outcome_counts += np.bincount(outcomes, minlength=128).reshape(32, 4)
        self._recent_ids, self._recent_outcomes = [], []

    def _refresh(self) -> None:
        """Recompute probabilities from counts, using integers for cross-platform determinism."""
        counts = self._id_counts * 32 + 1
        self._widths = (
            counts * ((1 << _FREQUENCY_BITS) - len(counts)) // counts.sum() + 1
        )
        self._starts, self._owners = lengths_to_offsets(self._widths), None
        _, order1_only, order2_only, both = self._outcome_counts.T
        max_weight = (1 << _WEIGHT_BITS) - 1
        totals = self._outcome_counts.sum(axis=1)
        self._masses1 = (max_weight * order1_only // totals) << _FREQUENCY_BITS
        self._masses2 = (max_weight * (order2_only + both) // totals) << _FREQUENCY_BITS


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = max(-(-n_ids // _LANE_IDS), 1)
    return n_lanes, -(-n_ids // n_lanes)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
