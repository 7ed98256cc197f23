"""An adaptive context-mixing range coder for one block of token ids.

An id's probability is a weighted sum of three predictions: its frequency so far (order 0), whether it usually follows
the previous id (order 1), and whether it usually follows the previous two (order 2). The mixing weights track the
fraction of probability mass each order contributed in the same confidence context. The model is reset for each block
and uses only integer arithmetic, so blocks decode independently and identically on any machine.

A block is split into lanes of consecutive ids. Each lane has its own 64-bit range coder; the lanes advance in lockstep
and share the model, so each coding step takes only a few vectorized operations.

Layout, little-endian: ``HEADER`` (magic, number of ids, size of the alphabet field, CRC-32 of the ids as uint32), the
alphabet as a deflated bitmap, per-lane word counts (uint16), the words (uint32), and a CRC-32 of all preceding bytes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from tepalkit.errors import InputError
from tepalkit.llm.batches import sizes_to_offsets

MAGIC = b"TKR1"
HEADER = "<4sIII"
ID_LIMIT = 1 << 21
LANE_IDS = 512

_WEIGHT_BITS = 8
_MAX_FREQUENCY_BITS = 22
_ORDER2_SLOTS = 1 << 17
_CONFIDENCE_CONTEXTS = 32
_RESCALE_STEPS = frozenset({0, 1, 2, 4, 8, 16, 32, 64, 128, 256, 384})
_WORD = np.uint64(1 << 32)


class _MixingModel:
    """Context-mixing model that predicts the next symbol in each lane.

    Each context table entry is ``symbol << 2 | confidence``. A hit increments the confidence, a miss decrements it, and
    a miss at zero confidence replaces the entry.
    """

    def __init__(self, n_symbols: int, n_lanes: int) -> None:
        self.frequency_bits = min(n_symbols.bit_length() + 4, _MAX_FREQUENCY_BITS)
        self.total_bits = self.frequency_bits + _WEIGHT_BITS
        self.counts = np.zeros(n_symbols, np.int64)
        self.tables = np.zeros(n_symbols, np.int32), np.zeros(_ORDER2_SLOTS, np.int32)
        self.contexts = np.zeros(n_lanes, np.intp), np.zeros(n_lanes, np.intp)
        # A confidence context (``situation``) encodes both confidences and whether the two predictions agree.
        # ``credits`` accumulates each order's EM responsibility per confidence context.
        self.credits = np.full((3, _CONFIDENCE_CONTEXTS), 1 << _WEIGHT_BITS)
        self.uncounted: list[tuple[np.ndarray, np.ndarray]] = []

    def predict(self, step: int) -> None:
        if step in _RESCALE_STEPS:
            self._rescale()
        self.entries = [
            table.take(context) for table, context in zip(self.tables, self.contexts)
        ]
        self.guesses = [entry >> 2 for entry in self.entries]
        self.confidences = [entry & 3 for entry in self.entries]
        self.situation = (
            self.confidences[0] * 8
            + self.confidences[1] * 2
            + (self.guesses[0] == self.guesses[1])
        )
        conf_contexts = self.situation.astype(np.intp)
        self.masses = [masses.take(conf_contexts) for masses in self.guess_masses]
        self.order0_weight = self.order0_weights.take(conf_contexts)

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Find the symbols whose intervals contain ``points``. Subtracting both predictions' mass leaves order 0."""
        if self.symbol_of_slot is None:
            self.symbol_of_slot = np.repeat(
                np.arange(len(self.counts), dtype=np.int32), self.frequencies
            )
        (pred1, pred2), (mass1, mass2) = self.guesses, self.masses
        offset1 = (
            points
            - self.order0_weight * self.cumulative.take(pred1)
            - mass2 * (pred2 < pred1)
        )
        offset2 = (
            points
            - self.order0_weight * self.cumulative.take(pred2)
            - mass1 * (pred1 <= pred2)
        )
        pred_mass = np.minimum(np.maximum(offset1, 0), mass1) + np.minimum(
            np.maximum(offset2, 0), mass2
        )
        return self.symbol_of_slot.take((points - pred_mass) // self.order0_weight)

    def consume(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval, out of ``2 ** total_bits``, and update the model."""
        index = symbols.astype(np.intp)
        start = self.order0_weight * self.cumulative.take(index)
        size = self.order0_weight * self.frequencies.take(index)
        outcome = self.situation * 4
        replacement = symbols * 4
        for order, (entry, pred, confidence) in enumerate(
            zip(self.entries, self.guesses, self.confidences)
        ):
            hit = (pred == symbols).astype(np.int32)
            start += self.masses[order] * (pred < symbols)
            size += self.masses[order] * hit
            outcome += hit << order
            new_confidence = np.minimum(confidence + 2 * hit - 1, 3)
            updated = entry - confidence + new_confidence
            self.tables[order][self.contexts[order]] = updated + (
                (replacement - updated) & (new_confidence >> 31)
            )
        self.uncounted.append((symbols, outcome))
        self.contexts = index, (self.contexts[0] * 40503 + index) & (_ORDER2_SLOTS - 1)
        return start.astype(np.uint64), size.astype(np.uint64)

    def _rescale(self) -> None:
        """Recompute order-0 frequencies and mixing weights from the counts, keeping every probability nonzero."""
        if self.uncounted:
            symbols, outcomes = map(np.concatenate, zip(*self.uncounted))
            self.counts += np.bincount(symbols, minlength=len(self.counts))
            self.credits = self.credits // 2 + self._earned(symbols, outcomes) + 1
            self.uncounted.clear()
        smoothed = 4 * self.counts + 1
        free_slots = (1 << self.frequency_bits) - len(smoothed)
        self.frequencies = (1 + smoothed * free_slots // smoothed.sum()).astype(
            np.int32
        )
        self.cumulative = sizes_to_offsets(self.frequencies).astype(np.int32)
        self.symbol_of_slot = None
        weights = (
            self.credits[1:] * ((1 << _WEIGHT_BITS) - 1) // self.credits.sum(axis=0)
        )
        self.guess_masses = (weights << self.frequency_bits).astype(np.int32)
        self.order0_weights = ((1 << _WEIGHT_BITS) - weights.sum(axis=0)).astype(
            np.int32
        )

    def _earned(self, symbols: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
        """Compute each order's responsibility from its contribution to the symbols' intervals (an online EM step).

        An outcome is the confidence context followed by one hit bit per prediction.
        """
        total = (
            np.bincount(outcomes, minlength=4 * _CONFIDENCE_CONTEXTS)
            .reshape(-1, 4)
            .sum(axis=1)
            << _WEIGHT_BITS
        )
        hits = np.flatnonzero(outcomes & 3 > 0)
        outcomes = outcomes.take(hits)
        conf_contexts = (outcomes >> 2).astype(np.intp)
        masses = [
            self.guess_masses[order].take(conf_contexts) * (outcomes >> order & 1)
            for order in (0, 1)
        ]
        sizes = sum(
            masses,
            self.order0_weights.take(conf_contexts)
            * self.frequencies.take(symbols.take(hits)),
        )
        ratios = (mass // ((sizes >> _WEIGHT_BITS) + 1) for mass in masses)
        order_totals = [
            np.bincount(conf_contexts, ratio, _CONFIDENCE_CONTEXTS).astype(np.int64)
            for ratio in ratios
        ]
        return np.stack([total - sum(order_totals), *order_totals])


def encode_block(ids: np.ndarray) -> bytes:
    """Compress one or more ids below ``ID_LIMIT``."""
    present = np.bincount(ids) > 0
    n_lanes, n_steps = _lane_shape(len(ids))
    symbols = np.pad(
        (np.cumsum(present, dtype=np.int32) - 1).take(ids),
        (0, n_lanes * n_steps - len(ids)),
    )
    model = _MixingModel(int(present.sum()), n_lanes)

    low = np.zeros(n_lanes, np.uint64)
    width = np.full(n_lanes, ~np.uint64(0))
    words = np.zeros((n_steps + 1, n_lanes), np.uint32)
    carries = np.zeros((n_steps + 1, n_lanes), bool)
    emitted = np.ones((n_steps + 1, n_lanes), bool)
    for step, step_symbols in enumerate(symbols.reshape(n_lanes, n_steps).T.copy()):
        model.predict(step)
        start, size = model.consume(step_symbols)
        unit = width >> model.total_bits
        start *= unit
        low += start
        width = unit * size
        carries[step], words[step], emitted[step] = (
            low < start,
            low >> 32,
            width < _WORD,
        )
        shift = emitted[step].astype(np.uint64) << 5
        low <<= shift
        width <<= shift
    # Flush each lane with the first multiple of 2 ** 32 inside its final interval.
    last = low + (_WORD - 1)
    carries[n_steps], words[n_steps] = last < low, last >> 32

    alphabet = zlib.compress(np.packbits(present))
    body = b"".join(
        [
            struct.pack(
                HEADER, MAGIC, len(ids), len(alphabet), zlib.crc32(ids.astype("<u4"))
            ),
            alphabet,
            emitted.sum(axis=0, dtype="<u2").tobytes(),
            _concat_lane_words(words, carries, emitted).tobytes(),
        ]
    )
    return body + struct.pack("<I", zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into little-endian uint32 ids. Raises ``InputError`` if the block is corrupt."""
    body = block[:-4]
    if not body.startswith(MAGIC) or block[-4:] != struct.pack("<I", zlib.crc32(body)):
        raise InputError(
            "a block of token ids is damaged: its bytes do not match their checksum"
        )
    _, n_ids, alphabet_size, checksum = struct.unpack_from(HEADER, body)
    n_lanes, n_steps = _lane_shape(n_ids)
    lanes_start = struct.calcsize(HEADER) + alphabet_size
    bitmap = np.frombuffer(
        zlib.decompress(body[struct.calcsize(HEADER) : lanes_start]), np.uint8
    )
    alphabet = np.flatnonzero(np.unpackbits(bitmap)).astype("<u4")
    offsets = sizes_to_offsets(np.frombuffer(body, "<u2", n_lanes, lanes_start))
    words = np.insert(
        np.frombuffer(body, "<u4", offset=lanes_start + 2 * n_lanes), offsets[1:], 0
    ).astype(np.uint64)

    model = _MixingModel(len(alphabet), n_lanes)
    cursor = offsets[:-1] + np.arange(n_lanes) + 1
    code_offset = words[cursor - 1] << 32 | words[cursor]
    width = np.full(n_lanes, ~np.uint64(0))
    symbols = np.empty((n_steps, n_lanes), np.int32)
    for step in range(n_steps):
        model.predict(step)
        unit = width >> model.total_bits
        symbols[step] = model.symbols_at((code_offset // unit).astype(np.int32))
        start, size = model.consume(symbols[step])
        code_offset -= unit * start
        width = unit * size
        needs_refill = (width < _WORD).astype(np.uint64)
        cursor += needs_refill.view(np.int64)
        shift = needs_refill << 5
        code_offset = code_offset << shift | words.take(cursor) * needs_refill
        width <<= shift

    ids = alphabet.take(symbols.T.ravel()[:n_ids])
    if zlib.crc32(ids) != checksum:
        raise InputError(
            "a block of token ids is damaged: its ids do not match their checksum"
        )
    return ids


def _lane_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes and ids per lane for a block of ``n_ids`` ids."""
    n_lanes = -(-n_ids // LANE_IDS)
    return n_lanes, -(-n_ids // n_lanes)


def _concat_lane_words(
    words: np.ndarray, carries: np.ndarray, emitted: np.ndarray
) -> np.ndarray:
    """Propagate each carry to the previously emitted word, then concatenate the emitted words lane by lane."""
    pending = np.zeros(words.shape[1], bool)
    for word, carry, is_emitted in zip(words[::-1], carries[::-1], emitted[::-1]):
        word += pending
        pending = carry | (pending & (~is_emitted | (word == 0)))
    return words.T.ravel().compress(emitted.T.ravel()).astype("<u4")
