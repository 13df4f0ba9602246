"""Static range asymmetric numeral system (rANS) coder with interleaved lanes.

The id at index ``i`` of a block is encoded by lane ``i mod lanes``. Each lane has a 64-bit state, and all
lanes share one stream of 32-bit words, so each step is vectorized across lanes (Duda, Asymmetric numeral
systems, 2013; Giesen, Interleaved entropy coders, 2014). A checkpoint stores the lane states and the
stream offset, so the segment that follows it can be decoded independently.
"""

import zlib
from functools import cached_property
from typing import TypedDict

import numpy as np

# Between steps, every state is normalized to [2**31, 2**63).
STATE_LOWER_BOUND = 2**31
MOST_LANES = 2048
STEPS_PER_SEGMENT = 256


class Checkpoint(TypedDict):
    """Decoder state at the start of a segment: id offset, stream word offset, id count, lane states and id checksum."""

    position: int
    word: int
    length: int
    states: bytes
    ids_crc32: int


class CorruptBlockError(ValueError):
    """Raised when a stored block is truncated or fails checksum validation."""


def quantize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to integer frequencies that sum to a power of two. Every observed id gets at least 1."""
    is_present = counts > 0
    total = 2 ** max(20, int(is_present.sum()).bit_length() + 4)
    frequencies = is_present + (
        counts / max(counts.sum(), 1) * (total - is_present.sum())
    ).astype(np.int64)
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


def ids_checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4", copy=False))


class RansCoder:
    """Encodes and decodes blocks using a single frequency table from :func:`quantize_frequencies`, indexed by id."""

    def __init__(self, frequencies: np.ndarray):
        self._frequency = frequencies.astype(np.uint64)
        self._first_slot = np.cumsum(self._frequency) - self._frequency
        self._bits = int(frequencies.sum()).bit_length() - 1

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self._frequency), dtype=np.uint32),
            self._frequency.astype(np.int64),
        )

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[Checkpoint]]:
        """Encode a block into a word stream and checkpoints. Ids are encoded in reverse so they decode in order."""
        lanes = min(-(-len(ids) // STEPS_PER_SEGMENT), MOST_LANES)
        segment_size = lanes * STEPS_PER_SEGMENT
        frequencies = self._frequency.take(ids)
        first_slots = self._first_slot.take(ids)
        states = np.full(lanes, STATE_LOWER_BOUND, "<u8")
        words, n_words, snapshots = [], 0, []
        for position in reversed(range(0, len(ids), lanes)):
            frequency = frequencies[position : position + lanes]
            state = states[: len(frequency)]
            renorm_lanes = np.flatnonzero(state >> (63 - self._bits) >= frequency)
            words.append(state[renorm_lanes].astype("<u4"))
            n_words += len(renorm_lanes)
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << self._bits)
                + remainder
                + first_slots[position : position + lanes]
            )
            if position % segment_size == 0:
                snapshots.append(
                    (
                        position,
                        n_words,
                        states.tobytes(),
                        ids[position : position + segment_size],
                    )
                )
        checkpoints = [
            Checkpoint(
                position=start,
                word=n_words - words_after,
                length=len(segment),
                states=state_bytes,
                ids_crc32=ids_checksum(segment),
            )
            for start, words_after, state_bytes, segment in reversed(snapshots)
        ]
        return np.concatenate(words[::-1]).tobytes(), checkpoints

    def decode(self, stream: bytes, checkpoint: Checkpoint) -> np.ndarray:
        """Decode the ids of the segment that starts at ``checkpoint``."""
        words = np.frombuffer(stream, "<u4")
        word_offset = checkpoint["word"]
        states = np.frombuffer(checkpoint["states"], "<u8").copy()
        ids = np.empty(checkpoint["length"], "<u4")
        for position in range(0, len(ids), len(states)):
            state = states[: len(ids) - position]
            slot = state & (2**self._bits - 1)
            symbols = self._id_of_slot.take(slot.view(np.int64)).astype(np.intp)
            ids[position : position + len(state)] = symbols
            state[:] = (
                self._frequency.take(symbols) * (state >> self._bits)
                + slot
                - self._first_slot.take(symbols)
            )
            renorm_lanes = np.flatnonzero(state < STATE_LOWER_BOUND)
            if word_offset + len(renorm_lanes) > len(words):
                raise CorruptBlockError("the word stream ends too early")
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | words[word_offset : word_offset + len(renorm_lanes)]
            )
            word_offset += len(renorm_lanes)
        if ids_checksum(ids) != checkpoint["ids_crc32"]:
            raise CorruptBlockError("the decoded ids do not match their checksum")
        return ids
