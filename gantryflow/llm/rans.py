"""A static range asymmetric numeral system (Duda, 2013) with interleaved lanes (Giesen, 2014).

Symbol i of a block is assigned to lane i modulo the number of lanes. Each step is vectorized
across all lanes, which share one stream of 32-bit words.
"""

import numpy as np

PRECISION_BITS = 20
LANE_SYMBOLS = 512

_SLOTS = 1 << PRECISION_BITS
_WORD_BITS = 32
# Renormalization keeps each lane's state in [2 ** 31, 2 ** 63).
_MIN_STATE = 1 << 31
_OVERFLOW_SHIFT = 63 - PRECISION_BITS


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to ``2 ** PRECISION_BITS``, keeping every positive count positive."""
    is_present = counts > 0
    remaining_slots = _SLOTS - int(is_present.sum())
    if remaining_slots < 0:
        raise ValueError(f"at most {_SLOTS} different symbols can be coded")
    frequencies = is_present + (counts / max(counts.sum(), 1) * remaining_slots).astype(
        np.int64
    )
    frequencies[counts.argmax()] += _SLOTS - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes independent blocks using one table from ``scale_frequencies``."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = np.asarray(frequencies, np.int64)
        if self._frequencies.sum() != _SLOTS:
            raise ValueError("the frequency table is damaged")
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        self._symbols = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), self._frequencies
        )

    def encode(self, symbols: np.ndarray) -> tuple[bytes, bytes]:
        """Encode a block and return the decoder's initial lane states and the word stream."""
        frequencies = self._frequencies.take(symbols)
        starts = self._starts.take(symbols)
        if not frequencies.all():
            raise ValueError("a symbol is missing from the frequency table")
        num_lanes = len(symbols) // LANE_SYMBOLS + 1
        states = np.full(num_lanes, _MIN_STATE, "<i8")
        words = []
        for offset in reversed(range(0, len(symbols), num_lanes)):
            frequency = frequencies[offset : offset + num_lanes]
            state = states[: len(frequency)]
            (overflow_lanes,) = (state >> _OVERFLOW_SHIFT >= frequency).nonzero()
            words.append(state[overflow_lanes].astype("<u4").tobytes())
            state[overflow_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << PRECISION_BITS)
                + remainder
                + starts[offset : offset + num_lanes]
            )
        return states.tobytes(), b"".join(reversed(words))

    def decode(self, initial_states: bytes, stream: bytes, count: int) -> np.ndarray:
        """Decode ``count`` symbols. Raise ``ValueError`` if the stream does not end cleanly."""
        states = np.frombuffer(initial_states, "<i8").copy()
        words = np.frombuffer(stream, "<u4")
        symbols = np.empty(count, "<u4")
        position = 0
        for offset in range(0, count, len(states)):
            state = states[: count - offset]
            slot = state & (_SLOTS - 1)
            symbols[offset : offset + len(state)] = symbol = self._symbols.take(slot)
            state >>= PRECISION_BITS
            state *= self._frequencies.take(symbol)
            state += slot - self._starts.take(symbol)
            (underflow_lanes,) = (state < _MIN_STATE).nonzero()
            position += len(underflow_lanes)
            if position > len(words):
                break
            state[underflow_lanes] = (
                state[underflow_lanes] << _WORD_BITS
                | words[position - len(underflow_lanes) : position]
            )
        if position != len(words) or (states != _MIN_STATE).any():
            raise ValueError("the block is damaged")
        return symbols
