"""Static rANS (range asymmetric numeral system) entropy coder with interleaved lanes.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014).
Symbol i of a block is assigned to lane i modulo the number of lanes. Each lane has a 64-bit state.
All lanes advance in lockstep and share one stream of 32-bit words.
"""

from __future__ import annotations

import numpy as np

_STATE_LOWER_BOUND = 1 << 31
_MAX_LANES = 2048
# Each lane adds eight bytes of overhead, so short blocks use fewer lanes.
_SYMBOLS_PER_LANE = 256


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to a power of two, giving each observed symbol a frequency of at least 1."""
    is_present = counts > 0
    n_symbols = int(is_present.sum())
    if not n_symbols:
        return counts
    total = 1 << max(20, n_symbols.bit_length() + 4)
    frequencies = is_present + (counts / counts.sum() * (total - n_symbols)).astype(
        np.int64
    )
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes independent blocks using a shared frequency table indexed by symbol."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequency = frequencies.astype(np.uint64)
        self._first_slot = np.cumsum(self._frequency) - self._frequency
        self._symbol_at = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies
        )
        self._bits = len(self._symbol_at).bit_length() - 1

    def encode(self, symbols: np.ndarray) -> tuple[bytes, bytes]:
        """Encode a block, returning the lane states that initialize the decoder and the word stream."""
        frequencies = self._frequency[symbols]
        cumulative_freqs = self._first_slot[symbols]
        if not frequencies.all():
            raise ValueError("a symbol is missing from the frequency table")
        n_lanes = min(_MAX_LANES, 1 + len(symbols) // _SYMBOLS_PER_LANE)
        states = np.full(n_lanes, _STATE_LOWER_BOUND, "<u8")
        words = []
        for start in reversed(range(0, len(symbols), n_lanes)):
            frequency = frequencies[start : start + n_lanes]
            state = states[: len(frequency)]
            renorm_lanes = np.flatnonzero(state >= frequency << (63 - self._bits))
            words.append(state[renorm_lanes].astype("<u4"))
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << self._bits)
                + remainder
                + cumulative_freqs[start : start + n_lanes]
            )
        return states.tobytes(), b"".join(reversed(words))

    def decode(self, lane_states: bytes, stream: bytes, n_symbols: int) -> np.ndarray:
        """Decode a block into little-endian 32-bit symbols. Raises ValueError if it is corrupt."""
        states = np.frombuffer(lane_states, "<u8").copy()
        words = np.frombuffer(stream, "<u4")
        symbols, n_read = np.empty(n_symbols, "<u4"), 0
        for start in range(0, n_symbols, len(states)):
            state = states[: n_symbols - start]
            slot = state & ((1 << self._bits) - 1)
            symbols[start : start + len(state)] = symbol = self._symbol_at[slot]
            state >>= self._bits
            state *= self._frequency[symbol]
            state += slot - self._first_slot[symbol]
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            if n_read + len(renorm_lanes) > len(words):
                raise ValueError("damaged block: its stream ends too early")
            state[renorm_lanes] = (state[renorm_lanes] << 32) | words[
                n_read : n_read + len(renorm_lanes)
            ]
            n_read += len(renorm_lanes)
        if n_read != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError(
                "damaged block: its lanes do not return to their first state"
            )
        return symbols
