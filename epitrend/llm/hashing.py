"""Vectorised hashes of words, word windows and byte windows.

A span's hash is a polynomial in the values it holds, modulo 2**64, taken as the
difference of two running sums and moved to a common origin by the inverse
power; a final mix spreads the bits. Equal spans have equal hashes wherever they
stand, and a whole batch of texts takes a few array operations.
"""

from __future__ import annotations

import numpy as np

from epitrend.workers import ship_with_tasks

ship_with_tasks(__name__)

SPACES = bytes([32, *range(9, 14)])
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def byte_values(seed: int = 1) -> np.ndarray:
    """A random odd 64-bit value for each byte."""
    return np.random.default_rng(seed).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each value's bits over the whole word."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended as longer inputs come."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            room = max(size, 2 * len(self.up))
            for name, factor in (("up", self.base), ("down", self.inverse)):
                steps = np.full(room, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:size], self.down[:size]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(values: np.ndarray, width: int, powers: Powers) -> np.ndarray:
    """Hash of each run of ``width`` values; none when there are fewer."""
    starts = np.arange(max(0, len(values) - width + 1))
    return span_hashes(values, starts, starts + width, powers)


def word_spans(data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of bytes that are not separators (a table of 256 booleans)."""
    apart = np.ones(len(data) + 2, np.int8)
    apart[1:-1] = separators[data]
    edges = np.flatnonzero(np.diff(apart))
    return edges[0::2], edges[1::2]


def byte_table(members: bytes) -> np.ndarray:
    """256 booleans, true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table
