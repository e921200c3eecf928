"""64-bit hashes of spans of bytes, for all spans of a buffer at once.

A span's hash is the sum of a random number per byte value times a power of an odd
base, modulo 2^64. A running sum gives every span in constant time. Equal spans have
equal hashes wherever they stand.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; kept and grown as needed."""
    global _powers, _inverse
    if len(_powers) < size:
        size = max(size, 1 << 20)
        with np.errstate(over="ignore"):
            up = np.full(size, _BASE, np.uint64)
            down = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
            up[0] = down[0] = 1
            _powers, _inverse = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers, _inverse


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value's information over all its bits; one to one."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class SpanHasher:
    """Hashes of spans of one buffer."""

    def __init__(self, data: np.ndarray):
        powers, self._down = _tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def word_spans(inside: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of each run of true values that stays inside one text.

    `edges` holds where each text starts, and the end of the last.
    """
    if len(inside) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    heads = edges[:-1][edges[:-1] < edges[1:]]
    opens[heads] = inside[heads]
    tails = edges[1:][edges[:-1] < edges[1:]] - 1
    closes[tails] = inside[tails]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(edges, starts, side="right") - 1


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    np.equal(keys[order[1:]], keys[order[:-1]], out=same[1:-1])
    found = np.zeros(len(keys), bool)
    found[order] = same[1:] | same[:-1]
    return found
