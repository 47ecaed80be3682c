"""64-bit fingerprints of any parts of a text, from running sums over its bytes."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking number for each byte.
BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class Fingerprints:
    """Fingerprints of parts of ``text``: equal parts have equal ones wherever they stand."""

    def __init__(self, text: bytes):
        _grow(len(text))
        values = BYTES[np.frombuffer(text, np.uint8)] * _powers[: len(text)]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values)))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _inverses[starts])


def _grow(size: int) -> None:
    """Powers of the odd base, and of its inverse modulo 2**64, up to ``size``."""
    global _powers, _inverses
    if size >= len(_powers):
        size = max(2 * size, 1 << 17)
        _powers = np.cumprod(np.append(np.uint64(1), np.full(size, BASE, np.uint64)))
        _inverses = np.cumprod(np.append(np.uint64(1), np.full(size, pow(BASE, -1, 2**64), np.uint64)))
