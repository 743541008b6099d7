"""64-bit hashes of many byte strings at once."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20_240_607)
#: A random value for each byte, and an odd base with its inverse modulo 2**64.
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

_powers = np.ones((2, 1), np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits, one to one."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


class SpanHasher:
    """Hashes any span of a byte array in constant time, from sums over its start."""

    def __init__(self, data: np.ndarray):
        global _powers
        if _powers.shape[1] <= len(data):
            steps = np.full((2, 2 * len(data) + 1), [[_BASE], [_INVERSE]], np.uint64)
            steps[:, 0] = 1
            _powers = np.multiply.accumulate(steps, axis=1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers[0, : len(data)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes in each span, the same wherever they lie."""
        return mix((self.sums[ends] - self.sums[starts]) * _powers[1, starts] + (ends - starts).astype(np.uint64))
