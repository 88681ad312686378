"""Hashes of the words of a text, computed for all words at once."""

from __future__ import annotations

import numpy as np

_rng = np.random.default_rng(20240229)
_BASE = int(_rng.integers(1 << 62, 1 << 63)) | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)

#: Bytes that separate words: white space, or everything but ASCII letters, digits and non-ASCII text.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least n of each."""
    if len(_powers[0]) < n:
        size = 1 << max(16, (n - 1).bit_length())
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def part_sums(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and factors that give the hash of any part of some bytes: (sums[end] - sums[start]) * factors[start]."""
    forward, back = _powers_to(len(raw) + 1)
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[raw] * forward[: len(raw)], dtype=np.uint64))), back


def word_hashes(data: bytes, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends (bytes) of the words that the separator bytes leave."""
    starts, ends, (hashes,) = prefix_hashes(data, separators, ())
    return hashes, starts, ends


def prefix_hashes(data: bytes, separators: np.ndarray, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Starts and ends of the words, then the hashes of the words and of their first so many bytes."""
    raw = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], separators[raw], [True])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    sums, back = part_sums(raw)
    before, shift = sums[starts], back[starts]
    stops = [ends, *(np.minimum(starts + n, ends) for n in lengths)]
    return starts, ends, [mix((sums[stop] - before) * shift) for stop in stops]
