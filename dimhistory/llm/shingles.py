"""Texts as sets of hashed five-word shingles."""

from __future__ import annotations

import numpy as np

WORDS = 5
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_PLACES = [np.uint64(pow(_BASE, place + 1, 1 << 64)) for place in range(WORDS)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, as many as the longest text so far needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, length: int) -> None:
        if len(cls.up) < length:
            size = max(length, 2 * len(cls.up))
            for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                factors = np.full(size, factor, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.multiply.accumulate(factors))


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of the five-word runs of a text, A-Z in lower case.

    Words are what ASCII white space separates. A text with fewer than five words is one
    shingle; a text without words has none.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    data = np.frombuffer(b" ".join([*words, b""]), np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], ends[:-1] + 1))
    _Powers.reach(len(data))
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _Powers.up[: len(data)], dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = mix((sums[ends] - before) * _Powers.down[starts])
    if len(hashes) < WORDS:
        hashes = np.concatenate((hashes, np.zeros(WORDS - len(hashes), np.uint64)))
    runs = len(hashes) - WORDS + 1
    found = np.sort(mix(sum(hashes[place : place + runs] * _PLACES[place] for place in range(WORDS))))
    different = np.ones(runs, bool)
    np.not_equal(found[1:], found[:-1], out=different[1:])
    return found[different]


def set_key(hashes: np.ndarray) -> int:
    """A signed 64-bit key of a whole set; equal sets have equal keys."""
    return int(mix(hashes).sum(dtype=np.uint64).view(np.int64)) ^ len(hashes)
