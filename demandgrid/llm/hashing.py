"""Vectorised hashing of words, word n-grams and other spans of a text, and MinHash signatures."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers modulo 2^64; kept for the next text."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def span_hashes(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span of the text; equal spans hash alike wherever they stand."""
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(chars)), out=sums[1:])
    spans = (sums[ends] - sums[starts]) * _power(_INVERSE, len(chars) + 1)[starts]
    return mix(spans + (ends - starts).astype(np.uint64))


_ASCII_WORD = np.zeros(128, bool)
_ASCII_WORD[[ord(c) for c in "0123456789abcdefghijklmnopqrstuvwxyz"]] = True


def words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the words: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    chars = code_points(text or "")
    chars = np.where((chars >= 65) & (chars <= 90), chars + np.uint32(32), chars)
    inside = np.zeros(len(chars) + 2, np.int8)
    inside[1:-1] = (chars >= 128) | _ASCII_WORD[np.minimum(chars, 127)]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return span_hashes(chars, starts, ends), starts, ends


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all n consecutive words; of all words together if there are fewer."""
    n = min(n, len(hashes))
    if not n:
        return hashes
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + hashes[i : len(hashes) - n + 1 + i]
    return mix(total)


def minhash(values: np.ndarray, n_slots: int) -> np.ndarray:
    """The smallest of the values under each of ``n_slots`` random orders, as 32-bit numbers."""
    factors = mix(np.arange(1, n_slots + 1, dtype=np.uint64)) | np.uint64(1)
    lowest = np.full(n_slots, 0xFFFFFFFF, np.uint64)
    for start in range(0, len(values), 1024):  # bounds the memory a long text takes
        ranks = (values[start : start + 1024, None] * factors) >> np.uint64(32)
        np.minimum(lowest, ranks.min(axis=0), out=lowest)
    return lowest.astype(np.uint32)
