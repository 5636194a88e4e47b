"""Vectorised 64-bit hashes of words, word runs and byte windows.

A text's bytes are folded into one running polynomial sum modulo 2**64; the
hash of any slice is then one subtraction and one multiplication. All results
depend on the bytes alone, so they agree between machines and runs.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Space, tab, line feed, vertical tab, form feed, carriage return.
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_powers = {b: np.ones(1, dtype=np.uint64) for b in (BASE, INVERSE)}


def _table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1); grown on demand and kept for later texts."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def running(data: np.ndarray) -> np.ndarray:
    """Running sums over the bytes; element i covers the first i bytes."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _table(BASE, len(data)), out=out[1:])
    return out


def slices(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for each pair; equal slices hash equally wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _table(INVERSE, len(sums))[starts])


def windows(sums: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` bytes, by start."""
    n = len(sums) - size
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    return mix((sums[size:] - sums[:n]) * _table(INVERSE, n))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte starts and ends of the words between ASCII white space."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~BLANK[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray) -> np.ndarray:
    starts, ends = word_bounds(data)
    return slices(running(data), starts, ends)


def runs_of(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; a shorter text is one run, no words none."""
    size = min(size, len(words))
    if size == 0:
        return words
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total = mix(total * np.uint64(BASE) + words[k : k + len(total)])
    return total


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z to a-z; every other byte stays."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8"), dtype=np.uint8)
