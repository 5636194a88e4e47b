"""Suffix sorting in two stages.

Only suffixes smaller than their successor are sorted directly. Every other
suffix starts with a character no smaller than its successor's, so scanning
the buckets in order and looking one character back puts it in its place.
"""

from __future__ import annotations

import numpy as np


def two_stage_order(data: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """All positions of the concatenated strings, in the order of their first ``depth`` bytes.

    ``ends`` are the exclusive ends of the strings; a string's end comes before any byte.
    """
    size = len(data)
    step = np.zeros(size, dtype=np.int8)
    step[:-1] = np.sign(data[1:].astype(np.int16) - data[:-1].astype(np.int16))
    step[ends - 1] = -1
    decided = np.where(step != 0, np.arange(size), size - 1)
    smaller = step[np.minimum.accumulate(decided[::-1])[::-1]] > 0

    direct = np.flatnonzero(smaller)
    padded = np.concatenate([data, np.zeros(depth, dtype=np.uint8)])
    prefixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, depth)[direct])
    direct = direct[np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")]
    bounds = np.searchsorted(data[direct], np.arange(257))

    first = np.zeros(size + 1, dtype=bool)
    first[0], first[ends] = True, True
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]

    def look_back(found: np.ndarray) -> None:
        before = found[~first[found]] - 1
        before = before[~smaller[before]]
        letters = data[before]
        before = before[np.argsort(letters, kind="stable")]
        counts = np.bincount(letters, minlength=256)
        at = np.concatenate([[0], np.cumsum(counts)])
        for letter in np.flatnonzero(counts):
            waiting[letter].append(before[at[letter] : at[letter + 1]])

    last = ends - 1
    for letter in np.unique(data[last]):
        waiting[letter].append(last[data[last] == letter])
    order = []
    for letter in range(256):
        while waiting[letter]:
            found = np.concatenate(waiting[letter])
            waiting[letter] = []
            order.append(found)
            look_back(found)
        found = direct[bounds[letter] : bounds[letter + 1]]
        if len(found):
            order.append(found)
            look_back(found)
    return np.concatenate(order)


def repeated_starts(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """For each position whether its next ``length`` bytes, within its string, also start elsewhere."""
    found = np.zeros(len(data), dtype=bool)
    if len(data) < length:
        return found
    room = np.repeat(ends, np.diff(np.concatenate([[0], ends]))) - np.arange(len(data)) >= length
    order = two_stage_order(data, ends, length)
    order = order[room[order]]
    words = np.ndarray((len(data) - 7,), dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    one, next_one = order[:-1], order[1:]
    for at in [*range(0, length - 7, 8), length - 8]:
        same = words[one + at] == words[next_one + at]
        one, next_one = one[same], next_one[same]
    found[one] = found[next_one] = True
    return found
