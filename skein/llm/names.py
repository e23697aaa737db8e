"""Names for the substrings of a text, built by prefix doubling with NumPy.

Two substrings of the same length have the same 64-bit name if they are equal
(and, but for rare collisions, only then).  The name of a string of length
``2h`` is mixed from the names of its two halves, so naming every substring of
length ``L`` takes about ``log2(L)`` passes over the text.
"""

from __future__ import annotations

import numpy as np

_LEFT = np.uint64(0x9E3779B97F4A7C15)
_RIGHT = np.uint64(0xC2B2AE3D27D4EB4F)
_FOLD = np.uint64(31)


def substring_names(symbols: np.ndarray, length: int) -> np.ndarray:
    """The name of ``symbols[i:i + length]`` for every start ``i`` (empty if the text is shorter)."""
    if len(symbols) < length:
        return np.empty(0, np.uint64)
    names = (symbols.astype(np.uint64) + np.uint64(1)) * _LEFT
    names ^= names >> _FOLD
    known = 1
    while known < length:
        offset = min(known, length - known)
        pairs = names[:-offset] * _LEFT
        pairs += names[offset:] * _RIGHT
        pairs ^= pairs >> _FOLD
        names, known = pairs, known + offset
    return names


def lowest_in_window(names: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` names, the position of its smallest one (the first, if tied)."""
    if len(names) < width:
        return np.empty(0, np.int64)
    low, at, known = names, np.arange(len(names), dtype=np.int32), 1
    while known < width:
        offset = min(known, width - known)
        right = low[offset:] < low[:-offset]
        low = np.where(right, low[offset:], low[:-offset])
        at = np.where(right, at[offset:], at[:-offset])
        known += offset
    return at
