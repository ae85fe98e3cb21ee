"""Splitting UTF-8 text into words and hashing runs of them."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

# Byte tables for bytes.translate. Words are what bytes.split() finds between
# the six ASCII white-space characters.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# The same, with every other ASCII character but digits and letters as a space.
LETTERS_AND_DIGITS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER)

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: Iterable[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` neighbours."""
    count = max(0, len(hashes) - length + 1)
    out = np.zeros(count, np.uint64)
    for i in range(length):
        out = out * MULTIPLIER + hashes[i:i + count]
    out ^= out >> np.uint64(32)
    out *= MULTIPLIER
    return out ^ (out >> np.uint64(29))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        have += step
    return values
