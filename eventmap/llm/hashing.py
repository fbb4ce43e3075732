"""Hashes of words and word sequences, for code that runs inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered while they fit."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), "uint64", len(words))


def sequences(ids: np.ndarray, starts: np.ndarray | slice, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` values from each start."""
    mixed = np.full(len(ids) - size + 1, size, "uint64")[starts]
    for i in range(size):
        mixed = (mixed ^ ids[i:len(ids) - size + 1 + i][starts]) * _FACTOR
        mixed ^= mixed >> np.uint64(29)
    return mixed
