"""Words, word shingles and their 64-bit hashes, as numpy arrays."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

_ODD = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes | None) -> list[bytes]:
    """The words of UTF-8 ``text``: A-Z in lower case, split at ASCII white space; none for null."""
    return text.lower().split() if text else []


class WordHashes(dict):
    """Remembers the hash of each word; starts anew when it holds ``most`` words."""

    def __init__(self, most: int = 500_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, in order; a shorter text is one run, an empty one has none."""
    n = len(word_hashes)
    size = min(size, n)
    if not n:
        return word_hashes
    runs = np.full(n - size + 1, size, np.uint64)
    for i in range(size):
        runs = runs * _ODD + word_hashes[i : n - size + 1 + i]
    return mixed(runs)
