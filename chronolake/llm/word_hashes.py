"""64-bit hashes of words and of windows of consecutive words."""

from __future__ import annotations

import hashlib

import numpy as np

# Words remembered by a task; frequent ones come back at once after it starts anew.
MOST_REMEMBERED = 1_000_000


class WordHashes(dict):
    """The hash of each word, the same in every task."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MOST_REMEMBERED:
            self.clear()
        code = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest())
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def spread(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every window of ``length`` codes, by its start.

    Windows are put together from windows of 1, 2, 4 and so on codes.
    """
    starts = len(codes) - length + 1
    if starts <= 0:
        return np.empty(0, np.uint64)
    total, done = np.full(starts, length, np.uint64), 0
    part, size = codes, 1
    while done < length:
        if length & size:
            total = spread(total * np.uint64(0x9E3779B97F4A7C15) + part[done : done + starts])
            done += size
        if done < length:
            part = spread(part[:-size] * np.uint64(0xC2B2AE3D27D4EB4F) + part[size:])
            size *= 2
    return total
