"""Hash the word shingles of many texts at once, straight from Arrow's string buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WINDOW = 1 << 22
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit integers (the splitmix64 finaliser)."""
    x = x + np.uint64(BASE)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(256, dtype=np.uint64))


class WordHasher:
    """Hashes the words (runs of non-blank bytes) of texts; keeps its tables of powers from batch to batch."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def _grow(self, size: int) -> None:
        """Powers of the base and of its inverse, by which a word's hash doesn't depend on its place."""
        if len(self.up) < size:
            self.up, self.down = (np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, base, np.uint64)]))
                                  for base in (BASE, BASE_INVERSE))

    def _window(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and starts of the words of a stretch of bytes; no word runs over a cut."""
        ink = ~BLANK[data]
        starts, ends = ink.copy(), ink.copy()
        starts[1:] &= ~ink[:-1]
        ends[:-1] &= ~ink[1:]
        starts[cuts] = ink[cuts]
        before = cuts[cuts > 0] - 1
        ends[before] = ink[before]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self._grow(len(data))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.up[:len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts]), starts

    def words(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and where each text's words begin, plus the end.

        Null texts have no words. The bytes are hashed in windows that end
        between words, so the tables stay small.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if not len(texts) or offsets[-1] == offsets[0]:
            return np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
        data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        hashes, places, at = [], [], 0
        while at < len(data):
            end = min(at + WINDOW, len(data))
            while end < len(data) and not BLANK[data[end]]:
                end += 1
            cuts = offsets[(offsets >= at) & (offsets < end)] - at
            found, starts = self._window(data[at:end], cuts)
            hashes.append(found)
            places.append(starts + at)
            at = end
        return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return words
    if len(words) < size:
        words = np.concatenate([words, np.zeros(size - len(words), dtype=np.uint64)])
    count = len(words) - size + 1
    total = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + words[i:i + count]
    return mix(total)
