"""Words of UTF-8 texts as arrays of 64-bit hashes, for NumPy work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Words remembered per Python worker before the memory is emptied.
MEMORY = 400_000
#: Rows turned into Python objects at a time.
STEP = 256


class WordIds(dict):
    """Hash of each word, remembered; words come as bytes."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMORY:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found

    def of(self, text: bytes | None) -> np.ndarray:
        """Hashes of the words of ``text`` in order; none for null.

        ``bytes.split`` parts words at space and the control characters tab to
        carriage return, and at nothing else.
        """
        found = (text or b"").split()
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


def sequences(words: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """One hash for each place in ``words`` of the words at ``offsets`` from it."""
    n = len(words) - offsets[-1]
    if n <= 0:
        return np.empty(0, np.uint64)
    mixed = np.zeros(n, np.uint64)
    for k in offsets:
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed += words[k : k + n]
        mixed ^= mixed >> np.uint64(29)
    return mixed * np.uint64(0xBF58476D1CE4E5B9)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    return np.unique(sequences(words, tuple(range(max(1, min(size, len(words)))))))


def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, a few at a time, so that long texts never pile up."""
    for batch in batches:
        for start in range(0, batch.num_rows, STEP):
            yield batch.slice(start, STEP)
