"""Words of a text as bytes and as 64-bit ids.

Texts travel as binary columns, so nothing is decoded: in UTF-8 the bytes of
A-Z and of ASCII white space never occur inside another character.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash

# Words kept in a task's table of ids before it is emptied; only speed depends on it.
CACHED_WORDS = 300_000


def lower_words(text: bytes | None) -> list[bytes]:
    """The runs of bytes other than ASCII white space, with A-Z in lower case."""
    return text.lower().split() if text else []


class WordIds(dict):
    """Maps a word to a 64-bit hash, computed once per task and word."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > CACHED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def vocabulary_ids(words: list[bytes], vocabulary: dict[bytes, int]) -> np.ndarray:
    """Each word's number in ``vocabulary``, 0 for a word that is not in it."""
    return np.fromiter(map(vocabulary.get, words, repeat(0)), np.int64, len(words))


def shingles(ids: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``width`` words.

    A text of fewer words has one shingle, the whole sequence; one without
    words has none. The number of words goes into the hash.
    """
    if not len(ids):
        return ids
    width = min(width, len(ids))
    runs = len(ids) - width + 1
    out = np.full(runs, width, np.uint64)
    for i in range(width):
        out = (out ^ ids[i : i + runs]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)
