"""Hash codes of words, remembered per worker within a fixed bound."""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

import numpy as np

REMEMBERED = 150_000


class WordCodes(dict):
    """Maps a word to an unsigned 64-bit code, computed once while it is remembered."""

    def __init__(self, code: Callable[[str], int]):
        super().__init__()
        self.code = code

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = self.code(word)
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def word_hash(word: str) -> int:
    return crc32(word.encode("utf-8", "surrogatepass"))
