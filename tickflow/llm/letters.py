"""Texts as arrays of lower-case letter codes, so that NumPy finds and hashes their words."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MARK = 1 << 24


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """Code point -> its lower-case letter; combining marks have ``_MARK`` added, all others are 0."""
    codes = np.zeros(0x32000, np.uint32)
    for code in range(len(codes)):
        char = chr(code)
        if char.isalpha():
            codes[code] = ord(char.lower()[0])
        elif unicodedata.category(char)[0] == "M":
            codes[code] = code + _MARK
    return codes


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over their whole range."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


class Words:
    """The words (runs of letters) of a few texts; a mark belongs to the letter before it.

    ``codes`` holds all words with a 0 before each and after the last; ``starts``
    is where each word's 0 stands, and ``text_of`` the number of its text.
    """

    def __init__(self, texts: list[str | None]):
        joined = "\n".join(text or "" for text in texts) + "\n"
        table = _letter_codes()
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        codes = table[np.minimum(points, len(table) - 1)]
        letter = codes > 0
        mark = codes >= _MARK
        if mark.any():  # emoji carry marks without a letter
            base = np.maximum.accumulate(np.where(mark, 0, np.arange(len(codes))))
            letter &= (letter & ~mark)[base]
            codes = np.where(letter, codes & (_MARK - 1), 0).astype(np.uint32)
        begins = letter.copy()
        begins[1:] &= ~letter[:-1]
        ends = np.cumsum([len(text or "") + 1 for text in texts])
        self.text_of = np.searchsorted(ends, np.flatnonzero(begins), "right")
        # Each word keeps one of the characters before or after it as its 0.
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        self.codes = np.concatenate([np.zeros(1, np.uint32), codes[keep]])
        zeros = np.flatnonzero(self.codes == 0)
        self.starts, self.lengths = zeros[:-1], np.diff(zeros) - 1

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        place = np.arange(len(self.codes) - 1) - np.repeat(self.starts, self.lengths + 1)
        letters = mixed(self.codes[:-1].astype(np.uint64) + (place.astype(np.uint64) << np.uint64(32)))
        return mixed(np.add.reduceat(letters, self.starts))
