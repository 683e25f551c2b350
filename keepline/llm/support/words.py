"""Vectorised splitting of text batches into words, represented as offsets and 64-bit hashes."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

from keepline.llm.support.arrow import sizes_to_offsets

HASH_BASE = 0x9E3779B97F4A7C15
# Higher Unicode planes contain no letters or digits.
_LETTER_PLANES_END = 0x40000


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point lookup table that maps letters, marks and digits to lower case and the rest to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    characters = map(chr, range(_LETTER_PLANES_END))
    table[:_LETTER_PLANES_END] = [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
        for c in characters
    ]
    return table


class Words:
    """The words in a batch of texts, defined as case-insensitive runs of letters and digits.

    For each word, ``starts`` and ``ends`` hold its code point offsets in the concatenated texts,
    and ``owners`` holds the index of its text.
    """

    def __init__(self, texts: Sequence[str]):
        code_points = _case_folding_table()[
            np.frombuffer(" ".join(texts).encode("utf-32-le"), np.uint32)
        ]
        boundaries = np.flatnonzero(
            np.diff(code_points != 0, prepend=False, append=False)
        )
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = sizes_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

        powers = np.cumprod(np.full(len(code_points), HASH_BASE, np.uint64))
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(code_points * powers, out=self._sums[1:])
        self._sums_before = self._sums[self.starts]
        self._shifts = powers[::-1][self.starts] * np.uint64(
            pow(HASH_BASE, -len(code_points), 2**64)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def is_first(self) -> np.ndarray:
        """Boolean mask of the first word in each text."""
        return np.diff(self.owners, prepend=-1) != 0

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a position-independent hash of each word, or of its first ``prefix_length`` characters."""
        ends = (
            self.ends
            if prefix_length is None
            else np.minimum(self.ends, self.starts + prefix_length)
        )
        return (self._sums[ends] - self._sums_before) * self._shifts
