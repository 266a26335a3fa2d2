"""Text normalization to lowercase words separated by single spaces, stored as code point arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ebbtide.llm.batches import lengths_to_bounds

_SPACE = ord(" ")


class NormalizedTexts(NamedTuple):
    """A batch of normalized texts, where text n is ``codes[bounds[n]:bounds[n + 1]]``.

    Each text begins and ends with a space. A text with no words is a single space.
    """

    codes: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    def text(self) -> str:
        """Return all normalized texts concatenated into one string."""
        return self.codes.tobytes().decode("utf-32-le")

    def original_position(self, row: int, position: int) -> int:
        """Map ``position`` in :attr:`codes` to its offset in the original text of ``row``."""
        return int(self.origins[position] - self.origins[self.bounds[row]]) - 1


def normalize_texts(texts: Sequence[str]) -> NormalizedTexts:
    """Lowercase letters, marks and digits of any script, and collapse each run of other characters into one space."""
    codes = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), "<u4"
    )
    starts = lengths_to_bounds(np.array([len(text) + 2 for text in texts], np.int64))
    counts = np.bincount(codes)
    distinct_codes = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), "<u4")
    lookup_table[distinct_codes] = [
        _normalize_char(chr(code)) for code in distinct_codes
    ]
    codes = lookup_table[codes]
    keep_mask = codes != _SPACE
    keep_mask[1:] |= codes[:-1] != _SPACE
    keep_mask[starts[:-1]] = True
    source_offsets = np.flatnonzero(keep_mask)
    return NormalizedTexts(
        codes[source_offsets], np.searchsorted(source_offsets, starts), source_offsets
    )


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LMN"
        else _SPACE
    )
