"""Approximate string matching using pigeonhole filtering and Myers's bit-vector edit distance."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from typing import NamedTuple, TypeVar

import ahocorasick
import numpy as np

from ebbtide.llm.batches import lengths_to_bounds, concat_ranges
from ebbtide.llm.folding import NormalizedTexts

_SECTION_CHARS = 40
# The section filter hashes code points into this many symbols. Collisions can only add false positives.
_SYMBOLS = 128
_HITS_PER_STEP = 1 << 14

Bits = TypeVar("Bits", int, np.ndarray)


class PatternMatch(NamedTuple):
    """A match of pattern index ``pattern`` in text ``row``, at edit distance ``edits``.

    ``start:end`` are offsets into the concatenated normalized texts.
    """

    row: int
    pattern: int
    edits: int
    start: int
    end: int


def myers_distances(
    match_masks: Iterable[Bits], pattern_length: Bits
) -> Iterator[Bits]:
    """Yield, for each text position, the minimum edit distance between a pattern and any substring ending there.

    ``match_masks`` holds, for each text character, the bitmask of its positions in the pattern. Python integers
    support patterns of any length; uint64 arrays match many short patterns in parallel, each against its own text.
    See Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching" (1999).
    """
    last_bit = pattern_length - 1
    full_mask = (1 << pattern_length) - 1
    # As in the paper, p/m mark the +1/-1 deltas and v/h the vertical/horizontal direction.
    pv, mv, distance = full_mask, 0, pattern_length
    for eq in match_masks:
        xv = eq | mv
        xh = ((eq & pv) + pv) ^ pv | eq
        ph, mh = mv | ~(xh | pv), pv & xh
        distance = distance + (ph >> last_bit & 1) - (mh >> last_bit & 1)
        ph, mh = ph << 1, mh << 1
        pv, mv = (mh | ~(xv | ph)) & full_mask, ph & xv
        yield distance


def find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and its earliest end offset."""
    char_masks: dict[str, int] = defaultdict(int)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    distances = [
        len(pattern),
        *myers_distances(
            (char_masks.get(character, 0) for character in text), len(pattern)
        ),
    ]
    min_distance = min(distances)
    return min_distance, distances.index(min_distance)


class FuzzyPatternMatcher:
    """Finds every text that contains a pattern with at most ``error_rate`` edits per pattern character.

    A pattern that allows k edits is split into k + 1 seeds, at least one of which must match exactly in any
    occurrence. A single Aho-Corasick automaton finds the seeds of all patterns. Most hits are false positives, so
    the *section* of a few seeds around each hit is verified first: by the same pigeonhole argument, some section of
    j seeds has fewer than j edits and contains an exactly matching seed.
    """

    def __init__(self, patterns: Sequence[str], error_rate: float) -> None:
        self._patterns = patterns
        self._budgets = [int(len(pattern) * error_rate) for pattern in patterns]
        sections: list[str] = []
        seed_postings: dict[str, list[tuple[int, ...]]] = defaultdict(list)
        for pattern_id, (pattern, max_edits) in enumerate(zip(patterns, self._budgets)):
            seed_bounds = [
                len(pattern) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            seeds_per_section = max(
                _SECTION_CHARS // (seed_bounds[-1] - seed_bounds[-2]), 1
            )
            for seed_indices in np.array_split(
                np.arange(max_edits + 1), -(-(max_edits + 1) // seeds_per_section)
            ):
                section_start = seed_bounds[seed_indices[0]]
                sections.append(
                    pattern[section_start : seed_bounds[seed_indices[-1] + 1]][
                        :_SECTION_CHARS
                    ]
                )
                for start, end in (
                    (seed_bounds[i], seed_bounds[i + 1]) for i in seed_indices
                ):
                    seed_postings[pattern[start:end]].append(
                        (
                            pattern_id,
                            end,
                            len(sections) - 1,
                            end - section_start,
                            len(seed_indices) - 1,
                        )
                    )

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for seed_id, seed in enumerate(seed_postings):
            self._automaton.add_word(seed, seed_id)
        self._automaton.make_automaton()
        self._uses = np.array(
            list(chain.from_iterable(seed_postings.values())), np.int64
        ).reshape(-1, 5)
        self._use_bounds = lengths_to_bounds(
            [len(postings) for postings in seed_postings.values()]
        )
        self._section_lengths = np.array(
            [len(section) for section in sections], np.uint64
        )
        self._section_masks = _build_symbol_masks(sections)

    def find(self, normalized: NormalizedTexts) -> list[PatternMatch]:
        """Return the best match of each pattern in each text that contains it. Ties go to the earliest match."""
        if not self._patterns:
            return []
        text, anchors = normalized.text(), set()
        hits = self._automaton.iter(text)
        while hit_batch := list(islice(hits, _HITS_PER_STEP)):
            anchors.update(self._anchors(normalized, *np.array(hit_batch).T))
        matches = []
        for (row, pattern_id), group in groupby(
            sorted(anchors), key=lambda anchor: anchor[:2]
        ):
            pattern, max_edits = self._patterns[pattern_id], self._budgets[pattern_id]
            row_start, row_end = map(int, normalized.bounds[row : row + 2])
            windows = [
                (
                    max(start - max_edits, row_start),
                    min(start + len(pattern) + max_edits, row_end),
                )
                for *_, start in group
            ]
            candidates = (
                (*find_best_match_end(pattern, text[start:end]), start)
                for start, end in _merge_intervals(windows)
            )
            edits, end = min(
                (edits, start + length) for edits, length, start in candidates
            )
            if edits <= max_edits:
                _, length = find_best_match_end(
                    pattern[::-1],
                    text[max(end - len(pattern) - edits, row_start) : end][::-1],
                )
                matches.append(PatternMatch(row, pattern_id, edits, end - length, end))
        return matches

    def _anchors(
        self,
        normalized: NormalizedTexts,
        last_positions: np.ndarray,
        seed_ids: np.ndarray,
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the row, pattern index and start offset (assuming no edits) of each hit that passes the section filter."""
        counts = self._use_bounds[seed_ids + 1] - self._use_bounds[seed_ids]
        # A seed may occur in many patterns, so process the hits in chunks with a bounded number of postings.
        for chunk in np.split(
            np.arange(len(seed_ids)),
            np.flatnonzero(np.diff(counts.cumsum() // _HITS_PER_STEP)) + 1,
        ):
            postings = self._uses[
                concat_ranges(self._use_bounds[seed_ids[chunk]], counts[chunk])
            ]
            pattern_ids, pattern_offsets, section_ids, section_offsets, max_edits = (
                postings.T
            )
            ends = np.repeat(last_positions[chunk] + 1, counts[chunk])
            starts, lengths = (
                ends - section_offsets - max_edits,
                self._section_lengths[section_ids],
            )
            offsets = range(int(lengths.max()) + 2 * max_edits.max())
            symbols = (
                normalized.codes.take(starts + offset, mode="clip") % _SYMBOLS
                for offset in offsets
            )
            distances = myers_distances(
                (self._section_masks[section_ids, symbol] for symbol in symbols),
                lengths,
            )
            is_candidate = np.minimum.reduce(list(distances)) <= max_edits
            rows = np.searchsorted(normalized.bounds, ends[is_candidate]) - 1
            yield from zip(
                rows.tolist(),
                pattern_ids[is_candidate].tolist(),
                (ends - pattern_offsets)[is_candidate].tolist(),
            )


def _build_symbol_masks(sections: Sequence[str]) -> np.ndarray:
    """Build a bitmask of each symbol's positions in each section."""
    lengths = np.array([len(section) for section in sections], np.int64)
    symbols = np.frombuffer("".join(sections).encode("utf-32-le"), "<u4") % _SYMBOLS
    positions = concat_ranges(np.zeros(len(sections), np.int64), lengths).astype(
        np.uint64
    )
    masks = np.zeros((len(sections), _SYMBOLS), np.uint64)
    np.bitwise_or.at(
        masks, (np.repeat(np.arange(len(sections)), lengths), symbols), 1 << positions
    )
    return masks


def _merge_intervals(intervals: Sequence[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent intervals. Both the starts and the ends must be in ascending order."""
    merged: list[list[int]] = []
    for start, end in intervals:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged
