"""Word shingle sets stored as sorted 64-bit hashes, and exact pairwise intersection sizes for small groups of sets."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from ebbtide.llm.batches import sorted_unique

_COLUMNS_PER_BLOCK = 1 << 13


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> list[np.ndarray]:
    """Return the hashes of each text's distinct shingles of ``shingle_size`` words.

    A shorter text yields one shingle, and a text with no words yields none. Words are split on ASCII whitespace,
    and only ASCII letters are lowercased.
    """
    return [
        _build_shingle_set(text, shingle_size)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a matrix of intersection sizes for each pair of sets. Only the off-diagonal entries are meaningful."""
    rows = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    _, columns, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[columns] > 1
    rows = rows[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[columns[is_shared]]
    block_ids, columns = np.divmod(columns, _COLUMNS_PER_BLOCK)
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    for block_id in range(block_ids.max(initial=-1) + 1):
        in_block = block_ids == block_id
        membership = np.zeros((len(sets), columns[in_block].max() + 1), np.float32)
        membership[rows[in_block], columns[in_block]] = 1
        intersection_sizes += (membership @ membership.T).astype(np.int64)
    return intersection_sizes


def _build_shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64)
    shingle_size = min(shingle_size, len(hashes))
    shingles = hashes[: len(hashes) - shingle_size + 1]
    for offset in range(1, shingle_size):
        shingles = (shingles ^ (shingles >> 29)) * 0x9E3779B97F4A7C15 + hashes[
            offset : offset + len(shingles)
        ]
    return sorted_unique(shingles.view(np.int64))
