"""Benchmark decontamination: find documents with exact or fuzzy matches of test items to exclude from training."""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from ebbtide.llm.batches import map_chunks, broadcast_with_worker_cache
from ebbtide.llm.edit_search import FuzzyPatternMatcher
from ebbtide.llm.folding import normalize_texts
from ebbtide.llm.frames import (
    broadcast_if_small,
    materialize,
    unique_column_name,
    sanitize_text,
)

# Approximate number of benchmark characters broadcast and searched at once. Bounds Python worker memory.
BLOCK_CHARS = 1_000_000

_QUOTE_COLUMNS = ["doc_id", "text_hash", "item_id", "edits", "start", "end"]


def find_benchmark_matches(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.1, min_chars: int = 20
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    Matching uses :class:`FuzzyPatternMatcher` and ignores case, punctuation and whitespace. A match may also differ
    by up to ``error_rate`` insertions, deletions and substitutions per character of the item, with no false
    negatives within this budget. Each row has the minimum number of ``edits``, the code point offsets ``start:end``
    of the first match at that distance, and a hash of the document's text.

    The corpus is never shuffled. Items are searched in blocks of bounded size, with one corpus scan per block.
    Items that are null or shorter than ``min_chars`` are skipped to avoid spurious matches. Duplicate items count
    once. Null and empty documents never match. Ids may be null, and duplicate documents are each reported.
    Other columns are ignored.
    """
    if not 0 <= error_rate <= 0.5 or min_chars < 1:
        raise ValueError(
            "error_rate must lie between 0 and 0.5, and min_chars must be positive"
        )
    texts = docs.select(
        col("doc_id").cast("bigint"),
        sanitize_text().alias("text"),
        xxhash64("text").alias("hash"),
    )
    items = items.select(col("item_id").cast("bigint"), sanitize_text().alias("text"))
    # Add a fixed per-row overhead for the id so that block size is bounded even if the texts are empty.
    num_blocks = math.ceil(
        (items.agg(F.sum(length("text") + 16)).first()[0] or 1) / BLOCK_CHARS
    )
    item_block = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    block_matches = (
        _search_texts(
            texts,
            items.filter(item_block == block_id).distinct().collect(),
            error_rate,
            min_chars,
        )
        for block_id in range(num_blocks)
    )
    return reduce(DataFrame.union, block_matches)


def flag_contaminated(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.1, min_chars: int = 20
) -> DataFrame:
    """Add a ``contaminated`` flag, the number of matched items as ``n_items``, and the best match to each row.

    The best match is given by ``item_id``, ``edits``, ``start`` and ``end``, as in :func:`find_benchmark_matches`.
    These columns are null for clean rows.
    """
    match_fields = ["edits", "start", "end", "item_id"]
    summary_col = unique_column_name(docs, "summary")
    summary_agg = struct(
        count("*").alias("n_items"), F.min(struct(*match_fields)).alias("closest")
    ).alias(summary_col)
    matches = find_benchmark_matches(docs, items, error_rate, min_chars).distinct()
    joined = _join_matches(
        docs, matches.groupBy("doc_id", "text_hash").agg(summary_agg), "left"
    )
    new_columns = {
        "contaminated": isnotnull(summary_col),
        "n_items": coalesce(f"{summary_col}.n_items", lit(0)),
    }
    return joined.withColumns(
        new_columns | {name: col(summary_col)["closest"][name] for name in match_fields}
    ).drop(summary_col)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.1, min_chars: int = 20
) -> DataFrame:
    """Return the rows for which :func:`find_benchmark_matches` finds no match, preserving all columns."""
    return _join_matches(
        docs,
        find_benchmark_matches(docs, items, error_rate, min_chars).select(
            "doc_id", "text_hash"
        ),
        "anti",
    )


def _join_matches(docs: DataFrame, matches: DataFrame, how: str) -> DataFrame:
    """Join on id and text hash so that rows with duplicate or null ids do not pick up each other's matches."""
    doc_id_col = unique_column_name(docs, "doc_id")
    text_hash_col = unique_column_name(docs, "text_hash")
    matches = broadcast_if_small(
        materialize(
            matches.withColumnsRenamed(
                {"doc_id": doc_id_col, "text_hash": text_hash_col}
            )
        )
    )
    join_condition = col("doc_id").eqNullSafe(col(doc_id_col)) & (
        xxhash64("text") == col(text_hash_col)
    )
    return docs.join(matches, join_condition, how).drop(doc_id_col, text_hash_col)


def _search_texts(
    texts: DataFrame, items: list[Row], error_rate: float, min_chars: int
) -> DataFrame:
    item_ids: dict[str, list[int | None]] = defaultdict(list)
    for item in items:
        if len(pattern := normalize_texts([item.text]).text().strip()) >= min_chars:
            item_ids[pattern].append(item.item_id)
    get_matcher = broadcast_with_worker_cache(
        texts.sparkSession, _build_pattern_search, dict(item_ids), error_rate
    )

    def search_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        matcher, ids_by_pattern = get_matcher()
        normalized = normalize_texts(batch["text"].to_pylist())
        row_indices, matches = [], []
        for row, pattern_id, edits, start, end in matcher.find(normalized):
            # Exclude the padding spaces added by normalization, which have no offset in the original text.
            first = max(start, normalized.bounds[row] + 1)
            last = min(end, normalized.bounds[row + 1] - 1) - 1
            span = (
                normalized.original_position(row, first),
                normalized.original_position(row, last) + 1,
            )
            row_indices += [row] * len(ids_by_pattern[pattern_id])
            matches += [
                (item_id, edits, *span) for item_id in ids_by_pattern[pattern_id]
            ]
        matched_docs = batch.select(["doc_id", "hash"]).take(
            pa.array(row_indices, pa.int64())
        )
        columns = [
            pa.array([match[field] for match in matches], pa.int64())
            for field in range(4)
        ]
        return pa.record_batch([*matched_docs.columns, *columns], _QUOTE_COLUMNS)

    return materialize(
        map_chunks(
            texts,
            "text",
            search_batch,
            ", ".join(f"{name} bigint" for name in _QUOTE_COLUMNS),
        )
    )


def _build_pattern_search(
    item_ids: dict[str, list[int | None]], error_rate: float
) -> tuple[FuzzyPatternMatcher, list[list[int | None]]]:
    return FuzzyPatternMatcher(list(item_ids), error_rate), list(item_ids.values())
