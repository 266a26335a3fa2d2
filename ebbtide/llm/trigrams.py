"""A trigram inverted index, and conversion of regular expressions to Boolean trigram queries.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A trigram is three bytes of UTF-8, with
ASCII letters lowercased, packed into an integer.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Collection, Iterable
from functools import reduce
from re import _parser
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    explode,
    lit,
    size,
    when,
)

from ebbtide.llm.batches import (
    to_byte_buffer,
    map_chunks,
    broadcast_with_worker_cache,
    sorted_unique,
)
from ebbtide.llm.frames import sanitize_text

_SEGMENT_BYTES = 1 << 21
# Size limits for expanding a subpattern or a character class into the exact set of strings it matches.
_MAX_STRINGS = 32
_MAX_CHAR_CLASS_SIZE = 8


class TrigramQuery(NamedTuple):
    """A Boolean query over ``parts`` (trigrams and subqueries), combined with AND if ``needs_all``, otherwise OR."""

    needs_all: bool
    parts: frozenset[TrigramQuery | int]

    def trigrams(self) -> set[int]:
        return set().union(
            *(
                part.trigrams() if isinstance(part, TrigramQuery) else {part}
                for part in self.parts
            )
        )

    def holds_for(self, trigrams: Column) -> Column:
        """Return a Boolean column that evaluates the query against an array column of trigrams."""
        conditions = (
            (
                part.holds_for(trigrams)
                if isinstance(part, TrigramQuery)
                else array_contains(trigrams, part)
            )
            for part in self.parts
        )
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            conditions,
            lit(self.needs_all),
        )


MATCH_ALL = TrigramQuery(True, frozenset())

# The result of analysing a subpattern: the exact set of lowercased strings it can match, or a query as a fallback.
_MatchInfo = set[str] | TrigramQuery


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text that ``pattern`` matches under ``re.ASCII``.

    Returns :data:`MATCH_ALL` if no required trigrams can be derived.
    """
    return _as_query(_analyze_sequence(_parser.parse(pattern, re.ASCII)))


def build_index(docs: DataFrame, trigrams: Collection[int] | None = None) -> DataFrame:
    """Build posting lists ``(trigram, doc_ids)`` for all trigrams, or only the given ones, without a shuffle.

    A trigram has one row per segment (a few megabytes of text), so posting lists stay bounded even for common trigrams.
    Rows with a null id are skipped. Persist the full index to try new rules without rescanning the text.
    """
    get_lookup_table = broadcast_with_worker_cache(
        docs.sparkSession,
        _build_lookup_table,
        None if trigrams is None else sorted(trigrams),
    )

    def index_segment(segment: pa.RecordBatch) -> pa.RecordBatch:
        data, bounds = to_byte_buffer(pc.ascii_lower(segment["text"]))
        data = data.astype(np.int32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        starts = np.flatnonzero(get_lookup_table()[codes])
        rows = np.searchsorted(bounds, starts, side="right") - 1
        postings = sorted_unique(
            (codes[starts].astype(np.int64) << 32 | rows)[
                starts + 3 <= bounds[rows + 1]
            ]
        )
        unique_trigrams, offsets = np.unique(postings >> 32, return_index=True)
        doc_ids = segment["doc_id"].take(postings & 0xFFFFFFFF)
        posting_lists = pa.ListArray.from_arrays(
            np.append(offsets, len(postings)), doc_ids
        )
        return pa.record_batch(
            {"trigram": unique_trigrams.astype(np.int32), "doc_ids": posting_lists}
        )

    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return map_chunks(
        texts,
        "text",
        index_segment,
        "trigram int, doc_ids array<bigint>",
        _SEGMENT_BYTES,
    )


def search_index(index: DataFrame, queries: dict[int, TrigramQuery]) -> DataFrame:
    """Return the ``doc_id`` of each document that satisfies any query, with the ids of those queries in ``matched``."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    postings = index.filter(col("trigram").isin(query_trigrams)).select(
        "trigram", explode("doc_ids").alias("doc_id")
    )
    doc_trigrams = postings.groupBy("doc_id").agg(
        collect_set("trigram").alias("trigrams")
    )
    query_ids = (
        when(query.holds_for(col("trigrams")), query_id)
        for query_id, query in queries.items()
    )
    matched = array_compact(array(*query_ids).cast("array<int>"))
    return doc_trigrams.select("doc_id", matched.alias("matched")).filter(
        size("matched") > 0
    )


def _build_lookup_table(trigrams: list[int] | None) -> np.ndarray:
    table = np.full(1 << 24, trigrams is None)
    table[trigrams or []] = True
    return table


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    return _analyze_concatenation(
        _analyze_node(str(opcode), args) for opcode, args in nodes
    )


def _analyze_concatenation(parts: Iterable[_MatchInfo]) -> _MatchInfo:
    conjuncts: list[_MatchInfo] = []
    strings = {""}
    for part in parts:
        if isinstance(part, TrigramQuery):
            conjuncts, strings = [*conjuncts, strings, part], {""}
        elif len(strings) * len(part) > _MAX_STRINGS:
            conjuncts, strings = [*conjuncts, strings], part
        else:
            strings = {prefix + suffix for prefix in strings for suffix in part}
    return _all_of(map(_as_query, [*conjuncts, strings])) if conjuncts else strings


def _analyze_node(opcode: str, args: Any) -> _MatchInfo:
    if opcode == "LITERAL":
        return {chr(args).lower() if args < 128 else chr(args)}
    if opcode == "RANGE" and args[1] - args[0] < _MAX_CHAR_CLASS_SIZE:
        return _analyze_alternation(
            [_analyze_node("LITERAL", code) for code in range(args[0], args[1] + 1)],
            _MAX_CHAR_CLASS_SIZE,
        )
    if opcode == "IN":
        return _analyze_alternation(
            [
                _analyze_node(str(item_opcode), item_args)
                for item_opcode, item_args in args
            ],
            _MAX_CHAR_CLASS_SIZE,
        )
    if opcode == "BRANCH":
        return _analyze_alternation(
            [_analyze_sequence(branch) for branch in args[1]], _MAX_STRINGS
        )
    if opcode == "SUBPATTERN" and not args[1] & re.UNICODE:
        return _analyze_sequence(args[3])
    if opcode in ("AT", "ASSERT", "ASSERT_NOT"):
        return {""}
    if opcode in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
        min_repeats = args[0]
        max_repeats = args[1]
        body = _analyze_sequence(args[2])
        if (min_repeats, max_repeats) == (0, 1):
            return _analyze_alternation([body, {""}], _MAX_STRINGS)
        copies = [body] * min(min_repeats, 3)
        return _analyze_concatenation(
            copies if max_repeats == len(copies) else [*copies, MATCH_ALL]
        )
    return MATCH_ALL


def _analyze_alternation(branches: list[_MatchInfo], max_strings: int) -> _MatchInfo:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(strings := set().union(*branches)) <= max_strings
    ):
        return strings
    return _any_of(map(_as_query, branches))


def _as_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    encoded_strings = (string.encode(errors="surrogatepass") for string in known)
    return _any_of(
        TrigramQuery(
            True,
            frozenset(
                int.from_bytes(data[i : i + 3], "big") for i in range(len(data) - 2)
            ),
        )
        for data in encoded_strings
    )


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset().union(
            *(query.parts if query.needs_all else {query} for query in queries)
        ),
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    """Combine queries with OR, dropping any conjunction that is a strict superset of another, as it adds no matches."""
    queries = set(queries)
    conjunctions = [query.parts for query in queries if query.needs_all]
    disjuncts = {
        query
        for query in queries
        if not (query.needs_all and any(other < query.parts for other in conjunctions))
    }
    if MATCH_ALL in disjuncts:
        return MATCH_ALL
    return (
        disjuncts.pop()
        if len(disjuncts) == 1
        else TrigramQuery(False, frozenset(disjuncts))
    )
