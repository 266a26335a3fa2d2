"""Incremental, reversible deduplication of lines that repeat across many documents.

A :class:`LineIndex` consists of three tables. ``references`` maps line keys to the documents that contain them.
``counts`` stores each key's exact document count and its ``keeper``, the largest id among those documents.
``filters`` stores one cuckoo filter per shard of the currently repeated keys. A key is inserted into its filter when
its count reaches the threshold and deleted when the count falls below it. Deletion is safe because the exact counts
confirm that the key was inserted.

The filters skip the lookup for nearly all lines; the rest are checked against the exact counts. Source text is never
modified in place, so after a deletion :meth:`LineIndex.deduplicate` restores lines to the remaining documents.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    length,
    lit,
    make_valid_utf8,
    pmod,
    struct,
)

from ebbtide.llm.batches import map_chunks, broadcast_with_worker_cache, make_text_udf
from ebbtide.llm.cuckoo import CuckooFilter
from ebbtide.llm.frames import (
    broadcast_if_small,
    materialize,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from ebbtide.operators.arrow import register_pickle_by_value
from ebbtide.storage.folder import HadoopFolder

SHARD_KEYS = 1_000_000
# Size limit for broadcast filters, enough for about 20 million keys. Lines in the remaining shards skip prefiltering.
BROADCAST_FILTER_BYTES = 64 << 20

# A line key is a 128-bit hash stored as two halves: "high" selects the shard and "low" goes into the cuckoo filter.
_KEY = ["high", "low"]
_SCHEMAS = {
    "references": "high bigint, low bigint, doc_id bigint",
    "counts": "high bigint, low bigint, n_docs bigint, keeper bigint",
    "filters": "shard bigint, slots binary",
}


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of the repeated lines in a changing set of documents. Updates return a new index.

    Texts are split on line feeds. A line is normalized into a key by trimming ASCII whitespace and lowercasing A to Z.
    A key is *repeated* if it has at least ``min_chars`` code points and occurs in at least ``min_docs`` documents.
    Rows with the same ``doc_id`` count as one document, and rows with a null id are ignored.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_chars: int
    min_docs: int

    @classmethod
    def build(
        cls, docs: DataFrame, min_chars: int = 40, min_docs: int = 5
    ) -> LineIndex:
        """Build an index from ``docs``."""
        # The always-false filter lets the optimizer detect that a table is empty and prune it from query plans.
        empty_tables = (
            docs.sparkSession.createDataFrame([], schema).filter("false")
            for schema in _SCHEMAS.values()
        )
        return cls(
            *empty_tables, shards=1, min_chars=min_chars, min_docs=min_docs
        )._with_new(docs)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        tables = {
            name: spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in _SCHEMAS.items()
        }
        return cls(
            **tables, **json.loads(HadoopFolder(spark, path).read_text("settings.json"))
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory so that a later run can load it."""
        for name in _SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = {
            "shards": self.shards,
            "min_chars": self.min_chars,
            "min_docs": self.min_docs,
        }
        HadoopFolder(self.counts.sparkSession, path).publish_text(
            "settings.json", json.dumps(settings)
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Upsert documents by ``doc_id`` without rereading previously indexed text."""
        return self.delete(docs)._with_new(docs)

    def delete(self, docs: DataFrame) -> LineIndex:
        """Remove documents as if they had never been indexed. Only ``doc_id`` is required; unknown ids are ignored."""
        ids = broadcast_if_small(materialize(docs.select("doc_id")))
        affected_keys = materialize(
            self.references.join(ids, "doc_id", "semi").select(*_KEY).distinct()
        )
        if affected_keys.isEmpty():
            return self
        references = materialize(self.references.join(ids, "doc_id", "anti"))
        affected_keys = broadcast_if_small(affected_keys)
        updated_counts = _aggregate_counts(
            _references_to_counts(references.join(affected_keys, _KEY, "semi"))
        )
        return self._moved_to(
            references,
            self.counts.join(affected_keys, _KEY, "anti").unionByName(updated_counts),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Drop lines with a repeated key from the ``text`` of every document except the key's ``keeper``.

        Adds ``n_lines`` (the original line count) and ``n_dropped``. Null or empty text counts as one empty line and
        is left unchanged, as are rows with a null id. Text becomes empty if all its lines are dropped. Duplicate rows
        get the same result. The documents do not have to be in the index.
        """
        duplicate_lines = (
            self._screened(docs).join(self._repeated(), _KEY).filter("doc_id != keeper")
        )
        owner_col = unique_column_name(docs, "owner")
        keys_col = unique_column_name(docs, "keys")
        keys_to_drop = duplicate_lines.groupBy(col("doc_id").alias(owner_col)).agg(
            collect_set(struct(*_KEY)).alias(keys_col)
        )
        joined = docs.join(keys_to_drop, col("doc_id") == col(owner_col), "left")
        result_type = "struct<text: string, n_lines: bigint, n_dropped: bigint>"
        remove_lines_udf = make_text_udf(
            partial(_remove_lines, min_chars=self.min_chars), result_type
        )
        return with_struct_fields(
            joined, remove_lines_udf(make_valid_utf8("text"), keys_col)
        ).drop(owner_col, keys_col)

    def _repeated(self) -> DataFrame:
        return self.counts.filter(col("n_docs") >= self.min_docs)

    def _with_new(self, docs: DataFrame) -> LineIndex:
        new_references = materialize(
            _extract_line_references(
                docs, partial(_build_line_key_batch, min_chars=self.min_chars)
            ).distinct()
        )
        return self._moved_to(
            self.references.unionByName(new_references),
            _aggregate_counts(
                self.counts.unionByName(_references_to_counts(new_references))
            ),
        )

    def _moved_to(self, references: DataFrame, counts: DataFrame) -> LineIndex:
        """Return an index with the given tables, updating the filters for keys that crossed the threshold."""
        new_index = replace(self, references=references, counts=materialize(counts))
        shards = max(
            self.shards, 1 << (new_index._repeated().count() // SHARD_KEYS).bit_length()
        )
        old_keys, new_keys = (
            index._repeated().select(*_KEY, lit(index is new_index).alias("is_now"))
            for index in (self, new_index)
        )
        keys = old_keys.union(new_keys).withColumn("shard", pmod("high", lit(shards)))
        filters = self.filters.filter(lit(shards == self.shards))
        register_pickle_by_value()
        updated_filters = (
            keys.groupBy("shard")
            .cogroup(filters.groupBy("shard"))
            .applyInArrow(_update_shard_filter, _SCHEMAS["filters"])
        )
        return replace(new_index, filters=materialize(updated_filters), shards=shards)

    def _screened(self, docs: DataFrame) -> DataFrame:
        """Return the line references in ``docs`` that the cuckoo filters cannot rule out."""
        shards, min_chars = self.shards, self.min_chars
        max_filter_bytes = self.filters.agg(F.max(length("slots"))).first()[0] or 1
        n_broadcast_shards = min(shards, BROADCAST_FILTER_BYTES // max_filter_bytes)
        slots = {
            row.shard: bytes(row.slots)
            for row in self.filters.filter(col("shard") < n_broadcast_shards).collect()
        }
        get_filters = broadcast_with_worker_cache(
            docs.sparkSession, _load_filters, slots
        )

        def prefilter_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            lines = _build_line_key_batch(batch, min_chars)
            shard_ids = lines["high"].to_numpy() % shards
            low_hashes = lines["low"].to_numpy()
            may_repeat = shard_ids >= n_broadcast_shards
            for shard, cuckoo_filter in get_filters().items():
                may_repeat[shard_ids == shard] = cuckoo_filter.contains(
                    low_hashes[shard_ids == shard]
                )
            return lines.filter(may_repeat)

        return _extract_line_references(docs, prefilter_batch)


def _extract_line_references(
    docs: DataFrame, kernel: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return map_chunks(texts, "text", kernel, _SCHEMAS["references"])


def _references_to_counts(references: DataFrame) -> DataFrame:
    return references.selectExpr(*_KEY, "1L AS n_docs", "doc_id AS keeper")


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_KEY).agg(
        F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")
    )


def _load_filters(slots: dict[int, bytes]) -> dict[int, CuckooFilter]:
    return {shard: CuckooFilter(data) for shard, data in slots.items()}


def _update_shard_filter(
    shard: tuple[pa.Scalar], keys: pa.Table, stored: pa.Table
) -> pa.Table:
    """Update one shard's filter, rebuilding it from the exact keys if it is missing or overflows."""
    old_keys, new_keys = (
        keys.filter(pc.equal(keys["is_now"], flag)).select(_KEY)
        for flag in (False, True)
    )

    def key_difference(left: pa.Table, right: pa.Table) -> np.ndarray:
        return np.sort(
            left.join(right, _KEY, join_type="left anti", use_threads=False)[
                "low"
            ].to_numpy()
        )

    cuckoo_filter = (
        CuckooFilter(stored["slots"][0].as_py()) if stored.num_rows else None
    )
    if cuckoo_filter:
        cuckoo_filter.delete(key_difference(old_keys, new_keys))
    if not cuckoo_filter or not cuckoo_filter.insert(
        key_difference(new_keys, old_keys)
    ):
        cuckoo_filter = CuckooFilter.of(np.sort(new_keys["low"].to_numpy()))
    return pa.table({"shard": [shard[0].as_py()], "slots": [cuckoo_filter.to_bytes()]})


def _hash_lines(lines: pa.Array, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and both hash halves of the normalized lines with at least ``min_chars`` code points."""
    normalized = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
    positions = np.flatnonzero(pc.utf8_length(normalized).to_numpy() >= min_chars)
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            normalized.take(positions).cast(pa.large_binary()).to_pylist(),
        )
    )
    return positions, np.frombuffer(digests, "<i8").reshape(-1, 2)


def _build_line_key_batch(docs: pa.RecordBatch, min_chars: int) -> pa.RecordBatch:
    lines = pc.split_pattern(docs["text"], "\n")
    positions, keys = _hash_lines(lines.flatten(), min_chars)
    doc_ids = docs["doc_id"].take(lines.value_parent_indices().take(positions))
    return pa.record_batch({"high": keys[:, 0], "low": keys[:, 1], "doc_id": doc_ids})


def _remove_lines(texts: pa.Array, losses: pa.Array, min_chars: int) -> pa.Array:
    """Remove from each text the lines whose keys are listed in its ``losses`` entry."""
    needs_rewrite = pc.and_(losses.is_valid(), texts.is_valid()).to_numpy(
        zero_copy_only=False
    )
    lines = pc.split_pattern(texts.filter(needs_rewrite), "\n")
    keys_to_drop = losses.filter(needs_rewrite)
    row_indices = lines.value_parent_indices().to_numpy()
    positions, keys = _hash_lines(lines.flatten(), min_chars)
    drop_set = set(
        zip(
            *(
                part.to_pylist()
                for part in (
                    keys_to_drop.value_parent_indices(),
                    *keys_to_drop.flatten().flatten(),
                )
            )
        )
    )
    keep_mask = np.ones(len(row_indices), bool)
    keep_mask[positions] = [
        row_key not in drop_set
        for row_key in zip(row_indices[positions].tolist(), *keys.T.tolist())
    ]
    offsets = np.searchsorted(row_indices[keep_mask], np.arange(len(lines) + 1))
    rewritten = pc.binary_join(
        pa.ListArray.from_arrays(offsets, lines.flatten().filter(keep_mask)),
        pa.scalar("\n", texts.type),
    )
    take_indices = np.arange(len(texts))
    n_dropped = np.zeros(len(texts), np.int64)
    take_indices[needs_rewrite] = len(texts) + np.arange(len(rewritten))
    n_dropped[needs_rewrite] = np.bincount(
        row_indices[~keep_mask], minlength=len(lines)
    )
    fields = {
        "text": pa.concat_arrays([texts, rewritten]).take(take_indices),
        "n_lines": pc.add(
            pc.count_substring(texts, "\n").fill_null(0).cast(pa.int64()), 1
        ),
        "n_dropped": n_dropped,
    }
    return pa.record_batch(fields).to_struct_array()
