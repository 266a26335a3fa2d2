"""Predefined queries that run each corpus operator over a full table, with reference SQL for some of them.

``sf_dir`` contains ``documents.parquet``, ``labels.parquet``, ``benchmark.parquet`` and ``embeddings.parquet``. Most
queries return counts and digests of an operator's output, so two runs can be compared without transferring the text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from ebbtide.llm.chat_layouts import normalize_chat_records
from ebbtide.llm.chat_template import format_chats, parse_turns, extract_loss_text
from ebbtide.llm.decontamination import flag_contaminated
from ebbtide.llm.embeddings import find_near_duplicate_vectors
from ebbtide.llm.frames import broadcast_if_small, materialize, sanitize_text
from ebbtide.llm.line_dedup import LineIndex
from ebbtide.llm.minhash import find_near_duplicates
from ebbtide.llm.packing import pack_documents
from ebbtide.llm.pseudonyms import pseudonymise
from ebbtide.llm.secret_scan import BASE_RULES, scan_secrets
from ebbtide.llm.sharding import assign_shards
from ebbtide.llm.toxicity import ToxicityModel
from ebbtide.sources.tables import read_table

SHARDS = 8
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
PSEUDONYM_SECRET_SETTING = "spark.ebbtide.pseudonymSecret"
EXAMPLE_SECRET = "an example that protects nothing"


def compute_chat_digests(records: DataFrame) -> DataFrame:
    """Format chat records (``conv_id``, ``part``, ``record``), parse the output back, and hash it per conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256`` covers the unescaped
    text under the loss mask. Records that match no layout contribute nothing, and records with a null ``conv_id``
    are grouped into one conversation.

    Single-record conversations are hashed without a shuffle. Only the text of multi-part conversations is shuffled,
    so that their parts can be hashed incrementally in order.
    """
    records = records.select("conv_id", "part", "record")
    multipart_ids = (
        records.groupBy(col("conv_id").alias("split_id"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    multipart_ids, join_condition = broadcast_if_small(
        materialize(multipart_ids)
    ), expr("conv_id <=> split_id")
    single_df, multipart_df = (
        _round_trip_chats(records.join(multipart_ids, join_condition, how))
        for how in ("anti", "semi")
    )
    turn_strings = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    turns_digest = sha2(array_join(turn_strings, ""), 256)
    single_digests = single_df.select(
        "conv_id",
        size("turns"),
        turns_digest,
        length("loss"),
        sha2("loss", 256),
        "chars",
    )
    schema = (
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint"
    )
    sorted_parts = multipart_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.mapInArrow(_digest_chats, schema).union(single_digests)


def stratified_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards of equal row count, stratified by source."""
    return assign_shards(read_table(spark, sf_dir, "documents"), SHARDS).select(
        "doc_id",
        (octet_length(sanitize_text()).cast("bigint") + 1).alias("size"),
        crc32(sanitize_text()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% ``held_out`` split."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = ToxicityModel.train(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymise the personal numbers, dates and email addresses in each document, and report their spans.

    The secret is read from the session's ``spark.ebbtide.pseudonymSecret``. If it is unset, a public example secret
    is used, which lets anyone reverse the pseudonyms.
    """
    secret = spark.conf.get(PSEUDONYM_SECRET_SETTING, EXAMPLE_SECRET)
    return pseudonymise(read_table(spark, sf_dir, "documents"), secret).select(
        "doc_id",
        "text",
        size("pii").cast("bigint").alias("n_pseudonyms"),
        _format_spans(col("pii")).alias("spans"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the base rules' matches, plus the spans of all detected secrets."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return scan_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item within one edit per ten characters, and report the best match."""
    flagged = flag_contaminated(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", "n_items", "item_id", "edits", "start", "end"
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
repeated AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper != doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (coalesce(keeper = doc_id, true)), ''))
           AS kept_sha256
FROM keyed LEFT JOIN repeated USING (line_key)
GROUP BY doc_id
"""


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines of 40+ characters shared by 5+ documents, and return per-document line counts and digests."""
    docs = read_table(spark, sf_dir, "documents")
    deduplicated = LineIndex.build(docs).deduplicate(docs)
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(sanitize_text(), 256).alias("kept_sha256"),
    )


VECTOR_GROUPS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0),
links AS (
    SELECT a.vec_id AS a, b.vec_id AS b FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.98),
reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reach JOIN links ON a = other)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(other) AS component_id,
       min(other) = vec_id AS kept
FROM reach GROUP BY vec_id
"""


def vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's neighbour count (same label, cosine similarity >= 0.98) and connected component."""
    return find_near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4]))) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using Jaccard similarity >= 0.75 over five-word shingles."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences stratified by source, and return the position of each piece."""
    return pack_with_checksums(read_table(spark, sf_dir, "documents")).drop("ids")


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack with the byte-level tokenizer in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``) and add ``ids_crc32``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    checksum = crc32("ids").alias("ids_crc32")
    pieces = pack_documents(docs, tokenizer_file, END_OF_DOCUMENT_ID)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def _format_spans(spans: Column) -> Column:
    span_strings = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(span_strings, ",")


def _round_trip_chats(records: DataFrame) -> DataFrame:
    formatted = coalesce("formatted", lit(""))
    return format_chats(normalize_chat_records(records)).select(
        "conv_id",
        "part",
        parse_turns(formatted).alias("turns"),
        coalesce(extract_loss_text(formatted, col("loss_spans")), lit("")).alias(
            "loss"
        ),
        length(formatted).alias("chars"),
    )


def _digest_chats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        part
        for batch in batches
        for i in range(0, len(batch), 256)
        for part in batch[i : i + 256].to_pylist()
    )
    digests = (
        _digest_chat(conv_id, conv_parts)
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, 10_000)):
        batch = pa.RecordBatch.from_pylist(rows)
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _digest_chat(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(
            "".join(
                f"{turn['role']}\n{turn['text']}\n" for turn in part["turns"]
            ).encode()
        )
        loss_hash.update(part["loss"].encode())
        n_turns += len(part["turns"])
        loss_chars += len(part["loss"])
        formatted_chars += part["chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
