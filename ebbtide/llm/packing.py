"""Sequence packing of documents into training windows that each match a target source mixture.

Each source is a queue of tokens, with its documents in seeded random order. The queues are scheduled by deficit
round-robin (Shreedhar and Varghese, 1995). In each cycle, a queue is credited its share of one window, sends as many
whole packets as its credit covers, and carries the remainder over as its deficit. The output is split into windows.

The number of tokens a queue has sent after any cycle is its total credit rounded down to whole packets, which has a
closed form. Any task can therefore compute the deficits at any window from the queue sizes alone, and the result
matches that of a sequential packer regardless of how the rows are partitioned.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)

from ebbtide.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    map_chunks,
    concat_ranges,
)
from ebbtide.llm.frames import materialize, sanitize_text
from ebbtide.llm.offsets import seeded_fraction, with_offsets
from ebbtide.llm.tokens import tokenize_column

PIECE_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)

# Share for unlisted sources when the listed shares sum to 1, so they are served once the listed ones are exhausted.
_MIN_SHARE = 1e-15
# Prevents floating-point error from rounding a whole-number credit down by one token.
_CREDIT_EPSILON = 1e-6


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    eos_id: int,
    window_size: int = 2048,
    mixture: Mapping[str | None, float] | None = None,
    packet_size: int = 16,
    max_queues: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each and pack them into sequences of ``window_size`` tokens.

    Returns one row per piece: ``length`` tokens from position ``start`` of a document, placed at ``offset`` in
    sequence ``sequence_id`` and stored in ``ids`` as little-endian unsigned 32-bit integers. Every token belongs to
    exactly one piece, and all sequences except the last are full.

    ``mixture`` maps sources to their share of a window. Unlisted sources split the remainder in proportion to their
    size, so by default every window matches the corpus distribution. When a queue is exhausted, its share is
    redistributed proportionally. A queue always lags its credit by less than ``packet_size`` tokens: small packets
    mix more evenly, while large ones split documents less often. Each listed source and each of the ``max_queues``
    largest other sources gets its own queue; the rest share one.

    A null source is treated as a separate source. Null or empty text yields only ``eos_id``, and long text spans
    multiple sequences. Every row is packed, even if its ``doc_id`` is null or duplicated; ties are broken by token
    ids. Other columns are ignored.
    """
    mixture = dict(mixture or {})
    if (
        min(window_size, packet_size) < 1
        or not all(share > 0 for share in mixture.values())
        or sum(mixture.values()) > 1 + 1e-9
    ):
        raise ValueError(
            "window and packet must be positive, and so must the shares, which may add up to 1 at most"
        )
    token_ids, id_type = tokenize_column(
        docs.sparkSession, sanitize_text(), tokenizer_file, eos_id
    )
    tokenized = docs.select(
        col("doc_id").cast("bigint"),
        col("source").cast("string"),
        token_ids.alias("ids"),
    )
    tokenized = materialize(
        tokenized.withColumn("tokens", expr(f"length(ids) div {id_type.itemsize}"))
    )
    queue_id, sizes, weights = _assign_queues(tokenized, mixture, max_queues)
    queued = tokenized.withColumns(
        {"queue": queue_id, "draw": seeded_fraction(seed, "doc_id")}
    )
    queued = with_offsets(
        queued,
        ["queue"],
        ["draw", "doc_id", "source", "ids"],
        col("tokens"),
        "ahead",
        "size",
    )
    split_batch = partial(
        _split_documents,
        turns=DeficitRoundRobin(sizes, weights, window_size, packet_size),
        id_type=id_type,
    )
    return map_chunks(
        queued.select("doc_id", "source", "queue", "ahead", "ids"),
        "ids",
        split_batch,
        PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, window_size: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: its ``ids``, unpadded token count, and each piece's document, start and offset.

    A short sequence is padded to ``window_size`` unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "start", "ids"))).alias(
            "pieces"
        ),
    )
    token_ids = aggregate(
        "pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"])
    )
    padded_ids = rpad(token_ids, 4 * window_size, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        when(bit_count("n_tokens") == 1, token_ids).otherwise(padded_ids).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


class DeficitRoundRobin:
    """Deficit round-robin scheduler for queues of known ``sizes``. Computes any cycle without simulating earlier ones.

    The *level* is the cumulative credit per unit of weight. Each cycle distributes one window of credit among the
    non-empty queues, so the level is piecewise linear, with a breakpoint wherever a queue is exhausted.
    """

    def __init__(
        self, sizes: np.ndarray, weights: np.ndarray, window_size: int, packet_size: int
    ) -> None:
        self.sizes = sizes
        self.weights = weights
        self.window = window_size
        self.packet = packet_size
        self._levels = np.unique(np.append(sizes / weights, 0.0))
        self._cycles = (
            np.minimum(np.outer(self._levels, weights), sizes).sum(axis=1) / window_size
        )

    def sent(self, queues: np.ndarray | int, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has sent before the corresponding cycle."""
        credit = (
            np.interp(cycles, self._cycles, self._levels, right=np.inf)
            * self.weights[queues]
            + _CREDIT_EPSILON
        )
        size = self.sizes[queues]
        whole_packet_tokens = (
            np.minimum(credit, size).astype(np.int64) // self.packet * self.packet
        )
        return np.where(credit >= size, size, whole_packet_tokens)

    def cycle_of(self, queues: np.ndarray, queue_offsets: np.ndarray) -> np.ndarray:
        """Return the cycle in which the token at each queue offset is sent."""
        required_credit = np.minimum(
            (queue_offsets // self.packet + 1) * self.packet, self.sizes[queues]
        )
        cycles = np.interp(
            required_credit / self.weights[queues], self._levels, self._cycles
        ).astype(np.int64)
        # Floating-point error can leave the estimate off by one, so correct it against ``sent``.
        cycles -= self.sent(queues, cycles) > queue_offsets
        while (is_early := self.sent(queues, cycles + 1) <= queue_offsets).any():
            cycles += is_early
        return cycles

    def position(
        self, queues: np.ndarray, queue_offsets: np.ndarray, cycles: np.ndarray
    ) -> np.ndarray:
        """Return each token's position in the output. Within a cycle, lower-numbered queues are served first."""
        sent_by_others = (
            np.where(
                queues == other_queue,
                0,
                self.sent(other_queue, cycles + (other_queue < queues)),
            )
            for other_queue in range(len(self.sizes))
        )
        return queue_offsets + sum(sent_by_others)


def _assign_queues(
    tokenized: DataFrame, mixture: dict[str | None, float], max_queues: int
) -> tuple[Column, np.ndarray, np.ndarray]:
    """Return the queue id column and each queue's size and weight. Sources without their own queue share the last."""
    source = col("source")
    is_listed = coalesce(
        source.isin([name for name in mixture if name is not None]), lit(False)
    )
    is_listed |= source.isNull() & lit(None in mixture)
    tokens_by_source = tokenized.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    top_sources = (
        tokens_by_source.orderBy(is_listed.desc(), desc("tokens"), "source")
        .limit(len(mixture) + max_queues)
        .collect()
    )
    names = [row.source for row in top_sources]
    sizes = [row.tokens for row in top_sources]
    sizes = np.array(
        [*sizes, (tokenized.agg(F.sum("tokens")).first()[0] or 0) - sum(sizes)],
        np.int64,
    )
    shares = np.array([*(mixture.get(name, 0.0) for name in names), 0.0])
    unlisted_sizes = np.where(shares > 0, 0, np.maximum(sizes, _MIN_SHARE))
    weights = (
        shares
        + max(1 - sum(mixture.values()), _MIN_SHARE)
        * unlisted_sizes
        / unlisted_sizes.sum()
    )
    queue_cases = (
        when(source.eqNullSafe(name), queue_id) for queue_id, name in enumerate(names)
    )
    return coalesce(*queue_cases, lit(len(names))), sizes, weights


def _split_documents(
    docs: pa.RecordBatch, turns: DeficitRoundRobin, id_type: np.dtype
) -> pa.RecordBatch:
    """Split documents into pieces at round-robin turn boundaries and window boundaries."""
    data, doc_bounds = to_byte_buffer(docs["ids"])
    token_ids = data.view(id_type).astype("<u4")
    doc_bounds = doc_bounds // id_type.itemsize
    queues = docs["queue"].to_numpy()
    queue_offsets = docs["ahead"].to_numpy()
    token_counts = np.diff(doc_bounds)

    row_indices, starts = _split_at_multiples(queue_offsets, token_counts, turns.packet)
    cycles = turns.cycle_of(queues[row_indices], queue_offsets[row_indices] + starts)
    is_turn_start = (starts == 0) | (np.diff(cycles, prepend=-1) != 0)
    row_indices = row_indices[is_turn_start]
    starts = starts[is_turn_start]
    cycles = cycles[is_turn_start]
    positions = turns.position(
        queues[row_indices], queue_offsets[row_indices] + starts, cycles
    )
    # Merge consecutive turns into one run if no other queue sent tokens between them.
    is_run_start = (starts == 0) | (np.diff(positions - starts, prepend=-1) != 0)
    row_indices = row_indices[is_run_start]
    starts = starts[is_run_start]
    positions = positions[is_run_start]

    run_indices, run_offsets = _split_at_multiples(
        positions,
        np.diff(doc_bounds[row_indices] + starts, append=len(token_ids)),
        turns.window,
    )
    row_indices = row_indices[run_indices]
    starts = starts[run_indices] + run_offsets
    positions = positions[run_indices] + run_offsets
    piece_bounds = np.append(doc_bounds[row_indices] + starts, len(token_ids))
    pieces = {
        "doc_id": docs["doc_id"].take(row_indices),
        "source": docs["source"].take(row_indices),
        "start": starts,
        "length": np.diff(piece_bounds),
        "doc_tokens": token_counts[row_indices],
        "sequence_id": positions // turns.window,
        "offset": positions % turns.window,
        "ids": to_binary_array(token_ids, piece_bounds),
    }
    return pa.record_batch(pieces)


def _split_at_multiples(
    starts: np.ndarray, lengths: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ranges at multiples of ``step``. Return each part's range index and its offset within that range."""
    first_blocks = starts // step
    part_counts = (starts + lengths - 1) // step - first_blocks + 1
    range_indices = np.repeat(np.arange(len(starts)), part_counts)
    return range_indices, np.maximum(
        concat_ranges(first_blocks, part_counts) * step - starts[range_indices], 0
    )
