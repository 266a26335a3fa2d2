import os
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from ebbtide.llm.packing import DeficitRoundRobin, assemble_sequences, pack_documents
from ebbtide.llm.queries import packed_pieces
from ebbtide.llm.tokens import tokenize_column
from ebbtide.session import overridden
from ebbtide.sources.tables import read_table
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support.compare import collect_rows


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


def encode_texts(tokenizer_file, texts):
    encodings = Tokenizer.from_file(str(tokenizer_file)).encode_batch(
        texts, add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def collect_in_output_order(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def assert_contiguous(pieces, window_size):
    position = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, window_size)
        assert 0 < piece.length <= window_size - piece.offset
        position += piece.length


def reference_deficit_round_robin(sizes, weights, window_size, packet_size):
    """Return the queue index of each output token under sequential deficit round-robin scheduling."""
    remaining = list(sizes)
    deficits = [Fraction(0)] * len(sizes)
    output = []
    while any(remaining):
        credit = Fraction(window_size)
        while credit and (
            active_queues := [
                queue for queue, size in enumerate(remaining) if deficits[queue] < size
            ]
        ):
            total_weight = sum(weights[queue] for queue in active_queues)
            increment = min(
                credit / total_weight,
                *(
                    (remaining[queue] - deficits[queue]) / weights[queue]
                    for queue in active_queues
                ),
            )
            credit -= increment * total_weight
            for queue in active_queues:
                deficits[queue] += increment * weights[queue]
        for queue in range(len(sizes)):
            while 0 < (size := min(packet_size, remaining[queue])) <= deficits[queue]:
                output += [queue] * size
                remaining[queue] -= size
                deficits[queue] -= size
    return output


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, tokenizer_file, name):
    rng = random.Random(22)
    tokenizer_path = tokenizer_file.with_name(name)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
        "'s",
        "'",
        "ll",
        "The",
        "é",
        "à",
    ]
    fragments += ["слово", "字", "😀", "12", "...", "<|endoftext|>", "a" * 120, "\0"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)
    ] + [generate_text(rng, 5000)]
    texts += [
        f"one a{chr(code)}b 1{chr(code)}2 .{chr(code)}'s {chr(code)}  end"
        for code in range(0x540)
    ]
    ids_col, id_dtype = tokenize_column(spark, col("text"), tokenizer_path, end_id=1)
    encoded = sorted(
        collect_rows(documents(spark, enumerate(texts)).select("doc_id", ids_col))
    )
    assert [
        np.frombuffer(data, id_dtype).tolist() for _, data in encoded
    ] == encode_texts(tokenizer_path, texts)


@pytest.mark.parametrize("packet", [1, 7, 100])
def test_closed_form_schedule_matches_sequential_deficit_round_robin(packet):
    rng = random.Random(packet)
    for _ in range(20):
        sizes, weights = zip(
            *(
                (rng.randint(0, 900), rng.random() ** 3)
                for _ in range(rng.randint(2, 6))
            )
        )
        scheduler = DeficitRoundRobin(np.array(sizes), np.array(weights), 64, packet)
        output = np.full(sum(sizes), -1)
        for queue, size in enumerate(sizes):
            queues = np.full(size, queue)
            offsets = np.arange(size)
            output[
                scheduler.position(queues, offsets, scheduler.cycle_of(queues, offsets))
            ] = queue
        assert output.tolist() == reference_deficit_round_robin(
            sizes, list(map(Fraction, weights)), 64, packet
        )


def test_windows_match_target_mixture_regardless_of_partitioning(spark, tokenizer_file):
    rng = random.Random(23)
    sources = rng.choices(
        ["hot", "b", None, "x", "y", "z"], [50, 25, 15, 5, 3, 2], k=400
    )
    docs_df = documents(
        spark,
        [
            (n, generate_text(rng, rng.randint(1, 60)), source)
            for n, source in enumerate(sources)
        ],
    )
    mixture = {"hot": 0.25, "b": 0.4, None: 0.2, "absent": 0.0001}
    runs = []
    for num_partitions in (1, 11):
        with overridden(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            pieces_df = pack_documents(
                docs_df.repartition(num_partitions // 3 + 1),
                tokenizer_file,
                1,
                200,
                mixture,
                2,
                0,
            )
            runs.append(collect_in_output_order(pieces_df))
    assert runs[0] == runs[1]
    assert_contiguous(runs[0], 200)
    token_counts = Counter()
    for piece in runs[0]:
        token_counts[piece.sequence_id, piece.source] += piece.length
    for source in ("hot", "b", None):
        assert all(
            abs(token_counts[window, source] - 200 * mixture[source]) <= 6
            for window in range(100)
        )
        assert (
            abs(
                sum(token_counts[window, source] for window in range(100))
                - 20_000 * mixture[source]
            )
            <= 8
        )


def test_packs_edge_case_rows_and_pads_last_sequence(spark, tokenizer_file):
    rows = [
        (None, None, None),
        (1, "", "s"),
        (2, "twice", "s"),
        (2, "twice", "s"),
        (3, "é word " * 200_000, "t"),
    ]
    pieces_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)),
        tokenizer_file,
        1,
        mixture={"t": 1.0},
    )
    assert_contiguous(collect_in_output_order(pieces_df), 2048)
    sequences = sorted(assemble_sequences(pieces_df, pad_id=70_000).collect())
    packed_ids = np.frombuffer(
        b"".join(sequence.ids for sequence in sequences), "<u4"
    ).tolist()
    *short_encodings, long_encoding = encode_texts(
        tokenizer_file, [text or "" for _, text, _ in rows]
    )
    remaining_ids = sum(short_encodings, [])
    token_count = sum(sequence.n_tokens for sequence in sequences)
    assert packed_ids[: len(long_encoding)] == long_encoding and sorted(
        packed_ids[len(long_encoding) : token_count]
    ) == sorted(remaining_ids)
    assert packed_ids[token_count:] == [70_000] * (-token_count % 2048)
    [two_token_sequence] = assemble_sequences(
        pack_documents(documents(spark, rows[:2]), tokenizer_file, 1)
    ).collect()
    assert len(two_token_sequence.ids) == 2 * 4
    assert pack_documents(documents(spark, []), tokenizer_file, 1).collect() == []


def test_every_stored_corpus_token_is_packed_exactly_once(
    spark, data_dir, tokenizer_file
):
    tables_dir = str(data_dir / "sf0.01")
    doc_ids, texts = zip(
        *collect_rows(
            read_table(spark, tables_dir, "documents").select("doc_id", "text")
        )
    )
    tokens_by_doc = dict(zip(doc_ids, encode_texts(tokenizer_file, texts)))
    packed_counts = defaultdict(int)
    pieces = collect_in_output_order(packed_pieces(spark, tables_dir))
    assert_contiguous(pieces, 2048)
    for piece in pieces:
        token_ids = np.array(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids)
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
