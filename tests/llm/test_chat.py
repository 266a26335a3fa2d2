"""All chat turns here are made up for the tests."""

import hashlib
import json
import random

import pytest
from pyspark.sql.functions import col, lit, struct

from ebbtide.llm import frames
from ebbtide.llm.chat_layouts import (
    ChatLayout,
    TurnRule,
    normalize_chat_records,
    collect_messages,
    count_by_fingerprint,
)
from ebbtide.llm.chat_template import (
    TURN_END,
    TURN_START,
    format_chats,
    parse_turns,
    extract_loss_text,
)
from ebbtide.llm.queries import compute_chat_digests
from tests.llm.corpus import assert_other_columns_preserved, with_conflicting_columns
from tests.support.compare import assert_rows_equal
from tests.support.feeds import create_df

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EXCHANGE = [("user", "hi\n\nthere"), ("assistant", "7")]
EXCHANGE_BY_FORMAT = {
    "messages": {
        "messages": [
            {"role": "user", "content": [{"text": "hi"}, {"text": "there"}]},
            {"role": "assistant", "content": "7"},
        ]
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": "hi\n\nthere"},
            {"from": "gpt", "value": "7"},
        ]
    },
    "parts": {
        "contents": [
            {"role": "user", "parts": [{"text": "hi\n\nthere"}]},
            {"role": "model", "parts": [{"text": "7"}]},
        ]
    },
    "instruction": {
        "instruction": "hi",
        "input": "there",
        "output": "7",
        "meta": {"tags": []},
    },
    "prompt": {"system": None, "prompt": "hi\n\nthere", "completion": "7"},
    "question": {"context": "hi", "question": "there", "answer": 7},
}


def create_records_df(spark, records):
    return create_df(spark, enumerate(records), "n int, record string").coalesce(1)


def collect_canonical_turns(spark, records, **options):
    return sorted(
        normalize_chat_records(create_records_df(spark, records), **options).collect()
    )


def test_all_layouts_normalize_to_same_turns(spark):
    rows = collect_canonical_turns(spark, map(json.dumps, EXCHANGE_BY_FORMAT.values()))
    assert [(row.layout, row.turns) for row in rows] == [
        (name, EXCHANGE) for name in EXCHANGE_BY_FORMAT
    ]
    assert rows[2].field_paths == ["contents[].parts[].text", "contents[].role"]


def test_fingerprint_depends_only_on_field_paths(spark):
    records = [
        '{"a":[{"b":1}],"c":"x"}',
        '{"c":null,"a":[{"b":"y"},{"b":2}]}',
        '{"a":{"b":1},"c":"x"}',
    ]
    counts_df = count_by_fingerprint(
        normalize_chat_records(create_records_df(spark, records))
    ).drop("fingerprint")
    assert_rows_equal(counts_df, [(["a[].b", "c"], None, 2), (["a.b", "c"], None, 1)])


def test_pinned_fingerprint_overrides_layout_detection(spark):
    records = ['{"prompt":"ignored","qa":{"q":"hi","a":"7"}}', '{"prompt":"used"}']
    layout = ChatLayout(
        "nested", (), (TurnRule("user", ("qa.q",)), TurnRule("assistant", ("qa.a",)))
    )
    rows = collect_canonical_turns(
        spark,
        records,
        pinned={collect_canonical_turns(spark, records)[0].fingerprint: layout},
    )
    assert [row.turns for row in rows] == [
        [("user", "hi"), ("assistant", "7")],
        [("user", "used")],
    ]


def test_malformed_records_are_kept_with_null_turns(spark):
    malformed = [None, "", "[1]", '{"prompt":', "[" * 100_000]
    *malformed_rows, sparse_row = collect_canonical_turns(
        spark,
        [*malformed, '{"messages":[{"role":null},{"role":"x","content":"\\ud800"}]}'],
    )
    assert [row[2:] for row in malformed_rows] == [(None,) * 4] * len(malformed)
    assert sparse_row.turns == [("", ""), ("x", "?")]
    assert format_chats(
        normalize_chat_records(create_records_df(spark, malformed))
    ).filter("formatted IS NULL").count() == len(malformed)


def test_adversarial_turns_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        "n",
        "\n",
        ">",
        "é",
        "😀",
        " ",
        TURN_START,
        TURN_END,
        "<\\n",
        "<|endoftext|>",
    ]

    def generate_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["assistant", generate_random_text()]), generate_random_text())
            for _ in range(rng.randrange(5))
        ]
        for _ in range(400)
    ]
    chats.append([("assistant", "<|é" * 300_000)])
    turns_df = create_df(
        spark,
        enumerate(chats),
        "n int, turns array<struct<role: string, text: string>>",
    )
    text_col = col("formatted")
    spans_col = col("loss_spans")
    rows = (
        format_chats(turns_df)
        .select(
            "n", text_col, parse_turns(text_col), extract_loss_text(text_col, spans_col)
        )
        .collect()
    )
    for n, formatted, parsed, loss_text in rows:
        assert parsed == chats[n]
        assert formatted.count("<|") == 2 * len(chats[n])
        assert loss_text == "".join(
            text for role, text in chats[n] if role == "assistant"
        )


def test_digests_preserve_turn_order_across_parts_with_ties_and_nulls(spark):
    turns = [(n, "assistant" if n % 2 else "user", f"té{n}") for n in range(-1, 11)]
    turns += [
        (11, None, "x"),
        (11, "assistant", None),
        (11, "user", "a"),
        (11, "user", "a"),
        (None, "assistant", "z"),
    ]
    turns_df = create_df(
        spark,
        [(conv_id, *turn) for turn in turns[::-1] for conv_id in (7, None)],
        TURN_SCHEMA,
    )
    parts_df = collect_messages(with_conflicting_columns(turns_df), turns_per_part=4)
    assert parts_df.count() == 10
    full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    loss_text = "".join(text or "" for _, role, text in turns if role == "assistant")
    full_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    formatted_length = len(full_text) + len(turns) * (len(TURN_START + TURN_END) - 1)
    expected = [
        (
            conv_id,
            len(turns),
            full_digest,
            len(loss_text),
            loss_digest,
            formatted_length,
        )
        for conv_id in (7, None)
    ]
    assert_rows_equal(
        compute_chat_digests(parts_df.withColumn("record", struct("messages"))),
        expected,
    )


@pytest.mark.parametrize("broadcast_rows", [frames.BROADCAST_ROWS, 0])
def test_digests_match_for_single_part_and_multipart_conversations(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    messages = [
        ("user", f"é{TURN_END}"),
        ("assistant", "😀<|"),
        ("assistant", None),
        (None, ""),
    ]
    turn_steps = {1: 1, 2: 4, None: 1}
    turns = [
        (conv_id, n * step, *turn)
        for conv_id, step in turn_steps.items()
        for n, turn in enumerate(messages)
    ]
    parts_df = collect_messages(create_df(spark, turns, TURN_SCHEMA), turns_per_part=4)
    parts_df = parts_df.withColumns({"record": struct("messages"), "split_id": lit(1)})
    digests = compute_chat_digests(parts_df).collect()
    assert len(digests) == 3 and {row.conv_id for row in digests} == set(turn_steps)
    assert len({row[1:] for row in digests}) == 1
    assert (digests[0].n_turns, digests[0].loss_chars) == (4, 3)


def test_record_without_matching_layout_is_treated_as_empty_conversation(spark):
    unmatched_df = create_df(
        spark,
        [(1, 0, None), (2, 0, "[]"), (2, 1, '{"x":1}')],
        "conv_id int, part int, record string",
    )
    empty_digest = hashlib.sha256().hexdigest()
    assert_rows_equal(
        compute_chat_digests(unmatched_df),
        [(conv_id, 0, empty_digest, 0, empty_digest, 0) for conv_id in (1, 2)],
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    empty_df = collect_messages(create_df(spark, [], TURN_SCHEMA)).withColumn(
        "record", struct("messages")
    )
    assert compute_chat_digests(empty_df).collect() == []
    chats_df = format_chats(
        normalize_chat_records(
            with_conflicting_columns(create_records_df(spark, ['{"prompt":"hi"}']))
        )
    )
    assert_other_columns_preserved(chats_df, "turns", "formatted")
