import math
import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.errors import PySparkException

from ebbtide import ColumnMapping, to_transactions
from ebbtide.reports.runs import audit_runs, replay_runs
from ebbtide.sources import synthetic
from ebbtide.sources.console import parse_lines
from ebbtide.sources.labels import get_latest_labels
from ebbtide.sources.messages import parse_messages
from ebbtide.sources.saved_windows import (
    audit_window_chunks,
    export_windows,
    extract_saved_entries,
)
from ebbtide.sources.tables import MESSAGE_SCHEMA, SCHEMAS, read_stream, read_table
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.feeds import (
    TTL_MS,
    Txn,
    create_df,
    sort_by_arrival,
    generate_edge_case_feed,
)

MAPPING = ColumnMapping(seq="id", user="who", amount="paid", time="at")

# Synthetic payloads, most of them intentionally invalid.
VALID_PAYLOAD = '{"userId":"a","amount":7.25,"timestamp":1741000000000}'
PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "5",
        '"text"',
        '""',
        "{}",
        "[]",
        f"[{VALID_PAYLOAD}]",
        f" \r\n{VALID_PAYLOAD}\t",
        f"\f{VALID_PAYLOAD}",
        f"﻿{VALID_PAYLOAD}",
    ),
    *(
        VALID_PAYLOAD + suffix
        for suffix in (
            "",
            " x",
            VALID_PAYLOAD,
            ",",
            f",{VALID_PAYLOAD}",
            "]",
            "]}",
            ',{"timestamp":0}]}',
            "// note",
            "\0",
        )
    ),
    *(prefix + VALID_PAYLOAD for prefix in (",", '{}],"items":[{},')),
    VALID_PAYLOAD.replace('"', "'"),
    VALID_PAYLOAD.replace("userId", "userid"),
    VALID_PAYLOAD.replace("userId", "\\u0075serId"),
    *(
        VALID_PAYLOAD.replace('"a"', user)
        for user in (
            '""',
            '" \\u00e9\\n\\ud83d\\udcb3"',
            "null",
            "7",
            "true",
            '["a"]',
            '"\t"',
            '"\\q"',
        )
    ),
    *(
        VALID_PAYLOAD.replace("7.25", x)
        for x in (
            "7",
            "-0.0",
            "8.799E+01",
            "1e-400",
            "1e999",
            "9" * 50,
            "9" * 400,
            "0.1" + "3" * 60,
        )
    ),
    *(
        VALID_PAYLOAD.replace("7.25", x)
        for x in (
            '"7.25"',
            '"NaN"',
            "NaN",
            "-Infinity",
            "null",
            "true",
            "07",
            "+7",
            ".5",
            "5.",
            "{}",
        )
    ),
    *(
        VALID_PAYLOAD.replace("1741000000000", x)
        for x in ("-0", "1.0", "1e3", '"1"', str(2**63 - 1), str(2**63), str(-(2**63)))
    ),
    *(
        VALID_PAYLOAD[:-1] + extra_field + "}"
        for extra_field in (
            ",",
            ',"amount":1',
            ',"amount":null',
            ',"x":{"amount":"b","amount":2}',
            ',"x":[1,]',
        )
    ),
    '{"amount":"x","userId":7,' + VALID_PAYLOAD[1:],
    VALID_PAYLOAD.replace("7.25", '{"twice":1,"twice":2}'),
    '{"userId":{"twice":1,"twice":2},' + VALID_PAYLOAD[1:],
]


def assert_parsed_like_python(spark, payloads):
    messages_df = create_df(
        spark, [(n, 0, payload) for n, payload in enumerate(payloads)], MESSAGE_SCHEMA
    )
    result = parse_messages(messages_df).select(
        "payload", "status", "user_id", "amount", "ts_ms"
    )
    assert_rows_equal(
        result,
        [(payload, *brute_force.parse_message(payload)) for payload in payloads],
        tolerance=0,
    )


def create_console_df(spark, lines, run_id=1):
    return create_df(
        spark,
        [(run_id, n, line) for n, line in enumerate(lines, start=1)],
        SCHEMAS["console_lines"],
    )


@pytest.mark.parametrize(
    ("time", "expected_ms"),
    [
        ("TIMESTAMP_NTZ '2024-03-10 02:30:00.0019'", 1_710_037_800_001),
        ("TIMESTAMP_NTZ '1969-12-31 23:59:59.9995'", -1),
        ("TIMESTAMP '1969-12-31 23:59:59.9995Z'", -1),
        ("DATE '1970-01-03'", 172_800_000),
        ("42", 42),
    ],
)
def test_timestamps_are_read_as_utc_and_floored_to_milliseconds(
    spark, time, expected_ms
):
    source_df = spark.sql(f"SELECT 1 AS id, 7 AS who, 2.5 AS paid, {time} AS at")
    assert collect_rows(to_transactions(source_df, MAPPING)) == [
        (1, "7", 2.5, expected_ms, expected_ms)
    ]


def test_incomplete_rows_are_dropped_or_fail_in_strict_mode(spark):
    source_df = create_df(
        spark,
        [(1, "a", 1.0, 5, 8), (2, "a", None, 5, 9)],
        "id int, who string, paid double, at int, came int",
    )
    assert collect_rows(
        to_transactions(source_df, replace(MAPPING, arrival="came"))
    ) == [(1, "a", 1.0, 5, 8)]
    assert (
        to_transactions(source_df.filter("id = 1"), MAPPING, strict=True).count() == 1
    )
    with pytest.raises(PySparkException, match="seq 2"):
        to_transactions(source_df, MAPPING, strict=True).count()


def test_column_mapping_supports_streaming_input(spark, tmp_path):
    source_df = spark.sql("SELECT 1 AS id, 'a' AS who, 2.5D AS paid, 5L AS at")
    source_df.write.parquet(str(tmp_path / "in"))
    mapped_df = to_transactions(
        read_stream(spark, str(tmp_path / "in"), source_df.schema), MAPPING, strict=True
    )
    writer = mapped_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    ).trigger(availableNow=True)
    writer.start(str(tmp_path / "out")).awaitTermination()
    assert collect_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (1, "a", 2.5, 5, 5)
    ]


def test_edge_case_payloads_match_strict_parser(spark):
    assert_parsed_like_python(spark, PAYLOADS)


def test_fuzzed_payloads_match_strict_parser(spark):
    rng, payloads = random.Random(61), []
    for _ in range(5000):
        chars = list(VALID_PAYLOAD[:-1] + ',"x":[{"y":null},"z"]}')
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 2)] = rng.choices(
                '{}[]",:.-+eE019 \\/nt\n', k=rng.randint(0, 2)
            )
        payloads.append("".join(chars))
    assert_parsed_like_python(spark, payloads)


def test_stored_payloads_match_strict_parser(spark, data_dir):
    messages_df = read_table(spark, str(data_dir / "sf0.01"), "txn_messages")
    assert_parsed_like_python(
        spark, [payload for (payload,) in collect_rows(messages_df.select("payload"))]
    )


def test_parses_only_full_line_matches_with_numbers_in_range(spark):
    # Synthetic console lines, most of them intentionally malformed.
    valid_lines = {
        " \tExpiring transaction = -5 with value 1.75E7\r\x0b": (
            "expiry",
            None,
            1.75e7,
            -5,
            None,
        ),
        "Generated 20 transactions so far...": ("progress", None, None, None, 20),
        "Transaction(userId=, amount=-3, timestamp=007)": (
            "transaction",
            "",
            -3.0,
            7,
            None,
        ),
    }
    invalid_lines = [
        None,
        "",
        "transaction(userid=a, amount=1.0, timestamp=1)",
        "Transaction(userId=a, amount=1.0, timestamp=1",
        "Transaction(userId=a, amount=NaN, timestamp=1)",
        "Transaction(userId=a, amount=1.0E999, timestamp=1)",
        f"Transaction(userId=a, amount=1.0, timestamp={2**63})",
        "Expiring transaction = 1 with value 1.0 again",
        " Generated 20 transactions so far...",
        "Generated 20 transactions so far!!!",
    ]
    expected = [
        *valid_lines.values(),
        *[("other", None, None, None, None)] * len(invalid_lines),
    ]
    lines_df = create_console_df(spark, [*valid_lines, *invalid_lines])
    result = parse_lines(lines_df.union(lines_df)).drop("run_id", "is_prefixed")
    assert_rows_equal(
        result, [(n, *fields) for n, fields in enumerate(expected, start=1)]
    )


def test_runs_are_replayed_and_audited_separately(spark):
    # Synthetic output for a run that interleaves lines from both jobs and is missing line 5.
    lines = [
        "Transaction(userId=a, amount=1.0, timestamp=0)",
        "Transaction: Transaction(userId=b, amount=8.0, timestamp=6000)",
        "Transaction(userId=a, amount=3.0, timestamp=100)",
        "Transaction: Transaction(userId=c, amount=2.0, timestamp=9000)",
        "lost",
        "Transaction(userId=a, amount=5.0, timestamp=0)",
        "Expiring transaction = 0 with value 1",
        "Expiring transaction = 0 with value 1.0E0",
    ]
    parsed_df = parse_lines(
        create_console_df(spark, lines)
        .filter("line_no != 5")
        .union(create_console_df(spark, lines[2:3], run_id=2))
    )
    expected_averages = [
        (1, 1, "a", 1.0),
        (1, 2, "b", 8.0),
        (1, 3, "a", 2.0),
        (1, 4, "c", 5.0),
        (1, 6, "a", 4.0),
        (2, 1, "a", 3.0),
    ]
    assert_rows_equal(replay_runs(parsed_df), expected_averages)
    assert_rows_equal(audit_runs(parsed_df), [(1, 1, 5, 2, 4, 1), (2, 0, 1, 0, 1, 0)])


def test_exported_windows_contain_live_rows_in_order_and_round_trip(
    spark, whole_and_sliced
):
    rows = sort_by_arrival(
        [*generate_edge_case_feed(63), Txn(-1, "idle", 1.0, -(10**9), 0)]
    )
    ttl_ms = 15 * TTL_MS
    live_rows = [row for row in rows if row.ts_ms > rows[-1].arrival_ms - ttl_ms]
    expected = []
    for user in {row.user_id for row in rows}:
        user_rows = [row for row in live_rows if row.user_id == user]
        for chunk_index, start in enumerate(range(0, max(len(user_rows), 1), 16)):
            chunk = user_rows[start : start + 16]
            entries = [{"ts_ms": row.ts_ms, "amount": row.amount} for row in chunk]
            expected.append(
                (
                    user,
                    chunk_index,
                    rows[-1].arrival_ms,
                    brute_force.total(chunk),
                    entries,
                )
            )

    chunks_df = export_windows(create_df(spark, rows), ttl_ms, piece_entries=16)
    assert_rows_equal(chunks_df, expected)
    assert_rows_equal(
        extract_saved_entries(chunks_df).drop("seq"), [row[1:4] for row in live_rows]
    )


def test_audit_detects_corrupt_chunks(spark):
    entries = [
        (91, 1.0),
        (91, 1.0),
        (500, 4.0),
        (90, 8.0),
        (None, 1.0),
        (95, None),
        (95, math.nan),
        None,
    ]
    chunks = [
        (1, "a", 100, 14.004, entries),
        (2, None, 100, 14.006, entries),
        (3, "b", 100, 0.0, None),
        (4, "b", 100, math.nan, []),
    ]
    chunks_df = create_df(spark, chunks + chunks[:1], SCHEMAS["saved_windows"])
    expected = [
        (1, "a", 4, 1, 3, 2.0, True),
        (2, None, 4, 1, 3, 2.0, False),
        (3, "b", 0, 0, 0, None, True),
        (4, "b", 0, 0, 0, None, False),
    ]
    assert_rows_equal(audit_window_chunks(chunks_df, 10), expected)
    assert_rows_equal(
        extract_saved_entries(chunks_df).select("ts_ms", "amount"), entries[:4]
    )


def test_selects_latest_non_null_label_and_prefers_fraud_on_ties(spark):
    labels_df = create_df(
        spark,
        [
            (1, True, 1),
            (1, False, 2),
            (1, None, 3),
            (2, False, 2),
            (2, True, 2),
            (3, None, 1),
        ],
        SCHEMAS["fraud_labels"],
    )
    assert_rows_equal(get_latest_labels(labels_df), [(1, False), (2, True)])
    assert_rows_equal(get_latest_labels(labels_df, decided_by_ms=1), [(1, True)])


def test_whole_amount_traffic_has_expected_distribution_and_timing(spark):
    rows = [
        Txn(*row)
        for row in collect_rows(
            synthetic.generate_transactions(
                spark, 6000, synthetic.WHOLE_AMOUNTS, start_ms=10**12
            )
        )
    ]
    counts = Counter((row.user_id, row.amount) for row in rows)
    assert set(counts) == {
        (f"user{n}", float(amount)) for n in (1, 2, 3) for amount in (1, 2, 3, 4)
    }
    assert all(400 < count < 600 for count in counts.values())
    assert all(
        1000 <= b.ts_ms - a.ts_ms < 2000 and a.arrival_ms == a.ts_ms >= 10**12
        for a, b in pairwise(rows)
    )


def test_continuous_amount_traffic_arrives_after_delay(spark):
    rows = [
        Txn(*row)
        for row in collect_rows(
            synthetic.generate_transactions(spark, 4000, synthetic.CONTINUOUS_AMOUNTS)
        )
    ]
    counts = Counter((row.user_id, math.floor(row.amount)) for row in rows)
    assert (
        set(counts) == {("user1", n) for n in (1, 2, 3, 4)}
        and min(counts.values()) > 900
    )
    assert len({row.amount for row in rows}) == len(rows)
    assert all(
        100 <= a.arrival_ms - a.ts_ms < 500 and b.ts_ms == a.arrival_ms
        for a, b in pairwise(rows)
    )


def test_synthetic_rows_preserve_arrival_times_and_are_deterministic_per_seed(spark):
    rows = generate_edge_case_feed(64, dirty=True)
    profile = synthetic.CONTINUOUS_AMOUNTS
    baseline = sorted(
        collect_rows(synthetic.synthesize_from_feed(create_df(spark, rows), profile))
    )
    assert [(row[0], row[4]) for row in baseline] == sorted(
        (row.seq, row.arrival_ms) for row in rows
    )
    assert baseline == sorted(
        collect_rows(
            synthetic.synthesize_from_feed(
                create_df(spark, rows).repartition(5), profile
            )
        )
    )
    assert baseline != sorted(
        collect_rows(
            synthetic.synthesize_from_feed(
                create_df(spark, rows), replace(profile, seed=1)
            )
        )
    )


def test_accepts_long_and_deeply_nested_messages_but_rejects_truncated_ones(spark):
    extra_fields = [
        '"x":' + '[{"y":' * 25_000 + "1" + "}]" * 25_000,
        '"x":' + "9" * 5000,
        '"' + "n" * 60_000 + '":"]"',
    ]
    valid = [f"{VALID_PAYLOAD[:-1]},{field}}}" for field in extra_fields] + [
        VALID_PAYLOAD.replace("7.25", "7.25" + "0" * 5000)
    ]
    malformed = [
        text
        for payload in valid
        for text in (payload[:-1], payload[:3000], payload + "}")
    ]
    malformed += [valid[0].replace(":1}", ":1,}"), valid[0].replace(":1}]", ":1]}")]
    expected = [("ok", "a", 7.25, 1741000000000)] * len(valid) + [
        ("malformed", None, None, None)
    ] * len(malformed)
    expected += [("bad_amount", None, None, None), ("bad_timestamp", None, None, None)]
    payloads = [
        *valid,
        *malformed,
        VALID_PAYLOAD.replace("7.25", "9" * 5000),
        VALID_PAYLOAD.replace("1741", "1" * 5000),
    ]
    messages_df = create_df(
        spark, [(n, 0, payload) for n, payload in enumerate(payloads)], MESSAGE_SCHEMA
    )
    assert_rows_equal(
        parse_messages(messages_df).drop("arrival_ms", "payload"),
        [(n, *row) for n, row in enumerate(expected)],
    )


def test_deeply_nested_payloads_match_strict_parser(spark):
    nested_prefix = '{"deep":' + "[" * 1100 + "]" * 1100 + ","
    assert_parsed_like_python(
        spark,
        [payload.replace("{", nested_prefix, 1) for payload in PAYLOADS if payload],
    )


def test_ids_differing_only_in_unpaired_surrogates_remain_distinct(spark):
    ids = [
        "?",
        r"\ud800",
        r"\ud801",
        r"\udc00\ud800",
        r"\uffffd800",
        r"\uffffffffd800",
        r"\uffff",
        r"?\ud83d\udcb3",
    ]
    rows = [
        (n, 0, VALID_PAYLOAD.replace('"a"', f'"{user}"')) for n, user in enumerate(ids)
    ]
    users = dict(
        collect_rows(
            parse_messages(create_df(spark, rows, MESSAGE_SCHEMA)).select(
                "seq", "user_id"
            )
        )
    )
    assert len(set(users.values()) - {None}) == len(ids)
    assert (users[0], users[6], users[7]) == ("?", "\uffff", "?💳")
