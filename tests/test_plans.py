import json
from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from ebbtide import TtlWindow
from ebbtide.functions.instants import DAY_MS, MINUTE_MS
from ebbtide.plans.daily import DailyAverages
from ebbtide.plans.history import TransactionHistory, ingest
from ebbtide.plans.restate import PublishedAverages
from ebbtide.sources.tables import MESSAGE_SCHEMA
from tests.support.brute_force import mean, get_window_rows
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.feeds import (
    TTL_MS,
    Txn,
    create_df,
    sort_by_arrival,
    generate_edge_case_feed,
)

EPOCH = date(1970, 1, 1)


def make_message(seq, arrival_ms, user_id, amount):
    return (
        seq,
        arrival_ms,
        json.dumps({"userId": user_id, "amount": amount, "timestamp": 7}),
    )


def test_daily_loads_match_full_run_and_are_idempotent(spark, tmp_path):
    rows = generate_edge_case_feed(101, step_ms=10 * MINUTE_MS)
    window = TtlWindow(DAY_MS * 3 // 2)
    windows = {row: get_window_rows(row, rows, window) for row in rows}
    expected = [
        (r.seq, r.user_id, len(w), mean(w), EPOCH + timedelta(r.arrival_ms // DAY_MS))
        for r, w in windows.items()
    ]
    table = DailyAverages(spark, tmp_path, window.ttl_ms)
    feed_df = create_df(spark, rows)
    second_day = EPOCH + timedelta(1)
    table.backfill(feed_df)
    assert_rows_equal(table.read(), expected)

    other_partition_files = {
        file for file in table.read().inputFiles() if str(second_day) not in file
    }
    failing_df = feed_df.withColumn(
        "seq", expr("if(seq % 2 = 0, raise_error('failure made up for the test'), seq)")
    )
    with pytest.raises(PySparkException):
        table.load_day(failing_df, second_day)
    table.load_day(feed_df, second_day)
    assert other_partition_files < set(table.read().inputFiles())
    table.load_day(feed_df, second_day + timedelta(1))
    assert_rows_equal(table.read(), expected)

    with pytest.raises(ValueError, match="later days"):
        table.load_day(feed_df, EPOCH - timedelta(1))


def test_late_rows_restate_affected_windows(spark, tmp_path, whole_and_sliced):
    rows = sort_by_arrival(generate_edge_case_feed(102))
    window = TtlWindow(TTL_MS)
    early, late = rows[:250], rows[250:]
    old = {row: get_window_rows(row, early, window, "ts_ms") for row in early}
    new = {row: get_window_rows(row, rows, window, "ts_ms") for row in rows}
    restated = [
        (r.seq, r.user_id, "restated", mean(old[r]), mean(new[r]))
        for r in early
        if len(new[r]) > len(old[r])
    ]
    assert restated

    table = PublishedAverages(spark, tmp_path, TTL_MS)
    table.publish(create_df(spark, early))
    assert_rows_equal(
        table.merge(create_df(spark, late)),
        restated + [(r.seq, r.user_id, "inserted", None, mean(new[r])) for r in late],
    )
    assert table.merge(create_df(spark, late)).isEmpty()
    assert_rows_equal(
        table.read().select("seq", "live_count", "average_value"),
        [(r.seq, len(w), mean(w)) for r, w in new.items()],
    )


def test_ingestion_splits_messages_into_transactions_and_quarantine(spark, tmp_path):
    valid = make_message(1, 10, "a", 2)
    invalid = make_message(2, 11, "a", "2")
    status_df = ingest(
        create_df(spark, [valid, valid, invalid], MESSAGE_SCHEMA), tmp_path
    )
    assert_rows_equal(
        status_df,
        [(1, 10, "ok", "a", 2.0, 7)] * 2 + [(2, 11, "bad_amount", None, None, None)],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "transactions")), [(1, "a", 2.0, 7, 10)] * 2
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")), [(*invalid, "bad_amount")]
    )


def test_resent_messages_replace_older_rows_only(spark, tmp_path):
    history = TransactionHistory(spark, tmp_path)
    history.load(
        create_df(spark, [Txn(seq, None, 1.0, 5, 100) for seq in (1, 2, 3, 4)])
    )
    invalid = make_message(3, 500, None, 9)
    # The emoji payload sorts higher by UTF-8 bytes, but lower by UTF-16 code units.
    tied = [
        (5, 50, f'{{"userId":"{user}","amount":5,"timestamp":7}}')
        for user in ("\U0001f4b3", "ｕ")
    ]
    messages = [
        make_message(1, 101, "a", 2),
        make_message(1, 102, "b", 3),
        make_message(2, 100, "c", 4),
        invalid,
        invalid,
        *tied,
    ]
    expected = [
        (1, "b", 3.0, 7, 102, "updated"),
        (5, "\U0001f4b3", 5.0, 7, 50, "inserted"),
    ]
    expected += [(seq, None, 1.0, 5, 100, "kept") for seq in (2, 3, 4)]
    for _ in range(2):
        history.merge(create_df(spark, messages, MESSAGE_SCHEMA))
        assert_rows_equal(history.read(), expected)
        assert collect_rows(history.quarantine()) == [(*invalid, "bad_user")] * 2
