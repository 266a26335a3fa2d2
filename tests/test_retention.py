from collections import defaultdict
from datetime import date, timedelta

import pytest

from ebbtide.functions.instants import DAY_MS, HOUR_MS
from ebbtide.plans.retention import RetainedHistory
from ebbtide.storage import versions
from ebbtide.storage.folder import HadoopFolder
from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.feeds import create_df, generate_edge_case_feed

TTL_DAYS = 2
FEED = [
    row
    for row in generate_edge_case_feed(141, 200, HOUR_MS, dirty=True)
    if row.arrival_ms // DAY_MS in (0, 1, 2, 4, 5, 6)
]


def day(epoch_day):
    return date(1970, 1, 1) + timedelta(epoch_day)


def assert_purged(history, feed):
    rows = brute_force.finite(feed)
    groups = defaultdict(list)
    run_days = sorted({row.arrival_ms // DAY_MS for row in rows})
    purged_on = {}
    for row in rows:
        groups[row.user_id, row.ts_ms // DAY_MS].append(row)
        eligible_days = [
            run_day
            for run_day in run_days
            if max(row.arrival_ms, row.ts_ms + TTL_DAYS * DAY_MS)
            < (run_day + 1) * DAY_MS
        ]
        purged_on[row] = day(eligible_days[0]) if eligible_days else None
    assert_rows_equal(history.history(), [row for row in rows if not purged_on[row]])
    expected = [
        (*key, len(group), brute_force.mean(group), purged_on[group[-1]])
        for key, group in groups.items()
    ]
    assert_rows_equal(history.daily_averages(), expected)


def test_nightly_runs_count_rows_exactly_once_across_failures_and_reruns(
    spark, tmp_path, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("failure made up for the test")

    monkeypatch.setattr(versions, "_APPENDS_PER_MERGE", 2)
    initial_rows = [row for row in FEED if row.arrival_ms < 5 * DAY_MS]
    feed_df = create_df(spark, FEED)
    RetainedHistory(spark, tmp_path, TTL_DAYS).backfill(create_df(spark, initial_rows))
    history = RetainedHistory(spark, tmp_path, TTL_DAYS)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(HadoopFolder, "publish_text", raise_os_error)
        history.run_day(feed_df, day(5))
    assert_purged(history, initial_rows)

    history.backfill(feed_df)
    history.run_day(feed_df, day(5))
    assert_purged(history, FEED)
    with pytest.raises(ValueError, match="oldest first"):
        history.run_day(feed_df, day(3))
