from functools import partial

import pytest

from ebbtide import TtlWindow, window_totals
from ebbtide.sources.saved_windows import export_windows, extract_saved_entries
from ebbtide.storage import versions
from ebbtide.storage.versions import VersionedTables
from ebbtide.streaming import window_state
from ebbtide.streaming.averages import AverageTableJob
from ebbtide.streaming.window_state import WindowState
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.feeds import (
    TTL_MS,
    Txn,
    create_df,
    sort_by_arrival,
    generate_edge_case_feed,
)
from tests.support.jobs import run_in_batches


@pytest.mark.parametrize(
    "small_ratio", [0, 4], ids=["totals appended", "totals rewritten at first"]
)
def test_incremental_batches_match_single_pass_exactly_with_log_compaction(
    spark, tmp_path, monkeypatch, small_ratio
):
    monkeypatch.setattr(window_state, "_SMALL_BATCH_RATIO", small_ratio)
    monkeypatch.setattr(versions, "_APPENDS_PER_MERGE", 2)
    rows = brute_force.accepted(generate_edge_case_feed(81, dirty=True))
    windows = TtlWindow(rows[-1].arrival_ms * 2 // 3, name="long"), TtlWindow(
        TTL_MS, name="short"
    )
    columns = ("seq", "long_count", "long_amount", "short_count", "short_amount")

    tables = VersionedTables(spark, tmp_path)
    streamed = []
    expired = []
    log_sizes = []
    for start in range(0, len(rows), 40):
        with tables.update() as state:
            batch_result = WindowState(*windows).advance(
                state, create_df(spark, rows[start : start + 40])
            )
            streamed += collect_rows(batch_result.totals.select(*columns))
            expired += collect_rows(batch_result.expired.select("seq"))
        log_sizes.append(len(tables.latest().parts("held")))

    assert_rows_equal(
        window_totals(create_df(spark, rows), *windows).select(*columns),
        streamed,
        tolerance=0,
    )
    assert_rows_equal(
        expired,
        [
            (row.seq,)
            for row in rows
            if not brute_force.is_live(row, windows[0], rows[-1].arrival_ms)
        ],
    )
    assert log_sizes[:5] == [1, 2, 2, 3, 2]


def test_job_restored_from_exported_windows_matches_uninterrupted_run(
    spark, tmp_path, sliced
):
    rows = sort_by_arrival(generate_edge_case_feed(82))
    window = TtlWindow(5 * TTL_MS)
    create_job = partial(AverageTableJob, spark, tmp_path, window.ttl_ms)
    entries = extract_saved_entries(
        export_windows(create_df(spark, rows[:200]), window.ttl_ms, piece_entries=10)
    )
    for batch_id, batch in enumerate([[], rows[200:230], rows[230:]]):
        create_job().seed(entries)
        job = run_in_batches(create_job, [batch], batch_id)
    expected = [
        (row.seq, brute_force.mean(brute_force.get_window_rows(row, rows, window)))
        for row in rows[200:]
    ]
    assert_rows_equal(job.read("averages").select("seq", "average_value"), expected)


def test_increasing_ttl_retains_live_rows_without_restoring_expired_rows(
    spark, tmp_path
):
    short_ttl_batches = [
        [Txn(1, "a", 1.0, 100, 100)],
        [Txn(2, "a", 2.0, 95, 101), Txn(3, "a", 4.0, 96, 102)],
    ]
    run_in_batches(
        partial(AverageTableJob, spark, tmp_path, 10), short_ttl_batches
    ).advance_clock(105)
    long_ttl_batches = [
        [Txn(4, "a", 8.0, 50, 500)],
        [Txn(5, "a", 16.0, 1049, 1049), Txn(6, "a", 32.0, 1096, 1096)],
    ]
    job = run_in_batches(
        partial(AverageTableJob, spark, tmp_path, 1000), long_ttl_batches, first_id=2
    )
    expected = [
        (1, 10, 1.0),
        (2, 10, 3 / 2),
        (3, 10, 7 / 3),
        (4, 1000, 13 / 3),
        (5, 1000, 29 / 4),
        (6, 1000, 49 / 3),
    ]
    assert_rows_equal(
        job.read("averages").select("seq", "ttl_ms", "average_value"), expected
    )


def test_decreasing_ttl_takes_effect_immediately(spark, tmp_path):
    run_in_batches(
        partial(AverageTableJob, spark, tmp_path, 1000),
        [[Txn(8, "a", 1.0, 0, 0), Txn(2, "a", 2.0, 95, 100)]],
    )
    job = run_in_batches(
        partial(AverageTableJob, spark, tmp_path, 10),
        [[Txn(3, "a", 4.0, 100, 100)]],
        first_id=1,
    )
    assert_rows_equal(
        job.read("averages").select("seq", "average_value"),
        [(8, 1.0), (2, 1.5), (3, 3.0)],
    )


def test_state_schema_shrinks_after_extreme_amounts_expire(spark, tmp_path):
    extreme_rows = [Txn(n, "a", 10.0 ** (100 * n - 300), n, n) for n in range(7)]
    create_job = partial(AverageTableJob, spark, tmp_path, 100)
    assert (
        len(run_in_batches(create_job, [extreme_rows]).state.read("totals").columns)
        > 20
    )
    job = run_in_batches(
        create_job,
        [[Txn(7, "a", 7.25, 200, 200)], [Txn(8, "a", 1.25, 201, 201)]],
        first_id=1,
    )
    assert len(job.state.read("totals").columns) < 8
    assert_rows_equal(
        job.read("averages").filter("seq > 6").select("seq", "average_value"),
        [(7, 7.25), (8, 4.25)],
    )


def test_event_count_is_required_only_for_small_batch_on_long_log(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(window_state, "_SHORT_LOG_ROWS", 10)
    rows = sort_by_arrival(generate_edge_case_feed(83, size=81))
    tables = VersionedTables(spark, tmp_path)
    bounds = []
    for batch in (rows[:40], rows[40:80], rows[80:]):
        with tables.update() as state:
            bounds.append(
                WindowState(TtlWindow(TTL_MS))
                .advance(state, create_df(spark, batch))
                .most_events
            )
    assert bounds == [80, 160, None]
