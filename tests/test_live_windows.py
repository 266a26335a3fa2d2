import random
from itertools import pairwise

import pytest

from ebbtide import TtlWindow
from ebbtide.functions.instants import MIN_EPOCH_MS, MAX_EPOCH_MS
from ebbtide.operators import live
from ebbtide.operators.lookups import compute_lookup_totals
from ebbtide.sources.tables import LOOKUP_SCHEMA
from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.feeds import TTL_MS, create_df, generate_edge_case_feed

PER_USER = TtlWindow(TTL_MS)
ALL_USERS = TtlWindow.all_users(TTL_MS)


def held(rows, window, at_ms, user=None):
    user_rows = [row for row in rows if user in (None, row.user_id)]
    return [
        row
        for row in user_rows
        if row.arrival_ms <= at_ms and brute_force.is_live(row, window, at_ms)
    ]


def compute_window_stats(rows):
    return len(rows), brute_force.total(rows), brute_force.mean(rows)


@pytest.mark.parametrize(
    "window", [PER_USER, ALL_USERS], ids=["edge dropped", "edge kept"]
)
def test_live_rows_at_ttl_boundary(spark, window):
    rows = generate_edge_case_feed(31)
    at_ms = next(row for row in rows if row.ts_ms == row.arrival_ms).ts_ms + TTL_MS
    assert held(rows, PER_USER, at_ms) != held(rows, ALL_USERS, at_ms)
    assert_rows_equal(
        live.filter_live_rows(create_df(spark, rows), window, at_ms),
        [(*r, at_ms - r.ts_ms) for r in held(rows, window, at_ms)],
    )


def test_live_totals_per_user_and_overall(spark):
    rows = brute_force.accepted(generate_edge_case_feed(32, dirty=True))
    at_ms = 60_000
    seen_users = {row.user_id for row in rows if row.arrival_ms <= at_ms}
    expected = [
        (user, *compute_window_stats(held(rows, PER_USER, at_ms, user)))
        for user in seen_users
    ]
    assert_rows_equal(
        live.compute_live_totals(create_df(spark, rows), PER_USER, at_ms), expected
    )
    assert_rows_equal(
        live.compute_live_totals(create_df(spark, rows), ALL_USERS, at_ms),
        [compute_window_stats(held(rows, ALL_USERS, at_ms))],
    )


def test_periodic_totals_include_idle_periods(spark, whole_and_sliced):
    rows = brute_force.accepted(generate_edge_case_feed(33, dirty=True))
    snapshot_times = [
        at_ms
        for at_ms in range(0, rows[-1].arrival_ms + 1, 1500)
        if at_ms >= rows[0].arrival_ms
    ]
    expected = [
        (at_ms, *compute_window_stats(held(rows, ALL_USERS, at_ms)))
        for at_ms in snapshot_times
    ]
    assert_rows_equal(
        live.compute_periodic_live_totals(create_df(spark, rows), ALL_USERS, 1500),
        expected,
    )


def test_average_history_splits_at_arrivals_and_expiries(spark, whole_and_sliced):
    rows, expected = generate_edge_case_feed(34), []
    for user in {row.user_id for row in rows}:
        live_intervals = [
            (row.arrival_ms, row.ts_ms + TTL_MS) for row in rows if row.user_id == user
        ]
        for start, stop in pairwise(
            sorted(
                {
                    bound
                    for interval in live_intervals
                    if interval[0] < interval[1]
                    for bound in interval
                }
            )
        ):
            if live_rows := held(rows, PER_USER, start, user):
                expected.append(
                    (user, start, stop, len(live_rows), brute_force.mean(live_rows))
                )
    assert_rows_equal(
        live.build_average_history(create_df(spark, rows), PER_USER), expected
    )


def test_lookups_support_arbitrary_timestamps_and_ttls(spark, whole_and_sliced):
    rows = generate_edge_case_feed(36)
    rng = random.Random(36)
    valid_requests = [
        (
            row.user_id,
            row.arrival_ms + rng.choice([0, 0, -1, -500, 3000]),
            rng.choice([1, 500, 3000, TTL_MS, rng.randrange(1, 200_000)]),
        )
        for row in rows
    ]
    valid_requests += [
        ("nobody", 5000, TTL_MS),
        ("busy", MIN_EPOCH_MS, 5),
        ("busy", -5, MAX_EPOCH_MS - 1),
        ("busy", MAX_EPOCH_MS, MAX_EPOCH_MS - 1),
    ]
    invalid_requests = [
        (None, 5, 5),
        ("busy", None, 5),
        ("busy", 5, None),
        ("busy", 5, 0),
        ("busy", 5, -5),
    ]
    lookups = [
        (n, *lookup) for n, lookup in enumerate(valid_requests + invalid_requests)
    ]

    expected = [
        (n, True, *compute_window_stats(held(rows, TtlWindow(ttl), at_ms, user)))
        for n, user, at_ms, ttl in lookups[: len(valid_requests)]
    ]
    expected += [
        (n, False, None, None, None) for n, *_ in lookups[len(valid_requests) :]
    ]
    assert_rows_equal(
        compute_lookup_totals(
            create_df(spark, rows),
            create_df(spark, lookups + lookups[::7], LOOKUP_SCHEMA),
        ),
        expected,
    )
