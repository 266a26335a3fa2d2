import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

from ebbtide import TtlWindow
from ebbtide.functions.instants import DAY_MS, HOUR_MS
from ebbtide.reports import averages, capacity, feed
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.feeds import (
    TTL_MS,
    Txn,
    create_df,
    sort_by_arrival,
    generate_edge_case_feed,
)


def to_utc_date(epoch_ms):
    return date(1970, 1, 1) + timedelta(days=epoch_ms // DAY_MS)


def test_user_and_global_averages_match_brute_force(spark, sliced):
    rows = generate_edge_case_feed(51) + [
        Txn(-2, "a", 0.1, -90_000, -90_000),
        Txn(-1, "b", -0.1, -90_000, -90_000),
    ]
    expected = []
    for row in rows:
        user_avg, global_avg = (
            brute_force.mean(brute_force.get_window_rows(row, rows, w))
            for w in (TtlWindow(TTL_MS), TtlWindow.all_users(TTL_MS))
        )
        expected.append(
            (
                row.seq,
                row.user_id,
                user_avg,
                global_avg,
                user_avg / global_avg if global_avg else None,
            )
        )
    assert_rows_equal(
        averages.compute_user_and_global_averages(create_df(spark, rows), TTL_MS),
        expected,
    )


def test_top_users_break_ties_by_id_and_include_days_without_arrivals(spark):
    rows = [
        Txn(1, "b", 1.0, 0, 0),
        Txn(2, "a", 0.995, 0, 0),
        Txn(3, "gone at midnight", 9.0, -DAY_MS - 1, 0),
        Txn(4, "here at midnight", 0.5, -DAY_MS, 0),
        Txn(5, "rich", 2.0**53, 2 * DAY_MS, 2 * DAY_MS),
        Txn(6, "rich", 0.01, 9 * DAY_MS, 2 * DAY_MS),
    ]
    day1, day2, day3 = (to_utc_date(day * DAY_MS) for day in range(3))
    expected = [
        (day1, 1, "a", 100, 1),
        (day1, 2, "b", 100, 1),
        (day1, 3, "here at midnight", 50, 1),
    ]
    expected += [
        (day2, 1, "a", 100, 1),
        (day2, 2, "b", 100, 1),
        (day3, 1, "rich", 100 * 2**53 + 1, 2),
    ]
    assert_rows_equal(
        averages.rank_top_users_by_day(create_df(spark, rows), 2 * DAY_MS), expected
    )


def test_feed_health_assigns_each_row_to_one_category(spark, sliced):
    rows = sort_by_arrival(
        generate_edge_case_feed(52, step_ms=HOUR_MS // 6, dirty=True)
    )
    ttl_ms = 3 * HOUR_MS
    daily_counts = defaultdict(Counter)
    max_ts = {}
    for row in rows:
        counts = daily_counts[to_utc_date(row.arrival_ms)]
        counts["all"] += 1
        if None in row:
            counts["rejected"] += 1
            continue
        delay = row.arrival_ms - row.ts_ms
        counts[
            (
                "future"
                if delay < 0
                else "on time" if delay == 0 else "late" if delay < ttl_ms else "stale"
            )
        ] += 1
        max_ts[row.user_id] = max(max_ts.get(row.user_id, row.ts_ms), row.ts_ms)
        counts.update(
            {
                "non-finite": not brute_force.finite([row]),
                "out of order": row.ts_ms < max_ts[row.user_id],
            }
        )
    categories = (
        "all",
        "rejected",
        "future",
        "on time",
        "late",
        "stale",
        "non-finite",
        "out of order",
    )
    expected = [
        (day, *(counts[name] for name in categories))
        for day, counts in daily_counts.items()
    ]
    assert_rows_equal(
        feed.compute_daily_health(create_df(spark, rows), ttl_ms), expected
    )


def test_finds_arrival_gaps_and_backlog_counts(spark, whole_and_sliced):
    rows = generate_edge_case_feed(53)
    gaps = [
        (a, b)
        for a, b in pairwise(sorted({row.arrival_ms for row in rows}))
        if b - a > 500
    ]
    expected = [
        (a, b, sum(a < row.ts_ms < b <= row.arrival_ms for row in rows))
        for a, b in gaps
    ]
    assert_rows_equal(feed.find_arrival_gaps(create_df(spark, rows), 500), expected)


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(54)
    delays = [int(rng.lognormvariate(6, 3)) - 50 for _ in range(30_000)]
    df = create_df(
        spark, [Txn(n, "a", 1.0, n - delay, n) for n, delay in enumerate(delays)]
    ).repartition(5)
    result = collect_rows(feed.estimate_delay_quantiles(df, [500, 990]))
    assert [row[:3] for row in result] == [
        (to_utc_date(0), 500, len(delays)),
        (to_utc_date(0), 990, len(delays)),
    ]
    for _, per_mille, count, delay in result:
        assert delay in delays
        assert (
            sum(d < delay for d in delays) / count - 0.002
            <= per_mille / 1000
            <= sum(d <= delay for d in delays) / count + 0.002
        )


def test_state_sizes_match_brute_force(spark):
    rows = sort_by_arrival(generate_edge_case_feed(55))
    expected = []
    for as_of_ms in range(
        -(-rows[0].arrival_ms // 2000) * 2000, rows[-1].arrival_ms + 1, 2000
    ):
        arrived = [row for row in rows if row.arrival_ms <= as_of_ms]
        live_counts = Counter(
            row.user_id for row in arrived if row.ts_ms > as_of_ms - TTL_MS
        )
        expected.append(
            (
                as_of_ms,
                live_counts.total(),
                len(live_counts),
                max(live_counts.values(), default=0),
                len({r.user_id for r in arrived}),
            )
        )
    assert_rows_equal(
        capacity.compute_state_sizes(create_df(spark, rows), TTL_MS, 2000), expected
    )


def test_distinct_user_estimates_are_within_tolerance_and_include_empty_id(spark):
    rng = random.Random(56)
    rows = [
        Txn(n, f"user{rng.randrange(20_000)}", 1.0, rng.randrange(-500, 1500), 0)
        for n in range(40_000)
    ]
    rows.append(Txn(-1, "", 1.0, 3000, 3100))
    result = collect_rows(
        capacity.estimate_distinct_users(create_df(spark, rows), [100, 700, 1200], 100)
    )
    assert sorted(row[:2] for row in result) == [
        (as_of_ms, ttl) for as_of_ms in range(0, 3101, 100) for ttl in (100, 700, 1200)
    ]
    for as_of_ms, ttl_ms, estimate in result:
        exact_count = len(
            {row.user_id for row in rows if as_of_ms - ttl_ms < row.ts_ms <= as_of_ms}
        )
        assert abs(estimate - exact_count) <= 0.04 * exact_count
