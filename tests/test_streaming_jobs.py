import json
import random
from collections import Counter
from datetime import date
from functools import partial

import pytest

from ebbtide import TtlWindow
from ebbtide.functions.instants import DAY_MS
from ebbtide.operators.spikes import baseline_window
from ebbtide.streaming.alerts import SpikeAlertJob, VelocityAlertJob
from ebbtide.streaming.averages import EventTimeAverageJob, LatestAverageJob
from ebbtide.streaming.bounded import BucketedAverageJob, DecayedAverageJob
from ebbtide.streaming.clock import OutOfOrderError
from ebbtide.streaming.heavy_users import HeavyHittersJob
from ebbtide.streaming.lookups import LookupJob
from ebbtide.streaming.repeats import DedupAverageJob, MessageAverageJob
from ebbtide.streaming.replay import replay
from ebbtide.streaming.retraction import RetractingAverageJob
from ebbtide.streaming.timers import UserSessionsJob, TimerExpiryJob
from tests.support import brute_force
from tests.support.brute_force import mean, total, get_window_rows
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.feeds import (
    TTL_MS,
    Txn,
    split_into_edge_case_batches,
    create_df,
    generate_edge_case_feed,
)
from tests.support.jobs import run_in_batches

pytestmark = pytest.mark.usefixtures("sliced")

WINDOW = TtlWindow(TTL_MS)
FEED = generate_edge_case_feed(91, dirty=True)
BATCHES = split_into_edge_case_batches(FEED)
ACCEPTED = brute_force.accepted(FEED)
FINITE = brute_force.finite(FEED)


def test_serving_table_has_latest_average_per_user(spark, tmp_path):
    job = run_in_batches(partial(LatestAverageJob, spark, tmp_path, TTL_MS), BATCHES)
    latest = {row.user_id: row for row in FINITE}
    counts = Counter(row.user_id for row in FINITE)
    expected = [
        (
            user,
            r.seq,
            r.arrival_ms,
            mean(get_window_rows(r, FINITE, WINDOW)),
            counts[user],
        )
        for user, r in latest.items()
    ]
    assert_rows_equal(job.serving_table(), expected)


def test_event_time_rows_are_emitted_after_watermark_delay(spark, tmp_path):
    delay_ms = 8500
    job = run_in_batches(
        partial(EventTimeAverageJob, spark, tmp_path, TTL_MS, delay_ms), BATCHES
    )
    on_time = [row for row in FINITE if row.arrival_ms - row.ts_ms <= delay_ms]
    expected = {row: (row.seq, row.user_id, True, None) for row in FINITE}
    expected.update(
        {
            row: (
                row.seq,
                row.user_id,
                False,
                mean(get_window_rows(row, on_time, WINDOW, "ts_ms")),
            )
            for row in on_time
        }
    )
    pending = {row for row in on_time if row.ts_ms + delay_ms >= FINITE[-1].arrival_ms}
    assert pending
    assert_rows_equal(
        job.read("averages"),
        [result for row, result in expected.items() if row not in pending],
    )

    job.finish()
    job.finish()
    assert_rows_equal(job.read("averages"), expected.values())
    with pytest.raises(RuntimeError, match="finished"):
        job.apply_batch(create_df(spark, FEED), 99)


def test_timers_fire_for_active_and_idle_users(spark, tmp_path):
    job = run_in_batches(partial(TimerExpiryJob, spark, tmp_path, TTL_MS), BATCHES)
    job.finish()
    expiries = {row: max(row.ts_ms + TTL_MS, row.arrival_ms) for row in ACCEPTED}
    expected = []
    for (user, at_ms), count in Counter(
        (row.user_id, expiry) for row, expiry in expiries.items()
    ).items():
        live_rows = [
            row
            for row, expiry in expiries.items()
            if row.user_id == user and row.arrival_ms <= at_ms < expiry
        ]
        if at_ms <= ACCEPTED[-1].arrival_ms:
            expected.append((user, at_ms, count, len(live_rows), total(live_rows)))
    assert_rows_equal(job.read("firings"), expected)


def test_timer_fires_after_all_arrivals_in_same_millisecond(spark, tmp_path):
    batches = [
        [Txn(1, "a", 1.0, 0, 0), Txn(2, "a", 2.0, 10, 10)],
        [Txn(3, "a", 4.0, 10, 10), Txn(4, "a", 8.0, 0, 10)],
    ]
    job = run_in_batches(partial(TimerExpiryJob, spark, tmp_path, 10), batches)
    job.advance_clock(21)
    assert_rows_equal(job.read("firings"), [("a", 10, 2, 2, 6.0), ("a", 20, 2, 0, 0.0)])
    assert job.state.read("pending").isEmpty()


def test_sessions_merge_overlapping_ttl_intervals(spark, tmp_path):
    job = run_in_batches(partial(UserSessionsJob, spark, tmp_path, TTL_MS), BATCHES)
    sessions, open_sessions = [], {}
    for row in (row for row in FINITE if row.ts_ms + TTL_MS > row.arrival_ms):
        if all(
            other.ts_ms + TTL_MS <= row.arrival_ms
            for other in open_sessions.get(row.user_id, [])
        ):
            open_sessions[row.user_id] = []
            sessions.append(open_sessions[row.user_id])
        open_sessions[row.user_id].append(row)
    summaries = [
        (
            s[0].user_id,
            s[0].arrival_ms,
            max(r.ts_ms for r in s) + TTL_MS,
            len(s),
            total(s),
            max(len(get_window_rows(r, s, WINDOW)) for r in s),
        )
        for s in sessions
    ]
    assert_rows_equal(
        job.read("spells"),
        [summary for summary in summaries if summary[2] <= FINITE[-1].arrival_ms],
    )


def test_duplicates_of_live_records_are_dropped(spark, tmp_path):
    job = run_in_batches(partial(DedupAverageJob, spark, tmp_path, TTL_MS), BATCHES)
    deduplicated, seen = [], set()
    for row in FINITE:
        if row[1:4] not in seen or not brute_force.is_live(row, WINDOW, row.arrival_ms):
            deduplicated.append(row)
        seen.add(row[1:4])
    assert len(deduplicated) < len(FINITE)
    windows = {
        row.seq: get_window_rows(row, deduplicated, WINDOW) for row in deduplicated
    }
    assert_rows_equal(
        job.read("averages").select("seq", "live_count", "average_value"),
        [(s, len(w), mean(w)) for s, w in windows.items()],
    )


def test_past_and_future_dated_records_are_deduplicated_after_restart(spark, tmp_path):
    first_batch = [Txn(1, "a", 0.0, 5, 10), Txn(2, "a", 3.0, 500, 10)]
    second_batch = [
        Txn(3, "a", -0.0, 5, 20),
        Txn(4, "a", 3.0, 500, 20),
        Txn(5, "a", 6.0, 5, 20),
    ]
    job = run_in_batches(
        partial(DedupAverageJob, spark, tmp_path, TTL_MS), [first_batch, second_batch]
    )
    assert_rows_equal(
        job.read("averages").select("seq", "average_value"),
        [(1, 0.0), (2, 1.5), (5, 3.0)],
    )


def test_keeps_only_first_valid_message_per_seq(spark, tmp_path):
    # Synthetic messages: sequence numbers collide, and rows with nulls or NaN become invalid payloads.
    payloads = (
        json.dumps(
            {"userId": row.user_id, "amount": row.amount, "timestamp": row.ts_ms}
        )
        for row in FEED
    )
    messages = sorted(
        (row.arrival_ms, row.seq % 500, payload) for row, payload in zip(FEED, payloads)
    )
    messages = [(seq, arrival_ms, payload) for arrival_ms, seq, payload in messages]
    job = run_in_batches(
        partial(MessageAverageJob, spark, tmp_path, TTL_MS),
        [[], messages[:150], messages[150:]],
    )

    first_valid, quarantined = {}, []
    for seq, arrival_ms, payload in messages:
        status, *fields = brute_force.parse_message(payload)
        if status == "ok":
            first_valid.setdefault(seq, Txn(seq, *fields, arrival_ms))
        else:
            quarantined.append((seq, arrival_ms, payload, status))
    assert_rows_equal(job.read("quarantine"), quarantined)
    assert_rows_equal(job.read("transactions"), first_valid.values())
    expected = [
        (seq, mean(get_window_rows(row, first_valid.values(), WINDOW)))
        for seq, row in first_valid.items()
    ]
    assert_rows_equal(job.read("averages").select("seq", "average_value"), expected)


@pytest.mark.parametrize("in_step", [True, False], ids=["in step", "out of step"])
def test_each_lookup_request_is_answered_exactly_once(spark, tmp_path, in_step):
    rng = random.Random(92)
    requests = [
        (n, row.user_id, row.arrival_ms + rng.choice([0, 0, -1, 700]))
        for n, row in enumerate(FEED)
    ]
    requests += [
        (-1, "nobody", 5000),
        (-2, "busy", -5),
        (-3, "busy", 10**12),
        (-4, "busy", None),
    ]
    batches = [[(*row, None, None) for row in batch] for batch in BATCHES]
    for lookup_id, user, as_of_ms in requests + requests[::5]:
        batch_index = (
            (0 if (as_of_ms or 0) <= BATCHES[0][-1].arrival_ms else -1)
            if in_step
            else rng.randrange(len(batches))
        )
        batches[batch_index].append((None, user, None, None, None, lookup_id, as_of_ms))
    job = run_in_batches(partial(LookupJob, spark, tmp_path, TTL_MS), batches)
    job.finish()

    expected = []
    for lookup_id, user, as_of_ms in (
        request for request in requests if None not in request
    ):
        latest = next(
            (
                row
                for row in reversed(FINITE)
                if row.user_id == user and row.arrival_ms <= as_of_ms
            ),
            None,
        )
        response = (
            (
                latest.seq,
                mean(get_window_rows(latest, FINITE, WINDOW)),
                as_of_ms - latest.arrival_ms,
            )
            if latest
            else (None,) * 3
        )
        expected.append((lookup_id, *response))
    assert_rows_equal(job.read("answers"), expected)


@pytest.mark.parametrize("half_life_ms", [20_000, 150], ids=["one era", "several eras"])
def test_decayed_average(spark, tmp_path, half_life_ms):
    job = run_in_batches(
        partial(DecayedAverageJob, spark, tmp_path, half_life_ms), BATCHES
    )
    result = {
        seq: metrics
        for seq, *metrics in collect_rows(
            job.read("averages").select("seq", "weight_sum", "average_value")
        )
    }
    assert job.read("averages").count() == len(FINITE)
    for n, row in enumerate(FINITE):
        weights = {
            r: 0.5 ** ((row.arrival_ms - r.arrival_ms) / half_life_ms)
            for r in FINITE[: n + 1]
            if r.user_id == row.user_id
        }
        weight_sum = sum(weights.values())
        weighted_total = sum(r.amount * weight for r, weight in weights.items())
        assert result[row.seq] == pytest.approx(
            [weight_sum, weighted_total / weight_sum], rel=1e-11, abs=1e-60
        )


def test_bucketed_average_expires_late_but_never_early_with_bounded_state(
    spark, tmp_path
):
    ttl_ms, bucket_ms = 6 * TTL_MS, 10_000
    job = run_in_batches(
        partial(BucketedAverageJob, spark, tmp_path, ttl_ms, bucket_ms), BATCHES
    )
    expected = []
    for n, row in enumerate(FINITE):
        cutoff_ms = (row.arrival_ms - ttl_ms) // bucket_ms * bucket_ms
        window_rows = [
            row,
            *(
                r
                for r in FINITE[:n]
                if r.user_id == row.user_id and r.ts_ms > cutoff_ms
            ),
        ]
        expected.append((row.seq, len(window_rows), mean(window_rows)))
    assert_rows_equal(
        job.read("averages").select("seq", "live_count", "average_value"), expected
    )
    assert job.state.read("buckets").filter("user_id = 'busy'").count() <= 11


def test_spike_alerts(spark, tmp_path):
    job = run_in_batches(partial(SpikeAlertJob, spark, tmp_path, TTL_MS), BATCHES)
    baselines = {
        row: get_window_rows(row, FINITE, baseline_window(TTL_MS)) for row in FINITE
    }
    expected = [
        (*row[:3], len(b), brute_force.mean_of_cents(b))
        for row, b in baselines.items()
        if brute_force.is_spike(row, b)
    ]
    assert expected
    assert_rows_equal(job.read("alerts"), expected)


def test_velocity_alert_cooldown_persists_across_batches(spark, tmp_path):
    job = run_in_batches(partial(VelocityAlertJob, spark, tmp_path, TTL_MS), BATCHES)
    windows = {row: get_window_rows(row, FINITE, WINDOW) for row in FINITE}
    alerts = brute_force.filter_with_cooldown(
        [row for row, window_rows in windows.items() if len(window_rows) >= 5], TTL_MS
    )
    assert alerts
    assert_rows_equal(
        job.read("alerts"),
        [
            (r.seq, r.user_id, r.arrival_ms, len(windows[r]), total(windows[r]))
            for r in alerts
        ],
    )


def test_detects_heavy_hitters_among_many_infrequent_users(spark, tmp_path):
    rng = random.Random(93)
    users = (
        [""] * 6000
        + ["just heavy"] * 201
        + ["too light"] * 99
        + [f"user{n % 5000}" for n in range(13_700)]
    )
    rows = [
        Txn(n, user, 1.0, 0, day * DAY_MS + rng.randrange(DAY_MS))
        for day in range(2)
        for n, user in enumerate(users)
    ]
    job = HeavyHittersJob(spark, tmp_path, share=0.01)
    replay(job, create_df(spark, [*rows, Txn(-1, None, 1.0, 0, 5)]))

    result = collect_rows(job.heavy_users())
    assert_rows_equal(
        [row[:3] for row in result],
        [
            (date(1970, 1, day), user, 20_000)
            for day in (1, 2)
            for user in ("", "just heavy")
        ],
    )
    assert all(
        0 <= users.count(user) - estimate <= 50 for _, user, _, estimate in result
    )


@pytest.mark.parametrize(
    "cuts", [(100, 100, 300), (500, 790, 795)], ids=["verdicts lag", "verdicts lead"]
)
def test_fraud_verdicts_retract_and_restore_rows_regardless_of_batch_boundaries(
    spark, tmp_path, cuts
):
    rng = random.Random(94)
    window = TtlWindow(5 * TTL_MS)
    # Synthetic fraud verdicts covering conflicts, ties, duplicates, and arrival before the row or after its expiry.
    verdicts = sorted(
        (
            (
                row.seq,
                rng.choice([True, True, False, None]),
                row.arrival_ms + rng.choice([-500, 0, 500, 9000, 60_000]),
            )
            for row in rng.choices(FEED[:250] + [Txn(-7, "", 0, 0, 5000)], k=800)
        ),
        key=lambda verdict: verdict[2],
    )
    verdict_rows = [
        (seq, None, None, None, None, *verdict) for seq, *verdict in verdicts
    ]
    batches = [
        batch + verdict_rows[start:stop]
        for batch, start, stop in zip(BATCHES, (0, *cuts), (*cuts, None))
    ]
    job = run_in_batches(
        partial(RetractingAverageJob, spark, tmp_path, window.ttl_ms), batches
    )
    assert job.read("averages").count() > len(FINITE) - 10
    with pytest.raises(OutOfOrderError):
        job.apply_batch(create_df(spark, verdict_rows[:1], job.input_schema), 9)
    job.finish()

    expected = []
    for row in FINITE:
        received = sorted(
            (at, fraud, seq)
            for seq, fraud, at in verdicts
            if fraud is not None and at <= row.arrival_ms
        )
        latest_verdicts, candidates = {
            seq: fraud for _, fraud, seq in received
        }, get_window_rows(row, FINITE, window)
        window_rows = [
            other
            for other in candidates
            if other is row or not latest_verdicts.get(other.seq)
        ]
        expected.append(
            (
                row.seq,
                row.user_id,
                len(window_rows),
                mean(window_rows),
                len(candidates) - len(window_rows),
            )
        )
    assert_rows_equal(job.read("averages"), expected)
