"""Test each query that has no reference SQL with its own assertion method, on edge-case data with slicing enabled."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import cached_property

import numpy as np
import pyarrow.parquet as pq
import pytest

from ebbtide import TtlWindow
from ebbtide.functions.instants import DAY_MS, HOUR_MS, WEEK_MS
from ebbtide.operators.slices import HOT_KEY_ROWS_SETTING
from ebbtide.queries import get_query_catalog, get_reference_sql
from tests.support import brute_force
from tests.support.brute_force import format_decimal, mean, total
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.feeds import Txn


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def group_by_user(rows):
    return group_rows(rows, lambda row: row.user_id)


def group_by_day(rows):
    return group_rows(
        rows, lambda row: date(1970, 1, 1) + timedelta(row.arrival_ms // DAY_MS)
    )


def windows(rows, ttl_ms):
    """Map each row to its per-user TTL window. ``rows`` must be in arrival order."""
    state, result = defaultdict(list), {}
    for row in rows:
        result[row] = state[row.user_id] = [
            r for r in state[row.user_id] if r.ts_ms > row.arrival_ms - ttl_ms
        ] + [row]
    return result


class QueryAssertions:
    """Assertions on query results, with one method named after each query."""

    def __init__(self, folder):
        self.folder = folder
        self.txns = [Txn(*row) for row in self.read("txns")]
        self.accepted, self.finite = brute_force.accepted(
            self.txns
        ), brute_force.finite(self.txns)
        self.last_week = [
            row
            for row in self.finite
            if row.arrival_ms > self.finite[-1].arrival_ms - WEEK_MS
        ]

    def read(self, name):
        return [
            tuple(row.values())
            for row in pq.read_table(self.folder / f"{name}.parquet").to_pylist()
        ]

    @cached_property
    def weeks(self):
        return windows(self.finite, WEEK_MS)

    def sound_messages(self):
        for seq, arrival_ms, payload in sorted(
            self.read("txn_messages"), key=lambda m: (m[1], m[0], m[2] or "")
        ):
            status, *fields = brute_force.parse_message(payload)
            if status == "ok":
                yield Txn(seq, *fields, arrival_ms)

    def assert_fraud_ranks_first(self, result, min_auc):
        assert_rows_equal(
            [row[:2] for row in result], [row[:2] for row in self.last_week]
        )
        label_history = sorted(
            (ts, fraud, seq)
            for seq, fraud, ts in self.read("fraud_labels")
            if fraud is not None
        )
        labels = {seq: fraud for _, fraud, seq in label_history}
        fraud_scores, non_fraud_scores = (
            np.array([r[-1] for r in result if labels.get(r[0]) is label])
            for label in (True, False)
        )
        assert (
            np.sign(fraud_scores[:, None] - non_fraud_scores).mean() + 1
        ) / 2 >= min_auc

    def approx_rolling_median(self, result):
        stats_by_seq = {seq: stats for seq, _, *stats in result}
        assert len(result) == len(self.finite)
        for row, window_rows in self.weeks.items():
            median = sorted(txn.amount for txn in window_rows)[
                (len(window_rows) - 1) // 2
            ]
            assert stats_by_seq[row.seq] == [
                len(window_rows),
                pytest.approx(median, rel=0.006, abs=0.006),
            ]

    def guarded_rolling_average(self, result):
        state, expected = defaultdict(list), []
        for row in self.finite:
            baseline = state[row.user_id] = [
                entry
                for entry in state[row.user_id]
                if entry[0] > row.arrival_ms - WEEK_MS
            ]
            count = len(baseline)
            total_cents = sum(entry[1] for entry in baseline)
            row_cents = brute_force.cents(row.amount)
            admitted = (
                count < 5 or total_cents <= 0 or row_cents * count <= 3 * total_cents
            )
            expected.append(
                (
                    row.seq,
                    row.user_id,
                    admitted,
                    count,
                    total_cents / (100 * count) if count else None,
                )
            )
            baseline += [(row.ts_ms, row_cents)] * admitted
        assert_rows_equal(result, expected)

    def ingest_messages(self, result):
        messages = self.read("txn_messages")
        assert_rows_equal(
            result,
            [
                (seq, arrival_ms, *brute_force.parse_message(payload))
                for seq, arrival_ms, payload in messages
            ],
        )

    def merge_resent_messages(self, result):
        history = {row.seq: (*row, "kept") for row in self.txns}
        for seq, row in {row.seq: row for row in self.sound_messages()}.items():
            if seq not in history or row.arrival_ms > history[seq][4]:
                history[seq] = (*row, "updated" if seq in history else "inserted")
        assert_rows_equal(result, history.values())

    def message_average_job(self, result):
        deduplicated = [
            rows[0]
            for rows in group_rows(self.sound_messages(), lambda row: row.seq).values()
        ]
        assert_rows_equal(
            result,
            [
                (*row[:4], mean(window_rows))
                for row, window_rows in windows(deduplicated, 9000).items()
            ],
        )

    def sink_transactions(self, result):
        template = "Transaction(userId={}, amount={}, timestamp={})"
        assert_rows_equal(
            result,
            [
                (r.seq, template.format(r.user_id, format_decimal(r.amount), r.ts_ms))
                for r in self.accepted
            ],
        )

    def sink_averages(self, result):
        expected = [
            (row.user_id, mean(window_rows))
            for row, window_rows in windows(self.accepted, 9000).items()
        ]
        assert_rows_equal([row[:2] for row in result], expected)
        assert all(
            text == f"UserAverage(userId={user}, averageValue={format_decimal(x)})"
            for user, x, text in result
        )

    def keyed_job_transcript(self, result):
        assert_rows_equal(
            result, brute_force.build_transcript(self.txns, TtlWindow(9000))
        )

    def global_job_transcript(self, result):
        assert_rows_equal(
            result,
            brute_force.build_transcript(
                map(Txn._make, self.read("txn_ticks")), TtlWindow.all_users(3000)
            ),
        )

    def fan_out(self, result):
        def extract_average(sink, text):
            head, _, tail = text.rpartition("=")
            return (
                (sink, f"{head}=V)", float(tail[:-1]))
                if sink == "average_lines"
                else (sink, text, None)
            )

        lines = brute_force.build_transcript(
            map(Txn._make, self.read("txn_ticks")), TtlWindow(9000)
        )
        assert_rows_equal(
            [extract_average(*row) for row in result],
            [(f"{line[1]}_lines", *line[4:]) for line in lines],
        )

    def approx_delay_quantiles(self, result):
        delays = {
            day: sorted(r.arrival_ms - r.ts_ms for r in rows)
            for day, rows in group_by_day(self.accepted).items()
        }
        expected = [
            (day, per_mille, len(day_delays))
            for day, day_delays in delays.items()
            for per_mille in (500, 900, 950, 990)
        ]
        assert_rows_equal([row[:3] for row in result], expected)
        for day, per_mille, count, delay in result:
            lower_rank = bisect_left(delays[day], delay)
            upper_rank = bisect_right(delays[day], delay)
            assert (
                lower_rank < upper_rank
                and lower_rank / count - 0.002
                <= per_mille / 1000
                <= upper_rank / count + 0.002
            )

    def approx_live_users(self, result):
        hours = range(
            -(-self.accepted[0].arrival_ms // HOUR_MS),
            self.accepted[-1].arrival_ms // HOUR_MS + 1,
        )
        assert_rows_equal(
            [r[:2] for r in result],
            [(n * HOUR_MS, ttl) for n in hours for ttl in (HOUR_MS, DAY_MS, WEEK_MS)],
        )
        timestamps, users = zip(
            *sorted((row.ts_ms, row.user_id) for row in self.accepted)
        )
        for as_of_ms, ttl_ms, estimate in result:
            count = len(
                set(
                    users[
                        bisect_right(timestamps, as_of_ms - ttl_ms) : bisect_right(
                            timestamps, as_of_ms
                        )
                    ]
                )
            )
            assert estimate == (pytest.approx(count, rel=0.05, abs=2) if count else 0)

    def approx_heavy_users(self, result):
        for day, rows in group_by_day(self.accepted).items():
            counts, heavy_hitters = Counter(row.user_id for row in rows), {
                r[1]: r[2:] for r in result if r[0] == day
            }
            assert {
                user for user, count in counts.items() if count > len(rows) / 100
            } <= heavy_hitters.keys()
            for user, (day_count, estimate) in heavy_hitters.items():
                assert (
                    day_count == len(rows)
                    and abs(estimate - counts[user]) <= day_count / 200 <= counts[user]
                )

    def clipped_user_baseline(self, result):
        amounts_by_user = {
            user: [row.amount for row in rows]
            for user, rows in group_by_user(self.finite).items()
        }
        assert_rows_equal(
            result,
            [
                (user, *brute_force.clip_outliers(amounts))
                for user, amounts in amounts_by_user.items()
            ],
        )

    def stream_velocity_alerts(self, result):
        row_windows = windows(self.finite, 9000)
        alerts = brute_force.filter_with_cooldown(
            [row for row in row_windows if len(row_windows[row]) >= 5], 9000
        )
        assert_rows_equal(
            result,
            [
                (
                    r.seq,
                    r.user_id,
                    r.arrival_ms,
                    len(row_windows[r]),
                    total(row_windows[r]),
                )
                for r in alerts
            ],
        )

    def fraud_score_model(self, result):
        self.assert_fraud_ranks_first(result, 0.8)

    def anomaly_scores(self, result):
        self.assert_fraud_ranks_first(result, 0.75)

    def stream_fraud_scoring(self, result):
        self.assert_fraud_ranks_first(result, 0.8)
        expected = [
            (*row[:2], len(self.weeks[row]), mean(self.weeks[row]))
            for row in self.last_week
        ]
        assert_rows_equal([row[:4] for row in result], expected, tolerance=1e-9)

    def next_amount_model(self, result):
        previous = {
            row: prev_row
            for rows in group_by_user(self.finite).values()
            for prev_row, row in zip(rows, rows[1:])
        }
        expected = [
            (*row[:3], mean(self.weeks[previous[row]]))
            for row in self.last_week
            if row in previous
        ]
        assert_rows_equal([row[:4] for row in result], expected)
        amount, average, predicted = np.array([row[2:] for row in result]).T
        assert np.median(abs(predicted - amount)) <= 0.9 * np.median(
            abs(average - amount)
        )

    def user_segments(self, result):
        row_windows = windows(self.finite, 9000)
        expected = []
        for user, rows in group_by_user(self.finite).items():
            log_amounts = [math.log1p(abs(row.amount)) for row in rows]
            burst_flags = [len(row_windows[row]) > 1 for row in rows]
            expected.append(
                (user, math.log(len(rows)), np.mean(log_amounts), np.mean(burst_flags))
            )
        assert_rows_equal([row[:4] for row in result], expected, tolerance=1e-9)
        assert {row[4] for row in result} == {0, 1, 2, 3}


@pytest.fixture(scope="module")
def expectations(data_dir):
    """Build assertions for the edge-case dataset, falling back to the standard dataset of the same size."""
    return QueryAssertions(
        data_dir / "odd" if (data_dir / "odd").is_dir() else data_dir / "sf0.01"
    )


@pytest.fixture(scope="module")
def results(request, spark, expectations):
    """Run the selected queries concurrently."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    spark.conf.set(HOT_KEY_ROWS_SETTING, "2000")
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: collect_rows(query(spark, str(expectations.folder))),
                get_query_catalog()[name],
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)
    spark.conf.unset(HOT_KEY_ROWS_SETTING)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in get_query_catalog().items()
        if not get_reference_sql(query)
    ],
)
def test_query_matches_brute_force(expectations, results, name):
    getattr(expectations, name)(results[name].result())
