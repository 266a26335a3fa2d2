"""Queries for window contents at a point in time and for row expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbtide.functions.instants import DAY_MS, MINUTE_MS, WEEK_MS
from ebbtide.operators import expiry, live
from ebbtide.operators.lookups import compute_lookup_totals
from ebbtide.operators.profile import last_arrival_ms
from ebbtide.queries.inputs import (
    ARRIVAL_DAY_SQL,
    COMPLETE_TICKS_SQL,
    COMPLETE_TXNS_SQL,
    FINITE_TXNS_SQL,
    ORDER_TXNS_SQL,
    TXNS_IN_CENTS_SQL,
    read_complete_ticks,
    read_complete_txns,
    read_finite_txns,
    read_order_txns,
    time_grid_sql,
)
from ebbtide.reports.averages import rank_top_users_by_day
from ebbtide.sources.saved_windows import audit_window_chunks, export_windows
from ebbtide.sources.tables import read_table
from ebbtide.storage.scratch import create_scratch_path, write_table
from ebbtide.window import ALL_USER_TTL_MS, PER_USER_TTL_MS, TtlWindow


def live_exclusive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return transactions under 7 days old at the last arrival, using the per-user job's exclusive TTL bound."""
    txns_df = read_complete_txns(spark, sf_dir)
    return live.filter_live_rows(
        txns_df, TtlWindow(WEEK_MS), last_arrival_ms(txns_df)
    ).drop("arrival_ms")


LIVE_EXCLUSIVE_SQL = f"""
    SELECT seq, user_id, amount, ts_ms, max(arrival_ms) OVER () - ts_ms AS age_ms
    FROM ({COMPLETE_TXNS_SQL})
    QUALIFY age_ms < {WEEK_MS}
"""


def live_inclusive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return tick feed rows at most 3 seconds old at the last arrival, using the all-user job's inclusive TTL bound."""
    ticks_df = read_complete_ticks(spark, sf_dir)
    return live.filter_live_rows(
        ticks_df, TtlWindow.all_users(ALL_USER_TTL_MS), last_arrival_ms(ticks_df)
    ).drop("arrival_ms")


LIVE_INCLUSIVE_SQL = f"""
    SELECT seq, user_id, amount, ts_ms, max(arrival_ms) OVER () - ts_ms AS age_ms
    FROM ({COMPLETE_TICKS_SQL})
    QUALIFY age_ms <= {ALL_USER_TTL_MS}
"""


def live_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's total over orders that are under 7 days old when the last order is placed."""
    orders_df = read_order_txns(spark, sf_dir)
    return live.compute_live_totals(
        orders_df, TtlWindow(WEEK_MS), last_arrival_ms(orders_df)
    )


LIVE_TOTALS_SQL = f"""
    SELECT user_id, count(live) AS live_count, coalesce(sum(live), 0) AS live_sum, avg(live) AS average_value
    FROM (SELECT user_id, if(ts_ms > max(ts_ms) OVER () - {WEEK_MS}, amount, NULL) AS live FROM ({ORDER_TXNS_SQL}))
    GROUP BY user_id
"""


def live_totals_keyed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's 7-day total as of the start of the feed's last day."""
    txns_df = read_complete_txns(spark, sf_dir)
    return live.compute_live_totals(
        txns_df, TtlWindow(WEEK_MS), last_arrival_ms(txns_df) // DAY_MS * DAY_MS
    )


LIVE_TOTALS_KEYED_SQL = f"""
    SELECT user_id, count(live) AS live_count, coalesce(sum(live), 0) AS live_sum, avg(live) AS average_value
    FROM (
        SELECT user_id, if(ts_ms > as_of_ms - {WEEK_MS}, amount, NULL) AS live
        FROM (SELECT *, max(arrival_ms) OVER () // {DAY_MS} * {DAY_MS} AS as_of_ms FROM ({COMPLETE_TXNS_SQL}))
        WHERE arrival_ms <= as_of_ms
    )
    GROUP BY user_id
"""


def live_totals_global(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tick feed's 3-second total across all users at every minute boundary, including empty windows."""
    return live.compute_periodic_live_totals(
        read_complete_ticks(spark, sf_dir),
        TtlWindow.all_users(ALL_USER_TTL_MS),
        MINUTE_MS,
    )


LIVE_TOTALS_GLOBAL_SQL = f"""
    SELECT as_of_ms, count(seq) AS live_count, coalesce(sum(amount), 0) AS live_sum, avg(amount) AS average_value
    FROM ({time_grid_sql(COMPLETE_TICKS_SQL, MINUTE_MS)})
    LEFT JOIN ({COMPLETE_TICKS_SQL}) ON arrival_ms <= as_of_ms AND ts_ms >= as_of_ms - {ALL_USER_TTL_MS}
    GROUP BY as_of_ms
"""


def live_totals_at_lookups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return window totals for point-in-time lookups, each with its own user, as-of time and TTL."""
    return compute_lookup_totals(
        read_finite_txns(spark, sf_dir), read_table(spark, sf_dir, "window_lookups")
    )


LIVE_TOTALS_AT_LOOKUPS_SQL = f"""
    SELECT lookup_id, is_valid, if(is_valid, count(seq), NULL) AS live_count,
           if(is_valid, coalesce(sum(amount), 0), NULL) AS live_sum, if(is_valid, avg(amount), NULL) AS average_value
    FROM (
        SELECT DISTINCT *, user_id IS NOT NULL AND as_of_ms IS NOT NULL AND coalesce(ttl_ms, 0) > 0 AS is_valid
        FROM window_lookups
    ) l
    LEFT JOIN ({FINITE_TXNS_SQL}) t ON t.user_id = l.user_id AND arrival_ms <= as_of_ms AND ts_ms > as_of_ms - ttl_ms
    GROUP BY lookup_id, is_valid
"""


def expiry_log_keyed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the time at which the per-user job's timers evict each transaction, up to the last arrival."""
    txns_df = read_complete_txns(spark, sf_dir)
    return expiry.timer_expiries(
        txns_df, TtlWindow(PER_USER_TTL_MS), last_arrival_ms(txns_df)
    ).drop("arrival_ms")


EXPIRY_LOG_KEYED_SQL = f"""
    SELECT seq, user_id, amount, ts_ms, greatest(ts_ms + {PER_USER_TTL_MS}, arrival_ms) AS expired_at_ms
    FROM ({COMPLETE_TXNS_SQL})
    QUALIFY expired_at_ms <= max(arrival_ms) OVER ()
"""


def expiry_log_global(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the arrival time at which the all-user job evicts each row of the tick feed."""
    window = TtlWindow.all_users(ALL_USER_TTL_MS)
    return expiry.arrival_expiries(read_complete_ticks(spark, sf_dir), window).drop(
        "arrival_ms"
    )


EXPIRY_LOG_GLOBAL_SQL = f"""
    SELECT b.seq, b.user_id, b.amount, b.ts_ms, a.arrival_ms AS expired_at_ms
    FROM (SELECT *, greatest(ts_ms + {ALL_USER_TTL_MS} + 1, arrival_ms) AS due_ms FROM ({COMPLETE_TICKS_SQL})) b
    ASOF JOIN (SELECT DISTINCT arrival_ms FROM ({COMPLETE_TICKS_SQL})) a ON b.due_ms <= a.arrival_ms
"""


def average_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the history of each user's 7-day average as validity intervals, reflecting both arrivals and expiries."""
    return live.build_average_history(
        read_finite_txns(spark, sf_dir), TtlWindow(WEEK_MS)
    )


AVERAGE_TIMELINE_SQL = f"""
    WITH lives AS (SELECT *, ts_ms + {WEEK_MS} AS end_ms FROM ({FINITE_TXNS_SQL}) WHERE ts_ms + {WEEK_MS} > arrival_ms),
    periods AS (
        SELECT user_id, cut AS valid_from_ms, lead(cut) OVER (PARTITION BY user_id ORDER BY cut) AS valid_to_ms
        FROM (SELECT user_id, arrival_ms AS cut FROM lives UNION SELECT user_id, end_ms FROM lives)
    )
    SELECT p.*, count(*) AS live_count, avg(amount) AS average_value
    FROM periods p JOIN lives l ON l.user_id = p.user_id AND arrival_ms <= valid_from_ms AND end_ms > valid_from_ms
    GROUP BY ALL
"""


def daily_top_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten users by live 7-day total at the end of each day."""
    return rank_top_users_by_day(read_finite_txns(spark, sf_dir), WEEK_MS)


DAILY_TOP_USERS_SQL = f"""
    WITH days AS (
        SELECT day::DATE AS report_day, epoch_ms(day) + {DAY_MS} - 1 AS as_of_ms
        FROM (
            SELECT unnest(generate_series(min({ARRIVAL_DAY_SQL}), max({ARRIVAL_DAY_SQL}), INTERVAL 1 DAY)) AS day
            FROM ({FINITE_TXNS_SQL})
        )
    )
    SELECT report_day,
           (row_number() OVER (PARTITION BY report_day ORDER BY sum(cents) DESC, user_id))::INTEGER AS place,
           user_id, sum(cents)::BIGINT AS live_cents, count(*) AS live_count
    FROM days JOIN ({TXNS_IN_CENTS_SQL}) ON arrival_ms <= as_of_ms AND ts_ms > as_of_ms - {WEEK_MS}
    GROUP BY report_day, user_id
    QUALIFY place <= 10
"""


def export_window_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a snapshot of the per-user 7-day state at the last arrival, for warm-starting a streaming job."""
    return write_table(
        export_windows(read_finite_txns(spark, sf_dir), WEEK_MS),
        create_scratch_path(spark, "saved_windows"),
    )


EXPORT_WINDOW_STATE_SQL = f"""
    WITH used AS (SELECT *, max(arrival_ms) OVER () AS saved_ms FROM ({FINITE_TXNS_SQL})),
    placed AS (
        SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY arrival_ms, seq) - 1) // 1000 AS piece
        FROM used
        WHERE ts_ms > saved_ms - {WEEK_MS}
    )
    SELECT user_id, coalesce(piece, 0)::INTEGER AS piece_no, saved_ms, coalesce(sum(amount), 0) AS running_sum,
           coalesce(list(struct_pack(ts_ms, amount) ORDER BY arrival_ms, seq) FILTER (seq IS NOT NULL), []) AS entries
    FROM (SELECT DISTINCT user_id, saved_ms FROM used) LEFT JOIN placed USING (user_id, saved_ms)
    GROUP BY ALL
"""


def audit_saved_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit saved 7-day state before reuse, reporting expired entries, sum mismatches and the mean of live entries."""
    return audit_window_chunks(read_table(spark, sf_dir, "saved_windows"), WEEK_MS)


AUDIT_SAVED_WINDOWS_SQL = f"""
    WITH pieces AS (SELECT DISTINCT ON (piece_id) * FROM saved_windows),
    usable AS (
        SELECT piece_id, entry.amount, entry.ts_ms > saved_ms - {WEEK_MS} AS is_live
        FROM (SELECT piece_id, saved_ms, unnest(entries) AS entry FROM pieces)
        WHERE entry.ts_ms IS NOT NULL AND isfinite(entry.amount)
    )
    SELECT piece_id, user_id, coalesce(any_value(len(entries)), 0) - count(amount) AS unusable_count,
           count(*) FILTER (NOT is_live) AS overdue_count, count(*) FILTER (is_live) AS live_count,
           avg(amount) FILTER (is_live) AS average_value,
           coalesce(abs(any_value(running_sum) - coalesce(sum(amount), 0)) <= 0.005, false) AS sum_agrees
    FROM pieces LEFT JOIN usable USING (piece_id)
    GROUP BY piece_id, user_id
"""
