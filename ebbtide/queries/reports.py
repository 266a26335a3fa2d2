"""Reporting queries for feed health, state sizing and anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbtide.functions.instants import DAY_MS, HOUR_MS, MINUTE_MS, WEEK_MS
from ebbtide.operators.clipping import compute_clipped_baselines
from ebbtide.operators.links import find_linked_groups
from ebbtide.queries.inputs import (
    ARRIVAL_DAY_SQL,
    COMPLETE_TICKS_SQL,
    COMPLETE_TXNS_SQL,
    FINITE_TXNS_SQL,
    IS_COMPLETE_SQL,
    baselines_sql,
    read_complete_ticks,
    read_complete_txns,
    read_finite_txns,
    per_user_windows_sql,
    time_grid_sql,
)
from ebbtide.reports import capacity, feed
from ebbtide.reports.backtest import backtest_alert_thresholds
from ebbtide.sources.labels import get_latest_labels
from ebbtide.sources.tables import read_table
from ebbtide.window import ALL_USER_TTL_MS, PER_USER_TTL_MS

_CANDIDATE_TTLS = (
    ALL_USER_TTL_MS,
    PER_USER_TTL_MS,
    MINUTE_MS,
    HOUR_MS,
    DAY_MS,
    WEEK_MS,
)
_CANDIDATE_MULTIPLES = (2, 3, 5, 10)


def feed_health_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rejected, late, stale, future-dated and out-of-order rows per arrival day."""
    return feed.compute_daily_health(read_table(spark, sf_dir, "txns"), PER_USER_TTL_MS)


FEED_HEALTH_BY_DAY_SQL = f"""
    SELECT {ARRIVAL_DAY_SQL} AS arrival_day, count(*) AS row_count, count(*) FILTER (delay IS NULL) AS rejected_count,
           count(*) FILTER (delay < 0) AS future_count, count(*) FILTER (delay = 0) AS on_time_count,
           count(*) FILTER (delay > 0 AND delay < {PER_USER_TTL_MS}) AS late_count,
           count(*) FILTER (delay >= {PER_USER_TTL_MS}) AS stale_count,
           count(delay) FILTER (NOT isfinite(amount)) AS non_finite_count,
           count(delay) FILTER (ts_ms < newest_ms) AS out_of_order_count
    FROM (
        SELECT *, if({IS_COMPLETE_SQL}, arrival_ms - ts_ms, NULL) AS delay,
               max(ts_ms) FILTER ({IS_COMPLETE_SQL}) OVER (PARTITION BY user_id ORDER BY arrival_ms, seq) AS newest_ms
        FROM txns
    )
    GROUP BY ALL
"""


def repeated_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate records, which are counted more than once in the averages."""
    return feed.find_duplicate_records(read_finite_txns(spark, sf_dir))


REPEATED_TRANSACTIONS_SQL = f"""
    SELECT first(seq ORDER BY arrival_ms, seq) AS first_seq, user_id, amount, ts_ms, count(*) AS copy_count,
           max(arrival_ms) - min(arrival_ms) AS span_ms
    FROM ({FINITE_TXNS_SQL})
    GROUP BY ALL
    HAVING copy_count > 1
"""


def feed_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find arrival gaps in the tick feed that exceed the global job's TTL, with the backlog count for each."""
    return feed.find_arrival_gaps(read_complete_ticks(spark, sf_dir), ALL_USER_TTL_MS)


FEED_GAPS_SQL = f"""
    SELECT gap_start_ms, gap_end_ms, count(*) FILTER (arrival_ms >= gap_end_ms) AS backlog_count
    FROM (
        SELECT arrival_ms AS gap_start_ms, lead(arrival_ms) OVER (ORDER BY arrival_ms) AS gap_end_ms
        FROM ({COMPLETE_TICKS_SQL})
        QUALIFY gap_end_ms - gap_start_ms > {ALL_USER_TTL_MS}
    )
    LEFT JOIN ({COMPLETE_TICKS_SQL}) ON ts_ms > gap_start_ms AND ts_ms < gap_end_ms
    GROUP BY ALL
"""


def approx_delay_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily median and tail arrival delays, for tuning the TTL and allowed lateness."""
    return feed.estimate_delay_quantiles(
        read_complete_txns(spark, sf_dir), per_milles=(500, 900, 950, 990)
    )


def state_size_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the hourly state size, in rows and users, of a per-user job with a 7-day TTL."""
    return capacity.compute_state_sizes(
        read_complete_txns(spark, sf_dir), WEEK_MS, HOUR_MS
    )


STATE_SIZE_BY_HOUR_SQL = f"""
    SELECT as_of_ms, sum(held)::BIGINT AS live_rows, count(*) FILTER (held > 0) AS live_users,
           max(held) AS largest_window, count(*) AS users_seen
    FROM (
        SELECT as_of_ms, user_id, count(*) FILTER (ts_ms > as_of_ms - {WEEK_MS}) AS held
        FROM ({time_grid_sql(COMPLETE_TXNS_SQL, HOUR_MS)}) JOIN ({COMPLETE_TXNS_SQL}) ON arrival_ms <= as_of_ms
        GROUP BY as_of_ms, user_id
    )
    GROUP BY as_of_ms
"""


def ttl_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare window sizes and stale row counts across six candidate TTLs."""
    return capacity.compare_ttls(read_complete_txns(spark, sf_dir), _CANDIDATE_TTLS)


TTL_SWEEP_SQL = "UNION ALL".join(f"""
    SELECT {ttl_ms}::BIGINT AS ttl_ms, count(*) AS txn_count,
           count(*) FILTER (arrival_ms - ts_ms >= {ttl_ms}) AS stale_count,
           count(*) FILTER (live_count = 1) AS alone_count,
           avg(live_count) AS mean_window_rows, max(live_count) AS max_window_rows
    FROM ({per_user_windows_sql(COMPLETE_TXNS_SQL, ttl_ms)})
    HAVING txn_count > 0
    """ for ttl_ms in _CANDIDATE_TTLS)


def approx_live_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct active users over the trailing hour, day and week, at hourly intervals."""
    return capacity.estimate_distinct_users(
        read_complete_txns(spark, sf_dir), (HOUR_MS, DAY_MS, WEEK_MS), HOUR_MS
    )


def alert_threshold_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest four alert thresholds, each a multiple of the 7-day average, against the latest fraud labels."""
    labels = get_latest_labels(read_table(spark, sf_dir, "fraud_labels"))
    return backtest_alert_thresholds(
        read_finite_txns(spark, sf_dir), labels, WEEK_MS, _CANDIDATE_MULTIPLES
    )


ALERT_THRESHOLD_BACKTEST_SQL = f"""
    WITH verdicts AS (
        SELECT seq, last(is_fraud ORDER BY decided_ms, is_fraud) AS is_fraud
        FROM fraud_labels
        WHERE is_fraud IS NOT NULL
        GROUP BY seq
    )
    SELECT multiplier, count(*) FILTER (alerts) AS alert_count, count(*) FILTER (alerts AND is_fraud) AS true_alerts,
           count(*) FILTER (alerts AND NOT is_fraud) AS false_alerts,
           count(*) FILTER (is_fraud AND NOT alerts) AS missed_frauds
    FROM (
        SELECT *, baseline_count >= 5 AND baseline_cents > 0
                  AND cents * baseline_count > multiplier * baseline_cents AS alerts
        FROM (SELECT unnest({list(_CANDIDATE_MULTIPLES)}) AS multiplier) LEFT JOIN ({baselines_sql(WEEK_MS)}) ON true
    )
    LEFT JOIN verdicts USING (seq)
    GROUP BY multiplier
"""


def clipped_user_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each user's baseline amount, iteratively removing three-sigma outliers until none remain."""
    return compute_clipped_baselines(read_finite_txns(spark, sf_dir))


def linked_user_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of users linked by transactions with the same event time and amount.

    Per-user averages would miss spending that is split across these accounts.
    """
    return find_linked_groups(read_finite_txns(spark, sf_dir))


LINKED_USER_GROUPS_SQL = f"""
    WITH RECURSIVE links AS (
        SELECT DISTINCT a.user_id, b.user_id AS other
        FROM ({FINITE_TXNS_SQL}) a JOIN ({FINITE_TXNS_SQL}) b USING (ts_ms, amount)
        WHERE a.user_id != b.user_id
    ),
    reached AS (
        SELECT * FROM links
        UNION
        SELECT r.user_id, l.other FROM reached r JOIN links l ON l.user_id = r.other
    )
    SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id
"""
