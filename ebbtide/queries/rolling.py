"""Batch queries that compute rolling aggregates for each transaction in a stored feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbtide.functions.instants import DAY_MS, HOUR_MS, WEEK_MS
from ebbtide.operators import guard, median, rolling, spread
from ebbtide.queries.inputs import (
    ARRIVAL_DAY_SQL,
    COMPLETE_TICKS_SQL,
    COMPLETE_TXNS_SQL,
    FINITE_TXNS_SQL,
    ORDER_TXNS_SQL,
    all_user_windows_sql,
    read_complete_ticks,
    read_complete_txns,
    read_finite_txns,
    read_order_txns,
    per_user_windows_sql,
)
from ebbtide.reports import averages
from ebbtide.sources.records import ColumnMapping, finite, to_transactions
from ebbtide.sources.tables import read_table
from ebbtide.storage.scratch import create_scratch_path, write_table
from ebbtide.window import ALL_USER_TTL_MS, PER_USER_TTL_MS, TtlWindow

_FEATURE_TTLS = {"9s": PER_USER_TTL_MS, "1h": HOUR_MS, "1d": DAY_MS, "7d": WEEK_MS}


def rolling_avg_keyed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 7-day per-user average for each transaction, in event time."""
    result = rolling.rolling_average(
        read_complete_txns(spark, sf_dir), TtlWindow(WEEK_MS), clock="ts_ms"
    )
    return result.select("seq", "user_id", "average_value")


ROLLING_AVG_KEYED_SQL = f"""
    SELECT seq, user_id, average_value FROM ({per_user_windows_sql(COMPLETE_TXNS_SQL, WEEK_MS, "ts_ms")})
"""


def rolling_avg_global(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 3-second global average for each row of the tick feed, in event time."""
    result = rolling.rolling_average(
        read_complete_ticks(spark, sf_dir),
        TtlWindow.all_users(ALL_USER_TTL_MS),
        clock="ts_ms",
    )
    return result.select("seq", "user_id", "average_value")


ROLLING_AVG_GLOBAL_SQL = f"""
    SELECT seq, user_id, average_value FROM ({all_user_windows_sql(COMPLETE_TICKS_SQL, ALL_USER_TTL_MS, "ts_ms")})
"""


def rolling_sum_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 9-second per-user sum and count for each transaction, in event time."""
    result = rolling.rolling_average(
        read_complete_txns(spark, sf_dir), TtlWindow(PER_USER_TTL_MS), clock="ts_ms"
    )
    return result.select("seq", "user_id", "live_sum", "live_count")


ROLLING_SUM_COUNT_SQL = f"""
    SELECT seq, user_id, live_sum, live_count FROM ({per_user_windows_sql(COMPLETE_TXNS_SQL, PER_USER_TTL_MS, "ts_ms")})
"""


def late_avg_keyed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the per-user job's output in arrival order, including late and future-dated rows."""
    window = TtlWindow(PER_USER_TTL_MS)
    result = rolling.rolling_average(
        read_complete_txns(spark, sf_dir).withColumn("is_stale", window.is_stale()),
        window,
    )
    return result.select("seq", "user_id", "is_stale", "average_value")


LATE_AVG_KEYED_SQL = f"""
    SELECT seq, user_id, arrival_ms - ts_ms >= {PER_USER_TTL_MS} AS is_stale, average_value
    FROM ({per_user_windows_sql(COMPLETE_TXNS_SQL, PER_USER_TTL_MS)})
"""


def late_avg_global(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the global job's output for the main feed; empty windows produce no rows."""
    window = TtlWindow.all_users(ALL_USER_TTL_MS)
    result = rolling.rolling_average(
        read_complete_txns(spark, sf_dir).withColumn("is_stale", window.is_stale()),
        window,
    )
    return result.select("seq", "user_id", "is_stale", "average_value")


LATE_AVG_GLOBAL_SQL = f"""
    SELECT seq, user_id, arrival_ms - ts_ms > {ALL_USER_TTL_MS} AS is_stale, average_value
    FROM ({all_user_windows_sql(COMPLETE_TXNS_SQL, ALL_USER_TTL_MS)})
"""


def to_user_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the output record for each order: the customer ID and their trailing 7-day average order amount."""
    return rolling.to_user_average(
        rolling.rolling_average(read_order_txns(spark, sf_dir), TtlWindow(WEEK_MS))
    )


TO_USER_AVERAGE_SQL = f"SELECT user_id, average_value FROM ({per_user_windows_sql(ORDER_TXNS_SQL, WEEK_MS)})"


def rolling_avg_by_event_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 7-day rolling average by event type, a low-cardinality key; event IDs may be duplicated."""
    event_type_mapping = ColumnMapping(
        seq="event_id", user="event_type", amount="value", time="ts"
    )
    events = finite(
        to_transactions(read_table(spark, sf_dir, "events"), event_type_mapping)
    )
    result = rolling.rolling_average_with_ties(events, TtlWindow(WEEK_MS))
    return result.selectExpr(
        "seq AS event_id", "user_id AS event_type", "ts_ms", "average_value"
    )


ROLLING_AVG_BY_EVENT_TYPE_SQL = f"""
    WITH used AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, event_id, event_type, value,
               epoch_ms(date_trunc('millisecond', ts)) AS ts_ms
        FROM events
        WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
    )
    SELECT a.event_id, a.event_type, a.ts_ms, avg(b.value) AS average_value
    FROM used a JOIN used b
      ON b.event_type = a.event_type AND (b.ts_ms, b.event_id) <= (a.ts_ms, a.event_id)
    WHERE b.ts_ms > a.ts_ms - {WEEK_MS}
    GROUP BY a.row_no, a.event_id, a.event_type, a.ts_ms
"""


def multi_ttl_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a feature table of each transaction's counts and averages over 9 seconds, an hour, a day and a week."""
    features = averages.compute_ttl_features(
        read_finite_txns(spark, sf_dir), _FEATURE_TTLS
    )
    return write_table(features, create_scratch_path(spark, "features"))


MULTI_TTL_FEATURES_SQL = f"""
    SELECT seq, s.user_id,
           s.live_count AS count_9s, h.live_count AS count_1h, d.live_count AS count_1d, w.live_count AS count_7d,
           s.average_value AS avg_9s, h.average_value AS avg_1h, d.average_value AS avg_1d, w.average_value AS avg_7d
    FROM ({per_user_windows_sql(FINITE_TXNS_SQL, PER_USER_TTL_MS)}) s
    JOIN ({per_user_windows_sql(FINITE_TXNS_SQL, HOUR_MS)}) h USING (seq)
    JOIN ({per_user_windows_sql(FINITE_TXNS_SQL, DAY_MS)}) d USING (seq)
    JOIN ({per_user_windows_sql(FINITE_TXNS_SQL, WEEK_MS)}) w USING (seq)
"""


def user_vs_global_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the per-user and global 7-day averages at each arrival."""
    return averages.compute_user_and_global_averages(
        read_finite_txns(spark, sf_dir), WEEK_MS
    )


USER_VS_GLOBAL_AVERAGE_SQL = f"""
    SELECT seq, u.user_id, u.average_value AS user_average, g.average_value AS global_average,
           u.average_value / nullif(g.average_value, 0) AS ratio
    FROM ({per_user_windows_sql(FINITE_TXNS_SQL, WEEK_MS)}) u
    LEFT JOIN ({all_user_windows_sql(FINITE_TXNS_SQL, WEEK_MS)}) g USING (seq)
"""


def clock_choice_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transactions whose 9-second window has a different row count in event time than in arrival time."""
    return averages.find_clock_mismatches(
        read_finite_txns(spark, sf_dir), PER_USER_TTL_MS
    )


CLOCK_CHOICE_IMPACT_SQL = f"""
    SELECT seq, a.user_id, a.live_count AS arrival_count, s.live_count AS stamp_count,
           a.average_value AS arrival_average, s.average_value AS stamp_average
    FROM ({per_user_windows_sql(FINITE_TXNS_SQL, PER_USER_TTL_MS)}) a
    JOIN ({per_user_windows_sql(FINITE_TXNS_SQL, PER_USER_TTL_MS, "ts_ms")}) s USING (seq)
    WHERE a.live_count != s.live_count
"""


def daily_average_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the 7-day rolling averages to one row per user and arrival day."""
    return averages.summarize_daily_averages(
        read_finite_txns(spark, sf_dir), TtlWindow(WEEK_MS)
    )


DAILY_AVERAGE_SUMMARY_SQL = f"""
    SELECT user_id, {ARRIVAL_DAY_SQL} AS arrival_day, count(*) AS txn_count,
           first(average_value ORDER BY arrival_ms, seq) AS first_average,
           last(average_value ORDER BY arrival_ms, seq) AS last_average,
           min(average_value) AS min_average, max(average_value) AS max_average
    FROM ({per_user_windows_sql(FINITE_TXNS_SQL, WEEK_MS)})
    GROUP BY ALL
"""


def rolling_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the min, max and standard deviation of each 7-day window, to show how reliable its average is."""
    result = spread.rolling_dispersion(
        read_finite_txns(spark, sf_dir), TtlWindow(WEEK_MS)
    )
    return result.select(
        "seq", "user_id", "live_count", "min_amount", "max_amount", "stddev_amount"
    )


ROLLING_SPREAD_SQL = f"""
    SELECT a.seq, a.user_id, count(*) AS live_count, min(b.amount) AS min_amount, max(b.amount) AS max_amount,
           stddev_pop(b.amount - a.amount) AS stddev_amount
    FROM ({FINITE_TXNS_SQL}) a JOIN ({FINITE_TXNS_SQL}) b
      ON b.user_id = a.user_id AND (b.arrival_ms, b.seq) <= (a.arrival_ms, a.seq)
    WHERE b.seq = a.seq OR b.ts_ms > a.arrival_ms - {WEEK_MS}
    GROUP BY a.seq, a.user_id
"""


def approx_rolling_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the 7-day rolling median to three significant figures; unlike the average, it is robust to outliers."""
    result = median.rolling_median(read_finite_txns(spark, sf_dir), TtlWindow(WEEK_MS))
    return result.select("seq", "user_id", "live_count", "median_amount")


def guarded_rolling_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a 7-day baseline, excluding amounts over three times the baseline so that fraud can't inflate it."""
    result = guard.compute_guarded_baselines(read_finite_txns(spark, sf_dir), WEEK_MS)
    return result.select(
        "seq", "user_id", "admitted", "baseline_count", "baseline_average"
    )
