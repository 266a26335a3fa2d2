"""Table maintenance jobs: incremental loads, restatements, retention and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbtide.functions.instants import DAY_MS, WEEK_MS
from ebbtide.plans.daily import DailyAverages
from ebbtide.plans.history import TransactionHistory
from ebbtide.plans.restate import PublishedAverages
from ebbtide.plans.retention import RetainedHistory
from ebbtide.queries.inputs import (
    ARRIVAL_DAY_SQL,
    FINITE_TXNS_SQL,
    read_finite_txns,
    get_last_week_cutoff_ms,
    per_user_windows_sql,
)
from ebbtide.sources.tables import read_table
from ebbtide.storage.scratch import create_scratch_folder

_BEFORE_LAST_WEEK_SQL = (
    f"{FINITE_TXNS_SQL} QUALIFY arrival_ms <= max(arrival_ms) OVER () - {WEEK_MS}"
)


def daily_incremental_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally build a day-partitioned table of 7-day averages from each day's rows and the prior day's state."""
    table = DailyAverages(spark, create_scratch_folder(spark), WEEK_MS)
    table.backfill(read_table(spark, sf_dir, "txns"))
    return table.read().select(
        "seq", "arrival_day", "user_id", "live_count", "average_value"
    )


DAILY_INCREMENTAL_AVERAGES_SQL = f"""
    SELECT seq, {ARRIVAL_DAY_SQL} AS arrival_day, user_id, live_count, average_value
    FROM ({per_user_windows_sql(FINITE_TXNS_SQL, WEEK_MS)})
"""


def restate_after_late_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the last week's arrivals into a published table of 7-day event-time averages, and return the changes."""
    txns_df = read_finite_txns(spark, sf_dir)
    arrived_by_cutoff = col("arrival_ms") <= get_last_week_cutoff_ms(txns_df)
    table = PublishedAverages(spark, create_scratch_folder(spark), WEEK_MS)
    table.publish(txns_df.filter(arrived_by_cutoff))
    return table.merge(txns_df.filter(~arrived_by_cutoff))


RESTATE_AFTER_LATE_ROWS_SQL = f"""
    SELECT seq, merged.user_id, if(published.seq IS NULL, 'inserted', 'restated') AS change_kind,
           published.average_value AS old_average, merged.average_value AS new_average
    FROM ({per_user_windows_sql(FINITE_TXNS_SQL, WEEK_MS, "ts_ms")}) merged
    LEFT JOIN ({per_user_windows_sql(_BEFORE_LAST_WEEK_SQL, WEEK_MS, "ts_ms")}) published USING (seq)
    WHERE merged.live_count > coalesce(published.live_count, 0)
"""


def purge_expired_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purge transactions older than 7 days from the history table each night, retaining per-user daily totals."""
    history = RetainedHistory(spark, create_scratch_folder(spark), ttl_days=7)
    history.backfill(read_table(spark, sf_dir, "txns"))
    return history.daily_averages()


PURGE_EXPIRED_HISTORY_SQL = f"""
    WITH used AS (
        SELECT *, floor(ts_ms / {DAY_MS})::BIGINT AS stamp_day, floor(arrival_ms / {DAY_MS})::BIGINT AS run_day
        FROM ({FINITE_TXNS_SQL})
    )
    SELECT user_id, stamp_day, count(*) AS txn_count, avg(amount) AS average_value,
           DATE '1970-01-01' + max(runs.run_day)::INTEGER AS last_purge_day
    FROM used ASOF LEFT JOIN (SELECT DISTINCT run_day FROM used) runs
      ON greatest(used.run_day, stamp_day + 7) <= runs.run_day
    GROUP BY user_id, stamp_day
"""


def merge_resent_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert new and re-sent messages into the main feed's history table, and return the updated table."""
    history = TransactionHistory(spark, create_scratch_folder(spark))
    history.load(read_table(spark, sf_dir, "txns"))
    history.merge(read_table(spark, sf_dir, "txn_messages"))
    return history.read()
