"""Shared inputs for the built-in queries, as DataFrame readers and equivalent SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbtide.functions.instants import WEEK_MS
from ebbtide.operators.profile import last_arrival_ms
from ebbtide.sources.records import ColumnMapping, complete, finite, to_transactions
from ebbtide.sources.tables import read_table

EVENTS_MAPPING = ColumnMapping(
    seq="event_id", user="user_id", amount="value", time="ts"
)
ORDERS_MAPPING = ColumnMapping(
    seq="o_orderkey", user="o_custkey", amount="o_totalprice", time="o_orderdate"
)

IS_COMPLETE_SQL = "user_id IS NOT NULL AND amount IS NOT NULL AND ts_ms IS NOT NULL"
COMPLETE_TXNS_SQL = f"SELECT * FROM txns WHERE {IS_COMPLETE_SQL}"
COMPLETE_TICKS_SQL = f"SELECT * FROM txn_ticks WHERE {IS_COMPLETE_SQL}"
FINITE_TXNS_SQL = f"{COMPLETE_TXNS_SQL} AND isfinite(amount)"
TXNS_IN_CENTS_SQL = (
    f"SELECT *, round(amount * 100)::HUGEINT AS cents FROM ({FINITE_TXNS_SQL})"
)
ORDER_TXNS_SQL = f"""
    SELECT *, ts_ms AS arrival_ms
    FROM (
        SELECT o_orderkey AS seq, o_custkey::VARCHAR AS user_id, o_totalprice AS amount,
               epoch_ms(date_trunc('millisecond', o_orderdate)) AS ts_ms
        FROM orders
    )
    WHERE {IS_COMPLETE_SQL}
"""
ARRIVAL_DAY_SQL = "epoch_ms(arrival_ms)::DATE"


def read_complete_txns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return complete(read_table(spark, sf_dir, "txns"))


def read_complete_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return complete(read_table(spark, sf_dir, "txn_ticks"))


def read_finite_txns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return finite(read_table(spark, sf_dir, "txns"))


def read_order_txns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return to_transactions(read_table(spark, sf_dir, "orders"), ORDERS_MAPPING)


def get_last_week_cutoff_ms(df: DataFrame) -> int:
    """Return the exclusive lower bound of the feed's last seven days, in epoch milliseconds."""
    return last_arrival_ms(df) - WEEK_MS


def per_user_windows_sql(
    source_sql: str, ttl_ms: int, clock: str = "arrival_ms"
) -> str:
    """Build SQL that adds per-user window aggregates to each row of ``source_sql``, using a self-join."""
    return f"""
        SELECT a.*, count(*) AS live_count, sum(b.amount) AS live_sum, avg(b.amount) AS average_value,
               min(b.amount) AS min_amount, max(b.amount) AS max_amount
        FROM ({source_sql}) a JOIN ({source_sql}) b
          ON b.user_id = a.user_id AND (b.{clock}, b.seq) <= (a.{clock}, a.seq)
        WHERE b.seq = a.seq OR b.ts_ms > a.{clock} - {ttl_ms}
        GROUP BY ALL
    """


def all_user_windows_sql(
    source_sql: str, ttl_ms: int, clock: str = "arrival_ms"
) -> str:
    """Build SQL that adds the all-user window average to each row, dropping rows whose window is empty."""
    return f"""
        SELECT a.*, avg(b.amount) AS average_value
        FROM ({source_sql}) a JOIN ({source_sql}) b ON b.{clock} <= a.{clock} AND b.ts_ms >= a.{clock} - {ttl_ms}
        WHERE b.{clock} < a.{clock} OR b.seq <= a.seq
        GROUP BY ALL
    """


def baselines_sql(ttl_ms: int) -> str:
    """Build SQL that adds the count and total cents of the user's earlier live rows to each finite transaction."""
    return f"""
        SELECT a.*, count(*) - 1 AS baseline_count, sum(b.cents) - any_value(a.cents) AS baseline_cents
        FROM ({TXNS_IN_CENTS_SQL}) a JOIN ({TXNS_IN_CENTS_SQL}) b
          ON b.user_id = a.user_id AND (b.arrival_ms, b.seq) <= (a.arrival_ms, a.seq)
        WHERE b.seq = a.seq OR b.ts_ms > a.arrival_ms - {ttl_ms}
        GROUP BY ALL
    """


def time_grid_sql(source_sql: str, step_ms: int) -> str:
    """Build SQL that generates an ``as_of_ms`` row for each multiple of ``step_ms`` from the first to last arrival."""
    return f"""
        SELECT unnest(generate_series(ceil(first_ms / {step_ms})::BIGINT * {step_ms}, last_ms, {step_ms})) AS as_of_ms
        FROM (SELECT min(arrival_ms) AS first_ms, max(arrival_ms) AS last_ms FROM ({source_sql}))
    """
