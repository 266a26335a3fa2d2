"""Ingestion and export queries for source tables, raw messages and console logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ebbtide.operators.rolling import rolling_average, to_user_average
from ebbtide.plans.history import ingest
from ebbtide.queries.inputs import (
    EVENTS_MAPPING,
    ORDER_TXNS_SQL,
    read_complete_txns,
    read_order_txns,
)
from ebbtide.reports.runs import audit_runs, replay_runs
from ebbtide.sources import records
from ebbtide.sources.console import parse_lines, select_transactions
from ebbtide.sources.tables import read_table
from ebbtide.storage.scratch import (
    materialize,
    create_scratch_folder,
    create_scratch_path,
)
from ebbtide.storage.text import write_average_lines, write_transaction_lines
from ebbtide.window import ALL_USER_TTL_MS, PER_USER_TTL_MS, TtlWindow

_PARSED_LINES_SQL = r"""
    WITH matched AS (
        SELECT run_id, line_no,
               regexp_extract(line, '(?s)^(Transaction: )?Transaction\(userId=(.*), '
                   || 'amount=(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?), timestamp=(-?\d+)\)$', ['p', 'u', 'a', 't']) AS txn,
               regexp_extract(line, '^Expiring transaction = (-?\d+) '
                   || 'with value (-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)$', ['t', 'a']) AS expiry,
               try_cast(regexp_extract(line, '^Generated (-?\d+) transactions so far\.\.\.$', 1) AS BIGINT) AS counted
        FROM (SELECT DISTINCT run_id, line_no, trim(line_text, e' \t\n\f\r' || chr(11)) AS line FROM console_lines)
    ),
    typed AS (
        SELECT *, try_cast(txn.a || expiry.a AS DOUBLE) AS value, try_cast(txn.t || expiry.t AS BIGINT) AS stamp,
               CASE WHEN counted IS NOT NULL THEN 'progress'
                    WHEN stamp IS NOT NULL AND isfinite(value) THEN if(txn.t = '', 'expiry', 'transaction')
                    ELSE 'other' END AS kind
        FROM matched
    )
    SELECT run_id, line_no, kind, if(kind = 'transaction', txn.u, NULL) AS user_id,
           if(kind = 'other', NULL, value) AS amount, if(kind = 'other', NULL, stamp) AS ts_ms,
           counted AS reported_count, txn.p != '' AS is_prefixed
    FROM typed
"""


def to_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map events and orders to the transaction schema and union them, tagging each row with its ``origin``."""
    events = records.to_transactions(
        read_table(spark, sf_dir, "events"), EVENTS_MAPPING
    )
    orders = read_order_txns(spark, sf_dir)
    return events.select(lit("events").alias("origin"), "*").union(
        orders.select(lit("orders"), "*")
    )


TO_TRANSACTIONS_SQL = f"""
    SELECT 'events' AS origin, event_id AS seq, user_id::VARCHAR AS user_id, value AS amount,
           epoch_ms(date_trunc('millisecond', ts)) AS ts_ms, ts_ms AS arrival_ms
    FROM events
    WHERE user_id IS NOT NULL AND value IS NOT NULL AND ts IS NOT NULL
    UNION ALL
    SELECT 'orders', * FROM ({ORDER_TXNS_SQL})
"""


def ingest_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse raw messages into transaction and quarantine tables, and return every delivery with its status."""
    return ingest(
        read_table(spark, sf_dir, "txn_messages"), create_scratch_folder(spark)
    )


def sink_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each transaction as a text line in the per-user job's console format."""
    lines_df = write_transaction_lines(
        read_complete_txns(spark, sf_dir), create_scratch_path(spark, "lines")
    )
    return lines_df.select("seq", "line_text")


def sink_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each 9-second average as a text line in the per-user job's console format."""
    averages = to_user_average(
        rolling_average(read_complete_txns(spark, sf_dir), TtlWindow(PER_USER_TTL_MS))
    )
    return write_average_lines(
        materialize(averages), create_scratch_path(spark, "lines")
    )


def parse_console_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse console logs from earlier runs into typed records, and write the transaction records to Parquet."""
    parsed_df = materialize(parse_lines(read_table(spark, sf_dir, "console_lines")))
    select_transactions(parsed_df).write.parquet(
        create_scratch_path(spark, "transactions")
    )
    return parsed_df.drop("is_prefixed")


PARSE_CONSOLE_LINES_SQL = f"SELECT * EXCLUDE (is_prefixed) FROM ({_PARSED_LINES_SQL})"


def replay_console_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute each run's averages from its logged transactions, using the original job's window semantics."""
    return replay_runs(parse_lines(read_table(spark, sf_dir, "console_lines")))


REPLAY_CONSOLE_RUNS_SQL = f"""
    WITH printed AS MATERIALIZED (
        SELECT *, max(ts_ms) OVER (PARTITION BY run_id ORDER BY line_no) AS clock_ms
        FROM ({_PARSED_LINES_SQL})
        WHERE kind = 'transaction'
    )
    SELECT a.run_id, a.line_no, a.user_id, avg(b.amount) AS average_value
    FROM printed a JOIN printed b ON b.run_id = a.run_id AND b.is_prefixed = a.is_prefixed AND b.line_no <= a.line_no
    WHERE if(a.is_prefixed,
             b.ts_ms >= a.clock_ms - {ALL_USER_TTL_MS},
             b.user_id = a.user_id AND (b.line_no = a.line_no OR b.ts_ms > a.clock_ms - {PER_USER_TTL_MS}))
    GROUP BY ALL
"""


def audit_console_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each run's transactions with its expiry lines to find missing lines and rows never evicted."""
    return audit_runs(parse_lines(read_table(spark, sf_dir, "console_lines")))


AUDIT_CONSOLE_RUNS_SQL = f"""
    WITH lines AS MATERIALIZED ({_PARSED_LINES_SQL}),
    pairs AS (
        SELECT run_id, count(*) AS paired
        FROM (
            SELECT run_id, ts_ms, amount FROM lines WHERE kind = 'transaction'
            INTERSECT ALL
            SELECT run_id, ts_ms, amount FROM lines WHERE kind = 'expiry'
        )
        GROUP BY run_id
    )
    SELECT run_id, max(line_no) - count(*) AS missing_lines,
           count(*) FILTER (kind = 'transaction') AS txn_lines, count(*) FILTER (kind = 'expiry') AS expiry_lines,
           txn_lines - coalesce(paired, 0) AS unexpired_count, expiry_lines - coalesce(paired, 0) AS orphan_count
    FROM lines LEFT JOIN pairs USING (run_id)
    GROUP BY run_id, paired
"""
