"""Replay and audit previous runs from their parsed console logs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ebbtide.operators.rolling import rolling_average
from ebbtide.operators.running import running_max, with_running_aggregates
from ebbtide.operators.slices import HotKeySlices
from ebbtide.sources.console import select_transactions
from ebbtide.storage.scratch import materialize
from ebbtide.window import ALL_USER_TTL_MS, PER_USER_TTL_MS, TtlWindow


def replay_runs(
    parsed_df: DataFrame,
    per_user_ttl_ms: int = PER_USER_TTL_MS,
    all_user_ttl_ms: int = ALL_USER_TTL_MS,
) -> DataFrame:
    """Recompute the rolling average for each logged transaction, using the window of the job that logged it.

    Log lines have no arrival time, so the running maximum of the event time within each run is used instead.
    """
    txns_df = materialize(
        select_transactions(parsed_df).withColumnRenamed("line_no", "seq")
    )
    slices = HotKeySlices.plan(txns_df, ["run_id"], ["seq"])
    with_arrival_df = materialize(
        with_running_aggregates(txns_df, slices, {"arrival_ms": running_max("ts_ms")})
    )
    per_user_df = rolling_average(
        with_arrival_df.filter("NOT is_prefixed"),
        TtlWindow(per_user_ttl_ms, keys=("run_id", "user_id")),
    )
    run_window = replace(TtlWindow.all_users(all_user_ttl_ms), keys=("run_id",))
    all_user_df = rolling_average(with_arrival_df.filter("is_prefixed"), run_window)
    return per_user_df.unionByName(all_user_df).selectExpr(
        "run_id", "seq AS line_no", "user_id", "average_value"
    )


def audit_runs(parsed_df: DataFrame) -> DataFrame:
    """Count each run's missing lines and unmatched transactions and expiries, matching on timestamp and amount."""
    record_counts_df = parsed_df.groupBy("run_id", "ts_ms", "amount").agg(
        expr("count_if(line_no >= 1) AS numbered"),
        expr("max(line_no) AS last_line"),
        expr("count_if(kind = 'transaction') AS arrived"),
        expr("count_if(kind = 'expiry') AS expired"),
    )
    return record_counts_df.groupBy("run_id").agg(
        expr("greatest(max(last_line), 0) - sum(numbered) AS missing_lines"),
        expr("sum(arrived) AS txn_lines"),
        expr("sum(expired) AS expiry_lines"),
        expr("sum(greatest(arrived - expired, 0)) AS unexpired_count"),
        expr("sum(greatest(expired - arrived, 0)) AS orphan_count"),
    )
