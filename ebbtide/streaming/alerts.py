"""Jobs that append suspicious transactions to an ``alerts`` table."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from ebbtide.functions.instants import MIN_EPOCH_MS, instant
from ebbtide.operators.cooldown import apply_cooldown
from ebbtide.operators.spikes import SpikeRule, baseline_window, with_cents
from ebbtide.sources.records import finite
from ebbtide.streaming.averages import PerUserJob
from ebbtide.streaming.clock import get_clock_ms
from ebbtide.streaming.job import MicroBatchJob, BatchContext
from ebbtide.streaming.window_state import WindowState


class SpikeAlertJob(MicroBatchJob):
    """Alerts when a transaction is far above the mean of the user's other unexpired transactions."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike,
        ttl_ms: int,
        rule: SpikeRule = SpikeRule(),
    ) -> None:
        super().__init__(spark, folder)
        self.windows = WindowState(baseline_window(ttl_ms), values=["cents"])
        self.rule = rule

    def process(self, batch: BatchContext) -> None:
        window_update = self.windows.advance(
            batch.state, with_cents(finite(batch.rows))
        )
        spikes_df = window_update.totals.filter(self.rule.matches(window_update.sweep))
        baseline_average_sql = (
            "baseline_cents / (100 * baseline_count) AS baseline_average"
        )
        batch.append(
            "alerts",
            spikes_df.selectExpr(
                "seq", "user_id", "amount", "baseline_count", baseline_average_sql
            ),
        )


class VelocityAlertJob(PerUserJob):
    """Alerts when a user's window contains at least ``min_rows`` transactions, at most once per TTL."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike,
        ttl_ms: int,
        min_rows: int = 5,
    ) -> None:
        super().__init__(spark, folder, ttl_ms)
        self.min_rows = min_rows

    def process(self, batch: BatchContext) -> None:
        state = batch.state
        cooldown_ms = self.window.ttl_ms
        averages_df = self.windows.advance(state, finite(batch.rows)).averages()
        candidates_df = averages_df.filter(col("live_count") >= self.min_rows)
        candidates_df = state.cache(
            candidates_df.select(
                "seq", "user_id", "arrival_ms", "live_count", "live_sum"
            )
        )
        # Earlier alerts still in cooldown are replayed ahead of the new candidates. A null live_count identifies them.
        alerts_df = state.cache(
            apply_cooldown(
                state.saved.plus("pausing", candidates_df), ["user_id"], cooldown_ms
            )
        )
        batch.append("alerts", alerts_df.filter("live_count IS NOT NULL"))
        in_cooldown_df = alerts_df.filter(
            col("arrival_ms") > instant(get_clock_ms(state) - cooldown_ms)
        )
        state.replace(
            "pausing",
            in_cooldown_df.select(
                "user_id", "arrival_ms", instant(MIN_EPOCH_MS).alias("seq")
            ),
        )
