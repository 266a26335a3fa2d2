"""Jobs that maintain tables of exact per-user averages, ignoring non-finite amounts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ebbtide.functions.instants import (
    MAX_EPOCH_MS,
    MINUTE_MS,
    arrival_delay_ms,
    instant,
)
from ebbtide.operators.profile import profile
from ebbtide.sources.records import finite
from ebbtide.streaming.clock import register_batch, get_clock_ms
from ebbtide.streaming.job import MicroBatchJob, BatchContext
from ebbtide.streaming.window_state import WindowState
from ebbtide.window import TtlWindow

AVERAGE_COLUMNS = ("seq", "user_id", "arrival_ms", "live_count", "average_value")


class PerUserJob(MicroBatchJob):
    """Base class for jobs that maintain one window per user."""

    def __init__(
        self, spark: SparkSession, folder: str | os.PathLike, ttl_ms: int
    ) -> None:
        super().__init__(spark, folder)
        self.window = TtlWindow(ttl_ms)
        self.windows = WindowState(self.window)


class AverageTableJob(PerUserJob):
    """Appends the rolling average for each transaction, and the TTL used to compute it, to ``averages``.

    The job can warm-start from saved windows, and can be restarted on the same folder with a different TTL.
    """

    def seed(self, entries_df: DataFrame) -> None:
        """Initialize the window state from ``entries_df``. Does nothing if the job already has state."""
        if self.state.latest().number is None:
            with self.state.update() as state:
                self.windows.seed(state, entries_df)

    def process(self, batch: BatchContext) -> None:
        averages_df = self.windows.advance(batch.state, finite(batch.rows)).averages()
        batch.append(
            "averages",
            averages_df.select(
                *AVERAGE_COLUMNS, instant(self.window.ttl_ms).alias("ttl_ms")
            ),
        )


class LatestAverageJob(PerUserJob):
    """Upserts each user's most recently emitted average and transaction count into a serving table.

    A batch's users are spread across the whole table, so each batch writes only its own changes. These are merged
    by user on read, and compacted every few batches.
    """

    def process(self, batch: BatchContext) -> None:
        averages_df = self.windows.advance(batch.state, finite(batch.rows)).averages()
        changes = averages_df.withColumnsRenamed(
            {"seq": "last_seq", "arrival_ms": "last_arrival_ms"}
        )
        batch.state.append(
            "latest",
            _merge_changes_by_user(changes.withColumn("txn_count", lit(1))),
            _merge_changes_by_user,
        )

    def serving_table(self) -> DataFrame:
        """Return the serving table as of the last completed batch, with one row per user."""
        return _merge_changes_by_user(self.state.read("latest"))


class EventTimeAverageJob(PerUserJob):
    """Computes averages in event-time order, buffering rows until the watermark passes, then appending to ``averages``.

    A row that arrives more than ``wait_ms`` after its event time is flagged ``too_late``: it has no average and is
    excluded from all windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike,
        ttl_ms: int,
        wait_ms: int = MINUTE_MS,
    ) -> None:
        super().__init__(spark, folder, ttl_ms)
        self.windows = WindowState(self.window, clock="ts_ms")
        self.wait_ms = wait_ms

    def process(self, batch: BatchContext) -> None:
        df = finite(batch.rows)
        register_batch(batch.state, df)
        is_late = arrival_delay_ms() > self.wait_ms
        watermark_ms = (
            MAX_EPOCH_MS
            if batch.is_final
            else get_clock_ms(batch.state) - self.wait_ms - 1
        )
        is_ready = col("ts_ms") <= instant(watermark_ms)
        buffered_df = batch.state.saved.plus("waiting", df.filter(~is_late))
        batch.state.replace("waiting", buffered_df.filter(~is_ready))

        ready_df = buffered_df.filter(is_ready)
        window_update = self.windows.advance_to(
            batch.state, ready_df, profile(ready_df, ["amount"], "ts_ms"), watermark_ms
        )
        on_time_df = window_update.averages().selectExpr(
            "seq", "user_id", "false AS too_late", "average_value"
        )
        late_df = df.filter(is_late).selectExpr("seq", "user_id", "true AS too_late")
        batch.append(
            "averages", on_time_df.unionByName(late_df, allowMissingColumns=True)
        )


def _merge_changes_by_user(changes: DataFrame) -> DataFrame:
    latest = F.max(struct("last_arrival_ms", "last_seq", "average_value")).alias("last")
    merged_df = changes.groupBy("user_id").agg(
        latest, F.sum("txn_count").alias("txn_count")
    )
    return merged_df.select(
        "user_id",
        "last.last_seq",
        "last.last_arrival_ms",
        "last.average_value",
        "txn_count",
    )
