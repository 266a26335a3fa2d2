"""Replay a stored table through a streaming job in arrival order, for backfills, backtests and simulations."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit

from ebbtide.functions.instants import ceil_div, saturating_elapsed_ms, instant
from ebbtide.operators.profile import profile
from ebbtide.sources.tables import read_stream
from ebbtide.storage.folder import HadoopFolder
from ebbtide.storage.scratch import SMALL_ROW_GROUP_OPTIONS, create_scratch_folder
from ebbtide.streaming.clock import on_wall_clock
from ebbtide.streaming.job import MicroBatchJob, StreamingJob

_MIN_DELIVERIES = 3
_ROWS_PER_DELIVERY = 5_000_000_000


class ReplaySource:
    """A file source that delivers a table to ``stream`` one time range at a time.

    ``cuts`` holds the inclusive end timestamp of each delivery, and a final delivery contains the remaining
    rows. The table is partitioned in a single scan, without a shuffle.
    """

    def __init__(
        self, table: DataFrame, cuts: range = range(0), clock: str = "arrival_ms"
    ) -> None:
        self._table = table
        self._folder = HadoopFolder(
            table.sparkSession, create_scratch_folder(table.sparkSession)
        )
        self._waiting = list(range(len(cuts) + 1))
        bucket_index = ceil_div(
            saturating_elapsed_ms(instant(cuts.start), col(clock)), cuts.step
        )
        delivery_id = least(greatest(bucket_index, lit(0)), lit(len(cuts)))
        writer = table.withColumn("delivery", delivery_id).write.options(
            **SMALL_ROW_GROUP_OPTIONS
        )
        writer.partitionBy("delivery").parquet(self._folder.child("waiting"))
        self._folder.create("inbox")
        self.stream = read_stream(
            table.sparkSession, self._folder.child("inbox"), table.schema
        )

    def deliver(self) -> bool:
        """Publish the next partition, if any. No query may be reading the stream, or it could see partial data."""
        if not self._waiting:
            return False
        delivery_id = self._waiting.pop(0)
        source = f"waiting/delivery={delivery_id}"
        target = f"inbox/{delivery_id}"
        if self._folder.has(source):
            self._folder.move(source, target)
        else:
            self._table.filter(lit(False)).write.parquet(self._folder.child(target))
        return True


def compute_even_cutoffs(table: DataFrame, num_deliveries: int | None = None) -> range:
    """Return cutoff timestamps that split a table's arrival time range into equal intervals."""
    stats = profile(table)
    if not stats.row_count:
        return range(0)
    num_deliveries = num_deliveries or max(
        _MIN_DELIVERIES, stats.row_count // _ROWS_PER_DELIVERY
    )
    step_ms = (stats.last_ms - stats.first_ms) // num_deliveries + 1
    return range(stats.first_ms + step_ms, stats.last_ms, step_ms)


def replay(
    job: StreamingJob, table: DataFrame, num_deliveries: int | None = None
) -> None:
    """Stream ``table`` through a new ``job``, which stops after each delivery and restarts from its checkpoint."""
    source = ReplaySource(table, compute_even_cutoffs(table, num_deliveries))
    while source.deliver():
        job.catch_up(source.stream)


def replay_live(
    job: MicroBatchJob,
    table: DataFrame,
    duration_ms: int,
    num_deliveries: int = 8,
    linger_ms: int = 0,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Replay ``table`` through a new ``job`` on wall-clock time, in arrival order, over at least ``duration_ms``.

    Stored event timestamps are stale in wall-clock time, so ``transform`` can assign new ones. After the last
    delivery, the job keeps running without input until all timers due within ``linger_ms`` have fired.
    """
    source = ReplaySource(table, compute_even_cutoffs(table, num_deliveries))
    stream_df = on_wall_clock(transform(source.stream))
    next_delivery_time = 0.0
    while source.deliver():
        time.sleep(max(next_delivery_time - time.monotonic(), 0))
        next_delivery_time = (
            time.monotonic() + duration_ms / max(num_deliveries - 1, 1) / 1000
        )
        job.catch_up(stream_df)
    if linger_ms:
        deadline = time.time() + linger_ms / 1000
        job.run(
            stream_df,
            until=lambda: time.time() > deadline
            and not job.has_timers_due(job.state.latest(), int(deadline * 1000)),
        )
