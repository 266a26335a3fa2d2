"""Base classes for streaming jobs that apply each micro-batch as one atomic step.

Spark's keyed state operators send all rows of a key to one task, and the all-user window has no key
at all. These jobs therefore use ``foreachBatch`` with the batch operators, which split hot keys, and
store their state in Parquet tables. A job's folder contains::

    checkpoint/        Spark's checkpoint, which maps input offsets to batches
    state/             the state tables and the ID of the last batch applied to them
    staged/            outputs that are still being written
    <output>/step=N/   the partition that step N appended to an output

A step stages its outputs, commits its state, and only then moves the outputs into place. If it fails
before the commit, no output is visible and the batch is retried. If it fails after, the retry detects
the committed batch ID and only completes the move. Either way, each row is written exactly once.
"""

from __future__ import annotations

import os
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ebbtide.functions.instants import instant
from ebbtide.session import overridden
from ebbtide.sources.tables import TRANSACTION_SCHEMA
from ebbtide.storage.folder import HadoopFolder
from ebbtide.storage.versions import PendingVersion, Version, VersionedTables
from ebbtide.streaming.clock import (
    IS_HEARTBEAT_COL,
    RECEIVED_MS_COL,
    get_clock_ms,
    is_out_of_order,
    move_clock,
)

_POLL_INTERVAL_SECONDS = 0.5
_TABLE_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class StreamingJob(ABC):
    """A restartable streaming query that stores its checkpoint and outputs in one folder."""

    input_schema = TRANSACTION_SCHEMA
    query_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str | os.PathLike) -> None:
        self.spark = spark
        self.folder = HadoopFolder(spark, folder)

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer for ``stream_df`` without starting it."""

    def start(self, stream_df: DataFrame, interval: str = "1 second") -> StreamingQuery:
        """Process ``stream_df`` until the returned query is stopped."""
        return self._start(stream_df, processingTime=interval)

    def run(
        self,
        stream_df: DataFrame,
        interval: str = "1 second",
        until: Callable[[], bool] = lambda: False,
    ) -> None:
        """Process ``stream_df`` until ``until()`` is true or a file named ``STOP`` exists in the job's folder."""
        query = self.start(stream_df, interval)
        try:
            while not (
                query.awaitTermination(_POLL_INTERVAL_SECONDS)
                or until()
                or self.folder.has("STOP")
            ):
                pass
        finally:
            query.stop()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all currently available input, then stop."""
        self._start(stream_df, availableNow=True).awaitTermination()

    def _start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        writer = self.writer(stream_df).option(
            "checkpointLocation", self.folder.child("checkpoint")
        )
        with overridden(stream_df.sparkSession, self.query_settings):
            return writer.trigger(**trigger).start()


@dataclass(frozen=True)
class BatchContext:
    """The input rows, pending state and outputs of one micro-batch. ``is_final`` marks the end of the input."""

    rows: DataFrame
    state: PendingVersion
    folder: HadoopFolder
    is_final: bool

    def append(self, output: str, df: DataFrame) -> None:
        """Append ``df`` to a Parquet output."""
        self._stage(output, df, "parquet", _TABLE_OPTIONS)

    def append_lines(
        self, output: str, lines_df: DataFrame, compressed: bool = False
    ) -> None:
        """Append a single string column to a text output, gzipped if ``compressed`` is set."""
        self._stage(output, lines_df, "text", _GZIP_OPTIONS if compressed else {})

    def clamped(self) -> BatchContext:
        """Return a copy with late arrivals clamped to the saved clock, and append the originals to ``out_of_order``."""
        is_late = is_out_of_order(self.state.saved)
        now = instant(get_clock_ms(self.state.saved))
        self.append(
            "out_of_order", self.rows.filter(is_late).withColumn("admitted_ms", now)
        )
        return replace(
            self,
            rows=self.rows.withColumn(
                "arrival_ms", coalesce(when(is_late, now), "arrival_ms")
            ),
        )

    def _stage(
        self, output: str, df: DataFrame, file_format: str, options: Mapping[str, str]
    ) -> None:
        path = self.state.facts["staged"][output] = (
            f"staged/{output}-{self.state.number}-{uuid.uuid4().hex[:12]}"
        )
        self.state.submit(
            lambda: df.write.format(file_format)
            .options(**options)
            .save(self.folder.child(path))
        )


class MicroBatchJob(StreamingJob):
    """A streaming job that processes each micro-batch through a :class:`BatchContext`.

    Batches must be in arrival order; an out-of-order batch fails. If ``clamp_arrivals`` is set, arrival times before
    the job's clock are clamped to it instead, and the original rows are also appended to ``out_of_order``.
    """

    clamp_arrivals = False

    # Let AQE coalesce the partitions of cached DataFrames, so a small batch writes few files.
    query_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }

    def __init__(self, spark: SparkSession, folder: str | os.PathLike) -> None:
        super().__init__(spark, folder)
        self.state = VersionedTables(spark, self.folder.child("state"))

    @abstractmethod
    def process(self, ctx: BatchContext) -> None:
        """Write the batch's outputs and new state. Must be deterministic given the same rows and saved state."""

    def has_timers_due(self, saved_state: Version, now_ms: int) -> bool:
        """Return whether a heartbeat at ``now_ms`` should advance the clock even if no rows are accepted with it."""
        return True

    def after_step(self, step_number: int) -> None:
        """Hook called after a step's outputs are published."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        if "batch_id" in self.state.latest().facts and not self.folder.has(
            "checkpoint"
        ):
            raise RuntimeError(
                f"{self.folder.path} has state but no checkpoint, so it is unknown which input is new"
            )
        return stream_df.writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently, skipping it if ``batch_id`` is already committed."""
        saved_state = self._release_outputs()
        now_ms = None
        if batch_id <= saved_state.facts.get("batch_id", -1):
            return
        if IS_HEARTBEAT_COL in df.columns:
            [(heartbeat_ms, row_count)] = df.selectExpr(
                "max(arrival_ms)", f"count_if({IS_HEARTBEAT_COL} IS NULL)"
            ).collect()
            if heartbeat_ms is not None and self.has_timers_due(
                saved_state, heartbeat_ms
            ):
                now_ms = heartbeat_ms
            elif not row_count and saved_state.number is not None:
                return
            df = df.filter(isnull(IS_HEARTBEAT_COL)).drop(IS_HEARTBEAT_COL)
        self._run_step(df, now_ms, batch_id=batch_id)

    def advance_clock(self, to_ms: int) -> None:
        """Advance a stopped job's clock without input, firing any timers due by ``to_ms``."""
        self._release_outputs()
        self._run_step(self._no_rows(), to_ms)

    def finish(self) -> None:
        """Mark the end of the input and flush buffered results. No further batches are accepted."""
        if not self._release_outputs().facts.get("finished"):
            self._run_step(self._no_rows(), None, finished=True)

    def read(self, output: str, file_format: str = "parquet") -> DataFrame:
        """Read all rows that completed steps have appended to an output."""
        return (
            self.spark.read.format(file_format)
            .load(self.folder.child(output))
            .drop("step")
        )

    def _run_step(self, df: DataFrame, now_ms: int | None, **metadata) -> None:
        with self.state.update() as state:
            if state.facts.get("finished"):
                raise RuntimeError(
                    f"the job in {self.folder.path} has finished and takes no more input"
                )
            # Always clamp wall-clock arrivals: the system clock can move backwards even when the input is in order.
            state.facts.update(
                metadata,
                staged={},
                clamped=self.clamp_arrivals or RECEIVED_MS_COL in df.columns,
            )
            move_clock(state, now_ms)
            ctx = BatchContext(df, state, self.folder, is_final="finished" in metadata)
            self.process(ctx.clamped() if state.facts["clamped"] else ctx)
        self.after_step(self._release_outputs().number)

    def _release_outputs(self) -> Version:
        """Publish any outputs still staged by the last committed step, and return that step's state."""
        saved_state = self.state.latest()
        for output, staged_path in saved_state.facts.get("staged", {}).items():
            self.folder.move(staged_path, f"{output}/step={saved_state.number}")
        return saved_state

    def _no_rows(self) -> DataFrame:
        nulls = [
            lit(None).cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(self.input_schema)
        ]
        return self.spark.range(1).filter(lit(False)).select(*nulls)
