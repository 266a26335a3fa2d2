"""Per-user averages whose state size is independent of the transaction rate. Both jobs append to ``averages``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, least

from ebbtide.functions.instants import (
    MIN_EPOCH_MS,
    HOUR_MS,
    MAX_EPOCH_MS,
    ceil_div,
    floor_div,
    instant,
)
from ebbtide.operators.joins import semi_join_history
from ebbtide.operators.rolling import to_averages
from ebbtide.operators.running import running_sum, with_running_aggregates
from ebbtide.operators.slices import HotKeySlices
from ebbtide.operators.sweep import SweepLineAggregator, explode_window_events
from ebbtide.sources.records import finite
from ebbtide.streaming.averages import AVERAGE_COLUMNS
from ebbtide.streaming.clock import register_batch, get_clock_ms
from ebbtide.streaming.job import MicroBatchJob, BatchContext
from ebbtide.window import TtlWindow

_HALF_LIVES_PER_EPOCH = 400


class BucketedAverageJob(MicroBatchJob):
    """Computes a rolling average in which rows expire by time bucket, up to ``bucket_ms`` late and never early.

    Timestamps are rounded up to the end of their bucket, so the state is one aggregate per user and bucket. A batch
    processes only its own users' buckets and writes only its deltas; the state is fully rewritten once per TTL.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike,
        ttl_ms: int,
        bucket_ms: int = HOUR_MS,
    ) -> None:
        super().__init__(spark, folder)
        if bucket_ms <= 0:
            raise ValueError("bucket_ms must be positive")
        self.window = TtlWindow(ttl_ms)
        self.bucket_ms = bucket_ms

    def process(self, batch: BatchContext) -> None:
        state, df = batch.state, finite(batch.rows)
        batch_profile = register_batch(state, df, ["amount"])
        sum_spec = batch_profile.tally.widened(state.facts.get("places", {}))
        state.facts["places"] = sum_spec.places

        bucket = least(
            ceil_div(col("ts_ms"), self.bucket_ms),
            instant(MAX_EPOCH_MS // self.bucket_ms),
        )
        entries_df = df.withColumns(
            {"ts_ms": bucket * self.bucket_ms, **sum_spec.parts()}
        )

        def aggregate_live_buckets(input_df: DataFrame) -> DataFrame:
            return (
                input_df.filter(self.window.is_live(get_clock_ms(state)))
                .groupBy("user_id", "ts_ms")
                .agg(*sum_spec.sums())
            )

        if (
            get_clock_ms(state) - state.facts.get("rewritten_ms", MIN_EPOCH_MS)
            >= self.window.ttl_ms
        ):
            state.facts["rewritten_ms"] = get_clock_ms(state)
            state.replace(
                "buckets",
                aggregate_live_buckets(state.saved.plus("buckets", entries_df)),
            )
        else:
            state.append(
                "buckets", aggregate_live_buckets(entries_df), aggregate_live_buckets
            )
        if (stored_df := state.saved.read("buckets")) is not None:
            history_df = semi_join_history(
                stored_df.filter(self.window.is_live(get_clock_ms(state.saved))),
                df,
                "user_id",
                batch_profile.row_count,
            )
            entries_df = entries_df.unionByName(
                state.cache(history_df), allowMissingColumns=True
            )

        # Treat each stored bucket as a single pre-aggregated row that arrived before the batch.
        sort_columns = {
            "arrival_ms": coalesce("arrival_ms", instant(MIN_EPOCH_MS)),
            "seq": coalesce("seq", "ts_ms"),
        }
        entries_df = entries_df.withColumns(
            {"is_new": isnotnull("seq"), **sort_columns}
        )
        aggregator = SweepLineAggregator([self.window], sum_spec)
        events_df = explode_window_events(
            entries_df, aggregator.windows, until_ms=get_clock_ms(state)
        )
        totals_df = aggregator.over_events(events_df, aggregator.changes(stored=True))
        batch.append(
            "averages",
            to_averages(totals_df.filter("is_new"), self.window).select(
                *AVERAGE_COLUMNS
            ),
        )


class DecayedAverageJob(MicroBatchJob):
    """Computes an exponentially decayed average: a transaction's weight halves every ``half_life_ms`` after arrival.

    Weights are relative to the end of a fixed epoch (the ``era`` column), which reduces decay to a running sum and
    needs only two numbers of state per user. An epoch is 400 half-lives, so that weights fit in a double. Rows carry
    over to the next epoch only: by the one after, their weight is below 1e-120.
    """

    def __init__(
        self, spark: SparkSession, folder: str | os.PathLike, half_life_ms: int
    ) -> None:
        super().__init__(spark, folder)
        if half_life_ms <= 0:
            raise ValueError("half_life_ms must be positive")
        self.half_life_ms = half_life_ms

    def process(self, batch: BatchContext) -> None:
        state = batch.state
        epoch_length_ms = _HALF_LIVES_PER_EPOCH * self.half_life_ms
        df = finite(batch.rows)
        register_batch(state, df)
        current_epoch = get_clock_ms(state) // epoch_length_ms
        weight = expr(
            f"pow(0.5D, ({epoch_length_ms} - pmod(arrival_ms, {epoch_length_ms})) / {self.half_life_ms})"
        )
        df = df.withColumns(
            {"era": floor_div(col("arrival_ms"), epoch_length_ms), "weight": weight}
        )
        weighted_df = state.saved.plus(
            "sums", df.withColumn("mass", expr("weight * amount"))
        )
        decay_factor = 0.5**_HALF_LIVES_PER_EPOCH
        carryover_df = weighted_df.filter(col("era") < current_epoch).selectExpr(
            "user_id",
            "era + 1 AS era",
            f"weight * {decay_factor!r}D AS weight",
            f"mass * {decay_factor!r}D AS mass",
        )
        weighted_df = weighted_df.unionByName(carryover_df, allowMissingColumns=True)
        grouped = weighted_df.filter(col("era") == current_epoch).groupBy(
            "user_id", "era"
        )
        state.replace(
            "sums",
            grouped.agg(F.sum("weight").alias("weight"), F.sum("mass").alias("mass")),
        )

        # Stored and carried-over rows have a null arrival_ms, so they sort first.
        slices = HotKeySlices.plan(
            weighted_df, ["user_id", "era"], ["arrival_ms", "seq", "weight"]
        )
        running_sums = {
            "earlier_weight": running_sum("weight"),
            "earlier_mass": running_sum("mass"),
        }
        averages_df = (
            with_running_aggregates(weighted_df, slices, running_sums, inclusive=False)
            .filter("seq IS NOT NULL")
            .withColumn("weight_sum", expr("1 + earlier_weight / weight"))
            .withColumn(
                "average_value", expr("(amount + earlier_mass / weight) / weight_sum")
            )
        )
        batch.append(
            "averages",
            averages_df.select(
                "seq", "user_id", "arrival_ms", "weight_sum", "average_value"
            ),
        )
