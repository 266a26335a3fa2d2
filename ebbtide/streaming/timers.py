"""Streaming jobs whose output is triggered by timers rather than by arriving rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ebbtide.functions.instants import MIN_EPOCH_MS, instant, saturating_add_ms
from ebbtide.functions.tally import ExactAccumulator
from ebbtide.operators.expiry import timer_firings
from ebbtide.operators.running import running_max, with_running_aggregates
from ebbtide.operators.slices import HotKeySlices
from ebbtide.sources.records import complete, finite
from ebbtide.streaming.averages import PerUserJob
from ebbtide.streaming.clock import register_batch, get_clock_ms
from ebbtide.streaming.job import BatchContext
from ebbtide.streaming.window_state import WindowState


class TimerExpiryJob(PerUserJob):
    """Appends to ``firings`` each timestamp at which a user's rows expire, with a summary of the remaining window.

    The current millisecond can still receive rows, so it stays open until the clock advances or the input ends.
    """

    def process(self, ctx: BatchContext) -> None:
        valid_df = complete(ctx.rows)
        register_batch(ctx.state, valid_df)
        watermark_ms = get_clock_ms(ctx.state) - (not ctx.is_final)
        pending_df = ctx.state.saved.plus("pending", valid_df)
        fires_later = self.window.is_live(watermark_ms) | (
            col("arrival_ms") > instant(watermark_ms)
        )
        ctx.state.replace("pending", pending_df.filter(fires_later))
        ctx.append("firings", timer_firings(pending_df, self.window, watermark_ms))


class UserSessionsJob(PerUserJob):
    """Sessionizes transactions, appending a session summary to ``spells`` whenever a user's window becomes empty."""

    def process(self, ctx: BatchContext) -> None:
        state, valid_df = ctx.state, finite(ctx.rows)
        stats = register_batch(state, valid_df, ["amount"])
        accumulator = stats.tally.widened(state.facts.get("spell_places", {}))
        state.facts["spell_places"] = accumulator.places

        count_state = WindowState(self.window, values=())
        live_df = valid_df.filter(~self.window.is_stale())
        counts_df = count_state.advance_to(
            state,
            live_df,
            replace(stats, tally=ExactAccumulator({})),
            get_clock_ms(state),
        ).totals
        # A row with live_count = 1 starts a session. All other rows belong to the most recently started session.
        events_df = counts_df.select(
            "user_id",
            "arrival_ms",
            "seq",
            "amount",
            expr("if(live_count = 1, arrival_ms, NULL) AS start_ms"),
            saturating_add_ms(col("ts_ms"), self.window.lifetime_ms).alias("end_ms"),
            col("live_count").alias("peak_live_rows"),
        )
        events_df = state.saved.plus(
            "open_spells", state.cache(events_df).withColumns(accumulator.parts())
        )
        slices = HotKeySlices.plan(events_df, ["user_id"], ["arrival_ms", "seq"])
        sessions_df = state.cache(
            with_running_aggregates(
                events_df, slices, {"start_ms": running_max("start_ms")}
            )
            .groupBy("user_id", "start_ms")
            .agg(
                F.max("end_ms").alias("end_ms"),
                F.max("peak_live_rows").alias("peak_live_rows"),
                *accumulator.sums(),
            )
        )

        has_ended = col("end_ms") <= instant(get_clock_ms(state))
        min_sort_key = {"arrival_ms": instant(MIN_EPOCH_MS), "seq": instant(0)}
        state.replace(
            "open_spells", sessions_df.filter(~has_ended).withColumns(min_sort_key)
        )
        total_cols = [
            accumulator.count().alias("txn_count"),
            accumulator.total("amount").alias("total_amount"),
        ]
        closed_df = sessions_df.filter(has_ended).select(
            "user_id", "start_ms", "end_ms", *total_cols, "peak_live_rows"
        )
        ctx.append("spells", closed_df)
