"""Window contents and aggregates at given points in time, independent of when rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, least, try_divide

from ebbtide.functions.instants import (
    MAX_EPOCH_MS,
    ceil_div,
    saturating_elapsed_ms,
    instant,
    saturating_add_ms,
)
from ebbtide.operators.profile import profile
from ebbtide.operators.running import running_max, running_sum, with_running_aggregates
from ebbtide.operators.slices import HotKeySlices
from ebbtide.operators.sweep import (
    EVENT_TIME_COL,
    EVENT_ORDER,
    SweepLineAggregator,
    explode_window_events,
)
from ebbtide.window import TtlWindow


def filter_live_rows(df: DataFrame, window: TtlWindow, as_of_ms: int) -> DataFrame:
    """Return arrived, unexpired rows at ``as_of_ms`` with their ``age_ms``, which is negative for future timestamps."""
    live_df = df.filter(
        (col("arrival_ms") <= instant(as_of_ms)) & window.is_live(as_of_ms)
    )
    return live_df.withColumn(
        "age_ms", saturating_elapsed_ms(col("ts_ms"), instant(as_of_ms))
    )


def compute_live_totals(df: DataFrame, window: TtlWindow, as_of_ms: int) -> DataFrame:
    """Return ``live_count``, ``live_sum`` and ``average_value`` per key at ``as_of_ms``.

    Every key seen by then is included, even if its window is empty.
    """
    arrived_df = df.filter(col("arrival_ms") <= instant(as_of_ms))
    accumulator = profile(arrived_df.filter(window.is_live(as_of_ms)), ["amount"]).tally
    return (
        arrived_df.withColumn("_is_live", window.is_live(as_of_ms).cast("long"))
        .withColumns(accumulator.parts(sign="_is_live"))
        .groupBy(*window.keys)
        .agg(*accumulator.sums())
        .select(
            *window.keys,
            accumulator.count().alias("live_count"),
            accumulator.total("amount").alias("live_sum"),
        )
        .withColumn("average_value", try_divide("live_sum", "live_count"))
    )


def with_live_ticks(
    df: DataFrame, window: TtlWindow, step_ms: int, ticks: range
) -> DataFrame:
    """Add the range ``[first_tick, stop_tick)`` of ``ticks`` during which each row is live. The range may be empty.

    Tick ``n`` corresponds to the timestamp ``n * step_ms``.
    """
    expiry_ms = saturating_add_ms(col("ts_ms"), window.lifetime_ms)
    return df.withColumns(
        {
            "first_tick": ceil_div(col("arrival_ms"), step_ms),
            "stop_tick": least(ceil_div(expiry_ms, step_ms), instant(ticks.stop)),
        }
    )


def explode_tick_deltas(tick_ranges_df: DataFrame) -> DataFrame:
    """Explode each :func:`with_live_ticks` row into an entry (``sign`` 1) and an exit (-1), each with its ``tick``."""
    signed_df = tick_ranges_df.selectExpr("*", "explode(array(1L, -1L)) AS sign")
    return signed_df.withColumn(
        "tick", expr("if(sign > 0, first_tick, greatest(first_tick, stop_tick))")
    )


def compute_periodic_live_totals(
    df: DataFrame, window: TtlWindow, step_ms: int
) -> DataFrame:
    """Return a global window's totals at each multiple of ``step_ms`` (``as_of_ms``) in the feed's time range."""
    if window.keys:
        raise ValueError(
            "periodic totals are for a window shared by all users; see average_periods for keyed ones"
        )
    feed_profile = profile(df, ["amount"])
    accumulator = feed_profile.tally
    ticks = feed_profile.ticks(step_ms)
    tick_ranges_df = with_live_ticks(df, window, step_ms, ticks).filter(
        "first_tick < stop_tick"
    )
    deltas_df = explode_tick_deltas(tick_ranges_df).filter(col("tick") < ticks.stop)
    deltas_df = deltas_df.withColumns(accumulator.parts(sign="sign")).select(
        "tick", *accumulator.names()
    )
    all_ticks_df = df.sparkSession.range(ticks.start, ticks.stop).toDF("tick")
    per_tick_df = (
        deltas_df.unionByName(all_ticks_df, allowMissingColumns=True)
        .groupBy("tick")
        .agg(*accumulator.sums())
    )
    slices = HotKeySlices.plan(all_ticks_df, [], ["tick"], len(ticks))
    totals_df = with_running_aggregates(
        per_tick_df, slices, {name: running_sum(name) for name in accumulator.names()}
    )
    return totals_df.select(
        (col("tick") * step_ms).alias("as_of_ms"),
        accumulator.count().alias("live_count"),
        accumulator.total("amount").alias("live_sum"),
    ).withColumn("average_value", try_divide("live_sum", "live_count"))


def build_average_history(df: DataFrame, window: TtlWindow) -> DataFrame:
    """Return each key's average history, with one row per interval in which its window is non-empty and unchanged.

    Each row covers ``[valid_from_ms, valid_to_ms)`` and includes ``live_count`` and ``average_value``.
    """
    df = df.filter(~window.is_stale()).withColumn(
        "ts_ms", least("ts_ms", instant(MAX_EPOCH_MS - window.lifetime_ms))
    )
    feed_profile = profile(df, ["amount"])
    aggregator = SweepLineAggregator([window], feed_profile.tally)
    events_df = explode_window_events(df, [window])
    slices = HotKeySlices.plan(
        events_df, window.keys, EVENT_ORDER, 2 * feed_profile.row_count
    )
    running_sums = {
        name: running_sum(delta) for name, delta in aggregator.changes().items()
    }
    # The first event at each timestamp closes an interval, whose totals are the sum of all preceding events.
    intervals_df = with_running_aggregates(
        events_df,
        slices,
        {**running_sums, "valid_from_ms": running_max(EVENT_TIME_COL)},
        inclusive=False,
    )
    count = feed_profile.tally.count(aggregator.prefix(window))
    total = feed_profile.tally.total("amount", aggregator.prefix(window))
    return intervals_df.filter(
        (col("valid_from_ms") < col(EVENT_TIME_COL)) & (count > 0)
    ).select(
        *window.keys,
        "valid_from_ms",
        col(EVENT_TIME_COL).alias("valid_to_ms"),
        count.alias("live_count"),
        (total / count).alias("average_value"),
    )
