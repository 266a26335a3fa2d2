"""Capacity planning metrics for choosing a TTL and estimating the resulting state size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    row_number,
    struct,
    xxhash64,
)

from ebbtide.functions.instants import ceil_div, arrival_delay_ms, instant
from ebbtide.operators.blocks import (
    BLOCK_COLUMNS,
    explode_containing_blocks,
    explode_covering_blocks,
    positions_in_block,
)
from ebbtide.operators.live import explode_tick_deltas, with_live_ticks
from ebbtide.operators.profile import profile
from ebbtide.operators.rolling import window_totals
from ebbtide.window import TtlWindow

# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def compare_ttls(df: DataFrame, ttls: Sequence[int]) -> DataFrame:
    """Report stale rows, single-row windows, and mean and maximum window size for each TTL in a single replay."""
    windows = [TtlWindow(ttl_ms, name=f"ttl{ttl_ms}") for ttl_ms in ttls]
    metrics = [
        struct(
            instant(window.ttl_ms).alias("ttl_ms"),
            expr("count(*) AS txn_count"),
            expr(f"count_if(delay_ms >= {window.ttl_ms}) AS stale_count"),
            expr(f"count_if({window.name}_count = 1) AS alone_count"),
            expr(f"avg({window.name}_count) AS mean_window_rows"),
            expr(f"max({window.name}_count) AS max_window_rows"),
        )
        for window in windows
    ]
    window_sizes_df = window_totals(
        df.withColumn("delay_ms", arrival_delay_ms()), *windows, values=()
    )
    return (
        window_sizes_df.agg(array(*metrics).alias("figures"))
        .select(inline("figures"))
        .filter("txn_count > 0")
    )


def compute_state_sizes(df: DataFrame, ttl_ms: int, step_ms: int) -> DataFrame:
    """Report a per-user job's live rows, live users, largest window and users seen at each multiple of ``step_ms``."""
    ticks = profile(df).ticks(step_ms)
    deltas_df = explode_tick_deltas(
        with_live_ticks(df, TtlWindow(ttl_ms), step_ms, ticks)
    )
    # This aggregation limits skew: even a hot key has at most one row per tick afterwards.
    start = (col("tick") - ticks.start).alias("start")
    user_deltas_df = deltas_df.groupBy("user_id", start).agg(
        F.sum("sign").alias("change")
    )
    user_window = Window.partitionBy("user_id").orderBy("start")
    user_intervals_df = user_deltas_df.select(
        "start",
        lead("start").over(user_window).alias("stop"),
        F.sum("change").over(user_window).alias("held"),
        (row_number().over(user_window) == 1).alias("is_first"),
    )
    live_state_sql = "struct(stop, held AS live_rows, 1L AS live_users, held AS largest_window, 0L AS users_seen)"
    user_seen_sql = f"struct({len(ticks)}L AS stop, 0L AS live_rows, 0L AS live_users, 0L AS largest_window, 1L AS users_seen)"
    agg_exprs = [
        expr(
            f"coalesce({'max' if name == 'largest_window' else 'sum'}({name}), 0) AS {name}"
        )
        for name in ("live_rows", "live_users", "largest_window", "users_seen")
    ]
    interval_totals_df = (
        user_intervals_df.selectExpr(
            "start",
            f"inline(array(if(held > 0, {live_state_sql}, NULL), if(is_first, {user_seen_sql}, NULL)))",
        )
        .filter("start < stop")
        .groupBy("start", "stop")
        .agg(*agg_exprs)
    )
    return (
        explode_covering_blocks(interval_totals_df, "start", "stop", len(ticks))
        .groupBy(*BLOCK_COLUMNS)
        .agg(*agg_exprs)
        .withColumn("id", explode(positions_in_block()))
        .unionByName(df.sparkSession.range(len(ticks)), allowMissingColumns=True)
        .groupBy(((col("id") + ticks.start) * step_ms).alias("as_of_ms"))
        .agg(*agg_exprs)
    )


def estimate_distinct_users(
    df: DataFrame, ttls: Sequence[int], step_ms: int
) -> DataFrame:
    """Estimate the distinct users in each TTL's trailing event-time window at every multiple of ``step_ms``.

    Rows are aggregated into one HyperLogLog sketch per step. Each window is then the union of a few blocks of steps.
    """
    if any(ttl_ms <= 0 or ttl_ms % step_ms for ttl_ms in ttls):
        raise ValueError("every TTL must be a positive multiple of step_ms")
    ticks = profile(df).ticks(step_ms)
    max_window_steps = max(ttls) // step_ms
    origin = ticks.start - max_window_steps + 1
    step = ceil_div(col("ts_ms"), step_ms) - origin
    step_sketches_df = (
        df.withColumn("step", step)
        .filter(f"step >= 0 AND step < {ticks.stop - origin}")
        .groupBy("step")
        # Hash the user ID first, because the sketch ignores empty strings.
        .agg(hll_sketch_agg(xxhash64("user_id"), _HLL_LG_CONFIG_K).alias("sketch"))
    )
    grouped_by_block = explode_containing_blocks(
        step_sketches_df, "step", max_window_steps
    ).groupBy(*BLOCK_COLUMNS)
    windows_df = df.sparkSession.range(ticks.start, ticks.stop).select(
        "id",
        expr(f"id - {origin - 1} AS stop"),
        explode(array(*map(instant, ttls))).alias("ttl_ms"),
    )
    return (
        explode_covering_blocks(
            windows_df, f"stop - ttl_ms div {step_ms:d}", "stop", max_window_steps
        )
        .join(
            grouped_by_block.agg(hll_union_agg("sketch").alias("sketch")),
            list(BLOCK_COLUMNS),
            "left",
        )
        .groupBy((col("id") * step_ms).alias("as_of_ms"), "ttl_ms")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("user_count"))
    )
