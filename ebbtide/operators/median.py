"""Rolling median of each transaction's window, to three significant figures.

Rounding leaves 900 possible values per power of ten, so each slice of a hot key can be initialized with a
small histogram of the window's contents at its start. The rank is exact; only the value is rounded.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, when

from ebbtide.functions.amounts import round_to_three_sig_figs
from ebbtide.operators.arrow import extend_schema, extend_table, map_slices
from ebbtide.operators.profile import profile
from ebbtide.operators.slices import LAST_SLICE, SLICE, HotKeySlices
from ebbtide.operators.sweep import (
    ARRIVAL,
    EVENT_TYPE_COL,
    EVENT_ORDER,
    as_initial_state,
    is_arrival,
    explode_window_events,
)
from ebbtide.window import TtlWindow


def rolling_median(df: DataFrame, window: TtlWindow) -> DataFrame:
    """Add ``live_count`` and ``median_amount``, the lower median to within 0.5% or half a cent. Amounts must be finite."""
    feed_profile = profile(df)
    events = explode_window_events(
        df.withColumn("_level", round_to_three_sig_figs(col("amount"))),
        [window],
        until_ms=feed_profile.last_ms,
    )
    events = events.withColumn(
        "_weight", when(is_arrival(), 1).otherwise(-1).cast("long")
    )
    slices = HotKeySlices.plan(
        events, window.keys, EVENT_ORDER, 2 * feed_profile.row_count
    )
    sliced_df = slices.assign(events)
    if slices.any_hot:
        sliced_df = sliced_df.unionByName(
            as_initial_state(_build_initial_histograms(events, slices)),
            allowMissingColumns=True,
        )
    kernel = partial(
        _compute_medians, columns=df.columns, skip_own=window.own_row == "never"
    )
    return map_slices(
        sliced_df,
        slices,
        kernel,
        extend_schema(df, "live_count bigint, median_amount double"),
    )


def _build_initial_histograms(events: DataFrame, slices: HotKeySlices) -> DataFrame:
    """Count the live rows per rounded amount at the start of each slice of a hot key."""
    deltas_df = (
        slices.assign(events, hot_only=True)
        .groupBy(*slices.group, LAST_SLICE, "_level")
        .agg(F.sum("_weight").alias("_change"))
    )
    bin_window = Window.partitionBy(*slices.keys, "_level").orderBy(SLICE)
    running_counts_df = deltas_df.select(
        "*",
        F.sum("_change").over(bin_window).alias("_weight"),
        coalesce(lead(SLICE).over(bin_window), col(LAST_SLICE)).alias("_holds_until"),
    )
    return running_counts_df.filter(f"_weight != 0 AND {SLICE} < _holds_until").select(
        *slices.keys,
        "_level",
        "_weight",
        expr(f"explode(sequence({SLICE} + 1, _holds_until))").alias(SLICE),
    )


def _compute_medians(
    events: pa.Table, bounds: np.ndarray, columns: Sequence[str], skip_own: bool
) -> pa.Table:
    arrival_mask = events[EVENT_TYPE_COL].to_numpy() == ARRIVAL
    weights = events["_weight"].to_numpy()
    bin_values, ranks = np.unique(events["_level"].to_numpy(), return_inverse=True)
    start = np.repeat(bounds[:-1], np.diff(bounds))[arrival_mask]
    stop = np.flatnonzero(arrival_mask) + (not skip_own)
    cumulative_weights = _prefix_sums(weights)
    counts = cumulative_weights[stop] - cumulative_weights[start]
    median_ranks = _range_kth_smallest(ranks, weights, start, stop, (counts - 1) // 2)
    medians = pa.array(bin_values[median_ranks], mask=counts == 0)
    return extend_table(
        events,
        columns,
        arrival_mask,
        live_count=pa.array(counts),
        median_amount=medians,
    )


def _range_kth_smallest(
    ranks: np.ndarray,
    weights: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    k: np.ndarray,
) -> np.ndarray:
    """Return the weighted ``k``-th smallest rank (zero-based) in each range ``[start, stop)``.

    All ranges are queried in one vectorized wavelet matrix traversal, which resolves one result bit per level.
    """
    result = np.zeros(len(k), dtype=np.int64)
    endpoints = np.stack([start, stop])
    for bit in reversed(range(int(ranks.max()).bit_length())):
        zero_mask = (ranks >> bit) & 1 == 0
        zero_weight_sums = _prefix_sums(weights * zero_mask)
        zero_counts = _prefix_sums(zero_mask)
        left_weight = zero_weight_sums[endpoints[1]] - zero_weight_sums[endpoints[0]]
        go_right = k >= left_weight
        k = k - left_weight * go_right
        result += go_right * (1 << bit)
        endpoints = np.where(
            go_right,
            zero_counts[-1] + endpoints - zero_counts[endpoints],
            zero_counts[endpoints],
        )
        partition_order = np.argsort(~zero_mask, kind="stable")
        ranks = ranks[partition_order]
        weights = weights[partition_order]
    return result


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])
