"""Rolling minimum, maximum and standard deviation over each transaction's window.

A minimum cannot be retracted when its row expires, and retracting from a variance loses too much precision,
so this operator never subtracts rows. Each row is live for a contiguous range of arrivals. That range is split
into power-of-two blocks, as in a segment tree; rows are aggregated per block, and each arrival merges the blocks
that contain it. This runs in NumPy within a slice, and in Spark for rows that span whole slices of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, when

from ebbtide.operators.arrow import extend_schema, extend_table, map_slices
from ebbtide.operators.blocks import (
    BLOCK_COLUMNS,
    explode_covering_blocks,
    positions_in_block,
)
from ebbtide.operators.profile import profile
from ebbtide.operators.slices import LAST_SLICE, SLICE, HotKeySlices
from ebbtide.operators.sweep import (
    ARRIVAL,
    EVENT_TYPE_COL,
    EVENT_ORDER,
    INITIAL_STATE,
    as_departure,
    as_initial_state,
    is_arrival,
    explode_window_events,
)
from ebbtide.window import TtlWindow


class _SummaryStats(NamedTuple):
    """Mergeable summary statistics of amounts, with one array element per group.

    The mean is stored as an offset from the minimum to preserve precision. That offset and the deviations are
    normalized by the group's range, so that squaring them cannot overflow or underflow.
    """

    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    mean_above_low: np.ndarray
    squared_deviations: np.ndarray

    def take(self, indices: np.ndarray) -> _SummaryStats:
        return _SummaryStats(*(field[indices] for field in self))

    def half_range(self) -> np.ndarray:
        """Return half of each group's range, or 0 if it is empty. Unlike the full range, this never overflows."""
        return np.maximum(self.high / 2 - self.low / 2, 0)

    def merged(self, group_ids: np.ndarray, size: int) -> _SummaryStats:
        """Merge into ``size`` output groups, assigning input group ``n`` to output group ``group_ids[n]``."""
        non_empty = np.flatnonzero(self.rows)
        partials = self.take(non_empty)
        group_ids = group_ids[non_empty]
        counts = np.bincount(group_ids, partials.rows, size)
        low = np.full(size, np.inf)
        high = np.full(size, -np.inf)
        np.minimum.at(low, group_ids, partials.low)
        np.maximum.at(high, group_ids, partials.high)
        half_ranges = np.maximum(
            high / 2 - low / 2, np.finfo(float).smallest_subnormal
        )[group_ids]
        scales = partials.half_range() / half_ranges
        partial_means = (
            partials.low / 2 - low[group_ids] / 2
        ) / half_ranges + partials.mean_above_low * scales
        means = np.bincount(
            group_ids, partials.rows * partial_means, size
        ) / np.maximum(counts, 1)
        squared_devs = (
            partials.squared_deviations * scales**2
            + partials.rows * (partial_means - means[group_ids]) ** 2
        )
        return _SummaryStats(
            counts, low, high, means, np.bincount(group_ids, squared_devs, size)
        )


def rolling_dispersion(rows: DataFrame, window: TtlWindow) -> DataFrame:
    """Add ``live_count``, ``min_amount``, ``max_amount`` and the population ``stddev_amount`` to finite rows."""
    input_profile = profile(rows)
    events = explode_window_events(rows, [window], until_ms=input_profile.last_ms)
    # A stale row's departure may sort before its arrival. Slice boundaries fall before both events, never between them.
    slices = HotKeySlices.plan(
        events.withColumn(EVENT_TYPE_COL, lit(-INITIAL_STATE)),
        window.keys,
        EVENT_ORDER,
        2 * input_profile.row_count,
    )
    sliced_events = slices.assign(events)
    if slices.any_hot:
        spanning_stats = _summarize_spanning_rows(
            events, window, slices, input_profile.last_ms
        )
        # Use empty arrays because Spark's Arrow conversion takes quadratic time on consecutive null arrays.
        sliced_events = sliced_events.withColumn(
            "_summary", array().cast("array<double>")
        )
        sliced_events = sliced_events.unionByName(
            as_initial_state(spanning_stats), allowMissingColumns=True
        )
    kernel = partial(
        _compute_dispersion, columns=rows.columns, skip_own=window.own_row == "never"
    )
    added_fields = (
        "live_count bigint, min_amount double, max_amount double, stddev_amount double"
    )
    return map_slices(sliced_events, slices, kernel, extend_schema(rows, added_fields))


def _summarize_spanning_rows(
    events: DataFrame, window: TtlWindow, slices: HotKeySlices, last_ms: int
) -> DataFrame:
    """Return partial aggregates for each slice, covering the rows that arrive before it and depart after it."""
    arrivals = slices.assign(
        events.filter(is_arrival() & ~window.is_stale()), hot_only=True
    )
    departures = slices.assign(
        as_departure(arrivals.withColumnRenamed(SLICE, "_arrived_in"), window)
    )
    stop_slice = when(window.is_live(last_ms), col(LAST_SLICE) + 1).otherwise(
        col(SLICE)
    )
    spanning_df = departures.withColumn("_stop", stop_slice).filter(
        "_arrived_in + 1 < _stop"
    )
    # Aggregate very large and very small amounts separately, rescaled so that their squares fit in a double.
    scale_sql = "pow(2, CASE WHEN abs(amount) > 1e100 THEN 600 WHEN abs(amount) < 1e-100 THEN -600 ELSE 0 END)"
    spanning_df = spanning_df.selectExpr(
        "*", f"{scale_sql} AS _unit", f"amount / {scale_sql} AS _x"
    )
    range_sql = "if(max(_x) > min(_x), max(_x) - min(_x), 1)"
    moments_sql = f"(avg(_x) - min(_x)) / {range_sql}, var_pop(_x) / pow({range_sql}, 2) * count(*)"
    summary_sql = f"array(count(*), min(amount), max(amount), {moments_sql})"
    return (
        explode_covering_blocks(
            spanning_df, "_arrived_in + 1", "_stop", slices.most_cuts + 1
        )
        .groupBy(*window.keys, *BLOCK_COLUMNS, "_unit")
        .agg(expr(summary_sql).alias("_summary"))
        .select(
            *window.keys,
            "_summary",
            explode(positions_in_block().cast("array<int>")).alias(SLICE),
        )
    )


def _compute_dispersion(
    events: pa.Table, bounds: np.ndarray, columns: Sequence[str], skip_own: bool
) -> pa.Table:
    kind = events[EVENT_TYPE_COL].to_numpy()
    arrival_mask = kind == ARRIVAL
    amounts = events["amount"].to_numpy()
    fields = np.stack(
        [np.ones(len(kind)), amounts, amounts, np.zeros(len(kind)), np.zeros(len(kind))]
    )
    if "_summary" in events.column_names:
        fields[:, kind == INITIAL_STATE] = (
            pc.list_flatten(events["_summary"]).to_numpy().reshape(-1, len(fields)).T
        )

    start, stop = _live_ranges(kind, events["seq"].to_numpy(), bounds, skip_own)
    window_stats = _summarize_by_position(
        _SummaryStats(*fields), start, stop, int(arrival_mask.sum())
    )
    stddev = window_stats.half_range() * np.sqrt(
        4 * window_stats.squared_deviations / np.maximum(window_stats.rows, 1)
    )
    is_empty = window_stats.rows == 0
    return extend_table(
        events,
        columns,
        arrival_mask,
        live_count=pa.array(window_stats.rows.astype(np.int64)),
        min_amount=pa.array(window_stats.low, mask=is_empty),
        max_amount=pa.array(window_stats.high, mask=is_empty),
        stddev_amount=pa.array(stddev, mask=is_empty),
    )


def _live_ranges(
    kind: np.ndarray, seq: np.ndarray, bounds: np.ndarray, skip_own: bool
) -> tuple[np.ndarray, ...]:
    """Return, for each event, the range of arrivals whose windows include its row.

    If a row arrives and departs in the same slice, the departure gets an empty range to avoid double counting.
    """
    arrivals_before = np.concatenate([[0], np.cumsum(kind == ARRIVAL)])
    slice_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    departure_mask = (kind != ARRIVAL) & (kind != INITIAL_STATE)
    start = np.where(
        kind == ARRIVAL,
        arrivals_before[:-1] + skip_own,
        arrivals_before[bounds[slice_ids]],
    )
    stop = np.where(
        departure_mask, arrivals_before[:-1], arrivals_before[bounds[slice_ids + 1]]
    )

    sort_order = np.lexsort((np.abs(kind), seq, slice_ids))
    first, second = sort_order[:-1], sort_order[1:]
    is_pair = (
        (kind[first] == ARRIVAL) & departure_mask[second] & (seq[first] == seq[second])
    )
    is_pair &= slice_ids[first] == slice_ids[second]
    stop[first[is_pair]] = stop[second[is_pair]]
    stop[second[is_pair]] = 0
    return start, stop


def _summarize_by_position(
    stats: _SummaryStats, start: np.ndarray, stop: np.ndarray, size: int
) -> _SummaryStats:
    """For each of ``size`` positions, merge the ``stats`` entries whose range ``[start, stop)`` contains it."""
    levels, active = [], np.flatnonzero(start < stop)
    start, stop = start[active], stop[active]
    while len(active) or not levels:
        # Aggregate odd endpoints at this level. The rest of each range aligns with whole blocks of the next level.
        odd_start = (start & 1).astype(bool)
        odd_stop = (stop & 1).astype(bool)
        endpoint_stats = stats.take(
            np.concatenate([active[odd_start], active[odd_stop]])
        )
        levels.append(
            endpoint_stats.merged(
                np.concatenate([start[odd_start], stop[odd_stop] - 1]), size
            )
        )
        start = (start + 1) >> 1
        stop = stop >> 1
        size = (size + 1) >> 1
        non_empty = start < stop
        active = active[non_empty]
        start = start[non_empty]
        stop = stop[non_empty]

    parent_stats = levels.pop()
    while levels:
        level_stats = levels.pop()
        block_ids = np.arange(len(level_stats.rows))
        combined = _SummaryStats(
            *map(np.concatenate, zip(level_stats, parent_stats.take(block_ids >> 1)))
        )
        parent_stats = combined.merged(np.tile(block_ids, 2), len(block_ids))
    return parent_stats
