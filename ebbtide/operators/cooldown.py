"""Throttle alerts per key, suppressing them for a cooldown period after each emitted alert.

Whether a row is emitted depends on the last emitted row, so a dependency chain spans a hot key's entire history.
To parallelize it, each slice computes its *transitions*: for every row that could be emitted first, the row that
would then be emitted last. The transitions form a much shorter chain of the same kind, which is sliced and resolved
recursively. This gives each slice its actual first row, after which the slices can be processed independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ebbtide.functions.instants import MAX_EPOCH_MS
from ebbtide.operators.arrow import map_slices
from ebbtide.operators.slices import LAST_SLICE, SLICE, HotKeySlices
from ebbtide.storage.scratch import materialize

# Number of slices whose transitions one task resolves. A slice has at most one transition per millisecond of cooldown.
SLICES_PER_CHAIN = 128


def apply_cooldown(
    rows: DataFrame, keys: Sequence[str], pause_ms: int, row_count: int | None = None
) -> DataFrame:
    """Keep each key's first row, then each row that arrives at least ``pause_ms`` after the last row kept."""
    if pause_ms <= 0:
        return rows
    slices = HotKeySlices.plan(rows, keys, ("arrival_ms", "seq"), row_count)
    steps = slices.assign(rows).selectExpr(
        "*", "arrival_ms AS _first_ms", "arrival_ms AS _last_ms"
    )
    return _select_chain_steps(steps, slices, slices.most_cuts, pause_ms).select(
        *rows.columns
    )


def _select_chain_steps(
    steps: DataFrame, slices: HotKeySlices, last_slice: int, pause_ms: int
) -> DataFrame:
    """Greedily select each step whose ``_first_ms`` is at least ``pause_ms`` after the last selected ``_last_ms``."""
    if last_slice:
        hot_df = steps.filter(f"{LAST_SLICE} > 0").select(
            *slices.group, LAST_SLICE, *slices.order, "_first_ms", "_last_ms"
        )
        transitions_df = map_slices(
            hot_df,
            slices,
            partial(_compute_slice_transitions, pause_ms=pause_ms),
            hot_df.schema,
        )
        transitions_df = transitions_df.withColumns(
            {"_part": col(SLICE), SLICE: expr(f"int({SLICE} div {SLICES_PER_CHAIN})")}
        )
        if last_slice >= SLICES_PER_CHAIN:
            transitions_df = materialize(transitions_df)
        selected_df = _select_chain_steps(
            transitions_df,
            replace(slices, order=("_part",)),
            last_slice // SLICES_PER_CHAIN,
            pause_ms,
        )
        entries_df = selected_df.selectExpr(
            *slices.keys, f"_part AS {SLICE}", "_first_ms AS _entry_ms"
        )
        steps = (
            slices.attach(steps, entries_df)
            .filter(f"{LAST_SLICE} = 0 OR _first_ms >= _entry_ms")
            .drop("_entry_ms")
        )
    return map_slices(
        steps, slices, partial(_follow_chain, pause_ms=pause_ms), steps.schema
    )


def _follow_chain(steps: pa.Table, bounds: np.ndarray, pause_ms: int) -> pa.Table:
    """Return the steps reachable from the first step of each slice, using pointer jumping."""
    steps = _sort_by_time(steps, bounds)
    successors = _find_next_steps(steps, bounds, "_last_ms", pause_ms)
    is_selected = np.zeros(len(successors), bool)
    is_selected[bounds[:-1]] = True
    for _ in range(int(np.diff(bounds).max()).bit_length()):
        is_selected[successors[is_selected]] = True
        successors = successors[successors]
    return steps.filter(is_selected)


def _compute_slice_transitions(
    steps: pa.Table, bounds: np.ndarray, pause_ms: int
) -> pa.Table:
    """Return one step per possible entry time of each slice, with ``_last_ms`` set to the resulting exit time."""
    steps = _sort_by_time(steps, bounds)
    successors = _find_next_steps(steps, bounds, "_last_ms", pause_ms)
    for _ in range(int(np.diff(bounds).max()).bit_length()):
        successors = successors[successors]
    starts = bounds[:-1]
    sizes = np.diff(bounds)
    first_ms = steps["_first_ms"].to_numpy()
    after_cooldown_idx = _find_next_steps(steps, bounds, "_first_ms", pause_ms)[starts]
    last_entry_idx = np.where(
        after_cooldown_idx > starts, after_cooldown_idx, bounds[1:]
    )
    is_entry = (np.arange(len(first_ms)) <= np.repeat(last_entry_idx, sizes)) & (
        first_ms != np.roll(first_ms, 1)
    )
    is_entry[starts] = True
    return steps.set_column(
        steps.num_columns - 1, "_last_ms", steps["_last_ms"].take(successors)
    ).filter(is_entry)


def _sort_by_time(steps: pa.Table, bounds: np.ndarray) -> pa.Table:
    return steps.take(
        np.lexsort(
            (steps["_first_ms"].to_numpy(), np.repeat(bounds[1:], np.diff(bounds)))
        )
    )


def _find_next_steps(
    steps: pa.Table, bounds: np.ndarray, time_col: str, pause_ms: int
) -> np.ndarray:
    """For each step, return the first index in its slice starting at or after ``time_col + pause_ms``, else its own."""
    timestamps, ranks = np.unique(steps["_first_ms"].to_numpy(), return_inverse=True)
    slice_ends = np.repeat(bounds[1:], np.diff(bounds))
    base_ms = steps[time_col].to_numpy()
    target_ranks = np.where(
        base_ms > MAX_EPOCH_MS - pause_ms,
        len(timestamps),
        np.searchsorted(timestamps, base_ms + pause_ms),
    )
    next_idx = np.searchsorted(
        slice_ends * len(timestamps) + ranks,
        slice_ends * len(timestamps) + target_ranks,
    )
    return np.where(next_idx < slice_ends, next_idx, np.arange(len(next_idx)))
