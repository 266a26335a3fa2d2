"""Exact running sums for sparse accumulators, which have many digit positions but use only a few per row.

A few extremely large or small amounts can add dozens of positions. With window functions, every row would incur the
cost of all of them. Here each batch of events processes only the positions it uses, with bit-identical results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, posexplode

from ebbtide.functions.tally import ExactAccumulator
from ebbtide.operators.arrow import extend_schema, extend_table, map_slices
from ebbtide.operators.running import aggregate_preceding_slices, running_sum
from ebbtide.operators.slices import LAST_SLICE, HotKeySlices


def compute_sparse_totals(
    events: DataFrame,
    slices: HotKeySlices,
    tally: ExactAccumulator,
    sign_exprs: Mapping[str, str],
    emit_condition: str,
    inclusive: bool,
) -> DataFrame:
    """Return the events matching ``emit_condition``, with per-key running ``<name>_count`` and ``<name>_<value>``.

    ``sign_exprs`` maps each name to SQL that determines whether an event is added (1), subtracted (-1) or ignored (0).
    """
    sign_columns = {
        f"_sign{i}": expr(f"tinyint({sign_sql})")
        for i, sign_sql in enumerate(sign_exprs.values())
    }
    signed_df = events.withColumns({"_emits": expr(emit_condition), **sign_columns})
    sliced_df = slices.assign(signed_df)
    if slices.any_hot:
        sliced_df = sliced_df.unionByName(
            _build_initial_totals(signed_df, list(sign_columns), slices, tally),
            allowMissingColumns=True,
        )
    metric_types = {"count": "bigint", **dict.fromkeys(tally.places, "double")}
    totals_ddl = ", ".join(
        f"`{name}_{metric}` {data_type}"
        for name in sign_exprs
        for metric, data_type in metric_types.items()
    )
    kernel = partial(
        _compute_running_totals,
        columns=events.columns,
        tally=tally,
        names=list(sign_exprs),
        inclusive=inclusive,
    )
    return map_slices(sliced_df, slices, kernel, extend_schema(events, totals_ddl))


def _build_initial_totals(
    signed_df: DataFrame,
    sign_columns: Sequence[str],
    slices: HotKeySlices,
    tally: ExactAccumulator,
) -> DataFrame:
    """Return the non-zero totals of preceding slices, one row per hot-key slice, sum and accumulator column.

    These rows sort first within their slice.
    """
    hot_df = slices.assign(signed_df, hot_only=True).withColumns(tally.parts())
    subtotals_df = hot_df.groupBy(*slices.group, LAST_SLICE, *sign_columns).agg(
        *tally.sums()
    )
    per_sum_df = subtotals_df.select(
        "*", posexplode(array(*sign_columns)).alias("_sum", "_sign")
    )
    per_column_df = per_sum_df.select(
        "*", posexplode(array(*tally.names())).alias("_column", "_part")
    )
    per_column_slices = replace(slices, keys=(*slices.keys, "_sum", "_column"))
    initial_totals_df = aggregate_preceding_slices(
        per_column_df,
        per_column_slices,
        {"_opening": running_sum(expr("_sign * _part"))},
    )
    return initial_totals_df.filter("_opening != 0")


def _compute_running_totals(
    events: pa.Table,
    bounds: np.ndarray,
    columns: Sequence[str],
    tally: ExactAccumulator,
    names: Sequence[str],
    inclusive: bool,
) -> pa.Table:
    emit_mask = events["_emits"].fill_null(False).to_numpy()
    initial_mask = events["_emits"].is_null().to_numpy()
    signs = np.stack(
        [events[f"_sign{i}"].fill_null(0).to_numpy() for i in range(len(names))]
    )
    starts = np.repeat(bounds[:-1], np.diff(bounds))[emit_mask]
    stops = np.flatnonzero(emit_mask) + inclusive
    initial_state = np.zeros((4, 0), np.int64)
    if initial_mask.any():
        fields = (
            events[name].filter(initial_mask).to_numpy()
            for name in ("_column", "_sum", "_opening")
        )
        initial_state = np.stack([*fields, np.flatnonzero(initial_mask)])

    def compute_running_sums(column: str, parts: np.ndarray) -> np.ndarray | int:
        _, sum_indices, initial_totals, row_indices = initial_state[
            :, initial_state[0] == tally.names().index(column)
        ]
        if not (parts.any() or initial_totals.any()):
            return 0
        prefix_sums = np.zeros((len(names), len(parts) + 1), np.int64)
        prefix_sums[:, 1:] = signs * parts
        prefix_sums[sum_indices, row_indices + 1] = initial_totals
        np.cumsum(prefix_sums, axis=1, out=prefix_sums)
        return prefix_sums.take(stops, axis=1) - prefix_sums.take(starts, axis=1)

    zeros = np.zeros((len(names), len(stops)), np.int64)
    metrics = {"count": zeros + compute_running_sums(tally.names()[0], ~initial_mask)}
    for value_col in tally.places:
        metrics[value_col] = zeros + tally.total_of_arrays(
            value_col, events[value_col].fill_null(0).to_numpy(), compute_running_sums
        )
    total_columns = {
        f"{name}_{metric}": totals[i]
        for i, name in enumerate(names)
        for metric, totals in metrics.items()
    }
    return extend_table(events, columns, emit_mask, **total_columns)
