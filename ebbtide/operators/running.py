"""Per-key running sums, maxima and minima that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.operators.slices import GROUP_HASH, LAST_SLICE, SLICE, HotKeySlices


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` and a SQL template that merges two partial results, either of which may be null."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: str


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum, which is 0 before the first value."""
    return RunningAggregate(value, F.sum, "coalesce({}, 0) + coalesce({}, 0)")


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum, which is null before the first value."""
    return RunningAggregate(value, F.max, "greatest({}, {})")


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum, which is null before the first value."""
    return RunningAggregate(value, F.min, "least({}, {})")


def with_running_aggregates(
    df: DataFrame,
    slices: HotKeySlices,
    columns: Mapping[str, RunningAggregate],
    *,
    inclusive: bool = True,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows of each key, including the current row if ``inclusive``.

    Rows are shuffled and sorted once, by slice. A second scan computes the contribution of a hot key's
    preceding slices, pre-aggregating to one row per slice before its shuffle. If ``df`` is expensive
    to compute, pass a projection without the expensive columns as ``outline`` for that scan.
    When ``outline`` is provided, ``df`` may already have its slices assigned.
    """
    sliced_df = df if SLICE in df.columns else slices.assign(df)
    sorted_df = slices.arrange(sliced_df)
    hash_cols = [GROUP_HASH] if GROUP_HASH in sorted_df.columns else []
    window_spec = Window.partitionBy(*hash_cols, *slices.group).orderBy(*slices.order)
    window_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    slice_aggs = [
        spec.aggregate(spec.value).over(window_spec).alias(f"_within{i}")
        for i, spec in enumerate(columns.values())
    ]
    result_df = sorted_df.select("*", *slice_aggs)
    if slices.any_hot:
        preceding_specs = {
            f"_before{i}": spec for i, spec in enumerate(columns.values())
        }
        scan_df = sliced_df if outline is None else slices.assign(outline)
        result_df = slices.attach(
            result_df, aggregate_preceding_slices(scan_df, slices, preceding_specs)
        )
    merge_exprs = [
        f"{spec.combine.format(f'_within{i}', f'_before{i}' if slices.any_hot else 'NULL')} AS `{name}`"
        for i, (name, spec) in enumerate(columns.items())
    ]
    passthrough_cols = [
        f"`{name}`" for name in df.columns if name not in (*columns, SLICE)
    ]
    return result_df.selectExpr(*passthrough_cols, *merge_exprs)


def aggregate_preceding_slices(
    sliced_df: DataFrame, slices: HotKeySlices, columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Return one row per hot-key slice with aggregates over the key's preceding slices (null for the first slice)."""
    subtotals_df = (
        sliced_df.filter(f"{LAST_SLICE} > 0")
        .groupBy(*slices.group)
        .agg(
            *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
        )
    )
    preceding_window = (
        Window.partitionBy(*slices.keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return subtotals_df.withColumns(
        {
            name: spec.aggregate(name).over(preceding_window)
            for name, spec in columns.items()
        }
    )
