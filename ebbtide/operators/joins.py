"""Join helpers for skewed data, where a few hot keys account for most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ebbtide.operators.slices import IS_HOT, HotKeySlices

# Maximum batch size, in rows, for which the join keys are broadcast.
MAX_BROADCAST_KEYS = 500_000


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Inner-join ``df`` with a materialized lookup table that has at most one row per key.

    Hot keys use a broadcast join, so their rows are never shuffled. This is safe because the number of
    hot keys is bounded. The remaining rows use a regular join.
    """
    slices = HotKeySlices.plan(df, keys, keys, row_count)
    slices = slices.coarse or slices
    if not slices.any_hot:
        return df.join(lookup_df, list(keys))
    flagged_df = slices.mark(df)
    hot_lookup_df = slices.mark(lookup_df).filter(IS_HOT).drop(IS_HOT)
    non_hot_df = (
        flagged_df.filter(f"NOT {IS_HOT}").drop(IS_HOT).join(lookup_df, list(keys))
    )
    return non_hot_df.unionByName(df.join(broadcast(hot_lookup_df), list(keys)))


def semi_join_history(
    history_df: DataFrame,
    batch_df: DataFrame,
    key: str | list[str],
    batch_rows: int | None = None,
) -> DataFrame:
    """Return the rows of a large ``history_df`` whose ``key`` occurs in ``batch_df``.

    Counts the batch unless ``batch_rows`` gives an upper bound. A small batch's keys are broadcast, so the history
    is only scanned; otherwise both sides are shuffled.
    """
    keys_df = batch_df.select(key).distinct()
    can_broadcast = (
        batch_df.count() if batch_rows is None else batch_rows
    ) <= MAX_BROADCAST_KEYS
    return history_df.join(
        broadcast(keys_df) if can_broadcast else keys_df, key, "left_semi"
    )
