"""Rolling counts, sums and averages for every transaction in a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ebbtide.operators.profile import profile
from ebbtide.operators.sweep import SweepLineAggregator, explode_window_events
from ebbtide.storage.scratch import materialize
from ebbtide.window import TtlWindow

_COPIES_PER_TASK = 10_000


def window_totals(
    df: DataFrame,
    *windows: TtlWindow,
    values: Sequence[str] = ("amount",),
    clock: str = "arrival_ms",
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add each window's row count and exact sums to every row, as of that row's arrival.

    Rows are processed in ``(clock, seq)`` order. Each window adds ``<name>_count`` and one ``<name>_<value>``
    sum per double column in ``values``. All windows share one shuffle and one sort.

    Args:
        df: Rows with the windows' keys, a unique ``seq``, and non-null ``ts_ms``, clock and value columns.
        clock: ``"arrival_ms"`` replays the feed in arrival order; ``"ts_ms"`` treats every row as on time.
        outline: A projection of ``df`` without its expensive columns. If provided, the planning scans
            read it instead of ``df``.
    """
    aggregator, totals_df = SweepLineAggregator.over_rows(
        df, windows, values, clock, outline, needs_tallies=False
    )
    return totals_df.drop(*aggregator.names())


def window_mean(window: TtlWindow, value_col: str = "amount") -> Column:
    """Return the mean of ``value_col`` from the output of :func:`window_totals`, or null for an empty window."""
    return expr(f"try_divide(`{window.name}_{value_col}`, `{window.name}_count`)")


def to_averages(totals_df: DataFrame, window: TtlWindow) -> DataFrame:
    """Convert window totals to output rows with ``<name>_sum`` and ``average_value``, dropping empty windows."""
    averages_df = totals_df.filter(f"`{window.name}_count` > 0").withColumn(
        "average_value", window_mean(window)
    )
    return averages_df.withColumnRenamed(f"{window.name}_amount", f"{window.name}_sum")


def rolling_average(
    df: DataFrame, window: TtlWindow, clock: str = "arrival_ms"
) -> DataFrame:
    """Return transactions with a non-empty window, adding ``live_count``, ``live_sum`` and ``average_value``."""
    return to_averages(window_totals(df, window, clock=clock), window)


def rolling_average_with_ties(df: DataFrame, window: TtlWindow) -> DataFrame:
    """Compute the event-time rolling average for a table with non-unique ``seq`` values.

    Rows with the same key, timestamp and ``seq`` are unordered peers, so they are included in each other's
    windows. They are pre-aggregated into one row, which also avoids skew from heavy duplication. The result
    has one row per input row, with those three columns and the aggregates of :func:`rolling_average`.
    """
    group_cols = [*window.keys, "ts_ms", "seq"]
    feed_profile = profile(df, ["amount"], "ts_ms")
    aggregator = SweepLineAggregator([window], feed_profile.tally)
    grouped_df = materialize(
        df.withColumns(feed_profile.tally.parts())
        .groupBy(*group_cols)
        .agg(*feed_profile.tally.sums())
    )
    events_df = explode_window_events(
        grouped_df, [window], "ts_ms", feed_profile.last_ms
    )
    totals_df = aggregator.over_events(
        events_df,
        aggregator.changes(stored=True),
        event_count=2 * feed_profile.row_count,
    )
    tie_count = feed_profile.tally.count()
    averages_df = (
        to_averages(totals_df, window)
        .withColumn("_copies", tie_count)
        .drop(*aggregator.names(), *feed_profile.tally.names())
    )
    if not grouped_df.filter(tie_count > _COPIES_PER_TASK).isEmpty():
        chunks_df = averages_df.selectExpr(
            "*", f"explode(sequence(0, _copies - 1, {_COPIES_PER_TASK})) AS _from"
        )
        averages_df = chunks_df.repartition(*group_cols, "_from")
        averages_df = averages_df.withColumn(
            "_copies", expr(f"least(_copies - _from, {_COPIES_PER_TASK})")
        )
    return averages_df.selectExpr("*", "explode(sequence(1, _copies)) AS _copy").drop(
        "_copies", "_from", "_copy"
    )


def to_user_average(averages_df: DataFrame) -> DataFrame:
    """Select the columns that the jobs publish, ``user_id`` and ``average_value``, without deduplicating."""
    return averages_df.select("user_id", "average_value")
