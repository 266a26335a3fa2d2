"""Incremental rolling-window state across micro-batches.

The state consists of two tables. ``totals`` sums to an exact aggregate for each key with live rows. ``held`` is a log
of the rows themselves, sorted by event time, from which a batch reads only the rows that expire during it. A small
batch therefore shuffles only its own rows, the expiring rows and the aggregates for their keys, not idle keys
or the week of history that its windows cover. Both tables are compacted once per TTL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from ebbtide.functions.instants import MIN_EPOCH_MS, instant, instant_sql
from ebbtide.operators.joins import semi_join_history
from ebbtide.operators.profile import FeedProfile, profile
from ebbtide.operators.rolling import to_averages
from ebbtide.operators.sweep import (
    EVENT_TIME_COL,
    SweepLineAggregator,
    as_initial_state,
    as_reentries,
    explode_window_events,
)
from ebbtide.storage.versions import PendingVersion, Version
from ebbtide.streaming.clock import register_batch, get_clock_ms
from ebbtide.window import TtlWindow

# A batch this many times smaller than the log touches few keys, so only the deltas to their totals are written.
_SMALL_BATCH_RATIO = 32

# Above this size, the log's row count is too loose a bound on the rows a small batch touches, so they are counted.
_SHORT_LOG_ROWS = 2_000_000


@dataclass
class _StateWatermarks:
    """Watermarks and metadata for the state tables.

    Attributes:
        swept_ms: The totals include all arrivals and expiries up to this timestamp.
        oldest_live_ms: Rows with an earlier event time have expired, though they may still be in the log.
        lifetimes: The lifetime of each window in the totals, by name; empty if there are no totals yet.
        places: The accumulator layout. It narrows again when compaction removes expired rows from the log.
        rewritten_ms: When the log was last compacted to remove expired rows.
        logged_rows: An upper bound on the log's row count.
    """

    swept_ms: int = MIN_EPOCH_MS
    oldest_live_ms: int = MIN_EPOCH_MS
    lifetimes: dict[str, int] = field(default_factory=dict)
    places: dict[str, Sequence[int]] = field(default_factory=dict)
    rewritten_ms: int = MIN_EPOCH_MS
    logged_rows: int = 0

    @classmethod
    def of(cls, saved_state: Version) -> _StateWatermarks:
        return cls(**saved_state.facts.get("windows", {}))


@dataclass(frozen=True)
class WindowBatchResult:
    """The result of one batch: its rows with their window ``totals``, and the rows that ``expired`` during it.

    ``most_events`` is an upper bound on their combined row count, or None if unknown.
    """

    totals: DataFrame
    expired: DataFrame
    row_count: int
    most_events: int | None
    sweep: SweepLineAggregator

    def averages(self) -> DataFrame:
        """Return the first window's averages, with the same schema as ``rolling_average``."""
        return to_averages(self.totals.drop(*self.sweep.names()), self.sweep.windows[0])


class WindowState:
    """Computes :func:`~ebbtide.operators.rolling.window_totals` incrementally, with identical results.

    The TTLs may differ from those of the saved state. Rows that were still live continue under the new
    TTLs, and expired rows are not restored. ``carried`` lists passthrough columns stored with each row.
    """

    def __init__(
        self,
        *windows: TtlWindow,
        values: Sequence[str] = ("amount",),
        clock: str = "arrival_ms",
        carried: Sequence[str] = (),
    ) -> None:
        self.windows = windows
        self.values = values
        self.clock = clock
        self._longest = max(windows, key=lambda window: window.lifetime_ms)
        self._lifetimes = {window.name: window.lifetime_ms for window in windows}
        self._held_columns = [*self._longest.keys, "seq", "ts_ms", *values, *carried]

    def seed(self, state: PendingVersion, initial_df: DataFrame) -> None:
        """Bootstrap the windows with ``initial_df``. No results are emitted for these rows."""
        initial_df = state.cache(initial_df.select(*self._held_columns))
        stats = profile(initial_df, self.values, "ts_ms")
        state.facts["windows"] = asdict(
            _StateWatermarks(
                places=dict(stats.tally.places), logged_rows=stats.row_count
            )
        )
        state.replace("held", initial_df.sortWithinPartitions("ts_ms"))

    def held(self, saved_state: Version) -> DataFrame | None:
        """Return the live rows in ``saved_state``, or None before the first batch."""
        log_df = saved_state.read("held")
        return (
            None
            if log_df is None
            else log_df.filter(
                f"ts_ms >= {instant_sql(_StateWatermarks.of(saved_state).oldest_live_ms)}"
            )
        )

    def has_expiries(self, saved_state: Version, now_ms: int) -> bool:
        """Return whether any live row in ``saved_state`` expires by ``now_ms``."""
        held_df = self.held(saved_state)
        return (
            held_df is not None
            and not held_df.filter(self._longest.is_expired(now_ms)).isEmpty()
        )

    def advance(self, state: PendingVersion, rows: DataFrame) -> WindowBatchResult:
        """Register a batch and advance the windows to the job's clock."""
        stats = register_batch(state, rows, self.values)
        return self.advance_to(state, rows, stats, get_clock_ms(state))

    def advance_to(
        self, state: PendingVersion, rows: DataFrame, stats: FeedProfile, now_ms: int
    ) -> WindowBatchResult:
        """Advance the windows to ``now_ms``, given the rows since the last batch and a profile that covers them."""
        before = _StateWatermarks.of(state.saved)
        held_df = self.held(state.saved)
        sweep = SweepLineAggregator(self.windows, stats.tally.widened(before.places))
        events_df = explode_window_events(rows, self.windows, self.clock, now_ms)
        deltas = sweep.changes()
        new_df = combined_df = rows.select(*self._held_columns)
        if held_df is not None:
            combined_df = new_df.unionByName(held_df)
            events_df = events_df.unionByName(
                self._held_events(held_df, before, now_ms), allowMissingColumns=True
            )
        lifetimes_match = before.lifetimes == self._lifetimes
        needs_compaction = (
            not lifetimes_match
            or now_ms - before.rewritten_ms >= self._longest.lifetime_ms
        )

        def sum_by_key(
            df: DataFrame, exprs: dict[str, Column] | None = None
        ) -> DataFrame:
            sums = (
                F.sum(exprs[name] if exprs else name).alias(name)
                for name in sweep.names()
            )
            return df.groupBy(*sweep.keys).agg(*sums)

        is_small_batch = stats.row_count * _SMALL_BATCH_RATIO < before.logged_rows
        if sweep.keys and not needs_compaction and is_small_batch:
            state.append("totals", sum_by_key(events_df, deltas), sum_by_key)
            affected_totals_df = state.cache(
                semi_join_history(
                    state.saved.read("totals"), events_df, list(sweep.keys)
                )
            )
            events_df, deltas = _with_initial_totals(
                events_df, deltas, affected_totals_df
            )
        else:
            if lifetimes_match:
                events_df, deltas = _with_initial_totals(
                    events_df, deltas, state.saved.read("totals")
                )
            state.replace(
                "totals",
                sum_by_key(events_df, deltas).filter(
                    f"`{sweep.prefix(self._longest)}count` > 0"
                ),
            )
        after = _StateWatermarks(
            swept_ms=now_ms,
            oldest_live_ms=now_ms - self._longest.lifetime_ms + 1,
            lifetimes=self._lifetimes,
            places=dict(sweep.tally.places),
            rewritten_ms=now_ms,
            logged_rows=before.logged_rows + stats.row_count,
        )

        def get_sorted_live_rows(df: DataFrame) -> DataFrame:
            return df.filter(self._longest.is_live(now_ms)).sortWithinPartitions(
                "ts_ms"
            )

        if needs_compaction:
            state.replace("held", get_sorted_live_rows(combined_df))
            if sweep.tally.is_wide:
                after.places = dict(
                    profile(
                        get_sorted_live_rows(combined_df), self.values, "ts_ms"
                    ).tally.places
                )
        else:
            after.rewritten_ms = before.rewritten_ms
            state.append("held", get_sorted_live_rows(new_df), get_sorted_live_rows)
        state.facts["windows"] = asdict(after)

        needs_count = is_small_batch and before.logged_rows > _SHORT_LOG_ROWS
        max_events = (
            None if needs_count else after.logged_rows * (1 + len(self.windows))
        )
        totals_df = sweep.over_events(events_df, deltas, max_events).drop(
            "_opening", "_held_at"
        )
        return WindowBatchResult(
            totals_df,
            combined_df.filter(self._longest.is_expired(now_ms)),
            stats.row_count,
            max_events,
            sweep,
        )

    def _held_events(
        self, held_df: DataFrame, before: _StateWatermarks, now_ms: int
    ) -> DataFrame:
        """Return expiry events for held rows up to ``now_ms``, plus re-entry events if no saved totals cover them."""
        held_df = held_df.withColumn("_held_at", instant(before.swept_ms))
        if before.lifetimes != self._lifetimes:
            return as_reentries(
                explode_window_events(held_df, self.windows, "_held_at", now_ms)
            )
        is_due = reduce(
            or_,
            (
                window.is_live(before.swept_ms) & window.is_expired(now_ms)
                for window in self.windows
            ),
        )
        return explode_window_events(
            held_df.filter(is_due), self.windows, "_held_at", now_ms
        ).filter(f"{EVENT_TIME_COL} > _held_at")


def _with_initial_totals(
    events_df: DataFrame, deltas: dict[str, Column], totals: DataFrame
) -> tuple[DataFrame, dict[str, Column]]:
    """Add each key's saved totals as its first event, packed into one struct column to keep other events narrow."""
    total_cols = [name for name in totals.columns if name in deltas]
    packed_df = totals.selectExpr(
        "*", f"struct({', '.join(f'`{name}`' for name in total_cols)}) AS _opening"
    ).drop(*total_cols)
    overrides = {
        name: coalesce(expr(f"_opening.`{name}`"), deltas[name]) for name in total_cols
    }
    return events_df.unionByName(
        as_initial_state(packed_df), allowMissingColumns=True
    ), {**deltas, **overrides}
