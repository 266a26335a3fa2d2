"""Sweep-line aggregation of TTL windows over arrival and departure events.

A transaction enters its window when it arrives and departs when its TTL expires. With both represented
as events, the window aggregate at any arrival is a running sum. The work per row is constant,
regardless of the window size and of the order in which late and future-dated rows expire.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from ebbtide.functions.instants import MIN_EPOCH_MS, MAX_EPOCH_MS, instant, instant_sql
from ebbtide.functions.tally import ExactAccumulator
from ebbtide.operators.profile import profile
from ebbtide.operators.running import running_sum, with_running_aggregates
from ebbtide.operators.slices import IS_HOT, LAST_SLICE, HotKeySlices
from ebbtide.operators.sparse_sums import compute_sparse_totals
from ebbtide.window import TtlWindow

EVENT_TIME_COL = "_at"
PHASE_COL = "_phase"
EVENT_TYPE_COL = "_event"
EVENT_ORDER = (EVENT_TIME_COL, PHASE_COL, "seq", EVENT_TYPE_COL)

# Sort order within a millisecond: initial state and re-entries, then expiring rows, then arrivals by seq.
_OPENING_PHASE, _DUE_PHASE, _ARRIVAL_PHASE = range(3)

# Values of EVENT_TYPE_COL. A departure from the n-th window is encoded as n or -n.
ARRIVAL = 0
_REENTRY = 999
INITIAL_STATE = 1000


def is_arrival() -> Column:
    return expr(f"{EVENT_TYPE_COL} = {ARRIVAL}")


def as_initial_state(df: DataFrame) -> DataFrame:
    """Mark aggregates of earlier history as initial state, which sorts before all other events for the key."""
    sort_values = (
        instant(MIN_EPOCH_MS),
        lit(_OPENING_PHASE),
        instant(0),
        lit(INITIAL_STATE),
    )
    return df.withColumns(dict(zip(EVENT_ORDER, sort_values)))


def as_reentries(events: DataFrame) -> DataFrame:
    """Convert arrivals to re-entries, which enter their windows first in their millisecond and emit no output."""
    return events.withColumns(
        {
            PHASE_COL: expr(
                f"if({PHASE_COL} = {_ARRIVAL_PHASE}, {_OPENING_PHASE}, {PHASE_COL})"
            ),
            EVENT_TYPE_COL: expr(
                f"if({EVENT_TYPE_COL} = {ARRIVAL}, {_REENTRY}, {EVENT_TYPE_COL})"
            ),
        }
    )


def as_departure(df: DataFrame, window: TtlWindow) -> DataFrame:
    """Convert rows that were live on arrival to departures from ``window``, for a single-window timeline."""
    [code] = _get_expiry_codes([window])
    return df.withColumns(
        {
            EVENT_TIME_COL: expr(window.expiry_sql),
            PHASE_COL: lit(_DUE_PHASE),
            EVENT_TYPE_COL: lit(code),
        }
    )


def explode_window_events(
    df: DataFrame,
    windows: Sequence[TtlWindow],
    clock: str = "arrival_ms",
    until_ms: int | None = None,
) -> DataFrame:
    """Explode each row into an arrival event and one departure event per window, up to ``until_ms``.

    If a row is stale on arrival, its departure sorts next to its arrival, so no other row's window includes it.
    """
    events = df.selectExpr(
        "*", f"explode({_all_events_sql(windows)}) AS {EVENT_TYPE_COL}"
    )
    return _with_event_order(events, windows, clock, until_ms)


def _partition_window_events(
    df: DataFrame,
    windows: Sequence[TtlWindow],
    clock: str,
    until_ms: int | None,
    slices: HotKeySlices,
) -> DataFrame:
    """Like :func:`explode_window_events`, but partitioned by slice. Only hot keys are exploded before the shuffle."""
    if not slices.any_hot:
        return explode_window_events(slices.distribute(df), windows, clock, until_ms)
    event_types_sql = _all_events_sql(windows)
    pre_shuffle_df = slices.mark(df).selectExpr(
        "*",
        f"explode(if({IS_HOT}, {event_types_sql}, array(NULL))) AS {EVENT_TYPE_COL}",
    )
    pre_shuffle_df = slices.assign(
        _with_event_order(pre_shuffle_df, windows, clock, until_ms)
    ).drop(EVENT_TIME_COL, PHASE_COL, IS_HOT, LAST_SLICE)
    exploded_type = expr(
        f"explode(if({EVENT_TYPE_COL} IS NULL, {event_types_sql}, array({EVENT_TYPE_COL})))"
    )
    return _with_event_order(
        slices.distribute(pre_shuffle_df).withColumn(EVENT_TYPE_COL, exploded_type),
        windows,
        clock,
        until_ms,
    )


def _all_events_sql(windows: Sequence[TtlWindow]) -> str:
    return f"array{(ARRIVAL, *_get_expiry_codes(windows))}"


def _with_event_order(
    events: DataFrame, windows: Sequence[TtlWindow], clock: str, until_ms: int | None
) -> DataFrame:
    expiry_cases = [
        f"WHEN {code} THEN {window.expiry_sql}"
        for code, window in zip(_get_expiry_codes(windows), windows)
    ]
    events = events.selectExpr(
        "*",
        f"CASE {EVENT_TYPE_COL} {' '.join(expiry_cases)} ELSE `{clock}` END AS {EVENT_TIME_COL}",
    )
    events = events.filter(
        f"{EVENT_TIME_COL} <= {instant_sql(MAX_EPOCH_MS if until_ms is None else until_ms)}"
    )
    phase = expr(f"if({EVENT_TIME_COL} > `{clock}`, {_DUE_PHASE}, {_ARRIVAL_PHASE})")
    return events.withColumns(
        {
            PHASE_COL: phase,
            EVENT_TIME_COL: expr(f"greatest({EVENT_TIME_COL}, `{clock}`)"),
        }
    )


def _get_expiry_codes(windows: Sequence[TtlWindow]) -> list[int]:
    # The sign sorts a stale row's departure before or after its arrival, which determines if its own window includes it.
    return [
        -n if window.own_row == "if_live" else n
        for n, window in enumerate(windows, start=1)
    ]


@dataclass(frozen=True)
class SweepLineAggregator:
    """Maintains one running accumulator per window over the events from :func:`explode_window_events`."""

    windows: Sequence[TtlWindow]
    tally: ExactAccumulator

    def __post_init__(self) -> None:
        if (
            len({(window.keys, window.own_row == "never") for window in self.windows})
            != 1
        ):
            raise ValueError(
                "windows computed together need the same keys, and own_row='never' on all or none"
            )
        if len({window.name for window in self.windows}) != len(self.windows):
            raise ValueError("windows computed together need different names")

    @property
    def keys(self) -> tuple[str, ...]:
        return self.windows[0].keys

    @staticmethod
    def prefix(window: TtlWindow) -> str:
        """Return the prefix of a window's accumulator columns."""
        return f"_{window.name}_"

    def names(self) -> list[str]:
        """Return the accumulator column names for all windows."""
        return [
            name
            for window in self.windows
            for name in self.tally.names(self.prefix(window))
        ]

    def changes(self, stored: bool = False) -> dict[str, Column]:
        """Return the per-event delta of each accumulator column. See :meth:`ExactAccumulator.parts` for ``stored``."""
        deltas = {}
        for window, sign in zip(self.windows, self._signs().values()):
            deltas.update(self.tally.parts(self.prefix(window), sign, stored))
        return deltas

    @classmethod
    def over_rows(
        cls,
        df: DataFrame,
        windows: Sequence[TtlWindow],
        value_cols: Sequence[str],
        clock: str = "arrival_ms",
        outline: DataFrame | None = None,
        needs_tallies: bool = True,
    ) -> tuple[SweepLineAggregator, DataFrame]:
        """Aggregate ``value_cols`` over each window, and return the aggregator and the result.

        The result is ``df`` with each window's accumulator columns, ``<name>_count`` and ``<name>_<value>``.
        If ``needs_tallies`` is false, a wide accumulator is summed sparsely and its columns are omitted.
        """
        planning_df = df if outline is None else outline
        with ThreadPoolExecutor(1) as pool:
            get_profile = pool.submit(
                inheritable_thread_target(df.sparkSession)(profile),
                planning_df,
                value_cols,
                clock,
            ).result
            all_events = explode_window_events(planning_df, windows, clock)
            slices = HotKeySlices.plan_beside(
                all_events,
                windows[0].keys,
                EVENT_ORDER,
                lambda: get_profile().row_count * (1 + len(windows)),
            )
        aggregator = cls(windows, get_profile().tally)
        timeline_args = (windows, clock, get_profile().last_ms)
        planning_events = all_events.filter(
            f"{EVENT_TIME_COL} <= {instant_sql(get_profile().last_ms or 0)}"
        )
        if aggregator.tally.is_wide and not needs_tallies:
            events = explode_window_events(df, *timeline_args)
            inclusive = windows[0].own_row != "never"
            totals = compute_sparse_totals(
                events,
                slices,
                aggregator.tally,
                aggregator._signs(),
                f"{EVENT_TYPE_COL} = {ARRIVAL}",
                inclusive,
            )
            return aggregator, totals.drop(EVENT_TIME_COL, PHASE_COL, EVENT_TYPE_COL)
        if aggregator.keys:
            events = _partition_window_events(df, *timeline_args, slices)
            second_scan_df = planning_events
        elif outline is None:
            events, second_scan_df = planning_events, None
        else:
            events = explode_window_events(df, *timeline_args)
            second_scan_df = planning_events
        return aggregator, aggregator._totals_at_arrivals(
            events, slices, aggregator.changes(), second_scan_df
        )

    def over_events(
        self,
        events: DataFrame,
        deltas: dict[str, Column],
        event_count: int | None = None,
    ) -> DataFrame:
        """Compute the window aggregates at each arrival from caller-supplied ``events`` and their ``deltas``."""
        slices = HotKeySlices.plan(events, self.keys, EVENT_ORDER, event_count)
        return self._totals_at_arrivals(events, slices, deltas)

    def _signs(self) -> dict[str, str]:
        return {
            window.name: f"if({EVENT_TYPE_COL} IN ({ARRIVAL}, {_REENTRY}), 1L, if({EVENT_TYPE_COL} = {code}, -1L, 0L))"
            for code, window in zip(_get_expiry_codes(self.windows), self.windows)
        }

    def _totals_at_arrivals(
        self,
        events: DataFrame,
        slices: HotKeySlices,
        deltas: dict[str, Column],
        outline: DataFrame | None = None,
    ) -> DataFrame:
        running_sums = {name: running_sum(delta) for name, delta in deltas.items()}
        aggregated_df = with_running_aggregates(
            events,
            slices,
            running_sums,
            inclusive=self.windows[0].own_row != "never",
            outline=outline,
        )
        totals = {}
        for window in self.windows:
            totals[f"{window.name}_count"] = self.tally.count(self.prefix(window))
            for value_col in self.tally.places:
                totals[f"{window.name}_{value_col}"] = self.tally.total(
                    value_col, self.prefix(window)
                )
        return (
            aggregated_df.filter(is_arrival())
            .withColumns(totals)
            .drop(EVENT_TIME_COL, PHASE_COL, EVENT_TYPE_COL)
        )
