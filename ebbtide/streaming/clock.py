"""Clock tracking and input order validation for streaming jobs.

By default the clock is the latest ``arrival_ms`` accepted so far, so a replay gives the same results
as the original run. :func:`on_wall_clock` makes a stream use processing time instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, current_timestamp, expr, lit, unix_millis

from ebbtide.functions.instants import MIN_EPOCH_MS, instant_sql
from ebbtide.operators.profile import FeedProfile, profile
from ebbtide.storage.versions import PendingVersion, Version

IS_HEARTBEAT_COL = "_is_heartbeat"
# In wall-clock mode, holds a row's original ``arrival_ms``. Used to order rows within a micro-batch.
RECEIVED_MS_COL = "received_ms"


class OutOfOrderError(RuntimeError):
    """Raised when a batch contains a row that belongs in an earlier batch."""

    def __init__(self, position: object, high_water_mark: object) -> None:
        super().__init__(
            f"the input is out of order: a row at {position} follows a batch that reached {high_water_mark}, so results would "
            "depend on the batching. Deliver files in arrival order, read them in one batch, or have such rows "
            "clamped and recorded (clamp_arrivals, --clamp-arrivals)"
        )


def get_clock_ms(state: PendingVersion | Version) -> int:
    """Return the clock of a committed or pending state version."""
    return state.facts.get("clock_ms", MIN_EPOCH_MS)


def move_clock(state: PendingVersion, to_ms: int | None) -> None:
    """Advance the clock to ``to_ms``. The clock never moves backwards."""
    if to_ms is not None:
        state.facts["clock_ms"] = max(get_clock_ms(state), to_ms)


def is_out_of_order(version: Version) -> Column:
    """Return a predicate that is true for rows that precede the high-water mark of ``version``."""
    arrival_ms, seq = map(instant_sql, _get_high_water_mark(version))
    return expr(
        f"arrival_ms < {arrival_ms} OR arrival_ms = {arrival_ms} AND seq < {seq}"
    )


def register_batch(
    state: PendingVersion, df: DataFrame, value_cols: Sequence[str] = ()
) -> FeedProfile:
    """Profile a batch and advance the clock to its latest arrival time.

    The update fails with :class:`OutOfOrderError` if a row precedes the high-water mark, unless it was clamped.
    """

    def check_order() -> None:
        position = array("arrival_ms", "seq")
        high_water_mark = _get_high_water_mark(state.saved)
        min_position, max_position = df.agg(F.min(position), F.max(position)).first()
        if (
            min_position
            and min_position < high_water_mark
            and not state.facts.get("clamped")
        ):
            raise OutOfOrderError(
                f"(arrival_ms, seq) = {tuple(min_position)}", tuple(high_water_mark)
            )
        state.facts["last_row"] = max(max_position or high_water_mark, high_water_mark)

    state.submit(check_order)
    batch_profile = profile(df, value_cols)
    move_clock(state, batch_profile.last_ms)
    return batch_profile


def on_wall_clock(stream_df: DataFrame) -> DataFrame:
    """Set ``arrival_ms`` to the micro-batch start time, and add heartbeats so the clock advances without input.

    Spark records each batch's start time in the checkpoint, so a retried batch sees the same clock.
    """
    heartbeats_df = (
        stream_df.sparkSession.readStream.format("rate")
        .options(rowsPerSecond=1, numPartitions=1)
        .load()
    )
    merged_df = stream_df.unionByName(
        heartbeats_df.select(lit(True).alias(IS_HEARTBEAT_COL)),
        allowMissingColumns=True,
    )
    return merged_df.withColumns(
        {
            RECEIVED_MS_COL: col("arrival_ms"),
            "arrival_ms": unix_millis(current_timestamp()),
        }
    )


def _get_high_water_mark(version: Version) -> list[int]:
    return max(version.facts.get("last_row", []), [get_clock_ms(version), MIN_EPOCH_MS])
