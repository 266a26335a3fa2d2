"""Epoch-millisecond arithmetic that is safe for any 64-bit timestamp and any session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    expr,
    least,
    lit,
    try_subtract,
    unix_date,
    unix_millis,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

MIN_EPOCH_MS = -(2**63)
MAX_EPOCH_MS = 2**63 - 1


def instant_sql(ms: int) -> str:
    """Return ``ms`` as a SQL bigint literal, clamped to the 64-bit range."""
    return f"{min(max(ms, MIN_EPOCH_MS), MAX_EPOCH_MS):d}L"


def instant(ms: int) -> Column:
    """Return ``ms`` as a bigint literal column, clamped to the 64-bit range."""
    return expr(instant_sql(ms))


def floor_div(ms: Column, step_ms: int) -> Column:
    """Divide ``ms`` by ``step_ms``, rounding toward negative infinity."""
    return call_function("div", ms, lit(step_ms)) - (ms % step_ms < 0).cast("long")


def ceil_div(ms: Column, step_ms: int) -> Column:
    """Divide ``ms`` by ``step_ms``, rounding toward positive infinity."""
    return call_function("div", ms, lit(step_ms)) + (ms % step_ms > 0).cast("long")


def saturating_add_ms(ms: Column, duration_ms: int) -> Column:
    """Return ``ms + duration_ms``, capped at ``MAX_EPOCH_MS``."""
    return least(ms, instant(MAX_EPOCH_MS - duration_ms)) + duration_ms


def saturating_elapsed_ms(start_ms: Column, end_ms: Column) -> Column:
    """Return ``end_ms - start_ms``, clamped to the 64-bit range."""
    bound = when(end_ms > start_ms, MAX_EPOCH_MS).when(end_ms < start_ms, MIN_EPOCH_MS)
    return coalesce(try_subtract(end_ms, start_ms), bound)


def arrival_delay_ms() -> Column:
    """Return the delay between a transaction's event time and its arrival; negative for a future-dated event."""
    return saturating_elapsed_ms(col("ts_ms"), col("arrival_ms"))


def arrival_day() -> Column:
    """Return the UTC date on which a transaction arrived."""
    return date_from_unix_date(floor_div(col("arrival_ms"), DAY_MS).cast("int")).alias(
        "arrival_day"
    )


def to_epoch_ms(time_col: Column, data_type: DataType) -> Column:
    """Convert a timestamp, date or integer to epoch milliseconds, rounding down. Timezone-naive values are UTC."""
    if isinstance(data_type, TimestampType):
        return unix_millis(time_col)
    if isinstance(data_type, TimestampNTZType):
        # Avoid cast and timestampdiff, which depend on the session time zone and its daylight-saving gaps.
        since_epoch = time_col - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        return floor_div(
            call_function("div", since_epoch, expr("INTERVAL 1 MICROSECOND")), 1000
        )
    if isinstance(data_type, DateType):
        return unix_date(time_col).cast("long") * DAY_MS
    if isinstance(data_type, IntegralType):
        return time_col.cast("long")
    raise TypeError(f"cannot read {data_type.simpleString()} as an instant")
