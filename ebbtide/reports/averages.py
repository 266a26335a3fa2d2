"""Tables and reports derived from rolling averages. All functions expect rows with finite amounts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    expr,
    least,
    max_by,
    min_by,
    row_number,
    struct,
    try_add,
    try_divide,
)

from ebbtide.functions.instants import (
    DAY_MS,
    arrival_day,
    floor_div,
    instant,
    saturating_add_ms,
)
from ebbtide.operators.profile import profile
from ebbtide.operators.rolling import rolling_average, window_mean, window_totals
from ebbtide.operators.spikes import with_cents
from ebbtide.window import TtlWindow


def compute_ttl_features(df: DataFrame, ttls: Mapping[str, int]) -> DataFrame:
    """Compute ``count_<label>`` and ``avg_<label>`` for each labelled TTL, as of each transaction's arrival."""
    windows = {
        label: TtlWindow(ttl_ms, name=f"last_{label}") for label, ttl_ms in ttls.items()
    }
    count_cols = [
        col(f"{window.name}_count").alias(f"count_{label}")
        for label, window in windows.items()
    ]
    avg_cols = [
        window_mean(window).alias(f"avg_{label}") for label, window in windows.items()
    ]
    return window_totals(df, *windows.values()).select(
        "seq", "user_id", *count_cols, *avg_cols
    )


def compute_user_and_global_averages(df: DataFrame, ttl_ms: int) -> DataFrame:
    """Compute ``user_average``, ``global_average`` and their ``ratio`` (null if undefined) at every arrival."""
    user_window = TtlWindow(ttl_ms, name="own")
    global_window = TtlWindow.all_users(ttl_ms, name="shared")
    user_avg_df = window_totals(df, user_window).select(
        *df.columns, window_mean(user_window).alias("user_average")
    )
    return (
        window_totals(user_avg_df, global_window, outline=df)
        .select(
            "seq",
            "user_id",
            "user_average",
            window_mean(global_window).alias("global_average"),
        )
        .withColumn("ratio", try_divide("user_average", "global_average"))
    )


def find_clock_mismatches(df: DataFrame, ttl_ms: int) -> DataFrame:
    """Return transactions whose window row count differs between event time and arrival time."""
    arrival_window = TtlWindow(ttl_ms, name="arrival")
    event_window = TtlWindow(ttl_ms, name="stamp")
    totals_df = window_totals(
        window_totals(df, arrival_window), event_window, clock="ts_ms", outline=df
    )
    return totals_df.filter("arrival_count != stamp_count").select(
        "seq",
        "user_id",
        "arrival_count",
        "stamp_count",
        window_mean(arrival_window).alias("arrival_average"),
        window_mean(event_window).alias("stamp_average"),
    )


def summarize_daily_averages(df: DataFrame, window: TtlWindow) -> DataFrame:
    """Return the count, first, last, minimum and maximum of the rolling averages per key and arrival day."""
    return (
        rolling_average(df, window)
        .groupBy(*window.keys, arrival_day())
        .agg(
            count("*").alias("txn_count"),
            min_by("average_value", struct("arrival_ms", "seq")).alias("first_average"),
            max_by("average_value", struct("arrival_ms", "seq")).alias("last_average"),
            F.min("average_value").alias("min_average"),
            F.max("average_value").alias("max_average"),
        )
    )


def rank_top_users_by_day(df: DataFrame, ttl_ms: int, top_n: int = 10) -> DataFrame:
    """Return the top users by live total in cents at the last millisecond of each day. The lower user ID wins ties."""
    df = with_cents(df)
    stats = profile(df, ["cents"])
    aggregator = stats.tally
    first_day = floor_div(col("arrival_ms"), DAY_MS)
    last_day = least(
        floor_div(saturating_add_ms(col("ts_ms"), ttl_ms), DAY_MS) - 1,
        instant((stats.last_ms or 0) // DAY_MS),
    )
    # Pre-aggregate rows that are live over the same day range before exploding to one row per day.
    daily_totals_df = (
        df.withColumns(
            {"first_day": first_day, "last_day": last_day, **aggregator.parts()}
        )
        .groupBy("user_id", "first_day", "last_day")
        .agg(*aggregator.sums())
        .selectExpr(
            "*",
            "explode(if(first_day <= last_day, sequence(first_day, last_day), NULL)) AS day",
        )
        .groupBy("day", "user_id")
        .agg(*aggregator.sums())
    )
    # The exact total is null on bigint overflow; ranking still works because it sorts by the double total first.
    terms = aggregator.exact_terms("cents")
    exact_cents = aggregate(
        terms, instant(0), lambda acc, term: try_add(acc, term.try_cast("long"))
    )
    rank_window = Window.partitionBy("day").orderBy(
        aggregator.total("cents").desc(), desc("live_cents"), "user_id"
    )
    # Spark pushes the row_number limit down to each task before shuffling by day.
    return (
        daily_totals_df.withColumn("live_cents", exact_cents)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            expr("date_from_unix_date(int(day)) AS report_day"),
            "place",
            "user_id",
            "live_cents",
            aggregator.count().alias("live_count"),
        )
    )
