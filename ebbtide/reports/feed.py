"""Data quality reports for a feed: rejected, late and duplicate rows, and arrival gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
)

from ebbtide.functions.amounts import is_finite
from ebbtide.functions.instants import (
    arrival_day,
    arrival_delay_ms,
    saturating_elapsed_ms,
    floor_div,
)
from ebbtide.operators.running import running_max, with_running_aggregates
from ebbtide.operators.slices import HotKeySlices
from ebbtide.sources.records import complete, is_complete

_QUANTILE_ACCURACY = 5_000


def compute_daily_health(feed_df: DataFrame, ttl_ms: int) -> DataFrame:
    """Count the rows of an unfiltered feed by arrival day and data quality category.

    Every row is rejected, future-dated, on time, late or stale. Accepted rows may also be non-finite or out of
    order, meaning their event time precedes that of an earlier arrival from the same user.
    """
    accepted_df = complete(feed_df).withColumn("is_finite", is_finite("amount"))
    slices = HotKeySlices.plan(
        accepted_df, ["user_id"], ["arrival_ms", "seq"], feed_df.count()
    )
    flagged_df = with_running_aggregates(
        accepted_df, slices, {"newest_ms": running_max("ts_ms")}
    ).select(
        "arrival_ms",
        "is_finite",
        arrival_delay_ms().alias("delay_ms"),
        expr("ts_ms < newest_ms AS is_out_of_order"),
    )
    count_conditions = {
        "row_count": "true",
        "rejected_count": "delay_ms IS NULL",
        "future_count": "delay_ms < 0",
        "on_time_count": "delay_ms = 0",
        "late_count": f"delay_ms > 0 AND delay_ms < {ttl_ms:d}",
        "stale_count": f"delay_ms >= {ttl_ms:d}",
        "non_finite_count": "NOT is_finite",
        "out_of_order_count": "is_out_of_order",
    }
    return (
        flagged_df.unionByName(
            feed_df.filter(~is_complete()).select("arrival_ms"),
            allowMissingColumns=True,
        )
        .groupBy(arrival_day())
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )


def find_duplicate_records(df: DataFrame) -> DataFrame:
    """Return duplicated records with their ``first_seq``, ``copy_count`` and first-to-last arrival ``span_ms``."""
    return (
        df.groupBy("user_id", "amount", "ts_ms")
        .agg(
            F.min(struct("arrival_ms", "seq")).alias("first"),
            F.max("arrival_ms").alias("last_ms"),
            count("*").alias("copy_count"),
        )
        .filter("copy_count > 1")
        .withColumn(
            "span_ms", saturating_elapsed_ms(col("first.arrival_ms"), col("last_ms"))
        )
        .selectExpr(
            "first.seq AS first_seq",
            "user_id",
            "amount",
            "ts_ms",
            "copy_count",
            "span_ms",
        )
    )


def find_arrival_gaps(df: DataFrame, threshold_ms: int) -> DataFrame:
    """Return arrival gaps over ``threshold_ms``, with a ``backlog_count`` of late rows timestamped within each gap."""
    # A qualifying gap can't fit inside one bucket, so only each bucket's first and last arrival matter.
    bucket_bounds_df = df.groupBy(
        floor_div(col("arrival_ms"), threshold_ms).alias("bucket")
    ).agg(F.min("arrival_ms").alias("at_ms"), F.max("arrival_ms").alias("last_ms"))
    late_counts_df = (
        df.filter("ts_ms < arrival_ms")
        .groupBy(col("ts_ms").alias("at_ms"))
        .agg(count("*").alias("stamped"))
    )
    timeline_df = bucket_bounds_df.selectExpr(
        "at_ms", "last_ms", "0L AS stamped"
    ).unionByName(late_counts_df, allowMissingColumns=True)
    timestamps_df = df.selectExpr(
        "explode(array(arrival_ms, ts_ms)) AS at_ms", "0L AS stamped"
    )
    slices = HotKeySlices.plan(timestamps_df, [], ["at_ms", "stamped"])
    return (
        with_running_aggregates(
            timeline_df,
            slices,
            {"gap_start_ms": running_max("last_ms")},
            inclusive=False,
        )
        .filter("at_ms > gap_start_ms")
        .groupBy("gap_start_ms")
        .agg(
            expr("max(if(stamped = 0, at_ms, NULL)) AS gap_end_ms"),
            F.sum("stamped").alias("backlog_count"),
        )
        .filter(
            saturating_elapsed_ms(col("gap_start_ms"), col("gap_end_ms")) > threshold_ms
        )
    )


def estimate_delay_quantiles(df: DataFrame, per_milles: Sequence[int]) -> DataFrame:
    """Estimate the given per-mille delay quantiles per arrival day, using a mergeable sketch with 0.02% rank error."""
    delay_quantiles = percentile_approx(
        "delay_ms", [per_mille / 1000 for per_mille in per_milles], _QUANTILE_ACCURACY
    )
    return (
        df.select(arrival_day(), arrival_delay_ms().alias("delay_ms"))
        .groupBy("arrival_day")
        .agg(count("*").alias("txn_count"), delay_quantiles.alias("delays"))
        .select(
            "*",
            explode(map_from_arrays(lit(list(per_milles)), "delays")).alias(
                "per_mille", "delay_ms"
            ),
        )
        .select("arrival_day", "per_mille", "txn_count", "delay_ms")
    )
