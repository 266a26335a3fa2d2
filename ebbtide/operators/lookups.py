"""Point-in-time lookups of a user's window, each with its own as-of time and TTL.

Joining requests to transactions would produce a per-user cross product, which is too large for hot keys.
Instead, for a request at ``as_of`` with ``cutoff = as_of - ttl``:

    window = rows(arrival <= as_of) - rows(event time <= cutoff) + rows(event time <= cutoff and arrival > as_of)

The first two terms are running totals. The third involves only late rows, which are numbered by event time and
grouped into power-of-two blocks, so a request reads running totals from a logarithmic number of blocks.
The accumulators are exact, so the subtraction loses no precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide

from ebbtide.functions.instants import MAX_EPOCH_MS, arrival_delay_ms
from ebbtide.functions.tally import ExactAccumulator
from ebbtide.operators.blocks import (
    BLOCK_COLUMNS,
    explode_containing_blocks,
    explode_covering_blocks,
)
from ebbtide.operators.profile import FeedProfile, profile
from ebbtide.operators.running import (
    RunningAggregate,
    running_max,
    running_sum,
    with_running_aggregates,
)
from ebbtide.operators.slices import HotKeySlices
from ebbtide.storage.scratch import materialize

_IS_VALID_SQL = (
    "user_id IS NOT NULL AND as_of_ms IS NOT NULL AND coalesce(ttl_ms, 0) > 0"
)


def compute_lookup_totals(df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """Return one row per distinct lookup, with ``is_valid``, ``live_count``, ``live_sum`` and ``average_value``.

    A valid lookup has a user, an as-of time and a positive TTL. All three aggregates are null for invalid lookups.
    """
    requests_df = materialize(
        lookups_df.select("lookup_id", "user_id", "as_of_ms", "ttl_ms").distinct()
    )
    feed_profile = profile(df, ["amount"])
    tally = feed_profile.tally

    events_df = materialize(
        _totals_by_arrival_and_event_time(
            df, requests_df.filter(_IS_VALID_SQL), feed_profile
        )
    )
    signed_exprs = [
        f"if(by_stamp, -{name}, {name}) AS {name}" for name in tally.names()
    ]
    terms_df = events_df.filter("is_request").selectExpr("id", *signed_exprs)
    terms_df = terms_df.unionByName(
        _late_arrival_totals(events_df, tally).select("id", *tally.names())
    )
    totals_df = (
        terms_df.groupBy(col("id").alias("lookup_id"))
        .agg(*tally.sums())
        .select(
            "lookup_id",
            lit(True).alias("is_valid"),
            tally.count().alias("live_count"),
            tally.total("amount").alias("live_sum"),
        )
        .withColumn("average_value", try_divide("live_sum", "live_count"))
    )
    invalid_df = requests_df.filter(f"NOT ({_IS_VALID_SQL})").select(
        "lookup_id", lit(False).alias("is_valid")
    )
    return totals_df.unionByName(invalid_df, allowMissingColumns=True)


def asof_join_averages(averages_df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """Join each lookup to the latest average emitted for its user at or before its as-of time, regardless of age.

    Returns ``lookup_id``, ``matched_seq``, ``average_value`` and ``age_ms``; the last three are null without a match.
    """
    average_events_df = averages_df.selectExpr(
        "user_id",
        "arrival_ms AS at_ms",
        "false AS is_request",
        "seq AS id",
        "struct(arrival_ms, seq, average_value) AS emitted",
    )
    request_events_df = lookups_df.selectExpr(
        "user_id", "as_of_ms AS at_ms", "true AS is_request", "lookup_id AS id"
    )
    events_df = average_events_df.unionByName(
        request_events_df, allowMissingColumns=True
    )
    slices = HotKeySlices.plan(events_df, ["user_id"], ["at_ms", "is_request", "id"])
    return (
        with_running_aggregates(events_df, slices, {"latest": running_max("emitted")})
        .filter("is_request")
        .selectExpr(
            "id AS lookup_id",
            "latest.seq AS matched_seq",
            "latest.average_value",
            "try_subtract(at_ms, latest.arrival_ms) AS age_ms",
        )
    )


def _totals_by_arrival_and_event_time(
    df: DataFrame, requests_df: DataFrame, feed_profile: FeedProfile
) -> DataFrame:
    """Return two running totals per request: by arrival time up to ``as_of_ms`` and by event time up to its cutoff.

    Rows late enough to affect the third term are also returned; ``late_rows`` numbers them by event time per user.
    """
    [(request_count, min_ttl_ms)] = requests_df.agg(
        count("*"), F.min("ttl_ms")
    ).collect()
    by_event_time_col = expr("explode(array(false, true)) AS by_stamp")
    row_events_df = df.select("*", by_event_time_col).select(
        "user_id",
        "by_stamp",
        expr("if(by_stamp, ts_ms, arrival_ms) AS at_ms"),
        lit(False).alias("is_request"),
        col("seq").alias("id"),
        col("arrival_ms").alias("clock_ms"),
        "amount",
        (col("by_stamp") & (arrival_delay_ms() > (min_ttl_ms or MAX_EPOCH_MS))).alias(
            "is_late"
        ),
    )
    request_events_df = requests_df.select("*", by_event_time_col).selectExpr(
        "user_id",
        "by_stamp",
        "if(by_stamp, try_subtract(as_of_ms, ttl_ms), as_of_ms) AS at_ms",
        "true AS is_request",
        "lookup_id AS id",
        "as_of_ms AS clock_ms",
    )
    events_df = row_events_df.unionByName(
        request_events_df.filter("at_ms IS NOT NULL"), allowMissingColumns=True
    )
    event_count = 2 * (feed_profile.row_count + request_count)
    slices = HotKeySlices.plan(
        events_df, ["user_id", "by_stamp"], ["at_ms", "is_request", "id"], event_count
    )
    running_sums = {
        **_build_running_sums(feed_profile.tally),
        "late_rows": running_sum(col("is_late").cast("long")),
    }
    return with_running_aggregates(events_df, slices, running_sums).filter(
        "is_request OR is_late"
    )


def _late_arrival_totals(events_df: DataFrame, tally: ExactAccumulator) -> DataFrame:
    """Return partial totals per request for rows timestamped at or before its cutoff that arrived after ``as_of_ms``."""
    events_df = events_df.filter("by_stamp AND late_rows > 0")
    [(event_count, max_late_rows)] = events_df.selectExpr(
        "count(*)", "coalesce(max(late_rows), 0)"
    ).collect()
    events_df = events_df.selectExpr(
        "user_id",
        "late_rows",
        "~clock_ms AS latest_first",
        "NOT is_request AS is_row",
        "is_request",
        "id",
        "amount",
    )
    request_blocks_df = explode_covering_blocks(
        events_df.filter("is_request"), "0", "late_rows", max_late_rows
    )
    # A range that starts at 0 is covered by even-numbered blocks only.
    row_blocks_df = explode_containing_blocks(
        events_df.filter("is_row"), "late_rows - 1", max_late_rows
    ).filter("_block % 2 = 0")
    blocks_df = request_blocks_df.unionByName(row_blocks_df)
    keys = ["user_id", *BLOCK_COLUMNS]
    order = ["latest_first", "is_row", "id"]
    slices = HotKeySlices.plan(
        blocks_df, keys, order, event_count * max_late_rows.bit_length()
    )
    return with_running_aggregates(
        blocks_df, slices, _build_running_sums(tally)
    ).filter("is_request")


def _build_running_sums(tally: ExactAccumulator) -> dict[str, RunningAggregate]:
    return {
        name: running_sum(part)
        for name, part in tally.parts(sign="if(is_request, 0L, 1L)").items()
    }
