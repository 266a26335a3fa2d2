"""Seeded synthetic transactions for demos and load tests.

Every field is derived from a hash of the seed and the row's ``seq``, so the output is deterministic
regardless of partition count or task retries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, pmod, xxhash64

# Range of generated amounts; the upper bound is exclusive.
_AMOUNT_RANGE = (1, 5)


@dataclass(frozen=True)
class TrafficProfile:
    """Configuration for a synthetic transaction producer.

    Attributes:
        users: Number of users. Rows are distributed uniformly over ``user1`` to ``user<users>``.
        whole_amounts: If true, amounts are 1, 2, 3 or 4; otherwise they are continuous in [1, 5).
        gap_ms: Range of the interval between rows; the upper bound is exclusive.
        delayed: If true, the producer waits between timestamping a row and sending it, rather than after sending it.
    """

    users: int
    whole_amounts: bool
    gap_ms: tuple[int, int]
    delayed: bool
    seed: int = 0

    def __post_init__(self) -> None:
        if self.users < 1 or not 0 <= self.gap_ms[0] < self.gap_ms[1]:
            raise ValueError(
                "traffic needs at least one user and a non-empty range of pauses"
            )


# Demo traffic profiles for the per-user job and the all-user job, respectively.
WHOLE_AMOUNTS = TrafficProfile(
    users=3, whole_amounts=True, gap_ms=(1000, 2000), delayed=False
)
CONTINUOUS_AMOUNTS = TrafficProfile(
    users=1, whole_amounts=False, gap_ms=(100, 500), delayed=True
)


def generate_transactions(
    spark: SparkSession, row_count: int, traffic: TrafficProfile, start_ms: int = 0
) -> DataFrame:
    """Generate a batch of ``row_count`` sequential transactions starting at ``start_ms``."""
    min_gap_ms, max_gap_ms = traffic.gap_ms

    def compute_event_time(seq: Column) -> Column:
        # A fixed interval plus jitter keeps each gap within range without a running sum over all rows.
        jitter = _uniform_int(
            traffic, "jitter", seq, 0, max((max_gap_ms - min_gap_ms) // 2, 1)
        )
        return seq * ((min_gap_ms + max_gap_ms) // 2) + jitter + start_ms

    seq = col("seq")
    return _build_records(
        spark.range(row_count).toDF("seq"),
        traffic,
        compute_event_time(seq),
        compute_event_time(seq + int(traffic.delayed)),
    )


def generate_stream(
    spark: SparkSession, traffic: TrafficProfile, rows_per_second: int | None = None
) -> DataFrame:
    """Generate an unbounded stream with wall-clock timestamps, by default at roughly the profile's average rate."""
    rate = rows_per_second or max(round(2000 / sum(traffic.gap_ms)), 1)
    rate_df = spark.readStream.format("rate").option("rowsPerSecond", rate).load()
    return synthesize_from_feed(
        rate_df.selectExpr("value AS seq", "unix_millis(timestamp) AS arrival_ms"),
        traffic,
    )


def synthesize_from_feed(feed_df: DataFrame, traffic: TrafficProfile) -> DataFrame:
    """Generate one synthetic transaction per ``seq`` and ``arrival_ms`` of a batch or streaming DataFrame.

    The result preserves a real feed's volume, bursts and outages, but none of its users or amounts.
    """
    delay = (
        _uniform_int(traffic, "delay", col("seq"), *traffic.gap_ms)
        if traffic.delayed
        else lit(0)
    )
    return _build_records(
        feed_df, traffic, col("arrival_ms") - delay, col("arrival_ms")
    )


def _build_records(
    seq_df: DataFrame, traffic: TrafficProfile, event_time: Column, arrival_time: Column
) -> DataFrame:
    seq = col("seq")
    low, high = _AMOUNT_RANGE
    if traffic.whole_amounts:
        amount = _uniform_int(traffic, "amount", seq, low, high).cast("double")
    else:
        amount = low + (high - low) * (
            _uniform_int(traffic, "amount", seq, 0, 2**50) / 2**50
        )
    user_id = concat(
        lit("user"),
        _uniform_int(traffic, "user", seq, 1, traffic.users + 1).cast("string"),
    )
    return seq_df.select(
        seq,
        user_id.alias("user_id"),
        amount.alias("amount"),
        event_time.alias("ts_ms"),
        arrival_time.alias("arrival_ms"),
    )


def _uniform_int(
    traffic: TrafficProfile, field: str, seq: Column, low: int, high: int
) -> Column:
    """Return a deterministic, uniformly distributed integer in ``[low, high)``."""
    return pmod(xxhash64(lit(traffic.seed), lit(field), seq), lit(high - low)) + low
