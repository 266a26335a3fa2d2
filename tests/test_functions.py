import math
import random
import sys
from datetime import date

from pyspark.sql.functions import col, explode

from ebbtide.functions import amounts, instants
from ebbtide.functions.instants import MIN_EPOCH_MS, MAX_EPOCH_MS
from ebbtide.operators import blocks
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.feeds import Txn, create_df


def create_doubles_df(spark, values):
    return create_df(spark, [(value,) for value in values], "x double")


def test_floor_and_ceil_div_are_exact_for_positive_and_negative_timestamps(spark):
    values = [MIN_EPOCH_MS, -2001, -2000, -1, 0, 1, 1999, 2000, 2**62 + 1, MAX_EPOCH_MS]
    ms = col("ms")
    result = create_df(spark, zip(values), "ms bigint").select(
        instants.floor_div(ms, 1000), instants.ceil_div(ms, 1000)
    )
    assert collect_rows(result) == [
        (value // 1000, -(-value // 1000)) for value in values
    ]


def test_timestamp_arithmetic_saturates_instead_of_overflowing(spark):
    df = create_df(
        spark,
        [
            Txn(1, "a", 1.0, MIN_EPOCH_MS, 5),
            Txn(2, "a", 1.0, MAX_EPOCH_MS, -5),
            Txn(3, "a", 1.0, 2, 5),
        ],
    )
    result = df.select(
        instants.arrival_delay_ms(), instants.saturating_add_ms(col("ts_ms"), 10)
    )
    assert collect_rows(result) == [
        (MAX_EPOCH_MS, MIN_EPOCH_MS + 10),
        (MIN_EPOCH_MS, MAX_EPOCH_MS),
        (3, 12),
    ]


def test_arrival_day_is_the_utc_date(spark):
    df = create_df(spark, zip([-1, 0, instants.DAY_MS - 1]), "arrival_ms bigint")
    assert collect_rows(df.select(instants.arrival_day())) == [
        (date(1969, 12, 31),),
        (date(1970, 1, 1),),
        (date(1970, 1, 1),),
    ]


def test_to_cents_rounds_half_away_from_zero(spark):
    values = [
        0.005,
        -0.005,
        0.015,
        0.025,
        1.005,
        2.675,
        -52.285,
        0.0049999999999999994,
        0.0,
        1e18,
        -1e300,
    ]
    result = collect_rows(
        create_doubles_df(spark, values).select(amounts.to_cents(col("x")))
    )
    assert [int(value) for (value,) in result] == [
        brute_force.cents(value) for value in values
    ]


def test_three_sig_fig_rounding_error_is_within_half_a_percent_or_half_a_cent(spark):
    rng = random.Random(1)
    values = [
        0.0,
        1.005,
        999.5,
        sys.float_info.max,
        *(rng.choice([-1, 1]) * 10 ** rng.uniform(-6, 30) for _ in range(2000)),
    ]
    for value, rounded in collect_rows(
        create_doubles_df(spark, values).select(
            "x", amounts.round_to_three_sig_figs(col("x"))
        )
    ):
        assert abs(rounded - value) <= 0.005001 * max(abs(value), 1)


def test_blocks_cover_every_range_exactly_once(spark):
    ranges = [(start, start + size) for start in range(20) for size in range(17)]
    expected = [
        (start, stop, position)
        for start, stop in ranges
        for position in range(start, stop)
    ]
    covering_df = blocks.explode_covering_blocks(
        create_df(spark, ranges, "start int, stop int"), "start", "stop", 16
    )
    assert_rows_equal(
        covering_df.select("start", "stop", explode(blocks.positions_in_block())),
        expected,
    )
    positions_df = blocks.explode_containing_blocks(spark.range(40), "id", 16)
    assert_rows_equal(
        covering_df.join(positions_df, list(blocks.BLOCK_COLUMNS)).select(
            "start", "stop", "id"
        ),
        expected,
    )
