import statistics

import pytest

from ebbtide import TtlWindow
from ebbtide.operators import arrow, spread
from ebbtide.operators.median import rolling_median
from ebbtide.operators.spread import rolling_dispersion
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.feeds import TTL_MS, Txn, create_df, generate_edge_case_feed

WINDOWS = {
    "short": TtlWindow(TTL_MS),
    "long": TtlWindow(10 * TTL_MS),
    "all users": TtlWindow.all_users(1000),
    "baseline": TtlWindow(TTL_MS, own_row="never"),
}


def get_window_amounts_by_seq(rows, window):
    return {
        row.seq: [
            other.amount for other in brute_force.get_window_rows(row, rows, window)
        ]
        for row in rows
    }


def compute_expected_spreads(rows, window):
    return [
        (
            seq,
            len(amounts),
            *(
                (min(amounts), max(amounts), statistics.pstdev(amounts))
                if amounts
                else (None,) * 3
            ),
        )
        for seq, amounts in get_window_amounts_by_seq(rows, window).items()
    ]


def select_spread_columns(df):
    return df.select("seq", "live_count", "min_amount", "max_amount", "stddev_amount")


@pytest.mark.parametrize("name", WINDOWS)
def test_dispersion_matches_brute_force(spark, whole_and_sliced, name):
    rows = generate_edge_case_feed(11)
    assert_rows_equal(
        select_spread_columns(
            rolling_dispersion(create_df(spark, rows), WINDOWS[name])
        ),
        compute_expected_spreads(rows, WINDOWS[name]),
        1e-12,
    )


def test_stddev_is_accurate_for_close_amounts_and_zero_for_equal_amounts(
    spark, whole_and_sliced
):
    close_rows = [
        Txn(n, "close", 37_274_643.74 + n % 3 / 100, n, n) for n in range(200)
    ]
    equal_rows = [
        Txn(1000 + n, "equal", 1e18 if n == 0 else 0.1, n, n) for n in range(200)
    ]
    window = TtlWindow(80)
    assert_rows_equal(
        select_spread_columns(
            rolling_dispersion(create_df(spark, close_rows + equal_rows), window)
        ),
        compute_expected_spreads(close_rows + equal_rows, window),
        1e-6,
    )


def test_slices_are_not_split_by_arrow_batch_or_chunk_boundaries(
    spark, sliced, monkeypatch
):
    monkeypatch.setattr(arrow, "_CHUNK_ROWS", 20)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = generate_edge_case_feed(12)
        result_df = select_spread_columns(
            rolling_dispersion(create_df(spark, rows), WINDOWS["short"])
        )
        assert_rows_equal(
            result_df, compute_expected_spreads(rows, WINDOWS["short"]), 1e-12
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("name", WINDOWS)
def test_median_matches_rounded_lower_median(spark, whole_and_sliced, name):
    rows = generate_edge_case_feed(13)
    amounts_by_seq = get_window_amounts_by_seq(rows, WINDOWS[name])
    result = collect_rows(
        rolling_median(create_df(spark, rows), WINDOWS[name]).select(
            "seq", "live_count", "median_amount"
        )
    )
    assert sorted(seq for seq, *_ in result) == sorted(amounts_by_seq)
    for seq, count, median in result:
        amounts = amounts_by_seq[seq]
        assert count == len(amounts)
        assert median == (
            pytest.approx(statistics.median_low(amounts), rel=0.00501, abs=0.00501)
            if amounts
            else None
        )


def test_dispersion_does_not_pass_null_arrays_to_arrow(spark, sliced, monkeypatch):
    monkeypatch.setattr(spread, "map_slices", lambda sliced_df, *_: sliced_df)
    arrow_input_df = rolling_dispersion(
        create_df(spark, generate_edge_case_feed(14)), WINDOWS["long"]
    )
    assert_rows_equal(
        arrow_input_df.selectExpr("array_size(_summary)").distinct(), [(0,), (5,)]
    )
