"""Test that operators return consistent results for windows whose amounts differ widely in magnitude."""

import statistics
import sys

import pytest

from ebbtide import TtlWindow, window_totals
from ebbtide.operators.live import compute_live_totals
from ebbtide.operators.spread import rolling_dispersion
from ebbtide.operators.sweep import SweepLineAggregator
from ebbtide.sources.saved_windows import audit_window_chunks, export_windows
from tests.support.brute_force import accepted, total, get_window_rows
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.feeds import TTL_MS, Txn, create_df, generate_edge_case_feed


def test_sums_avoid_catastrophic_cancellation(spark):
    df = create_df(
        spark,
        [Txn(n, "a", amount, n, n) for n, amount in enumerate([1e18, 7.25, -1e18])],
    ).coalesce(1)
    assert_rows_equal(
        compute_live_totals(df, TtlWindow(TTL_MS), 5),
        [("a", 3, 7.25, 7.25 / 3)],
        tolerance=0,
    )
    chunks_df = export_windows(df, TTL_MS).withColumnRenamed("piece_no", "piece_id")
    assert chunks_df.first().running_sum == 7.25
    assert_rows_equal(
        audit_window_chunks(chunks_df, TTL_MS).select("average_value", "sum_agrees"),
        [(7.25 / 3, True)],
        tolerance=0,
    )


@pytest.mark.parametrize(
    "amounts",
    [
        [1.0, 1e160, 2.0, 3.0],
        [1e-200, 3e-200, 0.0],
        [sys.float_info.max, -sys.float_info.max, 5.0],
    ],
)
def test_stddev_does_not_overflow_or_underflow(spark, whole_and_sliced, amounts):
    rows = [
        Txn(n, "a", amounts[n % len(amounts)] if n < 50 else n / 8, n, n)
        for n in range(100)
    ]
    window = TtlWindow(30)
    expected = [
        (
            row.seq,
            statistics.pstdev(
                other.amount for other in get_window_rows(row, rows, window)
            ),
        )
        for row in rows
    ]
    assert_rows_equal(
        rolling_dispersion(create_df(spark, rows), window).select(
            "seq", "stddev_amount"
        ),
        expected,
        tolerance=1e-9,
    )


@pytest.mark.parametrize(
    "windows",
    [
        [TtlWindow(TTL_MS), TtlWindow(9 * TTL_MS, name="long")],
        [TtlWindow(TTL_MS, own_row="never")],
        [TtlWindow.all_users(TTL_MS)],
    ],
    ids=["two", "without own row", "all users"],
)
def test_sparse_extreme_amounts_match_dense_totals_exactly_without_widening_rows(
    spark, sliced, capsys, windows
):
    rows = accepted(generate_edge_case_feed(151, dirty=True))
    for n, amount in enumerate([5e-324, 1e-300, -1e-100, 1e50, 1e300, -1e300, 1e308]):
        rows[100 + 3 * n] = rows[100 + 3 * n]._replace(user_id="busy", amount=amount)
    totals_df = window_totals(create_df(spark, rows), *windows)
    totals_df.explain()
    assert "_live_amount_" not in capsys.readouterr().out
    actual = collect_rows(totals_df)
    assert_rows_equal(
        [(row[0], row[6]) for row in actual],
        [(r.seq, total(get_window_rows(r, rows, windows[0]))) for r in rows],
    )
    spark.conf.unset("spark.ebbtide.hotKeyRows")
    _, dense_df = SweepLineAggregator.over_rows(
        create_df(spark, rows), windows, ["amount"]
    )
    assert_rows_equal(dense_df.select(*totals_df.columns), actual, tolerance=0)
    assert_rows_equal(
        window_totals(create_df(spark, rows), *windows), actual, tolerance=0
    )
