import math
import sys
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ebbtide.operators.profile import profile
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.feeds import create_df


def aggregate_groups(spark, groups):
    """Return a DataFrame with one row of exact-sum accumulators per group, and their column layout."""
    df = create_df(
        spark,
        [(n, x) for n, group in enumerate(groups) for x in group],
        "arrival_ms bigint, x double",
    )
    layout = profile(df, ["x"]).tally
    return (
        df.withColumns(layout.parts()).groupBy("arrival_ms").agg(*layout.sums()),
        layout,
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.floats(-1e40, 1e40), min_size=1, max_size=12),
        min_size=1,
        max_size=12,
    )
)
@example(
    [
        [0.1, 0.2, -0.3],
        [1e300, 1e-300, -1e300],
        [5e-324],
        [sys.float_info.max],
        [-sys.float_info.max],
    ]
)
@example([[2.0**bit, -math.nextafter(2.0**bit, 0)] for bit in range(-70, 70)])
def test_sums_are_exact_for_any_doubles(spark, groups):
    sums_df, layout = aggregate_groups(spark, groups)
    for group_index, total, terms in collect_rows(
        sums_df.select("arrival_ms", layout.total("x"), layout.exact_terms("x"))
    ):
        exact_sum = sum(map(Fraction, groups[group_index]))
        assert sum(map(Fraction, terms)) == exact_sum
        assert total == pytest.approx(float(exact_sum), rel=1e-15, abs=0)


def test_non_finite_values_follow_ieee_arithmetic(spark):
    groups = [
        [1.5, math.inf],
        [1.5, -math.inf],
        [math.inf, -math.inf],
        [math.nan, 2.0],
        [math.inf, math.inf],
        [0.0],
        [2.5],
    ]
    sums_df, layout = aggregate_groups(spark, groups)
    assert_rows_equal(
        sums_df.select("arrival_ms", layout.total("x")), enumerate(map(sum, groups))
    )


def test_mean_comparison_is_exact_beyond_double_precision(spark):
    large_value = 2.0**70
    sums_df, layout = aggregate_groups(
        spark, [[large_value, 2 * large_value, delta] for delta in (-1.0, 0.0, 1.0)]
    )
    result_df = sums_df.selectExpr("*", f"{3 * large_value!r}D AS x").select(
        "arrival_ms", layout.exceeds_mean("x", 3)
    )
    assert_rows_equal(result_df, [(0, True), (1, False), (2, False)])


def test_columns_are_allocated_only_for_used_digit_positions(spark):
    _, typical_layout = aggregate_groups(spark, [[0.0001, 19.99, 9_999_999_999.99]])
    _, outlier_layout = aggregate_groups(
        spark, [[0.0001, 19.99, 9_999_999_999.99, 1e300]]
    )
    assert len(typical_layout.places["x"]) == 5
    assert len(outlier_layout.places["x"]) <= 9
