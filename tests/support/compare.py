"""Order-insensitive row comparison with floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-13,
) -> None:
    """Assert that ``actual`` and ``expected`` contain the same rows, ignoring order."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        matches = len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert matches, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (math.isnan(actual) and math.isnan(expected)) or math.isclose(
            actual, expected, rel_tol=tolerance
        )
    return actual == expected


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (1, 0.0) if math.isnan(value) else (0, value)
        for value in row
        if isinstance(value, float)
    ]
