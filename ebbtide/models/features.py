"""Rolling features for scoring transactions, shared by the batch and streaming pipelines.

Amounts are compared on a log scale: ``level`` is ``ln(1 + |amount|)``. A user's baseline (``usual_level``) covers
the past week but excludes the past hour, so that a burst of fraud doesn't contaminate its own baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ebbtide.functions.amounts import log_magnitude
from ebbtide.functions.instants import HOUR_MS, WEEK_MS
from ebbtide.operators.rolling import window_totals
from ebbtide.window import TtlWindow

HISTORY_WINDOWS = (
    TtlWindow(WEEK_MS, own_row="never", name="week"),
    TtlWindow(HOUR_MS, own_row="never", name="hour"),
)
LEVEL_VALUES = ("grade", "grade_squared")

# Levels are quantized to integers ("grades") for summing: these need one or two accumulator columns, a double five.
GRADES_PER_LEVEL = 256


def with_levels(df: DataFrame) -> DataFrame:
    """Add the log amount (``level``) and the quantized values that the history windows sum."""
    df = df.withColumn("level", log_magnitude("amount")).withColumn(
        "grade", expr(f"rint(level * {GRADES_PER_LEVEL})")
    )
    return df.withColumn("grade_squared", expr("grade * grade"))


def with_history_features(totals_df: DataFrame) -> DataFrame:
    """Derive ``usual_count``, ``usual_level``, ``usual_variance`` and ``recent_level`` from the window totals.

    The levels and the variance are null when their time range contains no rows.
    """
    mean_square_sql = f"try_divide(week_grade_squared - hour_grade_squared, usual_count * {GRADES_PER_LEVEL**2}D)"
    return (
        totals_df.withColumn("usual_count", expr("week_count - hour_count"))
        .withColumn(
            "usual_level",
            expr(
                f"try_divide(week_grade - hour_grade, usual_count * {GRADES_PER_LEVEL}D)"
            ),
        )
        .withColumn(
            "usual_variance",
            expr(f"abs({mean_square_sql} - usual_level * usual_level)"),
        )
        .withColumn(
            "recent_level",
            expr(f"try_divide(hour_grade, hour_count * {GRADES_PER_LEVEL}D)"),
        )
    )


def compute_rolling_features(df: DataFrame) -> DataFrame:
    """Add ``level``, ``hour_count`` and the :func:`with_history_features` columns to finite rows, as of arrival time."""
    features_df = with_history_features(
        window_totals(with_levels(df), *HISTORY_WINDOWS, values=LEVEL_VALUES)
    )
    feature_cols = (
        "level",
        "hour_count",
        "usual_count",
        "usual_level",
        "usual_variance",
        "recent_level",
    )
    return features_df.select(*df.columns, *feature_cols)
