"""Predict a user's next amount from features available as of their previous transaction.

The baseline is the past week's mean log amount (``level``), which is robust to isolated large amounts. A linear
model learns a correction from the previous amount and the past minute, weighted differently within and between bursts.
"""

from __future__ import annotations

import os

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from ebbtide.functions.instants import MINUTE_MS, WEEK_MS
from ebbtide.models.features import GRADES_PER_LEVEL, with_levels
from ebbtide.models.quality import Evaluation, report_metrics
from ebbtide.operators.rolling import window_mean, window_totals
from ebbtide.operators.running import running_max, with_running_aggregates
from ebbtide.operators.slices import HotKeySlices
from ebbtide.storage.scratch import materialize, write_table
from ebbtide.window import TtlWindow

_WEEK_WINDOW = TtlWindow(WEEK_MS, name="week")
_BURST_WINDOW = TtlWindow(MINUTE_MS, name="burst")
_IRLS_ITERATIONS = 3
_MIN_RESIDUAL = 0.02
_MAX_FINITE_LEVEL = 709


def predict_next_amounts(
    df: DataFrame, cutoff_ms: int, folder: str | os.PathLike
) -> Evaluation:
    """Train on the finite rows that arrived by ``cutoff_ms``, and predict each later row that isn't its user's first.

    Writes ``predictions`` and ``quality.json``. The latter holds the median absolute errors of ``predicted_amount``
    and of ``previous_average``, the 7-day average last emitted for the user.
    """
    examples_df = materialize(_build_examples(df)).withColumn(
        "features", array_to_vector("inputs")
    )
    is_train = col("arrival_ms") <= cutoff_ms
    level_sql = f"greatest(least(week_level + prediction, {_MAX_FINITE_LEVEL}D), 0D)"
    predictions_df = _fit_and_predict(
        examples_df.filter(is_train), examples_df.filter(~is_train)
    ).selectExpr(
        "seq",
        "user_id",
        "amount",
        "previous_average",
        f"expm1({level_sql}) AS predicted_amount",
    )
    predictions_df = write_table(predictions_df, f"{os.fspath(folder)}/predictions")
    metrics_df = predictions_df.selectExpr(
        "count(*) AS rows",
        "percentile_approx(abs(predicted_amount - amount), 0.5) AS model_median_error",
        "percentile_approx(abs(previous_average - amount), 0.5) AS average_median_error",
    )
    return report_metrics(predictions_df, metrics_df.first().asDict(), folder)


def _build_examples(df: DataFrame) -> DataFrame:
    """Build an example for each row with a predecessor. Inputs use only earlier rows and the row's own arrival time."""
    snapshot = struct(
        "arrival_ms",
        "seq",
        "level",
        window_mean(_WEEK_WINDOW).alias("average"),
        (window_mean(_WEEK_WINDOW, "grade") / GRADES_PER_LEVEL).alias("week_level"),
        (window_mean(_BURST_WINDOW, "grade") / GRADES_PER_LEVEL).alias("burst_level"),
    )
    totals_df = window_totals(
        with_levels(df), _WEEK_WINDOW, _BURST_WINDOW, values=["amount", "grade"]
    )
    snapshots_df = materialize(
        totals_df.select(
            "seq", "user_id", "arrival_ms", "amount", snapshot.alias("afterwards")
        )
    )
    slices = HotKeySlices.plan(snapshots_df, ["user_id"], ["arrival_ms", "seq"])
    in_burst = f"double(arrival_ms - previous.arrival_ms < {_BURST_WINDOW.ttl_ms})"
    last_delta, burst_delta = (
        f"(previous.{name} - previous.week_level)" for name in ("level", "burst_level")
    )
    scaled_burst_delta = f"{burst_delta} * least(abs({burst_delta}), 1.5D)"
    inputs = [
        last_delta,
        burst_delta,
        *(
            f"{term} * {in_burst}"
            for term in (last_delta, burst_delta, scaled_burst_delta)
        ),
    ]
    return (
        with_running_aggregates(
            snapshots_df,
            slices,
            {"previous": running_max("afterwards")},
            inclusive=False,
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            "seq",
            "user_id",
            "arrival_ms",
            "amount",
            "previous.average AS previous_average",
            "previous.week_level",
            f"array({', '.join(inputs)}) AS inputs",
            "afterwards.level - previous.week_level AS label",
        )
    )


def _fit_and_predict(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Add ``prediction`` to ``test_df``, using iteratively reweighted least squares to approximate an L1 fit."""
    if train_df.isEmpty():
        return test_df.withColumn("prediction", lit(0.0))
    estimator = LinearRegression(solver="normal", regParam=1e-4, weightCol="weight")
    model = estimator.fit(train_df.withColumn("weight", lit(1.0)))
    weight = expr(f"1 / greatest(abs(label - prediction), {_MIN_RESIDUAL}D)")
    for _ in range(_IRLS_ITERATIONS):
        model = estimator.fit(
            model.transform(train_df).withColumn("weight", weight).drop("prediction")
        )
    return model.transform(test_df)
