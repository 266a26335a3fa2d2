"""Supervised fraud scoring: logistic regression on how a transaction deviates from its user's baseline."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ebbtide.functions.instants import DAY_MS, HOUR_MS
from ebbtide.models.features import compute_rolling_features
from ebbtide.models.quality import Evaluation, compute_ranking_metrics, report_metrics
from ebbtide.sources.labels import get_latest_labels
from ebbtide.storage.folder import HadoopFolder
from ebbtide.storage.scratch import materialize, write_table

# Each feature is expanded into a linear spline basis, which captures nonlinearity and limits the effect of outliers.
_FEATURE_EXPRS = (
    "coalesce(level - usual_level, level - recent_level, 0)",
    "coalesce(recent_level - usual_level, 0)",
    "level",
    "log1p(hour_count)",
    "log1p(usual_count)",
    "sqrt(coalesce(usual_variance, 0))",
    f"pmod(arrival_ms, {DAY_MS}) / {HOUR_MS}",
)
_FEATURE_COLUMNS = tuple(f"_figure{i}" for i in range(len(_FEATURE_EXPRS)))
# Spline knots are placed at these quantiles of each feature in the training set.
_KNOT_QUANTILES = (0.01, 0.1, 0.3, 0.5, 0.7, 0.9, 0.99)


@dataclass(frozen=True)
class FraudModel:
    """Scores the output of :func:`~ebbtide.models.features.compute_rolling_features`."""

    knots: list[list[float]]
    regression: GeneralizedLinearRegressionModel

    @classmethod
    def train(cls, features_df: DataFrame, labels_df: DataFrame) -> FraudModel:
        """Fit the model on the labelled rows of ``features_df``."""
        labelled_df = materialize(
            _with_feature_columns(features_df)
            .select("seq", *_FEATURE_COLUMNS)
            .join(labels_df, "seq")
        )
        quantiles = labelled_df.selectExpr(
            *(
                f"percentile_approx({c}, array{_KNOT_QUANTILES})"
                for c in _FEATURE_COLUMNS
            )
        ).first()
        knots = [
            sorted({round(value, 2) for value in values or ()}) for values in quantiles
        ]
        knots = [points if len(points) > 1 else [0.0, 1.0] for points in knots]
        train_df = labelled_df.select(
            _build_spline_basis(knots), col("is_fraud").cast("double").alias("label")
        )
        train_df = materialize(
            train_df.union(
                _build_prior_examples(
                    features_df.sparkSession, sum(len(points) - 1 for points in knots)
                )
            )
        )
        train_df = train_df.withColumn("features", array_to_vector("inputs"))
        # Newton's method converges in a few passes over the data, whereas gradient methods need dozens.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=1e-4, tol=1e-5, predictionCol="fraud_score"
        )
        return cls(knots, estimator.fit(train_df))

    @classmethod
    def load(cls, path: str) -> FraudModel:
        knots = json.loads(
            HadoopFolder(SparkSession.active(), path).read_text("knots.json")
        )
        return cls(knots, GeneralizedLinearRegressionModel.load(path))

    def save(self, path: str) -> None:
        self.regression.save(path)
        HadoopFolder(SparkSession.active(), path).publish_text(
            "knots.json", json.dumps(self.knots)
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``fraud_score``, ranging from 0 to 1."""
        input_df = _with_feature_columns(features_df).withColumn(
            "features", array_to_vector(_build_spline_basis(self.knots))
        )
        return self.regression.transform(input_df).drop("features", *_FEATURE_COLUMNS)


def train_and_score(
    rows: DataFrame, verdicts: DataFrame, cutoff_ms: int, folder: str | os.PathLike
) -> Evaluation:
    """Train on the finite rows and labels available at ``cutoff_ms``, and score the rows that arrive later.

    Writes ``model``, ``scores`` and ``quality.json`` to ``folder``. Later labels are used only for evaluation.
    """
    features_df = materialize(compute_rolling_features(rows))
    is_train = col("arrival_ms") <= cutoff_ms
    model = FraudModel.train(
        features_df.filter(is_train), get_latest_labels(verdicts, cutoff_ms)
    )
    model.save(f"{os.fspath(folder)}/model")
    scores_df = model.score(features_df.filter(~is_train)).select(
        "seq", "user_id", "fraud_score"
    )
    scores_df = write_table(scores_df, f"{os.fspath(folder)}/scores")
    return report_metrics(
        scores_df,
        compute_ranking_metrics(scores_df, "fraud_score", get_latest_labels(verdicts)),
        folder,
    )


def _with_feature_columns(df: DataFrame) -> DataFrame:
    """Add each feature as a column, so that it is computed once rather than once per spline segment."""
    return df.withColumns(dict(zip(_FEATURE_COLUMNS, map(expr, _FEATURE_EXPRS))))


def _build_spline_basis(knots: list[list[float]]) -> Column:
    """Clamp each feature to each interval between adjacent knots, offset so that a feature value of 0 maps to 0."""
    segments = [
        (name, low, high)
        for name, points in zip(_FEATURE_COLUMNS, knots)
        for low, high in pairwise(points)
    ]
    features_sql = ", ".join(name for name, _, _ in segments)
    bounds_sql = ", ".join(
        f"array({low}D, {high}D, {min(max(0, low), high)}D)"
        for _, low, high in segments
    )
    clamp_sql = "(figure, ends) -> least(greatest(figure, ends[0]), ends[1]) - ends[2]"
    return expr(
        f"zip_with(array({features_sql}), array({bounds_sql}), {clamp_sql}) AS inputs"
    )


def _build_prior_examples(spark: SparkSession, input_count: int) -> DataFrame:
    """Build one positive and one negative pseudo-example for each one-hot input vector and for the zero vector.

    They act as a neutral prior, giving the fit a unique finite solution when labels are sparse, single-class or absent.
    """
    inputs_sql = f"transform(sequence(1, {input_count}), n -> double(n = id div 2))"
    return spark.range(2 * (input_count + 1), numPartitions=1).selectExpr(
        inputs_sql, "double(id % 2)"
    )
