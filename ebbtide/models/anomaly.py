"""Unsupervised anomaly scoring based on how unlikely a transaction's log amount (``level``) is for its user.

Uses a hierarchical normal model: user means are distributed around a global mean, and each user's transactions
are distributed around that user's mean. Users with less history are shrunk more strongly toward the global estimates.
"""

from __future__ import annotations

import os
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, log

from ebbtide.models.features import compute_rolling_features
from ebbtide.models.quality import Evaluation, compute_ranking_metrics, report_metrics
from ebbtide.sources.labels import get_latest_labels
from ebbtide.storage.scratch import materialize

# Weight of the variance prior, expressed as an equivalent number of the user's own rows.
_PRIOR_ROWS = 20
_MEDIAN_OF_SQUARED_NORMAL = 0.455
_MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class AnomalyModel:
    """Model parameters: the global mean level, the variance across all users, and the typical within-user variance."""

    common_level: float
    variance_between: float
    variance_within: float

    @classmethod
    def fit(cls, features_df: DataFrame) -> AnomalyModel:
        """Fit the model in one pass. The within-user variance is median-based, so anomalies don't inflate it."""
        [(mean_level, var_between, var_within)] = features_df.selectExpr(
            "avg(level)",
            "var_pop(level)",
            # Rounding reduces cardinality, which makes the exact median cheap.
            f"pow(median(round(abs(level - usual_level), 2)), 2) / {_MEDIAN_OF_SQUARED_NORMAL}D",
        ).collect()
        return cls(
            mean_level or 0.0,
            max(var_between or 0.0, _MIN_VARIANCE),
            max(var_within or 0.0, _MIN_VARIANCE),
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``anomaly_score``, the negative log-likelihood of the row's level under the model."""
        count = col("usual_count")
        user_mean = coalesce("usual_level", lit(0.0))
        user_var = coalesce("usual_variance", lit(0.0))
        posterior_var = 1 / (count / self.variance_within + 1 / self.variance_between)
        posterior_mean = posterior_var * (
            user_mean * count / self.variance_within
            + self.common_level / self.variance_between
        )
        variance = posterior_var + (
            user_var * count + self.variance_within * _PRIOR_ROWS
        ) / (count + _PRIOR_ROWS)
        return features_df.withColumn(
            "anomaly_score",
            ((col("level") - posterior_mean) ** 2 / variance + log(variance)) / 2,
        )


def fit_and_score(
    rows: DataFrame, verdicts: DataFrame, cutoff_ms: int, folder: str | os.PathLike
) -> Evaluation:
    """Fit on the finite rows that arrived by ``cutoff_ms`` and score later rows. Labels are used only for evaluation."""
    features_df = materialize(compute_rolling_features(rows))
    is_train = col("arrival_ms") <= cutoff_ms
    model = AnomalyModel.fit(features_df.filter(is_train))
    scores_df = model.score(features_df.filter(~is_train)).select(
        "seq", "user_id", "anomaly_score"
    )
    metrics = compute_ranking_metrics(
        scores_df, "anomaly_score", get_latest_labels(verdicts)
    )
    return report_metrics(scores_df, {**metrics, "model": asdict(model)}, folder)
