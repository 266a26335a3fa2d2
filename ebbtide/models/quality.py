"""Compute and report model evaluation metrics."""

from __future__ import annotations

import json
import logging
import os
from typing import Any, NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ebbtide.storage.folder import HadoopFolder
from ebbtide.storage.scratch import materialize

_log = logging.getLogger(__name__)


class Evaluation(NamedTuple):
    """A model's predictions and evaluation metrics on held-out rows."""

    rows: DataFrame
    quality: dict[str, Any]


def compute_ranking_metrics(
    scores_df: DataFrame, score_col: str, labels_df: DataFrame
) -> dict[str, Any]:
    """Return the number of scored rows per class and the ROC AUC, which is None unless both classes are present."""
    labelled_df = materialize(
        scores_df.join(labels_df, "seq").select(
            score_col, col("is_fraud").cast("double").alias("label")
        )
    )
    [(positives, negatives)] = labelled_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).collect()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(labelled_df)
        if positives and negatives
        else None
    )
    return {"fraud_rows": positives, "cleared_rows": negatives, "area_under_roc": auc}


def report_metrics(
    df: DataFrame, metrics: dict[str, Any], folder: str | os.PathLike
) -> Evaluation:
    """Log ``quality`` and write it to ``<folder>/quality.json``."""
    _log.info("held-out quality in %s: %s", folder, metrics)
    HadoopFolder(df.sparkSession, folder).publish_text(
        "quality.json", json.dumps(metrics, indent=2)
    )
    return Evaluation(df, metrics)
