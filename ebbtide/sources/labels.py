"""Fraud labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr


def get_latest_labels(
    labels_df: DataFrame, decided_by_ms: int | None = None
) -> DataFrame:
    """Return the latest non-null ``is_fraud`` label per ``seq`` as of ``decided_by_ms``. Ties resolve to fraud."""
    resolved_df = labels_df.filter("is_fraud IS NOT NULL")
    if decided_by_ms is not None:
        resolved_df = resolved_df.filter(col("decided_ms") <= decided_by_ms)
    return resolved_df.groupBy("seq").agg(
        expr("max(struct(decided_ms, is_fraud)).is_fraud AS is_fraud")
    )
