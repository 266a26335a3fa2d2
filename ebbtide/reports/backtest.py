"""Backtesting of spike alerts against confirmed fraud labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from ebbtide.operators.spikes import SpikeRule, flag_spikes


def backtest_alert_thresholds(
    df: DataFrame, labels_df: DataFrame, ttl_ms: int, multipliers: Sequence[int]
) -> DataFrame:
    """Count alerts, true positives, false positives and false negatives for each multiplier of the baseline mean."""
    flagged_df = flag_spikes(
        df,
        ttl_ms,
        {f"above_{multiplier}": SpikeRule(multiplier) for multiplier in multipliers},
    )
    metrics = [
        struct(
            lit(multiplier).alias("multiplier"),
            expr(f"count_if(above_{multiplier}) AS alert_count"),
            expr(f"count_if(above_{multiplier} AND is_fraud) AS true_alerts"),
            expr(f"count_if(above_{multiplier} AND NOT is_fraud) AS false_alerts"),
            expr(f"count_if(is_fraud AND NOT above_{multiplier}) AS missed_frauds"),
        )
        for multiplier in multipliers
    ]
    return (
        flagged_df.join(labels_df, "seq", "left")
        .agg(array(*metrics).alias("figures"))
        .select(inline("figures"))
    )
