"""Streaming fraud scoring for transactions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ebbtide.models.features import (
    HISTORY_WINDOWS,
    LEVEL_VALUES,
    with_history_features,
    with_levels,
)
from ebbtide.models.fraud import FraudModel
from ebbtide.operators.live import filter_live_rows
from ebbtide.sources.records import finite
from ebbtide.streaming.clock import move_clock
from ebbtide.streaming.job import MicroBatchJob, BatchContext
from ebbtide.streaming.window_state import WindowState


class FraudScoringJob(MicroBatchJob):
    """Scores each transaction with a saved model and appends the score, 7-day count and average to ``scores``."""

    def __init__(
        self, spark: SparkSession, folder: str | os.PathLike, model_path: str
    ) -> None:
        super().__init__(spark, folder)
        self.model = FraudModel.load(model_path)
        self.windows = WindowState(*HISTORY_WINDOWS, values=("amount", *LEVEL_VALUES))

    def seed(self, history_df: DataFrame, as_of_ms: int) -> None:
        """Bootstrap the window state from ``history_df`` as of ``as_of_ms``. No-op if the job already has state."""
        if self.state.latest().number is None:
            with self.state.update() as state:
                move_clock(state, as_of_ms)
                self.windows.seed(
                    state,
                    with_levels(
                        filter_live_rows(
                            finite(history_df), HISTORY_WINDOWS[0], as_of_ms
                        )
                    ),
                )

    def process(self, ctx: BatchContext) -> None:
        totals_df = self.windows.advance(
            ctx.state, with_levels(finite(ctx.rows))
        ).totals
        scores_df = self.model.score(with_history_features(totals_df)).selectExpr(
            "seq",
            "user_id",
            "week_count + 1 AS live_count",
            "(week_amount + amount) / (week_count + 1) AS average_value",
            "fraud_score",
        )
        ctx.append("scores", scores_df)
