"""Queries that train models on the main feed, holding out the last week for scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbtide.models import anomaly, fraud
from ebbtide.models.features import compute_rolling_features
from ebbtide.models.next_amount import predict_next_amounts
from ebbtide.models.segments import segment_users
from ebbtide.queries.inputs import read_finite_txns, get_last_week_cutoff_ms
from ebbtide.sources.labels import get_latest_labels
from ebbtide.sources.records import finite
from ebbtide.sources.tables import read_table
from ebbtide.storage.scratch import create_scratch_folder, create_scratch_path
from ebbtide.streaming.replay import replay
from ebbtide.streaming.scoring import FraudScoringJob
from ebbtide.window import PER_USER_TTL_MS


def fraud_score_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a fraud model on historical labels, score the last week, and report holdout metrics."""
    transactions = read_finite_txns(spark, sf_dir)
    labels = read_table(spark, sf_dir, "fraud_labels")
    return fraud.train_and_score(
        transactions,
        labels,
        get_last_week_cutoff_ms(transactions),
        create_scratch_folder(spark),
    ).rows


def stream_fraud_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the last week as a stream with a saved model, seeding the window state from historical data."""
    feed = read_table(spark, sf_dir, "txns")
    cutoff_ms = get_last_week_cutoff_ms(finite(feed))
    history = finite(feed).filter(col("arrival_ms") <= cutoff_ms)
    labels = get_latest_labels(read_table(spark, sf_dir, "fraud_labels"), cutoff_ms)
    model_path = create_scratch_path(spark, "model")
    fraud.FraudModel.train(compute_rolling_features(history), labels).save(model_path)

    job = FraudScoringJob(spark, create_scratch_folder(spark), model_path)
    job.seed(history, cutoff_ms)
    replay(job, feed.filter(col("arrival_ms") > cutoff_ms))
    return job.read("scores")


def anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an unsupervised anomaly model of user behavior, score the last week, and report holdout metrics."""
    transactions = read_finite_txns(spark, sf_dir)
    labels = read_table(spark, sf_dir, "fraud_labels")
    return anomaly.fit_and_score(
        transactions,
        labels,
        get_last_week_cutoff_ms(transactions),
        create_scratch_folder(spark),
    ).rows


def next_amount_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each amount in the last week, and report the error with the last emitted average as a baseline."""
    transactions = read_finite_txns(spark, sf_dir)
    return predict_next_amounts(
        transactions,
        get_last_week_cutoff_ms(transactions),
        create_scratch_folder(spark),
    ).rows


def user_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster users into four segments by activity, amount and burstiness, for per-segment TTLs and baselines."""
    return segment_users(read_finite_txns(spark, sf_dir), PER_USER_TTL_MS)
