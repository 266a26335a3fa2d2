import json
import math
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col

from ebbtide import TtlWindow, rolling_average
from ebbtide.functions.instants import WEEK_MS
from ebbtide.models import anomaly, fraud
from ebbtide.models.next_amount import predict_next_amounts
from ebbtide.models.segments import segment_users
from ebbtide.queries.inputs import read_finite_txns, get_last_week_cutoff_ms
from ebbtide.sources.labels import get_latest_labels
from ebbtide.sources.tables import SCHEMAS, read_table
from ebbtide.streaming.scoring import FraudScoringJob
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.feeds import (
    TTL_MS,
    Txn,
    split_into_edge_case_batches,
    create_df,
    sort_by_arrival,
    generate_edge_case_feed,
)
from tests.support.jobs import run_in_batches

ROWS = sort_by_arrival(generate_edge_case_feed(111, step_ms=1_800_000))
CUTOFF_MS = ROWS[250].arrival_ms
# Synthetic labels assigned at arrival time: every large amount is labeled as fraud.
VERDICTS = [(row.seq, row.amount > 70, row.arrival_ms) for row in ROWS]


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    txns_df = read_finite_txns(spark, tables_dir)
    return (
        txns_df,
        read_table(spark, tables_dir, "fraud_labels"),
        get_last_week_cutoff_ms(txns_df),
    )


def create_verdicts_df(spark, labels):
    return create_df(spark, labels, SCHEMAS["fraud_labels"])


@pytest.mark.parametrize(
    ("model", "least_area"),
    [(fraud.train_and_score, 0.85), (anomaly.fit_and_score, 0.80)],
)
def test_scores_meet_minimum_auc_on_holdout_set(stored, tmp_path, model, least_area):
    txns_df, labels_df, cutoff_ms = stored
    scores, metrics = model(txns_df, labels_df, cutoff_ms, tmp_path)
    assert scores.count() == txns_df.where(col("arrival_ms") > cutoff_ms).count()

    labeled = collect_rows(
        scores.join(get_latest_labels(labels_df), "seq").drop("seq", "user_id")
    )
    positives, negatives = (
        np.array([score for score, label in labeled if label is target])
        for target in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= least_area
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert json.loads((tmp_path / "quality.json").read_text()) == metrics


def test_future_rows_and_labels_do_not_leak_into_fraud_scores(spark, tmp_path):
    scores = fraud.train_and_score(
        create_df(spark, ROWS),
        create_verdicts_df(spark, VERDICTS),
        CUTOFF_MS,
        tmp_path / "all",
    ).rows
    flipped_labels_df = create_verdicts_df(
        spark,
        VERDICTS + [(seq, not label, CUTOFF_MS + 1) for seq, label, _ in VERDICTS],
    )
    subset_scores = fraud.train_and_score(
        create_df(spark, ROWS[:330]), flipped_labels_df, CUTOFF_MS, tmp_path / "fewer"
    ).rows
    assert_rows_equal(
        subset_scores,
        collect_rows(scores.join(subset_scores, "seq", "left_semi")),
        tolerance=1e-7,
    )


def test_streaming_scores_match_batch_scores(spark, tmp_path, sliced):
    txns_df = create_df(spark, ROWS)
    batch_scores = fraud.train_and_score(
        txns_df, create_verdicts_df(spark, VERDICTS), CUTOFF_MS, tmp_path / "batch"
    ).rows
    job_factory = partial(
        FraudScoringJob, spark, tmp_path / "stream", str(tmp_path / "batch" / "model")
    )
    job_factory().seed(txns_df, CUTOFF_MS)
    job = run_in_batches(
        job_factory,
        split_into_edge_case_batches(row for row in ROWS if row.arrival_ms > CUTOFF_MS),
    )
    expected = rolling_average(txns_df, TtlWindow(WEEK_MS)).join(
        batch_scores, ["seq", "user_id"]
    )
    assert_rows_equal(
        job.read("scores"),
        collect_rows(
            expected.select(
                "seq", "user_id", "live_count", "average_value", "fraud_score"
            )
        ),
    )


@pytest.mark.parametrize(
    "verdicts",
    [[], [(seq, True, 0) for seq, *_ in VERDICTS]],
    ids=["none", "one-sided"],
)
def test_fraud_scores_are_valid_probabilities_with_empty_or_single_class_labels(
    spark, tmp_path, verdicts
):
    scores, metrics = fraud.train_and_score(
        create_df(spark, ROWS), create_verdicts_df(spark, verdicts), CUTOFF_MS, tmp_path
    )
    assert all(0 <= score <= 1 for *_, score in collect_rows(scores))
    assert metrics["area_under_roc"] is None


def test_anomaly_scores_are_finite_even_without_training_rows(spark, tmp_path):
    scores = anomaly.fit_and_score(
        create_df(spark, ROWS), create_verdicts_df(spark, []), -1, tmp_path
    ).rows
    assert sum(math.isfinite(score) for *_, score in collect_rows(scores)) == len(ROWS)


def test_next_amount_model_outperforms_average_baseline(stored, tmp_path):
    txns_df, _, cutoff_ms = stored
    predictions, metrics = predict_next_amounts(txns_df, cutoff_ms, tmp_path)
    amount, average, predicted = np.array(
        collect_rows(predictions.drop("seq", "user_id"))
    ).T
    model_error = np.median(abs(predicted - amount))
    baseline_error = np.median(abs(average - amount))
    assert model_error <= 0.85 * baseline_error
    assert [
        metrics["model_median_error"],
        metrics["average_median_error"],
    ] == pytest.approx([model_error, baseline_error], 0.01)


def test_next_amount_predictions_have_no_target_leakage(spark, tmp_path):
    expected, previous_by_user = [], {}
    for row in ROWS:
        if row.arrival_ms > CUTOFF_MS and row.user_id in previous_by_user:
            expected.append(
                (
                    *row[:3],
                    brute_force.mean(
                        brute_force.get_window_rows(
                            previous_by_user[row.user_id], ROWS, TtlWindow(WEEK_MS)
                        )
                    ),
                )
            )
        previous_by_user[row.user_id] = row
    predictions = predict_next_amounts(
        create_df(spark, ROWS), CUTOFF_MS, tmp_path / "as is"
    ).rows
    assert_rows_equal(predictions.drop("predicted_amount"), expected)

    perturbed_predictions = predict_next_amounts(
        create_df(spark, [*ROWS[:-1], ROWS[-1]._replace(amount=1e9)]),
        CUTOFF_MS,
        tmp_path / "altered",
    ).rows
    assert_rows_equal(
        perturbed_predictions.drop("amount"),
        collect_rows(predictions.drop("amount")),
        tolerance=1e-7,
    )


def test_segments_form_compact_clusters(stored):
    users = segment_users(stored[0], TTL_MS).toArrow().to_pandas()
    features = users[["log_count", "log_amount", "burst_share"]]
    points = (features / features.std()).to_numpy()
    segments = users["segment_id"].to_numpy()
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    assert ((points - centroids[segments]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


def test_segment_features_match_brute_force_and_identical_users_share_a_segment(spark):
    rows, expected = generate_edge_case_feed(112), []
    for user in {row.user_id for row in rows}:
        user_rows = [row for row in rows if row.user_id == user]
        in_burst = [
            len(brute_force.get_window_rows(row, user_rows, TtlWindow(TTL_MS))) > 1
            for row in user_rows
        ]
        expected.append(
            (
                user,
                math.log(len(user_rows)),
                np.mean([math.log1p(abs(r.amount)) for r in user_rows]),
                np.mean(in_burst),
            )
        )
    assert_rows_equal(
        segment_users(create_df(spark, rows), TTL_MS).drop("segment_id"), expected
    )

    identical_users_df = create_df(
        spark, [Txn(n, f"user{n}", 0.1, 0, 0) for n in range(9)]
    )
    assert collect_rows(
        segment_users(identical_users_df, TTL_MS).select("segment_id").distinct()
    ) == [(0,)]
