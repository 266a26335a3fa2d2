"""Test that a micro-batch's shuffle and write volume depends on its input, not on the size of the job's history."""

import json

import pytest

from ebbtide.functions.instants import WEEK_MS
from ebbtide.session import overridden
from ebbtide.streaming.averages import AverageTableJob, LatestAverageJob
from ebbtide.streaming.bounded import BucketedAverageJob
from ebbtide.streaming.lookups import LookupJob
from ebbtide.streaming.repeats import DedupAverageJob, MessageAverageJob
from tests.support.feeds import TTL_MS, Txn, create_df

GAP_MS = 10_000


def as_message(row):
    return [
        (
            row.seq,
            row.arrival_ms,
            json.dumps({"userId": row.user_id, "amount": 1, "timestamp": row.ts_ms}),
        )
    ]


def with_lagging_request(row):
    return [
        row,
        (None, row.user_id, None, None, None, row.seq, row.arrival_ms - 2 * GAP_MS),
    ]


JOBS = {
    "table": (AverageTableJob, WEEK_MS, lambda row: [row]),
    "latest": (LatestAverageJob, TTL_MS, lambda row: [row]),
    "bucketed": (BucketedAverageJob, WEEK_MS, lambda row: [row]),
    "messages": (MessageAverageJob, TTL_MS, as_message),
    "lookups": (LookupJob, TTL_MS, with_lagging_request),
}


def count_shuffled_and_written_rows(spark, job_group, action):
    sc = spark.sparkContext
    sc.setJobGroup(job_group, "a measured batch")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # Spark evicts skipped stages from its status store early, so their info may be missing.
    executed_ids = [
        info.stageId
        for info in map(tracker.getStageInfo, stage_ids)
        if info and info.numCompletedTasks
    ]
    return sum(
        attempt.shuffleWriteRecords() + attempt.outputRecords()
        for attempt in map(store.lastStageAttempt, executed_ids)
    )


@pytest.mark.parametrize("name", JOBS)
def test_single_row_batch_cost_is_independent_of_history_size(spark, tmp_path, name):
    job_class, ttl_ms, to_input = JOBS[name]

    def measure_batch_cost(history_size):
        job = job_class(spark, tmp_path / str(history_size), ttl_ms)
        *history, last = (
            Txn(2 * n, f"user{n}", 1.0, n * GAP_MS, n * GAP_MS)
            for n in range(history_size + 1)
        )
        job.apply_batch(
            create_df(
                spark,
                [item for row in history for item in to_input(row)],
                job.input_schema,
            ),
            0,
        )
        batch = create_df(
            spark, to_input(last._replace(seq=1, user_id="user3")), job.input_schema
        )
        return count_shuffled_and_written_rows(
            spark, job.folder.path, lambda: job.apply_batch(batch, 1)
        )

    assert 0 < measure_batch_cost(3000) <= measure_batch_cost(20) + 20


def test_stale_row_skips_deduplication_lookup(spark, tmp_path):
    job = DedupAverageJob(spark, tmp_path, WEEK_MS)
    job.apply_batch(create_df(spark, [Txn(n, "a", 1.0, n, n) for n in range(3000)]), 0)
    batch = create_df(
        spark, [Txn(3000, "a", 1.0, -WEEK_MS, 3000), Txn(3001, "a", 1.0, 3001, 3001)]
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            0
            < count_shuffled_and_written_rows(
                spark, job.folder.path, lambda: job.apply_batch(batch, 1)
            )
            < 300
        )
