"""Helpers for running streaming jobs one micro-batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from ebbtide.streaming.job import MicroBatchJob
from tests.support.feeds import create_df


def run_in_batches(
    job_factory: Callable[[], MicroBatchJob],
    batches: Iterable[Sequence],
    first_id: int = 0,
) -> MicroBatchJob:
    """Apply each batch twice, with a new job instance each time, to simulate retries and restarts."""
    for batch_id, rows in enumerate(batches, start=first_id):
        for _ in range(2):
            job = job_factory()
            job.apply_batch(
                create_df(job.spark, rows[::-1], job.input_schema), batch_id
            )
    return job_factory()
