"""Heavy-hitter detection: find the users who dominate a day's traffic, in bounded memory.

Each task pre-aggregates its rows into one Misra-Gries sketch per day before the shuffle, and the sketches
are merged in Spark's state store. With ``k`` counters, a count is never overestimated and is underestimated
by at most ``1 / (k + 1)`` of the day's rows, regardless of how often sketches are merged (Agarwal et al.,
"Mergeable Summaries").
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from heapq import nlargest

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, map_from_arrays, max_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from ebbtide.functions.instants import arrival_day
from ebbtide.operators.arrow import register_pickle_by_value
from ebbtide.sources.records import complete
from ebbtide.streaming.job import StreamingJob

_SKETCH_SCHEMA = "day_count bigint, users array<string>, counts array<bigint>"
_DAILY_SKETCH_SCHEMA = f"arrival_day date, {_SKETCH_SCHEMA}"


class _FrequencySketch:
    """A Misra-Gries sketch holding a day's exact row count and lower bounds on its most frequent users' counts."""

    def __init__(self, counters: int) -> None:
        self.counters = counters
        self.day_count = 0
        self.counts: Counter[str] = Counter()

    def add(self, row_count: int, users: Iterable[str], counts: Iterable[int]) -> None:
        self.day_count += int(row_count)
        self.counts.update(dict(zip(users, map(int, counts))))
        if len(self.counts) > self.counters:
            decrement = nlargest(self.counters + 1, self.counts.values())[-1]
            self.counts = Counter(
                {
                    user: count - decrement
                    for user, count in self.counts.items()
                    if count > decrement
                }
            )

    def fields(self) -> dict:
        return {
            "day_count": self.day_count,
            "users": list(self.counts),
            "counts": list(self.counts.values()),
        }


class HeavyHittersJob(StreamingJob):
    """Reports every user with more than ``share`` of a day's rows, and no user with less than ``0.75 * share``."""

    # Use few partitions: the state is one small row per day, and each state partition costs a commit in every batch.
    query_settings = {"spark.sql.shuffle.partitions": "4"}

    def __init__(
        self, spark: SparkSession, folder: str | os.PathLike, share: float = 0.01
    ) -> None:
        super().__init__(spark, folder)
        if not 0 < share < 1:
            raise ValueError("share must lie between 0 and 1")
        self.share = share

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        counters = math.ceil(4 / self.share)
        sketch_partition = partial(
            _build_sketches,
            counters=counters,
            schema=to_arrow_schema(StructType.fromDDL(_DAILY_SKETCH_SCHEMA)),
        )
        register_pickle_by_value()
        sketches_df = (
            complete(stream_df)
            .select(arrival_day(), "user_id")
            .mapInArrow(sketch_partition, _DAILY_SKETCH_SCHEMA)
            .groupBy("arrival_day")
            .applyInPandasWithState(
                lambda key, pdf_iter, state: _merge(key, pdf_iter, state, counters),
                _DAILY_SKETCH_SCHEMA,
                _SKETCH_SCHEMA,
                "append",
                GroupStateTimeout.NoTimeout,
            )
        )
        return sketches_df.writeStream.format("parquet").option(
            "path", self.folder.child("summaries")
        )

    def heavy_users(self) -> DataFrame:
        """Return each day's heavy hitters so far, with their ``estimated_count`` and the exact ``day_count``."""
        latest_sketch = max_by(
            struct("day_count", map_from_arrays("users", "counts").alias("counts")),
            "day_count",
        )
        return (
            self.spark.read.schema(_DAILY_SKETCH_SCHEMA)
            .parquet(self.folder.child("summaries"))
            .groupBy("arrival_day")
            .agg(latest_sketch.alias("latest"))
            .select(
                "arrival_day",
                "latest.day_count",
                explode("latest.counts").alias("user_id", "estimated_count"),
            )
            .where(col("estimated_count") > col("day_count") * (0.75 * self.share))
            .select("arrival_day", "user_id", "day_count", "estimated_count")
        )


def _build_sketches(
    batches: Iterator[pa.RecordBatch], counters: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    sketches_by_day = defaultdict(lambda: _FrequencySketch(counters))
    for batch in batches:
        user_counts = (
            pa.table(batch)
            .group_by(["arrival_day", "user_id"], use_threads=False)
            .aggregate([([], "count_all")])
        )
        for day, day_pdf in user_counts.to_pandas().groupby("arrival_day"):
            sketches_by_day[day].add(
                day_pdf["count_all"].sum(), day_pdf["user_id"], day_pdf["count_all"]
            )
    rows = [
        {"arrival_day": day, **sketch.fields()}
        for day, sketch in sketches_by_day.items()
    ]
    yield pa.RecordBatch.from_pylist(rows, schema)


def _merge(
    key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState, counters: int
) -> Iterator[pd.DataFrame]:
    sketch = _FrequencySketch(counters)
    if state.exists:
        sketch.add(*state.get)
    for pdf in pdf_iter:
        for fields in zip(pdf["day_count"], pdf["users"], pdf["counts"]):
            sketch.add(*fields)
    state.update(tuple(sketch.fields().values()))
    yield pd.DataFrame([{"arrival_day": key[0], **sketch.fields()}])
