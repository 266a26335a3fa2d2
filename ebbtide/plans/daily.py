"""Incremental daily loads of a day-partitioned table of per-user averages."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ebbtide.plans.days import filter_by_arrival_day, to_epoch_day, split_by_day
from ebbtide.sources.records import finite
from ebbtide.storage.versions import VersionedTables
from ebbtide.streaming.window_state import WindowState
from ebbtide.window import TtlWindow

_SCHEMA = "seq bigint, user_id string, live_count bigint, average_value double, arrival_day date"
_MAX_CONCURRENT_DAY_WRITES = 3


class DailyAverages:
    """Maintains ``<folder>/averages``, partitioned by arrival day, and end-of-day window state in ``<folder>/state``.

    Each load starts from the previous day's state and writes only its own partition and its own
    state. Loads are therefore idempotent: any day can be rerun, even after a partial failure.
    """

    def __init__(
        self, spark: SparkSession, folder: str | os.PathLike, ttl_ms: int
    ) -> None:
        self._spark = spark
        self._averages = f"{os.fspath(folder)}/averages"
        self._state = VersionedTables(
            spark, f"{os.fspath(folder)}/state", keep_history=True
        )
        self._windows = WindowState(TtlWindow(ttl_ms))

    def load_day(self, feed: DataFrame, day: date) -> None:
        """Load the rows of ``feed`` that arrived on the UTC date ``day``. New days must be loaded oldest first."""
        self._write(self._advance(feed, day))

    def backfill(self, feed: DataFrame) -> None:
        """Load every day of ``feed``."""
        # Each day depends only on the previous day's state, so the averages can be written in the background.
        with ThreadPoolExecutor(_MAX_CONCURRENT_DAY_WRITES) as pool:
            futures = []
            for day, day_df in split_by_day(finite(feed)):
                averages = self._advance(day_df, day)
                futures.append(
                    pool.submit(
                        inheritable_thread_target(self._spark)(self._write), averages
                    )
                )
            for future in futures:
                future.result()

    def read(self) -> DataFrame:
        """Return the averages for all loaded days."""
        if not self._state.numbers():
            return self._spark.createDataFrame([], _SCHEMA)
        return self._spark.read.schema(_SCHEMA).parquet(self._averages)

    def _advance(self, feed: DataFrame, day: date) -> DataFrame:
        """Save the window state as of the end of ``day``, and return that day's averages."""
        epoch_day = to_epoch_day(day)
        loaded_days = self._state.numbers()
        if loaded_days and epoch_day < loaded_days[-1] and epoch_day not in loaded_days:
            raise ValueError(
                f"later days were loaded without {day}, so their averages would not include it"
            )
        day_df = filter_by_arrival_day(finite(feed), day)
        with self._state.update(epoch_day) as state:
            averages = self._windows.advance(state, day_df).averages()
        return averages.selectExpr(
            "seq",
            "user_id",
            "live_count",
            "average_value",
            f"DATE '{day}' AS arrival_day",
        )

    def _write(self, averages: DataFrame) -> None:
        writer = averages.write.partitionBy("arrival_day").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self._averages)
