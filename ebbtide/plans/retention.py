"""Nightly TTL enforcement on a stored history, keeping daily totals of the purged rows."""

from __future__ import annotations

import os
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ebbtide.functions.instants import DAY_MS, floor_div
from ebbtide.functions.tally import ExactAccumulator
from ebbtide.operators.profile import profile
from ebbtide.plans.days import filter_by_arrival_day, to_epoch_day, split_by_day
from ebbtide.sources.records import RECORD_COLUMNS, finite
from ebbtide.sources.tables import TRANSACTION_SCHEMA
from ebbtide.storage.versions import Version, VersionedTables

_DAY_TABLE_PREFIX = "stamped_"
_OFF_DAY_TABLE = "strays"


class RetainedHistory:
    """Retains finite transactions for ``ttl_days`` by event time, and rolls up older ones per user and event day.

    Nearly all rows arrive on their event day. These are written once to a table for that day and purged by
    dropping that table. Only the late and future-dated rows in the off-day table are rewritten each night. Each run
    is idempotent and updates the history and the totals atomically.
    """

    def __init__(
        self, spark: SparkSession, folder: str | os.PathLike, ttl_days: int = 7
    ) -> None:
        if ttl_days < 1:
            raise ValueError("ttl_days must be positive")
        self._spark = spark
        self._tables = VersionedTables(spark, folder)
        self._ttl_days = ttl_days

    def run_day(self, feed: DataFrame, day: date) -> None:
        """Add the rows of ``feed`` that arrived on the UTC date ``day``, then purge as of its last millisecond."""
        epoch_day = to_epoch_day(day)
        processed_days = self._tables.latest().facts.get("days", [])
        if epoch_day in processed_days:
            return
        if processed_days and epoch_day < processed_days[-1]:
            raise ValueError(
                f"later days were run without {day}; days must be run oldest first"
            )
        day_df = filter_by_arrival_day(finite(feed), day).select(*RECORD_COLUMNS)
        last_expired_day = epoch_day - self._ttl_days
        is_expired = col("ts_ms") < (last_expired_day + 1) * DAY_MS
        is_on_time = col("ts_ms").between(
            epoch_day * DAY_MS, (epoch_day + 1) * DAY_MS - 1
        )
        with self._tables.update() as update:
            accumulator = profile(day_df, ["amount"]).tally.widened(
                update.facts.get("places", {})
            )
            update.facts.update(
                days=[*processed_days, epoch_day], places=accumulator.places
            )
            off_day_df = update.saved.plus(_OFF_DAY_TABLE, day_df.filter(~is_on_time))
            update.replace(f"{_DAY_TABLE_PREFIX}{epoch_day}", day_df.filter(is_on_time))
            update.replace(_OFF_DAY_TABLE, off_day_df.filter(~is_expired))
            purged_df = off_day_df.filter(is_expired)
            for table_name in _list_day_tables(update.saved):
                if int(table_name.removeprefix(_DAY_TABLE_PREFIX)) <= last_expired_day:
                    purged_df = purged_df.union(update.saved.read(table_name))
                    del update.tables[table_name]
            totals_df = _aggregate_daily_totals(
                _with_aggregate_inputs(purged_df, accumulator, day), accumulator
            )
            update.append(
                "totals",
                totals_df,
                lambda partials_df: _aggregate_daily_totals(partials_df, accumulator),
            )

    def backfill(self, feed: DataFrame) -> None:
        """Process every day on which a finite row of ``feed`` arrived."""
        for day, day_df in split_by_day(finite(feed)):
            self.run_day(day_df, day)

    def history(self) -> DataFrame:
        """Return the transactions that have not been purged."""
        return self._history(self._tables.latest())

    def daily_averages(self) -> DataFrame:
        """Return averages per user and ``stamp_day``, over both purged and retained rows.

        ``last_purge_day`` is null if none of the group's rows have been purged.
        """
        version = self._tables.latest()
        accumulator = ExactAccumulator(version.facts.get("places", {"amount": []}))
        return _aggregate_daily_totals(
            version.plus(
                "totals",
                _with_aggregate_inputs(self._history(version), accumulator, None),
            ),
            accumulator,
        ).select(
            "user_id",
            "stamp_day",
            accumulator.count().alias("txn_count"),
            (accumulator.total("amount") / accumulator.count()).alias("average_value"),
            "last_purge_day",
        )

    def _history(self, version: Version) -> DataFrame:
        if version.number is None:
            return self._spark.createDataFrame([], TRANSACTION_SCHEMA)
        return reduce(
            DataFrame.union,
            map(version.read, [_OFF_DAY_TABLE, *_list_day_tables(version)]),
        )


def _list_day_tables(version: Version) -> list[str]:
    return [name for name in version.tables if name.startswith(_DAY_TABLE_PREFIX)]


def _with_aggregate_inputs(
    df: DataFrame, tally: ExactAccumulator, purge_day: date | None
) -> DataFrame:
    day_columns = {
        "stamp_day": floor_div(col("ts_ms"), DAY_MS),
        "last_purge_day": lit(purge_day).cast("date"),
    }
    return df.withColumns({**day_columns, **tally.parts()})


def _aggregate_daily_totals(
    partials_df: DataFrame, tally: ExactAccumulator
) -> DataFrame:
    return partials_df.groupBy("user_id", "stamp_day").agg(
        F.max("last_purge_day").alias("last_purge_day"), *tally.sums()
    )
