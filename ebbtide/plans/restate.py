"""A published table of event-time rolling averages that is restated when late-arriving rows affect it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, sequence

from ebbtide.functions.instants import saturating_elapsed_ms, floor_div
from ebbtide.operators.joins import skew_join
from ebbtide.operators.rolling import rolling_average
from ebbtide.storage.scratch import materialize
from ebbtide.storage.versions import VersionedTables
from ebbtide.window import TtlWindow

_INPUT_COLUMNS = ("seq", "user_id", "amount", "ts_ms")
_STORED_COLUMNS = (*_INPUT_COLUMNS, "live_count", "average_value")


class PublishedAverages:
    """Stores each transaction with its user's rolling average in event-time order, over all rows received so far."""

    def __init__(
        self, spark: SparkSession, folder: str | os.PathLike, ttl_ms: int
    ) -> None:
        self._tables = VersionedTables(spark, folder)
        self._window = TtlWindow(ttl_ms)

    def exists(self) -> bool:
        return bool(self._tables.numbers())

    def publish(self, df: DataFrame) -> None:
        """Fully refresh the table from ``df``, which must contain only finite rows."""
        with self._tables.update() as update:
            update.facts["ttl_ms"] = self._window.ttl_ms
            update.replace(
                "averages",
                rolling_average(df, self._window, clock="ts_ms").select(
                    *_STORED_COLUMNS
                ),
            )

    def merge(self, df: DataFrame) -> DataFrame:
        """Insert the new rows of ``df``, which must be finite, and restate the rows whose windows include them.

        Returns the changes, with ``change_kind``, ``old_average`` and ``new_average``; empty for a repeated merge.
        """
        stored_df = self.read()
        published_ttl_ms = self._tables.latest().facts["ttl_ms"]
        if published_ttl_ms != self._window.ttl_ms:
            raise ValueError(
                f"the table was published with a TTL of {published_ttl_ms} ms; publish it anew instead"
            )
        new_df = materialize(
            df.select(*_INPUT_COLUMNS).join(stored_df, "seq", "left_anti")
        )
        old_metric_exprs = ("live_count AS old_count", "average_value AS old_average")
        nearby_df = self._within_reach(stored_df, new_df).selectExpr(
            *_INPUT_COLUMNS, *old_metric_exprs
        )
        affected_df = materialize(
            new_df.unionByName(nearby_df, allowMissingColumns=True)
        )
        # The earliest nearby rows are only lookback for later windows. Their own are truncated, so their counts never grow.
        recomputed_df = rolling_average(affected_df, self._window, clock="ts_ms")
        changes_df = materialize(
            recomputed_df.filter("live_count > coalesce(old_count, 0)").drop("live_sum")
        )
        if not changes_df.isEmpty():
            with self._tables.update() as update:
                update.upsert("averages", changes_df.select(*_STORED_COLUMNS), "seq")
        change_kind_sql = "if(old_count IS NULL, 'inserted', 'restated') AS change_kind"
        return changes_df.selectExpr(
            "seq",
            "user_id",
            change_kind_sql,
            "old_average",
            "average_value AS new_average",
        )

    def read(self) -> DataFrame:
        """Return the table as of the last publish or merge."""
        return self._tables.read("averages")

    def _within_reach(self, stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the stored rows within about one TTL of a new row's event time for the same user.

        New event times are bucketed into TTL-length periods, so one very old row doesn't select all later rows.
        """
        period = floor_div(col("ts_ms"), self._window.ttl_ms)
        time_ranges_df = (
            new_df.withColumn("period", explode(sequence(period - 1, period + 1)))
            .groupBy("user_id", "period")
            .agg(F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"))
        )
        candidates_df = skew_join(
            stored_df.withColumn("period", period),
            materialize(time_ranges_df),
            ["user_id", "period"],
        )
        distance_ms = greatest(
            saturating_elapsed_ms(col("ts_ms"), col("first_ms")),
            saturating_elapsed_ms(col("last_ms"), col("ts_ms")),
        )
        return candidates_df.filter(distance_ms < self._window.ttl_ms)
