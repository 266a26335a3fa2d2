"""Helpers for filtering and partitioning a feed by UTC arrival day."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame

from ebbtide.functions.instants import DAY_MS, arrival_day
from ebbtide.storage.folder import HadoopFolder
from ebbtide.storage.scratch import SMALL_ROW_GROUP_OPTIONS, create_scratch_path


def to_epoch_day(day: date) -> int:
    return (day - date(1970, 1, 1)).days


def filter_by_arrival_day(df: DataFrame, day: date) -> DataFrame:
    start_ms = to_epoch_day(day) * DAY_MS
    return df.filter(f"arrival_ms >= {start_ms} AND arrival_ms < {start_ms + DAY_MS}")


def split_by_day(df: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield each day and its rows, oldest first. The input is partitioned once to avoid a full scan per day."""
    spark = df.sparkSession
    staging_dir = HadoopFolder(spark, create_scratch_path(spark, "days"))
    df.select("*", arrival_day()).write.options(**SMALL_ROW_GROUP_OPTIONS).partitionBy(
        "arrival_day"
    ).parquet(staging_dir.path)
    for partition in staging_dir.names():
        day = date.fromisoformat(partition.removeprefix("arrival_day="))
        yield day, spark.read.schema(df.schema).parquet(staging_dir.child(partition))
