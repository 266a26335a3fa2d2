"""The transaction record schema, with source column mapping and record validation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    raise_error,
    when,
)

from ebbtide.functions.instants import to_epoch_ms

RECORD_COLUMNS = ("seq", "user_id", "amount", "ts_ms", "arrival_ms")


@dataclass(frozen=True)
class ColumnMapping:
    """Source column names for the transaction fields. Without ``arrival``, arrival time defaults to event time."""

    seq: str
    user: str
    amount: str
    time: str
    arrival: str | None = None


def is_complete() -> Column:
    """Return a predicate that is true when the user, amount and timestamp are all non-null."""
    return expr("user_id IS NOT NULL AND amount IS NOT NULL AND ts_ms IS NOT NULL")


def complete(df: DataFrame) -> DataFrame:
    """Return the complete records, which the averaging jobs accept. NaN and infinite amounts are kept."""
    return df.filter(is_complete())


def finite(df: DataFrame) -> DataFrame:
    """Return the complete records with a finite amount, which are the input to features, alerts and models."""
    return complete(df).filter("abs(amount) < double('inf')")


def select_rejected(df: DataFrame) -> DataFrame:
    """Return the incomplete records, with the first missing field as ``reason``."""
    reason = coalesce(
        *(
            when(isnull(name), f"missing_{name}")
            for name in ("user_id", "amount", "ts_ms")
        )
    )
    return df.filter(~is_complete()).withColumn("reason", reason)


def to_transactions(
    source_df: DataFrame, mapping: ColumnMapping, strict: bool = False
) -> DataFrame:
    """Map a batch or streaming DataFrame to the transaction schema.

    Rows with a null user, amount or time are dropped; with ``strict`` they fail the query instead.
    """

    def column_to_epoch_ms(col_name: str) -> Column:
        return to_epoch_ms(col(col_name), source_df.select(col_name).schema[0].dataType)

    event_time = column_to_epoch_ms(mapping.time)
    records_df = source_df.select(
        col(mapping.seq).cast("long").alias("seq"),
        col(mapping.user).cast("string").alias("user_id"),
        col(mapping.amount).cast("double").alias("amount"),
        event_time.alias("ts_ms"),
        (
            coalesce(column_to_epoch_ms(mapping.arrival), event_time)
            if mapping.arrival
            else event_time
        ).alias("arrival_ms"),
    )
    if not strict:
        return complete(records_df)
    error_message = concat_ws(
        " ",
        lit("null user, amount or time in the row with seq"),
        col("seq").cast("string"),
    )
    return records_df.filter(
        when(is_complete(), True).otherwise(raise_error(error_message))
    )
