"""Ingestion of raw messages into stored transaction tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ebbtide.sources.messages import (
    get_latest_valid,
    parse_messages,
    select_quarantined,
    select_valid,
)
from ebbtide.sources.records import RECORD_COLUMNS
from ebbtide.storage.scratch import materialize
from ebbtide.storage.versions import VersionedTables


def ingest(messages: DataFrame, folder: str | os.PathLike) -> DataFrame:
    """Parse messages once, and write new ``transactions`` and ``quarantine`` tables in ``folder``.

    Returns every delivered message with its ``status`` and, if that is 'ok', its parsed fields.
    """
    parsed_df = materialize(
        parse_messages(messages).withColumn(
            "payload", expr("if(status = 'ok', NULL, payload)")
        )
    )
    select_valid(parsed_df).write.parquet(f"{os.fspath(folder)}/transactions")
    select_quarantined(parsed_df).write.parquet(f"{os.fspath(folder)}/quarantine")
    return parsed_df.drop("payload")


class TransactionHistory:
    """Stores the latest version of each transaction, keyed by ``seq``, and a quarantine table of rejected messages.

    ``change_kind`` records the last change to a row: 'kept' (unchanged since the initial load), 'inserted' or 'updated'.
    """

    def __init__(self, spark: SparkSession, folder: str | os.PathLike) -> None:
        self._tables = VersionedTables(spark, folder)

    def exists(self) -> bool:
        return bool(self._tables.numbers())

    def load(self, transactions: DataFrame) -> None:
        """Initialize the history table with ``transactions``, including incomplete ones."""
        with self._tables.update() as update:
            update.replace(
                "history",
                transactions.select(*RECORD_COLUMNS, lit("kept").alias("change_kind")),
            )

    def merge(self, messages: DataFrame) -> None:
        """Upsert the latest valid message per ``seq``, unless the stored row arrived at the same time or later.

        The merge is idempotent for both the history and the quarantine table.
        """
        parsed_df = materialize(parse_messages(messages))
        stored_df = self.read().selectExpr("seq", "arrival_ms AS stored_ms")
        changes_df = materialize(
            get_latest_valid(parsed_df)
            .join(stored_df, "seq", "left")
            .filter("stored_ms IS NULL OR arrival_ms > stored_ms")
            .selectExpr(
                *RECORD_COLUMNS,
                "if(stored_ms IS NULL, 'inserted', 'updated') AS change_kind",
            )
        )
        with self._tables.update() as update:
            rejected_df, quarantine_df = select_quarantined(
                parsed_df
            ), update.saved.read("quarantine")
            if quarantine_df is not None:
                join_condition = [
                    rejected_df[name].eqNullSafe(quarantine_df[name])
                    for name in rejected_df.columns
                ]
                rejected_df = rejected_df.join(
                    quarantine_df, join_condition, "left_anti"
                )
            update.replace(
                "quarantine", rejected_df, keeping=update.saved.parts("quarantine")
            )
            update.upsert("history", changes_df, "seq")

    def read(self) -> DataFrame:
        return self._tables.read("history")

    def quarantine(self) -> DataFrame:
        return self._tables.read("quarantine")
