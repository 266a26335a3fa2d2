"""Declared schemas of the input tables, and readers for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TRANSACTION_SCHEMA = (
    "seq bigint, user_id string, amount double, ts_ms bigint, arrival_ms bigint"
)
MESSAGE_SCHEMA = "seq bigint, arrival_ms bigint, payload string"
LOOKUP_SCHEMA = "lookup_id bigint, user_id string, as_of_ms bigint, ttl_ms bigint"

SCHEMAS = {
    "txns": TRANSACTION_SCHEMA,
    "txn_ticks": TRANSACTION_SCHEMA,
    "txn_messages": MESSAGE_SCHEMA,
    "window_lookups": LOOKUP_SCHEMA,
    "console_lines": "run_id bigint, line_no bigint, line_text string",
    "fraud_labels": "seq bigint, is_fraud boolean, decided_ms bigint",
    "saved_windows": (
        "piece_id bigint, user_id string, saved_ms bigint, running_sum double, "
        "entries array<struct<ts_ms: bigint, amount: double>>"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str = TRANSACTION_SCHEMA,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files that land in ``folder`` or its subfolders, oldest first."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)
