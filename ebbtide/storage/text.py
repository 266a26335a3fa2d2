"""Text file writers for the jobs' console output lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ebbtide.functions.lines import (
    AVERAGE_PREFIX,
    TRANSACTION_PREFIX,
    average_line,
    transaction_line,
)


def write_transaction_lines(
    transactions_df: DataFrame, folder: str, prefixed: bool = False
) -> DataFrame:
    """Write one line per transaction to a new folder, and return the transactions with a ``line_text`` column.

    If ``prefixed`` is set, each line starts with the prefix used by the all-user job.
    """
    return _write(
        transactions_df.select(
            "*", transaction_line(TRANSACTION_PREFIX if prefixed else "")
        ),
        folder,
    )


def write_average_lines(
    averages_df: DataFrame, folder: str, prefixed: bool = False
) -> DataFrame:
    """Write one line per average to a new folder, and return the averages with a ``line_text`` column.

    If ``prefixed`` is set, each line starts with the prefix used by the all-user job.
    """
    return _write(
        averages_df.select("*", average_line(AVERAGE_PREFIX if prefixed else "")),
        folder,
    )


def _write(df: DataFrame, folder: str) -> DataFrame:
    df.select("line_text").write.text(folder)
    return df
