"""Parse the console logs of previous runs into typed records."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, regexp_extract, struct, when

from ebbtide.functions.evaluation import once
from ebbtide.functions.lines import (
    EXPIRY_LINE,
    PROGRESS_LINE,
    TRANSACTION_LINE,
    TRANSACTION_PREFIX,
)

_TEXT_PATTERN = r"(.*)"
_INTEGER_PATTERN = r"(-?\d+)"
_DECIMAL_PATTERN = r"(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)"

_LINE_KIND_SQL = """
    CASE
        WHEN reported_count IS NOT NULL THEN 'progress'
        WHEN ts_ms IS NOT NULL AND abs(amount) < double('inf') THEN if(user_id IS NULL, 'expiry', 'transaction')
        ELSE 'other'
    END
"""


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse log lines into one row per ``(run_id, line_no)``, with the line's ``kind`` and typed fields.

    A 'transaction' has ``user_id``, ``amount``, ``ts_ms`` and ``is_prefixed`` (logged by the all-user job).
    An 'expiry' has ``amount`` and ``ts_ms``, and a 'progress' line has ``reported_count``. A line is 'other' if
    it doesn't fully match a pattern, ignoring surrounding whitespace, or if its numbers are out of range.
    """
    transaction_pattern = _build_line_pattern(
        TRANSACTION_LINE,
        _TEXT_PATTERN,
        _DECIMAL_PATTERN,
        _INTEGER_PATTERN,
        optional_prefix=TRANSACTION_PREFIX,
    )
    expiry_pattern = _build_line_pattern(
        EXPIRY_LINE, _INTEGER_PATTERN, _DECIMAL_PATTERN
    )
    progress_pattern = _build_line_pattern(PROGRESS_LINE, _INTEGER_PATTERN)
    raw_fields = coalesce(
        _extract_groups(transaction_pattern, prefix=1, user_id=2, amount=3, ts_ms=4),
        _extract_groups(expiry_pattern, ts_ms=1, amount=2),
        _extract_groups(progress_pattern, reported_count=1),
    )
    typed_df = lines_df.select(
        "run_id", "line_no", once(raw_fields).alias("text")
    ).selectExpr(
        "run_id",
        "line_no",
        "text.user_id",
        "try_cast(text.amount AS double) AS amount",
        "try_cast(text.ts_ms AS bigint) AS ts_ms",
        "try_cast(text.reported_count AS bigint) AS reported_count",
        "text.prefix != '' AS is_prefixed",
    )
    field_exprs = [
        f"if(kind = 'other', NULL, {name}) AS {name}" for name in typed_df.columns[2:]
    ]
    # Duplicates are exact copies, so deduplicate after parsing to keep long unmatched lines out of the shuffle.
    return (
        typed_df.withColumn("kind", expr(_LINE_KIND_SQL))
        .selectExpr("run_id", "line_no", "kind", *field_exprs)
        .distinct()
    )


def select_transactions(parsed_df: DataFrame) -> DataFrame:
    """Filter parsed log lines to transactions."""
    return parsed_df.filter("kind = 'transaction'").drop("kind", "reported_count")


def _build_line_pattern(
    template: str, *field_patterns: str, optional_prefix: str = ""
) -> str:
    prefix_pattern = f"({re.escape(optional_prefix)})?" if optional_prefix else ""
    return rf"(?s)\A\s*+{prefix_pattern}{re.escape(template) % field_patterns}\s*+\z"


def _extract_groups(pattern: str, **group_indices: int) -> Column:
    """Extract the capture groups of ``pattern`` into a struct of strings, or null if the line doesn't match."""
    fields = [
        (
            regexp_extract("line_text", pattern, group_indices[name])
            if name in group_indices
            else expr("string(NULL)")
        ).alias(name)
        for name in ("prefix", "user_id", "amount", "ts_ms", "reported_count")
    ]
    return when(col("line_text").rlike(pattern), struct(*fields))
