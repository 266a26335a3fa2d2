"""Strict parsing of raw JSON messages. Only the rare payloads the JVM can't parse reliably fall back to Python."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    from_json,
    lit,
    regexp_replace,
    struct,
)

from ebbtide.functions.evaluation import once
from ebbtide.sources.records import RECORD_COLUMNS
from ebbtide.sources.unlimited_json import ESCAPE_CHAR, parse_json_fields

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_ENVELOPE_SCHEMA = "items array<struct<_userId: string, _amount: string, _timestamp: string, seal: boolean>>, error string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

_MESSAGE_FIELDS_SQL = """
    if(message IS NULL, NULL, struct(
        if(startswith(message._userId, '_'), substr(message._userId, 2), NULL) AS user_id,
        try_cast(message._amount AS double) AS amount,
        try_cast(message._timestamp AS bigint) AS ts_ms))
"""

# A payload of up to 1,000 bytes can't exceed any limit of the JVM's JSON parser.
_NEEDS_FALLBACK_SQL = rf"""
    message IS NULL AND octet_length(payload) > 1000
    OR contains(message.user_id, '?') AND payload RLIKE r'\\u[dD][89a-fA-F]'
    OR contains(message.user_id, '{ESCAPE_CHAR}')
"""

_STATUS_SQL = """
    CASE
        WHEN message IS NULL THEN 'malformed'
        WHEN user_id IS NULL THEN 'bad_user'
        WHEN amount IS NULL OR abs(amount) >= double('inf') THEN 'bad_amount'
        WHEN ts_ms IS NULL THEN 'bad_timestamp'
        ELSE 'ok'
    END
"""


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse batch or streaming payloads, adding ``status`` and, if it is 'ok', ``user_id``, ``amount`` and ``ts_ms``.

    The other statuses are 'malformed' (not exactly one standard JSON object), 'bad_user' (``userId`` isn't
    a string), 'bad_amount' (``amount`` isn't a finite number) and 'bad_timestamp' (``timestamp`` isn't an
    integer literal within 64 bits). For duplicate keys, the last value is used. There is no limit on nesting depth
    or on the length of a number, key or string.
    """
    jvm_parsed_df = _with_parsed_message(messages_df).withColumn(
        "message", expr(_MESSAGE_FIELDS_SQL)
    )
    fallback_message = parse_json_fields(
        expr(f"if({_NEEDS_FALLBACK_SQL}, payload, NULL)")
    )
    typed_df = jvm_parsed_df.withColumn(
        "message", coalesce(fallback_message, "message")
    ).select("*", "message.*")
    validated_df = typed_df.withColumn("status", once(expr(_STATUS_SQL)))
    field_exprs = [
        f"if(status = 'ok', {name}, NULL) AS {name}"
        for name in ("user_id", "amount", "ts_ms")
    ]
    return validated_df.selectExpr(*messages_df.columns, "status", *field_exprs)


def select_valid(parsed_df: DataFrame) -> DataFrame:
    """Return all valid messages as transaction records."""
    return parsed_df.filter("status = 'ok'").select(*RECORD_COLUMNS)


def select_quarantined(parsed_df: DataFrame) -> DataFrame:
    """Return invalid messages with their payload and rejection ``reason``."""
    return parsed_df.filter("status != 'ok'").selectExpr(
        "seq", "arrival_ms", "payload", "status AS reason"
    )


def get_earliest_valid(parsed_df: DataFrame) -> DataFrame:
    """Return the earliest valid message for each ``seq``, breaking ties by minimum payload."""
    return _deduplicate_by_seq(parsed_df, F.min(_delivery_struct()))


def get_latest_valid(parsed_df: DataFrame) -> DataFrame:
    """Return the latest valid message for each ``seq``, breaking ties by maximum payload."""
    return _deduplicate_by_seq(parsed_df, F.max(_delivery_struct()))


def _with_parsed_message(messages_df: DataFrame) -> DataFrame:
    """Add the payload's fields as a ``message`` struct, which is null unless the payload is exactly one JSON object.

    Spark's JSON reader returns the same string for "7" and 7, and ignores anything after the first value. To detect
    both cases, every string in the payload, including keys, is prefixed with an underscore, and the payload is parsed
    as the first of two array items. The second is a sentinel with an unprefixed key, which no payload can forge.
    """
    prefixed_payload = regexp_replace("payload", _JSON_STRING_PATTERN, '"_$1')
    envelope_json = concat(lit('{"items":['), prefixed_payload, lit(',{"seal":true}]}'))
    is_well_formed_sql = "envelope.error IS NULL AND get(envelope.items, 1).seal"
    envelope_df = messages_df.withColumn(
        "envelope", from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    return envelope_df.withColumn(
        "message", expr(f"if({is_well_formed_sql}, get(envelope.items, 0), NULL)")
    )


def _delivery_struct() -> Column:
    return struct("arrival_ms", "payload", "user_id", "amount", "ts_ms")


def _deduplicate_by_seq(parsed_df: DataFrame, agg_expr: Column) -> DataFrame:
    deduplicated_df = (
        parsed_df.filter("status = 'ok'").groupBy("seq").agg(agg_expr.alias("delivery"))
    )
    return deduplicated_df.select("seq", "delivery.*").select(*RECORD_COLUMNS)
