"""Fallback parser for the rare payloads that Spark's JSON reader can't parse correctly.

Spark's reader rejects deep nesting and very long numbers, field names and strings, all of which are valid JSON. It
also replaces every unpaired surrogate with a question mark, which would make distinct user IDs collide.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from ebbtide.operators.arrow import register_pickle_by_value

# A noncharacter, which Unicode reserves for internal use.
ESCAPE_CHAR = "\uffff"

_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]|[^"\[\]{}]+', re.DOTALL)
_NEEDS_ESCAPE_PATTERN = re.compile("[\ud800-\udfff]|\uffff(?=d[89a-f][0-9a-f]{2}|ffff)")


def parse_json_fields(payload: Column) -> Column:
    """Parse a JSON payload into a struct of ``user_id``, ``amount`` and ``ts_ms``.

    A field is null if it is missing or has the wrong type. The struct is null unless the payload is one JSON object.

    UTF-8 can't encode an unpaired surrogate, so in a user ID it is escaped as :data:`ESCAPE_CHAR` plus four hex
    digits. If an ID already contains such a sequence, its :data:`ESCAPE_CHAR` is escaped too, to avoid collisions.
    """

    def parse_batch(payloads: pa.Array) -> pa.Array:
        struct_type = pa.struct(
            {"user_id": pa.string(), "amount": pa.float64(), "ts_ms": pa.int64()}
        )
        is_not_null = payloads.is_valid().to_numpy(zero_copy_only=False)
        parsed = pa.array(
            [_parse_payload(text) for text in payloads.drop_null().to_pylist()],
            struct_type,
        )
        return parsed.take(pa.array(is_not_null.cumsum() - 1, mask=~is_not_null))

    register_pickle_by_value()
    return arrow_udf(
        parse_batch, "struct<user_id: string, amount: double, ts_ms: bigint>"
    )(make_valid_utf8(payload))


def _parse_payload(payload: str) -> tuple | None:
    try:
        message = _parse_top_level_value(payload)
    except ValueError:
        return None
    if not isinstance(message, dict):
        return None
    user_id, amount, timestamp = map(message.get, ("userId", "amount", "timestamp"))
    return (
        (
            _NEEDS_ESCAPE_PATTERN.sub(
                lambda match: f"{ESCAPE_CHAR}{ord(match[0]):x}", user_id
            )
            if isinstance(user_id, str)
            else None
        ),
        float(amount) if isinstance(amount, Decimal | float) else None,
        (
            int(timestamp)
            if isinstance(timestamp, Decimal) and -(2**63) <= timestamp < 2**63
            else None
        ),
    )


def _parse_top_level_value(payload: str) -> object:
    """Parse the top-level value, validating each nested array or object and replacing it with ``[]`` to avoid recursion."""
    decode = json.JSONDecoder(
        parse_int=Decimal, parse_constant=_reject_json_constant
    ).decode
    stack: list[list[str]] = [[]]
    for token in _TOKEN_PATTERN.findall(payload):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 2:
            decode("".join(stack.pop()))
            stack[-1].append("[]")
    if len(stack) > 2:
        raise ValueError("a nested value is not closed")
    return decode("".join(chain(*stack)))


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not standard JSON")
