r"""Render canonical turns as a single training text with a loss mask, and parse that text back into turns.

A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Roles and texts are
escaped: a backslash is inserted after every ``<`` followed by ``|`` or a backslash, and a newline in a role becomes
``<\n``. This prevents text from injecting a special token of the form ``<|...|>``, from this template or any other,
and the original round-trips exactly. Everything is implemented with built-in Spark functions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_remove,
    coalesce,
    concat,
    expr,
    length,
    lit,
    replace,
    split,
    struct,
    substr,
    transform,
    when,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def format_chats(
    chats_df: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render each row's ``turns`` and add the ``formatted`` and ``loss_spans`` columns.

    Loss spans are the ``start:end`` code point offsets of the texts of ``trained_roles``, excluding the markers.
    A null role or text is treated as empty. An empty ``turns`` array gives an empty text, and a null one gives
    nulls. Rows are formatted independently, and concatenating a conversation's formatted parts gives its full text.
    """

    def render_turn(turn: Column) -> Column:
        role, text = (coalesce(turn[field], lit("")) for field in ("role", "text"))
        header = concat(
            lit(TURN_START),
            _replace_literal(_escape_markers(role), "\n", r"<\n"),
            lit("\n"),
        )
        return struct(
            header.alias("head"),
            _escape_markers(text).alias("body"),
            role.isin(*trained_roles).alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        end = start + length(turn["body"])
        appended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["trained"], appended_spans).otherwise(acc["spans"])
        return struct((end + len(TURN_END)).alias("length"), spans.alias("spans"))

    turns = transform("turns", render_turn)
    texts = transform(
        turns, lambda turn: concat(turn["head"], turn["body"], lit(TURN_END))
    )
    initial_acc = expr(
        "struct(0L AS length, cast(array() AS array<struct<start: bigint, end: bigint>>) AS spans)"
    )
    spans = aggregate(turns, initial_acc, accumulate_spans)["spans"]
    return chats_df.withColumns(
        {"formatted": array_join(texts, ""), "loss_spans": spans}
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted text into an array with the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        fields = split(substr(turn, lit(len(TURN_START) + 1)), "\n", 2)
        role = _unescape_markers(_replace_literal(fields[0], r"<\n", "\n"))
        return struct(role.alias("role"), _unescape_markers(fields[1]).alias("text"))

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by ``loss_spans``, unescaped and concatenated."""

    def extract_span(span: Column) -> Column:
        return _unescape_markers(
            substr(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform(loss_spans, extract_span), "")


def _replace_literal(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _escape_markers(text: Column) -> Column:
    return _replace_literal(_replace_literal(text, "<\\", "<\\\\"), "<|", "<\\|")


def _unescape_markers(text: Column) -> Column:
    return _replace_literal(text, "<\\", "<")
