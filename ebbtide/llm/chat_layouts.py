"""Normalize prompt, instruction and message records with different layouts into canonical turns.

A record's *fingerprint* is a hash of its nested field paths, such as ``messages[].role``, independent of field order
and values. The fingerprint selects a :class:`ChatLayout`, a declarative mapping from fields to turns. A new record
schema only needs a new layout, not new code; :func:`count_by_fingerprint` shows which schemas have no layout yet.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)

from ebbtide.llm.batches import make_text_udf
from ebbtide.llm.frames import sanitize_text, with_struct_fields


class TurnRule(NamedTuple):
    """Rule for extracting a turn. Its text is the non-empty values at the ``text`` paths, joined by blank lines.

    If ``each`` is set, the rule yields one turn per element of that list, paths are relative to the element, and
    ``role`` is also a path, whose value is mapped through ``aliases``. Otherwise ``role`` is a literal role name,
    and the rule yields no turn for a record that has none of the ``text`` paths.
    """

    role: str
    text: tuple[str, ...]
    each: str | None = None
    aliases: Mapping[str, str] = {}


class ChatLayout(NamedTuple):
    """Turn extraction rules for records that contain all the ``required`` paths."""

    name: str
    required: tuple[str, ...]
    turns: tuple[TurnRule, ...]


_SYSTEM_TURN_RULE = TurnRule("system", ("system", "system_prompt"))

# Layouts commonly used by public instruction and chat datasets. The first matching layout is used.
DEFAULT_LAYOUTS = (
    ChatLayout(
        "messages",
        ("messages[].role",),
        (
            _SYSTEM_TURN_RULE,
            TurnRule("role", ("content", "content[].text"), "messages[]"),
        ),
    ),
    ChatLayout(
        "speakers",
        ("conversations[].from",),
        (
            _SYSTEM_TURN_RULE,
            TurnRule(
                "from",
                ("value",),
                "conversations[]",
                {"human": "user", "gpt": "assistant"},
            ),
        ),
    ),
    ChatLayout(
        "parts",
        ("contents[].role",),
        (TurnRule("role", ("parts[].text",), "contents[]", {"model": "assistant"}),),
    ),
    ChatLayout(
        "instruction",
        ("instruction",),
        (
            _SYSTEM_TURN_RULE,
            TurnRule("user", ("instruction", "input", "context")),
            TurnRule("assistant", ("output", "response")),
        ),
    ),
    ChatLayout(
        "prompt",
        ("prompt",),
        (
            _SYSTEM_TURN_RULE,
            TurnRule("user", ("prompt",)),
            TurnRule("assistant", ("completion", "response")),
        ),
    ),
    ChatLayout(
        "question",
        ("question",),
        (
            _SYSTEM_TURN_RULE,
            TurnRule("user", ("context", "question")),
            TurnRule("assistant", ("answer", "response")),
        ),
    ),
)

_RESULT_TYPE = (
    "struct<fingerprint: string, field_paths: array<string>, layout: string, "
    "turns: array<struct<role: string, text: string>>>"
)


def normalize_chat_records(
    df: DataFrame,
    column: str = "record",
    layouts: Sequence[ChatLayout] = DEFAULT_LAYOUTS,
    pinned: Mapping[str, ChatLayout] | None = None,
) -> DataFrame:
    """Add ``fingerprint``, ``field_paths``, ``layout`` and ``turns`` columns for each JSON string or struct record.

    ``pinned`` overrides the layout for specific fingerprints; all others use the first match in ``layouts``.
    Unmatched records get null ``layout`` and ``turns``. All four columns are null for a record that is null, empty
    or not a JSON object. All rows are preserved, including duplicates. A null or missing role or text in a list of
    turns becomes an empty string.
    """
    is_string = dict(df.dtypes)[column] == "string"
    record_json = (
        sanitize_text(column) if is_string else coalesce(to_json(column), lit(""))
    )

    def convert_batch(texts: pa.Array) -> pa.Array:
        layout_cache: dict[str, ChatLayout | None] = dict(pinned or {})
        turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
        fields = {
            "fingerprint": pa.string(),
            "field_paths": pa.list_(pa.string()),
            "layout": pa.string(),
        }
        results = [
            _convert_record(text, layouts, layout_cache) for text in texts.to_pylist()
        ]
        return pa.array(results, pa.struct(fields | {"turns": pa.list_(turn_type)}))

    return with_struct_fields(
        df, make_text_udf(convert_batch, _RESULT_TYPE)(record_json)
    )


def count_by_fingerprint(normalized_df: DataFrame) -> DataFrame:
    """Count the records from :func:`normalize_chat_records` by fingerprint, along with its field paths and layout."""
    return normalized_df.groupBy("fingerprint", "field_paths", "layout").agg(
        count("*").alias("n_records")
    )


def collect_messages(turns_df: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Aggregate a table with one row per turn (``conv_id``, ``turn``, ``role``, ``text``) into ``messages`` arrays.

    Each conversation yields one row per ``part`` of ``turns_per_part`` turn numbers, so a very long conversation
    cannot overload a task. Null roles and texts become empty strings. Null turn numbers sort last, ties are broken
    by role and text, and duplicates are preserved. Rows with a null ``conv_id`` form a single conversation. Other
    columns are ignored.
    """
    turn = coalesce(col("turn").cast("bigint"), lit(2**63 - 1))
    message = struct(
        turn.alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("content"),
    )
    grouped = turns_df.groupBy("conv_id", floor(turn / turns_per_part).alias("part"))
    messages = transform(
        sort_array(collect_list(message)), lambda msg: msg.dropFields("turn")
    )
    return grouped.agg(messages.alias("messages"))


def _convert_record(
    text: str, layouts: Sequence[ChatLayout], layout_cache: dict[str, ChatLayout | None]
) -> tuple:
    try:
        record = json.loads(text, parse_int=str, parse_float=str)
        paths = sorted(
            {
                _replace_lone_surrogates(path[1:])
                for path in _iter_leaf_paths(record, "")
            }
        )
    except (ValueError, RecursionError):
        record = None
    if not isinstance(record, dict):
        return None, None, None, None
    fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(paths).encode())
    if fingerprint not in layout_cache:
        layout_cache[fingerprint] = next(
            (layout for layout in layouts if set(layout.required) <= set(paths)), None
        )
    if not (layout := layout_cache[fingerprint]):
        return fingerprint, paths, None, None
    return (
        fingerprint,
        paths,
        layout.name,
        [turn for rule in layout.turns for turn in _extract_turns(record, rule)],
    )


def _iter_leaf_paths(node: object, path: str) -> Iterator[str]:
    if isinstance(node, dict) and node:
        for name, child in node.items():
            yield from _iter_leaf_paths(child, f"{path}.{name}")
    elif isinstance(node, list):
        for child in node or [None]:
            yield from _iter_leaf_paths(child, f"{path}[]")
    else:
        yield path


def _extract_turns(record: dict, rule: TurnRule) -> Iterator[tuple[str, str]]:
    for node in _get_path_values(record, rule.each) if rule.each else [record]:
        texts = [
            value
            for path in rule.text
            for value in _get_path_values(node, path)
            if isinstance(value, str)
        ]
        text = _replace_lone_surrogates("\n\n".join(filter(None, texts)))
        if rule.each:
            role = next(
                (
                    value
                    for value in _get_path_values(node, rule.role)
                    if isinstance(value, str)
                ),
                "",
            )
            yield _replace_lone_surrogates(rule.aliases.get(role, role)), text
        elif texts:
            yield rule.role, text


def _get_path_values(node: object, path: str) -> list:
    nodes = [node]
    for segment in path.split("."):
        name = segment.removesuffix("[]")
        nodes = [
            node[name] for node in nodes if isinstance(node, dict) and name in node
        ]
        if name != segment:
            nodes = [
                element for node in nodes if isinstance(node, list) for element in node
            ]
    return nodes


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode, with a question mark."""
    return text.encode(errors="replace").decode()
