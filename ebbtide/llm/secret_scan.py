"""Credential detection in documents, using a trigram index to prefilter the candidate documents for each rule."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from ebbtide.llm.batches import make_text_udf
from ebbtide.llm.frames import (
    broadcast_if_small,
    materialize,
    unique_column_name,
    sanitize_text,
)
from ebbtide.llm.trigrams import (
    MATCH_ALL,
    build_index,
    search_index,
    build_trigram_query,
)


class SecretRule(NamedTuple):
    """A regex rule for detecting one kind of secret.

    Each leftmost non-overlapping match of ``pattern`` is reported if its capture ``group`` is at least ``min_chars``
    long. The reported span is that of the group, or of the entire match if ``whole_match`` is set. Patterns use
    Python syntax and are compiled with ``re.ASCII``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    whole_match: bool = False


# Credential assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_chars=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the documented formats of other common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,12}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]+-----)?",
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("repository_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("payment_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule(
        "bearer",
        r"(?i)authorization:\x20*bearer\x20+([\w.~+/=-]+)",
        group=1,
        min_chars=16,
    ),
    SecretRule(
        "url_password", r"://[^\s:/@]{1,128}:([^\s/@]{1,128})@", group=1, min_chars=3
    ),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets``: each match's ``kind`` and ``start:end`` code point offsets, sorted by start, then rule order.

    Each rule's pattern is converted to a Boolean trigram query. The posting lists of those trigrams identify the
    candidate documents, and the regex runs only on those. A rule with no required trigrams runs on every document.
    ``index`` may be a persisted full :func:`~ebbtide.llm.trigrams.build_index` of the same documents; if omitted,
    only the posting lists these rules need are built.

    Null or empty text yields no secrets. Rows with a null id can't be indexed, so all rules run on them. Rows with
    duplicate ids are scanned independently.
    """
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    unindexed_rule_ids = [
        rule_id for rule_id, query in queries.items() if query == MATCH_ALL
    ]
    queries = {
        rule_id: query
        for rule_id, query in queries.items()
        if rule_id not in unindexed_rule_ids
    }
    if index is None:
        index = build_index(
            docs, set().union(*(query.trigrams() for query in queries.values()))
        )
    candidate_col = unique_column_name(docs, "candidate")
    matched_col = unique_column_name(docs, "matched")
    candidates = broadcast_if_small(
        materialize(search_index(index, queries).toDF(candidate_col, matched_col))
    )
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    span_groups = [0 if rule.whole_match else rule.group for rule in rules]

    def find_secrets(
        text: str, rule_ids: list[int] | None
    ) -> list[tuple[str, int, int]]:
        spans = sorted(
            (
                match.start(span_groups[rule_id]),
                rule_id,
                match.end(span_groups[rule_id]),
            )
            for rule_id in [*unindexed_rule_ids, *(rule_ids or [])]
            for match in patterns[rule_id].finditer(text)
            if len(match[rules[rule_id].group] or "") >= rules[rule_id].min_chars
        )
        return [(rules[rule_id].kind, start, end) for start, rule_id, end in spans]

    def scan_batch(texts: pa.Array, rule_ids: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        return pa.array(
            map(find_secrets, texts.to_pylist(), rule_ids.to_pylist()),
            pa.list_(span_type),
        )

    rules_to_run = when(
        isnull("doc_id"), lit(list(queries)).cast("array<int>")
    ).otherwise(col(matched_col))
    secrets = make_text_udf(
        scan_batch, "array<struct<kind: string, start: bigint, end: bigint>>"
    )(sanitize_text(), rules_to_run)
    joined = docs.join(candidates, col("doc_id") == col(candidate_col), "left")
    return joined.withColumn("secrets", secrets).drop(candidate_col, matched_col)
