"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.feeds import create_df

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "shard slot run score predicted label secrets pii n_lines n_dropped contaminated item_id start end ids tokens "
    "queue component component_id kept digest set_id high low turns formatted id _record _bucket _step _is_row _task "
    "_fraction _place _count _draw _rank _size _owner _keys _candidate _matched _copy _summary _doc_id _text_hash a.b"
).split()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows of ``doc_id``, ``text`` and optionally ``source``."""
    return create_df(spark, rows, "doc_id bigint, text string, source string").coalesce(
        2
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("theirs") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def assert_other_columns_preserved(result_df: DataFrame, *added_columns: str) -> None:
    """Assert that each conflicting column appears once and only those in ``added_columns`` were overwritten."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first().asDict()
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "theirs"} == set(
        added_columns
    ) & set(CONFLICTING_COLUMNS)


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abdeéfghiklmnoprstuü", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, word_count: int) -> str:
    return " ".join(words(rng, word_count))
