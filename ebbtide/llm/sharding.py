"""Sharding that preserves the corpus's source distribution, using proportional stratified interleaving.

Rows within each source are ranked by a seeded hash. Row ``r`` of ``n`` gets the fractional rank ``(r + phase) / n``,
all rows are sorted by that rank, and the result is split into equal shards. Any contiguous range of rows, and so every
shard and every slice of one, then contains each source in proportion. The phase is random per source, so that many
small sources spread out instead of clustering at the midpoint. No Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from ebbtide.llm.frames import unique_column_name
from ebbtide.llm.offsets import offset_bucket, seeded_fraction, with_offsets


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, source_col: str = "source"
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both consecutive from 0.

    Shard sizes differ by at most one row. The result depends on the seed, the ids and the sources, not on
    partitioning. Null is treated as a separate source. Every row gets a unique slot, even with a null or duplicate
    id. The text is only used to break ties, so it may be null, empty or long. Other columns pass through.
    """
    return _interleave_sources(docs, num_shards, seed, source_col, run=None)


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    source_col: str = "source",
) -> None:
    """Write the output of :func:`assign_shards` to the new directory ``path``, one file per ``shard=S/run=R``.

    Reading a shard's runs in ascending order returns its rows in slot order. The write needs no additional shuffle.
    """
    assigned = _interleave_sources(docs, num_shards, seed, source_col, run="run")
    assigned.sortWithinPartitions("shard", "run", "slot").write.partitionBy(
        "shard", "run"
    ).parquet(path)


def _interleave_sources(
    docs: DataFrame, num_shards: int, seed: int, source_col: str, run: str | None
) -> DataFrame:
    if num_shards < 1:
        raise ValueError("shards must be positive")
    fraction_col, position_col, count_col = (
        unique_column_name(docs, hint) for hint in ("fraction", "place", "count")
    )
    ranked = _with_fractional_rank(
        docs, seed, source_col, fraction_col, ["doc_id", "text"]
    )
    # The set of fractional ranks doesn't depend on tie-breaking, so they are counted without reading the text column.
    ranked_keys = _with_fractional_rank(
        docs.select(source_col, "doc_id"), seed, source_col, fraction_col, []
    )
    positioned = with_offsets(
        ranked,
        [],
        [fraction_col, source_col],
        lit(1),
        position_col,
        count_col,
        ranked_keys,
    )
    shard_expr = f"({position_col} * {num_shards} div {count_col})"
    new_columns = {
        "shard": expr(f"int{shard_expr}"),
        "slot": expr(
            f"{position_col} - ({shard_expr} * {count_col} + {num_shards - 1}) div {num_shards}"
        ),
    }
    if run:
        new_columns[run] = offset_bucket(docs, fraction_col)
    return positioned.withColumns(new_columns).drop(
        fraction_col, position_col, count_col
    )


def _with_fractional_rank(
    docs: DataFrame,
    seed: int,
    source_col: str,
    fraction_col: str,
    tiebreak_cols: Sequence[str],
) -> DataFrame:
    random_col, rank_col, size_col = (
        unique_column_name(docs, hint) for hint in ("draw", "rank", "size")
    )
    randomized = docs.withColumn(random_col, seeded_fraction(seed, "doc_id"))
    ranked = with_offsets(
        randomized,
        [source_col],
        [random_col, *tiebreak_cols],
        lit(1),
        rank_col,
        size_col,
    )
    phase = seeded_fraction(seed, source_col)
    return ranked.withColumn(
        fraction_col, (col(rank_col) + phase) / col(size_col)
    ).drop(random_col, rank_col, size_col)
