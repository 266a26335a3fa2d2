"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, make_valid_utf8

from ebbtide.storage.scratch import create_scratch_path

# Maximum row count for broadcasting a table with a few fixed-width columns (about 50 MB as a hash table).
BROADCAST_ROWS = 1_000_000


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and repair invalid UTF-8 in a text column."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct once."""
    struct_col = unique_column_name(rows, "record")
    rows = rows.withColumn(struct_col, record)
    return rows.withColumns(
        {
            field: col(struct_col)[field]
            for field in rows.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Count a materialized table of fixed-width columns and add a broadcast hint if it is small.

    Larger tables are returned unchanged, to be shuffled in joins.
    """
    return broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` as zstd-compressed Parquet in shared scratch storage, which survives executor loss."""
    path = create_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
