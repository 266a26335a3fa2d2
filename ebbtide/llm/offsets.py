"""Exact ranks and running totals over groups of any size, using only DataFrame functions.

A window over an entire group would run in a single task. Instead, the sort order is range-partitioned into buckets.
Bucket totals are computed first, and each bucket's running total starts from the sum of the preceding buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from ebbtide.llm.frames import unique_column_name

# Each task processes this many consecutive buckets. The window operator buffers one bucket at a time in memory.
_BUCKETS_PER_TASK = 4


def seeded_fraction(seed: int, *columns: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) derived from the seed and the columns."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)


def offset_bucket(df: DataFrame, fraction_col: str) -> Column:
    """Return the bucket that :func:`with_offsets` assigns to a row. Rows in one bucket share an output partition."""
    return floor(col(fraction_col) * (_BUCKETS_PER_TASK * _get_shuffle_partitions(df)))


def with_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight: Column,
    offset_col: str,
    total_col: str,
    totals_source: DataFrame | None = None,
) -> DataFrame:
    """Add each group's exclusive running sum of ``weight`` as ``offset_col`` and its total as ``total_col``.

    The first of ``order_cols`` must be uniformly distributed over [0, 1]. Null keys form their own group. ``df`` is
    shuffled once and scanned a second time for the totals; if given, ``totals_source`` replaces it in that scan.
    """
    task_col, bucket_col, increment_col, is_row_col = (
        unique_column_name(df, hint) for hint in ("task", "bucket", "step", "is_row")
    )
    bucket_expr = offset_bucket(df, order_cols[0])
    by_bucket = (df if totals_source is None else totals_source).groupBy(
        *group_cols, bucket_expr.alias(bucket_col)
    )
    group_window = Window.partitionBy(*group_cols).orderBy(bucket_col)
    # One sentinel row per bucket carries the total weight of the preceding buckets through the same shuffle.
    sentinels = by_bucket.agg(F.sum(weight).alias(increment_col)).withColumns(
        {
            increment_col: coalesce(
                F.sum(increment_col).over(
                    group_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                lit(0),
            ),
            total_col: F.sum(increment_col).over(
                group_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            is_row_col: lit(False),
        }
    )
    combined = df.withColumns(
        {bucket_col: bucket_expr, increment_col: weight, is_row_col: lit(True)}
    )
    combined = combined.unionByName(sentinels, allowMissingColumns=True)
    # Buckets are evenly sized, so assigning them to tasks in order balances the load better than hash partitioning.
    combined = combined.withColumn(
        task_col, expr(f"int({bucket_col} div {_BUCKETS_PER_TASK})")
    ).repartitionById(_get_shuffle_partitions(df), task_col)
    preceding_window = Window.partitionBy(bucket_col, task_col, *group_cols).orderBy(
        is_row_col, *order_cols
    )
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    combined = combined.withColumns(
        {
            offset_col: F.sum(increment_col).over(preceding_window),
            total_col: F.max(total_col).over(preceding_window),
        }
    )
    return combined.filter(is_row_col).drop(
        task_col, bucket_col, increment_col, is_row_col
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
