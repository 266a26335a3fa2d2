"""Skew handling that range-partitions hot keys into slices for parallel processing.

Ordered per-key processing sends all of a key's rows to one task, which fails when one user, or the global
window, accounts for a large part of the feed. A key is *hot* when it has more rows than one task's
fair share. Hot keys are split at quantiles of their sort order, estimated from a bounded sample, so
slices are balanced however the rows cluster in time. All other keys remain unsplit, as slice 0.

Beyond ``MAX_SLICES`` slices, the split points are too large to broadcast. Keys are then split in two levels: coarsely,
as above, and again by joining a materialized table of split points. This keeps slice size independent of input size.

Sampling only determines the split points. Results are the same for any choice of split points.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    isnotnull,
    lit,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from ebbtide.functions.evaluation import once
from ebbtide.storage.scratch import materialize

SLICE = "_slice"
LAST_SLICE = "_last_slice"
IS_HOT = "_is_hot"
GROUP_HASH = "_group_hash"

HOT_KEY_ROWS_SETTING = "spark.ebbtide.hotKeyRows"

# Bounds the size of the collected sample and of every broadcast per-slice table, regardless of input size.
MAX_SLICES = 100_000

_SAMPLES_PER_SLICE = 16
_CHEAP_SAMPLE_ROWS = 20_000
_SLICES_PER_TASK = 8
# Split a key once its samples span more than this many slices. Set low so that sampling error doesn't miss hot keys.
_LEAST_SLICES = 6
_HOT_KEY_ROWS_RANGE = (50_000, 4_000_000)

_USUAL_TASK_ROWS = 250_000
_MOST_TASK_ROWS = 2_000_000
# By default, Spark shuffles to at most this many partitions without buffering rows on the map side.
_CHEAP_TASKS = 200


def hot_key_threshold(spark: SparkSession, row_count: int) -> int:
    """Return the row count above which a key is hot: one task's fair share, unless set in the session config."""
    configured_threshold = spark.conf.get(HOT_KEY_ROWS_SETTING, None)
    if configured_threshold:
        return int(configured_threshold)
    min_rows, max_rows = _HOT_KEY_ROWS_RANGE
    return min(
        max(row_count // int(spark.conf.get("spark.sql.shuffle.partitions")), min_rows),
        max_rows,
    )


def _rows_per_slice(spark: SparkSession, row_count: int) -> float:
    return max(hot_key_threshold(spark, row_count) / _SLICES_PER_TASK, 1)


def _rows_per_coarse_slice(spark: SparkSession, row_count: int) -> float:
    return max(_rows_per_slice(spark, row_count), row_count / MAX_SLICES)


def _max_concurrent_tasks(spark: SparkSession) -> int:
    return min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the number of tasks needed to sort ``row_count`` rows in bounded memory, or None to let Spark choose."""
    parallelism = _max_concurrent_tasks(spark)
    waves = math.ceil(row_count / _USUAL_TASK_ROWS / parallelism)
    if waves <= 1:
        return None
    return parallelism * max(
        min(waves, _CHEAP_TASKS // parallelism),
        math.ceil(row_count / _MOST_TASK_ROWS / parallelism),
    )


@dataclass(frozen=True)
class HotKeySlices:
    """A partitioning plan for hot keys. ``cuts`` holds one row of split points per hot key, or None if there are none.

    When ``coarse`` is set, ``cuts`` is a materialized table with one row per coarse slice of a hot key.
    ``joined``, set by :meth:`consecutive`, is the number of adjacent slices coalesced into one. ``tasks`` is the
    partition count for large inputs; Spark would size partitions by compressed bytes, a poor estimate of sort memory.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    most_cuts: int = 0
    coarse: HotKeySlices | None = None
    joined: int | None = None
    tasks: int | None = None

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> HotKeySlices:
        """Plan slices for the hot keys in ``rows``. Pass even a loose upper bound as ``row_count`` to skip the count."""
        spark = rows.sparkSession
        unsplit_plan = cls(tuple(keys), tuple(order))
        row_count = rows.count() if row_count is None else row_count
        if row_count <= hot_key_threshold(spark, row_count):
            return unsplit_plan
        # Oversample while it is cheap, so that a loose upper bound doesn't leave the sample too sparse.
        required_rate, max_rate = (
            _SAMPLES_PER_SLICE / _rows_per_coarse_slice(spark, count)
            for count in (row_count, 0)
        )
        sample_rate = min(
            max(required_rate, _CHEAP_SAMPLE_ROWS / row_count), max_rate, 1.0
        )
        return unsplit_plan._sampled(rows, sample_rate)

    @classmethod
    def plan_beside(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: Callable[[], int],
    ) -> HotKeySlices:
        """Like :meth:`plan`, but runs concurrently with the row count; calling ``row_count`` blocks until it is ready.

        The count is only used to lower the sampling rate. It is not awaited if sampling at the maximum rate stays
        within the sample size limit, even assuming one row per input byte.
        """
        max_rate = min(_SAMPLES_PER_SLICE / _rows_per_slice(rows.sparkSession, 0), 1.0)
        if (
            max_rate * rows._jdf.queryExecution().analyzed().stats().sizeInBytes()
            > _SAMPLES_PER_SLICE * MAX_SLICES
        ):
            return cls.plan(rows, keys, order, row_count())
        return cls(tuple(keys), tuple(order))._sampled(rows, max_rate)

    @property
    def any_hot(self) -> bool:
        return self.cuts is not None

    @property
    def group(self) -> list[str]:
        """The columns that identify one slice."""
        return [*self.keys, SLICE] if self.any_hot or not self.keys else [*self.keys]

    def consecutive(self) -> HotKeySlices:
        """Coalesce adjacent slices of an unkeyed plan into one per task, so that partitions are globally ordered."""
        if not self.any_hot:
            return self
        num_tasks = self.tasks or _max_concurrent_tasks(self.cuts.sparkSession)
        return replace(self, joined=math.ceil((self.most_cuts + 1) / num_tasks))

    def assign(self, rows: DataFrame, hot_only: bool = False) -> DataFrame:
        """Add each row's slice number and the last slice number of its key (0 unless the key is hot)."""
        if not self.any_hot:
            rows = rows.filter(lit(False)) if hot_only else rows
            return rows.withColumns(
                {
                    SLICE: F.expr("0" if self.keys else self._zero_sql()),
                    LAST_SLICE: lit(0),
                }
            )
        join_keys, first_slice_sql, last_slice_sql = (
            ["_key_hash"],
            "0",
            "array_size(_cuts)",
        )
        if self.coarse:
            rows = self.coarse.assign(rows).withColumnRenamed(SLICE, "_coarse")
            join_keys = [*join_keys, "_coarse"]
            first_slice_sql, last_slice_sql = (
                "coalesce(_first_slice, 0)",
                "_slice_count - 1",
            )
        sort_key_sql = f"struct({_quote_columns(self.order)}) AS _here"
        search_df = rows.select(
            "*", self._key_hash(), F.expr("0 AS _passed"), F.expr(sort_key_sql)
        )
        search_df = search_df.join(
            self.shared(self.cuts), join_keys, "inner" if hot_only else "left"
        )
        # Binary search for the number of split points at or before the row, unrolled to stay within Spark codegen.
        for bit in reversed(range(self.most_cuts.bit_length())):
            step_sql = f"if(get(_cuts, _passed + {2**bit - 1}) <= _here, {2**bit}, 0)"
            search_df = search_df.withColumn("_passed", F.expr(f"_passed + {step_sql}"))
        slice_sql, last_slice_sql = (
            f"{first_slice_sql} + _passed",
            f"coalesce({last_slice_sql}, 0)",
        )
        if self.joined:
            slice_sql, last_slice_sql = (
                f"int(({expr}) div {self.joined})"
                for expr in (slice_sql, last_slice_sql)
            )
        slice_cols = {
            SLICE: once(F.expr(slice_sql)),
            LAST_SLICE: F.expr(last_slice_sql),
        }
        return search_df.withColumns(slice_cols).drop(
            *join_keys, "_passed", "_here", "_cuts", "_first_slice", "_slice_count"
        )

    def mark(self, rows: DataFrame) -> DataFrame:
        """Flag the rows of hot keys. Only the key columns are required, and the plan must have at least one hot key."""
        hot_keys_df = self.cuts.filter("_coarse = 0") if self.coarse else self.cuts
        hot_keys_df = self.shared(
            hot_keys_df.selectExpr("_key_hash", f"true AS {IS_HOT}")
        )
        flagged_df = rows.select("*", self._key_hash()).join(
            hot_keys_df, "_key_hash", "left"
        )
        return flagged_df.withColumn(IS_HOT, isnotnull(IS_HOT)).drop("_key_hash")

    def shared(self, per_slice_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a table with at most one row per hot-key slice, unless there are too many slices."""
        return per_slice_df if self.coarse else broadcast(per_slice_df)

    def distribute(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition the output of :meth:`assign` so that each slice is in a single partition."""
        if self.joined:
            return sliced_df.repartitionById(self.most_cuts // self.joined + 1, SLICE)
        return (
            sliced_df.repartition(self.tasks, *self.group)
            if self.tasks
            else sliced_df.repartition(*self.group)
        )

    def arrange(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition and sort the output of :meth:`assign` so that each slice is contiguous and ordered in one partition.

        Spark skips the shuffle if the rows come from :meth:`distribute`.

        Sorting is fast when the eight-byte sort prefix decides comparisons, but IDs often share a prefix. If the
        first key is a string, ``GROUP_HASH`` is therefore added as the leading sort column.
        """
        partitioned_df = self.distribute(sliced_df)
        hash_cols = []
        if self.keys and (self.keys[0], "string") in sliced_df.dtypes:
            hash_inputs = [self.keys[0], SLICE] if self.any_hot else [self.keys[0]]
            partitioned_df = partitioned_df.withColumn(
                GROUP_HASH, xxhash64(*hash_inputs)
            )
            hash_cols = [GROUP_HASH]
        return partitioned_df.sortWithinPartitions(*hash_cols, *self.group, *self.order)

    def attach(self, sliced_df: DataFrame, per_slice_df: DataFrame) -> DataFrame:
        """Left-join a table that has at most one row per hot-key slice."""
        join_key_sql = f"struct({_quote_columns(self.group)}) AS _group"
        per_slice_df = per_slice_df.selectExpr(
            f"* EXCEPT ({_quote_columns(self.group)})", join_key_sql
        )
        return (
            sliced_df.selectExpr("*", join_key_sql)
            .join(self.shared(per_slice_df), "_group", "left")
            .drop("_group")
        )

    def _sampled(self, rows: DataFrame, sample_rate: float) -> HotKeySlices:
        """Add split points to this unsplit plan, using a sample collected to the driver."""
        spark, slice_plan = rows.sparkSession, self
        sample = (
            rows.sample(sample_rate, seed=0)
            .select(self._key_hash(), *self.order)
            .toArrow()
        )
        row_count = int(sample.num_rows / sample_rate)
        split_points = _pick_split_points(
            sample,
            stride=max(
                round(sample_rate * _rows_per_coarse_slice(spark, row_count)), 1
            ),
        )
        if split_points.num_rows:
            slice_plan = HotKeySlices(
                self.keys,
                self.order,
                spark.createDataFrame(split_points),
                max(map(len, split_points["_cuts"])),
            )
        rows_per_slice = _rows_per_slice(spark, row_count)
        if row_count > MAX_SLICES * rows_per_slice:
            slice_plan = slice_plan._refined(rows, rows_per_slice)
        return replace(slice_plan, tasks=_task_count(spark, row_count))

    def _refined(self, rows: DataFrame, rows_per_slice: float) -> HotKeySlices:
        """Subdivide each slice about every ``rows_per_slice`` rows, using a sample that stays on the executors."""
        sample_rate = min(_SAMPLES_PER_SLICE / rows_per_slice, 1.0)
        stride = max(round(sample_rate * rows_per_slice), 1)
        sample_df = self.assign(rows.sample(sample_rate, seed=0))
        sample_df = sample_df.select(
            self._key_hash(),
            col(SLICE).alias("_coarse"),
            struct(*self.order).alias("_cut"),
        )
        row_index = (
            row_number().over(
                Window.partitionBy("_key_hash", "_coarse").orderBy("_cut")
            )
            - 1
        )
        selected_df = sample_df.withColumn("_before", row_index).filter(
            f"_before > 0 AND _before % {stride} = 0"
        )
        if self.any_hot:
            # Every coarse slice needs a row, even if it contains no split point.
            coarse_slices_df = self.cuts.selectExpr(
                "_key_hash", "explode(sequence(0, size(_cuts))) AS _coarse"
            )
            selected_df = selected_df.unionByName(
                coarse_slices_df, allowMissingColumns=True
            )
        split_points_df = selected_df.groupBy("_key_hash", "_coarse").agg(
            sort_array(collect_list("_cut")).alias("_cuts")
        )
        subslice_count = F.size("_cuts") + 1
        key_window = Window.partitionBy("_key_hash")
        slice_cols = {
            "_first_slice": (
                F.sum(subslice_count).over(key_window.orderBy("_coarse"))
                - subslice_count
            ).cast("int"),
            "_slice_count": F.sum(subslice_count).over(key_window).cast("int"),
        }
        split_points_df = materialize(
            split_points_df.withColumns(slice_cols).filter(
                f"_slice_count > {_LEAST_SLICES}"
            )
        )
        max_slice_count = split_points_df.agg(F.max("_slice_count")).first()[0]
        return (
            HotKeySlices(
                self.keys, self.order, split_points_df, max_slice_count - 1, self
            )
            if max_slice_count
            else self
        )

    def _key_hash(self) -> Column:
        # Hash collisions are harmless: the colliding keys just share split points.
        return F.expr(
            f"xxhash64({_quote_columns(self.keys) or self._zero_sql()}) AS _key_hash"
        )

    def _zero_sql(self) -> str:
        # Placeholder key for unkeyed plans. A literal would turn the hash join into a nested loop join.
        return f"hash(`{self.order[-1]}`) & 0"


def _quote_columns(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)


def _pick_split_points(sample: pa.Table, stride: int) -> pa.Table:
    """Select every ``stride``-th sampled sort key as a split point for each key with enough samples to be hot."""
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    hashes, starts, sizes = np.unique(
        sample["_key_hash"].to_numpy(), return_index=True, return_counts=True
    )
    hot_mask = sizes > stride * _LEAST_SLICES
    split_indices = [
        np.arange(start + stride, start + size, stride)
        for start, size in zip(starts[hot_mask], sizes[hot_mask])
    ]
    if not split_indices:
        return pa.table({})
    split_points = (
        sample.drop_columns("_key_hash")
        .take(np.concatenate(split_indices))
        .to_struct_array()
        .combine_chunks()
    )
    offsets = np.cumsum([0, *map(len, split_indices)], dtype=np.int32)
    return pa.table(
        {
            "_key_hash": hashes[hot_mask],
            "_cuts": pa.ListArray.from_arrays(offsets, split_points),
        }
    )
