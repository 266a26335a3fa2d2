"""Run NumPy kernels on executors via Arrow, for the few operators that Spark's built-in functions cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

import ebbtide
from ebbtide.operators.slices import GROUP_HASH, HotKeySlices

_CHUNK_ROWS = 200_000
_OUTPUT_BATCH_ROWS = 10_000

SliceKernel = Callable[[pa.Table, np.ndarray], pa.Table]


def register_pickle_by_value() -> None:
    """Serialize this package's functions by value, so that it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(ebbtide)


def map_slices(
    assigned: DataFrame,
    slices: HotKeySlices,
    kernel: SliceKernel,
    schema: StructType | str,
) -> DataFrame:
    """Repartition by slice and apply ``kernel(table, bounds)`` to Arrow tables of complete, sorted slices.

    Slice ``n`` spans rows ``bounds[n]`` to ``bounds[n + 1]``, exclusive. Small keys are batched into one call
    to avoid per-key overhead, and a task holds at most one chunk plus one slice in memory.
    """
    group_cols = slices.group

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _iter_complete_groups(batches, group_cols):
            bounds = np.concatenate(
                [[0], _find_group_boundaries(table, group_cols), [table.num_rows]]
            )
            yield from kernel(table, bounds).to_batches(_OUTPUT_BATCH_ROWS)

    register_pickle_by_value()
    return (
        slices.arrange(assigned).drop(GROUP_HASH).mapInArrow(process_partition, schema)
    )


def extend_schema(rows: DataFrame, extra_ddl: str) -> StructType:
    """Return the schema of ``rows`` with all fields nullable, followed by the fields in ``extra_ddl``."""
    return StructType([*rows.schema.toNullable(), *StructType.fromDDL(extra_ddl)])


def extend_table(
    table: pa.Table, columns: Sequence[str], mask: np.ndarray, **extra_columns: pa.Array
) -> pa.Table:
    """Select ``columns``, filter the rows by ``mask``, and append ``extra_columns``."""
    return pa.table(
        {**{name: table[name].filter(mask) for name in columns}, **extra_columns}
    )


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], group: Sequence[str]
) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffered_rows += batch.num_rows
        boundaries = (
            _find_group_boundaries(batch, group) if buffered_rows >= _CHUNK_ROWS else ()
        )
        if len(boundaries):
            yield pa.Table.from_batches([*buffer, batch[: boundaries[-1]]])
            batch = batch[boundaries[-1] :]
            buffer, buffered_rows = [], batch.num_rows
        buffer.append(batch)
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _find_group_boundaries(
    table: pa.Table | pa.RecordBatch, group: Sequence[str]
) -> np.ndarray:
    """Return the indices of the rows whose group key differs from the previous row's."""
    changed = np.zeros(max(table.num_rows - 1, 0), dtype=bool)
    for name in group:
        current = table[name][1:]
        previous = table[name][:-1]
        differs = pc.coalesce(
            pc.not_equal(current, previous),
            pc.xor(current.is_null(), previous.is_null()),
        )
        changed |= differs.to_numpy(zero_copy_only=False)
    return np.flatnonzero(changed) + 1
