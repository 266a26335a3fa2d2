"""Helpers for running NumPy kernels over Arrow batches of text in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from ebbtide.operators.arrow import register_pickle_by_value

CHUNK_BYTES = 1 << 19

T = TypeVar("T")


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel(texts, *other_columns)`` to chunks of rows."""

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        chunks = split_into_chunks(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [kernel(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    register_pickle_by_value()
    return arrow_udf(apply_kernel, return_type)


def map_chunks(
    df: DataFrame,
    size_col: str,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each chunk of rows, producing any number of output rows.

    Chunks are sized by the bytes in ``size_col``, a string or binary column.
    """

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_into_chunks(batch[size_col], chunk_bytes):
                yield kernel(batch[chunk])

    register_pickle_by_value()
    return df.mapInArrow(apply_kernel, schema)


def broadcast_with_worker_cache(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast ``args`` and return a function that lazily builds ``factory(*args)`` inside a task.

    ``args`` must be plain data of bounded size. Python workers reuse broadcast values across tasks, so the built
    object is cached per worker.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_build() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_build


def split_into_chunks(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices that each hold at most ``chunk_bytes`` plus one value. Values are never split."""
    _, bounds = to_byte_buffer(values)
    split_points = [
        0,
        *(np.flatnonzero(np.diff(bounds[:-1] // chunk_bytes)) + 1).tolist(),
        len(values),
    ]
    return [slice(start, stop) for start, stop in zip(split_points, split_points[1:])]


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, and the offsets of its values.

    Value n spans ``bounds[n]:bounds[n + 1]``.
    """
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, values.offset + len(values) + 1
    )
    bounds = bounds[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose value n is the bytes of ``values[bounds[n]:bounds[n + 1]]``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is several times faster here than ``np.unique``."""
    values = np.sort(values)
    return (
        values[np.concatenate([[True], values[1:] != values[:-1]])]
        if len(values)
        else values
    )
