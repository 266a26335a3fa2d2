"""Small synthetic transaction feeds with a high proportion of edge cases."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbtide.sources.tables import TRANSACTION_SCHEMA

TTL_MS = 9_000

# Synthetic IDs that differ only in case, whitespace or Unicode normalization, or that resemble parts of an output line.
EDGE_CASE_USER_IDS = (
    "user1",
    "USER1",
    "user1 ",
    "",
    "usér",
    "usér",
    'a, amount=0.0 ("b")',
)


class Txn(NamedTuple):
    seq: int
    user_id: str | None
    amount: float | None
    ts_ms: int | None
    arrival_ms: int


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = TRANSACTION_SCHEMA
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def generate_edge_case_feed(
    seed: int, size: int = 400, step_ms: int = 500, dirty: bool = False
) -> list[Txn]:
    """Generate a skewed feed in random order, where one user has about half of the rows.

    Timestamps are multiples of ``step_ms``, so ties and exact TTL boundaries are common. The feed includes late,
    stale, future-dated and redelivered rows. A ``dirty`` feed also has nulls, NaN and infinities.
    """
    rng = random.Random(seed)
    rows, arrival_ms = [], 0
    for seq in rng.sample(range(10 * size), size):
        arrival_ms += step_ms * rng.choices([0, 1, 2, 30], [40, 40, 18, 2])[0]
        user = "busy" if rng.random() < 0.5 else rng.choice(EDGE_CASE_USER_IDS)
        amount = rng.choices(
            [
                round(rng.uniform(1, 80), 2),
                4.0,
                rng.uniform(100, 300),
                -12.3456,
                0.0,
                0.0004,
                37_274_643.74,
                1e18,
            ],
            [70, 12, 8, 4, 2, 2, 1, 1],
        )[0]
        ts_ms = (
            arrival_ms
            - step_ms
            * rng.choices(
                [0, 1, 6, 17, 18, 19, 200, -3, -70], [55, 15, 8, 4, 5, 4, 3, 4, 2]
            )[0]
        )
        row = Txn(seq, user, amount, ts_ms, arrival_ms)
        if rows and rng.random() < 0.08:
            row = rng.choice(rows[-40:])._replace(seq=seq, arrival_ms=arrival_ms)
        if dirty and rng.random() < 0.06:
            corruptions = [
                ("user_id", None),
                ("ts_ms", None),
                *(("amount", x) for x in (None, math.nan, math.inf, -math.inf)),
            ]
            row = row._replace(**dict([rng.choice(corruptions)]))
        rows.append(row)
    rng.shuffle(rows)
    return rows


def generate_large_feed(spark: SparkSession, size: int) -> DataFrame:
    """Generate synthetic transactions for one day in a single partition."""
    return spark.range(size, numPartitions=1).selectExpr(
        "id AS seq",
        "string(id % 5000) AS user_id",
        "sqrt(id) AS amount",
        "id AS ts_ms",
        "id AS arrival_ms",
    )


def sort_by_arrival(rows: Iterable[Txn]) -> list[Txn]:
    return sorted(rows, key=lambda row: (row.arrival_ms, row.seq))


def split_into_edge_case_batches(rows: Iterable[Txn]) -> list[list[Txn]]:
    """Split rows into four batches in arrival order.

    The second batch is empty, and batch boundaries fall between rows with the same user and arrival time.
    """
    rows = sort_by_arrival(rows)
    ties = [
        n + 1
        for n, (a, b) in enumerate(pairwise(rows))
        if (a.arrival_ms, a.user_id) == (b.arrival_ms, b.user_id)
    ]
    first_split = ties[len(ties) // 2]
    second_split = ties[len(ties) // 2 + 1]
    return [rows[:first_split], [], rows[first_split:second_split], rows[second_split:]]
