"""Each user's usual amount, found by removing outliers again and again until none is left.

Rows are first reduced to a histogram of cents per user. What is kept is always one range of that
histogram, and the test for it is done on whole numbers of unlimited size, so it is exact.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from ebbtide.operators.arrow import map_slices, register_pickle_by_value
from ebbtide.operators.slices import LAST_SLICE, HotKeySlices
from ebbtide.operators.spikes import with_cents
from ebbtide.storage.scratch import materialize

_RESULT_SCHEMA = "user_id string, kept_count bigint, removed_count bigint, round_count int, baseline_average double"
# The sums travel as decimal digits, since they can outgrow every numeric type.
_SUMS_SCHEMA = "user_id string, sums array<string>"


@dataclass
class _ClippingState:
    """One user's progress: the range of cents still kept, and what was in it when last measured."""

    sigmas: int
    low: float = -math.inf
    high: float = math.inf
    all_rows: int = 0
    kept_rows: int = 0
    kept_cents: int = 0
    removals: int = 0

    def narrow(self, rows: int, total: int, squares: int) -> bool:
        """Take the moments of the current range and narrow it. False once the last narrowing removed nothing."""
        if rows == self.kept_rows:
            return False
        self.removals += self.all_rows > 0
        self.all_rows = self.all_rows or rows
        self.kept_rows, self.kept_cents = rows, total
        reach = math.isqrt(self.sigmas**2 * (rows * squares - total**2))
        self.low = max(self.low, -((reach - total) // rows))
        self.high = min(self.high, (total + reach) // rows)
        return True


def compute_clipped_baselines(rows: DataFrame, sigmas: int = 3) -> DataFrame:
    """Per user, repeatedly remove the finite rows over ``sigmas`` standard deviations from the mean of the rest.

    Returns ``kept_count``, ``removed_count``, the ``round_count`` of removals and the kept rows' ``baseline_average``.
    """
    if sigmas < 1:
        raise ValueError("sigmas must be at least 1, or every row could be removed")
    histogram = materialize(with_cents(rows).groupBy("user_id", "cents").count())
    slices = HotKeySlices.plan(histogram, ["user_id"], ["cents"])
    ordinary = slices.assign(histogram).filter(f"{LAST_SLICE} = 0")
    result = map_slices(
        ordinary, slices, partial(_clip_unsliced_users, sigmas=sigmas), _RESULT_SCHEMA
    )
    return (
        result.unionByName(_clip_hot_users(histogram, slices, sigmas))
        if slices.any_hot
        else result
    )


def _clip_unsliced_users(
    histogram: pa.Table, bounds: np.ndarray, sigmas: int
) -> pa.Table:
    cents, moments = _cumulative_moments(
        histogram["cents"].to_numpy(), histogram["count"].to_numpy()
    )
    clippers = {}
    for user, (start, stop) in zip(
        histogram["user_id"].take(bounds[:-1]).to_pylist(), pairwise(bounds.tolist())
    ):
        clipper = clippers[user] = _ClippingState(sigmas)
        while clipper.narrow(*_moments_in_range(cents, moments, clipper, start, stop)):
            pass
    return _to_table(clippers)


def _clip_hot_users(
    histogram: DataFrame, slices: HotKeySlices, sigmas: int
) -> DataFrame:
    """Histograms too large for one task stay in slices; each pass collects only three sums per hot user."""
    bars = sort_array(collect_list(struct("cents", "count"))).alias("bars")
    pieces = slices.assign(histogram, hot_only=True).groupBy(*slices.group).agg(bars)
    pieces = materialize(pieces.select("user_id", "bars.cents", "bars.count"))
    clippers = {
        user: _ClippingState(sigmas)
        for (user,) in pieces.select("user_id").distinct().collect()
    }
    unsettled = clippers
    register_pickle_by_value()
    while unsettled:
        measured = pieces.mapInArrow(
            partial(_compute_partial_moments, clippers=unsettled), _SUMS_SCHEMA
        )
        sums = dict(
            measured.groupBy("user_id")
            .applyInArrow(_merge_partial_moments, _SUMS_SCHEMA)
            .collect()
        )
        unsettled = {
            user: clipper
            for user, clipper in unsettled.items()
            if clipper.narrow(*map(int, sums[user]))
        }
    return histogram.sparkSession.createDataFrame(_to_table(clippers), _RESULT_SCHEMA)


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch], clippers: dict[str, _ClippingState]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for user, piece_cents, counts in zip(
            batch["user_id"].to_pylist(), batch["cents"], batch["count"]
        ):
            if user in clippers:
                cents, moments = _cumulative_moments(
                    piece_cents.values.to_numpy(), counts.values.to_numpy()
                )
                sums = _moments_in_range(cents, moments, clippers[user], 0, len(cents))
                yield pa.record_batch(
                    {"user_id": [user], "sums": [list(map(str, sums))]}
                )


def _merge_partial_moments(pieces: pa.Table) -> pa.Table:
    sums = [str(sum(map(int, terms))) for terms in zip(*pieces["sums"].to_pylist())]
    return pa.table({"user_id": pieces["user_id"][:1], "sums": [sums]})


def _cumulative_moments(
    cents: np.ndarray, counts: np.ndarray
) -> tuple[list[int], list[list[int]]]:
    """The cents as integers, and the prefix sums of rows, of cents and of squared cents."""
    cents, counts = list(map(int, cents.tolist())), counts.tolist()
    totals = list(map(mul, cents, counts))
    return cents, [
        list(accumulate(terms, initial=0))
        for terms in (counts, totals, map(mul, cents, totals))
    ]


def _moments_in_range(
    cents: list[int],
    moments: list[list[int]],
    clipper: _ClippingState,
    start: int,
    stop: int,
) -> list[int]:
    first = bisect_left(cents, clipper.low, start, stop)
    after = bisect_right(cents, clipper.high, start, stop)
    return [prefix[after] - prefix[first] for prefix in moments]


def _to_table(clippers: dict[str, _ClippingState]) -> pa.Table:
    done = clippers.values()
    return pa.table(
        {
            "user_id": list(clippers),
            "kept_count": [clipper.kept_rows for clipper in done],
            "removed_count": [clipper.all_rows - clipper.kept_rows for clipper in done],
            "round_count": pa.array([clipper.removals for clipper in done], pa.int32()),
            "baseline_average": [
                clipper.kept_cents / (100 * clipper.kept_rows) for clipper in done
            ],
        }
    )
