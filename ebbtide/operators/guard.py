"""A rolling baseline that excludes spikes, so that sustained fraud cannot raise its own detection threshold.

Each admission decision depends on earlier ones, so a slice is processed in a single ordered pass. A hot user's
slices still run in parallel, speculatively, each using assumed decisions for the preceding slices. Results match
sequential execution up to and including the first slice that contradicts an assumption, the *frontier*. Those
slices are finalized and persisted, and only the rest are recomputed.

Each iteration normally assumes the previous iteration's decisions. This converges quickly, since one decision barely
moves a high-volume user's mean. Sustained fraud is the exception: slices that assume it was admitted reinforce each
other. So when the frontier's final baseline predicts its decisions much better than the assumptions did, that baseline
sets the assumptions for all later rows. This is tried with exponential backoff, so it can't stall normal convergence.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode, struct, when

from ebbtide.functions.tally import ExactAccumulator
from ebbtide.operators.arrow import extend_schema, extend_table, map_slices
from ebbtide.operators.profile import profile
from ebbtide.operators.running import aggregate_preceding_slices, running_sum
from ebbtide.operators.slices import LAST_SLICE, SLICE, HotKeySlices
from ebbtide.operators.spikes import SpikeRule, baseline_window, with_cents
from ebbtide.operators.sweep import (
    ARRIVAL,
    EVENT_TYPE_COL,
    EVENT_ORDER,
    INITIAL_STATE,
    as_initial_state,
    explode_window_events,
)
from ebbtide.storage.folder import HadoopFolder
from ebbtide.storage.scratch import create_scratch_folder, write_table

_VERDICT = "admitted boolean, baseline_count bigint, baseline_average double"
# A row's slice, whether it contradicted what later slices assumed, and an optional threshold in cents to assume for them.
_PROGRESS = {"_home": "int", "_misled_others": "boolean", "_better_limit": "double"}


def compute_guarded_baselines(
    rows: DataFrame, ttl_ms: int, rule: SpikeRule = SpikeRule()
) -> DataFrame:
    """Add ``admitted`` to finite rows, along with the ``baseline_count`` and ``baseline_average`` used to decide it."""
    window = baseline_window(ttl_ms)
    rows = with_cents(rows)
    stats = profile(rows, ["cents"])

    def build_events(assumed_df: DataFrame) -> DataFrame:
        weighted_df = assumed_df.select(
            *rows.columns, col("admitted").cast("long").alias("_rows")
        )
        return explode_window_events(weighted_df, [window], until_ms=stats.last_ms)

    # An empty baseline is a better initial guess for each slice than one that admits every outlier.
    assumed_df = rows.withColumn("admitted", lit(False))
    slices = HotKeySlices.plan(
        build_events(assumed_df), window.keys, EVENT_ORDER, 2 * stats.row_count
    )
    schema = extend_schema(
        rows, ", ".join([_VERDICT, *map(" ".join, _PROGRESS.items())])
    )
    decide = partial(
        map_slices,
        slices=slices,
        kernel=partial(_decide_admissions, columns=rows.columns, rule=rule),
        schema=schema,
    )

    result_df = decide(
        slices.assign(build_events(assumed_df)).filter(f"{LAST_SLICE} = 0")
    )
    if slices.any_hot:
        hot_df = _iterate_until_converged(
            assumed_df,
            lambda df: _with_initial_baselines(build_events(df), slices, stats.tally),
            decide,
            slices,
        )
        result_df = result_df.unionByName(hot_df)
    return result_df.drop("cents", *_PROGRESS)


def _iterate_until_converged(
    assumed_df: DataFrame,
    build_hot_events: Callable[[DataFrame], DataFrame],
    decide: Callable[[DataFrame], DataFrame],
    slices: HotKeySlices,
) -> DataFrame:
    """Return the final decisions for hot users. Each iteration's table is deleted once the next one is written."""
    folder = HadoopFolder(
        assumed_df.sparkSession, create_scratch_folder(assumed_df.sparkSession)
    )
    events = build_hot_events(assumed_df)
    finalized_paths = []
    for iteration in count(1):
        decisions_df = write_table(
            decide(events), folder.child(f"pass-{iteration}/verdicts")
        )
        folder.remove(f"pass-{iteration - 1}")
        first_mismatch = F.min(struct("_home", "_better_limit")).alias("_frontier")
        frontiers_df = (
            decisions_df.filter("_misled_others")
            .groupBy(*slices.keys)
            .agg(first_mismatch)
        )
        frontiers_df = slices.shared(
            write_table(frontiers_df, folder.child(f"pass-{iteration}/frontiers"))
        )
        read_parquet = decisions_df.sparkSession.read.schema(
            decisions_df.schema
        ).parquet
        if frontiers_df.isEmpty():
            return read_parquet(
                *finalized_paths, folder.child(f"pass-{iteration}/verdicts")
            )

        decisions_df = decisions_df.join(frontiers_df, list(slices.keys), "left")
        is_pending = expr("coalesce(_home > _frontier._home, false)")
        finalized_paths.append(folder.child(f"settled-{iteration}"))
        decisions_df.filter(~is_pending).drop("_frontier").write.parquet(
            finalized_paths[-1]
        )
        assumed_df = decisions_df.filter(is_pending)
        if iteration.bit_count() == 1:
            assumed_df = assumed_df.withColumn(
                "admitted", expr("coalesce(cents <= _frontier._better_limit, admitted)")
            )
        events = build_hot_events(
            read_parquet(*finalized_paths).unionByName(assumed_df.drop("_frontier"))
        )
        events = (
            events.join(frontiers_df, list(slices.keys))
            .filter(f"{SLICE} > _frontier._home")
            .drop("_frontier")
        )


def _with_initial_baselines(
    events: DataFrame, slices: HotKeySlices, tally: ExactAccumulator
) -> DataFrame:
    """Return the events of hot users, plus initial-state rows holding each slice's assumed starting baseline."""
    deltas = tally.parts(sign=f"if({EVENT_TYPE_COL} = {ARRIVAL}, _rows, -_rows)")
    hot_df = slices.assign(events, hot_only=True)
    prefix_sums_df = aggregate_preceding_slices(
        hot_df, slices, {name: running_sum(delta) for name, delta in deltas.items()}
    )
    initial_state_df = (
        prefix_sums_df.filter(f"{SLICE} > 0")
        .select("*", posexplode(tally.exact_terms("cents")).alias("_term", "cents"))
        .select(
            *slices.group,
            "cents",
            when(col("_term") == 0, tally.count()).otherwise(0).alias("_rows"),
        )
    )
    return hot_df.unionByName(
        as_initial_state(initial_state_df.dropna()), allowMissingColumns=True
    )


def _decide_admissions(
    events: pa.Table, bounds: np.ndarray, columns: Sequence[str], rule: SpikeRule
) -> pa.Table:
    event_types, seqs, amounts, assumed = (
        events[name].to_numpy() for name in (EVENT_TYPE_COL, "seq", "cents", "_rows")
    )
    event_iter = zip(
        event_types.tolist(),
        seqs.tolist(),
        map(int, amounts.tolist()),
        assumed.tolist(),
    )
    admitted = []
    counts = []
    averages = []
    thresholds = []
    for slice_size in np.diff(bounds).tolist():
        row_count = total = 0
        admitted_by_seq = {}
        for event_type, seq, cents, weight in islice(event_iter, slice_size):
            if event_type == INITIAL_STATE:
                row_count = row_count + weight
                total = total + cents
            elif event_type == ARRIVAL:
                admitted_by_seq[seq] = is_admitted = not rule.holds(
                    cents, row_count, total
                )
                admitted.append(is_admitted)
                counts.append(row_count)
                averages.append(total / (100 * row_count) if row_count else None)
                if is_admitted:
                    row_count, total = row_count + 1, total + cents
            elif admitted_by_seq.pop(seq, weight):
                row_count, total = row_count - 1, total - cents
        thresholds.append(
            rule.multiple * (total / row_count)
            if row_count >= rule.min_rows and total > 0
            else math.inf
        )

    is_arrival = event_types == ARRIVAL
    admitted = np.array(admitted, bool)
    slice_idx = np.repeat(np.arange(len(thresholds)), np.diff(bounds))[is_arrival]
    thresholds = np.array(thresholds)[slice_idx]
    is_mismatch = assumed[is_arrival] != admitted
    threshold_errors = (amounts[is_arrival] <= thresholds) != admitted
    assumption_errors = is_mismatch
    use_threshold = 2 * np.bincount(slice_idx, threshold_errors) < np.bincount(
        slice_idx, assumption_errors
    )
    has_next_slice = events[SLICE].to_numpy() < events[LAST_SLICE].to_numpy()
    return extend_table(
        events,
        columns,
        is_arrival,
        admitted=pa.array(admitted),
        baseline_count=pa.array(counts, pa.int64()),
        baseline_average=pa.array(averages, pa.float64()),
        _home=events[SLICE].filter(is_arrival),
        _misled_others=pa.array(is_mismatch & has_next_slice[is_arrival]),
        _better_limit=pa.array(thresholds, mask=~use_threshold[slice_idx]),
    )
