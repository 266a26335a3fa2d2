"""Feed statistics that operators use to plan their execution."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ebbtide.functions.tally import ExactAccumulator


@dataclass(frozen=True)
class FeedProfile:
    """A feed's row count, first and last timestamps (None if empty) and an accumulator sized for its values."""

    row_count: int
    first_ms: int | None
    last_ms: int | None
    tally: ExactAccumulator

    def ticks(self, step_ms: int) -> range:
        """Return the tick indices ``n`` for which ``first_ms <= n * step_ms <= last_ms``."""
        if not self.row_count:
            return range(0)
        return range(-(-self.first_ms // step_ms), self.last_ms // step_ms + 1)


def profile(
    rows: DataFrame, values: Sequence[str] = (), clock: str = "arrival_ms"
) -> FeedProfile:
    """Compute statistics for ``rows`` in one scan that collects a single row."""
    probes = []
    for value_col in values:
        rows, probe = ExactAccumulator.probe(rows, value_col)
        probes.append(probe)
    [(row_count, first_ms, last_ms, *masks)] = rows.agg(
        count("*"), F.min(clock), F.max(clock), *probes
    ).collect()
    return FeedProfile(
        row_count,
        first_ms,
        last_ms,
        ExactAccumulator.from_probes(dict(zip(values, masks))),
    )


def last_arrival_ms(rows: DataFrame) -> int:
    """Return the latest arrival time, or 0 for an empty feed."""
    return profile(rows).last_ms or 0
