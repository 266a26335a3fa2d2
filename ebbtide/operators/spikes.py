"""Spike detection that compares each transaction with the mean of its user's earlier ones, using exact cents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from ebbtide.functions.amounts import to_cents
from ebbtide.operators.sweep import SweepLineAggregator
from ebbtide.window import TtlWindow


@dataclass(frozen=True)
class SpikeRule:
    """Flags amounts strictly above ``multiple`` times the positive mean of a baseline of at least ``min_rows`` rows."""

    multiple: int = 3
    min_rows: int = 5

    def matches(self, aggregator: SweepLineAggregator) -> Column:
        """Return the rule as a boolean column. Requires the aggregator's accumulator columns for a :func:`baseline_window`."""
        [window] = aggregator.windows
        has_valid_baseline = expr(
            f"baseline_count >= {self.min_rows:d} AND baseline_cents > 0"
        )
        return has_valid_baseline & aggregator.tally.exceeds_mean(
            "cents", self.multiple, aggregator.prefix(window)
        )

    def holds(
        self, amount_cents: int, baseline_count: int, baseline_cents: int
    ) -> bool:
        """Evaluate the same rule as :meth:`matches` on Python integers."""
        has_valid_baseline = baseline_count >= self.min_rows and baseline_cents > 0
        return (
            has_valid_baseline
            and amount_cents * baseline_count > self.multiple * baseline_cents
        )


def baseline_window(ttl_ms: int) -> TtlWindow:
    """Return a window over a user's live transactions that excludes the current row."""
    return TtlWindow(ttl_ms, own_row="never", name="baseline")


def with_cents(df: DataFrame) -> DataFrame:
    return df.withColumn("cents", to_cents(col("amount")))


def flag_spikes(df: DataFrame, ttl_ms: int, rules: dict[str, SpikeRule]) -> DataFrame:
    """Add ``baseline_count``, ``baseline_cents`` and one boolean column per rule. Amounts must be finite."""
    aggregator, totals_df = SweepLineAggregator.over_rows(
        with_cents(df), [baseline_window(ttl_ms)], ["cents"]
    )
    flag_cols = {name: rule.matches(aggregator) for name, rule in rules.items()}
    return totals_df.withColumns(flag_cols).drop(*aggregator.names())
