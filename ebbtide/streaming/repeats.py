"""Rolling-average jobs that deduplicate at-least-once input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct

from ebbtide.functions.instants import instant
from ebbtide.sources.messages import (
    get_earliest_valid,
    parse_messages,
    select_quarantined,
)
from ebbtide.sources.records import finite
from ebbtide.sources.tables import MESSAGE_SCHEMA
from ebbtide.storage.versions import PendingVersion
from ebbtide.streaming.averages import AVERAGE_COLUMNS, PerUserJob
from ebbtide.streaming.clock import register_batch, get_clock_ms
from ebbtide.streaming.job import BatchContext

_DEDUP_KEY_COLUMNS = ["ts_ms", "user_id", "amount"]


class DedupAverageJob(PerUserJob):
    """Appends averages to ``averages``, dropping duplicates of records still live in the user's window."""

    def process(self, ctx: BatchContext) -> None:
        valid_df = finite(ctx.rows)
        stats = register_batch(ctx.state, valid_df, ["amount"])
        live_df = valid_df.filter(~self.window.is_stale())
        deduped_df = (
            live_df.groupBy(*_DEDUP_KEY_COLUMNS)
            .agg(F.min(struct("arrival_ms", "seq")).alias("first"))
            .select(*_DEDUP_KEY_COLUMNS, "first.*")
        )
        held_df = self.windows.held(ctx.state.saved)
        if held_df is not None:
            existing_df = _find_candidate_matches(
                ctx.state,
                held_df,
                live_df,
                _DEDUP_KEY_COLUMNS,
                get_clock_ms(ctx.state.saved),
            )
            deduped_df = deduped_df.join(existing_df, _DEDUP_KEY_COLUMNS, "left_anti")
        accepted_df = ctx.state.cache(
            deduped_df.unionByName(
                valid_df.filter(self.window.is_stale()).select(*deduped_df.columns)
            )
        )
        result = self.windows.advance_to(
            ctx.state, accepted_df, stats, get_clock_ms(ctx.state)
        )
        ctx.append("averages", result.averages().select(*AVERAGE_COLUMNS))


class MessageAverageJob(PerUserJob):
    """Averages raw messages, keeping only the first valid message per ``seq`` however late a duplicate arrives.

    Appends invalid messages to ``quarantine``, accepted ones to ``transactions`` and their results to ``averages``.
    """

    input_schema = MESSAGE_SCHEMA

    def process(self, ctx: BatchContext) -> None:
        parsed_df = ctx.state.cache(parse_messages(ctx.rows))
        ctx.append("quarantine", select_quarantined(parsed_df))
        accepted_df = get_earliest_valid(parsed_df)
        highest_seq = ctx.state.facts.get("highest_seq")
        if highest_seq is not None:
            existing_df = _find_candidate_matches(
                ctx.state, ctx.state.saved.read("seen"), parsed_df, ["seq"], highest_seq
            )
            accepted_df = accepted_df.join(existing_df, "seq", "left_anti")
        [(ctx.state.facts["highest_seq"],)] = parsed_df.agg(
            greatest(F.max("seq"), lit(highest_seq))
        ).collect()

        accepted_df = ctx.state.cache(accepted_df)
        ctx.append("transactions", accepted_df)
        # Sort by seq during compaction so later lookups can skip files outside their range.
        ctx.state.append(
            "seen", accepted_df.select("seq"), lambda df: df.orderBy("seq")
        )
        averages_df = self.windows.advance(ctx.state, accepted_df).averages()
        ctx.append("averages", averages_df.select(*AVERAGE_COLUMNS, "amount", "ts_ms"))


def _find_candidate_matches(
    state: PendingVersion,
    history_df: DataFrame,
    batch_df: DataFrame,
    join_keys: Sequence[str],
    watermark: int,
) -> DataFrame:
    """Return the keys of a small subset of ``history_df`` that includes every match for ``batch_df`` on ``join_keys``.

    The first join key increases over time and was at roughly ``watermark`` before this batch, so only the few
    batch rows at or below it need a lookup. They are cached first so Spark knows their size: if they are
    small enough to broadcast, the history is only scanned; otherwise it is shuffled.
    """
    history_df = history_df.select(*join_keys)
    range_col = col(join_keys[0])
    above_watermark_df = history_df.filter(range_col > instant(watermark))
    lookup_keys_df = state.cache(
        batch_df.filter(range_col <= instant(watermark)).select(*join_keys).distinct()
    )
    [(lower_bound,)] = lookup_keys_df.agg(F.min(range_col)).collect()
    if lower_bound is None:
        return above_watermark_df
    in_range_df = history_df.filter(
        range_col.between(instant(lower_bound), instant(watermark))
    )
    return above_watermark_df.unionByName(
        in_range_df.join(lookup_keys_df, join_keys, "left_semi")
    )
