"""Retract fraudulent transactions from a per-user rolling average.

A verdict that changes a transaction's fraud status becomes a *correction*: a row with the same user and event time
that retracts or restores the amount. It expires with the transaction, so the windows need no special handling.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, struct

from ebbtide.functions.instants import MIN_EPOCH_MS, MAX_EPOCH_MS, instant, instant_sql
from ebbtide.operators.joins import semi_join_history
from ebbtide.operators.profile import profile
from ebbtide.operators.running import running_max, with_running_aggregates
from ebbtide.operators.slices import HotKeySlices
from ebbtide.sources.records import RECORD_COLUMNS, finite
from ebbtide.sources.tables import TRANSACTION_SCHEMA
from ebbtide.storage.versions import PendingVersion
from ebbtide.streaming.clock import OutOfOrderError, register_batch, get_clock_ms
from ebbtide.streaming.job import MicroBatchJob, BatchContext
from ebbtide.streaming.window_state import WindowState
from ebbtide.window import TtlWindow

_VALUE_COLUMNS = ("amount", "kept", "withdrawn")


def union_with_verdicts(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Union transactions and verdicts into the input stream for :class:`RetractingAverageJob`."""
    return transactions.unionByName(
        verdicts.select("seq", "is_fraud", "decided_ms"), allowMissingColumns=True
    )


class RetractingAverageJob(MicroBatchJob):
    """Appends each arrival's average to ``averages``, excluding transactions confirmed as fraud by that time.

    A transaction is retracted while its latest verdict is true; ties resolve to true, and null verdicts are ignored.
    A row always counts in its own average, and emitted rows are never updated. Verdicts must arrive in ``decided_ms``
    order and may precede their transaction. A row is buffered until both streams pass its arrival time or the input
    ends, so an idle verdict stream should send null verdicts as heartbeats.
    """

    input_schema = f"{TRANSACTION_SCHEMA}, is_fraud boolean, decided_ms bigint"

    def __init__(
        self, spark: SparkSession, folder: str | os.PathLike, ttl_ms: int
    ) -> None:
        super().__init__(spark, folder)
        self.window = TtlWindow(ttl_ms, own_row="never", name="others")
        self.windows = WindowState(
            self.window, values=_VALUE_COLUMNS, carried=("paid", "is_correction")
        )

    def process(self, ctx: BatchContext) -> None:
        state = ctx.state
        transactions_df, verdicts_df, watermark_ms = self._settled_input(ctx)
        entries_df = state.cache(self._entries(state, transactions_df, verdicts_df))
        state.append("standing", verdicts_df, _get_latest_verdicts)

        stats = profile(entries_df.withColumn("amount", col("paid")), _VALUE_COLUMNS)
        result = self.windows.advance_to(state, entries_df, stats, watermark_ms)
        accumulator = result.sweep.tally
        prefix = result.sweep.prefix(self.window)
        arrivals_df = result.totals.filter("NOT is_correction").withColumn(
            "amount", col("paid")
        )
        inclusive_df = arrivals_df.withColumns(
            {name: col(name) + part for name, part in accumulator.parts(prefix).items()}
        )
        live_count = col("others_kept").cast("bigint") + 1
        averages_df = inclusive_df.select(
            "seq",
            "user_id",
            live_count.alias("live_count"),
            (accumulator.total("amount", prefix) / live_count).alias("average_value"),
            col("others_withdrawn").cast("bigint").alias("withdrawn_count"),
        )
        ctx.append("averages", averages_df)

    def _settled_input(self, ctx: BatchContext) -> tuple[DataFrame, DataFrame, int]:
        """Return transactions and verdicts up to the streams' minimum watermark, and that watermark. Buffer the rest."""
        state = ctx.state
        transactions_df = finite(ctx.rows).select(*RECORD_COLUMNS)
        register_batch(state, transactions_df)
        verdicts_df = ctx.rows.filter("decided_ms IS NOT NULL").selectExpr(
            "seq", "is_fraud", "decided_ms AS arrival_ms"
        )
        verdict_stats = profile(verdicts_df)
        verdict_clock_ms = state.facts.get("decided_ms", MIN_EPOCH_MS)
        if verdict_stats.row_count:
            if self.clamp_arrivals:
                ctx.append(
                    "out_of_order_verdicts",
                    ctx.rows.filter(col("decided_ms") < instant(verdict_clock_ms)),
                )
                verdicts_df = verdicts_df.withColumn(
                    "arrival_ms", greatest("arrival_ms", instant(verdict_clock_ms))
                )
            elif verdict_stats.first_ms < verdict_clock_ms:
                raise OutOfOrderError(
                    f"decided_ms = {verdict_stats.first_ms}", verdict_clock_ms
                )
            verdict_clock_ms = state.facts["decided_ms"] = max(
                verdict_clock_ms, verdict_stats.last_ms
            )

        watermark_ms = (
            MAX_EPOCH_MS
            if ctx.is_final
            else min(get_clock_ms(state), verdict_clock_ms) - 1
        )
        is_ready = col("arrival_ms") <= instant(watermark_ms)
        buffered_df = state.saved.plus(
            "waiting",
            transactions_df.unionByName(verdicts_df.dropna(), allowMissingColumns=True),
        )
        state.replace("waiting", buffered_df.filter(~is_ready))
        ready_df = buffered_df.filter(is_ready)
        grouped_verdicts = ready_df.filter("is_fraud IS NOT NULL").groupBy(
            "seq", "arrival_ms"
        )
        verdicts_df = state.cache(
            grouped_verdicts.agg(F.max("is_fraud").alias("is_fraud"))
        )
        return ready_df.filter("is_fraud IS NULL"), verdicts_df, watermark_ms

    def _entries(
        self, state: PendingVersion, transactions: DataFrame, verdicts: DataFrame
    ) -> DataFrame:
        """Build the window input: each transaction with its status on arrival, plus a correction per status change."""
        verdict_exprs = (
            "seq",
            "arrival_ms",
            "false AS is_row",
            "struct(arrival_ms, is_fraud) AS verdict",
        )
        record_exprs = (
            "seq",
            "arrival_ms",
            "true AS is_row",
            "struct(user_id, ts_ms, paid) AS record",
        )
        events_df = transactions.withColumnRenamed("amount", "paid").selectExpr(
            *record_exprs
        )
        events_df = events_df.unionByName(
            verdicts.selectExpr(*verdict_exprs), True
        ).withColumn("is_new", lit(True))
        prior_verdicts_df = state.saved.read("standing")
        held_df = self.windows.held(state.saved)
        if prior_verdicts_df is not None:
            matched_df = semi_join_history(
                held_df.filter("NOT is_correction"), verdicts, "seq"
            )
            matched_df = matched_df.withColumn(
                "arrival_ms", instant(MIN_EPOCH_MS)
            ).selectExpr(*record_exprs)
            events_df = events_df.unionByName(
                semi_join_history(prior_verdicts_df, events_df, "seq").selectExpr(
                    *verdict_exprs
                ),
                True,
            )
            events_df = state.cache(events_df.unionByName(matched_df, True))

        aggregates = {
            "last_verdict": running_max("verdict"),
            "judged": running_max("record"),
        }
        slices = HotKeySlices.plan(events_df, ["seq"], ["arrival_ms", "is_row"])
        changes_df = (
            with_running_aggregates(events_df, slices, aggregates, inclusive=False)
            .selectExpr(
                "*",
                "coalesce(last_verdict.is_fraud, false) AS was_fraud",
                "coalesce(record, judged) AS own",
            )
            .filter(
                "is_new AND own IS NOT NULL AND (is_row OR verdict.is_fraud != was_fraud)"
            )
            .withColumn(
                "kept",
                expr("double(if(is_row, int(NOT was_fraud), if(was_fraud, 1, -1)))"),
            )
        )
        return changes_df.selectExpr(
            # Order corrections before any arrivals in the same millisecond.
            f"if(is_row, seq, {instant_sql(MIN_EPOCH_MS)}) AS seq",
            "arrival_ms",
            "own.*",
            "kept * own.paid AS amount",
            "kept",
            "int(is_row) - kept AS withdrawn",
            "NOT is_row AS is_correction",
        )


def _get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    return (
        verdicts.groupBy("seq")
        .agg(F.max(struct("arrival_ms", "is_fraud")).alias("last"))
        .select("seq", "last.*")
    )
