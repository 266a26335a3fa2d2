"""Streaming as-of lookups of per-user averages computed from a transaction stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ebbtide.functions.instants import instant
from ebbtide.operators.joins import semi_join_history
from ebbtide.operators.lookups import asof_join_averages
from ebbtide.operators.profile import profile
from ebbtide.sources.records import finite
from ebbtide.sources.tables import TRANSACTION_SCHEMA
from ebbtide.streaming.averages import PerUserJob
from ebbtide.streaming.clock import get_clock_ms
from ebbtide.streaming.job import BatchContext

_REQUEST_COLUMNS = ["lookup_id", "user_id", "as_of_ms"]


def union_with_lookups(transactions: DataFrame, lookups: DataFrame) -> DataFrame:
    """Union transactions and lookup requests into a single input stream for :class:`LookupJob`."""
    return transactions.unionByName(
        lookups.select(*_REQUEST_COLUMNS), allowMissingColumns=True
    )


class LookupJob(PerUserJob):
    """For each distinct request, write the user's last emitted average as of ``as_of_ms`` to ``answers``.

    A request is buffered until the transaction clock passes its timestamp or the input ends. Requests normally
    use the user's latest average; late requests (behind the clock) use the user's ``averages`` history up to
    the request timestamp. In both cases, only the history of the requested users is shuffled.
    """

    input_schema = f"{TRANSACTION_SCHEMA}, lookup_id bigint, as_of_ms bigint"

    def process(self, batch: BatchContext) -> None:
        state = batch.state
        averages = self.windows.advance(
            state, finite(batch.rows).drop("lookup_id", "as_of_ms")
        ).averages()
        averages = state.cache(
            averages.select("user_id", "arrival_ms", "seq", "average_value")
        )
        batch.append("averages", averages)
        state.append("latest", _get_latest_averages(averages), _get_latest_averages)

        requests = batch.rows.select(*_REQUEST_COLUMNS).dropna()
        is_late = col("as_of_ms") < instant(get_clock_ms(state.saved))
        late_requests = requests.filter(is_late)
        candidate_averages = averages
        if (late_stats := profile(late_requests, clock="as_of_ms")).row_count:
            history = self.read("averages").filter(
                col("arrival_ms") <= instant(late_stats.last_ms)
            )
            candidate_averages = candidate_averages.unionByName(
                semi_join_history(
                    history, late_requests, "user_id", late_stats.row_count
                )
            )
            existing_answers = semi_join_history(
                self.read("answers"), late_requests, "lookup_id", late_stats.row_count
            )
            requests = requests.distinct().join(
                existing_answers, "lookup_id", "left_anti"
            )
        requests = state.saved.plus("waiting", requests)
        is_due = lit(batch.is_final) | (col("as_of_ms") < instant(get_clock_ms(state)))
        state.replace("waiting", requests.filter(~is_due))
        due_requests = state.cache(requests.filter(is_due).distinct())
        if (latest_averages := state.saved.read("latest")) is not None:
            candidate_averages = candidate_averages.unionByName(
                semi_join_history(latest_averages, due_requests, "user_id")
            )
        batch.append(
            "answers", asof_join_averages(state.cache(candidate_averages), due_requests)
        )


def _get_latest_averages(averages: DataFrame) -> DataFrame:
    latest_record = F.max(struct("arrival_ms", "seq", "average_value")).alias("last")
    return averages.groupBy("user_id").agg(latest_record).select("user_id", "last.*")
