"""Export, read and audit snapshots of per-user window state, stored as chunked arrays of entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    try_divide,
    xxhash64,
)

from ebbtide.functions.amounts import is_finite
from ebbtide.functions.instants import saturating_elapsed_ms, instant
from ebbtide.operators.profile import profile
from ebbtide.operators.running import running_sum, with_running_aggregates
from ebbtide.operators.slices import HotKeySlices
from ebbtide.sources.records import finite
from ebbtide.window import TtlWindow

_SUM_TOLERANCE = 0.005


def export_windows(df: DataFrame, ttl_ms: int, piece_entries: int = 1000) -> DataFrame:
    """Return the per-user window state after the last arrival in ``df``, in chunks of at most ``piece_entries``.

    Entries are in arrival order. A user whose rows have all expired keeps one empty chunk.
    """
    stats = profile(df, ["amount"])
    saved_ms = stats.last_ms or 0
    live_df = df.filter(TtlWindow(ttl_ms).is_live(saved_ms))
    slices = HotKeySlices.plan(
        live_df, ["user_id"], ["arrival_ms", "seq"], stats.row_count
    )
    chunked_df = with_running_aggregates(
        live_df, slices, {"place": running_sum(lit(1))}, inclusive=False
    ).selectExpr(
        "user_id",
        f"int(place div {piece_entries:d}) AS piece_no",
        "struct(place, ts_ms, amount) AS entry",
    )
    first_chunks_df = df.select("user_id").distinct().withColumn("piece_no", lit(0))
    sorted_entries = transform(
        sort_array(collect_list("entry")), lambda entry: entry.dropFields("place")
    )
    return (
        chunked_df.unionByName(first_chunks_df, allowMissingColumns=True)
        .withColumn("amount", col("entry.amount"))
        .withColumns(stats.tally.parts())
        .groupBy("user_id", "piece_no")
        .agg(sorted_entries.alias("entries"), *stats.tally.sums())
        .withColumns(
            {"saved_ms": instant(saved_ms), "running_sum": stats.tally.total("amount")}
        )
        .select("user_id", "piece_no", "saved_ms", "running_sum", "entries")
    )


def extract_saved_entries(chunks_df: DataFrame) -> DataFrame:
    """Explode the valid entries of saved chunks into rows of ``seq``, ``user_id``, ``amount`` and ``ts_ms``.

    Chunks are deduplicated by ``piece_id`` if present, otherwise by user and ``piece_no`` as in
    :func:`export_windows`. Entries have no sequence number, so ``seq`` is a hash of the chunk key and position.
    """
    key_cols = (
        ["piece_id"] if "piece_id" in chunks_df.columns else ["user_id", "piece_no"]
    )
    entries_df = chunks_df.dropDuplicates(key_cols).select(
        "*", posexplode("entries").alias("place", "entry")
    )
    return finite(
        entries_df.select(
            xxhash64(*key_cols, "place").alias("seq"),
            "user_id",
            "entry.amount",
            "entry.ts_ms",
        )
    )


def audit_window_chunks(chunks_df: DataFrame, ttl_ms: int) -> DataFrame:
    """Count each distinct chunk's invalid, expired and live entries, average the live ones and check its stored sum."""
    entries = coalesce("entries", array())
    valid_entries = F.filter(
        entries, lambda entry: entry["ts_ms"].isNotNull() & is_finite(entry["amount"])
    )
    live_entries = F.filter(
        "usable",
        lambda entry: saturating_elapsed_ms(entry["ts_ms"], col("saved_ms")) < ttl_ms,
    )
    aggregator = profile(
        chunks_df.selectExpr("inline(entries)").filter(is_finite("amount")),
        ["amount"],
        "ts_ms",
    ).tally
    sum_matches = (
        F.abs(col("running_sum") - aggregator.total("amount", "_usable_"))
        <= _SUM_TOLERANCE
    )
    return (
        chunks_df.withColumn("usable", valid_entries)
        .withColumn("live", live_entries)
        .withColumns(
            aggregator.of_list("usable", "amount", "_usable_")
            | aggregator.of_list("live", "amount", "_live_")
        )
        .select(
            "piece_id",
            "user_id",
            (size(entries) - size("usable")).cast("long").alias("unusable_count"),
            (size("usable") - size("live")).cast("long").alias("overdue_count"),
            size("live").cast("long").alias("live_count"),
            try_divide(aggregator.total("amount", "_live_"), size("live")).alias(
                "average_value"
            ),
            coalesce(sum_matches, lit(False)).alias("sum_agrees"),
        )
        .distinct()
    )
