"""Queries that run the streaming jobs over stored feeds.

Each feed is replayed in arrival order in several batches, and the job restarts from its checkpoint for each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from ebbtide.functions.instants import HOUR_MS, MINUTE_MS, WEEK_MS
from ebbtide.queries.inputs import (
    COMPLETE_TICKS_SQL,
    COMPLETE_TXNS_SQL,
    FINITE_TXNS_SQL,
    ORDER_TXNS_SQL,
    all_user_windows_sql,
    baselines_sql,
    get_last_week_cutoff_ms,
    read_order_txns,
    per_user_windows_sql,
)
from ebbtide.sources.records import finite
from ebbtide.sources.saved_windows import extract_saved_entries
from ebbtide.sources.tables import read_table
from ebbtide.storage.scratch import create_scratch_folder
from ebbtide.streaming.alerts import SpikeAlertJob, VelocityAlertJob
from ebbtide.streaming.averages import (
    AverageTableJob,
    EventTimeAverageJob,
    LatestAverageJob,
)
from ebbtide.streaming.bounded import BucketedAverageJob, DecayedAverageJob
from ebbtide.streaming.heavy_users import HeavyHittersJob
from ebbtide.streaming.lookups import LookupJob, union_with_lookups
from ebbtide.streaming.printing import GlobalAverageJob, KeyedAverageJob
from ebbtide.streaming.progress import ProgressJob
from ebbtide.streaming.repeats import DedupAverageJob, MessageAverageJob
from ebbtide.streaming.replay import ReplaySource, compute_even_cutoffs, replay
from ebbtide.streaming.retraction import RetractingAverageJob, union_with_verdicts
from ebbtide.streaming.timers import UserSessionsJob, TimerExpiryJob
from ebbtide.window import ALL_USER_TTL_MS, PER_USER_TTL_MS


def keyed_average_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the per-user job, which prints transactions, 9-second per-user averages, expirations and progress."""
    job = KeyedAverageJob(spark, create_scratch_folder(spark))
    replay(job, read_table(spark, sf_dir, "txns"))
    return job.read("averages").select("seq", "user_id", "average_value")


KEYED_AVERAGE_JOB_SQL = f"""
    SELECT seq, user_id, average_value FROM ({per_user_windows_sql(COMPLETE_TXNS_SQL, PER_USER_TTL_MS)})
"""


def global_average_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the global job on the tick feed, printing transactions, 3-second global averages and expirations."""
    job = GlobalAverageJob(spark, create_scratch_folder(spark))
    replay(job, read_table(spark, sf_dir, "txn_ticks"))
    return job.read("averages").select("seq", "user_id", "average_value")


GLOBAL_AVERAGE_JOB_SQL = f"""
    SELECT seq, user_id, average_value FROM ({all_user_windows_sql(COMPLETE_TICKS_SQL, ALL_USER_TTL_MS)})
"""


def keyed_job_transcript(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the per-user job's console lines, numbered in output order, each with its source row and timestamp."""
    job = KeyedAverageJob(spark, create_scratch_folder(spark), transcript=True)
    replay(job, read_table(spark, sf_dir, "txns"))
    return _mask_averages(job.read("transcript"))


def global_job_transcript(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the global job's console lines for the tick feed, in output order, each with its triggering arrival."""
    job = GlobalAverageJob(spark, create_scratch_folder(spark), transcript=True)
    replay(job, read_table(spark, sf_dir, "txn_ticks"))
    return _mask_averages(job.read("transcript"))


def _mask_averages(transcript: DataFrame) -> DataFrame:
    """Mask averages in ``line_text`` with ``V`` for exact text comparison; ``average_value`` keeps the number."""
    return transcript.withColumn(
        "line_text",
        regexp_replace("line_text", r"averageValue=[^=]*\z", "averageValue=V)"),
    )


def fan_out(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each ``line_text`` that the per-user job prints for the tick feed, with its destination ``sink``."""
    job = KeyedAverageJob(spark, create_scratch_folder(spark))
    replay(job, read_table(spark, sf_dir, "txn_ticks"))
    return job.printed()


def stream_avg_keyed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the per-user job with a 7-day TTL on orders, which often tie on timestamp or fall on window boundaries."""
    job = KeyedAverageJob(spark, create_scratch_folder(spark), WEEK_MS)
    replay(job, read_order_txns(spark, sf_dir))
    return job.read("averages").select("seq", "user_id", "average_value")


STREAM_AVG_KEYED_SQL = f"SELECT seq, user_id, average_value FROM ({per_user_windows_sql(ORDER_TXNS_SQL, WEEK_MS)})"


def stream_avg_global(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the global job on the main feed with a 1-hour TTL, returning the average amount at each arrival."""
    job = GlobalAverageJob(spark, create_scratch_folder(spark), HOUR_MS)
    replay(job, read_table(spark, sf_dir, "txns"))
    return job.read("averages").select("seq", "user_id", "average_value")


STREAM_AVG_GLOBAL_SQL = f"SELECT seq, user_id, average_value FROM ({all_user_windows_sql(COMPLETE_TXNS_SQL, HOUR_MS)})"


def stream_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count streamed transactions and emit a progress record for every tenth one."""
    job = ProgressJob(spark, create_scratch_folder(spark))
    replay(job, read_table(spark, sf_dir, "txns"))
    return job.read("milestones")


STREAM_PROGRESS_SQL = f"""
    SELECT txn_count, seq, arrival_ms, 'Generated ' || txn_count || ' transactions so far...' AS line_text
    FROM (SELECT *, row_number() OVER (ORDER BY arrival_ms, seq) AS txn_count FROM ({COMPLETE_TXNS_SQL}))
    WHERE txn_count % 10 = 0
"""


def message_average_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 9-second per-user average directly from raw messages, which may be malformed or duplicated."""
    job = MessageAverageJob(spark, create_scratch_folder(spark), PER_USER_TTL_MS)
    replay(job, read_table(spark, sf_dir, "txn_messages"))
    return job.read("averages").select(
        "seq", "user_id", "amount", "ts_ms", "average_value"
    )


def resume_from_saved_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bootstrap state from a stopped run's saved 7-day windows and resume processing without a cold start."""
    job = AverageTableJob(spark, create_scratch_folder(spark), WEEK_MS)
    job.seed(extract_saved_entries(read_table(spark, sf_dir, "saved_windows")))
    replay(job, read_table(spark, sf_dir, "txns"))
    return job.read("averages").select("seq", "user_id", "live_count", "average_value")


RESUME_FROM_SAVED_WINDOWS_SQL = f"""
    WITH known AS (
        SELECT user_id, entry.amount, entry.ts_ms
        FROM (SELECT user_id, unnest(entries) AS entry FROM (SELECT DISTINCT ON (piece_id) * FROM saved_windows))
        WHERE isfinite(entry.amount)
        UNION ALL BY NAME
        {FINITE_TXNS_SQL}
    )
    SELECT a.seq, a.user_id, count(*) AS live_count, avg(b.amount) AS average_value
    FROM ({FINITE_TXNS_SQL}) a JOIN known b USING (user_id)
    WHERE (b.seq IS NULL OR (b.arrival_ms, b.seq) <= (a.arrival_ms, a.seq))
      AND (b.seq = a.seq OR b.ts_ms > a.arrival_ms - {WEEK_MS})
    GROUP BY ALL
"""


def restart_with_longer_ttl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop the per-user job a week before the feed ends, then restart it from its saved state with a 7-day TTL."""
    txns_df = read_table(spark, sf_dir, "txns")
    job_folder = create_scratch_folder(spark)
    stop_ms = get_last_week_cutoff_ms(finite(txns_df))
    txn_source = ReplaySource(txns_df, cuts=range(stop_ms, stop_ms + 1))

    txn_source.deliver()
    first_run = AverageTableJob(spark, job_folder, PER_USER_TTL_MS)
    first_run.catch_up(txn_source.stream)
    first_run.advance_clock(stop_ms)

    txn_source.deliver()
    second_run = AverageTableJob(spark, job_folder, WEEK_MS)
    second_run.catch_up(txn_source.stream)
    return second_run.read("averages").select(
        "seq", "user_id", "ttl_ms", "average_value"
    )


RESTART_WITH_LONGER_TTL_SQL = f"""
    WITH used AS (
        SELECT *, max(arrival_ms) OVER () - {WEEK_MS} AS stop_ms, arrival_ms <= stop_ms AS is_early,
               if(is_early, {PER_USER_TTL_MS}, {WEEK_MS})::BIGINT AS ttl_ms
        FROM ({FINITE_TXNS_SQL})
    )
    SELECT a.seq, a.user_id, a.ttl_ms, avg(b.amount) AS average_value
    FROM used a JOIN used b ON b.user_id = a.user_id AND (b.arrival_ms, b.seq) <= (a.arrival_ms, a.seq)
    WHERE (b.seq = a.seq OR b.ts_ms > a.arrival_ms - a.ttl_ms)
      AND (a.is_early OR NOT b.is_early OR b.ts_ms > b.stop_ms - {PER_USER_TTL_MS})
    GROUP BY ALL
"""


def latest_average_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each user's latest 9-second average into a serving table."""
    job = LatestAverageJob(spark, create_scratch_folder(spark), PER_USER_TTL_MS)
    replay(job, read_table(spark, sf_dir, "txns"))
    return job.serving_table()


LATEST_AVERAGE_UPSERT_SQL = f"""
    SELECT user_id, last(seq ORDER BY arrival_ms, seq) AS last_seq, max(arrival_ms) AS last_arrival_ms,
           last(average_value ORDER BY arrival_ms, seq) AS average_value, count(*) AS txn_count
    FROM ({per_user_windows_sql(FINITE_TXNS_SQL, PER_USER_TTL_MS)})
    GROUP BY user_id
"""


def stream_timer_expiry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evict expired rows on timers, even for idle users, and report the remaining count and sum after each eviction."""
    job = TimerExpiryJob(spark, create_scratch_folder(spark), PER_USER_TTL_MS)
    replay(job, read_table(spark, sf_dir, "txns"))
    job.finish()
    return job.read("firings")


STREAM_TIMER_EXPIRY_SQL = f"""
    WITH used AS (SELECT *, greatest(ts_ms + {PER_USER_TTL_MS}, arrival_ms) AS end_ms FROM ({COMPLETE_TXNS_SQL})),
    firings AS (
        SELECT user_id, end_ms AS fired_ms, count(*) AS expired_count
        FROM used
        WHERE end_ms <= (SELECT max(arrival_ms) FROM used)
        GROUP BY ALL
    )
    SELECT f.*, count(seq) AS live_count, coalesce(sum(amount), 0) AS live_sum
    FROM firings f LEFT JOIN used u ON u.user_id = f.user_id AND arrival_ms <= fired_ms AND end_ms > fired_ms
    GROUP BY ALL
"""


def stream_event_time_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 9-second per-user average in event time, allowing one minute of lateness and flagging later rows."""
    job = EventTimeAverageJob(
        spark, create_scratch_folder(spark), PER_USER_TTL_MS, wait_ms=MINUTE_MS
    )
    replay(job, read_table(spark, sf_dir, "txns"))
    job.finish()
    return job.read("averages")


STREAM_EVENT_TIME_AVERAGE_SQL = f"""
    SELECT seq, t.user_id, w.seq IS NULL AS too_late, average_value
    FROM ({FINITE_TXNS_SQL}) t
    LEFT JOIN (
        {per_user_windows_sql(f"{FINITE_TXNS_SQL} AND arrival_ms - ts_ms <= {MINUTE_MS}", PER_USER_TTL_MS, "ts_ms")}
    ) w USING (seq)
"""


def stream_dedup_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 7-day per-user average, deduplicating re-sent records."""
    job = DedupAverageJob(spark, create_scratch_folder(spark), WEEK_MS)
    replay(job, read_table(spark, sf_dir, "txns"))
    return job.read("averages").select("seq", "user_id", "live_count", "average_value")


_FIRST_OR_STALE_SQL = f"""
    {FINITE_TXNS_SQL}
    QUALIFY row_number() OVER (PARTITION BY user_id, amount, ts_ms ORDER BY arrival_ms, seq) = 1
         OR ts_ms <= arrival_ms - {WEEK_MS}
"""
STREAM_DEDUP_AVERAGE_SQL = f"""
    SELECT seq, user_id, live_count, average_value FROM ({per_user_windows_sql(_FIRST_OR_STALE_SQL, WEEK_MS)})
"""


def stream_live_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize transactions, emitting a session summary each time a user's 9-second window becomes empty."""
    job = UserSessionsJob(spark, create_scratch_folder(spark), PER_USER_TTL_MS)
    replay(job, read_table(spark, sf_dir, "txns"))
    return job.read("spells")


STREAM_LIVE_SPELLS_SQL = f"""
    WITH lives AS (
        SELECT *, ts_ms + {PER_USER_TTL_MS} AS expiry_ms
        FROM ({per_user_windows_sql(FINITE_TXNS_SQL, PER_USER_TTL_MS)})
        WHERE ts_ms + {PER_USER_TTL_MS} > arrival_ms
    ),
    marked AS (
        SELECT *, max(expiry_ms) OVER (
            PARTITION BY user_id ORDER BY arrival_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) > arrival_ms AS continues
        FROM lives
    )
    SELECT user_id, min(arrival_ms) AS start_ms, max(expiry_ms) AS end_ms, count(*) AS txn_count,
           sum(amount) AS total_amount, max(live_count) AS peak_live_rows
    FROM (
        SELECT *, count(*) FILTER (continues IS NOT true) OVER (PARTITION BY user_id ORDER BY arrival_ms, seq) AS spell
        FROM marked
    )
    GROUP BY user_id, spell
    HAVING end_ms <= (SELECT max(arrival_ms) FROM ({FINITE_TXNS_SQL}))
"""


def stream_answer_lookups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As-of join a stream of lookup requests to the latest 9-second average emitted for each requested user."""
    txns_df = read_table(spark, sf_dir, "txns")
    cutoffs = compute_even_cutoffs(txns_df)
    txn_source = ReplaySource(txns_df, cutoffs)
    lookup_source = ReplaySource(
        read_table(spark, sf_dir, "window_lookups"), cutoffs, clock="as_of_ms"
    )
    job = LookupJob(spark, create_scratch_folder(spark), PER_USER_TTL_MS)
    while txn_source.deliver() and lookup_source.deliver():
        job.catch_up(union_with_lookups(txn_source.stream, lookup_source.stream))
    job.finish()
    return job.read("answers")


STREAM_ANSWER_LOOKUPS_SQL = f"""
    SELECT lookup_id, seq AS matched_seq, average_value, as_of_ms - arrival_ms AS age_ms
    FROM (SELECT DISTINCT * FROM window_lookups WHERE user_id IS NOT NULL AND as_of_ms IS NOT NULL) l
    ASOF LEFT JOIN (
        SELECT * FROM ({per_user_windows_sql(FINITE_TXNS_SQL, PER_USER_TTL_MS)})
        QUALIFY seq = max(seq) OVER (PARTITION BY user_id, arrival_ms)
    ) w ON w.user_id = l.user_id AND as_of_ms >= arrival_ms
"""


def stream_retract_fraud(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 7-day per-user average, using a label stream to retract fraud and restore cleared transactions."""
    txns_df = read_table(spark, sf_dir, "txns")
    cutoffs = compute_even_cutoffs(txns_df)
    txn_source = ReplaySource(txns_df, cutoffs)
    label_source = ReplaySource(
        read_table(spark, sf_dir, "fraud_labels"), cutoffs, clock="decided_ms"
    )
    job = RetractingAverageJob(spark, create_scratch_folder(spark), WEEK_MS)
    while txn_source.deliver() and label_source.deliver():
        job.catch_up(union_with_verdicts(txn_source.stream, label_source.stream))
    job.finish()
    return job.read("averages")


STREAM_RETRACT_FRAUD_SQL = f"""
    WITH candidates AS (
        SELECT a.seq, a.user_id, a.arrival_ms, b.seq AS other, b.amount
        FROM ({FINITE_TXNS_SQL}) a JOIN ({FINITE_TXNS_SQL}) b
          ON b.user_id = a.user_id AND (b.arrival_ms, b.seq) <= (a.arrival_ms, a.seq)
        WHERE b.seq = a.seq OR b.ts_ms > a.arrival_ms - {WEEK_MS}
    ),
    judged AS (
        SELECT c.*, other != c.seq AND coalesce(is_fraud, false) AS is_withdrawn
        FROM candidates c ASOF LEFT JOIN (
            SELECT seq, decided_ms, max(is_fraud) AS is_fraud FROM fraud_labels WHERE is_fraud IS NOT NULL GROUP BY ALL
        ) v ON v.seq = other AND arrival_ms >= decided_ms
    )
    SELECT seq, user_id, count(*) FILTER (NOT is_withdrawn) AS live_count,
           avg(amount) FILTER (NOT is_withdrawn) AS average_value, count(*) FILTER (is_withdrawn) AS withdrawn_count
    FROM judged
    GROUP BY ALL
"""


def stream_decayed_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an exponentially weighted per-user average with a 7-day half-life, without retaining transactions."""
    job = DecayedAverageJob(spark, create_scratch_folder(spark), half_life_ms=WEEK_MS)
    replay(job, read_table(spark, sf_dir, "txns"))
    return job.read("averages").select("seq", "user_id", "weight_sum", "average_value")


STREAM_DECAYED_AVERAGE_SQL = f"""
    SELECT seq, user_id, sum(weight) AS weight_sum, sum(weight * amount) / sum(weight) AS average_value
    FROM (
        SELECT a.seq, a.user_id, b.amount, pow(0.5, (a.arrival_ms - b.arrival_ms) / {WEEK_MS}) AS weight
        FROM ({FINITE_TXNS_SQL}) a JOIN ({FINITE_TXNS_SQL}) b
          ON b.user_id = a.user_id AND (b.arrival_ms, b.seq) <= (a.arrival_ms, a.seq)
    )
    GROUP BY ALL
"""


def approx_week_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the 7-day per-user average using hourly buckets.

    Bucketing bounds the state of high-volume users, but rows may expire up to an hour late.
    """
    job = BucketedAverageJob(
        spark, create_scratch_folder(spark), WEEK_MS, bucket_ms=HOUR_MS
    )
    replay(job, read_table(spark, sf_dir, "txns"))
    return job.read("averages").select("seq", "user_id", "live_count", "average_value")


_STAMPED_BY_THE_HOUR_SQL = f"""
    SELECT * REPLACE (ceil(ts_ms / {HOUR_MS})::BIGINT * {HOUR_MS} AS ts_ms) FROM ({FINITE_TXNS_SQL})
"""
APPROX_WEEK_AVERAGE_SQL = f"""
    SELECT seq, user_id, live_count, average_value FROM ({per_user_windows_sql(_STAMPED_BY_THE_HOUR_SQL, WEEK_MS)})
"""


def stream_spike_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alert on transactions above three times their user's 7-day average."""
    job = SpikeAlertJob(spark, create_scratch_folder(spark), WEEK_MS)
    replay(job, read_table(spark, sf_dir, "txns"))
    return job.read("alerts")


STREAM_SPIKE_ALERTS_SQL = f"""
    SELECT seq, user_id, amount, baseline_count, baseline_cents / (100 * baseline_count) AS baseline_average
    FROM ({baselines_sql(WEEK_MS)})
    WHERE baseline_count >= 5 AND baseline_cents > 0 AND cents * baseline_count > 3 * baseline_cents
"""


def stream_velocity_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alert when a user's 9-second window contains five or more transactions, at most once per TTL."""
    job = VelocityAlertJob(spark, create_scratch_folder(spark), PER_USER_TTL_MS)
    replay(job, read_table(spark, sf_dir, "txns"))
    return job.read("alerts")


def approx_heavy_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect heavy hitters in bounded memory: users with over 1% of daily traffic, who dominate the global average."""
    job = HeavyHittersJob(spark, create_scratch_folder(spark), share=0.01)
    replay(job, read_table(spark, sf_dir, "txns"))
    return job.heavy_users()
