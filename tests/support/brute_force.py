"""Brute-force reference implementations that favor clarity over performance."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from fractions import Fraction

from ebbtide.operators.spikes import baseline_window
from ebbtide.window import TtlWindow
from tests.support.feeds import Txn, sort_by_arrival


def accepted(rows: Iterable[Txn]) -> list[Txn]:
    return [row for row in sort_by_arrival(rows) if None not in row]


def finite(rows: Iterable[Txn]) -> list[Txn]:
    return [row for row in accepted(rows) if math.isfinite(row.amount)]


def is_live(row: Txn, window: TtlWindow, at_ms: int) -> bool:
    age = at_ms - row.ts_ms
    return age <= window.ttl_ms if window.closed == "both" else age < window.ttl_ms


def get_window_rows(
    row: Txn, rows: Iterable[Txn], window: TtlWindow, time_column: str = "arrival_ms"
) -> list[Txn]:
    """Return the rows in the window when ``row`` arrives."""
    now = getattr(row, time_column)
    preceding_rows = [
        other
        for other in rows
        if (getattr(other, time_column), other.seq) < (now, row.seq)
        and all(getattr(other, key) == getattr(row, key) for key in window.keys)
        and is_live(other, window, now)
    ]
    include_current_row = window.own_row == "always" or (
        window.own_row == "if_live" and is_live(row, window, now)
    )
    return preceding_rows + [row] * include_current_row


def total(rows: Iterable[Txn]) -> float:
    amounts = [row.amount for row in rows]
    return math.fsum(amounts) if all(map(math.isfinite, amounts)) else sum(amounts)


def mean(rows: Sequence[Txn]) -> float | None:
    return total(rows) / len(rows) if rows else None


def cents(amount: float) -> int:
    scaled = Fraction(amount * 100)
    return math.floor(abs(scaled) + Fraction(1, 2)) * (1 if scaled > 0 else -1)


def is_spike(row: Txn, baseline: Sequence[Txn], multiplier: int = 3) -> bool:
    baseline_cents = sum(cents(other.amount) for other in baseline)
    return (
        len(baseline) >= 5
        and baseline_cents > 0
        and cents(row.amount) * len(baseline) > multiplier * baseline_cents
    )


def mean_of_cents(rows: Sequence[Txn]) -> float | None:
    return sum(cents(row.amount) for row in rows) / (100 * len(rows)) if rows else None


def filter_with_cooldown(rows: Iterable[Txn], pause_ms: int) -> list[Txn]:
    emitted, last_emitted_ms = [], {}
    for row in sort_by_arrival(rows):
        if row.arrival_ms - last_emitted_ms.get(row.user_id, -math.inf) >= pause_ms:
            emitted.append(row)
            last_emitted_ms[row.user_id] = row.arrival_ms
    return emitted


def format_decimal(value: float) -> str:
    if not math.isfinite(value):
        return str(Decimal(value))
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    normalized = Decimal(repr(value)).normalize()
    first, *rest = normalized.as_tuple().digits
    return f"{'-' * (value < 0)}{first}.{''.join(map(str, rest)) or 0}E{normalized.adjusted()}"


def parse_message(payload: str | None) -> tuple:
    """Parse a payload into ``(status, user_id, amount, ts_ms)`` using the standard library JSON parser."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        message = json.loads(payload or "", parse_constant=reject_constant)
    except ValueError:
        message = None
    if not isinstance(message, dict):
        return "malformed", None, None, None
    user, amount, timestamp = map(message.get, ("userId", "amount", "timestamp"))
    if not isinstance(user, str):
        return "bad_user", None, None, None
    if type(amount) not in (int, float) or not math.isfinite(float(str(amount))):
        return "bad_amount", None, None, None
    if type(timestamp) is not int or not -(2**63) <= timestamp < 2**63:
        return "bad_timestamp", None, None, None
    return "ok", user, float(amount), timestamp


def compute_guarded_averages(rows: Iterable[Txn], ttl_ms: int) -> list[tuple]:
    admitted_by_user, results = {}, []
    for row in sort_by_arrival(rows):
        baseline = get_window_rows(
            row, admitted_by_user.setdefault(row.user_id, []), baseline_window(ttl_ms)
        )
        is_admitted = not is_spike(row, baseline)
        admitted_by_user[row.user_id] += [row] * is_admitted
        results.append((*row, is_admitted, len(baseline), mean_of_cents(baseline)))
    return results


def clip_outliers(amounts: Sequence[float]) -> tuple:
    values, clip_rounds = [cents(amount) for amount in amounts], 0
    while True:
        mean_cents = Fraction(sum(values), len(values))
        variance = sum((value - mean_cents) ** 2 for value in values) / len(values)
        inliers = [
            value for value in values if (value - mean_cents) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(values):
            return (
                len(values),
                len(amounts) - len(values),
                clip_rounds,
                float(mean_cents / 100),
            )
        values, clip_rounds = inliers, clip_rounds + 1


def build_transcript(feed: Iterable[Txn], window: TtlWindow) -> list[tuple]:
    """Replay the feed row by row and return the lines a job is expected to print.

    Each line is ``(line number, sink, seq, timestamp, text, mean)``, with ``V`` as the mean's placeholder in the text.
    """
    state, lines = [], []
    prefixes = ("", "") if window.keys else ("Transaction: ", "User Average: ")

    def evict(now_ms: int) -> None:
        expired = [row for row in state if not is_live(row, window, now_ms)]
        expiry_ms = {
            row: (
                max(row.ts_ms + window.ttl_ms, row.arrival_ms)
                if window.keys
                else now_ms
            )
            for row in expired
        }
        for row in sorted(expired, key=expiry_ms.get):
            state.remove(row)
            text = f"Expiring transaction = {row.ts_ms} with value {format_decimal(row.amount)}"
            lines.append(("expiry", row.seq, expiry_ms[row], text, None))

    for txn_count, row in enumerate(accepted(feed), start=1):
        if window.keys:
            evict(row.arrival_ms)
        state.append(row)
        fields = f"userId={row.user_id}, amount={format_decimal(row.amount)}, timestamp={row.ts_ms}"
        lines.append(
            (
                "transaction",
                row.seq,
                row.arrival_ms,
                f"{prefixes[0]}Transaction({fields})",
                None,
            )
        )
        if not window.keys:
            evict(row.arrival_ms)
        elif txn_count % 10 == 0:
            lines.append(
                (
                    "progress",
                    row.seq,
                    row.arrival_ms,
                    f"Generated {txn_count} transactions so far...",
                    None,
                )
            )
        if window_rows := [
            other for other in state if not window.keys or other.user_id == row.user_id
        ]:
            text = f"{prefixes[1]}UserAverage(userId={row.user_id}, averageValue=V)"
            lines.append(("average", row.seq, row.arrival_ms, text, mean(window_rows)))
        evict(row.arrival_ms)
    return [(line_number, *line) for line_number, line in enumerate(lines, start=1)]
