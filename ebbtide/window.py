"""The TTL window specification that determines which transactions an average includes."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ebbtide.functions.instants import MAX_EPOCH_MS, SECOND_MS, instant_sql

# Default TTLs for the per-user and all-user jobs.
PER_USER_TTL_MS = 9 * SECOND_MS
ALL_USER_TTL_MS = 3 * SECOND_MS


@dataclass(frozen=True)
class TtlWindow:
    """A trailing window that retains a transaction for ``ttl_ms`` after its event time.

    The defaults define the per-user window; use :meth:`all_users` for the global window.

    Attributes:
        ttl_ms: The time to live, in milliseconds.
        keys: The columns to partition by; empty for a single global window.
        closed: ``"right"`` expires a row whose age equals the TTL; ``"both"`` retains it.
        own_row: Whether an arriving row counts in its own result: ``"always"`` (even if it is
            stale on arrival), ``"if_live"``, or ``"never"`` (e.g. for a baseline to compare it against).
        name: The prefix of the window's result columns.
    """

    ttl_ms: int
    keys: tuple[str, ...] = ("user_id",)
    closed: Literal["right", "both"] = "right"
    own_row: Literal["always", "if_live", "never"] = "always"
    name: str = "live"

    def __post_init__(self) -> None:
        if not isinstance(self.ttl_ms, int) or not 0 < self.ttl_ms < MAX_EPOCH_MS:
            raise ValueError(
                f"ttl_ms must be a positive whole number of milliseconds, not {self.ttl_ms!r}"
            )
        if not isinstance(self.keys, tuple):
            raise ValueError(f"keys must be a tuple of column names, not {self.keys!r}")
        if self.closed not in ("right", "both"):
            raise ValueError(f"closed must be 'right' or 'both', not {self.closed!r}")
        if self.own_row not in ("always", "if_live", "never"):
            raise ValueError(
                f"own_row must be 'always', 'if_live' or 'never', not {self.own_row!r}"
            )

    @classmethod
    def all_users(cls, ttl_ms: int, name: str = "live") -> TtlWindow:
        """Create a global window that has an inclusive TTL boundary and excludes rows that are stale on arrival."""
        return cls(ttl_ms, keys=(), closed="both", own_row="if_live", name=name)

    @property
    def lifetime_ms(self) -> int:
        """The minimum age at which a row is expired."""
        return self.ttl_ms + (self.closed == "both")

    @property
    def expiry_sql(self) -> str:
        """A SQL expression for the first timestamp at which a row is expired; null on 64-bit overflow."""
        return f"try_add(ts_ms, {self.lifetime_ms}L)"

    def is_live(self, at_ms: int) -> Column:
        """Return a predicate for rows that have not expired at ``at_ms``. Supports pushdown to the file scan."""
        return expr(f"ts_ms >= {instant_sql(at_ms - self.lifetime_ms + 1)}")

    def is_expired(self, at_ms: int) -> Column:
        """Return the negation of :meth:`is_live`."""
        return expr(f"ts_ms < {instant_sql(at_ms - self.lifetime_ms + 1)}")

    def is_stale(self) -> Column:
        """Return a predicate for rows that had already expired on arrival."""
        return expr(f"coalesce({self.expiry_sql} <= arrival_ms, false)")
