"""Rolling time-to-live analytics on transaction tables and streams, for PySpark."""

from ebbtide.operators.rolling import rolling_average, window_totals
from ebbtide.sources.records import ColumnMapping, complete, finite, to_transactions
from ebbtide.streaming.clock import on_wall_clock
from ebbtide.window import TtlWindow

__all__ = [
    "ColumnMapping",
    "TtlWindow",
    "complete",
    "finite",
    "on_wall_clock",
    "rolling_average",
    "to_transactions",
    "window_totals",
]
