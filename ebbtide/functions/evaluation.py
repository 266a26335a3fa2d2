"""Helpers that control how often Spark evaluates an expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result instead of re-evaluating it."""
    return explode(array(expr))
