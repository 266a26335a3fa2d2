"""Column expressions for transaction amounts."""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    greatest,
    least,
    lit,
    log10,
    log1p,
    rint,
    signum,
    when,
)


def is_finite(amount: Column | str) -> Column:
    """Return whether ``amount`` is finite. NaN fails the check because Spark orders it above every number."""
    return F.abs(amount) < math.inf


def to_cents(amount: Column) -> Column:
    """Convert ``amount`` to whole cents, rounding half away from zero. The result is a double to avoid overflow."""
    scaled = amount * 100
    rounded = rint(scaled)
    return _clamp_to_finite(
        when(F.abs(scaled - rounded) == 0.5, scaled + signum(scaled) / 2).otherwise(
            rounded
        )
    )


def round_to_three_sig_figs(amount: Column) -> Column:
    """Round a finite amount to three significant figures, or to the nearest cent if that is coarser."""
    scale = F.pow(10.0, 2 - floor(log10(greatest(F.abs(amount), lit(1.0)))))
    return _clamp_to_finite(rint(amount * scale) / scale)


def log_magnitude(amount: Column | str) -> Column:
    """Return ``ln(1 + |amount|)``, a log transform that makes a user's amounts roughly symmetrically distributed."""
    return log1p(F.abs(amount))


def _clamp_to_finite(value: Column) -> Column:
    return greatest(least(value, lit(sys.float_info.max)), lit(-sys.float_info.max))
