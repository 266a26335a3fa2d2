"""Exact summation of doubles using a fixed-point accumulator stored in a few bigint columns.

A rolling sum adds each amount when it arrives and subtracts it when it expires. In floating point this
accumulates rounding error: a single payment of 1e18 corrupts every later sum, and a NaN propagates forever.

Every double is an integer multiple of 2**-1074, so it has an exact representation in base 2**21. The accumulator
sums each digit place in its own bigint column, where subtraction is exact and order does not matter,
and converts the digits back to a double only when a result is read. Only the places that the data
uses get a column; amounts from 0.0001 to ten billion need five. Each place can sum 2**42 rows without overflow.

The expressions are built as SQL strings because there is one per place and per window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIGIT_BITS = 21
_BASE = 2**_DIGIT_BITS
_MIN_EXPONENT = -1074
_MANTISSA_BITS = 53
_INFINITY = "double('inf')"
_LOG_EPSILON = "1e-9D"

# Finite doubles use places 0 to 99. Two extra places count +inf and -inf values; NaN is counted in both.
_UP = 100
_DOWN = 101
_PLACES_PER_MASK = 50
# Typical amounts, NaN and the infinities together use fewer places than this.
_TYPICAL_PLACES = 12


@dataclass(frozen=True)
class ExactAccumulator:
    """Column layout of an exact accumulator: the digit places in use for each summed column.

    Accumulator columns are named ``<prefix>count`` and ``<prefix><col_name>_<place>``, so one DataFrame can
    hold several accumulators with the same layout under different prefixes.
    """

    places: Mapping[str, Sequence[int]]

    @staticmethod
    def probe(df: DataFrame, col_name: str) -> tuple[DataFrame, Column]:
        """Return ``df`` with helper columns, and an aggregate over them that finds the places ``col_name`` uses.

        The aggregate returns two bitmasks, for values whose lowest place is in the lower and upper half respectively.
        """
        x = f"`{col_name}`"
        bit = f"`_bit_{col_name}`"
        low = f"`_low_{col_name}`"
        top = f"`_top_{col_name}`"
        is_finite = f"abs({x}) < {_INFINITY}"
        low_bit = f"greatest({bit} - {_MANTISSA_BITS - 1} - {_LOG_EPSILON}, if({x} = rint({x}), {-_MIN_EXPONENT}, 0))"
        df = df.selectExpr(
            "*", f"log2(abs({x})) - {_MIN_EXPONENT} AS {bit}"
        ).selectExpr(
            "*",
            f"if({is_finite}, int({low_bit} / {_DIGIT_BITS}), {_UP}) AS {low}",
            f"if({is_finite}, int(({bit} + {_LOG_EPSILON}) / {_DIGIT_BITS}), {_DOWN}) AS {top}",
        )
        masks = [
            f"coalesce(bit_or(if({in_half}, shiftleft(2L, {top} - {offset}) - shiftleft(1L, {low} - {offset}), 0L)), 0L)"
            for in_half, offset in (
                (f"{low} < {_PLACES_PER_MASK}", 0),
                (f"{low} >= {_PLACES_PER_MASK}", _PLACES_PER_MASK),
            )
        ]
        return df, F.expr(f"array({', '.join(masks)})")

    @classmethod
    def from_probes(cls, masks: Mapping[str, Sequence[int]]) -> ExactAccumulator:
        """Build the layout from the results of :meth:`probe`, keyed by column name."""
        used_bits = {
            name: lower | upper << _PLACES_PER_MASK
            for name, (lower, upper) in masks.items()
        }
        return cls(
            {
                name: [place for place in range(_DOWN + 1) if bits >> place & 1]
                for name, bits in used_bits.items()
            }
        )

    @property
    def is_wide(self) -> bool:
        """Whether extreme values make any column use more than the typical number of places."""
        return any(len(places) > _TYPICAL_PLACES for places in self.places.values())

    def widened(self, places: Mapping[str, Sequence[int]]) -> ExactAccumulator:
        """Return a copy of this layout extended to include ``places``."""
        return ExactAccumulator(
            {
                name: sorted({*current, *places.get(name, ())})
                for name, current in self.places.items()
            }
        )

    def names(self, prefix: str = "_") -> list[str]:
        """Return the accumulator's column names, starting with the count column."""
        return list(self._parts(prefix))

    def parts(
        self, prefix: str = "_", sign: str = "1", pre_aggregated: bool = False
    ) -> dict[str, Column]:
        """Return a row's contribution to each accumulator column, multiplied by the SQL expression ``sign``.

        With ``pre_aggregated``, each row represents a group and already has accumulator columns with the prefix ``_``.
        """
        exprs = (
            [f"`{name}`" for name in self.names()]
            if pre_aggregated
            else self._parts(prefix).values()
        )
        return {
            name: F.expr(f"{sign} * {expr}")
            for name, expr in zip(self.names(prefix), exprs)
        }

    def of_list(self, array_col: str, field: str, prefix: str) -> dict[str, Column]:
        """Return the digit columns for the sum of ``field`` over each row's array of structs in ``array_col``."""
        return {
            f"{prefix}{field}_{place}": F.expr(
                f"aggregate(`{array_col}`.`{field}`, 0L, (_sum, `{field}`) -> _sum + {_digit_sql(field, place)})"
            )
            for place in self.places[field]
        }

    def sums(self, prefix: str = "_") -> list[Column]:
        """Return aggregates that sum each accumulator column over a group, treating null digits as zero."""
        return [
            F.expr(f"coalesce(sum(`{name}`), 0) AS `{name}`")
            for name in self.names(prefix)
        ]

    def count(self, prefix: str = "_") -> Column:
        """Return the number of accumulated rows."""
        return F.expr(f"`{prefix}count`")

    def total(self, col_name: str, prefix: str = "_") -> Column:
        """Return the sum as a double. NaN and infinities follow IEEE semantics while they are in the accumulator."""
        terms = [
            f"`{prefix}{col_name}_{place}` * {_place_weight_sql(place)}"
            for place in self._finite_places(col_name)
        ]
        total = " + ".join(terms) or "0D"
        if _UP in self.places[col_name]:
            pos_inf = f"`{prefix}{col_name}_{_UP}`"
            neg_inf = f"`{prefix}{col_name}_{_DOWN}`"
            non_finite_total = f"if({pos_inf} > 0, {_INFINITY}, 0D) - if({neg_inf} > 0, {_INFINITY}, 0D)"
            total = f"if({pos_inf} > 0 OR {neg_inf} > 0, {non_finite_total}, {total})"
        return F.expr(total)

    def total_of_arrays(
        self,
        col_name: str,
        values: np.ndarray,
        sum_fn: Callable[[str, np.ndarray], np.ndarray | int],
    ) -> np.ndarray | float:
        """Compute :meth:`total` with NumPy inside a task.

        ``sum_fn`` receives each accumulator column's name and per-row contributions, and returns its sums.
        """
        total, magnitudes = 0.0, np.abs(values)
        for place in self._finite_places(col_name):
            exponent = _MIN_EXPONENT + place * _DIGIT_BITS
            with np.errstate(over="ignore", invalid="ignore"):
                weight, upper_bound = np.ldexp(
                    1.0, [exponent, exponent + _DIGIT_BITS + _MANTISSA_BITS]
                )
                uses_place, digits = (magnitudes >= weight) & (
                    magnitudes < upper_bound
                ), np.zeros(len(values), int)
                scaled = values[uses_place] / weight
                digits[uses_place] = scaled - np.trunc(scaled / _BASE) * _BASE
                total = total + sum_fn(f"_{col_name}_{place}", digits) * weight
        if _UP not in self.places[col_name]:
            return total
        pos_inf, neg_inf = (
            sum_fn(f"_{col_name}_{place}", ~(x < np.inf)) > 0
            for place, x in ((_UP, values), (_DOWN, -values))
        )
        return np.select(
            [pos_inf & neg_inf, pos_inf, neg_inf], [np.nan, np.inf, -np.inf], total
        )

    def exact_terms(self, col_name: str, prefix: str = "_") -> Column:
        """Return an array of doubles whose arbitrary-precision sum equals the exact sum of the finite values."""
        digits = {
            place: f"`{prefix}{col_name}_{place}`"
            for place in self._finite_places(col_name)
        }
        return F.expr(f"array({', '.join(_exact_terms_sql(digits))})")

    def exceeds_mean(self, col_name: str, multiplier: int, prefix: str = "_") -> Column:
        """Return whether the row's finite ``col_name`` strictly exceeds ``multiplier`` times the accumulated mean.

        The comparison is exact.
        """
        differences = {
            place: f"({_digit_sql(col_name, place)} * `{prefix}count` - {multiplier:d} * `{prefix}{col_name}_{place}`)"
            for place in self._finite_places(col_name)
        }
        return F.expr(f"{' + '.join(_exact_terms_sql(differences))} > 0")

    def _parts(self, prefix: str) -> dict[str, str]:
        exprs = {f"{prefix}count": "1L"}
        for col_name, places in self.places.items():
            exprs.update(
                {
                    f"{prefix}{col_name}_{place}": _digit_sql(col_name, place)
                    for place in places
                }
            )
        return exprs

    def _finite_places(self, col_name: str) -> list[int]:
        # Most significant first, so a partial sum is either exact or too large for the remaining places to cancel.
        return sorted(
            (place for place in self.places[col_name] if place < _UP), reverse=True
        )


def _power_of_two_sql(exponent: int) -> str:
    return f"{math.ldexp(1.0, exponent)!r}D" if exponent < 1024 else _INFINITY


def _place_weight_sql(place: int) -> str:
    return _power_of_two_sql(_MIN_EXPONENT + place * _DIGIT_BITS)


def _digit_sql(col_name: str, place: int) -> str:
    """Return SQL for the digit of ``col_name`` at ``place``, with the same sign as the value."""
    x = f"`{col_name}`"
    if place >= _UP:
        return f"if({'' if place == _UP else '-'}{x} >= {_INFINITY}, 1L, 0L)"
    upper_bound = _power_of_two_sql(
        _MIN_EXPONENT + (place + 1) * _DIGIT_BITS + _MANTISSA_BITS
    )
    digit = f"bigint({x} / {_place_weight_sql(place)} - bigint({x} / {_place_weight_sql(place + 1)}) * {_BASE}D)"
    return f"if(abs({x}) < {upper_bound}, {digit}, 0L)"


def _exact_terms_sql(digits: Mapping[int, str]) -> list[str]:
    """Return SQL for two double terms per place, since a bigint has more bits than one double can hold."""
    halves = [
        (place, f"({digit} - {digit} % {_BASE})", f"({digit} % {_BASE})")
        for place, digit in digits.items()
    ]
    return [
        f"{half} * {_place_weight_sql(place)}"
        for place, *pair in halves
        for half in pair
    ] or ["0D"]
