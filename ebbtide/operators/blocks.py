"""Dyadic decomposition of position ranges into aligned power-of-two blocks.

Any range splits into a logarithmic number of blocks, and any position lies in one block per level. An equi-join
on blocks therefore matches ranges to positions in logarithmic space, whereas a range join would produce every pair.
The columns ``_level`` and ``_block`` identify the ``2**_level`` positions starting at ``_block << _level``.

Positions are given as SQL expressions and must be non-negative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

BLOCK_COLUMNS = ("_level", "_block")


def explode_covering_blocks(
    ranges_df: DataFrame, start: str, stop: str, max_size: int
) -> DataFrame:
    """Explode each row into the disjoint blocks covering ``[start, stop)``, a range of at most ``max_size`` positions."""
    low_sql = f"-shiftright(-bigint({start}), _level)"
    high_sql = f"shiftright(bigint({stop}), _level)"
    return (
        _explode_levels(ranges_df, max_size)
        .selectExpr("*", f"{low_sql} AS _low", f"{high_sql} AS _high")
        .filter("_low < _high")
        .selectExpr(
            "*",
            "explode(array(if(_low % 2 = 1, _low, NULL), if(_high % 2 = 1, _high - 1, NULL))) AS _block",
        )
        .filter("_block IS NOT NULL")
        .drop("_low", "_high")
    )


def explode_containing_blocks(df: DataFrame, position: str, max_size: int) -> DataFrame:
    """Explode each row into the blocks containing ``position``, one per level, up to a block size of ``max_size``."""
    return _explode_levels(df, max_size).selectExpr(
        "*", f"shiftright(bigint({position}), _level) AS _block"
    )


def positions_in_block() -> Column:
    """Return an array column of all positions in the row's block."""
    return expr(
        "sequence(shiftleft(_block, _level), shiftleft(_block + 1, _level) - 1)"
    )


def _explode_levels(df: DataFrame, max_size: int) -> DataFrame:
    return df.selectExpr(
        "*", f"explode(sequence(0, {max(max_size, 1).bit_length() - 1})) AS _level"
    )
