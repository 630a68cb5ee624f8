"""Expressions over large, sorted arrays of boundaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, get, lit, when


def constant_array(values: Sequence[float | tuple | None], dtype: str) -> Column:
    """Build an array literal of numbers or numeric tuples in one Spark call, whatever its length."""

    def to_sql_literal(value: float | tuple | None) -> str:
        if isinstance(value, tuple):
            return f"struct({', '.join(map(to_sql_literal, value))})"
        return "NULL" if value is None else repr(value)

    return expr(f"array({', '.join(map(to_sql_literal, values))})").cast(
        f"array<{dtype}>"
    )


def count_below(bounds: Column, size: int, value: Column) -> Column:
    """Count how many of the ``size`` ascending bounds are less than a value, by binary search."""

    def advance(offset: Column, step: Column) -> Column:
        return when(get(bounds, offset + step - 1) < value, offset + step).otherwise(
            offset
        )

    return aggregate(
        lit([2**k for k in range(size.bit_length(), -1, -1)]), lit(0), advance
    )
