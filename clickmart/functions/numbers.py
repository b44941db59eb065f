"""Numeric expressions for sums, ratios, rounding and set membership."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, rint, try_divide


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in col_names]


def is_in_integers(expression: str, values: Iterable[int]) -> Column:
    """Build a SQL `IN` predicate over integers. Avoids `Column.isin`, which makes several JVM calls per value."""
    in_list = ", ".join(map(str, sorted(set(values))))
    return expr(f"{expression} IN ({in_list})") if in_list else lit(False)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null when `denominator` is zero."""
    return try_divide(numerator, denominator)


def round_half_even(value: Column, digits: int) -> Column:
    """Scale a double, round to the nearest integer (ties to even), and scale back.

    Published metrics depend on binary floating-point scaling: 203/400 gives 0.507, whereas `bround` gives 0.508.
    """
    scale = 10**digits
    return rint(value * scale) / scale
