"""Column expression helpers that behave the same with and without ANSI mode."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    floor,
    lit,
    try_divide,
    unix_seconds,
)

# Relative tolerance within which differences between means are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-13

_SECONDS_PER_DAY = 86_400


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def is_finite(column: Column | str) -> Column:
    """Return false for NaN or infinity and null for null. Supports Parquet predicate pushdown."""
    value = as_column(column)
    return (value > -math.inf) & (value < math.inf)


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down through joins."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def is_constant(min_col: Column | str, max_col: Column | str) -> Column:
    """Check whether the minimum and maximum are equal within floating-point tolerance."""
    return as_column(max_col) - as_column(min_col) <= _ROUNDING_TOLERANCE * F.abs(
        max_col
    )


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(count: Column, total_count: Column) -> Column:
    """Compute a percentage to one decimal place, rounding half to even with integer arithmetic."""
    tenths = call_function("div", count * 1000, total_count)
    twice_rem = count * 1000 % total_count * 2
    round_up = (twice_rem > total_count) | (
        (twice_rem == total_count) & (tenths % 2 == 1)
    )
    return (tenths + round_up.cast("long")) / 10.0


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def double_sql(value: float) -> str:
    """Format a finite double as a SQL literal without losing precision."""
    return f"{float(value)!r}D"


def array_sql(elements: Iterable[str]) -> str:
    """Build SQL for an array. For wide expressions, parsing is much faster than the Column API."""
    return f"array({', '.join(elements)})"


def sum_sql(terms: Sequence[str]) -> str:
    """Build SQL for a sum as a balanced expression tree to avoid deep nesting."""
    mid = len(terms) // 2
    return (
        f"({sum_sql(terms[:mid])} + {sum_sql(terms[mid:])})" if mid else f"({terms[0]})"
    )
