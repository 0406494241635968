"""Finite checks, half-to-even rounding and strict number parsing."""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    bround,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    rint,
    size,
    split,
    when,
)

Operand = Column | str | float

_MAX_DOUBLE = sys.float_info.max
# Possessive quantifiers keep matching linear on lines of thousands of digits.
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def as_column(value: Operand) -> Column:
    """Convert to a Column, treating strings as column names and numbers as literals."""
    return col(value) if isinstance(value, str) else lit(value)


def sql_double(value: float) -> str:
    """Format a double as a SQL expression that round-trips exactly."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def is_finite(value: Operand) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null.

    Spark sorts NaN above every number, so a range check suffices and can be pushed down to
    Parquet scans.
    """
    return as_column(value).between(-_MAX_DOUBLE, _MAX_DOUBLE)


def all_finite(cols: Iterable[str]) -> Column:
    """Return true if all the given columns are finite."""
    range_check = f"BETWEEN {sql_double(-_MAX_DOUBLE)} AND {sql_double(_MAX_DOUBLE)}"
    return expr(" AND ".join(f"`{name}` {range_check}" for name in cols))


def is_finite_vector(vector: Operand, width: int) -> Column:
    """Return true for arrays of exactly `width` finite numbers, otherwise false (never null)."""
    vector = as_column(vector)
    # array_contains returns null, not false, when it finds no match and an element is null.
    no_null_or_neg_inf = ~array_contains(vector, float("-inf"))
    is_valid = (
        (size(vector) == width)
        & no_null_or_neg_inf
        & (array_max(vector) <= _MAX_DOUBLE)
    )
    return coalesce(is_valid, lit(False))


def round_half_even(value: Operand, decimals: int = 0) -> Column:
    """Round a double half-to-even based on its printed decimal value, normalising -0 to 0.

    Uses the slower decimal arithmetic only where needed, such as near a tie.
    """
    value = as_column(value)
    if decimals < 0:
        return bround(value, decimals) + 0.0
    if decimals == 0:
        return rint(value) + 0.0
    scale = 10.0**decimals
    scaled = value * scale
    nearest = rint(scaled)
    use_fast_path = (F.abs(scaled - nearest) < 0.499) & (F.abs(scaled) < 1e12)
    return when(use_fast_path, nearest / scale).otherwise(bround(value, decimals)) + 0.0


def round_down(value: Operand, step: float) -> Column:
    """Round a double down to a multiple of `step`, normalising -0 to 0."""
    quotient = as_column(value) / step
    # Avoid floor(), which returns a bigint and would clamp large values.
    nearest = rint(quotient)
    return when(nearest > quotient, nearest - 1).otherwise(nearest) * step + 0.0


def split_fields(line: Operand, sep: str) -> Column:
    """Split at every occurrence of `sep`, keeping empty fields."""
    return split(line, re.escape(sep), -1)


def parse_number(text: Operand) -> Column:
    """Parse a finite ASCII decimal with optional sign, point and exponent; null if invalid."""
    text = as_column(text)
    value = text.try_cast("double")
    return when(text.rlike(rf"\A{_NUMBER_PATTERN}\z") & is_finite(value), value)


def parse_integer(text: Operand) -> Column:
    """Parse ASCII digits with an optional sign as a bigint; null if invalid or out of range."""
    text = as_column(text)
    return when(text.rlike(r"\A[+-]?+[0-9]++\z"), text.try_cast("bigint"))


def parse_numbers(line: Operand, sep: str, padded: bool = False) -> Column:
    """Parse a delimited line into an array of doubles; null if any field is not a finite number.

    With `padded`, spaces may surround each field.
    """
    line = as_column(line)
    field_pattern = f" *+{_NUMBER_PATTERN} *+" if padded else _NUMBER_PATTERN
    well_formed = line.rlike(
        rf"\A{field_pattern}(?:{re.escape(sep)}{field_pattern})*+\z"
    )
    values = when(well_formed, split_fields(line, sep).try_cast("array<double>"))
    return when(greatest(array_max(values), -array_min(values)) <= _MAX_DOUBLE, values)
