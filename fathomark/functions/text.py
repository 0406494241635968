"""String formatting for report lines and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bround,
    coalesce,
    concat,
    format_string,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    rpad,
    substr,
    substring_index,
    transform,
    when,
)

from fathomark.functions.numbers import Operand, as_column, is_finite


def plain_decimal(value: Operand) -> Column:
    """Format a finite double as its shortest round-trip decimal, with a point and no exponent."""
    value = as_column(value)
    magnitude = F.abs(value)
    # Casting to string produces plain notation within this range and scientific notation outside.
    cast_is_plain = (magnitude == 0) | ((magnitude >= 1e-3) & (magnitude < 1e7))
    candidates = [format_string(f"%.{precision}e", value) for precision in (14, 15, 16)]
    shortest = coalesce(
        *(when(text.cast("double") == value, text) for text in candidates)
    )
    # Bind `shortest` to a lambda argument so it is evaluated once rather than at every reference.
    expanded = transform(array(shortest), _expand_scientific_notation)
    return when(cast_is_plain, value.cast("string")).when(is_finite(value), expanded[0])


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = regexp_replace(scientific, r"^-|\.|0*e.*", "")
    point_pos = substring_index(scientific, "e", -1).cast("int") + 1
    int_part = when(point_pos > 0, rpad(digits, point_pos, "0")).otherwise("0")
    frac_part = (
        when(point_pos <= 0, lpad(digits, length(digits) - point_pos, "0"))
        .when(point_pos < length(digits), substr(digits, point_pos + 1))
        .otherwise("0")
    )
    return concat(regexp_extract(scientific, "^-?", 0), int_part, lit("."), frac_part)


def format_cell_line(
    keys: Sequence[str], count_col: str, times_col: str | None = None
) -> Column:
    """Format a cell as `(f, a, d): n`.

    With `times_col`, the format is `(f, a, d): Count = n, Times = [t1, t2]`.
    """
    cell = _format_decimal_list(array(*keys))
    if times_col is None:
        return format_string("(%s): %d", cell, count_col)
    return format_string(
        "(%s): Count = %d, Times = [%s]",
        cell,
        count_col,
        _format_decimal_list(times_col),
    )


def _format_decimal_list(values: Column | str) -> Column:
    return array_join(transform(values, plain_decimal), ", ")


def format_variance_label(component: Operand, ratio: Operand) -> Column:
    """Format a label such as `PCA 1: 62.77%`, rounding half-to-even; null if `ratio` is null."""
    ratio = as_column(ratio)
    percent = bround(F.abs(ratio) * 100, 2)
    label = format_string("PCA %d: %.2f%%", as_column(component), percent)
    return when(ratio.isNotNull(), label)
