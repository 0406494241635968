"""Exact medians and order statistics that avoid collecting or shuffling large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    percentile_approx,
    posexplode,
)

from fathomark import session
from fathomark.operators.ordering import (
    SliceBoundaries,
    aggregate_across_slices,
    rank_rows,
)
from fathomark.operators.skew import sample_if_skewed


def compute_group_medians(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    count_col: str,
    lower: bool = False,
) -> DataFrame:
    """Compute each group's row count, as `count_col`, and the exact medians of its non-null `cols`.

    For an even count, the median is the mean of the two middle values, or the smaller if `lower`.
    Non-skewed groups are sorted as arrays. Skewed groups are only counted per slice, and then the
    one or two slices containing the median are examined. This takes several scans, so materialize
    an expensive input first.
    """
    if (sample := sample_if_skewed(df, keys, cols)) is None:
        return _compute_medians_from_arrays(df, keys, cols, count_col, lower)
    boundaries = SliceBoundaries.of(
        _unpivot_values(sample, keys, cols), [*keys, "_axis"], ["_value"]
    )
    hot_keys = broadcast(boundaries.table.select(*keys))
    non_skewed_medians = _compute_medians_from_arrays(
        df.join(hot_keys, list(keys), "anti"), keys, cols, count_col, lower
    )
    sliced = boundaries.divide(
        _unpivot_values(df.join(hot_keys, list(keys), "semi"), keys, cols)
    )
    medians = [
        expr(f"avg(IF(_axis = {n}, _value, NULL))").alias(c) for n, c in enumerate(cols)
    ]
    middle_values = _select_middle_values(sliced, boundaries.keys, lower).groupBy(*keys)
    return non_skewed_medians.union(
        middle_values.agg(F.max("_rows_in_all").alias(count_col), *medians)
    )


def _median_ranks(count_sql: str, lower: bool) -> tuple[str, str]:
    lower_rank = f"({count_sql} + 1) DIV 2"
    return lower_rank, lower_rank if lower else f"({count_sql} + 2) DIV 2"


def _compute_medians_from_arrays(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], count_col: str, lower: bool
) -> DataFrame:
    sorted_arrays = [
        expr(f"sort_array(collect_list(`{name}`)) AS `{name}`") for name in cols
    ]
    # Partial aggregation doesn't shrink collect_list output, and plain rows are cheaper to shuffle.
    groups = df.select(*keys, *cols).repartition(*keys).groupBy(*keys)
    ranks = _median_ranks(f"`{count_col}`", lower)
    medians = [
        " + ".join(f"element_at(`{name}`, int({rank})) / 2" for rank in ranks)
        + f" AS `{name}`"
        for name in cols
    ]
    return groups.agg(count("*").alias(count_col), *sorted_arrays).selectExpr(
        *keys, count_col, *medians
    )


def _unpivot_values(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    return df.select(*keys, posexplode(array(*cols)).alias("_axis", "_value"))


def _select_middle_values(
    sliced: DataFrame, keys: Sequence[str], lower: bool
) -> DataFrame:
    """Return the one or two distinct values at the median ranks of each sliced group."""
    lower_rank, upper_rank = _median_ranks("_rows_in_all", lower)
    slice_counts = aggregate_across_slices(sliced, keys, {"rows": count("*")}, {})
    median_slices = slice_counts.filter(
        f"_rows_before < {upper_rank} AND _rows_before + _rows >= {lower_rank}"
    )
    window = Window.partitionBy(*keys, "_slice").orderBy("_value")
    return (
        sliced.join(broadcast(median_slices), [*keys, "_slice"])
        .groupBy(*median_slices.columns, "_value")
        .agg(count("*").alias("_copies"))
        .withColumn("_up_to", col("_rows_before") + F.sum("_copies").over(window))
        .filter(f"_up_to - _copies < {upper_rank} AND _up_to >= {lower_rank}")
    )


def find_nth_smallest(df: DataFrame, column: str, n: int, n_rows: int):
    """Return the exact `n`-th smallest (1-based) of the `n_rows` non-null numbers in `column`.

    Quantile sketches narrow the range by about 100x per iteration, so no rows are shuffled.
    """
    value = col(column)
    while n_rows > session.get_slice_row_limit(df.sparkSession):
        quantiles = [max(0.0, (n - 1) / n_rows - 0.004), min(1.0, n / n_rows + 0.004)]
        low, high = df.agg(percentile_approx(value, quantiles, 1000)).first()[0]
        range_filters = [value < low, value.between(low, high), value > high]
        for range_filter, range_count in zip(
            range_filters, df.agg(*map(count_if, range_filters)).first()
        ):
            if n <= range_count:
                break
            n -= range_count
        if range_count == n_rows:
            # The sketch can't narrow the range any further, so fall back to exact ranking.
            return (
                rank_rows(df.select(value), [value], "_n")
                .filter(col("_n") == n)
                .first()[0]
            )
        df, n_rows = df.filter(range_filter), range_count
    return df.select(value).orderBy(value).offset(n - 1).first()[0]
