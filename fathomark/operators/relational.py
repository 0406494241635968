"""General-purpose DataFrame operators shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    expr,
    first,
    lit,
    row_number,
    struct,
    to_json,
)


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename columns by position."""
    if len(names) != len(df.columns):
        raise ValueError(f"got {len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def select_group(
    df: DataFrame, key: Mapping[str, object], cols: Sequence[str] | None = None
) -> DataFrame:
    """Filter to one cell or cluster, given as {column: value}, and optionally select `cols`."""
    for name, value in key.items():
        df = df.filter(col(name).eqNullSafe(value))
    return df.select(*cols) if cols else df


def join_one_to_one(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Join two DataFrames one-to-one, failing the job on a duplicate or unmatched join key.

    Both sides are merged in a single aggregation, so duplicate keys can't cause row fan-out.
    """
    sides = {"_left": left, "_right": right}
    tagged = [
        df.select(*keys, struct(*df.drop(*keys).columns).alias(side))
        for side, df in sides.items()
    ]
    pairs = (
        tagged[0]
        .unionByName(tagged[1], allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            expr("count(_left) = 1 AND count(_right) = 1").alias("_one_to_one"),
            *(first(side, ignorenulls=True).alias(side) for side in sides),
        )
    )
    error_message = concat(
        lit("rows don't pair one to one at "), to_json(struct(*keys))
    )
    validated = pairs.filter(assert_true("_one_to_one", error_message).isNull())
    return validated.select(*keys, "_left.*", "_right.*")


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown on them.

    Use this for expensive expressions that are later filtered or joined on. Spark pushes a filter
    below a projection by inlining the expression at every reference. It doesn't push one through
    a generator, so the values are passed through a single-element array.
    """
    output_cols = list(dict.fromkeys([*df.columns, *columns]))
    passthrough_cols = [f"`{name}`" for name in df.columns if name not in columns]
    struct_fields = ", ".join(f"`{name}`" for name in columns)
    generated = df.withColumns(dict(columns)).selectExpr(
        *passthrough_cols, f"inline(array(struct({struct_fields})))"
    )
    return generated.select(*output_cols)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first `k` rows by `order_by`, with a 1-based row number in `rank_col`.

    Spark also applies the limit before the shuffle, so a hot key shuffles only `k` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= k)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
