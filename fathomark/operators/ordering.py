"""Skew-aware row numbering and running aggregates that never sort a large group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    rand,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from fathomark.operators.relational import with_columns_no_pushdown
from fathomark.operators.skew import SAMPLES_PER_SLICE, sample_if_skewed
from fathomark.sources.workspace import literal_table, materialize

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def rank_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers, sorted by `order_by`, as the bigint column `output_col`.

    Runs a distributed sort and materializes the result. Only one count per partition is collected.
    """
    position_cols = {
        "_part": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats = sorted_df.groupBy("_part").agg(F.min("_id"), count("*")).collect()
    offsets, next_row_number = [], start
    for partition_id, first_id, n_rows in sorted(partition_stats):
        offsets.append((partition_id, next_row_number - first_id))
        next_row_number += n_rows
    offsets = literal_table(df.sparkSession, offsets, "_part int, _shift bigint")
    joined_df = sorted_df.join(broadcast(offsets), "_part")
    return joined_df.select(*df.columns, F.expr("_id + _shift").alias(output_col))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    number: str | None = None,
    total_before: Mapping[str, str] | None = None,
    highest_before: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add row numbers and running aggregates per group, sorted ascending by `order_by`.

    `number` names the 1-based row number column. `total_before` and `highest_before` map output
    names to the columns whose sum or maximum is computed over the preceding rows. For the first
    column of `order_by`, that maximum is the previous row's value.

    Skewed groups are range-partitioned into slices. The window is evaluated per slice, and the
    results are then combined with the aggregates of the preceding slices.
    """
    sum_aggs = {name: F.sum(source) for name, source in (total_before or {}).items()}
    max_aggs = {name: F.max(source) for name, source in (highest_before or {}).items()}
    sample_df = sample_if_skewed(df, keys, order_by)
    window = Window.partitionBy(
        *keys, *([] if sample_df is None else ["_slice"])
    ).orderBy(*order_by)
    preceding_window = window.rowsBetween(*_PRECEDING_FRAME)
    new_cols = {
        name: coalesce(agg.over(preceding_window), lit(0))
        for name, agg in sum_aggs.items()
    }
    new_cols |= {name: agg.over(preceding_window) for name, agg in max_aggs.items()}
    if number:
        new_cols[number], sum_aggs[number] = F.row_number().over(window).cast(
            "bigint"
        ), count("*")

    result_df = df
    if sample_df is not None:
        result_df = slice_skewed_groups(df, keys, order_by, sample_df)
        slice_aggs_df = aggregate_across_slices(result_df, keys, sum_aggs, max_aggs)
        result_df = result_df.join(broadcast(slice_aggs_df), [*keys, "_slice"], "left")
        new_cols |= {
            name: new_cols[name] + coalesce(f"_{name}_before", lit(0))
            for name in sum_aggs
        }
        new_cols |= {
            name: greatest(new_cols[name], f"_{name}_before") for name in max_aggs
        }
    return result_df.select(
        *df.columns, *(expr.alias(name) for name, expr in new_cols.items())
    )


def slice_skewed_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], sample_df: DataFrame
) -> DataFrame:
    """Add `_slice` to split skewed groups into bounded slices, given a `sample_if_skewed` sample."""
    boundaries = SliceBoundaries.of(sample_df, keys, order_by)
    if not boundaries.has_repeats:
        return boundaries.divide(df)
    # Duplicate sort keys span whole slices, so add a random tiebreaker. Materialize the result so
    # that all downstream consumers see the same slices.
    tiebreaker = rand(seed=2)
    boundaries = SliceBoundaries.of(
        sample_df.withColumn("_tie", tiebreaker), keys, [*order_by, "_tie"]
    )
    return materialize(
        boundaries.divide(df.withColumn("_tie", tiebreaker)).drop("_tie")
    )


class SliceBoundaries(NamedTuple):
    """Range boundaries on `order` that split skewed groups into at most `MAX_SLICES` slices."""

    keys: list[str]
    order: Sequence[str]
    table: DataFrame
    most_per_group: int
    has_repeats: bool

    @classmethod
    def of(
        cls, sample_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> SliceBoundaries:
        """Compute the boundaries from a sample returned by `sample_if_skewed`."""
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        boundaries_df = (
            sample_df.withColumn("_nth", row_number)
            .filter(f"_nth % {SAMPLES_PER_SLICE} = 0")
            .groupBy(*keys)
            .agg(
                sort_array(collect_list(_sort_key(order_by))).alias("_fences"),
                count("*").cast("int").alias("_n_fences"),
                size(collect_set(_sort_key(order_by))).alias("_n_distinct"),
            )
        )
        arrow_table = boundaries_df.toArrow()
        lookup_df = sample_df.sparkSession.createDataFrame(
            arrow_table, boundaries_df.schema
        ).select(*keys, "_fences")
        max_per_group = max(arrow_table["_n_fences"].to_pylist(), default=0)
        return cls(
            list(keys),
            order_by,
            lookup_df,
            max_per_group,
            arrow_table["_n_fences"] != arrow_table["_n_distinct"],
        )

    def divide(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, which increases with the sort key in skewed groups and is null otherwise."""
        sliced_df = df.withColumn("_position", _sort_key(self.order))
        sliced_df = sliced_df.join(broadcast(self.table), self.keys, "left")
        sliced_df = sliced_df.withColumn(
            "_slice", F.expr("IF(_fences IS NULL, NULL, 0)")
        )
        # Binary search, unrolled so that generated code reads the boundaries without copying them.
        for bit in reversed(range(self.most_per_group.bit_length())):
            candidate_sql = f"_slice + {1 << bit}"
            step_sql = f"IF(try_element_at(_fences, {candidate_sql}) <= _position, {candidate_sql}, _slice)"
            sliced_df = sliced_df.withColumn("_slice", F.expr(step_sql))
        return with_columns_no_pushdown(
            sliced_df.select(*df.columns, "_slice"), {"_slice": col("_slice")}
        )


def _sort_key(order_by: Sequence[str]) -> Column:
    return struct(*order_by) if len(order_by) > 1 else col(order_by[0])


def aggregate_across_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    sum_aggs: Mapping[str, Column],
    max_aggs: Mapping[str, Column],
) -> DataFrame:
    """Return one row per slice of each skewed group, with cumulative aggregates across slices.

    `_NAME_before` covers the group's preceding slices. For `sum_aggs`, `_NAME_in_all` covers all
    of its slices.
    """
    agg_exprs = [
        agg.alias(f"_{name}") for name, agg in {**sum_aggs, **max_aggs}.items()
    ]
    slice_aggs_df = (
        sliced_df.filter("_slice IS NOT NULL").groupBy(*keys, "_slice").agg(*agg_exprs)
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = window.rowsBetween(*_PRECEDING_FRAME)
    full_window = window.rowsBetween(*_UNBOUNDED_FRAME)
    cumulative_cols = {
        f"_{name}_before": F.max(f"_{name}").over(preceding_window) for name in max_aggs
    }
    for name in sum_aggs:
        cumulative_cols[f"_{name}_before"] = coalesce(
            F.sum(f"_{name}").over(preceding_window), lit(0)
        )
        cumulative_cols[f"_{name}_in_all"] = F.sum(f"_{name}").over(full_window)
    return slice_aggs_df.withColumns(cumulative_cols)
