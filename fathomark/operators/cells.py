"""Group radio detections into cells keyed by rounded frequency and sky position.

All operators take raw detections and ignore rows unless all four fields are finite.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    sort_array,
    xxhash64,
)

from fathomark.functions.numbers import all_finite, round_down, round_half_even
from fathomark.operators.ordering import (
    rank_rows,
    with_running_aggregates,
    slice_skewed_groups,
)
from fathomark.operators.skew import sample_if_skewed
from fathomark.sources.workspace import materialize, materialize_small_result

AXES = ("frequency", "ascension", "declination")
TIME_COL = "obs_time"
# Decimal places for fine-grained cells. Regular cells are rounded to whole numbers.
FINE_DECIMALS = 5
# SQL expression for the frequency band used to partition stored cell tables.
FREQUENCY_BAND = "floor(frequency / 250)"

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def filter_valid_detections(detections: DataFrame) -> DataFrame:
    """Return detections whose three coordinates and observation time are all finite."""
    return detections.filter(all_finite([*AXES, TIME_COL]))


def quantize(df: DataFrame, cols: Sequence[str] = AXES, decimals: int = 0) -> DataFrame:
    """Replace `cols` with their values rounded half-to-even to form a cell key."""
    return df.withColumns({name: round_half_even(name, decimals) for name in cols})


def round_to_cells(detections: DataFrame, decimals: int = 0) -> DataFrame:
    """Return valid detections with their coordinates rounded to the cell key."""
    return quantize(filter_valid_detections(detections), AXES, decimals)


def filter_near_cell(detections: DataFrame, cell: Sequence[float]) -> DataFrame:
    """Return detections that may round to `cell`.

    Unlike a filter on the rounded key, these range predicates can be pushed down to the scan.
    """
    for axis, center in zip(AXES, cell):
        detections = detections.filter(col(axis).between(center - 0.5, center + 0.5))
    return detections


def cell_counts(detections: DataFrame, decimals: int = 0) -> DataFrame:
    """Count the detections in each occupied cell as `n_blips`."""
    return (
        round_to_cells(detections, decimals)
        .groupBy(*AXES)
        .agg(count("*").alias("n_blips"))
    )


def time_span_aggs() -> list[Column]:
    """Return aggregate expressions for `n_blips`, `first_time` and `last_time`."""
    return [
        count("*").alias("n_blips"),
        F.min(TIME_COL).alias("first_time"),
        F.max(TIME_COL).alias("last_time"),
    ]


def merge_time_span_aggs() -> list[Column]:
    """Return aggregate expressions that merge partial results of `time_span_aggs`."""
    return [
        F.sum("n_blips").alias("n_blips"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]


def mean_gap(
    first_col: str = "first_time",
    last_col: str = "last_time",
    count_col: str = "n_blips",
) -> Column:
    """Compute the mean inter-arrival time without sorting; null for fewer than two detections."""
    return expr(
        f"IF({count_col} > 1, ({last_col} - {first_col}) / ({count_col} - 1), NULL)"
    ).alias("mean_gap")


def cell_periods(detections: DataFrame, decimals: int = 0) -> DataFrame:
    """Compute each cell's count, first and last time, and mean gap. Supports streaming input.

    The mean gap equals the period only if every pulse was detected; missed pulses inflate it.
    """
    return (
        round_to_cells(detections, decimals)
        .groupBy(*AXES)
        .agg(*time_span_aggs())
        .select("*", mean_gap())
    )


def cell_times(detections: DataFrame, decimals: int = FINE_DECIMALS) -> DataFrame:
    """Return each cell's count and ascending `times` array, keeping duplicates.

    Skewed cells are split into slices, sorted in parallel and then concatenated. Each cell still
    produces a single row, which Spark limits to 2 GB; use `cell_time_pages` for larger cells.
    """
    quantized = round_to_cells(detections, decimals)
    aggs = [
        count("*").alias("n_blips"),
        sort_array(collect_list(TIME_COL)).alias("times"),
    ]
    if (sample := sample_if_skewed(quantized, AXES, [TIME_COL])) is None:
        return quantized.groupBy(*AXES).agg(*aggs)
    sliced = slice_skewed_groups(quantized, AXES, [TIME_COL], sample)
    per_slice = sliced.filter("_slice IS NOT NULL").groupBy(*AXES, "_slice").agg(*aggs)
    merged_times = expr(
        "flatten(sort_array(collect_list(struct(_slice, times))).times)"
    )
    non_skewed = sliced.filter("_slice IS NULL").groupBy(*AXES).agg(*aggs)
    return non_skewed.union(
        per_slice.groupBy(*AXES).agg(F.sum("n_blips"), merged_times)
    )


def cell_time_pages(
    detections: DataFrame, decimals: int = 0, page_size: int = 1000
) -> DataFrame:
    """Paginate each cell's ascending `times` by `page_size`, with a 1-based `page_no`."""
    numbered = with_running_aggregates(
        round_to_cells(detections, decimals), AXES, [TIME_COL], number="_nth"
    )
    page_no = expr(f"(_nth - 1) DIV {page_size} + 1").alias("page_no")
    return numbered.groupBy(*AXES, page_no).agg(
        sort_array(collect_list(TIME_COL)).alias("times")
    )


def explode_times(cells: DataFrame, times_col: str = "times") -> DataFrame:
    """Explode time arrays into one row per detection."""
    return cells.select(*AXES, explode(times_col).alias(TIME_COL))


def with_gaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `seq_no`, `previous_time` and `gap`, computed in time order within each group."""
    numbered = with_running_aggregates(
        df,
        keys,
        [TIME_COL],
        number="seq_no",
        highest_before={"previous_time": TIME_COL},
    )
    return numbered.withColumn("gap", expr(f"{TIME_COL} - previous_time"))


def arrival_gaps(detections: DataFrame, decimals: int = 0) -> DataFrame:
    """Return `gap_no`, `start_time` and `gap` for each pair of consecutive detections in a cell."""
    gaps = with_gaps(round_to_cells(detections, decimals), AXES).filter("seq_no > 1")
    return gaps.selectExpr(
        *AXES, "seq_no - 1 AS gap_no", "previous_time AS start_time", "gap"
    )


def count_desc_order() -> list[Column]:
    """Return sort expressions for descending count, breaking ties by ascending cell key."""
    return [desc("n_blips"), *map(asc, AXES)]


def rank_cells(counts: DataFrame, rank_col: str = "cell_rank") -> DataFrame:
    """Rank cells by descending detection count, starting at 1."""
    return rank_rows(counts, count_desc_order(), rank_col)


def top_cell(counts: DataFrame, n: int = 1) -> DataFrame:
    """Return the `n` cells with the most detections."""
    return counts.orderBy(*count_desc_order()).limit(n)


def sort_by_time(detections: DataFrame) -> DataFrame:
    """Sort detections globally by time, breaking ties by coordinates."""
    return detections.orderBy(TIME_COL, *AXES)


def pulse_train(detections: DataFrame, cell_df: DataFrame) -> DataFrame:
    """Return one cell's detections numbered in time order, with gaps and `cell_df`'s columns."""
    for row in cell_df.take(1):
        detections = filter_near_cell(detections, [row[axis] for axis in AXES])
    cell_df = broadcast(cell_df.limit(1))
    pulses = materialize(round_to_cells(detections).join(cell_df, list(AXES), "semi"))
    return with_gaps(pulses, AXES).join(cell_df, list(AXES))


def find_repeating_source(detections: DataFrame) -> DataFrame:
    """Return the most frequent cell's pulses and gaps, with the mean gap as its estimated period."""
    pulses = pulse_train(
        detections, materialize_small_result(top_cell(cell_periods(detections)))
    )
    return pulses.select("seq_no", *AXES, TIME_COL, "gap", "n_blips", "mean_gap")


def approx_frequent_cells(
    detections: DataFrame, support: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Return all cells with at least a `support` fraction of the detections.

    Cells below `support - error` are excluded. Uses a fixed-size frequent-items sketch in a single
    pass, without shuffling by cell.
    """
    key = concat_ws(" ", *AXES).alias("key")
    # A sketch tracking m items has a count error below 3.5 / m of the total.
    sketch = f"approx_top_k(key, {math.ceil(1 / (support - error))}, {math.ceil(10 / error)})"
    summary = (
        round_to_cells(detections)
        .select(key)
        .selectExpr(f"{sketch} AS top", "count(*) AS n_total")
    )
    items = summary.select(inline("top"), "n_total")
    frequent = items.filter(col("count") >= col("n_total") * (support - error / 2))
    axis_exprs = [
        f"double(split(item, ' ')[{i}]) AS {axis}" for i, axis in enumerate(AXES)
    ]
    return frequent.selectExpr(*axis_exprs, "count AS est_blips", "n_total")


def approx_occupied_cells(
    detections: DataFrame, band_width: float = 100.0
) -> DataFrame:
    """Return the detection count and approximate distinct cell count per frequency band."""
    band_start = round_down("frequency", band_width).alias("band_start")
    approx_cell_count = hll_sketch_estimate(
        hll_sketch_agg(xxhash64(*AXES), _SKETCH_BITS)
    )
    bands = round_to_cells(detections).groupBy(band_start)
    return bands.agg(count("*").alias("n_blips"), approx_cell_count.alias("est_cells"))
