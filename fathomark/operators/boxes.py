"""Counts, timelines, medians and periods for a table of search boxes.

Boxes with identical bounds are deduplicated into one region, which is joined and aggregated once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, percentile_approx

from fathomark.functions.numbers import round_down
from fathomark.operators.box_join import (
    BOUND_COLS,
    is_valid_box,
    join_boxes,
    anti_join_boxes,
)
from fathomark.operators.cells import (
    AXES,
    FINE_DECIMALS,
    TIME_COL,
    cell_counts,
    mean_gap,
    rank_cells,
    time_span_aggs,
    with_gaps,
)
from fathomark.operators.medians import compute_group_medians
from fathomark.operators.ordering import with_running_aggregates
from fathomark.operators.skew import spread_join
from fathomark.sources.workspace import materialize

REGION_COL = "region_id"
# Fixed-point scale: fine coordinates become whole numbers, so arithmetic on them is exact.
STEPS_PER_UNIT = 10**FINE_DECIMALS


def to_steps(df: DataFrame) -> DataFrame:
    """Convert fine coordinates to whole numbers of fixed-point steps."""
    return df.withColumns(
        {axis: expr(f"rint({axis} * {STEPS_PER_UNIT})") for axis in AXES}
    )


def from_steps(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Convert `cols` from fixed-point steps back to coordinates."""
    return df.withColumns(
        {name: expr(f"{name} / {STEPS_PER_UNIT} + 0D") for name in cols}
    )


def _distinct_regions(boxes: DataFrame) -> DataFrame:
    return (
        boxes.filter(is_valid_box())
        .groupBy(*BOUND_COLS)
        .agg(F.min("box_id").alias(REGION_COL))
    )


def join_regions(detections: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return `region_id`, fine coordinates and time for each matching detection and region."""
    return join_boxes(detections, _distinct_regions(boxes)).select(
        REGION_COL, *AXES, TIME_COL
    )


def expand_to_boxes(
    boxes: DataFrame,
    region_stats: DataFrame,
    how: str = "left",
    n_rows: int | None = None,
) -> DataFrame:
    """Join per-region statistics back to every `box_id`.

    Boxes without statistics get nulls, or are dropped if `how` is "inner". If `region_stats` can
    have multiple rows per region, `n_rows` must be an upper bound on its total row count.
    """
    n_boxes = boxes.count()
    box_regions = spread_join(
        boxes, _distinct_regions(boxes), BOUND_COLS, how, lookup_rows=n_boxes
    )
    box_regions = box_regions.select("box_id", REGION_COL)
    box_stats = spread_join(
        box_regions, region_stats, [REGION_COL], how, lookup_rows=n_rows or n_boxes
    )
    return box_stats.drop(REGION_COL)


def box_totals(detections: DataFrame, boxes: DataFrame) -> DataFrame:
    """Count the detections in each box as `n_blips`."""
    counts = (
        join_regions(detections, boxes)
        .groupBy(REGION_COL)
        .agg(count("*").alias("n_blips"))
    )
    return expand_to_boxes(boxes, counts).fillna(0, ["n_blips"])


def box_timelines(detections: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return each box's detections with a row number `seq_no` ordered by time, then coordinates."""
    matches = materialize(
        join_boxes(detections, boxes).select("box_id", TIME_COL, *AXES)
    )
    numbered = with_running_aggregates(
        matches, ["box_id"], [TIME_COL, *AXES], number="seq_no"
    )
    return numbered.select("box_id", "seq_no", TIME_COL, *AXES)


def box_activity(
    detections: DataFrame, boxes: DataFrame, window_size: float = 3600.0
) -> DataFrame:
    """Compute the detection count and first and last time per box and tumbling window."""
    window_start = round_down(TIME_COL, window_size).alias("window_start")
    return (
        join_boxes(detections, boxes)
        .groupBy("box_id", window_start)
        .agg(*time_span_aggs())
    )


def box_medians(detections: DataFrame, boxes: DataFrame) -> DataFrame:
    """Compute each box's count and exact per-axis median and median absolute deviation (MAD)."""
    matches = materialize(to_steps(join_regions(detections, boxes)).drop(TIME_COL))
    medians = compute_group_medians(matches, [REGION_COL], AXES, "n_blips")
    medians = materialize(
        medians.toDF(REGION_COL, "n_blips", *(f"median_{axis}" for axis in AXES))
    )
    mad_cols = [f"spread_{axis}" for axis in AXES]
    deviations = spread_join(matches, medians, [REGION_COL]).selectExpr(
        REGION_COL,
        *(
            f"abs({axis} - median_{axis}) AS {name}"
            for axis, name in zip(AXES, mad_cols)
        ),
    )
    stats = medians.join(
        compute_group_medians(deviations, [REGION_COL], mad_cols, "_n").drop("_n"),
        REGION_COL,
    )
    stats = from_steps(stats, stats.columns[2:])
    return expand_to_boxes(boxes, stats).fillna(0, ["n_blips"])


def approx_box_medians(
    detections: DataFrame, boxes: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Compute each box's count and approximate per-axis median without sorting.

    The relative rank error is at most 1 / `accuracy`.
    """
    medians = [
        percentile_approx(axis, 0.5, accuracy).alias(f"median_{axis}") for axis in AXES
    ]
    by_region = join_regions(detections, boxes).groupBy(REGION_COL)
    stats = by_region.agg(count("*").alias("n_blips"), *medians)
    return expand_to_boxes(boxes, stats).fillna(0, ["n_blips"])


def robust_box_periods(
    detections: DataFrame, boxes: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Compute each box's mean and median gap between distinct times, and count its regular gaps.

    Uses the lower median. `n_regular` counts the gaps whose relative difference from the median is
    at most `tolerance`.
    """
    times = materialize(join_regions(detections, boxes).select(REGION_COL, TIME_COL))
    # Drop duplicate times (gap of 0), but keep each region's first time (null gap).
    gaps = with_gaps(times, [REGION_COL]).filter("gap IS NULL OR gap > 0")
    gaps = materialize(gaps.select(REGION_COL, TIME_COL, "gap"))
    medians = compute_group_medians(
        gaps.dropna(), [REGION_COL], ["gap"], "_size", lower=True
    )
    medians = medians.selectExpr(REGION_COL, "gap AS median_gap")
    is_regular = F.abs(col("gap") - col("median_gap")) <= tolerance * col("median_gap")
    stats = (
        spread_join(gaps, medians, [REGION_COL], "left", lookup_rows=boxes.count())
        .groupBy(REGION_COL, "median_gap")
        .agg(*time_span_aggs(), count_if(is_regular).alias("n_regular"))
        .select(
            REGION_COL,
            col("n_blips").alias("n_times"),
            mean_gap(),
            "median_gap",
            "n_regular",
        )
    )
    return expand_to_boxes(boxes, stats).fillna(0, ["n_times", "n_regular"])


def unboxed_candidates(
    detections: DataFrame, boxes: DataFrame, min_detections: int = 5
) -> DataFrame:
    """Rank cells that have at least `min_detections` outside all boxes, as `candidate_no`."""
    counts = cell_counts(anti_join_boxes(detections, _distinct_regions(boxes)))
    return rank_cells(counts.filter(col("n_blips") >= min_detections), "candidate_no")
