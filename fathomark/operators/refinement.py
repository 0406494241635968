"""Refine source positions using the median of the detections around an initial estimate.

Rounding splits a source on a cell boundary across cells; centering on the median corrects this.
Within this module, coordinates are quantized to whole fine-grid steps so comparisons are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    row_number,
    struct,
    when,
)

from fathomark.operators.arrays import group_starts, map_groups_batched, stack_columns
from fathomark.operators.box_join import (
    UPPER_BOUND_COLS,
    LOWER_BOUND_COLS,
    is_valid_box,
    join_boxes,
)
from fathomark.operators.boxes import (
    REGION_COL,
    STEPS_PER_UNIT,
    expand_to_boxes,
    from_steps,
    join_regions,
    to_steps,
)
from fathomark.operators.cells import (
    AXES,
    FINE_DECIMALS,
    TIME_COL,
    count_desc_order,
    cell_counts,
    mean_gap,
    top_cell,
)
from fathomark.operators.medians import compute_group_medians
from fathomark.operators.neighbours import SOURCE_COLS, find_peak_cells
from fathomark.operators.relational import with_columns_no_pushdown, union_all
from fathomark.operators.skew import find_oversized_groups, spread_join
from fathomark.sources.workspace import materialize, materialize_small_result

# Assumed standard deviation of a source's detections on each axis.
SIGMA = 0.1

CENTER_COLS = [f"centre_{axis}" for axis in AXES]
_MEDIAN_COLS = [f"median_{axis}" for axis in AXES]
_ORIGIN_COLS = [f"origin_{axis}" for axis in AXES]
# Each join fetches enough detections for this many maximum-length median-shift moves.
_MOVES_PER_JOIN = 2


def _distance_to_steps(distance: float) -> int:
    return round(distance * STEPS_PER_UNIT)


def _quantize_centers(input_cols: Sequence[str]) -> dict[str, Column]:
    return {
        c: expr(f"rint({input_col} * {STEPS_PER_UNIT})")
        for c, input_col in zip(CENTER_COLS, input_cols)
    }


def _is_within_distance(centre: Sequence[str], distance: float) -> Column:
    offsets = ", ".join(
        f"abs({axis} - {center_col})" for axis, center_col in zip(AXES, centre)
    )
    return expr(f"greatest({offsets}) <= {_distance_to_steps(distance)}")


def _join_nearby_detections(
    detections: DataFrame, centers: DataFrame, distance: float
) -> DataFrame:
    """Join each center to the detections within `distance` of it on every axis."""
    bounds = {
        bound: expr(
            f"({center_col} {sign} {_distance_to_steps(distance)}) / {STEPS_PER_UNIT}"
        )
        for bound_cols, sign in ((LOWER_BOUND_COLS, "-"), (UPPER_BOUND_COLS, "+"))
        for bound, center_col in zip(bound_cols, CENTER_COLS)
    }
    return to_steps(join_boxes(detections, with_columns_no_pushdown(centers, bounds)))


def _compute_rounded_medians(
    rows: DataFrame, keys: Sequence[str], names: Sequence[str], size: str
) -> DataFrame:
    rounded = [f"rint({axis}) AS {name}" for axis, name in zip(AXES, names)]
    return compute_group_medians(rows, keys, AXES, size).selectExpr(
        *keys, size, *rounded
    )


def compute_median_positions(fine_coords: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's per-axis median of fine coordinates, rounded to a fine cell."""
    return from_steps(
        _compute_rounded_medians(to_steps(fine_coords), keys, AXES, "_size"), AXES
    ).drop("_size")


def compute_box_centers(boxes: DataFrame) -> DataFrame:
    """Return each `box_id` with the decimal midpoint of its bounds, or null for an invalid box."""
    center_exprs = []
    for name, low, high in zip(CENTER_COLS, LOWER_BOUND_COLS, UPPER_BOUND_COLS):
        bounds_sum = " + ".join(
            f"try_cast({bound} AS decimal(35, 20))" for bound in (low, high)
        )
        midpoint = f"coalesce(double(bround(({bounds_sum}) * 0.5, {FINE_DECIMALS})), {low} / 2 + {high} / 2)"
        center_exprs.append(when(is_valid_box(), expr(midpoint)).alias(name))
    return boxes.select("box_id", *center_exprs)


def count_in_sigma_boxes(
    detections: DataFrame,
    centers: DataFrame,
    sigma: float = SIGMA,
    multiples: Sequence[int] = (1, 3),
) -> DataFrame:
    """Count the detections within each multiple of `sigma` of each center, on all axes.

    `centers` must contain `CENTER_COLS`. The result has its remaining columns plus
    `sigma_multiple` and `n_blips`.
    """
    n_centers = centers.count()
    centers = with_columns_no_pushdown(centers, _quantize_centers(CENTER_COLS))
    near = _join_nearby_detections(
        detections, centers.select(*CENTER_COLS).distinct(), sigma * max(multiples)
    )
    counts = near.groupBy(*CENTER_COLS).agg(
        *(
            count_if(_is_within_distance(CENTER_COLS, sigma * m)).alias(f"_within_{m}")
            for m in multiples
        )
    )
    stack_args = ", ".join(f"{m}, coalesce(_within_{m}, 0)" for m in multiples)
    return spread_join(
        centers, counts, CENTER_COLS, "left", lookup_rows=n_centers
    ).select(
        *centers.drop(*CENTER_COLS).columns,
        expr(f"stack({len(multiples)}, {stack_args})").alias(
            "sigma_multiple", "n_blips"
        ),
    )


def refine_cells(
    detections: DataFrame,
    cells: DataFrame,
    half_width: float = 1.0,
    sigma: float = SIGMA,
) -> DataFrame:
    """Center each of the materialized `cells` on the median of the detections within `half_width`.

    Adds the count of those detections (`n_wide`), the medians, the counts within one and three
    `sigma` of the medians, and the mean time gap within three `sigma`. The archive is scanned
    only once.
    """
    cells = cells.withColumns(_quantize_centers(AXES))
    near = materialize(
        _join_nearby_detections(
            detections, cells.select(*CENTER_COLS), half_width + 3 * sigma
        )
    )
    medians = _compute_rounded_medians(
        near.where(_is_within_distance(CENTER_COLS, half_width)),
        CENTER_COLS,
        _MEDIAN_COLS,
        "n_wide",
    )
    inlier_time = when(_is_within_distance(_MEDIAN_COLS, 3 * sigma), col(TIME_COL))
    stats = (
        spread_join(near, medians, CENTER_COLS, lookup_rows=cells.count())
        .groupBy(*medians.columns)
        .agg(
            count_if(_is_within_distance(_MEDIAN_COLS, sigma)).alias("n_one_sigma"),
            count(inlier_time).alias("n_three_sigma"),
            F.min(inlier_time).alias("_first"),
            F.max(inlier_time).alias("_last"),
        )
        .select("*", mean_gap("_first", "_last", "n_three_sigma"))
    )
    return cells.join(from_steps(stats, _MEDIAN_COLS), CENTER_COLS, "left").drop(
        *CENTER_COLS, "_first", "_last"
    )


def refine_candidates(
    detections: DataFrame, top_n: int = 2, half_width: float = 1.0, sigma: float = SIGMA
) -> DataFrame:
    """Refine the `top_n` cells by detection count. Adjacent cells may resolve to one source."""
    candidate_no = (
        row_number().over(Window.orderBy(*count_desc_order())).alias("candidate_no")
    )
    candidates = materialize_small_result(
        top_cell(cell_counts(detections), top_n).select(candidate_no, "*")
    )
    return refine_cells(detections, candidates, half_width, sigma).drop("mean_gap")


def build_source_catalog(
    detections: DataFrame,
    min_blips: int = 10,
    half_width: float = 1.0,
    sigma: float = SIGMA,
) -> DataFrame:
    """Refine every cell whose detection count is a local maximum of at least `min_blips`."""
    peaks = _find_peaks(detections, min_blips)
    return refine_cells(detections, peaks, half_width, sigma).drop(
        "n_wide", "n_one_sigma"
    )


def _find_peaks(detections: DataFrame, min_blips: int) -> DataFrame:
    dense_cells = materialize(
        cell_counts(detections).where(col("n_blips") >= min_blips)
    )
    return materialize(find_peak_cells(dense_cells))


def crossmatch(
    new_detections: DataFrame,
    archive: DataFrame,
    keys: Sequence[str],
    min_blips: int = 10,
    half_width: float = 1.0,
    radius: float = 3 * SIGMA,
) -> DataFrame:
    """Return each new detection's `keys` and the cell of the nearest known source.

    `new_detections` must be materialized. Sources are those `build_source_catalog` finds in the
    archive, positioned at their medians. Only sources within `radius` on every axis can match.
    Ties go to the smallest cell, and unmatched detections get a null cell.
    """
    peaks = (
        _find_peaks(archive, min_blips)
        .withColumns(_quantize_centers(AXES))
        .select(*AXES, *CENTER_COLS)
    )
    near = _join_nearby_detections(
        archive, peaks.toDF(*SOURCE_COLS, *CENTER_COLS), half_width
    ).select(*SOURCE_COLS, *AXES)
    sources = materialize(
        _compute_rounded_medians(materialize(near), SOURCE_COLS, CENTER_COLS, "_size")
    )
    squared_distance = expr(
        " + ".join(
            f"pow({axis} - {center_col}, 2)"
            for axis, center_col in zip(AXES, CENTER_COLS)
        )
    )
    candidates = _join_nearby_detections(new_detections, sources, radius).select(
        *keys, struct(squared_distance, *SOURCE_COLS).alias("offer")
    )
    # Add a null candidate for every detection to keep unmatched ones without an extra join.
    candidates = candidates.unionByName(
        new_detections.select(*keys), allowMissingColumns=True
    )
    nearest = candidates.groupBy(*keys).agg(F.min("offer").alias("offer"))
    return nearest.select(*keys, *(f"offer.{name}" for name in SOURCE_COLS))


def recenter_boxes(
    detections: DataFrame,
    boxes: DataFrame,
    radius: float = 3 * SIGMA,
    max_moves: int = 10,
) -> DataFrame:
    """Iteratively shift from each box's median to the median of the detections within `radius`.

    Returns the final center, `n_moves`, and `n_blips` within the radius for every non-empty box.
    One join fetches the detections around each initial center, which is enough for most boxes.
    Centers that move beyond that neighborhood resume after another join at their new positions.
    """
    box_detections = materialize(
        to_steps(join_regions(detections, boxes)).drop(TIME_COL)
    )
    initial_centers = _compute_rounded_medians(
        box_detections, [REGION_COL], CENTER_COLS, "_size"
    ).drop("_size")
    active = materialize(initial_centers.withColumn("n_moves", lit(0)))
    finished = []
    while not finished or not active.isEmpty():
        shifted = materialize(_run_median_shift(detections, active, radius, max_moves))
        finished.append(shifted.where("n_blips IS NOT NULL"))
        active = shifted.where("n_blips IS NULL").drop("n_blips")
    return expand_to_boxes(boxes, from_steps(union_all(finished), CENTER_COLS), "inner")


def _run_median_shift(
    detections: DataFrame, initial_centers: DataFrame, radius: float, max_moves: int
) -> DataFrame:
    """Return each region's shifted center, with null `n_blips` if it left the fetched neighborhood.

    Regions that fit in one task iterate locally; oversized ones use a distributed pass per move.
    """
    near = materialize(
        _join_nearby_detections(
            detections, initial_centers, radius * (_MOVES_PER_JOIN + 1)
        ).drop(TIME_COL)
    )
    # The median of a wide box may have no nearby detections, in which case it doesn't move.
    unmatched = initial_centers.join(
        near.select(REGION_COL).distinct(), REGION_COL, "anti"
    )
    results = [unmatched.selectExpr("*", "0L AS n_blips")]
    if (oversized := find_oversized_groups(near, [REGION_COL])) is not None:
        join_oversized = partial(spread_join, lookup=oversized, keys=[REGION_COL])
        oversized_rows = materialize(
            join_oversized(near.select(REGION_COL, *AXES), how="semi")
        )
        results += _median_shift_distributed(
            oversized_rows,
            join_oversized(initial_centers, how="semi"),
            radius,
            max_moves,
        )
        near = join_oversized(near, how="anti")
    return union_all([*results, _median_shift_local(near, radius, max_moves)])


def _median_shift_local(near: DataFrame, radius: float, max_moves: int) -> DataFrame:
    """Run each region's median shift within a single task."""

    def shift_centers(rows: pa.Table, region_idx: np.ndarray) -> pa.Table:
        first_rows = rows.take(group_starts(region_idx))
        points = stack_columns(rows, AXES)
        origins = stack_columns(first_rows, CENTER_COLS)
        centers = origins.copy()
        n_moves = first_rows["n_moves"].to_numpy().copy()
        while True:
            out_of_range = np.abs(centers - origins).max(axis=1) > _distance_to_steps(
                _MOVES_PER_JOIN * radius
            )
            in_radius = np.abs(points - centers[region_idx]).max(
                axis=1
            ) <= _distance_to_steps(radius)
            medians = np.rint(
                pd.DataFrame(points[in_radius]).groupby(region_idx[in_radius]).median()
            )
            has_changed = (medians != centers[medians.index]).any(axis=1)
            updates = medians[
                has_changed & ((n_moves < max_moves) & ~out_of_range)[medians.index]
            ]
            if updates.empty:
                break
            centers[updates.index] = updates
            n_moves[updates.index] += 1
        n_blips = pa.array(
            np.bincount(region_idx[in_radius], minlength=len(centers)),
            mask=out_of_range,
        )
        output_cols = {
            **dict(zip(CENTER_COLS, centers.T)),
            "n_moves": n_moves,
            "n_blips": n_blips,
        }
        return pa.table({REGION_COL: first_rows[REGION_COL], **output_cols})

    center_fields = ", ".join(f"{name} double" for name in CENTER_COLS)
    schema = f"{REGION_COL} bigint, {center_fields}, n_moves int, n_blips bigint"
    return map_groups_batched(near, [REGION_COL], [], shift_centers, schema)


def _median_shift_distributed(
    near: DataFrame, active: DataFrame, radius: float, max_moves: int
) -> list[DataFrame]:
    """Shift all regions using distributed medians, returning those that stop at each iteration."""
    stopped = []
    output_cols = [REGION_COL, *CENTER_COLS, "n_moves"]
    converged_sql = " AND ".join(
        f"{center} = {median}" for center, median in zip(CENTER_COLS, _MEDIAN_COLS)
    )
    should_stop = expr(f"n_moves >= {max_moves} OR n_blips = 0 OR ({converged_sql})")
    offsets = ", ".join(
        f"abs({center} - {origin})" for center, origin in zip(CENTER_COLS, _ORIGIN_COLS)
    )
    out_of_range = expr(
        f"greatest({offsets}) > {_distance_to_steps(_MOVES_PER_JOIN * radius)}"
    )
    updates = {
        "n_moves": col("n_moves") + 1,
        **dict(zip(CENTER_COLS, map(col, _MEDIAN_COLS))),
    }
    active = active.withColumns(dict(zip(_ORIGIN_COLS, map(col, CENTER_COLS))))
    while n_active := active.count():
        in_radius = spread_join(near, active, [REGION_COL], lookup_rows=n_active)
        in_radius = in_radius.where(_is_within_distance(CENTER_COLS, radius))
        medians = _compute_rounded_medians(
            in_radius, [REGION_COL], _MEDIAN_COLS, "n_blips"
        )
        with_medians = materialize(
            active.join(medians, REGION_COL, "left").fillna(0, ["n_blips"])
        )
        shifted = (
            with_medians.where(~should_stop)
            .withColumns(updates)
            .select(*active.columns)
        )
        stopped.append(with_medians.where(should_stop).select(*output_cols, "n_blips"))
        stopped.append(
            shifted.where(out_of_range).selectExpr(
                *output_cols, "bigint(NULL) AS n_blips"
            )
        )
        active = shifted.where(~out_of_range)
    return stopped
