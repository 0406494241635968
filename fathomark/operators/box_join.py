"""Range joins between detections and boxes (closed ranges of frequency, ascension and declination).

A detection matches a box if its fine cell lies inside it. Tables of boxes are matched with an
equi-join on grid bins. Each box is indexed in a grid whose bin sizes suit its width on each axis.
This keeps false-positive candidates low and bounds the index rows even for a full-sky box.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, when

from fathomark import session
from fathomark.functions.numbers import all_finite, round_half_even, sql_double
from fathomark.operators.cells import AXES, FINE_DECIMALS, filter_valid_detections
from fathomark.operators.relational import with_columns_no_pushdown, union_all
from fathomark.operators.skew import spread_join
from fathomark.sources.workspace import materialize

LOWER_BOUND_COLS = ("freq_lo", "asc_lo", "dec_lo")
UPPER_BOUND_COLS = ("freq_hi", "asc_hi", "dec_hi")
BOUND_COLS = (*LOWER_BOUND_COLS, *UPPER_BOUND_COLS)

# Powers of two, so that division by a bin size is exact. Infinity puts a whole axis in one bin.
_BIN_SIZES = (4.0, 32.0, 256.0, 2048.0, math.inf)
# Maximum width of a box in bins, on its longest axis and on each other axis respectively.
_LONG_RUN, _SHORT_RUN = 64, 4
# Up to this many grids, one broadcast anti-join per grid is cheaper than a single shuffle.
_MAX_CHAINED_GRIDS = 4
_BIN_KEYS = [f"_{axis}_square" for axis in AXES]
_IN_BOX_CONDITION = " AND ".join(
    f"{a} BETWEEN {lo} AND {hi}"
    for a, lo, hi in zip(AXES, LOWER_BOUND_COLS, UPPER_BOUND_COLS)
)


class Box(NamedTuple):
    """An axis-aligned box with one closed (low, high) range per axis."""

    frequency: tuple[float, float]
    ascension: tuple[float, float]
    declination: tuple[float, float]

    @classmethod
    def around(cls, centre: Sequence[float], half_width: float) -> Box:
        """Return the box extending `half_width` from `centre` on each axis, in fine coordinates."""
        return cls(
            *(
                (
                    round(x - half_width, FINE_DECIMALS),
                    round(x + half_width, FINE_DECIMALS),
                )
                for x in centre
            )
        )

    @classmethod
    def spanning(cls, boxes: Sequence[Box]) -> Box:
        """Return the minimum bounding box of `boxes`."""
        axis_bounds = (zip(*ranges) for ranges in zip(*boxes))
        return cls(*((min(lows), max(highs)) for lows, highs in axis_bounds))

    def holds(self, margin: float = 0.0) -> Column:
        """Return a predicate for rows inside the box, expanded by `margin` on every side."""
        predicates = [
            f"{axis} BETWEEN {sql_double(low - margin)} AND {sql_double(high + margin)}"
            for axis, (low, high) in zip(AXES, self)
        ]
        return expr(" AND ".join(predicates))


class _Grid(NamedTuple):
    """Metadata for one grid: its index row count, bin sizes and the bounding box of its boxes."""

    n_listings: int
    sides: list[float]
    hull: Box


def filter_by_box(detections: DataFrame, box: Box) -> DataFrame:
    """Return the detections inside `box`, with fine coordinates."""
    return _with_fine_coordinates(detections, near=box).filter(box.holds())


def join_named_boxes(
    detections: DataFrame, boxes: Mapping[str, Box], label_col: str
) -> DataFrame:
    """Match a few boxes in one scan, returning a row per match with the box name in `label_col`."""
    prefilter = reduce(
        or_,
        (box.holds(margin=10.0**-FINE_DECIMALS) for box in boxes.values()),
        lit(False),
    )
    labels = [when(box.holds(), label) for label, box in boxes.items()]
    box_label = explode(array(*labels).cast("array<string>"))
    return (
        _with_fine_coordinates(detections.filter(prefilter))
        .withColumn(label_col, box_label)
        .dropna(subset=label_col)
    )


def _with_fine_coordinates(detections: DataFrame, near: Box | None = None) -> DataFrame:
    if near is not None:
        # Unlike a filter on the rounded values, this slightly wider one is pushed down to the scan.
        detections = detections.filter(near.holds(margin=10.0**-FINE_DECIMALS))
    rounded = {axis: round_half_even(axis, FINE_DECIMALS) for axis in AXES}
    return with_columns_no_pushdown(filter_valid_detections(detections), rounded)


def is_valid_box() -> Column:
    """Return a predicate that is false or null for boxes with null, non-finite or reversed bounds.

    Such boxes match no detections.
    """
    is_ordered = " AND ".join(
        f"{low} <= {high}" for low, high in zip(LOWER_BOUND_COLS, UPPER_BOUND_COLS)
    )
    return all_finite(BOUND_COLS) & expr(is_ordered)


def join_boxes(detections: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each detection to every box that contains it.

    The result has fine coordinates and all box columns except the bounds.
    """
    return _join_grids_batched(detections, *_build_grid_index(boxes), "inner").drop(
        *BOUND_COLS
    )


def anti_join_boxes(detections: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return the valid detections that match no box, with their original values.

    A few small grids are applied as chained broadcast anti-joins. Otherwise the covered fine cells
    are computed for all grids together, so joins and broadcasts don't grow with the grid count.
    """
    df = _with_fine_coordinates(
        detections.withColumns({f"_raw_{axis}": col(axis) for axis in AXES})
    )
    grid_index, grids = _build_grid_index(boxes)
    n_index_rows = sum(grid.n_listings for grid in grids)
    if len(
        grids
    ) <= _MAX_CHAINED_GRIDS and n_index_rows <= session.get_broadcast_row_limit(
        df.sparkSession
    ):
        for grid in grids:
            df = _join_grids(df, grid_index, [grid], "anti")
    else:
        covered_cells = (
            _join_grids_batched(detections, grid_index, grids, "semi")
            .select(*AXES)
            .distinct()
        )
        df = spread_join(df, materialize(covered_cells), AXES, "anti")
    restored = df.withColumns({axis: col(f"_raw_{axis}") for axis in AXES})
    return restored.select(*detections.columns)


def _join_grids_batched(
    detections: DataFrame, grid_index: DataFrame, grids: list[_Grid], how: str
) -> DataFrame:
    """Broadcast as many grids as fit in a single join, so that only the rest need a shuffle."""
    cumulative_rows = accumulate(grid.n_listings for grid in grids)
    n_broadcast = sum(
        total <= session.get_broadcast_row_limit(grid_index.sparkSession)
        for total in cumulative_rows
    )
    matches = []
    for grid_batch in filter(None, [grids[:n_broadcast], grids[n_broadcast:]]):
        bbox = Box.spanning([grid.hull for grid in grid_batch])
        matches.append(
            _join_grids(
                _with_fine_coordinates(detections, bbox), grid_index, grid_batch, how
            )
        )
    return union_all(matches)


def _join_grids(
    df: DataFrame, grid_index: DataFrame, grids: list[_Grid], how: str
) -> DataFrame:
    """Join each row to the grid index on its bin in each of `grids`."""
    bin_sizes = ", ".join(
        f"array({', '.join(map(sql_double, grid.sides))})" for grid in grids
    )
    bin_exprs = [
        f"{_bin_expr(axis, i)} AS {name}"
        for i, (axis, name) in enumerate(zip(AXES, _BIN_KEYS))
    ]
    probes = df.selectExpr("*", f"posexplode(array({bin_sizes})) AS (_grid, _sides)")
    probes = probes.selectExpr("* EXCEPT (_sides)", *bin_exprs)
    grid_id_expr = f"int(array_position(array({bin_sizes}), _sides)) - 1 AS _grid"
    grid_index = grid_index.selectExpr("* EXCEPT (_sides)", grid_id_expr).filter(
        "_grid >= 0"
    )
    join_keys = [*_BIN_KEYS, "_grid"]
    n_index_rows = sum(grid.n_listings for grid in grids)
    joined = spread_join(
        probes,
        grid_index,
        join_keys,
        how,
        condition=_IN_BOX_CONDITION,
        lookup_rows=n_index_rows,
    )
    return joined.drop(*join_keys)


def _bin_expr(value: str, axis_index: int) -> str:
    return f"floor({value} / _sides[{axis_index}])"


def _build_grid_index(boxes: DataFrame) -> tuple[DataFrame, list[_Grid]]:
    """Return one row per valid box and overlapping bin, and the grids by ascending row count."""
    widths = f"array({', '.join(f'{high} - {low}' for low, high in zip(LOWER_BOUND_COLS, UPPER_BOUND_COLS))})"
    max_bins = f"IF(n + 1 = array_position({widths}, array_max({widths})), {_LONG_RUN}, {_SHORT_RUN})"
    candidate_sizes = f"filter(array({', '.join(map(sql_double, _BIN_SIZES))}), side -> width <= side * {max_bins})"
    bin_sizes = f"transform({widths}, (width, n) -> {candidate_sizes}[0])"
    grid_index = with_columns_no_pushdown(
        boxes.filter(is_valid_box()), {"_sides": expr(bin_sizes)}
    )

    bin_ranges = [
        (_bin_expr(low, i), _bin_expr(high, i))
        for i, (low, high) in enumerate(zip(LOWER_BOUND_COLS, UPPER_BOUND_COLS))
    ]
    n_bins = " * ".join(f"({last} - {first} + 1)" for first, last in bin_ranges)
    bbox_aggs = [
        f"array(min({low}), max({high}))"
        for low, high in zip(LOWER_BOUND_COLS, UPPER_BOUND_COLS)
    ]
    # Safe to collect: one row per combination of bin sizes, so at most 125 rows.
    grid_stats = (
        grid_index.groupBy("_sides")
        .agg(*map(expr, [f"sum({n_bins})", *bbox_aggs]))
        .collect()
    )
    grids = sorted(
        _Grid(n_index_rows, bin_sizes, Box(*ranges))
        for bin_sizes, n_index_rows, *ranges in grid_stats
    )

    for name, (first, last) in zip(_BIN_KEYS, bin_ranges):
        grid_index = grid_index.withColumn(
            name, expr(f"explode(sequence({first}, {last}))")
        )
    return grid_index, grids or [_Grid(0, [math.inf] * 3, Box.around((0, 0, 0), 0))]
