"""Series smoothing and analysis of training logs (run_id, metric, epoch_no, metric_value)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bool_or,
    col,
    count_distinct,
    expr,
    max_by,
    posexplode_outer,
    struct,
    when,
)

from fathomark.functions.numbers import is_finite
from fathomark.operators.ordering import with_running_aggregates
from fathomark.sources.workspace import materialize

SERIES_KEYS = ["run_id", "metric"]
# Maximum acceptable mean absolute error for a model.
THRESHOLD = 0.1

_WINDOWS_PER_SEGMENT = 20


def savgol_weights(window: int, degree: int) -> np.ndarray:
    """Return the Savitzky-Golay weight matrix.

    Row r evaluates a window's least-squares polynomial fit at position r.
    """
    if window % 2 == 0 or degree >= window:
        raise ValueError("the window must be odd and longer than the degree")
    basis, _ = np.linalg.qr(np.vander(np.linspace(-1, 1, window), degree + 1))
    return basis @ basis.T


def savgol_smooth(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    window: int = 51,
    degree: int = 3,
) -> DataFrame:
    """Apply a Savitzky-Golay filter to each series, treating non-null values as evenly spaced.

    Returns the keys, `order_col`, `value_col`, `smooth_value`, and the next row's `order_col` as
    `next_step`. Boundary points use the polynomial fitted to the first or last full window. Series
    shorter than the window get nulls, and long series are split into overlapping segments.
    """
    weights = savgol_weights(window, degree)

    @arrow_udf("array<double>")
    def smooth(segments: pa.Array) -> pa.Array:
        return _smooth_lists(segments, weights)

    segment_size = _WINDOWS_PER_SEGMENT * window
    overlap = window - 1
    segment_ids = f"sequence(greatest(_n - {overlap}, 0) DIV {segment_size}, (_n + {overlap}) DIV {segment_size})"
    point = f"struct(`{order_col}` AS step, `{value_col}` AS value, _n DIV {segment_size} = _stretch AS own)"
    return (
        with_running_aggregates(
            df.select(*keys, order_col, value_col).dropna(subset=value_col),
            keys,
            [order_col],
            number="_n",
        )
        .withColumn("_stretch", expr(f"explode({segment_ids})"))
        .groupBy(*keys, "_stretch")
        .agg(expr(f"sort_array(collect_list({point})) AS _points"))
        .withColumn("_smooth", smooth(col("_points.value").cast("array<double>")))
        .select(
            *keys, "_points", posexplode_outer("_smooth").alias("_at", "smooth_value")
        )
        .filter("_points[_at].own")
        .selectExpr(
            *keys,
            f"_points[_at].step AS `{order_col}`",
            f"_points[_at].value AS `{value_col}`",
            "smooth_value",
            "get(_points, _at + 1).step AS next_step",
        )
    )


def _smooth_lists(segments: pa.Array, weights: np.ndarray) -> pa.Array:
    """Smooth the flattened segments, then recompute each one's boundaries from its own values."""
    window = len(weights)
    half_window = len(weights) // 2
    values = segments.flatten().to_numpy()
    sizes = segments.value_lengths().to_numpy()
    offsets = np.append(0, sizes.cumsum())
    has_full_window = sizes >= window
    smoothed = np.correlate(np.pad(values, half_window), weights[half_window])
    head_indices = offsets[:-1][has_full_window, None] + np.arange(window)
    tail_indices = offsets[1:][has_full_window, None] - window + np.arange(window)
    smoothed[head_indices[:, :half_window]] = (
        values[head_indices] @ weights[:half_window].T
    )
    smoothed[tail_indices[:, half_window:]] = (
        values[tail_indices] @ weights[half_window:].T
    )
    return pa.ListArray.from_arrays(
        offsets, pa.array(smoothed, mask=~has_full_window.repeat(sizes))
    )


def smooth_curves(logs: DataFrame, window: int = 51, degree: int = 3) -> DataFrame:
    """Average each epoch's finite values as `raw_value`, then compute its `smooth_value`."""
    epochs = logs.filter(is_finite("metric_value")).groupBy(*SERIES_KEYS, "epoch_no")
    epochs = materialize(epochs.agg(avg("metric_value").alias("raw_value")))
    return savgol_smooth(epochs, SERIES_KEYS, "epoch_no", "raw_value", window, degree)


def summarize_runs(logs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return each run's final smoothed errors and when its validation error met the threshold.

    `first_good_epoch` is the first epoch at or below the threshold, and `stable_epoch` is the first
    epoch from which the error never exceeds it again.
    """
    curves = smooth_curves(logs.filter("metric IN ('mae', 'val_mae')"))
    is_train, is_validation = (col("metric") == name for name in ("mae", "val_mae"))
    meets_threshold = col("smooth_value") <= threshold
    epoch = col("epoch_no")
    runs = curves.groupBy("run_id").agg(
        count_distinct(epoch).alias("n_epochs"),
        max_by("smooth_value", when(is_train, epoch)).alias("final_train_mae"),
        max_by("smooth_value", when(is_validation, epoch)).alias("final_val_mae"),
        F.min(when(is_validation & meets_threshold, epoch)).alias("first_good_epoch"),
        bool_or(is_validation & ~meets_threshold).alias("_ever_bad"),
        max_by("next_step", when(is_validation & ~meets_threshold, epoch)).alias(
            "_after_last_bad"
        ),
    )
    stable_epoch = expr("IF(_ever_bad, _after_last_bad, first_good_epoch)")
    return runs.withColumn("stable_epoch", stable_epoch).drop(
        "_ever_bad", "_after_last_bad"
    )


def aggregate_run_progress(logs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return each series' last and best epoch, first epoch meeting `threshold`, and `diverged` flag.

    Supports streaming input: the aggregates are unaffected by row order or duplicates.
    """
    value = col("metric_value")
    epoch = col("epoch_no")
    finite = is_finite(value)
    series = logs.groupBy(*SERIES_KEYS).agg(
        F.max(epoch).alias("last_epoch"),
        F.min(when(finite, struct(value, epoch))).alias("best"),
        F.min(when(finite & (value <= threshold), epoch)).alias("first_good_epoch"),
        F.max(when(~finite, epoch)).alias("last_broken_epoch"),
    )
    return series.selectExpr(
        *SERIES_KEYS,
        "last_epoch",
        "best.metric_value AS best_value",
        "best.epoch_no AS best_epoch",
        "first_good_epoch",
        "last_broken_epoch <=> last_epoch AS diverged",
    )
