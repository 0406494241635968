"""Fit the period and phase of periodic sources with the model `time = epoch + cycle * period`.

1. Group each box's detections by location, so that spatially separate sources are fit separately.
2. At each location, derive candidate periods from the most frequent gaps between detections. A
   missed pulse only makes a gap an integer multiple of the period, and a location may have several
   periods.
3. Group consecutive matching gaps into runs, within which every pulse has a known cycle number. A
   within-run regression refines the period, and a long run initializes the source's timing model.
4. Align runs to the model wherever it is precise enough to count the cycles in between. Each
   iteration refines the model, so that the next can span longer gaps.
5. Match every detection at the location against the final model to recover isolated pulses.

All steps over a source's pulses are joins and aggregations, so no source has to fit into one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    hypot,
    isnull,
    lit,
    row_number,
    sqrt,
    when,
)

from fathomark.functions.numbers import round_half_even
from fathomark.operators.arrays import group_starts, map_groups_batched, stack_columns
from fathomark.operators.boxes import REGION_COL, expand_to_boxes, join_regions
from fathomark.operators.cells import AXES, TIME_COL, with_gaps
from fathomark.operators.medians import compute_group_medians
from fathomark.operators.neighbours import label_connected_cells
from fathomark.operators.ordering import with_running_aggregates
from fathomark.operators.relational import union_all
from fathomark.operators.skew import spread_join
from fathomark.sources.workspace import materialize

_LOCATION_KEYS = [REGION_COL, "label"]
_SOURCE_KEYS = [*_LOCATION_KEYS, "guess"]

# Gaps are binned on a log scale, which bounds the bin count regardless of the number of gaps.
_BIN_WIDTH = 0.02
# The median absolute deviation of a normal distribution, in standard deviations.
_MEDIAN_SIGMAS = 0.6745


@dataclass(frozen=True)
class PulseConfig:
    """Pulse detection thresholds. Detections that fail them are reported as unexplained.

    `cell_width`: the grid cell width. A location is a connected component of occupied cells.
    `max_cycles`, `tolerance`: a gap of k cycles can support a candidate period and extend a run if
        k is at most `max_cycles` and its residual is at most `tolerance * sqrt(k)` periods. Pulses
        beyond longer gaps are recovered by the timing model.
    `false_alarm`: the probability that unrelated detections at a location yield a candidate period.
    `max_sigmas`, `harmless_miss`: the maximum pulse residual in standard errors, and the additional
        tolerance for gap residuals in periods.
    `max_cycle_error`: a run is aligned to the model once its cycle count error is below this.
    `max_lone_error`: the maximum prediction error at an isolated pulse, in multiples of the jitter.
    """

    cell_width: float = 2.0
    max_cycles: int = 8
    tolerance: float = 0.03
    false_alarm: float = 0.01
    max_sigmas: float = 5.0
    harmless_miss: float = 1e-4
    max_cycle_error: float = 0.08
    max_lone_error: float = 3.0


def fit_pulse_periods(
    detections_df: DataFrame, boxes_df: DataFrame, config: PulseConfig = PulseConfig()
) -> DataFrame:
    """Return one row per box and periodic source. A box with no source gets one row with a null fit.

    Each source has the mean position of its `n_blips` detections at `n_pulses` distinct times, its
    `period` with standard error `period_error`, and the `jitter` of its pulses. `epoch` is the
    fitted time of a pulse near the middle of the `n_linked_pulses` whose relative cycle numbers are
    known, and `phase` is `epoch` modulo `period`, in cycles. `n_unexplained` counts the box's
    detections that are not assigned to any source. Two sources at the same location whose periods
    have a near-integer ratio may be merged into one with a large jitter.
    """
    events_df = materialize(
        with_gaps(
            _aggregate_by_timestamp(detections_df, boxes_df, config.cell_width),
            _LOCATION_KEYS,
        )
    )
    run_pulses_df = materialize(
        _assign_pulse_runs(_find_periodic_gaps(events_df, config))
    )
    sources_df = materialize(
        _assign_pulses_and_refit(
            events_df, run_pulses_df, _fit_timing_models(run_pulses_df, config), config
        )
    )
    signed_counts = [
        events_df.select(REGION_COL, "n_blips"),
        sources_df.selectExpr(REGION_COL, "-n_blips AS n_blips"),
    ]
    unexplained_df = (
        union_all(signed_counts)
        .groupBy(REGION_COL)
        .agg(F.sum("n_blips").alias("n_unexplained"))
    )
    n_boxes = boxes_df.count()
    matched_df = spread_join(
        sources_df, unexplained_df, [REGION_COL], lookup_rows=n_boxes
    )
    unmatched_df = unexplained_df.join(
        sources_df.select(REGION_COL).distinct(), REGION_COL, "anti"
    )
    result_df = matched_df.unionByName(unmatched_df, allowMissingColumns=True)
    result_df = expand_to_boxes(
        boxes_df, result_df, n_rows=n_boxes + sources_df.count()
    )
    return result_df.fillna(0, ["n_unexplained"])


def _aggregate_by_timestamp(
    detections_df: DataFrame, boxes_df: DataFrame, cell_width: float
) -> DataFrame:
    """Return the detection count `n_blips` and coordinate sums per location and timestamp."""
    cell_cols = {
        f"cell_{axis}": round_half_even(col(axis) / cell_width) for axis in AXES
    }
    region_detections_df = materialize(
        join_regions(detections_df, boxes_df)
    ).withColumns(cell_cols)
    occupied_cells_df = (
        region_detections_df.select(REGION_COL, *cell_cols)
        .distinct()
        .toDF(REGION_COL, *AXES)
    )
    labels_df = materialize(
        label_connected_cells(occupied_cells_df, within=[REGION_COL]).toDF(
            REGION_COL, *cell_cols, "label"
        )
    )
    labelled_df = spread_join(
        region_detections_df, labels_df, [REGION_COL, *cell_cols]
    ).withColumn("n_blips", lit(1))
    return materialize(
        labelled_df.groupBy(*_LOCATION_KEYS, TIME_COL).agg(
            *_sum_columns("n_blips", *AXES)
        )
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _find_periodic_gaps(events_df: DataFrame, config: PulseConfig) -> DataFrame:
    """Return the gaps that span an integer number of `cycles` of a candidate period, `guess`."""
    gaps_df = events_df.dropna(subset="gap").withColumn(
        "bin", expr(f"floor(ln(gap) / {_BIN_WIDTH})")
    )
    bins_df = gaps_df.groupBy(*_LOCATION_KEYS, "bin").agg(
        avg("gap").alias("gap"), count("*").alias("n")
    )

    def find_candidates(table: pa.Table, location_ids: np.ndarray) -> pa.Table:
        histograms = np.split(
            stack_columns(table, ["gap", "n"]), group_starts(location_ids)[1:]
        )
        periods = np.concatenate(
            [_propose_periods(*histogram.T, config) for histogram in histograms]
        )
        return (
            table.select([*_LOCATION_KEYS, "bin"])
            .append_column("guess", [periods])
            .filter(periods > 0)
        )

    schema = f"{REGION_COL} bigint, label bigint, bin bigint, guess double"
    candidates_df = materialize(
        map_groups_batched(bins_df, _LOCATION_KEYS, ["bin"], find_candidates, schema)
    )
    matched_df = materialize(
        spread_join(gaps_df, candidates_df, [*_LOCATION_KEYS, "bin"])
        .withColumn("cycles", expr("rint(gap / guess)"))
        .withColumn("miss", expr("abs(gap / guess - cycles)"))
        .filter(col("miss") <= config.tolerance * sqrt("cycles"))
        .select(*_SOURCE_KEYS, "seq_no", TIME_COL, "previous_time", "cycles", "miss")
    )
    # Background detections near a pulse time pass the tolerance check, but their residuals are far
    # larger than those of the source's own gaps.
    medians_df = compute_group_medians(
        matched_df, _SOURCE_KEYS, ["miss"], "n"
    ).withColumnRenamed("miss", "usual_miss")
    max_residual = (
        config.max_sigmas * col("usual_miss") / _MEDIAN_SIGMAS + config.harmless_miss
    )
    return spread_join(matched_df, materialize(medians_df), _SOURCE_KEYS).filter(
        col("miss") <= max_residual
    )


def _propose_periods(
    bin_gaps: np.ndarray, bin_counts: np.ndarray, config: PulseConfig
) -> np.ndarray:
    """Return the candidate period for each gap bin at one location, or 0 if there is none.

    Greedily selects the period that explains the most remaining gaps, until the best one is no
    longer statistically significant.
    """
    periods = np.zeros(len(bin_gaps))
    # The probability that an unrelated gap matches. Short gaps are the most frequent and have the
    # tightest tolerance.
    null_prob = (
        2 * config.tolerance / np.mean(np.arange(1, config.max_cycles + 1) ** -0.5)
    )
    while len(unexplained := np.flatnonzero(periods == 0)):
        gaps = bin_gaps[unexplained]
        counts = bin_counts[unexplained]
        ratios = gaps / gaps[:, None]
        cycles = np.rint(ratios).clip(1, config.max_cycles)
        is_match = np.abs(ratios - cycles) <= config.tolerance * np.sqrt(cycles)
        # Down-weight multiples, or half the period would score as well as the true period.
        best_idx = (is_match / np.sqrt(cycles) @ counts).argmax()
        n_in_range = counts[np.abs(ratios[best_idx] - cycles[best_idx]) <= 0.5].sum()
        weights = counts * is_match[best_idx]
        if not _is_significant(
            weights.sum() - 1, n_in_range - 1, null_prob, config.false_alarm
        ):
            break
        periods[unexplained[is_match[best_idx]]] = (weights @ gaps) / (
            weights @ cycles[best_idx]
        )
    return periods


def _is_significant(
    n_matches: float, n_trials: float, null_prob: float, alpha: float
) -> bool:
    """Return whether the match count is significant, correcting for `n_trials` candidate periods."""
    if n_matches <= null_prob * n_trials:
        return False
    # Chernoff bound on the binomial tail.
    neg_log_bound = n_matches * math.log(n_matches / n_trials / null_prob)
    if n_mismatches := n_trials - n_matches:
        neg_log_bound += n_mismatches * math.log(
            n_mismatches / n_trials / (1 - null_prob)
        )
    return neg_log_bound > math.log(n_trials / alpha)


def _assign_pulse_runs(gaps_df: DataFrame) -> DataFrame:
    """Return the pulses at the gaps' endpoints, with their run ID `chain` and `cycle` number."""
    running_aggs = {
        "total_before": {"cycles_before": "cycles"},
        "highest_before": {"last": "seq_no"},
    }
    numbered_df = with_running_aggregates(
        gaps_df, _SOURCE_KEYS, ["seq_no"], number="nth", **running_aggs
    )
    start_sql = f"struct(seq_no - 1 AS seq_no, previous_time AS {TIME_COL}, cycles_before AS cycle)"
    end_sql = f"struct(seq_no, {TIME_COL}, cycles_before + cycles AS cycle)"
    return numbered_df.selectExpr(
        *_SOURCE_KEYS,
        # Gaps and islands: the difference is constant until a non-matching gap is skipped.
        "seq_no - nth AS chain",
        f"inline(IF(seq_no - 1 = last, array({end_sql}), array({start_sql}, {end_sql})))",
    )


def _fit_timing_models(run_pulses_df: DataFrame, config: PulseConfig) -> DataFrame:
    """Refit each source's timing model until all its runs are linked or an iteration adds none."""
    is_active = expr("n_linked_pulses > n_linked_before AND n_linked_pulses < n_pulses")
    models_df = _initialize_timing_models(run_pulses_df, config)
    converged_dfs = []
    while True:
        models_df = materialize(models_df)
        converged_dfs.append(models_df.filter(~is_active))
        if not (n_active := models_df.filter(is_active).count()):
            return union_all(converged_dfs)
        pulses_df = spread_join(
            run_pulses_df,
            models_df.filter(is_active),
            _SOURCE_KEYS,
            lookup_rows=n_active,
        )
        models_df = _fit_period_regression(_align_to_timing_model(pulses_df, config))


def _initialize_timing_models(
    run_pulses_df: DataFrame, config: PulseConfig
) -> DataFrame:
    """Initialize each timing model from the longest run in the time bucket with the most pulses.

    Buckets are sized so that the initial period estimate can count cycles across them.
    """
    initial_cols = {"period": col("guess"), "n_linked_pulses": lit(0)}
    initial_fit_df = materialize(
        _fit_period_regression(run_pulses_df.withColumns(initial_cols)).drop(
            "epoch", "n_linked_pulses"
        )
    )
    time_bucket = expr(
        f"floor({TIME_COL} * period_error / ({config.max_cycle_error} * period * period))"
    )
    pulses_df = spread_join(run_pulses_df, initial_fit_df, _SOURCE_KEYS).withColumn(
        "stretch", time_bucket
    )
    epoch_sql = f"avg({TIME_COL}) - (avg(cycle) - min(cycle)) * period"
    runs_df = pulses_df.groupBy(*initial_fit_df.columns, "stretch", "chain").agg(
        expr(f"struct(count(*) AS n_linked_pulses, {epoch_sql} AS epoch) AS run")
    )
    buckets_df = runs_df.groupBy(*initial_fit_df.columns, "stretch").agg(
        expr("struct(sum(run.n_linked_pulses) AS n, max(run) AS run) AS contents")
    )
    largest_bucket_df = buckets_df.groupBy(*initial_fit_df.columns).agg(
        F.max("contents").alias("contents")
    )
    return largest_bucket_df.select(*initial_fit_df.columns, "contents.run.*")


def _align_to_timing_model(pulses_df: DataFrame, config: PulseConfig) -> DataFrame:
    """Assign rows that match their source's timing model to chain 0, with the predicted cycle."""
    cycle = expr(f"rint(({TIME_COL} - epoch) / period)")
    prediction_error = F.abs(cycle) * col("period_error")
    residual = col(TIME_COL) - col("epoch") - cycle * col("period")
    max_error = when(isnull("chain"), config.max_lone_error * col("jitter"))
    max_error = max_error.otherwise(config.max_cycle_error * col("period"))
    is_match = (prediction_error <= max_error) & (
        F.abs(residual) <= config.max_sigmas * hypot("jitter", prediction_error)
    )
    updates = {"chain": lit(0), "cycle": cycle}
    return pulses_df.withColumns(
        {c: when(is_match, value).otherwise(col(c)) for c, value in updates.items()}
    )


def _fit_period_regression(pulses_df: DataFrame, *sum_cols: str) -> DataFrame:
    """Refine each source's `period` with a slope pooled over its chains.

    The epoch is taken from the largest chain.
    """
    keys = [*_SOURCE_KEYS, "period", "n_linked_pulses"]
    agg_exprs = [
        f"regr_{s}({TIME_COL} - cycle * period, cycle) AS {s}"
        for s in ("sxx", "sxy", "syy")
    ]
    agg_exprs += [
        "count(*) AS n_pulses",
        f"avg({TIME_COL}) AS time",
        "avg(cycle) AS cycle",
    ]
    chain_stats_df = pulses_df.groupBy(*keys, "chain").agg(
        *map(expr, agg_exprs), *_sum_columns(*sum_cols)
    )
    source_stats_df = chain_stats_df.groupBy(*keys).agg(
        *_sum_columns("n_pulses", "sxx", "sxy", "syy", *sum_cols),
        expr("greatest(sum(n_pulses) - count(*) - 1, 1) AS freedom"),
        expr("max(struct(n_pulses, time, cycle)) AS largest"),
        expr("max(abs(time)) AS furthest"),
    )
    # The second term floors the jitter at double-precision resolution, even for exact pulses.
    jitter_sql = (
        "greatest(sqrt(abs(syy - sxy * sxy / sxx) / freedom), 1e-15 * furthest)"
    )
    period_sql = "(period + sxy / sxx)"
    # The mean cycle is often an integer or half-integer, so offset it by 1 / pi to keep
    # floating-point error from changing the result.
    mid_cycle_sql = "floor(largest.cycle + 1 / pi())"
    return source_stats_df.filter("sxx > 0").selectExpr(
        *_SOURCE_KEYS,
        *sum_cols,
        "n_pulses",
        "n_linked_pulses AS n_linked_before",
        "largest.n_pulses AS n_linked_pulses",
        f"{period_sql} AS period",
        f"{jitter_sql} / sqrt(sxx) AS period_error",
        f"largest.time + ({mid_cycle_sql} - largest.cycle) * {period_sql} AS epoch",
        f"{jitter_sql} AS jitter",
    )


def _assign_pulses_and_refit(
    events_df: DataFrame,
    run_pulses_df: DataFrame,
    models_df: DataFrame,
    config: PulseConfig,
) -> DataFrame:
    """Compute each source's final fit from its runs and the isolated pulses that match its model.

    A pulse that matches several sources is assigned to the one with the most pulses in runs. A
    source that loses at least half its matches is dropped, as it is only an artifact of another
    source's long sequences of missed pulses or periodic dropouts.
    """
    candidates_df = spread_join(events_df, models_df, _LOCATION_KEYS)
    candidates_df = candidates_df.join(
        run_pulses_df.drop(TIME_COL), [*_SOURCE_KEYS, "seq_no"], "left"
    )
    matches_df = _align_to_timing_model(candidates_df, config).dropna(subset="chain")
    pulse_window = Window.partitionBy(*_LOCATION_KEYS, "seq_no").orderBy(
        desc("n_pulses"), "guess"
    )
    matches_df = materialize(
        matches_df.withColumn("is_won", row_number().over(pulse_window) == 1)
    )
    source_validity_df = matches_df.groupBy(*_SOURCE_KEYS).agg(
        expr("2 * count_if(is_won) > count(*) AS is_genuine")
    )
    fits_df = _fit_period_regression(matches_df.filter("is_won"), "n_blips", *AXES)
    return fits_df.join(
        source_validity_df.filter("is_genuine"), _SOURCE_KEYS, "semi"
    ).selectExpr(
        REGION_COL,
        *(f"{axis} / n_blips AS {axis}" for axis in AXES),
        *("n_blips", "n_pulses", "n_linked_pulses", "period", "period_error", "epoch"),
        "pmod(epoch, period) / period AS phase",
        "jitter",
    )
