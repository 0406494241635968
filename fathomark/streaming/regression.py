"""Streaming jobs for scoring samples and tracking training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, when

from fathomark.functions.numbers import is_finite_vector, round_down
from fathomark.functions.vectors import mean_absolute_difference
from fathomark.operators.curves import SERIES_KEYS, aggregate_run_progress
from fathomark.operators.network import Network
from fathomark.operators.scoring import predictions
from fathomark.streaming.runner import StreamJob, append_rows, upsert_aggregate


def score_samples(
    samples: DataFrame,
    network: Network,
    output_dir: str,
    interval: str | None = None,
    bin_width: float = 0.25,
) -> StreamJob:
    """Score samples with valid feature vectors and append their `outputs` to `predictions`.

    The job's result is the mean absolute error, binned by the first feature (elapsed time).
    """
    valid_samples = samples.filter(is_finite_vector("features", network.sizes[0]))
    is_labelled = is_finite_vector("targets", network.sizes[-1])
    scored = valid_samples.withColumn("outputs", predictions(network)).select(
        "row_id",
        col("features")[0].alias("elapsed"),
        "outputs",
        when(is_labelled, mean_absolute_difference("outputs", "targets")).alias(
            "error"
        ),
    )
    job = append_rows(scored, output_dir, "predictions", interval)

    def aggregate_errors_by_time() -> DataFrame:
        bins = job.result().groupBy(round_down("elapsed", bin_width).alias("bin_start"))
        return bins.agg(
            count("*").alias("n_scored"),
            count("error").alias("n_labelled"),
            avg("error").alias("mae"),
        )

    return StreamJob(job.queries, aggregate_errors_by_time)


def track_training_runs(
    logs: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Maintain each run's latest epoch, best error and first epoch with an acceptable error."""
    return upsert_aggregate(
        aggregate_run_progress(logs), SERIES_KEYS, f"{output_dir}/runs", interval
    )
