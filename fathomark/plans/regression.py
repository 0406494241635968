"""Queries on training samples, stored networks and training logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fathomark.jobs import regression as jobs
from fathomark.operators import curves, scoring, training
from fathomark.operators.network import Network
from fathomark.operators.skew import repartition_small_scan
from fathomark.plans.inputs import restore_files, load_stored_network
from fathomark.sources.tables import read_table
from fathomark.sources.workspace import make_scratch_path


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_samples")


def _read_complete_samples(
    network: Network, spark: SparkSession, data_dir: str
) -> DataFrame:
    return _read_samples(spark, data_dir).filter(
        scoring.is_complete(network.sizes[0], network.sizes[-1])
    )


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the deep network on the input files and return its learning curves and final error."""
    input_dirs = [
        restore_files(spark, data_dir, kind) for kind in ("train_x", "train_y")
    ]
    return jobs.train_and_evaluate(
        spark, *input_dirs, make_scratch_path(spark, "training")
    )


def train_any_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one network per input file shape and return predictions for all samples."""
    input_dirs = [
        restore_files(spark, data_dir, kind) for kind in ("train_x", "train_y")
    ]
    return jobs.train_per_shape(
        spark, *input_dirs, make_scratch_path(spark, "training")
    )


def tail_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sample a sequence number and hold out the last 20% for validation."""
    return scoring.split_tail_holdout(_read_samples(spark, data_dir).select("row_id"))


def fit_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the deep network, then return its predictions for all complete samples."""
    return jobs.fit_and_score(
        _read_samples(spark, data_dir), make_scratch_path(spark, "training")
    )


def fine_tune_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the stored small network for 20 full-batch steps and return per-step errors."""
    network = load_stored_network(spark, data_dir, "small")
    scratch_dir = make_scratch_path(spark, "fine_tuning")
    return jobs.fine_tune(_read_samples(spark, data_dir), network, scratch_dir).drop(
        "meets_threshold"
    )


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored medium network's errors over 20 full-batch steps with the threshold."""
    network = load_stored_network(spark, data_dir, "medium")
    samples = scoring.with_split(_read_complete_samples(network, spark, data_dir))
    fit_result = training.fine_tune(samples, network)
    return training.build_training_history(spark, fit_result, "step_no", start=0)


def predict_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored deep network's predictions for all samples."""
    network = load_stored_network(spark, data_dir, "deep")
    samples = repartition_small_scan(_read_samples(spark, data_dir))
    return scoring.predict_mlp(samples, network).drop("features", "targets")


def mean_absolute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored network's MAE on the training, validation and full datasets."""
    networks = {
        name: load_stored_network(spark, data_dir, name)
        for name in ("deep", "medium", "small")
    }
    samples = scoring.with_split(
        _read_complete_samples(networks["deep"], spark, data_dir)
    )
    return scoring.compare_networks(repartition_small_scan(samples), networks)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stored deep network's typical and worst-case error quantiles per output."""
    network = load_stored_network(spark, data_dir, "deep")
    return scoring.estimate_error_quantiles(
        repartition_small_scan(_read_complete_samples(network, spark, data_dir)),
        network,
    )


def savgol_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each logged learning curve with a cubic Savitzky-Golay filter (51-epoch window)."""
    return curves.smooth_curves(read_table(spark, data_dir, "learning_curves")).drop(
        "next_step"
    )


def learning_curve_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged run's final errors and when its validation error met the threshold."""
    return curves.summarize_runs(read_table(spark, data_dir, "learning_curves"))
