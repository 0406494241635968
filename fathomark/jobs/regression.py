"""Jobs for training, saving and evaluating a multi-output regressor."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, size

from fathomark.jobs.ingest import load_training_samples
from fathomark.operators import scoring, training
from fathomark.operators.curves import savgol_smooth
from fathomark.operators.network import Network
from fathomark.operators.relational import union_all
from fathomark.operators.skew import repartition_small_scan
from fathomark.operators.training import TrainingResult, Recipe, TrainingRun
from fathomark.sources import files, models
from fathomark.sources.sinks import write_once
from fathomark.sources.workspace import make_scratch_path

# Maximum number of networks trained in the same pass; every task receives all of them.
_NETWORKS_PER_PASS = 8


def _fit_with_checkpoints(
    spark: SparkSession, runs: Mapping[str, TrainingRun]
) -> list[TrainingResult]:
    """Train or resume each run, checkpointing under the directory given by its key in `runs`."""
    with ExitStack() as stack:
        resumable_runs = []
        for run_dir, run in runs.items():
            checkpoint = models.load_latest_progress(spark, f"{run_dir}/checkpoints")
            save_checkpoint = stack.enter_context(
                models.saving_progress(spark, f"{run_dir}/checkpoints")
            )
            resumable_runs.append(
                run._replace(resume_from=checkpoint, after_epoch=save_checkpoint)
            )
        results = []
        for start in range(0, len(resumable_runs), _NETWORKS_PER_PASS):
            results += training.fit_networks(
                resumable_runs[start : start + _NETWORKS_PER_PASS]
            )
        return results


def _save_fit(
    spark: SparkSession,
    result: TrainingResult,
    run_dir: str,
    model_name: str = "trained",
) -> Network:
    """Write the training `history` and `network`, and return the network reloaded from storage."""
    write_once(training.build_training_history(spark, result), f"{run_dir}/history")
    network_df = write_once(
        models.network_to_dataframe(spark, result.network, model_name),
        f"{run_dir}/network",
    )
    return models.load_network(network_df, model_name)


def _load_samples(
    spark: SparkSession,
    paths: tuple[str, str],
    output_dir: str,
    widths: tuple[int, int] | None = None,
) -> DataFrame:
    """Load samples from the current input files.

    Only the first run writes the samples and reports to `output_dir`; reruns use scratch space.
    """
    is_rerun = files.exists(spark, f"{output_dir}/samples")
    ingest_dir = make_scratch_path(spark, "samples") if is_rerun else output_dir
    return load_training_samples(spark, *paths, ingest_dir, widths)


def fit_and_score(
    samples: DataFrame, output_dir: str, config: Recipe = Recipe()
) -> DataFrame:
    """Train on the first 80% of the complete samples, then score all complete samples.

    Writes `left_out` (incomplete samples), `checkpoints`, the error `history` and the `network`
    (model name 'trained') to `output_dir`. Rerunning an interrupted job with the same arguments
    resumes from the last completed epoch. Rerunning with different samples or settings fails.
    """
    spark = samples.sparkSession
    models.register_training_run(samples, output_dir, config)
    is_complete = scoring.is_complete(config.n_features, config.n_targets)
    write_once(samples.filter(~is_complete), f"{output_dir}/left_out")
    samples = scoring.with_split(samples.filter(is_complete))
    (result,) = _fit_with_checkpoints(spark, {output_dir: TrainingRun(samples, config)})
    scored = scoring.predict_mlp(
        repartition_small_scan(samples), _save_fit(spark, result, output_dir)
    )
    return scored.drop("features", "targets")


def fine_tune(
    samples: DataFrame, network: Network, output_dir: str, n_steps: int = 20
) -> DataFrame:
    """Fine-tune a network, save it to `network` as 'fine_tuned', and return its history."""
    spark = samples.sparkSession
    network_path = f"{output_dir}/network"
    files.require_absent(spark, network_path)
    complete_samples = samples.filter(
        scoring.is_complete(network.sizes[0], network.sizes[-1])
    )
    result = training.fine_tune(scoring.with_split(complete_samples), network, n_steps)
    models.network_to_dataframe(spark, result.network, "fine_tuned").write.parquet(
        network_path
    )
    return training.build_training_history(spark, result, "step_no", start=0)


def train_and_evaluate(
    spark: SparkSession,
    features_path: str,
    targets_path: str,
    output_dir: str,
    config: Recipe = Recipe(),
    widths_from_files: bool = False,
) -> DataFrame:
    """Train a network on feature and target files and return its learning curves.

    The result contains each epoch's raw and smoothed errors, the sample counts and the `final_mae`
    over all samples. Pairs must match the widths in `config`. With `widths_from_files`, the widths
    are inferred from the file headers, which must all agree.

    Writes the `load_training_samples` outputs, `checkpoints`, `network` and `curves` to
    `output_dir`. A run interrupted during training resumes from its last completed epoch, provided
    the files still contain the same samples.
    """
    widths = None if widths_from_files else (config.n_features, config.n_targets)
    samples = _load_samples(spark, (features_path, targets_path), output_dir, widths)
    if widths_from_files and (layouts := scoring.collect_layouts(samples)):
        if len(layouts) > 1:
            raise ValueError(
                f"the files have the widths {layouts}; choose one, or train them all"
            )
        config = config.for_layout(*layouts[0])
    models.register_training_run(samples, output_dir, config)
    (result,) = _fit_with_checkpoints(
        spark, {output_dir: TrainingRun(scoring.with_split(samples), config)}
    )
    write_once(
        models.network_to_dataframe(spark, result.network, "trained"),
        f"{output_dir}/network",
    )
    return write_once(_learning_curves(spark, result), f"{output_dir}/curves").orderBy(
        "epoch_no"
    )


def train_per_shape(
    spark: SparkSession,
    features_path: str,
    targets_path: str,
    output_dir: str,
    config: Recipe = Recipe(),
) -> DataFrame:
    """Train one network per (feature width, target width) layout and score every sample.

    Returns each sample's `x_width`, `y_width`, `split` and `predictions`. Predictions are null for
    a single-sample layout, since its training split is empty. Writes the `load_training_samples`
    outputs to `output_dir`, plus a directory per network, such as `layout_3x4`, containing its
    `checkpoints`, `history` and `network`. Interrupted runs resume as in `train_and_evaluate`.
    """
    samples = _load_samples(spark, (features_path, targets_path), output_dir)
    models.register_training_run(samples, output_dir, config)
    samples = samples.withColumns(
        {"x_width": size("features"), "y_width": size("targets")}
    )
    runs, is_untrained = {}, lit(False)
    for x_width, y_width in scoring.collect_layouts(samples):
        in_layout = (col("x_width") == x_width) & (col("y_width") == y_width)
        run = TrainingRun(
            scoring.with_split(samples.filter(in_layout)),
            config.for_layout(x_width, y_width),
        )
        if run.samples.filter("split = 'train'").isEmpty():
            is_untrained |= in_layout
        else:
            runs[run_dir := f"{output_dir}/layout_{x_width}x{y_width}"] = run
            models.register_training_run(run.samples, run_dir, run.recipe)

    unscored_cols = {
        "split": lit("validation"),
        "predictions": lit(None).cast("array<double>"),
    }
    scored_dfs = [samples.filter(is_untrained).withColumns(unscored_cols)]
    for (run_dir, run), result in zip(runs.items(), _fit_with_checkpoints(spark, runs)):
        predictions = scoring.predictions(
            _save_fit(spark, result, run_dir, run_dir.rpartition("/")[2])
        )
        scored_dfs.append(
            repartition_small_scan(run.samples).withColumn("predictions", predictions)
        )
    columns = ["batch_id", "row_no", "x_width", "y_width", "split", "predictions"]
    return union_all(scored_dfs).select(*columns)


def _learning_curves(spark: SparkSession, result: TrainingResult) -> DataFrame:
    metrics = ["train_mae", "val_mae"]
    history = training.build_training_history(spark, result)
    series = history.unpivot("epoch_no", metrics, "metric", "mae")
    smoothed = savgol_smooth(series, ["metric"], "epoch_no", "mae").groupBy("epoch_no")
    smoothed = smoothed.agg(
        *(
            expr(f"max(IF(metric = '{m}', smooth_value, NULL)) AS smooth_{m}")
            for m in metrics
        )
    )
    split_sizes = result.n_train, result.n_validation
    final_mae = sum(
        n * mae for n, mae in zip(split_sizes, result.errors[-1]) if n
    ) / sum(split_sizes)
    return history.join(smoothed, "epoch_no").select(
        "epoch_no",
        lit(result.n_train).cast("bigint").alias("n_train"),
        lit(result.n_validation).cast("bigint").alias("n_validation"),
        *metrics,
        *(f"smooth_{metric}" for metric in metrics),
        "meets_threshold",
        lit(final_mae).alias("final_mae"),
    )
