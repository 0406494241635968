"""Data-parallel neural network training with Adam and mean absolute error loss.

Both trainers take complete samples (row_id, features, targets, split). Only the 'train' split
affects the weights. Nothing larger than the model is collected from the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from fathomark import session
from fathomark.operators.arrays import from_lists, rebatch
from fathomark.operators.blocks import FAN_IN, CachedBlocks
from fathomark.operators.curves import THRESHOLD
from fathomark.operators.network import Network, initialize_network
from fathomark.operators.ordering import rank_rows
from fathomark.sources.workspace import literal_table

# Standard Adam hyperparameters (Kingma and Ba, 2015): learning rate, beta1, beta2 and epsilon.
_RATE = 1e-3
_DECAY_1 = 0.9
_DECAY_2 = 0.999
_EPSILON = 1e-7
# Above this feature magnitude, squared gradients may overflow float32.
_MAX_FLOAT32_FEATURE = 1e12
# Batches are split across a task's cores in fixed-size chunks, so sums don't vary with core count.
_ROWS_PER_CHUNK = 1280
# Block types: training shards, and evaluation ("gauge") blocks holding all of a run's samples.
_SHARD, _GAUGE = "shard", "gauge"
# A run's shuffle budget for model state, in bytes per shard per epoch.
_MODEL_BYTES_PER_SHARD = 160_000

ErrorMetrics = tuple[float | None, float | None]


class Recipe(NamedTuple):
    """Network architecture and training hyperparameters, including the batches per shard."""

    n_features: int = 3
    n_targets: int = 4
    hidden: tuple[int, ...] = (128,) * 10
    epochs: int = 100
    batch_size: int = 5000
    seed: int = 1
    shard_batches: int = 4

    @property
    def sizes(self) -> tuple[int, ...]:
        return (self.n_features, *self.hidden, self.n_targets)

    @property
    def shard_rows(self) -> int:
        return self.batch_size * self.shard_batches

    def for_layout(self, n_features: int, n_targets: int) -> Recipe:
        """Return a copy of this config with the given input and output sizes."""
        return self._replace(n_features=n_features, n_targets=n_targets)


class TrainingCheckpoint(NamedTuple):
    """The state needed to resume training after `epoch_no` epochs.

    The rows of `state` are the parameters and Adam's two moments. `errors` holds the training and
    validation error of every epoch except the last, which is evaluated in the next pass.
    """

    epoch_no: int
    n_steps: float
    state: np.ndarray
    errors: list[ErrorMetrics]


class TrainingResult(NamedTuple):
    """A trained network, with its training and validation error after each epoch or step."""

    network: Network
    errors: list[ErrorMetrics]
    n_train: int
    n_validation: int


class TrainingRun(NamedTuple):
    """One network to train. The `after_epoch` callback receives a checkpoint to resume from."""

    samples: DataFrame
    recipe: Recipe = Recipe()
    resume_from: TrainingCheckpoint | None = None
    after_epoch: Callable[[TrainingCheckpoint], None] | None = None


def fit_mlp(samples: DataFrame, config: Recipe = Recipe()) -> TrainingResult:
    """Train a single new network using `fit_networks`."""
    return fit_networks([TrainingRun(samples, config)])[0]


def fit_networks(runs: Sequence[TrainingRun]) -> list[TrainingResult]:
    """Train a small number of networks together, sharing one Spark job per epoch.

    Each run's training samples are sorted by a hash of their IDs and split into shards of
    `shard_batches` full batches; only the last shard may be smaller. In each epoch, every shard
    runs mini-batch Adam and the results are averaged, weighted by sample count (McMahan et al.,
    2017). With one shard this is plain mini-batch Adam. The weights therefore depend only on the
    training samples and the config. Separate tasks evaluate the errors in the same job.

    Networks use float32 unless their features are very large. Targets and errors use float64.
    """
    configs = [run.recipe for run in runs]
    checkpoints = {}
    results = {}
    block_sets = []
    n_partitions = max_tasks = 0
    for run_id, run in enumerate(runs):
        train_df = run.samples.filter("split = 'train'")
        max_abs_expr = expr("max(greatest(array_max(features), -array_min(features)))")
        n_train, max_abs_feature = train_df.agg(F.count("*"), max_abs_expr).first()
        if not n_train:
            raise ValueError("there are no training samples")
        initial_state = _initialize_adam_state(
            initialize_network(run.recipe.sizes, run.recipe.seed)
        ).astype(_choose_dtype(max_abs_feature))
        checkpoints[run_id] = run.resume_from or TrainingCheckpoint(
            0, 0.0, initial_state, []
        )
        block_sets += [
            _build_training_shards(train_df, n_train, run.recipe, run_id),
            _build_evaluation_blocks(run, n_train, run_id),
        ]
        n_partitions += 2 * _n_tasks(train_df, n_train, run.recipe)
        max_tasks = max(max_tasks, _max_tasks(train_df, n_train, run.recipe))

    with CachedBlocks.joined(block_sets, n_partitions, max_tasks) as blocks:
        n_cores = session.get_cores_per_task(
            runs[0].samples.sparkSession, blocks.n_partitions
        )
        while checkpoints:
            sums = blocks.fold(
                partial(_run_epoch, configs, dict(checkpoints), n_cores),
                _sum_elementwise,
            )
            for run_id, (epoch_no, _, state, errors) in list(checkpoints.items()):
                (error_totals,) = sums[run_id, _GAUGE]
                errors = [*errors, _mean_errors(error_totals)] if epoch_no else []
                if epoch_no >= configs[run_id].epochs:
                    network = Network(configs[run_id].sizes, state[0].astype(float))
                    results[run_id] = TrainingResult(
                        network, errors, *_sample_counts(error_totals, network)
                    )
                    del checkpoints[run_id]
                    continue
                n_steps, averaged_state = sums[run_id, _SHARD]
                if not np.isfinite(averaged_state).all():
                    raise FloatingPointError(
                        "training overflowed; the features need scaling"
                    )
                state = averaged_state.astype(state.dtype)
                checkpoints[run_id] = TrainingCheckpoint(
                    epoch_no + 1, float(n_steps), state, errors
                )
                if after_epoch := runs[run_id].after_epoch:
                    after_epoch(checkpoints[run_id])
    return [results[run_id] for run_id in range(len(runs))]


def fine_tune(
    samples: DataFrame, network: Network, n_steps: int = 20
) -> TrainingResult:
    """Fine-tune a network with full-batch Adam steps in float64.

    The result doesn't depend on how the samples are partitioned. Its errors start at step 0.
    """

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return ((0, _pack_block(batch, network.sizes)) for batch in batches)

    def evaluate_block(model: Network, _: int, block: tuple) -> tuple:
        error, gradient = model.error_and_gradient(*block[0])
        return _compute_error_totals(block, error, model.error(*block[1])), gradient

    state = _initialize_adam_state(network)
    errors = []
    with CachedBlocks(_select_training_columns(samples), to_blocks) as blocks:
        for step_no in range(n_steps + 1):
            model = Network(network.sizes, state[0].copy())
            sums = blocks.fold(partial(evaluate_block, model), _sum_elementwise)
            error_totals, gradient = sums.get(0, (np.zeros((2, 2)), 0.0))
            errors.append(_mean_errors(error_totals))
            _adam_step(state, gradient / max(error_totals[0, 1], 1), step_no + 1)
    return TrainingResult(model, errors, *_sample_counts(error_totals, network))


def build_training_history(
    spark: SparkSession,
    result: TrainingResult,
    step_col: str = "epoch_no",
    start: int = 1,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return `train_mae`, `val_mae` and `meets_threshold` (on `val_mae`) for each epoch or step."""
    rows = [(step_no, *errors) for step_no, errors in enumerate(result.errors, start)]
    history = literal_table(
        spark, rows, f"{step_col} int, train_mae double, val_mae double"
    )
    return history.withColumn("meets_threshold", col("val_mae") <= threshold)


def _select_training_columns(samples: DataFrame) -> DataFrame:
    return samples.selectExpr("features", "targets", "split = 'train' AS trains")


def _choose_dtype(max_abs_feature: float) -> type:
    return np.float32 if max_abs_feature <= _MAX_FLOAT32_FEATURE else np.float64


def _downcast_features(features: np.ndarray) -> np.ndarray:
    return features.astype(_choose_dtype(np.abs(features).max(initial=0)))


def _max_tasks(samples: DataFrame, n_train: int, config: Recipe) -> int:
    """Return the task limit, capped at the task slots as each task sends a full model per epoch.

    With more than `FAN_IN` tasks, the models are shuffled. Beyond that point the limit scales with
    the shard count, keeping shuffle size proportional to the data regardless of cluster size.
    """
    bytes_per_task = _initialize_adam_state(
        initialize_network(config.sizes, config.seed)
    ).nbytes
    shuffle_budget = math.ceil(n_train / config.shard_rows) * _MODEL_BYTES_PER_SHARD
    return min(
        session.task_slots(samples.sparkSession),
        max(FAN_IN, shuffle_budget // bytes_per_task),
    )


def _n_tasks(samples: DataFrame, n_train: int, config: Recipe) -> int:
    spark = samples.sparkSession
    n_shards = math.ceil(n_train / config.shard_rows)
    return min(
        _max_tasks(samples, n_train, config),
        session.get_shuffle_partitions(spark),
        n_shards,
    )


def _build_training_shards(
    train_df: DataFrame, n_train: int, config: Recipe, run_id: int
) -> CachedBlocks:
    shard_rows = config.shard_rows
    n_tasks = _n_tasks(train_df, n_train, config)
    samples = train_df.select("row_id", "features", "targets")
    ranked = rank_rows(samples, [xxhash64("row_id"), "row_id"], "_rank", start=0)
    partition_id = expr(f"int(_rank DIV {shard_rows} % {n_tasks})")

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        # Any partial shard is last in its partition, so rebatching preserves shard boundaries.
        for rows in rebatch(batches, shard_rows):
            features = _downcast_features(
                from_lists(rows["features"], config.n_features)
            )
            targets = from_lists(rows["targets"], config.n_targets)
            yield (run_id, _SHARD), (features, targets, len(rows) / n_train)

    return CachedBlocks(
        ranked.repartitionById(n_tasks, partition_id).sortWithinPartitions("_rank"),
        to_blocks,
    )


def _build_evaluation_blocks(
    run: TrainingRun, n_train: int, run_id: int
) -> CachedBlocks:
    config = run.recipe
    n_tasks = _n_tasks(run.samples, n_train, run.recipe)

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            splits = _pack_block(batch, config.sizes)
            yield (run_id, _GAUGE), [
                (_downcast_features(features), targets) for features, targets in splits
            ]

    return CachedBlocks(
        _select_training_columns(run.samples.repartition(n_tasks, "row_id")), to_blocks
    )


def _pack_block(batch: pa.RecordBatch, layer_sizes: tuple[int, ...]) -> tuple:
    """The (features, targets) of the training samples, then of the validation samples."""
    features = from_lists(batch["features"], layer_sizes[0])
    targets = from_lists(batch["targets"], layer_sizes[-1])
    is_train = batch["trains"].to_numpy(zero_copy_only=False)
    return (features[is_train], targets[is_train]), (
        features[~is_train],
        targets[~is_train],
    )


def _compute_error_totals(block: tuple, *errors: float) -> np.ndarray:
    """Return the total absolute error and the number of target values for each split."""
    return np.array(
        [[error, targets.size] for error, (_, targets) in zip(errors, block)]
    )


def _mean_errors(error_totals: np.ndarray) -> ErrorMetrics:
    return tuple(
        float(error / count) if count else None for error, count in error_totals
    )


def _sample_counts(error_totals: np.ndarray, network: Network) -> list[int]:
    return [int(count) // network.sizes[-1] for count in error_totals[:, 1]]


def _sum_elementwise(a: tuple, b: tuple) -> tuple:
    return tuple(np.add(left, right, dtype=float) for left, right in zip(a, b))


def _initialize_adam_state(network: Network) -> np.ndarray:
    return np.vstack([network.parameters, np.zeros((2, len(network.parameters)))])


def _adam_step(state: np.ndarray, gradient: np.ndarray, step_no: float) -> None:
    parameters, first_moment, second_moment = state
    first_moment += (1 - _DECAY_1) * (gradient - first_moment)
    second_moment += (1 - _DECAY_2) * (gradient * gradient - second_moment)
    gradient_rms = np.sqrt(second_moment / (1 - _DECAY_2**step_no))
    parameters -= (
        _RATE / (1 - _DECAY_1**step_no) * first_moment / (gradient_rms + _EPSILON)
    )


def _map_chunks_parallel(
    func: Callable, features: np.ndarray, targets: np.ndarray, n_cores: int
) -> list:
    split_indices = range(_ROWS_PER_CHUNK, len(features), _ROWS_PER_CHUNK)
    with ThreadPoolExecutor(n_cores) as pool:
        return list(
            pool.map(
                func,
                np.split(features, split_indices),
                np.split(targets, split_indices),
            )
        )


def _run_epoch(
    configs: list[Recipe],
    running: dict[int, TrainingCheckpoint],
    n_cores: int,
    key: tuple,
    block: tuple,
) -> tuple | None:
    """Compute error totals for an evaluation block, or train one epoch on a shard if any remain.

    Training returns the new step count and state, weighted by the shard's fraction of the samples.
    """
    run_id, block_type = key
    if run_id not in running:
        return None
    config, (epoch_no, n_steps, state, _) = configs[run_id], running[run_id]
    state = state.copy()
    network = Network(config.sizes, state[0])
    if block_type == _GAUGE:
        errors = [
            sum(_map_chunks_parallel(network.error, *split, n_cores)) for split in block
        ]
        return (_compute_error_totals(block, *errors),)
    if epoch_no >= config.epochs:
        return None
    features, targets, shard_weight = block
    shuffled = np.random.default_rng([config.seed, epoch_no]).permutation(len(features))
    for start in range(0, len(shuffled), config.batch_size):
        batch = shuffled[start : start + config.batch_size]
        chunk_results = _map_chunks_parallel(
            network.error_and_gradient, features[batch], targets[batch], n_cores
        )
        gradient = sum(chunk_gradient for _, chunk_gradient in chunk_results)
        n_steps += 1
        _adam_step(state, gradient / (len(batch) * config.n_targets), n_steps)
    return n_steps * shard_weight, state * shard_weight
