"""Model storage (one row per unit) and training checkpoints."""

from __future__ import annotations

import io
import json
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, size, xxhash64

from fathomark.operators.arrays import from_lists, to_lists
from fathomark.operators.network import Network, from_layers
from fathomark.operators.training import TrainingCheckpoint, Recipe
from fathomark.sources import files
from fathomark.sources.tables import SCHEMAS

# Models are sent to every task, so their size is capped.
MAX_UNITS = 10_000


def load_network(models: DataFrame, name: str) -> Network:
    """Load the named model from a DataFrame with the `saved_models` schema."""
    units = models.filter(col("model_name") == name).orderBy("layer_no", "unit_no")
    units = units.limit(MAX_UNITS + 1).toArrow()
    if not 0 < len(units) <= MAX_UNITS:
        raise ValueError(
            f"model {name!r} is missing, or has more than {MAX_UNITS} units"
        )
    layers = []
    for layer_no in units["layer_no"].unique():
        layer = units.filter(pc.equal(units["layer_no"], layer_no))
        weights = from_lists(layer["weights"], len(layer["weights"][0]))
        layers.append((weights.T, layer["bias"].to_numpy()))
    return from_layers(layers)


def load_centres(models: DataFrame, name: str) -> list[list[float]]:
    """Load cluster centres, stored as the unit weights of a single-layer model."""
    ((weights, _),) = load_network(models, name).layers()
    return weights.T.tolist()


def network_to_dataframe(spark: SparkSession, network: Network, name: str) -> DataFrame:
    """Convert a network to a DataFrame with the `saved_models` schema."""
    layers = [
        pa.table(
            {
                "model_name": [name] * len(biases),
                "layer_no": np.full(len(biases), layer_no, np.int32),
                "unit_no": np.arange(len(biases), dtype=np.int32),
                "weights": to_lists(weights.T),
                "bias": biases,
            }
        )
        for layer_no, (weights, biases) in enumerate(network.layers(), 1)
    ]
    return spark.createDataFrame(pa.concat_tables(layers), SCHEMAS["saved_models"])


def register_training_run(samples: DataFrame, run_dir: str, config: Recipe) -> None:
    """Record a fingerprint of the samples and config in `run_dir`; fail if a different one exists.

    Also rejects, before training starts, a network that would be too large to reload.
    """
    if sum(config.sizes[1:]) > MAX_UNITS:
        raise ValueError(f"a network may have {MAX_UNITS} units at most")
    spark = samples.sparkSession
    path = f"{run_dir}/run.json"
    row_hash = xxhash64("row_id", size("features"), "features", "targets")
    n_samples, digest = samples.agg(count("*"), bit_xor(row_hash)).first()
    fingerprint = json.dumps(
        {**config._asdict(), "n_samples": n_samples, "digest": digest}
    ).encode()
    if not files.exists(spark, path):
        files.publish_bytes(spark, path, fingerprint)
    elif files.read_bytes(spark, path) != fingerprint:
        raise ValueError(
            f"{run_dir} belongs to a different training run: other samples or settings"
        )


def load_latest_progress(
    spark: SparkSession, run_dir: str
) -> TrainingCheckpoint | None:
    """Load the latest epoch checkpoint in `run_dir`, or return None if there is none."""
    path = files.find_last_matching_path(spark, f"{run_dir}/epoch-*.npz")
    if path is None:
        return None
    archive = np.load(io.BytesIO(files.read_bytes(spark, path)))
    metadata = json.loads(archive["notes"].item())
    errors = [tuple(pair) for pair in metadata["errors"]]
    return TrainingCheckpoint(
        metadata["epoch_no"], metadata["n_steps"], archive["state"], errors
    )


@contextmanager
def saving_progress(
    spark: SparkSession, run_dir: str
) -> Iterator[Callable[[TrainingCheckpoint], None]]:
    """Yield a function that saves an epoch checkpoint to `run_dir` while the next epoch runs."""
    pending = []

    def write_checkpoint(checkpoint: TrainingCheckpoint) -> None:
        metadata = checkpoint._asdict()
        buffer = io.BytesIO()
        np.savez(buffer, state=metadata.pop("state"), notes=json.dumps(metadata))
        path = f"{run_dir}/epoch-{checkpoint.epoch_no:09d}.npz"
        files.publish_bytes(spark, path, buffer.getvalue())

    def wait_for_pending_writes() -> None:
        while pending:
            pending.pop().result()

    def save_async(checkpoint: TrainingCheckpoint) -> None:
        wait_for_pending_writes()
        pending.append(pool.submit(write_checkpoint, checkpoint))

    with ThreadPoolExecutor(max_workers=1) as pool:
        yield save_async
        wait_for_pending_writes()
