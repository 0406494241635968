"""Streaming jobs for clustering points."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from fathomark.operators import kmeans
from fathomark.operators import kmeans_math as km
from fathomark.operators.points import (
    DIMENSIONS,
    assign_to_centers,
    compute_cluster_extents,
    filter_valid_points,
)
from fathomark.sources.keyed_table import KeyedTable
from fathomark.sources.workspace import literal_table
from fathomark.streaming.runner import StreamJob, apply_batches, upsert_aggregate


def track_extents(
    points: DataFrame,
    centres: Sequence[Sequence[float]],
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Assign points to fixed centres and maintain each cluster's size, mean and bounding box."""
    extents = compute_cluster_extents(
        assign_to_centers(filter_valid_points(points), centres), "cluster_no"
    )
    keys = ["cluster_no", "dim_no"]
    return upsert_aggregate(
        extents.drop("extent"), keys, f"{output_dir}/extents", interval
    )


def learn_centres(
    points: DataFrame,
    output_dir: str,
    interval: str | None = None,
    k: int = 6,
    feature_cols: Sequence[str] = DIMENSIONS,
    seed: int = 1,
) -> StreamJob:
    """Maintain `k` cluster centres over all points seen so far, without storing the points.

    The state is a coreset of a few hundred micro-clusters, each stored with its nearest centre.
    Every micro-batch is merged into it and the centres are refitted from scratch. A cluster that
    first appears late thus still gets a centre, which incremental centre updates would not allow.
    """
    spark = points.sparkSession
    schema = f"cluster_no int, {kmeans.center_schema(len(feature_cols))}, n_seen bigint"
    schema += ", clumps array<array<double>>"
    table = KeyedTable(spark, f"{output_dir}/centres", schema, ["cluster_no"])

    def upsert(batch: DataFrame, batch_no: int) -> None:
        batch_coreset = kmeans.build_coreset(batch, feature_cols, seed)
        if not len(batch_coreset):
            return
        stored_coreset = [
            entry
            for centre in sorted(table.read().collect())
            for entry in centre.clumps
        ]
        rows = _build_centre_rows(
            km.compress(np.vstack([*stored_coreset, batch_coreset]), seed), k, seed
        )
        table.upsert(literal_table(spark, rows, schema), batch_no=batch_no)

    job = apply_batches(
        filter_valid_points(points, feature_cols), table, upsert, interval
    )
    return StreamJob(job.queries, lambda: table.read().drop("clumps"))


def _build_centre_rows(coreset: np.ndarray, k: int, seed: int) -> list[tuple]:
    means = coreset[km.MEAN]
    n_seen = int(coreset[km.COUNT].sum())
    (centres,) = km.initialize_models(coreset, [min(k, len(coreset))], seed)
    centres = centres.clip(means.min(axis=0), means.max(axis=0))
    labels = km.find_nearest_centers(means, centres)
    return [
        (cluster_no, *centre, n_seen, coreset[labels == cluster_no].tolist())
        for cluster_no, centre in enumerate(centres.tolist())
    ]
