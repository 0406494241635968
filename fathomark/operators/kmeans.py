"""K-means fitting for multiple values of k and multiple groups in shared passes over the data.

One pass reduces the points to a small coreset, on which many initializations are evaluated. Lloyd
iterations over all points then refine the best initialization for every k simultaneously, and a
final pass scores the models. Coordinates must be finite and are not scaled.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, lit, pmod, xxhash64

from fathomark.operators import kmeans_math as km
from fathomark.operators.arrays import stack_columns
from fathomark.operators.blocks import split_into_blocks, fold_blocks, point_blocks
from fathomark.operators.points import (
    DIMENSIONS,
    assign_to_centers,
    with_nearest_cluster,
)
from fathomark.operators.relational import union_all
from fathomark.operators.skew import (
    find_oversized_groups,
    repartition_groups,
    spread_join,
)
from fathomark.sources.workspace import literal_table, materialize

DEFAULT_K_VALUES = range(2, 11)
MAX_ITERATIONS = 20

# Stop iterating once the relative decrease in the sum of squared distances falls below this.
_MIN_GAIN = 1e-4
# Groups too large for one task are fitted in batches of about this size, which bounds the model
# data sent to and from the tasks.
_GROUPS_PER_FIT = 256
_FIT_FIELDS = "silhouette double, converged boolean"


class IterationLimits(NamedTuple):
    """Maximum Lloyd iterations on the full data, and per initialization on the coreset."""

    on_points: int = MAX_ITERATIONS
    on_summary: int = 50


class ClusteringModel(NamedTuple):
    """A fitted model with its non-empty clusters, ordered by their smallest point id.

    `converged` is false only if the model was still improving when it hit the iteration limit.
    """

    k: int
    centres: list[list[float]]
    sizes: list[int]
    silhouette: float
    converged: bool = True


def fit_kmeans(
    points: DataFrame,
    ks: Sequence[int] = DEFAULT_K_VALUES,
    cols: Sequence[str] = DIMENSIONS,
    id_col: str | None = None,
    seed: int = 1,
    iterations: IterationLimits = IterationLimits(),
) -> list[ClusteringModel]:
    """Fit one model per k, or none for empty input. Log a warning if any fail to converge."""
    with point_blocks(points, cols, id_col) as blocks:
        models = _fit_groups(blocks.fold, _build_coresets, ks, seed, iterations).get(
            0, []
        )
    if unconverged_ks := [model.k for model in models if not model.converged]:
        message = "k-means was still improving after %d iterations for k in %s"
        logging.getLogger(__name__).warning(
            message, iterations.on_points, unconverged_ks
        )
    return models


def select_best_model(models: Sequence[ClusteringModel]) -> ClusteringModel:
    """Return the model with the highest silhouette score, breaking ties by smallest k."""
    empty_model = ClusteringModel(0, [], [], 0.0)
    return max(
        models,
        key=lambda model: (round(model.silhouette, 12), -model.k),
        default=empty_model,
    )


def fit_and_assign_clusters(
    points: DataFrame,
    k: int,
    cols: Sequence[str] = DIMENSIONS,
    id_col: str | None = None,
    seed: int = 1,
) -> tuple[ClusteringModel, DataFrame]:
    """Fit `k` clusters and return the model and the points labeled with `cluster_no`."""
    model = select_best_model(fit_kmeans(points, [k], cols, id_col, seed))
    return model, assign_to_centers(points, model.centres, cols)


def build_centers_df(
    spark: SparkSession, models: Sequence[ClusteringModel], n_dims: int
) -> DataFrame:
    """Return one row per model and cluster, with its size and center coordinates `c1`, `c2`, ..."""
    best_model = select_best_model(models)
    rows = [
        (model.k, cluster_no, size, *center, model.silhouette, model is best_model)
        for model in models
        for cluster_no, (size, center) in enumerate(zip(model.sizes, model.centres))
    ]
    schema = f"k int, cluster_no int, n_points bigint, {center_schema(n_dims)}"
    return literal_table(spark, rows, f"{schema}, silhouette double, is_best boolean")


def center_schema(n_dims: int) -> str:
    """Return the DDL schema for a center's coordinates."""
    return ", ".join(f"c{n} double" for n in range(1, n_dims + 1))


def build_coreset(points: DataFrame, cols: Sequence[str], seed: int) -> np.ndarray:
    """Build a bounded-size coreset that approximates all the points; see `kmeans_math`."""
    with point_blocks(points, cols) as blocks:
        return _build_coresets(blocks.fold, seed).get(
            0, km.points_to_coreset(np.empty((0, len(cols))))
        )


def refine_centers(
    points: DataFrame,
    centers: Sequence[Sequence[float]],
    cols: Sequence[str] = DIMENSIONS,
    tolerance: float = 1e-4,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Run Lloyd iterations from the given centers until none moves by more than `tolerance`.

    Returns each center's final coordinates, `n_points` and `cost`, and the iteration count.
    """
    centers, n_iterations, max_shift = np.array(centers, float), 0, math.inf

    def compute_cluster_stats(centers: np.ndarray, _: int, block: tuple) -> np.ndarray:
        labels = km.find_nearest_centers(block[1], centers)
        return km.aggregate_by_label(
            km.points_to_coreset(block[1]), labels[:, None], len(centers)
        )[0]

    with point_blocks(points, cols) as blocks:
        while max_shift > tolerance and n_iterations < max_iterations:
            cluster_stats = blocks.fold(
                partial(compute_cluster_stats, centers), km.merge_pools
            )
            new_centers = (
                km.update_centers(centers, cluster_stats[0])
                if cluster_stats
                else centers
            )
            max_shift = np.linalg.norm(new_centers - centers, axis=1).max()
            centers, n_iterations = new_centers, n_iterations + 1

    rows = [(cluster_no, *center) for cluster_no, center in enumerate(centers.tolist())]
    centers_df = literal_table(
        points.sparkSession, rows, f"cluster_no int, {center_schema(len(cols))}"
    )
    per_cluster = assign_to_centers(points, centers, cols).groupBy("cluster_no")
    per_cluster = per_cluster.agg(
        expr("count(*) AS n_points"), expr("sum(pow(distance, 2)) AS cost")
    )
    refined = centers_df.join(per_cluster, "cluster_no", "left").fillna(
        0, ["n_points", "cost"]
    )
    return refined.withColumn("n_rounds", lit(n_iterations))


def cluster_by_group(
    points: DataFrame,
    group_col: str,
    id_col: str,
    ks: Sequence[int] = DEFAULT_K_VALUES,
    cols: Sequence[str] = DIMENSIONS,
    seed: int = 1,
    iterations: IterationLimits = IterationLimits(),
) -> DataFrame:
    """Select k and cluster independently for each group with more than `max(ks)` distinct points.

    Returns `id_col` and `group_col` (both bigint), `cluster_no`, `best_k`, `silhouette` and
    `converged`. Small groups are fitted within a single task, and larger ones with distributed
    passes. Both paths use the same initializations and steps, so they produce the same labels.
    """
    fit = partial(
        _fit_groups,
        summarise=_build_deterministic_coresets,
        ks=ks,
        seed=seed,
        iterations=iterations,
    )
    points = points.filter(isnotnull(group_col)).select(id_col, group_col, *cols)
    results = []
    if (large_groups := find_oversized_groups(points, [group_col])) is not None:
        join_large_groups = partial(spread_join, points, large_groups, [group_col])
        n_large = large_groups.count()
        results.append(
            _cluster_large_groups(
                join_large_groups("semi"), n_large, group_col, id_col, ks, cols, fit
            )
        )
        points = join_large_groups("anti")

    def cluster_group(table: pa.Table) -> pa.Table:
        table = table.sort_by(id_col)
        ids = table[id_col].to_numpy()
        matrix = stack_columns(table, cols)
        if len(np.unique(matrix, axis=0)) <= max(ks):
            return pa.table({})
        blocks = [(0, block) for block in split_into_blocks(ids, matrix)]
        model = select_best_model(fit(partial(fold_blocks, blocks))[0])
        labels = km.find_nearest_centers(matrix, np.array(model.centres)).astype(
            np.int32
        )
        metrics = {
            "best_k": np.int32(len(model.centres)),
            "silhouette": model.silhouette,
            "converged": model.converged,
        }
        metric_columns = {
            name: np.full(len(ids), value) for name, value in metrics.items()
        }
        return pa.table(
            {
                id_col: ids,
                group_col: table[group_col],
                "cluster_no": labels,
                **metric_columns,
            }
        )

    schema = f"{id_col} bigint, {group_col} bigint, cluster_no int, best_k int, {_FIT_FIELDS}"
    results.append(
        repartition_groups(points, [group_col])
        .groupBy(group_col)
        .applyInArrow(cluster_group, schema)
    )
    return union_all(results)


def _cluster_large_groups(
    points: DataFrame,
    n_groups: int,
    group_col: str,
    id_col: str,
    ks: Sequence[int],
    cols: Sequence[str],
    fit: Callable,
) -> DataFrame:
    points = materialize(points)
    schema = f"{group_col} bigint, centres array<array<double>>, {_FIT_FIELDS}"
    n_batches = math.ceil(n_groups / _GROUPS_PER_FIT)
    model_dfs = []
    for batch_id in range(n_batches):
        batch_points = points.filter(
            pmod(xxhash64(group_col), lit(n_batches)) == batch_id
        )
        with point_blocks(
            batch_points.sortWithinPartitions(group_col), cols, id_col, group_col
        ) as blocks:
            best_models = {
                key: select_best_model(candidates)
                for key, candidates in fit(blocks.fold).items()
            }
        rows = [
            (key, m.centres, m.silhouette, m.converged)
            for key, m in best_models.items()
        ]
        model_dfs.append(materialize(literal_table(points.sparkSession, rows, schema)))

    distinct_counts = (
        points.select(group_col, *cols).distinct().groupBy(group_col).count()
    )
    models = union_all(model_dfs).join(
        distinct_counts.filter(f"count > {max(ks)}"), group_col, "semi"
    )
    sq_distance_sql = " + ".join(
        f"pow(`{name}` - centre[{n}], 2)" for n, name in enumerate(cols)
    )
    labeled = with_nearest_cluster(
        spread_join(points, models, [group_col], lookup_rows=n_groups * max(ks)),
        expr(f"transform(centres, centre -> {sq_distance_sql})"),
    )
    output_exprs = ["cluster_no", "size(centres) AS best_k", "silhouette", "converged"]
    return labeled.selectExpr(id_col, group_col, *output_exprs)


def _build_coresets(fold: Callable, seed: int) -> dict[int, np.ndarray]:
    return fold(
        lambda _, block: km.compress(km.points_to_coreset(block[1]), seed),
        lambda a, b: km.compress(np.vstack([a, b]), seed),
    )


def _build_deterministic_coresets(fold: Callable, seed: int) -> dict[int, np.ndarray]:
    """Like `_build_coresets`, but independent of partitioning, at the cost of a few more passes."""
    centers: dict[int, np.ndarray] = {}
    for salt in range(seed * km.SAMPLING_ROUNDS, (seed + 1) * km.SAMPLING_ROUNDS):
        for key, candidates in fold(
            partial(_sample_block_candidates, centers, salt), km.highest_bids
        ).items():
            centers[key] = np.unique(
                np.vstack([*centers.get(key, []), candidates[:, 1:]]), axis=0
            )
    cluster_stats = fold(
        partial(_aggregate_block, {key: centers[key][None] for key in centers}),
        km.merge_pools,
    )
    return {
        key: coreset[coreset[km.COUNT] > 0] for key, (coreset,) in cluster_stats.items()
    }


def _sample_block_candidates(
    centers: dict, salt: int, key: int, block: tuple
) -> np.ndarray:
    return km.sample_candidates(*block, centers.get(key), salt)


def _fit_groups(
    fold: Callable,
    summarise: Callable,
    ks: Sequence[int],
    seed: int,
    iterations: IterationLimits,
) -> dict[int, list[ClusteringModel]]:
    """Fit one model per k and group. Each call to `fold` makes one pass over the blocks."""
    models = {
        key: km.initialize_models(coreset, ks, seed, iterations.on_summary)
        for key, coreset in summarise(fold, seed).items()
    }
    cluster_stats, active_models, unconverged = {}, dict(models), set(models)
    for iteration in range(iterations.on_points + 1):
        cluster_stats |= fold(partial(_aggregate_block, active_models), km.merge_pools)
        if not unconverged or iteration == iterations.on_points:
            break
        active_models = {
            key: km.update_centers(models[key], cluster_stats[key])
            for key in unconverged
        }
        unconverged = {
            key
            for key in unconverged
            if _is_improving(models[key], cluster_stats[key]).any()
        }
        models |= active_models

    scores = fold(
        partial(_score_block, models, cluster_stats),
        lambda a, b: (a[0] + b[0], np.minimum(a[1], b[1])),
    )
    model_args = {
        key: zip(ks, models[key], cluster_stats[key], *scores[key]) for key in models
    }
    return {
        key: [_build_model(*args, key in unconverged) for args in model_args[key]]
        for key in model_args
    }


def _aggregate_block(models: dict, key: int, block: tuple) -> np.ndarray | None:
    return (
        km.aggregate_by_nearest_center(km.points_to_coreset(block[1]), models[key])
        if key in models
        else None
    )


def _is_improving(models: np.ndarray, cluster_stats: np.ndarray) -> np.ndarray:
    gain = np.nansum(
        cluster_stats[km.COUNT]
        * np.square(cluster_stats[km.MEAN] - models).sum(axis=-1),
        axis=-1,
    )
    return gain > _MIN_GAIN * cluster_stats[km.SCATTER].sum(axis=-1)


def _score_block(models: dict, cluster_stats: dict, key: int, block: tuple) -> tuple:
    """Return, per model, the block's silhouette sum and the minimum point id in each cluster."""
    ids, matrix = block
    labels = km.squared_distances(matrix, models[key]).argmin(axis=-1)
    min_ids = np.full(models[key].shape[:2], np.iinfo(np.int64).max)
    for model_min_ids, model_labels in zip(min_ids, labels.T):
        np.minimum.at(model_min_ids, model_labels, ids)
    return (
        km.sum_silhouette_scores(
            km.points_to_coreset(matrix), labels, cluster_stats[key]
        ),
        min_ids,
    )


def _build_model(
    k: int,
    centers: np.ndarray,
    cluster_stats: np.ndarray,
    score_sum: float,
    min_ids: np.ndarray,
    hit_iteration_limit: bool,
) -> ClusteringModel:
    sizes = cluster_stats[km.COUNT].astype(int)
    cluster_order = [idx for idx in np.argsort(min_ids, kind="stable") if sizes[idx]]
    silhouette = float(score_sum / sizes.sum())
    converged = not (hit_iteration_limit and _is_improving(centers, cluster_stats))
    return ClusteringModel(
        k,
        centers[cluster_order].tolist(),
        sizes[cluster_order].tolist(),
        silhouette,
        converged,
    )
