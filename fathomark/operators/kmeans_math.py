"""NumPy routines for k-means on a single block of points, vectorized across models.

A *coreset* has one row per micro-cluster: its point count, sum of squared distances from its mean,
and that mean. *Cluster stats* hold the same fields per model and cluster. *Models* is an array of
centers with shape (model, cluster, dimension), padded with NaN for unused clusters.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

COUNT = np.s_[..., 0]
SCATTER = np.s_[..., 1]
MEAN = np.s_[..., 2:]

_DRAWS, _CLUMPS_PER_DRAW = 8, 32
CORESET_SIZE = _DRAWS * _CLUMPS_PER_DRAW
_N_INIT = 90
SAMPLING_ROUNDS = 4


def points_to_coreset(points: np.ndarray) -> np.ndarray:
    """Return a coreset with one micro-cluster per point."""
    return np.column_stack([np.ones(len(points)), np.zeros(len(points)), points])


def find_nearest_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return each point's nearest center index using exact differences; ties go to the first."""
    return np.argmin(
        [np.square(points - center).sum(axis=1) for center in centers], axis=0
    )


def squared_distances(points: np.ndarray, models: np.ndarray) -> np.ndarray:
    """Compute (point, model, cluster) squared distances in one matmul; inf for unused clusters."""
    centers = models.reshape(-1, models.shape[-1])
    is_used = ~np.isnan(centers[:, 0])
    origin = _compute_local_origin(centers[is_used])
    points = points - origin
    centers = np.where(is_used[:, None], centers - origin, 0)
    left = np.column_stack(
        [points, np.square(points).sum(axis=1), np.ones(len(points))]
    )
    right = np.column_stack(
        [-2 * centers, np.ones(len(centers)), np.square(centers).sum(axis=1)]
    )
    sq_distances = left @ right.T
    np.maximum(sq_distances, np.where(is_used, 0, np.inf), out=sq_distances)
    return sq_distances.reshape(len(points), *models.shape[:-1])


def _compute_local_origin(points: np.ndarray) -> np.ndarray:
    """Return the per-axis median as an origin that keeps sums of squares precise far from zero."""
    return np.partition(points, len(points) // 2, axis=0)[len(points) // 2]


def aggregate_by_label(
    coreset: np.ndarray, labels: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Aggregate coreset rows by `labels`, shaped (row, model), into stats per (model, cluster)."""
    n_models = labels.shape[1]
    origin = _compute_local_origin(coreset[MEAN])
    offsets = coreset[MEAN] - origin
    count = coreset[COUNT]
    terms = [
        count,
        coreset[SCATTER] + count * np.square(offsets).sum(axis=1),
        *(count * offsets.T),
    ]
    flat_labels = (labels + n_clusters * np.arange(n_models)).ravel()
    sums = [
        np.bincount(flat_labels, term.repeat(n_models), n_models * n_clusters)
        for term in terms
    ]
    stats = np.stack(sums, axis=-1).reshape(n_models, n_clusters, -1)
    means = stats[MEAN] / np.maximum(stats[COUNT], 1)[..., None]
    stats[SCATTER] = np.maximum(
        stats[SCATTER] - stats[COUNT] * np.square(means).sum(axis=-1), 0
    )
    stats[MEAN] = means + origin
    return stats


def merge_pools(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge two cluster stats arrays of the same shape, cluster by cluster."""
    merged, delta = a + b, b[MEAN] - a[MEAN]
    weight_b = b[COUNT] / np.maximum(merged[COUNT], 1)
    merged[SCATTER] += a[COUNT] * weight_b * np.square(delta).sum(axis=-1)
    merged[MEAN] = a[MEAN] + weight_b[..., None] * delta
    return merged


def aggregate_by_nearest_center(coreset: np.ndarray, models: np.ndarray) -> np.ndarray:
    """Aggregate coreset rows by their nearest center in each model."""
    return aggregate_by_label(
        coreset,
        squared_distances(coreset[MEAN], models).argmin(axis=-1),
        models.shape[1],
    )


def update_centers(models: np.ndarray, cluster_stats: np.ndarray) -> np.ndarray:
    """Move each center to its cluster's mean, leaving the centers of empty clusters unchanged."""
    return np.where(cluster_stats[COUNT][..., None] > 0, cluster_stats[MEAN], models)


def compress(coreset: np.ndarray, seed: int) -> np.ndarray:
    """Reduce a coreset to at most `CORESET_SIZE` rows, losslessly if its distinct points fit.

    As in k-means|| (Bahmani et al., 2012), micro-cluster centers are sampled with probability
    proportional to their squared distance from the previously sampled centers.
    """
    points = coreset[MEAN]
    if len(np.unique(points[:, 0])) <= CORESET_SIZE:
        distinct, labels = np.unique(points, axis=0, return_inverse=True)
        if len(distinct) <= CORESET_SIZE:
            sums = [
                np.bincount(labels.ravel(), coreset[field])
                for field in (COUNT, SCATTER)
            ]
            return np.column_stack([*sums, distinct])
    rng = np.random.default_rng([seed, int(coreset[COUNT].sum())])
    labels, cost = np.zeros(len(points), int), np.full(len(points), np.inf)
    for round_idx in range(_DRAWS):
        priorities = (
            coreset[COUNT]
            * (cost if round_idx else 1)
            / rng.exponential(size=len(points))
        )
        centers = points[
            np.argpartition(-priorities, _CLUMPS_PER_DRAW)[:_CLUMPS_PER_DRAW]
        ]
        sq_distances = squared_distances(points, centers)
        nearest = sq_distances.argmin(axis=1)
        new_cost = sq_distances[np.arange(len(points)), nearest]
        labels = np.where(
            new_cost < cost, round_idx * _CLUMPS_PER_DRAW + nearest, labels
        )
        cost = np.minimum(new_cost, cost)
    compressed = aggregate_by_label(coreset, labels[:, None], CORESET_SIZE)[0]
    return compressed[compressed[COUNT] > 0]


def sample_candidates(
    ids: np.ndarray, points: np.ndarray, centers: np.ndarray | None, salt: int
) -> np.ndarray:
    """Return (priority, point) rows for the top candidates for the next micro-cluster centers.

    Sampling is weighted as in `compress`, but the randomness comes from a hash of the id, so the
    sample does not depend on how the points are partitioned into blocks.
    """
    hashes = ids.astype(np.uint64) + np.random.SeedSequence(salt).generate_state(
        1, np.uint64
    )
    # Mixing steps from the SplitMix64 finalizer.
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ hashes >> shift) * factor
    exp_variates = -np.log(((hashes >> 12) + 0.5) / 2**52)
    cost = 1.0 if centers is None else squared_distances(points, centers).min(axis=1)
    return highest_bids(np.column_stack([cost / exp_variates, points]))


def highest_bids(*candidates: np.ndarray) -> np.ndarray:
    """Return the highest-priority rows across results of `sample_candidates`."""
    rows = np.vstack(candidates)
    return rows[
        np.argsort(-rows[:, 0], kind="stable")[: CORESET_SIZE // SAMPLING_ROUNDS]
    ]


def sum_silhouette_scores(
    coreset: np.ndarray, labels: np.ndarray, cluster_stats: np.ndarray
) -> np.ndarray:
    """Sum these points' silhouette scores per model, given the stats of the complete clusters."""
    sizes = cluster_stats[COUNT]
    means = np.where(sizes[..., None] > 0, cluster_stats[MEAN], np.nan)
    mean_sq_distances = squared_distances(coreset[MEAN], means) + cluster_stats[
        SCATTER
    ] / np.maximum(sizes, 1)
    own_size = sizes[np.arange(len(sizes)), labels]
    intra_distance = np.take_along_axis(mean_sq_distances, labels[..., None], axis=-1)[
        ..., 0
    ]
    np.put_along_axis(mean_sq_distances, labels[..., None], np.inf, axis=-1)
    variance = (coreset[SCATTER] / coreset[COUNT])[:, None]
    a = (intra_distance + variance) * own_size / np.maximum(own_size - 1, 1)
    b = mean_sq_distances.min(axis=-1) + variance
    has_score = (own_size > 1) & np.isfinite(b) & (a != b)
    return coreset[COUNT] @ np.divide(
        b - a, np.maximum(a, b), np.zeros_like(a), where=has_score
    )


def initialize_models(
    coreset: np.ndarray, ks: Sequence[int], seed: int, max_iterations: int = 50
) -> np.ndarray:
    """Return the best of several k-means++ runs on the coreset for each k.

    Each run is capped at `max_iterations`. With a single k, runs are ranked by cost. With several,
    they are ranked by silhouette score, the metric later used to select k.
    """
    n_init = max(10, _N_INIT // len(ks))
    initial_centers = _sample_initial_centers(
        coreset, n_init, max(ks), np.random.default_rng(seed)
    )
    models = np.concatenate(
        [np.where(np.arange(max(ks))[:, None] < k, initial_centers, np.nan) for k in ks]
    )
    labels = np.full((len(coreset), len(models)), -1)
    active = np.arange(len(models))
    for _ in range(max_iterations):
        new_labels = squared_distances(coreset[MEAN], models[active]).argmin(axis=-1)
        models[active] = update_centers(
            models[active], aggregate_by_label(coreset, new_labels, max(ks))
        )
        changed = (new_labels != labels[:, active]).any(axis=0)
        labels[:, active] = new_labels
        if not len(active := active[changed]):
            break
    cluster_stats = aggregate_by_label(coreset, labels, max(ks))
    scores = (
        sum_silhouette_scores(coreset, labels, cluster_stats)
        if len(ks) > 1
        else -cluster_stats[SCATTER].sum(axis=1)
    )
    return models[
        scores.reshape(len(ks), n_init).argmax(axis=1) + n_init * np.arange(len(ks))
    ]


def _sample_initial_centers(
    coreset: np.ndarray, n_init: int, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample independent k-means++ initializations (Arthur and Vassilvitskii, 2007).

    For any k, the first k centers of each form a valid initialization.
    """
    points = coreset[MEAN]
    centers = np.full((n_init, n_clusters, points.shape[1]), np.nan)
    cost = np.ones((n_init, len(points)))
    for center_idx in range(min(n_clusters, len(points))):
        priorities = coreset[COUNT] * cost / rng.exponential(size=cost.shape)
        centers[:, center_idx] = points[priorities.argmax(axis=1)]
        sq_distances = np.square(points - centers[:, center_idx, None]).sum(axis=-1)
        cost = np.minimum(cost, sq_distances) if center_idx else sq_distances
    return centers
