"""Test the cluster queries against in-memory NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector

from fathomark.jobs.clusters import export_projections, label_points
from fathomark.operators import kmeans, pca, points, shapes
from fathomark.operators.points import DIMENSIONS
from fathomark.plans import clusters, clusters_sql, ingest_sql
from fathomark.plans.inputs import load_stored_centers
from fathomark.sources.tables import read_table
from tests.support import (
    NAN,
    assert_results_equal,
    append_table_file,
    to_sorted_rows,
    run_sql,
    table,
)

X = list(DIMENSIONS)
C = [f"c{n}" for n in range(1, 7)]
PC_COLUMNS = ["pc1", "pc2", "pc3"]


def load_valid_points(data_dir) -> pd.DataFrame:
    join_clause = "JOIN (SELECT point_id, cloud_id FROM space_points) USING (point_id) ORDER BY point_id"
    return run_sql(
        data_dir, f"SELECT * FROM ({clusters_sql.CLUSTER_MEMBERS}) {join_clause}"
    ).to_pandas()


def make_points_df(spark, matrix, cloud_ids=None):
    cloud_ids = [0] * len(matrix) if cloud_ids is None else cloud_ids
    rows = [
        (n, cloud_id, *point)
        for n, (cloud_id, point) in enumerate(zip(cloud_ids, matrix))
    ]
    return table(spark, "space_points", rows)


def squared_distances(a, b):
    return np.square(a[:, None] - b).sum(axis=2)


def pairwise_silhouette(matrix, labels) -> float:
    membership = labels[:, None] == np.unique(labels)
    mean_distances = (
        squared_distances(matrix, matrix)
        @ membership
        / np.maximum(membership.sum(axis=0) - membership, 1)
    )
    a = mean_distances[membership]
    b = np.where(membership, np.inf, mean_distances).min(axis=1)
    return np.where(
        membership @ membership.sum(axis=0) > 1, (b - a) / np.maximum(a, b), 0
    ).mean()


def run_lloyd(matrix, centers, tolerance=1e-4):
    for n_iterations in range(1, 21):
        labels = squared_distances(matrix, centers).argmin(axis=1)
        new_centers = centers.copy()
        for label in set(labels):
            new_centers[label] = matrix[labels == label].mean(axis=0)
        max_shift = np.linalg.norm(new_centers - centers, axis=1).max()
        centers = new_centers
        if max_shift <= tolerance:
            break
    return centers, squared_distances(matrix, centers), n_iterations


def reference_kmeans_runs(matrix, k):
    rng = np.random.default_rng(k)
    for _ in range(10):
        centers = matrix[[rng.integers(len(matrix))]]
        while len(centers) < k:
            cost = squared_distances(matrix, centers).min(axis=1)
            centers = np.vstack([centers, rng.choice(matrix, p=cost / cost.sum())])
        yield run_lloyd(matrix, centers)[1]


def best_reference_silhouette(matrix) -> float:
    runs = (run for k in range(2, 11) for run in reference_kmeans_runs(matrix, k))
    return max(pairwise_silhouette(matrix, run.argmin(axis=1)) for run in runs)


def reference_pca(matrix):
    """Compute explained variance ratios and sign-normalized axes by SVD; NaN where undefined."""
    if len(np.unique(matrix, axis=0)) == 1:
        return np.full(6, NAN), np.full((6, 6), NAN)
    _, singular_values, axes = np.linalg.svd(matrix - matrix.mean(axis=0))
    ratios = (
        np.pad(singular_values**2, (0, matrix.shape[1] - len(singular_values)))
        / (singular_values**2).sum()
    )
    axes *= np.sign([axis[np.abs(axis).argmax()] for axis in axes])[:, None]
    axes[(np.abs(ratios - ratios[:, None]) <= 1e-6).sum(axis=1) > 1] = NAN
    return ratios, axes


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_kmeans_cost_is_close_to_best_reference_run(spark, folder):
    matrix = load_valid_points(folder)[X].to_numpy()
    labels = np.array(
        [label for _, label in to_sorted_rows(clusters.kmeans_assign(spark, folder))]
    )
    assert list(dict.fromkeys(labels)) == list(range(6))
    sq_distances = squared_distances(
        matrix, np.array([matrix[labels == n].mean(axis=0) for n in range(6)])
    )
    assert np.mean(sq_distances.argmin(axis=1) == labels) >= 0.99
    best_cost = min(run.min(axis=1).sum() for run in reference_kmeans_runs(matrix, 6))
    assert sq_distances[np.arange(len(matrix)), labels].sum() <= 1.05 * best_cost


def test_centers_equal_cluster_means_and_invalid_points_are_reported(
    spark, odd_dir, tmp_path
):
    matrix = load_valid_points(odd_dir)[X].to_numpy()
    labeled_df = label_points(
        read_table(spark, odd_dir, "space_points"), str(tmp_path), 6
    )
    labels = np.array([label for _, label in to_sorted_rows(labeled_df)])
    expected = [
        (n, (labels == n).sum(), *matrix[labels == n].mean(axis=0)) for n in range(6)
    ]
    assert_allclose(to_sorted_rows(clusters.cluster_centers(spark, odd_dir)), expected)
    rejected_df = spark.read.parquet(f"{tmp_path}/left_out")
    assert to_sorted_rows(rejected_df, ["point_id"]) == [(2002,), (2003,), (2004,)]


def test_approx_percentiles_are_within_error_bounds(spark, folder):
    points_by_cluster = load_valid_points(folder).groupby("cluster_no")
    actual = to_sorted_rows(clusters.approx_cluster_boxes(spark, folder))
    assert len(actual) == 6 * points_by_cluster.ngroups
    for cluster_no, dim_no, n_points, *estimates in actual:
        values = points_by_cluster.get_group(cluster_no)[f"x{dim_no}"]
        assert n_points == len(values)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            assert np.mean(values < estimate) <= quantile + 0.005
            assert np.mean(values > estimate) <= 1 - quantile + 0.005


def test_fewer_distinct_points_than_clusters(spark):
    matrix = np.repeat([[0.1] * 6, [0.7] * 6, [0.1] * 5 + [0.3]], [700, 2, 1], axis=0)
    model, labeled_df = kmeans.fit_and_assign_clusters(
        make_points_df(spark, matrix), 6, id_col="point_id"
    )
    assert model.sizes == [700, 2, 1]
    assert to_sorted_rows(labeled_df.groupBy("cluster_no").count()) == [
        (0, 700),
        (1, 2),
        (2, 1),
    ]


def test_select_k_counts_and_silhouettes_are_consistent_with_centers(spark, folder):
    matrix = load_valid_points(folder)[X].to_numpy()
    models = (
        clusters.select_k(spark, folder).toPandas().sort_values(["k", "cluster_no"])
    )
    for _, model in models.groupby("k"):
        labels = squared_distances(matrix, model[C].to_numpy()).argmin(axis=1)
        assert list(dict.fromkeys(labels)) == list(model.cluster_no)
        assert list(np.bincount(labels)) == list(model.n_points)
        assert_allclose(model.silhouette, pairwise_silhouette(matrix, labels))
    assert list(models.k.unique()) == list(range(2, 11))
    assert set(models[models.is_best].silhouette) == {models.silhouette.max()}
    assert models.silhouette.max() >= best_reference_silhouette(matrix) - 0.02


def test_refined_centers_match_reference_lloyd_iterations(spark, folder):
    initial_centers = np.array(load_stored_centers(spark, folder))
    centers, sq_distances, n_iterations = run_lloyd(
        load_valid_points(folder)[X].to_numpy(), initial_centers
    )
    refined = (
        clusters.refine_centres(spark, folder).toPandas().sort_values("cluster_no")
    )
    labels = sq_distances.argmin(axis=1)
    assert_allclose(refined[C], centers)
    costs = np.bincount(labels, sq_distances.min(axis=1), len(initial_centers))
    assert_allclose(refined.cost, costs, atol=1e-9)
    assert list(refined.n_points) == list(
        np.bincount(labels, minlength=len(initial_centers))
    )
    assert set(refined.n_rounds) == {n_iterations}


def test_cluster_by_group_selects_best_k_per_group(spark, any_limits):
    rng = np.random.default_rng(5)
    clouds = {
        1: np.repeat(rng.uniform(0, 100, (4, 6)), 80, axis=0)
        + rng.normal(size=(320, 6)),
        2: np.repeat(rng.uniform(0, 100, (2, 6)), 6, axis=0) + rng.normal(size=(12, 6)),
        3: np.repeat(rng.uniform(0, 100, (10, 6)), 9, axis=0),
        4: rng.uniform(0, 100, (40, 6)),
        None: rng.uniform(0, 100, (20, 6)),
    }
    cloud_ids = [cloud_id for cloud_id, matrix in clouds.items() for _ in matrix]
    points_df = make_points_df(spark, np.vstack(list(clouds.values())), cloud_ids)
    actual = (
        kmeans.cluster_by_group(points_df, "cloud_id", "point_id")
        .orderBy("point_id")
        .toPandas()
    )
    assert set(actual.cloud_id) == {1, 2, 4}
    for cloud_id, rows in actual.groupby("cloud_id"):
        labels = rows.cluster_no.to_numpy()
        assert list(dict.fromkeys(labels)) == list(range(rows.best_k.iloc[0]))
        assert_allclose(rows.silhouette, pairwise_silhouette(clouds[cloud_id], labels))
        assert (
            rows.silhouette.iloc[0]
            >= best_reference_silhouette(clouds[cloud_id]) - 0.05
        )


def test_single_task_and_distributed_labels_match_for_uniform_points(
    spark, tmp_path, request
):
    matrix = np.random.default_rng(3).uniform(0, 100, (2000, 6))
    for part in range(5):
        append_table_file(
            tmp_path, "space_points", [(n, 1, *matrix[n]) for n in range(part, 2000, 5)]
        )
    single_task_result = clusters.cluster_each_cloud(spark, str(tmp_path)).toArrow()
    request.getfixturevalue("tight_limits")
    assert_results_equal(
        clusters.cluster_each_cloud(spark, str(tmp_path)), single_task_result
    )


def test_reports_non_convergence_at_iteration_limit(spark, caplog):
    points_df = make_points_df(spark, np.random.default_rng(3).standard_t(3, (2000, 6)))
    low_limits = kmeans.IterationLimits(on_points=0, on_summary=1)
    assert kmeans.fit_kmeans(
        points_df, [3], iterations=kmeans.IterationLimits(on_points=200)
    )[0].converged
    assert not caplog.text
    assert not kmeans.fit_kmeans(points_df, [3], iterations=low_limits)[0].converged
    assert "still improving" in caplog.text
    clustered_df = kmeans.cluster_by_group(
        points_df, "cloud_id", "point_id", [3], iterations=low_limits
    )
    assert not clustered_df.first().converged
    shape_rows = [
        shapes.classify_shapes(points_df, [[0.0] * 6], max_trims=n).first()
        for n in (1, 20)
    ]
    assert [shape.converged for shape in shape_rows] == [False, True]


def test_explained_variance_export_is_partitioned_by_cluster(spark, tmp_path):
    rng = np.random.default_rng(4)
    blobs = [rng.normal(mean, np.arange(1, 7), (40, 6)) for mean in (0, 500)]
    np.savetxt(tmp_path / "points.dat", np.vstack(blobs), delimiter=",")
    projected_df = export_projections(
        spark, f"{tmp_path}/points.dat", f"{tmp_path}/out", [2]
    )
    labels = dict(to_sorted_rows(projected_df, ["line_no", "cluster_no"]))
    for blob, line_no in zip(blobs, (1, 41)):
        partition_dir = (
            f"{tmp_path}/out/explained_variance/cluster_no={labels[line_no]}"
        )
        ratios = enumerate(reference_pca(blob)[0], 1)
        expected = [
            (n, pytest.approx(100 * ratio), f"PCA {n}: {ratio:.2%}")
            for n, ratio in ratios
        ]
        assert to_sorted_rows(spark.read.parquet(partition_dir)) == expected


def test_grouped_pca_loadings_match_reference(spark, folder):
    actual = clusters.grouped_pca(spark, folder).toPandas().sort_values("component_no")
    points_by_cloud = load_valid_points(folder).groupby("cloud_id")
    assert len(actual) == 6 * points_by_cloud.ngroups
    for cloud_id, members in points_by_cloud:
        rows, (ratios, axes) = actual[actual.cloud_id == cloud_id], reference_pca(
            members[X].to_numpy()
        )
        assert set(rows.n_points) == {len(members)}
        assert_allclose(
            rows.variance_ratio, np.where(ratios < 1e-6, 0, ratios), atol=1e-12
        )
        assert_allclose(rows[[f"l{n}" for n in range(1, 7)]], axes, atol=1e-8)


def test_variance_labels_match_reference_per_cloud(spark, odd_dir):
    assert to_sorted_rows(clusters.format_variance_label(spark, odd_dir)) == [
        (cloud_id, n, f"PCA {n}: {ratio:.2%}" if ratio >= 0 else None)
        for cloud_id, members in load_valid_points(odd_dir).groupby("cloud_id")
        for n, ratio in enumerate(reference_pca(members[X].to_numpy())[0], 1)
    ]


def test_grouped_pca_matches_mllib_with_large_offset(spark):
    matrix = np.random.default_rng(6).normal(size=(200, 6)) @ np.triu(np.ones((6, 6)))
    features_df = points.assemble_features(make_points_df(spark, matrix))
    model = PCA(k=6, inputCol="v").fit(
        features_df.select(array_to_vector("features").alias("v"))
    )
    actual = pca.grouped_pca(make_points_df(spark, matrix + 1e8), "cloud_id").first()
    assert_allclose(actual.ratios, model.explainedVariance.toArray(), atol=1e-7)
    assert_allclose(np.abs(actual.axes @ model.pc.toArray()), np.eye(6), atol=1e-5)


def test_pca_queries_on_stored_clusters_match_reference(spark, folder):
    projections, density_grid, outliers, variance_labels = (
        query(spark, folder).toPandas()
        for query in (
            clusters.pca_project,
            clusters.cluster_density_grid,
            clusters.cluster_outliers,
            clusters.cluster_variance_labels,
        )
    )
    for cluster_no, members in load_valid_points(folder).groupby("cluster_no"):
        matrix = members[X].to_numpy()
        ratios, axes = reference_pca(matrix)
        expected_projection = matrix @ axes[:3].T
        predicate = f"cluster_no == {cluster_no}"
        assert_allclose(
            projections.query(predicate).sort_values("point_id")[PC_COLUMNS],
            expected_projection,
            atol=1e-7,
        )

        bin_counts = (
            pd.DataFrame(np.floor(expected_projection)).value_counts().to_dict()
        )
        assert {
            tuple(row[1:4]): row[4] for row in density_grid.query(predicate).to_numpy()
        } == bin_counts

        expected_labels = [
            f"PCA {n}: {ratio:.2%}" for n, ratio in enumerate(ratios, 1) if ratio >= 0
        ]
        assert sorted(variance_labels.query(predicate).label_text) == expected_labels
        assert set(variance_labels.query(predicate).effective_dims) <= {
            1 + (ratios.cumsum() < 0.9).sum()
        }

        top_outliers = outliers.query(predicate).sort_values("outlier_rank")
        centered = matrix - matrix.mean(axis=0)
        residuals = np.linalg.norm(centered - centered @ axes[:3].T @ axes[:3], axis=1)
        top_indices = np.argsort(-residuals, kind="stable")[
            : 20 if ratios[3] > 1e-6 else 0
        ]
        assert list(top_outliers.point_id) == list(members.point_id.iloc[top_indices])
        assert_allclose(top_outliers.residual, residuals[top_indices])


def test_explained_variance_of_high_dimensional_vectors(spark, tmp_path):
    rng = np.random.default_rng(8)
    groups = {1: rng.normal(50, 1, (300, 64)), 2: rng.normal(size=(5, 64))}
    groups = {
        label: matrix.astype(np.float32).astype(float)
        for label, matrix in groups.items()
    }
    rows = [
        (0, list(vector), label)
        for label, matrix in groups.items()
        for vector in matrix
    ]
    rows += [(0, [0.1] * 64, 3)] * 9 + [(0, [1.0] * 64, None)]
    rows += [(0, None, 1), (0, [1.0] * 63, 1), (0, [1.0] * 63 + [NAN], 4)]
    for part in range(3):
        append_table_file(tmp_path, "embeddings", rows[part::3])
    actual = (
        clusters.wide_grouped_pca(spark, str(tmp_path))
        .toPandas()
        .sort_values("component_no")
    )
    assert (
        len(actual) == 3 * 64 and actual[actual.label == 3].variance_ratio.isna().all()
    )
    for label, matrix in groups.items():
        ratios = reference_pca(matrix)[0]
        group_rows = actual[actual.label == label]
        assert_allclose(
            group_rows.variance_ratio, np.where(ratios < 1e-6, 0, ratios), atol=1e-12
        )
        assert_allclose(group_rows.cumulative_ratio, ratios.cumsum())


def test_point_file_profile_and_projections_are_consistent_with_centers(
    spark, data_dir
):
    accepted = run_sql(
        data_dir, f"{ingest_sql.ACCEPTED_POINTS} ORDER BY batch_id, line_no"
    )
    matrix = np.array(accepted["features"].to_pylist())
    profile = (
        clusters.profile_clusters(spark, data_dir)
        .orderBy("cluster_no", "dim_no")
        .toPandas()
    )
    exported = clusters.export_cluster_projections(spark, data_dir)
    exported = exported.orderBy("batch_id", "line_no").toPandas()

    labels = squared_distances(matrix, profile.centre.to_numpy().reshape(-1, 6)).argmin(
        axis=1
    )
    assert list(exported.cluster_no) == list(labels) and set(profile.best_k) == {
        labels.max() + 1
    }
    assert_allclose(profile.silhouette, pairwise_silhouette(matrix, labels))
    assert profile.silhouette[0] >= best_reference_silhouette(matrix) - 0.02
    for cluster_no, rows in profile.groupby("cluster_no"):
        members = matrix[labels == cluster_no]
        ratios, axes = reference_pca(members)
        assert set(rows.n_points) == {len(members)}
        expected_stats = [
            members.min(axis=0),
            members.max(axis=0),
            np.ptp(members, axis=0),
            ratios,
        ]
        assert_allclose(
            rows[["min_value", "max_value", "extent", "variance_ratio"]].T,
            expected_stats,
        )
        assert_allclose(
            exported[labels == cluster_no][PC_COLUMNS], members @ axes[:3].T
        )


def test_classifies_shapes_without_precomputed_centers(spark, tmp_path):
    angles = np.linspace(0, 2 * np.pi, 200, endpoint=False)
    ring = [
        (5 * np.cos(angle), 3 * np.sin(angle), 0.0, 0.0, 0.0, 0.0) for angle in angles
    ]
    rod = [(90.0, 90.0, 90.0, angle, angle, 0.0) for angle in angles]
    rows = [(n, None, *point) for n, point in enumerate([*ring, *rod, [NAN] * 6])]
    append_table_file(tmp_path, "space_points", rows)
    shapes_df = clusters.name_cluster_shapes(spark, str(tmp_path))
    assert to_sorted_rows(shapes_df, ["shape", "n_points", "n_strays"]) == [
        ("ring", 200, 0),
        ("rod", 200, 0),
    ]


def test_classifies_and_measures_synthetic_shapes_with_outliers(spark):
    rng, n = np.random.default_rng(9), 1500

    def sample_unit_sphere(n_dims):
        directions = rng.normal(size=(n, n_dims))
        return directions / np.linalg.norm(directions, axis=1, keepdims=True)

    shape_specs = [
        ("rod", rng.uniform(-1, 1, (n, 1)), [16]),
        ("ring", sample_unit_sphere(2), [12, 8]),
        ("disc", sample_unit_sphere(2) * rng.random((n, 1)) ** (1 / 2), [12, 8]),
        ("sheet", rng.uniform(-1, 1, (n, 2)), [12, 7]),
        ("brick", rng.uniform(-1, 1, (n, 3)), [12, 8, 5]),
        ("brick", rng.uniform(-1, 1, (n, 3)), [9, 9, 9]),
        ("hollow shell", sample_unit_sphere(3), [12, 9, 6]),
        ("ball", sample_unit_sphere(3) * rng.random((n, 1)) ** (1 / 3), [10, 10, 10]),
        ("blob", rng.normal(size=(n, 6)) / 1.96, [10, 9, 8, 7, 6, 5]),
    ]
    centers = [[200.0 * i] * 6 for i in range(len(shape_specs) + 1)]
    rotations = [np.linalg.qr(rng.normal(size=(6, 6)))[0] for _ in shape_specs]
    point_sets = [np.array([centers[-1]] * 5)]
    for (_, unit_points, lengths), rotation, center in zip(
        shape_specs, rotations, centers
    ):
        shape_points = unit_points * lengths / 2 @ rotation[
            : len(lengths)
        ] + rng.normal(0, 0.1, (n, 6))
        point_sets += [center + shape_points, center + rng.uniform(-20, 20, (10, 6))]

    points_df = make_points_df(spark, np.vstack(point_sets))
    *shape_rows, point_row = sorted(
        shapes.classify_shapes(points_df, centers).collect()
    )
    assert (point_row.shape, point_row.n_dims, point_row.n_points) == ("point", 0, 5)
    for actual, (name, _, lengths) in zip(shape_rows, shape_specs, strict=True):
        assert (actual.shape, actual.n_dims, actual.n_points) == (
            name,
            len(lengths),
            n + 10,
        )
        assert actual.lengths == pytest.approx(lengths, rel=0.08)
        assert 8 <= actual.n_strays <= 12
    assert abs(rotations[0][0] @ shape_rows[0].orientation[0]) > 0.999
