"""Jobs for clustering point data and profiling the clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, posexplode, struct

from fathomark.functions.text import format_variance_label
from fathomark.jobs.ingest import load_points
from fathomark.operators import kmeans, pca
from fathomark.operators.kmeans import DEFAULT_K_VALUES, ClusteringModel
from fathomark.operators.points import (
    DIMENSIONS,
    assign_to_centers,
    filter_valid_points,
    unpack_features,
    filter_invalid_points,
)
from fathomark.sources.files import require_absent
from fathomark.sources.sinks import write_partitioned
from fathomark.sources.workspace import materialize_small_result


def label_points(
    points: DataFrame, output_dir: str, k: int, seed: int = 1
) -> DataFrame:
    """Fit `k` clusters to the valid points and label them. Write invalid points to `left_out`."""
    filter_invalid_points(points).write.parquet(f"{output_dir}/left_out")
    _, labelled = kmeans.fit_and_assign_clusters(
        filter_valid_points(points), k, id_col="point_id", seed=seed
    )
    return labelled.select("point_id", "cluster_no")


def _discover_clusters(
    spark: SparkSession, input_path: str, output_dir: str, ks: Sequence[int], seed: int
) -> tuple[ClusteringModel, DataFrame]:
    require_absent(spark, output_dir)
    points = unpack_features(load_points(spark, input_path, output_dir))
    best_model = kmeans.select_best_model(kmeans.fit_kmeans(points, ks, seed=seed))
    return best_model, assign_to_centers(points, best_model.centres)


def profile_clusters(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    ks: Sequence[int] = DEFAULT_K_VALUES,
    seed: int = 1,
) -> DataFrame:
    """Return each cluster's size, centroid, bounding box and explained variance.

    Selects k by silhouette score. The result has one row per cluster and `dim_no`, which indexes
    both the coordinates and the principal components. Writes `points` and `refused_files` to
    `output_dir`, which must not exist.
    """
    best_model, labelled = _discover_clusters(spark, input_path, output_dir, ks, seed)
    bounds = [
        struct(F.min(dim).alias("min_value"), F.max(dim).alias("max_value"))
        for dim in DIMENSIONS
    ]
    clusters = pca.grouped_pca(
        labelled, "cluster_no", also=[array(*bounds).alias("box")]
    )
    centroids = lit(best_model.centres).cast("array<array<double>>")
    profile = clusters.select("*", posexplode("box").alias("n", "bounds"))
    return profile.withColumn("centres", centroids).select(
        "cluster_no",
        expr("n + 1 AS dim_no"),
        lit(len(best_model.centres)).alias("best_k"),
        lit(best_model.silhouette).alias("silhouette"),
        "n_points",
        expr("centres[cluster_no][n] AS centre"),
        "bounds.*",
        expr("bounds.max_value - bounds.min_value AS extent"),
        expr("ratios[n] AS variance_ratio"),
    )


def export_projections(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    ks: Sequence[int] = DEFAULT_K_VALUES,
    seed: int = 1,
) -> DataFrame:
    """Cluster the points and project each cluster onto its top three principal components.

    Writes `points` and `refused_files` to `output_dir`, which must not exist, along with
    `projections` and `explained_variance`, both partitioned by cluster. Returns the projections.
    """
    _, labelled = _discover_clusters(spark, input_path, output_dir, ks, seed)
    components = materialize_small_result(pca.grouped_pca(labelled, "cluster_no"))
    explained_variance = pca.compute_explained_variance(
        components, "cluster_no"
    ).select(
        "cluster_no",
        "component_no",
        expr("100 * variance_ratio AS percentage"),
        format_variance_label("component_no", "variance_ratio").alias("label_text"),
    )
    write_partitioned(
        explained_variance, "cluster_no", f"{output_dir}/explained_variance"
    )
    projected = pca.pca_project(labelled, components, "cluster_no", keep_ties=True)
    projected = projected.select(
        "batch_id", "line_no", "cluster_no", "pc1", "pc2", "pc3"
    )
    return write_partitioned(projected, "cluster_no", f"{output_dir}/projections")
