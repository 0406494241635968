"""Point cloud queries for clustering and for profiling cluster size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fathomark.functions import text
from fathomark.functions.numbers import is_finite_vector
from fathomark.jobs import clusters as jobs
from fathomark.operators import kmeans, pca, points, shapes
from fathomark.operators.points import DIMENSIONS
from fathomark.plans.inputs import restore_files, load_stored_centers
from fathomark.sources import sinks
from fathomark.sources.tables import read_table
from fathomark.sources.workspace import materialize_small_result, make_scratch_path

_N_CLUSTERS = 6
_EMBEDDING_WIDTH = 64


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return points.filter_valid_points(read_table(spark, data_dir, "space_points"))


def _load_labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return points.assign_to_centers(
        _points(spark, data_dir), load_stored_centers(spark, data_dir)
    )


def _load_labeled_points_and_axes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    labeled = _load_labeled_points(spark, data_dir)
    # The PCA result has at most one row per stored center.
    return labeled, materialize_small_result(pca.grouped_pca(labeled, "cluster_no"))


def profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, size, location and explained variance of clusters in the point files."""
    input_dir = restore_files(spark, data_dir, "points")
    return jobs.profile_clusters(spark, input_dir, make_scratch_path(spark, "profile"))


def export_cluster_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each point in the point files, projected onto its cluster's principal components."""
    input_dir = restore_files(spark, data_dir, "points")
    return jobs.export_projections(
        spark, input_dir, make_scratch_path(spark, "projections")
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a feature vector for each valid point."""
    return points.assemble_features(_points(spark, data_dir)).select(
        "point_id", "features"
    )


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means with k=6 and assign each valid point to a cluster."""
    all_points = read_table(spark, data_dir, "space_points")
    return jobs.label_points(
        all_points, make_scratch_path(spark, "labels"), _N_CLUSTERS
    )


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means with k=6 and return the cluster centers and sizes."""
    models = kmeans.fit_kmeans(
        _points(spark, data_dir), [_N_CLUSTERS], id_col="point_id"
    )
    return kmeans.build_centers_df(spark, models, len(DIMENSIONS)).drop(
        "k", "silhouette", "is_best"
    )


def select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centers and silhouette score for each k from 2 to 10, flagging the best model."""
    models = kmeans.fit_kmeans(_points(spark, data_dir), id_col="point_id")
    return kmeans.build_centers_df(spark, models, len(DIMENSIONS))


def assign_to_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's nearest stored center and the distance to it."""
    all_points = read_table(spark, data_dir, "space_points")
    labeled = points.assign_to_centers(all_points, load_stored_centers(spark, data_dir))
    return labeled.select("point_id", "cluster_no", "distance")


def refine_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the stored centers with k-means iterations over all valid points."""
    return kmeans.refine_centers(
        _points(spark, data_dir), load_stored_centers(spark, data_dir)
    )


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-cluster and overall silhouette scores for the stored centers."""
    return points.silhouette(_load_labeled_points(spark, data_dir), "cluster_no")


def cluster_each_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign points to clusters within each point cloud, selecting k per cloud."""
    labeled = kmeans.cluster_by_group(_points(spark, data_dir), "cloud_id", "point_id")
    return labeled.drop("converged")


def cluster_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the center and bounding box of each point cloud."""
    return points.compute_cluster_extents(_points(spark, data_dir), "cloud_id")


def approx_cluster_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an outlier-robust percentile bounding box for each stored center's points."""
    return points.estimate_cluster_percentiles(
        _load_labeled_points(spark, data_dir), "cluster_no"
    )


def grouped_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal component loadings of each point cloud."""
    return pca.compute_loadings(
        pca.grouped_pca(_points(spark, data_dir), "cloud_id"), "cloud_id"
    )


def format_variance_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format an explained-variance label for each principal component of each point cloud."""
    label_text = text.format_variance_label("component_no", "variance_ratio").alias(
        "label_text"
    )
    return grouped_pca(spark, data_dir).select("cloud_id", "component_no", label_text)


def wide_grouped_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the explained variance of the 64-dimensional embeddings for each label."""
    embeddings = read_table(spark, data_dir, "embeddings")
    valid_embeddings = embeddings.filter(
        is_finite_vector("embedding", _EMBEDDING_WIDTH)
    )
    axes = pca.wide_grouped_pca(
        valid_embeddings, "label", "embedding", _EMBEDDING_WIDTH
    )
    return pca.compute_explained_variance(axes, "label").withColumnRenamed(
        "n_points", "n_vectors"
    )


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each point's top three within-cluster PCA scores, partitioned by cluster."""
    projected = pca.pca_project(
        *_load_labeled_points_and_axes(spark, data_dir), "cluster_no"
    )
    projected = projected.select("point_id", "cluster_no", "pc1", "pc2", "pc3")
    return sinks.write_partitioned(
        projected, "cluster_no", make_scratch_path(spark, "projections")
    )


def write_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unprojected points, partitioned by nearest stored center."""
    members = _load_labeled_points(spark, data_dir).select(
        "point_id", "cluster_no", *DIMENSIONS
    )
    return sinks.write_partitioned(
        members, "cluster_no", make_scratch_path(spark, "clusters")
    )


def cluster_variance_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's explained-variance labels and effective dimensionality."""
    axes = pca.grouped_pca(_load_labeled_points(spark, data_dir), "cluster_no")
    return pca.format_variance_labels(axes, "cluster_no")


def cluster_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each cluster's 3D projection into a grid of counts small enough to plot."""
    return pca.compute_density_grid(
        *_load_labeled_points_and_axes(spark, data_dir), "cluster_no"
    )


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 points per cluster with the largest residuals from its 3D projection."""
    return pca.find_residual_outliers(
        *_load_labeled_points_and_axes(spark, data_dir), "cluster_no", "point_id"
    )


def name_cluster_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fitted cluster's shape and report its size and orientation."""
    valid_points = _points(spark, data_dir)
    best_model = kmeans.select_best_model(
        kmeans.fit_kmeans(valid_points, id_col="point_id")
    )
    return shapes.classify_shapes(valid_points, best_model.centres)
