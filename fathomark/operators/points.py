"""Assign points to given cluster centres and compute per-cluster statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    when,
)

from fathomark.functions.numbers import all_finite, sql_double
from fathomark.functions.vectors import squared_distances
from fathomark.operators.relational import with_columns_no_pushdown

DIMENSIONS = ("x1", "x2", "x3", "x4", "x5", "x6")

# Every point is compared with every cluster, so cluster statistics are collected to the driver.
_MAX_SCORED_CLUSTERS = 1000


def filter_valid_points(df: DataFrame, cols: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Return the points whose coordinates are all finite."""
    return df.filter(all_finite(cols))


def filter_invalid_points(df: DataFrame, cols: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Return the points that `filter_valid_points` excludes."""
    return df.filter(~all_finite(cols).eqNullSafe(True))


def assemble_features(
    df: DataFrame, cols: Sequence[str] = DIMENSIONS, output_col: str = "features"
) -> DataFrame:
    """Pack numeric columns into one array of doubles, in the order given."""
    return df.withColumn(output_col, array(*cols).cast("array<double>"))


def unpack_features(
    df: DataFrame, cols: Sequence[str] = DIMENSIONS, features_col: str = "features"
) -> DataFrame:
    """Replace an array column with one column per element."""
    element_cols = {name: expr(f"{features_col}[{i}]") for i, name in enumerate(cols)}
    return df.withColumns(element_cols).drop(features_col)


def with_nearest_cluster(df: DataFrame, sq_distances: Column) -> DataFrame:
    """Add the nearest cluster's `cluster_no` and `distance`, given an array of squared distances."""
    output_cols = {
        "cluster_no": expr("int(array_position(_squares, array_min(_squares)) - 1)"),
        "distance": expr("sqrt(array_min(_squares))"),
    }
    return with_columns_no_pushdown(
        df.withColumn("_squares", sq_distances), output_cols
    ).drop("_squares")


def assign_to_centers(
    df: DataFrame, centres: Sequence[Sequence[float]], cols: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Add the `cluster_no` and `distance` of each point's nearest centre. Supports streaming.

    Ties go to the first centre. Both columns are null if any coordinate is null or non-finite.
    """
    return with_nearest_cluster(
        df, when(all_finite(cols), squared_distances(cols, centres))
    )


def _aggregate_by_dimension(
    df: DataFrame, group_col: str, cols: Sequence[str], agg_templates: Mapping[str, str]
) -> DataFrame:
    """Aggregate all `cols` in a single pass, then unpivot to one row per group and `dim_no`."""

    def build_struct_sql(dim_no: int, col: str) -> str:
        fields_sql = ", ".join(
            f"{template.format(col)} AS {name}"
            for name, template in agg_templates.items()
        )
        return f"struct({dim_no} AS dim_no, {fields_sql})"

    structs_sql = ", ".join(
        build_struct_sql(*indexed_col) for indexed_col in enumerate(cols, 1)
    )
    grouped = df.filter(isnotnull(group_col)).groupBy(group_col)
    grouped = grouped.agg(
        expr("count(*) AS n_points"), expr(f"array({structs_sql}) AS _dimensions")
    )
    return grouped.select(group_col, "n_points", inline("_dimensions"))


def compute_cluster_extents(
    df: DataFrame, group_col: str, cols: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return each group's size and its mean, min, max and extent per `dim_no`. Supports streaming."""
    agg_templates = {
        "mean_value": "avg(`{}`)",
        "min_value": "min(`{}`)",
        "max_value": "max(`{}`)",
    }
    return _aggregate_by_dimension(df, group_col, cols, agg_templates).selectExpr(
        group_col,
        "dim_no",
        "n_points",
        *agg_templates,
        "max_value - min_value AS extent",
    )


def estimate_cluster_percentiles(
    df: DataFrame,
    group_col: str,
    cols: Sequence[str] = DIMENSIONS,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate each group's p5, p50 and p95 per `dim_no`, with relative rank error 1 / `accuracy`."""
    agg_templates = {
        "p": f"percentile_approx(`{{}}`, array(0.05, 0.5, 0.95), {accuracy})"
    }
    return _aggregate_by_dimension(df, group_col, cols, agg_templates).selectExpr(
        group_col, "dim_no", "n_points", "p[0] AS p05", "p[1] AS p50", "p[2] AS p95"
    )


def silhouette(
    df: DataFrame, label_col: str, cols: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute the mean silhouette score per cluster and overall, using squared Euclidean distance.

    Singleton clusters score 0, and scores are null if there is only one cluster. No pairwise
    distances are needed: a point's mean squared distance to a cluster equals its squared distance
    to the centroid plus the cluster's variance.
    """
    df = df.filter(isnotnull(label_col))
    cluster_stats = df.groupBy(label_col).agg(
        count("*").alias("size"),
        expr(f"array({', '.join(f'avg(`{c}`)' for c in cols)}) AS mean"),
        expr(f"{' + '.join(f'var_pop(`{c}`)' for c in cols)} AS variance"),
    )
    cluster_stats = cluster_stats.take(_MAX_SCORED_CLUSTERS + 1)
    if len(cluster_stats) > _MAX_SCORED_CLUSTERS:
        raise ValueError(f"can't score more than {_MAX_SCORED_CLUSTERS} clusters")

    sq_distances = squared_distances(cols, [cluster.mean for cluster in cluster_stats])
    intra_distances = [lit(None).cast("double")]
    inter_distances = []
    for i, cluster in enumerate(cluster_stats):
        mean_sq_distance = expr(f"_squares[{i}] + {sql_double(cluster.variance)}")
        is_member = F.col(label_col) == cluster[label_col]
        inter_distances.append(when(~is_member, mean_sq_distance))
        if cluster.size > 1:
            intra_distances.append(
                when(is_member, mean_sq_distance * (cluster.size / (cluster.size - 1)))
            )
    min_inter_distance = array_min(array(*inter_distances).cast("array<double>"))
    distances_df = df.withColumn("_squares", sq_distances)
    distances_df = distances_df.select(
        label_col, coalesce(*intra_distances).alias("a"), min_inter_distance.alias("b")
    )
    score_sql = (
        "CASE WHEN a != b THEN (b - a) / greatest(a, b) WHEN b IS NOT NULL THEN 0D END"
    )
    cluster_scores_df = distances_df.groupBy(label_col).agg(
        count("*").alias("n_points"), expr(f"avg({score_sql}) AS cluster_silhouette")
    )
    summary_df = cluster_scores_df.selectExpr(
        "collect_list(struct(*)) AS clusters",
        "sum(n_points * cluster_silhouette) / sum(n_points) AS overall_silhouette",
    )
    return summary_df.select(inline("clusters"), "overall_silhouette")
