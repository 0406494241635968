"""Per-group principal component analysis (PCA).

A single aggregation computes every group's covariance matrix, regardless of group size. Only those
small matrices are sent to Python, where they are decomposed in vectorized batches.

An *axes table* has one row per group: `n_points`, `mean`, and four arrays sorted by descending
eigenvalue: `variances`, `ratios` (explained variance ratios), `gaps` (the distance from each ratio
to the nearest other ratio) and `axes` (unit eigenvectors whose largest entry is positive). All four
are null for a group whose points are identical.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    desc,
    expr,
    floor,
    isnotnull,
    lit,
    sqrt,
    when,
    xxhash64,
)

from fathomark.functions.text import format_variance_label
from fathomark.functions.vectors import dot
from fathomark.operators import moments
from fathomark.operators.arrays import from_lists, to_lists
from fathomark.operators.points import DIMENSIONS
from fathomark.operators.relational import top_k_per_group
from fathomark.operators.skew import spread_join

# Ratios below this are treated as zero. An axis is undefined unless its eigengap exceeds it.
NEGLIGIBLE_RATIO = 1e-6

_SPECTRUM_SCHEMA = "variances array<double>, ratios array<double>, gaps array<double>, axes array<array<double>>"
# A task flushes its partial aggregates once it has buffered this many values.
_MAX_BUFFERED_VALUES = 4_000_000


def grouped_pca(
    df: DataFrame,
    group_col: str,
    cols: Sequence[str] = DIMENSIONS,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute the axes table for finite points stored in a small number of coordinate columns.

    `also` lists additional named aggregates to compute in the same pass.
    """

    def covariance_sql(a: str, b: str) -> str:
        return (
            f"var_pop(`{a}`)" if a == b else f"covar_pop(`{min(a, b)}`, `{max(a, b)}`)"
        )

    point_hash = xxhash64(*cols)
    grouped = df.filter(isnotnull(group_col)).groupBy(group_col)
    covariances_df = grouped.agg(
        count("*").alias("n_points"),
        expr(f"array({', '.join(f'avg(`{c}`)' for c in cols)}) AS mean"),
        expr(
            f"array({', '.join(covariance_sql(a, b) for a in cols for b in cols)}) AS covariance"
        ),
        # Compare hashes, since rounding can give identical points a tiny nonzero covariance.
        (F.min(point_hash) != F.max(point_hash)).alias("varies"),
        *also,
    )
    return _decompose_covariances(covariances_df, len(cols))


def wide_grouped_pca(
    df: DataFrame, group_col: str, features_col: str, n_features: int
) -> DataFrame:
    """Compute the axes table for arrays of `n_features` finite values.

    The covariance matrix has too many entries for one aggregate each, so tasks compute partial
    moments with matrix products. One matrix per group and task is shuffled.
    """

    def to_record_batch(buffer: dict, key_type: pa.DataType) -> pa.RecordBatch:
        flat_moments = np.reshape(list(buffer.values()), (len(buffer), -1))
        return pa.record_batch(
            {
                group_col: pa.array(list(buffer), key_type),
                "moments": to_lists(flat_moments),
            }
        )

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: dict = {}
        for batch in batches:
            batch = batch.sort_by(group_col)
            matrix = from_lists(batch[features_col], n_features).astype(float)
            keys, counts = batch[group_col].value_counts().flatten()
            for key, rows in zip(
                keys.to_pylist(), np.split(matrix, np.cumsum(counts)[:-1])
            ):
                batch_moments = moments.compute_moments(rows)
                buffer[key] = (
                    moments.merge(buffer[key], batch_moments)
                    if key in buffer
                    else batch_moments
                )
                if len(buffer) * batch_moments.size >= _MAX_BUFFERED_VALUES:
                    yield to_record_batch(buffer, keys.type)
                    buffer = {}
        if buffer:
            yield to_record_batch(buffer, keys.type)

    def merge_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair
            for batch in batches
            for pair in zip(batch[group_col], batch["moments"])
        )
        for key, group_pairs in groupby(pairs, itemgetter(0)):
            partials = (
                flat_moments.values.to_numpy().reshape(-1, n_features)
                for _, flat_moments in group_pairs
            )
            merged = reduce(moments.merge, partials)
            yield pa.record_batch(
                {
                    group_col: pa.array([key]),
                    "n_points": [moments.count(merged)],
                    "mean": [moments.mean(merged)],
                    "covariance": [moments.get_covariance(merged).ravel()],
                    "varies": [moments.has_variance(merged)],
                }
            )

    key_field = f"`{group_col}` {df.schema[group_col].dataType.simpleString()}"
    stats_fields = (
        "n_points bigint, mean array<double>, covariance array<double>, varies boolean"
    )
    covariances_df = (
        df.filter(isnotnull(group_col))
        .select(group_col, features_col)
        .mapInArrow(compute_partial_moments, f"{key_field}, moments array<double>")
        .repartition(group_col)
        .sortWithinPartitions(group_col)
        .mapInArrow(merge_partial_moments, f"{key_field}, {stats_fields}")
    )
    return _decompose_covariances(covariances_df, n_features)


def _decompose_covariances(covariances_df: DataFrame, n_features: int) -> DataFrame:
    @arrow_udf(_SPECTRUM_SCHEMA)
    def compute_spectrum(flat_covariances: pa.Array) -> pa.Array:
        spectrum = moments.eigendecompose(
            from_lists(flat_covariances, n_features * n_features).reshape(
                -1, n_features, n_features
            )
        )
        return pa.StructArray.from_arrays(
            [to_lists(field) for field in spectrum], spectrum._fields
        )

    valid_spectrum = expr("IF(varies AND _spectrum.variances[0] > 0, _spectrum, NULL)")
    decomposed_df = covariances_df.withColumn(
        "_spectrum", compute_spectrum("covariance")
    )
    passthrough_cols = covariances_df.drop("covariance", "varies").columns
    return decomposed_df.withColumn("_usable", valid_spectrum).select(
        *passthrough_cols, "_usable.*"
    )


def _explode_components(axes_df: DataFrame) -> DataFrame:
    """Return one row per `component_no`, with its `ratio` and `variance_ratio` (0 if negligible)."""
    return (
        axes_df.withColumn("component_no", expr("explode(sequence(1, size(mean)))"))
        .withColumn("ratio", expr("ratios[component_no - 1]"))
        .withColumn(
            "variance_ratio", expr(f"IF(ratio < {NEGLIGIBLE_RATIO}, 0D, ratio)")
        )
    )


def _with_cumulative_ratios(axes_df: DataFrame) -> DataFrame:
    cumulative_sql = "transform(ratios, (_, n) -> aggregate(slice(ratios, 1, n + 1), 0D, (a, b) -> a + b))"
    return axes_df.withColumn("running", expr(cumulative_sql))


def compute_loadings(
    axes_df: DataFrame, group_col: str, n_features: int = len(DIMENSIONS)
) -> DataFrame:
    """Return each component's `variance_ratio` and its loadings `l1`, `l2`, ... where defined."""
    direction_sql = (
        f"IF(gaps[component_no - 1] > {NEGLIGIBLE_RATIO}, axes[component_no - 1], NULL)"
    )
    loadings = [f"direction[{i}] AS l{i + 1}" for i in range(n_features)]
    components_df = _explode_components(axes_df).withColumn(
        "direction", expr(direction_sql)
    )
    return components_df.selectExpr(
        group_col, "component_no", "n_points", "variance_ratio", *loadings
    )


def compute_explained_variance(axes_df: DataFrame, group_col: str) -> DataFrame:
    """Return each component's `variance_ratio` and `cumulative_ratio`."""
    cumulative_sql = (
        "running[component_no - 1] / element_at(running, -1) AS cumulative_ratio"
    )
    components_df = _explode_components(_with_cumulative_ratios(axes_df))
    return components_df.selectExpr(
        group_col, "component_no", "n_points", "variance_ratio", cumulative_sql
    )


def format_variance_labels(
    axes_df: DataFrame, group_col: str, variance_threshold: float = 0.9
) -> DataFrame:
    """Return each component's `label_text` and its group's `effective_dims`.

    `effective_dims` is the number of components needed for the cumulative explained variance ratio
    to reach `variance_threshold`.
    """
    cumulative_df = _with_cumulative_ratios(axes_df.filter("ratios IS NOT NULL"))
    return _explode_components(cumulative_df).select(
        group_col,
        "component_no",
        format_variance_label("component_no", "ratio").alias("label_text"),
        expr(
            f"size(filter(running, share -> share < {variance_threshold}D)) + 1 AS effective_dims"
        ),
    )


def _with_axes(df: DataFrame, axes_df: DataFrame, group_col: str) -> DataFrame:
    """Join points to their group's row in a materialized axes table."""
    # An axes row is about ten times the size of a typical row.
    return spread_join(df, axes_df, [group_col], lookup_rows=10 * axes_df.count())


def pca_project(
    df: DataFrame,
    axes_df: DataFrame,
    group_col: str,
    cols: Sequence[str] = DIMENSIONS,
    k: int = 3,
    keep_ties: bool = False,
) -> DataFrame:
    """Add `pc1` to `pc{k}`: each point's uncentred projections onto its group's leading axes.

    The projection onto an undefined axis (tied eigenvalues) is null. With `keep_ties`, an arbitrary
    one of the equivalent directions is used instead.
    """
    projections = []
    for i in range(k):
        is_defined = lit(keep_ties) | expr(f"gaps[{i}] > {NEGLIGIBLE_RATIO}")
        projections.append(
            when(is_defined, dot(cols, f"axes[{i}]")).alias(f"pc{i + 1}")
        )
    return _with_axes(df, axes_df, group_col).select(*df.columns, *projections)


def compute_density_grid(
    df: DataFrame, axes_df: DataFrame, group_col: str, cols: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Count points per unit cube of each group's 3D PCA projection, where it is defined."""
    valid_axes_df = axes_df.filter(f"array_min(slice(gaps, 1, 3)) > {NEGLIGIBLE_RATIO}")
    bins = [floor(f"pc{i}").alias(f"bin{i}") for i in (1, 2, 3)]
    projected_df = pca_project(df, valid_axes_df, group_col, cols)
    return projected_df.groupBy(group_col, *bins).agg(count("*").alias("n_points"))


def find_residual_outliers(
    df: DataFrame,
    axes_df: DataFrame,
    group_col: str,
    id_col: str,
    cols: Sequence[str] = DIMENSIONS,
    n_outliers: int = 20,
) -> DataFrame:
    """Return each group's points with the largest `residual` (distance from its 3D PCA subspace).

    Groups that lie entirely in the subspace, or whose subspace is undefined, are excluded.
    """
    valid_axes_df = axes_df.filter(
        f"least(ratios[3], ratios[2] - ratios[3]) > {NEGLIGIBLE_RATIO}"
    )
    trailing_scores = [
        dot(cols, f"axes[{i}]", origin="mean") for i in range(3, len(cols))
    ]
    residual = sqrt(sum(score * score for score in trailing_scores)).alias("residual")
    residuals_df = _with_axes(df, valid_axes_df, group_col).select(
        group_col, id_col, residual
    )
    order_by = [desc("residual"), id_col]
    outliers_df = top_k_per_group(
        residuals_df, [group_col], order_by, n_outliers, "outlier_rank"
    )
    return outliers_df.select(group_col, "outlier_rank", id_col, "residual")
