"""Vector arithmetic over named columns, unrolled to stay within whole-stage codegen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, expr, lit, size, try_divide, zip_with

from fathomark.functions.numbers import sql_double


def squared_distances(
    cols: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return an array of squared Euclidean distances to a small, fixed set of centroids."""

    def build_distance_sql(centroid: Sequence[float]) -> str:
        pairs = zip(cols, centroid, strict=True)
        return " + ".join(
            f"pow(`{name}` - {sql_double(coord)}, 2D)" for name, coord in pairs
        )

    return expr(
        f"CAST(array({', '.join(map(build_distance_sql, centroids))}) AS array<double>)"
    )


def dot(cols: Sequence[str], vector: str, origin: str | None = None) -> Column:
    """Return the dot product of `cols` and `vector`, subtracting `origin` from `cols` if given.

    `vector` and `origin` are SQL array expressions, such as `axes[0]`.
    """
    terms = [
        f"(`{c}` - {origin}[{i}])" if origin else f"`{c}`" for i, c in enumerate(cols)
    ]
    return expr(" + ".join(f"{term} * {vector}[{i}]" for i, term in enumerate(terms)))


def absolute_differences(left: str, right: str) -> Column:
    """Return the element-wise absolute differences of two array columns."""
    return zip_with(left, right, lambda a, b: F.abs(a - b))


def mean_absolute_difference(left: str, right: str) -> Column:
    """Return the mean element-wise absolute difference of two array columns."""
    total = aggregate(
        absolute_differences(left, right), lit(0.0), lambda acc, x: acc + x
    )
    return try_divide(total, size(left))
