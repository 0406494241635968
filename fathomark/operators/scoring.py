"""Samples (row_id, features, targets): choosing, splitting and scoring them."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    posexplode,
    size,
    struct,
    when,
)

from fathomark.functions.numbers import is_finite_vector
from fathomark.functions.vectors import absolute_differences, mean_absolute_difference
from fathomark.operators.arrays import from_lists, to_lists
from fathomark.operators.medians import find_nth_smallest
from fathomark.operators.network import Network
from fathomark.operators.ordering import rank_rows
from fathomark.sources.workspace import literal_table

HOLDOUT_FRACTION = 0.2
MAX_LAYOUTS = 1000


def is_complete(n_features: int, n_targets: int) -> Column:
    """Check that a sample has exactly `n_features` features and `n_targets` targets, all finite."""
    return is_finite_vector("features", n_features) & is_finite_vector(
        "targets", n_targets
    )


def collect_layouts(samples: DataFrame) -> list[tuple[int, int]]:
    """Collect (n_features, n_targets) pairs, most frequent first. Raise if over `MAX_LAYOUTS`."""
    counts = samples.groupBy(
        size("features").alias("x"), size("targets").alias("y")
    ).count()
    layouts = (
        counts.filter("x > 0 AND y > 0")
        .orderBy(desc("count"), "x", "y")
        .take(MAX_LAYOUTS + 1)
    )
    if len(layouts) > MAX_LAYOUTS:
        raise ValueError(
            f"the samples have more than {MAX_LAYOUTS} different pairs of widths"
        )
    return [(layout.x, layout.y) for layout in layouts]


def _train_size(n_rows: int, holdout_fraction: float) -> int:
    return math.floor(n_rows * (1 - Fraction(str(holdout_fraction))))


def _split_label(is_training: Column) -> Column:
    return when(is_training, "train").otherwise("validation")


def split_tail_holdout(
    df: DataFrame, order_by: str = "row_id", fraction: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Add a 0-based `seq_no` by `order_by`, and `split`: 'train', or 'validation' for the tail."""
    is_training = col("seq_no") < _train_size(df.count(), fraction)
    return rank_rows(df, [order_by], "seq_no", start=0).withColumn(
        "split", _split_label(is_training)
    )


def with_split(
    df: DataFrame, order_by: str = "row_id", fraction: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Add `split` as in `split_tail_holdout`, without shuffling rows. `order_by` must be unique."""
    n_rows = df.count()
    if not (n_training := _train_size(n_rows, fraction)):
        return df.withColumn("split", _split_label(lit(False)))
    cutoff = find_nth_smallest(df, order_by, n_training, n_rows)
    return df.withColumn("split", _split_label(col(order_by) <= cutoff))


def predictions(network: Network, features_col: str = "features") -> Column:
    """Return predictions as an array; null unless features are finite and match the input size."""
    n_features = network.sizes[0]

    @arrow_udf("array<double>")
    def predict(batch: pa.Array) -> pa.Array:
        return to_lists(network.predict(from_lists(batch, n_features)))

    is_valid = is_finite_vector(features_col, n_features)
    # The UDF is evaluated on every row, so replace invalid features with a zero vector.
    inputs = when(is_valid, col(features_col)).otherwise(
        array_repeat(lit(0.0), n_features)
    )
    return when(is_valid, predict(inputs))


def predict_mlp(
    df: DataFrame, network: Network, features_col: str = "features"
) -> DataFrame:
    """Add the network's predictions as `p1`, `p2`, etc. Also supports streaming DataFrames."""
    outputs = [expr(f"_outputs[{n}] AS p{n + 1}") for n in range(network.sizes[-1])]
    return df.withColumn("_outputs", predictions(network, features_col)).select(
        *df.columns, *outputs
    )


def mean_absolute_error(
    df: DataFrame, actual: str, predicted: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_samples` and the `mae` over all rows and elements of two array columns."""
    mae = avg(mean_absolute_difference(actual, predicted))
    return df.groupBy(*group_by).agg(count("*").alias("n_samples"), mae.alias("mae"))


def compare_networks(samples: DataFrame, networks: Mapping[str, Network]) -> DataFrame:
    """Compute each network's MAE on complete samples, per `split` and for 'all', in one pass."""
    outputs = [
        struct(lit(name).alias("model_name"), predictions(network).alias("outputs"))
        for name, network in networks.items()
    ]
    scored = samples.select("split", "targets", inline(array(*outputs)))
    errors = mean_absolute_error(scored, "targets", "outputs", ["model_name", "split"])
    default_rows = [
        (name, split, 0, None) for name in networks for split in ("train", "validation")
    ]
    errors = errors.union(
        literal_table(samples.sparkSession, default_rows, errors.schema.toDDL())
    )
    return (
        errors.withColumn("split", explode(array("split", lit("all"))))
        .groupBy("model_name", "split")
        .agg(
            F.sum("n_samples").alias("n_samples"),
            expr("try_divide(sum(n_samples * mae), sum(n_samples)) AS mae"),
        )
    )


def estimate_error_quantiles(
    samples: DataFrame, network: Network, accuracy: int = 10_000
) -> DataFrame:
    """Estimate absolute error percentiles per `target_no`, to within 1 / `accuracy` in rank."""
    errors = samples.withColumn("outputs", predictions(network)).select(
        posexplode(absolute_differences("outputs", "targets")).alias("place", "error")
    )
    quantiles = errors.groupBy("place").agg(
        count("*").alias("n_samples"),
        percentile_approx("error", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return quantiles.selectExpr(
        "place + 1 AS target_no",
        "n_samples",
        "p[0] AS p50",
        "p[1] AS p90",
        "p[2] AS p99",
    )
