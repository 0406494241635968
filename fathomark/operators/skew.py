"""Hot key detection and skew-aware joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from fathomark import session
from fathomark.sources.workspace import materialize, materialize_small_result

SAMPLES_PER_SLICE = 32
# Slice size grows to stay within this count, which bounds the size of slice metadata tables.
MAX_SLICES = 1_000_000
_MIN_SPLITS_PER_CORE = 4
_BYTES_PER_ROW = 100


def sample_if_skewed(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str] = ()
) -> DataFrame | None:
    """Sample `SAMPLES_PER_SLICE` rows per slice, or return None if every group fits in a slice.

    The sample contains `keys` and `cols` and is materialized, so `df` is scanned only once.
    It only guides partitioning; results never depend on it.
    """
    rows_per_slice = session.get_slice_row_limit(df.sparkSession)
    fraction = min(1.0, SAMPLES_PER_SLICE / rows_per_slice)
    sample = (
        df.select(*dict.fromkeys([*keys, *cols])).sample(fraction, seed=1).persist()
    )
    try:
        sizes = sample.select(xxhash64(*keys).alias("key")).rollup("key").count()
        total, largest = [size for _, size in sizes.orderBy(desc("count")).take(2)] or [
            0,
            0,
        ]
        rows_per_slice = max(rows_per_slice, total / fraction / MAX_SLICES)
        if largest / fraction <= rows_per_slice:
            return None
        downsample_fraction = min(1.0, SAMPLES_PER_SLICE / rows_per_slice / fraction)
        return materialize(sample.sample(downsample_fraction, seed=3))
    finally:
        sample.unpersist()


def find_oversized_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys whose exact row count exceeds the per-task limit, or None if none do."""
    limit = session.get_task_row_limit(df.sparkSession)
    if df.count() <= limit:
        return None
    sizes = df.groupBy(*keys).agg(count("*").alias("_n"))
    oversized = materialize(sizes.filter(col("_n") > limit).drop("_n"))
    return oversized if oversized.count() else None


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: str | None = None,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Equi-join `rows`, which may be skewed, to `lookup`. `how` is inner, left, semi or anti.

    The lookup is broadcast if it fits the broadcast limit. Otherwise it is shuffled, and hot keys
    are salted across several tasks. `condition` is an additional SQL join predicate.
    Unless `lookup_rows` gives an upper bound on its size, the lookup is counted, with large rows
    weighted by size, so materialize an expensive lookup first.
    """
    keys = list(keys)
    if lookup_rows is None:
        lookup_rows = _weighted_count(lookup)
    if lookup_rows <= session.get_broadcast_row_limit(rows.sparkSession):
        lookup = broadcast(lookup)
    else:
        if (sample := sample_if_skewed(rows, keys)) is not None:
            rows, lookup = _salt_hot_keys(rows, lookup, keys, sample)
            keys.append("_salt")
        # Force a sort-merge join: Spark's size estimate ignores explode fan-out and may broadcast.
        lookup = lookup.hint("merge")
    if condition is None:
        return rows.join(lookup, keys, how).drop("_salt")
    lookup_aliases = {key: f"_lookup_{key}" for key in keys}
    predicates = [f"`{key}` = `{alias}`" for key, alias in lookup_aliases.items()] + [
        f"({condition})"
    ]
    joined = rows.join(
        lookup.withColumnsRenamed(lookup_aliases), expr(" AND ".join(predicates)), how
    )
    return joined.drop("_salt", *lookup_aliases.values())


def _weighted_count(df: DataFrame) -> int:
    """Count rows, adding one per `_BYTES_PER_ROW` bytes of string, binary and array data."""
    size_exprs = []
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(F.sum(octet_length(name)))
        elif dtype.startswith("array"):
            size_exprs.append(F.sum(F.size(name)) * 8)
    n_rows, *n_bytes = df.agg(count("*"), *size_exprs).first()
    return n_rows + sum(filter(None, n_bytes)) // _BYTES_PER_ROW


def _salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, keys: list[str], sample: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the rows of each hot key and replicate its lookup rows for every salt value."""
    salt_counts = sample.groupBy(*keys).agg(
        ceil(count("*") / SAMPLES_PER_SLICE).alias("_salts")
    )
    hot_keys = broadcast(materialize_small_result(salt_counts.filter("_salts > 1")))
    n_salts = coalesce("_salts", lit(1))
    # Unlike a random number, this hash is deterministic across task retries.
    salt_hash = xxhash64(row_hash(rows), spark_partition_id())
    # Rows with a null join key never match, so they can go to any partition.
    has_null_key = expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
    salt = when(has_null_key, salt_hash).otherwise(pmod(salt_hash, n_salts))
    rows = rows.join(hot_keys, keys, "left").withColumn("_salt", salt)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    lookup = lookup.join(hot_keys, keys, "left").withColumn("_salt", all_salts)
    return rows.drop("_salts"), lookup.drop("_salts")


def row_hash(df: DataFrame) -> Column:
    """Hash all columns except those containing maps or variants, which Spark can't hash."""
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(
        lit(0), *(col(f"`{name.replace('`', '``')}`") for name in hashable_cols)
    )


def repartition_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition bounded-size groups across all shuffle partitions for compute-heavy work.

    Adaptive query execution coalesces partitions by byte size, which would leave too few tasks.
    """
    return df.repartition(session.get_shuffle_partitions(df.sparkSession), *keys)


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores for compute-heavy work.

    A few files or row groups would leave most cores idle. A scan with many splits is unchanged.
    """
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    is_small = scan.rdd.getNumPartitions() < _MIN_SPLITS_PER_CORE * n_cores
    return scan.repartition(n_cores) if is_small else scan
