"""Test the operators that split skewed groups against plain Python reference results."""

import random
import re
import statistics
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from fathomark.operators import ordering
from fathomark.operators.arrays import group_starts, map_groups_batched
from fathomark.operators.blocks import CachedBlocks
from fathomark.operators.components import connected_components
from fathomark.operators.medians import compute_group_medians, find_nth_smallest
from fathomark.operators.relational import join_one_to_one, rename_columns
from fathomark.operators.skew import sample_if_skewed, spread_join
from fathomark.sources.workspace import literal_table
from tests.support import assert_results_equal, get_executed_plan, to_sorted_rows


def make_skewed_rows(n_duplicates: int = 0) -> list[tuple]:
    rng = random.Random(1)
    rows = [(0, float(rng.randrange(400))) for _ in range(600)] + [
        (0, 77.0)
    ] * n_duplicates
    return rows + [(rng.randrange(1, 60), float(rng.randrange(9))) for _ in range(300)]


def make_key_value_df(spark, rows):
    return literal_table(spark, rows, "key bigint, value double")


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for key, value in sorted(rows):
        groups[key].append(value)
    return groups


@pytest.mark.parametrize("copies", [0, 500])
def test_row_numbers_and_running_aggregates_span_slices(spark, any_limits, copies):
    rows = make_skewed_rows(copies)
    actual_df = ordering.with_running_aggregates(
        make_key_value_df(spark, rows),
        ["key"],
        ["value"],
        number="nth",
        total_before={"total": "value"},
        highest_before={"previous": "value"},
    )
    expected = [
        (key, n + 1, value, sum(values[:n]), values[n - 1] if n else None)
        for key, values in group_by_key(rows).items()
        for n, value in enumerate(values)
    ]
    assert (
        to_sorted_rows(actual_df, ["key", "nth", "value", "total", "previous"])
        == expected
    )


@pytest.mark.parametrize("copies", [0, 500])
def test_slice_size_is_bounded(spark, tight_limits, copies):
    df = make_key_value_df(spark, make_skewed_rows(copies))
    sample = sample_if_skewed(df, ["key"], ["value"])
    sliced_df = ordering.slice_skewed_groups(df, ["key"], ["value"], sample)
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0] <= 100
    )


def test_skew_detection_and_slice_boundaries_use_single_scan(spark, tight_limits):
    df = make_key_value_df(spark, make_skewed_rows())
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    sample = sample_if_skewed(df.mapInArrow(count_rows, df.schema), ["key"], ["value"])
    assert ordering.SliceBoundaries.of(sample, ["key"], ["value"]).most_per_group > 1
    assert rows_read.value == len(make_skewed_rows())


@pytest.mark.parametrize("lower", [False, True])
@pytest.mark.parametrize("copies", [0, 501])
def test_compute_group_medians(spark, any_limits, lower, copies):
    rows = make_skewed_rows(copies)
    median = statistics.median_low if lower else statistics.median
    df = make_key_value_df(spark, rows).withColumn("opposite", -col("value"))
    assert to_sorted_rows(
        compute_group_medians(df, ["key"], ["value", "opposite"], "n", lower)
    ) == [
        (key, len(values), median(values), median(-value for value in values))
        for key, values in group_by_key(rows).items()
    ]


def test_ranks_are_consecutive_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    ranked_df = ordering.rank_rows(spark.range(1000), [desc("id")], "rank", start=0)
    assert to_sorted_rows(ranked_df) == [(n, 999 - n) for n in range(1000)]


@pytest.mark.parametrize(("offset", "n"), [(0, 1), (0, 2400), (0, 3000), (2**62, 1234)])
def test_find_nth_smallest(spark, tight_limits, offset, n):
    ids_df = spark.range(3000).select((col("id") * 3 + offset).alias("id"))
    assert find_nth_smallest(ids_df, "id", n, 3000) == offset + 3 * (n - 1)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, tight_limits, how):
    skewed_df = make_key_value_df(spark, [*make_skewed_rows(), *[(None, 1.0)] * 100])
    lookup_df = literal_table(
        spark, [(n % 30, n) for n in range(40)], "key bigint, label int"
    )
    joined_df = spread_join(skewed_df, lookup_df, ["key"], how)
    assert re.search("SortMergeJoin.*_salt", get_executed_plan(joined_df))
    assert_results_equal(joined_df, skewed_df.join(lookup_df, "key", how))


def test_lookup_with_large_rows_is_not_broadcast(spark, tight_limits):
    for length, is_broadcast in ((10, True), (1000, False)):
        lookup_df = spark.range(2).withColumn("note", lit("x" * length))
        joined_df = spread_join(spark.range(9), lookup_df, ["id"])
        assert ("Broadcast" in get_executed_plan(joined_df)) == is_broadcast


def test_connected_components_of_chain_star_and_isolated_node(spark, any_limits):
    chain = random.Random(2).sample(range(400), 400)
    edges = [(a, b, None) for a, b in zip(chain, chain[1:])]
    edges += [(400, n, 1 if n < 450 else None) for n in range(401, 520)]
    components_df = connected_components(
        spark.range(521).toDF("node"),
        literal_table(spark, edges, "a long, b long, block long"),
    )
    labels = dict(to_sorted_rows(components_df, ["node", "label"]))
    assert Counter(labels.values()) == {
        labels[0]: 400,
        labels[400]: 120,
        labels[520]: 1,
    }


def test_groups_spanning_arrow_batches_are_not_split(spark, set_conf):
    def summarize_groups(batch: pa.Table, group_ids: np.ndarray) -> pa.Table:
        first_rows = batch.take(group_starts(group_ids))
        return first_rows.append_column("size", [np.bincount(group_ids)])

    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rows = make_skewed_rows()
    schema = "key bigint, value double, size bigint"
    actual_df = map_groups_batched(
        make_key_value_df(spark, rows), ["key"], ["value"], summarize_groups, schema
    )
    assert to_sorted_rows(actual_df) == [
        (key, values[0], len(values)) for key, values in group_by_key(rows).items()
    ]


def test_fold_across_partitions_is_unchanged_after_clearing_cache(spark):
    def key_by_parity(batches):
        return ((n % 2, n) for batch in batches for n in batch["id"].to_pylist())

    with CachedBlocks(spark.range(100, numPartitions=40), key_by_parity) as blocks:
        for _ in range(2):
            assert blocks.fold(lambda _, n: n, lambda a, b: a + b) == {0: 2450, 1: 2500}
            spark.catalog.clearCache()


def test_join_one_to_one_enforces_cardinality(spark):
    left_df = literal_table(spark, [(1, "a"), (2, None)], "row_id int, x string")
    right_df = literal_table(spark, [(2, 2.0), (1, 1.0)], "row_id int, y double")
    assert to_sorted_rows(join_one_to_one(left_df, right_df)) == [
        (1, "a", 1.0),
        (2, None, 2.0),
    ]
    for invalid_df in (right_df.union(right_df), right_df.filter("row_id = 1")):
        with pytest.raises(Exception, match="don't pair one to one"):
            join_one_to_one(left_df, invalid_df).collect()


def test_rename_columns_requires_one_name_per_column(spark):
    assert rename_columns(spark.range(1), ["n"]).columns == ["n"]
    with pytest.raises(ValueError, match="2 names for 1 columns"):
        rename_columns(spark.range(1), ["a", "b"])
