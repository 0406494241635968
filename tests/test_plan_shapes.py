"""Tests for the physical plan properties that determine how queries scale."""

import re
from itertools import takewhile
from unittest import mock

import pytest

from fathomark.jobs.signals import CANDIDATES, count_near_candidates
from fathomark.operators import neighbours, refinement
from fathomark.plans import clusters, delivery, grids, signals
from fathomark.sources.tables import read_table
from fathomark.sources.workspace import materialize
from tests.support import get_executed_plan, to_sorted_rows, table


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_executed_plan(df)))


def broadcasts_neighbour_copies(df) -> bool:
    """Return whether the exploded neighbor cells are broadcast before they are joined."""
    downstream_plan, _ = re.split(
        r"Generate explode.*\[_step#\d+\]", get_executed_plan(df)
    )
    return (
        re.findall("BroadcastExchange|Join", downstream_plan)[-1] == "BroadcastExchange"
    )


@pytest.mark.parametrize(
    "query",
    [
        delivery.site_catchment_demand,
        delivery.assign_customers_to_sites,
        delivery.demand_by_zip,
        signals.find_repeating_source,
        signals.refine_candidates,
        signals.box_totals,
        signals.sigma_box_counts,
        grids.find_grid_spikes,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_nested_loop_joins_single_partitions_or_python_udfs(
    spark, odd_dir, query
):
    plan = get_executed_plan(query(spark, odd_dir))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Arrow", plan)


@pytest.mark.parametrize(
    ("query", "most"),
    [
        (clusters.assign_to_centres, 0),
        (signals.cell_periods, 1),
        (clusters.grouped_pca, 1),
    ],
)
def test_shuffle_count_is_within_limit(spark, odd_dir, query, most):
    assert count_shuffles(query(spark, odd_dir)) <= most


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (signals.box_filter, "GreaterThanOrEqual(frequency,4446.99"),
        (signals.select_group, "GreaterThanOrEqual(frequency,4447.5"),
        (delivery.within_radius, "GreaterThanOrEqual(lat,41.46"),
    ],
)
def test_range_filters_are_pushed_down(spark, odd_dir, capsys, query, pushed):
    query(spark, odd_dir).explain("formatted")
    assert pushed in capsys.readouterr().out


def test_count_near_candidates_pushes_down_box_filters(spark, odd_dir, capsys):
    count_near_candidates(read_table(spark, odd_dir, "detections"), CANDIDATES).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert re.search(r"PushedFilters.*GreaterThanOrEqual\(frequency,3029.99", plan)


@pytest.mark.parametrize(
    "query", [delivery.rank_delivery_sites, delivery.monthly_top_sites]
)
def test_orders_are_filtered_by_radius_before_joining_order_lines(
    spark, odd_dir, query
):
    plan = (
        query(spark, odd_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .splitlines()
    )
    (join_index,) = [
        i for i, line in enumerate(plan) if "Join Inner, (order_id" in line
    ]
    depth = plan[join_index].index("Join")
    join_inputs = takewhile(
        lambda line: not line[:depth].strip(" :"), plan[join_index + 1 :]
    )
    assert any("Join LeftSemi, (customer_id" in line for line in join_inputs)


def test_label_connected_cells_does_not_broadcast_exploded_cells(spark, any_limits):
    axis_exprs = [
        "double(id DIV 2) AS frequency",
        "0D AS ascension",
        "0D AS declination",
    ]
    cells = materialize(spark.range(300).selectExpr("id % 2 AS region_id", *axis_exprs))
    components_spy = mock.Mock(wraps=neighbours.connected_components)
    with mock.patch.object(neighbours, "connected_components", components_spy):
        labeled_cells = neighbours.label_connected_cells(cells, within=["region_id"])
    assert not broadcasts_neighbour_copies(components_spy.call_args.args[1])
    assert [size for _, size in labeled_cells.groupBy("label").count().collect()] == [
        150,
        150,
    ]


@pytest.fixture
def stored_steps(monkeypatch) -> list:
    """Capture the DataFrames materialized during source refinement, in order."""
    steps = []
    monkeypatch.setattr(
        refinement, "materialize", lambda df: steps.append(df) or materialize(df)
    )
    return steps


def make_two_peak_detections(spark):
    counts = {100.0: 12, 101.0: 11, 200.0: 10}
    rows = [
        (5.0, 6.0, float(time), freq) for freq, n in counts.items() for time in range(n)
    ]
    return table(spark, "detections", rows)


def test_source_catalog_does_not_broadcast_exploded_cells(
    spark, stored_steps, any_limits
):
    catalog = refinement.build_source_catalog(make_two_peak_detections(spark))
    (peaks,) = [step for step in stored_steps if "_step#" in get_executed_plan(step)]
    assert not broadcasts_neighbour_copies(peaks)
    assert to_sorted_rows(catalog, ["frequency", "n_blips"]) == [
        (200.0, 10),
        (100.0, 12),
    ]


def test_crossmatch_does_not_broadcast_exploded_archive_cells(spark, stored_steps):
    new_detections = table(
        spark, "detections", [(5.0, 6.0, 1.0, 200.25), (5.0, 6.0, 2.0, 101.0)]
    )
    matches = refinement.crossmatch(
        new_detections, make_two_peak_detections(spark), ["obs_time"]
    )
    (peaks,) = [step for step in stored_steps if "_step#" in get_executed_plan(step)]
    assert not broadcasts_neighbour_copies(peaks)
    assert to_sorted_rows(matches, ["obs_time", "source_frequency"]) == [
        (1.0, 200.0),
        (2.0, None),
    ]


def test_top_n_per_group_is_limited_before_shuffle(spark, odd_dir):
    plan = get_executed_plan(clusters.cluster_outliers(spark, odd_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_profile_clusters_scans_points_once(spark, data_dir):
    plan = get_executed_plan(clusters.profile_clusters(spark, data_dir))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_nearest_centers_are_computed_once(spark, odd_dir):
    assert (
        get_executed_plan(clusters.approx_cluster_boxes(spark, odd_dir)).count("pow(")
        == 4 * 6
    )
