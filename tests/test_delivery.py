import math
import random

import pytest
from pyspark.errors import AnalysisException

from fathomark.functions.geo import EARTH_RADIUS_M
from fathomark.jobs import delivery as jobs
from fathomark.operators import coverage, delivery
from fathomark.plans import delivery as queries
from fathomark.plans import delivery_sql
from fathomark.sources.catalog import list_tables
from fathomark.sources.workspace import literal_table
from tests.support import to_sorted_rows, run_sql, table


def great_circle_metres(a, b) -> float:
    (lng1, lat1), (lng2, lat2) = (map(math.radians, location) for location in (a, b))
    cosine = math.sin(lat1) * math.sin(lat2)
    cosine += math.cos(lat1) * math.cos(lat2) * math.cos(lng2 - lng1)
    return EARTH_RADIUS_M * math.acos(min(1, cosine))


def test_filter_within_radius_excludes_boundary(spark):
    zips_df = table(spark, "zip_points", [(1, 0.0, 0.5)])
    distance = delivery.with_distance(zips_df, (0.0, 0.0)).first().distance
    assert delivery.filter_within_radius(zips_df, (0.0, 0.0), distance).isEmpty()
    assert (
        delivery.filter_within_radius(
            zips_df, (0.0, 0.0), math.nextafter(distance, 1e9)
        ).count()
        == 1
    )


def test_existing_table_name_raises_without_overwriting(spark, odd_dir):
    original_rows = to_sorted_rows(
        jobs.store_distance_table(spark, odd_dir, "Near_Depot")
    )
    assert ("near_depot",) in to_sorted_rows(list_tables(spark), ["tableName"])
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        jobs.store_distance_table(spark, odd_dir, "near_depot", radius_m=1.0)
    assert to_sorted_rows(spark.table("near_depot")) == original_rows


@pytest.mark.parametrize(
    "lng, lat, radius_m", [(180, 0, 30e3), (0, 89.8, 20e3), (9, 50, 900)]
)
def test_catchment_demand_matches_brute_force(spark, lng, lat, radius_m):
    rng, radius_deg = random.Random(4), radius_m / 1e5
    locations = [
        (rng.gauss(lng, radius_deg * (1 + lat)), rng.gauss(lat, radius_deg))
        for _ in range(300)
    ]
    locations = [
        ((raw_lng + 180) % 360 - 180, min(90, raw_lat))
        for raw_lng, raw_lat in locations
    ]
    zip_rows = [
        (rng.randrange(900), *coords) for coords in locations + locations[:1] * 100
    ]
    zip_codes = {code for code, *_ in zip_rows}
    catchments = {code: set() for code in zip_codes}
    for code, *coords in zip_rows:
        catchments[code] |= {
            other
            for other, *other_coords in zip_rows
            if great_circle_metres(coords, other_coords) < radius_m
        }

    demand_df = literal_table(
        spark, [(code, code) for code in zip_codes], "zip long, quantity long"
    )
    actual_df = coverage.catchment_demand(
        table(spark, "zip_points", zip_rows), demand_df, radius_m
    )
    assert to_sorted_rows(actual_df) == sorted(
        (code, len(neighbors), sum(neighbors)) for code, neighbors in catchments.items()
    )


def test_greedy_cover_matches_sequential_selection(spark):
    rng = random.Random(2)
    locations = {code: (rng.uniform(0, 3), rng.uniform(0, 1)) for code in range(150)}
    remaining_demand = {code: rng.choice([1, 1, 2]) for code in locations}
    zips_df = table(
        spark, "zip_points", [(code, *coords) for code, coords in locations.items()]
    )
    demand_df = literal_table(
        spark, remaining_demand.items(), "zip long, quantity long"
    )
    catchments = {
        a: [
            b
            for b in locations
            if great_circle_metres(locations[a], locations[b]) < 25e3
        ]
        for a in locations
    }
    expected = []
    for round_no in range(1, 13):
        best_zip = max(
            locations,
            key=lambda code: sum(
                remaining_demand.get(other, 0) for other in catchments[code]
            ),
        )
        expected.append(
            (
                round_no,
                best_zip,
                sum(remaining_demand.pop(other, 0) for other in catchments[best_zip]),
            )
        )
    actual_df = coverage.greedy_cover(zips_df, demand_df, 25e3, max_depots=12)
    assert to_sorted_rows(actual_df.drop("covered_quantity")) == expected


def test_coverage_index_edge_count_is_bounded_for_dense_locations(spark):
    dense_zips_df = spark.range(2000).selectExpr(
        "id AS zip", "rand(1) / 10 AS lng", "rand(2) / 10 AS lat"
    )
    assert (
        coverage.build_coverage_index(dense_zips_df.checkpoint()).edges.count()
        <= 8 * 2000
    )


def test_assign_to_sites_uses_nearest_location_of_each_site(spark):
    zip_rows = [(1, n / 10, 0.0) for n in range(600)] + [
        (2, 30.0, 2.5),
        (3, 30.0, 1.0),
        (4, 30.0, 2.0),
    ]
    assigned_df = coverage.assign_to_sites(
        table(spark, "buyers", [(10, 3), (11, 4), (12, None)]),
        table(spark, "zip_points", zip_rows),
        literal_table(spark, [(1,), (2,)], "zip bigint"),
    )
    assert to_sorted_rows(assigned_df, ["customer_id", "site_zip"]) == [
        (10, 1),
        (11, 2),
        (12, None),
    ]


def test_approx_zip_reach_is_within_error_bounds(spark, larger_data_dir):
    exact = to_sorted_rows(run_sql(larger_data_dir, delivery_sql.EXACT_ZIP_REACH))
    estimated = to_sorted_rows(queries.approx_zip_reach(spark, larger_data_dir))
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
