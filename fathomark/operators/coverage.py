"""Radius-based postal code coverage and depot placement.

All operators expect `demand` to have one (zip, quantity) row per postal code.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    struct,
    transform,
)

from fathomark.functions.geo import (
    EARTH_RADIUS_M,
    chord_length,
    to_cartesian,
    haversine_distance,
)
from fathomark.functions.numbers import sql_double
from fathomark.operators.delivery import RADIUS_M, filter_valid_locations
from fathomark.operators.relational import with_columns_no_pushdown
from fathomark.operators.skew import repartition_groups, spread_join
from fathomark.sources.workspace import literal_table, materialize

_TILES_PER_RADIUS = 6
# Capped so that a tile's three coordinates can be packed into one bigint.
_MAX_TILES_PER_AXIS = 2**20
# Tiles within this margin of the radius boundary fall back to an exact distance check.
_MARGIN_M = 1e-3
_SITE_LOCATIONS_PER_PAGE = 256

_AREA_KEYS = ["is_tile", "area_id"]
_PATCH_KEYS = ["shared", "patch_id", "tile"]
_BLOCK_KEYS = ["block_x", "block_y", "block_z"]
_PATCH_AREA_EXPRS = ["shared AS is_tile", "patch_id AS area_id"]
_LOCATION_AREA_EXPRS = ["false AS is_tile", "place_id AS area_id"]


class CoverageIndex(NamedTuple):
    """Spatial index of the postal codes within a radius of each code, without storing every pair.

    Single-location codes are flagged `shared` and grouped into areas at two levels: by tile and by
    exact location. A multi-location code forms its own area. `codes` maps each code to its areas
    as (zip, shared, patch_id, place_id). `edges` (zip, is_tile, area_id) maps each code to disjoint
    areas containing exactly the codes it covers: whole tiles inside its radius, and individual
    locations near the boundary.
    """

    codes: DataFrame
    edges: DataFrame
    max_areas: int

    def totals(self, codes: DataFrame, *columns: str) -> DataFrame:
        """For each postal code, sum `columns` over the rows of `codes` that it covers."""
        sums = [F.sum(name).alias(name) for name in columns]
        per_area = _area_memberships(codes, *columns).groupBy(*_AREA_KEYS).agg(*sums)
        covered_areas = spread_join(
            self.edges, per_area, _AREA_KEYS, lookup_rows=self.max_areas
        )
        return covered_areas.groupBy("zip").agg(*sums)


def _area_memberships(codes: DataFrame, *columns: str) -> DataFrame:
    patch, location = (
        f"struct({', '.join(exprs)})"
        for exprs in (_PATCH_AREA_EXPRS, _LOCATION_AREA_EXPRS)
    )
    areas = f"inline(IF(shared, array({patch}, {location}), array({location})))"
    return codes.selectExpr(areas, *columns)


def build_coverage_index(zips: DataFrame, radius_m: float = RADIUS_M) -> CoverageIndex:
    """Build a coverage index for the given radius.

    One postal code covers another if their closest locations are strictly within the radius.
    """
    chord = chord_length(radius_m)
    tile_m = max(chord / _TILES_PER_RADIUS, 4 * EARTH_RADIUS_M / _MAX_TILES_PER_AXIS)
    locations = _tile_locations(zips, tile_m)
    n_locations = locations.count()
    patch_struct = f"struct(true AS inside, {', '.join(_PATCH_AREA_EXPRS)}, 0D AS lng2, 0D AS lat2)"
    location_struct = f"struct(false AS inside, {', '.join(_LOCATION_AREA_EXPRS)}, lng AS lng2, lat AS lat2)"
    area_lookup = locations.selectExpr(
        *_PATCH_KEYS, f"inline(array({patch_struct}, {location_struct}))"
    ).distinct()

    nearby = _join_patches_in_range(locations, n_locations, chord, tile_m)
    edges = spread_join(
        nearby, area_lookup, [*_PATCH_KEYS, "inside"], lookup_rows=2 * n_locations
    )
    in_range = col("inside") | (
        haversine_distance("lng", "lat", "lng2", "lat2") < radius_m
    )
    codes = locations.select("zip", "shared", "patch_id", "place_id").distinct()
    return CoverageIndex(
        codes,
        edges.filter(in_range).select("zip", *_AREA_KEYS).distinct(),
        2 * n_locations,
    )


def _tile_locations(zips: DataFrame, tile_m: float) -> DataFrame:
    """Deduplicate valid locations and assign each to a tile and a patch.

    Within a tile, all single-location codes share one patch and each other code has its own.
    """
    tile_expr = " + ".join(
        f"floor({axis} / {sql_double(tile_m)}) * {_MAX_TILES_PER_AXIS**i}"
        for i, axis in enumerate("xyz")
    )
    locations = filter_valid_locations(zips).select("zip", "lng", "lat").distinct()
    codes = locations.groupBy("zip").agg(expr("count(*) = 1 AS shared"))
    location_keys = ["shared", "lng", "lat"]
    n_rows = zips.count()
    locations = spread_join(locations, codes, ["zip"], lookup_rows=n_rows)
    location_ids = locations.groupBy(*location_keys).agg(F.min("zip").alias("place_id"))
    return materialize(
        spread_join(locations, location_ids, location_keys, lookup_rows=n_rows)
        .withColumns(
            {
                "place_id": expr("IF(shared, place_id, zip)"),
                **to_cartesian("lng", "lat"),
            }
        )
        .withColumn("tile", expr(tile_expr))
        .withColumn("patch_id", expr("IF(shared, tile, zip)"))
    )


def _join_patches_in_range(
    locations: DataFrame, n_locations: int, chord: float, tile_m: float
) -> DataFrame:
    """Join each location to patches intersecting its radius; flag contained ones as `inside`."""
    squared_diagonal = " + ".join(
        f"pow(max({axis}) - min({axis}), 2)" for axis in "xyz"
    )
    patches = locations.groupBy(*_PATCH_KEYS).agg(
        expr(f"sqrt({squared_diagonal}) / 2 + {sql_double(_MARGIN_M)} AS spread"),
        *(expr(f"(min({axis}) + max({axis})) / 2 AS mid_{axis}") for axis in "xyz"),
    )
    # Blocks are wider than the search radius plus a tile's radius, so each patch is replicated to
    # at most 27 blocks.
    radius = sql_double(chord)
    block_size = sql_double(chord + tile_m)
    for axis in "xyz":
        first, last = (
            f"floor((mid_{axis} {sign} ({radius} + spread)) / {block_size})"
            for sign in "-+"
        )
        patches = patches.withColumn(
            f"block_{axis}", expr(f"explode(sequence({first}, {last}))")
        )
    origins = repartition_groups(locations, ["zip", "lng", "lat"]).selectExpr(
        *("zip", "lng", "lat", "x", "y", "z", "shared AS single"),
        *(f"floor({axis} / {block_size}) AS block_{axis}" for axis in "xyz"),
    )
    distance = f"sqrt({' + '.join(f'({axis} - mid_{axis}) * ({axis} - mid_{axis})' for axis in 'xyz')})"
    intersects = f"{distance} - spread < {radius}"
    pairs = spread_join(
        origins,
        patches,
        _BLOCK_KEYS,
        condition=intersects,
        lookup_rows=27 * n_locations,
    )
    # A multi-location code could cover a shared patch fully from one location and partially from
    # another, so always match it against that patch's individual locations.
    inside = expr(f"{distance} + spread < {radius} AND (single OR NOT shared)")
    return with_columns_no_pushdown(pairs, {"inside": inside}).select(
        "zip", "lng", "lat", *_PATCH_KEYS, "inside"
    )


def catchment_demand(
    zips: DataFrame, demand: DataFrame, radius_m: float = RADIUS_M
) -> DataFrame:
    """For each postal code with a valid location, count the codes it covers and sum their demand."""
    index = build_coverage_index(zips, radius_m)
    metrics = {"n_codes": lit(1), "catchment_quantity": coalesce("quantity", lit(0))}
    return index.totals(
        index.codes.join(demand, "zip", "left").withColumns(metrics), *metrics
    )


def greedy_cover(
    zips: DataFrame, demand: DataFrame, radius_m: float = RADIUS_M, max_depots: int = 10
) -> DataFrame:
    """Select depots greedily, each covering the most positive demand that is still uncovered.

    Ties are broken by the lowest postal code. Selection stops early when no candidate adds coverage.

    A candidate that ranks first for all the demand it covers is guaranteed to keep its marginal
    gain until it is selected. Each iteration therefore selects all such candidates as a batch and
    subtracts the newly covered demand from the materialized gains. Candidates are pruned as soon as
    they cannot rank in the top `max_depots`.
    """
    codes, edges, max_areas = build_coverage_index(zips, radius_m)
    codes_with_demand = codes.join(demand.filter("quantity > 0"), "zip")
    uncovered = materialize(
        _area_memberships(codes_with_demand, "zip AS code", "quantity")
    )
    join_lookup = partial(spread_join, lookup_rows=max_areas)
    edges = materialize(join_lookup(edges, uncovered, _AREA_KEYS, "semi"))

    def compute_gain_deltas(memberships: DataFrame, sign: int) -> DataFrame:
        per_area = memberships.groupBy(*_AREA_KEYS).agg(
            (sign * F.sum("quantity")).alias("gain")
        )
        return join_lookup(edges, per_area, _AREA_KEYS).select("zip", "gain")

    # Store selections as (-gain, zip) so that the best candidate sorts first.
    selected: list[tuple[int, int]] = []
    gain_deltas = compute_gain_deltas(uncovered, 1)
    sort_key = expr("struct(-gain AS cost, zip)")
    for _ in range(max_depots):
        gains = (
            gain_deltas.groupBy("zip")
            .agg(F.sum("gain").alias("gain"))
            .filter("gain > 0")
        )
        if len(selected) == max_depots:
            gains = gains.filter(
                sort_key < expr("struct({}L AS cost, {}L AS zip)".format(*selected[-1]))
            )
        if (gains := materialize(gains)).isEmpty():
            break
        best_per_area = (
            join_lookup(edges, gains, ["zip"])
            .groupBy(*_AREA_KEYS)
            .agg(F.min(sort_key).alias("bid"))
        )
        best_per_code = join_lookup(uncovered, best_per_area, _AREA_KEYS).groupBy(
            "code", "quantity"
        )
        best_per_code = materialize(best_per_code.agg(F.min("bid").alias("bid")))
        totals = best_per_code.groupBy("bid").agg(F.sum("quantity").alias("won"))
        new_depots = (
            totals.filter("won = -bid.cost")
            .orderBy("bid")
            .select("bid.*")
            .take(max_depots)
        )
        selected = sorted([*selected, *map(tuple, new_depots)])[:max_depots]
        newly_covered = best_per_code.filter(
            col("bid.zip").isin([depot.zip for depot in new_depots])
        )
        gain_deltas = gains.union(
            compute_gain_deltas(
                join_lookup(uncovered, newly_covered, ["code"], "semi"), -1
            )
        )
        uncovered = join_lookup(uncovered, newly_covered, ["code"], "anti")

    cumulative_gains = list(accumulate(-cost for cost, _ in selected))
    rows = [
        (i + 1, code, -cost, cumulative_gains[i])
        for i, (cost, code) in enumerate(selected)
    ]
    schema = "round_no int, zip bigint, gained_quantity bigint, covered_quantity bigint"
    return literal_table(zips.sparkSession, rows, schema)


def assign_to_sites(
    customers: DataFrame, zips: DataFrame, sites: DataFrame
) -> DataFrame:
    """Assign each customer to the nearest site, returning its `site_zip` and `distance`.

    `sites` (zip) is expected to be small. The distance between two postal codes is the minimum over
    their locations, and ties are broken by the lowest code. Distances are computed per postal code
    rather than per customer.
    """
    locations = filter_valid_locations(zips).select("zip", "lng", "lat").distinct()
    site_locations = materialize(locations.join(sites, "zip", "semi"))
    n_site_locations = site_locations.count()
    n_pages = max(1, math.ceil(n_site_locations / _SITE_LOCATIONS_PER_PAGE))
    pages = site_locations.groupBy(
        expr(f"pmod(hash(zip, lng, lat), {n_pages})").alias("page")
    ).agg(collect_list(struct("zip", "lng", "lat")).alias("sites"))

    def build_distance_struct(site):
        distance = haversine_distance("lng", "lat", site["lng"], site["lat"])
        return struct(distance.alias("distance"), site["zip"].alias("site_zip"))

    replicated = locations.withColumn(
        "page", expr(f"explode(sequence(0, {n_pages - 1}))")
    )
    nearest = (
        spread_join(replicated, pages, ["page"], lookup_rows=n_site_locations)
        .groupBy(col("zip").alias("postal_code"))
        .agg(F.min(array_min(transform("sites", build_distance_struct))).alias("trip"))
    )
    assigned = spread_join(
        customers, nearest, ["postal_code"], "left", lookup_rows=zips.count()
    )
    return assigned.select("customer_id", "trip.site_zip", "trip.distance")
