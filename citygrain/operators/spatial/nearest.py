"""Exact nearest-neighbour join from points to sites on the sphere.

Comparing each point with every site in range scales quadratically with density. Instead, the search
starts with a radius that contains only a few sites, and expands it for the unmatched points. Points
and sites are both deduplicated by coordinates before the search.

Grid cells are cubes in Earth-centred (ECEF) coordinates, so the poles and the antimeridian need no
special handling.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrain.functions.sphere import EARTH_RADIUS_M, great_circle_m, is_valid_lon_lat
from citygrain.operators.columns import union_all
from citygrain.operators.joins import Lookup, join_summary
from citygrain.runtime import checkpoint

_POSITION_COLUMNS = ["longitude", "latitude"]
_AXES = "xyz"
_RADIUS_STEP = 4
_MAX_PASSES = 7
# Maximum number of sites per radius-wide cell in the first pass, averaged over sites.
_MAX_SITE_DENSITY = 12
# Up to this distance, the planar approximation in _find_boundary_sites is accurate enough.
_MAX_RADIUS_M = 100_000.0


def with_nearest(
    points: DataFrame, sites: DataFrame, site_id_col: str, reach_m: float
) -> DataFrame:
    """Add the ``site_id_col`` and ``distance_m`` of the nearest site at most ``reach_m`` away.

    Both DataFrames must have ``longitude`` and ``latitude``. Ties go to the lowest id. All points
    are retained, with nulls if no site is in range or the point's coordinates are invalid.
    """
    if not 0 < reach_m <= _MAX_RADIUS_M:
        raise ValueError(f"reach_m must be above 0 and at most {_MAX_RADIUS_M:.0f}")
    unique_sites = (
        sites.filter(is_valid_lon_lat(*_POSITION_COLUMNS))
        .groupBy(
            F.col("longitude").alias("_site_lon"), F.col("latitude").alias("_site_lat")
        )
        .agg(F.min(site_id_col).alias(site_id_col))
    )
    site_lookup = Lookup.measure(
        with_ecef_coordinates(unique_sites, "_site_lon", "_site_lat", "_site")
    )
    query_points = points.groupBy(*_POSITION_COLUMNS).agg(F.count("*").alias("_rows"))

    radii = choose_search_radii(site_lookup.table, reach_m)
    results = []
    for radius in radii[:-1]:
        nearest_df = checkpoint(_search(query_points, site_lookup, site_id_col, radius))
        results.append(nearest_df.filter("distance_m IS NOT NULL"))
        query_points = nearest_df.filter("distance_m IS NULL").drop(
            site_id_col, "distance_m"
        )
        if radius != radii[0]:
            site_lookup = Lookup.measure(
                _find_boundary_sites(site_lookup.table, radius)
            )
    results.append(_search(query_points, site_lookup, site_id_col, reach_m))
    return join_summary(
        points, union_all(results), _POSITION_COLUMNS, weight="_rows"
    ).drop("_rows")


def with_ecef_coordinates(df: DataFrame, lon: str, lat: str, prefix: str) -> DataFrame:
    """Add Earth-centred (ECEF) coordinates in metres; they are null for an invalid position."""
    radius = f"IF({is_valid_lon_lat(lon, lat)}, {EARTH_RADIUS_M}D, NULL)"
    return df.selectExpr(
        "*",
        f"{radius} * cos(radians({lat})) * cos(radians({lon})) AS {prefix}_x",
        f"{radius} * cos(radians({lat})) * sin(radians({lon})) AS {prefix}_y",
        f"{radius} * sin(radians({lat})) AS {prefix}_z",
    )


def choose_search_radii(
    sites: DataFrame, reach_m: float, by: Sequence[str] = ()
) -> list[float]:
    """Return ascending radii, from the largest at which sites are still sparse up to ``reach_m``.

    Sites per cell are counted separately for each group of the ``by`` columns.
    """
    radii = [reach_m / _RADIUS_STEP**step for step in reversed(range(_MAX_PASSES))]
    sparse_radii = (
        sites.withColumn("radius", F.explode(F.lit(radii)))
        .groupBy(
            "radius", *by, *(F.expr(f"floor(_site_{axis} / radius)") for axis in _AXES)
        )
        .agg(F.count("*").cast("double").alias("sites"))
        .groupBy("radius")
        .agg(F.expr("sum(sites * sites) / sum(sites) AS crowding"))
        .filter(F.col("crowding") <= _MAX_SITE_DENSITY)
    )
    initial_radius = max(
        (row.radius for row in sparse_radii.collect()), default=radii[0]
    )
    return [radius for radius in radii if radius >= initial_radius]


def _search(
    points: DataFrame, site_lookup: Lookup, site_id_col: str, radius: float
) -> DataFrame:
    """Find the nearest site within ``radius`` of each point.

    Cells are twice the radius wide, so the ball around a site overlaps at most eight of them.
    """
    chord = f"{radius * 1.001}D"
    cell_size = f"{radius * 2.002}D"
    site_cells = site_lookup.table
    for axis in _AXES:
        min_cell = f"floor((_site_{axis} - {chord}) / {cell_size})"
        site_cells = site_cells.selectExpr(
            "*", f"explode(array({min_cell}, {min_cell} + 1)) AS _cell_{axis}"
        )
    point_cells = with_ecef_coordinates(
        points, *_POSITION_COLUMNS, "_place"
    ).selectExpr(
        "*", *(f"floor(_place_{axis} / {cell_size}) AS _cell_{axis}" for axis in _AXES)
    )
    deltas = (f"(_place_{axis} - _site_{axis})" for axis in _AXES)
    within_chord = (
        f"{' + '.join(f'{delta} * {delta}' for delta in deltas)} <= {chord} * {chord}"
    )
    join_keys = [f"_cell_{axis}" for axis in _AXES]
    candidates = Lookup(site_cells, 16 * site_lookup.size_bytes).join(
        point_cells, join_keys, within_chord, "left"
    )
    distance = F.expr(great_circle_m(*_POSITION_COLUMNS, "_site_lon", "_site_lat"))
    candidate_in_range = F.when(
        F.col("distance_m") <= radius, F.struct("distance_m", site_id_col)
    )
    return (
        candidates.withColumn("distance_m", distance)
        .groupBy(*points.columns)
        .agg(F.min(candidate_in_range).alias("_best"))
        .select(*points.columns, f"_best.{site_id_col}", "_best.distance_m")
    )


def _find_boundary_sites(sites: DataFrame, radius: float) -> DataFrame:
    """Return the sites that can still be nearest to a point with no site within ``radius``.

    Such a site touches an empty ball of that radius. One of eight probes around the site lies
    within 0.4 radii of the ball's centre, so the probe's cell, a third of a radius wide, is empty.
    Sites in the interior of a dense area have no such probe and are pruned from later passes.
    """
    cell_size = f"{radius / 3}D"
    lon = "radians(_site_lon)"
    lat = "radians(_site_lat)"
    east = {"x": f"-sin({lon})", "y": f"cos({lon})", "z": "0"}
    north = {
        "x": f"-sin({lat}) * cos({lon})",
        "y": f"-sin({lat}) * sin({lon})",
        "z": f"cos({lat})",
    }
    bearings = F.lit([step * math.pi / 4 for step in range(8)])
    direction = {
        a: f"(sin(_bearing) * {east[a]} + cos(_bearing) * {north[a]})" for a in _AXES
    }
    probes = sites.withColumn("_bearing", F.explode(bearings)).selectExpr(
        "*",
        *(
            f"floor((_site_{a} + {radius}D * {direction[a]}) / {cell_size}) AS _cell_{a}"
            for a in _AXES
        ),
    )
    occupied_cells = sites.selectExpr(
        *(f"floor(_site_{a} / {cell_size}) AS _cell_{a}" for a in _AXES)
    )
    unmatched_probes = probes.join(
        occupied_cells.distinct(), occupied_cells.columns, "left_anti"
    )
    return unmatched_probes.select(*sites.columns).distinct()
