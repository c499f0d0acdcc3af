"""Test spatial operators against JTS, the geometry library that ships with Spark.

Geometries have integer vertices on a small lattice, so shared vertices, overlapping boundaries and
points on edges are common. Lattice steps are 1/1024 degree, which doubles represent exactly.
"""

import json
import math
import random
import re
from functools import reduce
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from citygrain.functions.geometry import from_geojson
from citygrain.operators.joins import BROADCAST_BYTES
from citygrain.operators.spatial import (
    Overlay,
    ZoneIndex,
    with_nearest,
    with_totals_within,
)
from citygrain.operators.spatial.patches import ROWS_PER_PATCH, Patches
from tests.support import (
    assert_same_rows,
    make_df,
    haversine,
    jts,
    physical_plan,
    measure_scratch_bytes,
    session_conf,
    collect_sorted,
)


def to_degrees(coords):
    if isinstance(coords, tuple):
        return [2.25 + coords[0] / 1024, 48.75 + coords[1] / 1024]
    return [to_degrees(item) for item in coords]


def shape(geom_type, coordinates):
    return {"type": geom_type, "coordinates": to_degrees(coordinates)}


def box(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def densify_ring(ring):
    """Return the ring with a vertex at every lattice point along it, to force a fine index grid."""
    vertices = [ring[0]]
    for (x1, y1), (x2, y2) in pairwise(ring):
        steps = math.gcd(x2 - x1, y2 - y1)
        vertices += [
            (x1 + (x2 - x1) * i // steps, y1 + (y2 - y1) * i // steps)
            for i in range(1, steps + 1)
        ]
    return vertices


ZIGZAG = [(20, 0), (24, 8), (16, 12), (22, 18), (20, 30)]
NOTCHED = [
    (0, 30),
    (3, 32),
    (5, 30),
    (7, 32),
    (9, 32),
    (25, 30),
    (25, 38),
    (4, 36),
    (0, 38),
]
ZONES = {
    1: shape(
        "Polygon",
        [
            densify_ring([(0, 0), *ZIGZAG, (0, 30), (0, 0)]),
            densify_ring(box(4, 14, 12, 24)),
        ],
    ),
    2: shape(
        "MultiPolygon",
        [[densify_ring([(40, 0), *ZIGZAG, (40, 30), (40, 0)])], [box(7, 18, 8, 19)]],
    ),
    3: shape("Polygon", [densify_ring([(30, 20), (46, 24), (34, 36), (30, 20)])]),
    # Notches and a hole whose vertices and horizontal edges face the interior from above and below.
    4: shape(
        "Polygon",
        [[*NOTCHED, (0, 30)], [(14, 32), (16, 34), (14, 36), (12, 34), (14, 32)]],
    ),
}
POINTS = dict(enumerate((x, y) for x in range(-1, 48, 1) for y in range(-2, 38, 2)))


def random_lines(rng, count):
    def random_path():
        x = rng.randint(-3, 48)
        y = rng.randint(-3, 38)
        max_offset = rng.choice([1, 3, 25])
        return [
            (x, y),
            (x + rng.randint(1, max_offset), y + rng.randint(-max_offset, max_offset)),
            (x, y + max_offset),
        ]

    lines = [shape("LineString", random_path()) for _ in range(count)]
    lines += [
        shape("MultiLineString", [random_path(), random_path()])
        for _ in range(count // 4)
    ]
    return [
        *lines,
        shape("LineString", ZIGZAG),
        shape("LineString", [(-5, 0), (45, 0)]),
        shape("LineString", [(5, 15), (6, 23)]),
        shape("LineString", [(2, 2), (-2304, -49920)]),
        shape("MultiLineString", [[(2, 2), (3, 2)], [(2, 2), (2, 3)]]),
    ]


def random_polygons(rng, count):
    polygons = []
    for _ in range(count):
        x = rng.randint(-3, 46)
        y = rng.randint(-3, 36)
        size = rng.choice([1, 2, 4, 12])
        ring = rng.choice(
            [
                box(x, y, x + size, y + size),
                [(x, y), (x + size, y + 1), (x - 1, y + size), (x, y)],
            ]
        )
        polygons.append(shape("Polygon", [ring[:: rng.choice([1, -1])]]))
    return [
        *polygons,
        *polygons[:5],
        shape("Polygon", [box(6, 17, 9, 20)]),
        shape("Polygon", [box(5, 15, 6, 16)]),
        shape("Polygon", [box(-2, -2, 0, 0)]),
        shape("Polygon", [box(-9, -9, 60, 60), box(-5, -5, 55, 55)]),
        shape("Polygon", [[(1, 1), (-2304, -49920), (3, 1), (1, 1)]]),
        shape(
            "MultiPolygon",
            [[box(1, 1, 2, 2)], [box(14, 4, 30, 16), box(18, 6, 26, 14)]],
        ),
    ]


LINES = dict(enumerate(random_lines(random.Random(5), 100)))
POLYGONS = dict(enumerate(random_polygons(random.Random(6), 60)))
EMPTY_GEOMETRIES = {-1: None, -2: {"type": "Polygon", "coordinates": []}}


def make_features_df(spark, shapes, key="id"):
    rows = [(i, geom and json.dumps(geom)) for i, geom in shapes.items()]
    return make_df(spark, rows, f"{key} bigint, geom_json string")


def layer(spark, shapes, key="id"):
    return make_features_df(spark, shapes, key).select(
        key, from_geojson("geom_json").alias("geometry")
    )


def make_points_df(spark):
    rows = [(i, *to_degrees(point)) for i, point in POINTS.items()]
    rows += [(-1, None, 48.76), (-2, math.nan, math.nan), (-3, math.inf, 48.76)]
    return make_df(spark, rows, "id bigint, longitude double, latitude double")


def reference_spatial_join(spark, left, right, predicate_name):
    right = {key: jts(spark, geom) for key, geom in right.items()}
    predicates = {
        i: getattr(jts(spark, geom), predicate_name) for i, geom in left.items()
    }
    return [
        (i, key)
        for i, predicate in predicates.items()
        for key, geom in right.items()
        if predicate(geom)
    ]


def with_unmatched(pairs, ids):
    return pairs + [(i, None) for i in set(ids) - {i for i, _ in pairs}]


@pytest.fixture
def index(spark, any_size):
    return ZoneIndex(layer(spark, ZONES | EMPTY_GEOMETRIES, "zone"), "zone")


@pytest.fixture(scope="module")
def point_shapes():
    return {i: shape("Point", point) for i, point in POINTS.items()}


def test_points_match_the_zones_that_strictly_contain_them(spark, index, point_shapes):
    inner_pairs = reference_spatial_join(spark, point_shapes, ZONES, "within")
    points = make_points_df(spark)
    left_pairs = with_unmatched(inner_pairs, [*POINTS, -1, -2, -3])
    min_zone_by_point = dict(reversed(left_pairs))
    assert len(min_zone_by_point) < len(left_pairs)
    for tagged, expected in (
        (index.tag_points(points, "inner"), inner_pairs),
        (index.tag_points(points.union(points)), left_pairs * 2),
        (index.tag_points_once(points), min_zone_by_point.items()),
    ):
        assert_same_rows(tagged.select("id", "zone").collect(), expected)


@pytest.mark.parametrize("shapes", [LINES, POLYGONS], ids=["lines", "polygons"])
def test_shapes_match_all_intersecting_zones(spark, index, shapes):
    tagged = index.tag_shapes(layer(spark, shapes | EMPTY_GEOMETRIES))
    expected = with_unmatched(
        reference_spatial_join(spark, shapes, ZONES, "intersects"),
        shapes | EMPTY_GEOMETRIES,
    )
    assert_same_rows(tagged.select("id", "zone").collect(), expected)


def test_zone_joins_are_equi_joins_that_shuffle_only_above_broadcast_threshold(
    spark, index, any_size
):
    for tagged in (
        index.tag_points(make_points_df(spark)),
        index.tag_shapes(layer(spark, LINES)),
    ):
        plan = physical_plan(tagged)
        assert ("BroadcastHashJoin" if any_size == "small" else "SortMergeJoin") in plan
        assert ("hashpartitioning" in plan) == (any_size == "huge")


def test_point_join_handles_jagged_zones_with_touching_parts_and_holes(spark):
    rng, zones = random.Random(8), {}
    for key in range(12):
        corners = [(x, y) for x in range(0, 12, 2) for y in range(0, 12, 2)]
        triangles = [rng.sample(box(x, y, x + 2, y + 2)[:4], 3) for x, y in corners]
        rings = [t + t[:1] for t in rng.sample(triangles, 25)]
        rings += [box(x, y, x + 2, y + 2) for x, y in rng.sample(corners, 12)]
        parts = (jts(spark, shape("Polygon", [ring])) for ring in rings)
        zones[key] = reduce(lambda merged, part: merged.union(part), parts)

    def to_geojson(zone):
        bracketed_coords = (
            zone.toText().partition(" ")[2].replace("(", "[").replace(")", "]")
        )
        coords_json = re.sub(r"([\d.]+) ([\d.]+)", r"[\1, \2]", bracketed_coords)
        return {"type": zone.getGeometryType(), "coordinates": json.loads(coords_json)}

    lattice = [(x, y) for x in range(13) for y in range(13)]
    jts_points = {point: jts(spark, shape("Point", point)) for point in lattice}
    expected = [
        (*p, key)
        for key, zone in zones.items()
        for p in lattice
        if zone.contains(jts_points[p])
    ]
    index = ZoneIndex(
        layer(spark, {key: to_geojson(z) for key, z in zones.items()}, "zone"), "zone"
    )
    rows = [(*point, *to_degrees(point)) for point in lattice]
    points = make_df(spark, rows, "x int, y int, longitude double, latitude double")
    assert_same_rows(
        index.tag_points(points, "inner").select("x", "y", "zone").collect(), expected
    )


def test_point_join_uses_whole_stage_codegen(spark):
    tagged = ZoneIndex(layer(spark, ZONES, "zone"), "zone").tag_points(
        make_points_df(spark)
    )
    tagged.collect()
    assert re.search(r"\*\(\d+\) BroadcastHashJoin", physical_plan(tagged))


def test_empty_geometries_produce_no_matches(spark):
    index = ZoneIndex(layer(spark, EMPTY_GEOMETRIES, "zone"), "zone")
    assert index.tag_points(make_points_df(spark), "inner").isEmpty()
    assert collect_sorted(
        index.tag_shapes(layer(spark, {7: LINES[0]})).select("id", "zone")
    ) == [(7, None)]
    overlay = Overlay(make_features_df(spark, EMPTY_GEOMETRIES), "id")
    assert overlay.pairs_with_lines(layer(spark, LINES, "line"), "line").isEmpty()


def test_line_lengths_are_clipped_to_each_zone(spark, index):
    segments = [
        segment
        for line in LINES.values()
        for path in (
            [line["coordinates"]]
            if line["type"] == "LineString"
            else line["coordinates"]
        )
        for segment in pairwise(path)
    ]
    jts_segments = [
        jts(spark, {"type": "LineString", "coordinates": segment})
        for segment in segments
    ]
    expected = []
    for key, geom in ZONES.items():
        zone = jts(spark, geom)
        fractions = (
            line.intersection(zone).getLength() / line.getLength()
            for line in jts_segments
        )
        expected.append(
            (
                key,
                sum(
                    haversine(*s) * fraction for s, fraction in zip(segments, fractions)
                ),
            )
        )
    assert_same_rows(
        index.measure_lines(layer(spark, LINES | EMPTY_GEOMETRIES)).collect(), expected
    )


def test_amounts_are_apportioned_by_intersection_area(spark, index):
    polygons = {i: jts(spark, geom) for i, geom in POLYGONS.items()}
    expected = []
    for key, geom in ZONES.items():
        zone = jts(spark, geom)
        amounts = (
            i * p.intersection(zone).getArea() / p.getArea()
            for i, p in polygons.items()
        )
        expected.append((key, sum(amounts)))
    degenerate = {999: shape("Polygon", [[(1, 1), (3, 2), (5, 3), (1, 1)]])}
    weighted = layer(spark, POLYGONS | EMPTY_GEOMETRIES | degenerate).withColumn(
        "amount", F.col("id").cast("double")
    )
    assert_same_rows(index.apportion(weighted, "amount").collect(), expected)


def test_apportion_ignores_boundary_only_intersections(spark, index):
    touching = layer(spark, {1: shape("Polygon", [box(-3, 1, 0, 5)])}).withColumn(
        "amount", F.lit(1e9)
    )
    assert index.apportion(touching, "amount").isEmpty()


def test_overlay_counts_points_in_overlapping_and_duplicate_polygons(spark, any_size):
    multipoint = jts(
        spark, {"type": "MultiPoint", "coordinates": to_degrees(list(POINTS.values()))}
    )
    expected = [(i, None) for i in EMPTY_GEOMETRIES]
    for i, geom in POLYGONS.items():
        polygon = jts(spark, geom)
        interior_points = multipoint.intersection(polygon).difference(
            polygon.getBoundary()
        )
        expected.append((i, interior_points.getNumPoints() or None))
    overlay = Overlay(
        make_features_df(spark, POLYGONS | EMPTY_GEOMETRIES, "polygon"), "polygon"
    )
    assert_same_rows(
        overlay.aggregate_points(make_points_df(spark), n=F.count("*")).collect(),
        expected,
    )


def test_overlay_pairs_lines_with_polygons(spark, any_size):
    overlay = Overlay(
        make_features_df(spark, POLYGONS | EMPTY_GEOMETRIES, "polygon"), "polygon"
    )
    pairs = overlay.pairs_with_lines(layer(spark, LINES | EMPTY_GEOMETRIES), "id")
    assert_same_rows(
        pairs.collect(), reference_spatial_join(spark, LINES, POLYGONS, "intersects")
    )


def test_outlier_vertex_adds_few_probe_rows(spark):
    def make_square(x, y):
        ring = [[x, y], [x + 1e-3, y], [x + 1e-3, y + 1e-3], [x, y + 1e-3], [x, y]]
        return {"type": "Polygon", "coordinates": [ring]}

    overlay = Overlay(
        make_features_df(
            spark, {1: make_square(2.3, 48.8), 2: make_square(-0.5, 0)}, "polygon"
        ),
        "polygon",
    )
    line_df = layer(
        spark, {7: {"type": "LineString", "coordinates": [[0, 0], [2.3005, 48.8005]]}}
    )
    assert overlay._tracks(line_df, "id").count() < 150
    assert_same_rows(overlay.pairs_with_lines(line_df, "id").collect(), [(7, 1)])


def test_duplicate_polygons_with_many_vertices_are_clipped_in_bands(spark):
    def make_circle(x):
        angles = (2 * math.pi * (step % 200) / 200 for step in range(201))
        return {
            "type": "Polygon",
            "coordinates": [[[x + math.cos(a), math.sin(a)] for a in angles]],
        }

    zone = jts(spark, make_circle(0))
    polygon = jts(spark, make_circle(0.7))
    duplicates_df = layer(spark, dict.fromkeys(range(50), make_circle(0.7))).withColumn(
        "amount", F.lit(2.0)
    )
    apportioned_df = ZoneIndex(
        layer(spark, {1: make_circle(0)}, "zone"), "zone"
    ).apportion(duplicates_df, "amount")
    assert_same_rows(
        apportioned_df.collect(),
        [(1, 100 * polygon.intersection(zone).getArea() / polygon.getArea())],
    )


def test_totals_within_radius_match_brute_force(spark, any_size):
    rng = random.Random(8)

    def sample_points(lon, lat, spread, count):
        return [
            (lon + rng.gauss(0, spread), lat + rng.gauss(0, spread))
            for _ in range(count)
        ]

    invalid_points = [(None, 1.0), (math.nan, 1.0), (2.0, 91.0)]
    sites = [
        *sample_points(2.3, 48.8, 0.004, 1_500),
        *[(2.3, 48.8)] * 9,
        (179.999, 0.0),
        (10.0, 89.999),
    ]
    points = [
        *sample_points(2.3, 48.8, 0.006, 60) * 2,
        (-179.999, 0.0),
        (-170.0, 89.999),
        (50.0, 0.0),
    ]
    schema = "longitude double, latitude double"
    sites_df = make_df(spark, sites + invalid_points, schema).withColumn("n", F.lit(1))
    totals = with_totals_within(
        make_df(spark, points + invalid_points, schema), sites_df, 500
    )
    expected = [
        (*point, sum(haversine(point, site) <= 500 for site in sites))
        for point in points
    ]
    assert_same_rows(
        totals.collect(), expected + [(*point, None) for point in invalid_points]
    )


def test_totals_on_dense_points_do_not_materialize_pairs(spark):
    rng = random.Random(9)
    schema = "longitude double, latitude double"
    coords = [
        (rng.uniform(2.3, 2.32), rng.uniform(48.8, 48.812)) for _ in range(16_000)
    ]
    points, sites = coords[:4_000], coords[4_000:]
    sites_df = make_df(spark, sites, schema).selectExpr(
        "*", "1 AS n", "int(longitude < 2.31) AS west"
    )
    points_df = make_df(spark, points, schema)
    with session_conf(spark, {BROADCAST_BYTES.key: 200_000, ROWS_PER_PATCH.key: 2_000}):
        rows, scratch_bytes = measure_scratch_bytes(
            spark, lambda: collect_sorted(with_totals_within(points_df, sites_df, 500))
        )
    assert len(rows) == len(points)
    for *point, count, west_count in rows[::80]:
        neighbors = [site for site in sites if haversine(point, site) <= 500]
        assert (count, west_count) == (
            len(neighbors),
            sum(lon < 2.31 for lon, _ in neighbors),
        )
    assert scratch_bytes < 300 * len(coords)


def test_skewed_patches_are_split_down_to_single_locations(spark):
    rng, hotspot = random.Random(4), (2.3, 48.8)
    points = [
        (rng.gauss(2.3, stddev), rng.gauss(48.8, stddev))
        for stddev in (0.01, 1e-4) * 300
    ]
    df = make_df(spark, points + [hotspot] * 500, "longitude double, latitude double")
    with session_conf(spark, {ROWS_PER_PATCH.key: 50}):
        patches = Patches.cut(df, 500).rows.groupBy("_patch")
    sizes = collect_sorted(
        patches.agg(F.count("*"), F.count_distinct(*df.columns)).drop("_patch")
    )
    assert [size for size in sizes if size[0] > 50] == [(500, 1)]
    assert sum(count for count, _ in sizes) == 1_100


def test_nearest_site_matches_brute_force(spark, any_size):
    rng = random.Random(7)

    def sample_points(lon, lat, spread, count):
        return [
            (lon + rng.uniform(-spread, spread), lat + rng.uniform(-spread, spread))
            for _ in range(count)
        ]

    # The dense cluster forces several search radii; the rest straddle the antimeridian and a pole.
    sites = sample_points(2.35, 48.85, 0.0004, 3000) + sample_points(
        2.35, 48.85, 0.02, 10
    )
    sites += [(179.9999, 10.0), (0.0, 89.9999), *sites[:200]]
    points = sample_points(2.35, 48.85, 0.001, 150) + sample_points(
        2.35, 48.85, 0.03, 150
    )
    points += [(-179.9999, 10.0), (180.0, 89.9999), *[sites[0]] * 150]
    invalid_points = [(None, 48.85), (math.nan, 48.85), (362.35, 48.85), (None, None)]

    expected = [(*point, None, None) for point in invalid_points]
    for point in points:
        distance, site_id = min(
            (haversine(point, site), i) for i, site in enumerate(sites)
        )
        expected.append(
            (*point, site_id, distance) if distance <= 1000 else (*point, None, None)
        )
    nearest_df = with_nearest(
        make_df(spark, points + invalid_points, "longitude double, latitude double"),
        make_df(
            spark,
            [(i, *s) for i, s in enumerate(sites + invalid_points)],
            "site bigint, longitude double, latitude double",
        ),
        "site",
        reach_m=1000,
    )
    assert_same_rows(nearest_df.collect(), expected)
