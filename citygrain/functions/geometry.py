"""Build, convert, measure and serialise geometry columns.

A geometry is ``struct<kind, srid, parts>``. ``kind`` is the GeoJSON type and ``parts`` is nested
as part, ring or path, vertex. Points and lines are wrapped to the depth of a MultiPolygon, so the
same expressions handle every type and Parquet stores the coordinates as two primitive columns.

Column arguments are column names or SQL expression strings.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from citygrain.functions import planar
from citygrain.functions.json import object_fields
from citygrain.functions.planar import let
from citygrain.functions.projection import lambert_latitude, lambert_longitude

WGS84 = 4326
LAMBERT_93 = 2154

LINES = ("LineString", "MultiLineString")
POLYGONS = ("Polygon", "MultiPolygon")

# Nesting depth of the GeoJSON coordinates array for each geometry type.
_NESTING_DEPTH = {
    "Point": 1,
    "MultiPoint": 2,
    "LineString": 2,
    "MultiLineString": 3,
    "Polygon": 3,
    "MultiPolygon": 4,
}
_MAX_NESTING_DEPTH = _NESTING_DEPTH["MultiPolygon"]
ALL_GEOMETRY_TYPES = tuple(_NESTING_DEPTH)


def _geometry_sql(geom_type: str, srid: int | str, parts: str) -> str:
    return f"named_struct('kind', {geom_type}, 'srid', {srid}, 'parts', {parts})"


def _map_vertices(parts: str, vertex_expr: str) -> str:
    """Return SQL that replaces each vertex ``v`` in ``parts`` with ``vertex_expr``."""
    return f"transform({parts}, part -> transform(part, path -> transform(path, v -> {vertex_expr})))"


def _is_finite_sql(x: str, y: str) -> str:
    return f"(abs({x}) < double('Infinity') AND abs({y}) < double('Infinity'))"


def _vertices_sql(geometry: str) -> str:
    return f"flatten(flatten({geometry}.parts))"


def point(x: str, y: str, srid: int = WGS84) -> Column:
    """Return a point geometry, or null if either coordinate is null or non-finite."""
    parts = f"array(array(array(named_struct('x', {x}, 'y', {y}))))"
    return F.expr(
        f"IF({_is_finite_sql(x, y)}, {_geometry_sql(repr('Point'), srid, parts)}, NULL)"
    )


def point_from_geojson(text: str) -> Column:
    """Parse a GeoJSON Point into ``struct<longitude, latitude>``; null for any other input."""
    x = "get(shape.coordinates, 0)"
    y = "get(shape.coordinates, 1)"
    return F.expr(
        let(
            "shape",
            object_fields(text, "type: string, coordinates: array<double>"),
            f"""IF(shape.type = 'Point' AND {_is_finite_sql(x, y)},
                named_struct('longitude', {x}, 'latitude', {y}), NULL)""",
        )
    )


def from_geojson(
    text: str, geom_types: Sequence[str] = ALL_GEOMETRY_TYPES, srid: int = WGS84
) -> Column:
    """Parse a GeoJSON geometry and assign it ``srid`` without reprojecting.

    Returns null unless the type is in ``geom_types`` and every position has finite x and y values.
    """
    branches = []
    for geom_type in geom_types:
        depth = _NESTING_DEPTH[geom_type]
        wrap_depth = _MAX_NESTING_DEPTH - _NESTING_DEPTH[geom_type]
        content = object_fields(
            text, f"coordinates: {'array<' * depth}double{'>' * depth}"
        )
        wrapped = f"{'array(' * wrap_depth}{content}.coordinates{')' * wrap_depth}"
        branches.append(f"WHEN '{geom_type}' THEN {wrapped}")
    parts = _map_vertices(
        f"CASE declared {' '.join(branches)} END",
        "named_struct('x', get(v, 0), 'y', get(v, 1))",
    )
    parsed = let(
        "declared",
        f"get_json_object({text}, '$.type')",
        _geometry_sql("declared", srid, parts),
    )
    # array_contains is null if any coordinate is null, and NaN sorts above infinity.
    has_valid_coords = let(
        "numbers",
        f"concat({_vertices_sql('shape')}.x, {_vertices_sql('shape')}.y)",
        """NOT array_contains(numbers, double('-Infinity'))
            AND array_max(numbers) < double('Infinity')""",
    )
    return F.expr(let("shape", parsed, f"IF({has_valid_coords}, shape, NULL)"))


def collection_vertices(text: str, srid: int = WGS84) -> Column:
    """Flatten the positions of a possibly nested GeoJSON GeometryCollection into a single path.

    The resulting geometry supports vertex counts and bounding boxes, but not spatial predicates.
    """
    number_pattern = r"([-+.0-9eE]+)"
    coord_arrays = (
        rf"""regexp_extract_all({text}, r'"coordinates"\s*:([-+.0-9eE,\[\]\s]*)')"""
    )
    xs, ys = (
        rf"regexp_extract_all(listed, r'\[\s*{number_pattern}\s*,\s*{number_pattern}', {axis})"
        for axis in (1, 2)
    )
    path = f"try_cast(arrays_zip({xs}, {ys}) AS array<struct<x: double, y: double>>)"
    geometry = _geometry_sql(repr("GeometryCollection"), srid, f"array(array({path}))")
    return F.expr(let("listed", f"array_join({coord_arrays}, ' ')", geometry))


def from_rings(rings: str, srid: int) -> Column:
    """Assemble shapefile rings into polygons; null if there are no rings.

    A clockwise ring is a shell, and any other ring is a hole in the preceding shell. The first
    ring has no preceding shell, so it is treated as a shell regardless of winding order.
    """
    shell_indices = f"""array_compact(transform(drawn, (ring, i) ->
        IF(i = 0 OR {planar.signed_area("ring")} < 0, i, NULL)))"""
    polygons = _geometry_sql(
        "IF(size(shells) = 1, 'Polygon', 'MultiPolygon')",
        srid,
        """transform(shells, (place, i) ->
            slice(drawn, place + 1, coalesce(get(shells, i + 1), size(drawn)) - place))""",
    )
    return F.expr(
        let(
            "drawn",
            f"filter({rings}, ring -> size(ring) > 0)",
            f"IF(size(drawn) > 0, {let('shells', shell_indices, polygons)}, NULL)",
        )
    )


def to_wgs84(geometry: str) -> Column:
    """Reproject from Lambert-93. WGS84 passes through, and any other SRID fails the job."""
    longitude = lambert_longitude("v.x", "v.y")
    latitude = lambert_latitude("v.x", "v.y")
    reprojected = _map_vertices(
        f"{geometry}.parts", f"named_struct('x', {longitude}, 'y', {latitude})"
    )
    return F.expr(f"""CASE
        WHEN {geometry} IS NULL OR {geometry}.srid = {WGS84} THEN {geometry}
        WHEN {geometry}.srid = {LAMBERT_93} THEN {_geometry_sql(f"{geometry}.kind", WGS84, reprojected)}
        ELSE raise_error(concat('Cannot reproject from EPSG:', {geometry}.srid)) END""")


def to_geojson(geometry: str, geom_types: Sequence[str] = ALL_GEOMETRY_TYPES) -> Column:
    """Serialise a geometry to GeoJSON; null if its type is not in ``geom_types``."""
    branches = (
        f"""WHEN '{geom_type}' THEN to_json(named_struct(
            'type', '{geom_type}', 'coordinates', positions{"[0]" * (_MAX_NESTING_DEPTH - _NESTING_DEPTH[geom_type])}))"""
        for geom_type in geom_types
    )
    positions = _map_vertices(f"{geometry}.parts", "array(v.x, v.y)")
    return F.expr(
        let("positions", positions, f"CASE {geometry}.kind {' '.join(branches)} END")
    )


def vertices(geometry: str) -> Column:
    """Return all vertices as a flat array, including ring-closing vertices."""
    return F.expr(_vertices_sql(geometry))


def bounding_box(geometry: str) -> Column:
    """Return ``struct<west, south, east, north>``, with null bounds for null or empty input."""
    bbox = planar.bounding_box("corners.x", "corners.y")
    return F.expr(let("corners", _vertices_sql(geometry), bbox))


def lon_lat_bounds(bbox: str) -> dict[str, Column]:
    """Unpack a WGS84 bounding box into min/max longitude and latitude columns."""
    sides = {
        "min_lon": "west",
        "min_lat": "south",
        "max_lon": "east",
        "max_lat": "north",
    }
    return {name: F.col(f"{bbox}.{side}") for name, side in sides.items()}


def ring_counts(geometry: str) -> dict[str, Column]:
    """Count a polygon's shells, holes and vertices, including ring-closing vertices."""
    shell_count = F.expr(
        f"array_size(filter({geometry}.parts, part -> size(part) > 0))"
    )
    return {
        "nb_polygons": shell_count,
        "nb_holes": F.array_size(F.flatten(f"{geometry}.parts")) - shell_count,
        "nb_vertices": F.array_size(vertices(geometry)),
    }


def edges(geometry: str) -> Column:
    """Return the edges of all rings or paths as a flat array."""
    return F.expr(planar.multi_path_edges(f"flatten({geometry}.parts)"))


def oriented_edges(geometry: str) -> Column:
    """Return a polygon's edges, with shells oriented counter-clockwise and holes clockwise."""
    rings = f"""flatten(transform({geometry}.parts, part -> transform(part, (ring, place) ->
        IF(({planar.signed_area("ring")} > 0) = (place = 0), ring, reverse(ring)))))"""
    return F.expr(planar.multi_path_edges(rings))


def area(geometry: str) -> Column:
    """Compute a polygon's planar area, excluding holes, in squared coordinate units."""
    return F.expr(f"""aggregate(
        flatten(transform({geometry}.parts, part -> transform(part, (ring, place) ->
            abs({planar.signed_area("ring")}) * IF(place = 0, 1, -1)))),
        0D, (area, ring_area) -> area + ring_area)""")


def path_endpoints(geometry: str) -> Column:
    """Return the first and last vertex of each path in a line geometry."""
    return F.expr(f"""flatten(transform(
        filter(flatten({geometry}.parts), path -> size(path) > 0),
        path -> array(element_at(path, 1), element_at(path, -1))))""")
