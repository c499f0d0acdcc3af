"""Trapezoidal decomposition that reduces point-in-polygon tests to a few scalar comparisons.

Horizontal lines through all vertices divide a polygon into *slabs* in which no edge begins or ends.
Sorted from west to east, a slab's edges pair up into trapezoids, and a point inside the polygon
lies in exactly one of them. Holes and multiple shells need no special handling. The predicate does
not loop over edges, so Spark compiles the join into the same stage as the scan.

A slab includes its lower bound, except on the *boundary intervals* (``_ledges``) where the polygon
boundary runs along that line or touches it from below. Each trapezoid is therefore split into
strips that each start with at most one such interval.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrain.functions import planar
from citygrain.operators.joins import Lookup
from citygrain.operators.spatial import tiles

# Index cells are thin and wide to match the shape of the slabs. Both factors are powers of two.
_CELL_WIDTH_BANDS = 16
_CELL_HEIGHT_BANDS = 1 / 4

_CONTAINS_PREDICATE = """latitude >= _floor AND latitude < _ceiling
    AND longitude >= _from AND longitude < _to
    AND (latitude > _floor OR longitude > _ledge_end)
    AND _left_run * (latitude - _left_y) < _left_rise * (longitude - _left_x)
    AND _right_run * (latitude - _right_y) > _right_rise * (longitude - _right_x)"""


@dataclass(frozen=True)
class Trapezoids:
    """Spatial index with one row per ``_polygon``, strip and ``width`` by ``height`` grid cell."""

    lookup: Lookup
    width: str
    height: str

    def join(
        self, points: DataFrame, how: str, extra_condition: str = "true"
    ) -> DataFrame:
        """Join points to each ``_polygon`` that strictly contains them and meets ``extra_condition``."""
        join_keys = {
            "_cell_x": F.expr(f"floor(longitude / {self.width})"),
            "_cell_y": F.expr(f"floor(latitude / {self.height})"),
        }
        joined = self.lookup.join(
            points.withColumns(join_keys),
            join_keys,
            f"{_CONTAINS_PREDICATE} AND {extra_condition}",
            how,
        )
        return joined.drop(*self.lookup.table.drop("_polygon").columns)


def build_trapezoids(outlines: DataFrame, band_size: float) -> Trapezoids:
    """Build a trapezoid index from ``outlines``.

    Outlines are first split into bands of ``band_size`` to limit the edges scanned per slab.
    """
    width = f"{band_size * _CELL_WIDTH_BANDS}D"
    height = f"{band_size * _CELL_HEIGHT_BANDS}D"
    x_indices = (
        f"sequence(floor(_from / {width}), floor(least(_to, _eastmost) / {width}))"
    )
    y_indices = f"sequence(floor(_floor / {height}), ceil(_ceiling / {height}) - 1)"
    cells = (
        _build_strips(_build_slabs(outlines, band_size))
        .selectExpr("* EXCEPT (_eastmost)", f"explode({x_indices}) AS _cell_x")
        .selectExpr("*", f"explode({y_indices}) AS _cell_y")
    )
    return Trapezoids(Lookup.measure(cells), width, height)


def _build_slabs(outlines: DataFrame, band_size: float) -> DataFrame:
    """Return one row per slab, with its crossing edges and boundary intervals.

    The edges (``_walls``) are oriented northward, and the intervals (``_ledges``) start with a
    sentinel at negative infinity. Both arrays are sorted from west to east.
    """
    northward_edges = """transform(_edges, e ->
        IF(e.y1 <= e.y2, e, named_struct('x1', e.x2, 'y1', e.y2, 'x2', e.x1, 'y2', e.y1)))"""
    bands = tiles.split_into_bands(
        outlines.withColumns(
            {"_edges": F.expr(northward_edges), "_tile_size": F.lit(band_size)}
        )
    )
    slab_bounds = planar.let(
        "cuts",
        """sort_array(array_union(array(_south, _north),
            filter(concat(_band.y1, _band.y2), y -> y > _south AND y < _north)))""",
        "arrays_zip(slice(cuts, 1, size(cuts) - 1), slice(cuts, 2, size(cuts) - 1))",
    )
    midpoint_x = "e.x1 + ((_floor - e.y1) + (_ceiling - e.y1)) / 2 * (e.x2 - e.x1) / (e.y2 - e.y1)"
    # If an edge from below continues into the slab, the crossing edge already excludes that vertex.
    is_boundary_interval = """e.y2 = _floor
        AND (e.y1 = _floor OR NOT exists(_on_floor, up -> up.y1 = _floor AND up.x1 = e.x2))"""
    return (
        bands.selectExpr(
            "_polygon", "_band", f"inline({slab_bounds}) AS (_floor, _ceiling)"
        )
        .selectExpr(
            "*", "filter(_band, e -> e.y1 <= _floor AND e.y2 >= _floor) AS _on_floor"
        )
        .selectExpr(
            "_polygon",
            "_floor",
            "_ceiling",
            f"""sort_array(transform(filter(_on_floor, e -> e.y2 > _floor),
                e -> named_struct('x', {midpoint_x}, 'edge', e))).edge AS _walls""",
            f"""sort_array(array_append(
                transform(filter(_on_floor, e -> {is_boundary_interval}),
                    e -> sort_array(array(IF(e.y1 = _floor, e.x1, e.x2), e.x2))),
                array_repeat(double('-Infinity'), 2))) AS _ledges""",
        )
    )


def _build_strips(slabs: DataFrame) -> DataFrame:
    """Return one flat row per strip, with its x range, boundary interval end and two side edges."""
    edge_columns = (
        column
        for side in ("_left", "_right")
        for column in (
            f"{side}.x1 AS {side}_x",
            f"{side}.y1 AS {side}_y",
            f"{side}.x2 - {side}.x1 AS {side}_run",
            f"{side}.y2 - {side}.y1 AS {side}_rise",
        )
    )
    strip_ranges = """transform(_ledges, (ledge, i) -> struct(
        ledge[0],
        coalesce(get(_ledges, i + 1)[0], double('Infinity')),
        array_max(flatten(slice(_ledges, 1, i + 1)))))"""
    left_edge_indices = "IF(size(_walls) > 1, sequence(0, size(_walls) - 2, 2), NULL)"
    return (
        slabs.selectExpr("*", f"inline({strip_ranges}) AS (_start, _to, _ledge_end)")
        .selectExpr("*", f"explode({left_edge_indices}) AS _pair")
        .selectExpr("*", "_walls[_pair] AS _left", "_walls[_pair + 1] AS _right")
        .selectExpr(
            "_polygon",
            "_floor",
            "_ceiling",
            "greatest(_start, least(_left.x1, _left.x2)) AS _from",
            "_to",
            "greatest(_right.x1, _right.x2) AS _eastmost",
            "_ledge_end",
            *edge_columns,
        )
        .filter("_from < least(_to, _eastmost)")
    )
