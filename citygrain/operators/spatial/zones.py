"""Spatially join points, lines and polygons to zones such as districts or census blocks.

Every input row maps to exactly one grid window, so each match is a single equi-join: rows are never
exploded, need no id, and duplicates are preserved. When the index is small enough to broadcast, the
large side is not shuffled and dense areas cause no data skew. Otherwise, skewed join keys are
salted.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrain.functions import geometry, planar, sphere
from citygrain.operators.columns import compute_once, fingerprint
from citygrain.operators.joins import Lookup
from citygrain.operators.spatial import tiles, trapezoids
from citygrain.runtime import checkpoint_and_measure, estimate_input_bytes, memoize

_MIN_BUILD_TASKS = 6
_BYTES_PER_BUILD_TASK = 2**20

# Relative area tolerance for rounding error in degenerate polygons or polygons that only touch.
_EPSILON = 1e-10
_EDGES_PER_BAND = 24

# Tile edges in a shape's latitude range, and a predicate for those that overlap its bounding box.
_LEVEL_EDGES = (
    f"filter(_tile_edges, e -> {planar.spans('e', 'y', '_box.south', '_box.north')})"
)
_IS_NEARBY = f"e -> {planar.spans('e', 'x', '_box.west', '_box.east')}"
# A shape that starts outside a zone still intersects it if it contains or touches a nearby edge. An
# edge chain it does not touch is entirely inside or outside it, so testing one vertex is enough.
_REACHES_BORDER = planar.let(
    "pieces",
    planar.multi_path_edges("flatten(geometry.parts)"),
    f"""(geometry.kind IN {geometry.POLYGONS} AND exists({planar.chain_starts("nearby")},
            border -> {planar.contains_point("pieces", "border.x1", "border.y1")}))
        OR {planar.any_edges_intersect("pieces", "nearby")}""",
)


@dataclass(frozen=True)
class _Layer:
    """Zone outlines with their overall bounding box and grid cell sizes, finest first."""

    outlines: DataFrame
    west: float
    south: float
    east: float
    north: float
    cell_sizes: list[float]


class ZoneIndex:
    """Reusable spatial index over a polygon layer with a unique ``key`` and a WGS84 ``geometry``.

    Points, given by ``longitude`` and ``latitude``, are joined to the zones' :mod:`.trapezoids`.
    Other shapes, given by their ``geometry``, are joined to :mod:`.tiles`. Each index is built
    lazily and reused by all later joins.
    """

    def __init__(self, zones: DataFrame, key: str) -> None:
        self.key = key
        self._layer = memoize(lambda: _measure_layer(zones, key))
        self._trapezoids = memoize(self._build_trapezoids)
        self._tiles = memoize(self._build_tiles)

    def tag_points(self, points: DataFrame, how: str = "left") -> DataFrame:
        """Return one row per point and containing zone; boundaries and holes do not match.

        A ``left`` join keeps an unmatched point once, with a null key; ``inner`` drops it.
        """
        return (
            self._trapezoids().join(points, how).withColumnRenamed("_polygon", self.key)
        )

    def tag_points_once(self, points: DataFrame) -> DataFrame:
        """Return exactly one row per point, with the lowest key among the zones that contain it."""
        has_lower_key = f"_polygon < {self.key}"
        return self._trapezoids().join(
            self.tag_points(points), "left_anti", has_lower_key
        )

    def tag_shapes(self, shapes: DataFrame, how: str = "left") -> DataFrame:
        """Return one row per line or polygon and zone it intersects, boundaries included."""
        tagged = self._join_shapes(shapes, _REACHES_BORDER, how)
        temp_columns = ("_box", *tiles.CELL_COLUMNS, "_tile_edges")
        return tagged.drop(*temp_columns).withColumnRenamed("_polygon", self.key)

    def measure_lines(self, lines: DataFrame) -> DataFrame:
        """Sum the ``length_m`` of the lines inside or on the boundary of each zone that has any."""
        segments = self._with_borders(lines).select(
            "_polygon", "_borders", F.explode(geometry.edges("geometry")).alias("piece")
        )
        length_m = sphere.great_circle_m("piece.x1", "piece.y1", "piece.x2", "piece.y2")
        covered_fraction = (
            f"IF(_borders IS NULL, 1D, {planar.covered_fraction('piece', '_borders')})"
        )
        return (
            compute_once(segments, share=F.expr(covered_fraction))
            .groupBy(F.col("_polygon").alias(self.key))
            .agg(F.expr(f"sum({length_m} * share) AS length_m"))
        )

    def apportion(self, polygons: DataFrame, value_col: str) -> DataFrame:
        """Allocate each polygon's ``value_col`` to zones by intersection area, and sum it per zone.

        Polygons fully inside a zone are pre-aggregated into one row, as are duplicates of a shape
        that crosses its boundary. Each such shape is clipped once, in latitude bands that contain
        few edges.
        """
        needs_clipping = F.col("_borders").isNotNull()
        shapes = (
            compute_once(self._with_borders(polygons), _area=geometry.area("geometry"))
            .filter(f"_area > pow({planar.extent('_box')}, 2) * {_EPSILON}")
            .withColumns(
                {
                    name: F.when(needs_clipping, F.col(name))
                    for name in ("geometry", "_box", "_area")
                }
            )
            .groupBy("_polygon", "geometry", "_box", "_area", "_borders")
            .agg(F.sum(value_col).alias(value_col))
        )
        shapes = compute_once(
            shapes,
            _shape=fingerprint("geometry"),
            _edges=geometry.oriented_edges("geometry"),
        )
        area_fraction = F.expr("IF(far IS NULL, 1D, _overlap / _area)")
        return (
            _with_overlap_terms(_build_edge_pairs(shapes))
            .withColumn("share", area_fraction)
            .groupBy("_polygon", "_shape")
            .agg(
                F.expr("sum(share) AS shares"),
                F.expr(f"sum(share * {value_col}) AS part"),
            )
            .filter(f"shares > {_EPSILON}")
            .groupBy(F.col("_polygon").alias(self.key))
            .agg(F.sum("part").alias(value_col))
        )

    def _build_trapezoids(self) -> trapezoids.Trapezoids:
        layer = self._layer()
        return trapezoids.build_trapezoids(layer.outlines, layer.cell_sizes[0])

    def _build_tiles(self) -> Lookup:
        layer = self._layer()
        sized_outlines = layer.outlines.withColumn(
            "_tile_size", F.explode(F.lit(layer.cell_sizes))
        )
        return tiles.build_tiles(sized_outlines, reach=2)

    def _with_borders(self, shapes: DataFrame) -> DataFrame:
        """Join shapes to candidate zones and add ``_borders``, the zone edges to clip against.

        ``_borders`` is null for a shape that lies fully inside the zone.
        """
        boundary_edges = planar.let(
            "level", _LEVEL_EDGES, f"IF(exists(level, {_IS_NEARBY}), level, NULL)"
        )
        return self._join_shapes(shapes, "true", "inner").withColumn(
            "_borders", F.expr(boundary_edges)
        )

    def _join_shapes(
        self, shapes: DataFrame, boundary_predicate: str, how: str
    ) -> DataFrame:
        """Join each shape to the tiles of a single grid window that fully contains it.

        This is the two-by-two window at its south-west corner, on the finest grid whose cells are
        larger than the shape. The shape's bounding box is clamped to the layer's, so an outlier
        vertex adds no cost. A tile matches if the shape starts inside its zone, or if the tile has
        ``nearby`` edges and the SQL expression ``boundary_predicate`` is true.
        """
        layer = self._layer()
        west = f"greatest(_box.west, {layer.west}D)"
        south = f"greatest(_box.south, {layer.south}D)"
        east = f"least(_box.east, {layer.east}D)"
        north = f"least(_box.north, {layer.north}D)"
        extent = f"greatest({east} - {west}, {north} - {south})"
        when_clauses = " ".join(
            f"WHEN {extent} < {size}D THEN {size}D" for size in layer.cell_sizes
        )
        tile_size = F.expr(f"CASE WHEN _box.west IS NULL THEN NULL {when_clauses} END")
        shapes_with_bbox = compute_once(shapes, _box=geometry.bounding_box("geometry"))
        keyed_shapes = shapes_with_bbox.withColumn("_tile_size", tile_size).selectExpr(
            "*",
            f"floor({west} / _tile_size) AS _tile_x",
            f"floor({south} / _tile_size) AS _tile_y",
        )
        starts_inside = f"""exists(flatten(geometry.parts), path ->
            size(path) > 0 AND {planar.contains_point("level", "path[0].x", "path[0].y")})"""
        matches_boundary = planar.let(
            "nearby",
            f"filter(level, {_IS_NEARBY})",
            f"size(nearby) > 0 AND {boundary_predicate}",
        )
        spatial_predicate = planar.let(
            "level", _LEVEL_EDGES, f"{starts_inside} OR {matches_boundary}"
        )
        return self._tiles().join(
            keyed_shapes,
            tiles.CELL_COLUMNS,
            f"_tile_edges IS NULL OR {spatial_predicate}",
            how,
        )


def _measure_layer(zones: DataFrame, key: str) -> _Layer:
    """Checkpoint the zone outlines and compute their bounding box and grid cell sizes.

    The cell size is derived from the edge count, so the tile index grows only with the layer.
    """
    edge_count = "greatest(sum(array_size(_edges)), 1)"
    width = "(_box.east - _box.west)"
    height = "(_box.north - _box.south)"
    # Indexing zones costs far more than reading them, so repartition even a small layer.
    parallelism = zones.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        parallelism,
        max(_MIN_BUILD_TASKS, estimate_input_bytes(zones) // _BYTES_PER_BUILD_TASK),
    )
    outlines, metrics = checkpoint_and_measure(
        zones.repartition(num_partitions, key).select(
            F.col(key).alias("_polygon"),
            geometry.bounding_box("geometry").alias("_box"),
            geometry.oriented_edges("geometry").alias("_edges"),
        ),
        cell=F.expr(
            f"""greatest(
            sqrt(sum({width} * {height}) / {edge_count}), sum({width} + {height}) / {edge_count})"""
        ),
        **tiles.layer_bbox_aggregates(),
    )
    west, south, east, north = (
        metrics[side] or 0.0 for side in tiles.layer_bbox_aggregates()
    )
    cell_sizes = [2.0 ** round(math.log2(metrics["cell"] or 1.0))]
    while cell_sizes[-1] <= max(east - west, north - south):
        cell_sizes.append(cell_sizes[-1] * 4)
    return _Layer(outlines, west, south, east, north, cell_sizes)


def _build_edge_pairs(shapes: DataFrame) -> DataFrame:
    """Pair each shape edge (``own``) with each zone edge (``far``) in the same latitude band.

    A band spans ``_floor`` to ``_ceiling``. A shape with null ``_borders`` keeps one row, with null
    edges.
    """

    def band_boundary_sql(band_idx: str) -> str:
        latitude = f"_box.south + (_box.north - _box.south) * ({band_idx}) / _bands"
        return f"IF({band_idx} = _bands, _box.north, {latitude})"

    in_band = f"e -> {planar.spans('e', 'y', '_floor', '_ceiling')}"
    min_edge_count = "least(array_size(_edges), array_size(_borders))"
    bands = (
        shapes.selectExpr("*", f"1 + {min_edge_count} DIV {_EDGES_PER_BAND} AS _bands")
        .selectExpr("*", "explode_outer(sequence(0, _bands - 1)) AS _band")
        .selectExpr(
            "*",
            f"{band_boundary_sql('_band')} AS _floor",
            f"{band_boundary_sql('_band + 1')} AS _ceiling",
        )
    )
    shape_edges, zone_edges = (
        F.expr(f"filter({edges_col}, {in_band})")
        for edges_col in ("_edges", "_borders")
    )
    return (
        compute_once(bands, _own=shape_edges, _far=zone_edges)
        .filter("_far IS NULL OR size(_far) > 0 AND size(_own) > 0")
        .withColumn("own", F.explode_outer("_own"))
        .withColumn("far", F.explode_outer("_far"))
    )


def _with_overlap_terms(edge_pairs: DataFrame) -> DataFrame:
    """Add ``_overlap``, the contribution of edges ``own`` and ``far`` to the intersection area.

    It is the signed area between the two edges, over their shared latitude range, where ``far``
    lies east of ``own``. With shells oriented counter-clockwise and holes clockwise, the terms of
    all pairs sum to the intersection area. They are continuous in the coordinates, so shared
    vertices and boundaries need no special handling, and edges west of the whole polygon can be
    skipped.

    The formula is computed in steps because a single expression generates code too large for the
    JIT compiler.
    """

    def x_offset_sql(y: str) -> str:
        zone_dx, shape_dx = (
            f"({y} - {edge}.y1) * _{edge}_slope" for edge in ("far", "own")
        )
        return f"(far.x1 - own.x1) + ({zone_dx} - {shape_dx})"

    slopes = (
        f"try_divide({e}.x2 - {e}.x1, {e}.y2 - {e}.y1) AS _{e}_slope"
        for e in ("far", "own")
    )
    return (
        edge_pairs.selectExpr(
            "*",
            "greatest(least(own.y1, own.y2), least(far.y1, far.y2), _floor) AS _south",
            "least(greatest(own.y1, own.y2), greatest(far.y1, far.y2), _ceiling) AS _north",
        )
        .filter("far IS NULL OR _south < _north")
        .selectExpr("*", *slopes)
        .selectExpr(
            "*",
            f"{x_offset_sql('_south')} AS _gap1",
            f"{x_offset_sql('_north')} AS _gap2",
        )
        .selectExpr(
            "*",
            """-sign(own.y2 - own.y1) * sign(far.y2 - far.y1) * (_north - _south) * CASE
                WHEN _gap1 >= 0 AND _gap2 >= 0 THEN (_gap1 + _gap2) / 2
                WHEN _gap1 <= 0 AND _gap2 <= 0 THEN 0D
                ELSE pow(greatest(_gap1, _gap2), 2) / (2 * abs(_gap2 - _gap1)) END AS _overlap""",
        )
    )
