"""Spatial join of points or lines to polygons when both layers are large.

Grid cells are about as wide as a typical polygon. A much larger polygon is split into thousands of
tiles, which spreads its rows over as many join keys and limits skew. Duplicate polygons are parsed,
tiled and tested once, and skewed cells are salted.

A row can have many candidate tiles. The join condition filters each pair, first with a compiled
bounding box check and then against the tile's edges, so only matches are aggregated.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygrain.functions import geometry, planar
from citygrain.functions.numbers import total
from citygrain.operators.columns import fingerprint, named
from citygrain.operators.joins import Lookup, join_summary, join_onto_spine
from citygrain.operators.spatial import tiles
from citygrain.runtime import checkpoint_and_measure

# A polygon that would span more cells than this moves to a grid that is _GRID_STEP times coarser.
_MAX_CELLS_ACROSS = 256
_GRID_STEP = 16
# Padding around a segment, as a fraction of a cell, to absorb rounding errors near cell corners.
_TRACK_MARGIN = 1e-6
# Lines are first traversed in blocks this many cells wide, so empty blocks can be pruned.
_BLOCK_CELLS = 64
_BOUNDS = {
    f"_bound_{side}": f"_box.{side}" for side in ("west", "south", "east", "north")
}

_EXTENT = planar.extent("_box")
# Size of a numeric key and a fingerprint in a broadcast table.
_MEMBER_BYTES = 160


class Overlay:
    """Grid index over a large layer of polygons.

    Each feature has GeoJSON text in ``geom_json`` and a unique numeric ``key``.
    """

    def __init__(self, features: DataFrame, key: str) -> None:
        self.key = key
        # Duplicate geometries share a fingerprint, which is used as the polygon id in the tiles.
        polygon_id = fingerprint("geom_json").alias("_polygon")
        unique_geometries = features.groupBy("geom_json").agg(
            F.count("*").alias("_copies"),
            geometry.from_geojson("geom_json", geometry.POLYGONS).alias("geometry"),
        )
        self._outlines, metrics = checkpoint_and_measure(
            unique_geometries.select(
                polygon_id,
                "_copies",
                geometry.bounding_box("geometry").alias("_box"),
                geometry.edges("geometry").alias("_edges"),
            ),
            members=total("_copies"),
            typical=F.expr(f"avg(log2({_EXTENT}))"),
            largest=F.expr(f"max({_EXTENT})"),
            **tiles.layer_bbox_aggregates(),
        )
        key_to_polygon = features.select(key, polygon_id)
        self._members = Lookup(key_to_polygon, metrics["members"] * _MEMBER_BYTES)
        self._box = {
            side: metrics[side] or 0.0 for side in tiles.layer_bbox_aggregates()
        }
        self._cell_sizes = [2.0 ** math.ceil(metrics["typical"] or 0.0)]
        while self._cell_sizes[-1] * _MAX_CELLS_ACROSS < (metrics["largest"] or 0.0):
            self._cell_sizes.append(self._cell_sizes[-1] * _GRID_STEP)

        tile_size_cases = " ".join(
            f"WHEN {_EXTENT} <= {size * _MAX_CELLS_ACROSS}D THEN {size}D"
            for size in self._cell_sizes
        )
        polygons = self._outlines.selectExpr(
            "*", f"CASE {tile_size_cases} END AS _tile_size"
        )
        bounds = {name: F.col(side) for name, side in _BOUNDS.items()}
        self._tiles = tiles.build_tiles(
            polygons.withColumns(bounds), carry=list(_BOUNDS)
        )

    def aggregate_points(self, points: DataFrame, **aggregates: Column) -> DataFrame:
        """Compute ``aggregates`` over the points strictly inside each polygon; null if it has none.

        Pre-aggregate duplicate points into a count column, so that a location with millions of
        them costs no more than any other.
        """
        valid_points = points.filter("abs(longitude + latitude) < double('Infinity')")
        point_cells = self._on_each_grid(valid_points).selectExpr(
            "*",
            "floor(longitude / _tile_size) AS _tile_x",
            "floor(latitude / _tile_size) AS _tile_y",
        )
        on_boundary = (
            f"exists(_tile_edges, e -> {planar.on_edge('e', 'longitude', 'latitude')})"
        )
        is_inside = f"""longitude > _bound_west AND longitude < _bound_east
            AND latitude > _bound_south AND latitude < _bound_north
            AND (_tile_edges IS NULL
                OR {planar.contains_point("_tile_edges", "longitude", "latitude")} AND NOT {on_boundary})"""
        pairs = self._tiles.join(point_cells, tiles.CELL_COLUMNS, is_inside, "inner")
        polygon_aggregates = join_onto_spine(
            self._outlines.select("_polygon", "_copies"),
            [pairs.groupBy("_polygon").agg(*named(aggregates))],
            "_polygon",
        )
        feature_aggregates = join_summary(
            self._members.table, polygon_aggregates, ["_polygon"], weight="_copies"
        )
        return feature_aggregates.select(self.key, *aggregates)

    def pairs_with_lines(self, lines: DataFrame, line_key: str) -> DataFrame:
        """Return the distinct key pairs of the lines and polygons that intersect."""
        # A path that does not touch the boundary intersects the polygon only if it starts inside.
        intersects = f"""{planar.spans("_piece", "x", "_bound_west", "_bound_east")}
            AND {planar.spans("_piece", "y", "_bound_south", "_bound_north")}
            AND IF(_tile_edges IS NULL, _starts,
                exists(_tile_edges, e -> {planar.touch("_piece", "e")})
                OR _starts AND {planar.contains_point("_tile_edges", "_piece.x1", "_piece.y1")})"""
        matches = self._tiles.join(
            self._tracks(lines, line_key), tiles.CELL_COLUMNS, intersects, "inner"
        )
        pairs = matches.select(line_key, "_polygon").distinct()
        return self._members.join(pairs, ["_polygon"], "true", "inner").select(
            line_key, self.key
        )

    def _on_each_grid(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_tile_size", F.explode(F.lit(self._cell_sizes)))

    def _tracks(self, lines: DataFrame, line_key: str) -> DataFrame:
        """Explode lines to one row per segment (``_piece``) and grid cell that it crosses.

        Blocks without tiles are skipped. ``_starts`` flags the row with a path's first vertex.
        """
        paths = F.explode(F.flatten("geometry.parts")).alias("_path")
        segments = lines.select(line_key, paths).selectExpr(
            line_key, f"posexplode({planar.path_edges('_path')}) AS (_piece_no, _piece)"
        )
        block_size = f"(_tile_size * {_BLOCK_CELLS})"
        layer_bounds = {
            side: f"floor({value}D / {block_size})" for side, value in self._box.items()
        }
        occupied_blocks = self._tiles.table.selectExpr(
            "_tile_size",
            *(f"floor(_tile_{a} / {_BLOCK_CELLS}) AS _block_{a}" for a in "xy"),
        ).distinct()
        blocks = _explode_crossed_cells(
            self._on_each_grid(segments), "_block", block_size, layer_bounds
        ).join(
            Lookup(occupied_blocks, self._tiles.size_bytes).hinted,
            occupied_blocks.columns,
            "left_semi",
        )
        west, south = (f"_block_{axis} * {_BLOCK_CELLS}" for axis in "xy")
        max_offset = _BLOCK_CELLS - 1
        block_bounds = {
            "west": west,
            "south": south,
            "east": f"{west} + {max_offset}",
            "north": f"{south} + {max_offset}",
        }
        is_path_start = """_piece_no = 0
            AND floor(_piece.x1 / _tile_size) = _tile_x
            AND floor(_piece.y1 / _tile_size) = _tile_y"""
        cells = _explode_crossed_cells(blocks, "_tile", "_tile_size", block_bounds)
        return cells.selectExpr(
            line_key, "_piece", *tiles.CELL_COLUMNS, f"{is_path_start} AS _starts"
        )


def _explode_crossed_cells(
    segments: DataFrame, prefix: str, cell_size: str, bounds: dict[str, str]
) -> DataFrame:
    """Explode each segment to the cells (``<prefix>_x``, ``<prefix>_y``) it crosses in ``bounds``.

    Scanning one grid row at a time keeps the cell count of a long diagonal linear in its length,
    whereas covering its bounding box would be quadratic.
    """

    def explode_cell_range(low: str, high: str, low_side: str, high_side: str) -> str:
        first = f"floor(greatest({low} / {cell_size} - {_TRACK_MARGIN}D, {bounds[low_side]}))"
        last = f"floor(least({high} / {cell_size} + {_TRACK_MARGIN}D, {bounds[high_side]}))"
        return f"explode(IF({first} <= {last}, sequence({first}, {last}), NULL))"

    south = "least(_piece.y1, _piece.y2)"
    north = "greatest(_piece.y1, _piece.y2)"

    def interpolate_x(y: str, x_if_horizontal: str) -> Column:
        dy = f"least({north}, greatest({south}, {y})) - _piece.y1"
        dx = f"try_divide({dy}, _piece.y2 - _piece.y1) * (_piece.x2 - _piece.x1)"
        return F.expr(f"coalesce(_piece.x1 + {dx}, {x_if_horizontal})")

    x_crossings = {
        "_enters": interpolate_x(f"{prefix}_y * {cell_size}", "_piece.x1"),
        "_leaves": interpolate_x(f"({prefix}_y + 1) * {cell_size}", "_piece.x2"),
    }
    cell_x_expr = explode_cell_range(
        "least(_enters, _leaves)", "greatest(_enters, _leaves)", "west", "east"
    )
    grid_rows = segments.selectExpr(
        "*", f"{explode_cell_range(south, north, 'south', 'north')} AS {prefix}_y"
    )
    return grid_rows.withColumns(x_crossings).selectExpr(
        "*", f"{cell_x_expr} AS {prefix}_x"
    )
