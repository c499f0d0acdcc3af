"""Index polygons as self-contained grid tiles for evaluating spatial predicates.

A tile pairs one polygon with one square window of the grid. If the polygon covers the window, the
tile stores no edges and anything in the window matches without a geometric test. If the boundary
crosses the window, the tile stores only the edges that a ray cast east from the window can
intersect. Windows outside the polygon have no tile. A predicate therefore scans the edges of at
most one grid row instead of the whole outline.

Cell sizes are powers of two. Dividing by them is exact in floating point, so both sides of a join
always map a coordinate to the same cell.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygrain.functions import planar
from citygrain.operators.columns import compute_once
from citygrain.operators.joins import Lookup

CELL_COLUMNS = ("_tile_size", "_tile_x", "_tile_y")


def layer_bbox_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for the bounding box of all outlines in a layer."""
    return {
        "west": F.min("_box.west"),
        "south": F.min("_box.south"),
        "east": F.max("_box.east"),
        "north": F.max("_box.north"),
    }


def split_into_bands(outlines: DataFrame, reach: int = 1) -> DataFrame:
    """Explode outlines by grid row, adding ``_south``/``_north`` bounds and the ``_band`` edges."""
    grid_rows = outlines.selectExpr(
        "*", f"{_explode_cells_sql('_box.south', '_box.north', reach)} AS _tile_y"
    )
    south = F.expr("_tile_y * _tile_size")
    north = F.expr(f"(_tile_y + {reach}) * _tile_size")
    return compute_once(grid_rows, _south=south, _north=north).selectExpr(
        "* EXCEPT (_box, _edges)",
        f"filter(_edges, e -> {planar.spans('e', 'y', '_south', '_north')}) AS _band",
    )


def build_tiles(
    outlines: DataFrame, reach: int = 1, carry: Sequence[str] = ()
) -> Lookup:
    """Build a polygon tile index with windows of ``reach`` by ``reach`` cells.

    Each input row has a ``_polygon`` id, ``_box``, ``_edges`` and ``_tile_size``. Each tile has the
    polygon id, the :data:`CELL_COLUMNS` of its window's south-west cell, the pass-through columns
    in ``carry`` and ``_tile_edges``, which is null for a fully covered window. Empty polygons
    produce no tiles.
    """
    west = "(_tile_x * _tile_size)"
    east = f"((_tile_x + {reach}) * _tile_size)"
    x_coords = "concat(_band.x1, _band.x2)"
    # Explodes to the edges for a boundary window, null for an interior window, and no row otherwise.
    tile_edges = planar.let(
        "ahead",
        f"filter(_band, e -> {planar.spans('e', 'x', low='_west')})",
        f"""CASE WHEN array_min(concat(ahead.x1, ahead.x2)) <= {east} THEN array(ahead)
                 WHEN {planar.contains_point("ahead", "_west", "_south")} THEN array(NULL) END""",
    )
    tile_x = _explode_cells_sql(
        f"array_min({x_coords})", f"array_max({x_coords})", reach
    )
    windows = split_into_bands(outlines, reach).selectExpr("*", f"{tile_x} AS _tile_x")
    return Lookup.measure(
        compute_once(windows, _west=F.expr(west)).selectExpr(
            "_polygon", *CELL_COLUMNS, *carry, f"explode({tile_edges}) AS _tile_edges"
        )
    )


def _explode_cells_sql(low: str, high: str, reach: int) -> str:
    """Return SQL that emits one row per cell whose window overlaps ``low`` to ``high``."""
    return f"explode(sequence(floor({low} / _tile_size) - {reach - 1}, floor({high} / _tile_size)))"
