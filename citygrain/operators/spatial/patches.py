"""Partition positions on the sphere into patches that each fit one task, regardless of density.

A patch is the set of rows inside a cube in Earth-centred (ECEF) coordinates, so the poles and the
antimeridian need no special handling. Cubes over the row limit are subdivided repeatedly.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygrain.functions.sphere import EARTH_RADIUS_M
from citygrain.operators.columns import named
from citygrain.operators.joins import Lookup, estimate_table_bytes
from citygrain.operators.spatial.nearest import with_ecef_coordinates
from citygrain.runtime import Limit, checkpoint_and_measure

# Maximum rows per patch. Rows at the same location are never split, so they can exceed it.
ROWS_PER_PATCH = Limit("spark.citygrain.rowsPerPatch", 250_000)

_POSITION_COLUMNS = ["longitude", "latitude"]
_AXES = "xyz"
_ECEF_COLUMNS = [f"_at_{axis}" for axis in _AXES]
_CUBE_COLUMNS = [f"_cube_{axis}" for axis in _AXES]
_BBOX_COLUMNS = [f"_{end}_{axis}" for end in ("low", "high") for axis in _AXES]
# Well above floating-point rounding error. Positions closer than this count as one location.
_TOLERANCE_M = 1e-6


@dataclass(frozen=True)
class Patches:
    """Spatially partitioned ``rows`` and the bounding ``boxes`` of their patches.

    Each row has its patch id in ``_patch`` and the side length of its cube in ``_side``.
    """

    rows: DataFrame
    boxes: Lookup
    by: Sequence[str]
    widest_m: float

    @classmethod
    def cut(
        cls, df: DataFrame, reach_m: float, by: Sequence[str] = (), **aggregates: Column
    ) -> "Patches":
        """Partition ``df`` into patches, for searches with a radius of up to ``reach_m``.

        ``df`` must be materialised and have valid coordinates. The rows of a patch share their
        values in the ``by`` columns, which must not be null. ``aggregates`` are computed per patch
        and stored with its bounding box.
        """
        max_rows = ROWS_PER_PATCH.of(df.sparkSession)
        # Side lengths are powers of two, so that smaller cubes nest exactly in larger ones.
        max_side_m = 2.0 ** math.ceil(math.log2(max(2 * reach_m, 1)))
        extent = (
            f"greatest({', '.join(f'_high_{axis} - _low_{axis}' for axis in _AXES)})"
        )
        next_side = f"""IF(_count > {max_rows} AND {extent} > {_TOLERANCE_M}D,
            least(_side / 2, pow(2, floor(log2({extent} * sqrt({max_rows} / _count))))), NULL)"""
        cube_keys = [*by, "_side", *_CUBE_COLUMNS]
        indexed_df = with_ecef_coordinates(df, *_POSITION_COLUMNS, "_at").withColumn(
            "_side", F.lit(max_side_m)
        )
        while True:
            indexed_df = indexed_df.withColumns(_cube_indices(F.col("_side")))
            boxes = indexed_df.groupBy(*cube_keys).agg(
                F.count("*").alias("_count"),
                *(F.min(f"_at_{axis}").alias(f"_low_{axis}") for axis in _AXES),
                *(F.max(f"_at_{axis}").alias(f"_high_{axis}") for axis in _AXES),
                *named(aggregates),
            )
            boxes, metrics = checkpoint_and_measure(
                boxes.selectExpr(
                    "*",
                    f"{next_side} AS _finer",
                    "monotonically_increasing_id() _patch",
                ),
                size=estimate_table_bytes(boxes),
                crowded=F.count("_finer"),
            )
            cube_lookup = Lookup(
                boxes.select(*cube_keys, "_finer", "_patch"), metrics["size"]
            )
            indexed_df = cube_lookup.join(indexed_df, cube_keys, "true", "inner")
            if not metrics["crowded"]:
                break
            indexed_df = indexed_df.withColumn("_side", F.coalesce("_finer", "_side"))
            indexed_df = indexed_df.drop("_finer", "_patch")

        boxes = boxes.select(*by, "_patch", *_BBOX_COLUMNS, *aggregates)
        padded_radius = f"{reach_m + _TOLERANCE_M}D"
        for axis in _AXES:
            bounds = (
                f"_low_{axis} - {padded_radius}",
                f"_high_{axis} + {padded_radius}",
            )
            first, last = (
                F.expr(f"floor(({bound}) / {max_side_m}D)") for bound in bounds
            )
            boxes = boxes.withColumn(
                f"_cube_{axis}", F.explode(F.sequence(first, last))
            )
        df = indexed_df.select(*df.columns, "_patch", "_side")
        return cls(df, Lookup.measure(boxes), by, max_side_m)

    def near(
        self, points: DataFrame, radius: str, condition: str = "true"
    ) -> DataFrame:
        """Return one row per point and ``_patch`` whose bounding box is within ``radius`` of it.

        ``radius`` is a SQL expression for a Euclidean distance, at most the ``reach_m`` passed to
        :meth:`cut`. ``_whole`` is true if the entire patch is within it. The SQL ``condition`` can
        filter patches by their aggregates.
        """

        def build_norm_sql(delta_template: str) -> str:
            deltas = (delta_template.format(axis) for axis in _AXES)
            return f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})"

        min_distance = build_norm_sql(
            "greatest(_low_{0} - _at_{0}, _at_{0} - _high_{0}, 0D)"
        )
        max_distance = build_norm_sql(
            "greatest(_at_{0} - _low_{0}, _high_{0} - _at_{0})"
        )
        indexed_df = with_ecef_coordinates(
            points, *_POSITION_COLUMNS, "_at"
        ).withColumns(_cube_indices(F.lit(self.widest_m)))
        join_condition = (
            f"{min_distance} <= {radius} + {_TOLERANCE_M}D AND ({condition})"
        )
        return self.boxes.join(
            indexed_df, [*self.by, *_CUBE_COLUMNS], join_condition, "inner"
        ).select(
            *points.columns,
            "_patch",
            F.expr(f"{max_distance} < {radius} - {_TOLERANCE_M}D AS _whole"),
        )


def with_outside_cube_flag(df: DataFrame, radius: str) -> DataFrame:
    """Add ``_outside``: whether the SQL ``radius`` around a row extends beyond its patch's cube."""
    padded_radius = f"({radius} + {_TOLERANCE_M}D)"
    crossings = (
        f"floor(({coord} - {padded_radius}) / _side) < floor(({coord} + {padded_radius}) / _side)"
        for coord in _ECEF_COLUMNS
    )
    ecef_df = with_ecef_coordinates(df, *_POSITION_COLUMNS, "_at")
    return ecef_df.select(*df.columns, F.expr(" OR ".join(crossings)).alias("_outside"))


def to_ecef_coordinates(table: pa.Table) -> np.ndarray:
    """Convert an Arrow table's positions to an ``(n, 3)`` array of ECEF coordinates in metres."""
    lon, lat = (
        np.radians(table[name].to_numpy().astype(float)) for name in _POSITION_COLUMNS
    )
    unit_xyz = [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    return EARTH_RADIUS_M * np.column_stack(unit_xyz)


def _cube_indices(side_length: Column) -> dict[str, Column]:
    return {
        cube_col: F.floor(F.col(coord) / side_length)
        for cube_col, coord in zip(_CUBE_COLUMNS, _ECEF_COLUMNS)
    }
