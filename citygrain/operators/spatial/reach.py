"""Exact sums over the sites within a radius of each point, on the sphere.

In dense data each point has many sites in range, so point-site pairs are not materialised as rows.
Points are partitioned into :mod:`.patches`, and each site is replicated to the patches in its
range. A task sorts its sites into thin strips with prefix sums. A circle covers a contiguous range
of a strip, whose total comes from the prefix sums, and only the few sites near the ends of that
range need a distance check. The cost per point therefore grows with the square root of the density.
Points are deduplicated by coordinates before the search.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrain.functions.numbers import total
from citygrain.functions.sphere import EARTH_RADIUS_M, is_valid_lon_lat
from citygrain.operators.columns import union_all
from citygrain.operators.joins import Lookup, join_summary
from citygrain.operators.spatial.patches import (
    ROWS_PER_PATCH,
    Patches,
    to_ecef_coordinates,
)
from citygrain.runtime import checkpoint

_POSITION_COLUMNS = ["longitude", "latitude"]
_TASK_KEYS = ["_patch", "_share"]
# Positions along a strip are looked up in a table of cells, most of which are empty.
_CELLS_PER_SITE = 16
# Points per batch, small enough to keep a strip's computation within the CPU cache.
_BATCH_PLACES = 4096


def with_totals_within(
    points: DataFrame, sites: DataFrame, reach_m: float
) -> DataFrame:
    """Add the sum of each non-coordinate ``sites`` column over the sites at most ``reach_m`` away.

    Both DataFrames must have ``longitude`` and ``latitude``. All points are retained, with zeros if
    no site is in range and nulls if the point's coordinates are invalid. Sites with invalid
    coordinates are ignored. Values must be finite and are summed as doubles, which is exact for
    integers up to 2**53.
    """
    if not 0 < reach_m <= math.pi * EARTH_RADIUS_M:
        raise ValueError("reach_m must be above 0 and at most half way round the Earth")
    value_cols = [name for name in sites.columns if name not in _POSITION_COLUMNS]
    sum_exprs = [total(name).alias(name) for name in value_cols]
    chord = 2 * EARTH_RADIUS_M * math.sin(reach_m / (2 * EARTH_RADIUS_M))
    unique_sites = checkpoint(
        sites.filter(is_valid_lon_lat(*_POSITION_COLUMNS))
        .groupBy(*_POSITION_COLUMNS)
        .agg(*sum_exprs)
    )
    query_points = checkpoint(
        points.groupBy(*_POSITION_COLUMNS).agg(F.count("*").alias("_rows"))
    )
    patches = Patches.cut(
        query_points.filter(is_valid_lon_lat(*_POSITION_COLUMNS)).select(
            *_POSITION_COLUMNS
        ),
        chord,
    )

    # Pre-aggregate the sites in range of an entire patch; any of their positions works for the sum.
    nearby_sites = patches.near(unique_sites, f"{chord}D")
    first_position = (F.first(name).alias(name) for name in _POSITION_COLUMNS)
    aggregated_sites = (
        nearby_sites.filter("_whole").groupBy("_patch").agg(*first_position, *sum_exprs)
    )
    candidates = union_all(
        [nearby_sites.filter("NOT _whole").drop("_whole"), aggregated_sites]
    )

    def compute_partial_totals(point_table: pa.Table, site_table: pa.Table) -> pa.Table:
        weights = np.column_stack(
            [site_table[name].to_numpy() for name in value_cols]
        ).astype(float)
        sums = _sum_weights_within_radius(
            to_ecef_coordinates(point_table),
            to_ecef_coordinates(site_table),
            weights,
            chord,
        )
        return pa.table(
            {name: point_table[name] for name in _POSITION_COLUMNS}
            | dict(zip(value_cols, sums.T))
        )

    grouped_points, candidates = (
        df.groupBy(*_TASK_KEYS) for df in _shard_patches(patches.rows, candidates)
    )
    schema = query_points.selectExpr(
        *_POSITION_COLUMNS, *(f"double(NULL) AS {name}" for name in value_cols)
    ).schema
    partial_totals = grouped_points.cogroup(candidates).applyInArrow(
        compute_partial_totals, schema
    )
    total_exprs = (
        F.when(
            F.expr(is_valid_lon_lat(*_POSITION_COLUMNS)),
            total(name).cast(unique_sites.schema[name].dataType),
        ).alias(name)
        for name in value_cols
    )
    totals = union_all([query_points, partial_totals]).groupBy(*_POSITION_COLUMNS)
    totals = totals.agg(F.sum("_rows").alias("_rows"), *total_exprs)
    return join_summary(points, totals, _POSITION_COLUMNS, weight="_rows").drop("_rows")


def _shard_patches(points: DataFrame, sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash each patch's sites into task-sized shards, and replicate its points to every shard."""
    nb_shards = F.ceil(F.count("*") / ROWS_PER_PATCH.of(sites.sparkSession))
    shard_counts = Lookup.measure(
        sites.groupBy("_patch").agg(nb_shards.alias("_shares"))
    )

    def assign_shards(df: DataFrame, shard_expr: str) -> DataFrame:
        joined_df = shard_counts.join(df, ["_patch"], "true", "inner")
        sharded_df = joined_df.withColumn("_share", F.expr(shard_expr)).drop(
            "_shares", "_side"
        )
        # Both sides derive their key from one table, so Spark needs new aliases to disambiguate it.
        return sharded_df.toDF(*sharded_df.columns)

    return (
        assign_shards(points, "explode(sequence(0L, _shares - 1))"),
        assign_shards(sites, "pmod(xxhash64(longitude, latitude), _shares)"),
    )


def _sum_weights_within_radius(
    points: np.ndarray, sites: np.ndarray, weights: np.ndarray, chord: float
) -> np.ndarray:
    """For each point, sum the ``weights`` of the sites at most ``chord`` away."""
    sums = np.zeros((len(points), weights.shape[1]))
    site_idx, column_idx = np.nonzero(weights)
    nonzero_weights = weights[site_idx, column_idx]
    strip_size = math.isqrt(len(site_idx) // 2) + 1

    # Rotate the axes so that z is vertical, and measure x in cells from the lowest x in range.
    axes = np.linalg.svd(points[:1])[2][::-1]
    points, sites = (
        axes @ (positions - points[0]).T for positions in (points, sites[site_idx])
    )
    nb_cells = _CELLS_PER_SITE * strip_size
    origin = [[points[0].min() - chord], [0], [0]]
    scale = nb_cells / (np.ptp(points[0]) + 2 * chord)
    point_y_order = np.argsort(points[1])
    site_y_order = np.argsort(sites[1])
    points, sites = (points.take(point_y_order, axis=1) - origin) * scale, (
        sites - origin
    ) * scale
    radius = chord * scale
    cell_edges = np.arange(nb_cells + 2.0)

    for strip_start in range(0, len(site_idx), strip_size):
        strip_indices = site_y_order[strip_start : strip_start + strip_size]
        point_start = np.searchsorted(points[1], sites[1, strip_indices[0]] - radius)
        point_end = np.searchsorted(
            points[1], sites[1, strip_indices[-1]] + radius, "right"
        )
        strip_indices = strip_indices[np.argsort(sites[0, strip_indices])]
        strip_weights = np.zeros((len(strip_indices) + 1, sums.shape[1]))
        strip_weights[np.arange(1, len(strip_weights)), column_idx[strip_indices]] = (
            nonzero_weights[strip_indices]
        )
        cell_offsets = np.searchsorted(sites[0, strip_indices], cell_edges)
        strip = _Strip(
            sites.take(strip_indices, axis=1),
            column_idx[strip_indices],
            nonzero_weights[strip_indices],
            cell_offsets,
            strip_weights.cumsum(0),
        )
        for batch_start in range(point_start, point_end, _BATCH_PLACES):
            batch = slice(batch_start, min(batch_start + _BATCH_PLACES, point_end))
            sums[batch] += strip.totals(points[:, batch], radius)
    return sums[np.argsort(point_y_order)]


@dataclass(frozen=True)
class _Strip:
    """The ``sites`` in a narrow range of y, sorted by x.

    Each site contributes its ``weight`` to the output column indexed by ``amount``. ``before[i]``
    is the number of sites before cell ``i``, and ``running[n]`` holds the prefix sums over the
    first ``n`` sites.
    """

    sites: np.ndarray
    amount: np.ndarray
    weight: np.ndarray
    before: np.ndarray
    running: np.ndarray

    def totals(self, points: np.ndarray, radius: float) -> np.ndarray:
        """For each point, sum the weights of this strip's sites within ``radius``."""
        min_yz_sq = max_yz_sq = 0.0
        for point_coords, site_coords in zip(points[1:], self.sites[1:]):
            centre_dist = np.abs(
                point_coords - (site_coords.min() + site_coords.max()) / 2
            )
            half_width = np.ptp(site_coords) / 2
            min_yz_sq, max_yz_sq = (
                min_yz_sq + np.maximum(centre_dist - half_width, 0) ** 2,
                max_yz_sq + (centre_dist + half_width) ** 2,
            )
        outer_dx, inner_dx = (
            np.sqrt(np.maximum(radius**2 - yz_sq, 0))
            for yz_sq in (min_yz_sq, max_yz_sq)
        )
        x = points[0]
        cell_starts = self.before
        cell_ends = self.before[1:]
        outer_start = cell_starts.take((x - outer_dx).astype(int))
        inner_start = cell_ends.take((x - inner_dx).astype(int))
        inner_end = cell_starts.take((x + inner_dx).astype(int))
        outer_end = cell_ends.take((x + outer_dx).astype(int))
        inner_end = np.maximum(inner_start, inner_end)
        sums = self.running.take(inner_end, axis=0)
        sums -= self.running.take(inner_start, axis=0)

        for start, end in ((outer_start, inner_start), (inner_end, outer_end)):
            counts = end - start
            point_idx = np.repeat(np.arange(len(x)), counts)
            site_idx = (end - counts.cumsum()).take(point_idx) + np.arange(
                len(point_idx)
            )
            dist_sq = sum(
                (p.take(point_idx) - s.take(site_idx)) ** 2
                for p, s in zip(points, self.sites)
            )
            flat_idx = point_idx * sums.shape[1] + self.amount.take(site_idx)
            np.add.at(
                sums.reshape(-1),
                flat_idx,
                self.weight.take(site_idx) * (dist_sq <= radius**2),
            )
        return sums
