"""Exact k-nearest-neighbour (kNN) search over recent events in the same group.

Events with the same group, location and day are deduplicated into one query and contribute at most
``k`` candidates. Both are spatially partitioned into :mod:`.patches`, and each query searches its
own partition first. The local result bounds its search radius, so only queries near a boundary
search other partitions. Candidate pairs are evaluated within each task: at most ``k`` results per
search are shuffled, regardless of point density.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citygrain.functions.sphere import EARTH_RADIUS_M, is_valid_lon_lat
from citygrain.operators.columns import union_all
from citygrain.operators.joins import Lookup, estimate_table_bytes
from citygrain.operators.spatial.patches import (
    Patches,
    with_outside_cube_flag,
    to_ecef_coordinates,
)
from citygrain.runtime import materialize_and_measure

_POSITION_COLUMNS = ["longitude", "latitude"]
_QUERY_COLUMNS = [*_POSITION_COLUMNS, "_day", "_kind"]
# Fields of the neighbour struct, in sort key order.
_RESULT_COLUMNS = ["distance_m", "_age", "_id", "_value"]
# Target number of candidate pairs that a task evaluates per batch.
_BATCH_PAIRS = 2**18
# At a task's initial radius, a candidate shares its grid cell with at most this many times k
# candidates from other locations, on average.
_DENSITY_THRESHOLD = 6
_MIN_RADIUS_M = 1e-7
# Cell and day are bit-packed into one integer key. Wraparound collisions only add candidate pairs.
_AXIS_BITS, _DAY_BITS = 13, 24


@dataclass(frozen=True)
class RecentNeighbours:
    """Find the ``k`` nearest events within ``reach_m`` that occurred 1 to ``days`` days earlier."""

    k: int
    reach_m: float
    days: int

    def __post_init__(self) -> None:
        if min(self.k, self.reach_m, self.days) <= 0:
            raise ValueError("k, reach_m and days must be positive")

    def attach(
        self,
        events: DataFrame,
        id_col: str,
        date_col: str,
        group_cols: Sequence[str],
        value_col: str,
    ) -> DataFrame:
        """Add a ``neighbours`` array of rank, ``id_col``, ``value_col`` and distance, nearest first.

        Neighbours must match on ``group_cols``, using null-safe equality. Distance ties are broken
        by latest date, then lowest id. Events with a null date or invalid coordinates are dropped.
        """
        events = events.filter(
            f"{is_valid_lon_lat(*_POSITION_COLUMNS)} AND {date_col} IS NOT NULL"
        ).withColumns(
            {"_kind": F.to_json(F.struct(*group_cols)), "_day": F.unix_date(date_col)}
        )
        events, metrics = materialize_and_measure(
            events, rows=F.count("*"), size=estimate_table_bytes(events)
        )
        queries = events.groupBy(*_QUERY_COLUMNS).agg(F.count("*").alias("_rows"))
        row_number = F.row_number().over(
            Window.partitionBy(*_QUERY_COLUMNS).orderBy("_id")
        )
        candidates = (
            events.selectExpr(
                *_QUERY_COLUMNS, f"{id_col} AS _id", f"{value_col} AS _value"
            )
            .withColumn("_place", row_number)
            .filter(F.col("_place") <= self.k)
            .drop("_place")
        )
        knn_lookup = Lookup(
            self._answers(queries, candidates), (self.k + 1) * metrics["size"]
        )
        neighbours = f"""transform(_found, (near, place) -> struct(
            place + 1 AS rank, near._id AS {id_col}, near._value AS {value_col},
            near.distance_m AS distance_m))"""
        return (
            knn_lookup.attach(
                events, _QUERY_COLUMNS, F.try_divide("_rows", F.lit(metrics["rows"]))
            )
            .withColumn("neighbours", F.expr(neighbours))
            .drop("_kind", "_day", "_rows", "_found")
        )

    def _answers(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return each query with its neighbours from its own and nearby partitions in ``_found``."""
        patches = Patches.cut(
            _materialize_to_parquet(union_all([queries, candidates])),
            self.reach_m,
            by=["_kind"],
            _first=F.min("_day"),
            _last=F.max("_day"),
        )
        candidates = patches.rows.filter("_rows IS NULL")
        max_radius = F.lit(float(self.reach_m))
        queries = patches.rows.filter("_rows IS NOT NULL").withColumn(
            "_radius", max_radius
        )
        radius_bound = F.coalesce(F.get("_found.distance_m", self.k - 1), max_radius)
        local_results = self._search(queries, candidates).withColumn(
            "_radius", radius_bound
        )
        local_results = _materialize_to_parquet(
            with_outside_cube_flag(local_results, "_radius")
        )

        boundary_results = local_results.filter("_outside")
        cross_partition_queries = patches.near(
            boundary_results.selectExpr(*_QUERY_COLUMNS, "_radius", "_patch AS _home"),
            "_radius",
            f"_patch != _home AND _day > _first AND _day - {self.days} <= _last",
        )
        top_k = F.slice(F.sort_array(F.flatten(F.collect_list("_found"))), 1, self.k)
        merged = (
            union_all(
                [
                    boundary_results,
                    self._search(cross_partition_queries, candidates).filter(
                        "size(_found) > 0"
                    ),
                ]
            )
            .groupBy(*_QUERY_COLUMNS)
            .agg(F.max("_rows").alias("_rows"), top_k.alias("_found"))
        )
        return union_all(
            [
                local_results.filter("NOT _outside").select(*merged.columns),
                _materialize_to_parquet(merged),
            ]
        )

    def _search(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Add ``_found``, each query's top ``k`` candidates within its ``_radius`` and ``_patch``."""

        def search_partition(
            query_table: pa.Table, candidate_table: pa.Table
        ) -> pa.Table:
            sort_keys = [("_day", "descending"), ("_id", "ascending")]
            candidate_table = candidate_table.sort_by(
                sort_keys, null_placement="at_start"
            )
            query_idx, candidate_idx, distance = self._nearest(
                query_table, candidate_table
            )
            age_days = (
                query_table["_day"].to_numpy()[query_idx]
                - candidate_table["_day"].to_numpy()[candidate_idx]
            )
            payload = (
                candidate_table[name].take(candidate_idx).combine_chunks()
                for name in ("_id", "_value")
            )
            neighbours = pa.StructArray.from_arrays(
                [distance, age_days, *payload], _RESULT_COLUMNS
            )
            offsets = np.searchsorted(query_idx, np.arange(len(query_table) + 1))
            return query_table.append_column(
                "_found", pa.ListArray.from_arrays(offsets, neighbours)
            )

        # Both sides share a lineage, so re-alias the columns to avoid ambiguous references.
        columns = ("_patch", *_POSITION_COLUMNS, "_day", "_id", "_value")
        candidates = candidates.select(*columns).toDF(*columns)
        result_field = (
            "array(struct(0D AS distance_m, 0 AS _age, _id, _value)) AS _found"
        )
        schema = queries.schema.toNullable().add(
            candidates.selectExpr(result_field).schema.toNullable()[0]
        )
        cogrouped = queries.groupBy("_patch").cogroup(candidates.groupBy("_patch"))
        return cogrouped.applyInArrow(search_partition, schema)

    def _nearest(self, queries: pa.Table, candidates: pa.Table) -> list[np.ndarray]:
        """Return the query index, candidate index and distance of each match, by query and rank.

        Candidates must be sorted in tie-breaking order. The search starts at a radius that contains
        only a few candidates, and expands only for queries with fewer than ``k`` matches.
        """
        result_batches = [[np.empty(0, int), np.empty(0, int), np.empty(0)]]
        if not len(queries) or not len(candidates):
            return result_batches[0]
        query_xyz = to_ecef_coordinates(queries)
        candidate_xyz = to_ecef_coordinates(candidates)
        query_lon_lat, candidate_lon_lat = (
            [t[n].to_numpy().astype(float) for n in _POSITION_COLUMNS]
            for t in (queries, candidates)
        )
        query_days, candidate_days = (
            table["_day"].to_numpy().astype(int) for table in (queries, candidates)
        )
        max_radius = queries["_radius"].to_numpy()
        expiry_days = self._until(*candidate_lon_lat, candidate_days)
        unique_days, day_idx = np.unique(candidate_days, return_inverse=True)
        day_ranges = np.searchsorted(
            unique_days, np.column_stack([query_days - self.days, query_days])
        )

        pending = np.flatnonzero(day_ranges[:, 0] < day_ranges[:, 1])
        radius = self._first_radius(candidate_xyz)
        while len(pending):
            is_complete = max_radius <= radius
            for query_idx, candidate_idx in _iter_candidate_pairs(
                query_xyz[pending], day_ranges[pending], candidate_xyz, day_idx, radius
            ):
                query_idx = pending[query_idx]
                is_active = query_days[query_idx] <= expiry_days[candidate_idx]
                query_idx, candidate_idx = (
                    query_idx[is_active],
                    candidate_idx[is_active],
                )
                distance = _great_circle_m(
                    *(c[query_idx] for c in query_lon_lat),
                    *(c[candidate_idx] for c in candidate_lon_lat),
                )
                matches = np.flatnonzero(
                    distance <= np.minimum(max_radius[query_idx], radius)
                )
                is_complete[
                    query_idx[
                        matches[_rank_within_runs(query_idx[matches]) == self.k - 1]
                    ]
                ] = True
                matches = matches[is_complete[query_idx[matches]]]
                matches = matches[
                    np.lexsort(
                        (candidate_idx[matches], distance[matches], query_idx[matches])
                    )
                ]
                top_k = matches[_rank_within_runs(query_idx[matches]) < self.k]
                result_batches.append(
                    [query_idx[top_k], candidate_idx[top_k], distance[top_k]]
                )
            pending = pending[~is_complete[pending]]
            radius = 2 * radius
        columns = [np.concatenate(column) for column in zip(*result_batches)]
        query_order = np.argsort(columns[0], kind="stable")
        return [column[query_order] for column in columns]

    def _until(
        self, lon: np.ndarray, lat: np.ndarray, candidate_days: np.ndarray
    ) -> np.ndarray:
        """Return the last query day on which each candidate is eligible.

        A candidate expires early once ``k`` others at the same location outrank it.
        """
        location_order = np.lexsort((lat, lon))
        expiry_days = candidate_days + self.days
        higher_ranked = location_order[: -self.k]
        lower_ranked = location_order[self.k :]
        same_location = (lon[higher_ranked] == lon[lower_ranked]) & (
            lat[higher_ranked] == lat[lower_ranked]
        )
        expiry_days[lower_ranked[same_location]] = np.minimum(
            expiry_days[lower_ranked[same_location]],
            candidate_days[higher_ranked[same_location]],
        )
        return expiry_days

    def _first_radius(self, candidate_xyz: np.ndarray) -> float:
        def estimate_density(radius: float) -> float:
            _, counts = np.unique(
                _cell_key(np.floor(candidate_xyz / (2 * radius))), return_counts=True
            )
            return counts @ counts / len(candidate_xyz)

        radius, max_density = (
            self.reach_m,
            estimate_density(_MIN_RADIUS_M) + _DENSITY_THRESHOLD * self.k,
        )
        while radius > _MIN_RADIUS_M and estimate_density(radius) > max_density:
            radius /= 2
        return radius


def _materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to Parquet, which uses far less storage than a checkpoint."""
    return materialize_and_measure(df, rows=F.count("*"))[0]


def _iter_candidate_pairs(
    query_xyz: np.ndarray,
    day_ranges: np.ndarray,
    candidate_xyz: np.ndarray,
    day_idx: np.ndarray,
    radius: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, candidate) index pairs.

    Each query is paired with the candidates in its date range that lie in the eight grid cells
    covering its search sphere. A query's pairs are contiguous and never split across batches.
    """
    cell_size = 2.002 * radius + _MIN_RADIUS_M
    keys = _cell_key(np.floor(candidate_xyz / cell_size)) + day_idx
    key_order = np.argsort(keys)
    keys, min_cells = keys[key_order], np.floor(query_xyz / cell_size - 0.5)
    # Sort the probes to improve cache locality in the binary search.
    probe_order = np.argsort(_cell_key(min_cells) + day_ranges[:, 0])
    min_cells, day_ranges = min_cells[probe_order], day_ranges[probe_order]
    probe_keys = np.stack(
        [_cell_key(min_cells + offset) for offset in product((0, 1), repeat=3)]
    )
    starts, ends = (
        np.searchsorted(keys, probe_keys + bound).T for bound in day_ranges.T
    )
    pair_counts = (ends - starts).sum(axis=1)
    batch_splits = np.flatnonzero(np.diff(np.cumsum(pair_counts) // _BATCH_PAIRS)) + 1
    for lo, hi in pairwise([0, *batch_splits, len(probe_order)]):
        sizes = (ends[lo:hi] - starts[lo:hi]).ravel()
        key_idx = np.repeat(ends[lo:hi].ravel() - np.cumsum(sizes), sizes) + np.arange(
            sizes.sum()
        )
        yield np.repeat(probe_order[lo:hi], pair_counts[lo:hi]), key_order[key_idx]


def _cell_key(cells: np.ndarray) -> np.ndarray:
    x, y, z = cells.astype(int).T & (2**_AXIS_BITS - 1)
    return ((x << _AXIS_BITS | y) << _AXIS_BITS | z) << _DAY_BITS


def _rank_within_runs(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based rank within its run of consecutive equal values."""
    indices = np.arange(len(group_ids))
    return indices - np.maximum.accumulate(
        np.where(np.diff(group_ids, prepend=-1), indices, 0)
    )


def _great_circle_m(
    lon1: np.ndarray, lat1: np.ndarray, lon2: np.ndarray, lat2: np.ndarray
) -> np.ndarray:
    hav_lat, hav_lon = (
        np.sin(np.radians(delta) / 2) ** 2 for delta in (lat2 - lat1, lon2 - lon1)
    )
    haversine = hav_lat + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * hav_lon
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.clip(haversine, 0, 1)))
