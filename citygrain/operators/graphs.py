"""Iterative graph algorithms, checkpointed so that executor loss recomputes at most one step."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citygrain.operators.columns import union_all
from citygrain.operators.joins import Lookup
from citygrain.runtime import (
    Limit,
    checkpoint,
    checkpoint_and_measure,
    materialize_and_measure,
)

# Maximum number of edges that one task labels in memory.
EDGES_PER_TASK = Limit("spark.citygrain.edgesPerTask", 2_000_000)
# Below this many edges, a separate task is not worth the overhead.
_MIN_EDGES_PER_TASK = 100_000
_LABEL_BYTES = 64


def connected_components(edges: DataFrame, locality: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` of the undirected (``src``, ``dst``) edges with a ``component`` id.

    Each pass range-partitions the edges, finds the components within each partition, and contracts
    them to a pseudo-randomly chosen member. This removes at least a quarter of the nodes on
    average, regardless of the graph's diameter or degrees (Bögeholz, Brand and Todor, *In-database
    connected component analysis*, 2020). If sorting by the ``locality`` columns co-locates
    neighbours, the first pass removes nearly all nodes. The component id is an arbitrary member.
    """
    spark = edges.sparkSession
    labels_by_pass: list[Lookup] = []
    while True:
        edges, metrics = materialize_and_measure(edges, edges=F.count("*"))
        num_tasks = max(
            math.ceil(metrics["edges"] / EDGES_PER_TASK.of(spark)),
            min(
                spark.sparkContext.defaultParallelism,
                metrics["edges"] // _MIN_EDGES_PER_TASK,
            ),
            1,
        )
        order = [*(() if labels_by_pass else locality), "src", "dst"]
        ranges = (
            edges.repartitionByRange(num_tasks, *order)
            if num_tasks > 1
            else edges.coalesce(1)
        )
        memberships = _contract_edges(ranges, seed=len(labels_by_pass))
        leaders = memberships.select("node", "leader").distinct()
        labels_by_pass.append(Lookup(leaders, 2 * metrics["edges"] * _LABEL_BYTES))
        if num_tasks == 1:
            break
        edges = (
            memberships.selectExpr("leader AS src", "root AS node")
            .distinct()
            .join(leaders, "node")
            .selectExpr("src", "leader AS dst")
            .filter("src != dst")
            .distinct()
        )

    labels = labels_by_pass.pop()
    for previous in reversed(labels_by_pass):
        joined = previous.table.join(
            labels.hinted.toDF("leader", "later"), "leader", "left"
        )
        labels = Lookup(
            joined.selectExpr("node", "coalesce(later, leader) AS leader"),
            previous.size_bytes,
        )
    return labels.table.toDF("node", "component")


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Return the local component ``root`` and the ``leader`` for each partition and ``node``."""
    hashed = edges.selectExpr(
        "src",
        "dst",
        f"xxhash64({seed}, src) AS src_draw",
        f"xxhash64({seed}, dst) AS dst_draw",
    )
    roots = hashed.mapInArrow(
        _make_partition_labeller(), "node bigint, root bigint, root_draw bigint"
    )
    leader = F.min_by("root", "root_draw").over(Window.partitionBy("node"))
    return checkpoint(roots.select("node", "root", leader.alias("leader")))


def _make_partition_labeller() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the task function as a closure so that executors do not need this package installed."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        endpoints = np.concatenate([table["src"].to_numpy(), table["dst"].to_numpy()])
        hashes = np.concatenate(
            [table["src_draw"].to_numpy(), table["dst_draw"].to_numpy()]
        )
        # xxhash64 is collision-free on longs, so indexing the hashes also indexes the nodes.
        hashes, first_index, node_index = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_index]
        parent = np.arange(len(hashes))
        left, right = np.split(node_index, 2)
        while left.size:
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            unmerged = parent[left] != parent[right]
            left = parent[left[unmerged]]
            right = parent[right[unmerged]]
        yield pa.record_batch(
            {"node": nodes, "root": nodes[parent], "root_draw": hashes[parent]}
        )

    return label_partition


def propagate_values(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate each seed's ``value`` breadth-first over (``node``, ``neighbour``) edges.

    At each ``step``, an unvisited node gets the mean of its previously visited neighbours; seeds
    are step 0. Edges between non-seed nodes must be listed in both directions. Only the current
    frontier is joined, and propagation stops when it reaches no new nodes.
    """
    edges = checkpoint(edges)
    frontiers = [checkpoint(seeds.select("node", "value", F.lit(0).alias("step")))]
    while True:
        # Any visited neighbour of the current frontier must be in one of the last two frontiers.
        visited = union_all(frontiers[-2:]).select("node")
        frontier, metrics = checkpoint_and_measure(
            edges.join(
                frontiers[-1].selectExpr("node AS neighbour", "value"), "neighbour"
            )
            .join(visited, "node", "left_anti")
            .groupBy("node")
            .agg(F.avg("value").alias("value"), F.lit(len(frontiers)).alias("step")),
            nodes=F.count("*"),
        )
        if not metrics["nodes"]:
            return union_all(frontiers)
        frontiers.append(frontier)
