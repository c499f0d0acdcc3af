"""An exact similarity self-join on word shingles, using grouped prefix filtering.

Based on Bouros, Ge and Mamoulis, *Spatio-Textual Similarity Joins* (2012): sets with the same size
and prefix pass or fail every filter together, so they are filtered as one group, and only the
candidate group pairs are expanded and verified.

Pairs are never materialized as rows, since a near-duplicate cluster has quadratically many. Each
group is assigned to a bucket (``home``), the longest posting list of its prefix, and probes the
buckets of its candidate groups. Each bucket is partitioned into tiles of bounded size, and a tile
returns one row per matched set.

Unless links are being counted, every set is first compared with its bucket's central *pivot*. Sets
that match the pivot are already in one component and need no pairwise comparison, so the cost of a
near-duplicate cluster is linear in its size. Only pairs with an unmatched set go on to the tiles.

Documents of equal size that differ only in shingles unique to them, such as a template with a
serial number, are equivalent: they have the same overlap with every other document. They are
compared as one set, like exact duplicates. Every join that a large cluster could skew is salted.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citygrain.llm.frames import (
    DOC_KEY_COLUMNS,
    pack_rows_with_key,
    lookup,
    checkpoint_stage,
    checkpoint_with_hot_keys,
)
from citygrain.llm.prefixes import rarest_prefixes
from citygrain.llm.words import distinct, find_run_starts
from citygrain.operators.columns import fingerprint
from citygrain.operators.graphs import connected_components

# Minimum weight of a set when sizing tiles, which bounds the pairs among short documents.
_MIN_WEIGHT = 250


@dataclass(frozen=True)
class JaccardJoin:
    """Settings for linking documents whose ``shingle_words``-word shingles reach ``similarity``.

    ``count_links`` also verifies every pair within a cluster, which is quadratic in its variants.
    The other fields control task size and never change the result: the text bytes per segment, the
    segments whose counts one task aggregates, and the shingles on each side of a tile.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    segment_bytes: int = 3 * 2**20
    fan_in: int = 2_048
    tile_shingles: int = 250_000
    count_links: bool = False

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "A join needs shingles of a word or more and a similarity in (0, 1]"
            )

    @property
    def threshold(self) -> Fraction:
        """The similarity as an exact fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.similarity).limit_denominator(10**6)


def _assign_buckets(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the buckets in which each ``group`` is compared, flagging its own as ``resident``.

    The group with the smaller bucket probes the other's, so each pair is compared exactly once.
    """
    num, denom = threshold.as_integer_ratio()
    # If a shingle is the rarest that two sets share, only it and those after it can overlap. That
    # gives the size of the largest set which can still match: the length and position filters.
    max_overlap = (
        f"(size * {num} + {denom - 1}) div {denom} + prefix_size - 1 - position"
    )
    postings = groups.selectExpr(
        "*", "size(prefix) AS prefix_size", "posexplode(prefix) AS (position, shingle)"
    )
    postings = postings.withColumn(
        "reach", F.expr(f"({max_overlap}) * {num + denom} div {num} - size")
    )
    shingle_counts = postings.groupBy("shingle").agg(F.sum("members").alias("crowd"))
    shingle_counts, hot_shingles = checkpoint_with_hot_keys(
        shingle_counts.filter("crowd > 1"), "shingle", "crowd"
    )
    longest_list = F.max(F.struct("crowd", "shingle")).over(Window.partitionBy("group"))
    bucketed = checkpoint_stage(
        hot_shingles.join(postings, shingle_counts, by=["group"])
        .select("group", "shingle", "size", "reach", longest_list.alias("longest"))
        .selectExpr(
            "* EXCEPT (longest)",
            "longest.crowd AS own_crowd",
            "longest.shingle AS own_home",
        )
    )
    bucket_bounds = bucketed.groupBy(
        "shingle", F.col("own_crowd").alias("crowd"), F.col("own_home").alias("home")
    ).agg(F.min("size").alias("least_size"), F.max("reach").alias("most_reach"))
    return checkpoint_stage(
        hot_shingles.join(bucketed, bucket_bounds, by=["group"])
        .filter("crowd > own_crowd OR crowd = own_crowd AND home >= own_home")
        .filter("least_size <= reach AND size <= most_reach")
        .selectExpr("group", "home", "home = own_home AS resident")
        .distinct()
    )


def _match_to_pivots(
    calls: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add the bucket's ``pivot`` to each (set, bucket) row, flagging matches as ``tied``."""
    num, denom = threshold.as_integer_ratio()
    # The set with the fewest shingles unique to it is the most similar to the others.
    pivot_expr = F.expr(
        "min(struct(NOT resident, size - size(shingles), size, node)).node AS pivot"
    )
    buckets = calls.groupBy("home").agg(pivot_expr, F.count("*").alias("calls"))
    buckets, hot_buckets = checkpoint_with_hot_keys(buckets, "home", "calls")
    pivots = sets.selectExpr(
        "node AS pivot", "size AS pivot_size", "shingles AS pivot_shingles"
    )
    overlap = "size(array_intersect(shingles, pivot_shingles))"
    matches_pivot = F.expr(
        f"node = pivot OR {num + denom}L * {overlap} >= {num} * (size + pivot_size)"
    )
    bucket_pivots = buckets.join(pivots.hint("merge"), "pivot")
    return hot_buckets.join(calls, bucket_pivots, by=["node"]).withColumn(
        "tied", matches_pivot
    )


def _tiles(sets: DataFrame, calls: DataFrame, tile_shingles: int) -> DataFrame:
    """Partition the remaining comparisons into grids of tiles, two grids per bucket.

    In the first, all sets probe the residents that did not match the pivot. In the second,
    unmatched non-residents probe the matched residents. A probe-side set (``guest``) is replicated
    along one column and a build-side set (``host``) along one row.
    """
    roles = calls.selectExpr(
        *("home", "node", "weight"),
        """stack(2, 0, resident AND NOT tied, true, 1, resident AND tied, NOT resident AND NOT tied)
           AS (grid, hosts, visits)""",
    )
    roles = roles.filter("hosts OR visits").withColumn("home", F.struct("home", "grid"))
    grids = roles.groupBy("home").agg(
        F.ceil(F.expr("sum(IF(hosts, weight, 0))") / tile_shingles).alias("rows"),
        F.ceil(F.expr("sum(IF(visits, weight, 0))") / tile_shingles).alias("columns"),
        F.count("*").alias("sets"),
    )
    grids, hot_buckets = checkpoint_with_hot_keys(
        grids.filter("rows > 0 AND columns > 0"), "home", "sets"
    )
    tile_coords = """array_union(
        transform(sequence(0L, rows - 1),
                  other -> named_struct('x', own_x, 'y', if(visits, other, own_y))),
        transform(sequence(0L, columns - 1),
                  other -> named_struct('x', if(hosts, other, own_x), 'y', own_y)))"""
    return (
        hot_buckets.join(roles, grids, by=["node"])
        .join(sets.hint("merge"), "node")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), columns) AS own_x",
            "pmod(hash(node), rows) AS own_y",
        )
        .selectExpr("*", f"inline({tile_coords})")
        .selectExpr(
            *("home", "x", "y", "hosts AS resident"),
            *("group", "node", "copies", "size", "prefix", "shingles"),
            "visits AND x = own_x AS guest",
            "hosts AND y = own_y AS host",
        )
    )


class _BitSets:
    """Sets of hashes encoded as bitsets over their combined vocabulary."""

    def __init__(self, sets: list[np.ndarray]):
        self.vocabulary = distinct(np.concatenate(sets))
        self.rows = np.stack([self._bits(members) for members in sets])

    def _bits(self, members: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.vocabulary, members).clip(
            max=len(self.vocabulary) - 1
        )
        flags = np.zeros(-(-len(self.vocabulary) // 64) * 64, dtype=bool)
        flags[indices[self.vocabulary[indices] == members]] = True
        return np.packbits(flags).view(np.uint64)

    def overlaps(self, members: np.ndarray, set_indices: np.ndarray) -> np.ndarray:
        """Return the intersection size of ``members`` with each set in ``set_indices``."""
        bits = self._bits(members)
        nonzero_words = np.flatnonzero(bits)
        intersection = (
            self.rows[set_indices[:, None], nonzero_words] & bits[nonzero_words]
        )
        return np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the component ``root`` and number of ``links`` of each linked ``node`` in a tile."""
    num, denom = threshold.as_integer_ratio()
    tile = tile.sort_by("group")
    node, copies, size, is_resident, is_probe, is_build = (
        tile[name].to_numpy()
        for name in ("node", "copies", "size", "resident", "guest", "host")
    )
    prefix, shingles = (
        [row.values.to_numpy() for row in tile[n]] for n in ("prefix", "shingles")
    )
    group = tile["group"].combine_chunks().dictionary_encode().indices.to_numpy()
    build_rows = np.flatnonzero(is_build)
    probe_rows = np.flatnonzero(is_probe)
    links = np.zeros(len(node), np.int64)
    root = np.arange(len(node))

    if len(node) > 1 and len(build_rows) and len(probe_rows):
        group_starts = build_rows[find_run_starts(group[build_rows])]
        build_prefixes = _BitSets([prefix[i] for i in group_starts])
        build_sets = _BitSets([shingles[i] for i in build_rows])
        for probe_group in np.split(probe_rows, find_run_starts(group[probe_rows])[1:]):
            probe_size = size[probe_group[0]]
            build_sizes = size[group_starts]
            size_matches = np.flatnonzero(
                denom * np.minimum(probe_size, build_sizes)
                >= num * np.maximum(probe_size, build_sizes)
            )
            prefix_matches = size_matches[
                build_prefixes.overlaps(prefix[probe_group[0]], size_matches) > 0
            ]
            expanded = np.flatnonzero(
                np.isin(group[build_rows], group[group_starts[prefix_matches]])
            )
            for probe in probe_group:
                # A pair of residents appears in both orders, so count only one of them.
                candidates = expanded[
                    ~is_resident[probe] | (node[build_rows[expanded]] < node[probe])
                ]
                overlap = build_sets.overlaps(shingles[probe], candidates)
                candidate_rows = build_rows[candidates]
                linked = candidate_rows[
                    denom * overlap
                    >= num * (probe_size + size[candidate_rows] - overlap)
                ]
                links[probe] += copies[linked].sum()
                links[linked] += copies[probe]
                root[np.isin(root, root[linked])] = root[probe]
    has_links = links > 0
    # Use the smallest node id so that tiles covering the same cluster tend to agree on its root.
    min_node = node.copy()
    np.minimum.at(min_node, root, node)
    return pa.table(
        {
            "node": node[has_links],
            "root": min_node[root][has_links],
            "links": links[has_links],
        }
    )


def _find_links(sets: DataFrame, config: JaccardJoin) -> DataFrame:
    """Return one row per linked ``node`` and local ``root``, with ``links`` summed across tiles."""
    threshold = config.threshold

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, threshold)

    groups = sets.groupBy("group", "size", "prefix").agg(F.count("*").alias("members"))
    groups, hot_groups = checkpoint_with_hot_keys(groups, "group", "members")
    assignments = hot_groups.join(sets, _assign_buckets(groups, threshold), by=["node"])
    if config.count_links:
        assignments = assignments.selectExpr("*", "node AS pivot", "false AS tied")
    else:
        assignments = _match_to_pivots(assignments, sets, threshold)
    weight = f"greatest(size, {_MIN_WEIGHT}) AS weight"
    assignments = checkpoint_stage(
        assignments.selectExpr("home", "node", "resident", "pivot", "tied", weight)
    )
    pivot_links = assignments.filter("tied AND node != pivot").selectExpr(
        "explode(array(node, pivot)) AS node", "pivot AS root", "1L AS links"
    )
    return checkpoint_stage(
        _tiles(sets, assignments, config.tile_shingles)
        .groupBy("home", "x", "y")
        .applyInArrow(link_tile, "node bigint, root bigint, links bigint")
        .union(pivot_links)
        .groupBy("node", "root")
        .agg(F.sum("links").alias("links"))
    )


def _connected_components(
    sets: DataFrame, links: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``component_id`` and per-document ``n_links`` for each ``digest``."""
    num, denom = threshold.as_integer_ratio()
    copies_match = f"{denom}L * size(shingles) >= {num} * (2 * size - size(shingles))"
    edges = links.filter("node != root").selectExpr("node AS src", "root AS dst")
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = checkpoint_stage(
        sets.selectExpr(
            "digest", "node", "first_id", f"if({copies_match}, copies - 1, 0) AS twins"
        )
        .join(
            connected_components(edges, locality=["dst"]).hint("merge"), "node", "left"
        )
        .join(degrees.hint("merge"), "node", "left")
        .selectExpr(
            "digest",
            "first_id",
            "coalesce(component, node) AS component",
            "coalesce(links, 0) + twins AS n_links",
        )
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("sets")
    )
    component_ids, hot_components = checkpoint_with_hot_keys(
        component_ids, "component", "sets"
    )
    return hot_components.join(labelled, component_ids, by=["digest"]).select(
        "digest", "component_id", "n_links"
    )


def _assign_components(docs: DataFrame, config: JaccardJoin) -> DataFrame:
    threshold = config.threshold
    valid_docs = docs.filter("doc_id IS NOT NULL")
    prefixes = checkpoint_stage(
        rarest_prefixes(
            valid_docs,
            config.shingle_words,
            threshold,
            config.segment_bytes,
            config.fan_in,
        )
    )
    candidates = prefixes.filter("digest IS NOT NULL")
    sets = (
        candidates.groupBy("digest", "size", "prefix", "shingles")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns(
            {
                "node": F.monotonically_increasing_id(),
                "group": fingerprint("size", "prefix"),
            }
        )
    )
    sets, hot_digests = checkpoint_with_hot_keys(sets, "digest", "copies")
    clustered = hot_digests.join(
        candidates,
        _connected_components(sets, _find_links(sets, config), threshold),
        by=DOC_KEY_COLUMNS,
    )
    singletons = prefixes.filter("digest IS NULL").selectExpr(
        "*", "doc_id AS component_id", "0L AS n_links"
    )
    # Equivalent documents that match neither each other nor anything else remain singletons.
    component_expr = "if(n_links > 0, component_id, doc_id) AS component_id"
    columns = [
        *DOC_KEY_COLUMNS,
        "doc_id",
        "size AS n_shingles",
        component_expr,
        "n_links",
    ]
    return clustered.selectExpr(*columns).union(singletons.selectExpr(*columns))


def cluster_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` per document.

    ``component_id`` is the smallest id in the connected component; ``n_links`` counts the directly
    linked documents. Words are split on ASCII whitespace with A-Z lowercased, and shingles are
    compared by a 64-bit hash. No pair is missed, regardless of cluster size.

    A text shorter than a shingle is one shingle, and long texts are not truncated. A null or empty
    text has no shingles and matches nothing. Duplicate rows count as copies. Rows with a null
    ``doc_id`` are dropped. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_components(docs, config).drop(
        *DOC_KEY_COLUMNS, *([] if config.count_links else ["n_links"])
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the full row with the smallest id in each :func:`cluster_near_duplicates` cluster.

    If several rows have that id, only one is kept. Rows with a null ``doc_id`` are dropped. Texts
    are not shuffled as long as the table of rows to drop is small enough to broadcast.
    """
    keys = (
        _assign_components(docs, config)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.count("*").alias("rows"),
            F.max(F.col("doc_id") == F.col("component_id")).alias("names"),
        )
    )
    canonical_key = F.min(F.when(F.col("names"), F.col("key_text"))).over(
        Window.partitionBy("key_id")
    )
    flagged_keys = keys.withColumn("stays", canonical_key.eqNullSafe(F.col("key_text")))
    duplicate_keys = lookup(
        flagged_keys.filter("NOT stays OR rows > 1").select(*DOC_KEY_COLUMNS, "stays")
    )
    rows = pack_rows_with_key(docs.filter("doc_id IS NOT NULL"))
    deduplicated = rows.join(
        duplicate_keys.filter("stays"), DOC_KEY_COLUMNS, "left_semi"
    ).dropDuplicates(DOC_KEY_COLUMNS)
    return (
        rows.join(duplicate_keys, DOC_KEY_COLUMNS, "left_anti")
        .union(deduplicated)
        .select("row.*")
    )
