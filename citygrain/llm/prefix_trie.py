"""Build a trie of conversation prefixes to measure what packing or a prefix cache can share.

Each conversation is pivoted into positional turn-id columns, with one row per block of turns. A
``ROLLUP`` over those columns groups by every prefix at once, and its ``grouping_id`` gives each
group's prefix length. Each subsequent block is keyed by the node at which the previous one ended.

Turn ids are 128-bit hashes of position, role and text, and a node id is the XOR of the turn ids on
its path. Block keys can therefore be precomputed, and all blocks are rolled up in one aggregation.

Subtree sums need no trie traversal either. Each node is *owned* by the minimum ``conv_id`` passing
through it, so a conversation owns its path from the depth at which it diverges from all lower ids.
The first rollup finds that depth, which determines the conversation's contribution to each of its
nodes, and the second rollup sums those contributions.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygrain.llm.frames import checkpoint_stage, clean_text_column, split_words
from citygrain.operators.columns import union_all
from citygrain.operators.joins import join_summary
from citygrain.operators.ranking import running

# The two 64-bit fields of a 128-bit id.
_ID_FIELDS = ("high", "low")
_TURN_ORDER = ("turn", "role", "text")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal ``node``.

    Each node has an id (``node``), ``parent`` and ``depth``; the minimum ``conv_id`` of the node
    and of its parent; the ``n_words`` of its last turn; and the counts ``n_convs`` and
    ``n_children``. Two totals cover its subtree, including the node itself: ``n_leaves``, and
    ``saved_tokens``, the tokens not stored or computed again when shared turns are deduplicated.
    """

    nodes: DataFrame
    ends: DataFrame


def number_turns(turns: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, ``role``, ``text`` and ``depth`` in :func:`prefix_trie`.

    Join on ``conv_id`` and ``depth`` to look up a node's last turn.
    """
    numbered = running(
        _clean_turns(turns), ["conv_id"], _TURN_ORDER, depth=(F.sum, F.lit(1))
    )
    return numbered.drop("turn")


def prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, block_turns: int = 8
) -> PrefixTrie:
    """Build a trie from the ``role`` and ``text`` of each ``conv_id``, ordered by ``turn``.

    ``conv_ids`` may list conversations with no turns, which end at the root. Only hashes are
    shuffled. Rollups use map-side aggregation, so a common opening turn does not become a hot key,
    and a very long conversation is distributed across tasks by block.

    A null role or text is treated as empty, and texts are never truncated. Null turns sort first,
    ties are broken by role and then text, and a duplicate row counts as an additional turn. Rows
    with a null ``conv_id`` and all other columns are ignored. With no conversations the trie has no
    nodes, not even a root.
    """
    if not 2 <= block_turns <= 32:
        raise ValueError("A block must hold 2 to 32 turns")
    all_ids = union_all(
        df.select("conv_id") for df in (turns, conv_ids) if df is not None
    )
    layout = _Blocks(block_turns)
    blocks = checkpoint_stage(
        layout.rows(_assign_turn_ids(_clean_turns(turns)), all_ids.dropna().distinct())
    )
    with_ownership = join_summary(
        blocks, layout.ownership(blocks), ["conv_id"], "n_blocks"
    )
    nodes = checkpoint_stage(layout.nodes(with_ownership))

    # A parent's owner can differ from its child's only if it branches or a conversation ends there.
    branch_nodes = nodes.filter(
        "n_convs > 1 AND (n_children > 1 OR n_ends > 0)"
    ).selectExpr("node AS parent", "conv_id AS fork_conv_id", "n_children AS branches")
    return PrefixTrie(
        nodes=join_summary(nodes, branch_nodes, ["parent"], "branches").selectExpr(
            *("node", "parent", "conv_id", "depth"),
            "IF(depth > 0, coalesce(fork_conv_id, conv_id), NULL) AS parent_conv_id",
            *("n_words", "n_convs", "n_children", "n_leaves", "saved_tokens"),
        ),
        ends=layout.last(blocks).select("conv_id", layout.node_id().alias("node")),
    )


def _clean_turns(turns: DataFrame) -> DataFrame:
    text_columns = (clean_text_column(name).alias(name) for name in ("role", "text"))
    return turns.select("conv_id", "turn", *text_columns).filter("conv_id IS NOT NULL")


def _assign_turn_ids(turns: DataFrame) -> DataFrame:
    """Compute each turn's ``depth``, ``id``, ``words`` and inclusive running total ``so_far``."""
    # Include the text in the sort only where it is needed as a tie-breaker.
    ties = (
        turns.groupBy("conv_id", "turn")
        .agg(F.count("*").alias("tied"))
        .filter("tied > 1")
    )
    hashed = join_summary(turns, ties, ["conv_id", "turn"], "tied").select(
        *("conv_id", "turn"),
        *(
            F.when(F.isnotnull("tied"), F.col(name)).alias(name)
            for name in ("role", "text")
        ),
        *(
            F.xxhash64(F.lit(field), "role", "text").alias(field)
            for field in _ID_FIELDS
        ),
        F.size(split_words(F.col("text"))).cast("bigint").alias("words"),
    )
    totals = {"depth": (F.sum, F.lit(1)), "so_far": (F.sum, F.col("words"))}
    return running(checkpoint_stage(hashed), ["conv_id"], _TURN_ORDER, **totals).select(
        *("conv_id", "depth", "words", "so_far"),
        F.struct(
            *(F.xxhash64(field, "depth").alias(field) for field in _ID_FIELDS)
        ).alias("id"),
    )


@dataclass(frozen=True)
class _Blocks:
    """Block layout where each row holds one conversation's nodes at ``width`` consecutive depths.

    Slot 0 repeats the last turn of the previous block, or represents the root, and ``prior`` is
    that node's id. ``filled`` counts the turns after slot 0, and equals ``width`` if the
    conversation continues into the next block.
    """

    width: int

    @property
    def rolled_up(self) -> list[str]:
        return [f"turn_{slot}" for slot in range(1, self.width)]

    def rows(self, turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
        roots = conv_ids.selectExpr(
            "conv_id", "0L AS depth", "0L AS words", "0L AS so_far"
        )
        # A turn on a block boundary belongs to both adjacent blocks.
        block_ids = f"array_distinct(array((depth - 1) DIV {self.width}, depth DIV {self.width}))"
        with_slots = (
            union_all([turns, roots])
            .selectExpr("*", f"explode({block_ids}) AS block")
            .selectExpr("*", f"int(depth - block * {self.width}) AS slot")
        )

        def pivot_by_slot(name: str) -> list[Column]:
            return [
                F.expr(f"max(IF(slot = {slot}, {name}, NULL))")
                for slot in range(self.width)
            ]

        turn_ids = zip(*(pivot_by_slot(f"id.{field}") for field in _ID_FIELDS))
        blocks = with_slots.groupBy("conv_id", "block").agg(
            F.max("slot").alias("filled"),
            *(
                F.array(*pivot_by_slot(name)).alias(name)
                for name in ("words", "so_far")
            ),
            *(
                _node_id(*fields).alias(f"turn_{slot}")
                for slot, fields in enumerate(turn_ids)
            ),
            *(
                F.expr(f"bit_xor(IF(slot > 0, id.{field}, 0L)) AS own_{field}")
                for field in _ID_FIELDS
            ),
        )
        path_xors = {field: (F.bit_xor, F.col(f"own_{field}")) for field in _ID_FIELDS}
        start_node_id = _node_id(
            *(F.expr(f"{field} ^ own_{field}") for field in _ID_FIELDS)
        )
        return running(blocks, ["conv_id"], ["block"], **path_xors).select(
            *("conv_id", "block", "filled", "words", "so_far"),
            *(start_node_id.alias("prior"), "turn_0", *self.rolled_up),
        )

    def last(self, blocks: DataFrame) -> DataFrame:
        """Return the final block of each conversation."""
        return blocks.filter(F.col("filled") < self.width)

    def rollup(self, blocks: DataFrame, *aggregates: str) -> DataFrame:
        """Return each node's ``slot``, ``depth`` and ``aggregates`` over its conversations."""
        columns = ", ".join(self.rolled_up)
        keys = "block, prior, turn_0"
        # Blocks that end before a slot form a null group there, which is not a node.
        return blocks.sparkSession.sql(
            f"""
            SELECT *, block * {self.width} + slot AS depth
            FROM (SELECT {keys}, {columns}, {", ".join(aggregates)},
                         {self.width - 1} - bit_count(grouping_id()) AS slot
                  FROM {{blocks}}
                  GROUP BY {keys}, ROLLUP({columns}))
            WHERE array(prior, {columns})[slot] IS NOT NULL
            """,
            blocks=blocks,
        )

    def ownership(self, blocks: DataFrame) -> DataFrame:
        """Compute each conversation's first owned depth, shared word count and leaf ownership."""
        owned_nodes = self.rollup(
            blocks,
            "min(conv_id) AS owner",
            "max(filled) AS longest",
            self._per_slot("max(so_far[{slot}] - words[{slot}])", "before"),
        ).selectExpr(
            "owner AS conv_id",
            "depth",
            "before[slot] AS before",
            "longest = slot AS is_leaf",
        )
        # A conversation that owns no node shares its whole path, so add a sentinel past its end.
        end_sentinels = self.last(blocks).selectExpr(
            *("conv_id", "block", "false AS is_leaf"),
            f"block * {self.width} + filled + 1 AS depth",
            "so_far[filled] AS before",
        )
        return (
            union_all([owned_nodes, end_sentinels])
            .groupBy("conv_id")
            .agg(
                F.min("depth").alias("owned_from"),
                F.min("before").alias("shared_words"),
                F.max("is_leaf").alias("owns_leaf"),
                (F.max("block") + 1).alias("n_blocks"),
            )
        )

    def nodes(self, blocks: DataFrame) -> DataFrame:
        """Compute the nodes and their aggregates from blocks joined with :meth:`ownership`."""
        owns_child = (
            f"filled > {{slot}} AND owned_from <= block * {self.width} + {{slot}} + 1"
        )
        subtree_shared_words = (
            "greatest(shared_words - so_far[{slot}] + words[{slot}], 0)"
        )
        return self.rollup(
            blocks,
            "min(conv_id) AS owner",
            "count(*) AS n_convs",
            "count_if(owns_leaf) AS n_leaves",
            self._per_slot("max(words[{slot}])", "words"),
            self._per_slot(f"count_if({owns_child})", "children"),
            self._per_slot("count_if(filled = {slot})", "ends"),
            self._per_slot(f"sum({subtree_shared_words})", "saved"),
        ).select(
            self.node_id().alias("node"),
            F.when(F.col("depth") > 0, self.node_id(but_last=True)).alias("parent"),
            *(F.col("owner").alias("conv_id"), "depth", "n_convs", "n_leaves"),
            F.expr("words[slot] AS n_words"),
            F.expr("children[slot] AS n_children"),
            F.expr("ends[slot] AS n_ends"),
            F.expr("saved[slot] AS saved_tokens"),
        )

    def node_id(self, but_last: bool = False) -> Column:
        """Return the hex id of the node a row's turns lead to, or of its parent if ``but_last``."""
        path_ids = [F.col(name) for name in ("prior", *self.rolled_up)]
        if but_last:
            path_ids.append(F.array("turn_0", *self.rolled_up)[F.col("slot")])
        parts = (
            reduce(
                lambda acc, x: acc.bitwiseXOR(x),
                (F.zeroifnull(col[field]) for col in path_ids),
            )
            for field in _ID_FIELDS
        )
        return F.concat(*(F.lpad(F.hex(part), 16, "0") for part in parts))

    def _per_slot(self, template: str, alias: str) -> str:
        """Build an array with one aggregate per slot, as aggregates cannot use ``grouping_id``."""
        slot_exprs = (template.format(slot=slot) for slot in range(self.width))
        return f"array({', '.join(slot_exprs)}) AS {alias}"


def _node_id(high: Column, low: Column) -> Column:
    return F.when(high.isNotNull(), F.struct(high.alias("high"), low.alias("low")))
