"""Tests for the conversation prefix trie. All chat turns in this file are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from citygrain.llm.jobs import trie_report
from citygrain.llm.prefix_trie import number_turns, prefix_trie
from tests.llm.corpus import with_conflicting_columns, split_words
from tests.support import assert_same_rows, make_df, collect_sorted

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def group_ordered_turns(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    conversations = defaultdict(list)
    for conv_id, _, _, *message in sorted(
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
        if conv_id is not None
    ):
        conversations[conv_id].append(tuple(message))
    return conversations


def brute_force_report(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Compute the expected report rows by traversing the trie in memory."""
    rows = []

    def visit(
        conv_ids: list[int], depth: int, parent_id: int | None, text: str
    ) -> tuple[int, int]:
        children, terminal_ids = defaultdict(list), []
        for conv_id in conv_ids:
            turns = conversations[conv_id]
            (children[turns[depth]] if len(turns) > depth else terminal_ids).append(
                conv_id
            )
        child_stats = [
            visit(child_ids, depth + 1, conv_ids[0], turn[1])
            for turn, child_ids in children.items()
        ]
        n_leaves = sum(n for n, _ in child_stats) or 1
        words_saved = sum(n for _, n in child_stats) + (len(conv_ids) - 1) * len(
            split_words(text)
        )
        digest = hashlib.sha256(",".join(map(str, terminal_ids)).encode()).hexdigest()
        rows.append(
            (
                conv_ids[0],
                depth,
                parent_id,
                len(conv_ids),
                len(children),
                n_leaves,
                words_saved,
                digest,
            )
        )
        return n_leaves, words_saved

    visit(sorted(conversations), 0, None, "")
    return rows


def test_report_matches_brute_force_across_many_blocks(spark, any_size):
    rng, paths = random.Random(3), [[]]
    messages = [
        (role, text)
        for role in ("user", "assistant")
        for text in ("yes", "no no", "a b c")
    ]
    for _ in range(150):
        base_path = rng.choice(paths)
        prefix_length = rng.choice(
            [len(base_path), 8, 16, rng.randint(0, len(base_path))]
        )
        paths.append(
            base_path[:prefix_length]
            + rng.choices(messages, k=rng.choice([0, 1, 1, 8, 13]))
        )
    # Use widely spaced IDs so that duplicate conversations at a node are hashed in several chunks.
    conversations = dict(zip(rng.sample(range(-(10**5), 10**5), len(paths)), paths))
    rows = [
        (conv_id, 2 * i, *turn)
        for conv_id, path in conversations.items()
        for i, turn in enumerate(path)
    ]
    turns_df = with_conflicting_columns(make_df(spark, rows, SCHEMA)).repartition(3)
    report_df = trie_report(
        turns_df, make_df(spark, zip(conversations), "conv_id bigint")
    )
    assert max(map(len, paths)) > 32
    assert_same_rows(report_df.collect(), brute_force_report(conversations))


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, None, None),
        (1, 0, "user", long_text),
        (1, 0, "user", long_text),
        (None, 0, "a", "b"),
    ]
    rows += [
        (2, -5, "", ""),
        (2, 7, "user", long_text),
        (2, 7, "user", long_text + "more"),
    ]
    rows += [(3, 0, "b", "a"), (3, 0, "a", "z"), (4, 0, "a", "z"), (5, 0, "az", "")]
    turns_df = make_df(spark, rows, SCHEMA)
    assert_same_rows(
        trie_report(turns_df).collect(), brute_force_report(group_ordered_turns(rows))
    )
    assert trie_report(make_df(spark, [], SCHEMA)).collect() == []


def test_parent_links_reconstruct_prefixes_and_conversations(spark):
    texts = {1: "abc", 2: "abd", 3: "ab"}
    rows = [
        (c, i, "user", text) for c, path in texts.items() for i, text in enumerate(path)
    ]
    turns_df = make_df(spark, rows, SCHEMA)
    trie = prefix_trie(turns_df, block_turns=2)
    nodes = trie.nodes.join(
        number_turns(turns_df), ["conv_id", "depth"], "left"
    ).collect()
    node_lookup = {row.node: (row.parent, row.text) for row in nodes}

    def reconstruct_prefix(node: str) -> str:
        parent, text = node_lookup[node]
        return reconstruct_prefix(parent) + text if parent else ""

    assert sorted(map(reconstruct_prefix, node_lookup)) == ["", "a", "ab", "abc", "abd"]
    assert {
        conv_id: reconstruct_prefix(node) for conv_id, node in collect_sorted(trie.ends)
    } == texts
    with pytest.raises(ValueError, match="2 to 32"):
        prefix_trie(turns_df, block_turns=1)
