import random
from collections import Counter
from dataclasses import replace
from itertools import combinations, islice

import pytest
from pyspark.sql import functions as F

from citygrain.llm import jaccard_join, jobs
from citygrain.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from citygrain.operators.joins import ROWS_PER_SALT
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    apply_random_edits,
    prose,
    run_reference_sql,
    split_words,
)
from tests.support import (
    assert_same_table,
    data_dir,
    session_conf,
    collect_sorted,
    union_find,
)


def brute_force_components(rows: list[tuple], join: JaccardJoin) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        words = split_words((text or "").encode().lower().decode())
        width = join.shingle_words
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {tuple(words[i : i + width]) for i in starts}

    shingle_sets = [build_shingles(text) for _, text in rows]
    links = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if shingle_sets[a]
        and len(shingle_sets[a] & shingle_sets[b])
        >= join.threshold * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = {
        i: min(rows[j][0] for j in component)
        for component in union_find(links)
        for i in component
    }
    degree = Counter(i for link in links for i in link)
    return sorted(
        (doc_id, len(shingle_sets[i]), component_ids.get(i, doc_id), degree[i])
        for i, (doc_id, _) in enumerate(rows)
    )


def assert_components(docs_df, join: JaccardJoin, expected: list[tuple]) -> None:
    """Assert that clustering returns the expected components with and without link counts."""
    assert (
        collect_sorted(
            cluster_near_duplicates(docs_df, replace(join, count_links=True))
        )
        == expected
    )
    assert collect_sorted(cluster_near_duplicates(docs_df, join)) == [
        row[:3] for row in expected
    ]


@pytest.mark.parametrize(
    "join, vocabulary",
    [
        (
            JaccardJoin(3, 0.9, segment_bytes=12_000, fan_in=3, tile_shingles=4_000),
            5_000,
        ),
        (JaccardJoin(5, 0.8), 3),
        (JaccardJoin(1, 0.6, segment_bytes=50_000, tile_shingles=2_000), 150),
    ],
)
def test_links_and_components_match_brute_force(spark, join, vocabulary):
    rng, texts = random.Random(12), []
    for length, copies in [
        (150, 90),
        (60, 40),
        (21, 30),
        (4, 20),
        (2, 10),
        *[(80, 2)] * 15,
    ]:
        original = prose(rng, length, vocabulary)
        texts += [
            apply_random_edits(rng, original, rng.randrange(5), vocabulary)
            for _ in range(copies)
        ]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 1, vocabulary))
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    assert_components(
        make_documents_df(spark, rows), join, brute_force_components(rows, join)
    )


def test_handles_edge_case_rows_and_pair_at_threshold(spark):
    rng, join = random.Random(13), JaccardJoin(3, 0.9)
    short_doc = prose(rng, 12)
    long_doc = prose(rng, 200_000)
    texts = [
        *BLANK_TEXTS,
        None,
        "Ab",
        "aB\n",
        "É",
        "é",
        "a b",
        "a  b",
        "a b c",
        "a\u00a0b",
    ]
    texts += map(
        " ".join,
        [
            short_doc,
            short_doc[:11],
            short_doc[2:],
            long_doc,
            apply_random_edits(rng, long_doc, 50),
        ],
    )
    rows = [*enumerate(texts), (10, "a b c"), (0, None)]
    docs_df = make_documents_df(spark, [*rows, (None, "Ab")])
    expected = brute_force_components(rows, join)
    assert (13, 9, 12, 1) in expected and (14, 8, 14, 0) in expected
    assert (
        collect_sorted(
            cluster_near_duplicates(docs_df, replace(join, count_links=True))
        )
        == expected
    )
    deduplicated_df = drop_near_duplicates(docs_df, join)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {row[2] for row in expected}
    )


@pytest.fixture
def seated(monkeypatch) -> list:
    """Capture the tile assignment DataFrame of each join that the test runs."""
    assignment_dfs = []
    assign_tiles = jaccard_join._tiles
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda *args: assignment_dfs.append(assign_tiles(*args)) or assignment_dfs[-1],
    )
    return assignment_dfs


def test_large_cluster_is_partitioned_into_bounded_tiles(spark, seated):
    # The tags are more frequent than the original's words, so all variants share the same prefix.
    original = [f"word{n}" for n in range(95)]
    tags = [f"tag{n}" for n in range(14)]
    variants = [
        [*original, *tag_subset] for tag_subset in islice(combinations(tags, 5), 1_200)
    ]
    docs_df = make_documents_df(
        spark, enumerate(map(" ".join, variants + [tags] * 2_400))
    )
    join = JaccardJoin(1, segment_bytes=100_000, tile_shingles=50_000)
    clusters_df = cluster_near_duplicates(docs_df, replace(join, count_links=True))
    cluster_sizes = Counter(row[2:] for row in clusters_df.collect())
    assert cluster_sizes == {(0, 1_199): 1_200, (1_200, 2_399): 2_400}
    grouped_by_tile = seated[0].groupBy("home", "x", "y")
    tiles = grouped_by_tile.agg(F.count("*"), F.count_distinct("group")).collect()
    assert len(tiles) == 36 and all(
        n_sets < 500 and n_groups == 1 for *_, n_sets, n_groups in tiles
    )

    # Without link counts, each variant is only compared with the pivot.
    cluster_sizes = Counter(
        row.component_id for row in cluster_near_duplicates(docs_df, join).collect()
    )
    assert cluster_sizes == {0: 1_200, 1_200: 2_400} and seated[1].isEmpty()


def test_template_with_serial_numbers_skips_pairwise_comparison(spark, seated):
    template = " ".join(prose(random.Random(14), 100))
    docs_df = make_documents_df(spark, ((n, f"{template} {n}") for n in range(1_200)))
    clusters_df = cluster_near_duplicates(docs_df, JaccardJoin(count_links=True))
    assert {row[2:] for row in clusters_df.collect()} == {(0, 1_199)}
    assert seated[0].isEmpty()


def test_duplicates_and_template_variants_match_brute_force_with_salting(spark):
    rng, join = random.Random(22), JaccardJoin()
    linked, bridged, unlinked, original = (prose(rng, 44) for _ in range(4))
    texts = [
        bridged,
        *[original] * 30,
        *(apply_random_edits(rng, original, 1) for _ in range(60)),
    ]
    for template, n_unique_words in [
        (linked, 5),
        (bridged, 6),
        (unlinked, 6),
        (unlinked, 7),
    ]:
        texts += [
            template + [f"{n_unique_words}-{n}-{i}" for i in range(n_unique_words)]
            for n in range(9)
        ]
    rows = list(enumerate(map(" ".join, texts)))
    expected = brute_force_components(rows, join)
    assert [row[2:] for row in expected[-28::9]] == [
        (91, 8),
        (0, 1),
        (117, 0),
        (126, 0),
    ]
    with session_conf(spark, {ROWS_PER_SALT.key: 1}):
        assert_components(make_documents_df(spark, rows), join, expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert collect_sorted(cluster_near_duplicates(make_documents_df(spark, rows))) == [
        (doc_id, 0, doc_id) for doc_id, _ in rows
    ]


def test_job_matches_reference_sql(spark):
    result_df = jobs.near_duplicate_classes(spark, data_dir("sf0.01"))
    assert_same_table(
        result_df.toArrow(), run_reference_sql("near_duplicate_classes", "sf0.01")
    )
