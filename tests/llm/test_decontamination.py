import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from citygrain.llm import decontamination, jobs
from citygrain.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.support import data_dir, make_df, physical_plan

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_similarities(
    docs: list[list[int]], items: list[list[int]], config: ContaminationConfig
) -> list[float]:
    """Return each document's max similarity over all windows and items, with no index or radius."""
    items = [item for item in items if item]
    item_frequency = Counter(shingle for item in items for shingle in set(item))

    def sum_idf_weights(shingle_counts: Counter) -> int:
        return sum(
            n * round(16 * (1 + math.log(len(items) / (item_frequency[s] or 1))))
            for s, n in shingle_counts.items()
        )

    def iter_similarities(doc: list[int]):
        for item in map(Counter, items):
            for start in (pos for pos, shingle in enumerate(doc) if shingle in item):
                window = Counter(
                    (doc + [None] * item.total())[start : start + item.total()]
                )
                yield sum_idf_weights(window & item) / sum_idf_weights(window | item)

    return [max(iter_similarities(doc), default=0) for doc in docs]


@pytest.fixture(scope="module")
def planted():
    """Return items, some sharing a prefix, and texts containing exact, edited or partial copies."""
    rng = random.Random(9)
    prefix = prose(rng, 12)
    items = [prefix * (n % 2) + prose(rng, rng.randint(5, 90)) for n in range(24)]
    items += [prose(rng, 6) * 4, ["too", "short"]]
    passages = [
        *items,
        *(apply_random_edits(rng, item, 1) for item in items * 6),
        *(item[:9] for item in items),
    ]
    texts = [
        " ".join(prose(rng, n % 3 * 20) + passage + prose(rng, n % 2 * 30))
        for n, passage in enumerate(passages)
    ]
    return [" ".join(item) for item in items], texts


def test_similarities_match_brute_force(spark, planted, any_size):
    items, texts = planted
    config = (
        ContaminationConfig(index_rows=5_000)
        if any_size == "huge"
        else ContaminationConfig()
    )
    docs = make_documents_df(spark, enumerate(texts))
    benchmark = with_conflicting_columns(make_df(spark, enumerate(items), ITEM_SCHEMA))
    doc_shingles, item_shingles = (
        [
            row[0]
            for row in df.orderBy(df.columns[0]).select(config.shingles()).collect()
        ]
        for df in (docs, benchmark)
    )
    expected = np.array(brute_force_similarities(doc_shingles, item_shingles, config))
    result_df = find_contamination(docs, benchmark)
    actual = np.array(
        [row.similarity or 0 for row in result_df.orderBy("doc_id").collect()]
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", physical_plan(result_df))
    assert (actual[expected == 1] == 1).all() and (expected[:26] == 1).all()
    assert (actual[expected < config.similarity] == 0).all() and (
        actual <= expected + 1e-9
    ).all()
    is_near_match = (expected >= config.similarity) & (expected < 1)
    assert (
        is_near_match.sum() > 30
        and np.isclose(actual[is_near_match], expected[is_near_match]).mean() >= 0.9
    )


def test_index_finds_exactly_the_fingerprints_within_hamming_radius(spark):
    rng = random.Random(10)
    config = ContaminationConfig(shingle_words=1, radius=10)
    item = list(dict.fromkeys(prose(rng, 50)))[:40]
    texts = [
        [w if rng.random() < 0.7 else f"x{n}" for n, w in enumerate(item)]
        for _ in range(150)
    ]
    docs = make_documents_df(spark, enumerate(map(" ".join, [*texts, item])))
    hashes = [
        row[0] for row in docs.orderBy("doc_id").select(config.shingles()).collect()
    ]

    def compute_simhash(shingles: list[int], start: int, size: int) -> np.ndarray:
        bits = np.array(shingles[start : start + size])[:, None] >> np.arange(64) & 1
        return bits.sum(0) > size / 2

    def min_hamming_distance(doc: list[int]) -> int:
        return min(
            (
                compute_simhash(doc, pos, size)
                != compute_simhash(hashes[-1], start, size)
            ).sum()
            for start, size in [(0, 31), (9, 31), (0, 15), (15, 15), (25, 15)]
            for pos in range(len(doc))
        )

    distances = list(map(min_hamming_distance, hashes))
    index = decontamination._BenchmarkIndex(
        make_df(spark, [(1, " ".join(item))], ITEM_SCHEMA), config
    )
    candidate_ids = {
        row.key_id
        for row in decontamination._find_candidates(docs, index, config).collect()
    }
    assert {10, 11} <= set(distances)
    assert candidate_ids == {
        doc_id for doc_id, distance in enumerate(distances) if distance <= 10
    }


def test_detects_long_short_and_unspaced_items(spark):
    item = prose(random.Random(21), 1_100)
    # Both questions are synthetic test data.
    items = [" ".join(item), "Who wrote Moby Dick?", "世界上最高的山是哪一座？"]
    texts = [" ".join(["before", *item[:1_050]]), " ".join(item[:90])]
    texts += [
        "So who wrote Moby-Dick, then?",
        "Who wrote it?",
        "他问世界上最高的山是哪一座呢",
        "最高的山",
    ]
    docs = make_documents_df(spark, enumerate(texts))
    benchmark = make_df(spark, enumerate(items), ITEM_SCHEMA)
    result_df = find_contamination(
        docs, benchmark, ContaminationConfig(5, 0.8)
    ).orderBy("doc_id")
    assert [row.similarity for row in result_df.collect()] == [
        1_046 / 1_146,
        None,
        1,
        None,
        1,
        None,
    ]


def test_detects_sample_items_after_one_word_edit(spark):
    benchmark = jobs.table(spark, data_dir("sf0.1"), "benchmark")
    rng = random.Random(23)
    texts = []
    for (item,) in benchmark.select("text").collect():
        words = item.split()
        words[len(words) // 2] = "changed"
        texts += [
            prose(rng, 30) + words + prose(rng, 30),
            rng.sample(words, len(words)),
        ]
    result_df = find_contamination(
        make_documents_df(spark, enumerate(map(" ".join, texts))), benchmark
    )
    is_contaminated = np.array(
        [row.contaminated for row in result_df.orderBy("doc_id").collect()]
    )
    assert is_contaminated[::2].mean() >= 0.9 and not is_contaminated[1::2].any()


def test_handles_nulls_blanks_duplicates_and_long_text(spark):
    rng = random.Random(11)
    first_item, second_item = (" ".join(prose(rng, 20)) for _ in range(2))
    items = [
        (7, first_item),
        (7, first_item),
        (8, first_item),
        (None, second_item),
        (1, None),
        (2, ""),
    ]
    rows = [*enumerate(BLANK_TEXTS), (None, "clean"), (None, second_item), (5, "clean")]
    rows += [(5, first_item.upper().replace(" ", "!!\n"))] * 2
    rows += [(6, " ".join([*prose(rng, 150_000), first_item, second_item]))]
    docs = make_documents_df(spark, rows)
    benchmark = make_df(spark, items, ITEM_SCHEMA)
    assert Counter(
        map(tuple, find_contamination(docs, benchmark).collect())
    ) == Counter(
        [(doc_id, False, 0, None, None, None) for doc_id in (0, 1, 2, None, 5)]
        + [
            (None, True, 1, None, 1.0, 0),
            *[(5, True, 2, 7, 1.0, 0)] * 2,
            (6, True, 3, 7, 1.0, 150_000),
        ]
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(
        [*rows[:4], (5, "clean")]
    )


def test_handles_empty_tables(spark):
    rows = [(1, "one two three four five six")]
    assert (
        not find_contamination(
            make_documents_df(spark, rows), make_df(spark, [], ITEM_SCHEMA)
        )
        .first()
        .contaminated
    )
    assert (
        find_contamination(
            make_documents_df(spark, []), make_df(spark, rows, ITEM_SCHEMA)
        ).collect()
        == []
    )
