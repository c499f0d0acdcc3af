"""All credentials in this file are fake test values."""

import random
from collections import Counter

import pytest

from citygrain.llm.secret_index import (
    find_candidate_blocks,
    index_trigrams,
    search_secrets,
)
from citygrain.llm.secret_scan import CORE_RULES, FORMAT_RULES, SecretRule
from citygrain.llm.trigrams import build_trigram_query
from tests.llm.corpus import BLANK_TEXTS, make_documents_df
from tests.support import physical_plan

ADDED_RULE = SecretRule("vault", r"(?i)clé-(?:live|test)-[0-9]{4,}")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(24)
    fragments = [
        "token",
        "=",
        "abcdef12" * 2,
        " ",
        "😀",
        "Clé-",
        "live-",
        "TEST-",
        "1234",
        "://a:bcd@",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1_000)
    ] + BLANK_TEXTS
    ids = rng.sample(range(-600, 600), len(texts))
    edge_cases = [
        (None, "clé-live-0000"),
        (None, "clean"),
        *[(2**63 - 1, "clé-test-9999")] * 2,
    ]
    return [
        *zip(ids, texts),
        *edge_cases,
        (-(2**63), "é" * 1_500_000 + " clé-live-1234"),
    ]


@pytest.fixture(scope="module")
def index(spark, rows, tmp_path_factory):
    """Write the trigram index to Parquet in two appended batches and read it back."""
    path = str(tmp_path_factory.mktemp("trigrams"))
    for batch in (rows[::2], rows[1::2]):
        index_trigrams(make_documents_df(spark, batch)).write.mode("append").parquet(
            path
        )
    return spark.read.parquet(path)


@pytest.mark.parametrize(
    "rules", [[ADDED_RULE], [CORE_RULES[0], *FORMAT_RULES], CORE_RULES]
)
def test_indexed_search_matches_brute_force(spark, rows, index, rules, any_size):
    span_counts = (
        (*row, sum(1 for rule in rules for _ in rule.spans(row[1] or "")))
        for row in rows
    )
    expected = Counter(row for row in span_counts if row[2])
    actual = search_secrets(make_documents_df(spark, rows), index, rules).collect()
    assert len(expected) > 10 and {row["row"] for row in actual} == {"extra"}
    assert (
        Counter((row.doc_id, row.text, len(row.secrets)) for row in actual) == expected
    )


def test_trigram_filter_is_pushed_down(index):
    plan = physical_plan(
        find_candidate_blocks(index, build_trigram_query(ADDED_RULE.pattern))
    )
    assert "PushedFilters: [In(trigram" in plan


def test_candidates_contain_all_trigrams_of_one_alternative(spark):
    texts = [
        (0, "abcd"),
        (1, "abc"),
        (2, "bcd ABC"),
        (63, "xyz"),
        (64, "bcd"),
        (129, "xyz"),
    ]
    postings = index_trigrams(make_documents_df(spark, texts))
    blocks = find_candidate_blocks(postings, build_trigram_query("abcd|xyz"))
    assert dict(blocks.collect()) == {0: 0b101 - 2**63, 2: 0b10}


@pytest.mark.parametrize("texts", [[], BLANK_TEXTS])
def test_empty_or_blank_input_returns_no_matches(spark, texts):
    docs = make_documents_df(spark, enumerate(texts))
    assert search_secrets(docs, index_trigrams(docs), [ADDED_RULE]).collect() == []
