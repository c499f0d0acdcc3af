import random
from collections import Counter
from itertools import groupby

import pytest

from citygrain.llm import jobs
from citygrain.llm.repeats import remove_repeats
from citygrain.operators.joins import ROWS_PER_SALT
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    apply_random_edits,
    prose,
    run_reference_sql,
    split_words,
)
from tests.support import assert_same_rows, assert_same_table, data_dir, session_conf


def brute_force_repeats(rows: list[tuple], ngram_size: int) -> list[tuple]:
    def build_ngrams(text: str | None) -> list[str]:
        words = split_words(text)
        return [
            " ".join(words[i : i + ngram_size])
            for i in range(len(words) - ngram_size + 1)
        ]

    ngram_counts = Counter(
        ngram for _, text in set(rows) for ngram in build_ngrams(text)
    )
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        removed_positions = {
            i + offset
            for i, gram in enumerate(build_ngrams(text))
            if ngram_counts[gram] > 1
            for offset in range(ngram_size)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        ]
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append(
            (
                doc_id,
                len(words),
                [(run[0], run[-1] + 1) for run in runs],
                len(removed_positions),
                deduplicated_text,
            )
        )
    return results


@pytest.mark.parametrize(
    "min_words, seed_words, vocabulary",
    [(35, 12, 5_000), (13, 2, 2), (8, 1, 3), (6, 6, 4)],
)
def test_matches_brute_force(spark, min_words, seed_words, vocabulary):
    rng = random.Random(15)
    passages = [
        prose(rng, n_words, vocabulary)
        for n_words in (min_words - 1, min_words, min_words + 1, 120)
    ]
    texts = []
    for _ in range(150):
        passage = apply_random_edits(
            rng, rng.choice(passages), rng.randrange(3), vocabulary
        )
        passages.append(passage)
        repeated_words = prose(rng, 1, 3) * rng.choice(
            [0, 0, 0, rng.randrange(2 * min_words)]
        )
        texts.append(
            " ".join(
                prose(rng, rng.randrange(40), vocabulary) + passage + repeated_words
            )
        )
    rows = list(enumerate(texts))
    result_df = remove_repeats(make_documents_df(spark, rows), min_words, seed_words)
    assert_same_rows(result_df.collect(), brute_force_repeats(rows, min_words))


def test_finds_passage_shared_by_all_documents_with_salting(spark):
    rng = random.Random(23)
    passage = prose(rng, 80)
    rows = [
        (
            doc_id,
            " ".join(prose(rng, 20) + apply_random_edits(rng, passage, doc_id % 3)),
        )
        for doc_id in range(90)
    ]
    with session_conf(spark, {ROWS_PER_SALT.key: 3}):
        result = remove_repeats(make_documents_df(spark, rows), 35).collect()
    assert_same_rows(result, brute_force_repeats(rows, 35))


def test_handles_edge_case_rows(spark):
    rng = random.Random(16)
    a, b, c, d = (" ".join(prose(rng, 50)) for _ in range(4))
    long_text = " ".join(prose(rng, 200_000))
    rows = [
        *enumerate(BLANK_TEXTS),
        (3, a),
        (3, a),
        (4, a.upper()),
        (5, f"{b} x\u00a0y {b}"),
    ]
    rows += [
        (None, c),
        (None, c.replace(" ", "\r\n")),
        (6, f"{long_text} {d}"),
        (6, f"😀 {d}"),
    ]
    rows += [(7, "la " * 50), (8, "lo " * 51), (9, "li " * 30_000)]
    assert_same_rows(
        remove_repeats(make_documents_df(spark, rows)).collect(),
        brute_force_repeats(rows, 50),
    )
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark):
    result_df = jobs.repeated_passages(spark, data_dir("sf0.01"))
    assert_same_table(
        result_df.toArrow(), run_reference_sql("repeated_passages", "sf0.01")
    )
