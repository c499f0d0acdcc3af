import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from citygrain.llm.jobs import run_report
from citygrain.llm.periodic_runs import RunRule, find_runs
from tests.llm.corpus import BLANK_TEXTS, make_documents_df, prose, split_words
from tests.support import assert_same_rows, physical_plan


def brute_force_runs(
    words: list[str], rule: RunRule = RunRule()
) -> tuple[list[tuple], str]:
    """Return the periodic runs and the collapsed text by checking every possible period."""
    word_ids = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        match_mask = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        spans = np.flatnonzero(np.diff(match_mask)).reshape(-1, 2)
        min_matches = max(rule.min_words, rule.min_repeats * period) - period
        for start, end in spans[spans[:, 1] - spans[:, 0] >= min_matches].tolist():
            periods.setdefault((start, end - start + period), period)
    runs = sorted(
        ((*extent, run_period) for extent, run_period in periods.items()),
        key=lambda run: run[::2],
    )
    removed_positions = {
        i
        for start, length, run_period in runs
        for i in range(start + run_period, start + length)
    }
    return runs, " ".join(
        word for i, word in enumerate(words) if i not in removed_positions
    )


def expected_report_row(doc_id: int | None, words: list[str]) -> tuple:
    runs, collapsed = brute_force_runs(words)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    serialised_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialised_runs, collapsed)
    )
    return (
        doc_id,
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *digests,
    )


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices("abé", k=rng.randint(0, 3))
    unit = generate_nested_repeats(rng, depth - 1) + generate_nested_repeats(
        rng, rng.randrange(depth)
    )
    return (unit * 6)[: rng.randint(0, 6 * len(unit))] + generate_nested_repeats(rng, 0)


@pytest.mark.parametrize("rule", [RunRule(), RunRule(2, 2), RunRule(11, 3)], ids=str)
def test_runs_match_brute_force(spark, rule):
    rng, fibonacci = random.Random(4), [["b"], ["a"]]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        generate_nested_repeats(rng, rng.randint(1, 4)) for _ in range(500)
    ] + fibonacci
    texts += [rng.choices("ab", [4, 1], k=300) for _ in range(30)]
    runs_df = find_runs(make_documents_df(spark, enumerate(map(" ".join, texts))), rule)
    rows = runs_df.select("doc_id", "n_words", "runs", "collapsed").collect()
    assert sum(len(row.runs) for row in rows) > 1_000
    assert_same_rows(
        rows,
        [
            (doc_id, len(words), *brute_force_runs(words, rule))
            for doc_id, words in enumerate(texts)
        ],
    )


def test_handles_edge_case_rows_and_ties(spark):
    tied_text = "a b " * 6 + "x\n" + "c\t" * 6
    rows = [
        *enumerate(BLANK_TEXTS),
        (None, tied_text),
        (5, tied_text),
        (5, tied_text),
        (6, "a a a a a"),
    ]
    rows += [(7, "a a a"), (8, "a a a"), (9, "A a a a a a")]
    report_df = run_report(
        make_documents_df(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    )
    assert_same_rows(
        report_df.collect(),
        [expected_report_row(doc_id, split_words(text)) for doc_id, text in rows],
    )
    assert expected_report_row(5, split_words(tied_text))[1:6] == (2, 0, 12, 2, 6_000)
    assert run_report(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two repeats"):
        RunRule(min_repeats=1)


def test_very_long_texts_avoid_quadratic_runtime(spark):
    unit = list(dict.fromkeys(prose(random.Random(5), 9_000)))
    table_text = " ".join(f"row{n} 0 0 0 0 0 0 0" for n in range(20_000))
    docs_df = make_documents_df(
        spark, enumerate(["ha " * 200_000, " ".join(unit * 40), table_text])
    )
    word_row, passage_row, table_row = find_runs(docs_df).orderBy("doc_id").collect()
    assert (word_row.runs, word_row.collapsed, word_row.row) == (
        [(0, 200_000, 1)],
        "ha",
        "extra",
    )
    assert (passage_row.runs, passage_row.collapsed) == (
        [(0, 40 * len(unit), len(unit))],
        " ".join(unit),
    )
    assert table_row.runs == [(8 * n + 1, 7, 1) for n in range(20_000)]
    assert physical_plan(find_runs(docs_df)).count("Exchange") == physical_plan(
        docs_df
    ).count("Exchange")
