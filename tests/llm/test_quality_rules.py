"""Tests for rule-based quality filtering. The low-quality texts in this file are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from citygrain.llm import jobs, quality_rules
from citygrain.llm.quality_rules import (
    RuleEstimate,
    apply_rules,
    order_rules_by_efficiency,
    estimate_rules,
)
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    prose,
    run_reference_sql,
    split_words,
)
from tests.support import assert_same_table, data_dir, physical_plan


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_statistics_match_brute_force(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        "a",
        "b",
        "a\x01",
        "1",
        "😀",
        "\u00a0",
        "#",
        "<",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    texts += [
        *BLANK_TEXTS,
        "a a a",
        "a a a a",
        " ".join(prose(rng, 60_000, vocabulary=60)),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    results_df = jobs.rule_verdicts(spark, str(tmp_path))
    actual = results_df.collect()
    assert Counter(row[:-1] for row in actual) == Counter(
        (doc_id, *reference_statistics(text)) for doc_id, text in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)
    assert not re.search("Python|Arrow|Exchange", physical_plan(results_df))


def test_each_rule_rejects_matching_low_quality_text(spark):
    words = prose(random.Random(4), 120)
    cases = {
        None: " ".join(words),
        "too_short": " ".join(words[:49]),
        "repetitive": " ".join(words[:40] * 2),
        "symbols": " | ".join(words),
        "word_length": " ".join(word * 3 for word in words),
        "duplicate_lines": " ".join(words) + "\nhome" * 5,
        "shouting": " ".join(words).upper(),
        "numbers": " ".join(map(str, range(1_000, 1_100))),
        "teasers": "...\n".join(words),
        "placeholder": " ".join(["Lorem ipsum", *words]),
    }
    results = apply_rules(make_documents_df(spark, enumerate(cases.values()))).collect()
    assert {row.rejected_by: row.text for row in results} == cases
    assert [(row.doc_id, row.row) for row in results if row.kept] == [(0, "extra")]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    estimates = [
        RuleEstimate("strict but slow", 10, 0.9),
        RuleEstimate("idle and slow", 5, 0),
        RuleEstimate("idle", 1, 0),
        RuleEstimate("quick", 1, 0.1),
    ]
    assert order_rules_by_efficiency(estimates) == [
        "quick",
        "strict but slow",
        "idle",
        "idle and slow",
    ]
    sample_df = make_documents_df(spark, enumerate(["a", "b", "b", None]))
    sample_estimates = estimate_rules(
        sample_df, {name: F.col("text") == name for name in "abc"}
    )
    assert [estimate.rejects for estimate in sample_estimates] == [0.25, 0.5, 0]


def test_rules_short_circuit_after_first_rejection(spark, monkeypatch):
    estimates = [RuleEstimate("costly", 9, 0.1), RuleEstimate("cheap", 1, 0.1)]
    monkeypatch.setattr(quality_rules, "estimate_rules", lambda *_: estimates)
    rules = {
        "costly": lambda metrics: F.assert_true(metrics["n_words"] > 1).isNotNull(),
        "cheap": lambda metrics: metrics["n_words"] <= 1,
    }
    results_df = apply_rules(
        make_documents_df(spark, [(1, "short"), (2, "long enough")]), rules
    )
    assert dict(results_df.select("doc_id", "rejected_by").collect()) == {
        1: "cheap",
        2: None,
    }


def test_job_matches_reference_sql_and_keeps_documents_labelled_good(spark):
    input_dir = data_dir("sf0.01")
    results_df = jobs.rule_verdicts(spark, input_dir)
    assert_same_table(
        results_df.toArrow(), run_reference_sql("rule_verdicts", "sf0.01")
    )
    labelled_df = results_df.join(jobs.table(spark, input_dir, "labels"), "doc_id")
    pass_rates_df = (
        labelled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[0] < 0.02 and pass_rates[1] > 0.98


def test_handles_empty_input(spark):
    assert apply_rules(make_documents_df(spark, []), report=["n_words"]).collect() == []
