import random
import re
from collections import Counter

import numpy as np
import pytest

from citygrain.llm import jobs
from citygrain.llm.mixing import mix, fixed_shares, tempered
from tests.llm.corpus import with_conflicting_columns
from tests.support import data_dir, make_df, physical_plan

SCHEMA = "doc_id bigint, source string, lang string, topic int, n_tokens bigint"


def test_weights_match_dense_raking_and_sample_meets_targets(spark, any_size):
    rng = random.Random(8)
    sources = ["web", "books", None]
    languages = ["en", "fr"]
    rows, token_counts = [], np.zeros((3, 2, 2))
    for doc_id in range(12_000):
        source = rng.choices(range(3), [8, 1, 1])[0]
        lang = int(rng.random() < 0.2 + 0.1 * source)
        topic = rng.randrange(2)
        length = rng.randint(1, 99)
        rows.append((doc_id, sources[source], languages[lang], topic, length))
        token_counts[source, lang, topic] += length
    target_marginals = [
        np.array([0.5, 0.3, 0.2]),
        np.sqrt(token_counts.sum((0, 2))),
        np.array([0.25, 0.75]),
    ]
    fitted = token_counts.copy()
    for axis in [0, 1, 2] * 50:
        other_axes = tuple({0, 1, 2} - {axis})
        fitted *= np.expand_dims(
            target_marginals[axis]
            / target_marginals[axis].sum()
            / fitted.sum(other_axes),
            other_axes,
        )

    targets = {
        "source": fixed_shares({"web": 5, "books": 3, None: 2, "absent": 9}),
        "lang": tempered(0.5),
        "topic": fixed_shares({"0": 1, "1": 3}),
    }
    mixed_df = mix(
        with_conflicting_columns(make_df(spark, rows, SCHEMA)),
        targets,
        token_budget=300_000,
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", physical_plan(mixed_df))
    sampled_tokens = Counter()
    for row in mixed_df.collect():
        cell = sources.index(row.source), languages.index(row.lang), row.topic
        assert row.expected_copies == pytest.approx(
            300_000 * fitted[cell] / token_counts[cell], rel=1e-3
        )
        assert abs(row.copies - row.expected_copies) < 1 and row.row == "extra"
        sampled_tokens[row.source] += row.copies * row.n_tokens
    assert [sampled_tokens[source] / 300_000 for source in sources] == pytest.approx(
        target_marginals[0], abs=0.015
    )


def test_handles_edge_case_rows_and_levels_without_targets(spark):
    rows = [(1, "a", None, None, 10)] * 2 + [
        (None, "b", None, None, 10),
        (3, "c", None, None, 10),
    ]
    rows += [
        (4, "a", None, None, None),
        (5, "a", None, None, 0),
        (6, "d", None, None, 0),
    ]
    mixed_df = mix(
        make_df(spark, rows, SCHEMA),
        {"source": fixed_shares({"a": 1, "b": 1, "d": 1})},
        40,
    )
    assert Counter((row.doc_id, row.copies) for row in mixed_df.collect()) == Counter(
        [(1, 1), (1, 1), (None, 2), (3, 0), (4, 0), (5, 0), (6, 0)]
    )
    assert mix(make_df(spark, [], SCHEMA), {"source": tempered(0)}, 40).collect() == []


def test_warns_on_infeasible_targets(spark):
    docs_df = make_df(spark, [(1, "a", "en", 0, 10), (2, "b", "fr", 0, 10)], SCHEMA)
    targets = {"source": fixed_shares({"a": 9, "b": 1}), "lang": tempered(0)}
    with pytest.warns(UserWarning, match="misses its targets"):
        mixed_rows = mix(docs_df, targets, 20).collect()
    assert [(row.copies, row.target_miss) for row in mixed_rows] == [
        (1, pytest.approx(8))
    ] * 2


def test_raking_converges_for_strongly_correlated_dimensions(spark):
    token_counts = np.ones((2, 2, 2))
    token_counts[0, 0, 0] = token_counts[1, 1, 1] = 200
    target_marginals = np.array([[0.5, 0.5], [0.52, 0.48], [0.49, 0.51]])
    fitted = token_counts / token_counts.sum()
    iterations = 0
    while (
        abs(fitted.sum((1, 2))[0] / fitted.sum((1, 2))[1] - 1) > 1e-4 or not iterations
    ):
        for axis in range(3):
            other_axes = tuple({0, 1, 2} - {axis})
            fitted *= np.expand_dims(
                target_marginals[axis] / fitted.sum(other_axes), other_axes
            )
        iterations += 1
    assert iterations > 30

    rows = [
        (0, str(source), str(lang), topic, int(n_tokens))
        for (source, lang, topic), n_tokens in np.ndenumerate(token_counts)
    ]
    targets = {
        dimension: fixed_shares({"0": first_share, "1": second_share})
        for dimension, (first_share, second_share) in zip(
            ["source", "lang", "topic"], target_marginals
        )
    }
    for row in mix(make_df(spark, rows, SCHEMA), targets, 1, tolerance=5e-3).collect():
        expected_share = fitted[int(row.source), int(row.lang), row.topic]
        assert row.expected_copies * row.n_tokens == pytest.approx(
            expected_share, abs=2e-3
        )
        assert row.target_miss <= 5e-3


def test_job_meets_target_marginals_with_sparse_cells(spark):
    mixed_pdf = jobs.source_mix(spark, data_dir("sf0.001")).toPandas()
    mixed_pdf["drawn"] = mixed_pdf.expected_copies * mixed_pdf.n_tokens
    for dimension, exponent in (("source", 0.5), ("lang", 0.7), ("topic", 0.5)):
        marginal = mixed_pdf.groupby(dimension)[["n_tokens", "drawn"]].sum()
        target_shares = (
            marginal.n_tokens**exponent / (marginal.n_tokens**exponent).sum()
        )
        budget = mixed_pdf.n_tokens.sum() / 2
        assert list(marginal.drawn) == pytest.approx(
            list(target_shares * budget), rel=2e-3
        )


def test_balanced_mix_uses_existing_topic_column(spark):
    rows = [
        (1, "a " * 900, "s", "en", "sport"),
        (2, "a " * 100, "s", "en", "law"),
        (3, None),
    ]
    docs_df = make_df(
        spark, rows, "doc_id int, text string, source string, lang string, topic string"
    )
    mixed_rows = (
        jobs.balanced_mix(docs_df, ["doc_id", "source", "lang"], 0.4)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.expected_copies * row.n_tokens for row in mixed_rows] == pytest.approx(
        [300, 100, 0]
    )
