"""All credentials in this file are fake test values."""

import hashlib
import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from citygrain.llm import jobs
from citygrain.llm.secret_scan import CORE_RULES, FORMAT_RULES, SecretRule, scan_secrets
from citygrain.llm.trigrams import (
    MATCH_ALL,
    TrigramIndexer,
    find_candidates,
    build_trigram_query,
)
from tests.llm.corpus import BLANK_TEXTS, make_documents_df
from tests.support import physical_plan

PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "B",
            "é",
            "ab",
            "bab",
            "[ab]",
            "[a-c]",
            "[^a]",
            ".",
            r"\b",
            "(?=a)",
            r"\w",
        ]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.tuples(inner, inner).map(lambda pair: "({}|{})".format(*pair)),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{2,4}", "{4}"])).map(
            lambda pair: "(?:{}){}".format(*pair)
        ),
        inner.map("(?i:{})".format),
    ),
    max_leaves=7,
)
SHORT_TEXTS = [
    "".join(random.Random(n).choices("aabbABcé ", k=n % 9)) for n in range(900)
]


def selected(pattern: str, texts: list[str]) -> list[int]:
    query = build_trigram_query(pattern)
    postings = TrigramIndexer(query.trigrams()).postings(pa.array(texts))
    return find_candidates(query, postings, len(texts)).tolist()


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(PATTERNS)
def test_index_has_no_false_negatives(pattern):
    matching = {
        i for i, text in enumerate(SHORT_TEXTS) if re.search(pattern, text, re.ASCII)
    }
    assert matching <= set(selected(pattern, SHORT_TEXTS))


def test_index_prunes_texts_and_only_hex_rule_needs_full_scan():
    texts = ["a TOKEN", "tok", "en", "api_key", "apikey", "api-key", "broken stock", ""]
    assert selected(CORE_RULES[0].pattern, texts) == [0, 3, 4]
    full_scan_kinds = [
        r.kind
        for r in CORE_RULES + FORMAT_RULES
        if build_trigram_query(r.pattern) == MATCH_ALL
    ]
    assert full_scan_kinds == ["hex"]


def test_scan_matches_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
    ]
    fragments += [
        "abcdef12",
        "0123456789abcdef",
        "ABCDEF",
        "ghp_" + "x" * 36,
        "://me:pass@",
        "\x00",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1_500)]
    texts += [*BLANK_TEXTS, "é" * 1_500_000 + " secret=12345678"]
    rows = [*enumerate(texts), (0, texts[0]), (None, "passwd:12345678")]
    scanned = (
        scan_secrets(make_documents_df(spark, rows))
        .select("text", "secrets", "row")
        .collect()
    )
    assert len(scanned) == len(rows) and sum(bool(row.secrets) for row in scanned) > 300
    for text, actual_spans, extra in scanned:
        spans = [
            span
            for rule in CORE_RULES + FORMAT_RULES
            for span in rule.spans(text or "")
        ]
        assert [span.asDict() for span in actual_spans] == sorted(
            spans, key=lambda span: span["start"]
        )
        assert extra == "extra"


def test_each_format_is_redacted(spark):
    cases = {
        'x token = "' + "a1" * 20 + '" y': 'x [ASSIGN]" y',
        "token:token:abcdefghi": "token:token:abcdefghi",
        "AKIA" + "A" * 11 + " AKIA" + "A" * 12: "AKIA" + "A" * 11 + " [ACCESS]",
        "-----BEGIN EC PRIVATE KEY-----\nAA\n-----END EC PRIVATE KEY-----\nb": "[PRIVATE_KEY]\nb",
        "-----BEGIN PRIVATE KEY-----\n"
        + "Z" * 64
        + "\ncut off": "[PRIVATE_KEY]\ncut off",
        "ghp_" + "Z" * 36: "[GITHUB_TOKEN]",
        "xoxb-" + "0" * 12: "[SLACK_TOKEN]",
        "AIza" + "Z" * 35: "[GOOGLE_KEY]",
        "sk_live_" + "Z" * 24: "[STRIPE_KEY]",
        ".".join(["eyJ" + "Z" * 9] * 3): "[WEB_TOKEN]",
        "Authorization: Bearer " + "Z" * 20: "[BEARER]",
        "db://me:made-up@host/x": "db[URL_LOGIN]host/x",
        None: None,
    }
    assert (
        dict(
            scan_secrets(make_documents_df(spark, enumerate(cases)))
            .select("text", "redacted")
            .collect()
        )
        == cases
    )


def test_report_counts_core_rules_and_lists_all_spans(spark, tmp_path):
    text = "😀 token=" + "ab" * 16 + " xoxb-0000000000"
    make_documents_df(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = jobs.secret_findings(spark, str(tmp_path))
    core_spans = "assign:2:40,hex:8:40"
    assert sorted(map(tuple, report.collect())) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(core_spans.encode()).hexdigest(),
            f"{core_spans},slack_token:41:56",
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
    assert "Exchange" not in physical_plan(report)


def test_handles_empty_input_and_rules_without_trigrams(spark):
    assert scan_secrets(make_documents_df(spark, [])).collect() == []
    scanned = scan_secrets(
        make_documents_df(spark, [(1, "a 12")]), [SecretRule("pin", r"\d+")]
    )
    assert scanned.first().redacted == "a [PIN]"
