"""Tests for PII detection and redaction. All addresses and numbers in this file are synthetic."""

import hashlib
import random
import re

import pytest

from citygrain.llm import jobs
from citygrain.llm.deobfuscation import NormalisedText
from citygrain.llm.personal_data import find_personal_data, identifiers
from tests.llm.corpus import BLANK_TEXTS, make_documents_df

OBFUSCATED_IDENTIFIERS = [
    ("email", "jo [at] example [dot] com"),
    ("email", "jo(AT)mail(DOT)example{.}org"),
    ("email", "jo dot doe at example dot com"),
    ("email", "jo.doe at example.com"),
    ("email", "jo @ example.com"),
    ("email", "ｊｏ＠ехаmрlе．cоm"),
    ("email", "j\u200bo@exam\u200dple.com"),
    ("email", "&#106;o&#64;example&#x2e;co&#109;"),
    ("email", "jo%40example.com"),
    ("email", "jo point doe arobase example point com"),
    ("email", "jo arroba example punto org"),
    ("email", "jo (at) example (punkt) com"),
    ("ip", "l92.O.2.44"),
    ("card", "4lll 1111 1I11 111l"),
    ("phone", "plus one two oh two triple five zero one double four"),
    ("ip", "one nine two dot zero dot two dot 44"),
    ("ip", "192[.]0[.]2[.]44"),
    ("card", "four one one one 1111 1111 one-one-one-one"),
    ("card", "𝟒𝟏𝟏𝟏\u00a0١١١١–1111 １１１１"),
    ("phone", "plus one two oh two five five five zero one four three"),
    ("phone", "+33 un deux trois quatre cinq six sept huit"),
]


def reference_pii_spans(text: str) -> list[str]:
    """Return the spans of unobfuscated identifiers using a naive reference implementation."""

    def extract_digits(candidate: str) -> str:
        return re.sub("[^0-9]", "", candidate)

    def is_luhn_valid(number: str) -> bool:
        doubled = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(number[::-1])
        )
        return sum(map(int, doubled)) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 16 <= len(extract_digits(s)) <= 19
            and is_luhn_valid(extract_digits(s)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda s: 8 <= len(extract_digits(s)) <= 15,
        ),
    }
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_obfuscated_identifiers_map_to_exact_source_spans(spark):
    rows = [
        (doc_id, f"😀 ｆｉｒｓｔ two: {obfuscated}; then")
        for doc_id, (_, obfuscated) in enumerate(OBFUSCATED_IDENTIFIERS)
    ]
    for row in find_personal_data(make_documents_df(spark, rows)).collect():
        kind, obfuscated = OBFUSCATED_IDENTIFIERS[row.doc_id]
        assert [
            (span.kind, row.text[span.start : span.end], span.disguised)
            for span in row.identifiers
        ] == [(kind, obfuscated, True)]
        assert row.redacted == f"😀 ｆｉｒｓｔ two: [{kind.upper()}]; then"


@pytest.mark.parametrize(
    "text",
    [
        "visit us at example.com",
        "open @ 9.30",
        "un deux trois, the dot at the end",
        "привет, мир",
        "so at this point we stop",
        "l.o.l.o and &#0; &#x110000; &#1;",
    ],
)
def test_no_false_positives_in_prose(text):
    assert identifiers(text) == []


def test_plain_identifier_next_to_obfuscated_text_is_reported_once():
    spans = identifiers("one jo@example.com, un 4111111111111111")
    kinds = [(span["kind"], span["disguised"]) for span in spans]
    assert kinds == [("email", False), ("card", False)]


def test_source_offsets_account_for_deletions_at_boundaries():
    normalised = NormalisedText("\u200b\u200bone two\u200b x\u200b")
    assert normalised.text == "12 x"
    assert [normalised.source_span(0, 2), normalised.source_span(3, 4)] == [
        (2, 9),
        (11, 12),
    ]


def test_report_matches_reference_implementation(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "4111",
        "1111",
        "4111 1111 1111 1111",
        "25",
        "256",
        "007",
        ".",
        ".",
        "1.2.",
        "@",
        "a",
    ]
    fragments += [
        "b.c",
        "+1",
        " ",
        "-",
        "(",
        ")",
        "é",
        "😀",
        "٣",
        " dot ",
        "one",
        "\n",
        "x@y.z",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3_000)
    ] + BLANK_TEXTS
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = jobs.personal_data_findings(spark, str(tmp_path)).collect()
    assert len(report) == len(texts) and all(
        sum(row[i] for row in report) > 20 for i in (1, 2, 3, 4)
    )
    for doc_id, *counts, digest, spans in report:
        expected = reference_pii_spans(texts[doc_id] or "")
        kinds = [span.split(":")[0] for span in expected]
        assert counts == [
            kinds.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        all_spans = [
            "{kind}:{start}:{end}".format(**s) for s in identifiers(texts[doc_id] or "")
        ]
        assert spans == ",".join(all_spans) and set(expected) <= set(all_spans)


def test_handles_long_runs_duplicate_rows_and_empty_input(spark):
    long_text = (
        "a" * 400_000
        + " "
        + "1" * 400_000
        + " "
        + "0" * 9_000
        + ".1.1.1 jo@example.com"
    )
    findings = find_personal_data(
        make_documents_df(spark, [(None, long_text)] * 2 + [(1, None)])
    ).collect()
    kinds = sorted([span.kind for span in row.identifiers] for row in findings)
    assert kinds == [[], ["email", "ip"], ["email", "ip"]]
    assert [row.redacted for row in findings if row.doc_id] == [None]
    assert find_personal_data(make_documents_df(spark, [])).collect() == []
