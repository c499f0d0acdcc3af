"""Find credentials in texts, using a trigram index to prefilter the candidates for each rule."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrain.llm.frames import clean_text_column, with_fields
from citygrain.llm.spans import build_findings_schema, redact
from citygrain.llm.trigrams import TrigramIndexer, find_candidates, build_trigram_query
from citygrain.llm.words import iter_chunks


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost non-overlapping matches of an ASCII ``pattern``.

    A match whose ``group`` is shorter than ``min_length`` is dropped and its text is not rescanned.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def spans(self, text: str) -> Iterator[dict]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield {"kind": self.kind, "start": match.start(), "end": match.end()}


CORE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Credential formats as documented by their issuers.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]{0,40}-----|(?:\s+[A-Za-z0-9+/=]{16,})*+)",
    ),
    SecretRule("github_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{60,})"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("stripe_key", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bauthorization: *(?:bearer|basic) +[\w+/.=~-]{12,}"),
    SecretRule("url_login", r"://[^\s:/@]{1,128}:[^\s/@]{3,256}@"),
)


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = CORE_RULES + FORMAT_RULES
) -> DataFrame:
    """Add ``secrets`` (ordered by start offset, then rule) and a ``redacted`` copy of ``text``.

    The index is partitioned by document, as in a search engine: a task builds postings for one
    segment of its texts, evaluates each rule's trigram query on them, and verifies the candidates
    with the rule's pattern. Postings are co-located with their texts, so there is no shuffle and no
    trigram becomes a hot key. A rule with no required trigrams falls back to a full scan.

    Each row is scanned independently and in full, including duplicates. A null or empty text has no
    secrets and is left unchanged. Other columns pass through unless they collide with an output
    column. Empty input returns an empty result.
    """
    schema, arrow_type = build_findings_schema("secrets")
    queries = [build_trigram_query(rule.pattern) for rule in rules]

    @F.arrow_udf(schema)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        indexer = TrigramIndexer(set().union(*(query.trigrams() for query in queries)))
        for batch in batches:
            for segment in (batch[chunk] for chunk in iter_chunks(batch)):
                postings, texts = indexer.postings(segment), segment.to_pylist()
                findings = [[] for _ in texts]
                for rule, query in zip(rules, queries):
                    for i in find_candidates(query, postings, len(texts)).tolist():
                        findings[i] += rule.spans(texts[i])
                rows = [
                    (sorted(spans, key=lambda span: span["start"]), redact(text, spans))
                    for text, spans in zip(texts, findings)
                ]
                yield pa.array(rows, arrow_type)

    scanned = with_fields(docs, scan(clean_text_column()))
    return scanned.withColumn("redacted", F.coalesce("redacted", "text"))
