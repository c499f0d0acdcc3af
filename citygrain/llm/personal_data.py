"""Detect PII (email and IP addresses, card and phone numbers), including obfuscated forms."""

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrain.llm.deobfuscation import OBFUSCATION_HINT_PATTERN, NormalisedText
from citygrain.llm.frames import clean_text_column, with_fields
from citygrain.llm.spans import build_findings_schema, redact
from citygrain.llm.words import iter_chunks


@dataclass(frozen=True)
class Detector:
    """Find the leftmost non-overlapping matches of ``pattern`` that pass the ``valid`` check.

    If a pattern starts by repeating the character class ``run`` and fails at the start of such a
    run, it also fails inside it. Skipping those attempts gives the same matches and keeps the
    search linear on long runs.
    """

    kind: str
    pattern: str
    valid: Callable[[str], bool] = bool
    run: str | None = None

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        match_regex = re.compile(self.pattern)
        search_regex = (
            re.compile(f"(?<!{self.run}){self.pattern}") if self.run else match_regex
        )
        position = 0
        while match := match_regex.match(text, position) or search_regex.search(
            text, position
        ):
            position = match.end()
            if self.valid(match[0]):
                yield match.span()


def _is_ip_address(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(character) for character in reversed(found) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= sum(map(str.isdigit, found)) <= 15


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
DETECTORS = (
    Detector(
        "email",
        rf"{_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
        run=_EMAIL_LOCAL_CHAR,
    ),
    Detector("ip", r"[0-9]++(?:\.[0-9]++){3}", _is_ip_address, run="[0-9]"),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)


def identifiers(text: str) -> list[dict]:
    """Return the PII found in ``text``, ordered by kind and then start, with original offsets."""
    normalised, findings = NormalisedText(text), []
    for detector in DETECTORS:
        raw_spans = list(detector.spans(text))
        spans = [(start, end, False) for start, end in raw_spans]
        for start, end in (
            detector.spans(normalised.text) if normalised.text != text else ()
        ):
            # Prose such as "open @ 9.30" also normalises to an address, so require trailing letters.
            if (
                detector.kind == "email"
                and not normalised.text[end - 2 : end].isalpha()
            ):
                continue
            start, end = normalised.source_span(start, end)
            n_preceding = bisect_right(raw_spans, start, key=lambda span: span[0])
            if not n_preceding or raw_spans[n_preceding - 1][1] < end:
                spans.append((start, end, True))
        findings += (
            {
                "kind": detector.kind,
                "start": start,
                "end": end,
                "disguised": is_obfuscated,
            }
            for start, end, is_obfuscated in sorted(spans)
        )
    return findings


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``identifiers`` and ``redacted`` columns computed from ``text``, without a shuffle.

    Detectors run on the raw text, and again after transducers have normalised character
    references, homoglyphs, spelled-out digits and at/dot obfuscation. Matches found only in the
    second pass are flagged ``disguised``, and their spans are mapped back to cover the full
    obfuscated source text.

    Each row is scanned in full and independently, including duplicates. A null or empty text has no
    identifiers and is left unchanged. Other columns pass through, unless they share a name with an
    output column. Empty input returns an empty result.
    """
    schema, arrow_type = build_findings_schema("identifiers", "disguised boolean")

    @F.arrow_udf(schema)
    def detect_pii_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in (batch[chunk] for chunk in iter_chunks(batch)):
                rows = [([], None)] * len(texts)
                is_candidate = pc.match_substring_regex(
                    texts, f"[0-9@]|{OBFUSCATION_HINT_PATTERN}"
                )
                for idx in pc.indices_nonzero(is_candidate).to_pylist():
                    spans = identifiers(text := texts[idx].as_py())
                    rows[idx] = spans, redact(text, spans)
                yield pa.array(rows, arrow_type)

    annotated = with_fields(docs, detect_pii_udf(clean_text_column()))
    return annotated.withColumn("redacted", F.coalesce("redacted", "text"))
