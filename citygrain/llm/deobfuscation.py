"""Normalise obfuscated identifiers while tracking character offsets in the original text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from html import unescape

# Maps Cyrillic and Greek letters, ideographic full stops and the minus sign to ASCII lookalikes.
_HOMOGLYPHS = {
    **dict(zip("аеіјорсѕухԁһ", "aeijopcsyxdh")),
    **dict(zip("АВЕІЈКМНОРСЅТХ", "ABEIJKMHOPCSTX")),
    **dict(zip("αικνορυ", "aikvopu")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict(zip("。｡−", "..-")),
}
# The names of the digits 0 to 9 in English, French, German and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {"oh": "0"} | {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
# Common words that are treated as digits only next to another spelled-out digit.
_AMBIGUOUS_DIGIT_NAMES = {"un", "oh", "null"}
# Latin letters used as digit lookalikes inside a number.
_LETTER_DIGITS = str.maketrans("OolI", "0011")

_UNUSUAL_CHAR = "[^\x00-\x7fÀ-ž]"
_DIGIT = f"(?:{'|'.join(_DIGITS)})"
_FOREIGN_AT = "(?:arobase|arroba)"
_FOREIGN_DOT = "(?:point|punkt|punto)"
_OPEN = r" {0,3}[\[({<] ?"
_CLOSE = r" ?[\])}>] {0,3}"
_AT = rf"{_OPEN}(?:at|@|{_FOREIGN_AT}){_CLOSE}| @ | {_FOREIGN_AT} |_at_|%40"
_DOT = rf"{_OPEN}(?:dot|\.|{_FOREIGN_DOT}){_CLOSE}| dot |_dot_"

# Prefilter: normalisation can only reveal an identifier's digit or at sign in text matching this.
# It avoids lookarounds so that Arrow can test a whole batch in linear time.
OBFUSCATION_HINT_PATTERN = rf"{_UNUSUAL_CHAR}|(?i:{_AT}|{_DOT}| at [a-z0-9-]+\.[a-z]|\b{_DIGIT}[ ,.()-]+{_DIGIT}\b)"


class Alignment:
    """Maps character offsets in rewritten text back to the source text."""

    def __init__(self) -> None:
        # Each edit is (output_start, output_end, source_start, source_end).
        self.edits: list[tuple[int, int, int, int]] = [(0, 0, 0, 0)]

    def record(self, source_start: int, source_end: int, length: int) -> None:
        _, prev_output_end, _, prev_source_end = self.edits[-1]
        start = prev_output_end + source_start - prev_source_end
        self.edits.append((start, start + length, source_start, source_end))

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty output span to its source span."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        edit_index = bisect_right(self.edits, position, key=lambda edit: edit[0]) - 1
        _, output_end, source_start, source_end = self.edits[edit_index]
        if position < output_end:
            return source_start, source_end
        source_position = source_end + position - output_end
        return source_position, source_position + 1


@dataclass(frozen=True)
class Transducer:
    """Rewrites each match of ``pattern`` from left to right, leaving other text unchanged."""

    pattern: str
    rewrite: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, Alignment]:
        alignment = Alignment()

        def replace(match: re.Match) -> str:
            output = self.rewrite(match)
            if output != match[0]:
                alignment.record(*match.span(), len(output))
            return output

        return re.sub(self.pattern, replace, text), alignment


def _normalise_character(match: re.Match) -> str:
    """Replace homoglyphs with their ASCII equivalents and remove invisible characters."""
    character = match[0]
    category = unicodedata.category(character)
    if category == "Nd":
        return str(unicodedata.digit(character))
    normalised = unicodedata.normalize("NFKC", character)
    if len(normalised) == 1 and normalised.isascii():
        return normalised
    return {"Cf": "", "Pd": "-", "Zs": " "}.get(
        category, _HOMOGLYPHS.get(character, character)
    )


def _normalise_spelled_digits(match: re.Match) -> str:
    digit_names = match[0].lower()
    if digit_names in _AMBIGUOUS_DIGIT_NAMES:
        return match[0]
    return "".join(_DIGITS.get(name, name) for name in re.findall(r"\w+", digit_names))


def _normalise_letter_digits(match: re.Match) -> str:
    """Convert lookalike letters to digits only if the match contains an actual digit."""
    return (
        match[0].translate(_LETTER_DIGITS) if re.search("[0-9]", match[0]) else match[0]
    )


def _normalise_bare_foreign_dot(match: re.Match) -> str:
    """Convert a bare "point", normally a noun, to "." only near a non-English word for "@"."""
    context = match.string[max(match.start() - 64, 0) : match.end() + 64]
    return "." if re.search(f"(?i){_FOREIGN_AT}", context) else match[0]


def _normalise_bare_at(match: re.Match) -> str:
    """Convert a bare "at" to "@" only before an obfuscated dot or after a likely username.

    Anywhere else, it is assumed to be a preposition.
    """
    prefix = match.string[max(match.start() - 64, 0) : match.start()]
    return (
        "@"
        if match["dot"] or re.search(r"[A-Za-z][._0-9][A-Za-z0-9]+$", prefix)
        else match[0]
    )


TRANSDUCERS = (
    Transducer(
        r"&#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});", lambda match: unescape(match[0])
    ),
    Transducer(_UNUSUAL_CHAR, _normalise_character),
    Transducer(r"\b[0-9OolI]++\b(?:[.-][0-9OolI]++\b)*+", _normalise_letter_digits),
    Transducer(
        rf"(?i)\b{_DIGIT}\b(?:[ ,-]{{1,3}}{_DIGIT}\b)*+", _normalise_spelled_digits
    ),
    Transducer(
        r"(?i)\b(?:(double)|triple)[ -]([0-9])", lambda m: m[2] * (2 if m[1] else 3)
    ),
    Transducer(r"(?i)\bplus ?(?=[0-9])", lambda _: "+"),
    Transducer(f"(?i) {_FOREIGN_DOT} ", _normalise_bare_foreign_dot),
    Transducer(f"(?i){_AT}", lambda _: "@"),
    Transducer(
        rf"(?i) at (?=[a-z0-9-]{{1,63}}(?:(?P<dot>{_DOT})|\.[a-z]))", _normalise_bare_at
    ),
    Transducer(f"(?i){_DOT}", lambda _: "."),
)


class NormalisedText:
    """The result of applying transducers to ``text``, with offsets mapped back to the original."""

    def __init__(self, text: str, transducers: Sequence[Transducer] = TRANSDUCERS):
        self.text, self._alignments = text, []
        for transducer in transducers:
            self.text, alignment = transducer.apply(self.text)
            self._alignments.append(alignment)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        for alignment in reversed(self._alignments):
            start, end = alignment.source_span(start, end)
        return start, end
