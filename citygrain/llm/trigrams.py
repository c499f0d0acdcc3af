"""Prefilter a regular-expression search with an inverted index of trigrams.

Based on Cox, *Regular Expression Matching with a Trigram Index* (2012). A trigram is three bytes of
UTF-8 with A-Z lowercased, so the same index also supports case-insensitive patterns.
"""

import re
from collections.abc import Iterable
from functools import reduce
from re import _parser as regex_syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citygrain.llm.words import distinct

# Maximum number of exact strings to enumerate for a subpattern before falling back to a query.
_MAX_EXACT_STRINGS = 12


class Query(NamedTuple):
    """A Boolean query requiring ``all`` or ``any`` of its ``terms`` (trigrams or subqueries)."""

    operator: str
    terms: frozenset

    def trigrams(self) -> set[bytes]:
        nested = (
            {term} if isinstance(term, bytes) else term.trigrams()
            for term in self.terms
        )
        return set().union(*nested)


# The query for a pattern with no required trigrams, which needs a full scan.
MATCH_ALL = Query("all", frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that ``pattern`` matches under ``re.ASCII``."""
    return _to_query(_analyze_sequence(regex_syntax.parse(pattern, re.ASCII)))


def _all_of(queries: Iterable[Query]) -> Query:
    terms = frozenset(queries) - {MATCH_ALL}
    return next(iter(terms)) if len(terms) == 1 else Query("all", terms)


def any_of(queries: Iterable[Query]) -> Query:
    """Combine ``queries`` with a logical OR."""
    terms = frozenset(queries)
    if MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else Query("any", terms)


def _to_query(known: set[bytes] | Query) -> Query:
    """Relax a subpattern's set of exact strings to a trigram query. Return a query unchanged."""
    if isinstance(known, Query):
        return known
    return any_of(
        Query("all", frozenset(literal[i : i + 3] for i in range(len(literal) - 2)))
        for literal in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> set[bytes] | Query:
    clauses, exact_strings = [], {b""}
    for opcode, argument in nodes:
        node_info = _analyze_node(opcode.name, argument)
        if isinstance(node_info, Query):
            clauses, exact_strings = [*clauses, _to_query(exact_strings), node_info], {
                b""
            }
        elif len(exact_strings) * len(node_info) > _MAX_EXACT_STRINGS:
            clauses, exact_strings = [*clauses, _to_query(exact_strings)], node_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in node_info
            }
    return _all_of([*clauses, _to_query(exact_strings)]) if clauses else exact_strings


def _analyze_node(opcode: str, argument) -> set[bytes] | Query:
    match opcode, argument:
        case "LITERAL", code:
            return {chr(code).encode(errors="surrogatepass").lower()}
        case "RANGE", (first, last) if last - first < _MAX_EXACT_STRINGS:
            return _analyze_alternation(
                [_analyze_node("LITERAL", code) for code in range(first, last + 1)]
            )
        case "IN", members:
            return _analyze_alternation(
                [_analyze_node(kind.name, member) for kind, member in members]
            )
        case "BRANCH", (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case "SUBPATTERN", (_, flags, _, body) if not flags & re.UNICODE:
            return _analyze_sequence(body)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            max_count,
            body,
        ):
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation([{b""}, _analyze_sequence(body)])
            return _to_query(_analyze_sequence(list(body) * min(min_count, 3)))
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {b""}
    return MATCH_ALL


def _analyze_alternation(branches: list[set[bytes] | Query]) -> set[bytes] | Query:
    if all(isinstance(branch, set) for branch in branches):
        if len(exact_strings := set().union(*branches)) <= _MAX_EXACT_STRINGS:
            return exact_strings
    return any_of(map(_to_query, branches))


def extract_trigram_postings(
    texts: pa.Array, trigram_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (trigram code, text index) pairs as two parallel arrays.

    ``trigram_mask`` is a Boolean mask over all possible trigrams. If omitted, all are included.
    """
    lowercased = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
    ends = np.cumsum([len(text) for text in lowercased], dtype=np.int64)
    data = np.frombuffer(b"".join(lowercased), np.uint8).astype(np.int32)
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    offsets = (
        np.arange(len(codes))
        if trigram_mask is None
        else np.flatnonzero(trigram_mask[codes])
    )
    text_indices = np.searchsorted(ends, offsets, side="right")
    entries = distinct(
        (codes[offsets].astype(np.int64) << 32 | text_indices)[
            offsets + 3 <= ends[text_indices]
        ]
    )
    return entries >> 32, entries & 0xFFFFFFFF


class TrigramIndexer:
    """Builds posting lists for a fixed set of trigrams, one segment of texts at a time."""

    def __init__(self, trigrams: Iterable[bytes]):
        self.trigrams = sorted(trigrams)
        self.codes = np.array(
            [int.from_bytes(gram) for gram in self.trigrams], np.int64
        )
        self.wanted = np.zeros(2**24, dtype=bool)
        self.wanted[self.codes] = True

    def postings(self, texts: pa.Array) -> dict[bytes, np.ndarray]:
        """Map each trigram to the sorted indices of the ``texts`` that contain it."""
        codes, text_indices = extract_trigram_postings(texts, self.wanted)
        return dict(
            zip(
                self.trigrams,
                np.split(text_indices, np.searchsorted(codes, self.codes[1:])),
            )
        )


def find_candidates(
    query: Query, postings: dict[bytes, np.ndarray], n_texts: int
) -> np.ndarray:
    """Return indices of texts that satisfy ``query`` by intersecting and merging posting lists."""
    if query == MATCH_ALL:
        return np.arange(n_texts)
    posting_lists = [
        (
            postings[term]
            if isinstance(term, bytes)
            else find_candidates(term, postings, n_texts)
        )
        for term in query.terms
    ]
    return reduce(
        np.intersect1d if query.operator == "all" else np.union1d,
        sorted(posting_lists, key=len),
    )
