"""Detect and collapse periodic runs: spans in which a word sequence repeats consecutively.

Two equal substrings form a *maximal pair* if both their preceding and their following words
differ. If such a pair starts ``q`` words apart and overlaps, its union has period ``q`` and cannot
be extended, so the runs are exactly the maximal pairs that are long enough for their distance.

Pairs are enumerated by a bottom-up traversal of a suffix array's LCP interval tree (Abouelhoda,
Kurtz and Ohlebusch, *Replacing suffix trees with enhanced suffix arrays*, 2004). Positions from two
children of an interval are right-maximal, and each child groups its positions by preceding word.
Only the nearest position in a group can give a minimal period, so the runtime stays near linear.
"""

import math
from bisect import bisect, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygrain.llm.frames import clean_text_column, with_fields
from citygrain.llm.words import TokenizedTexts, iter_chunks, find_run_starts

_RESULT_SCHEMA = """
    n_words bigint, runs array<struct<start bigint, length bigint, period bigint>>, collapsed string
"""


@dataclass(frozen=True)
class RunRule:
    """Run thresholds: at least ``min_words`` words and ``min_repeats`` times the minimal period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2 or self.min_words < 2:
            raise ValueError("A run needs at least two words and two repeats")

    @property
    def shortest_pair(self) -> int:
        """The minimum match length, in words, of a maximal pair that forms a run."""
        return math.ceil(self.min_words * (self.min_repeats - 1) / self.min_repeats)

    def periods(self, lcp: int) -> range:
        """Return the periods at which a maximal pair of ``lcp`` words forms a run."""
        return range(max(self.min_words - lcp, 1), lcp // (self.min_repeats - 1) + 1)


def find_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` columns computed from ``text``.

    Each run has a ``start`` (zero-based word offset), a ``length`` and a ``period``. Runs are
    sorted by start and then period, and may overlap or nest. The collapsed text drops every word
    that falls after the first period of any run and joins the rest with single spaces. No shuffle
    is needed, and a task processes about a megabyte at a time, or one text if that is larger.

    Each row is searched in full and independently, including duplicates and rows without an id. A
    null or blank text has no runs and collapses to an empty string. Empty input returns an empty
    result. Other columns pass through, unless they share a name with an output column.
    """

    @F.arrow_udf(_RESULT_SCHEMA)
    def find_runs_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch):
                yield _summarise_runs(TokenizedTexts(batch[chunk]), rule)

    return with_fields(docs, find_runs_udf(clean_text_column()))


def most_repetitive_run(runs: Column | str) -> Column:
    """Return the first run with the highest exact length-to-period ratio, or null if none."""

    def pick_best(best: Column, run: Column) -> Column:
        return F.when(
            run.length * best.period > best.length * run.period, run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_best)


def _summarise_runs(words: TokenizedTexts, rule: RunRule) -> pa.StructArray:
    # Append a unique sentinel to each text so that matches cannot cross text boundaries.
    n_texts = len(words.counts)
    symbols = np.insert(
        words.owner * len(words.vocabulary) + words.codes,
        words.bounds[1:],
        -1 - np.arange(n_texts),
    )
    start, period, length = _detect_runs(symbols, rule).T
    text_idx = (
        np.searchsorted(words.bounds + np.arange(n_texts + 1), start, "right") - 1
    )
    start = start - text_idx

    coverage_deltas = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(coverage_deltas, start + period, 1)
    np.add.at(coverage_deltas, start + length, -1)
    retained_idx = np.flatnonzero(coverage_deltas.cumsum()[:-1] == 0)
    retained_words = pa.ListArray.from_arrays(
        np.searchsorted(retained_idx, words.bounds),
        words.vocabulary.take(words.codes[retained_idx]),
    )
    runs = pa.StructArray.from_arrays(
        [start - words.bounds[text_idx], length, period], ["start", "length", "period"]
    )
    columns = {
        "n_words": words.counts.astype(np.int64),
        "runs": pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(n_texts + 1)), runs
        ),
        "collapsed": pc.binary_join(retained_words, " "),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _detect_runs(symbols: np.ndarray, rule: RunRule) -> np.ndarray:
    """Return sorted ``(start, period, length)`` rows. The last symbol must be unique."""
    suffixes, lcp = _suffix_array(symbols)
    prev_symbols = np.roll(symbols, 1)

    # A subtree contains no maximal pair unless two of its suffixes have different preceding words.
    meets_min_lcp = lcp >= rule.shortest_pair
    subtree = np.cumsum(~meets_min_lcp)
    left_diverse = np.zeros(len(symbols) + 1, bool)
    left_diverse[
        subtree[
            meets_min_lcp
            & (prev_symbols[suffixes] != np.roll(prev_symbols[suffixes], 1))
        ]
    ] = True
    is_candidate = left_diverse[subtree]

    # A run also produces pairs at multiples of its minimal period, so keep only the minimum.
    min_periods: dict[tuple[int, int], int] = {}
    for start, period, match_length in _maximal_pairs(
        suffixes[is_candidate], (lcp * meets_min_lcp)[is_candidate], prev_symbols, rule
    ):
        span = start, period + match_length
        min_periods[span] = min(period, min_periods.get(span, period))
    rows = sorted(
        (start, period, length) for (start, length), period in min_periods.items()
    )
    return np.array(rows, np.int64).reshape(-1, 3)


def _suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and the LCP array (common prefix length with the previous suffix).

    Prefix doubling re-sorts only the suffixes that are still tied. The ranks from each round are
    then used to compute the LCP values by binary lifting.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    ranks = [np.zeros(size, np.int32)]
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        starts = find_run_starts(keys[order])
        sizes = np.diff(starts, append=len(tied))
        rank = ranks[-1].copy()
        rank[suffixes[tied]] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        positions = suffixes[tied]
        keys = (
            rank[positions].astype(np.int64) * size
            + rank[positions + 2 ** (len(ranks) - 1)]
        )
        ranks.append(rank)

    lcp = np.zeros(size, np.int64)
    pairs = 1 + np.flatnonzero(np.diff(symbols[suffixes]) == 0)
    first = suffixes[pairs - 1]
    second = suffixes[pairs]
    for power, rank in reversed(list(enumerate(ranks[1:-1]))):
        step = (rank[first] == rank[second]) * 2**power
        first += step
        second += step
    lcp[pairs] = second - suffixes[pairs]
    return suffixes, lcp


@dataclass(slots=True)
class _LcpInterval:
    """Suffixes sharing ``common`` leading words, as sorted positions keyed by preceding word."""

    common: int
    size: int
    classes: dict[int, list[int]]


def _maximal_pairs(
    suffixes: np.ndarray, lcp: np.ndarray, prev_symbols: np.ndarray, rule: RunRule
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, distance, length)`` for the maximal pairs that form runs, bottom-up."""
    stack: list[_LcpInterval] = []
    next_lcps = [*lcp[1:].tolist(), 0]
    for pos, word, next_lcp in zip(
        suffixes.tolist(), prev_symbols[suffixes].tolist(), next_lcps
    ):
        child = _LcpInterval(0, 1, {word: [pos]})
        while stack and stack[-1].common >= next_lcp:
            parent = stack.pop()
            yield from _merge_child_interval(
                parent, child, prev_symbols, rule.periods(parent.common)
            )
            child = parent
        if next_lcp:
            stack.append(_LcpInterval(next_lcp, child.size, child.classes))


def _merge_child_interval(
    parent: _LcpInterval, child: _LcpInterval, prev_symbols: np.ndarray, periods: range
) -> Iterator[tuple[int, int, int]]:
    """Yield pairs between a child and its earlier siblings, then merge classes small-to-large."""
    smaller, larger = parent.classes, child.classes
    if parent.size > child.size:
        smaller, larger = larger, smaller
    max_period = periods.stop - 1
    for word, positions in smaller.items():
        for pos in positions:
            # With many classes, scan only the words within max_period, as no others can match.
            use_window = len(larger) > 2 * max_period
            candidates = (
                set(
                    prev_symbols[
                        max(pos - max_period, 0) : pos + max_period + 1
                    ].tolist()
                )
                if use_window
                else larger
            )
            for other_word in candidates:
                if other_word != word and (other_positions := larger.get(other_word)):
                    idx = bisect(other_positions, pos)
                    for other_pos in other_positions[max(idx - 1, 0) : idx + 1]:
                        if abs(other_pos - pos) in periods:
                            yield min(pos, other_pos), abs(
                                other_pos - pos
                            ), parent.common
    for word, positions in smaller.items():
        merged = larger.setdefault(word, [])
        for pos in positions:
            insort(merged, pos)
    parent.size, parent.classes = parent.size + child.size, larger
