"""Heuristic quality rules, run as a cascade that stops at the first rejection.

Trying rules in order of rejections per unit of cost minimises the expected cost of a document
(Hellerstein and Stonebraker, *Predicate Migration*, 1993). Everything here is a built-in
expression.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygrain.llm.frames import (
    WORD,
    bounded_sample,
    let,
    checkpoint_stage,
    map_sliding_windows,
    clean_text_column,
    with_fields,
    split_words,
)
from citygrain.operators.columns import named

# A rule is given the result of `text_measures` and says whether the document must go.
Rule = Callable[[Mapping[str, Column]], Column]

CORE_RULES: dict[str, Rule] = {
    "too_short": lambda m: m["n_words"] < 50,
    "repetitive": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
}
WEB_RULES: dict[str, Rule] = {
    "symbols": lambda m: 100 * m["n_symbols"] > 10 * m["n_words"],
    "word_length": lambda m: ~m["word_chars"].between(
        2 * m["n_words"], 12 * m["n_words"]
    ),
    "duplicate_lines": lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"],
    "shouting": lambda m: 100 * m["n_capitals"] > 40 * m["word_chars"],
    "numbers": lambda m: 100 * m["n_digits"] > 40 * m["word_chars"],
    "teasers": lambda m: 100 * m["n_cut_lines"]
    > 50 * F.greatest(m["n_lines"], F.lit(4)),
    "placeholder": lambda m: m["text"].rlike("(?i)lorem ipsum"),
}

# Timings are not trusted to tell costs below this apart.
_TIMER_RESOLUTION_SECONDS = 0.002


def build_text_metrics(text: Column) -> dict[str, Column]:
    """What rules may ask about a non-null text. A measure costs nothing until it is used.

    ``n_lines`` counts lines that hold a word, and ``n_dup_lines`` those equal to an earlier one.
    ``n_repeat_words`` counts words in any three-word window that occurs twice or more in the text.
    """
    words = split_words(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        "n_lines": F.size(lines),
        "n_dup_lines": let(
            lines, lambda found: F.size(found) - F.size(F.array_distinct(found))
        ),
        "n_cut_lines": F.regexp_count(text, F.lit(r"(?m)[.…](?<=\.\.\.|…) ?$")),
        "n_repeat_words": _count_repeated_words(words),
    }
    return {"text": text} | {
        name: count.cast("bigint") for name, count in counts.items()
    }


def _count_repeated_words(words: Column) -> Column:
    """Sorting ``"first second third position"`` brings equal windows together within the row."""

    def covered(entries: Column) -> Column:
        def repeats(windows: Column) -> Column:
            return F.filter(
                entries,
                lambda _, at: (windows[at] == F.get(windows, at - 1))
                | (windows[at] == F.get(windows, at + 1)),
            )

        windows = F.transform(entries, lambda entry: F.substring_index(entry, " ", 3))
        repeated = let(windows, repeats)
        starts = F.transform(
            repeated, lambda entry: F.substring_index(entry, " ", -1).cast("int")
        )
        positions = F.flatten(
            F.transform(starts, lambda at: F.array(at, at + 1, at + 2))
        )
        return F.size(F.array_distinct(positions))

    entries = map_sliding_windows(
        words, 3, lambda window, at: F.concat_ws(" ", *window, at)
    )
    return let(F.sort_array(entries), covered)


@dataclass(frozen=True)
class RuleEstimate:
    """The ``seconds`` that a rule took on a sample, and the share of it that it ``rejects``."""

    name: str
    seconds: float
    rejects: float


def estimate_rules(
    sample: DataFrame, tests: Mapping[str, Column]
) -> list[RuleEstimate]:
    """Run each test alone on a stored sample. Its cost is the time beyond that of only reading."""

    def run(test: Column) -> tuple[float, float]:
        share = sample.agg(F.try_divide(F.count_if(test), F.count("*")))
        began = time.perf_counter()
        rejects = share.collect()[0][0] or 0.0
        return time.perf_counter() - began, rejects

    reading = min(run(F.isnull("text"))[0] for _ in range(2))
    timed = {name: run(test) for name, test in tests.items()}
    return [
        RuleEstimate(name, max(seconds - reading, _TIMER_RESOLUTION_SECONDS), rejects)
        for name, (seconds, rejects) in timed.items()
    ]


def order_rules_by_efficiency(estimates: Sequence[RuleEstimate]) -> list[str]:
    """Most rejections per second first; among equals, the cheapest."""
    ranked = sorted(
        estimates, key=lambda e: (-e.rejects / e.seconds, e.seconds, e.name)
    )
    return [estimate.name for estimate in ranked]


def apply_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = CORE_RULES | WEB_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 1_000,
) -> DataFrame:
    """Add ``kept``, the rule that a row was first ``rejected_by``, and measures to ``report``.

    Reported measures are computed once for every document, so the rules that read them turn out
    cheap. Any other is computed only for the documents that reach a rule which needs it. The sample
    sets the order alone: ``kept`` is the same in every order, while ``rejected_by`` may differ
    between runs for a document that breaks several rules.

    Every row is judged whole and by itself, repeated ones included. A null text counts as empty,
    and a rule that gives null does not reject. Other columns pass through, unless they bear a new
    name. An empty table gives an empty result.
    """
    measures = build_text_metrics(clean_text_column())
    reported = F.struct(*named({name: measures[name] for name in report}))

    def measured(df: DataFrame) -> DataFrame:
        return with_fields(df, reported) if report else df

    measures |= {name: F.col(name) for name in report}
    tests = {name: rule(measures) for name, rule in rules.items()}
    sample = bounded_sample(
        docs.select("doc_id", "text"), sample_rows, "doc_id", "text"
    )
    first_broken = F.when(F.lit(False), "")
    for name in order_rules_by_efficiency(
        estimate_rules(checkpoint_stage(measured(sample)), tests)
    ):
        first_broken = first_broken.when(tests[name], name)
    judged = with_fields(measured(docs), F.struct(first_broken.alias("rejected_by")))
    return judged.withColumn("kept", F.isnull("rejected_by"))
