"""Find benchmark items inside documents by SimHash, with built-in expressions only.

1. Windows come in sizes that double, 1, 3, 7, 15 and 31 shingles. An item is covered with windows
   of the largest size that fits it and of the next smaller, and a text has a window of each of
   those sizes at every position.
2. Every window gets a 64-bit SimHash (Charikar, 2002), in which all its shingles vote.
3. Fingerprints within ``radius`` bits of each other differ by at most ``radius // 4`` bits in one
   of their four blocks. Items are indexed under all such blocks, so an equi-join finds every one
   of them (Norouzi, Punjani and Fleet, *Multi-Index Hashing*, 2012).
4. A hit says where in the text the whole item would lie. The exact Jaccard similarity of the two
   decides, with shingles weighted by their inverse frequency among the items.

The index is broadcast in parts of bounded size, so only hits ever leave the task that reads a text.
"""

import math
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygrain.llm.frames import (
    DOC_KEY_COLUMNS,
    document_key,
    pack_rows_with_key,
    lookup,
    checkpoint_stage,
    checkpoint_with_metrics,
    map_sliding_windows,
    clean_text_column,
)
from citygrain.operators.columns import union_all
from citygrain.operators.joins import Lookup

_BITS, _BLOCKS = 64, 4
_BLOCK_BITS = _BITS // _BLOCKS
# Odd, so that no vote ties, and such that the majority is the top bit of the count.
_WINDOW_SIZES = (1, 3, 7, 15, 31)
_ROW_BYTES = 64
# Weights are whole numbers, which add up to the same in any order.
_WEIGHT_UNIT = 16
# Scripts without spaces between words: Thai and Lao, Myanmar, Khmer, kana, and Chinese characters.
_UNSPACED_SCRIPTS = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\x{20000}-\x{3FFFF}"
_LETTER = r"\p{L}\p{M}\p{N}"
_WORD = rf"[a-z[{_LETTER}&&[^{_UNSPACED_SCRIPTS}]]]+|[{_LETTER}]"


@dataclass(frozen=True)
class ContaminationConfig:
    """A text leaks an item if a window is within ``radius`` bits and all reaches ``similarity``.

    A copy that differs only in case, spacing or punctuation is always found. With the defaults, so
    is one with a single changed word, if it still reaches the similarity: that takes an item of
    about 15 words. ``index_rows`` bounds the part of the index that one pass over the texts takes.
    """

    shingle_words: int = 2
    similarity: float = 0.75
    radius: int = 7
    index_rows: int = 2**20

    def shingles(self) -> Column:
        """The hashes of a text's shingles, in order."""
        return map_sliding_windows(
            _words(), self.shingle_words, lambda window, _: F.xxhash64(*window)
        )


def _words() -> Column:
    """Runs of letters and digits in lower case, or single characters of a script without spaces."""
    return F.regexp_extract_all(F.lower(clean_text_column()), F.lit(_WORD), 0)


def _with_fingerprints(rows: DataFrame, largest: int) -> DataFrame:
    """Add ``print_<size>``, the SimHash of the ``shingles`` from ``start``, up to a size.

    The votes for all 64 bits are counted at once, with one column per binary digit of the counts.
    Two equal windows and one more shingle add up to the next size through a chain of full adders.
    """
    steps: list[dict[str, str]] = []
    names = (f"digit_{number}" for number in count())

    def column(expression: str, step: int) -> tuple[str, int]:
        steps.extend({} for _ in range(len(steps), step + 1))
        steps[step][name := next(names)] = expression
        return name, step

    def votes(first: int, size: int) -> list[tuple[str, int]]:
        carry = column(f"coalesce(get(shingles, start + {first + size - 1}), 0L)", 0)
        digits, half = [], size // 2
        for pair in zip(votes(first, half), votes(first + half, half)) if half else ():
            (a, b, c), ready = zip(*pair, carry)
            digits.append(column(f"{a} ^ {b} ^ {c}", max(ready) + 1))
            carry = column(f"({a} & {b}) | ({c} & ({a} | {b}))", max(ready) + 1)
        if first == 0:
            prints.append(f"{carry[0]} AS print_{size}")
        return [*digits, carry]

    prints: list[str] = []
    votes(0, largest)
    printed = rows
    for step in steps:
        printed = printed.selectExpr(
            "*", *(f"{value} AS {name}" for name, value in step.items())
        )
    return printed.selectExpr(*rows.columns, *prints)


def _build_probes(windows: DataFrame, sizes: list[int]) -> DataFrame:
    """A row per ``size`` and block, whose ``probe`` packs those two and the block's bits."""
    prints = " ".join(f"WHEN {n} THEN print_{size}" for n, size in enumerate(sizes))
    bits = f"shiftrightunsigned(print, slot % {_BLOCKS} * {_BLOCK_BITS}) & {2**_BLOCK_BITS - 1}"
    return (
        _with_fingerprints(windows, sizes[-1])
        .withColumn("slot", F.explode(F.lit(list(range(len(sizes) * _BLOCKS)))))
        .withColumn("size", F.lit(sizes)[F.expr(f"int(slot DIV {_BLOCKS})")])
        .withColumn("print", F.expr(f"CASE slot DIV {_BLOCKS} {prints} ELSE 0L END"))
        .withColumn("probe", F.expr(f"shiftleft(bigint(slot), {_BLOCK_BITS}) | {bits}"))
    )


class _BenchmarkIndex:
    """The items that have shingles, their weighted vocabulary, and the windows that cover them."""

    def __init__(self, benchmark: DataFrame, search: ContaminationConfig):
        fitting = F.filter(
            F.lit(list(reversed(_WINDOW_SIZES))), lambda size: size <= F.col("length")
        )
        self._texts, measured = checkpoint_with_metrics(
            benchmark.select("item_id", search.shingles().alias("shingles"))
            .distinct()
            .withColumns(
                {"item": F.monotonically_increasing_id(), "length": F.size("shingles")}
            )
            .filter("length > 0")
            .withColumn("sizes", F.slice(fitting, 1, 2)),
            shingles=F.sum("length"),
            **{
                f"has_{size}": F.bool_or(F.array_contains("sizes", size))
                for size in _WINDOW_SIZES
            },
        )
        self.sizes = [size for size in _WINDOW_SIZES if measured[f"has_{size}"]] or [1]
        n_items = max(measured["rows"], 1)
        size = (measured["shingles"] or 0) * _ROW_BYTES

        def weight(items: Column) -> Column:
            return F.round(_WEIGHT_UNIT * (1 + F.log(n_items / items))).cast("bigint")

        counts = checkpoint_stage(
            self._texts.select(
                "item", "item_id", F.explode("shingles").alias("shingle")
            )
            .groupBy("item", "item_id", "shingle")
            .agg(F.count("*").alias("in_item"))
        )
        weights = checkpoint_stage(
            counts.groupBy("shingle").agg(weight(F.count("*")).alias("weight"))
        )
        self.counts = Lookup(counts.drop("item_id"), size)
        self.weights = Lookup(weights, size)
        # A shingle that no item has weighs as much as the rarest.
        self.foreign_weight = weight(F.lit(1))
        items = counts.join(self.weights.hinted, "shingle").groupBy("item", "item_id")
        totals = items.agg(F.expr("sum(weight * in_item) AS item_weight"))
        self.items = Lookup(totals, n_items * _ROW_BYTES)

    def index(self, search: ContaminationConfig) -> list[DataFrame]:
        """Each window's ``item_print`` under every ``probe`` that can find it, in bounded parts."""
        starts = "transform(sequence(0, length - 1, own_size), at -> least(at, length - own_size))"
        windows = self._texts.selectExpr("*", "explode(sizes) AS own_size")
        windows = windows.selectExpr("*", f"explode({starts}) AS start")
        blocks, measured = checkpoint_with_metrics(
            _build_probes(windows, self.sizes)
            .filter("size = own_size")
            .selectExpr(
                "probe", "print AS item_print", "item", "length", "start AS in_item"
            )
        )
        flips = [
            m
            for m in range(2**_BLOCK_BITS)
            if m.bit_count() <= search.radius // _BLOCKS
        ]
        n_parts = math.ceil(measured["rows"] * len(flips) / search.index_rows) or 1
        flipped = blocks.withColumn("flip", F.explode(F.lit(flips)))
        part = F.pmod(F.xxhash64("item", "in_item"), n_parts)
        return [
            flipped.filter(part == n).selectExpr(
                "* EXCEPT (probe, flip)", "probe ^ flip AS probe"
            )
            for n in range(n_parts)
        ]


def _find_candidates(
    docs: DataFrame, items: _BenchmarkIndex, search: ContaminationConfig
) -> DataFrame:
    """Where in which text an ``item`` of some ``length`` would ``start``, given a near window."""
    windows = docs.select(*document_key(), search.shingles().alias("shingles")).select(
        "*", F.posexplode_outer("shingles").alias("start", "first")
    )
    probes = _build_probes(
        windows.withColumn("start", F.zeroifnull("start")), items.sizes
    )
    near = f"bit_count(print ^ item_print) <= {search.radius}"
    hits = (
        probes.join(F.broadcast(part), "probe").filter(near)
        for part in items.index(search)
    )
    aligned = [
        *DOC_KEY_COLUMNS,
        "item",
        "length",
        "greatest(start - in_item, 0) AS start",
    ]
    return union_all(
        checkpoint_stage(found.selectExpr(*aligned).distinct()) for found in hits
    )


def _score_candidates(
    docs: DataFrame,
    candidates: DataFrame,
    items: _BenchmarkIndex,
    search: ContaminationConfig,
) -> DataFrame:
    """The weighted Jaccard ``similarity`` of each candidate and its item, as bags of shingles."""
    place = ["start", "length", "item"]
    suspects = lookup(
        candidates.groupBy(*DOC_KEY_COLUMNS).agg(
            F.collect_set(F.struct(*place)).alias("places")
        )
    )
    known = F.expr("sum(IF(weight IS NULL, 0, in_text))")
    foreign = (F.col("length") - known) * items.foreign_weight
    return (
        docs.select(*document_key(), "text")
        .join(suspects, DOC_KEY_COLUMNS)
        .select(*DOC_KEY_COLUMNS, "places", search.shingles().alias("shingles"))
        .select(*DOC_KEY_COLUMNS, "shingles", F.inline("places"))
        .selectExpr(
            *DOC_KEY_COLUMNS, *place, "slice(shingles, start + 1, length) AS passage"
        )
        .distinct()
        .select(*DOC_KEY_COLUMNS, *place, F.explode("passage").alias("shingle"))
        .groupBy(*DOC_KEY_COLUMNS, *place, "shingle")
        .agg(F.count("*").alias("in_text"))
        .join(items.weights.hinted, "shingle", "left")
        .join(items.counts.hinted, ["item", "shingle"], "left")
        .groupBy(*DOC_KEY_COLUMNS, *place)
        .agg(
            F.expr("sum(weight * least(in_text, coalesce(in_item, 0))) AS common"),
            (F.expr("sum(weight * in_text)") + foreign).alias("text_weight"),
        )
        .join(items.items.hinted, "item")
        .withColumn(
            "similarity", F.expr("common / (text_weight + item_weight - common)")
        )
    )


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, search: ContaminationConfig
) -> DataFrame:
    """One row per contaminated document, with its closest passage; ties go to the earliest."""
    # An item shorter than a shingle is one shingle of its own length, in a search of its own.
    width = F.least(F.size(_words()), F.lit(search.shingle_words))
    widths = {n for (n,) in benchmark.select(width).distinct().collect() if n}

    def verified(shingle_words: int) -> DataFrame:
        own = replace(search, shingle_words=shingle_words)
        items = _BenchmarkIndex(benchmark.filter(width == shingle_words), own)
        found = _score_candidates(docs, _find_candidates(docs, items, own), items, own)
        return found.withColumn("width", F.lit(shingle_words))

    closest = F.min(
        F.struct((-F.col("similarity")).alias("rank"), "start", "item_id", "similarity")
    )
    return (
        union_all(map(verified, widths or [search.shingle_words]))
        .filter(F.col("similarity") >= search.similarity)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.count_distinct("width", "item").alias("n_items"), closest.alias("closest")
        )
        .select(
            *DOC_KEY_COLUMNS,
            "n_items",
            "closest.item_id",
            "closest.similarity",
            "closest.start",
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, whether it is ``contaminated``, and by how many items.

    ``item_id``, ``similarity`` and ``first_word`` describe the closest passage, and are null for a
    clean document. A passage may run past the end of its text, where nothing matches.

    Texts and items of any length are searched whole. One that is null or has no word matches
    nothing, an empty benchmark leaves all documents clean, and no documents give no rows. Repeated
    items count once. Each row is judged by its own text, also if its id is null or repeats. Other
    columns are ignored.
    """
    rows = docs.select("doc_id", *document_key())
    return rows.join(
        lookup(_find_best_matches(docs, benchmark, search)), DOC_KEY_COLUMNS, "left"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "similarity",
        "start AS first_word",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """The rows that :func:`find_contamination` finds clean, with all their columns."""
    leaking = lookup(
        _find_best_matches(docs, benchmark, search).select(*DOC_KEY_COLUMNS)
    )
    return (
        pack_rows_with_key(docs)
        .join(leaking, DOC_KEY_COLUMNS, "left_anti")
        .select("row.*")
    )
