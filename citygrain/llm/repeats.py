"""Find and remove every long passage that occurs more than once, using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) anchors each window of ``min_words`` at its
minimum-hash n-gram of ``seed_words``, so equal windows share an anchor. Documents are joined on
anchors that occur more than once, and each match is extended word by word in both directions.

Comparing all occurrences of a seed would be quadratic, so each is extended against one pivot. An
occurrence that diverges from the pivot may still match others that diverge in the same way: those
windows get a longer seed, which includes the mismatched word, and are compared in the next pass.
Hashes are only used to select seeds. Words are compared directly, so the result is exact. Hot
anchors and seeds are salted to spread the occurrences of a common passage across tasks.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citygrain.llm.frames import (
    DOC_KEY_COLUMNS,
    document_key,
    let,
    lookup,
    checkpoint_stage,
    checkpoint_with_hot_keys,
    checkpoint_no_broadcast,
    clean_text_column,
    with_fields,
    split_words,
)
from citygrain.llm.words import TokenizedTexts, iter_chunks, find_run_starts
from citygrain.operators.columns import compute_once

# One occurrence of a seed of `width` words at position `at`. `before` and `after` hold the context
# from the windows anchored there, nearest word first.
_OCCURRENCE_SCHEMA = pa.schema(
    {
        "key_id": pa.int64(),
        "key_text": pa.int64(),
        "at": pa.int32(),
        "width": pa.int32(),
        "seed": pa.string(),
        "before": pa.string(),
        "after": pa.string(),
    }
)
_OCCURRENCE_DDL = "key_id bigint, key_text bigint, at int, width int, seed string, before string, after string"
_BATCH_ROWS = 5_000
# Size at which the per-task cache for detecting duplicate occurrences is cleared.
_MAX_CACHED_OCCURRENCES = 50_000


class _Anchors:
    """Winnowed anchors for a batch of texts; text ``i`` has anchors ``bounds[i]:bounds[i + 1]``.

    Each anchor has an entry in ``hashes`` and three word offsets in ``places``: the start of the
    first window that selected it, its own position, and the end of the last such window.
    """

    def __init__(self, texts: pa.Array, min_words: int, seed_words: int):
        words = TokenizedTexts(texts)
        ngram_hashes = words.gram_hashes(seed_words)
        position_mask = np.uint64(0xFFFFFFFF)
        # Pack the position into the low bits so the minimum gives the argmin, leftmost on a tie.
        minima = ngram_hashes & ~position_mask | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        covered = 1
        ngrams_per_window = min_words - seed_words + 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        windows = np.flatnonzero(words.remaining() >= min_words)
        window_anchors = (minima[windows] & position_mask).astype(np.int64)
        run_starts = find_run_starts(window_anchors)
        run_ends = np.append(run_starts, len(window_anchors))[1:] - 1
        positions = window_anchors[run_starts]
        offsets = np.column_stack(
            [windows[run_starts], positions, windows[run_ends] + min_words]
        )
        self.places = offsets - words.bounds[words.owner[positions], None]
        self.hashes = ngram_hashes[positions].view(np.int64)
        self.bounds = np.searchsorted(positions, words.bounds).astype(np.int32)


def _find_seed_occurrences(
    texts: DataFrame, min_words: int, seed_words: int
) -> DataFrame:
    """Return all occurrences of repeated anchors, shuffling hashes rather than text to find them.

    Duplicate occurrences within a task are already full matches and need no extension, so they are
    emitted with a null ``seed`` and context. Only the first is also emitted with its words, to be
    matched against occurrences from other tasks.
    """

    @F.arrow_udf("array<bigint>")
    def compute_anchor_hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch):
                anchors = _Anchors(batch[chunk], min_words, seed_words)
                yield pa.ListArray.from_arrays(anchors.bounds, anchors.hashes)

    def iter_occurrences(docs: pa.RecordBatch) -> Iterator[tuple]:
        anchors = _Anchors(docs["text"], min_words, seed_words)
        for offset, doc in zip(anchors.bounds, docs.to_pylist()):
            key = (doc["key_id"], doc["key_text"])
            words = doc["text"].encode().split()
            for start, pos, end in anchors.places[
                offset + np.sort(doc["numbers"])
            ].tolist():
                seed = words[pos : pos + seed_words]
                after = words[pos + seed_words : end]
                content = tuple(map(b" ".join, (seed, words[start:pos][::-1], after)))
                yield (*key, pos, seed_words), content, (
                    *key,
                    start,
                    end - start,
                    None,
                    None,
                    None,
                )

    def deduplicate_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        first_spans, emitted = {}, set()
        for docs in (
            batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            if len(first_spans) > _MAX_CACHED_OCCURRENCES:
                first_spans, emitted = {}, set()
            for location, content, full_span in iter_occurrences(docs):
                if (
                    first_span := first_spans.setdefault(content, full_span)
                ) == full_span:
                    yield location + content
                else:
                    yield from (
                        (full_span,)
                        if first_span in emitted
                        else (full_span, first_span)
                    )
                    emitted.add(first_span)

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(deduplicate_occurrences(batches), _BATCH_ROWS):
            yield pa.record_batch(list(zip(*rows)), schema=_OCCURRENCE_SCHEMA)

    anchors = checkpoint_stage(
        texts.select(*DOC_KEY_COLUMNS, compute_anchor_hashes("text").alias("anchors"))
    )
    anchors = anchors.select(
        *DOC_KEY_COLUMNS, F.posexplode("anchors").alias("number", "anchor")
    )
    counts = anchors.groupBy("anchor").count()
    repeated, hot_keys = checkpoint_with_hot_keys(
        counts.filter("count > 1"), "anchor", "count"
    )
    repeated_by_doc = hot_keys.join(
        anchors, repeated.select("anchor"), by=[*DOC_KEY_COLUMNS, "number"]
    ).groupBy(*DOC_KEY_COLUMNS)
    anchor_indices = checkpoint_no_broadcast(
        repeated_by_doc.agg(F.collect_set("number").alias("numbers"))
    )
    return checkpoint_stage(
        texts.join(anchor_indices, DOC_KEY_COLUMNS).mapInArrow(
            extract_occurrences, _OCCURRENCE_DDL
        )
    )


def _split_words(words: Column | str) -> Column:
    return F.array_remove(F.split(words, " "), "")


def _word_count(words: Column) -> Column:
    spaces = F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" ")))
    return spaces + (words != "").cast("int")


def _is_word_prefix(prefix: Column, words: Column) -> Column:
    return (
        (prefix == "")
        | (words == prefix)
        | words.startswith(F.concat(prefix, F.lit(" ")))
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length, in words, of the longest common prefix of two strings.

    Usually one is a prefix of the other, which can be checked without splitting either.
    """
    equal = F.zip_with(F.split(left, " "), F.split(right, " "), lambda a, b: a == b)
    return (
        F.when(_is_word_prefix(left, right), _word_count(left))
        .when(_is_word_prefix(right, left), _word_count(right))
        .otherwise((F.array_position(equal, False) - 1).cast("int"))
    )


def _extend_matches(occurrences: DataFrame) -> DataFrame:
    """Extend each occurrence ``left`` and ``right`` against its seed's pivot (longest occurrence).

    ``parted`` holds the seed and context of an occurrence that the pivot does not fully cover.
    """
    context_bytes = F.octet_length("before") + F.octet_length("after")
    longest = F.max(F.struct(context_bytes, *DOC_KEY_COLUMNS, "at", "before", "after"))
    seeds = occurrences.groupBy("seed").agg(
        longest.alias("pivot"), F.count("*").alias("count")
    )
    pivots, hot_keys = checkpoint_with_hot_keys(
        seeds.filter("count > 1"), "seed", "count"
    )
    before = F.col("before")
    after = F.col("after")
    pivot = F.col("pivot")
    non_pivots = hot_keys.join(
        occurrences, pivots.drop("count"), by=[*DOC_KEY_COLUMNS, "at"]
    ).filter("(key_id, key_text, at) != (pivot.key_id, pivot.key_text, pivot.at)")
    extended = compute_once(
        non_pivots,
        left=_common_prefix_length(before, pivot.before),
        right=_common_prefix_length(after, pivot.after),
    )
    differs = (before != pivot.before) | (after != pivot.after)
    is_partial_match = F.col("left") + F.col("right") < _word_count(
        before
    ) + _word_count(after)
    return checkpoint_stage(
        extended.select(
            *DOC_KEY_COLUMNS,
            *("at", "width", "left", "right"),
            F.struct(
                *(pivot[name].alias(name) for name in [*DOC_KEY_COLUMNS, "at"])
            ).alias("pivot"),
            F.when(
                differs & is_partial_match, F.struct("before", "seed", "after")
            ).alias("parted"),
        )
    )


def _reseed(matches: DataFrame, min_words: int, use_full_windows: bool) -> DataFrame:
    """Build longer seeds for windows that extend beyond their match with the pivot.

    If a window extends past the match on the left, its seed grows to the first mismatched word on
    that side; otherwise it grows to the first mismatch on the right. With ``use_full_windows``,
    each window is its own seed, so no partial matches remain in the next pass.
    """
    before = F.reverse(_split_words("parted.before"))
    partial_matches = compute_once(
        matches.filter("parted IS NOT NULL"),
        words=F.concat(
            before, _split_words("parted.seed"), _split_words("parted.after")
        ),
        offset=F.size(before),
    ).selectExpr(
        *("*", "size(words) AS total", "offset + width AS seed_end"),
        *("offset - left AS match_start", "offset + width + right AS match_end"),
    )
    # Each entry is [first window start, seed start, seed end, last window end].
    if use_full_windows:
        entries_sql = f"""transform(
            filter(sequence(0, total - {min_words}),
                   s -> s < match_start OR s + {min_words} > match_end),
            s -> array(s, s, s + {min_words}, s + {min_words}))"""
    else:
        entries_sql = f"""filter(
            array(array(0, match_start - 1, seed_end, least(total, match_start - 1 + {min_words})),
                  array(greatest(match_start, match_end + 1 - {min_words}),
                        offset, match_end + 1, total)),
            e -> e[0] <= e[1] AND e[2] <= e[3] AND e[3] - e[0] >= {min_words})"""
    entry = F.col("entry")
    before, seed, after = (
        F.slice("words", entry[n] + 1, entry[n + 1] - entry[n]) for n in range(3)
    )
    return checkpoint_stage(
        partial_matches.withColumn("entry", F.explode(F.expr(entries_sql))).select(
            *DOC_KEY_COLUMNS,
            (F.col("at") - F.col("offset") + entry[1]).alias("at"),
            (entry[2] - entry[1]).alias("width"),
            F.array_join(seed, " ").alias("seed"),
            F.array_join(F.reverse(before), " ").alias("before"),
            F.array_join(after, " ").alias("after"),
        )
    )


def _find_maximal_repeats(
    texts: DataFrame, min_words: int, seed_words: int
) -> DataFrame:
    """Return sorted ``repeats`` per affected document, merging adjacent or overlapping spans."""
    occurrences = _find_seed_occurrences(texts, min_words, seed_words)
    matches = latest_matches = _extend_matches(occurrences.filter("seed IS NOT NULL"))
    for use_full_windows in (False, True):
        latest_matches = _extend_matches(
            _reseed(latest_matches, min_words, use_full_windows)
        )
        matches = matches.union(latest_matches)
    spans = (
        matches.filter(f"left + width + right >= {min_words}")
        .select(
            "left",
            "width",
            "right",
            F.inline(F.array(F.struct(*DOC_KEY_COLUMNS, "at"), "pivot")),
        )
        .selectExpr(*DOC_KEY_COLUMNS, "at - left AS start", "at + width + right AS end")
        .union(
            occurrences.filter("seed IS NULL").selectExpr(
                *DOC_KEY_COLUMNS, "at", "at + width"
            )
        )
        .groupBy(*DOC_KEY_COLUMNS, "start")
        .agg(F.max("end").alias("end"))
    )
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("repeat", F.count_if("opens").over(doc_window))
        .groupBy(*DOC_KEY_COLUMNS, "repeat")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("repeats"))
    )


def remove_repeats(
    docs: DataFrame, min_words: int = 50, seed_words: int = 12
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs more than once in the corpus.

    Each output row has ``doc_id``, ``n_words``, ``repeats`` (end-exclusive word offsets),
    ``n_removed`` and ``text`` (the remaining words joined by single spaces). Words are split on
    ASCII whitespace. Repeats are detected on the input, and every occurrence is removed, including
    the first. ``seed_words`` trades off anchor count against spurious seed matches, and never
    changes the result.

    A null or empty text has no words. Duplicate rows are one document and do not match each other,
    whereas different texts with the same id, or a null id, are different documents. Long texts are
    not truncated. Other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError(
            "A seed needs at least one word, and no more than the shortest repeat"
        )
    texts = docs.select(*document_key(), "doc_id", clean_text_column().alias("text"))
    repeats_by_doc = lookup(
        _find_maximal_repeats(texts.drop("doc_id"), min_words, seed_words)
    )
    repeats = F.coalesce("repeats", F.array())

    def build_result(words: Column) -> Column:
        starts = F.array_prepend(repeats["end"], 0)
        ends = F.array_append(repeats["start"], F.size(words))
        gaps = F.zip_with(
            starts, ends, lambda a, b: F.when(a < b, F.sequence(a, b - 1))
        )
        remaining_words = F.transform(
            F.flatten(F.array_compact(gaps)), lambda pos: words[pos]
        )
        n_removed = F.aggregate(
            repeats, F.lit(0), lambda acc, span: acc + span.end - span.start
        )
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            repeats.alias("repeats"),
            n_removed.cast("bigint").alias("n_removed"),
            F.array_join(
                F.when(F.size(repeats) == 0, words).otherwise(remaining_words), " "
            ).alias("text"),
        )

    annotated = texts.join(repeats_by_doc, DOC_KEY_COLUMNS, "left").drop(
        *DOC_KEY_COLUMNS
    )
    return with_fields(annotated, let(split_words(F.col("text")), build_result))
