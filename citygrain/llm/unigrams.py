"""A unigram model with exact counts and add-one smoothing, used as a language model baseline."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citygrain.functions.text import quoted
from citygrain.llm.frames import checkpoint_with_metrics, clean_text_column
from citygrain.llm.words import (
    TokenizedTexts,
    iter_chunks,
    pack_runs,
    find_run_starts,
    hash_strings,
    unpack_runs,
)
from citygrain.runtime import checkpoint_and_measure

# Bytes of text per segment. Texts in a segment share one vocabulary.
_SEGMENT_BYTES = 8 * 2**20
_WORDS_PER_SHARD = 400_000
_OUTPUT_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")
# A row holds either one dictionary-encoded text or the vocabulary of a whole segment.
_ENCODED_DDL = "segment bigint, codes binary, words array<string>, own binary"


def score_unigrams(
    docs: DataFrame, is_training: Column, segment_bytes: int = _SEGMENT_BYTES
) -> DataFrame:
    """Fit on ``is_training`` rows and replace ``text`` with its log10 probability, ``base_score``.

    Tokens are a text's words, with A-Z lowercased, plus an end-of-text token. ``n_tokens`` counts
    them, ``n_known`` counts those seen in training, and ``train_tokens`` is the training total.

    The vocabulary is unbounded and never broadcast, and raw text is never shuffled. Each segment
    dictionary-encodes its words and sends its vocabulary and local counts to shards, which return
    the global counts. Even the most frequent word is therefore looked up only once per segment.

    A null text is treated as empty and has only the end-of-text token; long texts are not
    truncated. Rows where ``is_training`` is null are excluded from training. Duplicate rows are
    each counted and scored, and empty input returns no rows. Other columns pass through unless they
    collide with an output column.
    """
    passthrough_cols = [
        quoted(name)
        for name in docs.columns
        if name.lower() not in ("text", *_OUTPUT_COLUMNS)
    ]
    # Store the training flag as `text`, a name that cannot collide with a pass-through column.
    row = F.struct(*passthrough_cols, is_training.eqNullSafe(True).alias("text"))
    rows = docs.select(clean_text_column().alias("text"), row.alias("row"))
    schema = StructType(
        [rows.schema["row"], *StructType.fromDDL(_ENCODED_DDL)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunks(batch["text"], segment_bytes)
        )
        for segment_id, texts in enumerate(
            slices, TaskContext.get().partitionId() << 24
        ):
            yield from _encode_segment(segment_id, texts, arrow_schema)
            pa.default_memory_pool().release_unused()

    encoded, encode_metrics = checkpoint_and_measure(
        rows.mapInArrow(encode, schema),
        ends=F.count_if("row.text"),
        asked=F.sum(F.array_size("words")),
    )
    n_train_docs = encode_metrics["ends"]
    n_shards = (encode_metrics["asked"] or 0) // _WORDS_PER_SHARD + 2

    def shard_vocabularies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment_id, words, local_counts in zip(*batch.columns):
                yield _shard_vocabulary(
                    segment_id,
                    words.values,
                    _unpack_array(local_counts, np.int32),
                    n_shards,
                )

    global_counts, count_metrics = checkpoint_with_metrics(
        encoded.where("words IS NOT NULL")
        .select("segment", "words", "own")
        .mapInArrow(shard_vocabularies, f"shard bigint, {_ENCODED_DDL}")
        .groupBy("shard")
        .applyInArrow(
            _aggregate_shard_counts,
            "segment bigint, codes binary, counts binary, n bigint, v bigint",
        ),
        words=F.sum("n"),
        distinct=F.sum("v"),
    )
    n_tokens = (count_metrics["words"] or 0) + n_train_docs
    vocab_size = (count_metrics["distinct"] or 0) + (n_train_docs > 0)
    stats_schema = StructType.fromDDL(
        "n_words bigint, n_known bigint, log_counts double"
    )
    return (
        encoded.where("codes IS NOT NULL")
        .select("segment", "row", "codes")
        .groupBy("segment")
        .cogroup(global_counts.groupBy("segment"))
        .applyInArrow(_look_up_counts, StructType([schema["row"], *stats_schema]))
        .selectExpr(
            *(
                "row.*",
                "n_words + 1 AS n_tokens",
                f"n_known + {int(n_train_docs > 0)} AS n_known",
            ),
            f"{n_tokens}L AS train_tokens",
            f"""log_counts + log10({n_train_docs + 1}L)
                - (n_words + 1) * log10({n_tokens + vocab_size + 1}L) AS base_score""",
        )
        .drop("text")
    )


def _encode_segment(
    segment_id: int, texts: pa.RecordBatch, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    words = TokenizedTexts(pc.ascii_lower(texts["text"]))
    train_mask = np.repeat(
        texts["row"].field("text").to_numpy(zero_copy_only=False), words.counts
    )
    local_counts = np.bincount(
        words.codes[train_mask], minlength=len(words.vocabulary)
    ).astype(np.int32)
    vocab_bounds = np.array([0, len(local_counts)])
    vocabulary = pa.ListArray.from_arrays(vocab_bounds, words.vocabulary)
    for columns in (
        {"row": texts["row"], "codes": pack_runs(words.codes, words.bounds)},
        {"words": vocabulary, "own": pack_runs(local_counts, vocab_bounds)},
    ):
        n_rows = len(next(iter(columns.values())))
        columns["segment"] = pa.repeat(segment_id, n_rows)
        yield pa.record_batch(
            [columns.get(f.name, pa.nulls(n_rows, f.type)) for f in schema], schema
        )


def _shard_vocabulary(
    segment_id: pa.Scalar, words: pa.Array, local_counts: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Hash-partition a segment's words, with their codes and counts, into one row per shard."""
    shards = (hash_strings(words) % np.uint64(n_shards)).astype(np.int64)
    codes = np.argsort(shards).astype(np.int32)
    starts = find_run_starts(shards[codes])
    bounds = np.append(starts, len(codes))
    return pa.record_batch(
        {
            "shard": shards[codes[starts]],
            "segment": pa.repeat(segment_id, len(starts)),
            "codes": pack_runs(codes, bounds),
            "words": pa.ListArray.from_arrays(bounds, words.take(codes)),
            "own": pack_runs(local_counts[codes], bounds),
        }
    )


def _aggregate_shard_counts(packets: pa.Table) -> pa.Table:
    """Sum a shard's local word counts and return the global ``counts`` for each input row.

    Only the first row carries the shard's token count (``n``) and vocabulary size (``v``).
    """
    words = packets["words"].combine_chunks()
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    totals = np.bincount(word_ids, unpack_runs(packets["own"], np.int32)).astype(
        np.int64
    )
    is_first = np.arange(len(packets)) == 0
    return pa.table(
        {
            "segment": packets["segment"],
            "codes": packets["codes"],
            "counts": pack_runs(
                totals[word_ids], np.cumsum([0, *words.value_lengths().to_numpy()])
            ),
            "n": is_first * totals.sum(),
            "v": is_first * np.count_nonzero(totals),
        }
    )


def _look_up_counts(texts: pa.Table, answers: pa.Table) -> pa.Table:
    codes = unpack_runs(answers["codes"], np.int32)
    log_counts = np.zeros(len(codes))
    log_counts[codes] = np.log10(unpack_runs(answers["counts"], np.int64) + 1)
    log_counts_by_doc = (
        log_counts.take(_unpack_array(packed, np.int32)) for packed in texts["codes"]
    )
    stats = zip(
        *((len(arr), np.count_nonzero(arr), arr.sum()) for arr in log_counts_by_doc)
    )
    return pa.table([texts["row"], *stats], ["row", "n_words", "n_known", "log_counts"])


def _unpack_array(packed: pa.Scalar, dtype: type) -> np.ndarray:
    return np.frombuffer(packed.as_py(), dtype)
