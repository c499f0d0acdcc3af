"""DataFrame utilities shared by the corpus operators."""

import hashlib
import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from citygrain.functions.text import quoted
from citygrain.operators.joins import HotKeys, Lookup, estimate_table_bytes
from citygrain.runtime import checkpoint_and_measure

WORD = r"[^\x20\x09-\x0D]+"
# Names of the columns returned by `document_key`.
DOC_KEY_COLUMNS = ["key_id", "key_text"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_ROWS_PER_TASK = 2_000
# Per session: the number of active shuffle cleanup contexts and the original config value.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = threading.Lock()


def clean_text_column(name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(name), F.lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if array lambdas reference it."""
    return F.transform(F.array(value), body)[0]


def map_sliding_windows(
    words: Column, width: int, func: Callable[[list[Column], Column], Column]
) -> Column:
    """Apply ``func(window, position)`` to every window of ``width`` consecutive words."""

    def map_windows(array: Column) -> Column:
        first_words = F.slice(
            array, 1, F.greatest(F.size(array) - (width - 1), F.lit(0))
        )
        return F.transform(
            first_words,
            lambda first, i: func([first, *(array[i + n] for n in range(1, width))], i),
        )

    return let(words, map_windows)


def uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a pseudo-random number in [0, 1) that is deterministic across retries."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(2**53)


def document_key() -> list[Column]:
    """Return a non-null composite document key that tolerates a null or duplicate ``doc_id``."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("key_id"),
        F.xxhash64(clean_text_column(), F.isnull("doc_id")).alias("key_text"),
    ]


def pack_rows_with_key(docs: DataFrame) -> DataFrame:
    """Select the document key and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*document_key(), F.struct("*").alias("row"))


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add an expensive struct's fields, evaluated once per row, replacing same-named columns."""
    fields = F.inline_outer(F.array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(quoted(name) for name in df.columns if name.lower() not in field_names),
        fields,
    )


def bounded_sample(df: DataFrame, limit: int, *key: Column | str) -> DataFrame:
    """Sample at most ``limit`` rows from the whole table by a hash of ``key``."""
    sample_score = uniform(*key)
    return (
        df.filter(sample_score < 2 * limit / max(df.count(), 1))
        .orderBy(sample_score)
        .limit(limit)
    )


def group_evenly(df: DataFrame, group_id_column: str) -> GroupedData:
    """Group by a zero-based ``int`` group id, assigning groups to partitions round-robin.

    Hash partitioning a few large groups would give some tasks three or four and others none.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(n_partitions, group_id_column).groupBy(group_id_column)


def checkpoint_with_metrics(
    df: DataFrame, rows_per_task: int = _MIN_ROWS_PER_TASK, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df``, collect its metrics, and clean up its upstream shuffle files.

    Spark would otherwise keep those files until its next garbage collection, so they would
    accumulate on executor disks across stages. Small results are coalesced into fewer partitions.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        checkpointed, metrics = checkpoint_and_measure(
            df, rows=F.count("*"), **metric_exprs
        )
    # Coalescing to one partition would force every downstream aggregation into a single task.
    n_partitions = max(2, math.ceil(metrics["rows"] / rows_per_task))
    return checkpointed.coalesce(min(n_partitions, 2**31 - 1)), metrics


def checkpoint_stage(df: DataFrame) -> DataFrame:
    """Call :func:`checkpoint_with_metrics` and return only the DataFrame."""
    return checkpoint_with_metrics(df)[0]


def checkpoint_no_broadcast(df: DataFrame) -> DataFrame:
    """Checkpoint a per-document table and hint a sort-merge join, as it must never be broadcast."""
    return checkpoint_stage(df).hint("merge")


def checkpoint_with_hot_keys(
    df: DataFrame, key: str, count_column: str
) -> tuple[DataFrame, HotKeys]:
    """Checkpoint ``df`` and find hot keys from the row counts per ``key`` in ``count_column``."""
    checkpointed, metrics = checkpoint_with_metrics(df, total=F.sum(count_column))
    return checkpointed, HotKeys(
        checkpointed, [key], count_column, metrics["total"] or 0
    )


def lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a lookup table and broadcast it if small, to avoid shuffling document text."""
    checkpointed, metrics = checkpoint_with_metrics(df, size=estimate_table_bytes(df))
    return Lookup(checkpointed, metrics["size"]).hinted


def digest_id_lists(df: DataFrame, key: str, id_column: str) -> DataFrame:
    """Compute the ``sha256`` of the sorted, comma-separated integer ids for each string ``key``.

    Hashing needs its input in order, so ids are sorted and concatenated in bounded ranges across
    the cluster, and the resulting chunks are streamed through the hash one at a time.
    """

    def hash_chunks(chunks: Iterator[tuple[str, str]]) -> str:
        hasher = hashlib.sha256(next(chunks)[1].encode())
        for _, chunk in chunks:
            hasher.update(f",{chunk}".encode())
        return hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        digests = (
            (group_key, hash_chunks(chunks))
            for group_key, chunks in groupby(rows, itemgetter(0))
        )
        for digest_batch in batched(digests, 10_000):
            yield pa.record_batch(list(zip(*digest_batch)), [key, "sha256"])

    joined_ids = F.array_join(
        F.sort_array(F.collect_list(id_column)).cast("array<string>"), ","
    )
    return (
        df.groupBy(key, F.shiftright(id_column, 14).alias("id_range"))
        .agg(joined_ids.alias("piece"))
        .repartition(key)
        .sortWithinPartitions(key, "id_range")
        .select(key, "piece")
        .mapInArrow(hash_partition, f"{key} string, sha256 string")
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup session-wide; the last concurrent caller restores the setting."""
    with _shuffle_cleanup_lock:
        ref_count, original = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        _shuffle_cleanup_state[spark] = ref_count + 1, original
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            ref_count, original = _shuffle_cleanup_state.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_state[spark] = ref_count - 1, original
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original)
