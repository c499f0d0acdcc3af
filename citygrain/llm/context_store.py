"""Distributed table of next-byte counts per context, which scales with the corpus.

An *n-gram* is encoded as a 64-bit integer: a 56-bit context hash followed by the next byte. Once
sorted, n-grams that share a context and the leading bits of that byte are contiguous, so the counts
for either value of any bit are differences of a single prefix sum.

The table is sharded by hash range and is never broadcast or collected. Each segment of texts looks
up only its distinct n-grams, so even the most frequent one is requested once per segment.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrain.llm.frames import checkpoint_with_metrics
from citygrain.llm.words import GOLDEN_RATIO, pack_runs, find_run_starts, unpack_runs

# Quantisation step for log-odds, which are stored as int8.
ODDS_UNIT = 1 / 12
COUNTS_SCHEMA = "shard bigint, grams binary, counts binary"
LOOKUP_SCHEMA = "shard bigint, grams binary, segment int"

_PRIOR_COUNT = 0.3
_MERGE_THRESHOLD = 2**19


def log_odds(count: np.ndarray, complement_count: np.ndarray) -> np.ndarray:
    """Return smoothed log-odds in units of :data:`ODDS_UNIT`, or 0 where both counts are zero."""
    units = (
        np.log((count + _PRIOR_COUNT) / (complement_count + _PRIOR_COUNT)) / ODDS_UNIT
    )
    return np.rint(units).clip(-127, 127).astype(np.int8)


class NgramCounter:
    """Aggregates n-gram counts within a task, using memory proportional to the distinct n-grams."""

    def __init__(self) -> None:
        self._parts = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
        self.size = 0

    def count(self, ngrams: np.ndarray) -> None:
        """Count every occurrence in ``ngrams``, sorting the array in place."""
        ngrams.sort()
        starts = find_run_starts(ngrams)
        self.add(ngrams[starts], np.diff(starts, append=len(ngrams)))

    def add(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        self._parts.append((ngrams, counts))
        self.size += len(ngrams)
        if self.size > 1.5 * len(self._parts[0][0]) + _MERGE_THRESHOLD:
            self.totals()

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge the partial counts and return the sorted distinct n-grams with their totals."""
        if self.size > len(self._parts[0][0]):
            ngrams, counts = map(np.concatenate, zip(*self._parts))
            self._parts.clear()
            order = np.argsort(ngrams, kind="stable")
            ngrams = ngrams[order]
            starts = find_run_starts(ngrams)
            self._parts.append((ngrams[starts], np.add.reduceat(counts[order], starts)))
            self.size = len(starts)
        return self._parts[0]

    def packets(self, n_shards: int) -> pa.RecordBatch:
        """Serialise the totals as :data:`COUNTS_SCHEMA` rows, one per non-empty shard."""
        ngrams, counts = self.totals()
        shard_ids = (
            (ngrams >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
        ).view(np.int64)
        offsets = np.append(find_run_starts(shard_ids), len(ngrams))
        columns = (
            shard_ids[offsets[:-1]],
            pack_runs(ngrams, offsets),
            pack_runs(counts, offsets),
        )
        return pa.record_batch(list(columns), ["shard", "grams", "counts"])


class Shard:
    """An in-memory shard of sorted n-grams and the prefix sums of their counts."""

    def __init__(self, ngrams: Iterable[int] = (), counts: Iterable[int] = ()):
        self._grams = np.asarray(ngrams, np.uint64)
        self._running = np.append(0, np.cumsum(counts, dtype=np.int64))

    def odds(self, ngrams: np.ndarray) -> np.ndarray:
        """Return eight packed log-odds per n-gram: one per bit of its byte, given earlier bits."""
        odds = np.empty((len(ngrams), 8), np.int8)
        low = self._running[np.searchsorted(self._grams, ngrams & ~np.uint64(255))]
        high = self._running[
            np.searchsorted(self._grams, ngrams | np.uint64(255), "right")
        ]
        for bit_index, shift in enumerate(np.arange(8, dtype=np.uint64)[::-1]):
            prefix = ngrams >> shift
            middle = self._running[
                np.searchsorted(self._grams, (prefix | np.uint64(1)) << shift)
            ]
            is_one = (prefix & np.uint64(1)).astype(bool)
            total = high - low
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
            odds[:, bit_index] = log_odds(high - low, total - (high - low))
        return odds.view(np.uint64).ravel()


class OddsLookup:
    """A hash table for vectorised lookups of the log-odds of a segment's distinct n-grams.

    Each slot holds one n-gram. Collisions go to a smaller overflow table.
    """

    def __init__(self, ngrams: np.ndarray, odds: np.ndarray, depth: int = 1):
        bits = (len(ngrams) + len(ngrams) // 4 + 1).bit_length()
        self._factor = np.uint64(pow(int(GOLDEN_RATIO), depth, 2**64))
        self._shift = np.uint64(64 - bits)
        self._table, slots = np.zeros((2**bits, 2), np.uint64), self._slots(ngrams)
        self._table[slots, 0] = ngrams
        inserted = self._table[slots, 0] == ngrams
        self._table[slots[inserted], 1] = odds[inserted]
        self._rest = (
            None
            if inserted.all()
            else OddsLookup(ngrams[~inserted], odds[~inserted], depth + 1)
        )

    def odds(self, ngrams: np.ndarray) -> np.ndarray:
        entries = self._table.take(self._slots(ngrams), axis=0, mode="clip")
        odds = entries[:, 1].copy()
        misses = np.flatnonzero(entries[:, 0] != ngrams)
        if len(misses):
            if self._rest is None:
                raise ValueError(
                    "The rows changed between two reads; checkpoint them first"
                )
            odds[misses] = self._rest.odds(ngrams.take(misses))
        return odds

    def _slots(self, ngrams: np.ndarray) -> np.ndarray:
        slots = ngrams * self._factor
        slots >>= self._shift
        return slots.view(np.int64)


@dataclass(frozen=True)
class ContextStore:
    """A checkpointed :data:`COUNTS_SCHEMA` table of ``n_grams`` n-grams, with one row per shard."""

    shards: DataFrame
    n_shards: int
    n_grams: int

    @classmethod
    def gather(cls, partial_counts: DataFrame, n_shards: int) -> "ContextStore":
        """Build the store by merging every task's :meth:`NgramCounter.packets` output."""

        def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counter = NgramCounter()
            for batch in batches:
                counter.add(*unpack_ngram_counts(batch))
            yield counter.packets(n_shards)

        shards, metrics = checkpoint_with_metrics(
            partial_counts.groupBy("shard").applyInArrow(merge_counts, COUNTS_SCHEMA),
            rows_per_task=1,
            size=F.sum(F.octet_length("grams")),
        )
        return cls(shards, n_shards, (metrics["size"] or 0) // 8)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return ``segment``, ``grams`` and their :meth:`Shard.odds` per :data:`LOOKUP_SCHEMA` row.

        Each shard's counts sort before its lookup requests, so any number of requests can be
        streamed without buffering.
        """

        def look_up_odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard_id, shard = None, Shard()
            for batch in batches:
                shard_ids = batch["shard"].to_numpy()
                for start, end in pairwise([*find_run_starts(shard_ids), len(batch)]):
                    rows = batch[start:end]
                    if shard_ids[start] != shard_id:
                        shard_id, shard = shard_ids[start], Shard()
                    if rows["counts"][0].is_valid:
                        shard = Shard(*unpack_ngram_counts(rows[:1]))
                        rows = rows[1:]
                    odds = shard.odds(unpack_runs(rows["grams"], np.uint64))
                    offsets = (
                        np.cumsum([0, *pc.binary_length(rows["grams"]).to_numpy()]) // 8
                    )
                    request_batch = rows.select(["segment", "grams"])
                    yield request_batch.append_column("odds", pack_runs(odds, offsets))

        return (
            self.shards.unionByName(requests, allowMissingColumns=True)
            .repartition(self.n_shards, "shard")
            .sortWithinPartitions("shard", F.asc_nulls_first("segment"))
            .mapInArrow(look_up_odds, "segment int, grams binary, odds binary")
        )


def unpack_ngram_counts(
    rows: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack :data:`COUNTS_SCHEMA` rows into flat arrays of n-grams and counts."""
    return unpack_runs(rows["grams"], np.uint64), unpack_runs(rows["counts"], np.int64)
