"""Vectorised tokenization and hashing of texts within a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

# Bytes of text per chunk. Working memory is a small multiple of this, or of the longest text.
_CHUNK_BYTES = 2**20
# Odd 64-bit multipliers: the golden ratio and the two SplitMix64 finaliser constants.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def iter_chunks(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Split an array of texts into consecutive slices of about ``chunk_bytes`` bytes."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    return (slice(*pair) for pair in pairwise([0, *split_points.tolist(), len(texts)]))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def to_list_array(hash_arrays: list[np.ndarray]) -> pa.Array:
    """Convert arrays of 64-bit hashes to a single ``array<bigint>`` column."""
    offsets = np.cumsum([0, *map(len, hash_arrays)], dtype=np.int32)
    values = np.concatenate([np.empty(0, np.uint64), *hash_arrays])
    return pa.ListArray.from_arrays(offsets, values.view(np.int64))


class TokenizedTexts:
    """A batch of non-null texts as a flat, dictionary-encoded array of words.

    Texts are split on ASCII whitespace. Text ``i`` spans positions ``bounds[i]:bounds[i + 1]``.
    The word at position ``p`` is ``vocabulary[codes[p]]`` and belongs to text ``owner[p]``.
    """

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        self.bounds = np.concatenate([[0], np.cumsum(self.counts, dtype=np.int64)])
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each position to the end of its text, inclusive."""
        return self.bounds[1:][self.owner] - np.arange(len(self.codes))

    def word_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        return hash_strings(self.vocabulary)

    def gram_hashes(self, n: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram at each position, truncated at the end of its text."""
        hashes = np.concatenate(
            [self.word_hashes()[self.codes], np.zeros(n, np.uint64)]
        )
        remaining = self.remaining()
        ngrams = np.zeros(len(self.codes), np.uint64)
        for i in range(n):
            ngrams *= GOLDEN_RATIO
            np.add(ngrams, hashes[i : i + len(ngrams)], out=ngrams, where=remaining > i)
        for multiplier in _HASH_MULTIPLIERS:
            ngrams ^= ngrams >> np.uint64(31)
            ngrams *= multiplier
        return ngrams

    def shingle_sets(self, n: int) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes (one if it has under ``n`` words)."""
        ngrams = self.gram_hashes(n)
        return [
            distinct(ngrams[start : min(end, max(end - n, start) + 1)])
            for start, end in pairwise(self.bounds.tolist())
        ]


def pack_runs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each run of numbers into a binary value to avoid per-element overhead in Spark."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_runs(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack all runs in a binary column into one flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
