"""Sort each document's shingles by ascending frequency and extract its prefix for prefix filtering.

Exploding to one row per shingle would produce several times more data than the corpus. Instead,
the corpus is hash-partitioned into segments. Each segment sends its distinct shingles,
pre-aggregated and packed into a few bytes, to the hash ranges that sum the counts, and receives one
byte per shingle in the same order.

No task receives data from more than ``fan_in`` senders. Above that limit, intermediate aggregators
(hubs) merge the partial counts of several senders and act as senders for the next level. This keeps
messages large at any corpus size, and sums a shingle found in every document by tree aggregation.
"""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrain.llm.frames import DOC_KEY_COLUMNS, document_key, clean_text_column
from citygrain.llm.words import (
    GOLDEN_RATIO,
    TokenizedTexts,
    iter_chunks,
    to_list_array,
    find_run_starts,
)

# Per-row overhead, excluding the text, used to size segments.
_ROW_BYTES = 200
_LEVELS_PER_DOUBLING = 6
_COUNTS_SCHEMA = "sender bigint, range bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = "sender bigint, range bigint, levels binary"


def rarest_prefixes(
    docs: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    segment_bytes: int,
    fan_in: int,
) -> DataFrame:
    """Return each row's document key, ``doc_id``, shingle set ``size`` and similarity join inputs.

    Two sets that meet ``threshold`` must share one of their ``size - ceil(threshold * size) + 1``
    rarest shingles. Shingles unique to one document cannot match, so ``prefix`` and ``shingles``
    exclude them. ``digest`` is a hash of ``size`` and ``shingles``. It is null if the remaining
    prefix is empty, in which case the document has no match.
    """
    texts = docs.select(*document_key(), "doc_id", clean_text_column().alias("text"))
    total_bytes = texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0]
    n_segments = max(math.ceil((total_bytes or 0) / segment_bytes), 1)
    segmented = texts.withColumn(
        "segment", F.pmod(F.xxhash64(*DOC_KEY_COLUMNS), n_segments)
    )
    id_columns = [*DOC_KEY_COLUMNS, "doc_id"]
    exchange = _CountExchange(n_segments, fan_in)

    def build_shingle_sets(segment: pa.Table) -> list[np.ndarray]:
        column = segment["text"].combine_chunks()
        tokenized = (
            TokenizedTexts(pc.ascii_lower(column[chunk]))
            for chunk in iter_chunks(column)
        )
        return [
            shingles
            for words in tokenized
            for shingles in words.shingle_sets(shingle_words)
        ]

    def count_shingles(segment: pa.Table) -> pa.Table:
        shingle_counts = np.unique(
            np.concatenate(build_shingle_sets(segment)), return_counts=True
        )
        return exchange.tally(segment["segment"][0].as_py(), 0, *shingle_counts)

    def build_prefixes(segment: pa.Table, responses: pa.Table) -> pa.Table:
        columns = _extract_prefixes(
            build_shingle_sets(segment), _unpack_levels(responses), threshold
        )
        return pa.table({name: segment[name] for name in id_columns} | columns)

    responses = exchange.answer(
        segmented.groupBy("segment").applyInArrow(count_shingles, _COUNTS_SCHEMA)
    )
    id_schema = texts.select(*id_columns).schema.toDDL()
    prefix_schema = (
        "size bigint, digest binary, prefix array<bigint>, shingles array<bigint>"
    )
    cogrouped = segmented.groupBy("segment").cogroup(responses.groupBy("sender"))
    return cogrouped.applyInArrow(
        build_prefixes, f"{id_schema.replace(' NOT NULL', '')}, {prefix_schema}"
    )


def _pack_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array, starting a new element at each index in ``starts``."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _unpack_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _unpack_levels(responses: pa.Table) -> np.ndarray:
    """Unpack the frequency levels returned to one sender, in the order of its shingles."""
    return _unpack_binary(responses.sort_by("range")["levels"], np.uint8)


@dataclass(frozen=True)
class _CountExchange:
    """One aggregation tree level, where ``senders`` exchange partial counts with hash subranges."""

    senders: int
    fan_in: int

    @property
    def is_last(self) -> bool:
        return self.senders <= self.fan_in

    def tally(
        self, sender: int, parent_range: int, shingles: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Range-partition a sender's sorted ``shingles`` by the upper 32 bits of their hashes.

        The final exchange sends only the lower 32 bits as the key. Collisions on both range and key
        are rare. They inflate both shingles' frequencies consistently across all documents, which
        may change the ordering but not the results.
        """
        n_ranges = np.uint64(min(self.senders, self.fan_in))
        shift = np.uint64(32)
        range_ids = ((shingles >> shift) * n_ranges >> shift).astype(np.int64)
        keys = shingles.astype(np.uint32) if self.is_last else shingles * GOLDEN_RATIO
        starts = find_run_starts(range_ids)
        return pa.table(
            {
                "sender": np.full(len(starts), sender),
                "range": parent_range * self.fan_in + range_ids[starts],
                "keys": _pack_binary(keys, starts),
                "counts": _pack_binary(
                    np.minimum(counts, 255).astype(np.uint8), starts
                ),
            }
        )

    def answer(self, partial_counts: DataFrame) -> DataFrame:
        """Return the log-scaled total count of each row's keys; level 0 means one document."""
        key_type = np.uint32 if self.is_last else np.uint64
        next_exchange = _CountExchange(
            math.ceil(self.senders / self.fan_in), self.fan_in
        )

        def sum_counts(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            keys, key_idx = np.unique(
                _unpack_binary(group["keys"], key_type), return_inverse=True
            )
            return (
                keys,
                np.bincount(key_idx, _unpack_binary(group["counts"], np.uint8)),
                key_idx,
            )

        def build_response(group: pa.Table, levels: np.ndarray) -> pa.Table:
            starts = np.cumsum([0, *pc.binary_length(group["counts"]).to_pylist()[:-1]])
            routing_keys = group.select(["sender", "range"])
            return routing_keys.append_column("levels", _pack_binary(levels, starts))

        def compute_levels(group: pa.Table) -> pa.Table:
            _, totals, key_idx = sum_counts(group)
            levels = np.minimum(_LEVELS_PER_DOUBLING * np.log2(totals), 255).astype(
                np.uint8
            )
            return build_response(group, levels[key_idx])

        def forward_counts(group: pa.Table) -> pa.Table:
            hub, parent_range = (group[name][0].as_py() for name in ("hub", "range"))
            return next_exchange.tally(hub, parent_range, *sum_counts(group)[:2])

        def propagate_levels(group: pa.Table, responses: pa.Table) -> pa.Table:
            return build_response(
                group, _unpack_levels(responses)[sum_counts(group)[2]]
            )

        if self.is_last:
            return partial_counts.groupBy("range").applyInArrow(
                compute_levels, _RESPONSE_SCHEMA
            )
        hub_groups = partial_counts.withColumn(
            "hub", F.col("sender") % next_exchange.senders
        ).groupBy("hub", "range")
        responses = next_exchange.answer(
            hub_groups.applyInArrow(forward_counts, _COUNTS_SCHEMA)
        )
        keyed_responses = responses.withColumn(
            "within", F.expr(f"range div {self.fan_in}")
        )
        return hub_groups.cogroup(
            keyed_responses.groupBy("sender", "within")
        ).applyInArrow(propagate_levels, _RESPONSE_SCHEMA)


def _extract_prefixes(
    shingle_sets: list[np.ndarray], levels: np.ndarray, threshold: Fraction
) -> dict[str, pa.Array]:
    """Build the prefix columns. ``levels`` has one entry per distinct shingle, sorted by hash."""
    sizes = [len(shingles) for shingles in shingle_sets]
    _, shingle_idx = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    digests, prefixes, shared_shingles = [], [], []
    for shingles, doc_levels in zip(
        shingle_sets, np.split(levels[shingle_idx], np.cumsum(sizes[:-1]))
    ):
        length = len(shingles) - math.ceil(threshold * len(shingles)) + 1
        n_unique = len(shingles) - np.count_nonzero(doc_levels)
        prefix_idx = (
            np.argsort(doc_levels, kind="stable")[n_unique:length]
            if n_unique < length
            else []
        )
        prefix = shingles[prefix_idx]
        prefixes.append(prefix)
        shared_shingles.append(shingles[doc_levels > 0] if len(prefix) else prefix)
        digest = hashlib.blake2b(
            shared_shingles[-1], digest_size=16, salt=len(shingles).to_bytes(8)
        )
        digests.append(digest.digest() if len(prefix) else None)
    return {
        "size": pa.array(sizes, pa.int64()),
        "digest": pa.array(digests, pa.binary()),
        "prefix": to_list_array(prefixes),
        "shingles": to_list_array(shared_shingles),
    }
