"""Score texts by their code length in bits under a context-mixing compression model.

The model follows Mahoney, *Adaptive weighing of context models for lossless data compression*
(2005). Each bit of a text is predicted in three steps:

1. Each predictor looks up its hashed context (the last few bytes or the current word prefix) and
   returns the log-odds of that bit in that context in the training corpus.
2. A logistic mixer combines the predictions. A gate selects its weights by nibble and by position
   within the word.
3. An adaptive probability map (APM), piecewise linear in the log-odds, refines the result.

Counts can be summed in any order, so Spark aggregates them over the whole corpus. Contexts of one
or two bytes have low cardinality and fit in small tables. Longer contexts are unbounded in number
and are kept, without pruning, in a :mod:`context store <citygrain.llm.context_store>`.

The mixer and APM learn online: they are reset for each text and take a gradient step after every
few scored bytes. A score is therefore a true probability, independent of the other texts being
scored.

Throughout, log-odds are signed towards the observed bit, so the target is always 1.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citygrain.llm.context_store import (
    COUNTS_SCHEMA,
    ODDS_UNIT,
    LOOKUP_SCHEMA,
    OddsLookup,
    ContextStore,
    NgramCounter,
    log_odds,
)
from citygrain.llm.frames import group_evenly, checkpoint_stage, clean_text_column
from citygrain.llm.words import GOLDEN_RATIO, find_run_starts, unpack_runs

# Terminator appended to every text; this byte never occurs in valid UTF-8.
_END_OF_TEXT = b"\xff"
_HISTORY_BYTES = 8
# Longer texts are split into independently scored chunks to bound task memory.
_CHUNK_BYTES = 2**19
# Bytes whose cell indices are computed at once, sized to keep the arrays in the CPU cache.
_TILE_BYTES = 2**13
# Each context maps to a bucket with one cell per value of the next nibble.
_BUCKET_SIZE = 16
_CELLS_PER_SHARD = 2**18
# Bytes of text per batched store lookup, and bytes of training text per store shard.
_SEGMENT_BYTES = 24 * 2**20
_SHARD_BYTES = 8 * 2**20
_NGRAMS_PER_COUNTER = 2**21
# Minimum byte offset within a word for each gate.
_GATE_STARTS = (0, 1, 3, 6)
_N_GATES = len(_GATE_STARTS)
_LANES_PER_BATCH = 48
# The APM's knots are at plus and minus this log-odds value.
_KNOT_SPACING = 2.0


@dataclass(frozen=True)
class Predictor:
    """Predicts from the last ``order`` bytes, using counts from the context store.

    If ``bits`` is set, it uses a broadcast table of ``2 ** bits`` hashed contexts instead, which
    suits the lowest orders. ``within_word`` truncates a stored context at the start of the word.
    """

    order: int
    weight: float
    bits: int | None = None
    within_word: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.order < _HISTORY_BYTES + self.is_stored:
            raise ValueError("A context has up to 8 bytes, or 7 in a table")
        if not self.is_stored and (self.within_word or not 8 <= self.bits <= 20):
            raise ValueError(
                "A table has 8 to 20 hash bits, and contexts of one length"
            )

    @property
    def is_stored(self) -> bool:
        return self.bits is None

    def grams(self, text: "_Joined") -> np.ndarray:
        """Pack each byte and its context hash, salted per predictor, into an n-gram key."""
        length = (
            np.minimum(text.in_word, self.order)
            if self.within_word
            else np.uint8(self.order)
        )
        ngrams = text.history >> (64 - 8 * length)
        ngrams ^= np.uint64(
            (2 * self.order + self.within_word + 1) * int(GOLDEN_RATIO) % 2**64
        )
        ngrams *= GOLDEN_RATIO
        ngrams.view(np.uint8)[::8] = text.values
        # Fill the padding between chunks with a valid n-gram so that every key can be looked up.
        ngrams[text.gaps] = ngrams[0]
        return ngrams

    def cells(self, byte_batch: "_Bytes") -> tuple[np.ndarray, np.ndarray]:
        """Return the table cell indices for the high and low nibble of each byte."""
        context = byte_batch.history >> np.uint64(64 - 8 * self.order)
        context += np.uint64(1)
        high_cells = self._bucket(context)
        low_cells = self._second_halves.take(byte_batch.values, mode="clip")
        low_cells ^= high_cells
        high_cells |= byte_batch.first_halves
        return high_cells, low_cells

    @cached_property
    def _second_halves(self) -> np.ndarray:
        """Map each byte value to its low nibble's cell in a bucket hashed from its high nibble."""
        high_nibbles, low_nibbles = np.divmod(np.arange(256), _BUCKET_SIZE)
        return (
            self._bucket((high_nibbles + 1).astype(np.uint64) * GOLDEN_RATIO)
            | low_nibbles
        )

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        """Hash each key to the index of its bucket's first cell. Modifies ``keys`` in place."""
        keys *= GOLDEN_RATIO
        keys >>= np.uint64(64 - self.bits)
        keys <<= np.uint64(4)
        return keys.view(np.int64)


@dataclass(frozen=True)
class ContextMixing:
    """Model settings: predictors, their initial weights, and the mixer and APM learning rates.

    Each gate takes a gradient step every ``step_bytes`` bytes. ``fold_case`` lowercases ASCII.
    """

    predictors: tuple[Predictor, ...] = (
        Predictor(order=1, weight=0.0, bits=16),
        Predictor(order=2, weight=0.15, bits=17),
        Predictor(order=4, weight=0.45),
        Predictor(order=8, weight=0.5, within_word=True),
    )
    step_bytes: int = 64
    mixer_rate: float = 0.001
    map_rate: float = 0.0002
    fold_case: bool = True

    @property
    def tabled(self) -> list[Predictor]:
        return [p for p in self.predictors if not p.is_stored]

    @property
    def stored(self) -> list[Predictor]:
        return [p for p in self.predictors if p.is_stored]


@dataclass(frozen=True)
class Model:
    """A trained model: a ``store`` of long contexts and ``odds`` tables for short ones.

    Each table holds the log-odds of a 1 bit at each bucket's 15 nodes. Only the tables are kept on
    the driver: 16 bytes per bucket, or 3 MiB with the default predictors.
    """

    settings: ContextMixing
    odds: tuple[np.ndarray, ...]
    store: ContextStore


def train(
    docs: DataFrame,
    settings: ContextMixing = ContextMixing(),
    shard_bytes: int = _SHARD_BYTES,
) -> Model:
    """Train a model by counting every byte of the ``text`` column in each of its contexts.

    Tasks pre-aggregate their counts before the shuffle, so no context becomes a hot key. Null text
    is treated as empty, long texts are not truncated, and duplicate rows are all counted. Empty
    input produces a uniform model that costs eight bits per byte.
    """
    texts = docs.select(clean_text_column().alias("text"))
    n_shards = _n_parts(docs, shard_bytes)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = NgramCounter()
        for ngrams in (
            ngrams for batch in batches for ngrams in _grams(batch[0], settings)
        ):
            counter.count(ngrams)
            if counter.size > _NGRAMS_PER_COUNTER:
                yield counter.packets(n_shards)
                counter = NgramCounter()
        if counter.size:
            yield counter.packets(n_shards)

    store = ContextStore.gather(texts.mapInArrow(count_ngrams, COUNTS_SCHEMA), n_shards)
    return Model(settings, _train_tables(texts, settings), store)


def score_texts(
    docs: DataFrame, model: Model, segment_bytes: int = _SEGMENT_BYTES
) -> DataFrame:
    """Score each ``text``, adding ``bits``, ``bits_per_byte`` and ``score`` (log10 probability).

    The end-of-text marker is also predicted and counts as one byte. Texts from the training set
    get inflated probabilities, because their own bytes are included in the counts.

    Rows are hash-partitioned into segments on all columns, so duplicate texts with different ids
    are spread across segments. Each segment looks up its distinct contexts in the store and is then
    cogrouped with the results.

    Each row is scored independently and without truncation, so identical texts get the same score.
    Null text is treated as empty, malformed bytes become replacement characters, and empty input
    gives an empty result. Other columns pass through, unless named like one of the three outputs.
    """
    broadcast_odds = docs.sparkSession.sparkContext.broadcast(model.odds)
    settings = model.settings
    n_shards = model.store.n_shards

    def build_requests(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counter = NgramCounter()
        for ngrams in (
            ngrams for batch in batches for ngrams in _grams(_texts(batch), settings)
        ):
            counter.count(ngrams)
        if counter.size:
            requests = counter.packets(n_shards).drop_columns("counts")
            yield requests.append_column("segment", pa.repeat(key[0], len(requests)))

    def score_segment(rows: pa.Table, results: pa.Table) -> pa.Table:
        lookup = OddsLookup(
            *(unpack_runs(results[name], np.uint64) for name in ("grams", "odds"))
        )
        tables = list(map(_path_odds, broadcast_odds.value))
        nats = np.zeros(len(rows))
        for row_indices, chunks in _iter_chunk_batches(_texts(rows), settings):
            np.add.at(
                nats, row_indices, _code_lengths(chunks, tables, lookup.odds, settings)
            )
        pa.default_memory_pool().release_unused()
        return pa.table({"row": rows["row"], "bits": nats / math.log(2)})

    df = docs.drop("bits", "bits_per_byte", "score").withColumn(
        "text", F.make_valid_utf8("text")
    )
    rows = df.select(F.struct("*").alias("row"))
    segment = F.pmod(
        F.xxhash64(F.col("row").cast("string")), F.lit(_n_parts(docs, segment_bytes))
    )
    segments = group_evenly(rows.withColumn("segment", segment.cast("int")), "segment")
    results = model.store.answer(segments.applyInArrow(build_requests, LOOKUP_SCHEMA))
    bits = F.col("bits")
    n_bytes = F.octet_length(clean_text_column()) + 1
    return (
        segments.cogroup(group_evenly(results, "segment"))
        .applyInArrow(
            score_segment, StructType([rows.schema["row"]]).add("bits", "double")
        )
        .select("row.*", "bits")
        .withColumns({"bits_per_byte": bits / n_bytes, "score": bits * -math.log10(2)})
    )


def _train_tables(texts: DataFrame, settings: ContextMixing) -> tuple[np.ndarray, ...]:
    """Compute log-odds for table-backed predictors, shuffling only non-zero counts by shard."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [np.zeros(_BUCKET_SIZE << p.bits, np.uint32) for p in settings.tabled]
        pending_bytes = 0
        for _, chunks in (
            group
            for batch in batches
            for group in _iter_chunk_batches(batch[0], settings)
        ):
            _count(chunks, tables, settings.tabled)
            if (pending_bytes := pending_bytes + sum(map(len, chunks))) > 2**30:
                yield from _flush_tables(tables)
                pending_bytes = 0
        if pending_bytes:
            yield from _flush_tables(tables)

    def aggregate_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_CELLS_PER_SHARD)
        for batch in batches:
            for bitmap, packed in zip(batch["touched"], batch["counts"]):
                cell_mask = np.unpackbits(
                    np.frombuffer(bitmap.as_buffer(), np.uint8)
                ).view(bool)
                counts[cell_mask] += np.frombuffer(packed.as_buffer(), np.uint32)
        row = [
            key[0].as_py(),
            key[1].as_py(),
            _node_odds(counts.reshape(-1, _BUCKET_SIZE)).tobytes(),
        ]
        yield pa.record_batch(
            [[value] for value in row], ["predictor", "shard", "odds"]
        )

    shards = (
        texts.mapInArrow(
            count_partition,
            "predictor bigint, shard bigint, touched binary, counts binary",
        )
        .groupBy("predictor", "shard")
        .applyInArrow(aggregate_shard, "predictor bigint, shard bigint, odds binary")
    )
    odds = [np.zeros(_BUCKET_SIZE << p.bits, np.int8) for p in settings.tabled]
    for predictor, shard, packed in checkpoint_stage(shards).collect():
        shard_odds = odds[predictor][shard * _CELLS_PER_SHARD :][:_CELLS_PER_SHARD]
        shard_odds[:] = np.frombuffer(packed, np.int8)[: len(shard_odds)]
    return tuple(table.reshape(-1, _BUCKET_SIZE) for table in odds)


def _n_parts(docs: DataFrame, partition_bytes: int) -> int:
    """Return the partition count for the target size, at least the default parallelism."""
    n_bytes = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        math.ceil(n_bytes / partition_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def _texts(rows: pa.RecordBatch | pa.Table) -> pa.Array:
    return pc.struct_field(rows["row"], "text").fill_null("")


def _grams(texts: pa.Array, settings: ContextMixing) -> Iterator[np.ndarray]:
    """Yield n-gram keys for the store-backed predictors, about 1 MiB of text at a time."""
    for _, chunks in _iter_chunk_batches(texts, settings):
        text = _Joined(chunks)
        for predictor in settings.stored:
            yield predictor.grams(text)[text.real]


def _iter_chunk_batches(
    texts: pa.Array, settings: ContextMixing
) -> Iterator[tuple[list[int], list[bytes]]]:
    """Terminate and chunk each text, yielding ``(row_indices, chunks)`` batches of about 1 MiB.

    Texts of similar length are batched together because they are scored in lockstep.
    """
    row_indices, chunks, batch_bytes = [], [], 0
    for row_index in np.argsort(pc.binary_length(texts)).tolist():
        text = texts[row_index].as_buffer().to_pybytes()
        terminated = (text.lower() if settings.fold_case else text) + _END_OF_TEXT
        for start in range(0, len(terminated), _CHUNK_BYTES):
            row_indices.append(row_index)
            chunks.append(terminated[start : start + _CHUNK_BYTES])
            batch_bytes += len(chunks[-1]) + _N_GATES * settings.step_bytes
            if batch_bytes >= 2 * _CHUNK_BYTES:
                yield row_indices, chunks
                row_indices, chunks, batch_bytes = [], [], 0
    if chunks:
        yield row_indices, chunks


class _Bytes:
    """A batch of byte values, each with a ``history`` of the eight preceding bytes."""

    def __init__(self, values: np.ndarray, history: np.ndarray):
        self.values = values.astype(np.int64)
        self.history = history
        self.first_halves = self.values >> 4


class _Joined:
    """Concatenated chunks, each left-padded with spaces that serve as its initial history.

    The ``real`` mask is false at padding positions.
    """

    def __init__(self, pieces: list[bytes]):
        padding = b" " * _HISTORY_BYTES
        text = np.frombuffer(padding + padding.join(pieces), np.uint8)
        self.values = text[_HISTORY_BYTES:]
        self.history = np.ndarray(len(self.values), "<u8", text, strides=(1,)).copy()
        self.bounds = np.cumsum([0, *(len(chunk) + _HISTORY_BYTES for chunk in pieces)])
        self.gaps = self.bounds[1:-1, None] - np.arange(1, _HISTORY_BYTES + 1)
        self.real = np.ones(len(self.values), bool)
        self.real[self.gaps] = False

        is_word_byte = (text > ord(" ")).view(np.uint8)
        self.in_word, in_same_word = np.zeros_like(self.values), np.ones_like(
            self.values
        )
        for lag in range(1, _HISTORY_BYTES + 1):
            in_same_word &= is_word_byte[_HISTORY_BYTES - lag : -lag]
            self.in_word += in_same_word

    def at(self, positions: np.ndarray) -> _Bytes:
        return _Bytes(
            *(arr.take(positions, mode="clip") for arr in (self.values, self.history))
        )


def _count(
    pieces: list[bytes], tables: list[np.ndarray], predictors: list[Predictor]
) -> None:
    """Add the chunks' counts to the tables.

    Short contexts repeat often, so n-grams are deduplicated before hashing.
    """
    text = _Joined(pieces)
    max_order = max((p.order for p in predictors), default=0)
    ngrams = (
        text.history & np.uint64(2**64 - 2 ** (64 - 8 * max_order)) | text.values
    )[text.real]
    ngrams.sort()
    starts = find_run_starts(ngrams)
    counts = np.diff(starts, append=len(ngrams)).astype(np.uint32)
    distinct = ngrams[starts]
    for predictor, table in zip(predictors, tables):
        for cells in predictor.cells(_Bytes(distinct & np.uint64(255), distinct)):
            np.add.at(table, cells, counts)


def _flush_tables(tables: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield each non-empty shard as a bitmap of non-zero cells and their counts, and reset it."""
    for predictor, table in enumerate(tables):
        for shard, start in enumerate(range(0, len(table), _CELLS_PER_SHARD)):
            counts = table[start : start + _CELLS_PER_SHARD]
            if (cell_mask := counts > 0).any():
                bitmap = (
                    np.packbits(cell_mask).tobytes().ljust(_CELLS_PER_SHARD // 8, b"\0")
                )
                row = [predictor, shard, bitmap, counts[cell_mask].tobytes()]
                counts[cell_mask] = 0
                yield pa.record_batch(
                    [[value] for value in row],
                    ["predictor", "shard", "touched", "counts"],
                )


def _node_odds(counts: np.ndarray) -> np.ndarray:
    """Convert nibble counts to the log-odds of a 1 bit at tree nodes 1 to 15, in heap order."""
    odds = np.zeros(counts.shape, np.int8)
    while (n_nodes := counts.shape[1] // 2) > 0:
        zeros, ones = counts[:, 0::2], counts[:, 1::2]
        odds[:, n_nodes : 2 * n_nodes] = log_odds(ones, zeros)
        counts = zeros + ones
    return odds


def _path_odds(odds: np.ndarray) -> np.ndarray:
    """Pack the signed log-odds of each cell's four bits into a uint32 for a single lookup."""
    nibble, level = np.divmod(np.arange(4 * _BUCKET_SIZE), 4)
    paths = odds.take((_BUCKET_SIZE + nibble) >> (4 - level), axis=1)
    paths *= (2 * (nibble >> (3 - level) & 1) - 1).astype(np.int8)
    return paths.view(np.uint32).ravel()


def _code_lengths(
    pieces: list[bytes],
    tables: list[np.ndarray],
    lookup_odds: Callable[[np.ndarray], np.ndarray],
    settings: ContextMixing,
) -> np.ndarray:
    """Return each chunk's code length in nats; ``lookup_odds`` maps n-grams to stored log-odds.

    The bytes that share a chunk and gate form a *lane* with its own weights. All lanes advance in
    lockstep, one block of ``step_bytes`` at a time, so each step is a few vectorised operations.
    """
    text = _Joined(pieces)
    lanes = _Lanes(text, settings.step_bytes)
    stored_odds = [lookup_odds(predictor.grams(text)) for predictor in settings.stored]

    def init_weights(*weights: float) -> np.ndarray:
        return np.tile(np.float32(weights), (len(lanes.pieces), 2, 1, 1))

    # The mixer outputs half the log-odds, whose tanh is 2p - 1. The APM outputs the negated
    # log-odds, whose exp is 1/p - 1. Initial weights and learning rates are scaled to match.
    mixer = init_weights(
        *(p.weight * ODDS_UNIT / 2 for p in settings.tabled + settings.stored)
    )
    mixer_rate = np.float32(settings.mixer_rate * ODDS_UNIT**2 / 4)
    apm = init_weights(-2, 0)
    apm_rate = np.float32(-4 * settings.map_rate)
    nats = np.zeros(len(lanes.pieces))
    for positions, valid_mask, steps in lanes.tiles():
        predictions = _answers(
            text, positions, valid_mask, tables, stored_odds, settings
        )
        for blocks, active in steps:
            inputs = predictions[blocks].astype(np.float32)
            apm_inputs = np.empty((2, len(inputs), 2, 1, inputs.shape[-1]), np.float32)
            mixed = np.matmul(mixer[active], inputs, out=apm_inputs[0])
            np.clip(mixed, -_KNOT_SPACING / 2, _KNOT_SPACING / 2, out=apm_inputs[1])
            error = np.tanh(mixed)
            np.subtract(1, error, out=error)
            mixer[active] += mixer_rate * (error @ inputs.swapaxes(2, 3))

            apm_inputs = apm_inputs[:, :, :, 0].transpose(1, 2, 0, 3)
            apm_output = apm[active] @ apm_inputs
            np.exp(np.minimum(apm_output, 60, out=apm_output), out=error)
            np.add(error, 1, out=apm_output)
            error /= apm_output
            apm[active] += apm_rate * (error @ apm_inputs.swapaxes(2, 3))
            nats[active] += np.einsum("lhib->l", np.log(apm_output, out=apm_output))
    # Subtract the padding in each lane's last block: it costs 8 bits per byte and has no gradient.
    return np.bincount(lanes.pieces, nats - lanes.blanks * math.log(256), len(pieces))


def _answers(
    text: _Joined,
    positions: np.ndarray,
    valid_mask: np.ndarray,
    tables: list[np.ndarray],
    stored_odds: list[np.ndarray],
    settings: ContextMixing,
) -> np.ndarray:
    """Return signed log-odds indexed by block, nibble, predictor and bit, with 0 for padding."""
    byte_batch = text.at(positions)
    packed = np.empty((len(tables + stored_odds), 2, *valid_mask.shape), np.uint32)
    for predictor, table, predictor_odds in zip(settings.tabled, tables, packed):
        for cells, nibble_odds in zip(predictor.cells(byte_batch), predictor_odds):
            table.take(cells, out=nibble_odds, mode="clip")
    for odds, predictor_odds in zip(stored_odds, packed[len(tables) :]):
        byte_odds = odds.take(positions, mode="clip").view(np.uint32)
        predictor_odds[0], predictor_odds[1] = byte_odds[:, 0::2], byte_odds[:, 1::2]
    packed *= valid_mask.astype(np.uint32)
    return packed.view(np.int8).transpose(2, 1, 0, 3)


class _Lanes:
    """Bytes grouped into lanes by chunk and gate, then split into blocks in scoring order.

    Lanes are sorted longest first, so the active lanes at any step form a prefix. ``pieces`` holds
    each lane's chunk index, and ``blanks`` the number of padding bytes in its last block.
    """

    def __init__(self, text: _Joined, width: int):
        gates = (
            sum((text.in_word >= start).view(np.uint8) for start in _GATE_STARTS)
            * text.real
        )
        by_gate = [np.flatnonzero(gates == gate + 1) for gate in range(_N_GATES)]
        sizes = np.concatenate(
            [np.diff(np.searchsorted(pos, text.bounds)) for pos in by_gate]
        )
        order = np.argsort(-sizes, kind="stable")
        self._places = np.concatenate(by_gate)
        self._width = width
        self._starts = (np.cumsum(sizes) - sizes)[order]
        self._sizes = sizes[order]
        self.pieces, self.blanks = order % (len(text.bounds) - 1), -self._sizes % width

    def tiles(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, list[tuple[slice, slice]]]]:
        """Yield each tile's byte positions, validity mask, and block and lane slices per step."""
        offsets = np.arange(0, self._sizes[0], self._width)
        n_active = np.searchsorted(-self._sizes, -offsets)
        lanes = np.arange(n_active.sum()) - np.repeat(
            np.cumsum(n_active) - n_active, n_active
        )
        offsets = np.repeat(offsets, n_active)
        blocks_per_tile = max(_TILE_BYTES // self._width, 1)
        for start in range(0, len(lanes), blocks_per_tile):
            lane = lanes[start : start + blocks_per_tile]
            lane_offsets = offsets[start : start + blocks_per_tile, None] + np.arange(
                self._width
            )
            bounds = sorted(
                {0, *np.flatnonzero(lane % _LANES_PER_BATCH == 0).tolist(), len(lane)}
            )
            yield (
                self._places.take(self._starts[lane, None] + lane_offsets, mode="clip"),
                lane_offsets < self._sizes[lane, None],
                [
                    (slice(a, b), slice(lane[a], lane[a] + b - a))
                    for a, b in pairwise(bounds)
                ],
            )
