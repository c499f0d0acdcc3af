"""A persistable trigram index for checking an already scanned corpus against new rules.

Postings are bitmaps. Each row records which of the 64 documents in a ``block`` of consecutive ids
contain a ``trigram``, so a rule's Boolean query is a bitwise expression over a whole block.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygrain.llm.frames import (
    document_key,
    pack_rows_with_key,
    lookup,
    clean_text_column,
)
from citygrain.llm.secret_scan import SecretRule, scan_secrets
from citygrain.llm.trigrams import (
    MATCH_ALL,
    Query,
    any_of,
    build_trigram_query,
    extract_trigram_postings,
)
from citygrain.llm.words import iter_chunks, find_run_starts

_BLOCK_BITS = 6
_POSTINGS_DDL = "trigram int, block bigint, members bigint"


def _build_posting_bitmaps(ids: np.ndarray, texts: pa.Array) -> pa.RecordBatch:
    id_order = np.argsort(ids)
    trigrams, text_indices = extract_trigram_postings(texts.take(id_order))
    blocks, bit_offsets = np.divmod(ids[id_order][text_indices], 2**_BLOCK_BITS)
    starts = np.union1d(find_run_starts(trigrams), find_run_starts(blocks))
    return pa.record_batch(
        {
            "trigram": trigrams[starts].astype(np.int32),
            "block": blocks[starts],
            "members": np.bitwise_or.reduceat(1 << bit_offsets, starts),
        }
    )


def index_trigrams(docs: DataFrame) -> DataFrame:
    """Build postings for every trigram in each ``text``, without truncation or a shuffle.

    Each partition is sorted by trigram to enable data skipping when the index is stored as Parquet.
    Rows with the same trigram and block are ORed at query time, so new or changed documents can be
    indexed by appending their postings. The index is smallest when ids are dense and documents are
    stored in id order.

    A null text, or one under three bytes, has no postings. Rows with the same or a null ``doc_id``
    share a bit, which can only add false-positive candidates. Other columns are ignored.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in (batch[chunk] for chunk in iter_chunks(batch["text"])):
                yield _build_posting_bitmaps(
                    segment["key_id"].to_numpy(), segment["text"]
                )

    texts = docs.select(*document_key(), clean_text_column().alias("text")).select(
        "key_id", "text"
    )
    return texts.mapInArrow(index_partition, _POSTINGS_DDL).sortWithinPartitions(
        "trigram", "block"
    )


def find_candidate_blocks(index: DataFrame, query: Query) -> DataFrame:
    """Return each matching ``block`` with a ``members`` bitmap of documents that satisfy ``query``.

    The query must have required trigrams.
    """

    def build_bitmap_expr(term: Query | bytes) -> Column:
        if isinstance(term, bytes):
            return F.expr(f"bit_or(if(trigram = {int.from_bytes(term)}, members, 0L))")
        combine = Column.bitwiseAND if term.operator == "all" else Column.bitwiseOR
        return reduce(combine, map(build_bitmap_expr, term.terms))

    return (
        index.filter(
            F.col("trigram").isin(sorted(map(int.from_bytes, query.trigrams())))
        )
        .groupBy("block")
        .agg(build_bitmap_expr(query).alias("members"))
        .filter("members != 0")
    )


def search_secrets(
    docs: DataFrame, index: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the rows in which :func:`~citygrain.llm.secret_scan.scan_secrets` finds a secret.

    ``index`` must cover ``docs`` and may include other documents. Only its candidates are verified,
    unless a rule has no required trigrams and forces a full scan. Null and empty texts are never
    returned, duplicate rows are preserved, and other columns pass through as in the scan.
    """
    query = any_of(build_trigram_query(rule.pattern) for rule in rules)
    if rules and query != MATCH_ALL:
        blocks = lookup(find_candidate_blocks(index, query))
        is_candidate = F.expr(
            f"shiftright(key_id, {_BLOCK_BITS}) = block"
            f" AND bit_get(members, int(pmod(key_id, {2**_BLOCK_BITS}))) = 1"
        )
        docs = (
            pack_rows_with_key(docs)
            .join(blocks, is_candidate, "left_semi")
            .select("row.*")
        )
    return scan_secrets(docs, rules).filter(F.size("secrets") > 0)
