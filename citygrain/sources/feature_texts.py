"""Split FeatureCollections into features in parallel, regardless of line layout.

Features are delimited by commas outside strings at nesting depth 2. The first pass computes each
byte range's initial quote state, its depth and the number of preceding delimiters. Only a few
ranges, usually the first and last, contain the collection's top-level members. From those, the
second pass extracts an *outline*: the collection with each array or object replaced by its byte
offsets. Spark parses the outline to get the collection name and the bounds of the features array,
regardless of member order.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrain.functions.json import parse_strict
from citygrain.operators.columns import compute_once
from citygrain.runtime import checkpoint
from citygrain.sources.ranges import (
    END_OF_FILE,
    MAX_RECORD_BYTES,
    FileSplits,
    decode_utf8,
    before,
    read_blocks,
    slice_bytes,
)

_QUOTE, _COMMA, _OPEN, _CLOSE = 1, 2, 3, 4
_TOKEN_TYPES = {
    '"': _QUOTE,
    ",": _COMMA,
    "[": _OPEN,
    "{": _OPEN,
    "]": _CLOSE,
    "}": _CLOSE,
}
_TOKEN_TYPE_BY_BYTE = bytes(_TOKEN_TYPES.get(chr(value), 0) for value in range(256))
# Depth 1 is inside the collection object; depth 2 is inside its members, such as the features array.
_FEATURE_DEPTH = 2
_MAX_OUTLINE_BYTES = 2**20
_STATE_COLUMNS = ("path", "start", "end", "quoted", "depth", "commas")


def read_feature_texts(splits: FileSplits) -> DataFrame:
    """Return each feature's JSON ``text``, ``record_no`` within the file and collection ``name``.

    An empty collection yields one row with blank text. A file that is not a FeatureCollection
    fails the job.
    """
    ranges = _with_parser_state(splits)
    outlines = splits.read(
        ranges.filter(f"lowest < {_FEATURE_DEPTH} OR end = {END_OF_FILE}").select(
            *_STATE_COLUMNS
        ),
        _extract_outline,
        "path string, start bigint, piece binary",
    )
    feature_ranges = ranges.join(_parse_collection_metadata(outlines), "path").filter(
        f"start < closes AND end > opens AND (lowest <= {_FEATURE_DEPTH} OR end = {END_OF_FILE})"
    )
    first_record_expr = "IF(start <= opens, 1, commas - commas_before + 2) AS number"
    texts = splits.read(
        feature_ranges.selectExpr(
            *_STATE_COLUMNS[:-1], first_record_expr, "opens", "closes", "name"
        ),
        _extract_features,
        "name string, record_no bigint, alone boolean, text binary",
    )
    is_missing = ~F.col("alone") & ~decode_utf8("text").rlike(r"\S")
    parse_error = F.raise_error(
        F.lit("A FeatureCollection is not well-formed: a comma too many")
    )
    text = F.when(is_missing, parse_error).otherwise(decode_utf8("text"))
    return texts.select("name", "record_no", text.alias("text"))


def _with_parser_state(splits: FileSplits) -> DataFrame:
    """Return the ranges with their initial parser state and minimum depth (``lowest``)."""
    outcome_schema = "struct<rise bigint, lowest bigint, commas array<bigint>>"
    range_stats = splits.read(
        splits.ranges,
        _scan_range,
        f"path string, start bigint, end bigint, flips int, outcomes array<{outcome_schema}>",
    )
    return checkpoint(
        range_stats.withColumn("quoted", (before(F.sum("flips")) % 2).cast("int"))
        .withColumn("own", F.expr("outcomes[quoted]"))
        .withColumn("depth", before(F.sum("own.rise")))
        .withColumn("lowest", F.expr("depth + own.lowest"))
        .withColumn(
            "commas",
            before(F.expr(f"sum(get(own.commas, int({_FEATURE_DEPTH} - lowest)))")),
        )
        .select(*_STATE_COLUMNS, "lowest")
    )


def _parse_collection_metadata(outlines: DataFrame) -> DataFrame:
    """Parse each file's outline into the collection ``name`` and the features array's position."""
    fragments = F.sort_array(F.collect_list(F.struct("start", "piece")))["piece"]
    text = decode_utf8(
        F.aggregate(fragments, F.lit(b""), lambda acc, x: F.concat(acc, x))
    )
    bounds_schema = "struct<is_array: boolean, opens: bigint, commas_before: bigint, closes: bigint>"
    members = parse_strict(
        F.ltrim("text", F.lit("\ufeff")), f"name: string, features: {bounds_schema}"
    )
    parse_error = F.raise_error(
        F.concat("path", F.lit(" is not a well-formed FeatureCollection"))
    )
    features = F.when(F.col("members.features.is_array"), F.col("members.features"))
    return compute_once(
        outlines.groupBy("path").agg(text.alias("text")), members=members
    ).select("path", "members.name", F.inline(F.array(features.otherwise(parse_error))))


@dataclass
class _ParserState:
    """Tracks quote state and nesting depth across blocks."""

    quoted: int
    depth: int

    def advance(
        self, positions: np.ndarray, types: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Consume a block's tokens; return each unquoted one's position, type and resulting depth."""
        quotes = np.cumsum(np.append(self.quoted, types == _QUOTE))
        is_unquoted = (quotes[1:] & 1 == 0) & (types != _QUOTE)
        positions = positions[is_unquoted]
        types = types[is_unquoted]
        depths = np.cumsum(
            np.append(self.depth, (types == _OPEN).astype(int) - (types == _CLOSE))
        )
        self.quoted, self.depth = int(quotes[-1] & 1), int(depths[-1])
        return positions, types, depths[1:]


def _tokenize_blocks(
    path: str, start: int, end: int
) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray]]:
    """Yield each block's offset and bytes, with the positions and types of its unescaped tokens."""
    backslashes = 0
    while (stop := start - backslashes) > 0:
        lookbehind = b"".join(read_blocks(path, max(stop - 64, 0), stop))
        backslashes += len(lookbehind) - len(lookbehind.rstrip(b"\\"))
        if lookbehind.strip(b"\\"):
            break
    escaped = backslashes % 2
    for block in read_blocks(path, start, end):
        masked = (b"_" + block[1:] if escaped else block).replace(b"\\\\", b"__")
        types = np.frombuffer(
            masked.replace(b'\\"', b"__").translate(_TOKEN_TYPE_BY_BYTE), np.uint8
        )
        positions = np.flatnonzero(types > 0)
        yield start, block, positions, types[positions]
        start = start + len(block)
        escaped = masked.endswith(b"\\")


def _scan_range(path: str, start: int, end: int) -> Iterator[dict]:
    """Compute a range's depth change and outermost comma counts for both initial quote states."""
    parsers = [_ParserState(0, 0), _ParserState(1, 0)]
    min_depths = [0, 0]
    comma_counts = [Counter(), Counter()]
    # Skip the last range of a file, since no other range depends on it.
    for _, _, *tokens in (
        _tokenize_blocks(path, start, end) if end != END_OF_FILE else ()
    ):
        for state, parser in enumerate(parsers):
            _, types, depths = parser.advance(*tokens)
            min_depths[state] = int(depths.min(initial=min_depths[state]))
            for depth in range(
                min_depths[state], min_depths[state] + _FEATURE_DEPTH + 1
            ):
                comma_counts[state][depth] += np.count_nonzero(
                    (types == _COMMA) & (depths == depth)
                )
    outcomes = [
        (
            parser.depth,
            min_depth,
            [counts[min_depth + level] for level in range(_FEATURE_DEPTH + 1)],
        )
        for parser, min_depth, counts in zip(parsers, min_depths, comma_counts)
    ]
    row = {"path": path, "start": start, "end": end, "flips": parsers[0].quoted}
    yield {name: [value] for name, value in row.items()} | {"outcomes": [outcomes]}


def _extract_outline(
    path: str, start: int, end: int, quoted: int, depth: int, commas: int
) -> Iterator[dict]:
    parser = _ParserState(quoted, depth)
    fragment = bytearray()
    for offset, block, *tokens in _tokenize_blocks(path, start, end):
        positions, types, depths = parser.advance(*tokens)
        comma_counts = commas + np.cumsum(
            np.append(0, (types == _COMMA) & (depths == _FEATURE_DEPTH))
        )
        is_member_start = (types == _OPEN) & (depths == _FEATURE_DEPTH)
        copy_from, commas = 0, comma_counts[-1]
        for i in np.flatnonzero(
            is_member_start | (types == _CLOSE) & (depths == _FEATURE_DEPTH - 1)
        ):
            if is_member_start[i]:
                is_array = b"true" if block[positions[i]] == ord("[") else b"false"
                fragment += block[copy_from : positions[i]] + b'{"is_array":' + is_array
                fragment += b',"opens":%d,"commas_before":%d' % (
                    offset + positions[i],
                    comma_counts[i],
                )
            else:
                fragment += b',"closes":%d}' % (offset + positions[i])
                copy_from = positions[i] + 1
        if parser.depth < _FEATURE_DEPTH:
            fragment += block[copy_from:]
        if len(fragment) > _MAX_OUTLINE_BYTES:
            raise ValueError(f"{path} is not a well-formed FeatureCollection")
    yield {"path": [path], "start": [start], "piece": [bytes(fragment)]}


def _extract_features(
    path: str,
    start: int,
    end: int,
    quoted: int,
    depth: int,
    number: int,
    opens: int,
    closes: int,
    name: str | None,
) -> Iterator[dict]:
    """Yield the feature after each delimiter in a range. The last may extend far past ``end``."""
    parser = _ParserState(quoted, depth)
    remainder = b""
    for offset, block, *tokens in _tokenize_blocks(path, start, closes + 1):
        positions, types, depths = parser.advance(*tokens)
        positions = positions + offset
        is_delimiter = (
            (types == _COMMA) & (depths == _FEATURE_DEPTH) & (positions > opens)
        )
        bounds = positions[is_delimiter | (positions == opens) | (positions == closes)]
        base = offset - len(remainder)
        bounds = np.append(base, bounds) if remainder else bounds
        data = remainder + block
        num_in_range = np.searchsorted(bounds, end)
        if (num_complete := int(min(num_in_range, len(bounds) - 1))) > 0:
            yield {
                "name": pa.repeat(pa.scalar(name, pa.string()), num_complete),
                "record_no": number + np.arange(num_complete),
                "alone": (bounds[:num_complete] == opens)
                & (bounds[1 : num_complete + 1] == closes),
                "text": slice_bytes(
                    data,
                    bounds[:num_complete] + 1 - base,
                    bounds[1 : num_complete + 1] - base,
                ),
            }
            number += num_complete
        remainder = (
            data[bounds[-1] - base :] if 0 < num_in_range == len(bounds) else b""
        )
        if len(remainder) > MAX_RECORD_BYTES:
            raise ValueError(f"{path} has a feature without an end")
        if not remainder and offset + len(block) >= end:
            return
