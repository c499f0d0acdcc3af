"""Parse CSV files in parallel, including quoted fields that contain separators or line breaks.

Quote handling matches Python's ``csv`` module. An even-length run of quotes leaves the quote state
unchanged. An odd-length run closes an open quoted field, or else opens one at the start of a field;
anywhere else, as in ``5" pipe``, it is literal text. Each odd run therefore toggles or resets the
state. These effects compose over a byte range, so a prefix sum can track the state across ranges.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citygrain.sources.ranges import (
    BYTE_ORDER_MARK,
    END_OF_FILE,
    MAX_RECORD_BYTES,
    FileSplits,
    decode_utf8,
    before,
    read_blocks,
    slice_bytes,
)

_QUOTE, _LINE_FEED, _RETURN = b'"\n\r'
_QUOTED_FIELD = r'(?s)^"((?:[^"]++|"")*+)"(.*)'
_PEEK_BYTES = 2**14


def read_headers(splits: FileSplits, sep: str) -> DataFrame:
    """Return each file's ``path`` and the fields of its first record as ``header``."""

    def read_first_record(path: str) -> Iterator[dict]:
        for records in _parse_records(
            path, read_blocks(path, 0, END_OF_FILE, _PEEK_BYTES), 0, ord(sep)
        ):
            if len(records):
                yield {"path": [path], "header": records[:1].to_pylist()}
                return

    headers_df = splits.read(
        splits.files, read_first_record, "path string, header array<binary>"
    )
    return headers_df.withColumn(
        "header", F.transform("header", lambda f: _unquote_field(decode_utf8(f)))
    )


def read_fields(
    splits: FileSplits,
    sep: str,
    layouts_df: DataFrame,
    num_fields: int,
    traced: bool = False,
) -> DataFrame:
    """Return each data record's ``record_no`` within its file and the fields ``c0``, ``c1``, ...

    ``layouts_df`` gives, per ``path``, the ``header`` and the 1-based ``positions`` of the
    ``num_fields`` selected fields (0 if not in the file). Empty or missing fields are null.
    ``traced`` adds ``path`` and ``surplus_fields``, the record's field count minus the header's.
    """
    column_names = [f"c{i}" for i in range(num_fields)]

    def extract_fields(
        path: str,
        start: int,
        end: int,
        number: int,
        positions: list[int],
        n_headers: int,
    ) -> Iterator[dict]:
        for records in _parse_records(
            path, read_blocks(path, start, end), start, ord(sep)
        ):
            offsets = records.offsets.to_numpy()
            starts, sizes = offsets[:-1], np.diff(offsets)
            indices = (
                pa.array(starts + pos - 1, mask=(sizes < pos) | (pos == 0))
                for pos in positions
            )
            columns = dict(zip(column_names, map(records.values.take, indices)))
            if traced:
                columns |= {
                    "path": pa.repeat(path, len(sizes)),
                    "surplus_fields": sizes - n_headers,
                }
            yield {"record_no": number + np.arange(len(records)), **columns}
            number += len(records)

    positions_df = layouts_df.selectExpr(
        "path", "positions", "size(header) AS n_headers"
    )
    ranges_df = _align_ranges_to_records(splits, sep).join(positions_df, "path")
    trace_fields = ["path string", "surplus_fields int"] if traced else []
    schema = ", ".join(
        [
            "record_no bigint",
            *trace_fields,
            *(f"{name} binary" for name in column_names),
        ]
    )
    return (
        splits.read(ranges_df, extract_fields, schema)
        .filter("record_no > 0")
        .withColumns({name: decode_utf8(name) for name in column_names})
        .withColumns({name: _unquote_field(F.col(name)) for name in column_names})
    )


def _align_ranges_to_records(splits: FileSplits, sep: str) -> DataFrame:
    """Align byte ranges to record boundaries and add the first record's ``number`` (header: 0)."""
    result_type = "struct<first bigint, records bigint, ends_quoted int>"
    scanned_df = splits.read(
        splits.ranges,
        partial(_scan_range, sep=ord(sep)),
        f"path string, start bigint, if_plain {result_type}, if_quoted {result_type}",
    )
    # A range whose final quote state is independent of its initial state overrides earlier flips.
    flips_at_reset = F.expr(
        "max(IF(if_plain.ends_quoted = if_quoted.ends_quoted, flips, NULL))"
    )
    file_window = Window.partitionBy("path").orderBy("start")
    next_start = F.lead("first", default=END_OF_FILE).over(file_window)
    return (
        scanned_df.withColumn("flips", before(F.sum("if_plain.ends_quoted")))
        .withColumn("quoted", (F.col("flips") - before(flips_at_reset)) % 2 == 1)
        .selectExpr("path", "start", "inline(array(IF(quoted, if_quoted, if_plain)))")
        .filter("first IS NOT NULL")
        .withColumns({"end": next_start, "number": before(F.sum("records"))})
        .selectExpr("path", "first AS start", "end", "number")
    )


def _unquote_field(field: Column) -> Column:
    content, suffix = (
        F.regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2)
    )
    text = F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), text)
        .otherwise(field)
    )


def _scan_range(path: str, start: int, end: int, sep: int) -> Iterator[dict]:
    """Scan the lines of a byte range for record starts, under both initial quote states."""
    results = [{"first": None, "records": 0, "ends_quoted": state} for state in (0, 1)]
    if (start, end) == (0, END_OF_FILE):
        results[0]["first"] = 0
    else:
        aligned_start = _find_line_start(path, start)
        for offset, lines in _iter_line_blocks(
            read_blocks(path, aligned_start, _find_line_start(path, end)), aligned_start
        ):
            data = np.frombuffer(lines, np.uint8)
            line_ends = np.flatnonzero(data == _LINE_FEED)
            line_starts = np.append(0, line_ends[:-1] + 1)
            non_empty = line_ends - line_starts > (data[line_starts] == _RETURN)
            for result in results:
                quoted = _is_quoted(data, line_ends, sep, result["ends_quoted"])
                record_starts = line_starts[
                    non_empty & ~np.append(bool(result["ends_quoted"]), quoted[:-1])
                ]
                if result["first"] is None and len(record_starts):
                    result["first"] = offset + int(record_starts[0])
                result["records"] += len(record_starts)
                result["ends_quoted"] = int(quoted[-1])
    yield {
        "path": [path],
        "start": [start],
        "if_plain": results[:1],
        "if_quoted": results[1:],
    }


def _parse_records(
    path: str, blocks: Iterator[bytes], start: int, sep: int
) -> Iterator[pa.ListArray]:
    """Yield batches of complete records as field lists, keeping quotes and skipping blank lines."""
    buffer = b""
    for _, lines in _iter_line_blocks(blocks, start):
        buffer += lines
        data = np.frombuffer(buffer, np.uint8)
        ends = np.flatnonzero((data == sep) | (data == _LINE_FEED))
        ends = ends[~_is_quoted(data, ends, sep, 0)]
        last_field_idx = np.flatnonzero(data[ends] == _LINE_FEED)
        if len(last_field_idx):
            ends = ends[: last_field_idx[-1] + 1]
            starts = np.append(0, ends[:-1] + 1)
            bytes_consumed = ends[-1] + 1
            ends[last_field_idx] -= data[ends[last_field_idx] - 1] == _RETURN
            offsets = np.append(0, last_field_idx + 1)
            records = pa.ListArray.from_arrays(
                offsets, slice_bytes(buffer, starts, ends)
            )
            yield records.filter(ends[last_field_idx] > starts[offsets[:-1]])
            buffer = buffer[bytes_consumed:]
        if len(buffer) > MAX_RECORD_BYTES:
            break
    if buffer:
        raise ValueError(f"{path} has a quote that is never closed")


def _is_quoted(
    data: np.ndarray, offsets: np.ndarray, sep: int, initial_state: int
) -> np.ndarray:
    """Return a mask of the ``offsets`` inside quoted fields. ``data`` must be complete lines."""
    quotes = np.flatnonzero(data == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
    odd_runs = quotes[run_starts[np.diff(run_starts, append=len(quotes)) % 2 == 1]]
    # At offset 0, the index wraps around to the last byte, which is always a line feed.
    flips = np.isin(data[odd_runs - 1], (sep, _LINE_FEED))
    run_count = np.arange(1, len(odd_runs) + 1)
    states = (
        run_count - np.maximum.accumulate(np.where(flips, -initial_state, run_count))
    ) % 2
    return np.append(initial_state, states)[np.searchsorted(odd_runs, offsets)] == 1


def _find_line_start(path: str, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the end of the file if none."""
    if offset in (0, END_OF_FILE):
        return offset
    for block in read_blocks(path, offset - 1, END_OF_FILE, _PEEK_BYTES):
        if (newline_idx := block.find(_LINE_FEED)) >= 0:
            return offset + newline_idx
        offset += len(block)
    return offset - 1


def _iter_line_blocks(
    blocks: Iterator[bytes], offset: int
) -> Iterator[tuple[int, bytes]]:
    """Yield newline-terminated blocks with their start offsets, skipping any byte order mark."""
    remainder = b""
    for block in blocks:
        if offset == len(remainder) == 0 and block.startswith(BYTE_ORDER_MARK):
            offset = len(BYTE_ORDER_MARK)
            block = block.removeprefix(BYTE_ORDER_MARK)
        lines, line_feed, remainder = (remainder + block).rpartition(b"\n")
        if line_feed:
            yield offset, lines + line_feed
            offset += len(lines) + 1
        if len(remainder) > MAX_RECORD_BYTES:
            raise ValueError(f"The line at byte {offset} has no end")
    if remainder:
        yield offset, remainder + b"\n"
