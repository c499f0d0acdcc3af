"""Read polygon shapefiles in parallel, following the ESRI Shapefile Technical Description.

The ``.shx`` index and the ``.dbf`` table have fixed-width records, so the index size gives the
record count and each task can read its own record range from all three files.
"""

import struct
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrain.sources.ranges import open_file

_FILE_HEADER_BYTES = 100
_INDEX_ENTRY_BYTES = 8
_RECORD_HEADER_BYTES = 8
_NULL_SHAPE = 0
# Polygon, PolygonZ and PolygonM. The Z and M values follow the vertices and are not read.
_POLYGON_SHAPES = (5, 15, 25)
_RINGS = pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())])))


def read_shapefile(
    spark: SparkSession,
    path: str,
    attributes: Sequence[str],
    *,
    encoding: str = "utf-8",
    records_per_task: int = 50_000,
) -> DataFrame:
    """Read a ``.shp`` file, or a folder of them, into a DataFrame with one row per record.

    ``attributes`` are matched case-insensitively to ``.dbf`` fields and returned as strings, or
    null if empty. ``rings`` holds the record's rings as stored, and is null for a null shape.
    ``encoding`` is the fallback for shapefiles without a ``.cpg`` file.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.shx")
    files = reader.load(
        path.removesuffix(".shp") + ".shx" if path.endswith(".shp") else path
    )
    ranges = (
        files.selectExpr(
            r"regexp_replace(path, '\\.shx$', '') AS stem",
            f"(length - {_FILE_HEADER_BYTES}) DIV {_INDEX_ENTRY_BYTES} AS records",
        )
        .filter("records > 0")
        .withColumn(
            "first", F.expr(f"explode(sequence(0L, records - 1, {records_per_task}L))")
        )
        .selectExpr(
            "stem", "first", f"least(records - first, {records_per_task}L) AS count"
        )
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                code_page = _read_declared_encoding(split["stem"]) or encoding
                columns, is_active = _read_attributes(
                    **split, names=attributes, encoding=code_page
                )
                yield pa.record_batch(
                    {**columns, "rings": _read_rings(**split)}
                ).filter(is_active)

    schema = [f"`{name}` string" for name in attributes]
    schema.append("rings array<array<struct<x: double, y: double>>>")
    num_partitions = spark.sparkContext.defaultParallelism
    return ranges.repartition(num_partitions, "stem", "first").mapInArrow(
        decode, ", ".join(schema)
    )


def _read_declared_encoding(stem: str) -> str | None:
    try:
        with open_file(stem + ".cpg") as file:
            return file.read().decode("ascii").strip()
    except FileNotFoundError:
        return None


def _read_rings(stem: str, first: int, count: int) -> pa.Array:
    with open_file(stem + ".shx") as shx_file:
        entries = shx_file.read_at(
            count * _INDEX_ENTRY_BYTES, _FILE_HEADER_BYTES + first * _INDEX_ENTRY_BYTES
        )
    # Offsets and lengths are big-endian counts of 16-bit words.
    offsets, lengths = (
        np.frombuffer(entries, ">u4").astype(np.int64).reshape(-1, 2).T * 2
    )
    starts = offsets + _RECORD_HEADER_BYTES
    with open_file(stem + ".shp") as shp_file:
        block = shp_file.read_at((starts + lengths).max() - starts.min(), starts.min())

    rings: list[np.ndarray] = []
    ring_counts = []
    for start in starts - starts.min():
        record_rings = _decode_polygon(block, start)
        rings += record_rings
        ring_counts.append(len(record_rings))
    x, y = np.concatenate([np.empty((0, 2)), *rings]).T
    vertices = pa.StructArray.from_arrays([x, y], ["x", "y"])
    ring_array = pa.ListArray.from_arrays(np.cumsum([0, *map(len, rings)]), vertices)
    is_null = pa.array(np.equal(ring_counts, 0))
    return pa.ListArray.from_arrays(
        np.cumsum([0, *ring_counts]), ring_array, _RINGS, mask=is_null
    )


def _decode_polygon(block: bytes, start: int) -> list[np.ndarray]:
    (shape_type,) = struct.unpack_from("<i", block, start)
    if shape_type == _NULL_SHAPE:
        return []
    if shape_type not in _POLYGON_SHAPES:
        raise ValueError(f"Shape type {shape_type} is not a polygon")
    header = struct.Struct("<4x32xii")
    num_rings, num_vertices = header.unpack_from(block, start)
    ring_starts = np.frombuffer(block, "<i4", num_rings, start + header.size)
    vertices = np.frombuffer(
        block, "<f8", 2 * num_vertices, start + header.size + 4 * num_rings
    )
    return [
        vertices.reshape(-1, 2)[a:b] for a, b in pairwise([*ring_starts, num_vertices])
    ]


def _read_attributes(
    stem: str, first: int, count: int, names: Sequence[str], encoding: str
) -> tuple[dict[str, pa.Array], pa.Array]:
    """Return the named columns for a ``.dbf`` record range and a mask of non-deleted records."""
    with open_file(stem + ".dbf") as dbf_file:
        header_bytes, record_bytes = struct.unpack("<8xHH", dbf_file.read_at(12, 0))
        header = dbf_file.read_at(header_bytes, 0)
        block = dbf_file.read_at(
            count * record_bytes, header_bytes + first * record_bytes
        )
    if len(block) < count * record_bytes:
        raise ValueError(f"{stem}.dbf has fewer records than there are shapes")
    records = [
        block[start : start + record_bytes]
        for start in range(0, len(block), record_bytes)
    ]

    # Field descriptors are 32 bytes each, and a carriage return terminates the list. Each record
    # starts with a deletion flag. Text is right-padded and numbers are left-padded. Text fields
    # wider than 255 bytes store the high byte of their width in the decimal count.
    fields, offset = {}, 1
    for start in range(32, header_bytes - 1, 32):
        if header[start] == 0x0D:
            break
        raw_name, field_type, width, decimals = struct.unpack_from(
            "<11sc4xBB", header, start
        )
        is_text = field_type == b"C"
        width += 256 * decimals if is_text else 0
        name = raw_name.split(b"\0")[0].decode(encoding).lower()
        fields[name] = slice(offset, offset + width), (
            bytes.rstrip if is_text else bytes.strip
        )
        offset += width

    columns = {}
    for name in names:
        if name.lower() not in fields:
            raise ValueError(f"{stem}.dbf has no field '{name}'")
        span, trim = fields[name.lower()]
        values = [
            trim(record[span], b" \0").decode(encoding) or None for record in records
        ]
        columns[name] = pa.array(values, pa.string())
    return columns, pa.array([not record.startswith(b"*") for record in records])
