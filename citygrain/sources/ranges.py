"""Split files into byte ranges, for formats that Spark's built-in readers cannot split.

A record boundary may depend on every preceding byte: a quoted line break does not end a record.
Such files are read in two passes. The first summarizes each range for every possible initial parser
state, and a window over those few rows resolves the actual state. The second reads the records.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citygrain.runtime import estimate_input_bytes

BYTE_ORDER_MARK = "\ufeff".encode()
END_OF_FILE = 2**62
# A longer record is assumed to contain an unclosed quote or bracket.
MAX_RECORD_BYTES = 256 * 2**20
RANGE_KEY = "path", "start"

_BLOCK_BYTES = 2**20
_MIN_RANGE_BYTES = 2**18
# These formats are not seekable and must be read from the start.
_COMPRESSED_SUFFIXES = (".gz", ".bz2", ".zst")


class FileSplits:
    """The ``files`` at or under the given paths, and their byte ``ranges`` (``start`` to ``end``).

    Ranges are sized like Spark's own splits, up to ``spark.sql.files.maxPartitionBytes``. The last
    range of a file ends at :data:`END_OF_FILE`, and a compressed file has a single range.
    """

    def __init__(self, spark: SparkSession, paths: Sequence[str]):
        listing = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
        total_bytes = estimate_input_bytes(listing)
        parallelism = spark.sparkContext.defaultParallelism
        max_split_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        split_bytes = min(
            max_split_bytes, max(_MIN_RANGE_BYTES, math.ceil(total_bytes / parallelism))
        )
        self._tasks = max(
            parallelism, total_bytes // max(split_bytes, _MIN_RANGE_BYTES)
        )
        self.files = listing.select("path")

        is_compressed = " OR ".join(
            f"endswith(path, '{suffix}')" for suffix in _COMPRESSED_SUFFIXES
        )
        self.ranges = (
            listing.selectExpr(
                "path", f"IF({is_compressed}, 0, greatest(length - 1, 0)) AS last"
            )
            .selectExpr("*", f"explode(sequence(0L, last, {split_bytes}L)) AS start")
            .selectExpr(
                *RANGE_KEY,
                f"IF(start + {split_bytes} > last, {END_OF_FILE}, start + {split_bytes}) AS end",
            )
        )

    def read(
        self,
        splits_df: DataFrame,
        read_split: Callable[..., Iterable[dict]],
        schema: str,
    ) -> DataFrame:
        """Distribute ``splits_df`` evenly across tasks and call ``read_split`` on each row.

        ``read_split`` receives the row as keyword arguments and yields dicts of columns.
        """
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for split in (split for batch in batches for split in batch.to_pylist()):
                for columns in read_split(**split):
                    yield pa.RecordBatch.from_pydict(columns, arrow_schema)

        sort_cols = [name for name in RANGE_KEY if name in splits_df.columns]
        repartitioned_df = splits_df.repartition(self._tasks).sortWithinPartitions(
            *sort_cols
        )
        return repartitioned_df.mapInArrow(read_partition, schema)


def before(aggregate: Column) -> Column:
    """Evaluate ``aggregate`` over the preceding ranges of the same file; 0 for the first range."""
    window = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(aggregate.over(window), F.lit(0))


def decode_utf8(data: Column | str) -> Column:
    """Decode bytes as UTF-8, substituting the replacement character for invalid sequences."""
    return F.make_valid_utf8(
        (F.col(data) if isinstance(data, str) else data).cast("string")
    )


def locate(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and a path within it."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    scheme, _, rest = uri.partition("://")
    host, _, path = rest.partition("/")
    filesystem, root = pyarrow.fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{host}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path}"


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access from within a task."""
    filesystem, path = locate(uri)
    return filesystem.open_input_file(path)


def read_blocks(
    uri: str, start: int, end: int, block_size: int = _BLOCK_BYTES
) -> Iterator[bytes]:
    """Yield a byte range one block at a time, decompressing if needed."""
    filesystem, path = locate(uri)
    is_compressed = uri.endswith(_COMPRESSED_SUFFIXES)
    with (
        filesystem.open_input_stream(path)
        if is_compressed
        else filesystem.open_input_file(path)
    ) as file:
        if start:
            file.seek(start)
        while start < end and (block := file.read(min(block_size, end - start))):
            start += len(block)
            yield block


def slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return slices of ``data`` as a binary array. Slices must be sorted and must not overlap."""
    offsets = np.column_stack([starts, ends]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    with_gaps = pa.Array.from_buffers(pa.binary(), offsets.size - 1, buffers)
    return with_gaps.take(np.arange(0, len(with_gaps), 2))
