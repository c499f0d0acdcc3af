"""Helpers shared by the tests."""

import math
import os
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import datetime
from functools import cache
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citygrain.sources.raw import SCHEMAS
from citygrain.runtime import get_shared_dir


class Killed(BaseException):
    """Simulated process crash that bypasses ``except Exception`` handlers."""


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def connect_duckdb(raw_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the raw tables in ``raw_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(raw_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN, so without can_have_nan DuckDB assumes there are none.
            connection.sql(
                f"CREATE VIEW {name} AS FROM read_parquet('{files}', can_have_nan=true)"
            )
    return connection


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples in schema order or dicts, which may omit columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_raw_rows(raw_dir: Path, table: str, rows: Iterable[dict | tuple]) -> None:
    """Append rows to a raw table as a single Parquet file."""
    table_dir = raw_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    # Spark ignores names that start with an underscore, so streams never read a partial file.
    pq.write_table(make_arrow_table(rows, SCHEMAS[table]), table_dir / f"_{name}")
    (table_dir / f"_{name}").rename(table_dir / name)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by the file scans of an already collected DataFrame."""

    def sum_scan_rows(node: Any) -> int:
        name = node.getClass().getSimpleName()
        if name == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if name == "AdaptiveSparkPlanExec":
            return sum_scan_rows(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(n))
            for n in range(node.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def measure_scratch_bytes(
    spark: SparkSession, job: Callable[[], Any]
) -> tuple[Any, int]:
    """Run ``job`` and return its result and the size of the shuffle and scratch files it leaves."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    scratch_dirs = [
        get_shared_dir(spark).removeprefix("file:"),
        *block_manager.localDirsString(),
    ]

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path for directory in scratch_dirs for path in Path(directory).rglob("*")
        ):
            with suppress(FileNotFoundError):
                # Spark also evicts old broadcast blocks to these directories under memory pressure.
                if path.is_file() and not path.name.startswith("broadcast"):
                    sizes[path] = path.stat().st_size
        return sizes

    before, result = get_file_sizes(), job()
    return result, sum(
        size for path, size in get_file_sizes().items() if path not in before
    )


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, Any]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order, with 1e-9 float tolerance."""
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: Iterable[Any], expected: Iterable[Any]) -> None:
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return round(value.timestamp() * 1e6) if isinstance(value, datetime) else value


def _sort_key(value: Any) -> tuple:
    if isinstance(value, list | tuple):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0, 0) if value is None else (1, value)


def _is_close(a: Any, b: Any) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b and type(a) is type(b)


def union_find(edges: Iterable[tuple[Any, Any]]) -> list[set]:
    """Return the connected components of a graph using a naive reference implementation."""
    component_by_node: dict[Any, set] = {}
    for a, b in edges:
        small, large = sorted(
            (component_by_node.setdefault(n, {n}) for n in (a, b)), key=len
        )
        if small is not large:
            large |= small
            component_by_node.update(dict.fromkeys(small, large))
    return list({id(nodes): nodes for nodes in component_by_node.values()}.values())


def haversine(a: Sequence[float], b: Sequence[float]) -> float:
    """Return the great-circle distance in metres between two ``(longitude, latitude)`` points."""
    hav_lon, hav_lat = (
        math.sin(math.radians(b[axis] - a[axis]) / 2) ** 2 for axis in (0, 1)
    )
    cos_lat_product = math.cos(math.radians(a[1])) * math.cos(math.radians(b[1]))
    return 2 * 6371008.8 * math.asin(math.sqrt(hav_lat + cos_lat_product * hav_lon))


def jts(spark: SparkSession, geometry: dict) -> Any:
    """Convert a GeoJSON geometry to a JTS geometry, using the library bundled with Spark."""

    def format_wkt_coords(coords: Sequence) -> str:
        if isinstance(coords[0], int | float):
            return f"{coords[0]!r} {coords[1]!r}"
        return f"({', '.join(map(format_wkt_coords, coords))})"

    coords = (
        [geometry["coordinates"]]
        if geometry["type"] == "Point"
        else geometry["coordinates"]
    )
    return _wkt_reader(spark).read(geometry["type"].upper() + format_wkt_coords(coords))


@cache
def _wkt_reader(spark: SparkSession) -> Any:
    return spark._jvm.org.locationtech.jts.io.WKTReader()


def write_shapefile(
    stem: Path,
    fields: Sequence[str],
    records: Sequence[tuple],
    deleted: Sequence[int] = (),
) -> None:
    """Write a polygon shapefile. Each record holds its text attributes followed by its rings."""
    field_width = 80
    shp_body = b""
    shx_body = b""
    dbf_body = b""
    for record_index, (*values, rings) in enumerate(records):
        content = struct.pack("<i", 0)
        if rings:
            offsets = [sum(map(len, rings[:i])) for i in range(len(rings) + 1)]
            content = struct.pack(
                f"<i32xii{len(rings)}i", 5, len(rings), offsets.pop(), *offsets
            )
            content += b"".join(
                struct.pack("<dd", *vertex) for ring in rings for vertex in ring
            )
        shx_body += struct.pack(">ii", 50 + len(shp_body) // 2, len(content) // 2)
        shp_body += struct.pack(">ii", record_index + 1, len(content) // 2) + content
        dbf_body += b"*" if record_index in deleted else b" "
        dbf_body += b"".join(
            (value or "").encode().ljust(field_width) for value in values
        )

    stem.parent.mkdir(parents=True, exist_ok=True)
    for suffix, body in ((".shp", shp_body), (".shx", shx_body)):
        header = struct.pack(">i20xi", 9994, 50 + len(body) // 2) + struct.pack(
            "<ii64x", 1000, 5
        )
        stem.with_suffix(suffix).write_bytes(header + body)
    header = struct.pack(
        "<B3xIHH20x",
        3,
        len(records),
        33 + 32 * len(fields),
        1 + field_width * len(fields),
    )
    header += b"".join(
        struct.pack("<11sc4xB15x", name.encode(), b"C", field_width) for name in fields
    )
    stem.with_suffix(".dbf").write_bytes(header + b"\r" + dbf_body)
