"""Read and write CSV with a header row, optional double quoting and quotes escaped by doubling."""

import csv
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType, StructType

from citygrain.errors import SourceError
from citygrain.functions.numbers import nan_to_null
from citygrain.functions.text import parse_decimal
from citygrain.operators.columns import compute_once, require_columns
from citygrain.runtime import checkpoint_and_measure
from citygrain.sources.csv_records import read_fields, read_headers
from citygrain.sources.ranges import FileSplits

_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str,
    *,
    sep: str = ",",
    columns: Sequence[str] | None = None,
    headers: Mapping[str, str] | None = None,
    finite: bool = False,
    number: str | None = None,
) -> DataFrame:
    """Read plain or gzipped CSV into ``schema``, matching columns by each file's own header.

    ``columns`` selects a subset, and ``headers`` maps source headers to column names where they
    differ. Records may end in LF or CRLF, and blank lines are skipped. Empty fields, NaN and
    unparsable numbers become null, as do infinities if ``finite`` is set.
    ``number`` names an optional column of 1-based record numbers per file. A missing column raises
    an error that names the file, and an unterminated quote fails the job.

    Headers are read on the executors and column positions are joined on the path, so the plan is
    the same for any number of column orders. Uncompressed files are split across tasks, even with
    multiline fields; each compressed file is streamed by a single task in bounded memory.
    """
    if len(sep.encode()) != 1 or sep in '"\r\n':
        raise ValueError(
            "The separator must be one ASCII character, and no quote or line break"
        )
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = (
        [schema[name] for name in columns] if columns is not None else schema.fields
    )
    header_by_column = {column: header for header, column in (headers or {}).items()}
    expected_headers = [
        header_by_column.get(field.name, field.name) for field in fields
    ]

    paths = [paths] if isinstance(paths, str) else list(paths)
    splits = FileSplits(spark, paths)
    incomplete_header = F.when(
        F.array_contains("positions", 0), F.struct("path", "header")
    )
    layouts_df, metrics = checkpoint_and_measure(
        read_headers(splits, sep).withColumn(
            "positions", header_positions(expected_headers)
        ),
        files=F.count("*"),
        lacking=F.min(incomplete_header),
    )
    if not metrics["files"]:
        raise SourceError(f"There is no CSV file under {', '.join(paths)}")
    if metrics["lacking"]:
        path, header = metrics["lacking"]
        require_columns(header, expected_headers, path)
    values = (
        cast_field(F.col(f"c{i}"), f.dataType, finite) for i, f in enumerate(fields)
    )
    return read_fields(splits, sep, layouts_df, len(fields)).select(
        *(value.alias(field.name) for value, field in zip(values, fields)),
        *([F.col("record_no").alias(number)] if number else []),
    )


def header_positions(expected_headers: list[str]) -> Column:
    """Return the first 1-based position of each expected name in ``header``, or 0 if missing."""
    return F.transform(
        F.lit(expected_headers), lambda name: F.array_position("header", name)
    )


def cast_field(text: Column, data_type: DataType, finite: bool) -> Column:
    """Cast a field to ``data_type``; null if unparsable, NaN or, with ``finite``, infinite."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DoubleType):
        return parse_decimal(text) if finite else nan_to_null(text.try_cast(data_type))
    if isinstance(data_type, IntegralType):
        # Spreadsheet and DataFrame exports may format integers as 3.0 or 1e3.
        number = F.when(
            parse_decimal(text).isNotNull(), text.try_cast("decimal(38, 18)")
        )
        return F.when(number % 1 == 0, number.try_cast(data_type))
    return text.try_cast(data_type)


def write_csv(
    df: DataFrame,
    path: str,
    *,
    sep: str = ",",
    compression: str = "none",
    mode: str = "error",
) -> None:
    """Write UTF-8 CSV with a header row. Nulls become empty fields and ``geometry`` is dropped."""
    writer = df.drop("geometry").write.options(
        **_DIALECT, sep=sep, compression=compression
    )
    writer.csv(path, mode=mode, header=True)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a small text file's non-empty lines as ``line_no`` and ``line_text`` in one task."""
    lines_df = spark.read.text(path, wholetext=True).select(
        F.posexplode(F.split("value", r"\r?\n"))
    )
    return lines_df.filter("col != ''").selectExpr(
        "pos + 1 AS line_no", "col AS line_text"
    )


class LandedFile:
    """A delimited file stored as ``line_no`` and ``line_text``, with its header on line 1.

    Only the header is collected to the driver, to derive the schema. Spark parses the data lines
    into ``rows``; :meth:`field` and :meth:`fields` return string columns to select from it.
    """

    def __init__(self, lines_df: DataFrame, name: str, sep: str = ";") -> None:
        header_row = lines_df.filter(F.col("line_no") == 1).select("line_text").first()
        if header_row is None:
            raise SourceError(f"Source '{name}' is missing: it has no header line")
        self.name = name
        self.header = next(
            csv.reader([header_row.line_text.lstrip("\ufeff")], delimiter=sep)
        )
        positional_schema = ", ".join(f"c{i} string" for i in range(len(self.header)))
        self.rows = compute_once(
            lines_df.filter(F.col("line_no") > 1),
            _fields=F.from_csv(
                "line_text", positional_schema, {**_DIALECT, "sep": sep}
            ),
        )

    def field(self, header: str) -> Column:
        """Return the column for ``header``, with empty values as null."""
        require_columns(self.header, [header], self.name)
        return F.col(f"_fields.c{self.header.index(header)}")

    def fields(self, predicate: Callable[[str], bool]) -> list[tuple[str, Column]]:
        """Return ``(header, column)`` for each header matching ``predicate``, in file order."""
        return [
            (header, F.col(f"_fields.c{i}"))
            for i, header in enumerate(self.header)
            if predicate(header)
        ]
