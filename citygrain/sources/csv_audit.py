"""Audit CSV files for silent data loss during ingestion.

The reader is permissive: it pads short records, ignores extra fields and casts unparsable numbers
to null. A source that switches to decimal commas or Latin-1 could therefore null out or corrupt an
entire column without raising an error. The audit uses the same reader and casts, and reports the
first occurrence and count of each type of issue.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from citygrain.runtime import checkpoint
from citygrain.sources.csv_records import read_fields, read_headers
from citygrain.sources.delimited import header_positions, cast_field
from citygrain.sources.ranges import FileSplits

RECORD = "record"
MISSING_HEADER = "missing_header"
REPEATED_HEADER = "repeated_header"
UNUSED_HEADER = "unused_header"
SHORT_RECORD = "short_record"
LONG_RECORD = "long_record"
UNPARSABLE_VALUE = "unreadable_value"
INVALID_ENCODING = "garbled_text"
# Record-level findings, which can be expressed as a fraction of the record count.
RECORD_ERRORS = (SHORT_RECORD, LONG_RECORD, UNPARSABLE_VALUE, INVALID_ENCODING)

_MAX_EXAMPLE_CHARS = 200


def audit_delimited(
    spark: SparkSession, path: str, column_types: Mapping[str, DataType], sep: str = ","
) -> DataFrame:
    """Validate the files at or under ``path`` against the headers and types in ``column_types``.

    Returns one row per ``path``, ``finding`` and ``header``, with ``nb_found``, ``first_record_no``
    (0 for the header row) and, for invalid values, the first one truncated as ``example``:

    - ``record`` counts all records, so every file that has a header row appears.
    - ``missing_header`` and ``unused_header`` flag absent and unexpected columns.
    - ``repeated_header`` flags each duplicate of an expected column. Only the first occurrence is
      loaded and validated.
    - ``short_record`` and ``long_record`` have fewer or more fields than the header row.
    - ``unreadable_value`` is non-empty but would be stored as null, including NaN and infinities.
    - ``garbled_text`` contains invalid UTF-8 or the Unicode replacement character.

    Large files are read in parallel, and findings are partially aggregated before the shuffle.
    """
    splits = FileSplits(spark, [path])
    expected_headers = list(column_types)
    layouts_df = checkpoint(
        read_headers(splits, sep).withColumn(
            "positions", header_positions(expected_headers)
        )
    )
    header_findings_df = layouts_df.select(
        "path", F.lit(0).alias("record_no"), _audit_header(expected_headers)
    )
    file_placeholders_df = layouts_df.select(
        "path", F.lit(None), F.inline(F.array(_build_finding(RECORD)))
    )
    record_findings_df = read_fields(
        splits, sep, layouts_df, len(expected_headers), traced=True
    ).select("path", "record_no", _audit_record(column_types))
    first_occurrence = F.min(
        F.when(F.isnotnull("record_no"), F.struct("record_no", "example"))
    )
    return (
        record_findings_df.union(header_findings_df)
        .union(file_placeholders_df)
        .groupBy("path", "finding", "header")
        .agg(
            F.count("record_no").alias("nb_found"),
            first_occurrence.record_no.alias("first_record_no"),
            first_occurrence.example.alias("example"),
        )
    )


def _build_finding(
    name: str, header: Column | str | None = None, value: Column | None = None
) -> Column:
    return F.struct(
        F.lit(name).alias("finding"),
        F.lit(header).cast("string").alias("header"),
        F.left(F.lit(value).cast("string"), F.lit(_MAX_EXAMPLE_CHARS)).alias("example"),
    )


def _audit_header(expected_headers: list[str]) -> Column:
    def check_column_name(name: Column, index: Column) -> Column:
        is_unused = name.isNull() | ~name.isin(expected_headers)
        is_duplicate = F.array_position("header", name) <= index
        unused_finding = F.when(is_unused, _build_finding(UNUSED_HEADER, name))
        return unused_finding.when(is_duplicate, _build_finding(REPEATED_HEADER, name))

    missing_headers = F.array_except(F.lit(expected_headers), "header")
    missing_findings = F.transform(
        missing_headers, lambda name: _build_finding(MISSING_HEADER, name)
    )
    return F.inline(
        F.concat(
            missing_findings, F.array_compact(F.transform("header", check_column_name))
        )
    )


def _audit_record(column_types: Mapping[str, DataType]) -> Column:
    def check_value(text: Column, header: str, data_type: DataType) -> Column:
        if isinstance(data_type, StringType):
            return F.when(
                text.contains("�"), _build_finding(INVALID_ENCODING, header, text)
            )
        is_unparsable = (
            text.isNotNull() & cast_field(text, data_type, finite=True).isNull()
        )
        return F.when(is_unparsable, _build_finding(UNPARSABLE_VALUE, header, text))

    surplus = F.col("surplus_fields")
    length_finding = F.when(surplus < 0, _build_finding(SHORT_RECORD)).when(
        surplus > 0, _build_finding(LONG_RECORD)
    )
    value_findings = (
        check_value(F.col(f"c{i}"), *column)
        for i, column in enumerate(column_types.items())
    )
    return F.inline(
        F.array_compact(
            F.array(_build_finding(RECORD), length_finding, *value_findings)
        )
    )
