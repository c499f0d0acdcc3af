"""Helpers for text spans: a ``kind`` with ``start`` and exclusive ``end`` code point offsets."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def build_findings_schema(
    name: str, *extra_fields: str
) -> tuple[StructType, pa.DataType]:
    """Return the Spark and Arrow types for a span array called ``name`` plus ``redacted`` text."""
    span_ddl = ", ".join(["kind string", "start bigint", "end bigint", *extra_fields])
    schema = StructType.fromDDL(f"{name} array<struct<{span_ddl}>>, redacted string")
    return schema, to_arrow_type(schema)


def redact(text: str, spans: Iterable[Mapping]) -> str | None:
    """Replace each span with ``[KIND]``, merging overlaps. Return None if there are no spans."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]]) if parts else None


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("bigint")


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, preserving their order."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(entries, ",")
