"""Helpers to select, rename and union columns, including selection based on source headers."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citygrain.errors import SourceError
from citygrain.functions.text import quoted


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise a :class:`SourceError` listing any required columns missing from ``source``."""
    available = set(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise SourceError(f"Source '{source}' lacks the column(s) {', '.join(missing)}")


def select_renamed(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using an ``{old: new}`` mapping. Names are treated literally."""
    return df.select(*(F.col(quoted(old)).alias(new) for old, new in renames.items()))


def matches(name: str, any_of: Sequence[str] = (), all_of: Sequence[str] = ()) -> bool:
    """Return whether ``name`` contains all of ``all_of`` and, if given, any of ``any_of``."""
    return all(substring in name for substring in all_of) and (
        not any_of or any(substring in name for substring in any_of)
    )


def format_numbered_name(name: str, marker: str, template: str) -> str:
    """Format ``template`` with the digits before ``marker``; return ``name`` if there are none."""
    digits = re.sub("[^0-9]", "", name.partition(marker)[0])
    return template.format(int(digits)) if digits else name


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst inlines a projected expression into every filter it pushes down, including the
    not-null filters it infers from joins. A single-row generator acts as a pushdown barrier.
    """
    return df.select("*", F.inline_outer(F.array(F.struct(*named(columns)))))


def fingerprint(*names: str) -> Column:
    """Return a 128-bit hash string of the exact values of the given plain columns.

    Spark's hash skips nulls, so a null indicator is hashed along with each value.
    """
    values = ", ".join(f"isnull({name}), {name}" for name in map(quoted, names))
    return F.expr(
        f"concat(hex(xxhash64(0, {values})), ':', hex(xxhash64(1, {values})))"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can recognise as empty."""
    nulls = (
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in schema.toNullable()
    )
    return spark.range(1).select(*nulls).limit(0)
