"""Table profiling: row counts, missing values, frequent values and duplicate keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from citygrain.errors import DuplicateKeyError
from citygrain.functions.text import quoted
from citygrain.operators.columns import fingerprint
from citygrain.operators.joins import sum_onto_spine


def count_table_rows(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return each table's name in ``name_col`` and its ``nb_rows``, including empty tables."""
    spark = next(iter(tables.values())).sparkSession
    table_ids = spark.range(len(tables), numPartitions=1).toDF("_table")
    tagged_dfs = [
        df.selectExpr(f"{i}L AS _table", "1 AS nb_rows")
        for i, df in enumerate(tables.values())
    ]
    name = F.lit(list(tables))[F.col("_table").cast("int")]
    return sum_onto_spine(table_ids, tagged_dfs, "_table").select(
        name.alias(name_col), "nb_rows"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null/NaN count and the table's dimensions, in one scan."""
    null_counts = []
    for field in df.schema:
        name = quoted(field.name)
        is_float = isinstance(field.dataType, DoubleType | FloatType)
        null_counts.append(
            f"count_if({name} IS NULL{f' OR isnan({name})' if is_float else ''})"
        )
    return (
        df.selectExpr(
            "count(*) AS nb_rows", f"array({', '.join(null_counts)}) AS missing"
        )
        .select("nb_rows", F.posexplode("missing").alias("place", "nb_missing"))
        .select(
            F.lit(df.columns)[F.col("place")].alias("column_name"),
            (F.col("place") + 1).alias("column_no"),
            F.lit(len(df.columns)).alias("nb_columns"),
            "nb_rows",
            "nb_missing",
        )
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate non-null keys with their ``nb_rows`` and distinct ``nb_versions``.

    Only the key and a fingerprint of each row are shuffled. Grouping by both distributes even a
    heavily skewed key across all tasks.
    """
    versions = df.filter(F.col(key).isNotNull()).groupBy(key, fingerprint(*df.columns))
    return (
        versions.agg(F.count("*").alias("_copies"))
        .groupBy(key)
        .agg(F.sum("_copies").alias("nb_rows"), F.count("*").alias("nb_versions"))
        .filter(F.col("nb_rows") > 1)
    )


def require_unique(df: DataFrame, key: str) -> None:
    """Raise a :class:`DuplicateKeyError` with a few examples if ``key`` is not unique."""
    examples = (
        df.groupBy(key).agg(F.count("*").alias("_copies")).filter("_copies > 1").take(5)
    )
    if examples:
        raise DuplicateKeyError(
            f"'{key}' must be unique, but repeats {[r[key] for r in examples]}"
        )
