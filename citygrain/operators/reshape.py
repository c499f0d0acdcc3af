"""Pivot and unpivot tables whose column names come from the data."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygrain.functions.text import quoted

_LABEL_METADATA_KEY = "label"


def alias_with_labels(
    columns: Iterable[tuple[str, Column]], reserved: Iterable[str]
) -> list[Column]:
    """Alias each column with its label, keeping the exact label as column metadata.

    Spark cannot store two names that differ only in case, so a label that collides with an earlier
    one, or with a ``reserved`` name, gets underscores appended.
    """
    used_names = {name.lower() for name in reserved}
    aliased_columns = []
    for label, column in columns:
        name = label
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        aliased_columns.append(
            column.alias(name, metadata={_LABEL_METADATA_KEY: label})
        )
    return aliased_columns


def pivot_first(
    df: DataFrame,
    index_cols: Sequence[str],
    label_col: str,
    value_col: str,
    order_col: str,
) -> DataFrame:
    """Group by ``index_cols`` and pivot on ``label_col``, keeping the first value by ``order_col``.

    Rows with a null value or label are dropped first, so a null never masks a later value. Raises
    ``ValueError`` if there are more distinct labels than ``spark.sql.pivotMaxValues``.
    """
    non_null_df = df.dropna(subset=[label_col, value_col])
    max_labels = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    labels = sorted(
        row[label_col]
        for row in non_null_df.select(label_col).distinct().take(max_labels + 1)
    )
    if len(labels) > max_labels:
        raise ValueError(
            f"Column '{label_col}' has more than {max_labels} values to pivot on"
        )
    first_values = non_null_df.groupBy(*index_cols, label_col).agg(
        F.min_by(value_col, order_col).alias(value_col)
    )
    value_maps = first_values.groupBy(*index_cols).agg(
        F.map_from_entries(F.collect_list(F.struct(label_col, value_col))).alias(
            "_cells"
        )
    )
    return value_maps.select(
        *index_cols,
        *alias_with_labels(
            ((name, F.col("_cells")[name]) for name in labels), index_cols
        ),
    )


def unpivot_labelled(
    wide_df: DataFrame, id_cols: Sequence[str], label_col: str, value_col: str
) -> DataFrame:
    """Unpivot the numeric columns named by :func:`alias_with_labels`, keeping null values."""
    entries = [
        F.struct(
            F.lit(field.metadata[_LABEL_METADATA_KEY]).alias(label_col),
            F.col(quoted(field.name)).alias(value_col),
        )
        for field in wide_df.schema
        if _LABEL_METADATA_KEY in field.metadata
    ]
    array_type = f"array<struct<{label_col}: string, {value_col}: double>>"
    return wide_df.select(*id_cols, F.inline(F.array(*entries).cast(array_type)))
