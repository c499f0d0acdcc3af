"""Ranking, running totals and latest-row selection for groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from citygrain.operators.columns import union_all
from citygrain.runtime import checkpoint

# An aggregate function that can merge its own partial results (such as sum), and its input column.
Accumulation = tuple[Callable[[str], Column], Column]


def running(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    **aggs: Accumulation
) -> DataFrame:
    """Add the cumulative ``aggs`` within each group, up to and including the current row.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned about
    evenly, regardless of group boundaries. Each partition is aggregated, then seeded with an offset
    row holding the total of the preceding partitions. Null keys form groups; ties are ordered
    arbitrarily.
    """
    partitioned = checkpoint(
        df.withColumns({name: value for name, (_, value) in aggs.items()})
        .repartitionByRange(*group_cols, *order)
        .withColumn("_range", F.spark_partition_id())
    )

    def accumulate_over(window: WindowSpec) -> dict[str, Column]:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            name: agg_fn(name).over(running_window)
            for name, (agg_fn, _) in aggs.items()
        }

    group_window = Window.partitionBy(*group_cols).orderBy("_range")
    offsets = (
        partitioned.groupBy("_range", *group_cols)
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items()))
        .withColumns(
            {
                **accumulate_over(group_window),
                "_range": F.lead("_range").over(group_window),
            }
        )
        .filter("_range IS NOT NULL")
        .withColumn("_carried", F.lit(True))
    )
    local_window = Window.partitionBy("_range", *group_cols).orderBy(
        F.desc_nulls_last("_carried"), *order
    )
    return (
        union_all([partitioned, offsets])
        .withColumns(accumulate_over(local_window))
        .filter("_carried IS NULL")
        .drop("_range", "_carried")
    )


def rank_within_groups(
    df: DataFrame,
    group_col: str,
    order: Sequence[Column],
    top_n: int | Mapping[str, int] | None = None,
    rank_col: str = "ranking",
) -> DataFrame:
    """Rank the rows of each group from 1 and keep the first ``top_n``, which may vary by group.

    Scales to groups of any size. With a limit, Spark applies it to each group before the shuffle;
    without one, the rank is computed as a :func:`running` count.
    """
    if top_n is None:
        return running(df, [group_col], order, **{rank_col: (F.sum, F.lit(1))})
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    )
    if isinstance(top_n, int):
        return ranked.filter(F.col(rank_col) <= top_n)
    limits = F.create_map(*(F.lit(item) for pair in top_n.items() for item in pair))
    return ranked.filter(F.col(rank_col) <= max(top_n.values())).filter(
        F.col(rank_col) <= limits[F.col(group_col)]
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` per key, pre-aggregating before the shuffle."""
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *other_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*")
