"""Row filters that are simple enough for predicate pushdown."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_by_values(df: DataFrame, **filters: Any) -> DataFrame:
    """Apply an equality filter per column. Only ``None`` skips a filter; 0 and "" still apply."""
    for name, value in filters.items():
        if value is not None:
            df = df.filter(F.col(name) == value)
    return df


def filter_latest_period(df: DataFrame, period_col: str) -> DataFrame:
    """Keep the rows where ``period_col`` equals its maximum over the whole table."""
    return df.filter(F.col(period_col) == df.agg(F.max(period_col)).scalar())


def count_funnel_stages(df: DataFrame, stages: Mapping[str, Column]) -> DataFrame:
    """Count the rows remaining after each successive predicate in ``stages``, in one scan.

    Returns ``stage_no``, ``stage``, ``nb_rows`` and ``nb_dropped``, starting with stage ``raw``.
    """
    combined_predicate = F.lit(True)
    counts = [F.count_if(combined_predicate)]
    for predicate in stages.values():
        combined_predicate = combined_predicate & predicate
        counts.append(F.count_if(combined_predicate))
    stage_index = F.col("place")
    previous_count = F.coalesce(F.get("counts", stage_index - 1), "nb_rows")
    return (
        df.agg(F.array(*counts).alias("counts"))
        .select("counts", F.posexplode("counts").alias("place", "nb_rows"))
        .select(
            (stage_index + 1).alias("stage_no"),
            F.lit(["raw", *stages])[stage_index].alias("stage"),
            "nb_rows",
            (previous_count - F.col("nb_rows")).alias("nb_dropped"),
        )
    )
