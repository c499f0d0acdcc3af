"""Exact medians for groups of any size.

Spark's ``median`` holds all distinct values of a group in one task, which fails once a single
district has billions of sales. This module uses histogram-based selection instead: it finds the
bucket containing each group's middle rank and subdivides only that bucket until the middle values
are known. Histograms are aggregated map-side, so a skewed group costs no more than any other and
no task receives more than one histogram's worth of its data.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citygrain.functions.numbers import nan_to_null
from citygrain.operators.columns import named, union_all
from citygrain.operators.joins import Lookup, estimate_table_bytes
from citygrain.runtime import Limit, checkpoint, checkpoint_and_measure

# Number of buckets that each refinement pass splits a group's median bucket into.
MEDIAN_BUCKETS = Limit("spark.citygrain.medianBuckets", 250_000)

# The first histogram uses log-scale buckets about 1.6% wide, so it needs no value range.
_BUCKETS_PER_LOG_UNIT = 64
# Sentinel measure index for the row that holds a group's non-median aggregates.
_WHOLE_ROW = -1


def aggregate_with_medians(
    df: DataFrame,
    keys: Sequence[str],
    medians: Mapping[str, Column | str],
    count: str | None = None,
    mean: str | None = None,
    **aggs: Column,
) -> DataFrame:
    """Return one row per group with exact interpolated ``medians``, followed by ``aggs``.

    Each median ignores nulls and NaNs in its own input. ``count`` and ``mean`` name optional output
    columns for the first median's input, derived from its histogram at no extra cost. Null keys
    form groups, and empty ``keys`` produce exactly one row.

    ``df`` is scanned twice, plus once for ``aggs``, so checkpoint it if it is expensive to compute.
    """
    values = F.array(*(nan_to_null(value).cast("double") for value in medians.values()))
    observations = df.select(*keys, F.posexplode(values).alias("_measure", "_value"))
    results = [_select_medians(observations, [*keys, "_measure"])]
    if aggs:
        results.append(
            df.groupBy(*keys).agg(F.lit(_WHOLE_ROW).alias("_measure"), *named(aggs))
        )

    def get_statistic(measure: int, column: str) -> Column:
        return F.first(
            F.when(F.col("_measure") == measure, F.col(column)), ignorenulls=True
        )

    return (
        union_all(results)
        .groupBy(*keys)
        .agg(
            *(
                get_statistic(index, "_median").alias(name)
                for index, name in enumerate(medians)
            ),
            *(
                [F.zeroifnull(get_statistic(0, "_values")).alias(count)]
                if count
                else []
            ),
            *([get_statistic(0, "_mean").alias(mean)] if mean else []),
            *(get_statistic(_WHOLE_ROW, name).alias(name) for name in aggs),
        )
    )


def _select_medians(observations: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute each group's ``_median``, ``_values`` count and ``_mean``, possibly across rows."""
    num_buckets = MEDIAN_BUCKETS.of(observations.sparkSession)
    log_bucket = F.expr(
        f"floor(sign(_value) * log1p(abs(_value)) * {_BUCKETS_PER_LOG_UNIT})"
    )
    mean = F.try_divide(F.sum("_sum").over(Window.partitionBy(*group_cols)), "_size")
    histogram = (
        _build_histogram(
            observations, group_cols, log_bucket, {"_sum": F.sum("_value")}
        )
        .withColumns({"_values": F.col("_size"), "_mean": mean})
        .selectExpr(
            "* EXCEPT (_sum)", "(_size + 1) DIV 2 AS _rank", "_size % 2 = 0 AS _even"
        )
    )
    refined_bucket = F.expr(
        f"IF(_count <= {num_buckets}, _value, floor((_value - _low) / (_high - _low) * {num_buckets}))"
    )
    rank_aggs = {"_rank": F.first("_rank"), "_even": F.first("_even")}
    pass_results = []
    while True:
        median_buckets = _find_median_bucket(histogram, group_cols)
        median_buckets, metrics = checkpoint_and_measure(
            median_buckets,
            size=estimate_table_bytes(median_buckets),
            rows=F.sum("_size"),
            widest=F.expr("max(IF(_median IS NULL, _count, NULL))"),
        )
        pass_results.append(median_buckets)
        if not metrics["widest"]:
            return union_all(pass_results)

        bucket_lookup = Lookup(median_buckets.drop("_values", "_mean"), metrics["size"])
        observations = bucket_lookup.attach(
            observations.filter("_value IS NOT NULL").select(*group_cols, "_value"),
            group_cols,
            share=F.col("_size") / metrics["rows"],
        ).filter("_median IS NULL AND _value >= _low AND _value <= _high")
        # Once every bucket is split by value, the next pass resolves all groups and can stay lazy.
        is_last_pass = metrics["widest"] <= num_buckets
        if not is_last_pass:
            observations = checkpoint(observations)
        histogram = _build_histogram(
            observations, group_cols, refined_bucket, rank_aggs
        )
        if is_last_pass:
            return union_all(
                [*pass_results, _find_median_bucket(histogram, group_cols)]
            )


def _build_histogram(
    observations: DataFrame,
    group_cols: list[str],
    bucket: Column,
    aggs: Mapping[str, Column],
) -> DataFrame:
    """Compute each bucket's ``_count``, ``_low`` and ``_high``, and the ``_size`` of its group."""
    return (
        observations.groupBy(*group_cols, bucket.alias("_bucket"))
        .agg(
            F.count("_value").alias("_count"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
            *named(aggs),
        )
        .withColumn("_size", F.sum("_count").over(Window.partitionBy(*group_cols)))
    )


def _find_median_bucket(histogram: DataFrame, group_cols: list[str]) -> DataFrame:
    """Find the bucket containing each group's lower median and make ``_rank`` relative to it.

    ``_median`` is set when the bucket bounds already determine both middle values. A group with no
    values keeps its single empty bucket.
    """
    window = Window.partitionBy(*group_cols).orderBy("_low")
    preceding_count = F.sum("_count").over(window) - F.col("_count")
    median = F.expr("""CASE
        WHEN _rank = _count AND _even THEN _high / 2 + _next / 2
        WHEN _rank = _count OR _low = _high THEN _high END""")
    return (
        histogram.withColumns(
            {
                "_rank": F.col("_rank") - preceding_count,
                "_next": F.lead("_low").over(window),
            }
        )
        .filter("_rank >= 1 AND _rank <= _count OR _size = 0")
        .withColumn("_median", median)
        .drop("_bucket", "_next")
    )
