"""Exact quantiles of a stored table, using a rank index instead of a full scan.

The index is an equi-depth histogram per group: each bucket stores its minimum and maximum value
and the number of preceding rows. A query looks up the buckets containing the target ranks and
reads only the values within their bounds. If the table is stored sorted by value, Parquet skips
all other row groups, so the cost scales with the number of groups rather than the number of rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygrain.functions.numbers import total
from citygrain.operators.columns import union_all
from citygrain.operators.filters import filter_by_values
from citygrain.operators.joins import (
    Lookup,
    join_summary,
    join_null_safe,
    estimate_table_bytes,
)
from citygrain.operators.ranking import running
from citygrain.runtime import Limit, checkpoint, checkpoint_and_measure

# Each bucket has fewer rows than this, not counting rows equal to its maximum value.
ROWS_PER_BUCKET = Limit("spark.citygrain.rowsPerBucket", 512)
# Maximum number of buckets to collect for scan pruning and then broadcast.
STEERING_BUCKETS = Limit("spark.citygrain.steeringBuckets", 20_000)

# Maximum value ranges per filter. Beyond this, the closest are merged to keep the filter cheap.
_MAX_RANGES = 24
# The coarse histogram uses log-scale bins about 6% wide, so it needs no value range.
_BINS_PER_LOG_UNIT = 16


@dataclass(frozen=True)
class RankIndex:
    """A table's ``rows`` and histogram ``buckets`` of its ``value`` for each prefix of ``keys``."""

    rows: DataFrame
    buckets: DataFrame
    keys: Sequence[str]
    value: str

    @classmethod
    def build(cls, df: DataFrame, keys: Sequence[str], value_col: str) -> "RankIndex":
        """Build the index, spreading skewed groups across tasks. Nulls and NaNs are excluded."""
        group_cols = ["level", *keys]
        limit = ROWS_PER_BUCKET.of(df.sparkSession)
        prefix = (
            F.when(F.col("level") > i, F.col(key)).alias(key)
            for i, key in enumerate(keys)
        )
        values = (
            df.select(*keys, F.col(value_col).cast("double").alias("value"))
            .filter("NOT isnan(value) AND value IS NOT NULL")
            .withColumn("level", F.explode(F.lit([*range(1, len(keys) + 1)])))
            .select("level", *prefix, "value")
        )
        # Leave room in each bucket for its last value range, which is never split.
        ranges = _split_value_ranges(values, group_cols, limit // 4)
        step = limit - limit // 4
        buckets = checkpoint(
            running(ranges, group_cols, ["low"], through=(F.sum, F.col("rows")))
            .withColumn("before", F.expr("through - rows"))
            .withColumn("bucket", F.expr(f"before DIV {step}"))
            .groupBy(*group_cols, "bucket")
            .agg(
                F.min("before").alias("before"),
                F.sum("rows").alias("rows"),
                F.min("low").alias("low"),
                F.max("high").alias("high"),
                F.sum("sum").alias("sum"),
            )
        )
        totals = buckets.groupBy(*group_cols).agg(
            F.sum("rows").alias("group_rows"), F.sum("sum").alias("group_sum")
        )
        # Store each bucket's quantile range as columns so that the index itself can be pruned.
        indexed = join_summary(buckets, totals, group_cols, "group_rows").selectExpr(
            "* EXCEPT (bucket, sum)",
            "(before - 1) / greatest(group_rows - 1, 1) AS from_share",
            "(before + rows) / greatest(group_rows - 1, 1) AS to_share",
        )
        return cls(df, indexed.orderBy("level", "from_share"), keys, value_col)

    def quantiles(
        self,
        keys: Sequence[str],
        probabilities: Mapping[str, float],
        count: str | None = None,
        mean: str | None = None,
        **filters: Any,
    ) -> DataFrame:
        """Compute interpolated quantiles at ``probabilities`` for each group of ``keys``.

        ``keys`` must be a prefix of the index keys. ``count`` and ``mean`` name optional output
        columns, and ``filters`` selects groups by key value. Null keys form groups. Groups with no
        values are omitted.
        """
        filter_keys = {name for name, value in filters.items() if value is not None}
        if (
            not keys
            or list(keys) != list(self.keys[: len(keys)])
            or not filter_keys <= set(keys)
        ):
            raise ValueError(f"Group and filter by the first of {', '.join(self.keys)}")
        if not all(0 <= p <= 1 for p in probabilities.values()):
            raise ValueError("A quantile lies between 0 and 1")

        buckets = _find_quantile_buckets(
            filter_by_values(self.buckets, level=len(keys), **filters),
            [*probabilities.values()],
        )
        values = filter_by_values(self.rows, **filters).selectExpr(
            *keys, f"{self.value} AS value"
        )
        limit = STEERING_BUCKETS.of(values.sparkSession)
        bounds = buckets.select("low", "high").take(limit + 1)
        if len(bounds) <= limit:
            values = values.filter(_build_range_predicate(bounds))
            buckets = F.broadcast(buckets)

        def build_rank_value_sql(slot: int) -> str:
            array = f"sort_array(collect_list(value) FILTER (WHERE slot = {slot} AND value < high))"
            offset, high = (
                f"max({col}) FILTER (WHERE slot = {slot})" for col in ("place", "high")
            )
            return f"coalesce(get({array}, int(least({offset}, {2**31 - 1}))), {high})"

        def build_quantile_column(index: int, name: str) -> Column:
            lower = build_rank_value_sql(2 * index)
            upper = build_rank_value_sql(2 * index + 1)
            fraction = f"max(part) FILTER (WHERE slot = {2 * index})"
            interpolated = f"{lower} * (1 - {fraction}) + {upper} * {fraction}"
            return F.expr(f"IF({lower} = {upper}, {lower}, {interpolated}) AS {name}")

        extra_aggs = {count: "max(group_rows)", mean: "max(group_sum / group_rows)"}
        return (
            join_null_safe(values, buckets, keys, "inner")
            .filter("value >= low AND value <= high")
            .groupBy(*keys)
            .agg(
                *(build_quantile_column(*pair) for pair in enumerate(probabilities)),
                *(
                    F.expr(f"{agg} AS {name}")
                    for name, agg in extra_aggs.items()
                    if name
                ),
            )
        )


def _find_quantile_buckets(buckets: DataFrame, probabilities: list[float]) -> DataFrame:
    """Find the bucket and offset (``place``) for each quantile's lower and upper rank ``slot``."""
    predicate = " OR ".join(
        f"from_share <= {p!r}D AND to_share >= {p!r}D" for p in probabilities
    )
    ranks = ", ".join(
        f"({round_fn}({fractional_rank}) - before AS place, {fractional_rank} % 1 AS part)"
        for fractional_rank in (f"{p!r}D * (group_rows - 1)" for p in probabilities)
        for round_fn in ("floor", "ceil")
    )
    slots = buckets.filter(predicate).selectExpr(
        "*", f"posexplode(array({ranks})) AS (slot, rank)"
    )
    return slots.select("*", "rank.*").filter("place >= 0 AND place < rows")


def _build_range_predicate(bounds: list[tuple[float, float]]) -> str:
    """Build a SQL predicate that covers all ``bounds`` and is simple enough to be pushed down."""
    ranges: list[list[float]] = []
    for low, high in sorted(bounds):
        if ranges and low <= ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], high)
        else:
            ranges.append([low, high])
    widest_gaps = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_points = sorted({0, *widest_gaps[: _MAX_RANGES - 1], len(ranges)})
    predicates = (
        f"value >= double('{ranges[start][0]!r}') AND value <= double('{ranges[end - 1][1]!r}')"
        for start, end in zip(split_points, split_points[1:])
    )
    return " OR ".join(predicates) or "false"


def _split_value_ranges(
    values: DataFrame, group_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Split each group's values into ranges with at most ``max_rows`` rows or one distinct value.

    A coarse histogram determines how finely to split each bin. Histograms are aggregated map-side,
    so only the few values in oversized ranges are shuffled individually.
    """

    def build_histogram(df: DataFrame, *bin_cols: str) -> DataFrame:
        return df.groupBy(*group_cols, *bin_cols).agg(
            F.count("*").alias("rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("value").alias("sum"),
        )

    log_bin = F.expr(f"floor(sign(value) * log1p(abs(value)) * {_BINS_PER_LOG_UNIT})")
    values = values.withColumn("_bin", log_bin)
    sub_bin = f"floor(try_divide(value - low, high - low) * ceil(2 * rows / {max(max_rows, 1)}))"
    values = join_summary(
        values, build_histogram(values, "_bin"), [*group_cols, "_bin"], "rows"
    )
    values = values.select(*group_cols, "_bin", F.expr(sub_bin).alias("_part"), "value")
    ranges, totals = checkpoint_and_measure(
        build_histogram(values, "_bin", "_part"), rows=total("rows")
    )

    is_oversized = F.expr(f"rows > {max_rows} AND low < high")
    oversized, metrics = checkpoint_and_measure(
        ranges.filter(is_oversized), size=estimate_table_bytes(ranges)
    )
    if metrics["size"]:
        share = F.col("rows") / totals["rows"]
        joined = Lookup(oversized, metrics["size"]).attach(
            values, [*group_cols, "_bin", "_part"], share
        )
        single_value_ranges = build_histogram(joined.filter(is_oversized), "value")
        ranges = union_all([ranges.filter(~is_oversized), single_value_ranges])
    return ranges.drop("_bin", "_part", "value")
