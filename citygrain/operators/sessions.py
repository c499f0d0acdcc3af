"""Gap-based sessionization that avoids sorting a key's entire event history in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citygrain.functions.times import seconds_between, time_bucket

# Length of the time slices that partition a key's events, as a multiple of the maximum gap.
_GAPS_PER_SLICE = 5


def to_intervals(
    events: DataFrame, key: str, time_col: str, max_gap_s: int
) -> DataFrame:
    """Aggregate events to ``start``, ``end`` and ``nb_events`` per key and ``max_gap_s`` bucket.

    Events in one time bucket always belong to the same run, so no run boundary is lost. The output
    size grows with the time span, not with the number of events.
    """
    return (
        events.groupBy(key, time_bucket(time_col, max_gap_s).alias("_period"))
        .agg(
            F.min(time_col).alias("start"),
            F.max(time_col).alias("end"),
            F.count("*").alias("nb_events"),
        )
        .drop("_period")
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap_s: int
) -> DataFrame:
    """Merge the intervals of each key that overlap or are at most ``max_gap_s`` apart."""
    key_window = Window.partitionBy(*keys).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_breaks", seconds_between(max_previous_end, "start") > max_gap_s
        )
        .withColumn("_run", F.count_if("_breaks").over(key_window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("nb_events").alias("nb_events"),
        )
        .drop("_run")
    )


def find_event_runs(
    events: DataFrame,
    key: str,
    order_cols: tuple[str, str, str],
    condition: Column,
    max_gap_s: int,
) -> DataFrame:
    """Find the maximal runs of each key's consecutive events that satisfy ``condition``.

    ``order_cols`` names the timestamp, event id and revision columns; events are deduplicated to
    their latest revision. A gap above ``max_gap_s`` also ends a run. Returns ``key``,
    ``first_id``, ``start``, ``end`` and ``nb_events``.

    Runs are first found within short time slices. Only those that include their slice's first or
    last event, at most two per slice, are then partitioned by key alone and merged across slices.
    """
    time_col, event_id_col, _ = order_cols
    slice_window = Window.partitionBy(key, "_slice").orderBy(*order_cols)
    continues_run = F.lag("_holds").over(slice_window) & (
        seconds_between(F.lag(time_col).over(slice_window), time_col) <= max_gap_s
    )
    partial_runs = (
        events.withColumns(
            {
                "_slice": time_bucket(time_col, max_gap_s * _GAPS_PER_SLICE),
                "_holds": condition,
            }
        )
        .withColumn(
            "_revised",
            F.lead(event_id_col).over(slice_window).eqNullSafe(F.col(event_id_col)),
        )
        .filter("NOT _revised")
        .withColumns(
            {
                "_opens": F.lag(time_col).over(slice_window).isNull(),
                "_closes": F.lead(time_col).over(slice_window).isNull(),
                "_breaks": ~continues_run.eqNullSafe(True),
            }
        )
        .withColumn("_piece", F.count_if("_breaks").over(slice_window))
        .filter("_holds")
        .groupBy(key, "_slice", "_piece")
        .agg(
            F.max("_opens").alias("_opens"),
            F.max("_closes").alias("_closes"),
            F.max(F.when(F.col("_breaks"), F.col(event_id_col))).alias("first_id"),
            F.min(time_col).alias("start"),
            F.max(time_col).alias("end"),
            F.count("*").alias("nb_events"),
        )
        .withColumn("_lane", F.expr("IF(_opens OR _closes, NULL, _slice)"))
    )

    merge_window = Window.partitionBy(key, "_lane").orderBy("_slice", "_piece")
    merges_with_previous = (
        F.col("_opens")
        & F.lag("_closes").over(merge_window)
        & (seconds_between(F.lag("end").over(merge_window), "start") <= max_gap_s)
    )
    return (
        partial_runs.withColumn("_breaks", ~merges_with_previous.eqNullSafe(True))
        .withColumn("_spell", F.count_if("_breaks").over(merge_window))
        .groupBy(key, "_lane", "_spell")
        .agg(
            F.max(F.when(F.col("_breaks"), F.col("first_id"))).alias("first_id"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("nb_events").alias("nb_events"),
        )
        .drop("_lane", "_spell")
    )
