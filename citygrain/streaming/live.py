"""Incrementally updated feed tables. Results do not depend on arrival order or batching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citygrain.functions.numbers import widen_integer
from citygrain.functions.times import (
    parse_iso_timestamp,
    seconds_between,
    utc_day,
    utc_hour,
)
from citygrain.operators.columns import compute_once
from citygrain.operators.ranking import get_latest_per_key
from citygrain.operators.sessions import merge_intervals, find_event_runs, to_intervals
from citygrain.operators.spatial import ZoneIndex
from citygrain.settings import DISTRICT_COL
from citygrain.sources.warehouse import Warehouse
from citygrain.streaming.merge import LiveTable, UpsertTable
from citygrain.streaming.polls import (
    BIKES,
    COUNTERS,
    get_valid_polls,
    is_valid_poll,
    explode_records,
    parse_typed_records,
)
from citygrain.streaming.snapshots import (
    STATION_COUNTS,
    record_position,
    station_columns,
)

# Maximum gap between two polls that still counts as continuous coverage.
MAX_GAP_S = 120
DAILY_TOTALS = "counter_daily_totals"

_RECORD_ORDER = ("polled_at", "poll_id", "record_no")
_STATE_COUNTS = ("velos_dispo", "places_dispo", "capacite")


def build_station_state(polls: DataFrame, warehouse: Warehouse) -> UpsertTable:
    """Build an upsert table holding the latest record for each bike station."""

    def extract_changes(batch_df: DataFrame) -> DataFrame:
        fields = (STATION_COUNTS[name] for name in _STATE_COUNTS)
        return (
            _parse_feed_records(batch_df, BIKES, "stationcode", "name", *fields)
            .select(*station_columns(*_STATE_COUNTS), *_RECORD_ORDER)
            .filter(F.col("id").isNotNull())
        )

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, ["id"], _RECORD_ORDER)

    return UpsertTable(warehouse, "station_state", polls, extract_changes, deduplicate)


def select_current_state(state_df: DataFrame) -> DataFrame:
    """Return the stored station state without its internal columns."""
    return state_df.select("id", "nom", *_STATE_COUNTS, "polled_at", "poll_id")


def build_hourly_availability(
    polls: DataFrame, warehouse: Warehouse, districts: ZoneIndex
) -> LiveTable:
    """Build a live table of bike availability per UTC hour and district.

    Each row holds the reading count, the count of readings with no bikes and the mean number of
    bikes. Readings that match no district are grouped under a null district.
    """

    def extract_changes(batch_df: DataFrame) -> DataFrame:
        bikes_available = F.col("record.numbikesavailable")
        readings = (
            _parse_feed_records(batch_df, BIKES, "numbikesavailable", "coordonnees_geo")
            .filter(bikes_available.isNotNull())
            .select(
                utc_day("polled_at").alias("day"),
                utc_hour("polled_at").alias("hour_start"),
                F.lit(1).alias("nb_readings"),
                (bikes_available == 0).cast("int").alias("nb_empty"),
                widen_integer(bikes_available).alias("total_velos"),
                *record_position(),
            )
        )
        return districts.tag_points_once(readings)

    def aggregate(df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in ("nb_readings", "nb_empty", "total_velos")
        )
        hourly_df = df.groupBy("day", "hour_start", DISTRICT_COL).agg(*sums)
        return hourly_df.withColumn(
            "velos_moyen", F.expr("double(total_velos) / nb_readings")
        )

    return LiveTable(
        warehouse, "hourly_bike_availability", polls, extract_changes, aggregate, "day"
    )


def build_counter_readings(polls: DataFrame, warehouse: Warehouse) -> LiveTable:
    """Build a live table of each hourly reading's latest value, with a daily totals rollup.

    The same reading appears in many polls, with varying UTC offsets, and may be revised.
    """

    def extract_changes(batch_df: DataFrame) -> DataFrame:
        records = _parse_feed_records(
            batch_df, COUNTERS, "id_compteur", "date", "comptage_horaire"
        )
        return (
            compute_once(records, read_at=parse_iso_timestamp(F.col("record.date")))
            .select(
                utc_day("read_at").alias("jour"),
                "record.id_compteur",
                "read_at",
                "record.comptage_horaire",
                *_RECORD_ORDER,
            )
            .dropna()
        )

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, ["jour", "id_compteur", "read_at"], _RECORD_ORDER)

    def compute_daily_totals(readings: DataFrame) -> DataFrame:
        return readings.groupBy("id_compteur", "jour").agg(
            F.count("*").alias("nb_readings"),
            F.sum(widen_integer("comptage_horaire"))
            .try_cast("bigint")
            .alias("total_passages"),
            F.max("comptage_horaire").alias("peak_passages"),
        )

    rollups = {DAILY_TOTALS: compute_daily_totals}
    return LiveTable(
        warehouse,
        "counter_readings",
        polls,
        extract_changes,
        deduplicate,
        "jour",
        rollups,
    )


def build_feed_coverage(
    polls: DataFrame, warehouse: Warehouse, max_gap_s: int = MAX_GAP_S
) -> LiveTable:
    """Build a live table of continuous valid-poll runs per feed, partitioned by UTC start day."""

    def extract_changes(batch_df: DataFrame) -> DataFrame:
        intervals = to_intervals(
            batch_df.filter(is_valid_poll()), "feed", "polled_at", max_gap_s
        )
        return intervals.withColumn("day", utc_day("start"))

    def merge_runs(df: DataFrame) -> DataFrame:
        return merge_intervals(df, ["feed", "day"], max_gap_s)

    return LiveTable(
        warehouse, "feed_coverage", polls, extract_changes, merge_runs, "day"
    )


def find_feed_outages(coverage: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Merge coverage runs across day boundaries and add the duration of each preceding outage."""
    previous_end = F.lag("end").over(Window.partitionBy("feed").orderBy("start"))
    return merge_intervals(coverage, ["feed"], max_gap_s).select(
        "feed",
        F.col("start").alias("run_start"),
        F.col("end").alias("run_end"),
        F.col("nb_events").alias("nb_polls"),
        seconds_between(previous_end, "start").alias("outage_before_s"),
    )


def find_station_empty_periods(
    polls: DataFrame, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Find the periods in which each station reported no bikes, over a full batch of polls."""
    readings = (
        _parse_feed_records(polls, BIKES, "stationcode", "numbikesavailable")
        .select(
            F.col("record.stationcode").alias("id"),
            "record.numbikesavailable",
            *_RECORD_ORDER,
        )
        .dropna()
    )
    runs = find_event_runs(
        readings, "id", _RECORD_ORDER, F.col("numbikesavailable") == 0, max_gap_s
    )
    return runs.toDF("id", "first_poll_id", "spell_start", "spell_end", "nb_readings")


def _parse_feed_records(polls: DataFrame, feed: str, *fields: str) -> DataFrame:
    return explode_records(get_valid_polls(polls, feed, parse_typed_records(*fields)))
