"""Snapshots of each valid poll, and views of the latest one. Missing counts default to 0."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygrain.functions.numbers import widen_integer
from citygrain.streaming.polls import (
    AIR,
    BIKES,
    COUNTERS,
    get_valid_polls,
    get_latest_valid_poll,
    explode_records,
    parse_typed_records,
    parse_raw_records,
)

# Maximum records in a bike or counter history document. Its totals cover the whole response.
SNAPSHOT_RECORDS = 20
CURRENT_AIR_RECORDS = 10

COUNTER_FIELDS = (
    "id_compteur",
    "nom_compteur",
    "date",
    "comptage_horaire",
    "coordonnees_geo",
)
# Maps each published station count column to its source record field.
STATION_COUNTS = {
    "velos_dispo": "numbikesavailable",
    "places_dispo": "numdocksavailable",
    "capacite": "capacity",
    "mecanique": "mechanical",
    "electrique": "ebike",
}


def bike_snapshots(polls: DataFrame) -> DataFrame:
    """Return each valid poll's station count, available bikes and e-bikes, and first stations."""
    records = parse_typed_records(
        "stationcode", "name", "numbikesavailable", "numdocksavailable", "ebike"
    )
    return get_valid_polls(polls, BIKES, records).select(
        "poll_id",
        "polled_at",
        _record_count().alias("nb_stations"),
        _sum_over_records("numbikesavailable").alias("total_velos_dispo"),
        _sum_over_records("ebike").alias("total_electriques"),
        F.transform(
            F.slice("records", 1, SNAPSHOT_RECORDS),
            lambda station: F.struct(
                station["stationcode"].alias("id"),
                station["name"].alias("nom"),
                F.zeroifnull(station["numbikesavailable"]).alias("velos"),
                F.zeroifnull(station["numdocksavailable"]).alias("places"),
            ),
        ).alias("snapshot"),
    )


def air_snapshots(polls: DataFrame) -> DataFrame:
    """Return each valid poll's records as JSON strings, since they have no fixed schema."""
    return get_valid_polls(polls, AIR, parse_raw_records()).select(
        "poll_id",
        "polled_at",
        _record_count().alias("nb_records"),
        F.col("records").alias("data"),
    )


def counter_snapshots(polls: DataFrame) -> DataFrame:
    """Return each valid poll's reading count, total traffic count and first readings."""
    return get_valid_polls(
        polls, COUNTERS, parse_typed_records(*COUNTER_FIELDS)
    ).select(
        "poll_id",
        "polled_at",
        _record_count().alias("nb_compteurs"),
        _sum_over_records("comptage_horaire").alias("total_passages"),
        F.slice("records", 1, SNAPSHOT_RECORDS).alias("data"),
    )


def current_bike_stations(polls: DataFrame) -> DataFrame:
    """Return the stations from the latest valid response, in response order."""
    string_fields = ["stationcode", "name", "nom_arrondissement_communes"]
    records = parse_typed_records(
        *string_fields, *STATION_COUNTS.values(), "coordonnees_geo"
    )
    return explode_records(get_latest_valid_poll(polls, BIKES, records)).select(
        "record_no",
        "polled_at",
        *station_columns(*STATION_COUNTS),
        *record_position(),
        F.col("record.nom_arrondissement_communes").alias("arrondissement"),
    )


def current_air_records(polls: DataFrame) -> DataFrame:
    """Return the first records from the latest valid response as JSON strings."""
    return (
        explode_records(get_latest_valid_poll(polls, AIR, parse_raw_records()))
        .filter(F.col("record_no") <= CURRENT_AIR_RECORDS)
        .select(
            "record_no", "poll_id", "polled_at", F.col("record").alias("record_json")
        )
    )


def current_counters(polls: DataFrame) -> DataFrame:
    """Return the readings from the latest valid response. Missing counts stay null here."""
    return explode_records(
        get_latest_valid_poll(polls, COUNTERS, parse_typed_records(*COUNTER_FIELDS))
    ).select(
        "record_no",
        "polled_at",
        "record.id_compteur",
        "record.nom_compteur",
        "record.date",
        "record.comptage_horaire",
        *record_position(),
    )


def station_columns(*count_names: str) -> list[Column]:
    """Extract the station ID, name and requested counts from the ``record`` column."""
    return [
        F.col("record.stationcode").alias("id"),
        F.col("record.name").alias("nom"),
        *(
            F.zeroifnull(f"record.{STATION_COUNTS[name]}").alias(name)
            for name in count_names
        ),
    ]


def record_position() -> list[Column]:
    """Extract ``longitude`` and ``latitude`` from the ``record`` column."""
    position = F.col("record.coordonnees_geo")
    return [position["lon"].alias("longitude"), position["lat"].alias("latitude")]


def _record_count() -> Column:
    return F.array_size("records").cast("long")


def _sum_over_records(field: str) -> Column:
    """Sum ``field``, returning null on 64-bit overflow so bad values cannot fail the stream."""
    values = F.array_compact(f"records.{field}")
    total = F.aggregate(values, widen_integer(F.lit(0)), lambda acc, value: acc + value)
    return total.try_cast("bigint")
