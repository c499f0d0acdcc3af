"""Validate and parse landed feed responses, for both batch and streaming DataFrames.

A poll is *valid* if its payload is exactly one well-formed JSON object whose ``results`` is an
array, null or absent. Malformed values within a record parse as null and never invalidate the poll.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygrain.functions.json import parse_strict, raw_array_items, with_value
from citygrain.operators.columns import compute_once
from citygrain.runtime import checkpoint_and_measure

BIKES, AIR, COUNTERS = "bikes", "air", "counters"

# Record field types for the bike and counter feeds. Air records have no fixed schema.
FIELD_TYPES = {
    "stationcode": "string",
    "name": "string",
    "nom_arrondissement_communes": "string",
    "capacity": "bigint",
    "numbikesavailable": "bigint",
    "numdocksavailable": "bigint",
    "mechanical": "bigint",
    "ebike": "bigint",
    "id_compteur": "string",
    "nom_compteur": "string",
    "date": "string",
    "comptage_horaire": "bigint",
    "coordonnees_geo": "struct<lon: double, lat: double>",
}

# Number of recent polls to check first when looking for the latest valid poll.
_RECENT_POLLS = 32
_OVERSIZED_NUMBER_PATTERN = "[0-9](?:[eE][-+]?[0-9]|[0-9.]{37})"


def _parse_results(record_type: str) -> Column:
    """Parse the payload's records, returning null for an invalid poll or any type mismatch."""
    response = parse_strict(F.col("payload"), f"results: array<{record_type}>")
    return with_value(
        response,
        lambda body: F.when(body.isNotNull(), F.coalesce(body["results"], F.array())),
    )


def parse_raw_records() -> Column:
    """Parse the records into JSON strings, returning null for an invalid poll."""
    payload = F.col("payload")
    json_records = F.transform(
        _parse_results("variant"),
        lambda record: F.coalesce(F.to_json(record), F.lit("null")),
    )
    # Variant parsing is fast, but rejects objects with duplicate keys and rounds oversized numbers.
    return F.coalesce(
        F.when(~payload.rlike(_OVERSIZED_NUMBER_PATTERN), json_records),
        F.when(
            _parse_results("string").isNotNull(), raw_array_items(payload, "results")
        ),
    )


def parse_typed_records(*fields: str) -> Column:
    """Parse the records into structs of ``fields``, returning null for an invalid poll.

    A payload that matches the schema is parsed once. On a type mismatch it is parsed again record
    by record, so only the mistyped value becomes null.
    """
    record_type = (
        f"struct<{', '.join(f'{name}: {FIELD_TYPES[name]}' for name in fields)}>"
    )
    fallback = F.transform(
        parse_raw_records(), lambda text: F.from_json(text, record_type)
    )
    return F.coalesce(_parse_results(record_type), fallback)


def is_valid_poll() -> Column:
    """Return whether a poll is valid. Records are not materialized if they are all objects."""
    return _parse_results("struct<>").isNotNull() | _parse_results("string").isNotNull()


def get_valid_polls(polls: DataFrame, feed: str, records: Column) -> DataFrame:
    """Return ``poll_id``, ``polled_at`` and ``records`` for each valid poll of a feed."""
    parsed_df = compute_once(polls.filter(F.col("feed") == feed), records=records)
    return parsed_df.filter(F.col("records").isNotNull()).select(
        "poll_id", "polled_at", "records"
    )


def failed_polls(polls: DataFrame) -> DataFrame:
    """Return the invalid polls of all feeds, with their raw payload and a rejection ``reason``."""
    reason = F.when(F.col("payload").isNull(), "no_response").otherwise("bad_body")
    return polls.filter(~is_valid_poll()).select(
        "poll_id", "feed", "polled_at", reason.alias("reason"), "payload"
    )


def explode_records(polls: DataFrame) -> DataFrame:
    """Explode valid polls into one row per ``record``, with a 1-based ``record_no``."""
    df = polls.select(
        "poll_id", "polled_at", F.posexplode("records").alias("record_no", "record")
    )
    return df.withColumn("record_no", F.col("record_no") + 1)


def get_latest_valid_poll(polls: DataFrame, feed: str, records: Column) -> DataFrame:
    """Return a feed's latest valid poll, if any, breaking ties by the highest ``poll_id``.

    The most recent polls are selected by timestamp alone and parsed first. The rest of the feed is
    parsed only if all of those are invalid.
    """
    polls = polls.filter(F.col("feed") == feed)
    recent_df = (
        polls.select("polled_at").orderBy(F.desc("polled_at")).limit(_RECENT_POLLS)
    )
    (since,) = recent_df.agg(F.unix_micros(F.min("polled_at"))).first()
    for candidates in (
        polls.filter(F.col("polled_at") >= F.timestamp_micros(F.lit(since))),
        polls,
    ):
        sorted_df = get_valid_polls(candidates, feed, records).orderBy(
            F.desc("polled_at"), F.desc("poll_id")
        )
        latest_df, metrics = checkpoint_and_measure(
            sorted_df.limit(1), polls=F.count("*")
        )
        if metrics["polls"]:
            break
    return latest_df
