"""GeoJSON import and export.

A layer is written as multiple FeatureCollections of bounded size, or as one feature per line. Both
layouts are read in parallel. Features are handled as JSON strings throughout, so their properties
need no schema and round-trip unchanged.
"""

import json
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrain.functions.geometry import to_geojson
from citygrain.functions.json import KEEP_NULLS, parse_strict
from citygrain.operators.columns import compute_once, union_all
from citygrain.sources.feature_texts import read_feature_texts
from citygrain.sources.ranges import FileSplits

_FEATURE_SCHEMA = "struct<id: variant, properties: string, geometry: string>"
# GIS tools rely on the file extension, which only Spark's CSV writer can set. These two control
# characters never occur in JSON, so using them makes the writer output a single column verbatim.
_RAW_TEXT_OPTIONS = {
    "extension": "json",
    "sep": "\x01",
    "quote": "\x02",
    "escape": "\x02",
}


def build_feature(
    properties: Column, geometry: Column, feature_id: Column | None = None
) -> Column:
    """Build a Feature JSON string from JSON properties and geometry and an optional numeric id."""
    members = {} if feature_id is None else {"id": feature_id.cast("string")}
    members |= {"properties": properties, "geometry": geometry}
    parts = (
        F.concat(F.lit(f',"{name}":'), F.coalesce(text, F.lit("null")))
        for name, text in members.items()
    )
    return F.concat(F.lit('{"type":"Feature"'), *parts, F.lit("}"))


def feature_from_columns(
    *properties: Column | str, geometry: str = "geometry"
) -> Column:
    """Build a Feature with the given columns as its properties, preserving null fields."""
    return build_feature(
        F.to_json(F.struct(*properties), KEEP_NULLS), to_geojson(geometry)
    )


def feature_from_json(feature_id: str, props_json: str, geom_json: str) -> Column:
    """Build a Feature from JSON string columns. Anything but a single valid object becomes null."""

    def sanitize_json(text: Column) -> Column:
        # Valid JSON has line breaks only between tokens, so they are safe to replace.
        return F.when(
            parse_strict(text).isNotNull(), F.regexp_replace(text, r"[\r\n]", " ")
        )

    return build_feature(
        sanitize_json(F.col(props_json)),
        sanitize_json(F.col(geom_json)),
        F.col(feature_id),
    )


def write_feature_collections(
    df: DataFrame, path: str, *, partition_by: str | None = None, mode: str = "error"
) -> None:
    """Write the ``feature`` column as FeatureCollection files.

    Each Arrow batch becomes one file, which bounds file size without a shuffle. Row order is
    preserved. With ``partition_by``, each value of that string column gets a partition folder and
    is used as the collection ``name``. Sort within partitions by that column first; otherwise every
    change of value starts a new file.
    """
    partition_cols = [partition_by] if partition_by else []
    schema = pa.schema(dict.fromkeys(["feature", *partition_cols], pa.string()))

    def build_collection(name: str | None, features: Iterator[dict]) -> pa.RecordBatch:
        name_json = "" if name is None else f'"name":{json.dumps(name)},'
        features_json = ",".join(row["feature"] for row in features)
        text = f'{{"type":"FeatureCollection",{name_json}"features":[{features_json}]}}'
        return pa.RecordBatch.from_pylist(
            [{"feature": text, partition_by: name}], schema
        )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        needs_empty_collection = (
            not partition_cols and TaskContext.get().partitionId() == 0
        )
        for batch in batches:
            needs_empty_collection = False
            for group in groupby(batch.to_pylist(), lambda row: row.get(partition_by)):
                yield build_collection(*group)
        if needs_empty_collection:
            yield build_collection(None, iter(()))

    # Without partition columns, Spark always writes a file for partition 0. That partition must
    # exist and yield a collection even when empty, or the file would not be valid GeoJSON.
    empty_df = df.sparkSession.range(1, numPartitions=1).filter("id < 0").drop("id")
    features_df = df.select("feature", *partition_cols)
    features_df = features_df if partition_cols else union_all([features_df, empty_df])
    writer = features_df.mapInArrow(
        serialize_batches, features_df.schema.toNullable()
    ).write.partitionBy(partition_cols)
    writer.options(
        **_RAW_TEXT_OPTIONS, maxRecordsPerFile=1, partitionOverwriteMode="static"
    ).csv(path, mode)


def write_feature_lines(df: DataFrame, path: str, *, mode: str = "error") -> None:
    """Write one ``feature`` per line, so that even a single large file is splittable."""
    df.select("feature").write.options(**_RAW_TEXT_OPTIONS).csv(path, mode)


def read_features(
    spark: SparkSession,
    path: str,
    *,
    one_per_line: bool = False,
    label: str | None = None,
    number: str | None = None,
) -> DataFrame:
    """Read one row per Feature, with ``feature_id``, ``props_json`` and ``geom_json`` columns.

    ``feature_id`` is the Feature's id if that is an integer. ``label`` and ``number`` name optional
    columns for the collection name and the 1-based position in the collection. Geometry types may
    be mixed and properties may differ between features. A malformed file fails the job.

    An uncompressed collection of any size is read in parallel, with each task buffering at most a
    megabyte or one feature. A compressed collection is streamed by a single task.
    """
    if one_per_line:
        texts = spark.read.text(path, recursiveFileLookup=True).select(
            F.expr("string(NULL) AS name"),
            F.expr("bigint(NULL) AS record_no"),
            F.ltrim("value", F.lit("\ufeff")).alias("text"),
        )
    else:
        texts = read_feature_texts(FileSplits(spark, [path]))
    wrapped_json = F.concat(F.lit('{"features":['), "text", F.lit("]}"))
    parsed = F.from_json(
        wrapped_json, f"features array<{_FEATURE_SCHEMA}>", {"mode": "FAILFAST"}
    )
    features = compute_once(texts, content=parsed).select(
        "name", "record_no", F.inline("content.features")
    )
    return features.select(
        F.try_variant_get("id", "$", "bigint").alias("feature_id"),
        *([F.col("name").alias(label)] if label else []),
        F.col("properties").alias("props_json"),
        F.col("geometry").alias("geom_json"),
        *([F.col("record_no").alias(number)] if number else []),
    )
