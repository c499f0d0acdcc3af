import gzip
import json
import math
import struct
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from citygrain.errors import DuplicateKeyError, SourceError
from citygrain.functions import geometry
from citygrain.plans.cleaning.places import describe_features
from citygrain.sources import delimited, documents, geojson, jdbc
from citygrain.sources.raw import SCHEMAS, RawTables
from citygrain.sources.shapefile import read_shapefile
from citygrain.sources.warehouse import Warehouse
from tests.support import (
    make_df,
    append_raw_rows,
    physical_plan,
    session_conf,
    collect_sorted,
    write_shapefile,
)


@pytest.mark.parametrize(("sep", "compression"), [(",", "gzip"), (";", "none")])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, sep, compression):
    texts = [
        'a,b;"c"',
        " padded ",
        "two\nlines",
        "cr\rlf\r\n",
        "été",
        "#hash",
        "back\\",
        '"',
        "007",
        "NA",
    ]
    rows = [(text, 0.1 + i, i) for i, text in enumerate(texts)] + [
        (None, None, None),
        ("x", math.inf, 0),
    ]
    schema = "text string, amount double, rooms int"
    df = make_df(spark, [*rows, ("", math.nan, 1)], schema)
    delimited.write_csv(
        df.repartition(3), str(tmp_path / "csv"), sep=sep, compression=compression
    )
    loaded = delimited.read_delimited(spark, str(tmp_path / "csv"), schema, sep=sep)
    assert collect_sorted(loaded) == collect_sorted(
        make_df(spark, [*rows, (None, None, 1)], schema)
    )


def test_csv_columns_are_resolved_by_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\ufeffAnnée;unused;Code n.1\n2021.0;x;007\nNA;y;2A\n", encoding="utf-8"
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress("Code n.1;Année\r\n75;2022\r\n".encode())
    )
    paths = [str(tmp_path / name) for name in ("a.csv", "b.csv.gz")]
    options = {"sep": ";", "headers": {"Année": "year", "Code n.1": "code"}}
    loaded = delimited.read_delimited(spark, paths, "code string, year int", **options)
    assert collect_sorted(loaded) == [("007", 2021), ("2A", None), ("75", 2022)]

    extra_column_schema = "code string, absent int"
    subset = delimited.read_delimited(
        spark, paths[1], extra_column_schema, columns=["code"], **options
    )
    assert collect_sorted(subset) == [("75",)]
    with pytest.raises(SourceError, match="absent"):
        delimited.read_delimited(spark, paths, extra_column_schema, **options)


def test_csv_directory_supports_mixed_column_orders_and_line_endings(spark, tmp_path):
    (tmp_path / "a [1].csv").write_bytes(
        b'n,text\r\n1,"two\r\n\nlines"\r\n\r\n2,plain\r\n3,\r\n\r\n'
    )
    (tmp_path / "b.csv").write_bytes(
        '\ufeff"text","n"\n"x","4.0"\n\ny,"4,5"\r\nz,1e10\n'.encode()
    )
    (tmp_path / "c.csv").write_text("unused,n,text\n")
    loaded = delimited.read_delimited(spark, str(tmp_path), "n int, text string")
    assert collect_sorted(loaded) == [
        (None, "y"),
        (None, "z"),
        (1, "two\r\n\nlines"),
        (2, "plain"),
        (3, None),
        (4, "x"),
    ]


def test_large_uncompressed_csv_is_split_into_partitions(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "n,text\n" + "".join(f'{n},"a, b"\n' for n in range(9_000))
    )
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        loaded = delimited.read_delimited(spark, str(tmp_path), "n int, text string")
        rows = loaded.select("n", F.spark_partition_id()).collect()
    assert (
        sorted(n for n, _ in rows) == list(range(9_000))
        and len({partition_id for _, partition_id in rows}) > 4
    )


def test_landed_file_parses_fields_by_header(spark):
    lines = [(2, '1;"a;""b"""'), (1, '"n";"label"'), (3, "2"), (4, "3;;extra")]
    file = delimited.LandedFile(
        make_df(spark, lines, "line_no int, line_text string"), "demo"
    )
    rows = file.rows.select(file.field("n"), file.field("label"))
    assert collect_sorted(rows) == [("1", 'a;"b"'), ("2", None), ("3", None)]
    with pytest.raises(SourceError, match="'demo' lacks the column.* other"):
        file.field("other")


FEATURES = [
    (
        1,
        "a",
        '{"name":"Parc \\"é\\"","id":9007199254740993,"gap":null}',
        '{"type":"Point","coordinates":[2.123456789012345,48.1]}',
    ),
    (2, "a", "{}", '{"type":"LineString","coordinates":[]}'),
    (3, "a", None, None),
    (
        4,
        "b",
        '{"open":true}',
        '{"type":"Polygon","coordinates":[[[0,0],[1e-7,0],[1,1],[0,0]]]}',
    ),
]


def make_features_df(spark):
    # The last row's JSON is intentionally malformed.
    rows = [*FEATURES, (5, "b", '{"name":', '{"type":"Point"} x')]
    df = make_df(spark, rows, "id bigint, layer string, props string, geom string")
    return df.select(
        "layer", geojson.feature_from_json("id", "props", "geom").alias("feature")
    )


def parse_json_columns(rows):
    return [
        (*row[:-2], *(text and json.loads(text) for text in row[-2:])) for row in rows
    ]


def test_feature_collections_round_trip_as_valid_size_limited_files(spark, tmp_path):
    features = make_features_df(spark).coalesce(1).sortWithinPartitions("layer")
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        geojson.write_feature_collections(
            features, str(tmp_path / "out"), partition_by="layer"
        )
    files = [json.loads(path.read_text()) for path in tmp_path.glob("out/*/*.json")]
    assert {file["type"] for file in files} == {"FeatureCollection"}
    assert sorted(len(file["features"]) for file in files) == [1, 1, 1, 2]
    assert {tuple(f) for file in files for f in file["features"]} == {
        ("type", "id", "properties", "geometry")
    }
    loaded = geojson.read_features(spark, str(tmp_path / "out"), label="layer")
    assert parse_json_columns(collect_sorted(loaded)) == parse_json_columns(
        [*FEATURES, (5, "b", None, None)]
    )


def test_duplicate_keys_unnamed_layers_and_geometry_collections_round_trip(
    spark, tmp_path
):
    point = '{"type":"Point","coordinates":[1,-2e0,9]}'
    nested = f'{{"type":"GeometryCollection","geometries":[{point}]}}'
    line = '{"type":"LineString","bbox":[0,0,9,9],"coordinates":[[3,4],\n[5,6]]}'
    collection = f'{{"type":"GeometryCollection","geometries":[{nested},{line}]}}'
    df = make_df(spark, [(1, "", '{"a":1,"a":2}', collection)], SCHEMAS["map_features"])
    feature = geojson.feature_from_json("feature_id", "props_json", "geom_json")
    geojson.write_feature_collections(
        df.withColumn("feature", feature), f"{tmp_path}/out", partition_by="layer"
    )
    loaded = geojson.read_features(spark, f"{tmp_path}/out", label="layer")
    assert loaded.first()[:3] == (1, "", '{"a":1,"a":2}')
    assert describe_features(loaded).first()[3:] == (
        "GeometryCollection",
        3,
        1.0,
        -2.0,
        5.0,
        6.0,
    )


def test_newline_delimited_features_round_trip(spark, tmp_path):
    geojson.write_feature_lines(
        make_features_df(spark).filter("layer = 'a'"), str(tmp_path / "out")
    )
    loaded = geojson.read_features(spark, str(tmp_path / "out"), one_per_line=True)
    assert parse_json_columns(collect_sorted(loaded)) == parse_json_columns(
        [(i, props, geom) for i, _, props, geom in FEATURES[:3]]
    )


def test_empty_partitions_do_not_produce_invalid_geojson_files(spark, tmp_path):
    sparse = make_features_df(spark).repartition(16, F.lit(1))
    for name, features, expected_count in (
        ("sparse", sparse, 5),
        ("empty", sparse.limit(0), 0),
    ):
        geojson.write_feature_collections(features, str(tmp_path / name))
        files = [
            json.loads(path.read_text()) for path in tmp_path.glob(f"{name}/*.json")
        ]
        assert sum(len(file["features"]) for file in files) == expected_count


def test_shapefile_is_read_in_record_ranges(spark, tmp_path):
    shell = [(0, 0), (0, 9.5), (9, 9), (0, 0)]
    hole = [(1, 2), (2, 3), (1, 3), (1, 2)]
    records = [
        (f"{i:03}", f" Île {i}" if i else "", [shell, hole][: i % 3]) for i in range(11)
    ]
    folder = tmp_path / "with space"
    write_shapefile(folder / "blocks", ["CODE", "NAME"], records, deleted=[4])
    expected = [
        (name or None, code, rings or None)
        for code, name, rings in records
        if code != "004"
    ]
    for path in (folder, folder / "blocks.shp"):
        loaded = read_shapefile(spark, str(path), ["name", "code"], records_per_task=3)
        assert sorted(collect_sorted(loaded), key=lambda row: row[1]) == expected
    with pytest.raises(PySparkException, match="no field 'other'"):
        read_shapefile(spark, str(folder), ["other"]).collect()


def test_shapefile_encoding_is_read_from_cpg_file(spark, tmp_path):
    write_shapefile(tmp_path / "blocks", ["NAME"], [("Cit?", [])])
    dbf_path = tmp_path / "blocks.dbf"
    dbf_path.write_bytes(
        dbf_path.read_bytes().replace(b"Cit?", "Cité".encode("cp1252"))
    )
    (tmp_path / "blocks.cpg").write_text("1252\n")
    assert collect_sorted(read_shapefile(spark, str(tmp_path), ["name"])) == [
        ("Cité", None)
    ]


def test_point_shapefile_is_rejected(spark, tmp_path):
    write_shapefile(tmp_path / "points", ["CODE"], [("1", [])])
    shp_bytes = (tmp_path / "points.shp").read_bytes()
    (tmp_path / "points.shp").write_bytes(shp_bytes[:-4] + struct.pack("<i", 1))
    with pytest.raises(PySparkException, match="not a polygon"):
        read_shapefile(spark, str(tmp_path), ["code"]).collect()


def test_overwrite_with_duplicate_keys_fails_and_preserves_documents(spark, tmp_path):
    schema = "id int, part struct<a: double, b: string>, at timestamp"
    path = str(tmp_path / "docs")
    df = make_df(
        spark, [(1, {"a": 0.1}, datetime(2025, 1, 2, 3, 4, 5, 678901, UTC))], schema
    )
    documents.write_documents(df, path, key="id")
    with pytest.raises(DuplicateKeyError):
        documents.write_documents(df.union(df), path, key="id", mode="overwrite")
    assert collect_sorted(
        documents.read_documents(spark, path, schema)
    ) == collect_sorted(df)
    assert '"b":null' in spark.read.text(path).first().value


def test_lookup_tables_are_partition_pruned_and_fully_overwritten(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    keys = ["year", "zone"]
    df = make_df(
        spark,
        [(1.0, 2021, 1), (2.0, 2022, 2), (3.0, None, None)],
        "v double, year int, zone int",
    )
    stored_df = warehouse.write_for_lookup("serving", "t", df, keys)
    assert collect_sorted(stored_df) == collect_sorted(df)
    assert "PartitionFilters: [isnotnull(zone" in physical_plan(
        stored_df.filter("zone = 2")
    )
    warehouse.write_for_lookup("serving", "t", df.filter("v < 0"), keys)
    empty_df = warehouse.read("serving", "t")
    assert (empty_df.columns, empty_df.count()) == (df.columns, 0)


def test_partially_written_dataset_is_rejected(spark, tmp_path):
    append_raw_rows(tmp_path / "silver", "trees", [{"id_arbre": 1}])
    with pytest.raises(SourceError, match="half-written"):
        Warehouse(spark, str(tmp_path)).read("silver", "trees.parquet")


def test_verify_reports_missing_raw_table_or_column(spark, tmp_path):
    raw = RawTables(spark, str(tmp_path))
    with pytest.raises(SourceError, match="'trees' is missing"):
        raw.verify(["trees"])
    spark.range(1).toDF("id_arbre").write.parquet(raw.path("trees"))
    with pytest.raises(SourceError, match="'trees' lacks .*geo_point_2d"):
        raw.verify(["trees"])


def test_jdbc_write_overwrites_spatial_table(spark, database):
    df = spark.range(3).withColumn("geometry", geometry.point("double(id)", "48.5D"))
    jdbc.write_jdbc_table(df, database, "places")
    jdbc.write_jdbc_table(df.filter("id = 2"), database, "places")
    loaded = jdbc.read_jdbc_table(
        spark, database, "places", predicates=['"id" < 1', '"id" >= 1']
    )
    assert collect_sorted(loaded) == [
        (2, '{"type":"Point","coordinates":[2.0,48.5]}', 4326)
    ]
