"""Tests for reading a file split across tasks. All content, valid or malformed, is synthetic."""

import csv
import gzip
import io
import json
import random
from itertools import permutations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from citygrain.errors import SourceError
from citygrain.sources.delimited import read_delimited
from citygrain.sources.geojson import read_features
from tests.support import physical_plan, session_conf, collect_sorted

TEXT_SCHEMA = "a string, b string, c string"


def override_split_size(spark, size_bytes):
    return session_conf(spark, {"spark.sql.files.maxPartitionBytes": size_bytes})


def generate_edge_case_csv(rng: random.Random, num_records: int) -> str:
    """Generate CSV with multiline fields, stray quotes, blank lines, ragged rows and mixed EOLs."""

    def random_field() -> str:
        tokens = rng.choices([*'";\n\réx\\', "\r\n", "\n\n"], k=rng.randrange(9))
        quoted = '"' + "".join(tokens).replace('"', '""') + '"'
        return rng.choice(
            [quoted, quoted, quoted + 'x"y', "", "plain", '5" pipe', ' "a', 'b""']
        )

    line_endings = ["\n", "\r\n", "\n\n", "\r\n\r\n"]
    records = (
        ";".join(random_field() for _ in range(rng.randint(1, 4)))
        for _ in range(num_records)
    )
    return (
        '\ufeff\n"a";b;c\r\n'
        + "".join(record + rng.choice(line_endings) for record in records)
        + "last"
    )


def parse_with_python_csv(text: str) -> list[tuple]:
    stream = io.StringIO(text.removeprefix("\ufeff"), newline="")
    _, *records = filter(None, csv.reader(stream, delimiter=";"))
    return [
        (n, *(f or None for f in [*r, "", ""][:3]))
        for n, r in enumerate(records, start=1)
    ]


@pytest.mark.parametrize(
    ("records", "split"), [(150, 7), (2_000, 1_000), (130_000, 1_500_000)]
)
def test_csv_matches_python_reader_for_any_split_size(spark, tmp_path, records, split):
    text = generate_edge_case_csv(random.Random(split), records)
    (tmp_path / "one file.csv").write_bytes(text.encode())
    with override_split_size(spark, split):
        df = read_delimited(spark, str(tmp_path), TEXT_SCHEMA, sep=";", number="n")
        actual = (
            df.select("n", "a", "b", "c", F.spark_partition_id()).toArrow().sort_by("n")
        )
    assert list(
        zip(*(column.to_pylist() for column in actual.columns[:4]))
    ) == parse_with_python_csv(text)
    assert len(actual.column(4).unique()) > 1


def test_field_can_span_multiple_splits_and_blocks(spark, tmp_path):
    long_field = "x;y\n" * 600_000
    content = f'a;b;c\n1;"{long_field}";"z\r"\n2;;'.encode()
    (tmp_path / "plain.csv").write_bytes(content)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content))
    df = read_delimited(spark, str(tmp_path), TEXT_SCHEMA, sep=";", number="n")
    assert (
        collect_sorted(df)
        == [("1", long_field, "z\r", 1)] * 2 + [("2", None, None, 2)] * 2
    )


def test_plan_does_not_grow_with_number_of_column_orders(spark, tmp_path):
    names, plans = "abcdefg", []
    for folder, orders in (
        ("alike", [names] * 2),
        ("own", list(permutations(names))[::5]),
    ):
        (tmp_path / folder).mkdir()
        for n, order in enumerate(orders):
            record = ",".join(f"{name}{n}" for name in order)
            (tmp_path / folder / f"{n}.csv").write_text(
                f"{','.join(order)}\n{record}\n"
            )
        df = read_delimited(spark, str(tmp_path / folder), TEXT_SCHEMA)
        plans.append(physical_plan(df))
        assert set(collect_sorted(df)) == {
            (f"a{n}", f"b{n}", f"c{n}") for n in range(len(orders))
        }
    assert len(orders) > 1_000 and "Union" not in plans[1]
    assert plans[0].count("MapInArrow") == plans[1].count("MapInArrow")


def test_truncated_or_missing_csv_is_rejected(spark, tmp_path):
    (tmp_path / "blank.csv").write_text("\n\r\n")
    with pytest.raises(SourceError, match="no CSV file"):
        read_delimited(spark, str(tmp_path), TEXT_SCHEMA)
    (tmp_path / "cut.csv").write_text('a,b,c\n1,2,"three\nand so')
    with pytest.raises(
        PySparkException, match="cut.csv has a quote that is never closed"
    ):
        read_delimited(spark, str(tmp_path), TEXT_SCHEMA).collect()


def generate_edge_case_features(rng: random.Random, count: int) -> list[dict]:
    def random_text() -> str:
        tokens = ['"', "\\", "\\\\", "},{", "]", "[", ",", "é", '"features":[', "\n"]
        return "".join(rng.choices(tokens, k=rng.randrange(6)))

    return [
        {
            "geometry": rng.choice(
                [None, {"type": "LineString", "coordinates": [[n, 1.5]] * 3}]
            ),
            "id": n,
            "properties": {
                "name": random_text(),
                "features": [{"id": -1}, random_text()],
            },
            "type": "Feature",
        }
        for n in range(1, count + 1)
    ]


@pytest.mark.parametrize(
    ("count", "split", "indent"),
    [(12, 5, None), (300, 997, 1), (16_000, 1_200_000, None)],
)
def test_geojson_matches_python_parser_for_any_split_size(
    spark, tmp_path, count, split, indent
):
    features = generate_edge_case_features(random.Random(split), count)
    features[3]["properties"]["name"] = "\\" * (count * 50)
    metadata = {
        "crs": {"features": [1, 2]},
        "links": [{"id": 0}, {"id": 0}],
        "bbox": [0, 0, 9, 9],
    }
    files = {
        "first.json": {"features": features, **metadata, "name": 'f"]'},
        "last.json.gz": {"name": "l", **metadata, "features": features[:9]},
        "middle.json": {**metadata, "features": features[:5], "more": [[], {}]},
        "none.json": {"type": "FeatureCollection", "features": []},
    }
    for name, collection in files.items():
        content = (
            "\ufeff" + json.dumps(collection, indent=indent, ensure_ascii=False)
        ).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith("gz") else content
        )
    with override_split_size(spark, split):
        df = read_features(spark, str(tmp_path), label="layer", number="n")
        rows = df.withColumn("task", F.spark_partition_id()).collect()
    actual = {
        (row.layer, row.n): (
            row.feature_id,
            *(json.loads(text or "null") for text in row[2:4]),
        )
        for row in rows
    }
    assert (
        len(rows) == len(actual)
        and len({row.task for row in rows if row.layer == 'f"]'}) > 1
    )
    assert actual == {
        (collection.get("name"), f["id"]): (f["id"], f["properties"], f["geometry"])
        for collection in files.values()
        for f in collection["features"]
    }


@pytest.mark.parametrize(
    "content",
    [
        '{"features":[{"id":1},{"id":2}',
        '{"features":[{"id":1}]} {"features":[]}',
        '{"features":{"id":1}}',
        '{"type":"Feature","id":1}',
        '{"features":[{"id":1} {"id":2}]}',
        '{"features":[{"id":1},,{"id":2}]}',
    ],
)
def test_malformed_feature_collection_is_rejected(spark, tmp_path, content):
    (tmp_path / "layer.json").write_text(content)
    with override_split_size(spark, 11), pytest.raises(
        Exception, match="well-formed|MALFORMED"
    ):
        read_features(spark, str(tmp_path)).collect()
