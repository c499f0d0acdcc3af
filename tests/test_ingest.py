"""Tests for loading downloads into raw tables. All files, valid or corrupt, are synthetic."""

import os

import pytest

from citygrain import ingest
from citygrain.cli import main
from citygrain.errors import SourceError
from citygrain.operators.joins import BROADCAST_BYTES
from citygrain.plans.quality import profile_features, profile_records
from citygrain.sources.catalog import Catalog
from citygrain.sources.raw import RawTables
from citygrain.sources.warehouse import LANDED, Warehouse
from tests.support import (
    Killed,
    make_df,
    measure_scratch_bytes,
    session_conf,
    collect_sorted,
)

HEADER = ";".join(ingest.HEADERS["facilities"])


@pytest.fixture
def raw(spark, tmp_path):
    return RawTables(spark, str(tmp_path / "raw"))


@pytest.fixture
def load(raw, tmp_path_factory):
    def load_snapshot(*records, header=HEADER, layouts=ingest.LAYOUTS):
        folder = tmp_path_factory.mktemp("downloads") / "facilities"
        folder.mkdir()
        lines = [header, *(f"{code};;;;;{x};" for code, x in records)]
        (folder / "export.csv").write_text("\n".join(lines), encoding="utf-8")
        return ingest.ingest(str(folder.parent), raw, ["facilities"], layouts).first()[
            1:
        ]

    return load_snapshot


def stored(raw):
    return collect_sorted(
        raw.table("facilities").select("type_equipement", "lambert_x")
    )


def test_new_snapshot_replaces_table_and_records_changes(raw, load):
    assert load(("a", 12), ("a", 12), ("b", "NA"), ("c", 1)) == (4, 0, 4, 0)
    new_records = [("a", "12.0"), ("b", "Infinity"), ("C", 1)]
    assert load(*new_records) == (3, 2, 1, 2)
    changes_df = ingest.changes(raw, "facilities", 2)
    assert collect_sorted(changes_df.select("type_equipement", "copies")) == [
        ("C", 1),
        ("a", -1),
        ("c", -1),
    ]
    assert ingest.changes(raw, "facilities", 1).groupBy().sum("copies").first()[0] == 4
    version = raw.version("facilities")
    assert load(*new_records) == (3, 3, 0, 0) and raw.version("facilities") == version
    assert stored(raw) == [("C", 1.0), ("a", 12.0), ("b", None)]


@pytest.mark.parametrize(("end", "bytes_per_row"), [(51_000, 40), (99_000, 300)])
def test_high_churn_load_shuffles_rows_once(spark, raw, end, bytes_per_row):
    def make_snapshot(*bounds):
        ids_df = spark.range(*bounds)
        return ids_df.selectExpr(
            "IF(id < 3, NULL, id) AS id_arbre", "array(id DIV 10) AS rings"
        )

    ingest.load_table(raw, "trees", make_snapshot(0, 50_000))
    with session_conf(spark, {BROADCAST_BYTES.key: 100_000}):
        metrics, scratch_bytes = measure_scratch_bytes(
            spark,
            lambda: ingest.load_table(raw, "trees", make_snapshot(49_000, end)).first(),
        )
    assert metrics[1:] == (end - 49_000, 1_000, end - 50_000, 49_000)
    assert collect_sorted(
        ingest.changes(raw, "trees", 2).filter("abs(copies) != 1")
    ) == [(None, [0], -3)]
    assert scratch_bytes < bytes_per_row * 50_000


def test_rejected_or_interrupted_load_leaves_table_unchanged(raw, load, monkeypatch):
    load(("a", 1))
    with pytest.raises(SourceError, match="Lambert X"):
        load(("b", 2), header=HEADER.replace("Lambert X", "X"))
    failing_df = raw.table("facilities").filter("assert_true(lambert_x < 0) IS NULL")
    with pytest.raises(Exception, match="is not true"):
        ingest.load_table(raw, "facilities", failing_df)
    assert stored(raw) == [("a", 1.0)]

    def simulate_crash(*_):
        raise Killed

    for target, attr_name in (
        (ingest, "_difference"),
        (Catalog, "publish_once"),
        (os, "link"),
    ):
        with monkeypatch.context() as patch, pytest.raises(Killed):
            patch.setattr(target, attr_name, simulate_crash)
            load(("b", 2))
        assert (stored(raw), ingest.count_loads(raw, "facilities")) == ([("a", 1.0)], 1)
    assert load(("b", 2)) == (1, 0, 1, 1)


def test_column_mapping_table_overrides_default_headers(spark, raw, load):
    columns = [
        (
            n,
            "facilities",
            name,
            "double" if "lambert" in name else "string",
            f"{header} (2026)",
        )
        for n, (header, name) in enumerate(ingest.HEADERS["facilities"].items())
    ]
    schema = """
        column_id int, table_name string, column_name string, column_type string, header string"""
    layouts = ingest.layouts_from(make_df(spark, reversed(columns), schema))
    custom_header = ";".join(column[-1] for column in columns)
    assert load(("a", 5), header=custom_header, layouts=layouts) == (1, 0, 1, 0)
    assert stored(raw) == [("a", 5.0)] and layouts["trees"] == ingest.LAYOUTS["trees"]
    assert raw.as_stored("facilities").columns == [column[2] for column in columns]


def test_load_file_stores_record_positions(spark, tmp_path):
    geometry_json = '{"type":"Point","coordinates":[2,48]}'
    feature_json = (
        '{"id":7,"properties":{"a":1,"b":null},"geometry":' + geometry_json + "}"
    )
    contents = {
        "facilities": f'{HEADER}\nb;"two\nlines";;;;1.5;\n\na;;;;;;\nb;é;;;;;\n',
        "restaurants": f'{{"features":[{{"id":9}},{feature_json}]}}',
    }
    for source, content in contents.items():
        (tmp_path / source).write_text(content, encoding="utf-8")
        main(
            [
                "load-file",
                source,
                str(tmp_path / source),
                "--output",
                f"{tmp_path}/out",
            ],
            spark,
        )
    records_df, features_df = (
        Warehouse(spark, f"{tmp_path}/out").read(LANDED, n) for n in contents
    )
    assert collect_sorted(profile_records(records_df, "t")) == [
        ("t", "a", None, 1, 2, 1, 1),
        ("t", "b", None, 2, 1, 5, 12),
    ]
    assert collect_sorted(profile_features(features_df, "l")) == [
        ("map_features", "7", "l", 1, 2, 1, 1),
        ("map_features", "9", "l", 1, 1, 0, 0),
    ]


@pytest.mark.parametrize("earlier_loads", [0, 1])
def test_load_recomputes_diff_after_commit_conflict(
    raw, load, monkeypatch, earlier_loads
):
    def update_after_concurrent_load(catalog, change):
        monkeypatch.undo()
        load(("b", 2), ("c", 3))
        return catalog.update(change)

    for _ in range(earlier_loads):
        load(("a", 1))
    monkeypatch.setattr(Catalog, "update", update_after_concurrent_load)
    assert load(("a", 1)) == (1, 0, 1, 2)
    assert stored(raw) == [("a", 1.0)]
    assert ingest.count_loads(raw, "facilities") == earlier_loads + 2
    changes_df = ingest.changes(raw, "facilities", earlier_loads + 2)
    assert collect_sorted(changes_df.select("type_equipement", "copies")) == [
        ("a", 1),
        ("b", -1),
        ("c", -1),
    ]
    assert raw.loads.abandoned(idle_s=0) == []
