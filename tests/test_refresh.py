"""From refreshed downloads to a new release. The downloads and the stops here are made up."""

import shutil
from contextlib import suppress

import pytest

from citygrain import build, ingest, serving
from citygrain.cli import main
from citygrain.jobs import sql
from citygrain.plans import blocks, scorecard
from citygrain.plans.silver import SOURCES, Silver
from citygrain.refresh import INPUTS, refresh
from citygrain.requests import RequestHandler
from citygrain.sources.manifests import Log
from citygrain.sources.raw import RawTables
from citygrain.sources.warehouse import GOLD, SERVING, Warehouse
from tests.support import (
    Killed,
    assert_same_table,
    data_dir,
    connect_duckdb,
    collect_sorted,
)

AFFECTED_DATASETS = [
    "silver/rents",
    "gold/district_scorecard",
    "documents/district_profiles",
    "documents/source_catalog",
    "serving/gold_arrondissements",
    "serving/loyers_reference",
]


def places(spark, folder):
    raw = RawTables(spark, str(folder / "raw"), base=data_dir("sf0.001"))
    return raw, Warehouse(spark, str(folder / "out"))


@pytest.fixture(scope="module")
def first_release(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("release")
    done = refresh(*places(spark, folder))
    assert (done.release, len(done.rebuilt)) == (1, 30)
    return folder


@pytest.fixture
def downloads(tmp_path):
    (folder := tmp_path / "downloads/rents").mkdir(parents=True)
    header = ";".join([*ingest.HEADERS["rents"], "geo_point_2d"])
    record = "2031;1;Nord;1;2;1900;meublé;40.5;50;30;7510601;48.85, 2.33"
    (folder / "export.csv").write_text(
        f"{header}\n{record}\n{record}\n", encoding="utf-8"
    )
    return str(folder.parent)


def test_a_refresh_killed_before_each_step_ends_as_a_fresh_build(
    spark, first_release, tmp_path, downloads, monkeypatch, capsys
):
    shutil.copytree(first_release / "out", tmp_path / "out")
    raw, warehouse = places(spark, tmp_path)
    before = warehouse.releases.open().versions
    put = Log.put
    published = []

    def die_after_one_step(log, number, entry):
        if len(published) > attempt:
            raise Killed
        published.append(log.root.rpartition("/")[2])
        return put(log, number, entry)

    monkeypatch.setattr(Log, "put", die_after_one_step)
    # The scorecard is published after its two exports, and each attempt at it repeats those.
    for attempt in (0, 1, 2, 4, 7, 8, 9, 10):
        assert warehouse.releases.open().versions == before
        with suppress(Killed):
            refresh(raw, warehouse, None if attempt else downloads)
    monkeypatch.undo()
    exports = ["exports"] * (1 + 2 + 2)
    assert published == [
        "loads",
        "silver",
        *exports,
        "gold",
        "documents",
        "documents",
        "serving",
    ]

    after = warehouse.releases.open()
    changed = {
        f"serving/{name}" for name in before if after.versions[name] != before[name]
    }
    assert changed == set(AFFECTED_DATASETS[-2:])
    db = connect_duckdb(raw.base)
    old_scorecard = db.sql(sql.statement(build.SCORECARD)).to_arrow_table()
    db.sql(f"CREATE OR REPLACE VIEW rents AS FROM '{raw.path('rents')}/*.parquet'")
    new_scorecard = db.sql(sql.statement(build.SCORECARD)).to_arrow_table()
    assert_same_table(after.read(serving.SCORECARD).toArrow(), new_scorecard)
    assert_same_table(
        RequestHandler(warehouse, 1).answer(build.SCORECARD).toArrow(), old_scorecard
    )

    figures = {
        row[:3]: row[3:] for row in serving.compare_releases(warehouse, 1, 2).collect()
    }
    assert figures[serving.RENTS, None, "nb_rows"][1] == 2
    assert figures[serving.SCORECARD, "6", "loyer_ref_median"][1] == 40.5
    assert len(figures) == 8 + 20 * 31 + 6 * figures[serving.BLOCKS, None, "nb_rows"][0]

    main(["releases", "--output", warehouse.root, "--restore", "1"], spark)
    again = refresh(raw, warehouse, downloads)
    assert (again.release, again.rebuilt) == (1, [])
    assert warehouse.releases.open().versions == before

    main(
        ["retired", "--data", raw.folder, "--output", warehouse.root, "--grace", "0"],
        spark,
    )
    assert f"{warehouse.root}/silver/rents/v-" in capsys.readouterr().out


def test_only_what_depends_on_a_download_is_rebuilt(
    spark, first_release, tmp_path, downloads
):
    shutil.copytree(first_release / "out", tmp_path / "out")
    raw, warehouse = places(spark, tmp_path)
    done = refresh(raw, warehouse, downloads, keep=1)
    assert (done.release, done.rebuilt, warehouse.releases.numbers()) == (
        2,
        AFFECTED_DATASETS,
        [2],
    )
    rents = warehouse.read(SERVING, serving.RENTS).select("arrondissement", "annee")
    assert collect_sorted(rents) == [(6, 2031)] * 2


def test_declared_inputs_are_those_that_the_plans_read(
    spark, first_release, monkeypatch
):
    raw, warehouse = places(spark, first_release)
    opened = set()
    table = RawTables.table
    read = Warehouse.read
    monkeypatch.setattr(RawTables, "table", lambda *a: opened.add(a[1]) or table(*a))
    monkeypatch.setattr(
        Warehouse, "read", lambda *a: opened.add("/".join(a[1:])) or read(*a)
    )

    def reads(plan, *arguments):
        opened.clear()
        plan(*arguments)
        return set(opened)

    for name, tables in SOURCES.items():
        assert reads(Silver.from_raw(raw).__getitem__, name) == set(tables)
    for plan in (scorecard.district_scorecard, blocks.block_prices):
        assert reads(plan, Silver.stored(warehouse)) == set(INPUTS[GOLD][plan.__name__])
    for name in serving.TABLES:
        assert reads(build.build_serving_plans(warehouse)[name]) == set(
            INPUTS[SERVING][name]
        )
