"""Tests for atomic table replacement, releases and cleanup of obsolete versions."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from citygrain.cli import main
from citygrain.errors import SourceError
from citygrain.sources import files
from citygrain.sources.manifests import Log, find_last_entry_number
from citygrain.sources.warehouse import SERVING, SILVER, Warehouse
from tests.support import collect_sorted


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_last_entry_lookup_is_logarithmic():
    for last_entry in (0, 1, 2, 3, 7, 8, 1_000_000):
        probes = []
        assert (
            find_last_entry_number(lambda n: probes.append(n) or n <= last_entry)
            == last_entry
        )
        assert len(probes) <= 2 * last_entry.bit_length() + 1


def test_concurrent_writers_do_not_lose_updates(spark, tmp_path):
    log = Log(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        list(
            pool.map(
                lambda n: log.update(lambda manifest: manifest | {str(n): n}), range(24)
            )
        )
    assert log.last() == 24 and sorted(log.get(24).values()) == list(range(24))
    assert not log.put(24, {}) and len(list(tmp_path.glob("_log/*"))) == 24


def test_reads_are_snapshot_isolated_and_uncommitted_writes_are_invisible(
    spark, warehouse
):
    v1_df = warehouse.write(SILVER, "t", spark.range(3))
    v2_df = warehouse.write(SILVER, "t", v1_df.filter("id > 0"))
    with pytest.raises(Exception, match="is not true"):
        warehouse.write(
            SILVER, "t", spark.range(99).filter("assert_true(id < 90) IS NULL")
        )
    warehouse.stage(SILVER, "t", spark.range(7))
    assert (v1_df.count(), collect_sorted(warehouse.read(SILVER, "t"))) == (
        3,
        collect_sorted(v2_df),
    )


def test_cleanup_only_deletes_paths_created_by_current_run(
    spark, warehouse, tmp_path, monkeypatch
):
    def list_versions():
        return {str(path) for path in tmp_path.glob("silver/t/*")}

    warehouse.write(SILVER, "t", spark.range(1))
    previous_run_paths = list_versions()
    monkeypatch.setattr(files, "_made", set())
    for num_rows in (2, 3):
        warehouse.write(SILVER, "t", spark.range(num_rows))
    assert warehouse.sweep() == [] and len(list_versions()) == 3
    assert set(warehouse.sweep(grace_s=0)) == previous_run_paths
    assert len(list_versions()) == 2 and warehouse.read(SILVER, "t").count() == 3

    (current_path,) = list_versions() - previous_run_paths
    assert not files.discard(spark, f"{current_path}/..") and not files.discard(
        spark, str(tmp_path)
    )
    assert Path(current_path).exists()


def test_unpublished_versions_are_listed_after_idle_timeout(spark, warehouse, tmp_path):
    def stage_table(name):
        return (
            tmp_path / SILVER / warehouse.stage(SILVER, name, spark.range(1))["folder"]
        )

    for num_rows in (1, 2):
        warehouse.write(SILVER, "t", spark.range(num_rows))
        warehouse.releases.publish(
            {"a": warehouse.stage(SERVING, "a", spark.range(num_rows))}
        )
    (tmp_path / SILVER / "plain" / f"key=x-{'0' * 32}").mkdir(parents=True)
    abandoned_dirs = [stage_table("nested/t"), stage_table("t")]
    active_dir = stage_table("u")
    assert warehouse.abandoned(idle_s=3_600) == []

    for path in tmp_path.rglob("*"):
        os.utime(path, (time.time() - 7_200,) * 2)
    next(active_dir.glob("part-*")).touch()
    assert warehouse.abandoned(idle_s=3_600) == list(map(str, abandoned_dirs))

    dir_args = ["--data", f"{tmp_path}/raw", "--output", str(tmp_path)]
    report_path = f"{tmp_path}/report"
    main(["retired", *dir_args, "--idle", "3600", "--save", report_path], spark)
    assert collect_sorted(spark.read.parquet(report_path)) == [
        (str(path),) for path in abandoned_dirs
    ]
    assert (
        all(map(Path.exists, abandoned_dirs))
        and warehouse.read(SILVER, "t").count() == 2
    )


def test_releases_support_atomic_publish_rollback_and_retention(
    spark, warehouse, tmp_path
):
    releases = warehouse.releases

    def publish(**row_counts):
        staged = {
            n: warehouse.stage(SERVING, n, spark.range(count))
            for n, count in row_counts.items()
        }
        return releases.publish(staged)

    def count_rows(release):
        return [release.read(name).count() for name in "ab"]

    assert (releases.current(), publish(a=1, b=1)) == (None, 1)
    first_release = releases.open()
    assert [publish(a=2), publish(a=3, b=3), publish(b=4)] == [2, 3, 4]
    assert count_rows(first_release) == [1, 1]
    assert [count_rows(releases.open(number)) for number in (2, None)] == [
        [2, 1],
        [3, 4],
    ]

    releases.restore(2)
    releases.keep_newest(1)
    assert (releases.current(), releases.numbers()) == (2, [2, 4])
    assert (
        warehouse.sweep(grace_s=0) == []
        and len(list(tmp_path.glob("serving/?/v-*"))) == 4
    )
    assert [count_rows(releases.open(number)) for number in (None, 4)] == [
        [2, 1],
        [3, 4],
    ]
    with pytest.raises(SourceError, match="Release 1 is not"):
        releases.restore(1)
    assert publish(a=5) == 5
