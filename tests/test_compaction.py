"""Tests for the landing log and history compaction, using mock responses and simulated crashes."""

import os
import signal
import time
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from citygrain.cli import main
from citygrain.errors import SourceError
from citygrain.jobs import feeds, sql
from citygrain.sources import landing as landing_module
from citygrain.sources.landing import DeliveryReader, LandingLog
from citygrain.sources.manifests import Log, entry_name
from citygrain.sources.raw import SCHEMAS
from citygrain.sources.warehouse import Warehouse
from citygrain.streaming import history
from citygrain.streaming.store import COMPACTED_FILE_BYTES, DailyPartitionedStore
from tests.support import (
    Killed,
    assert_same_table,
    data_dir,
    connect_duckdb,
    make_df,
    session_conf,
    collect_sorted,
)

START = datetime(2025, 11, 3, tzinfo=UTC)
SCHEMA = "id int, at timestamp"
AIR = history.HISTORIES["air"]


@pytest.fixture
def store(spark, tmp_path):
    return DailyPartitionedStore(spark, str(tmp_path), StructType.fromDDL(SCHEMA), "at")


def append(store, batch_id, *ids):
    """Append a batch, timestamping each row ``id // 10`` days and ``id % 10`` hours after START."""
    rows = [(n, START + timedelta(days=n // 10, hours=n % 10)) for n in ids]
    store.append(make_df(store.spark, rows, SCHEMA), batch_id, "stream")


def collect_ids(df):
    return [n for n, _ in collect_sorted(df)]


def test_closed_partitions_are_recompacted_only_after_late_data(store, tmp_path):
    for batch_id, batch in enumerate([(0, 1), (2, 10), (), (11, 20), (21,)]):
        append(store, batch_id, *batch)
    snapshot_df = store.read()
    all_ids = [0, 1, 2, 10, 11, 20, 21]
    assert store.compact("2025-11-05") == ["2025-11-03", "2025-11-04"]
    assert (
        store.manifests.sweep() == []
        and collect_ids(snapshot_df) == collect_ids(store.read()) == all_ids
    )
    segments_by_day = store.days()
    assert [len(segments) for segments in segments_by_day.values()] == [1, 1, 2]
    assert store.compact("2025-11-05") == [] and store.manifests.last() == 1

    store.manifests.sweep(grace_s=0)
    append(store, 4, 21)
    append(store, 5, 3)
    assert store.compact("2025-11-05") == ["2025-11-03"]
    assert store.manifests.sweep(grace_s=0) == []
    assert collect_ids(store.read()) == sorted([*all_ids, 3])
    assert store.days()["2025-11-04"] == segments_by_day["2025-11-04"]
    assert len(list(tmp_path.rglob("*.parquet"))) == len(store.read().inputFiles()) == 4
    assert len(list(tmp_path.glob("_batches/*"))) == 1

    range_df = store.read(
        START + timedelta(days=1, hours=1), START + timedelta(days=1, hours=5)
    )
    assert (collect_ids(range_df), len(range_df.inputFiles())) == ([11], 1)


def test_compaction_preserves_rows_across_crashes_and_concurrent_writes(
    store, monkeypatch
):
    append(store, 0, 0, 1)
    original_merge = DailyPartitionedStore._merge

    def simulate_crash(*_):
        raise Killed

    with monkeypatch.context() as patch:
        patch.setattr(Log, "put", simulate_crash)
        for operation in (lambda: store.compact("2026"), lambda: append(store, 1, 9)):
            with pytest.raises(Killed):
                operation()
    assert collect_ids(store.read()) == [0, 1]

    for concurrent_write in (
        lambda: append(store, 1, 2),
        lambda: store.compact("2026"),
    ):

        def merge_after_concurrent_write(*args, concurrent_write=concurrent_write):
            monkeypatch.undo()
            concurrent_write()
            return original_merge(*args)

        monkeypatch.setattr(
            DailyPartitionedStore, "_merge", merge_after_concurrent_write
        )
        assert store.compact("2026") and collect_ids(store.read()) == [0, 1, 2]
    assert len(store.read().inputFiles()) == 1


def test_large_partition_is_compacted_into_files_with_disjoint_time_ranges(
    spark, store
):
    df = spark.range(40_000).selectExpr("int(id)", "timestamp_seconds(id * 7 % 40000)")
    store.append(df.toDF("id", "at"), 0)
    with session_conf(spark, {COMPACTED_FILE_BYTES.key: 150_000}):
        store.compact("2026")
    times_df = store.read().selectExpr(
        "_metadata.file_name", "bigint(at) AS at", "-bigint(at) AS ago"
    )
    bounds = sorted(
        row[1:] for row in times_df.groupBy("file_name").min("at", "ago").collect()
    )
    assert 1 < len(bounds) < 6 and store.read().count() == 40_000
    assert all(
        -negated_max < next_min
        for (_, negated_max), (next_min, _) in zip(bounds, bounds[1:])
    )


def test_store_rejects_batches_from_mismatched_checkpoint(spark, store):
    append(store, 0, 1)
    for batch_id, stream_id in ((0, "another stream"), (7, "stream")):
        with pytest.raises(SourceError, match="checkpoint"):
            store.append(make_df(spark, [], SCHEMA), batch_id, stream_id)


def test_trigger_cost_stays_constant_as_landing_log_grows(tmp_path, monkeypatch):
    (tmp_path / "_deliveries").mkdir()
    for entry_number in range(1, 3_002):
        (tmp_path / "_deliveries" / entry_name(entry_number)).write_text(
            '{"responses": ["air/a"]}'
        )
    local_fs, _ = landing_module.locate("file:/")
    probes = []
    spy_fs = SimpleNamespace(
        get_file_info=lambda p: probes.append(p) or local_fs.get_file_info(p)
    )
    monkeypatch.setattr(
        landing_module, "locate", lambda uri: (spy_fs, uri.removeprefix("file:"))
    )

    reader = DeliveryReader(f"file:{tmp_path}", None, known=3_000)
    assert reader.latestOffset() == {"entry": 3_001} and len(probes) == 3
    (partition,) = reader.partitions({"entry": 3_000}, {"entry": 3_001})
    assert [name for _, name in partition.responses] == ["air/a"]
    assert DeliveryReader(f"file:{tmp_path}", None).latestOffset() == {"entry": 3_001}
    assert len(probes) < 30


def test_logged_responses_are_stored_exactly_once_despite_late_arrival_and_crash(
    spark, tmp_path, monkeypatch
):
    landing = LandingLog(spark, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    (tmp_path / "air").mkdir()
    for days_late in (0, 30, 31):
        (file := tmp_path / f"air/{days_late}.json").write_text(
            f'{{"results": [{days_late}]}}'
        )
        os.utime(file, (START.timestamp() - days_late * 86_400,) * 2)
    original_append = DailyPartitionedStore.append

    def crash_after_append(*args):
        original_append(*args)
        raise OSError("made-up crash")

    landing.announce(["air/0.json"])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DailyPartitionedStore, "append", crash_after_append)
        history.collect(landing.stream(), warehouse, [AIR])
    landing.announce(["air/30.json"])
    main(["collect", "--landing", landing.folder, "--output", warehouse.root], spark)
    stored_df = AIR.read(warehouse).selectExpr("data[0]", "bigint(polled_at)")
    assert collect_sorted(stored_df) == [
        (str(days), START.timestamp() - days * 86_400) for days in (0, 30)
    ]


def test_follow_mode_compacts_while_streaming(spark, tmp_path, monkeypatch):
    landing = LandingLog(spark, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    polls = [(n, "air", START + timedelta(hours=8 * n), "{}") for n in range(4)]
    landing.deliver(make_df(spark, polls, SCHEMAS["feed_polls"]))
    original_compact = history.compact
    deadline = time.monotonic() + 120

    def compact_then_interrupt(target):
        has_rows = AIR.store(target).days()
        original_compact(target)
        assert spark.streams.active
        if has_rows or time.monotonic() > deadline:
            os.kill(os.getpid(), signal.SIGINT)

    monkeypatch.setattr(history, "compact", compact_then_interrupt)
    history.collect(
        landing.stream(), warehouse, [AIR], follow=True, compact_every_s=0.5
    )
    daily_stats = history.stored_days(warehouse).select(
        "jour", "nb_rows", "closed", "nb_files"
    )
    assert [row[1:] for row in collect_sorted(daily_stats)] == [
        (3, True, 1),
        (1, False, 1),
    ]


def test_compaction_job_preserves_rows(spark, tmp_path):
    source = data_dir("sf0.01")
    daily_stats = feeds.compact_feed_histories(spark, source).toArrow()
    expected = connect_duckdb(source).sql(sql.statement("stored_days")).to_arrow_table()
    assert_same_table(daily_stats.select(expected.column_names), expected)
    assert daily_stats.filter(daily_stats["closed"])[
        "nb_files"
    ].unique().to_pylist() == [1]
    assert feeds.compact_feed_histories(spark, source, str(tmp_path)).isEmpty()
    assert not list(tmp_path.iterdir())
