"""Test that live tables and exports update atomically and retain files readers may still need."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from citygrain.errors import SourceError
from citygrain.sources import files
from citygrain.sources.warehouse import Warehouse
from citygrain.streaming.merge import LiveTable
from tests.support import Killed, assert_same_rows, make_df, collect_sorted

SCHEMA = "shop string, item string, n bigint"


def build_stock_table(warehouse, source_df):
    """Build a live table of totals by shop and item, with a rollup of in-stock items per shop."""

    def sum_stock(df):
        return df.groupBy("shop", "item").agg(F.sum("n").alias("n"))

    rollups = {"on_offer": lambda df: df.filter("n > 0").groupBy("shop").count()}
    return LiveTable(
        warehouse, "stock", source_df, lambda batch: batch, sum_stock, "shop", rollups
    )


@pytest.fixture
def table(spark, tmp_path):
    return build_stock_table(
        Warehouse(spark, str(tmp_path)), make_df(spark, [], SCHEMA)
    )


def apply(table, batch_id, *rows):
    table.apply_batch(make_df(table.warehouse.spark, rows, SCHEMA), batch_id)


def test_batch_commit_is_atomic_and_replay_is_idempotent(table, monkeypatch):
    apply(table, 0, ("a", "x", 1))
    snapshot_df = table.read()
    original_write = LiveTable._write
    for crash_after in ("stock", "on_offer"):

        def write_then_crash(self, df, name, crash_after=crash_after):
            segments = original_write(self, df, name)
            if name == crash_after:
                raise Killed
            return segments

        with monkeypatch.context() as patch, pytest.raises(Killed):
            patch.setattr(LiveTable, "_write", write_then_crash)
            apply(table, 1, ("a", "x", 2), ("a", "y", 5))
        assert collect_sorted(table.read()) == [("a", "x", 1)]
        assert collect_sorted(table.read("on_offer")) == [("a", 1)]

    for _ in range(2):
        apply(table, 1, ("a", "x", 2), ("a", "y", 5))
    assert collect_sorted(table.read()) == [("a", "x", 3), ("a", "y", 5)]
    assert collect_sorted(table.read("on_offer")) == [("a", 2)] and collect_sorted(
        snapshot_df
    ) == [("a", "x", 1)]
    for out_of_order_id in (0, 3):
        with pytest.raises(SourceError, match="checkpoint"):
            apply(table, out_of_order_id, ("a", "x", 9))


def test_special_partition_values_stay_distinct_and_empty_rollup_is_dropped(table):
    shops = [None, "", "a/b", "a=b", "é", "sold out"]
    assert table.read().isEmpty()
    apply(table, 0, *((shop, "x", 1) for shop in shops))
    apply(table, 1)
    apply(table, 2, (None, "x", 1), ("a/b", "x", 2), ("sold out", "x", -1))
    assert_same_rows(
        table.read().select("shop", "n").collect(), zip(shops, [2, 1, 3, 1, 1, 0])
    )
    assert {row.shop for row in table.read("on_offer").collect()} == set(shops[:-1])


def test_sweep_lists_but_keeps_replaced_partitions_from_previous_run(
    table, tmp_path, monkeypatch
):
    apply(table, 0, ("a", "x", 1))
    previous_run_paths = set(map(str, tmp_path.glob("live/stock/*-*")))
    monkeypatch.setattr(files, "_made", set())
    for batch_id in (1, 2):
        apply(table, batch_id, ("a", "x", 1))
    assert (
        table.warehouse.sweep() == []
        and len(list(tmp_path.glob("live/stock/*-*"))) == 6
    )
    assert previous_run_paths <= set(table.warehouse.sweep(grace_s=0))
    assert len(list(tmp_path.glob("live/stock/*-*"))) == 4
    assert collect_sorted(table.read()) == [("a", "x", 3)]


def test_stream_with_mismatched_checkpoint_is_rejected(spark, table, tmp_path):
    apply(table, 0, ("a", "x", 1))
    make_df(spark, [("a", "x", 1)], SCHEMA).write.parquet(str(tmp_path / "landed"))
    source_df = spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "landed"))
    with pytest.raises(StreamingQueryException, match="this stream's checkpoint"):
        build_stock_table(table.warehouse, source_df).catch_up()


def test_failed_export_keeps_previous_export_current(spark, tmp_path):
    def read_exported_ids():
        parts = Path(warehouse.exports()["ids"]).glob("*.csv")
        rows = (
            row
            for part in parts
            for row in csv.DictReader(part.read_text().splitlines())
        )
        return sorted(row["id"] for row in rows)

    warehouse = Warehouse(spark, str(tmp_path))
    first_export_path = warehouse.export_csv("ids", spark.range(2))
    with pytest.raises(Exception, match="is not true"):
        warehouse.export_csv(
            "ids", spark.range(99).filter("assert_true(id < 90) IS NULL")
        )
    assert read_exported_ids() == ["0", "1"]
    warehouse.export_csv("ids", spark.range(7, 8))
    assert read_exported_ids() == ["7"] and Path(first_export_path).exists()
    assert warehouse.sweep(grace_s=0) == [] and not Path(first_export_path).exists()
