"""Jobs for feed histories, live tables and current snapshots.

Streaming jobs are incremental: each processes the data that has arrived since its last run with
the same ``output_root``, then stops and returns its output table.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from citygrain.plans.cleaning.registers import clean_sales
from citygrain.plans.silver import clean_tables
from citygrain.sources.raw import RawTables
from citygrain.sources.warehouse import Warehouse
from citygrain.streaming import history, live, queries, sales, snapshots
from citygrain.streaming.history import HISTORIES, Collector
from citygrain.streaming.polls import AIR, BIKES, COUNTERS


def collect_bike_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Append bike availability totals to the history, each with a short station snapshot."""
    return _run_collector(HISTORIES[BIKES], spark, data_dir, output_root)


def collect_air_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Append air quality responses to the history, including their full records."""
    return _run_collector(HISTORIES[AIR], spark, data_dir, output_root)


def collect_counter_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Append bike counter totals to the history, each with its first readings."""
    return _run_collector(HISTORIES[COUNTERS], spark, data_dir, output_root)


def quarantine_failed_polls(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Quarantine failed polls in a rejects table so they are never stored as empty snapshots."""
    return _run_collector(history.REJECTS, spark, data_dir, output_root)


def collect_all_feeds(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Update the three history tables and the rejects table together, and return their row counts.

    With ``follow``, each query keeps running at its own trigger interval until interrupted.
    """
    warehouse = Warehouse.at(spark, output_root)
    history.collect(_read_poll_stream(spark, data_dir), warehouse, follow=follow)
    return history.count_stored_rows(warehouse)


def compact_feed_histories(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Compact small files for completed days and return row and file counts per stored day."""
    warehouse = _get_history_warehouse(spark, data_dir, output_root, history.COLLECTORS)
    history.compact(warehouse)
    return history.stored_days(warehouse)


def history_audit(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Report each history table's size, time range and latest totals without modifying it."""
    return history.audit(
        _get_history_warehouse(spark, data_dir, output_root, HISTORIES.values())
    )


def history_export(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Export each history table's size and latest documents as JSON without modifying it."""
    return history.export(
        _get_history_warehouse(spark, data_dir, output_root, HISTORIES.values())
    )


def reconcile_feed_histories(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Reconcile raw polls against the stored tables per feed and day, and report the backlog.

    Also exports the audit and latest documents from the current state of the history tables.
    """
    warehouse = _get_history_warehouse(spark, data_dir, output_root, history.COLLECTORS)
    warehouse.export_documents("history_audit", history.audit(warehouse))
    history.export(warehouse)
    return history.reconcile(_read_polls(spark, data_dir), warehouse)


def current_bike_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bike availability per station from the latest successful response."""
    return snapshots.current_bike_stations(_read_polls(spark, data_dir))


def current_air_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten air quality records from the latest successful response."""
    return snapshots.current_air_records(_read_polls(spark, data_dir))


def current_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bike counter readings from the latest successful response."""
    return snapshots.current_counters(_read_polls(spark, data_dir))


def station_empty_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when and for how long each bike station was empty across the full feed history."""
    return live.find_station_empty_periods(_read_polls(spark, data_dir))


def stream_station_state(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Upsert the latest known state of each bike station."""
    table = live.build_station_state(
        _read_poll_stream(spark, data_dir), Warehouse.at(spark, output_root)
    )
    return live.select_current_state(table.catch_up().read())


def stream_hourly_bike_availability(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Update bike availability per district and hour; late polls update their event-time hour."""
    table = live.build_hourly_availability(
        _read_poll_stream(spark, data_dir),
        Warehouse.at(spark, output_root),
        clean_tables(spark, data_dir).district_index(),
    )
    return table.catch_up().read().drop("day", "total_velos")


def stream_counter_daily_totals(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Update daily totals per counter, deduplicating hourly readings to their latest revision."""
    table = live.build_counter_readings(
        _read_poll_stream(spark, data_dir), Warehouse.at(spark, output_root)
    )
    return table.catch_up().read(live.DAILY_TOTALS)


def stream_feed_outages(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Update each feed's uptime intervals and return them with the outages between them."""
    table = live.build_feed_coverage(
        _read_poll_stream(spark, data_dir), Warehouse.at(spark, output_root)
    )
    return live.find_feed_outages(table.catch_up().read())


def stream_monthly_prices(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Append new sales to the silver layer and update the monthly prices per district."""
    warehouse = Warehouse.at(spark, output_root)
    sales_stream = clean_sales(RawTables(spark, data_dir).stream("property_sales"))
    table = sales.build_monthly_prices(sales_stream, warehouse)
    query_starters = (
        partial(sales.append_to_silver, sales_stream, warehouse),
        table.start,
    )
    queries.await_all(start() for start in query_starters)
    return table.read().drop("prix_m2_total")


def _run_collector(
    collector: Collector, spark: SparkSession, data_dir: str, output_root: str | None
) -> DataFrame:
    warehouse = Warehouse.at(spark, output_root)
    history.collect(_read_poll_stream(spark, data_dir), warehouse, [collector])
    return collector.read(warehouse)


def _get_history_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None,
    collectors: Iterable[Collector],
) -> Warehouse:
    """Return the warehouse at ``output_root``, or populate a new one if no path is given.

    A supplied warehouse is left unmodified because collectors may be writing to it.
    """
    warehouse = Warehouse.at(spark, output_root)
    if not output_root:
        history.collect(_read_poll_stream(spark, data_dir), warehouse, collectors)
    return warehouse


def _read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).table("feed_polls")


def _read_poll_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).stream("feed_polls")
