"""Feed jobs on small polls. All payloads here, the broken ones included, are made up."""

import json
import os
import signal
import threading
import time
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from citygrain.jobs import feeds, sql
from citygrain.sources.raw import SCHEMAS, RawTables
from citygrain.sources.responses import stream_responses
from citygrain.sources.warehouse import Warehouse
from citygrain.streaming import history, live, polls, snapshots
from citygrain.streaming.merge import LiveTable
from tests.support import (
    assert_same_rows,
    assert_same_table,
    data_dir,
    connect_duckdb,
    make_df,
    append_raw_rows,
    collect_sorted,
)

START = datetime(2025, 11, 3, 23, 0, tzinfo=UTC)
FAILED_PAYLOADS = [
    "",
    "<html>pause</html>",
    '{"results":[{"a":1}',
    '[{"results":[]}]',
    '{"results":[]} trailing',
    '{"results":[]}{"results":[]}',
    '{"results":{}}',
    '{"results":""}',
    '{"results":[NaN]}',
    "{'results':[]}",
    "null",
    '""',
    '{}],"complete":true} junk',
    '{}],"more":[{}',
]
EMPTY_PAYLOADS = ['{"error":"quota"}', ' {"results":null} ', '{"results":[]}', "{}"]


def poll_row(poll_id, feed, seconds, records):
    payload = json.dumps({"results": records}) if isinstance(records, list) else records
    return poll_id, feed, START + timedelta(seconds=seconds), payload


def make_polls_df(spark, rows):
    return make_df(spark, rows, SCHEMAS["feed_polls"])


def test_every_poll_is_either_a_document_or_a_reject(spark):
    odd = [
        '{"results":[1,"a",null,[2]]}',
        '{"results":[{"a":1,"a":2}]}',
        '{"results":[{"ebike":{}}]}',
    ]
    payloads = [*EMPTY_PAYLOADS, *odd, *FAILED_PAYLOADS, None]
    for feed, collector in history.HISTORIES.items():
        df = make_polls_df(
            spark, [poll_row(i, feed, 0, payload) for i, payload in enumerate(payloads)]
        )
        documents = collector.rows(df).select("poll_id", collector.record_count)
        assert collect_sorted(documents) == list(enumerate([0, 0, 0, 0, 4, 1, 1]))
    rejects = dict(collect_sorted(polls.failed_polls(df).select("payload", "reason")))
    assert rejects == dict.fromkeys(FAILED_PAYLOADS, "bad_body") | {None: "no_response"}


def test_a_mistyped_value_spoils_nothing_else(spark):
    odd = [
        {"stationcode": "007", "numbikesavailable": v, "ebike": 1}
        for v in ("5", 1.5, True, None, [1])
    ]
    records = [*odd, 7, *[{"name": "ok", "numbikesavailable": 2}] * 25]
    document = snapshots.bike_snapshots(
        make_polls_df(spark, [poll_row(1, "bikes", 0, records)])
    ).first()
    assert document.nb_stations == 31
    assert (document.total_velos_dispo, document.total_electriques) == (50, 5)
    mistyped = ("007", None, 0, 0)
    not_an_object = (None, None, 0, 0)
    tidy = (None, "ok", 2, 0)
    assert document.snapshot == [mistyped] * 5 + [not_an_object] + [tidy] * 14


def test_air_records_keep_their_types(spark):
    records = [
        {"a": None, "b": {"c": [1, "2", True, 0.1]}, "unité": "µg"},
        "text",
        "1",
        1,
        None,
        [],
        2**70,
    ]
    df = make_polls_df(spark, [poll_row(1, "air", 0, records * 2)])
    assert [
        json.loads(text) for text in snapshots.air_snapshots(df).first().data
    ] == records * 2
    current = collect_sorted(snapshots.current_air_records(df))
    assert [json.loads(row[-1]) for row in current] == (records * 2)[:10]


def test_air_records_that_a_variant_cannot_hold_keep_their_source_text(spark):
    cases = {
        '{"results":[{"a":1,"a":2},"text",null]}': ['{"a":1,"a":2}', '"text"', "null"],
        '{"x":["results"], "result\\u0073" : [1e400, {"b":["],\\"", {}]}], "y":[2]}': [
            "1e400",
            '{"b":["],\\"",{}]}',
        ],
        '{"results":[' + "9" * 50 + "]}": ["9" * 50],
        '{"results":[1e5],"results":[ ]}': [],
    }
    df = make_polls_df(
        spark, [poll_row(i, "air", 0, payload) for i, payload in enumerate(cases)]
    )
    assert [row[-1] for row in collect_sorted(snapshots.air_snapshots(df))] == list(
        cases.values()
    )


def test_counts_that_overflow_stop_no_stream(spark, tmp_path):
    def delivery(first_id, day, *counts):
        bikes = [{"numbikesavailable": n} for n in counts]
        readings = [
            {
                "id_compteur": "C",
                "date": f"2025-11-0{day}T0{hour}:00:00Z",
                "comptage_horaire": n,
            }
            for hour, n in enumerate(counts)
        ]
        return [
            poll_row(first_id, "bikes", 0, bikes),
            poll_row(first_id + 1, "counters", 0, readings),
        ]

    append_raw_rows(tmp_path, "districts", [])
    folders = spark, str(tmp_path), str(tmp_path / "out")
    for rows in (delivery(1, 3, 2**63 - 1, 1), delivery(3, 4, 2, 2)):
        append_raw_rows(tmp_path, "feed_polls", rows)
        bikes = feeds.collect_bike_history(*folders).select("total_velos_dispo")
        passages = feeds.collect_counter_history(*folders).select("total_passages")
        daily = feeds.stream_counter_daily_totals(*folders).select("total_passages")
        hourly = feeds.stream_hourly_bike_availability(*folders).select("velos_moyen")
    assert (
        collect_sorted(bikes)
        == collect_sorted(passages)
        == collect_sorted(daily)
        == [(None,), (4,)]
    )
    assert collect_sorted(hourly) == [(2.0**61,)]


def test_a_response_that_lands_a_month_late_is_stored(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    folder = tmp_path / "responses/air"
    folder.mkdir(parents=True)
    for days_late in (0, 30):
        (file := folder / f"{days_late}.json").write_text("{}")
        os.utime(file, (time.time() - days_late * 86_400,) * 2)
        responses = stream_responses(spark, str(folder.parent))
        history.collect(responses, warehouse, [history.HISTORIES["air"]])
    assert history.HISTORIES["air"].read(warehouse).count() == 2


def test_a_small_batch_leaves_the_stored_station_state_untouched(spark, tmp_path):
    def state(poll_id, seconds, stations):
        records = [
            {"stationcode": str(n), "numbikesavailable": poll_id} for n in stations
        ]
        append_raw_rows(
            tmp_path, "feed_polls", [poll_row(poll_id, "bikes", seconds, records)]
        )
        stream = RawTables(spark, str(tmp_path)).stream("feed_polls")
        table = replace(
            live.build_station_state(stream, Warehouse(spark, str(tmp_path / "out"))),
            slots=2,
        )
        return [
            bikes
            for _, bikes in collect_sorted(
                table.catch_up().read().select("id", "velos_dispo")
            )
        ]

    assert state(1, 10, range(4)) == [1, 1, 1, 1]
    files = set(tmp_path.glob("out/live/**/*.parquet"))
    assert state(2, 20, [0]) == [2, 1, 1, 1]
    assert files < set(tmp_path.glob("out/live/**/*.parquet"))
    assert state(3, 30, [1]) == [2, 3, 1, 1]
    assert state(4, 15, [0, 2]) == [2, 3, 4, 1]


def test_reconciling_finds_pending_and_surplus_polls(spark, tmp_path):
    collected = [
        poll_row(1, "air", 0, []),
        poll_row(1, "air", 0, []),
        poll_row(2, "air", 1, None),
        poll_row(3, "air", 2, []),
    ]
    append_raw_rows(tmp_path / "then", "feed_polls", collected)
    append_raw_rows(
        tmp_path / "now",
        "feed_polls",
        [*collected[1:3], poll_row(4, "air", 9, []), poll_row(5, "bikes", 3600, [])],
    )
    feeds.collect_all_feeds(spark, str(tmp_path / "then"), str(tmp_path / "out"))
    report = feeds.reconcile_feed_histories(
        spark, str(tmp_path / "now"), str(tmp_path / "out")
    )
    assert_same_rows(
        report.collect(),
        [
            ("air", date(2025, 11, 3), 3, 3, 1, 1, 2, START + timedelta(seconds=9)),
            ("bikes", date(2025, 11, 4), 1, 0, 0, 1, 0, START + timedelta(hours=1)),
        ],
    )
    exports = Warehouse(spark, str(tmp_path / "out")).exports()
    assert set(exports) == {"history_audit", "history_digest"}


def test_latest_poll_is_found_behind_any_number_of_failures(spark):
    good = [poll_row(i, "counters", 0, [{"id_compteur": f"C{i}"}]) for i in (1, 2)]
    failed = [poll_row(10 + i, "counters", 1 + i, None) for i in range(100)]
    current = snapshots.current_counters(make_polls_df(spark, good + failed))
    assert collect_sorted(current.select("id_compteur", "comptage_horaire")) == [
        ("C2", None)
    ]
    assert snapshots.current_bike_stations(make_polls_df(spark, good)).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        feeds.collect_all_feeds,
        feeds.stream_station_state,
        feeds.stream_hourly_bike_availability,
        feeds.stream_counter_daily_totals,
        feeds.stream_feed_outages,
        feeds.stream_monthly_prices,
    ],
)
def test_stopping_and_late_deliveries_change_nothing(spark, tmp_path, job):
    source = data_dir("sf0.01")
    landing = tmp_path / "landing"
    output = tmp_path / "out"
    table = "property_sales" if job is feeds.stream_monthly_prices else "feed_polls"
    rows = pq.read_table(f"{source}/{table}.parquet").to_pylist()
    append_raw_rows(
        landing, "districts", pq.read_table(f"{source}/districts.parquet").to_pylist()
    )
    newer = rows[len(rows) // 3 :]
    older = rows[: len(rows) // 3]
    for delivery in (newer[::2], older, newer[1::2], []):
        append_raw_rows(landing, table, delivery)
        result = job(spark, str(landing), str(output))

    def expected(name):
        return connect_duckdb(source).sql(sql.statement(name)).to_arrow_table()

    assert_same_table(result.toArrow(), expected(job.__name__))
    if job is feeds.stream_monthly_prices:
        silver = Warehouse(spark, str(output)).read("silver", "delivered_sales")
        assert_same_table(silver.toArrow(), expected("clean_sales"))


@pytest.mark.parametrize(
    "swapped", [False, True], ids=["before the swap", "after the swap"]
)
def test_a_batch_that_crashes_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, swapped
):
    def run():
        return feeds.stream_feed_outages(spark, str(tmp_path), str(tmp_path / "out"))

    swap_in = LiveTable._swap_in

    def crash(*args):
        if swapped:
            swap_in(*args)
        raise OSError("made-up crash")

    append_raw_rows(
        tmp_path,
        "feed_polls",
        [poll_row(1, "air", 3500, []), poll_row(2, "air", 3740, [])],
    )
    assert collect_sorted(run().select("nb_polls", "outage_before_s")) == [
        (1, None),
        (1, 240.0),
    ]
    append_raw_rows(tmp_path, "feed_polls", [poll_row(3, "air", 3620, [])])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(LiveTable, "_swap_in", crash)
        run()
    assert collect_sorted(run().select("nb_polls", "outage_before_s")) == [(3, None)]


def test_a_revised_reading_rewrites_its_own_day_only(spark, tmp_path):
    def reading(when, count):
        return {"id_compteur": "C", "date": when, "comptage_horaire": count}

    def totals(*delivery):
        append_raw_rows(tmp_path, "feed_polls", delivery)
        result = feeds.stream_counter_daily_totals(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return collect_sorted(result.select("jour", "total_passages"))

    first = [
        reading("2025-11-04T00:30:00+01:00", 9),
        reading("2025-11-04T08:00:00Z", 1),
    ]
    assert totals(poll_row(2, "counters", 10, first)) == [
        (date(2025, 11, 3), 9),
        (date(2025, 11, 4), 1),
    ]
    untouched = set(tmp_path.glob("out/live/**/*-2025-11-04/*.parquet"))

    same_hour = "2025-11-03T23:30:00+00:00"
    revised = poll_row(
        3,
        "counters",
        20,
        [reading(same_hour, 5), reading(same_hour, 4), reading(same_hour, None)],
    )
    late = poll_row(9, "counters", 0, [reading(same_hour, 99)])
    assert totals(revised, late) == [(date(2025, 11, 3), 4), (date(2025, 11, 4), 1)]
    assert (
        untouched
        and set(tmp_path.glob("out/live/**/*-2025-11-04/*.parquet")) == untouched
    )


def test_missing_histories_are_reported_as_empty(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    names = ["air", "bikes", "counters"]
    assert collect_sorted(
        feeds.history_audit(spark, data_dir("sf0.001"), warehouse.root)
    ) == [(name, 0, None, None, None, None) for name in [*names, "total"]]
    assert collect_sorted(history.count_stored_rows(warehouse)) == [
        (name, 0, 0, 0) for name in names
    ]
    assert not list(tmp_path.iterdir())


def test_export_holds_whole_documents_and_lists_empty_feeds(spark, tmp_path):
    append_raw_rows(
        tmp_path,
        "feed_polls",
        [poll_row(i, "air", i // 2 + 0.5, [{"n": i}]) for i in range(5)],
    )
    feeds.collect_air_history(spark, str(tmp_path), str(tmp_path / "out"))
    feeds.history_export(spark, str(tmp_path), str(tmp_path / "out"))
    lines = [
        line
        for path in tmp_path.glob("out/exports/*/v-*/*.json")
        for line in path.read_text().splitlines()
    ]
    export = {entry["feed"]: entry for entry in map(json.loads, lines)}
    assert export["bikes"] == {"feed": "bikes", "nb_documents": 0, "newest": []}
    assert export["air"]["nb_documents"] == 5
    newest = [entry["document"] for entry in export["air"]["newest"]]
    assert [document["data"] for document in newest] == [
        ['{"n":4}'],
        ['{"n":3}'],
        ['{"n":2}'],
    ]
    assert newest[0]["polled_at"] == "2025-11-03T23:00:02.500000"


def test_a_following_collector_survives_an_audit_and_is_searched_by_day(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    collector = history.Collector("air", snapshots.air_snapshots, cadence_s=0.2)
    append_raw_rows(tmp_path, "feed_polls", [poll_row(1, "air", 0, [])])
    query = collector.start(
        RawTables(spark, str(tmp_path)).stream("feed_polls"), warehouse, follow=True
    )
    try:
        query.processAllAvailable()
        assert collect_sorted(
            feeds.history_audit(spark, str(tmp_path), warehouse.root)
        )[0][:2] == ("air", 1)
        assert query.isActive
        append_raw_rows(
            tmp_path,
            "feed_polls",
            [poll_row(2, "air", 3700, []), poll_row(3, "air", 9000, [])],
        )
        deadline = time.monotonic() + 60
        while collector.read(warehouse).count() < 3 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    hour = collector.read(
        warehouse, since=START + timedelta(hours=1), until=START + timedelta(hours=2)
    )
    assert collect_sorted(hour.select("poll_id")) == [(2,)]
    assert [c.cadence_s for c in history.HISTORIES.values()] == [30, 40, 35]


def test_interrupted_collectors_stop_and_report_their_counts(spark, tmp_path):
    def interrupt_after_first_batches():
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline and not finished.wait(0.1):
            if len(list(tmp_path.glob("out/checkpoints/*/commits/0"))) == len(
                history.COLLECTORS
            ):
                break
        if not finished.is_set():
            os.kill(os.getpid(), signal.SIGINT)

    append_raw_rows(
        tmp_path,
        "feed_polls",
        [poll_row(1, "air", 0, [{}]), poll_row(2, "bikes", 0, None)],
    )
    finished = threading.Event()
    threading.Thread(target=interrupt_after_first_batches).start()
    try:
        counts = feeds.collect_all_feeds(
            spark, str(tmp_path), str(tmp_path / "out"), follow=True
        )
    finally:
        finished.set()
    assert collect_sorted(counts) == [
        ("air", 1, 0, 1),
        ("bikes", 0, 1, 0),
        ("counters", 0, 0, 0),
    ]
    assert not spark.streams.active


def test_a_collector_that_cannot_start_leaves_no_other_running(spark, tmp_path):
    append_raw_rows(tmp_path, "feed_polls", [poll_row(1, "air", 0, [])])
    broken = history.Collector("broken", lambda df: df.select("no_such_column"), 30)
    stream = RawTables(spark, str(tmp_path)).stream("feed_polls")
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    with pytest.raises(AnalysisException):
        history.collect(stream, warehouse, [history.REJECTS, broken], follow=True)
    assert not spark.streams.active
