"""Append-only feed histories, rejected polls, and audit and reconciliation reports.

Each history has its own stateless query that writes to a
:class:`~citygrain.streaming.store.DailyPartitionedStore`. Every poll is stored exactly once across
restarts, executor failures and compactions.
"""

from collections.abc import Callable, Iterable
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from citygrain.functions.json import to_variant
from citygrain.functions.numbers import total
from citygrain.functions.times import utc_day, format_utc_iso, format_utc
from citygrain.operators.columns import empty_frame, union_all
from citygrain.operators.ranking import rank_within_groups
from citygrain.runtime import checkpoint_and_measure, run_concurrently
from citygrain.sources.manifests import GRACE_PERIOD_S
from citygrain.sources.raw import SCHEMAS
from citygrain.sources.warehouse import FEEDS, Warehouse
from citygrain.streaming import queries, snapshots
from citygrain.streaming.polls import AIR, BIKES, COUNTERS, failed_polls
from citygrain.streaming.store import DailyPartitionedStore

# How often long-running collectors compact their stores.
COMPACTION_INTERVAL_S = 3600.0


@dataclass(frozen=True)
class Collector:
    """Ingestion job for one history table, defined by a poll transform and a trigger interval."""

    name: str
    rows: Callable[[DataFrame], DataFrame]
    cadence_s: float
    record_count: str | None = None

    def store(
        self, warehouse: Warehouse, schema: StructType | None = None
    ) -> DailyPartitionedStore:
        """Return the history's store, inferring ``schema`` from the transform if it is omitted."""
        spark = warehouse.spark
        poll_schema = StructType.fromDDL(SCHEMAS["feed_polls"])
        schema = schema or self.rows(empty_frame(spark, poll_schema)).schema
        return DailyPartitionedStore(
            spark, warehouse.path(FEEDS, self.name), schema, "polled_at"
        )

    def start(
        self, polls: DataFrame, warehouse: Warehouse, follow: bool = False
    ) -> StreamingQuery:
        """Start ingesting landed polls. With ``follow``, keep running at the trigger interval."""
        rows = self.rows(polls)
        sc = warehouse.spark.sparkContext
        store = self.store(warehouse, rows.schema)

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            store.append(
                batch_df, batch_id, sc.getLocalProperty("sql.streaming.queryId")
            )

        writer = rows.writeStream.foreachBatch(append_batch)
        return queries.start(
            writer, warehouse, self.name, self.cadence_s if follow else None
        )

    def read(
        self,
        warehouse: Warehouse,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Read the rows polled from ``since`` to ``until``, pruning other daily partitions.

        Return an empty DataFrame if the history has never been written.
        """
        return self.store(warehouse).read(since, until)


HISTORIES = {
    BIKES: Collector(BIKES, snapshots.bike_snapshots, 30, "nb_stations"),
    AIR: Collector(AIR, snapshots.air_snapshots, 40, "nb_records"),
    COUNTERS: Collector(COUNTERS, snapshots.counter_snapshots, 35, "nb_compteurs"),
}
REJECTS = Collector("rejects", failed_polls, 30)
COLLECTORS = (*HISTORIES.values(), REJECTS)


def collect(
    polls: DataFrame,
    warehouse: Warehouse,
    collectors: Iterable[Collector] = COLLECTORS,
    follow: bool = False,
    compact_every_s: float = COMPACTION_INTERVAL_S,
) -> None:
    """Run collectors concurrently until they have caught up or, with ``follow``, until Ctrl-C.

    Closed daily partitions are compacted periodically while the collectors run.
    """
    streams = (collector.start(polls, warehouse, follow) for collector in collectors)
    with queries.stop_on_signal() if follow else nullcontext() as stop_event:
        queries.await_all(
            streams, stop_event, partial(compact, warehouse), compact_every_s
        )


def compact(warehouse: Warehouse, grace_s: float = GRACE_PERIOD_S) -> list[str]:
    """Compact closed daily partitions that have new rows. Safe to call while collectors run.

    A day is closed once any store has a poll from a later day. Files superseded at least
    ``grace_s`` seconds ago are deleted if this run wrote them; otherwise their paths are returned.
    """
    stores = {collector.name: collector.store(warehouse) for collector in COLLECTORS}
    open_day = max(
        (day for store in stores.values() for day in store.days()), default=""
    )
    compactions = {
        name: partial(store.compact, open_day) for name, store in stores.items()
    }
    run_concurrently(warehouse.spark, compactions)
    return [
        path for store in stores.values() for path in store.manifests.sweep(grace_s)
    ]


def stored_days(warehouse: Warehouse) -> DataFrame:
    """Return row counts, closed status and current file statistics per store and UTC day."""
    rows = union_all(
        c.read(warehouse).selectExpr(
            *(
                f"'{c.name}' AS store",
                "polled_at",
                f"{c.record_count or '0L'} AS records",
            ),
            *("_metadata.file_path", "_metadata.file_size"),
        )
        for c in COLLECTORS
    )
    daily_stats = (
        rows.groupBy(
            "store", utc_day("polled_at").alias("jour"), "file_path", "file_size"
        )
        .agg(
            *(F.count("*").alias("rows"), F.sum("records").alias("records")),
            *(
                F.min("polled_at").alias("first_at"),
                F.max("polled_at").alias("last_at"),
            ),
        )
        .groupBy("store", "jour")
        .agg(
            *(F.sum("rows").alias("nb_rows"), F.sum("records").alias("nb_records")),
            *(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")),
            *(F.count("*").alias("nb_files"), F.sum("file_size").alias("nb_bytes")),
        )
    )
    daily_stats, metrics = checkpoint_and_measure(
        daily_stats, day=F.max(F.unix_date("jour"))
    )
    is_closed = (F.unix_date("jour") < F.lit(metrics["day"])).alias("closed")
    return daily_stats.select(
        *daily_stats.columns[:-2], is_closed, *daily_stats.columns[-2:]
    )


def count_stored_rows(warehouse: Warehouse) -> DataFrame:
    """Count the stored documents, the records they represent and the rejected polls per feed."""
    rejects = (
        REJECTS.read(warehouse)
        .filter(F.col("feed").isin(*HISTORIES))
        .select("feed", "reason")
    )
    return (
        union_all(
            [
                _read_history_documents(warehouse),
                rejects,
                _feed_placeholder_rows(warehouse),
            ]
        )
        .groupBy("feed")
        .agg(
            F.count("poll_id").alias("nb_documents"),
            F.count("reason").alias("nb_rejected"),
            total("nb_records").alias("nb_records"),
        )
    )


def audit(warehouse: Warehouse) -> DataFrame:
    """Return the document count, time range and latest totals per feed.

    The result includes empty feeds and a ``total`` row.
    """
    poll_summary = F.struct("polled_at", "poll_id", "nb_records", "total_velos_dispo")
    feed_stats = (
        union_all(
            [_read_history_documents(warehouse), _feed_placeholder_rows(warehouse)]
        )
        .groupBy("feed")
        .agg(
            F.count("poll_id").alias("nb_documents"),
            F.min("polled_at").alias("first_at"),
            F.max(poll_summary).alias("last"),
        )
    )
    details = {
        "first_at": format_utc("first_at"),
        "last_at": format_utc("last.polled_at"),
        "latest_nb_records": F.col("last.nb_records"),
        "latest_velos_dispo": F.col("last.total_velos_dispo"),
    }
    is_feed_row = F.grouping("feed") == 0
    return (
        feed_stats.rollup("feed")
        .agg(
            F.sum("nb_documents").alias("nb_documents"),
            *(
                F.when(is_feed_row, F.max(detail)).alias(name)
                for name, detail in details.items()
            ),
        )
        .fillna("total", "feed")
    )


def digest(warehouse: Warehouse, newest: int = 3) -> DataFrame:
    """Return each feed's document count and latest full documents, most recent first.

    ``newest`` limits the number of documents per feed. Empty feeds are included.
    """
    order = [F.desc("polled_at"), F.desc("poll_id")]
    document = to_variant(
        F.struct("*").withField("polled_at", format_utc_iso("polled_at"))
    )
    latest_df = union_all(
        collector.read(warehouse)
        .orderBy(*order)
        .limit(newest)
        .select(*_summary_columns(collector), document.alias("document"))
        for collector in HISTORIES.values()
    )
    entries = rank_within_groups(latest_df, "feed", order, newest, "recency").select(
        "feed", F.struct("recency", "nb_records", "document").alias("entry")
    )
    poll_ids = _read_history_documents(warehouse).select("feed", "poll_id")
    by_recency = F.array_sort(
        F.collect_list("entry"), lambda a, b: a["recency"] - b["recency"]
    )
    return (
        union_all([poll_ids, entries, _feed_placeholder_rows(warehouse)])
        .groupBy("feed")
        .agg(F.count("poll_id").alias("nb_documents"), by_recency.alias("newest"))
    )


def export(warehouse: Warehouse) -> DataFrame:
    """Overwrite the JSON export of :func:`digest` and return one row per exported document."""
    digests = warehouse.export_documents("history_digest", digest(warehouse))
    return digests.select("feed", "nb_documents", F.inline("newest")).select(
        "feed",
        "recency",
        F.variant_get("document", "$.poll_id", "bigint").alias("poll_id"),
        F.variant_get("document", "$.polled_at", "string").alias("polled_at_iso"),
        "nb_records",
        "nb_documents",
    )


def reconcile(polls: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Reconcile landed ``polls`` against stored documents and rejects, per feed and UTC day.

    A poll missing from both stores counts as pending. An unmatched or duplicate stored row counts
    as surplus.
    """
    inputs = {
        "landed": polls,
        "documents": _read_history_documents(warehouse),
        "rejected": REJECTS.read(warehouse),
    }
    tagged_polls = union_all(
        df.select("feed", "poll_id", "polled_at", F.lit(1).alias(name))
        for name, df in inputs.items()
    )
    count_diff = F.expr("landed - documents - rejected")
    return (
        tagged_polls.filter(F.col("feed").isin(*HISTORIES))
        .groupBy("feed", "poll_id")
        .agg(
            F.min("polled_at").alias("polled_at"),
            *(F.count(name).alias(name) for name in inputs),
        )
        .groupBy("feed", utc_day("polled_at").alias("jour"))
        .agg(
            *(F.sum(name).alias(f"nb_{name}") for name in inputs),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("nb_pending"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("nb_surplus"),
            F.min(F.when(count_diff > 0, F.col("polled_at"))).alias("first_pending_at"),
        )
    )


def _summary_columns(collector: Collector) -> list[Column | str]:
    record_count = F.col(collector.record_count).alias("nb_records")
    return [F.lit(collector.name).alias("feed"), "polled_at", "poll_id", record_count]


def _read_history_documents(warehouse: Warehouse) -> DataFrame:
    """Read the documents of all histories, excluding their nested records."""
    return union_all(
        collector.read(warehouse).select(
            *_summary_columns(collector),
            *(["total_velos_dispo"] if feed == BIKES else []),
        )
        for feed, collector in HISTORIES.items()
    )


def _feed_placeholder_rows(warehouse: Warehouse) -> DataFrame:
    """Return one row per feed to union with a report's input, so empty feeds still appear."""
    single_row_df = warehouse.spark.range(1, numPartitions=1)
    return single_row_df.select(F.explode(F.lit(list(HISTORIES))).alias("feed"))
