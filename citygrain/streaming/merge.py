"""Merge a stream into a partitioned Parquet table with exactly-once semantics.

Aggregating arbitrarily late data would grow Spark's state store without bound. Instead, the stored
table serves as the state, and each micro-batch is merged with only the partitions it affects.

Merged partitions and their rollups are written to new folders, then committed in a single manifest
along with the batch ID. Readers therefore never see a partially applied batch or a stale rollup,
and a batch replayed after a restart is detected by its ID and skipped.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citygrain.errors import SourceError
from citygrain.operators.columns import empty_frame
from citygrain.runtime import checkpoint_and_measure
from citygrain.sources.files import join_path, allocate_unique_folder, list_subfolders
from citygrain.sources.manifests import Log, add_tombstones
from citygrain.sources.warehouse import LIVE, Warehouse
from citygrain.streaming import queries

Transform = Callable[[DataFrame], DataFrame]
# Maps each partition label of a table to the folder that holds the partition.
Segments = Mapping[str, str]

_LABEL_COL = "part"
_BATCHES_PER_VACUUM = 16


@dataclass(frozen=True)
class LiveTable:
    """A table at ``live/<name>``, updated incrementally from the ``source`` stream.

    ``changes`` transforms a batch to the table's schema, and ``combine`` reduces those rows to one
    per key. Each key must belong to a single value of ``partition``, a low-cardinality column such
    as a day. ``rollups`` are additional tables derived from this one, partition by partition.
    """

    warehouse: Warehouse
    name: str
    source: DataFrame
    changes: Transform
    combine: Transform
    partition: str
    rollups: Mapping[str, Transform] = field(default_factory=dict)

    @property
    def log(self) -> Log:
        return Log(self.warehouse.spark, self.warehouse.path(LIVE, self.name))

    def start(self, every_s: float | None = None) -> StreamingQuery:
        """Start or resume the query. With a trigger interval, it runs until stopped."""
        writer = self.source.writeStream.foreachBatch(self.apply_batch)
        return queries.start(writer, self.warehouse, self.name, every_s)

    def catch_up(self) -> "LiveTable":
        """Process all currently available data."""
        queries.await_all([self.start()])
        return self

    def read(self, rollup: str | None = None) -> DataFrame:
        """Read the current table or one of its rollups. The result is empty until rows arrive."""
        spark = self.warehouse.spark
        template_df = self.combine(self.changes(empty_frame(spark, self.source.schema)))
        if rollup is not None:
            template_df = self.rollups[rollup](template_df)
        tables = self.log.get(self.log.last()).get("tables", {})
        return self._read(template_df, tables.get(rollup or self.name, {}).values())

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the next micro-batch into the table. Replaying the latest batch is a no-op.

        Any other batch is rejected, since it would double-count rows after a checkpoint is lost.
        """
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        manifest = self.log.get(self.log.last())
        if manifest.get("applied") == [query_id, batch_id]:
            return
        if manifest.get("applied", [query_id, -1]) != [query_id, batch_id - 1]:
            raise SourceError(
                f"{self.log.root} was not written from this stream's checkpoint"
            )

        existing = manifest.get("tables", {}).get(self.name, {})
        merged_df = self._new_partitions(self.changes(batch_df), existing, batch_id)
        staged = {self.name: self._write(merged_df, self.name)}
        for name, transform in self.rollups.items():
            staged_df = self._read(merged_df, staged[self.name].values())
            staged[name] = self._write(transform(staged_df), name)
        self._swap_in(staged, [query_id, batch_id])
        if (batch_id + 1) % _BATCHES_PER_VACUUM == 0:
            self.log.sweep()

    def _new_partitions(
        self, changes: DataFrame, existing: Segments, batch_id: int
    ) -> DataFrame:
        """Return the merged rows of affected partitions, without listing or reading any others."""
        if not existing:
            return self.combine(changes)
        changes, metrics = checkpoint_and_measure(
            self.combine(changes), labels=F.collect_set(self._label())
        )
        segments = (existing[label] for label in metrics["labels"] if label in existing)
        return self.combine(changes.unionByName(self._read(changes, segments)))

    def _label(self) -> Column:
        """Return a path-safe partition label for each row, even if the partition value is null."""
        value = F.regexp_replace(F.col(self.partition).cast("string"), r"[^\w-]", "_")
        return F.concat_ws("-", F.lit(self.partition), value)

    def _write(self, df: DataFrame, name: str) -> Segments:
        folder = allocate_unique_folder(self.log.root, name)
        path = join_path(self.log.root, folder)
        labelled_df = df.withColumn(_LABEL_COL, self._label()).hint(
            "rebalance", _LABEL_COL
        )
        labelled_df.write.parquet(path, partitionBy=_LABEL_COL)
        subfolders = list_subfolders(df.sparkSession, path)
        return {
            subfolder.partition("=")[2]: f"{folder}/{subfolder}"
            for subfolder in subfolders
        }

    def _read(self, template_df: DataFrame, segments: Iterable[str]) -> DataFrame:
        paths = (join_path(self.log.root, segment) for segment in segments)
        return template_df.sparkSession.read.schema(template_df.schema).parquet(*paths)

    def _swap_in(self, staged: Mapping[str, Segments], applied_batch: list) -> None:
        """Commit a batch. Replaced partitions are dropped even from rollups with no new rows."""

        def update_manifest(manifest: dict) -> dict:
            previous, tables = manifest.get("tables", {}), {}
            for name, new in staged.items():
                old = previous.get(name, {})
                tables[name] = {
                    key: old[key] for key in old if key not in staged[self.name]
                } | new
            updated = manifest | {"tables": tables, "applied": applied_batch}
            return add_tombstones(
                updated, _referenced_paths(previous) - _referenced_paths(tables)
            )

        self.log.update(update_manifest)


@dataclass(frozen=True)
class UpsertTable(LiveTable):
    """A merge-on-read live table for streams where each batch would rewrite every partition.

    ``combine`` must deduplicate by key, since a row may be stored twice. Each batch writes only its
    own rows to the next slot in a ring buffer of size ``slots``, and reads merge all slots. When
    the buffer wraps around, all data is compacted into slot 0 and the other slots can be reused.
    """

    partition: str = "slot"
    slots: int = 16

    def read(self) -> DataFrame:
        """Read the table, deduplicated by key. The result is empty until rows arrive."""
        return self.combine(super().read())

    def _new_partitions(
        self, changes: DataFrame, existing: Segments, batch_id: int
    ) -> DataFrame:
        slot = batch_id % self.slots
        if existing and slot == 0:
            changes = changes.unionByName(self._read(changes, existing.values()))
        return self.combine(changes).withColumn(self.partition, F.lit(slot))


def _referenced_paths(tables: Mapping[str, Segments]) -> set[str]:
    """Return all segment paths and their parent folders."""
    segments = {segment for table in tables.values() for segment in table.values()}
    return segments | {segment.partition("/")[0] for segment in segments}
