"""An append-only table partitioned by UTC day that can be compacted while a stream writes to it.

Rows are stored in *segments*: immutable folders that hold one day of one batch or compaction.
Two logs track the active segments, so the stream and the compaction never write the same file:

- The stream adds one entry per batch to ``_batches``, keyed by batch number. This makes replays
  idempotent and keeps the commit cost independent of table size.
- A compaction publishes a manifest to ``_log``, listing each day's segments ``through`` a batch.

Readers combine the latest manifest with all later batches, so they see every row exactly once.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citygrain.errors import SourceError
from citygrain.functions.times import utc_day
from citygrain.runtime import Limit, estimate_input_bytes, run_concurrently
from citygrain.sources.files import (
    discard,
    join_path,
    allocate_unique_folder,
    list_subfolders,
)
from citygrain.sources.manifests import Log, entry_name, add_tombstones

# Target file size for compaction.
COMPACTED_FILE_BYTES = Limit("spark.citygrain.compactedFileBytes", 128 * 2**20)

_DAY, _MERGED = "day", "merged"


@dataclass(frozen=True)
class DailyPartitionedStore:
    """A table with ``schema`` under ``root``, partitioned by the day of the ``time`` column."""

    spark: SparkSession
    root: str
    schema: StructType
    time: str

    @property
    def manifests(self) -> Log:
        return Log(self.spark, self.root)

    @property
    def batches(self) -> Log:
        return Log(self.spark, self.root, "_batches")

    def append(
        self, df: DataFrame, batch_id: int, stream_id: str | None = None
    ) -> None:
        """Append a micro-batch idempotently. Batch IDs must be consecutive, starting at 0."""
        entry_number = batch_id + 1
        batch_log = self.batches
        is_committed = batch_log.has(entry_number)
        if is_committed and batch_log.get(entry_number)["stream"] == stream_id:
            return
        if is_committed or not (
            batch_log.has(batch_id) if batch_id else not self.manifests.has(1)
        ):
            raise SourceError(
                f"{self.root} was not written from this stream's checkpoint"
            )

        folder = allocate_unique_folder(self.root, "batch")
        path = join_path(self.root, folder)
        sorted_df = df.withColumn(_DAY, utc_day(self.time)).sortWithinPartitions(
            _DAY, self.time
        )
        sorted_df.write.parquet(path, partitionBy=_DAY)
        days = {
            name.partition("=")[2]: f"{folder}/{name}"
            for name in list_subfolders(self.spark, path)
        }
        if (
            not batch_log.put(entry_number, {"stream": stream_id, "days": days})
            or not days
        ):
            discard(self.spark, path)

    def days(self) -> dict[str, list[str]]:
        """Return the currently active segments for each day."""
        while True:
            version = self.manifests.last()
            days = self._with_batches(self.manifests.get(version))["days"]
            # Retry after a concurrent compaction, which may have removed some of those batches.
            if not self.manifests.has(version + 1):
                return days

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read rows from ``since`` to ``until``. Other days are pruned before listing files."""
        first_day, last_day = (
            ts and ts.astimezone(UTC).date().isoformat() for ts in (since, until)
        )
        df = self._read(
            segment
            for day, segments in self.days().items()
            if (first_day or day) <= day <= (last_day or day)
            for segment in segments
        )
        if since is not None:
            df = df.filter(F.col(self.time) >= since)
        return df if until is None else df.filter(F.col(self.time) <= until)

    def compact(self, before: str) -> list[str]:
        """Compact the days with new rows ``before`` the given ISO date, and return those days.

        Readers see no change until the single manifest commit at the end. Replaced segments are
        only tombstoned; :meth:`~citygrain.sources.manifests.Log.sweep` deletes them later.
        """
        to_compact = {
            day: segments
            for day, segments in sorted(self.days().items())
            if day < before
            and (len(segments) > 1 or not segments[0].startswith(_MERGED))
        }
        merge_tasks = {
            day: partial(self._merge, day, segments)
            for day, segments in to_compact.items()
        }
        merged_segments = run_concurrently(self.spark, merge_tasks)

        def replace_segments(manifest: dict) -> dict:
            first_entry = max(manifest.get("through", 0), 1)
            state = self._with_batches(manifest)
            days = state["days"]
            candidate_paths = _referenced_paths(days) | set(merged_segments.values())
            for day, segment in merged_segments.items():
                # A concurrent batch may have appended to the day, or a compaction replaced it.
                if set(to_compact[day]) <= set(days[day]):
                    days[day] = [
                        segment,
                        *sorted(set(days[day]) - set(to_compact[day])),
                    ]
            # Keep the last batch's entry, which the stream needs to verify its position.
            entry_numbers = range(first_entry, state["through"])
            obsolete_entries = {
                f"{self.batches.name}/{entry_name(number)}" for number in entry_numbers
            }
            return (
                add_tombstones(
                    state,
                    (candidate_paths - _referenced_paths(days)) | obsolete_entries,
                )
                if days
                else manifest
            )

        self.manifests.update(replace_segments)
        return list(to_compact)

    def _with_batches(self, manifest: dict) -> dict:
        """Return the manifest with all later batches applied."""
        days = manifest.get("days", {})
        last_entry = manifest.get("through", 0)
        while self.batches.has(last_entry + 1):
            last_entry += 1
            for day, segment in self.batches.get(last_entry)["days"].items():
                days.setdefault(day, []).append(segment)
        return manifest | {"days": days, "through": last_entry}

    def _merge(self, day: str, segments: list[str]) -> str:
        """Merge ``segments`` into one time-sorted segment with files near the target size."""
        df = self._read(segments)
        target_bytes = COMPACTED_FILE_BYTES.of(self.spark)
        n_files = math.ceil(estimate_input_bytes(df) / target_bytes)
        while True:
            segment = allocate_unique_folder(self.root, f"{_MERGED}-{day}")
            sorted_df = df.repartitionByRange(n_files, self.time).sortWithinPartitions(
                self.time
            )
            sorted_df.write.parquet(join_path(self.root, segment))
            # Small Parquet files are mostly footer, so input size can overestimate output size.
            n_files_needed = math.ceil(
                estimate_input_bytes(self._read([segment])) / target_bytes
            )
            if n_files <= 2 * n_files_needed:
                return segment
            discard(self.spark, join_path(self.root, segment))
            n_files = n_files_needed

    def _read(self, segments: Iterable[str]) -> DataFrame:
        paths = [join_path(self.root, segment) for segment in segments]
        return self.spark.read.schema(self.schema).parquet(*paths)


def _referenced_paths(days: dict[str, list[str]]) -> set[str]:
    """Return all segment paths and their parent batch folders."""
    segments = {segment for day_segments in days.values() for segment in day_segments}
    return segments | {segment.partition("/")[0] for segment in segments}
