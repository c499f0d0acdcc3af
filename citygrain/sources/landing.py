"""A streaming source for polls that tails a delivery log instead of listing a folder.

Spark's file source lists every landed file on each trigger and tracks them all, so its state grows
without bound. Here, producers append a numbered log entry listing their files, and a stream's only
state is the number of the last entry it consumed. Each trigger probes for the next number and opens
only the new files. Discovery ignores file timestamps, so a poll is processed exactly once no matter
how late it arrives.

Pollers do not need Spark. For example, entry 12 is ``_deliveries/000000000012.json``, which must be
created atomically and after entry 11: ``{"responses": ["bikes/0901.json", "air/0902.json"]}``.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from citygrain.sources.files import join_path, allocate_unique_folder, qualify_path
from citygrain.sources.manifests import Log, entry_name, find_last_entry_number
from citygrain.sources.ranges import locate, open_file
from citygrain.sources.raw import SCHEMAS

_LOG_DIR = "_deliveries"
_RESPONSES_PER_TASK = 500
# A response id is its entry number followed by this many bits for its position within the entry.
_POSITION_BITS = 24


@dataclass(frozen=True)
class LandingLog:
    """The delivery log under ``folder``. Supports any number of concurrent pollers and streams."""

    spark: SparkSession
    folder: str

    def announce(self, responses: Sequence[str]) -> int:
        """Register ``<feed>/<name>`` files, one per response, and return the log entry number.

        A response's timestamp is its file's modification time. Register each file only once.
        """
        if len(responses) >= 2**_POSITION_BITS:
            raise ValueError("Announce so many responses in several entries")
        return self._add({"responses": list(responses)})

    def deliver(self, polls: DataFrame) -> int:
        """Write a table of polls and commit it atomically, so streams never see a partial write."""
        name = allocate_unique_folder(self.folder, "polls")
        conformed_df = polls.to(StructType.fromDDL(SCHEMAS["feed_polls"]))
        conformed_df.write.parquet(join_path(self.folder, name))
        return self._add({"table": name})

    def stream(self) -> DataFrame:
        """Return the logged polls as a streaming DataFrame with the ``feed_polls`` schema."""
        self.spark.dataSource.register(_DeliveryDataSource)
        # Without this, a run that finds an uncommitted batch would replay only that batch and stop.
        self.spark.conf.set(
            "spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true"
        )
        reader = self.spark.readStream.format(_DeliveryDataSource.name())
        return reader.load(folder=qualify_path(self.spark, self.folder))

    def await_entry(self, query: StreamingQuery, number: int) -> None:
        """Block until a running query over :meth:`stream` has processed entry ``number``."""

        def get_last_processed_entry() -> int:
            progress = query.lastProgress
            offset = (
                json.loads(progress.json)["sources"][0]["endOffset"]
                if progress
                else None
            )
            return offset["entry"] if offset else 0

        # Loop because processAllAvailable() may return after a trigger that predates the entry.
        while query.isActive and get_last_processed_entry() < number:
            query.processAllAvailable()
        if error := query.exception():
            raise error

    def _add(self, entry: dict) -> int:
        log = Log(self.spark, self.folder, _LOG_DIR)
        number = 0
        while not log.put(number := log.last(number) + 1, entry):
            continue
        return number


class _DeliveryDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "citygrain_deliveries"

    def schema(self) -> str:
        return SCHEMAS["feed_polls"]

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return DeliveryReader(self.options["folder"], to_arrow_schema(schema))


@dataclass
class _DeliveryPartition(InputPartition):
    """The input of one task: a single Parquet file, or a batch of responses with their ids."""

    table_file: str | None = None
    responses: Sequence[tuple[int, str]] = ()


@dataclass
class DeliveryReader(DataSourceStreamReader):
    """Plans and reads partitions for the log entries between two offsets."""

    folder: str
    schema: pa.Schema
    known: int = 0

    def initialOffset(self) -> dict:
        return {"entry": 0}

    def latestOffset(self) -> dict:
        filesystem, log_dir = locate(join_path(self.folder, _LOG_DIR))

        def entry_exists(number: int) -> bool:
            return filesystem.get_file_info(
                join_path(log_dir, entry_name(number))
            ).is_file

        self.known = find_last_entry_number(entry_exists, self.known)
        return {"entry": self.known}

    def partitions(self, start: dict, end: dict) -> list[_DeliveryPartition]:
        filesystem, root = locate(self.folder)
        input_partitions = []
        for number in range(start["entry"] + 1, end["entry"] + 1):
            with open_file(
                join_path(self.folder, _LOG_DIR, entry_name(number))
            ) as file:
                entry = json.loads(file.read())
            responses = enumerate(entry.get("responses", ()), number << _POSITION_BITS)
            input_partitions += (
                _DeliveryPartition(responses=batch)
                for batch in batched(responses, _RESPONSES_PER_TASK)
            )
            if table := entry.get("table"):
                files = filesystem.get_file_info(
                    pyarrow.fs.FileSelector(f"{root}/{table}")
                )
                names = sorted(
                    file.base_name for file in files if file.extension == "parquet"
                )
                input_partitions += (
                    _DeliveryPartition(table_file=f"{table}/{name}") for name in names
                )
        return input_partitions or [_DeliveryPartition()]

    def read(self, share: _DeliveryPartition) -> Iterator[pa.RecordBatch]:
        if share.table_file:
            with open_file(join_path(self.folder, share.table_file)) as file:
                parquet_file = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
                yield from (
                    batch.cast(self.schema)
                    for batch in parquet_file.iter_batches(1_000)
                )
        if share.responses:
            rows = [self._response(*response) for response in share.responses]
            yield pa.record_batch(list(zip(*rows)), self.schema)

    def _response(self, poll_id: int, name: str) -> tuple:
        filesystem, path = locate(join_path(self.folder, name))
        with filesystem.open_input_file(path) as file:
            payload = file.read().decode(errors="replace")
        return (
            poll_id,
            path.split("/")[-2],
            filesystem.get_file_info(path).mtime,
            payload,
        )
