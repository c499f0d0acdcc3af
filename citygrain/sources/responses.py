"""Raw feed responses written by a poller: one file per request under ``<folder>/<feed>/``."""

from pyspark.sql import DataFrame, SparkSession

from citygrain.sources.files import UNLIMITED_FILE_AGE, join_path

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def stream_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Stream response files as polls, keyed by path hash and timestamped by modification time.

    Pollers should write each response to a temporary location and then move it in, to prevent
    partial reads. Late-arriving responses are never dropped. Every trigger lists the entire folder,
    so prefer :class:`~citygrain.sources.landing.LandingLog` for long-running ingestion.
    """
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    files = reader.load(join_path(folder, "*"), maxFileAge=UNLIMITED_FILE_AGE)
    return files.selectExpr(
        "xxhash64(path) AS poll_id",
        "split_part(path, '/', -2) AS feed",
        "modificationTime AS polled_at",
        "make_valid_utf8(string(content)) AS payload",
    )
