"""Spark session setup tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from citygrain.sources.files import get_folder_size

_BYTES_PER_PARTITION = 64 * 2**20
_MAX_PARTITIONS = 30_000

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the legacy INT96 encoding, this one has min/max statistics, so time filters skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON stored in Parquet is highly compressed, so even a small file benefits from several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One build generates several hundred classes; the default cache of 100 would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("citygrain").config(
        map={**_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_shuffle_partitions(spark: SparkSession, data_dir: str) -> None:
    """Set the number of shuffle partitions from the input size, unless already configured.

    Spark's default of 200 is too high for a town-sized dataset and far too low for a national one.
    Adaptive query execution coalesces the partitions of shuffles that turn out to be small.
    """
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        target_partitions = min(
            get_folder_size(spark, data_dir) // _BYTES_PER_PARTITION, _MAX_PARTITIONS
        )
        num_partitions = max(target_partitions, spark.sparkContext.defaultParallelism)
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)
