"""Read and write collections of nested documents as JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citygrain.functions.json import KEEP_NULLS
from citygrain.operators.profiling import require_unique
from citygrain.runtime import checkpoint

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_documents(
    df: DataFrame, path: str, *, key: str | None = None, mode: str = "error"
) -> None:
    """Write a collection. Duplicate ``key`` values fail before any data is written or replaced."""
    if key is not None:
        df = checkpoint(df)
        require_unique(df, key)
    df.write.mode(mode).options(**KEEP_NULLS, **_TIMESTAMP_OPTIONS).json(path)


def read_documents(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a collection; a document that does not match ``schema`` fails the job."""
    return (
        spark.read.schema(schema)
        .options(**_TIMESTAMP_OPTIONS, mode="FAILFAST")
        .json(path)
    )
