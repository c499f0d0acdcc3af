"""Read and write relational database tables over JDBC."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrain.functions.geometry import to_geojson


def flatten_geometry(df: DataFrame) -> DataFrame:
    """Convert ``geometry`` to a GeoJSON string and an ``srid`` column that any database can store."""
    if "geometry" not in df.columns:
        return df
    return df.withColumns(
        {"geometry": to_geojson("geometry"), "srid": F.col("geometry.srid")}
    )


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    max_connections: int = 16,
) -> None:
    """Overwrite a database table using at most ``max_connections`` concurrent connections."""
    writer = flatten_geometry(df).write.options(
        numPartitions=max_connections, batchsize=10_000
    )
    writer.jdbc(url, table, mode="overwrite", properties=dict(properties or {}))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    predicates: Sequence[str] | None = None,
) -> DataFrame:
    """Read a database table, with one partition for each of the disjoint SQL ``predicates``."""
    return spark.read.jdbc(
        url,
        table,
        predicates=predicates and list(predicates),
        properties=dict(properties or {}),
    )
