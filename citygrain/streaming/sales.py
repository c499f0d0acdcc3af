"""Ingest sales deliveries incrementally, without reprocessing stored data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citygrain.plans.silver import DELIVERED_SALES
from citygrain.settings import DISTRICT_COL
from citygrain.sources.warehouse import SILVER, Warehouse
from citygrain.streaming import queries
from citygrain.streaming.merge import LiveTable


def append_to_silver(
    sales: DataFrame, warehouse: Warehouse, every_s: float | None = None
) -> StreamingQuery:
    """Append a stream of cleaned sales to the silver table, writing each delivery exactly once.

    Downstream build stages read this table when its name is passed as their ``sales`` argument.
    """
    path = warehouse.path(SILVER, DELIVERED_SALES)
    writer = sales.writeStream.format("parquet").option("path", path)
    return queries.start(writer, warehouse, DELIVERED_SALES, every_s)


def build_monthly_prices(sales: DataFrame, warehouse: Warehouse) -> LiveTable:
    """Build a live table of sale counts and mean, min and max prices per district and month.

    The table stores a running sum alongside each mean, so a sale that arrives years late updates
    its month without rereading earlier sales.
    """
    group_keys = [DISTRICT_COL, "annee", "mois"]

    def extract_changes(batch_df: DataFrame) -> DataFrame:
        price_cols = (
            F.col("prix_m2").alias(f"prix_m2_{stat}")
            for stat in ("total", "min", "max")
        )
        return batch_df.select(
            *group_keys, F.lit(1).alias("nb_transactions"), *price_cols
        )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            F.sum("nb_transactions").alias("nb_transactions"),
            (F.sum("prix_m2_total") / F.sum("nb_transactions")).alias("prix_m2_moyen"),
            F.min("prix_m2_min").alias("prix_m2_min"),
            F.max("prix_m2_max").alias("prix_m2_max"),
            F.sum("prix_m2_total").alias("prix_m2_total"),
        )

    source_df = sales.select(*group_keys, "prix_m2")
    return LiveTable(
        warehouse, "monthly_prices", source_df, extract_changes, aggregate, "annee"
    )
