"""Batch pipeline stages: raw tables to silver, gold, documents and serving tables.

Each stage reads only the persisted output of upstream stages and fully overwrites its own
datasets. Any stage can therefore run independently, and a failed build can safely be rerun.

``sales`` selects the silver sales table to read: the batch table, or ``delivered_sales``, which
also receives records from the sales stream.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from citygrain import serving
from citygrain.plans import blocks, documents, maps, scorecard
from citygrain.plans.silver import LAYERS, Silver
from citygrain.runtime import run_concurrently
from citygrain.settings import DISTRICT_COL, PARIS, SALE_RULES, City, SaleFilterRules
from citygrain.sources.geojson import feature_from_columns, read_features
from citygrain.sources.raw import RawTables
from citygrain.sources.warehouse import DOCUMENTS, GOLD, SILVER, Warehouse

SCORECARD = "district_scorecard"
BLOCK_PRICES = "block_prices"
PROFILES = "district_profiles"
CATALOG = "source_catalog"


def build_silver(
    raw: RawTables,
    warehouse: Warehouse,
    city: City = PARIS,
    rules: SaleFilterRules = SALE_RULES,
) -> dict[str, DataFrame]:
    """Clean and write all sources, failing before any write if a source or column is missing."""
    raw.verify()
    silver = Silver.from_raw(raw, city, rules)
    return run_concurrently(
        raw.spark,
        {
            name: partial(warehouse.write, SILVER, name, df)
            for name, df in silver.planned().items()
        },
    )


def build_gold(warehouse: Warehouse, sales: str = "sales") -> dict[str, DataFrame]:
    """Build the district scorecard and the block prices from the stored silver tables."""
    silver = Silver.stored(warehouse, sales)
    return run_concurrently(
        warehouse.spark,
        {
            SCORECARD: partial(store_scorecard, silver, warehouse),
            BLOCK_PRICES: partial(store_block_prices, silver, warehouse),
        },
    )


def build_documents(
    raw: RawTables,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    sales: str = "sales",
) -> dict[str, DataFrame]:
    """Publish profiles from the stored scorecard, and the catalog of the stored silver tables."""
    return run_concurrently(
        warehouse.spark,
        {
            PROFILES: lambda: write_profiles(
                warehouse.read(GOLD, SCORECARD), warehouse, as_of
            ),
            CATALOG: lambda: write_catalog(
                raw, Silver.stored(warehouse, sales).planned(), warehouse, as_of
            ),
        },
    )


def build_serving(warehouse: Warehouse, sales: str = "sales") -> serving.ServingTables:
    """Publish a release of the serving tables from the stored silver and gold tables."""
    return serving.ServingTables.publish(
        warehouse, build_serving_plans(warehouse, sales)
    )


def build_serving_plans(
    warehouse: Warehouse, sales: str = "sales"
) -> dict[str, serving.Plan]:
    """Return the plan that derives each serving table from the stored silver and gold tables."""
    gold_plans = {
        serving.SCORECARD: partial(warehouse.read, GOLD, SCORECARD),
        serving.BLOCK_PRICES: partial(warehouse.read, GOLD, BLOCK_PRICES),
    }
    return serving.build_table_plans(Silver.stored(warehouse, sales)) | gold_plans


def export_layers(silver: Silver, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Export every silver layer as GeoJSON for GIS tools, and return the features as read back."""

    def export_layer(name: str) -> DataFrame:
        layer_df = silver[name]
        feature = feature_from_columns(*layer_df.drop("geometry").columns)
        export_dir = warehouse.export_features(
            name, layer_df.select(feature.alias("feature"))
        )
        return read_features(warehouse.spark, export_dir)

    return run_concurrently(
        warehouse.spark, {name: partial(export_layer, name) for name in LAYERS}
    )


def store_scorecard(silver: Silver, warehouse: Warehouse) -> DataFrame:
    """Overwrite the gold scorecard, its CSV export and its GeoJSON with district geometries."""
    scorecard_df = scorecard.district_scorecard(silver).sortWithinPartitions(
        DISTRICT_COL
    )
    features_df = maps.district_features(
        scorecard_df, silver["districts"]
    ).sortWithinPartitions(DISTRICT_COL)
    writes = {
        "table": partial(warehouse.stage, GOLD, SCORECARD, scorecard_df),
        "csv": partial(warehouse.export_csv, f"{SCORECARD}_csv", scorecard_df),
        "geojson": partial(
            warehouse.export_features, f"{SCORECARD}_geojson", features_df
        ),
    }
    # Publish the table last so that it is never newer than its exports.
    return warehouse.publish(
        GOLD, SCORECARD, run_concurrently(warehouse.spark, writes)["table"]
    )


def store_block_prices(silver: Silver, warehouse: Warehouse) -> DataFrame:
    """Overwrite the gold table of block prices, including block geometries."""
    return warehouse.write(GOLD, BLOCK_PRICES, blocks.block_prices(silver))


def write_profiles(
    scorecard_df: DataFrame, warehouse: Warehouse, as_of: datetime | None = None
) -> DataFrame:
    """Overwrite the district profile documents, failing on duplicate districts."""
    profiles_df = documents.district_profiles(scorecard_df, as_of)
    return warehouse.write_documents(DOCUMENTS, PROFILES, profiles_df, key=DISTRICT_COL)


def write_catalog(
    raw: RawTables,
    tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    as_of: datetime | None = None,
) -> DataFrame:
    """Overwrite the source catalog with the sizes of ``tables``, failing on duplicate IDs."""
    catalog_df = documents.source_catalog(raw.landed_file("catalog"), tables, as_of)
    return warehouse.write_documents(DOCUMENTS, CATALOG, catalog_df, key="id")
