"""Map and analysis jobs at the census block level.

Maps are built from the tables published under ``output_root`` when available.
"""

from pyspark.sql import DataFrame, SparkSession

from citygrain import serving
from citygrain.plans import blocks, maps
from citygrain.plans.silver import clean_tables
from citygrain.sources.raw import RawTables
from citygrain.sources.warehouse import Warehouse


def block_choropleth(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Export blocks with prices as GeoJSON and return their features with colour classes."""
    prices = serving.load_or_build_table(
        spark, data_dir, output_root, serving.BLOCK_PRICES
    )
    features = maps.block_choropleth(prices)
    Warehouse.at(spark, output_root).export_features("block_choropleth", features)
    return maps.with_feature_json(features)


def block_boundaries(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    district: int | None = None,
) -> DataFrame:
    """Export block boundaries, optionally filtered to one district, and return the features."""
    geometries = serving.load_or_build_table(
        spark, data_dir, output_root, serving.BLOCKS
    )
    features = maps.block_boundaries(geometries, district)
    Warehouse.at(spark, output_root).export_features("block_boundaries", features)
    return maps.with_feature_json(features)


def block_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median price per block (null if it has no sales), without geometry."""
    return maps.block_price_list(blocks.block_prices(clean_tables(spark, data_dir)))


def block_attractiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amenity counts and the attractiveness score for each block."""
    return blocks.block_attractiveness(clean_tables(spark, data_dir))


def block_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each block's price relative to resident income, and its price change over time."""
    return blocks.block_affordability(clean_tables(spark, data_dir))


def fill_block_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return block prices with missing values imputed from neighbouring blocks."""
    prices = blocks.block_prices(clean_tables(spark, data_dir))
    return blocks.fill_block_prices(
        prices, RawTables(spark, data_dir).table("census_blocks")
    )


def block_typology(spark: SparkSession, data_dir: str, kinds: int = 5) -> DataFrame:
    """Cluster blocks into neighbourhood types by price, dwelling size and income."""
    return blocks.block_typology(clean_tables(spark, data_dir), kinds)
