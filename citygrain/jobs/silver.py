"""Clean one source, overwrite its silver table, and return the written rows without geometry."""

from pyspark.sql import DataFrame, SparkSession

from citygrain.plans.cleaning import statistics, zones
from citygrain.plans.silver import Silver
from citygrain.sources.raw import RawTables
from citygrain.sources.warehouse import SILVER, Warehouse


def _build_silver_table(
    dataset: str, spark: SparkSession, data_dir: str, output_root: str | None
) -> DataFrame:
    cleaned = Silver.from_raw(RawTables(spark, data_dir))[dataset]
    return Warehouse.at(spark, output_root).write(SILVER, dataset, cleaned)


def clean_sales(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Filter to the city's plausible dwelling sales and add the price per square metre."""
    return _build_silver_table("sales", spark, data_dir, output_root)


def clean_rents(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Clean regulated rent scales and add their district and coordinates."""
    return _build_silver_table("rents", spark, data_dir, output_root)


def clean_social_housing(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Clean financed social housing programmes, parsing the district from free text."""
    return _build_silver_table("social_housing", spark, data_dir, output_root)


def clean_income(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Clean income and poverty measures for the city's census blocks."""
    return _build_silver_table("income", spark, data_dir, output_root)


def clean_crime(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write crime rates with one column per indicator and return the non-null values unpivoted."""
    return statistics.unpivot_crime_rates(
        _build_silver_table("crime", spark, data_dir, output_root)
    )


def clean_noise(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Average yearly all-day and night noise levels across all stations."""
    return _build_silver_table("noise", spark, data_dir, output_root)


def clean_air_quality(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the population exposed to air pollution, pivoted by area, and return it unpivoted."""
    return statistics.unpivot_air_quality(
        _build_silver_table("air_quality", spark, data_dir, output_root)
    )


def clean_trees(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Clean the tree inventory, parsing the district from each tree's label."""
    return _build_silver_table("trees", spark, data_dir, output_root)


def clean_bike_stations(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Filter bike-share stations to the city's commune codes."""
    return _build_silver_table("bike_stations", spark, data_dir, output_root).drop(
        "geometry"
    )


def clean_districts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Clean the district layer and return each district with a summary of its geometry."""
    return zones.describe_districts(
        _build_silver_table("districts", spark, data_dir, output_root)
    )


def clean_blocks(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the city's census blocks in WGS84 and return each with its ring counts and bounds."""
    return zones.describe_blocks(
        _build_silver_table("blocks", spark, data_dir, output_root)
    )


def clean_green_spaces(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Clean green spaces, producing one row per space and intersecting district."""
    return _build_silver_table("green_spaces", spark, data_dir, output_root).drop(
        "geometry"
    )


def clean_transit_stations(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Filter to transit stops inside the city and assign each to its district."""
    return _build_silver_table("transit_stations", spark, data_dir, output_root).drop(
        "geometry"
    )


def clean_facilities(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Convert shop, school and service locations to WGS84 and assign each to its district."""
    return _build_silver_table("facilities", spark, data_dir, output_root).drop(
        "geometry"
    )


def clean_monuments(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Clean protected building records and assign each to its containing district."""
    return _build_silver_table("monuments", spark, data_dir, output_root).drop(
        "geometry"
    )


def clean_restaurants(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Filter to restaurants and bars inside the city and assign each to its district."""
    return _build_silver_table("restaurants", spark, data_dir, output_root).drop(
        "geometry"
    )


def clean_health_workers(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Clean geolocated health directory entries and assign each to its containing district."""
    return _build_silver_table("health_workers", spark, data_dir, output_root).drop(
        "geometry"
    )


def clean_cycle_lanes(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Clean cycle lanes, producing one row per segment and intersecting district."""
    return _build_silver_table("cycle_lanes", spark, data_dir, output_root).drop(
        "geometry"
    )
