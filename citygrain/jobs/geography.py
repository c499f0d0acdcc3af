"""Spatial join and overlay jobs across map layers."""

from pyspark.sql import DataFrame, SparkSession

from citygrain.plans import greenery, mobility
from citygrain.plans.cleaning.places import parse_cycle_lanes, parse_green_spaces
from citygrain.plans.silver import clean_tables
from citygrain.sources.raw import RawTables


def trees_per_green_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trees, remarkable trees and genera within each green space."""
    raw = RawTables(spark, data_dir)
    return greenery.trees_per_green_space(raw.layer("green_spaces"), raw.table("trees"))


def lanes_through_green_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of cycle lane and green space that touch or cross."""
    green_spaces = RawTables(spark, data_dir).layer("green_spaces")
    return greenery.lanes_through_green_spaces(
        _load_cycle_lanes(spark, data_dir), green_spaces
    )


def green_area_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute green area per district, apportioning cross-boundary green spaces by overlap."""
    silver = clean_tables(spark, data_dir)
    geometries = parse_green_spaces(RawTables(spark, data_dir).layer("green_spaces"))
    return greenery.green_area_by_district(
        silver["districts"], silver.district_index(), geometries
    )


def cycle_lane_length_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cycle lane length (km) and density (km per square km) for each district."""
    silver = clean_tables(spark, data_dir)
    return mobility.cycle_lane_length_by_district(
        silver["districts"], silver.district_index(), _load_cycle_lanes(spark, data_dir)
    )


def cycle_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cycle lane's connected component and the size of that component."""
    return mobility.cycle_network_components(_load_cycle_lanes(spark, data_dir))


def nearest_transit_station(
    spark: SparkSession, data_dir: str, reach_m: float = mobility.WALKING_DISTANCE_M
) -> DataFrame:
    """Join each sale to its nearest transit station within ``reach_m`` metres."""
    silver = clean_tables(spark, data_dir)
    return mobility.nearest_transit_station(
        silver["sales"], silver["transit_stations"], reach_m
    )


def amenities_near_sales(
    spark: SparkSession, data_dir: str, reach_m: float = mobility.AMENITY_RADIUS_M
) -> DataFrame:
    """Enrich each sale with nearby shops, healthcare, schools, restaurants and monuments."""
    silver = clean_tables(spark, data_dir)
    tables = (
        silver[name] for name in ("sales", "facilities", "restaurants", "monuments")
    )
    return mobility.amenities_near_sales(*tables, reach_m)


def _load_cycle_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_cycle_lanes(RawTables(spark, data_dir).layer("cycle_lanes"))
