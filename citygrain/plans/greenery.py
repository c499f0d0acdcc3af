"""Spatial joins of green spaces with trees, cycle lanes and district boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrain.functions.text import parse_lat_lon
from citygrain.operators.columns import compute_once
from citygrain.operators.joins import join_onto_spine
from citygrain.operators.spatial import Overlay, ZoneIndex
from citygrain.settings import DISTRICT_COL


def trees_per_green_space(
    raw_green_spaces: DataFrame, raw_trees: DataFrame
) -> DataFrame:
    """Count trees, remarkable trees and genera strictly inside each green space, ignoring labels."""
    tree_points = (
        compute_once(raw_trees, **parse_lat_lon("geo_point_2d"))
        .groupBy("longitude", "latitude", "genre")
        .agg(
            F.count("*").alias("trees"),
            F.count_if(F.col("remarquable") == "OUI").alias("notable"),
        )
    )
    counts = Overlay(raw_green_spaces, "feature_id").aggregate_points(
        tree_points,
        nb_arbres=F.sum("trees"),
        nb_remarquables=F.sum("notable"),
        nb_genres=F.count_distinct("genre"),
    )
    return counts.fillna(0)


def lanes_through_green_spaces(
    lanes: DataFrame, raw_green_spaces: DataFrame
) -> DataFrame:
    """Return the distinct pairs of cycle lanes and green spaces that touch or cross."""
    lines = lanes.withColumnRenamed("feature_id", "lane_id")
    pairs = Overlay(raw_green_spaces, "feature_id").pairs_with_lines(lines, "lane_id")
    return pairs.toDF("lane_id", "green_space_id")


def green_area_by_district(
    districts: DataFrame, zone_index: ZoneIndex, green_spaces: DataFrame
) -> DataFrame:
    """Apportion declared green area to districts by overlap to avoid double counting."""
    apportioned_areas = zone_index.apportion(green_spaces, "surface_m2").toDF(
        DISTRICT_COL, "surface_verte_m2"
    )
    return (
        join_onto_spine(
            districts.select(DISTRICT_COL, "surface_m2"),
            [apportioned_areas],
            DISTRICT_COL,
        )
        .fillna(0, "surface_verte_m2")
        .select(
            DISTRICT_COL,
            "surface_verte_m2",
            (F.try_divide("surface_verte_m2", "surface_m2") * 100).alias("green_pct"),
        )
    )
