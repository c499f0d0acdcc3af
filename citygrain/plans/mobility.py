"""Access to transit and amenities, and the length and connectivity of the cycle network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrain.functions import geometry
from citygrain.operators.columns import union_all
from citygrain.operators.graphs import connected_components
from citygrain.operators.joins import join_summary, join_onto_spine
from citygrain.operators.spatial import ZoneIndex, with_nearest, with_totals_within
from citygrain.plans.indicators import amenity_counts
from citygrain.runtime import checkpoint
from citygrain.settings import DISTRICT_COL

WALKING_DISTANCE_M = 1000.0
AMENITY_RADIUS_M = 500.0


def nearest_transit_station(
    sales: DataFrame, stations: DataFrame, radius_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Join each sale to the nearest station within ``radius_m``, keeping unmatched sales."""
    return with_nearest(
        sales.select("id_mutation", "prix_m2", "longitude", "latitude"),
        stations.select(
            F.col("feature_id").alias("station_id"), "longitude", "latitude"
        ),
        "station_id",
        radius_m,
    )


def amenities_near_sales(
    sales: DataFrame,
    facilities: DataFrame,
    restaurants: DataFrame,
    monuments: DataFrame,
    radius_m: float = AMENITY_RADIUS_M,
) -> DataFrame:
    """Count amenities by category within ``radius_m`` of each sale, regardless of district."""
    coord_cols = ["longitude", "latitude"]
    amenities = union_all(
        amenity_counts(facilities, restaurants, monuments, *coord_cols)
    )
    return with_totals_within(
        sales.select("id_mutation", "prix_m2", *coord_cols), amenities, radius_m
    )


def cycle_lane_length_by_district(
    districts: DataFrame, zone_index: ZoneIndex, lanes: DataFrame
) -> DataFrame:
    """Compute lane kilometres per district. A lane along a boundary counts in both districts."""
    lengths = zone_index.measure_lines(lanes).selectExpr(
        DISTRICT_COL, "length_m / 1000 AS length_km"
    )
    density = F.try_divide(F.col("length_km"), F.col("surface_m2") / 1e6)
    return (
        join_onto_spine(
            districts.select(DISTRICT_COL, "surface_m2"), [lengths], DISTRICT_COL
        )
        .fillna(0, "length_km")
        .select(DISTRICT_COL, "length_km", density.alias("km_per_km2"))
    )


def cycle_network_components(lanes: DataFrame) -> DataFrame:
    """Label each lane with the id and size of its connected component, based on shared endpoints.

    Lanes that end at a junction are linked to the lowest lane id there rather than pairwise, so the
    edge count is linear in the junction's degree.
    """
    endpoints = checkpoint(
        lanes.select("feature_id", F.inline(geometry.path_endpoints("geometry")))
    )
    junctions = endpoints.groupBy("x", "y").agg(
        F.min("feature_id").alias("dst"), F.count("*").alias("nb_ends")
    )
    edges = join_summary(endpoints, junctions, ["x", "y"], weight="nb_ends").select(
        F.col("feature_id").alias("src"), "dst", "x", "y"
    )
    component_labels = checkpoint(connected_components(edges, locality=["x", "y"]))
    networks = component_labels.groupBy("component").agg(
        F.min("node").alias("network_id"), F.count("*").alias("nb_lanes")
    )
    return join_summary(
        component_labels, networks, ["component"], weight="nb_lanes"
    ).select(F.col("node").alias("feature_id"), "network_id", "nb_lanes")
