"""Clean sources whose district is assigned by spatial join rather than from their own codes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrain.functions import geometry
from citygrain.functions.json import object_fields
from citygrain.functions.numbers import is_finite
from citygrain.functions.projection import lambert_latitude, lambert_longitude
from citygrain.functions.text import parse_lat_lon
from citygrain.operators.columns import compute_once
from citygrain.operators.spatial import ZoneIndex
from citygrain.settings import DISTRICT_COL, PARIS, City

# Column mapping for each GeoJSON source: silver column -> (source property, data type).
Properties = Mapping[str, tuple[str, str]]
GREEN_SPACE_PROPERTIES: Properties = {
    "id_ev": ("nsq_espace_vert", "bigint"),
    "nom": ("nom_ev", "string"),
    "type": ("type_ev", "string"),
    "categorie": ("categorie", "string"),
    "surface_m2": ("surface_totale_reelle", "double"),
    "ouvert": ("ouvert_ferme", "string"),
}
TRANSIT_PROPERTIES: Properties = {
    "nom_station": ("nom_gares", "string"),
    "mode": ("mode", "string"),
    "ligne": ("res_com", "string"),
}
BIKE_STATION_PROPERTIES: Properties = {
    "id_station": ("stationcode", "string"),
    "nom_station": ("name", "string"),
    "capacity": ("capacity", "int"),
    "arrondissement_nom": ("nom_arrondissement_communes", "string"),
    "code_insee_commune": ("code_insee_commune", "string"),
}
RESTAURANT_PROPERTIES: Properties = {
    name: (name, "string") for name in ("name", "type", "cuisine")
}
CYCLE_LANE_PROPERTIES: Properties = {
    name: (name, "string")
    for name in (
        "nom",
        "amenagement",
        "cote_amenagement",
        "sens",
        "surface",
        "coronapiste",
        "voie_a_sens_unique",
    )
}


def clean_facilities(
    raw_df: DataFrame, districts: ZoneIndex, city: City = PARIS
) -> DataFrame:
    """Return the city's geolocated shops, schools and services, reprojected from Lambert-93."""
    attributes = [
        "type_equipement",
        "type_label",
        "domaine",
        "sous_domaine",
        "code_commune",
    ]
    geolocated_df = raw_df.filter(
        F.col("code_commune").startswith(city.department)
        & is_finite("lambert_x")
        & is_finite("lambert_y")
    ).selectExpr(
        *attributes,
        f"{lambert_longitude('lambert_x', 'lambert_y')} AS longitude",
        f"{lambert_latitude('lambert_x', 'lambert_y')} AS latitude",
    )
    return _to_point_layer(
        districts.tag_points(geolocated_df),
        *attributes,
        DISTRICT_COL,
        "longitude",
        "latitude",
    )


def clean_monuments(
    raw_df: DataFrame, districts: ZoneIndex, city: City = PARIS
) -> DataFrame:
    """Return the city's protected buildings with non-empty coordinates, even if unparseable."""
    city_df = raw_df.filter(
        (F.col("departement") == city.department) & (F.col("coordonnees") != "")
    )
    return _to_point_layer(
        districts.tag_points(city_df.withColumns(parse_lat_lon("coordonnees"))),
        "id_monument",
        "nom",
        "adresse",
        "nature_protection",
        "type_protection",
        "date_protection",
        "siecle",
        DISTRICT_COL,
        "latitude",
        "longitude",
    )


def clean_health_workers(
    raw_df: DataFrame, districts: ZoneIndex, city: City = PARIS
) -> DataFrame:
    """Return the city's health directory entries that have parseable coordinates."""
    city_df = raw_df.filter(F.col("code_insee").startswith(city.department))
    geolocated_df = compute_once(city_df, **parse_lat_lon("coordonnees")).dropna(
        subset=["latitude", "longitude"]
    )
    attributes = ["nom", "profession", "adresse", "commune", "code_insee"]
    return _to_point_layer(
        districts.tag_points(geolocated_df),
        *attributes,
        DISTRICT_COL,
        "latitude",
        "longitude",
    )


def clean_bike_stations(features: DataFrame, city: City = PARIS) -> DataFrame:
    """Filter bike-share stations to the city by commune code, regardless of their coordinates."""
    stations = compute_once(
        _with_properties(features, BIKE_STATION_PROPERTIES),
        in_city=F.col("code_insee_commune").startswith(city.department),
    ).filter("in_city")
    columns = ["feature_id", *BIKE_STATION_PROPERTIES, "longitude", "latitude"]
    return _to_point_layer(_with_position(stations), *columns)


def clean_transit_stations(features: DataFrame, districts: ZoneIndex) -> DataFrame:
    """Return the transit stops that lie strictly inside a district."""
    return _filter_points_in_districts(features, TRANSIT_PROPERTIES, districts)


def clean_restaurants(features: DataFrame, districts: ZoneIndex) -> DataFrame:
    """Return the restaurants and bars that lie strictly inside a district."""
    return _filter_points_in_districts(features, RESTAURANT_PROPERTIES, districts)


def parse_green_spaces(features: DataFrame) -> DataFrame:
    """Parse green space attributes and polygons without assigning districts."""
    return _parse_shapes(features, GREEN_SPACE_PROPERTIES, geometry.POLYGONS)


def parse_cycle_lanes(features: DataFrame) -> DataFrame:
    """Parse cycle lane attributes and lines, omitting the source's unreliable district field."""
    return _parse_shapes(features, CYCLE_LANE_PROPERTIES, geometry.LINES)


def clean_green_spaces(features: DataFrame, districts: ZoneIndex) -> DataFrame:
    """Left join green spaces to every district they intersect, without clipping their geometry."""
    tagged = districts.tag_shapes(parse_green_spaces(features))
    return tagged.select(
        "feature_id", DISTRICT_COL, *GREEN_SPACE_PROPERTIES, "geometry"
    )


def clean_cycle_lanes(features: DataFrame, districts: ZoneIndex) -> DataFrame:
    """Left join cycle lanes to every district they intersect, without clipping their geometry."""
    tagged = districts.tag_shapes(parse_cycle_lanes(features))
    return tagged.select("feature_id", DISTRICT_COL, *CYCLE_LANE_PROPERTIES, "geometry")


def describe_features(features: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Profile each raw feature: non-null property count, geometry type, vertex count and bounds."""
    non_null_values = F.array_compact(
        F.map_values(F.from_json("props_json", "map<string, string>"))
    )
    geom_type = F.get_json_object("geom_json", "$.type")
    collection_geom = F.when(
        geom_type == "GeometryCollection", geometry.collection_vertices("geom_json")
    )
    return (
        features.withColumn(
            "geometry", collection_geom.otherwise(geometry.from_geojson("geom_json"))
        )
        .select(
            "feature_id",
            "layer",
            *keep,
            F.coalesce(F.array_size(non_null_values), F.lit(0)).alias("nb_properties"),
            geom_type.alias("geom_type"),
            F.coalesce(F.array_size(geometry.vertices("geometry")), F.lit(0)).alias(
                "nb_vertices"
            ),
            geometry.bounding_box("geometry").alias("box"),
        )
        .withColumns(geometry.lon_lat_bounds("box"))
        .drop("box")
    )


def _with_properties(features: DataFrame, properties: Properties) -> DataFrame:
    """Add typed property columns. A missing property or type mismatch nulls only that column."""
    schema = ", ".join(
        f"{name}: {data_type}" for name, data_type in properties.values()
    )
    parsed = F.expr(object_fields("props_json", schema))
    return features.withColumn("_properties", parsed).selectExpr(
        *features.columns,
        *(
            f"_properties.{name} AS {column}"
            for column, (name, _) in properties.items()
        ),
    )


def _with_position(features: DataFrame) -> DataFrame:
    geolocated_df = compute_once(
        features, _position=geometry.point_from_geojson("geom_json")
    )
    return geolocated_df.select(*features.columns, "_position.*")


def _filter_points_in_districts(
    features: DataFrame, properties: Properties, districts: ZoneIndex
) -> DataFrame:
    """Inner join point features to districts and parse their properties.

    Parsing runs after the join, which filters out most rows of a national layer.
    """
    matched_df = _with_properties(
        districts.tag_points(_with_position(features), "inner"), properties
    )
    return _to_point_layer(
        matched_df, "feature_id", DISTRICT_COL, *properties, "longitude", "latitude"
    )


def _parse_shapes(
    features: DataFrame, properties: Properties, geom_types: Sequence[str]
) -> DataFrame:
    return _with_properties(features, properties).select(
        "feature_id",
        *properties,
        geometry.from_geojson("geom_json", geom_types).alias("geometry"),
    )


def _to_point_layer(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(
        *columns, geometry.point("longitude", "latitude").alias("geometry")
    )
