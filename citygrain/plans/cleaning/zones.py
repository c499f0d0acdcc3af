"""Clean the district and census block layers that all other datasets are assigned to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrain.functions import geometry
from citygrain.functions.text import parse_integer
from citygrain.operators.columns import named
from citygrain.settings import DISTRICT_COL, PARIS, City


def clean_districts(raw_df: DataFrame) -> DataFrame:
    """Parse districts with their declared area. Unparseable geometries are null and never match."""
    return raw_df.select(
        parse_integer(F.col("c_ar")).alias(DISTRICT_COL),
        F.col("c_arinsee").alias("code_insee"),
        F.col("l_ar").alias("nom_arrondissement"),
        F.col("surface").alias("surface_m2"),
        geometry.from_geojson("geom_json", geometry.POLYGONS).alias("geometry"),
    ).filter(F.col(DISTRICT_COL).isNotNull())


def clean_blocks(raw_df: DataFrame, city: City = PARIS) -> DataFrame:
    """Filter to the city's census blocks and reproject them to WGS84, keeping all attributes."""
    blocks = _with_polygons(
        raw_df.filter(F.col("insee_com").startswith(city.department))
    )
    return blocks.withColumn("geometry", geometry.to_wgs84("geometry"))


def describe_districts(districts: DataFrame) -> DataFrame:
    """Replace each cleaned district's geometry with its SRID, geometry type and ring counts."""
    return districts.select(
        "*",
        F.lit(geometry.WGS84).alias("srid"),
        F.col("geometry.kind").alias("geom_type"),
        *named(geometry.ring_counts("geometry")),
    ).drop("geometry")


def describe_blocks(blocks: DataFrame) -> DataFrame:
    """Replace each cleaned block's geometry with its ring counts and bounding box."""
    return (
        _with_ring_counts(blocks)
        .withColumn("box", geometry.bounding_box("geometry"))
        .withColumns(geometry.lon_lat_bounds("box"))
        .drop("geometry", "box")
    )


def describe_raw_blocks(raw_df: DataFrame) -> DataFrame:
    """Replace each shapefile record's rings with ring counts and planar area."""
    blocks = _with_ring_counts(_with_polygons(raw_df))
    return blocks.withColumn("area_m2", geometry.area("geometry")).drop("geometry")


def _with_polygons(raw_df: DataFrame) -> DataFrame:
    polygons = geometry.from_rings("rings", geometry.LAMBERT_93)
    return raw_df.withColumn("geometry", polygons).drop("rings")


def _with_ring_counts(blocks: DataFrame) -> DataFrame:
    counts = geometry.ring_counts("geometry")
    return blocks.withColumns(
        {name: F.coalesce(count, F.lit(0)) for name, count in counts.items()}
    )
