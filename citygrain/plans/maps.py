"""Map-ready GeoJSON features and colour classes.

Results include a ``feature`` column for the GeoJSON writers; :func:`with_feature_json` renames it
for clients that fetch rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrain.functions.geometry import POLYGONS, to_geojson
from citygrain.functions.json import KEEP_NULLS
from citygrain.functions.text import parse_two_digits
from citygrain.operators.scoring import measure_bounds
from citygrain.plans.scorecard import SCORES
from citygrain.settings import BLOCK_COL, DISTRICT_COL, PARIS, City
from citygrain.sources.geojson import build_feature, feature_from_columns

MAP_INDICATORS = (
    "prix_m2_median",
    "loyer_ref_median",
    "revenu_median",
    "taux_pauvrete",
    "nb_logements_sociaux",
    *SCORES,
)
COLOR_CLASSES = 7


def require_map_indicators(indicators: Sequence[str]) -> None:
    """Raise a ``ValueError`` if any indicator is not in ``MAP_INDICATORS``."""
    unknown = [name for name in indicators if name not in MAP_INDICATORS]
    if unknown:
        raise ValueError(
            f"Cannot map {unknown}; choose among {', '.join(MAP_INDICATORS)}"
        )


def district_choropleth(
    scorecard: DataFrame,
    districts: DataFrame,
    indicators: Sequence[str] = MAP_INDICATORS,
) -> DataFrame:
    """Build one feature per indicator and district, with its colour class and legend bounds."""
    require_map_indicators(indicators)
    indicator_values, bounds = measure_bounds(
        scorecard.select(DISTRICT_COL, *indicators), indicators
    )
    layers = []
    for name in indicators:
        value = F.col(name).cast("double")
        layers.append(
            F.struct(
                F.lit(name).alias("indicator"),
                DISTRICT_COL,
                "nom",
                value.alias("valeur"),
                F.lit(bounds[name].low).alias("legend_min"),
                F.lit(bounds[name].high).alias("legend_max"),
                bounds[name].interval_class(value, COLOR_CLASSES).alias("color_class"),
                F.to_json(F.struct(DISTRICT_COL, "nom", name), KEEP_NULLS).alias(
                    "properties"
                ),
            )
        )
    geometries = districts.select(
        DISTRICT_COL,
        F.col("nom_arrondissement").alias("nom"),
        to_geojson("geometry", POLYGONS).alias("shape"),
    )
    return (
        indicator_values.join(geometries, DISTRICT_COL)
        .select(F.inline(F.array(*layers)), "shape")
        .withColumn("feature", build_feature(F.col("properties"), F.col("shape")))
        .drop("properties", "shape")
    )


def district_features(scorecard: DataFrame, districts: DataFrame) -> DataFrame:
    """Build one feature per district, with all scorecard columns as properties."""
    joined_df = scorecard.join(districts.select(DISTRICT_COL, "geometry"), DISTRICT_COL)
    return joined_df.select(
        DISTRICT_COL, feature_from_columns(*scorecard.columns).alias("feature")
    )


def district_boundaries(districts: DataFrame) -> DataFrame:
    """Return each district's boundary as a GeoJSON geometry, or null if it could not be parsed."""
    geometry_json = to_geojson("geometry", POLYGONS).alias("geometry_json")
    return districts.select(
        DISTRICT_COL, F.col("geometry.kind").alias("geom_type"), geometry_json
    )


def block_choropleth(block_prices: DataFrame) -> DataFrame:
    """Build one feature per priced block, with colour classes based on those blocks' price range."""
    properties = [
        BLOCK_COL,
        "nom_iris",
        "prix_m2_median",
        "nb_transactions",
        "surface_median",
    ]
    price = F.col("prix_m2_median")
    priced_blocks, bounds = measure_bounds(
        block_prices.filter(price.isNotNull()).select(*properties, "geometry"),
        ["prix_m2_median"],
    )
    return priced_blocks.select(
        *properties,
        bounds["prix_m2_median"]
        .interval_class(price, COLOR_CLASSES)
        .alias("color_class"),
        feature_from_columns(*properties).alias("feature"),
    )


def block_price_list(block_prices: DataFrame) -> DataFrame:
    """Return the median price of every block, for clients that already have the geometries."""
    return block_prices.select(BLOCK_COL, "prix_m2_median")


def block_boundaries(
    blocks: DataFrame, district: int | None = None, city: City = PARIS
) -> DataFrame:
    """Build one feature per block, optionally filtered to one district by block code prefix."""
    block_code = F.col(BLOCK_COL)
    if district is not None:
        blocks = blocks.filter(block_code.startswith(city.district_code(district)))
    district_number = parse_two_digits(block_code, len(city.district_prefix) + 1)
    properties = [BLOCK_COL, "nom_iris", "insee_com"]
    return blocks.select(
        *properties,
        F.when(block_code.startswith(city.district_prefix), district_number).alias(
            DISTRICT_COL
        ),
        F.col("geometry.kind").alias("geom_type"),
        feature_from_columns(*properties).alias("feature"),
    )


def with_feature_json(df: DataFrame) -> DataFrame:
    """Rename the ``feature`` column, if present, to ``feature_json``."""
    return df.withColumnRenamed("feature", "feature_json")
