"""Clean datasets whose district is parsed from a code or label. No shuffle is required."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygrain.functions.numbers import nan_to_null
from citygrain.functions.text import first_integer, parse_lat_lon, parse_two_digits
from citygrain.functions.times import parse_date
from citygrain.operators.columns import named
from citygrain.settings import DISTRICT_COL, PARIS, SALE_RULES, City, SaleFilterRules


def price_per_m2() -> Column:
    """Return the total deed price divided by the built area of a single lot."""
    return F.try_divide("valeur_fonciere", "surface_reelle_bati")


def has_plausible_area(rules: SaleFilterRules = SALE_RULES) -> Column:
    """Check that a lot's built area is in the valid range for a dwelling. NaN fails the check."""
    area = F.col("surface_reelle_bati")
    return (area > 0) & (area <= rules.max_area_m2)


def build_sale_filters(
    city: City | None = PARIS, rules: SaleFilterRules = SALE_RULES
) -> dict[str, Column]:
    """Build the sale filters, keyed by stage. If ``city`` is None, any non-null commune passes."""
    commune = F.col("code_commune")
    price = F.col("valeur_fonciere")
    return {
        "region": commune.startswith(city.department) if city else commune.isNotNull(),
        "dwelling": F.col("type_local").isin(*rules.dwelling_types),
        "values": (price > 0) & ~F.isnan(price) & has_plausible_area(rules),
        "price_m2": price_per_m2().between(rules.min_price_m2, rules.max_price_m2),
    }


def clean_sales(
    raw_df: DataFrame, city: City | None = PARIS, rules: SaleFilterRules = SALE_RULES
) -> DataFrame:
    """Filter to valid dwelling sales and add district, year, month and price per square metre.

    The output has one row per lot, each with the total deed price. Sales with an unparseable date
    are kept, with null date columns.
    """
    return (
        raw_df.filter(reduce(operator.and_, build_sale_filters(city, rules).values()))
        .withColumn("date_mutation", parse_date(F.col("date_mutation")))
        .select(
            "id_mutation",
            "date_mutation",
            F.year("date_mutation").alias("annee"),
            F.month("date_mutation").alias("mois"),
            parse_two_digits("code_commune", -2).alias(DISTRICT_COL),
            "code_commune",
            "adresse_nom_voie",
            "code_postal",
            "type_local",
            "surface_reelle_bati",
            "nombre_pieces_principales",
            "valeur_fonciere",
            price_per_m2().alias("prix_m2"),
            "latitude",
            "longitude",
        )
    )


def clean_rents(raw_df: DataFrame) -> DataFrame:
    """Drop rows without a reference rent and parse the district from the neighbourhood code."""
    return raw_df.filter(F.col("loyer_ref").isNotNull() & ~F.isnan("loyer_ref")).select(
        "annee",
        parse_two_digits("code_quartier_insee", 4).alias(DISTRICT_COL),
        "id_quartier",
        "nom_quartier",
        "secteur",
        "nb_pieces",
        "epoque",
        "type_location",
        "loyer_ref",
        nan_to_null("loyer_max").alias("loyer_max"),
        nan_to_null("loyer_min").alias("loyer_min"),
        "code_quartier_insee",
        *named(parse_lat_lon("geo_point_2d")),
    )


def clean_social_housing(raw_df: DataFrame) -> DataFrame:
    """Keep programmes with a year and a parseable district number, which is not range-checked."""
    return raw_df.select(
        "id_livraison",
        "annee",
        first_integer("arrondissement_texte").alias(DISTRICT_COL),
        "adresse",
        "code_postal",
        "bailleur",
        "nb_logements",
        "nb_plai",
        "nb_plus",
        "nb_plus_cd",
        "nb_pls",
        "mode_realisation",
        "nature_programme",
        *named(parse_lat_lon("geo_point_2d")),
    ).filter(F.col("annee").isNotNull() & F.col(DISTRICT_COL).isNotNull())


def clean_trees(raw_df: DataFrame) -> DataFrame:
    """Keep trees whose district label contains a number. Coordinates do not affect the district."""
    return raw_df.select(
        "id_arbre",
        first_integer("arrondissement_texte").alias(DISTRICT_COL),
        "type_emplacement",
        "domanialite",
        "nom_commun",
        "genre",
        "espece",
        nan_to_null("hauteur_m").alias("hauteur_m"),
        nan_to_null("circonf_cm").alias("circonf_cm"),
        "stade",
        "remarquable",
        *named(parse_lat_lon("geo_point_2d")),
    ).filter(F.col(DISTRICT_COL).isNotNull())
