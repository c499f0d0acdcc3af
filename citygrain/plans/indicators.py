"""Per-zone indicators. Each source is aggregated to one row per zone before any join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygrain.functions.numbers import percent_change, round_scaled, total
from citygrain.operators.filters import filter_latest_period
from citygrain.operators.joins import sum_onto_spine
from citygrain.operators.medians import aggregate_with_medians
from citygrain.settings import DISTRICT_COL

# Base and target year of the published price change.
CHANGE_YEARS = (2021, 2024)
# Area of the reference flat used in the price-to-income ratio.
STANDARD_FLAT_M2 = 40
# Facility domains to count, spelled as in the source data.
FACILITY_DOMAINS = {
    "nb_commerces": "Commerces",
    "nb_sante": "Santé et action sociale",
    "nb_scolaire": "Enseignement",
}


def price_change_samples(years: tuple[int, int]) -> dict[str, Column]:
    """Build the two per-year price expressions whose medians :func:`price_change` compares."""
    return {
        f"prix_{year}": F.when(F.col("annee") == year, F.col("prix_m2"))
        for year in years
    }


def price_change(years: tuple[int, int]) -> Column:
    """Return the percent change in :func:`price_change_samples` medians, named after both years."""
    base_year, target_year = years
    change = percent_change(F.col(f"prix_{base_year}"), F.col(f"prix_{target_year}"))
    return change.alias(f"evol_prix_{base_year}_{target_year}_pct")


def housing_pressure(flat_m2: float = STANDARD_FLAT_M2) -> Column:
    """Return the cost of a standard flat at the median price, in years of median income."""
    price_to_income = F.try_divide(
        F.col("prix_m2_median") * flat_m2, F.col("revenu_median")
    )
    return round_scaled(price_to_income, 2).alias("indice_pression_immo")


def round_columns(digits: int, *names: str) -> list[Column]:
    """Round the named columns to their storage precision of ``digits`` decimal places."""
    return [round_scaled(F.col(name), digits).alias(name) for name in names]


def sales_indicators(
    sales: DataFrame, years: tuple[int, int] = CHANGE_YEARS
) -> DataFrame:
    """Compute all-years median price, median area and sale count, plus price change over ``years``."""
    median_cols = {"prix_m2_median": "prix_m2", "surface_median": "surface_reelle_bati"}
    return aggregate_with_medians(
        _drop_null_districts(sales),
        [DISTRICT_COL],
        {**median_cols, **price_change_samples(years)},
        count="nb_transactions",
    ).select(
        DISTRICT_COL,
        *round_columns(1, "prix_m2_median"),
        "nb_transactions",
        *round_columns(1, "surface_median"),
        price_change(years),
    )


def rent_indicators(rents: DataFrame) -> DataFrame:
    """Compute median reference and maximum rents for the latest year across all districts."""
    median_cols = {"loyer_ref_median": "loyer_ref", "loyer_max_median": "loyer_max"}
    latest_rents = _drop_null_districts(filter_latest_period(rents, "annee"))
    return aggregate_with_medians(
        latest_rents, [DISTRICT_COL, "annee"], median_cols
    ).select(DISTRICT_COL, "annee", *round_columns(2, *median_cols))


def social_housing_indicators(social_housing: DataFrame) -> DataFrame:
    """Sum dwellings financed over all years and count programmes with a non-null id."""
    return social_housing.groupBy(DISTRICT_COL).agg(
        total("nb_logements").alias("nb_logements_sociaux"),
        F.count("id_livraison").alias("nb_programmes"),
    )


def income_indicators(income: DataFrame) -> DataFrame:
    """Compute unweighted medians of block-level income, poverty and inequality per district.

    The number of blocks per district is fixed, so the built-in median is sufficient.
    """
    metric_cols = ("revenu_median", "taux_pauvrete", "indice_gini")
    medians = (
        _drop_null_districts(income)
        .groupBy(DISTRICT_COL)
        .agg(*(F.median(c).alias(c) for c in metric_cols))
    )
    return medians.select(DISTRICT_COL, *round_columns(1, *metric_cols))


def amenity_indicators(
    zones: DataFrame,
    facilities: DataFrame,
    restaurants: DataFrame,
    monuments: DataFrame,
    key: str = DISTRICT_COL,
) -> DataFrame:
    """Count shops, care services, schools, restaurants and monuments in every zone."""
    return sum_onto_spine(
        zones, amenity_counts(facilities, restaurants, monuments, key), key
    )


def amenity_counts(
    facilities: DataFrame,
    restaurants: DataFrame,
    monuments: DataFrame,
    *location_cols: str,
) -> list[DataFrame]:
    """Select ``location_cols`` and 0/1 category flags from each amenity source, ready to sum."""
    domain_exprs = (
        f"int(domaine = '{domain}') AS {name}"
        for name, domain in FACILITY_DOMAINS.items()
    )
    return [
        facilities.selectExpr(*location_cols, *domain_exprs),
        restaurants.selectExpr(*location_cols, "1 AS nb_restos_bars"),
        monuments.selectExpr(*location_cols, "1 AS nb_monuments"),
    ]


def green_indicators(
    districts: DataFrame,
    green_spaces: DataFrame,
    trees: DataFrame,
    health_workers: DataFrame,
) -> DataFrame:
    """Total named green spaces, declared green area, trees and health worker records per district.

    A green space that intersects two districts is counted in full in both.
    """
    contributions = [
        green_spaces.selectExpr(
            DISTRICT_COL,
            "int(nom IS NOT NULL) AS nb_espaces_verts",
            "surface_m2 AS surface_verte_m2",
        ),
        trees.selectExpr(DISTRICT_COL, "1 AS nb_arbres"),
        health_workers.selectExpr(DISTRICT_COL, "1 AS nb_pros_sante"),
    ]
    return sum_onto_spine(districts, contributions, DISTRICT_COL)


def mobility_indicators(
    districts: DataFrame,
    transit: DataFrame,
    tagged_bike_stations: DataFrame,
    lanes: DataFrame,
) -> DataFrame:
    """Count transit stops, bike-share stations and docks, and lane segments in every district."""
    contributions = [
        transit.selectExpr(DISTRICT_COL, "1 AS nb_stations_transport"),
        tagged_bike_stations.selectExpr(
            DISTRICT_COL,
            "int(id_station IS NOT NULL) AS nb_stations_velib",
            "capacity AS capacite_velib",
        ),
        lanes.selectExpr(DISTRICT_COL, "1 AS nb_troncons_velo"),
    ]
    return sum_onto_spine(districts, contributions, DISTRICT_COL)


def _drop_null_districts(df: DataFrame) -> DataFrame:
    return df.filter(F.col(DISTRICT_COL).isNotNull())
