"""Statistics over the regulated rent scales. A null grouping key forms its own group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrain.functions.numbers import round_half_away, round_half_up
from citygrain.operators.columns import union_all
from citygrain.operators.filters import filter_by_values
from citygrain.operators.medians import aggregate_with_medians
from citygrain.settings import DISTRICT_COL, FLAT

UNFURNISHED = "non meublé"
# The rent scales group dwellings with this many rooms or more into one class.
LARGEST_ROOM_CLASS = 4


def rent_stats(
    rents: DataFrame,
    district: int | None = None,
    year: int | None = None,
    lease: str | None = None,
) -> DataFrame:
    """Average the reference, maximum and minimum rents by district, year and dwelling class."""
    mean_exprs = (
        round_half_away(F.avg(name), 2).alias(f"{name}_moyen")
        for name in ("loyer_ref", "loyer_max", "loyer_min")
    )
    filtered = filter_by_values(
        rents, arrondissement=district, annee=year, type_location=lease
    )
    return filtered.groupBy(
        DISTRICT_COL, "annee", "type_location", "nb_pieces", "epoque"
    ).agg(*mean_exprs)


def rent_trend(
    rents: DataFrame, district: int | None = None, year: int | None = None
) -> DataFrame:
    """Return the sum and unweighted mean of the dwelling class rents by district and year."""
    class_count = F.count("*")
    rent_sum = F.sum("loyer_ref_moyen")
    return (
        rent_stats(rents, district, year)
        .groupBy(DISTRICT_COL, "annee")
        .agg(
            class_count.alias("nb_classes"),
            round_half_up(rent_sum, 1).alias("loyer_somme"),
            round_half_up(rent_sum / class_count, 1).alias("loyer_moyen"),
        )
    )


def rental_yield(sales: DataFrame, rents: DataFrame) -> DataFrame:
    """Compute the gross annual yield of unfurnished flats for classes with both sales and rents."""
    flat_sales = sales.filter(F.col("type_local") == FLAT).select(
        DISTRICT_COL,
        "annee",
        F.col("nombre_pieces_principales").alias("nb_pieces"),
        "prix_m2",
    )
    unfurnished_rents = rents.filter(F.col("type_location") == UNFURNISHED).select(
        DISTRICT_COL, "annee", "nb_pieces", "loyer_ref"
    )
    keys = [DISTRICT_COL, "annee", "nb_pieces"]
    sales_and_rents = (
        union_all([flat_sales, unfurnished_rents])
        .dropna(subset=keys)
        .filter(F.col("nb_pieces") >= 1)
        .withColumn("nb_pieces", F.least("nb_pieces", F.lit(LARGEST_ROOM_CLASS)))
    )
    medians = {"prix_m2_median": "prix_m2", "loyer_ref_median": "loyer_ref"}
    gross_yield = F.col("loyer_ref_median") * 12 / F.col("prix_m2_median") * 100
    return (
        aggregate_with_medians(sales_and_rents, keys, medians, count="nb_transactions")
        .dropna(subset=list(medians))
        .select(*keys, "nb_transactions", *medians, gross_yield.alias("yield_pct"))
    )
