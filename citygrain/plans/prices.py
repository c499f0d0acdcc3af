"""Price statistics over cleaned sales. A null district or year forms its own group.

Sales are passed either as a DataFrame, where medians require a full scan, or as a published rank
index, which looks up the median rows directly. Both give the same results.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citygrain.functions.numbers import percent_change, round_half_up, weighted_mean
from citygrain.operators.filters import filter_by_values
from citygrain.operators.medians import aggregate_with_medians
from citygrain.operators.rank_index import RankIndex
from citygrain.settings import DISTRICT_COL

Sales = DataFrame | RankIndex
# Every request groups prices by a non-empty prefix of PRICE_KEYS.
PRICE = "prix_m2"
PRICE_KEYS = (DISTRICT_COL, "annee", "type_local")

# A parameterized query as a SQL client would send it, with a named table and a named parameter.
# The 1e-9 offsets floating-point summation error, so that a mean ending in .5 rounds up.
MEAN_PRICE_BY_YEAR = """
    SELECT annee,
           count(*) AS nb_transactions,
           round(avg(prix_m2) + 1e-9) AS prix_m2_moyen
    FROM dvf_transactions
    WHERE arrondissement = :district
    GROUP BY annee
"""


def price_stats(
    sales: Sales,
    district: int | None = None,
    year: int | None = None,
    kind: str | None = None,
) -> DataFrame:
    """Return the mean and median price per square metre by district, year and dwelling type."""
    filters = {DISTRICT_COL: district, "annee": year, "type_local": kind}
    return median_prices(sales, PRICE_KEYS, mean="prix_m2_moyen", **filters).select(
        *PRICE_KEYS,
        _round_to_euros("prix_m2_moyen"),
        _round_to_euros("prix_m2_median"),
        "nb_transactions",
    )


def price_trend(sales: Sales, district: int | None = None) -> DataFrame:
    """Return the median price per square metre and the sale count by district and year."""
    yearly = median_prices(sales, [DISTRICT_COL, "annee"], arrondissement=district)
    return yearly.select(
        DISTRICT_COL, "annee", _round_to_euros("prix_m2_median"), "nb_transactions"
    )


def median_price_by_district(sales: Sales) -> DataFrame:
    """Return each district's median price per square metre across all years."""
    return median_prices(sales, [DISTRICT_COL]).select(
        DISTRICT_COL, _round_to_euros("prix_m2_median")
    )


def price_spread(
    sales: Sales,
    district: int | None = None,
    year: int | None = None,
    percents: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Return exact, unrounded price quantiles by district and year, indexing sales if needed."""
    rank_index = (
        sales
        if isinstance(sales, RankIndex)
        else RankIndex.build(sales, PRICE_KEYS[:2], PRICE)
    )
    probabilities = {f"p{percent}": percent / 100 for percent in percents}
    return rank_index.quantiles(
        PRICE_KEYS[:2],
        probabilities,
        count="nb_transactions",
        arrondissement=district,
        annee=year,
    )


def weighted_price_trend(sales: Sales, district: int | None = None) -> DataFrame:
    """Return the yearly mean of the published district medians, weighted by sale count."""
    return (
        price_trend(sales, district)
        .groupBy("annee")
        .agg(
            weighted_mean("prix_m2_median", "nb_transactions").alias("prix"),
            F.sum("nb_transactions").alias("nb_transactions"),
        )
        .select("annee", _round_to_euros("prix"), "nb_transactions")
    )


def headline_prices(
    sales: Sales, district: int | None = None, year: int | None = None
) -> DataFrame:
    """Return the median for flats (houses if none) and the total sale count by district and year."""
    # 'Appartement' sorts before every other dwelling type.
    return (
        price_stats(sales, district, year)
        .groupBy(DISTRICT_COL, "annee")
        .agg(
            F.min_by("prix_m2_median", "type_local").alias("prix_m2_median"),
            F.sum("nb_transactions").alias("nb_transactions"),
        )
    )


def commune_price_trend(sales: DataFrame) -> DataFrame:
    """Return each commune's yearly median price and its year-over-year change."""
    window = Window.partitionBy("code_commune").orderBy("annee")
    previous_year_median = F.when(
        F.lag("annee").over(window) == F.col("annee") - 1,
        F.lag("prix_m2_median").over(window),
    )
    return median_prices(
        sales.filter(F.col("annee").isNotNull()), ["code_commune", "annee"]
    ).select(
        "code_commune",
        "annee",
        "nb_transactions",
        "prix_m2_median",
        percent_change(previous_year_median, F.col("prix_m2_median")).alias("evol_pct"),
    )


def approx_price_quantiles(
    sales: DataFrame,
    percents: Sequence[int] = (10, 25, 50, 75, 90),
    accuracy: int = 4000,
) -> DataFrame:
    """Approximate price quantiles by commune in one pass, with rank error up to ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "prix_m2", [percent / 100 for percent in percents], accuracy
    )
    return (
        sales.groupBy("code_commune")
        .agg(F.count("*").alias("nb_transactions"), quantiles.alias("quantiles"))
        .select(
            "code_commune",
            "nb_transactions",
            *(
                F.col("quantiles")[i].alias(f"p{percent}")
                for i, percent in enumerate(percents)
            ),
        )
    )


def median_prices(
    sales: Sales, keys: Sequence[str], mean: str | None = None, **filters: Any
) -> DataFrame:
    """Aggregate matching sales by ``keys``: unrounded median price, count and optional ``mean``."""
    agg_aliases = {"count": "nb_transactions", "mean": mean}
    if isinstance(sales, RankIndex):
        return sales.quantiles(keys, {"prix_m2_median": 0.5}, **agg_aliases, **filters)
    return aggregate_with_medians(
        filter_by_values(sales, **filters),
        keys,
        {"prix_m2_median": PRICE},
        **agg_aliases,
    )


def _round_to_euros(col_name: str) -> Column:
    return round_half_up(F.col(col_name), 0).alias(col_name)
