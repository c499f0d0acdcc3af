"""Queries on the district scorecard: lists, lookups and comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrain.functions.numbers import round_exact
from citygrain.operators.filters import filter_by_values
from citygrain.plans.prices import Sales, headline_prices
from citygrain.plans.rents import rent_trend
from citygrain.plans.scorecard import SCORES
from citygrain.settings import DISTRICT_COL

OVERVIEW_COLUMNS = (
    DISTRICT_COL,
    "nom_arrondissement",
    "prix_m2_median",
    "evol_prix_2021_2024_pct",
    "loyer_ref_median",
    "nb_logements_sociaux",
    "revenu_median",
    "taux_pauvrete",
    *SCORES,
    "surface_km2",
)
DETAIL_YEARS = (2021, 2022, 2023, 2024, 2025)

# Whether lower or higher is better for each compared metric. Metrics set to None have no winner.
LOWER, HIGHER = -1, 1
COMPARED_METRICS = {
    "prix_m2_median": LOWER,
    "loyer_ref_median": LOWER,
    "revenu_median": HIGHER,
    "taux_pauvrete": LOWER,
    "nb_logements_sociaux": HIGHER,
    "score_iau": HIGHER,
    "score_iqv": HIGHER,
    "score_imm": HIGHER,
    "score_ist": None,
    "nb_commerces": HIGHER,
    "nb_restos_bars": None,
    "nb_monuments": None,
    "surface_verte_m2": HIGHER,
    "nb_arbres": None,
    "nb_pros_sante": None,
    "nb_stations_transport": HIGHER,
    "capacite_velib": None,
}
# Score columns and their labels, in radar chart axis order.
RADAR_AXES = {
    "score_iau": "Attractivité",
    "score_iqv": "Qualité vie",
    "score_imm": "Mobilité",
    "score_ist": "Tranquillité",
}


def district_overview(scorecard: DataFrame) -> DataFrame:
    """Return the summary metrics for all districts, ordered by district."""
    return scorecard.select(*OVERVIEW_COLUMNS).orderBy(DISTRICT_COL)


def district_detail(scorecard: DataFrame, *districts: int) -> DataFrame:
    """Return the full scorecard rows for the given districts, ignoring unknown numbers."""
    return scorecard.filter(F.col(DISTRICT_COL).isin(*districts))


def district_year_detail(
    scorecard: DataFrame,
    sales: Sales,
    rents: DataFrame,
    years: Sequence[int] = DETAIL_YEARS,
    district: int | None = None,
) -> DataFrame:
    """Return price, sale count and rent per district and year, filling gaps from the scorecard."""
    join_keys = [DISTRICT_COL, "annee"]
    year_filter = F.col("annee").isin(*years)
    yearly_prices = (
        headline_prices(sales, district)
        .filter(year_filter)
        .toDF(*join_keys, "year_price", "year_sales")
    )
    yearly_rents = rent_trend(rents.filter(year_filter), district).select(
        *join_keys, "loyer_moyen"
    )
    return (
        filter_by_values(scorecard, arrondissement=district)
        .withColumn("annee", F.explode(F.lit(list(years))))
        .join(yearly_prices, join_keys, "left")
        .join(yearly_rents, join_keys, "left")
        .select(
            *join_keys,
            F.coalesce("year_price", "prix_m2_median").alias("prix_m2_median"),
            F.coalesce("year_sales", "nb_transactions").alias("nb_transactions"),
            F.col("year_sales").isNotNull().alias("price_from_year"),
            F.coalesce("loyer_moyen", "loyer_ref_median").alias("loyer_ref_median"),
            F.col("loyer_moyen").isNotNull().alias("rent_from_year"),
        )
    )


def compare_districts(
    scorecard: DataFrame,
    pair: tuple[int, int] | None = None,
    metrics: Sequence[str] = tuple(COMPARED_METRICS),
) -> DataFrame:
    """Compare two districts, one row per metric. If ``pair`` is None, compare all district pairs.

    The lower number is always district 1. ``winner`` is 1 or 2, or 0 for a tie. A pair of equal or
    unknown numbers returns no rows. Output size scales with the district count, not data volume.
    """
    if pair is not None:
        scorecard = district_detail(scorecard, *pair)
    metric_values = unpivot_metrics(
        scorecard, [DISTRICT_COL], metrics, "metric", "value"
    )
    left = metric_values.toDF("arrondissement_1", "metric", "value_1")
    right = metric_values.toDF("arrondissement_2", "metric", "value_2")
    directions = F.create_map(
        *(F.lit(item) for entry in COMPARED_METRICS.items() for item in entry)
    )
    difference = F.col("value_2") - F.col("value_1")
    directional_diff = difference * directions[F.col("metric")]
    return (
        left.join(right, "metric")
        .filter("arrondissement_1 < arrondissement_2")
        .select(
            "arrondissement_1",
            "arrondissement_2",
            "metric",
            "value_1",
            "value_2",
            round_exact(difference, 1).alias("difference"),
            F.when(directional_diff < 0, 1)
            .when(directional_diff > 0, 2)
            .when(directional_diff == 0, 0)
            .alias("winner"),
        )
    )


def score_pairs(scorecard: DataFrame, pair: tuple[int, int] | None = None) -> DataFrame:
    """Return the four scores as numbered radar chart axes, with one value column per district."""
    axis_no = F.array_position(F.lit(list(RADAR_AXES)), F.col("metric")).cast("int")
    return compare_districts(scorecard, pair, tuple(RADAR_AXES)).select(
        "arrondissement_1",
        "arrondissement_2",
        axis_no.alias("axis_no"),
        "metric",
        F.element_at(F.lit(list(RADAR_AXES.values())), axis_no).alias("subject"),
        "value_1",
        "value_2",
    )


def unpivot_metrics(
    scorecard: DataFrame,
    id_cols: Sequence[str],
    metrics: Sequence[str],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Cast the metrics to double and unpivot them to one row per district and metric."""
    cast_df = scorecard.selectExpr(
        *id_cols, *(f"double({name}) AS {name}" for name in metrics)
    )
    return cast_df.unpivot(list(id_cols), list(metrics), label_col, value_col)
