"""The district scorecard: a wide table of all indicators and four composite scores."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrain.operators.joins import join_onto_spine
from citygrain.operators.ranking import rank_within_groups
from citygrain.operators.scoring import Score, with_scores
from citygrain.plans import indicators
from citygrain.plans.silver import Silver
from citygrain.runtime import checkpoint, run_concurrently
from citygrain.settings import DISTRICT_COL

# Weights of the attractiveness, green living, mobility and tranquillity scores. Inputs are summed
# in the order listed, which can affect rounding ties.
SCORES = {
    "score_iau": Score(
        {
            "nb_commerces": 0.25,
            "nb_restos_bars": 0.20,
            "nb_scolaire": 0.25,
            "nb_sante": 0.20,
            "nb_monuments": 0.10,
        }
    ),
    "score_iqv": Score(
        {"surface_verte_m2": 0.40, "nb_arbres": 0.30, "nb_pros_sante": 0.30}
    ),
    "score_imm": Score(
        {
            "nb_stations_transport": 0.40,
            "capacite_velib": 0.30,
            "nb_troncons_velo": 0.30,
        }
    ),
    "score_ist": Score(
        {"taux_pauvrete": 0.50, "revenu_median": 0.50},
        lower_is_better=("taux_pauvrete",),
    ),
}
RANKED_SCORES = ("score_iau", "score_iqv", "score_imm")

# The scorecard's indicator groups, in column order.
THEMES: Mapping[str, Callable[[Silver], DataFrame]] = {
    "sales": lambda silver: indicators.sales_indicators(silver["sales"]),
    "rents": lambda silver: indicators.rent_indicators(silver["rents"]).drop("annee"),
    "social": lambda silver: indicators.social_housing_indicators(
        silver["social_housing"]
    ),
    "income": lambda silver: indicators.income_indicators(silver["income"]),
    "amenities": lambda silver: indicators.amenity_indicators(
        silver["districts"],
        silver["facilities"],
        silver["restaurants"],
        silver["monuments"],
    ),
    "green": lambda silver: indicators.green_indicators(
        silver["districts"],
        silver["green_spaces"],
        silver["trees"],
        silver["health_workers"],
    ),
    "mobility": lambda silver: indicators.mobility_indicators(
        silver["districts"],
        silver["transit_stations"],
        silver.district_index().tag_points(silver["bike_stations"], "inner"),
        silver["cycle_lanes"],
    ),
}


def district_indicators(silver: Silver, themes: Iterable[str]) -> DataFrame:
    """Return the indicators of ``themes`` for every district, null where a source has no data.

    The themes are independent, so they are aggregated concurrently as separate jobs.
    """

    def aggregate_theme(theme: str) -> DataFrame:
        return checkpoint(THEMES[theme](silver))

    theme_dfs = run_concurrently(
        silver.spark, {name: partial(aggregate_theme, name) for name in themes}
    )
    districts = silver["districts"].select(
        DISTRICT_COL, "nom_arrondissement", "surface_m2"
    )
    return join_onto_spine(districts, list(theme_dfs.values()), DISTRICT_COL)


def district_scorecard(
    silver: Silver, scores: Mapping[str, Score] = SCORES
) -> DataFrame:
    """Build the scorecard, with one row per district and no nulls.

    Nulls are filled with 0 before scoring, so a district with no poverty rate scores best on it.
    """
    indicators_df = district_indicators(silver, THEMES)
    columns = list(indicators_df.columns)
    columns.insert(columns.index("indice_gini") + 1, indicators.housing_pressure())
    filled = indicators_df.select(*columns).fillna(0)
    return with_scores(
        filled.withColumn("surface_km2", F.col("surface_m2") / 1e6), scores
    )


def district_scores(silver: Silver) -> DataFrame:
    """Compute the four scores and their inputs without reading the unused housing sources."""
    indicators_df = district_indicators(
        silver, ["amenities", "green", "mobility", "income"]
    )
    return score_breakdown(with_scores(indicators_df.fillna(0), SCORES))


def score_breakdown(scorecard: DataFrame) -> DataFrame:
    """Select each district's scores, followed by their input columns."""
    input_cols = (name for score in SCORES.values() for name in score.weights)
    return scorecard.select(DISTRICT_COL, "nom_arrondissement", *SCORES, *input_cols)


def top_districts_by_score(silver: Silver, top_n: int = 5) -> DataFrame:
    """Return the top districts for each ranked score, breaking ties by lower district number."""
    indicators_df = district_indicators(silver, ["amenities", "green", "mobility"])
    scored = with_scores(
        indicators_df.fillna(0), {name: SCORES[name] for name in RANKED_SCORES}
    )
    scores = scored.unpivot(DISTRICT_COL, list(RANKED_SCORES), "score_name", "score")
    ranked = rank_within_groups(
        scores, "score_name", [F.desc("score"), F.asc(DISTRICT_COL)], top_n
    )
    return ranked.select("score_name", "ranking", DISTRICT_COL, "score")
