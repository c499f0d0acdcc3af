"""Yearly time series of housing, air quality, noise and crime metrics by district."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citygrain.operators.columns import union_all
from citygrain.plans.cleaning.statistics import unpivot_air_quality, unpivot_crime_rates
from citygrain.plans.prices import price_trend
from citygrain.plans.silver import Silver
from citygrain.runtime import checkpoint
from citygrain.settings import DISTRICT_COL


def district_timeline(silver: Silver) -> DataFrame:
    """Return one row per district for each year present in any of the five sources.

    Noise and crime are city-wide, so all districts share the same values. Missing social housing
    counts default to 0; other missing values are neither imputed nor forward-filled.
    """
    keys = [DISTRICT_COL, "annee"]
    district_number = F.regexp_extract(
        "colonne", "^arr_([0-9]+)_nb_personnes_no2$", 1
    ).try_cast("int")
    sources = [
        price_trend(silver["sales"]),
        silver["social_housing"].select(*keys, "nb_logements"),
        unpivot_air_quality(silver["air_quality"]).select(
            district_number.alias(DISTRICT_COL), "annee", "valeur"
        ),
    ]
    district_metrics = checkpoint(
        union_all(sources)
        .groupBy(*keys)
        .agg(
            F.max("prix_m2_median").alias("prix_m2_median"),
            F.sum("nb_logements").alias("nb_logements_sociaux"),
            F.avg("valeur").alias("nb_personnes_no2"),
        )
    )
    crime_rates = unpivot_crime_rates(silver["crime"]).select(
        "annee", F.struct("indicateur", "taux_pour_mille").alias("rate")
    )
    city_metrics = (
        union_all([district_metrics.select("annee"), silver["noise"], crime_rates])
        .filter("annee IS NOT NULL")
        .groupBy("annee")
        .agg(
            F.avg("lden_moyen").alias("lden_moyen"),
            F.avg("ln_moyen").alias("ln_moyen"),
            F.sort_array(F.collect_list("rate")).alias("crime_rates"),
        )
    )
    all_districts = silver["districts"].agg(F.collect_list(DISTRICT_COL)).scalar()
    spine = city_metrics.withColumn("districts", all_districts)
    spine = spine.withColumn(DISTRICT_COL, F.explode("districts"))
    cumulative_window = Window.partitionBy(DISTRICT_COL).orderBy("annee")
    return (
        spine.join(district_metrics, keys, "left")
        .fillna(0, "nb_logements_sociaux")
        .select(
            *keys,
            "prix_m2_median",
            "nb_logements_sociaux",
            F.sum("nb_logements_sociaux")
            .over(cumulative_window)
            .alias("nb_logements_cumul"),
            "nb_personnes_no2",
            *city_metrics.columns[1:],
        )
    )
