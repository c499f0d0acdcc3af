"""Regression models of the log price per square metre."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citygrain.functions.numbers import round_scaled, total
from citygrain.operators.joins import join_summary
from citygrain.operators.regression import fit_fixed_effects
from citygrain.settings import DISTRICT_COL, HOUSE, SALE_RULES, SaleFilterRules

_INDEX_FACTORS = ("annee", DISTRICT_COL, "is_house")
_ESTIMATE_FACTORS = (*_INDEX_FACTORS, "room_class")
_MAX_ROOM_CLASS = 4

# Outlier threshold on the absolute log-price residual. Most outliers are one lot of a larger deed.
_OUTLIER_RESIDUAL = 0.4
# Neighbourhood grid cell size in degrees (about 400 m). Each is split into 4 x 4 street cells.
_NEIGHBOURHOOD_DEGREES = 2.0**-8
_STREETS_ACROSS = 4
# Shrinkage prior: the number of zero-residual pseudo-observations added to each cell.
_PRIOR_SALES = 10


def hedonic_price_index(sales: DataFrame) -> DataFrame:
    """Compute a yearly price index (first year = 100), controlling for district, type and size."""
    model = fit_fixed_effects(
        _with_features(sales), "log_price", "log_area", _INDEX_FACTORS
    )
    year_effects = model.effects["annee"] if model else {}
    years = sorted(year_effects)
    index_data = {
        "annee": years,
        "nb_transactions": [model.nb_rows["annee"][year] for year in years],
        "price_index": [
            100 * math.exp(year_effects[year] - year_effects[years[0]])
            for year in years
        ],
    }
    schema = "annee int, nb_transactions bigint, price_index double"
    return sales.sparkSession.createDataFrame(pa.table(index_data), schema)


def estimate_sale_prices(
    sales: DataFrame, rules: SaleFilterRules = SALE_RULES
) -> DataFrame:
    """Predict the price of each sale in the latest year, training only on earlier years.

    Fits a regression on district, year, type, rooms and size, refits it without outliers, and
    predicts at the price level of the last training year. Residuals are averaged by neighbourhood
    and by street cell, then added to the predictions.
    """
    features = _with_features(sales.filter(F.col("annee").isNotNull()))
    (latest_year,) = features.agg(F.max("annee")).first()
    is_held_out = F.col("annee") == F.lit(latest_year)
    # Keep sales with a null district: they still inform the year, type and size effects.
    training = features.filter(~is_held_out).fillna(-1, DISTRICT_COL)
    output_cols = ["id_mutation", DISTRICT_COL, "surface_reelle_bati", "prix_m2"]

    model = fit_fixed_effects(training, "log_price", "log_area", _ESTIMATE_FACTORS)
    if model is None:
        return features.select(
            *output_cols, F.lit(None).cast("double").alias("prix_m2_estime")
        )
    inliers = training.filter(
        F.abs(F.col("log_price") - model.prediction()) < _OUTLIER_RESIDUAL
    )
    model = (
        fit_fixed_effects(inliers, "log_price", "log_area", _ESTIMATE_FACTORS) or model
    )

    street_cell_degrees = _NEIGHBOURHOOD_DEGREES / _STREETS_ACROSS
    predictions = features.withColumns(
        {
            "held_out": is_held_out,
            "annee": F.least("annee", F.lit(max(model.effects["annee"]))),
            "street_x": F.floor(F.col("longitude") / street_cell_degrees),
            "street_y": F.floor(F.col("latitude") / street_cell_degrees),
        }
    ).withColumn("expected", model.prediction())
    holdout = join_summary(
        predictions.filter("held_out"),
        _estimate_place_effects(predictions),
        ["street_x", "street_y"],
        "nb_held_out",
    )
    estimate = F.exp(F.col("expected") + F.col("place_effect"))
    clipped = F.least(
        F.greatest(estimate, F.lit(rules.min_price_m2)), F.lit(rules.max_price_m2)
    )
    return holdout.select(
        *output_cols, round_scaled(clipped, 2).alias("prix_m2_estime")
    )


def _with_features(sales: DataFrame) -> DataFrame:
    # greatest skips nulls, so a null room count maps to class 0.
    rooms = F.greatest("nombre_pieces_principales", F.lit(0))
    return sales.withColumns(
        {
            "log_price": F.log("prix_m2"),
            "log_area": F.log("surface_reelle_bati"),
            "is_house": F.col("type_local") == HOUSE,
            "room_class": F.least(rooms, F.lit(_MAX_ROOM_CLASS)),
        }
    )


def _estimate_place_effects(predictions: DataFrame) -> DataFrame:
    """Estimate ``place_effect`` for each street cell that contains a held-out sale."""
    residual = F.col("log_price") - F.col("expected")
    inlier_residual = F.when(
        ~F.col("held_out") & (F.abs(residual) < _OUTLIER_RESIDUAL), residual
    )
    street_stats = predictions.groupBy("street_x", "street_y").agg(
        total(inlier_residual).alias("residuals"),
        F.count(inlier_residual).alias("nb_known"),
        F.count_if("held_out").alias("nb_held_out"),
    )
    window = Window.partitionBy(
        F.floor(F.col("street_x") / _STREETS_ACROSS),
        F.floor(F.col("street_y") / _STREETS_ACROSS),
    )
    neighbourhood_effect = F.sum("residuals").over(window) / (
        F.sum("nb_known").over(window) + _PRIOR_SALES
    )
    street_effect = (F.col("residuals") - F.col("nb_known") * neighbourhood_effect) / (
        F.col("nb_known") + _PRIOR_SALES
    )
    return street_stats.select(
        "street_x",
        "street_y",
        "nb_held_out",
        (neighbourhood_effect + street_effect).alias("place_effect"),
    ).filter(F.col("nb_held_out") > 0)
