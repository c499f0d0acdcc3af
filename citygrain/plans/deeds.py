"""Analyse property sales at deed level rather than lot level."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citygrain.functions.numbers import is_finite
from citygrain.operators.spatial.recent import RecentNeighbours
from citygrain.plans.cleaning.registers import has_plausible_area, build_sale_filters
from citygrain.settings import DISTRICT_COL, PARIS, SALE_RULES, City, SaleFilterRules


def whole_deed_prices(
    raw_df: DataFrame, city: City = PARIS, rules: SaleFilterRules = SALE_RULES
) -> DataFrame:
    """Compute price per square metre for deeds with city dwellings, using their combined area."""
    filters = build_sale_filters(city, rules)
    price = F.col("valeur_fonciere")
    is_dwelling = F.col("is_dwelling")
    within_bounds = F.col("prix_m2").between(rules.min_price_m2, rules.max_price_m2)
    return (
        raw_df.withColumn(
            "is_dwelling",
            filters["region"] & filters["dwelling"] & has_plausible_area(rules),
        )
        .groupBy("id_mutation")
        .agg(
            F.min(F.when(is_dwelling, F.col("code_commune"))).alias("code_commune"),
            F.count("*").alias("nb_rows"),
            F.count_if(is_dwelling).alias("nb_dwellings"),
            F.sum(F.when(is_dwelling, F.col("surface_reelle_bati"))).alias(
                "surface_m2"
            ),
            F.max(F.when((price > 0) & is_finite(price), price)).alias(
                "valeur_fonciere"
            ),
        )
        .filter(F.col("nb_dwellings") > 0)
        .withColumn("prix_m2", F.try_divide("valeur_fonciere", "surface_m2"))
        .withColumn("plausible", within_bounds.eqNullSafe(True))
    )


def approx_distinct_deeds(raw_df: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Count rows and estimate distinct deeds per commune, per department and overall.

    Theta sketches are built per commune, then merged for the higher levels. A merged sketch retains
    the ``2 ** lg_nom_entries`` smallest hashes, so its estimate is exact below that many deeds,
    accurate to about 1% above, and unaffected by duplicate rows or row order.
    """
    commune_sketches = (
        raw_df.filter(F.col("code_commune").isNotNull())
        .groupBy("code_commune")
        .agg(
            F.count("*").alias("nb_rows"),
            F.theta_sketch_agg(F.xxhash64("id_mutation"), lg_nom_entries).alias(
                "deeds"
            ),
        )
    )
    sketches_by_level = commune_sketches.selectExpr(
        """stack(3, 'commune', code_commune, 'department', left(code_commune, 2), 'all', 'all')
            AS (level, area_code)""",
        "nb_rows",
        "deeds",
    )
    return sketches_by_level.groupBy("level", "area_code").agg(
        F.sum("nb_rows").alias("nb_rows"),
        F.theta_sketch_estimate(F.theta_union_agg("deeds", lg_nom_entries)).alias(
            "nb_deeds"
        ),
    )


def repeat_sales(sales: DataFrame) -> DataFrame:
    """Pair each resale in the cleaned sales with the previous sale of the same dwelling.

    The source has no dwelling id, so coordinates, type, area and room count form a composite key.
    Multi-lot deeds are excluded, as their price covers all lots. Same-day sales are ordered by id.

    Sales are paired within each day first, and only one per day is then paired across days.
    This handles skew: a location with a large share of all sales is never sorted in a single task.
    """
    dwelling_keys = [
        "longitude",
        "latitude",
        "type_local",
        "surface_reelle_bati",
        "nombre_pieces_principales",
    ]
    single_lot_sales = _filter_single_lot_deeds(
        sales, *dwelling_keys, DISTRICT_COL, "date_mutation", "valeur_fonciere"
    ).filter(
        F.isnotnull("date_mutation") & is_finite("longitude") & is_finite("latitude")
    )
    sale = F.struct("id_mutation", "date_mutation", "valeur_fonciere")
    same_day_window = Window.partitionBy(*dwelling_keys, "date_mutation")
    paired_sale_salt = F.when(F.isnotnull("same_day"), F.col("id_mutation"))
    cross_day_window = Window.partitionBy(*dwelling_keys, paired_sale_salt).orderBy(
        "date_mutation"
    )
    return (
        single_lot_sales.withColumn(
            "same_day", F.lag(sale).over(same_day_window.orderBy("id_mutation"))
        )
        .withColumn("last_of_day", F.max(sale).over(same_day_window))
        .withColumn(
            "previous",
            F.coalesce("same_day", F.lag("last_of_day").over(cross_day_window)),
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            "id_mutation",
            DISTRICT_COL,
            "date_mutation",
            "valeur_fonciere",
            "previous.id_mutation AS previous_id",
            "previous.valeur_fonciere AS previous_valeur",
            "datediff(date_mutation, previous.date_mutation) AS holding_days",
            "(valeur_fonciere - previous_valeur) / previous_valeur * 100 AS gain_pct",
        )
    )


def repeat_sales_index(sales: DataFrame) -> DataFrame:
    """Fit a yearly price index per district from :func:`repeat_sales` pairs in different years.

    Least squares models each log price ratio as the later year's effect minus the earlier one's
    (Bailey, Muth and Nourse, 1963). Each district's first year is the base, with an index of 100.
    The index is null for years not connected to the base year by a chain of resales.

    Resales are pre-aggregated by year pair before the shuffle. The normal equations need only these
    aggregates, so the size of each fit depends on the number of years, not the number of resales.
    """

    def fit_district_index(year_pairs: pa.Table) -> pa.Table:
        pair_counts = year_pairs["pairs"].to_numpy()
        log_gain = year_pairs["log_gain"].to_numpy()
        years, (bought_idx, sold_idx) = np.unique(
            [year_pairs["bought"], year_pairs["sold"]], return_inverse=True
        )
        design_matrix = np.eye(len(years))[sold_idx] - np.eye(len(years))[bought_idx]
        normal_matrix = design_matrix.T @ (design_matrix * pair_counts[:, None])

        connected_mask = years == years[0]
        for _ in years:
            connected_mask |= normal_matrix[connected_mask].any(axis=0)
        fit_mask = connected_mask & (years > years[0])
        year_effects = np.zeros(len(years))
        year_effects[fit_mask] = np.linalg.solve(
            normal_matrix[np.ix_(fit_mask, fit_mask)],
            (design_matrix.T @ log_gain)[fit_mask],
        )
        return pa.table(
            {
                DISTRICT_COL: pa.repeat(year_pairs[DISTRICT_COL][0], len(years)),
                "annee": years,
                "base_annee": np.full_like(years, years[0]),
                "nb_pairs": normal_matrix.diagonal().astype(np.int64),
                "price_index": pa.array(
                    100 * np.exp(year_effects), mask=~connected_mask
                ),
            }
        )

    return (
        repeat_sales(sales)
        .selectExpr(
            DISTRICT_COL,
            "year(date_sub(date_mutation, holding_days)) AS bought",
            "year(date_mutation) AS sold",
            "ln(valeur_fonciere / previous_valeur) AS log_gain",
        )
        .filter(f"bought != sold AND {DISTRICT_COL} IS NOT NULL")
        .groupBy(DISTRICT_COL, "bought", "sold")
        .agg(F.count("*").alias("pairs"), F.sum("log_gain").alias("log_gain"))
        .groupBy(DISTRICT_COL)
        .applyInArrow(
            fit_district_index,
            f"{DISTRICT_COL} int, annee int, base_annee int, nb_pairs bigint, price_index double",
        )
    )


def comparable_sales(
    sales: DataFrame,
    max_neighbours: int = 5,
    radius_m: float = 1000.0,
    lookback_days: int = 365,
) -> DataFrame:
    """Compare each dated, geolocated single-lot sale to the median of its nearest recent comparables.

    Comparables share the property type and room count. Sales with none are kept, with nulls.
    """
    match_cols = ["type_local", "nombre_pieces_principales"]
    single_lot_sales = _filter_single_lot_deeds(
        sales, *match_cols, "longitude", "latitude", "date_mutation", "prix_m2"
    )
    median_expr = (
        "(get(prices, (size(prices) - 1) >> 1) + get(prices, size(prices) >> 1)) / 2"
    )
    return (
        RecentNeighbours(max_neighbours, radius_m, lookback_days)
        .attach(single_lot_sales, "id_mutation", "date_mutation", match_cols, "prix_m2")
        .withColumn("prices", F.sort_array("neighbours.prix_m2"))
        .selectExpr(
            *("id_mutation", "prix_m2", "neighbours.id_mutation AS comparable_ids"),
            f"{median_expr} AS prix_m2_comparable",
        )
        .withColumn("price_ratio", F.try_divide("prix_m2", "prix_m2_comparable"))
    )


def _filter_single_lot_deeds(sales: DataFrame, *columns: str) -> DataFrame:
    """Return ``id_mutation`` and ``columns`` for deeds that have exactly one row."""
    return (
        sales.groupBy("id_mutation")
        .agg(F.count("*").alias("lots"), F.first(F.struct(*columns)).alias("lot"))
        .filter("lots = 1")
        .select("id_mutation", "lot.*")
    )
