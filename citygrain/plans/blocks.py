"""Prices, affordability, amenities and neighbourhood types at the level of census blocks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrain.operators.clustering import with_clusters
from citygrain.operators.graphs import propagate_values
from citygrain.operators.joins import join_onto_spine
from citygrain.operators.medians import aggregate_with_medians
from citygrain.operators.scoring import with_scores
from citygrain.plans import indicators
from citygrain.plans.indicators import CHANGE_YEARS, round_columns
from citygrain.plans.scorecard import SCORES
from citygrain.plans.silver import Silver
from citygrain.runtime import checkpoint
from citygrain.settings import BLOCK_COL


def block_prices(silver: Silver) -> DataFrame:
    """Return every block with its geometry and sales statistics, which are null without sales."""
    sales_stats = aggregate_with_medians(
        _materialize_block_sales(silver, "annee", "prix_m2", "surface_reelle_bati"),
        [BLOCK_COL],
        {"prix_m2_median": "prix_m2", "surface_median": "surface_reelle_bati"},
        count="nb_transactions",
        mean="prix_m2_moyen",
        annee_min=F.min("annee"),
        annee_max=F.max("annee"),
    )
    blocks = silver["blocks"].select(BLOCK_COL, "nom_iris", "insee_com", "geometry")
    return blocks.join(sales_stats, BLOCK_COL, "left").select(
        BLOCK_COL,
        "nom_iris",
        "insee_com",
        *round_columns(1, "prix_m2_median", "prix_m2_moyen"),
        "nb_transactions",
        *round_columns(1, "surface_median"),
        "annee_min",
        "annee_max",
        "geometry",
    )


def block_affordability(
    silver: Silver, years: tuple[int, int] = CHANGE_YEARS
) -> DataFrame:
    """Compute each block's price-to-income ratio and price change; missing values stay null."""
    prices = aggregate_with_medians(
        _materialize_block_sales(silver, "annee", "prix_m2"),
        [BLOCK_COL],
        {"prix_m2_median": "prix_m2", **indicators.price_change_samples(years)},
    ).select(
        BLOCK_COL, *round_columns(1, "prix_m2_median"), indicators.price_change(years)
    )
    joined = join_onto_spine(
        silver["blocks"].select(BLOCK_COL),
        [prices, _median_income_by_block(silver)],
        BLOCK_COL,
    )
    return joined.select(
        BLOCK_COL,
        "prix_m2_median",
        "revenu_median",
        indicators.housing_pressure(),
        prices.columns[-1],
    )


def block_attractiveness(silver: Silver) -> DataFrame:
    """Compute each block's amenity counts and its attractiveness score relative to all blocks."""
    amenities = (
        _join_to_blocks(silver, name)
        for name in ("facilities", "restaurants", "monuments")
    )
    counts = indicators.amenity_indicators(silver["blocks"], *amenities, key=BLOCK_COL)
    return with_scores(counts, {"score_iau": SCORES["score_iau"]})


def fill_block_prices(prices: DataFrame, raw_blocks: DataFrame) -> DataFrame:
    """Iteratively impute prices for blocks without sales from the mean of their neighbours.

    ``fill_round`` is 0 for an observed price and otherwise the hop count to the nearest one. Blocks
    are neighbours if their source rings share a vertex. Blocks with no path to an observed price
    keep nulls.
    """
    blocks = checkpoint(
        prices.select(BLOCK_COL, "prix_m2_median").toDF("node", "value")
    )
    outlines = raw_blocks.select(F.col(BLOCK_COL).alias("node"), "rings").join(
        blocks, "node"
    )
    vertices = outlines.select(
        "node", "value", F.inline(F.flatten(F.array_compact("rings")))
    )
    # Prices only propagate to unpriced blocks, so skip graph edges between two priced blocks.
    edges = (
        vertices.filter("value IS NULL")
        .select("node", "x", "y")
        .join(vertices.selectExpr("node AS neighbour", "x", "y"), ["x", "y"])
        .select("node", "neighbour")
        .distinct()
    )
    filled = propagate_values(blocks.filter("value IS NOT NULL"), edges)
    joined = join_onto_spine(blocks.select("node"), [filled], "node")
    return joined.toDF(BLOCK_COL, "prix_m2", "fill_round")


def block_typology(silver: Silver, num_clusters: int = 5) -> DataFrame:
    """Cluster blocks by price, dwelling size and income, numbering clusters by ascending price."""
    feature_cols = ["prix_m2_median", "surface_median", "revenu_median"]
    features = (
        block_prices(silver)
        .join(_median_income_by_block(silver), BLOCK_COL)
        .select(BLOCK_COL, *feature_cols)
    )
    return with_clusters(features, feature_cols, num_clusters)


def _join_to_blocks(silver: Silver, dataset: str) -> DataFrame:
    return silver.block_index().tag_points(silver[dataset], "inner")


def _materialize_block_sales(silver: Silver, *columns: str) -> DataFrame:
    """Join sales to blocks and checkpoint the result.

    Computing a median takes several passes, each of which would otherwise rerun the spatial join.
    """
    return checkpoint(_join_to_blocks(silver, "sales").select(BLOCK_COL, *columns))


def _median_income_by_block(silver: Silver) -> DataFrame:
    return (
        silver["income"]
        .groupBy(BLOCK_COL)
        .agg(F.median("revenu_median").alias("revenu_median"))
    )
