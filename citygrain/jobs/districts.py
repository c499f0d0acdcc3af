"""District listing, comparison and map jobs.

If ``output_root`` contains published tables, these jobs query them without reading any raw table.
Otherwise they build the tables they need.
"""

from pyspark.sql import DataFrame, SparkSession

from citygrain import serving
from citygrain.build import SCORECARD
from citygrain.plans import districts, maps, scorecard
from citygrain.plans.silver import clean_tables
from citygrain.settings import DISTRICT_COL
from citygrain.sources.warehouse import GOLD, Warehouse


def district_overview(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    district: int | None = None,
) -> DataFrame:
    """Return key metrics for all districts, or the full scorecard row for a given district.

    Reads the scorecard stored under ``output_root``, building it first if it is missing.
    """
    stored_df = _read_scorecard(spark, output_root)
    if stored_df is None:
        scorecard_df = scorecard.district_scorecard(clean_tables(spark, data_dir))
        stored_df = Warehouse.at(spark, output_root).write(
            GOLD, SCORECARD, scorecard_df
        )
    if district is None:
        return districts.district_overview(stored_df)
    return districts.district_detail(stored_df, district)


def district_year_detail(
    spark: SparkSession,
    data_dir: str,
    district: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return price, sales and rent per district and year, filling gaps from the scorecard."""
    silver = clean_tables(spark, data_dir)
    housing = scorecard.district_indicators(silver, ["sales", "rents"]).fillna(0)
    years = districts.DETAIL_YEARS if year is None else [year]
    return districts.district_year_detail(
        housing, silver["sales"], silver["rents"], years, district
    )


def compare_districts(
    spark: SparkSession,
    data_dir: str,
    pair: tuple[int, int] | None = None,
    output_root: str | None = None,
) -> DataFrame:
    """Compare district pairs on seventeen metrics, with the difference and winner for each."""
    scorecard_df = _read_scorecard(spark, output_root)
    if scorecard_df is None:
        scorecard_df = scorecard.district_scorecard(clean_tables(spark, data_dir))
    return districts.compare_districts(scorecard_df, pair)


def score_pairs(
    spark: SparkSession,
    data_dir: str,
    pair: tuple[int, int] | None = None,
    output_root: str | None = None,
) -> DataFrame:
    """Return a district pair's four scores as rows, one column per district, for a radar chart."""
    scores_df = _read_scorecard(spark, output_root)
    if scores_df is None:
        scores_df = scorecard.district_scores(clean_tables(spark, data_dir))
    return districts.score_pairs(scores_df, pair)


def district_boundaries(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Return each district's boundary as a GeoJSON string."""
    geometries = serving.load_or_build_table(
        spark, data_dir, output_root, serving.DISTRICTS
    )
    return maps.district_boundaries(geometries)


def district_choropleth(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    indicator: str | None = None,
) -> DataFrame:
    """Export one FeatureCollection per map indicator and return the classified features."""
    indicators = maps.MAP_INDICATORS if indicator is None else [indicator]
    maps.require_map_indicators(indicators)
    scorecard_df, geometries = (
        serving.load_or_build_table(spark, data_dir, output_root, name)
        for name in (serving.SCORECARD, serving.DISTRICTS)
    )
    features = maps.district_choropleth(scorecard_df, geometries, indicators)
    sorted_df = features.repartition("indicator").sortWithinPartitions(
        "indicator", DISTRICT_COL
    )
    Warehouse.at(spark, output_root).export_features(
        "district_choropleth", sorted_df, "indicator"
    )
    return maps.with_feature_json(features)


def _read_scorecard(spark: SparkSession, output_root: str | None) -> DataFrame | None:
    """Read the gold scorecard under ``output_root``, falling back to the serving table, if any."""
    warehouse = Warehouse(spark, str(output_root))
    if output_root and warehouse.has(GOLD, SCORECARD):
        return warehouse.read(GOLD, SCORECARD)
    return serving.read_published_table(spark, output_root, serving.SCORECARD)
