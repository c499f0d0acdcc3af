"""Build indicators, scores, documents and serving tables from the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrain import build
from citygrain.operators.profiling import count_table_rows
from citygrain.plans import indicators, scorecard, timeline
from citygrain.plans.scorecard import THEMES
from citygrain.plans.silver import Silver, clean_tables
from citygrain.requests import RequestHandler
from citygrain.serving import SALES_COLUMNS, TABLES, ServingTables, build_table_plans
from citygrain.sources.raw import RawTables
from citygrain.sources.warehouse import DOCUMENTS, GOLD, SERVING, SILVER, Warehouse


def sales_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median price and size, sales count and price change per district."""
    return indicators.sales_indicators(clean_tables(spark, data_dir)["sales"])


def rent_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median base and maximum rent per district for the latest published year."""
    return indicators.rent_indicators(clean_tables(spark, data_dir)["rents"])


def social_housing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count financed social housing units and programmes per district."""
    return indicators.social_housing_indicators(
        clean_tables(spark, data_dir)["social_housing"]
    )


def income_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median block-level income, poverty rate and inequality per district."""
    return indicators.income_indicators(clean_tables(spark, data_dir)["income"])


def amenity_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shops, healthcare services, schools, restaurants and monuments per district."""
    return THEMES["amenities"](clean_tables(spark, data_dir))


def green_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute green area and counts of green spaces, trees and health records per district."""
    return THEMES["green"](clean_tables(spark, data_dir))


def mobility_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transit stops, bike-share stations and docks, and lane segments per district."""
    return THEMES["mobility"](clean_tables(spark, data_dir))


def district_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's four 0-100 scores and their underlying metrics."""
    return scorecard.district_scores(clean_tables(spark, data_dir))


def top_districts_by_score(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the top-ranked districts for attractiveness, green living and mobility."""
    return scorecard.top_districts_by_score(clean_tables(spark, data_dir), top)


def district_scorecard(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Overwrite the gold district scorecard and its CSV and GeoJSON exports."""
    silver = clean_tables(spark, data_dir)
    warehouse = Warehouse.at(spark, output_root)
    return build.store_scorecard(silver, warehouse)


def block_prices(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Assign each sale to its census block and overwrite the gold table of block prices."""
    silver = clean_tables(spark, data_dir)
    warehouse = Warehouse.at(spark, output_root)
    return build.store_block_prices(silver, warehouse).drop("geometry")


def district_timeline(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Overwrite the gold table of yearly housing, air, noise and crime metrics per district."""
    timeline_df = timeline.district_timeline(clean_tables(spark, data_dir))
    return Warehouse.at(spark, output_root).write(
        GOLD, "district_timeline", timeline_df
    )


def district_profiles(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Overwrite the collection of nested district documents and read it back."""
    scorecard_df = scorecard.district_scorecard(clean_tables(spark, data_dir))
    return build.write_profiles(scorecard_df, Warehouse.at(spark, output_root))


def source_catalog(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Overwrite the source catalog, including the row count of each cleaned table."""
    raw = RawTables(spark, data_dir)
    return build.write_catalog(
        raw, Silver.from_raw(raw).planned(), Warehouse.at(spark, output_root)
    )


def publish_serving_tables(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Overwrite the eight serving tables, register them for SQL, and return their row counts."""
    raw = RawTables(spark, data_dir)
    raw.verify()
    silver = Silver.from_raw(raw)
    silver.clean_once("sales", *SALES_COLUMNS, "longitude", "latitude")
    published = ServingTables.publish(
        Warehouse.at(spark, output_root), build_table_plans(silver)
    )
    return count_table_rows(published.tables, "table_name")


def answer_named_requests(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Return the JSON response to every dashboard request, city-wide and per district.

    Reads the serving tables, publishing them first only if any are missing from ``output_root``.
    """
    warehouse = Warehouse.at(spark, output_root)
    if not all(warehouse.has(SERVING, name) for name in TABLES):
        publish_serving_tables(spark, data_dir, warehouse.root)
    return RequestHandler(warehouse).all_answers()


def export_map_layers(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Export each cleaned layer as GeoJSON and return feature counts from the exported files."""
    exported = build.export_layers(
        clean_tables(spark, data_dir), Warehouse.at(spark, output_root)
    )
    return count_table_rows(exported, "dataset")


def rebuild_all_layers(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run the full batch build and return the row count of each dataset written."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.at(spark, output_root)
    layers = {
        SILVER: build.build_silver(raw, warehouse),
        GOLD: build.build_gold(warehouse),
        DOCUMENTS: build.build_documents(raw, warehouse),
    }
    tables_by_path = {
        f"{layer}/{name}": table
        for layer, tables in layers.items()
        for name, table in tables.items()
    }
    path_parts = F.split("path", "/")
    return count_table_rows(tables_by_path, "path").select(
        path_parts[0].alias("layer"), path_parts[1].alias("dataset"), "nb_rows"
    )
