"""Data quality reports to review before and after a build."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from citygrain.plans import blocks, quality
from citygrain.plans.silver import Silver, clean_tables
from citygrain.runtime import run_concurrently
from citygrain.sources.raw import SCHEMAS, RawTables


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns, row counts and missing values of all raw tables."""
    raw = RawTables(spark, data_dir)
    tables = run_concurrently(
        spark, {name: partial(raw.as_stored, name) for name in SCHEMAS}
    )
    return quality.profile_sources(tables)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the raw sources as exact duplicates or conflicting rows."""
    return quality.duplicate_keys(RawTables(spark, data_dir))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each source's main category within the city, most frequent first."""
    raw = RawTables(spark, data_dir)
    return quality.category_frequencies(raw, Silver.from_raw(raw))


def sales_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales register rows remaining after each cleaning rule."""
    return quality.sales_cleaning_funnel(
        RawTables(spark, data_dir).table("property_sales")
    )


def district_code_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often a record's district code or label matches the district of its location."""
    return quality.district_code_agreement(clean_tables(spark, data_dir))


def top_districts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top districts for each cleaned source."""
    return quality.top_districts_by_source(clean_tables(spark, data_dir))


def build_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a build's city-wide validation metrics as a single row."""
    silver = clean_tables(spark, data_dir)
    return quality.build_summary(silver, blocks.block_prices(silver))
