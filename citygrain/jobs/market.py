"""Housing market analytics jobs: prices, rents, yields and price models.

Jobs that accept an ``output_root`` read the tables published there when they exist, and skip the
raw tables in that case.
"""

from pyspark.sql import DataFrame, SparkSession

from citygrain import serving
from citygrain.plans import deeds, models, prices, rents
from citygrain.plans.cleaning.registers import clean_rents, clean_sales
from citygrain.sources.raw import RawTables


def price_stats(
    spark: SparkSession,
    data_dir: str,
    district: int | None = None,
    year: int | None = None,
    kind: str | None = None,
    output_root: str | None = None,
) -> DataFrame:
    """Compute the mean and median price per square metre by district, year and dwelling type."""
    sales = serving.load_or_build_sales(spark, data_dir, output_root)
    return prices.price_stats(sales, district, year, kind)


def price_trend(
    spark: SparkSession,
    data_dir: str,
    district: int | None = None,
    output_root: str | None = None,
) -> DataFrame:
    """Compute the median price per square metre and sales count by district and year."""
    sales = serving.load_or_build_sales(spark, data_dir, output_root)
    return prices.price_trend(sales, district)


def median_price_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median price per square metre by district, across all years."""
    return prices.median_price_by_district(_load_city_sales(spark, data_dir))


def price_spread(
    spark: SparkSession,
    data_dir: str,
    district: int | None = None,
    year: int | None = None,
    output_root: str | None = None,
) -> DataFrame:
    """Compute exact deciles and quartiles of the price per square metre by district and year."""
    sales = serving.load_or_build_sales(spark, data_dir, output_root)
    return prices.price_spread(sales, district, year)


def mean_price_by_year(
    spark: SparkSession,
    data_dir: str,
    district: int = 11,
    request: str = prices.MEAN_PRICE_BY_YEAR,
) -> DataFrame:
    """Query one district's yearly sales count and mean price using parameterised SQL.

    The ``request`` query reads the cleaned sales as ``dvf_transactions``, with ``:district`` bound
    as a named parameter.
    """
    sales = _load_city_sales(spark, data_dir).select(*serving.SALES_COLUMNS)
    return serving.query_table(sales, serving.SALES, request, district=district)


def weighted_price_trend(
    spark: SparkSession, data_dir: str, district: int | None = None
) -> DataFrame:
    """Compute a single yearly price series from district medians weighted by sales count."""
    return prices.weighted_price_trend(_load_city_sales(spark, data_dir), district)


def headline_prices(
    spark: SparkSession,
    data_dir: str,
    district: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return the headline price by district and year, using flats and falling back to houses."""
    return prices.headline_prices(_load_city_sales(spark, data_dir), district, year)


def rent_stats(
    spark: SparkSession,
    data_dir: str,
    district: int | None = None,
    year: int | None = None,
    lease: str | None = None,
    output_root: str | None = None,
) -> DataFrame:
    """Compute mean regulated rents by district, year, lease type, room count and building era."""
    rent_scales = serving.load_or_build_table(
        spark, data_dir, output_root, serving.RENTS
    )
    return rents.rent_stats(rent_scales, district, year, lease)


def rent_trend(
    spark: SparkSession,
    data_dir: str,
    district: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Compute each district's yearly rent series from the mean rents of its dwelling classes."""
    return rents.rent_trend(_load_rents(spark, data_dir), district, year)


def rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gross rental yield of unfurnished flats by district, year and room count."""
    return rents.rental_yield(
        _load_city_sales(spark, data_dir), _load_rents(spark, data_dir)
    )


def commune_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly median price and year-on-year change for every commune in the register."""
    return prices.commune_price_trend(
        clean_sales(_read_raw_sales(spark, data_dir), city=None)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles by commune in a single pass over the register."""
    return prices.approx_price_quantiles(
        clean_sales(_read_raw_sales(spark, data_dir), city=None)
    )


def whole_deed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one price per deed across all its dwellings, instead of one per lot."""
    return deeds.whole_deed_prices(_read_raw_sales(spark, data_dir))


def repeat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resale of a dwelling with its holding period and price change."""
    return deeds.repeat_sales(_load_city_sales(spark, data_dir))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a yearly price index for each district on resales of the same dwelling."""
    return deeds.repeat_sales_index(_load_city_sales(spark, data_dir))


def comparable_sales(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    reach_m: float = 1000.0,
    days: int = 365,
) -> DataFrame:
    """Compare each sale's price with the nearest recent sales of similar dwellings."""
    return deeds.comparable_sales(
        _load_city_sales(spark, data_dir), count, reach_m, days
    )


def approx_distinct_deeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct deed counts per commune, per department and nationwide."""
    return deeds.approx_distinct_deeds(_read_raw_sales(spark, data_dir))


def hedonic_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly price index that controls for changes in the mix of dwellings sold."""
    return models.hedonic_price_index(_load_city_sales(spark, data_dir))


def estimate_sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest year's sales, each with a price estimated from earlier years."""
    return models.estimate_sale_prices(_load_city_sales(spark, data_dir))


def _read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).table("property_sales")


def _load_city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales(_read_raw_sales(spark, data_dir))


def _load_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rents(RawTables(spark, data_dir).table("rents"))
