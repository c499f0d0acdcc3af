"""Data quality reports for the sources and build outputs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygrain.functions.numbers import total
from citygrain.functions.text import quoted
from citygrain.operators.columns import union_all
from citygrain.operators.filters import count_funnel_stages
from citygrain.operators.medians import aggregate_with_medians
from citygrain.operators.profiling import profile_columns, find_duplicate_keys
from citygrain.operators.ranking import rank_within_groups
from citygrain.plans.cleaning.places import describe_features
from citygrain.plans.cleaning.registers import build_sale_filters
from citygrain.plans.silver import Silver
from citygrain.settings import DISTRICT_COL, PARIS, SALE_RULES, City, SaleFilterRules
from citygrain.sources.raw import RawTables

# Key column of each raw table that has one.
SOURCE_KEYS = {
    "property_sales": "id_mutation",
    "social_housing": "id_livraison",
    "monuments": "id_monument",
    "trees": "id_arbre",
}

# District ranking metric and top-N limit for each cleaned source.
SOURCE_RANKINGS = {
    "social_housing": ("sum(nb_logements)", 10),
    "green_spaces": ("sum(surface_m2)", 5),
    "monuments": ("count(*)", 5),
    "trees": ("count(*)", 5),
    "cycle_lanes": ("count(*)", 5),
    "restaurants": ("count(type)", 5),
    "health_workers": ("count(nom)", 5),
}

# Top-N limits for high-cardinality categories. The others are short code lists, reported in full.
TOP_CATEGORY_VALUES = {"profession": 10, "type": 8}


def sales_cleaning_funnel(
    raw_sales: DataFrame, city: City = PARIS, rules: SaleFilterRules = SALE_RULES
) -> DataFrame:
    """Count the sales remaining after each filter, using the same filters as the cleaning step."""
    return count_funnel_stages(raw_sales, build_sale_filters(city, rules))


def profile_sources(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of each table, with its row count and missing value count."""
    return union_all(
        profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def duplicate_keys(raw: RawTables) -> DataFrame:
    """Find duplicate keys in raw sources. One version means exact duplicates, more mean conflicts."""
    return union_all(
        find_duplicate_keys(raw.table(name), key).select(
            F.lit(name).alias("table_name"),
            F.col(key).cast("string").alias("key_value"),
            "nb_rows",
            "nb_versions",
        )
        for name, key in SOURCE_KEYS.items()
    )


def category_frequencies(
    raw: RawTables, silver: Silver, city: City = PARIS
) -> DataFrame:
    """Rank the values of each source's main category by descending frequency within the city."""

    def read_city_rows(table_name: str, code_col: str) -> DataFrame:
        return raw.table(table_name).filter(F.col(code_col).startswith(city.department))

    def rank_by_frequency(
        sources: Mapping[str, DataFrame], limits: Mapping[str, int] | None
    ) -> DataFrame:
        values = union_all(
            df.select(F.lit(name).alias("category"), F.col(name).alias("valeur"))
            for name, df in sources.items()
        )
        counts = values.groupBy("category", "valeur").agg(
            F.count("valeur").alias("nb_rows")
        )
        sort_order = [F.desc("nb_rows"), F.asc("valeur")]
        return rank_within_groups(
            counts.filter("nb_rows > 0"), "category", sort_order, limits
        )

    low_cardinality = {
        "type_local": read_city_rows("property_sales", "code_commune"),
        "domaine": read_city_rows("facilities", "code_commune"),
        "mode": silver["transit_stations"],
    }
    high_cardinality = {
        "profession": read_city_rows("health_workers", "code_insee"),
        "type": silver["restaurants"],
    }
    ranked = rank_by_frequency(low_cardinality, None).unionByName(
        rank_by_frequency(high_cardinality, TOP_CATEGORY_VALUES)
    )
    return ranked.select("category", F.col("ranking").cast("int"), "valeur", "nb_rows")


def top_districts_by_source(silver: Silver) -> DataFrame:
    """Return the top districts for each cleaned source, breaking ties by lower district number."""
    totals = union_all(
        silver[source]
        .filter(F.col(DISTRICT_COL).isNotNull())
        .groupBy(DISTRICT_COL)
        .agg(
            F.lit(source).alias("source"),
            F.expr(f"double(coalesce({measure}, 0)) AS total"),
        )
        for source, (measure, _) in SOURCE_RANKINGS.items()
    )
    limits = {source: top_n for source, (_, top_n) in SOURCE_RANKINGS.items()}
    ranked = rank_within_groups(
        totals, "source", [F.desc("total"), F.asc(DISTRICT_COL)], limits
    )
    return ranked.select("source", "ranking", DISTRICT_COL, "total")


def district_code_agreement(silver: Silver) -> DataFrame:
    """Count rows by their declared district and the district that contains their coordinates."""
    records = union_all(
        silver[source].select(
            F.lit(source).alias("source"),
            F.col(DISTRICT_COL).alias("declared"),
            "longitude",
            "latitude",
        )
        for source in ("sales", "social_housing", "trees")
    )
    status = F.expr("""CASE
        WHEN longitude IS NULL OR latitude IS NULL THEN 'no_point'
        WHEN located IS NULL THEN 'outside'
        WHEN declared = located THEN 'agree'
        ELSE 'differ' END""")
    return (
        silver.district_index()
        .tag_points_once(records)
        .withColumnRenamed(DISTRICT_COL, "located")
        .groupBy("source", "declared", "located", status.alias("status"))
        .agg(F.count("*").alias("nb_rows"))
    )


def build_summary(silver: Silver, block_prices: DataFrame) -> DataFrame:
    """Return one row of city-wide sanity-check metrics for detecting a broken source."""
    metrics = union_all(
        [
            silver["sales"].agg(
                F.count("*").alias("nb_sales"),
                F.min("annee").alias("sales_first_year"),
                F.max("annee").alias("sales_last_year"),
            ),
            aggregate_with_medians(
                silver["rents"],
                [],
                {"loyer_ref_median": "loyer_ref"},
                rent_years=F.sort_array(F.collect_set("annee")),
            ).select("rent_years", "loyer_ref_median"),
            silver["social_housing"].agg(
                total("nb_logements").alias("nb_logements_sociaux")
            ),
            silver["green_spaces"].agg(
                (total("surface_m2") / 1e4).alias("green_hectares")
            ),
            silver["bike_stations"].agg(total("capacity").alias("bike_capacity")),
            block_prices.agg(
                F.median("prix_m2_median").alias("block_price_median"),
                F.count_if(F.isnull("prix_m2_median")).alias("nb_blocks_without_price"),
            ),
        ]
    )
    return metrics.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in metrics.columns)
    )


def profile_records(records: DataFrame, table_name: str) -> DataFrame:
    """Profile a row-numbered CSV by id (its first column), reporting first occurrence and size.

    ``nb_values`` counts an id's non-null fields and ``content_size`` sums their string lengths.
    """
    dtypes = {quoted(name): dtype for name, dtype in records.drop("record_no").dtypes}
    non_null_count = sum(F.isnotnull(name).cast("int") for name in dtypes)
    lengths = (
        F.zeroifnull(F.length(name))
        for name, dtype in dtypes.items()
        if dtype == "string"
    )
    return _aggregate_by_record_id(
        records,
        table_name,
        None,
        next(iter(dtypes)),
        non_null_count,
        sum(lengths, F.lit(0)),
    )


def profile_features(features: DataFrame, layer: str) -> DataFrame:
    """Profile a row-numbered layer like :func:`profile_records`, counting populated properties and vertices."""
    feature_stats = describe_features(
        features.withColumn("layer", F.lit(layer)), keep=["record_no"]
    )
    metrics = F.col("nb_properties"), F.col("nb_vertices")
    return _aggregate_by_record_id(
        feature_stats, "map_features", layer, "feature_id", *metrics
    )


def _aggregate_by_record_id(
    df: DataFrame,
    table_name: str,
    layer: str | None,
    key: str,
    value_count: Column,
    content_size: Column,
) -> DataFrame:
    return df.groupBy(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("string").alias("record_id"),
        F.lit(layer).cast("string").alias("layer"),
    ).agg(
        F.count("*").alias("nb_records"),
        F.min("record_no").alias("first_record_no"),
        F.sum(value_count).alias("nb_values"),
        F.sum(content_size).alias("content_size"),
    )
