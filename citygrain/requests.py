"""Named dashboard requests, served only from the published tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrain.functions.json import KEEP_NULLS
from citygrain.operators.columns import union_all
from citygrain.operators.filters import filter_by_values
from citygrain.plans import districts, maps, prices, rents, scorecard
from citygrain.runtime import memoize, run_concurrently
from citygrain.serving import (
    BLOCK_PRICES,
    BLOCKS,
    DISTRICTS,
    PRICE_RANKS,
    RENTS,
    SCORECARD,
    TABLES,
    ranked_sales,
)
from citygrain.settings import DISTRICT_COL
from citygrain.sources.warehouse import Warehouse


def _filter_by_district(table: DataFrame, district: int | None = None) -> DataFrame:
    return filter_by_values(table, arrondissement=district)


def _get_overview(table: DataFrame, district: int | None = None) -> DataFrame:
    return (
        districts.district_overview(table)
        if district is None
        else _filter_by_district(table, district)
    )


def _get_choropleth(
    table: DataFrame, shapes: DataFrame, indicator: str | None = None
) -> DataFrame:
    indicators = maps.MAP_INDICATORS if indicator is None else [indicator]
    return maps.district_choropleth(table, shapes, indicators)


# Maps each request to its plan and input tables, which are passed before the request parameters.
REQUESTS = {
    "district_overview": (_get_overview, SCORECARD),
    "district_scorecard": (_filter_by_district, SCORECARD),
    "district_scores": (scorecard.score_breakdown, SCORECARD),
    "compare_districts": (districts.compare_districts, SCORECARD),
    "score_pairs": (districts.score_pairs, SCORECARD),
    "district_boundaries": (maps.district_boundaries, DISTRICTS),
    "district_choropleth": (_get_choropleth, SCORECARD, DISTRICTS),
    "block_choropleth": (maps.block_choropleth, BLOCK_PRICES),
    "block_price_list": (maps.block_price_list, BLOCK_PRICES),
    "block_boundaries": (maps.block_boundaries, BLOCKS),
    "price_stats": (prices.price_stats, PRICE_RANKS),
    "price_trend": (prices.price_trend, PRICE_RANKS),
    "median_price_by_district": (prices.median_price_by_district, PRICE_RANKS),
    "price_spread": (prices.price_spread, PRICE_RANKS),
    "weighted_price_trend": (prices.weighted_price_trend, PRICE_RANKS),
    "rent_stats": (rents.rent_stats, RENTS),
    "rent_trend": (rents.rent_trend, RENTS),
    "district_year_detail": (
        districts.district_year_detail,
        SCORECARD,
        PRICE_RANKS,
        RENTS,
    ),
}
# Requests that a dashboard sends on initial load and when a district is selected.
_DISTRICT_OPTIONAL_REQUESTS = (
    "block_boundaries",
    "price_stats",
    "price_trend",
    "rent_stats",
)
CITY_WIDE_REQUESTS = (
    "district_overview",
    "district_scores",
    "compare_districts",
    "district_choropleth",
    "block_choropleth",
    *_DISTRICT_OPTIONAL_REQUESTS,
)
PER_DISTRICT_REQUESTS = ("district_scorecard", *_DISTRICT_OPTIONAL_REQUESTS)


class RequestHandler:
    """Serves requests from one release, by default the current one at construction time.

    Tables are opened lazily and never modified.
    """

    def __init__(self, warehouse: Warehouse, release: int | None = None) -> None:
        self._spark = warehouse.spark
        snapshot = warehouse.releases.open(release)
        self._tables = {name: memoize(partial(snapshot.read, name)) for name in TABLES}
        self._tables[PRICE_RANKS] = memoize(partial(ranked_sales, snapshot))

    def answer(self, request: str, **parameters: object) -> DataFrame:
        """Return the result of one of the :data:`REQUESTS`, sorted by district and year, nulls last.

        District and year filters prune partitions. Raises ``ValueError`` for an unknown request and
        ``SourceError`` for a missing table, with its name in the message.
        """
        result = self._rows(request, **parameters)
        sort_order = [
            F.asc_nulls_last(name)
            for name in (DISTRICT_COL, "annee")
            if name in result.columns
        ]
        return result.orderBy(*sort_order) if sort_order else result

    def _rows(self, request: str, **parameters: object) -> DataFrame:
        if request not in REQUESTS:
            raise ValueError(
                f"Unknown request '{request}'; choose among {', '.join(REQUESTS)}"
            )
        plan, *table_names = REQUESTS[request]
        result = plan(*(self._tables[name]() for name in table_names), **parameters)
        return maps.with_feature_json(result)

    def all_answers(self) -> DataFrame:
        """Build all the responses that a static dashboard needs, each as a list of JSON rows.

        City-wide responses have a null district. Each request runs once and its rows are grouped
        by district. Responses are aggregates, so their size depends on the number of zones and years.
        """
        district_numbers = self._tables[DISTRICTS]().select(DISTRICT_COL)
        request_keys = union_all(
            [
                self._spark.range(1).select(
                    F.explode(F.lit(list(CITY_WIDE_REQUESTS))).alias("request")
                ),
                district_numbers.withColumn(
                    "request", F.explode(F.lit(list(PER_DISTRICT_REQUESTS)))
                ),
            ]
        )
        request_names = dict.fromkeys([*CITY_WIDE_REQUESTS, *PER_DISTRICT_REQUESTS])
        entries = run_concurrently(
            self._spark, {name: partial(self._listed, name) for name in request_names}
        )
        return (
            union_all(
                [request_keys.withColumn("asked", F.lit(True)), *entries.values()]
            )
            .groupBy("request", DISTRICT_COL)
            .agg(
                F.max("asked").alias("asked"),
                F.count("entry").alias("nb_rows"),
                F.sort_array(F.collect_list("entry"))["json"].alias("data"),
            )
            .filter("asked")
            .drop("asked")
        )

    def _listed(self, request: str) -> DataFrame:
        """Emit each unfiltered result row as a sortable ``entry``, for the city and its district."""
        result = self._rows(request)
        district, year = (
            F.col(name) if name in result.columns else F.lit(None).cast("int")
            for name in (DISTRICT_COL, "annee")
        )
        nulls_last_key = F.array(
            *(F.coalesce(value, F.lit(2**32)) for value in (district, year))
        )
        row_json = F.to_json(F.struct(*result.columns), KEEP_NULLS)
        return result.select(
            F.lit(request).alias("request"),
            F.struct(nulls_last_key.alias("order"), row_json.alias("json")).alias(
                "entry"
            ),
            F.array_distinct(F.array(F.lit(None), district)).alias("scopes"),
        ).select("request", "entry", F.explode("scopes").alias(DISTRICT_COL))
