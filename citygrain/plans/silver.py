"""A single interface to the silver tables, whether read from storage or derived from raw data."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from citygrain.operators.spatial import ZoneIndex
from citygrain.plans.cleaning import places, registers, statistics, zones
from citygrain.runtime import checkpoint, memoize, run_concurrently
from citygrain.settings import (
    BLOCK_COL,
    DISTRICT_COL,
    PARIS,
    SALE_RULES,
    City,
    SaleFilterRules,
)
from citygrain.sources.raw import RawTables
from citygrain.sources.warehouse import SILVER, Warehouse

TABLES = (
    "sales",
    "rents",
    "social_housing",
    "income",
    "crime",
    "noise",
    "air_quality",
    "trees",
)
# The datasets that have a geometry column.
LAYERS = (
    "bike_stations",
    "districts",
    "blocks",
    "green_spaces",
    "transit_stations",
    "facilities",
    "monuments",
    "restaurants",
    "health_workers",
    "cycle_lanes",
)
DATASETS = (*TABLES, *LAYERS)
# The upstream raw tables of each dataset.
SOURCES = {
    "sales": ("property_sales",),
    "bike_stations": ("map_features",),
    "blocks": ("census_blocks",),
    **{name: (name,) for name in ("rents", "social_housing", "trees", "districts")},
    **{
        name: (name, "districts")
        for name in ("facilities", "monuments", "health_workers")
    },
    **dict.fromkeys(("income", "crime", "noise", "air_quality"), ("stat_lines",)),
    **dict.fromkeys(
        ("green_spaces", "transit_stations", "restaurants", "cycle_lanes"),
        ("map_features", "districts"),
    ),
}
# Streamed sales use a separate table: overwriting `sales` would delete the stream's commit log.
DELIVERED_SALES = "delivered_sales"


class Silver:
    """Lazily planned silver tables, keyed by name, and their shared spatial indexes."""

    def __init__(
        self, spark: SparkSession, plans: Mapping[str, Callable[[], DataFrame]]
    ) -> None:
        self.spark = spark
        self._tables = {name: memoize(plan) for name, plan in plans.items()}
        self.district_index = memoize(
            lambda: ZoneIndex(self["districts"], DISTRICT_COL)
        )
        self.block_index = memoize(lambda: ZoneIndex(self["blocks"], BLOCK_COL))

    @classmethod
    def stored(cls, warehouse: Warehouse, sales: str = "sales") -> "Silver":
        """Read the tables written by an earlier build. ``sales`` may be :data:`DELIVERED_SALES`."""
        readers = {name: partial(warehouse.read, SILVER, name) for name in DATASETS}
        readers["sales"] = partial(warehouse.read, SILVER, sales)
        return cls(warehouse.spark, readers)

    @classmethod
    def from_raw(
        cls, raw: RawTables, city: City = PARIS, rules: SaleFilterRules = SALE_RULES
    ) -> "Silver":
        """Define the tables as lazy plans over the raw layer, so unused columns are pruned."""

        def get_district_index() -> ZoneIndex:
            return silver.district_index()

        read_table = raw.table
        read_layer = raw.layer
        read_file = raw.landed_file
        plans = {
            "sales": lambda: registers.clean_sales(
                read_table("property_sales"), city, rules
            ),
            "rents": lambda: registers.clean_rents(read_table("rents")),
            "social_housing": lambda: registers.clean_social_housing(
                read_table("social_housing")
            ),
            "income": lambda: statistics.clean_income(read_file("income"), city),
            "crime": lambda: statistics.clean_crime(read_file("crime"), city),
            "noise": lambda: statistics.clean_noise(read_file("noise"), city),
            "air_quality": lambda: statistics.clean_air_quality(read_file("air")),
            "trees": lambda: registers.clean_trees(read_table("trees")),
            "bike_stations": lambda: places.clean_bike_stations(
                read_layer("bike_stations"), city
            ),
            "districts": lambda: zones.clean_districts(read_table("districts")),
            "blocks": lambda: zones.clean_blocks(read_table("census_blocks"), city),
            "green_spaces": lambda: places.clean_green_spaces(
                read_layer("green_spaces"), get_district_index()
            ),
            "transit_stations": lambda: places.clean_transit_stations(
                read_layer("transit_stations"), get_district_index()
            ),
            "facilities": lambda: places.clean_facilities(
                read_table("facilities"), get_district_index(), city
            ),
            "monuments": lambda: places.clean_monuments(
                read_table("monuments"), get_district_index(), city
            ),
            "restaurants": lambda: places.clean_restaurants(
                read_layer("restaurants"), get_district_index()
            ),
            "health_workers": lambda: places.clean_health_workers(
                read_table("health_workers"), get_district_index(), city
            ),
            "cycle_lanes": lambda: places.clean_cycle_lanes(
                read_layer("cycle_lanes"), get_district_index()
            ),
        }
        silver = cls(raw.spark, plans)
        return silver

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]()

    def clean_once(self, name: str, *columns: str) -> None:
        """Checkpoint the given ``columns`` of a table on first use, for reuse by later plans."""
        plan = self._tables[name]
        self._tables[name] = memoize(lambda: checkpoint(plan().select(*columns)))

    def planned(self) -> dict[str, DataFrame]:
        """Plan all tables concurrently, since some need to run a small job first."""
        return run_concurrently(self.spark, self._tables)


def clean_tables(spark: SparkSession, data_dir: str) -> Silver:
    """Return lazy silver plans over the raw tables in ``data_dir``, using the default settings."""
    return Silver.from_raw(RawTables(spark, data_dir))
