"""The eight serving tables used by analytical queries, and SQL access to them by name.

They are published atomically as a numbered release, so readers never see a mix of versions.
"""

from collections import ChainMap
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from citygrain.operators.columns import union_all
from citygrain.operators.profiling import count_table_rows
from citygrain.operators.rank_index import RankIndex
from citygrain.plans.blocks import block_prices
from citygrain.plans.prices import PRICE, PRICE_KEYS, Sales
from citygrain.plans.scorecard import district_scorecard
from citygrain.plans.silver import Silver, clean_tables
from citygrain.runtime import run_concurrently
from citygrain.settings import BLOCK_COL, DISTRICT_COL
from citygrain.sources.catalog import Snapshot, DatasetVersion
from citygrain.sources.jdbc import write_jdbc_table
from citygrain.sources.warehouse import SERVING, Warehouse

SCORECARD = "gold_arrondissements"
DISTRICTS = "geo_arrondissements"
SALES = "dvf_transactions"
RENTS = "loyers_reference"
SOCIAL_HOUSING = "logements_sociaux"
INCOME = "filosofi_revenus"
BLOCKS, BLOCK_PRICES = "geo_iris", "gold_iris"
TABLES = (
    SCORECARD,
    DISTRICTS,
    SALES,
    RENTS,
    SOCIAL_HOUSING,
    INCOME,
    BLOCKS,
    BLOCK_PRICES,
)
# Rank index of the sales table, published in the same release.
PRICE_RANKS = "dvf_price_ranks"

Plan = Callable[[], DataFrame]

SALES_COLUMNS = (
    "annee",
    "mois",
    DISTRICT_COL,
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "valeur_fonciere",
    "prix_m2",
)
# Queries filter these tables by district or year, so they are partitioned by both.
_LOOKUP_TABLES = (SALES, RENTS)
# These have one row per district or block, so their size is bounded by the number of zones.
_FIXED_TABLES = (SCORECARD, DISTRICTS, INCOME, BLOCKS, BLOCK_PRICES)


def build_table_plans(silver: Silver) -> dict[str, Plan]:
    """Map each serving table to a function that builds it from the silver layer."""
    return {
        SCORECARD: partial(district_scorecard, silver),
        DISTRICTS: lambda: silver["districts"],
        SALES: lambda: silver["sales"].select(*SALES_COLUMNS),
        RENTS: lambda: silver["rents"],
        SOCIAL_HOUSING: lambda: silver["social_housing"].drop("latitude", "longitude"),
        INCOME: lambda: silver["income"],
        BLOCKS: lambda: silver["blocks"],
        BLOCK_PRICES: partial(block_prices, silver),
    }


def release(warehouse: Warehouse, tables: Mapping[str, tuple[Plan, Warehouse]]) -> int:
    """Stage ``tables``, each through the warehouse that tracks its lineage, and publish them.

    Other tables carry over from the latest release. Returns the new release number.
    """

    def stage_table(
        name: str, plan: Plan, target: Warehouse
    ) -> dict[str, DatasetVersion]:
        if name not in _LOOKUP_TABLES:
            return {name: target.stage(SERVING, name, plan())}
        sort_cols = [PRICE] if name == SALES else []
        staged = {
            name: target.stage_for_lookup(
                SERVING, name, plan(), ["annee", DISTRICT_COL], sort_cols
            )
        }
        if name == SALES:
            sales_df = target.catalog(SERVING).snapshot(staged).read(name)
            ranks_df = RankIndex.build(sales_df, PRICE_KEYS, PRICE).buckets
            staged[PRICE_RANKS] = target.stage(SERVING, PRICE_RANKS, ranks_df)
        return staged

    writes = {name: partial(stage_table, name, *spec) for name, spec in tables.items()}
    staged = run_concurrently(warehouse.spark, writes).values()
    return warehouse.releases.publish(dict(ChainMap(*staged)))


def compare_releases(warehouse: Warehouse, before: int, after: int) -> DataFrame:
    """Compare table row counts and all district and block metrics between two retained releases.

    A zone that is missing from one release has null values on that side.
    """

    def load_metrics(release_number: int, value_col: str) -> DataFrame:
        snapshot = warehouse.releases.open(release_number)
        tables = {name: snapshot.read(name) for name in TABLES}
        row_counts_df = count_table_rows(tables, "table_name")
        metric_dfs = [
            row_counts_df.unpivot("table_name", "nb_rows", "metric", value_col)
        ]
        for name, key in ((SCORECARD, DISTRICT_COL), (BLOCK_PRICES, BLOCK_COL)):
            fields = tables[name].drop(key).schema
            numeric_cols = [
                f.name for f in fields if isinstance(f.dataType, NumericType)
            ]
            zones_df = tables[name].selectExpr(
                *(f"'{name}' AS table_name", f"string({key}) AS zone"),
                *(f"double({column}) AS {column}" for column in numeric_cols),
            )
            metric_dfs.append(
                zones_df.unpivot(
                    ["table_name", "zone"], numeric_cols, "metric", value_col
                )
            )
        return union_all(metric_dfs)

    release_by_col = {"value_before": before, "value_after": after}
    return (
        union_all(
            load_metrics(number, column) for column, number in release_by_col.items()
        )
        .groupBy("table_name", "zone", "metric")
        .agg(*(F.max(column).alias(column) for column in release_by_col))
    )


def ranked_sales(tables: Snapshot) -> RankIndex:
    """Load a release's sales with their rank index, for price quantile lookups."""
    return RankIndex(tables.read(SALES), tables.read(PRICE_RANKS), PRICE_KEYS, PRICE)


def load_or_build_sales(
    spark: SparkSession, data_dir: str, output_root: str | None
) -> Sales:
    """Load the published sales, with their rank index if any, or build them from raw tables."""
    snapshot = (
        Warehouse(spark, str(output_root)).releases.open() if output_root else None
    )
    if snapshot and snapshot.has(PRICE_RANKS):
        return ranked_sales(snapshot)
    return load_or_build_table(spark, data_dir, output_root, SALES)


def read_published_table(
    spark: SparkSession, output_root: str | None, name: str
) -> DataFrame | None:
    """Read the table ``name`` from ``output_root``, or return None if it is not published."""
    warehouse = Warehouse(spark, str(output_root))
    return (
        warehouse.read(SERVING, name)
        if output_root and warehouse.has(SERVING, name)
        else None
    )


def load_or_build_table(
    spark: SparkSession, data_dir: str, output_root: str | None, name: str
) -> DataFrame:
    """Load the published table ``name``, falling back to building it from the raw tables."""
    df = read_published_table(spark, output_root, name)
    return (
        build_table_plans(clean_tables(spark, data_dir))[name]() if df is None else df
    )


def query_table(df: DataFrame, name: str, text: str, **parameters: Any) -> DataFrame:
    """Run a SQL query with ``df`` bound to the CTE ``name``, leaving session views unchanged."""
    escaped_sql = text.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    query = f"WITH {name} AS (SELECT * FROM {{table}}) ({escaped_sql}\n)"
    return df.sparkSession.sql(query, args=parameters, table=df)


class ServingTables:
    """The tables of one release, registered as temporary views under their own names."""

    def __init__(
        self, tables: Mapping[str, DataFrame], ranks_df: DataFrame | None = None
    ) -> None:
        self.tables, self._ranks = dict(tables), ranks_df
        self._spark = next(iter(tables.values())).sparkSession
        for name, df in tables.items():
            df.createOrReplaceTempView(name)

    @classmethod
    def publish(
        cls, warehouse: Warehouse, plans: Mapping[str, Plan]
    ) -> "ServingTables":
        """Replace all eight tables. The gold tables are planned while the others are written."""
        release_number = release(
            warehouse, {name: (plans[name], warehouse) for name in TABLES}
        )
        return cls.open(warehouse, release_number)

    @classmethod
    def open(
        cls, warehouse: Warehouse, release_number: int | None = None
    ) -> "ServingTables":
        """Load the tables of a retained release, by default the current one."""
        snapshot = warehouse.releases.open(release_number)
        readers = {name: partial(snapshot.read, name) for name in TABLES}
        ranks_df = snapshot.read(PRICE_RANKS) if snapshot.has(PRICE_RANKS) else None
        return cls(run_concurrently(warehouse.spark, readers), ranks_df)

    @property
    def ranked_sales(self) -> Sales:
        """The sales input for price statistics, with its rank index if available."""
        sales_df = self.tables[SALES]
        return (
            sales_df
            if self._ranks is None
            else RankIndex(sales_df, self._ranks, PRICE_KEYS, PRICE)
        )

    def cached(self) -> "ServingTables":
        """Return a copy with the fixed-size tables cached, for long-lived sessions.

        Sales, rents and social housing grow, so they stay on disk, where lookups prune them.
        """
        cached_tables = {
            name: self.tables[name].coalesce(1).cache() for name in _FIXED_TABLES
        }
        return ServingTables(self.tables | cached_tables, self._ranks)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def sql(self, text: str, **parameters: Any) -> DataFrame:
        """Run a parameterized query. Each ``:name`` is bound as a value, never interpolated."""
        return self._spark.sql(text, args=parameters)

    def copy_to_database(
        self, url: str, properties: Mapping[str, str] | None = None
    ) -> None:
        """Write the tables over JDBC, overwriting database tables with the same names."""
        for name, df in self.tables.items():
            write_jdbc_table(df, url, name, properties)
