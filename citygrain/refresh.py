"""Incremental refresh: rebuild only the datasets downstream of changed sources, then release.

Each dataset is stored with its input versions and becomes stale when they change. The refresh
itself is therefore stateless: an interrupted run is resumed by rerunning it, and readers see the
complete previous release until the final step.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from citygrain import build, ingest, serving
from citygrain.plans.silver import DATASETS, SOURCES, Silver
from citygrain.runtime import run_concurrently
from citygrain.settings import PARIS, SALE_RULES, City, SaleFilterRules
from citygrain.sources.catalog import Snapshot
from citygrain.sources.raw import BATCH_TABLES, RawTables
from citygrain.sources.warehouse import DOCUMENTS, GOLD, SERVING, SILVER, Warehouse

RAW, SETTINGS = "raw", "settings"
_UNSCORED_DATASETS = ("crime", "noise", "air_quality", "blocks")


def _qualify_names(layer: str, *names: str) -> list[str]:
    return [f"{layer}/{name}" for name in names]


# The upstream dependencies of each dataset, by layer.
INPUTS = {
    SILVER: {
        name: [SETTINGS, *_qualify_names(RAW, *tables)]
        for name, tables in SOURCES.items()
    },
    GOLD: {
        build.SCORECARD: _qualify_names(
            SILVER, *(name for name in DATASETS if name not in _UNSCORED_DATASETS)
        ),
        build.BLOCK_PRICES: _qualify_names(SILVER, "sales", "blocks"),
    },
    DOCUMENTS: {
        build.PROFILES: _qualify_names(GOLD, build.SCORECARD),
        build.CATALOG: _qualify_names(RAW, "stat_lines")
        + _qualify_names(SILVER, *DATASETS),
    },
    SERVING: {
        serving.SCORECARD: _qualify_names(GOLD, build.SCORECARD),
        serving.DISTRICTS: _qualify_names(SILVER, "districts"),
        serving.SALES: _qualify_names(SILVER, "sales"),
        serving.RENTS: _qualify_names(SILVER, "rents"),
        serving.SOCIAL_HOUSING: _qualify_names(SILVER, "social_housing"),
        serving.INCOME: _qualify_names(SILVER, "income"),
        serving.BLOCKS: _qualify_names(SILVER, "blocks"),
        serving.BLOCK_PRICES: _qualify_names(GOLD, build.BLOCK_PRICES),
    },
}


@dataclass(frozen=True)
class RefreshResult:
    """The result of a refresh: the current ``release`` and the names of the ``rebuilt`` datasets."""

    release: int
    rebuilt: list[str]


def refresh(
    raw: RawTables,
    warehouse: Warehouse,
    downloads_dir: str | None = None,
    layouts: Mapping[str, ingest.Layout] = ingest.LAYOUTS,
    city: City = PARIS,
    rules: SaleFilterRules = SALE_RULES,
    keep: int | None = None,
    tolerance: float | None = None,
) -> RefreshResult:
    """Ingest the sources in ``downloads_dir``, rebuild stale datasets, and publish a release.

    The first run builds everything. If no serving table is affected, no release is published and
    a manually restored release stays current. If set, ``keep`` is the number of latest releases to
    retain. A download that is corrupt beyond ``tolerance`` is rejected and changes nothing.
    """
    if downloads_dir:
        tables = ingest.list_downloaded_tables(raw.spark, downloads_dir)
        ingest.ingest(downloads_dir, raw, tables, layouts, tolerance)
    raw.verify()
    versions = {f"{RAW}/{table}": raw.version(table) for table in BATCH_TABLES}
    versions[SETTINGS], rebuilt = repr((city, rules)), []

    def plan_rebuilds(layer: str, snapshot: Snapshot) -> dict[str, Warehouse]:
        """Add stale datasets to ``rebuilt`` and map each to a warehouse that records its inputs."""
        input_versions = {
            name: {dep: versions[dep] for dep in deps}
            for name, deps in INPUTS[layer].items()
        }
        stale_names = [
            name
            for name in input_versions
            if snapshot.inputs(name) != input_versions[name]
        ]
        rebuilt.extend(_qualify_names(layer, *stale_names))
        return {
            name: warehouse.built_from(input_versions[name]) for name in stale_names
        }

    def refresh_layer(
        layer: str, writers: Mapping[str, Callable[[Warehouse], object]]
    ) -> None:
        targets = plan_rebuilds(layer, warehouse.catalog(layer).snapshot())
        run_concurrently(
            raw.spark,
            {name: partial(writers[name], target) for name, target in targets.items()},
        )
        stored_versions = warehouse.catalog(layer).snapshot().versions
        versions.update(
            {f"{layer}/{name}": stored_versions[name]["folder"] for name in writers}
        )

    cleaned = Silver.from_raw(raw, city, rules)
    stored_silver = Silver.stored(warehouse)

    def write_silver(name: str, target: Warehouse) -> None:
        target.write(SILVER, name, cleaned[name])

    refresh_layer(SILVER, {name: partial(write_silver, name) for name in DATASETS})
    refresh_layer(
        GOLD,
        {
            build.SCORECARD: partial(build.store_scorecard, stored_silver),
            build.BLOCK_PRICES: partial(build.store_block_prices, stored_silver),
        },
    )
    refresh_layer(
        DOCUMENTS,
        {
            build.PROFILES: lambda target: build.write_profiles(
                target.read(GOLD, build.SCORECARD), target
            ),
            build.CATALOG: lambda target: build.write_catalog(
                raw, stored_silver.planned(), target
            ),
        },
    )

    releases = warehouse.releases
    plans = build.build_serving_plans(warehouse)
    if targets := plan_rebuilds(
        SERVING, releases.open(max(releases.numbers(), default=None))
    ):
        serving.release(
            warehouse, {name: (plans[name], target) for name, target in targets.items()}
        )
    if keep is not None:
        releases.keep_newest(keep)
    raw.loads.log.sweep()
    warehouse.sweep()
    return RefreshResult(releases.current(), rebuilt)
