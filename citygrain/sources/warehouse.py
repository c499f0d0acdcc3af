"""Warehouse storage, with one folder per layer and dataset under a single root."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrain.runtime import Limit, new_scratch_path
from citygrain.sources.catalog import (
    ORPHAN_RETENTION_S,
    CSV,
    GEOJSON,
    JSON,
    Catalog,
    DatasetVersion,
)
from citygrain.sources.delimited import write_csv
from citygrain.sources.documents import write_documents
from citygrain.sources.files import join_path, list_subfolders
from citygrain.sources.geojson import write_feature_collections
from citygrain.sources.manifests import GRACE_PERIOD_S, Log
from citygrain.sources.releases import ReleaseManager

SILVER = "silver"
GOLD = "gold"
DOCUMENTS = "documents"
SERVING = "serving"
EXPORTS = "exports"
FEEDS = "feeds"
LIVE = "live"
CHECKPOINTS = "checkpoints"
LANDED = "landed"
_VERSIONED_LAYERS = LANDED, SILVER, GOLD, DOCUMENTS, SERVING, EXPORTS

# Rows per Parquet row group in a lookup table. A row group is the smallest unit a filter reads.
ROWS_PER_GROUP = Limit("spark.citygrain.rowsPerGroup", 250_000)


@dataclass(frozen=True)
class Warehouse:
    """Versioned datasets stored at ``<root>/<layer>/<name>``.

    Each write atomically replaces one whole dataset, so jobs are safe to rerun and an interrupted
    job leaves the previous version readable. ``inputs`` are recorded as lineage on every write.
    Exports are also versioned; external tools can locate them through :meth:`exports`.
    """

    spark: SparkSession
    root: str
    inputs: dict[str, str] | None = None

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Return the warehouse at ``root``, or a new one in the session's shared scratch folder."""
        return cls(spark, str(root) if root else new_scratch_path(spark))

    def built_from(self, inputs: Mapping[str, str]) -> "Warehouse":
        """Return a copy that records the versions in ``inputs`` as lineage on every write."""
        return replace(self, inputs=dict(inputs))

    def path(self, layer: str, name: str) -> str:
        return join_path(self.root, layer, name)

    def catalog(self, layer: str) -> Catalog:
        return Catalog(self.spark, join_path(self.root, layer))

    @property
    def releases(self) -> ReleaseManager:
        """The release manager for the serving tables."""
        return ReleaseManager(self.catalog(SERVING))

    def stage(self, layer: str, name: str, df: DataFrame) -> DatasetVersion:
        """Write a new version of a Parquet table without publishing it."""
        return self.catalog(layer).stage(name, df, inputs=self.inputs)

    def stage_for_lookup(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
    ) -> DatasetVersion:
        """Stage a table for partition pruning on ``partition_by`` and data skipping on ``sort_by``.

        A small partition is written as one file. A skewed partition is split across tasks, into
        files with non-overlapping ``sort_by`` ranges.
        """

        def write_sorted(rows: DataFrame, path: str) -> None:
            if sort_by:
                # Salt with a row hash so that even a single hot key can span several files.
                rows = rows.repartitionByRange(
                    *partition_by, *sort_by, F.xxhash64(*rows.columns)
                )
            else:
                rows = rows.hint("rebalance", *partition_by)
            writer = rows.sortWithinPartitions(*partition_by, *sort_by).write
            writer = writer.option(
                "parquet.block.row.count.limit", ROWS_PER_GROUP.of(self.spark)
            )
            writer.parquet(path, partitionBy=list(partition_by))

        return self.catalog(layer).stage(name, df, write_sorted, inputs=self.inputs)

    def publish(self, layer: str, name: str, version: DatasetVersion) -> DataFrame:
        """Publish a staged version and read it back."""
        return self.catalog(layer).publish({name: version}).read(name)

    def write(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        return self.publish(layer, name, self.stage(layer, name, df))

    def write_for_lookup(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table using the :meth:`stage_for_lookup` layout."""
        version = self.stage_for_lookup(layer, name, df, partition_by, sort_by)
        return self.publish(layer, name, version)

    def write_documents(
        self, layer: str, name: str, df: DataFrame, key: str | None = None
    ) -> DataFrame:
        """Overwrite a JSON collection and read it back. If given, ``key`` must be unique."""
        write_fn = partial(write_documents, key=key)
        return self.publish(
            layer,
            name,
            self.catalog(layer).stage(name, df, write_fn, JSON, self.inputs),
        )

    def export_documents(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a JSON export and read it back."""
        return self.write_documents(EXPORTS, name, df)

    def export_csv(self, name: str, df: DataFrame) -> str:
        """Overwrite a CSV export and return its folder."""
        return self._export(name, df, write_csv, CSV)

    def export_features(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> str:
        """Overwrite a GeoJSON export from the ``feature`` column and return its folder."""
        write_fn = partial(write_feature_collections, partition_by=partition_by)
        return self._export(name, df, write_fn, GEOJSON)

    def exports(self) -> dict[str, str]:
        """Map each export name to the folder of its current published version."""
        snapshot = self.catalog(EXPORTS).snapshot()
        return {name: snapshot.path(name) for name in sorted(snapshot.versions)}

    def has(self, layer: str, name: str) -> bool:
        """Return whether a dataset has a published version."""
        return self.catalog(layer).snapshot().has(name)

    def read(self, layer: str, name: str) -> DataFrame:
        """Read the current published version of a dataset."""
        return self.catalog(layer).snapshot().read(name)

    def sweep(self, grace_s: float = GRACE_PERIOD_S) -> list[str]:
        """Vacuum superseded versions written by this run, and list those from earlier runs."""
        folders = list(_VERSIONED_LAYERS)
        folders += (
            f"{LIVE}/{name}"
            for name in list_subfolders(self.spark, join_path(self.root, LIVE))
        )
        logs = (Log(self.spark, join_path(self.root, folder)) for folder in folders)
        return [path for log in logs for path in log.sweep(grace_s)]

    def abandoned(self, idle_s: float = ORPHAN_RETENTION_S) -> list[str]:
        """List batch-layer paths orphaned by killed writers; see :meth:`Catalog.abandoned`."""
        return [
            path
            for layer in _VERSIONED_LAYERS
            for path in self.catalog(layer).abandoned(idle_s)
        ]

    def _export(
        self,
        name: str,
        df: DataFrame,
        write_fn: Callable[[DataFrame, str], None],
        file_format: str,
    ) -> str:
        catalog = self.catalog(EXPORTS)
        version = catalog.stage(name, df, write_fn, file_format, self.inputs)
        return catalog.publish({name: version}).path(name)
