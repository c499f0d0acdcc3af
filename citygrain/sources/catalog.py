"""A catalog of named datasets under one root directory, with atomic multi-dataset commits."""

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citygrain.errors import SourceError
from citygrain.functions.text import quoted
from citygrain.sources.documents import read_documents
from citygrain.sources.files import (
    is_write_complete,
    join_path,
    list_allocated_folders,
    allocate_unique_folder,
    is_modified_since,
)
from citygrain.sources.manifests import Log, add_tombstones

PARQUET = "parquet"
JSON = "json"
CSV = "csv"
GEOJSON = "geojson"
# How long an unpublished version can remain unmodified before it is considered orphaned.
ORPHAN_RETENTION_S = 7 * 86_400.0


class DatasetVersion(TypedDict):
    """Metadata for one full copy of a dataset, including the versions of its ``inputs``."""

    folder: str
    format: str
    schema: dict
    inputs: dict[str, str] | None


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of the datasets in one manifest, isolated from later commits."""

    spark: SparkSession
    root: str
    versions: Mapping[str, DatasetVersion]

    def has(self, name: str) -> bool:
        """Return whether a dataset is published, or fully written to an unversioned folder."""
        return name in self.versions or is_write_complete(
            self.spark, join_path(self.root, name)
        )

    def path(self, name: str) -> str:
        version = self.versions.get(name)
        return join_path(self.root, version["folder"] if version else name)

    def read(self, name: str) -> DataFrame:
        path = self.path(name)
        if not self.has(name):
            raise SourceError(f"Dataset '{name}' is missing or half-written at {path}")
        if name not in self.versions:
            return self.spark.read.parquet(path)
        schema = StructType.fromJson(self.versions[name]["schema"])
        if (file_format := self.versions[name]["format"]) == JSON:
            return read_documents(self.spark, path, schema)
        if file_format != PARQUET:
            raise SourceError(
                f"'{name}' is a {file_format} export; its files are in {path}"
            )
        # Restore the column order, as partition columns would otherwise come last.
        return (
            self.spark.read.schema(schema)
            .parquet(path)
            .select(*map(quoted, schema.names))
        )

    def inputs(self, name: str) -> dict[str, str] | None:
        """Return the input versions a dataset was built from, or None if not recorded."""
        return self.versions[name]["inputs"] if name in self.versions else None


@dataclass(frozen=True)
class Catalog:
    """Dataset versions stored at ``<root>/<name>/v-*``, with manifests tracking those in use.

    A manifest lists the current versions under ``datasets`` and retained snapshots under ``kept``.
    """

    spark: SparkSession
    root: str

    @property
    def log(self) -> Log:
        return Log(self.spark, self.root)

    def manifest(self) -> dict:
        return self.log.get(self.log.last())

    def snapshot(
        self, versions: Mapping[str, DatasetVersion] | None = None
    ) -> Snapshot:
        """Return a snapshot of the current datasets, or of possibly unpublished ``versions``."""
        versions = self.manifest().get("datasets", {}) if versions is None else versions
        return Snapshot(self.spark, self.root, versions)

    def stage(
        self,
        name: str,
        df: DataFrame,
        write_fn: Callable[[DataFrame, str], None] = lambda df, path: df.write.parquet(
            path
        ),
        file_format: str = PARQUET,
        inputs: dict[str, str] | None = None,
    ) -> DatasetVersion:
        """Write a new version, which is invisible to readers until it is published."""
        folder = allocate_unique_folder(self.root, f"{name}/v")
        write_fn(df, join_path(self.root, folder))
        schema = df.schema.toNullable().jsonValue()
        return DatasetVersion(
            folder=folder, format=file_format, schema=schema, inputs=inputs
        )

    def publish(self, versions: Mapping[str, DatasetVersion]) -> Snapshot:
        """Atomically commit staged versions, leaving the other datasets unchanged."""
        published = self.update(
            lambda old: old | {"datasets": old.get("datasets", {}) | versions}
        )
        return self.snapshot(published["datasets"])

    def publish_once(self, name: str, versions: Mapping[str, DatasetVersion]) -> bool:
        """Publish ``versions`` unless dataset ``name`` exists; return whether they were published.

        If concurrent writers use the same name, such as the next in a series, exactly one succeeds.
        """

        def add_if_absent(manifest: dict) -> dict:
            datasets = manifest.get("datasets", {})
            return (
                manifest
                if name in datasets
                else manifest | {"datasets": datasets | versions}
            )

        return self.update(add_if_absent)["datasets"][name] == versions[name]

    def abandoned(self, idle_s: float = ORPHAN_RETENTION_S) -> list[str]:
        """List paths of orphaned versions: never published and unmodified for ``idle_s`` seconds.

        Killed or failed writers leave these behind. Nothing is deleted: a slow writer is
        indistinguishable from a failed one, so ``idle_s`` must exceed the longest build.
        """
        # List folders before reading the manifest, so versions published meanwhile count as in use.
        folders = list_allocated_folders(self.spark, self.root)
        manifest = self.manifest()
        tracked = _referenced_folders(manifest).union(manifest.get("retired", {}))
        cutoff = time.time() - idle_s
        untracked_paths = (
            join_path(self.root, name) for name in folders if name not in tracked
        )
        return [
            path
            for path in untracked_paths
            if not is_modified_since(self.spark, path, cutoff)
        ]

    def update(self, update_fn: Callable[[dict], dict]) -> dict:
        """Commit an updated manifest and tombstone the folders it no longer references."""

        def update_with_tombstones(manifest: dict) -> dict:
            previous_folders = _referenced_folders(manifest)
            updated = update_fn(manifest)
            return add_tombstones(
                updated, previous_folders - _referenced_folders(updated)
            )

        return self.log.update(update_with_tombstones)


def _referenced_folders(manifest: dict) -> set[str]:
    snapshots = [manifest.get("datasets", {}), *manifest.get("kept", {}).values()]
    return {
        version["folder"] for versions in snapshots for version in versions.values()
    }
