"""Atomic commits on plain files: write new folders, then commit one manifest that references them.

Manifests are immutable, numbered JSON files, and the highest number is current. A writer that
fails at any point has therefore committed either its entire change or nothing, and a reader keeps
a consistent snapshot from the manifest it started with.
"""

import json
import time
from collections.abc import Callable, Iterable
from copy import deepcopy
from dataclasses import dataclass

from pyspark.sql import SparkSession

from citygrain.sources.files import (
    create_file_if_absent,
    discard,
    exists,
    join_path,
    read_file,
)

# How long a replaced folder is retained for readers that are still using an older snapshot.
GRACE_PERIOD_S = 3600.0


def entry_name(number: int) -> str:
    return f"{number:012d}.json"


def find_last_entry_number(
    entry_exists: Callable[[int], bool], last_known: int = 0
) -> int:
    """Find the last consecutive entry by exponential search from ``last_known``, with no listing."""
    step = 1
    while entry_exists(last_known + step):
        last_known, step = last_known + step, 2 * step
    while step := step // 2:
        last_known += step * entry_exists(last_known + step)
    return last_known


@dataclass(frozen=True)
class Log:
    """A log of JSON entries, numbered from 1 and stored in the folder ``name`` under ``root``."""

    spark: SparkSession
    root: str
    name: str = "_log"

    def path(self, number: int) -> str:
        return join_path(self.root, self.name, entry_name(number))

    def has(self, number: int) -> bool:
        return exists(self.spark, self.path(number))

    def last(self, last_known: int = 0) -> int:
        """Return the latest entry number, or 0 if the log is empty."""
        return find_last_entry_number(self.has, last_known)

    def get(self, number: int) -> dict:
        """Read an entry. Entry 0 is an empty dict."""
        return json.loads(read_file(self.spark, self.path(number))) if number else {}

    def put(self, number: int, entry: dict) -> bool:
        """Commit an entry. Return False if another writer has already committed that number."""
        return create_file_if_absent(
            self.spark, self.path(number), json.dumps(entry).encode()
        )

    def update(self, transform: Callable[[dict], dict]) -> dict:
        """Apply ``transform`` to a copy of the latest manifest and commit, retrying on conflict."""
        while True:
            number = self.last()
            current = self.get(number)
            updated = transform(deepcopy(current))
            if updated == current or self.put(number + 1, updated):
                return updated

    def sweep(self, grace_s: float = GRACE_PERIOD_S) -> list[str]:
        """Delete paths created by this run whose :func:`tombstones <add_tombstones>` have expired.

        Returns the expired paths created by earlier runs, which the operator must clean up.
        """
        tombstones = self.get(self.last()).get("retired", {})
        expired = {
            name: join_path(self.root, name)
            for name, timestamp in tombstones.items()
            if timestamp <= time.time() - grace_s
        }
        skipped = [
            name for name, path in expired.items() if not discard(self.spark, path)
        ]
        deleted = set(expired).difference(skipped)

        def prune_tombstones(manifest: dict) -> dict:
            remaining = {
                name: timestamp
                for name, timestamp in manifest["retired"].items()
                if name not in deleted
            }
            return manifest | {"retired": remaining}

        if deleted:
            self.update(prune_tombstones)
        return [expired[name] for name in skipped]


def add_tombstones(manifest: dict, names: Iterable[str]) -> dict:
    """Return the manifest with the given root-relative paths tombstoned at the current time."""
    tombstones = manifest.get("retired", {}) | dict.fromkeys(sorted(names), time.time())
    return manifest | {"retired": tombstones} if tombstones else manifest
