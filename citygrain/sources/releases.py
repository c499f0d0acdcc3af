"""Numbered releases of a set of tables, with atomic publishing and rollback."""

from collections.abc import Mapping
from dataclasses import dataclass

from citygrain.errors import SourceError
from citygrain.sources.catalog import Catalog, Snapshot, DatasetVersion


@dataclass(frozen=True)
class ReleaseManager:
    """Manages a catalog's retained releases. Unchanged tables share files across releases."""

    catalog: Catalog

    def current(self) -> int | None:
        """Return the active release number, or None if nothing has been published."""
        return self.catalog.manifest().get("release")

    def numbers(self) -> list[int]:
        """Return the retained release numbers, oldest first."""
        return _list_release_numbers(self.catalog.manifest())

    def open(self, number: int | None = None) -> Snapshot:
        """Return a snapshot of a retained release, defaulting to the active one."""
        versions = (
            None
            if number is None
            else _get_release_datasets(self.catalog.manifest(), number)
        )
        return self.catalog.snapshot(versions)

    def publish(self, versions: Mapping[str, DatasetVersion]) -> int:
        """Publish the staged ``versions`` as the new active release and return its number.

        All other tables are carried over from the latest release.
        """

        def add_release(manifest: dict) -> dict:
            number = manifest.get("issued", 0) + 1
            existing = _list_release_numbers(manifest)
            tables = (
                _get_release_datasets(manifest, existing[-1]) if existing else {}
            ) | versions
            retained = manifest.get("kept", {}) | {str(number): tables}
            return _with_active_release(
                manifest | {"issued": number, "kept": retained}, number
            )

        return self.catalog.update(add_release)["release"]

    def restore(self, number: int) -> None:
        """Reactivate a retained release. This is a metadata-only operation."""
        self.catalog.update(lambda manifest: _with_active_release(manifest, number))

    def keep_newest(self, count: int) -> None:
        """Expire all releases except the latest ``count`` and the active one."""
        if count < 1:
            raise ValueError("At least one release must be kept")

        def expire_releases(manifest: dict) -> dict:
            for number in _list_release_numbers(manifest)[:-count]:
                if number != manifest["release"]:
                    del manifest["kept"][str(number)]
            return manifest

        self.catalog.update(expire_releases)


def _list_release_numbers(manifest: dict) -> list[int]:
    return sorted(map(int, manifest.get("kept", {})))


def _get_release_datasets(manifest: dict, number: int) -> dict[str, DatasetVersion]:
    if number not in _list_release_numbers(manifest):
        raise SourceError(
            f"Release {number} is not among the kept ones, {_list_release_numbers(manifest)}"
        )
    return manifest["kept"][str(number)]


def _with_active_release(manifest: dict, number: int) -> dict:
    return manifest | {
        "release": number,
        "datasets": _get_release_datasets(manifest, number),
    }
