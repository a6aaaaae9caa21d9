"""Version retention for products: pin the versions that are still needed and retire the rest.

Retiring a version takes two steps. A marker first hides it from readers, so they get a clear
error instead of a partial table. Only then can its files be deleted.

The library only deletes files that it wrote during the same run. Versions written by earlier runs
are still retired, and their folders are reported so that the storage owner can remove them.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrameWriter, SparkSession

from lumigrid.sources.versions import MarkerLog, VersionedFolder, resolve_hadoop_path

CURRENT = "current"
PINNED = "pinned"
KEPT = "kept"
REMOVED = "removed"


class ProductVersions(VersionedFolder):
    """A versioned product folder with pinning and cleanup. Both count as writes to the folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._pins = MarkerLog(spark, f"{self.path}/_pins")
        self._files, self._root = resolve_hadoop_path(spark, self.path)
        self._written: dict[int, list[Any]] = defaultdict(list)

    def store(self, writer: DataFrameWriter, member: str, version: int) -> None:
        """Write a member table and track every file and folder created, even if the write fails."""
        _, location = resolve_hadoop_path(self.spark, self.location(member, version))
        is_new = not self._files.exists(location)
        try:
            super().store(writer, member, version)
        finally:
            if is_new and self._files.exists(location):
                self._written[version].extend(list(self._contents(location)))

    def statuses(self) -> dict[int, str]:
        """Map every version ever published, oldest first, to current, pinned, kept or removed."""
        active_versions = self.versions()
        return (
            dict.fromkeys(sorted(self.markers.numbers()["json"]), REMOVED)
            | dict.fromkeys(active_versions, KEPT)
            | dict.fromkeys(self.pinned(), PINNED)
            | dict.fromkeys(active_versions[-1:], CURRENT)
        )

    def pinned(self) -> set[int]:
        """Return the versions that are protected from cleanup."""
        revisions = self._pins.numbers()["json"]
        return set(self._pins.read(max(revisions))["pinned"]) if revisions else set()

    def pin(self, version: int) -> None:
        """Protect a version from cleanup until it is unpinned."""
        if version not in self.versions():
            raise FileNotFoundError(f"{self.path} has no version {version}")
        self._set_pins(self.pinned() | {version})

    def unpin(self, version: int) -> None:
        """Make a version eligible for cleanup again."""
        self._set_pins(self.pinned() - {version})

    def clean_up(self, keep: int) -> list[str]:
        """Retire uncommitted drafts and all versions except pinned ones and the latest ``keep``.

        Deletes the files this instance wrote for them and returns their remaining folders.
        Other versions are untouched, so the call is safe to interrupt or repeat.
        """
        if keep < 1:
            raise ValueError("the current version must be kept")
        if self.versions() and "order" not in self.notes():
            raise ValueError(
                f"{self.path} is no product, and may need all its versions"
            )
        markers = self.markers.numbers()
        expired = (markers["json"] | markers["draft"]) - {
            *self.versions()[-keep:],
            *self.pinned(),
        }
        for version in sorted(expired - markers["retired"]):
            self.markers.retire(version)
        for version in sorted(expired):
            self._delete_written(version)
        return self._folders_of(expired)

    def _set_pins(self, versions: set[int]) -> None:
        if versions != self.pinned():
            self._pins.publish(self._pins.reserve(), {"pinned": sorted(versions)})

    def _contents(self, folder: Any) -> Iterator[Any]:
        """Recursively yield every path in a folder, followed by the folder itself."""
        for entry in self._files.listStatus(folder):
            yield from (
                self._contents(entry.getPath())
                if entry.isDirectory()
                else [entry.getPath()]
            )
        yield folder

    def _delete_written(self, version: int) -> None:
        """Delete a version's tracked paths one by one, keeping folders with untracked content."""
        for path in self._written[version]:
            if not (self._files.isDirectory(path) and self._files.listStatus(path)):
                self._files.delete(path, False)
        del self._written[version]

    def _folders_of(self, versions: set[int]) -> list[str]:
        entries = self._files.listStatus(self._root) if versions else []
        members = sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )
        folders = (
            self.location(member, v) for v in sorted(versions) for member in members
        )
        return [
            path
            for path in folders
            if self._files.exists(resolve_hadoop_path(self.spark, path)[1])
        ]
