"""Versioned output folders with atomic commits across multiple Parquet tables.

    <folder>/<member>/version=<n>/   one version of one table, as plain Parquet
    <folder>/_versions/<n>.json      commit marker, written last; makes the version visible
    <folder>/_versions/<n>.retired   retirement marker; hides the version from readers

An interrupted job leaves the previous version readable. Nothing is overwritten or deleted:
a rerun adds a new version, which readers then see. Each folder supports one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from lumigrid.session import map_concurrently

COMPRESSION = "zstd"
# Lets a task write to several partition folders concurrently instead of sorting its rows first.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def _escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's reader treats the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop file system and the fully qualified Hadoop path for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


class MarkerLog:
    """A commit log of small numbered marker files, on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files, self._folder = resolve_hadoop_path(spark, folder)

    def numbers(self) -> dict[str, set[int]]:
        """Return version numbers grouped by marker type: ``draft``, ``json`` or ``retired``."""
        statuses = (
            self._files.listStatus(self._folder)
            if self._files.exists(self._folder)
            else []
        )
        versions_by_type = defaultdict(set)
        for version, _, marker_type in (
            status.getPath().getName().partition(".") for status in statuses
        ):
            if version.isdecimal():
                versions_by_type[marker_type].add(int(version))
        return versions_by_type

    def read(self, version: int) -> dict[str, Any]:
        """Read the JSON content published for a version."""
        stream = self._files.open(self._marker(version, "json"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def reserve(self) -> int:
        """Reserve a version number that no earlier attempt has used, committed or not."""
        version = max(set().union(*self.numbers().values()), default=0) + 1
        self._files.create(self._marker(version, "draft"), False).close()
        return version

    def retire(self, version: int) -> None:
        """Permanently retire a version, whether or not it was published."""
        self._files.create(self._marker(version, "retired"), False).close()

    def publish(self, version: int, content: Mapping[str, Any]) -> None:
        """Atomically publish the content of a reserved version."""
        if self._files.exists(self._marker(version, "retired")):
            raise OSError(
                f"draft {version} in {self._folder.toString()} was given up by a clean-up"
            )
        draft_path = self._marker(version, "draft")
        stream = self._files.create(draft_path, True)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if not self._files.rename(draft_path, self._marker(version, "json")):
            raise OSError(
                f"could not commit version {version} in {self._folder.toString()}"
            )

    def _marker(self, version: int, marker_type: str) -> Any:
        return self._folder.suffix(f"/{version}.{marker_type}")


class VersionedFolder:
    """A set of tables, called members, that is written in numbered versions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.markers = MarkerLog(spark, f"{self.path}/_versions")

    def versions(self) -> list[int]:
        """Return the committed versions that are not retired, oldest first."""
        versions_by_type = self.markers.numbers()
        return sorted(versions_by_type["json"] - versions_by_type["retired"])

    def notes(self, version: int | None = None) -> dict[str, Any]:
        """Return a version's commit metadata (default: latest), or ``{}`` if no version exists."""
        version = version or max(self.versions(), default=None)
        return self.markers.read(version)["notes"] if version else {}

    def members(self, version: int | None = None) -> list[str]:
        """Return the member table names of a version (default: latest)."""
        return list(self.markers.read(version or self._committed()[-1])["schemas"])

    def location(self, member: str, version: int) -> str:
        """Return the Parquet folder of a member table at the given version."""
        return f"{self.path}/{member}/version={version}"

    def pattern(self, member: str, versions: Sequence[int]) -> str:
        """Return a glob that matches a member table's folders for exactly these versions."""
        return f"{_escape_glob(self.path)}/{member}/version={{{','.join(map(str, versions))}}}"

    def read(self, member: str, version: int | None = None) -> DataFrame:
        """Read a member table at a committed version (default: latest)."""
        versions = self._committed()
        version = versions[-1] if version is None else version
        if version not in versions:
            raise FileNotFoundError(f"{self.path} has no version {version}")
        reader = self.spark.read.schema(self._schema(member, version))
        return reader.parquet(_escape_glob(self.location(member, version)))

    def read_all(self, member: str, versions: Sequence[int] = ()) -> DataFrame:
        """Read a member across committed versions (default: all), adding a ``version`` column."""
        versions = versions or self._committed()
        return self._read_versions(member, versions, self._schema(member, versions[-1]))

    def with_latest(self, member: str, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the same columns of the member's latest version, if one exists."""
        return (
            rows.union(self.read(member).select(rows.columns))
            if self.versions()
            else rows
        )

    def store(self, writer: DataFrameWriter, member: str, version: int) -> None:
        """Write a member table's Parquet files for a draft version."""
        writer.parquet(self.location(member, version))

    def draft(self) -> DraftVersion:
        """Start a draft version whose member tables can be written one at a time."""
        return DraftVersion(self, self.markers.reserve())

    def write_drafts(
        self,
        drafts: Sequence[DraftVersion],
        member: str,
        rows: DataFrame,
        partition_by: Sequence[str],
    ) -> DataFrame:
        """Write a member to several drafts in one job, split by ``version``, and read it back."""
        writer = rows.write.option("compression", COMPRESSION).mode("append")
        writer.partitionBy("version", *partition_by).parquet(f"{self.path}/{member}")
        schema = rows.drop("version").schema
        for draft in drafts:
            fs, folder = resolve_hadoop_path(
                self.spark, self.location(member, draft.version)
            )
            fs.mkdirs(folder)
            draft.include(member, schema)
        return self._read_versions(member, [draft.version for draft in drafts], schema)

    def commit(self, members: Mapping[str, DataFrame], **notes: Any) -> None:
        """Write the member tables and commit them as a new version."""
        draft = self.draft()
        draft.write_all(members)
        draft.commit(**notes)

    def _read_versions(
        self, member: str, versions: Sequence[int], schema: StructType
    ) -> DataFrame:
        reader = self.spark.read.schema(StructType([*schema]).add("version", "long"))
        locations = [
            _escape_glob(self.location(member, version)) for version in versions
        ]
        return reader.option("basePath", f"{self.path}/{member}").parquet(*locations)

    def _committed(self) -> list[int]:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been committed in {self.path}")
        return versions

    def _schema(self, member: str, version: int) -> StructType:
        schemas = self.markers.read(version)["schemas"]
        if member not in schemas:
            raise FileNotFoundError(
                f"{self.path} has no {member!r}, only {sorted(schemas)}"
            )
        return StructType.fromJson(schemas[member])


class DraftVersion:
    """An uncommitted version that is not yet visible to readers."""

    def __init__(self, folder: VersionedFolder, version: int) -> None:
        self.folder = folder
        self.version = version
        self._schemas: dict[str, StructType] = {}
        self.notes: dict[str, Any] = {}

    def write(
        self, member: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write one member table."""
        writer = rows.write.option("compression", COMPRESSION).partitionBy(
            *partition_by
        )
        self.folder.store(writer, member, self.version)
        self.include(member, rows.schema)

    def include(self, member: str, schema: StructType) -> None:
        """Register the files at a member table's location as part of this version."""
        self._schemas[member] = schema

    def write_all(self, members: Mapping[str, DataFrame]) -> None:
        """Write independent member tables concurrently."""
        map_concurrently(
            self.folder.spark, lambda name: self.write(name, members[name]), members
        )

    def read(self, member: str) -> DataFrame:
        """Read back a written member so that others can be derived without recomputing it."""
        reader = self.folder.spark.read.schema(self._schemas[member])
        return reader.parquet(_escape_glob(self.folder.location(member, self.version)))

    def commit(self, **notes: Any) -> None:
        """Atomically publish all members, storing the draft's metadata and ``notes`` as JSON."""
        schemas = {
            member: schema.jsonValue() for member, schema in self._schemas.items()
        }
        manifest = {"schemas": schemas, "notes": self.notes | notes}
        self.folder.markers.publish(self.version, manifest)
