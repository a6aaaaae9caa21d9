"""A merge-on-read table that upserts groups of rows by key, such as a run or a delivery task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumigrid.distribution import lookup
from lumigrid.session import materialize
from lumigrid.sources.versions import VersionedFolder

# This many layers in one tier are compacted into a single layer in the next. The directories opened
# per read and the rewrites per row then grow logarithmically with the number of loads.
LAYERS_PER_MERGE = 8


class Layer(NamedTuple):
    """An active version of the store. ``tier`` is 0 for a load and higher for a compaction."""

    version: int
    tier: int


class KeyedStore:
    """A store of rows grouped by the ``key`` column, with one current metadata entry per key.

    A load writes only its own keys. The latest load with an entry for a key replaces that key's
    rows, even if it contains none. If ``rank`` names entry columns, their highest values take
    precedence over load order, so reloading a stale entry never makes it current. The last rank
    column must then distinguish a key's entries and must also be present in the rows.

    Loads are compacted as they accumulate, and ``compact`` merges them all. Compaction commits a
    regular new version, so it is safe to interrupt and does not affect readers of earlier versions.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, rank: Sequence[str] = ()
    ) -> None:
        self.folder = VersionedFolder(spark, path)
        self.key = key
        self.rank = list(rank)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedStore:
        """Open an existing store, reading its key and rank columns from its metadata."""
        notes = VersionedFolder(spark, path).notes()
        if "key" not in notes:
            raise FileNotFoundError(f"{path} holds no store of rows per run or task")
        return cls(spark, path, notes["key"], notes["rank"])

    def is_empty(self) -> bool:
        """Return True if no load has been committed."""
        return not self.folder.versions()

    def layers(self) -> list[Layer]:
        """Return the active layers, oldest first: the latest snapshot and everything loaded since."""
        loads = [(version, 0) for version in self.folder.versions()]
        return [Layer(*layer) for layer in self.folder.notes().get("layers", loads)]

    def put(
        self,
        entries: DataFrame,
        rows: DataFrame,
        beside: Mapping[str, DataFrame] | None = None,
        **notes: Any,
    ) -> None:
        """Upsert the keys in ``entries``. ``beside`` holds extra tables to commit with the load."""
        members = {"entries": entries, "rows": rows, **(beside or {})}
        layers = self._add_layer(self.layers(), [], members, notes)
        while [layer.tier for layer in layers].count(
            layers[-1].tier
        ) >= LAYERS_PER_MERGE:
            layers = self._merge(
                layers, sum(layer.tier > layers[-1].tier for layer in layers)
            )

    def compact(self) -> None:
        """Write a snapshot of only the current rows, unless the store is already fully compacted."""
        layers = self.layers()
        if len(layers) > 1 or any(layer.tier == 0 for layer in layers):
            self._merge(layers, 0)

    def entries(self) -> DataFrame:
        """Return the current entry for each key."""
        return self._entries(self.layers(), replaced=False).drop("version")

    def rows(self) -> DataFrame:
        """Return the current rows for each key."""
        return self._rows(self.layers())

    def unused_folders(self) -> list[str]:
        """List directories superseded by compaction, safe to delete once older readers finish."""
        superseded = sorted(
            set(self.folder.versions()) - {layer.version for layer in self.layers()}
        )
        return [
            self.folder.location(member, version)
            for member in self.folder.members()
            for version in superseded
        ]

    def _merge(self, layers: list[Layer], num_retained: int) -> list[Layer]:
        """Compact all but the first ``num_retained`` layers into one holding their current rows."""
        merged = layers[num_retained:]
        members = {member: self.folder.read(member) for member in self.folder.members()}
        members["entries"] = self._entries(merged, replaced=False).drop("version")
        members["rows"] = self._rows(merged)
        return self._add_layer(
            layers[:num_retained], merged, members, self.folder.notes()
        )

    def _add_layer(
        self,
        retained: list[Layer],
        merged: list[Layer],
        members: dict,
        notes: dict[str, Any],
    ) -> list[Layer]:
        draft = self.folder.draft()
        draft.write_all(members)
        tier = max((layer.tier + 1 for layer in merged), default=0)
        layers = [*retained, Layer(draft.version, tier)]
        merged_versions = [layer.version for layer in merged]
        draft.notes.update(notes)
        draft.commit(
            key=self.key, rank=self.rank, layers=layers, merged=merged_versions
        )
        return layers

    def _read(self, member: str, layers: list[Layer]) -> DataFrame:
        return self.folder.read_all(member, [layer.version for layer in layers])

    def _rows(self, layers: list[Layer]) -> DataFrame:
        rows = self._read("rows", layers)
        if len(layers) == 1 and (layers[0].tier or not self.rank):
            return rows.drop("version")
        join_keys = [self.key, *self.rank[-1:], "version"]
        stale_entries = materialize(
            self._entries(layers, replaced=True).select(join_keys)
        )
        return (
            lookup(rows, stale_entries, join_keys, "left_anti")
            .select(rows.columns)
            .drop("version")
        )

    def _entries(self, layers: list[Layer], replaced: bool) -> DataFrame:
        precedence = F.struct(*self.rank, "version")
        is_replaced = precedence < F.max(precedence).over(Window.partitionBy(self.key))
        entries = self._read("entries", layers).withColumn("replaced", is_replaced)
        return entries.filter(F.col("replaced") == replaced).drop("replaced")
