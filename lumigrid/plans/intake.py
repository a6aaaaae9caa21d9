"""Ingest folders of run files into validated tables and quarantine invalid rows."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.distribution import is_broadcastable, lookup, skewed_join
from lumigrid.functions.numeric import is_finite
from lumigrid.operators.events import event_presence
from lumigrid.operators.runs import FileSet, photon_counts, union_tables
from lumigrid.session import map_concurrently, materialize, unless_set
from lumigrid.sources.run_folders import (
    RunLayout,
    find_run_files,
    list_sources,
    run_id,
    scan_found_runs,
    scan_runs,
)
from lumigrid.sources.schemas import EVENT_KEY, RUN_TABLES
from lumigrid.sources.tables import Tables
from lumigrid.sources.versions import UNSORTED_WRITE_SETTINGS, VersionedFolder

log = logging.getLogger(__name__)

LOADED = "loaded"
_SOURCE_KEYS = ["source_path", "modified_at"]
_LABEL_COLUMNS = ["status", "zone", "production"]


@dataclass(frozen=True)
class _PendingLoad:
    """The new or modified source files of one table, and their rows.

    Both have a ``source`` column, the hash of the file path. ``rewritten`` holds the hashes of
    files modified since they were loaded, or is None if there are none.
    """

    sources: DataFrame
    file_count: int
    rows: DataFrame
    rewritten: DataFrame | None

    def staying(self, stored_df: DataFrame) -> DataFrame:
        """Return the stored rows that this load does not replace."""
        if self.rewritten is None:
            return stored_df
        return lookup(stored_df, self.rewritten, "source", "left_anti")

    def redone_runs(self, stored_df: DataFrame) -> DataFrame:
        """Return the ``file_id`` of every stored or incoming row from a modified file."""
        rows = union_tables(
            df.select("source", "file_id") for df in (stored_df, self.rows)
        )
        return lookup(rows, self.rewritten, "source", "left_semi").select("file_id")


class RunWarehouse:
    """The five run tables, each partitioned by zone (loaded or quarantine) and by production.

    A row's ``status`` is the first of these that applies:

    - ``unlisted_file``: its run is not in the listing;
    - ``no_photons``: its run has no valid photon count;
    - ``no_position``: a particle without a finite x and y;
    - ``no_event``: a reading whose event has no particles;
    - ``loaded``.

    A row that arrives before its run's listing entry, config or particles stays in quarantine
    until ``recheck`` is called.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folders = {
            name: VersionedFolder(spark, f"{path}/{name}") for name in RUN_TABLES
        }
        self._journal = VersionedFolder(spark, f"{path}/redone")

    def ingest(
        self,
        run_files: DataFrame,
        source_paths: Mapping[str, Sequence[str]],
        layout: RunLayout | None = None,
    ) -> None:
        """Load new and modified files. ``source_paths`` maps each table to its folders and files.

        With a ``layout``, the files need no ``file_id`` column. Their rows get the smallest id that
        ``run_files`` has for their path, or a hash of the path if it is not listed.

        A file whose modification time has changed since it was loaded replaces its earlier rows.
        The other rows of its runs are then revalidated in all tables, since a photon count or a
        particle may have been added or removed; no other run is rewritten. The affected runs are
        journaled before any table changes, so a retry after a failure updates the remaining tables.
        """
        if set(source_paths) != set(RUN_TABLES):
            raise ValueError(
                f"sources are needed for exactly these tables: {RUN_TABLES}"
            )

        def prepare_load(name: str) -> _PendingLoad:
            if layout:
                return self._new_by_path(name, source_paths[name], layout, run_files)
            return self._new(name, source_paths[name])

        pending = dict(
            zip(
                RUN_TABLES,
                map_concurrently(self._spark, prepare_load, RUN_TABLES),
                strict=True,
            )
        )

        def read_stored_rows(name: str) -> DataFrame:
            exists = self._folders[name].versions()
            return (
                self._rows(name).drop(*_LABEL_COLUMNS)
                if exists
                else pending[name].rows.limit(0)
            )

        stored = {name: read_stored_rows(name) for name in RUN_TABLES}
        if modified_tables := [
            name for name in RUN_TABLES if pending[name].rewritten is not None
        ]:
            affected_runs = union_tables(
                pending[name].redone_runs(stored[name]) for name in modified_tables
            )
            self._journal.commit({"runs": affected_runs.distinct()})
        retained = {name: pending[name].staying(stored[name]) for name in RUN_TABLES}

        def get_all_rows(name: str, *columns: str) -> DataFrame:
            """Return the union of a table's incoming and retained rows, regardless of status."""
            return (
                pending[name]
                .rows.select(*columns)
                .union(retained[name].select(*columns))
            )

        runs = _with_photon_counts(
            run_files, get_all_rows("run_config", "file_id", "param_key", "param_value")
        )
        events = get_all_rows("particles", *EVENT_KEY)

        def load_table(name: str) -> None:
            rows = pending[name].rows
            stale_runs = self._still_to_judge(name)
            if stale_runs is not None:
                rows = rows.unionByName(FileSet(stale_runs).keep(retained[name]))
            if (
                stale_runs is not None
                or pending[name].file_count
                or not self._folders[name].versions()
            ):
                rows = with_status(name, rows, runs, events)
                self._store(name, rows, pending[name].sources, redone=stale_runs)
                log.info("loaded %d files of %s", pending[name].file_count, name)

        self._for_all_tables(load_table)

    def recheck(self, run_files: DataFrame) -> None:
        """Revalidate quarantined rows against the current data and load those that now pass.

        Rows keyed by the hash of an unlisted path get the id that the listing now has for it.
        Only the quarantine is rewritten. Each table commits atomically; retry after a failure.
        """
        id_mapping = run_files.groupBy(run_id("file_path").alias("hash")).agg(
            F.min("file_id")
        )
        id_mapping = materialize(id_mapping.toDF("file_id", "listed_id"))

        def read_quarantined_rows(name: str) -> DataFrame:
            rows = (
                self._rows(name).filter(F.col("zone") != LOADED).drop(*_LABEL_COLUMNS)
            )
            joined = lookup(rows, id_mapping, "file_id", "left")
            remapped = joined.withColumn("file_id", F.coalesce("listed_id", "file_id"))
            return remapped.select(rows.columns)

        quarantined = {name: read_quarantined_rows(name) for name in RUN_TABLES}

        def get_all_rows(name: str) -> DataFrame:
            loaded = self._rows(name).filter(F.col("zone") == LOADED)
            return quarantined[name].union(loaded.select(quarantined[name].columns))

        runs = _with_photon_counts(run_files, get_all_rows("run_config"))
        events = get_all_rows("particles").select(EVENT_KEY)

        def revalidate_table(name: str) -> None:
            affected_files = FileSet(
                materialize(quarantined[name].select("file_id").distinct())
            )
            if affected_files.size:
                rows = with_status(
                    name, quarantined[name], runs, affected_files.keep(events)
                )
                self._store(
                    name, rows, self._sources(name).limit(0), starts="quarantine_from"
                )

        self._for_all_tables(revalidate_table)

    def compact(self) -> None:
        """Compact each table's current rows into one version without affecting active readers."""

        def compact_table(name: str) -> None:
            if len(self._loads(name)) > 1:
                self._store(
                    name, self._rows(name), self._sources(name), starts="loads_from"
                )

        self._for_all_tables(compact_table)

    def unused_folders(self) -> list[str]:
        """List the folders superseded by compaction, safe to delete once older readers finish."""
        return [
            folder.location(member, version)
            for name, folder in self._folders.items()
            for version in sorted(set(folder.versions()) - set(self._loads(name)))
            for member in folder.members(version)
        ]

    def exists(self) -> bool:
        """Return whether every table has at least one committed version."""
        return all(folder.versions() for folder in self._folders.values())

    def rows(self, name: str) -> DataFrame:
        """Return all stored rows of a table, with ``status``, ``zone`` and ``production``."""
        return self._rows(name).drop("source")

    def quarantine(self, name: str) -> DataFrame:
        """Return the rows of a table that failed validation, with their ``status``."""
        return self.rows(name).filter(F.col("zone") != LOADED).drop("zone")

    def as_tables(self, tables: Tables) -> Tables:
        """Return ``tables`` with its five run tables replaced by the loaded rows.

        Particles without a position are included so that a PSF can detect multi-particle events.
        """
        usable = {
            name: self.rows(name).filter(F.col("zone") == LOADED) for name in RUN_TABLES
        }
        particles = self.rows("particles")
        usable["particles"] = particles.filter(
            F.col("status").isin(LOADED, "no_position")
        )
        return tables.replace(
            **{name: usable[name].drop("status", "zone") for name in RUN_TABLES}
        )

    def report(self) -> DataFrame:
        """Count rows and runs by table and status."""
        counts_per_run = union_tables(
            self.rows(name)
            .groupBy("file_id", "status")
            .count()
            .withColumn("table_name", F.lit(name))
            for name in RUN_TABLES
        )
        return counts_per_run.groupBy("table_name", "status").agg(
            F.sum("count").alias("row_count"), F.count("*").alias("file_count")
        )

    def _for_all_tables(self, write_table: Callable[[str], None]) -> None:
        with unless_set(self._spark, UNSORTED_WRITE_SETTINGS):
            map_concurrently(self._spark, write_table, RUN_TABLES)

    def _loads(self, name: str) -> list[int]:
        """Return the active versions: the latest compaction and all later ones."""
        first_version = self._folders[name].notes().get("loads_from", 0)
        return [
            version
            for version in self._folders[name].versions()
            if version >= first_version
        ]

    def _member(self, name: str, member: str) -> DataFrame:
        """Read a member across active versions. Files without a ``source`` are never replaced."""
        rows = self._folders[name].read_all(member, self._loads(name))
        return (
            rows
            if "source" in rows.columns
            else rows.selectExpr("*", "bigint(null) AS source")
        )

    def _rows(self, name: str) -> DataFrame:
        folder = self._folders[name]
        metadata = self._folders[name].notes()
        is_recent = F.col("version") >= metadata.get("quarantine_from", 0)
        rows = self._member(name, "rows").filter((F.col("zone") == LOADED) | is_recent)
        if rewrite_versions := [
            v for v in metadata.get("redoing", []) if v > metadata.get("loads_from", 0)
        ]:
            by_run = folder.read_all("redone", rewrite_versions).groupBy("file_id")
            joined = lookup(
                rows, by_run.agg(F.max("version").alias("since")), "file_id", "left"
            )
            rows = joined.filter("version >= coalesce(since, 0)").select(rows.columns)
        return rows.drop("version")

    def _sources(self, name: str) -> DataFrame:
        latest = (
            F.max_by(column, "version").alias(column)
            for column in ("modified_at", "source")
        )
        return self._member(name, "sources").groupBy("source_path").agg(*latest)

    def _still_to_judge(self, name: str) -> DataFrame | None:
        """Return the journaled runs that a table has yet to revalidate, or None."""
        last_applied = self._folders[name].notes().get("judged", 0)
        if not (
            unapplied := [
                version
                for version in self._journal.versions()
                if version > last_applied
            ]
        ):
            return None
        return materialize(
            self._journal.read_all("runs", unapplied).select("file_id").distinct()
        )

    def _delivery(
        self, name: str, files: DataFrame, scan: Callable[[DataFrame, int], DataFrame]
    ) -> _PendingLoad:
        """Prepare a load of the new or modified files. ``scan`` takes them and their count."""
        source_hash = F.xxhash64("source_path")
        files = files.withColumn("rewritten", F.lit(False))
        if self._folders[name].versions():
            loaded_files = self._sources(name).toDF(
                "source_path", "loaded_at", "loaded_as"
            )
            is_modified = F.expr("loaded_as IS NOT NULL AND loaded_at != modified_at")
            files = files.join(loaded_files, "source_path", "left").withColumn(
                "rewritten", is_modified
            )
            files = files.filter("rewritten OR loaded_at IS NULL")
        files = materialize(files.withColumn("source", source_hash))
        aggregates = (
            F.count("*"),
            F.count_if("rewritten"),
            F.unix_micros(F.min("modified_at")),
        )
        file_count, modified_count, min_mtime = files.agg(*aggregates).first()
        is_recent = F.col("modified_at") >= F.timestamp_micros(
            F.lit(min_mtime).cast("long")
        )
        rows = (
            scan(files, file_count)
            .filter(is_recent)
            .withColumn("source", source_hash)
            .drop(*_SOURCE_KEYS)
        )
        modified_sources = (
            files.filter("rewritten").select("source") if modified_count else None
        )
        return _PendingLoad(
            files.select(*_SOURCE_KEYS, "source"), file_count, rows, modified_sources
        )

    def _new(self, name: str, paths: Sequence[str]) -> _PendingLoad:
        def scan(files: DataFrame, file_count: int) -> DataFrame:
            rows = scan_runs(self._spark, paths, name)
            if not self._folders[name].versions():
                return rows
            return lookup(rows, files, "source_path", "left_semi", at_most=file_count)

        return self._delivery(name, list_sources(self._spark, paths), scan)

    def _new_by_path(
        self, name: str, paths: Sequence[str], layout: RunLayout, run_files: DataFrame
    ) -> _PendingLoad:
        listed_ids = run_files.groupBy("file_path").agg(
            F.min("file_id").alias("listed_id")
        )
        discovered = find_run_files(self._spark, paths, layout).filter(
            F.col("table_name") == name
        )
        discovered = discovered.join(listed_ids, "file_path", "left")
        discovered = discovered.withColumn(
            "file_id", F.coalesce("listed_id", "file_id")
        )
        return self._delivery(
            name,
            discovered,
            lambda files, _: scan_found_runs(paths, name, files, *_SOURCE_KEYS),
        )

    def _store(
        self,
        name: str,
        rows: DataFrame,
        sources: DataFrame,
        starts: str = "",
        redone: DataFrame | None = None,
    ) -> None:
        """Commit rows atomically with their source file paths, so that no file is loaded twice.

        ``starts`` is the metadata key that tells readers to skip the data this version supersedes.
        Readers also skip all earlier rows of the ``redone`` runs.
        """
        zone = F.when(F.col("status") == LOADED, LOADED).otherwise("quarantine")
        draft = self._folders[name].draft()
        draft.write(
            "rows", rows.withColumn("zone", zone), partition_by=["zone", "production"]
        )
        draft.write("sources", sources)
        metadata = draft.folder.notes() | ({starts: draft.version} if starts else {})
        if redone is not None:
            draft.write("redone", redone)
            metadata["redoing"] = [*metadata.get("redoing", []), draft.version]
            metadata["judged"] = self._journal.versions()[-1]
        draft.commit(**metadata)


def _with_photon_counts(run_files: DataFrame, run_config: DataFrame) -> DataFrame:
    listed_runs = run_files.select("file_id", "production")
    return materialize(listed_runs.join(photon_counts(run_config), "file_id", "left"))


def with_status(
    name: str, rows: DataFrame, runs: DataFrame, events: DataFrame
) -> DataFrame:
    """Validate a batch of rows, adding ``status`` and ``production`` columns.

    The rows are shuffled at most once, and only if the batch itself has too many runs or orphan
    events to broadcast.
    """
    if not is_broadcastable(runs.count()):
        runs = materialize(
            runs.join(rows.select("file_id").distinct(), "file_id", "left_semi")
        )
    status = F.when(F.col("production").isNull(), "unlisted_file")
    status = status.when(F.col("nphotons").isNull(), "no_photons")
    if name == "particles":
        status = status.when(
            ~is_finite("initial_x") | ~is_finite("initial_y"), "no_position"
        )
    if name == "sns_response":
        enriched = _with_run_and_event(rows, runs, event_presence(events, rows))
        status = status.when(~F.col("has_particle"), "no_event")
    else:
        enriched = lookup(rows, runs, "file_id", "left")
    return enriched.select(
        *rows.columns, status.otherwise(LOADED).alias("status"), "production"
    )


def _with_run_and_event(
    readings: DataFrame, runs: DataFrame, presence: DataFrame
) -> DataFrame:
    """Join the run columns and set ``has_particle`` to false for the rare orphan events."""
    orphans = materialize(presence.filter(~F.col("has_particle")))
    run_count = runs.count()
    orphan_count = orphans.count()
    if is_broadcastable(min(run_count, orphan_count)):
        enriched = lookup(readings, runs, "file_id", "left", at_most=run_count)
        return lookup(enriched, orphans, EVENT_KEY, "left", at_most=orphan_count)
    per_event = skewed_join(presence.filter("has_reading"), runs, ["file_id"], "left")
    return skewed_join(readings, per_event, EVENT_KEY, "left")
