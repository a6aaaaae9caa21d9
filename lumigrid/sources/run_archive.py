"""An incrementally loaded run archive, laid out so that jobs can skip files they do not need.

    <archive>/<table>/version=<load>/production=<name>/   table data, clustered by run
    <archive>/runs/version=<load>/                        listing of the runs added by a load
    <archive>/index/version=<load>/                       row counts per data file and run
    <archive>/cuts/version=<load>/                        tombstones for the earlier rows of runs

Each load commits its tables and metadata atomically. Reloading or withdrawing a run rewrites no
files: its earlier rows are filtered out on read until compaction drops them.
"""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumigrid.distribution import lookup, task_count
from lumigrid.operators.runs import FileSet, union_tables
from lumigrid.session import map_concurrently, materialize, unless_set
from lumigrid.sources.run_folders import (
    RunLayout,
    find_run_files,
    run_id,
    scan_found_runs,
)
from lumigrid.sources.schemas import RUN_TABLES, SCHEMAS
from lumigrid.sources.tables import Tables, empty_table
from lumigrid.sources.versions import (
    UNSORTED_WRITE_SETTINGS,
    DraftVersion,
    VersionedFolder,
)

log = logging.getLogger(__name__)

_ARCHIVE_SCHEMAS = {
    name: f"{SCHEMAS[name]}, production string" for name in RUN_TABLES
} | {
    "runs": SCHEMAS["run_files"],
    "index": "table_name string, part string, file_id bigint, row_count bigint",
    "sources": "name string, file_id bigint, modified_at timestamp",
    "cuts": "file_id bigint, withdrawn boolean",
}
# A file's relative path (load, production and name), which is stable if the archive is moved.
_PART_FILE_EXPR = "substring_index(_metadata.file_path, '/', -3)"


def _build_tombstones(runs: DataFrame, withdrawn: bool = False) -> dict[str, DataFrame]:
    """Return the ``cuts`` member invalidating these runs' earlier rows, or ``{}`` for no runs."""
    tombstones = runs.select("file_id", F.lit(withdrawn).alias("withdrawn"))
    return {} if tombstones.isEmpty() else {"cuts": tombstones}


def _make_run_partitioner(runs: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that clusters these runs' rows and adds ``version`` and ``production``.

    Each bucket (the ``shelf`` column) is a range of runs within one load and production. Its bounds
    come from the listing, so the data is scanned only once. Each lookup row holds the buckets of
    64 consecutive ids and a bitmap of the ids present, so millions of runs can still be broadcast.
    """
    partition_cols = ["version", "production"]
    unique_runs = runs.groupBy("file_id").agg(
        F.min(F.struct(*partition_cols)).alias("run")
    )
    partitioned = unique_runs.select("file_id", "run.*").repartitionByRange(
        task_count(runs.sparkSession), *partition_cols, "file_id"
    )
    bucket_id = F.min("file_id").over(Window.partitionBy("range", *partition_cols))
    partitioned = partitioned.withColumn("range", F.spark_partition_id())
    bucketed_runs = materialize(partitioned.withColumn("shelf", bucket_id))
    buckets = materialize(
        bucketed_runs.filter("file_id = shelf")
        .select("shelf", *partition_cols)
        .coalesce(1)
    )

    block_id = F.shiftright("file_id", 6).alias("block")
    bit_mask = F.expr("shiftleft(1L, int(file_id & 63))")
    bucket_ids = F.sort_array(F.collect_list(F.struct("file_id", "shelf")))[
        "shelf"
    ].alias("shelves")
    bitmaps = materialize(
        bucketed_runs.groupBy(block_id).agg(
            F.bit_or(bit_mask).alias("listed"), bucket_ids
        )
    )
    bucket_index = F.expr("bit_count(listed & ~shiftleft(-1L, int(file_id & 63)))")
    file_set = FileSet(bucketed_runs)

    def cluster_by_run(df: DataFrame) -> DataFrame:
        candidates = lookup(file_set.nearby(df).select("*", block_id), bitmaps, "block")
        matched = candidates.filter(F.col("listed").bitwiseAND(bit_mask) != 0)
        bucketed = matched.select(
            *df.columns, F.get("shelves", bucket_index).alias("shelf")
        )
        enriched = bucketed.hint("rebalance", "shelf").join(
            F.broadcast(buckets), "shelf", "left"
        )
        return enriched.select(*df.columns, *partition_cols).sortWithinPartitions(
            "file_id"
        )

    return cluster_by_run


class RunArchive:
    """An archive of the raw rows of listed runs, identified either all by path or all by id."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether any runs have ever been archived in this folder."""
        return bool(self._folder.notes().get("identity"))

    def load_files(
        self, paths: Sequence[str], layout: RunLayout, run_files: DataFrame
    ) -> None:
        """Ingest files not yet archived from flat folders, nested folders or explicit file paths.

        A file's run is derived from its path alone; ``run_files`` maps that path to a detector and
        a production. A run's tables may arrive in different loads, and files of unlisted runs are
        deferred to a later load. A modification time that differs from the archived one indicates
        a rerun: all archived rows of that run are replaced with those from its files in ``paths``.
        """
        self._require_identity("path")
        first_record = F.min(F.struct(*run_files.columns)).alias("run")
        listing = (
            run_files.groupBy(F.col("file_path").alias("path"))
            .agg(first_record)
            .select("run.*")
        )
        listing = listing.withColumn("file_id", run_id("file_path"))
        archived_files = self._member("sources").selectExpr(
            "name", "modified_at AS archived_at"
        )
        is_modified = F.expr("coalesce(archived_at != modified_at, false)")
        candidate_files = materialize(
            find_run_files(self._spark, paths, layout)
            .join(archived_files, "name", "left")
            .join(listing.select("file_path", "production"), "file_path", "left")
            .join(self._cuts(), "file_id", "left")
            .withColumn(
                "redone", F.bool_or(is_modified).over(Window.partitionBy("file_id"))
            )
            .filter("redone OR archived_at IS NULL AND withdrawn IS NOT TRUE")
        )
        if unlisted_count := candidate_files.filter(
            F.col("production").isNull()
        ).count():
            log.warning("%d files wait for their runs to be listed", unlisted_count)

        new_files = candidate_files.filter(F.col("production").isNotNull())
        if tables := [
            table for (table,) in new_files.select("table_name").distinct().collect()
        ]:
            rerun_ids = new_files.filter("redone").select("file_id").distinct()
            retained_runs = self.runs().join(rerun_ids, "file_id", "left_anti")
            runs = listing.join(new_files, "file_path", "left_semi")
            runs = materialize(
                runs.join(retained_runs, "file_path", "left_anti").select(
                    listing.columns
                )
            )
            self._require_distinct_ids(runs)
            metadata = {
                "runs": runs,
                "sources": new_files.select("name", "file_id", "modified_at"),
            }
            run_tables = {
                table: scan_found_runs(paths, table, new_files, "production")
                for table in tables
            }
            self._commit(
                run_tables | metadata | _build_tombstones(rerun_ids), identity="path"
            )

    def load_tables(
        self, tables: Tables, redo: DataFrame | None = None, per: Column | None = None
    ) -> None:
        """Ingest listed runs not yet archived from tables that have a ``file_id`` column.

        Listed runs whose ``file_id`` is in ``redo`` are reloaded, replacing their earlier rows.
        Rows are range-partitioned by production and run, and oversized ranges are split.

        ``per`` is an expression on the listing, such as the week of arrival, that splits the runs
        into one load per value. The loads are written together and then committed one at a time in
        ascending order, so each table is scanned once regardless of the number of loads.
        """
        self._require_identity("id")
        listing = tables["run_files"]
        reruns = (
            listing.limit(0)
            if redo is None
            else listing.join(redo, "file_id", "left_semi")
        )
        pending = self.unseen(listing).unionByName(reruns).distinct()
        pending = materialize(
            pending.withColumn("load", F.lit(0) if per is None else per)
        )
        load_keys = [
            key
            for (key,) in pending.select("load").distinct().orderBy("load").collect()
        ]
        if not load_keys:
            return
        drafts = [self._folder.draft() for _ in load_keys]
        version_exprs = (
            F.when(pending["load"].eqNullSafe(key), d.version)
            for key, d in zip(load_keys, drafts)
        )
        runs = pending.withColumn("version", F.coalesce(*version_exprs)).drop("load")
        cluster_by_run = _make_run_partitioner(runs)

        def write_and_index(table: str) -> DataFrame:
            clustered_df = cluster_by_run(tables[table])
            written_df = self._folder.write_drafts(
                drafts, table, clustered_df, ["production"]
            )
            return self._index_of(table, written_df, drafts)

        with unless_set(self._spark, UNSORTED_WRITE_SETTINGS):
            index = union_tables(
                map_concurrently(self._spark, write_and_index, RUN_TABLES)
            )
        version = F.regexp_extract("part", "^version=([0-9]+)/", 1)
        metadata = {"runs": runs, "index": index.withColumn("version", version)}
        for name, df in metadata.items():
            self._folder.write_drafts(drafts, name, df.hint("rebalance", "version"), [])
        for draft in drafts:
            draft_runs = runs.filter(F.col("version") == draft.version)
            tombstones = (
                {}
                if redo is None
                else _build_tombstones(draft_runs.join(redo, "file_id", "left_semi"))
            )
            draft.write_all(tombstones)
            self._publish(draft, [*RUN_TABLES, *metadata, *tombstones], identity="id")

    def withdraw(self, runs: DataFrame) -> None:
        """Soft-delete archived runs with these ``file_id`` values. Only a redo restores a run."""
        to_withdraw = materialize(self.runs().join(runs, "file_id", "left_semi"))
        if not to_withdraw.isEmpty():
            # Keep their source file records so that a later load can detect reruns.
            sources = self._member("sources").join(to_withdraw, "file_id", "left_semi")
            self._commit(
                {"sources": sources} | _build_tombstones(to_withdraw, withdrawn=True)
            )

    def compact(self, everything: bool = False) -> None:
        """Compact loads into one that contains only their current rows, without a shuffle.

        Unless ``everything`` is set, the oldest loads are skipped as long as each has more rows
        than all later loads combined. A small load therefore never triggers a rewrite of a large
        one, and a read opens at most one more load each time the archive doubles. Compaction
        commits like any other load: an interruption changes nothing, and readers are unaffected.
        """
        to_merge = sorted(set().union(*self._loads().values()))
        if len(to_merge) < 2:
            return
        if not everything:
            row_counts = dict(
                self._stored("index").groupBy("version").sum("row_count").collect()
            )
            while to_merge and row_counts.get(to_merge[0], 0) > sum(
                row_counts.get(v, 0) for v in to_merge[1:]
            ):
                to_merge = to_merge[1:]
            if len(to_merge) < 2:
                return
        member_names = [
            name for name, loads in self._loads().items() if set(loads) & set(to_merge)
        ]
        members = {
            name: self._member(name, first=to_merge[0])
            for name in member_names
            if name != "cuts"
        }
        if "cuts" in member_names:
            is_needed = F.col("withdrawn") | F.lit(
                self._loads()["index"][0] < to_merge[0]
            )
            tombstones = self._cuts().filter(
                is_needed & (F.col("since") >= to_merge[0])
            )
            members["cuts"] = tombstones.drop("since")
        self._commit(members, to_merge)

    def unused_folders(self) -> list[str]:
        """Return folders superseded by compaction, safe to delete once older readers finish."""
        superseded = sorted(
            set(self._folder.versions()).difference(*self._loads().values())
        )
        return [
            self._folder.location(name, v)
            for v in superseded
            for name in self._folder.members(v)
        ]

    def unseen(self, run_files: DataFrame) -> DataFrame:
        """Return the runs in a listing that are neither archived nor withdrawn."""
        known_ids = self.runs().select("file_id").union(self.withdrawn())
        return run_files.join(known_ids, "file_id", "left_anti")

    def withdrawn(self) -> DataFrame:
        """Return the ``file_id`` of each run that was withdrawn and not reloaded since."""
        return self._cuts().filter("withdrawn").select("file_id")

    def runs(self) -> DataFrame:
        """Return the listing of archived runs."""
        return self._member("runs")

    def index(self) -> DataFrame:
        """Return the ``row_count`` per ``table_name``, ``part`` file and ``file_id``."""
        return self._member("index")

    def as_tables(self, tables: Tables, only: DataFrame | None = None) -> Tables:
        """Return ``tables`` with the archived runs. A job on one production reads only its files.

        ``only`` is a DataFrame of ``file_id`` values that restricts the result to those runs. The
        index prunes the scan to the files that contain them, however sparse the ids are. The names
        of those files are collected to the driver, as in any Spark scan.
        """
        if only is None:
            return tables.replace(
                run_files=self.runs(), **{t: self._member(t) for t in RUN_TABLES}
            )
        runs = FileSet(materialize(self.runs().join(only, "file_id", "left_semi")))
        part_files = (
            runs.keep(self.index()).select("table_name", "part").distinct().collect()
        )

        def read_table(table: str) -> DataFrame:
            return runs.keep(
                self._member(
                    table, [part for name, part in part_files if name == table]
                )
            )

        return tables.replace(
            run_files=runs.files, **{table: read_table(table) for table in RUN_TABLES}
        )

    def _loads(self) -> dict[str, list[int]]:
        """Map each member table to the versions that contain its data."""
        return self._folder.notes().get("loads", {})

    def _stored(self, name: str, first: int = 0) -> DataFrame:
        """Read a member from load ``first`` onward, including tombstoned rows and ``version``."""
        if versions := [
            version for version in self._loads().get(name, []) if version >= first
        ]:
            return self._folder.read_all(name, versions)
        return empty_table(self._spark, f"{_ARCHIVE_SCHEMAS[name]}, version bigint")

    def _cuts(self) -> DataFrame:
        """Return each run's latest tombstone: ``withdrawn`` and the first valid load, ``since``."""
        withdrawn = F.max_by("withdrawn", "version").alias("withdrawn")
        return (
            self._stored("cuts")
            .groupBy("file_id")
            .agg(withdrawn, F.expr("max(version) since"))
        )

    def _member(
        self, name: str, parts: list[str] | None = None, first: int = 0
    ) -> DataFrame:
        """Read a member's current rows, optionally only in ``parts`` or from load ``first`` on."""
        loads = self._loads()
        df = self._stored(name, first)
        if name in loads and parts is not None:
            df = df.filter(F.expr(_PART_FILE_EXPR).isin(parts))
        if name in loads and loads[name][0] < max(loads.get("cuts", [0])):
            with_tombstones = lookup(df, self._cuts(), "file_id", "left")
            df = with_tombstones.filter("version >= coalesce(since, 0)").select(
                df.columns
            )
        return df.drop("version")

    def _require_identity(self, identity: str) -> None:
        if (stored := self._folder.notes().get("identity", identity)) != identity:
            raise ValueError(
                f"{self._folder.path} knows its runs by {stored}, not by {identity}"
            )

    def _require_distinct_ids(self, new: DataFrame) -> None:
        runs_by_id = new.unionByName(self.runs()).groupBy("file_id")
        paths = runs_by_id.agg(
            F.min("file_path").alias("one"), F.max("file_path").alias("other")
        )
        if collision := paths.filter(F.col("one") != F.col("other")).first():
            raise ValueError(
                f"{collision.one} and {collision.other} hash to the same id; rename one"
            )

    def _commit(
        self,
        members: Mapping[str, DataFrame],
        superseded: Sequence[int] = (),
        **notes: str,
    ) -> None:
        """Commit run tables (already clustered by run), metadata and their index as one load."""
        run_tables = {name: df for name, df in members.items() if name in RUN_TABLES}
        metadata = {name: df for name, df in members.items() if name not in run_tables}
        draft = self._folder.draft()

        def write_and_index(table: str) -> DataFrame:
            draft.write(table, run_tables[table], partition_by=["production"])
            return self._index_of(table, draft.read(table), [draft])

        if run_tables:
            with unless_set(self._spark, UNSORTED_WRITE_SETTINGS):
                metadata["index"] = union_tables(
                    map_concurrently(self._spark, write_and_index, run_tables)
                )
        draft.write_all(metadata)
        self._publish(draft, [*run_tables, *metadata], superseded, **notes)

    def _index_of(
        self, table: str, written_df: DataFrame, drafts: Sequence[DraftVersion]
    ) -> DataFrame:
        """Build a table's index for the given drafts. The only per-row cost is a file path hash."""
        path_hash = F.xxhash64("_metadata.file_path").alias("source")
        row_counts = written_df.groupBy(path_hash, "file_id").agg(
            F.count("*").alias("row_count")
        )
        folder_glob = self._folder.pattern(table, [draft.version for draft in drafts])
        files = self._spark.read.load(
            folder_glob, "binaryFile", recursiveFileLookup=True
        )
        parts = files.select(path_hash, F.expr(_PART_FILE_EXPR).alias("part"))
        part_counts = row_counts.join(F.broadcast(parts), "source")
        return part_counts.select(
            F.lit(table).alias("table_name"), "part", "file_id", "row_count"
        )

    def _publish(
        self,
        draft: DraftVersion,
        members: Sequence[str],
        superseded: Sequence[int] = (),
        **notes: str,
    ) -> None:
        """Commit a draft as these members' latest load, replacing the ``superseded`` loads."""
        draft.notes.update(self._folder.notes())
        active_loads = {
            name: sorted(set(loads) - set(superseded))
            for name, loads in self._loads().items()
        }
        active_loads |= {
            name: [*active_loads.get(name, []), draft.version] for name in members
        }
        draft.commit(
            loads={name: loads for name, loads in active_loads.items() if loads},
            **notes,
        )
        log.info("archived %s as load %d", ", ".join(members), draft.version)
