"""Storage for a production's readings and particles, co-bucketed by event key.

Summing an event's charge and joining it to its emission points are the only light table steps that
shuffle event-level rows. Bucketing performs that shuffle once, at write time. Later tables for the
production, on any grid, then shuffle only cell-level aggregates. New runs are appended to the same
buckets, so no reading is shuffled twice.

Spark reads bucketing metadata only from its catalog. Tables are registered there just long enough
to write or open them, and the bucket count is stored with the files, so no metastore is needed.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.operators.events import integrate_charge
from lumigrid.operators.runs import FileSet
from lumigrid.session import map_concurrently, materialize
from lumigrid.sources.schemas import EVENT_KEY, RUN_TABLES, SCHEMAS
from lumigrid.sources.tables import Tables
from lumigrid.sources.versions import (
    COMPRESSION,
    DraftVersion,
    VersionedFolder,
    resolve_hadoop_path,
)

BUCKETED_TABLES = ("particles", "sns_response")
READINGS_PER_BUCKET = 100_000_000


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop it on exit, leaving its files intact."""
    name = f"lumigrid_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _sum_over_time_bins(readings: DataFrame) -> DataFrame:
    """Sum charge into one reading per event and sensor, with a null ``time_bin``."""
    summed = integrate_charge(readings).withColumn("time_bin", F.lit(None).cast("long"))
    return summed.select(readings.columns)


class EventBuckets:
    """A copy of one production's tables in which the ``BUCKETED_TABLES`` join without a shuffle."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = VersionedFolder(
            spark, resolve_hadoop_path(spark, path)[1].toString()
        )
        if set(self._folder.path) & set("[]{}*?\\"):
            raise ValueError(
                f"Spark's catalogue would take {self._folder.path} for a pattern"
            )

    def write(
        self,
        tables: Tables,
        production: str,
        buckets: int | None = None,
        summed: bool = False,
    ) -> None:
        """Overwrite the store. Each bucket is one task, so the default is at least one per core.

        With ``summed``, each sensor's time bins are pre-aggregated before the shuffle. This gives
        the same light tables and PSFs and limits skew: an event adds at most one row per sensor to
        its bucket. Jobs that count readings or use their times need an unaggregated store. Writing
        from this store's own ``as_tables`` compacts its loads into one.
        """
        listing = tables["run_files"].filter(F.col("production") == production)
        layout = {
            "production": production,
            "buckets": buckets,
            "summed": summed,
            "loads": [],
        }
        self._load(tables, FileSet(listing), layout)

    def add(self, tables: Tables, production: str, **layout: Any) -> None:
        """Read and append only the new runs, or ``write`` the store if it does not exist.

        ``layout`` accepts the options of ``write``. Raises ValueError if they differ from those stored.
        """
        if not (stored_layout := self._folder.notes()):
            self.write(tables, production, **layout)
            return
        for option, value in (layout | {"production": production}).items():
            if value is not None and value != stored_layout[option]:
                raise ValueError(
                    f"{self._folder.path} has {option} {stored_layout[option]}, not {value}"
                )
        listing = tables["run_files"].filter(F.col("production") == production)
        new_runs = FileSet(
            materialize(listing.join(self._read("run_files"), "file_id", "left_anti"))
        )
        if new_runs.size:
            self._load(tables, new_runs, stored_layout)

    def as_tables(self, tables: Tables) -> Tables:
        """Return ``tables`` with its run tables replaced by those of the stored production."""
        return tables.replace(
            **{name: self._read(name) for name in self._folder.members()}
        )

    def _load(self, tables: Tables, runs: FileSet, layout: dict[str, Any]) -> None:
        tables = tables.of_production(layout["production"])
        members = {name: runs.keep(tables[name]) for name in RUN_TABLES} | {
            "run_files": runs.files
        }
        buckets = layout["buckets"] or self._enough_buckets(
            members["sns_response"].count()
        )
        if layout["summed"]:
            members["sns_response"] = runs.reduce(
                tables["sns_response"], _sum_over_time_bins
            )
        draft = self._folder.draft()

        def write_member(name: str) -> None:
            if name in BUCKETED_TABLES:
                self._write_buckets(draft, name, members[name], buckets)
            else:
                draft.write(name, members[name])

        map_concurrently(self._spark, write_member, members)
        draft.notes.update(layout)
        draft.commit(buckets=buckets, loads=[*layout["loads"], draft.version])

    def _enough_buckets(self, readings: int) -> int:
        max_buckets = int(
            self._spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        num_cores = self._spark.sparkContext.defaultParallelism
        return min(
            max(math.ceil(readings / READINGS_PER_BUCKET), num_cores), max_buckets
        )

    def _write_buckets(
        self, draft: DraftVersion, name: str, df: DataFrame, buckets: int
    ) -> None:
        """Write one file per bucket. Relies on ``repartition`` and ``bucketBy`` using the same hash."""
        writer = (
            df.repartition(buckets, *EVENT_KEY)
            .write.bucketBy(buckets, *EVENT_KEY)
            .sortBy(*EVENT_KEY)
        )
        location = self._folder.location(name, draft.version)
        with _temp_table_name(self._spark) as table:
            writer.saveAsTable(table, "parquet", path=location, compression=COMPRESSION)
        draft.include(name, df.schema)

    def _read(self, name: str) -> DataFrame:
        """Read a table across all loads. Spark takes bucket IDs from file names, in any directory."""
        layout = self._folder.notes()
        if name not in BUCKETED_TABLES:
            return self._folder.read_all(name, layout["loads"]).drop("version")
        with _temp_table_name(self._spark) as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({SCHEMAS[name]}) USING parquet LOCATION {{location}}"
                f" CLUSTERED BY ({', '.join(EVENT_KEY)}) INTO {{buckets}} BUCKETS",
                buckets=layout["buckets"],
                location=self._folder.pattern(name, layout["loads"]),
            )
            return self._spark.table(table)
