"""Persistent store of delivered partial sums, loaded daily and compacted weekly."""

from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.distribution import lookup
from lumigrid.functions.dates import utc_date, week_start
from lumigrid.functions.numeric import finite_or_zero
from lumigrid.operators.runs import union_tables
from lumigrid.session import map_concurrently, new_output_path
from lumigrid.sources.keyed_store import KeyedStore
from lumigrid.sources.tables import TableSource, Tables
from lumigrid.sources.versions import VersionedFolder

_ZERO_TOTALS = {
    "task_count": 0,
    "kept_rows": 0,
    "dropped_rows": 0,
    "n": 0,
    "sum_q": 0.0,
    "sum_q2": 0.0,
}


def batch_store(spark: SparkSession, path: str) -> KeyedStore:
    """Return a store of raw batches keyed by task, where the latest batch per task is current."""
    return KeyedStore(spark, path, "task_id", rank=["written_at", "batch_id"])


def _week_start(day: str) -> date:
    parsed_date = date.fromisoformat(day)
    return parsed_date - timedelta(parsed_date.weekday())


def _partition_by_day(batches: DataFrame, moment_rows: DataFrame) -> list[DataFrame]:
    """Stage the batches and their rows partitioned by ``day``, so each load reads one partition."""
    spark = batches.sparkSession
    batch_metadata = batches.select("batch_id", "task_id", "signal_type", "day")
    members = {
        "entries": batches,
        "rows": lookup(moment_rows, batch_metadata, "batch_id"),
    }
    staged = VersionedFolder(spark, new_output_path(spark)).draft()
    map_concurrently(
        spark, lambda name: staged.write(name, members[name], ["day"]), members
    )
    return [staged.read(name) for name in members]


def load_daily_batches(
    store: KeyedStore, batches: DataFrame, moment_rows: DataFrame
) -> None:
    """Load batches one UTC day at a time, and compact the store after each week.

    Days that are already loaded are skipped unless they have new batches, so a rerun resumes where
    the previous run stopped.
    """
    batches = batches.withColumn("day", utc_date(F.col("written_at")).cast("string"))
    daily_counts = dict(sorted(batches.groupBy("day").count().collect()))
    loaded_counts = store.folder.notes().get("loaded", {})
    pending_days = [
        day for day, count in daily_counts.items() if loaded_counts.get(day) != count
    ]
    staged = _partition_by_day(
        batches.filter(F.col("day").isin(pending_days)), moment_rows
    )
    for week, days in groupby(daily_counts, _week_start):
        for day in (day for day in days if day in pending_days):
            loaded_counts[day] = daily_counts[day]
            entries, rows = (
                table.filter(F.col("day") == day).drop("day") for table in staged
            )
            store.put(entries, rows, loaded=loaded_counts)
        if _week_start(max(loaded_counts)) == week:
            store.compact()


def _snapshot_totals(folder: VersionedFolder, version: int) -> DataFrame:
    """Return a snapshot's partial totals per signal type, to be summed by the caller.

    ``dropped_rows`` sums to the row count of the compacted layers minus that of the snapshot.
    """
    compacted = folder.read_all("rows", folder.notes(version)["merged"]).groupBy(
        "signal_type"
    )
    tasks, rows = (
        folder.read(m, version).groupBy("signal_type") for m in ("entries", "rows")
    )
    count = F.count("*")
    retained_totals = rows.agg(
        count.alias("kept_rows"),
        (-count).alias("dropped_rows"),
        F.sum("n").alias("n"),
        *(F.sum(finite_or_zero(name)).alias(name) for name in ("sum_q", "sum_q2")),
    )
    count_dfs = tasks.agg(count.alias("task_count")), compacted.agg(
        count.alias("dropped_rows")
    )
    return union_tables([retained_totals, *count_dfs])


def compact_moment_store(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered sums day by day, and report what each weekly snapshot kept and dropped.

    Unlike a merge, this report reads every snapshot and load, so it requires superseded versions.
    """
    tables = Tables(spark, data_dir)
    store = batch_store(
        spark, f"{output_dir or new_output_path(spark)}/delivered_batches"
    )
    load_daily_batches(store, tables["moment_batches"], tables["moment_rows"])

    version_metadata = {
        version: store.folder.notes(version) for version in store.folder.versions()
    }
    snapshots = {
        _week_start(max(metadata["loaded"])): version
        for version, metadata in version_metadata.items()
        if metadata["merged"] and len(metadata["layers"]) == 1
    }
    weekly_totals = [
        _snapshot_totals(store.folder, version).withColumn("week_start", F.lit(week))
        for week, version in snapshots.items()
    ]
    # Emit a row for a signal type even if other types have superseded all of its batches.
    signals = tables["moment_batches"].groupBy("signal_type")
    signals = signals.agg(week_start(F.min("written_at")).alias("first_week"))
    weeks = F.explode(F.array(*map(F.lit, snapshots)).cast("array<date>"))
    spine = signals.withColumn("week_start", weeks).filter("week_start >= first_week")
    spine = spine.withColumns(
        {name: F.lit(zero) for name, zero in _ZERO_TOTALS.items()}
    )
    totals = (F.sum(name).alias(name) for name in _ZERO_TOTALS)
    return (
        union_tables([spine, *weekly_totals])
        .groupBy("week_start", "signal_type")
        .agg(*totals)
    )
