"""Incrementally maintain a light table from a stream of raw readings.

An event's readings can span micro-batches that are arbitrarily far apart, so an event is never
final. Instead of holding every event in memory, each micro-batch persists its charge per event and
PMT. When more readings arrive, the stored charge is looked up, the old sample is retracted from its
cell and the updated one is added. This is exact because the cell sums are integers, grouped by
photon count.

Charges are bucketed by ranges of run IDs. A micro-batch rewrites the buckets it affects, and the
``directory`` table maps each bucket to the version that holds it. No other bucket is read,
regardless of how many micro-batches came before.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumigrid.distribution import lookup
from lumigrid.functions.aggregates import sum_squared_deviations, weighted_mean
from lumigrid.functions.numeric import relative_std_percent
from lumigrid.operators.cells import SENSOR_CELL_KEYS, with_centres
from lumigrid.operators.events import attach_position, integrate_charge
from lumigrid.operators.runs import FileSet
from lumigrid.operators.sensors import filter_by_sensors
from lumigrid.plans.production import Production, validate_grid_metadata
from lumigrid.session import materialize
from lumigrid.settings import LARGE_S2, LightTableSettings
from lumigrid.sources.schemas import EVENT_KEY
from lumigrid.sources.tables import Tables
from lumigrid.sources.versions import DraftVersion, VersionedFolder
from lumigrid.streaming.deliveries import process_available_batches

_SUM_COLUMNS = ["n", "sum_charge", "sum_squares"]
# Runs share a bucket when their IDs differ only in this many low-order bits.
BUCKET_BITS = 4


def follow_light_table(
    readings: DataFrame,
    tables: Tables,
    path: str,
    settings: LightTableSettings = LARGE_S2,
) -> DataFrame:
    """Merge a stream of readings into the stored count, mean and spread per PMT and cell.

    A run's listing, settings and particles must be in ``tables`` before its readings arrive.
    """
    folder = VersionedFolder(tables.spark, path)
    production = Production.of(tables, settings)
    cells = production.event_cells(
        settings.table_grid, settings.grid.contains("initial_")
    )

    def write_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        runs = production.listing.reduce(
            batch_df.select("file_id"), lambda df: df.distinct()
        )
        affected_runs = FileSet(materialize(runs))
        _upsert_charges(batch_df, affected_runs, draft)
        updates = draft.read("charges").filter(F.col("charge").isNotNull())
        deltas = _compute_cell_deltas(
            attach_position(updates, affected_runs.prefilter(cells))
        )
        sums = folder.with_latest("sums", deltas).groupBy(*SENSOR_CELL_KEYS, "nphotons")
        draft.write(
            "sums", sums.agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        )
        draft.write(
            "table",
            with_centres(_pool_statistics(draft.read("sums")), settings.table_grid),
        )

    grid_metadata = validate_grid_metadata(folder, settings, bucket_bits=BUCKET_BITS)
    process_available_batches(
        filter_by_sensors(readings, production.pmts),
        folder,
        write_batch,
        basis=grid_metadata,
    )
    return folder.read("table")


def _upsert_charges(
    readings: DataFrame, affected_runs: FileSet, draft: DraftVersion
) -> None:
    """Rewrite affected buckets with each sample's prior total (``before``) and added ``charge``."""
    folder = draft.folder
    bucket = F.shiftright("file_id", BUCKET_BITS).alias("bucket")
    directory = affected_runs.files.select(
        bucket, F.lit(draft.version).cast("long").alias("version")
    )
    directory = directory.distinct()
    sample_key = [*EVENT_KEY, "sensor_id"]
    charges = affected_runs.reduce(readings, integrate_charge).withColumn(
        "before", F.lit(None).cast("long")
    )
    if folder.versions():
        previous_directory = folder.read("directory")
        bucket_versions = previous_directory.join(directory, "bucket", "left_semi")
        directory = directory.union(
            previous_directory.join(directory, "bucket", "left_anti")
        )
        if versions := [
            row.version
            for row in bucket_versions.select("version").distinct().collect()
        ]:
            existing = affected_runs.nearby(
                folder.read_all("charges", versions), 1 << BUCKET_BITS
            )
            join_keys = ["bucket", "version"]
            existing = lookup(
                existing.select("*", bucket),
                bucket_versions,
                join_keys,
                at_most=affected_runs.size,
            )
            total = F.expr("coalesce(before, 0) + coalesce(charge, 0)")
            charges = charges.union(
                existing.select(*sample_key, F.lit(None), total)
            ).groupBy(sample_key)
            charges = charges.agg(
                *(F.sum(name).alias(name) for name in ("charge", "before"))
            )
    draft.write_all(
        {"charges": charges.sortWithinPartitions(sample_key), "directory": directory}
    )


def _compute_cell_deltas(updates: DataFrame) -> DataFrame:
    """Compute each sum's delta from adding ``charge`` to a sample's ``before`` (null if new)."""
    added = F.col("charge")
    before = F.coalesce("before", F.lit(0))
    charge_delta = F.col("copies") * added
    return updates.select(
        *SENSOR_CELL_KEYS,
        "nphotons",
        F.when(F.col("before").isNull(), F.col("copies")).otherwise(0).alias("n"),
        charge_delta.alias("sum_charge"),
        (_to_wide_decimal(charge_delta) * (2 * before + added)).alias("sum_squares"),
    )


def _to_wide_decimal(column: Column) -> Column:
    return column.cast("decimal(38)")


def _pool_statistics(sums: DataFrame) -> DataFrame:
    """Pool each cell's photon-count groups, adding within- and between-group sums of squares."""
    n = F.col("n")
    charge = F.col("sum_charge")
    nphotons = F.col("nphotons")
    ss_within = (
        (n * F.col("sum_squares") - _to_wide_decimal(charge) * charge).cast("double")
        / n
        / nphotons**2
    )
    ss_total = F.sum(ss_within) + sum_squared_deviations("light", "n")
    mean = weighted_mean("light", "n")
    std = F.sqrt(F.try_divide(ss_total, F.sum(n) - 1))
    return (
        sums.withColumn("light", charge / n / nphotons)
        .groupBy(SENSOR_CELL_KEYS)
        .agg(F.sum(n), mean, relative_std_percent(std, mean))
        .toDF(*SENSOR_CELL_KEYS, "n", "mean_light", "spread")
    )
