"""Streaming jobs over the store's run listing. A run's tables must be complete when it is listed.

Each micro-batch reads only the rows of its own runs and merges them into a state table whose size
is independent of the number of runs. Results do not depend on the order in which runs are listed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumigrid.functions.dates import utc_date
from lumigrid.operators.cells import with_centres
from lumigrid.operators.events import events_per_file, assign_grid_cells
from lumigrid.operators.rings import sum_by_slice_and_ring
from lumigrid.operators.runs import FileSet
from lumigrid.plans.point_spread import common_photon_count, psf_cells, ring_sums
from lumigrid.plans.production import Production, validate_grid_metadata
from lumigrid.session import materialize, run_concurrently
from lumigrid.settings import LARGE_PSF, LARGE_S2, LightTableSettings, PsfSettings
from lumigrid.sources.tables import Tables
from lumigrid.sources.versions import DraftVersion, VersionedFolder
from lumigrid.streaming.deliveries import process_available_batches

_LATE_AFTER_MICROSECONDS = 3600 * 1_000_000


def follow_psf(
    run_files: DataFrame, tables: Tables, path: str, settings: PsfSettings = LARGE_PSF
) -> DataFrame:
    """Merge newly listed runs into a PSF's stored charge and entry totals, and return its cells."""
    folder = VersionedFolder(tables.spark, path)

    def write_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        production = Production.of(tables.replace(run_files=batch_df), settings)
        batch_sums, photon_extremes = run_concurrently(
            tables.spark,
            lambda: ring_sums(production, settings),
            lambda: production.photon_extremes,
        )
        draft.write(
            "sums", sum_by_slice_and_ring(folder.with_latest("sums", batch_sums))
        )
        photon_counts = sorted(photon_extremes.union(folder.notes().get("photons", [])))
        draft.notes["photons"] = photon_counts[:1] + photon_counts[-1:]

    process_available_batches(
        run_files, folder, write_batch, basis=validate_grid_metadata(folder, settings)
    )
    nphotons = common_photon_count(set(folder.notes().get("photons", [])))
    return psf_cells(folder.read("sums"), settings, nphotons)


def follow_production_progress(
    run_files: DataFrame, tables: Tables, path: str
) -> DataFrame:
    """Count files, late files and events per production and UTC completion date."""
    folder = VersionedFolder(tables.spark, path)
    delay_micros = F.unix_micros("arrived_at") - F.unix_micros("finished_at")
    metrics = {
        "file_count": F.lit(1),
        "late_files": F.when(delay_micros > _LATE_AFTER_MICROSECONDS, 1).otherwise(0),
        "event_count": F.coalesce("events", F.lit(0)),
        "empty_files": F.col("events").isNull().cast("int"),
    }

    def write_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        event_counts = FileSet(batch_df).reduce(tables["particles"], events_per_file)
        file_metrics = batch_df.join(event_counts, "file_id", "left").select(
            "production",
            utc_date(F.coalesce("finished_at", "arrived_at")).alias("run_day"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        by_day = folder.with_latest("table", file_metrics).groupBy(
            "production", "run_day"
        )
        draft.write("table", by_day.agg(*(F.sum(name).alias(name) for name in metrics)))

    process_available_batches(run_files, folder, write_batch)
    return folder.read("table")


def follow_cell_readiness(
    run_files: DataFrame,
    tables: Tables,
    path: str,
    settings: LightTableSettings = LARGE_S2,
    enough: int = 10,
) -> DataFrame:
    """Count emission points per cell and find the run at which each first reached ``enough``.

    Each run in a cell adds at least one point, so the threshold is reached within the first
    ``enough`` runs. Only those are kept as state, and they are re-ranked for out-of-order runs.
    """
    folder = VersionedFolder(tables.spark, path)
    arrival_window = Window.partitionBy("cell").orderBy("arrived_at", "file_id")

    def write_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        production = Production.of(tables.replace(run_files=batch_df), settings)
        points = production.points().filter(settings.grid.contains("initial_"))
        point_counts = (
            assign_grid_cells(points, settings.table_grid)
            .groupBy("file_id", "cell")
            .count()
        )
        point_counts = materialize(production.listing.label(point_counts, "arrived_at"))

        totals = folder.with_latest("totals", point_counts.select("cell", "count"))
        arrival_rank = F.row_number().over(arrival_window)
        ranked = folder.with_latest("earliest", point_counts).withColumn(
            "place", arrival_rank
        )
        draft.write_all(
            {
                "totals": totals.groupBy("cell").agg(F.sum("count").alias("count")),
                "earliest": ranked.filter(F.col("place") <= enough),
            }
        )

    process_available_batches(
        run_files,
        folder,
        write_batch,
        basis=validate_grid_metadata(folder, settings, enough=enough),
    )
    ready_cells = (
        folder.read("earliest")
        .withColumn("so_far", F.sum("count").over(arrival_window))
        .filter(
            (F.col("so_far") >= enough) & (F.col("so_far") - F.col("count") < enough)
        )
        .selectExpr("cell", "file_id AS ready_file_id", "arrived_at AS ready_at")
    )
    cells = (
        folder.read("totals")
        .toDF("cell", "point_count")
        .join(ready_cells, "cell", "left")
    )
    return with_centres(cells, settings.table_grid)
