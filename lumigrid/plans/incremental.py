"""A light table updated incrementally in weekly batches, reading each run only once."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumigrid.functions.dates import week_start
from lumigrid.operators.cells import SENSOR_CELL_KEYS, with_centres
from lumigrid.operators.moments import (
    MOMENT_COLUMNS,
    finalize_moments,
    mean_light,
    merge_moments,
    partial_moments,
)
from lumigrid.plans.production import Production, validate_grid_metadata, table_samples
from lumigrid.session import materialize, new_output_path
from lumigrid.settings import LARGE_S2, LightTableSettings
from lumigrid.sources.tables import TableSource, Tables
from lumigrid.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


class IncrementalLightTable:
    """Tracks running sums per PMT and cell, the processed files, and the delta of each load.

    Each load processes one week of pending files. It commits its ``files``, its deltas (``gains``)
    and the updated ``sums`` atomically as one version, so a file is included in all three or none.
    A late file is loaded under its own week, so the history shows it as if it had been on time.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: LightTableSettings
    ) -> None:
        self._settings = settings
        self._folder = VersionedFolder(spark, path)
        self._basis = validate_grid_metadata(self._folder, settings)

    def waiting_files(self, tables: Tables) -> DataFrame:
        """Return the listed files not yet loaded, with the ``week_start`` of their arrival."""
        files = Production.of(tables, self._settings).listing.files
        if self._folder.versions():
            files = files.join(self._folder.read_all("files"), "file_id", "left_anti")
        return files.withColumn("week_start", week_start(F.col("arrived_at")))

    def update(self, tables: Tables) -> None:
        """Load pending files in weekly batches, committing each before reading the next."""
        pending_files = materialize(self.waiting_files(tables))
        week_col = F.unix_date("week_start")
        weeks = sorted(
            row[0] for row in pending_files.select(week_col).distinct().collect()
        )
        if not weeks and not self._folder.versions():
            weeks = [0]
        for week in weeks:
            self._load(
                tables.replace(run_files=pending_files.filter(week_col == week)), week
            )

    def current(self) -> DataFrame:
        """Return the current sums, mean and spread for each PMT and cell."""
        return with_centres(
            finalize_moments(self._folder.read("sums")), self._settings.table_grid
        )

    def history(self) -> DataFrame:
        """Return, for each week, the cells with new samples and their cumulative totals."""
        deltas = merge_moments(
            self._folder.read_all("gains"), ["week_start", *SENSOR_CELL_KEYS]
        )
        cumulative_window = Window.partitionBy(SENSOR_CELL_KEYS).orderBy("week_start")
        totals = [
            F.sum(name).over(cumulative_window).alias(name) for name in ("n", "sum_q")
        ]
        weekly = deltas.select(
            "week_start", *SENSOR_CELL_KEYS, F.col("n").alias("added"), *totals
        )
        weekly = weekly.select("*", mean_light()).drop("sum_q")
        return with_centres(weekly, self._settings.table_grid)

    def _load(self, tables: Tables, week_start_day: int) -> None:
        production = Production.of(tables, self._settings)
        draft = self._folder.draft()
        deltas = partial_moments(
            table_samples(production, self._settings), SENSOR_CELL_KEYS
        )
        draft.write(
            "gains",
            deltas.withColumn(
                "week_start", F.date_from_unix_date(F.lit(week_start_day))
            ),
        )
        sums = self._folder.with_latest(
            "sums", draft.read("gains").select(*SENSOR_CELL_KEYS, *MOMENT_COLUMNS)
        )
        files = production.listing.files.select("file_id", "week_start")
        draft.write_all({"sums": merge_moments(sums, SENSOR_CELL_KEYS), "files": files})
        draft.commit(basis=self._basis)
        log.info("loaded a week of %d files", production.listing.size)


def incremental_light_table(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Load the pending weeks of large S2 runs in order and return the table's history."""
    path = f"{output_dir or new_output_path(spark)}/incremental_light_table"
    light_table = IncrementalLightTable(spark, path, LARGE_S2)
    light_table.update(Tables(spark, data_dir))
    return light_table.history()
