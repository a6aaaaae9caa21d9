"""The two-step build: store partial sums per run, then merge them into dense tables.

Adding or reprocessing a run reads only that run, and merging never scans raw readings. Unlike the
directly built tables, these have a row for every cell, fill missing values with 0, and compute the
spread with divisor n.
"""

import logging
import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.distribution import split_by_id_range
from lumigrid.operators.cells import (
    SENSOR_CELL_KEYS,
    densify,
    pivot_sensors,
    with_centres,
    with_pmt_total,
)
from lumigrid.operators.moments import (
    finalize_moments,
    mean_light,
    merge_moments,
    partial_moments,
)
from lumigrid.operators.runs import FileSet, union_tables
from lumigrid.plans.production import Production, validate_grid_metadata
from lumigrid.session import materialize, new_output_path
from lumigrid.settings import TWO_STEP_S1, TWO_STEP_S2, LightTableSettings
from lumigrid.sources.keyed_store import KeyedStore
from lumigrid.sources.products import (
    Product,
    product_config,
    read_product,
    write_product,
)
from lumigrid.sources.tables import TableSource, Tables

log = logging.getLogger(__name__)

# Commit runs in batches of about this size, so an interrupted job loses little work.
FILES_PER_COMMIT = 100_000

_VALUE_COLUMN_BY_MEMBER = {"table": "mean_light", "error": "spread"}


class RunMomentStore:
    """Store of a production's partial sums per run, PMT and voxel.

    Opening a store written with a different grid or ``options`` raises ``GridMismatchError``.
    """

    _summarise = staticmethod(partial_moments)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: LightTableSettings,
        **options: Any,
    ) -> None:
        self._settings = settings
        self._store = KeyedStore(spark, path, "file_id")
        self._basis = validate_grid_metadata(self._store.folder, settings, **options)

    def update(self, tables: Tables, redo: Sequence[int] = ()) -> None:
        """Incrementally sync the store with the listed runs.

        Only new runs, runs in ``redo``, and runs whose photon count was added or changed are
        aggregated. Stored runs that are no longer listed are withdrawn.
        """
        production = Production.of(tables, self._settings)
        if self._store.is_empty():
            self._reduce(production)
            return
        files = production.listing.files
        stored_entries = self._runs()
        expected_entries = self._entries(production)
        changed_entries = expected_entries.subtract(
            stored_entries.filter(~F.col("file_id").isin(list(redo)))
        )
        self.repair(
            tables, changed_entries, stored_entries.join(files, "file_id", "left_anti")
        )

    def repair(self, tables: Tables, redo: DataFrame, withdraw: DataFrame) -> None:
        """Recompute the sums of listed runs in ``redo`` and delete those of runs in ``withdraw``.

        Runs are matched on ``file_id``, and no other run is read. A run in both inputs is withdrawn.
        """
        to_withdraw = materialize(self._runs().join(withdraw, "file_id", "left_semi"))
        to_reprocess = tables["run_files"].join(redo, "file_id", "left_semi")
        to_reprocess = materialize(to_reprocess.join(withdraw, "file_id", "left_anti"))
        if not to_withdraw.isEmpty():
            null_columns = {
                name: F.lit(None).cast(dtype) for name, dtype in to_withdraw.dtypes[1:]
            }
            self._put(to_withdraw.withColumns(null_columns), self.read().limit(0))
        production = Production.of(
            tables.replace(run_files=to_reprocess), self._settings
        )
        if production.listing.size:
            self._reduce(production)

    def read(self) -> DataFrame:
        """Return the partial sums of every run, with voxel centres as coordinates."""
        return self._store.rows()

    def skipped_files(self) -> DataFrame:
        """Return the runs that were recorded but not aggregated because they have no photon count."""
        return (
            self._runs()
            .filter(F.col("nphotons").isNull())
            .select("file_id", "file_path")
        )

    def _runs(self) -> DataFrame:
        """Return the entries of stored runs, excluding the null tombstones of withdrawn runs."""
        return self._store.entries().filter("is_listed")

    @staticmethod
    def _entries(production: Production) -> DataFrame:
        files = production.listing.files.select("file_id", "file_path")
        return files.join(production.runs, "file_id", "left").withColumn(
            "is_listed", F.lit(True)
        )

    def _reduce(self, production: Production) -> None:
        listing = production.listing
        tables = production.tables
        if listing.size <= FILES_PER_COMMIT:
            self._add(production)
            return
        num_batches = math.ceil(listing.size / FILES_PER_COMMIT)
        for files in split_by_id_range(listing.files, "file_id", num_batches):
            self._add(Production.of(tables.replace(run_files=files), self._settings))

    def _add(self, production: Production) -> None:
        grid = self._settings.grid
        moments = self._summarise(
            production.samples(grid), ["file_id", *SENSOR_CELL_KEYS]
        )
        self._put(self._entries(production), with_centres(moments, grid))
        log.info("stored the partial sums of %d runs", production.listing.size)

    def _put(self, entries: DataFrame, rows: DataFrame, **beside: DataFrame) -> None:
        config = product_config(entries.sparkSession, self._settings.config)
        self._store.put(entries, rows, {"config": config, **beside}, basis=self._basis)


def merge_cell_moments(parts: DataFrame, settings: LightTableSettings) -> DataFrame:
    """Bin partial sums by their coordinates and merge them per PMT and output table cell."""
    return merge_moments(parts, ["sensor_id", settings.table_grid.cell()])


def build_dense_product(
    moments: DataFrame, settings: LightTableSettings, reports: dict[str, DataFrame]
) -> Product:
    """Build the dense light and error tables from merged sums."""
    grid = settings.table_grid
    detector = settings.detector
    statistics = finalize_moments(moments).select(
        "sensor_id", "cell", *_VALUE_COLUMN_BY_MEMBER.values()
    )
    statistics = materialize(statistics)

    def build_dense_table(value_column: str) -> DataFrame:
        wide = densify(
            pivot_sensors(statistics, ["cell"], value_column, detector), grid
        ).fillna(0.0)
        return with_pmt_total(with_centres(wide, grid), detector)

    tables = {
        member: build_dense_table(column)
        for member, column in _VALUE_COLUMN_BY_MEMBER.items()
    }
    return Product(tables, list(grid.axes), settings.config, reports, axes=grid.axes)


def repair_moments(
    tables: Tables,
    settings: LightTableSettings,
    path: str,
    redo: DataFrame,
    withdraw: DataFrame,
) -> DataFrame:
    """Repair the stored sums and return the old and new count and mean of each affected PMT and cell."""
    store = RunMomentStore(tables.spark, path, settings)
    before = store.read()
    store.repair(tables, redo, withdraw)
    after = store.read()

    def aggregate_cells(moments: DataFrame, prefix: str) -> DataFrame:
        cells = merge_cell_moments(moments, settings).select(
            *SENSOR_CELL_KEYS, "n", mean_light()
        )
        return cells.toDF(*SENSOR_CELL_KEYS, f"{prefix}_n", f"{prefix}_light")

    affected_runs = FileSet(
        materialize(redo.select("file_id").union(withdraw.select("file_id")).distinct())
    )
    cells = merge_cell_moments(
        affected_runs.keep(before.union(after)), settings
    ).select(SENSOR_CELL_KEYS)
    for stats_df in (aggregate_cells(before, "old"), aggregate_cells(after, "new")):
        cells = cells.join(stats_df, SENSOR_CELL_KEYS, "left")
    return with_centres(cells.fillna(0, ["old_n", "new_n"]), settings.table_grid)


def _update_moment_store(
    tables: Tables,
    settings: LightTableSettings,
    output_dir: str,
    redo: Sequence[int] = (),
) -> RunMomentStore:
    store = RunMomentStore(
        tables.spark, f"{output_dir}/{settings.production}_moments", settings
    )
    store.update(tables, redo)
    return store


def publish_light_and_error_tables(
    moments: DataFrame, settings: LightTableSettings, path: str, skipped: DataFrame
) -> DataFrame:
    """Publish light and error tables from merged sums and return their union, labelled by ``member``."""
    spark = moments.sparkSession
    write_product(
        spark, path, build_dense_product(moments, settings, {"skipped": skipped})
    )
    return union_tables(
        read_product(spark, path, member).select(F.lit(label).alias("member"), "*")
        for member, label in (("table", "light"), ("error", "error"))
    )


def _run_two_step_pipeline(
    tables: Tables, settings: LightTableSettings, output_dir: str
) -> DataFrame:
    store = _update_moment_store(tables, settings, output_dir)
    merged = merge_cell_moments(store.read(), settings)
    path = f"{output_dir}/{settings.product}"
    return publish_light_and_error_tables(merged, settings, path, store.skipped_files())


def write_partial_moments(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    redo: Sequence[int] = (),
    withdraw: Sequence[int] = (),
) -> DataFrame:
    """Run step one for large S2: update the stored partial sums and return all of them.

    Runs in ``redo`` are reprocessed, and runs in ``withdraw`` are treated as unlisted.
    """
    tables = Tables(spark, data_dir)
    run_files = tables["run_files"].filter(~F.col("file_id").isin(list(withdraw)))
    output_dir = output_dir or new_output_path(spark)
    return _update_moment_store(
        tables.replace(run_files=run_files), TWO_STEP_S2, output_dir, redo
    ).read()


def two_step_light_table_s1(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Run both steps for large S1 and return the light and error tables, labelled by ``member``."""
    return _run_two_step_pipeline(
        Tables(spark, data_dir), TWO_STEP_S1, output_dir or new_output_path(spark)
    )


def two_step_light_table_s2(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Run both steps for large S2, aggregating the stored sums across depth slices."""
    return _run_two_step_pipeline(
        Tables(spark, data_dir), TWO_STEP_S2, output_dir or new_output_path(spark)
    )
