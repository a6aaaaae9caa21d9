"""Per-run partial sums with a running total, so merge cost is independent of the number of runs.

A run has few events per voxel, so it has nearly as many partial sums as samples, and merging a
large store scans all of them. Instead, each load adds its runs to a total per PMT and cell and
subtracts their previous contribution. The total is exact, so retracting a run leaves no rounding error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.functions.binning import Grid
from lumigrid.functions.dates import week_start
from lumigrid.functions.numeric import finite_or_zero
from lumigrid.functions.reversible import (
    FIXED_POINT_TYPE,
    exponent_band,
    sum_of_bands,
    to_fixed_point,
)
from lumigrid.operators.cells import SENSOR_CELL_KEYS
from lumigrid.operators.moments import MOMENT_COLUMNS
from lumigrid.operators.runs import SEED_KEY, FileSet, numeric_setting, union_tables
from lumigrid.plans.two_step import RunMomentStore, publish_light_and_error_tables
from lumigrid.session import map_concurrently, materialize, new_output_path
from lumigrid.settings import TWO_STEP_S2, LightTableSettings
from lumigrid.sources.tables import TableSource, Tables

_SUM_COLUMNS = ["sum_q", "sum_q2"]


def _terms(moments: DataFrame, grid: Grid, sign: int) -> DataFrame:
    """Explode each row into two signed fixed-point terms, one per sum, scaled to its exponent ``band``."""

    def build_term(sum_column: str) -> Column:
        value = finite_or_zero(sum_column) * sign
        band = exponent_band(value)
        n = F.col("n") * (sign if sum_column == "sum_q" else 0)
        sums = dict.fromkeys(_SUM_COLUMNS, F.lit(0).cast(FIXED_POINT_TYPE)) | {
            sum_column: to_fixed_point(value, band)
        }
        fields = {"band": band, "n": n, **sums}
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    return moments.select(
        "sensor_id", grid.cell(), F.inline(F.array(*map(build_term, _SUM_COLUMNS)))
    )


class RunningTotalStore(RunMomentStore):
    """Store that writes per-run sums and their total in one commit, keeping them consistent.

    Adding runs reads no stored per-run sums. Each load is clustered by run, so reprocessing or
    withdrawing runs scans only the sums stored near those runs.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: LightTableSettings
    ) -> None:
        super().__init__(spark, path, settings, totalled=True)

    def totals(self) -> DataFrame:
        """Return the totals of all stored runs per PMT and cell, without scanning per-run sums."""
        grouped = self._store.folder.read("totals").groupBy(SENSOR_CELL_KEYS)
        return grouped.agg(
            F.sum("n").alias("n"),
            *(sum_of_bands(name).alias(name) for name in _SUM_COLUMNS),
        )

    def stored_among(self, runs: DataFrame) -> DataFrame:
        """Filter ``runs`` to those already in the store."""
        if self._store.is_empty():
            return runs.limit(0)
        return runs.join(self._runs(), "file_id", "left_semi")

    def _put(self, entries: DataFrame, rows: DataFrame, **beside: DataFrame) -> None:
        grid = self._settings.table_grid
        entries, rows = map_concurrently(
            rows.sparkSession, materialize, [entries, rows]
        )
        terms = [_terms(rows, grid, 1)]
        if not self._store.is_empty():
            replaced_runs = FileSet(materialize(self.stored_among(entries)))
            terms.append(self._store.folder.read("totals"))
            if replaced_runs.size:
                terms.append(_terms(replaced_runs.keep(self.read()), grid, -1))
        grouped = union_tables(terms).groupBy(*SENSOR_CELL_KEYS, "band")
        totals = grouped.agg(*(F.sum(name).alias(name) for name in MOMENT_COLUMNS))
        totals = totals.filter(" OR ".join(f"{name} != 0" for name in MOMENT_COLUMNS))
        clustered = rows.repartitionByRange(
            "file_id", "sensor_id"
        ).sortWithinPartitions("file_id")
        super()._put(entries, clustered, totals=totals, **beside)


def latest_submissions(runs: DataFrame) -> DataFrame:
    """Return the ``file_id`` of the latest run for each ``seed`` and of every run without a seed.

    Ties on arrival time are broken by the highest ``file_id``.
    """
    dedup_keys = F.col("seed"), F.when(F.col("seed").isNull(), F.col("file_id"))
    latest = F.max(F.struct("arrived_at", "file_id")).alias("last")
    return runs.groupBy(*dedup_keys).agg(latest).select("last.file_id")


def rolling_light_table(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    settings: LightTableSettings = TWO_STEP_S2,
    redo: Sequence[int] = (),
) -> DataFrame:
    """Incrementally update the dense light and error tables, replacing runs that were resubmitted.

    Runs are processed by arrival week, resuming from the latest week in the store. A run supersedes
    any earlier run with the same random seed, and runs in ``redo`` are reprocessed. Both tables are
    published from the stored total alone and returned as a union, labelled by ``member``.
    """
    tables = Tables(spark, data_dir)
    output_root = output_dir or new_output_path(spark)
    store = RunningTotalStore(
        spark, f"{output_root}/{settings.production}_totals", settings
    )
    run_files = tables["run_files"].filter(F.col("production") == settings.production)
    runs = run_files.join(
        numeric_setting(tables["run_config"], SEED_KEY, "seed"), "file_id", "left"
    )
    runs = materialize(
        runs.withColumn("week", F.unix_date(week_start(F.col("arrived_at"))))
    )

    last_stored_week = store.stored_among(runs).agg(F.max("week")).first()[0]
    pending_runs = (
        runs
        if last_stored_week is None
        else runs.filter(F.col("week") >= last_stored_week)
    )
    weeks = sorted(
        row.week for row in pending_runs.select("week").distinct().collect()
    ) or [0]
    for week in weeks:
        latest_runs = latest_submissions(runs.filter(F.col("week") <= week))
        listing = materialize(run_files.join(latest_runs, "file_id", "left_semi"))
        store.update(
            tables.replace(run_files=listing), redo if week == weeks[0] else ()
        )
    path = f"{output_root}/rolling_{settings.product}"
    return publish_light_and_error_tables(
        store.totals(), settings, path, store.skipped_files()
    )
