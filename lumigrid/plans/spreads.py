"""Error tables and within-run/between-run spread decomposition, computed from stored summaries."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lumigrid.operators.cells import SENSOR_CELL_KEYS, with_centres
from lumigrid.operators.moments import mean_light
from lumigrid.operators.summaries import merge_summaries, percent_spread, summarise
from lumigrid.plans.light_tables import build_light_product
from lumigrid.plans.production import Production
from lumigrid.plans.two_step import RunMomentStore
from lumigrid.session import new_output_path
from lumigrid.settings import LARGE_S2, LightTableSettings
from lumigrid.sources.products import read_product, write_product
from lumigrid.sources.tables import TableSource, Tables


class RunSummaryStore(RunMomentStore):
    """Store of per-run sums that also includes the central moment ``sum_d2``."""

    _summarise = staticmethod(summarise)

    def __init__(
        self, spark: SparkSession, path: str, settings: LightTableSettings
    ) -> None:
        super().__init__(spark, path, settings, central=True)

    def merged(self, production: Production) -> DataFrame:
        """Merge the summaries of all stored runs per PMT and table cell."""
        grid = self._settings.table_grid
        run_summaries = self.read().select("*", grid.cell())
        return merge_summaries(
            run_summaries, SENSOR_CELL_KEYS, grid.size * production.pmts.size
        )


def summarised_error_table(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    settings: LightTableSettings = LARGE_S2,
    redo: Sequence[int] = (),
) -> DataFrame:
    """Publish a light and error table from stored summaries, and return the percent spreads.

    The product matches one built directly from the runs, even for very small spreads. Only new
    runs and those in ``redo`` are read, and runs that are no longer listed are removed.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_output_path(spark)
    settings = replace(settings, with_errors=True)
    store = RunSummaryStore(
        spark, f"{output_dir}/{settings.production}_summaries", settings
    )
    store.update(tables, redo)
    production = Production.of(tables, settings)
    spread = percent_spread(ddof=1).alias("spread")
    statistics = store.merged(production).select("*", mean_light(), spread)
    path = f"{output_dir}/{settings.product}"
    write_product(spark, path, build_light_product(statistics, production, settings))
    return read_product(spark, path, "error")


def spread_breakdown(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Decompose each large S2 entry's percent spread into within-run and between-run components.

    Only runs without a stored summary are read. All spreads use divisor n, so the components add in
    quadrature to the total. A large between-run component indicates inconsistent runs.
    """
    tables = Tables(spark, data_dir)
    grid = LARGE_S2.table_grid
    path = f"{output_dir or new_output_path(spark)}/{LARGE_S2.production}_summaries"
    store = RunSummaryStore(spark, path, LARGE_S2)
    store.update(tables)
    merged = store.merged(Production.of(tables, LARGE_S2))
    spreads = merged.withColumnRenamed("part_count", "run_count").select(
        *SENSOR_CELL_KEYS,
        "n",
        "run_count",
        mean_light(),
        percent_spread("within").alias("within_spread"),
        percent_spread("between").alias("between_spread"),
        percent_spread().alias("total_spread"),
    )
    return with_centres(spreads, grid)
