"""Large S2 table variants with outlier rejection, deduplication, imputation or error estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.distribution import skewed_join
from lumigrid.operators.cells import (
    SENSOR_CELL_KEYS,
    cell_statistics,
    densify,
    with_centres,
)
from lumigrid.operators.clipping import sigma_clip
from lumigrid.operators.events import assign_grid_cells, repeat_for_points
from lumigrid.operators.resampling import bootstrap_mean
from lumigrid.operators.runs import SEED_KEY, numeric_setting
from lumigrid.operators.spatial import fill_holes
from lumigrid.plans.production import Production
from lumigrid.settings import LARGE, LARGE_S2, LARGE_S2_GRID
from lumigrid.sources.schemas import EVENT_KEY
from lumigrid.sources.tables import TableSource, Tables

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of each quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def clipped_light_table(
    spark: SparkSession, data_dir: TableSource, sigmas: float = 3.0
) -> DataFrame:
    """Compute the mean light per PMT and cell after sigma-clipping outliers."""
    samples = Production.of(Tables(spark, data_dir), LARGE_S2).samples(LARGE_S2_GRID)
    return with_centres(sigma_clip(samples, SENSOR_CELL_KEYS, sigmas), LARGE_S2_GRID)


def deduplicated_light_table(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Compute the count, mean and spread per PMT and cell after deduplicating simulated events.

    A resubmitted run reuses an earlier run's seed and therefore duplicates its events, which
    overstates each cell's precision. Each event is taken from the earliest usable run that contains
    its particle. Runs without a seed keep all their events.
    """
    production = Production.of(Tables(spark, data_dir), LARGE_S2)
    seeds = numeric_setting(production.tables["run_config"], SEED_KEY, "seed")
    seeded_runs = production.listing.files.select("file_id", "arrived_at").join(
        seeds, "file_id"
    )
    events = production.listing.attach(
        production.points().select(EVENT_KEY).distinct(), seeded_runs
    )

    earliest_file_id = F.min(F.struct("arrived_at", "file_id"))["file_id"].alias(
        "kept_file_id"
    )
    occurrences = events.groupBy("seed", "event_id").agg(
        earliest_file_id, F.count("*").alias("holders")
    )
    shared_events = skewed_join(
        events, occurrences.filter(F.col("holders") > 1), ["seed", "event_id"]
    )
    duplicates = shared_events.filter(F.col("file_id") != F.col("kept_file_id"))

    cells = production.event_cells(LARGE_S2_GRID).join(
        duplicates.hint("merge"), EVENT_KEY, "left_anti"
    )
    statistics = cell_statistics(production.pmt_light(cells)).drop("std_light")
    return with_centres(statistics, LARGE_S2_GRID)


def fill_table_holes(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Build the table within the active radius, imputing empty cells from their neighbours."""
    grid = LARGE_S2_GRID
    production = Production.of(Tables(spark, data_dir), LARGE_S2)
    observed = cell_statistics(production.samples(grid)).withColumnRenamed(
        "mean_light", "light"
    )
    cells = densify(observed, grid, groups=production.pmts.table.select("sensor_id"))
    return with_centres(
        fill_holes(cells.filter(grid.within(LARGE.active_radius)), grid), grid
    )


def approx_charge_quantiles(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles per PMT and cell using mergeable sketches."""
    production = Production.of(Tables(spark, data_dir), LARGE_S2)
    points = assign_grid_cells(production.points(), LARGE_S2_GRID)
    cells = (
        production.pmt_light(points, join=repeat_for_points)
        .groupBy("cell", "sensor_id")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx(
                "light", list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("at"),
        )
    )
    quantiles = [
        F.col("at")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return cells.select("sensor_id", *LARGE_S2_GRID.centres(), "n", *quantiles)


def bootstrap_cell_errors(
    spark: SparkSession, data_dir: TableSource, resamples: int = 400
) -> DataFrame:
    """Estimate the uncertainty of each cell's mean total light by bootstrapping its events.

    PMT responses within an event are correlated, so their percent errors cannot simply be added.
    """
    production = Production.of(Tables(spark, data_dir), LARGE_S2)
    samples = production.total_light(production.event_cells(LARGE_S2_GRID))
    return with_centres(
        bootstrap_mean(samples, ["cell"], EVENT_KEY, resamples), LARGE_S2_GRID
    )
