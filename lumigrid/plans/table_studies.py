"""Diagnostic jobs for validating the values in the light tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.distribution import lookup
from lumigrid.functions.binning import Axis
from lumigrid.functions.numeric import EMISSION_RADIUS
from lumigrid.operators.cells import (
    SENSOR_CELL_KEYS,
    count_distinct_per_cell,
    cell_statistics,
    densify,
    with_centres,
)
from lumigrid.operators.events import assign_grid_cells
from lumigrid.operators.inspection import weighted_histogram2d
from lumigrid.operators.moments import mean_light, merge_moments, partial_moments
from lumigrid.operators.sensors import SensorSet, join_sensor_positions
from lumigrid.plans.light_tables import table_statistics
from lumigrid.plans.production import Production, deduplicate_with_counts
from lumigrid.session import materialize
from lumigrid.settings import LARGE_S1, LARGE_S2, SMALL_S1
from lumigrid.sources.tables import TableSource, Tables

_PROFILE_RADIUS = Axis.covering(0, 500, 50)
_PROFILE_HEIGHT = Axis.covering(0, 1200, 100)


def cell_distinct_charges(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Count samples and distinct values per large S1 entry; low cardinality indicates duplicate data."""
    samples = Production.of(Tables(spark, data_dir), LARGE_S1).samples(LARGE_S1.grid)
    return with_centres(count_distinct_per_cell(samples), LARGE_S1.grid)


def sensor_slice(
    spark: SparkSession,
    data_dir: TableSource,
    sensor_id: int = 4,
    height: float | None = 170.0,
) -> DataFrame:
    """Return one PMT's large S1 map and position for the z layer at ``height`` (all layers if None)."""
    grid = LARGE_S1.grid
    production = Production.of(Tables(spark, data_dir), LARGE_S1)
    pmt = SensorSet(production.pmts.table.filter(F.col("sensor_id") == sensor_id))
    in_layer = (
        None
        if height is None
        else grid.z.index("initial_z") == grid.z.index(f"{height}d")
    )
    samples = production.pmt_light(production.event_cells(grid, in_layer), pmt)
    cells = join_sensor_positions(cell_statistics(samples), pmt)
    return cells.select(*grid.centres(), "mean_light", "sensor_x", "sensor_y")


def projected_sensor_map(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Sum the small S1 light and error tables over z, for every combination of observed PMT, x and y."""
    plane = SMALL_S1.grid.plane
    voxels = with_centres(
        table_statistics(Tables(spark, data_dir), SMALL_S1), SMALL_S1.grid
    )
    voxels = voxels.withColumnsRenamed(
        {"mean_light": "light_sum", "spread": "error_sum"}
    )
    sum_columns = ["light_sum", "error_sum"]
    histogram = weighted_histogram2d(
        materialize(voxels), ["sensor_id"], plane, sum_columns
    )
    occupied = with_centres(histogram, plane)
    dense = densify(histogram, plane, groups=histogram.select("sensor_id").distinct())
    projected = with_centres(dense.fillna(0.0, sum_columns), plane)
    for axis_name in plane.axes:
        projected = projected.join(
            occupied.select(axis_name).distinct(), axis_name, "left_semi"
        )
    return projected.select(occupied.columns)


def silent_sensor_bias(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Compare each large S2 table mean with the mean that treats missing readings as 0."""
    grid = LARGE_S2.grid
    production = Production.of(Tables(spark, data_dir), LARGE_S2)
    point_counts = assign_grid_cells(production.points(), grid).groupBy("cell").count()
    moments = partial_moments(production.samples(grid), SENSOR_CELL_KEYS)
    cells = (
        densify(moments, grid, groups=production.pmts.table.select("sensor_id"))
        .transform(lookup, point_counts, "cell", at_most=grid.size)
        .fillna(0, ["n", "sum_q"])
    )
    return cells.select(
        "sensor_id",
        *grid.centres(),
        F.col("count").alias("point_count"),
        "n",
        mean_light().alias("mean_seen"),
        (F.col("sum_q") / F.col("count")).alias("mean_all"),
    )


def light_yield_profile(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Aggregate the large detector's total S1 light by emission radius and height."""
    production = Production.of(Tables(spark, data_dir), LARGE_S1)
    in_range = _PROFILE_RADIUS.contains(EMISSION_RADIUS) & _PROFILE_HEIGHT.contains(
        "initial_z"
    )
    points = deduplicate_with_counts(
        production.points().filter(in_range),
        _PROFILE_RADIUS.bin_centre(EMISSION_RADIUS).alias("radius"),
        _PROFILE_HEIGHT.bin_centre("initial_z").alias("z"),
    )
    return cell_statistics(production.total_light(points), ["radius", "z"]).drop(
        "spread"
    )


def table_closure_by_run(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Compare each large S2 run's observed light with the leave-one-out prediction from other runs.

    A ratio far from 1 indicates an incorrect photon count. Leave-one-out sums are derived by
    subtracting each run's sums from the totals, so the table is built once rather than per run.
    """
    grid = LARGE_S2.grid
    production = Production.of(Tables(spark, data_dir), LARGE_S2)
    run_moments = materialize(
        partial_moments(production.samples(grid), ["file_id", *SENSOR_CELL_KEYS])
    )
    totals = merge_moments(run_moments, SENSOR_CELL_KEYS).select(
        *SENSOR_CELL_KEYS, F.col("n").alias("all_n"), F.col("sum_q").alias("all_sum_q")
    )
    n, sum_q = F.col("n"), F.col("sum_q")
    leave_one_out_mean = (F.col("all_sum_q") - sum_q) / (F.col("all_n") - n)
    return (
        lookup(
            run_moments,
            totals,
            SENSOR_CELL_KEYS,
            at_most=grid.size * production.pmts.size,
        )
        .filter(F.col("all_n") > n)
        .groupBy("file_id")
        .agg(
            F.sum(n).alias("n"),
            F.sum(sum_q).alias("observed"),
            F.sum(n * leave_one_out_mean).alias("expected"),
        )
        .withColumn("ratio", F.try_divide("observed", "expected"))
    )
