"""Jobs that measure the spatial coverage of the simulation and find undersampled regions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.functions.numeric import is_finite
from lumigrid.operators import spatial
from lumigrid.operators.cells import densify, with_centres
from lumigrid.operators.events import assign_grid_cells
from lumigrid.operators.moments import mean_light, partial_moments
from lumigrid.operators.runs import first_files
from lumigrid.plans.light_tables import table_statistics
from lumigrid.plans.production import Production
from lumigrid.session import materialize
from lumigrid.settings import LARGE, LARGE_S1, LARGE_S2
from lumigrid.sources.tables import TableSource, Tables


def emission_centroid(
    spark: SparkSession, data_dir: TableSource, quick_look: int = 501
) -> DataFrame:
    """Return each production's mean emission point over all files and the first ``quick_look``."""
    tables = Tables(spark, data_dir)
    files = tables["run_files"]
    scoped_files = files.withColumn("scope", F.lit("all")).union(
        first_files(files, quick_look).withColumn("scope", F.lit(f"first_{quick_look}"))
    )
    file_sums = (
        tables["particles"]
        .filter(is_finite("initial_x") & is_finite("initial_y"))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n"),
            F.sum("initial_x").alias("x"),
            F.sum("initial_y").alias("y"),
        )
    )
    return (
        scoped_files.join(file_sums, "file_id", "left")
        .groupBy("production", "scope")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("point_count"),
            F.try_divide(F.sum("x"), F.sum("n")).alias("mean_x"),
            F.try_divide(F.sum("y"), F.sum("n")).alias("mean_y"),
        )
    )


def _s1_occupancy(tables: Tables) -> DataFrame:
    points = assign_grid_cells(Production.of(tables, LARGE_S1).points(), LARGE_S1.grid)
    counts = points.groupBy("cell").agg(
        F.count("*").alias("point_count"),
        F.count_distinct("file_id").alias("file_count"),
    )
    return densify(counts, LARGE_S1.grid).fillna(0, ["point_count", "file_count"])


def voxel_occupancy(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Count the emission points and distinct runs in every voxel of the large S1 grid."""
    is_active = LARGE_S1.grid.within(LARGE.active_radius)
    voxels = _s1_occupancy(Tables(spark, data_dir)).withColumn("in_active", is_active)
    return with_centres(voxels, LARGE_S1.grid)


def coverage_regions(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Split the active S1 volume into connected regions with and without emission points."""
    grid = LARGE_S1.grid
    is_covered = (F.col("point_count") > 0).alias("covered")
    voxels = materialize(
        _s1_occupancy(Tables(spark, data_dir)).select("cell", is_covered)
    )
    active_voxels = voxels.filter(grid.within(LARGE.active_radius))
    return with_centres(
        spatial.label_connected_regions(active_voxels, grid, "covered"), grid
    )


def simulation_top_up(
    spark: SparkSession, data_dir: TableSource, goal_percent: float = 1.0
) -> DataFrame:
    """Return each S2 cell's worst percent error of the mean and the events needed for the goal."""
    spread = F.when(F.col("mean_light") > 0, F.col("spread"))
    cells = (
        table_statistics(Tables(spark, data_dir), LARGE_S2)
        .groupBy("cell")
        .agg(
            F.count(spread).alias("pmt_count"),
            F.max(spread / F.sqrt("n")).alias("worst_error"),
            F.max(F.pow(spread / goal_percent, 2)).alias("events_needed"),
        )
    )
    return with_centres(cells, LARGE_S2.grid)


def adaptive_grid(
    spark: SparkSession, data_dir: TableSource, capacity: int = 40, max_depth: int = 10
) -> DataFrame:
    """Map total S2 light on a quadtree, splitting cells with more than ``capacity`` points."""
    x_axis = LARGE_S2.grid.x
    leaf_grid = spatial.quadtree_leaf_grid(
        x_axis.low, x_axis.high - x_axis.low, max_depth
    )
    production = Production.of(Tables(spark, data_dir), LARGE_S2)
    moments = partial_moments(
        production.total_light(production.event_cells(leaf_grid)), ["cell"]
    )
    cells = spatial.adaptive_cells(moments, leaf_grid, capacity)
    return cells.select("x", "y", "depth", "n", mean_light())
