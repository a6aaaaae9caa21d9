"""Jobs that process partial sums of archived runs, delivered in batches by upstream tasks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumigrid.distribution import lookup, split_by_id_range
from lumigrid.functions.aggregates import id_bitmap_agg, id_bitmap_bucket
from lumigrid.functions.binning import Axis, Grid
from lumigrid.functions.numeric import is_finite
from lumigrid.operators.cells import SENSOR_CELL_KEYS, with_centres
from lumigrid.operators.moments import (
    MOMENT_COLUMNS,
    current_batches,
    mean_light,
    merge_moments,
    partial_moments,
    populated_cells,
)
from lumigrid.operators.runs import union_tables
from lumigrid.operators.sensors import filter_by_sensors, load_sensors
from lumigrid.plans.production import Production, table_samples
from lumigrid.plans.two_step import merge_cell_moments, build_dense_product
from lumigrid.session import map_concurrently, materialize, new_output_path
from lumigrid.settings import LARGE_S2, TWO_STEP_S1, TWO_STEP_S2, LightTableSettings
from lumigrid.sources.keyed_store import KeyedStore
from lumigrid.sources.products import Product, read_product, write_product
from lumigrid.sources.tables import TableSource, Tables

VOXEL_KEYS = ["sensor_id", "x", "y", "z"]


def current_moment_rows(tables: Tables, settings: LightTableSettings) -> DataFrame:
    """Return the rows for the detector's PMTs from the current batches of the table's signal."""
    batches = tables["moment_batches"]
    current = current_batches(batches).filter(F.col("signal_type") == settings.signal)
    pmts = load_sensors(tables["sensors"], settings.detector.name, "PMT")
    rows = filter_by_sensors(tables["moment_rows"], pmts)
    return lookup(rows, current, "batch_id", "left_semi", at_most=batches.count())


def delivered_moments(tables: Tables, settings: LightTableSettings) -> DataFrame:
    """Merge the current sums per PMT and cell, excluding rows that are off the table's grid."""
    rows = current_moment_rows(tables, settings)
    return merge_cell_moments(rows.filter(settings.table_grid.is_centre()), settings)


def _versioned_batches(tables: Tables, signal: str) -> DataFrame:
    current = current_batches(tables["moment_batches"]).filter(
        F.col("signal_type") == signal
    )
    return current.fillna("unknown", ["sim_version"])


def _build_lineage(
    rows: DataFrame, batches: DataFrame, grid: Grid, last_version: str
) -> DataFrame:
    """Count the batches, events and entries each simulator version contributed to a product."""
    keys = ["signal_type", "sim_version"]
    n = F.col("n")
    entries = lookup(rows, batches.select("batch_id", *keys), "batch_id")
    entries = entries.groupBy(*keys, "sensor_id", grid.cell())
    entries = entries.agg(
        F.sum(n).alias("n"), F.bool_or(n > 0).alias("filled")
    ).groupBy(keys)
    entry_totals = entries.agg(
        F.sum(n).alias("n"), F.count_if("filled").alias("entry_count")
    )
    batch_counts = batches.groupBy(keys).agg(F.count("*").alias("batch_count"))
    lineage = batch_counts.join(entry_totals, keys, "left").fillna(0)
    return lineage.withColumn("in_config", F.col("sim_version") == last_version)


def publish_merged_tables(
    tables: Tables, settings: LightTableSettings, path: str, with_lineage: bool = False
) -> None:
    """Publish dense light and error tables, writing off-grid rows to ``quarantine``.

    The config records the simulator version of the batch with the highest task id. If
    ``with_lineage`` is set, a ``lineage`` member reports each version's contribution.
    """
    rows = current_moment_rows(tables, settings)
    is_on_grid = settings.table_grid.is_centre()
    batches = _versioned_batches(tables, settings.signal)
    last_batch = batches.orderBy(F.desc("task_id")).select("sim_version").first()
    last_version = last_batch.sim_version if last_batch else "unknown"
    reports = {"quarantine": rows.filter(~is_on_grid)}
    rows = rows.filter(is_on_grid)
    if with_lineage:
        reports["lineage"] = _build_lineage(
            rows, batches, settings.table_grid, last_version
        )
    merged = merge_cell_moments(rows, settings)
    product_settings = settings.with_config(sim_version=last_version)
    write_product(
        tables.spark, path, build_dense_product(merged, product_settings, reports)
    )


def merged_product_lineage(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Publish the merged S1 and S2 products, and return their lineage by simulator version."""
    tables = Tables(spark, data_dir)
    base_dir = output_dir or new_output_path(spark)

    def publish(settings: LightTableSettings) -> DataFrame:
        path = _merged_path(base_dir, settings)
        publish_merged_tables(tables, settings, path, with_lineage=True)
        return read_product(spark, path, "lineage")

    return union_tables(map_concurrently(spark, publish, [TWO_STEP_S1, TWO_STEP_S2]))


def _merged_path(output_dir: str, settings: LightTableSettings) -> str:
    return f"{output_dir}/merged_light_table_{settings.signal.lower()}"


def _publish_and_read_merged(
    tables: Tables, settings: LightTableSettings, member: str, output_dir: str | None
) -> DataFrame:
    path = _merged_path(output_dir or new_output_path(tables.spark), settings)
    publish_merged_tables(tables, settings, path)
    return read_product(tables.spark, path, member)


def merged_light_table_s2(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Merge the delivered S2 sums over all depths, publish them and return the light table."""
    return _publish_and_read_merged(
        Tables(spark, data_dir), TWO_STEP_S2, "table", output_dir
    )


def merged_error_table_s2(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Merge the delivered S2 sums over all depths, publish them and return the error table."""
    return _publish_and_read_merged(
        Tables(spark, data_dir), TWO_STEP_S2, "error", output_dir
    )


def merged_light_table_s1(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Merge the delivered S1 sums per voxel, publish them and return the light table."""
    return _publish_and_read_merged(
        Tables(spark, data_dir), TWO_STEP_S1, "table", output_dir
    )


def merged_error_table_s1(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Merge the delivered S1 sums per voxel, publish them and return the error table."""
    return _publish_and_read_merged(
        Tables(spark, data_dir), TWO_STEP_S1, "error", output_dir
    )


def upsert_batches(
    store: KeyedStore, batches: DataFrame, moment_rows: DataFrame
) -> None:
    """Upsert batches into a store keyed by task, ignoring any not newer than the stored batch."""
    updates = current_batches(batches)
    if not store.is_empty():
        stored = store.entries()
        updates = current_batches(batches.unionByName(stored)).join(
            stored, "batch_id", "left_anti"
        )
    updates = materialize(updates)
    count, min_id, max_id = updates.agg(
        F.count("*"), F.min("batch_id"), F.max("batch_id")
    ).first()
    if count == 0 and not store.is_empty():
        return
    batch_metadata = updates.select("batch_id", "task_id", "signal_type")
    rows = moment_rows.filter(F.col("batch_id").between(min_id, max_id))
    rows = lookup(rows, batch_metadata, "batch_id", at_most=count)
    store.put(
        updates,
        merge_moments(rows, ["task_id", *VOXEL_KEYS, "batch_id", "signal_type"]),
    )


def upsert_moment_batches(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    loads: int = 2,
) -> DataFrame:
    """Upsert the delivered sums into the per-task store, in ``loads`` commits by ascending id."""
    tables = Tables(spark, data_dir)
    store = KeyedStore(
        spark, f"{output_dir or new_output_path(spark)}/task_moments", "task_id"
    )
    for batches in split_by_id_range(tables["moment_batches"], "batch_id", loads):
        upsert_batches(store, batches, tables["moment_rows"])
    return store.rows()


def audit_moment_batches(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Report whether each batch is current, and how many of its rows fail each quality check."""
    tables = Tables(spark, data_dir)
    n, sum_q, sum_q2 = (F.col(name) for name in MOMENT_COLUMNS)
    is_complete = is_finite("sum_q") & is_finite("sum_q2")
    # Variance cannot be negative. The tolerance allows for rounding in the stored sums.
    is_invalid = (n < 0) | (n * sum_q2 < 0.999 * (sum_q * sum_q))
    metrics = {
        "row_count": F.count("*"),
        "off_grid_rows": F.count_if(~TWO_STEP_S2.table_grid.is_centre()),
        "missing_rows": F.count_if(~is_complete),
        "impossible_rows": F.count_if(is_complete & is_invalid),
        "repeated_rows": F.count("*") - F.bit_count(id_bitmap_agg("sensor_id")),
    }
    batch_metrics = (
        tables["moment_rows"]
        .groupBy("batch_id", "x", "y", "z", id_bitmap_bucket("sensor_id"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .groupBy("batch_id")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    batches = tables["moment_batches"]
    current = current_batches(batches).select(
        "batch_id", F.lit(True).alias("is_current")
    )
    flagged = batches.select("batch_id").join(current, "batch_id", "left")
    return (
        flagged.join(batch_metrics, "batch_id", "left")
        .fillna(False)
        .fillna(0, list(metrics))
    )


def preview_cells(
    spark: SparkSession, data_dir: TableSource, count: int = 10
) -> DataFrame:
    """Return the first ``count`` populated cells of the merged S2 sums, with the total count."""
    merged = delivered_moments(Tables(spark, data_dir), TWO_STEP_S2)
    cells = materialize(populated_cells(merged))
    first_cells = cells.orderBy(SENSOR_CELL_KEYS).limit(count)
    preview = first_cells.select(
        F.row_number().over(Window.orderBy(SENSOR_CELL_KEYS)).alias("row_no"),
        *SENSOR_CELL_KEYS,
        "n",
        mean_light(),
        F.lit(cells.count()).cast("long").alias("populated_cells"),
    )
    return with_centres(preview, TWO_STEP_S2.table_grid)


def coarsen_moments(
    spark: SparkSession, data_dir: TableSource, widths: tuple[int, ...] = (20, 40, 100)
) -> DataFrame:
    """Rebin the delivered S2 sums at each cell width, trading resolution for events per cell."""
    fine_grid = TWO_STEP_S2.table_grid
    coarse_cells = []
    for width in widths:
        if width % fine_grid.x.width:
            raise ValueError(
                f"cells of {fine_grid.x.width} mm cannot be merged into {width} mm"
            )
        coarse_axis = Axis.covering(fine_grid.x.low, fine_grid.x.high, width)
        centres = [coarse_axis.bin_centre(name).alias(name) for name in "xy"]
        coarse_cells.append(F.struct(F.lit(width).alias("cell_width"), *centres))
    cells = with_centres(
        delivered_moments(Tables(spark, data_dir), TWO_STEP_S2), fine_grid
    )
    rebinned = cells.select(
        "sensor_id", *MOMENT_COLUMNS, F.inline(F.array(*coarse_cells))
    )
    merged = merge_moments(rebinned, ["cell_width", "sensor_id", "x", "y"])
    return merged.filter(F.col("n") > 0).select("*", mean_light())


def combined_light_table(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Publish one S2 table from the archived sums and the current runs, weighted by event count."""
    tables = Tables(spark, data_dir)
    new = partial_moments(
        table_samples(Production.of(tables, LARGE_S2), LARGE_S2), SENSOR_CELL_KEYS
    )
    stored = delivered_moments(tables, LARGE_S2)
    moments = new.withColumn("new_n", F.col("n")).union(
        stored.withColumn("new_n", F.lit(0))
    )
    totals = moments.groupBy(SENSOR_CELL_KEYS).agg(
        *(F.sum(c).alias(c) for c in ("n", "new_n", "sum_q"))
    )
    combined = totals.filter(F.col("n") > 0).select(
        *SENSOR_CELL_KEYS,
        "new_n",
        (F.col("n") - F.col("new_n")).alias("stored_n"),
        mean_light(),
    )
    table = with_centres(combined, LARGE_S2.table_grid)
    path = f"{output_dir or new_output_path(spark)}/combined_light_table"
    write_product(
        spark, path, Product({"table": table}, ["sensor_id", "x", "y"], LARGE_S2.config)
    )
    return read_product(spark, path)
