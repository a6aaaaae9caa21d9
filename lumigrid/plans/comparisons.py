"""Jobs that validate earlier releases and compare them with the current runs."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumigrid.distribution import lookup
from lumigrid.functions.aggregates import vector_sum
from lumigrid.functions.numeric import array_sum, finite_or_zero
from lumigrid.operators import inspection
from lumigrid.operators.cells import sensor_columns, unpivot, with_centres
from lumigrid.operators.events import attach_position
from lumigrid.operators.runs import union_tables
from lumigrid.operators.spatial import interpolate
from lumigrid.plans.light_tables import table_statistics
from lumigrid.plans.production import Production
from lumigrid.session import materialize
from lumigrid.settings import LARGE, LARGE_S2, LARGE_S2_GRID
from lumigrid.sources.schemas import EVENT_KEY
from lumigrid.sources.tables import TableSource, Tables

_ENTRY_KEYS = ["sensor_id", "x", "y"]


def released_entries(tables: Tables) -> DataFrame:
    """Unpivot the finite values of the released S2 table into ``old_light`` per PMT, x and y."""
    released = tables["old_light_table"]
    return unpivot(
        released, ["x", "y"], "sensor_id", "old_light", sensor_columns(LARGE)
    )


def _new_entries(tables: Tables) -> DataFrame:
    cells = with_centres(table_statistics(tables, LARGE_S2), LARGE_S2_GRID)
    return cells.select(*_ENTRY_KEYS, F.col("mean_light").alias("new_light"))


def check_stored_products(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Profile the value range and missing values of every column in the released products."""
    tables = Tables(spark, data_dir)
    profiles = union_tables(
        inspection.column_profile(tables[name]).select(
            F.lit(name).alias("product"), "*"
        )
        for name in ("old_light_table", "old_psf")
    )
    is_complete = F.max("missing").over(Window.partitionBy("product")) == 0
    return profiles.withColumn("product_complete", is_complete)


def edges_from_centres(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Infer the bin edges of the delivered sums and the released table from their bin centres."""
    tables = Tables(spark, data_dir)
    signals = tables["moment_batches"].select(
        "batch_id", F.col("signal_type").alias("source")
    )
    delivered = lookup(tables["moment_rows"], signals, "batch_id")
    released = tables["old_light_table"].select(
        "x", "y", F.lit("old_light_table").alias("source")
    )
    points = union_tables([delivered, released])
    centres = inspection.distinct_axis_values(points, ["source"], ["x", "y", "z"])
    return inspection.bin_edges(centres, ["source", "axis"])


def compare_distributions(
    spark: SparkSession, data_dir: TableSource, bins: int = 100
) -> DataFrame:
    """Return per-PMT density histograms of the values in the new and released S2 tables."""
    tables = Tables(spark, data_dir)
    old_df = released_entries(tables).withColumnRenamed("old_light", "value")
    new_df = _new_entries(tables).withColumnRenamed("new_light", "value")
    return inspection.shared_bin_histograms(old_df, new_df, "sensor_id", bins)


def table_version_diff(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Diff the new and released S2 tables with a full outer join, keeping unmatched entries."""
    tables = Tables(spark, data_dir)
    status = (
        F.when(F.col("old_light").isNull(), "new_only")
        .when(F.col("new_light").isNull(), "old_only")
        .otherwise("both")
    )
    entries = _new_entries(tables).join(released_entries(tables), _ENTRY_KEYS, "full")
    return entries.withColumns(
        {"status": status, "ratio": F.try_divide("new_light", "old_light")}
    )


def interpolated_lookup(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Compare each large S2 event's total light with the released table's interpolated value."""
    tables = Tables(spark, data_dir)
    production = Production.of(tables, LARGE_S2)
    events = production.total_light(production.single_points())
    interpolated = interpolate(
        events, tables["old_light_table"], LARGE_S2_GRID, "pmt_total"
    )
    ratio = F.try_divide("light", "expected").alias("ratio")
    return interpolated.select(*EVENT_KEY, "light", "expected", ratio)


def gain_fit(
    spark: SparkSession, data_dir: TableSource, iterations: int = 10
) -> DataFrame:
    """Fit the current S2 light as the released table times a per-run scale and a per-PMT gain.

    Scales and gains are updated alternately. Samples are read once and reduced to one row per run;
    each iteration is a single aggregation over those rows that returns one value per PMT.
    """
    runs = materialize(_light_by_run(Tables(spark, data_dir)))
    gains = np.ones(len(LARGE.pmt_ids))
    for _ in range(iterations - 1):
        for row in _estimate_gains(runs, _estimate_run_scale(gains)).collect():
            gains[row.place] = row.factor
    scale = _estimate_run_scale(gains)
    sensor_id = F.lit(np.array(LARGE.pmt_ids))[F.col("place")]
    return runs.select(
        F.lit("file").alias("kind"),
        F.col("file_id").alias("subject_id"),
        scale.alias("factor"),
    ).union(_estimate_gains(runs, scale).select(F.lit("pmt"), sensor_id, "factor"))


def _light_by_run(tables: Tables) -> DataFrame:
    """Sum each PMT's ``observed`` and ``released`` light for every run with a valid sample."""
    production = Production.of(tables, LARGE_S2)
    grid = LARGE_S2_GRID
    values = F.array(*map(finite_or_zero, sensor_columns(LARGE).values())).alias("old")
    released = (
        tables["old_light_table"].filter(grid.is_centre()).select(grid.cell(), values)
    )
    events = attach_position(
        production.vectors(production.pmts, LARGE.pmt_ids), production.event_cells(grid)
    )

    def sum_per_pmt(light_expr: str) -> Column:
        element_expr = (
            "if(charges[{i}] > 0 AND old[{i}] > 0, copies * (" + light_expr + "), 0d)"
        )
        return vector_sum(element_expr, len(LARGE.pmt_ids))

    return (
        lookup(events, released, "cell", at_most=grid.size)
        .groupBy("file_id")
        .agg(
            sum_per_pmt("charges[{i}] / nphotons").alias("observed"),
            sum_per_pmt("old[{i}]").alias("released"),
        )
        .filter(F.array_max("observed") > 0)
    )


def _estimate_run_scale(gains: np.ndarray) -> Column:
    """Estimate a run's scale factor, given the PMT gains."""
    predicted = F.zip_with("released", F.lit(gains), lambda light, gain: light * gain)
    return array_sum("observed") / array_sum(predicted)


def _estimate_gains(runs: DataFrame, scale: Column) -> DataFrame:
    """Estimate the gain for each PMT index (``place``) that has samples, given the run scales."""
    pmts = F.posexplode(F.arrays_zip("observed", "released")).alias("place", "pmt")
    return (
        runs.withColumn("scale", scale)
        .select("scale", pmts)
        .filter(F.col("pmt.observed") > 0)
        .groupBy("place")
        .agg(
            (F.sum("pmt.observed") / F.expr("sum(scale * pmt.released)")).alias(
                "factor"
            )
        )
    )
