"""Data quality checks for sensors and readings: charge accounting, timing and sensor health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.distribution import is_broadcastable, lookup
from lumigrid.functions.aggregates import id_bitmap_agg, id_bitmap_bucket, total_charge
from lumigrid.functions.dates import week_start
from lumigrid.functions.numeric import is_finite, planar_distance
from lumigrid.operators.events import (
    attach_position,
    event_charge,
    select_event_readings,
    events_per_file,
    response_counts,
)
from lumigrid.operators.ordered import running_total
from lumigrid.operators.runs import FileSet
from lumigrid.operators.sensors import canonicalize_sensor_ids
from lumigrid.plans.production import Production
from lumigrid.session import materialize, new_output_path
from lumigrid.settings import LARGE_S2, TIME_BIN_NS
from lumigrid.sources.schemas import EVENT_KEY
from lumigrid.sources.tables import TableSource, Tables
from lumigrid.sources.versions import VersionedFolder

_SENSOR_KEYS = ["detector", "sensor_id"]

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_PRECISION = 14


def brightest_event_response(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Return all readings of the event with the highest total charge in each production."""
    tables = Tables(spark, data_dir)
    readings = tables["sns_response"]
    events = FileSet(tables["run_files"]).label(event_charge(readings), "production")
    brightest = events.groupBy("production").agg(
        F.min(F.struct(-F.col("charge"), *EVENT_KEY)).alias("event"),
        F.max("charge").alias("event_charge"),
    )
    top_events = brightest.select(
        "production", "event.file_id", "event.event_id", "event_charge"
    )
    response = select_event_readings(readings, materialize(top_events))
    return response.select("production", *readings.columns, "event_charge")


def charge_accounting(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Summarize large S2 readings by outcome: used in the light table, or the exclusion reason."""
    tables = Tables(spark, data_dir)
    production = Production.of(tables, LARGE_S2)
    listing = production.listing
    sensor_kinds = (
        tables["sensors"]
        .filter(F.col("detector") == production.detector.name)
        .select("sensor_id", (F.col("kind") == "PMT").alias("is_pmt"))
    )

    def aggregate_by_event_and_kind(df: DataFrame) -> DataFrame:
        grouped = lookup(df, sensor_kinds, "sensor_id", "left").groupBy(
            *EVENT_KEY, "is_pmt"
        )
        return grouped.agg(F.count("*").alias("row_count"), total_charge())

    readings = listing.reduce(tables["sns_response"], aggregate_by_event_and_kind)
    on_grid = (F.count_if(LARGE_S2.grid.contains("initial_")) > 0).alias("on_grid")
    particles = listing.reduce(
        tables["particles"], lambda df: df.groupBy(EVENT_KEY).agg(on_grid)
    )
    outcome = (
        F.when(F.col("nphotons").isNull(), "no_photons")
        .when(F.col("is_pmt").isNull(), "unknown_sensor")
        .when(~F.col("is_pmt"), "not_pmt")
        .when(F.col("on_grid").isNull(), "no_particle")
        .when(~F.col("on_grid"), "off_grid")
        .otherwise("used")
    )
    return (
        attach_position(readings, particles, "left")
        .transform(lookup, production.runs, "file_id", "left", at_most=listing.size)
        .groupBy(outcome.alias("fate"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count_distinct(*EVENT_KEY).alias("event_count"),
            F.sum("charge").alias("charge"),
        )
    )


def sensor_position_audit(
    spark: SparkSession, data_dir: TableSource, tolerance: float = 0.01
) -> DataFrame:
    """Count each run's sensors that are uncatalogued or offset by more than ``tolerance``."""
    tables = Tables(spark, data_dir)
    catalogue = tables["sensors"].select(*_SENSOR_KEYS, "sensor_x", "sensor_y")
    offset = planar_distance("x", "y", "sensor_x", "sensor_y")
    displacement = F.when(
        is_finite("x") & is_finite("y") & (offset > tolerance), offset
    )
    bitmaps = {
        "sensor_count": id_bitmap_agg("sensor_id"),
        "unknown_sensors": id_bitmap_agg("sensor_id", F.col("sensor_x").isNull()),
        "moved_sensors": id_bitmap_agg("sensor_id", displacement.isNotNull()),
    }
    bitmap_aggs = [bitmap.alias(name) for name, bitmap in bitmaps.items()]
    distinct_counts = [F.sum(F.bit_count(name)).alias(name) for name in bitmaps]

    def audit_positions(positions: DataFrame) -> DataFrame:
        return (
            lookup(positions, catalogue, _SENSOR_KEYS, "left")
            .groupBy("file_id", id_bitmap_bucket("sensor_id"))
            .agg(*bitmap_aggs, F.max(displacement).alias("moved"))
            .groupBy("file_id")
            .agg(*distinct_counts, F.max("moved").alias("max_offset"))
        )

    return FileSet(tables["run_files"]).reduce_labelled(
        tables["sns_positions"], "detector", audit_positions
    )


def sensor_occupancy(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Compute each catalogued sensor's response rate per production, to find dead or noisy ones."""
    tables = Tables(spark, data_dir)
    listing = FileSet(tables["run_files"])
    readings = tables["sns_response"]
    group_cols = ["detector", "production"]
    metrics = {
        "reading_count": F.sum,
        "event_count": F.sum,
        "most_readings": F.max,
        "charge": F.sum,
    }
    responses = listing.label(response_counts(readings), *group_cols).groupBy(
        *group_cols, "sensor_id"
    )
    responses = responses.agg(
        *(agg_fn(name).alias(name) for name, agg_fn in metrics.items())
    )
    totals = listing.files.join(events_per_file(readings), "file_id", "left").groupBy(
        group_cols
    )
    return (
        totals.agg(F.sum("events").alias("events"))
        .join(tables["sensors"].select(*_SENSOR_KEYS, "kind"), "detector")
        .join(responses, [*group_cols, "sensor_id"], "left")
        .fillna(0, list(metrics))
        .withColumn("occupancy", F.try_divide("event_count", "events"))
        .select(*group_cols, "sensor_id", "kind", *metrics, "occupancy")
    )


def arrival_time_profile(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Return each time bin's charge and cumulative share, per production and sensor kind."""
    tables = Tables(spark, data_dir)
    group_cols = ["production", "kind"]
    per_file = (
        canonicalize_sensor_ids(tables["sns_response"], tables["sensors"])
        .filter(F.col("time_bin").isNotNull())
        .groupBy("file_id", "sensor_id", "time_bin")
        .agg(F.count("*").alias("readings"), total_charge())
    )
    time_bins = (
        FileSet(tables["run_files"])
        .label(per_file, "detector", "production")
        .transform(
            lookup, tables["sensors"].select(*_SENSOR_KEYS, "kind"), _SENSOR_KEYS
        )
        .groupBy(*group_cols, "time_bin")
        .agg(F.sum("readings").alias("reading_count"), total_charge())
    )
    return running_total(time_bins, group_cols, ["time_bin"], F.col("charge")).select(
        *group_cols,
        "time_bin",
        (F.col("time_bin") * TIME_BIN_NS).alias("start_ns"),
        "reading_count",
        "charge",
        F.try_divide("running_total", "group_total").alias("cumulative_share"),
    )


def build_weekly_sketches(tables: Tables) -> DataFrame:
    """Build a HyperLogLog sketch of event ids per sensor, production and week.

    Raw readings are never shuffled: if the file listing is too large to broadcast, they are
    pre-aggregated into per-file sketches before the join.
    """
    files = FileSet(
        tables["run_files"].withColumn("week_start", week_start(F.col("arrived_at")))
    )
    readings = tables["sns_response"]
    group_cols = ["week_start", "production"]
    aggs = [
        F.count("*").alias("reading_count"),
        F.hll_sketch_agg("event_id", _HLL_PRECISION).alias("events"),
    ]
    if is_broadcastable(files.size):
        return (
            files.label(readings, *group_cols)
            .groupBy("sensor_id", *group_cols)
            .agg(*aggs)
        )
    per_file = files.label(
        readings.groupBy("file_id", "sensor_id").agg(*aggs), *group_cols
    )
    return per_file.groupBy("sensor_id", *group_cols).agg(
        F.sum("reading_count").alias("reading_count"),
        F.hll_union_agg("events").alias("events"),
    )


def approx_sensor_reach(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Write weekly sketches and merge them to estimate each sensor's distinct event count."""
    folder = VersionedFolder(
        spark, f"{output_dir or new_output_path(spark)}/sensor_reach"
    )
    folder.commit({"sketches": build_weekly_sketches(Tables(spark, data_dir))})
    return (
        folder.read("sketches")
        .groupBy("production", "sensor_id")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.hll_sketch_estimate(F.hll_union_agg("events")).alias("approx_events"),
        )
    )
