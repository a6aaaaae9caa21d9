"""Data quality checks on a production's runs: settings, event ids and completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.distribution import lookup, skewed_join
from lumigrid.functions import text
from lumigrid.operators import id_ranges
from lumigrid.operators.events import event_presence
from lumigrid.operators.runs import (
    EVENTS_KEY,
    SEED_KEY,
    FileSet,
    numeric_setting,
    parse_run_params,
    photon_counts,
    union_tables,
)
from lumigrid.session import materialize
from lumigrid.settings import LARGE, POINT_SOURCE_PRODUCTION
from lumigrid.sources.tables import TableSource, Tables

# Config keys that affect the simulated light response.
_VERSION_KEY = "sim_version"
_SETUP_PREFIXES = ("/Geometry/", "/Physics/")

_READING_COLUMNS = ["event_id", "sensor_id", "time_bin", "charge"]


def run_params(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Return the photon and event counts of every run in ``run_files`` or ``run_config``."""
    tables = Tables(spark, data_dir)
    listed_runs = tables["run_files"].select("file_id")
    return parse_run_params(union_tables([tables["run_config"], listed_runs]))


def parse_file_names(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Parse the numbers in each run's file name, including the emission point of point-source runs."""
    path = F.col("file_path")
    point = F.when(
        F.col("production") == POINT_SOURCE_PRODUCTION,
        text.parse_point_from_filename(path),
    )
    return Tables(spark, data_dir)["run_files"].select(
        "file_id",
        text.base_name(path).alias("base_name"),
        text.file_number(path, token=2).alias("file_number"),
        text.file_number(path, token=-1).alias("last_number"),
        *(point[name].alias(name) for name in "xyz"),
    )


def check_uniform_photons(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Check whether the runs of each production share one photon count, as a PSF requires."""
    tables = Tables(spark, data_dir)
    files = tables["run_files"].join(
        photon_counts(tables["run_config"]), "file_id", "left"
    )
    summary = files.groupBy("production").agg(
        F.count("*").alias("file_count"),
        F.count_if(F.col("nphotons").isNull()).alias("files_without"),
        F.count_distinct("nphotons").alias("distinct_counts"),
        F.min("nphotons").alias("min_photons"),
        F.max("nphotons").alias("max_photons"),
    )
    return summary.withColumn("is_uniform", F.col("distinct_counts") == 1)


def audit_event_ids(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Find event ids with multiple particle rows in a production, within or across runs."""
    tables = Tables(spark, data_dir)
    particle_counts = tables["particles"].groupBy("file_id", "event_id").count()
    return (
        FileSet(tables["run_files"])
        .label(particle_counts, "production")
        .groupBy("production", "event_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("file_count"),
            F.max("count").alias("most_in_one_file"),
            F.min("file_id").alias("first_file_id"),
        )
        .filter(F.col("row_count") > 1)
    )


def audit_event_counts(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Reconcile each run's declared event count with its actual event counts."""
    tables = Tables(spark, data_dir)
    count_exprs = {
        "particle_events": F.count_if("has_particle"),
        "silent_events": F.count_if(~F.col("has_reading")),
        "orphan_events": F.count_if(~F.col("has_particle")),
    }
    events = event_presence(tables["particles"], tables["sns_response"])
    event_counts = events.groupBy("file_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    actual = F.col("particle_events")
    declared = F.col("declared")
    status = (
        F.when(declared.isNull(), "undeclared")
        .when(actual < declared, "short")
        .when(actual > declared, "excess")
        .otherwise("ok")
    )
    return (
        tables["run_files"]
        .select("file_id")
        .join(
            numeric_setting(tables["run_config"], EVENTS_KEY, "declared"),
            "file_id",
            "left",
        )
        .join(event_counts, "file_id", "left")
        .fillna(0, list(count_exprs))
        .withColumn("status", status)
    )


def event_range_overlaps(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Find pairs of runs in a production whose event id ranges overlap. Ranges should be disjoint."""
    tables = Tables(spark, data_dir)
    particles = tables["particles"]
    ranges = particles.groupBy("file_id").agg(
        F.min("event_id").alias("first_id"),
        F.max("event_id").alias("last_id"),
        F.count("*").alias("row_count"),
    )
    ranges = ranges.join(tables["run_files"].select("file_id", "production"), "file_id")
    pairs = id_ranges.find_overlapping_ranges(materialize(ranges), "production")
    bitmaps = id_ranges.build_id_bitmaps(particles, "file_id", "event_id")
    return id_ranges.count_shared_ids(
        pairs, bitmaps, "file_id", size="row_count"
    ).select(
        F.least("a.file_id", "b.file_id").alias("file_a"),
        F.greatest("a.file_id", "b.file_id").alias("file_b"),
        "a.production",
        F.greatest("a.first_id", "b.first_id").alias("first_id"),
        F.least("a.last_id", "b.last_id").alias("last_id"),
        F.col("shared").alias("shared_events"),
    )


def missing_jobs(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Find ranges of large-detector job numbers that have no readings."""
    tables = Tables(spark, data_dir)
    runs_with_readings = (
        tables["sns_response"].select("file_id").distinct().withColumn("seen", F.lit(1))
    )
    jobs = (
        tables["run_files"]
        .withColumn("number", text.parse_job_number(F.col("file_path")))
        .filter((F.col("detector") == LARGE.name) & F.col("number").isNotNull())
        .join(runs_with_readings, "file_id", "left")
        .groupBy("production", "number")
        .agg((F.count("seen") > 0).alias("present"))
    )
    gaps = id_ranges.find_missing_ranges(materialize(jobs), "production")
    gaps = gaps.toDF("production", "first_job", "last_job")
    return gaps.withColumn("job_count", F.col("last_job") - F.col("first_job") + 1)


def resubmitted_runs(tables: Tables) -> DataFrame:
    """Find runs that reuse the seed of an earlier run (``kept_file_id``) in the same production."""
    seeds = numeric_setting(tables["run_config"], SEED_KEY, "seed")
    seeded_runs = tables["run_files"].join(seeds, "file_id")
    earliest_file_id = F.min(F.struct("arrived_at", "file_id"))["file_id"].alias(
        "kept_file_id"
    )
    seed_counts = seeded_runs.groupBy("production", "seed").agg(
        earliest_file_id, F.count("*").alias("uses")
    )
    return (
        skewed_join(
            seeded_runs, seed_counts.filter(F.col("uses") > 1), ["production", "seed"]
        )
        .filter(F.col("file_id") != F.col("kept_file_id"))
        .select("file_id", "production", "seed", "kept_file_id")
    )


def repeated_seed_runs(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Count the readings that differ between each resubmitted run and its original.

    Only matching rows are counted, and the differences are derived from the totals. This avoids
    replicating the original run's readings for each duplicate, however many there are.
    """
    tables = Tables(spark, data_dir)
    duplicates = FileSet(materialize(resubmitted_runs(tables)))
    originals = FileSet(
        duplicates.files.select(F.col("kept_file_id").alias("file_id")).distinct()
    )

    def count_readings(files: FileSet, *columns: str) -> DataFrame:
        readings = tables["sns_response"]
        return files.reduce(
            readings, lambda df: df.groupBy("file_id", *columns).count()
        )

    duplicate_counts = duplicates.label(
        count_readings(duplicates, *_READING_COLUMNS), "kept_file_id"
    ).alias("copy")
    original_counts = (
        count_readings(originals, *_READING_COLUMNS).hint("merge").alias("kept")
    )
    conditions = [
        F.col(f"copy.{name}").eqNullSafe(F.col(f"kept.{name}"))
        for name in _READING_COLUMNS
    ]
    matched_count = F.least("copy.count", F.coalesce("kept.count", F.lit(0)))
    match_totals = (
        duplicate_counts.join(
            original_counts,
            [F.col("kept_file_id") == F.col("kept.file_id"), *conditions],
            "left",
        )
        .groupBy("copy.file_id")
        .agg(
            F.sum("copy.count").alias("own_rows"), F.sum(matched_count).alias("matched")
        )
    )
    original_totals = count_readings(originals).toDF("kept_file_id", "kept_rows")
    return (
        duplicates.files.join(match_totals, "file_id", "left")
        .transform(
            lookup, original_totals, "kept_file_id", "left", at_most=originals.size
        )
        .fillna(0, ["own_rows", "kept_rows", "matched"])
        .select(
            *duplicates.files.columns,
            (F.col("own_rows") - F.col("matched")).alias("extra_rows"),
            (F.col("kept_rows") - F.col("matched")).alias("lacking_rows"),
        )
    )


def config_drift(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Find geometry, physics and version settings that differ from the production's most common value."""
    tables = Tables(spark, data_dir)
    key = F.col("param_key")
    is_monitored = key == _VERSION_KEY
    for prefix in _SETUP_PREFIXES:
        is_monitored |= key.startswith(prefix)
    value = F.coalesce(F.trim("param_value"), F.lit("")).alias("param_value")
    settings = (
        tables["run_config"]
        .filter(is_monitored)
        .select("file_id", key, value)
        .distinct()
    )
    settings = FileSet(tables["run_files"]).label(settings, "production")

    mode_value = F.min(F.struct(-F.col("count"), "param_value"))["param_value"]
    baseline = (
        settings.groupBy("production", key, "param_value")
        .count()
        .groupBy("production", key)
        .agg(mode_value.alias("usual_value"), F.max("count").alias("usual_files"))
    )
    return (
        lookup(settings, materialize(baseline), ["production", "param_key"])
        .filter(F.col("param_value") != F.col("usual_value"))
        .select(*settings.columns, "usual_value", "usual_files")
    )
