"""Jobs that ingest runs into an archive or bucketed store and compute their results from it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.distribution import lookup
from lumigrid.functions.aggregates import total_charge
from lumigrid.functions.dates import week_start
from lumigrid.functions.numeric import charge_per_photon
from lumigrid.operators.events import join_charges_to_points
from lumigrid.operators.runs import FileSet, photon_counts
from lumigrid.operators.sensors import SensorSet
from lumigrid.plans import light_tables
from lumigrid.session import materialize, new_output_path
from lumigrid.settings import LARGE_S2
from lumigrid.sources.event_buckets import EventBuckets
from lumigrid.sources.run_archive import RunArchive
from lumigrid.sources.run_folders import RunLayout
from lumigrid.sources.schemas import EVENT_KEY
from lumigrid.sources.tables import TableSource, Tables


def _charge_per_run(tables: Tables, runs: FileSet) -> DataFrame:
    """Return each run's sample count ``n`` and total ``charge`` over its own detector's PMTs."""
    pmts = tables["sensors"].filter(F.col("kind") == "PMT")
    events = tables["particles"].groupBy(EVENT_KEY).agg(F.count("*").alias("copies"))
    readings = runs.prefilter(tables["sns_response"])
    points = runs.label(events, "detector")
    samples = join_charges_to_points(readings, SensorSet(pmts), points)
    samples = lookup(samples, pmts, ["detector", "sensor_id"], "left_semi")
    charge = F.sum(F.col("copies") * F.col("charge").cast("double")).alias("charge")
    return samples.groupBy("file_id").agg(F.sum("copies").alias("n"), charge)


def archive_overview(archive: RunArchive, tables: Tables) -> DataFrame:
    """Return each archived run's path, photon count, row counts, sample count and mean light."""

    def count_rows(table_name: str) -> Column:
        return F.sum(
            F.when(F.col("table_name") == table_name, F.col("row_count")).otherwise(0)
        )

    archived = archive.as_tables(tables)
    row_counts = (
        archive.index()
        .groupBy("file_id")
        .agg(count_rows("particles"), count_rows("sns_response"))
    )
    runs = archive.runs().join(
        row_counts.toDF("file_id", "particle_rows", "reading_rows"), "file_id"
    )
    runs = materialize(
        runs.join(photon_counts(archived["run_config"]), "file_id", "left")
    )
    charges = _charge_per_run(
        archived, FileSet(runs.filter(F.col("nphotons").isNotNull()))
    )
    return runs.join(charges, "file_id", "left").select(
        "file_path",
        "production",
        "nphotons",
        "particle_rows",
        "reading_rows",
        F.coalesce("n", F.lit(0)).alias("n"),
        charge_per_photon(F.try_divide("charge", "n")).alias("mean_light"),
    )


def load_by_path(
    tables: Tables, file_paths: Sequence[str], layout: RunLayout, archive_path: str
) -> DataFrame:
    """Ingest run files identified only by path into an archive, and return the archive overview."""
    archive = RunArchive(tables.spark, archive_path)
    archive.load_files(file_paths, layout, tables["run_files"])
    return archive_overview(archive, tables)


def archived_light_table(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Archive new runs by production, and publish the large S1 table from its archived files only."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_output_path(spark)
    archive = RunArchive(spark, f"{output_dir}/run_archive")
    archive.load_tables(tables)
    return light_tables.light_table_s1(spark, archive.as_tables(tables), output_dir)


def curate_run_archive(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Archive runs in weekly batches, withdraw those without a photon count, and compact the archive.

    Returns each listed run's ``status`` with its archived row counts and total charge.
    Weeks with no new runs are skipped, so an interrupted job resumes where it left off.
    """
    tables = Tables(spark, data_dir)
    week = week_start(F.col("arrived_at")).alias("week_start")
    archive = RunArchive(
        spark, f"{output_dir or new_output_path(spark)}/curated_archive"
    )
    listing = tables["run_files"]
    archive.load_tables(tables, per=week)
    valid_runs = photon_counts(archive.as_tables(tables)["run_config"])
    archive.withdraw(archive.runs().join(valid_runs, "file_id", "left_anti"))
    archive.compact()

    archived = archive.as_tables(tables)
    row_count = F.count("*")
    run_stats = [
        archive.withdrawn().withColumn("status", F.lit("withdrawn")),
        archived["particles"].groupBy("file_id").agg(row_count.alias("particle_rows")),
        archived["sns_response"]
        .groupBy("file_id")
        .agg(row_count.alias("reading_rows"), total_charge()),
    ]
    report = listing.select("file_id", "production", week)
    for stats_df in run_stats:
        report = report.join(stats_df, "file_id", "left")
    return report.fillna("archived", ["status"]).fillna(0)


def bucketed_light_table(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Bucket new large S2 runs by event, and publish the table without shuffling the events."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_output_path(spark)
    store = EventBuckets(spark, f"{output_dir}/{LARGE_S2.production}_buckets")
    store.add(tables, LARGE_S2.production, summed=True)
    return light_tables.light_table_s2(spark, store.as_tables(tables), output_dir)
