"""Publish weekly light table releases and apply a retention policy to old versions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.functions.dates import week_start
from lumigrid.operators.cells import SENSOR_CELL_KEYS, sensor_columns
from lumigrid.operators.moments import mean_light
from lumigrid.operators.runs import union_tables
from lumigrid.operators.summaries import merge_summaries, percent_spread, summarise
from lumigrid.plans.light_tables import build_light_product
from lumigrid.plans.production import Production, table_samples
from lumigrid.session import map_concurrently, materialize, new_output_path
from lumigrid.settings import LARGE_S2, Detector, LightTableSettings
from lumigrid.sources.products import Product, publish_product
from lumigrid.sources.retention import REMOVED, ProductVersions
from lumigrid.sources.tables import TableSource, Tables, empty_table

_HISTORY_SCHEMA = (
    "version_no int, week_start date, status string, "
    "table_rows bigint, entry_count bigint, total_light double"
)


def publish_weekly_releases(
    tables: Tables, settings: LightTableSettings, versions: ProductVersions
) -> None:
    """Publish a version for each week with new runs after the last released week.

    Releases are cumulative: each covers all runs up to the end of its week. The readings are
    scanned once regardless of the number of weeks, since a release only merges weekly summaries.
    """
    production = Production.of(tables, settings)
    week_col = F.col("week")
    files = production.listing.files.withColumn("week", week_start(F.col("arrived_at")))
    last_released_week = versions.notes().get("week", "")
    weeks = sorted(row.week for row in files.select(week_col).distinct().collect())
    if not (weeks := [week for week in weeks if week.isoformat() > last_released_week]):
        return
    samples = table_samples(production, settings)
    samples = production.listing.attach(samples, files.select("file_id", week_col))
    summaries = materialize(summarise(samples, ["week", *SENSOR_CELL_KEYS]))
    entry_count = settings.table_grid.size * production.pmts.size

    def build_release(week: date) -> Product:
        merged = merge_summaries(
            summaries.filter(week_col <= week), SENSOR_CELL_KEYS, entry_count
        )
        statistics = merged.select(
            "*", mean_light(), percent_spread(ddof=1).alias("spread")
        )
        production_to_date = Production.of(
            tables.replace(run_files=files.filter(week_col <= week)), settings
        )
        return build_light_product(statistics, production_to_date, settings)

    for week, release in zip(
        weeks, map_concurrently(tables.spark, build_release, weeks), strict=True
    ):
        publish_product(versions, release, week=week.isoformat())


def release_history(versions: ProductVersions, detector: Detector) -> DataFrame:
    """Return each release's week and status, plus light table metrics unless it was removed."""
    entry_count = sum(F.count(name) for name in sensor_columns(detector).values())
    metrics = [
        F.count("*").alias("table_rows"),
        entry_count.alias("entry_count"),
        F.coalesce(F.sum(f"{detector.sensor_prefix}_total"), F.lit(0.0)).alias(
            "total_light"
        ),
    ]
    releases = [empty_table(versions.spark, _HISTORY_SCHEMA)]
    for version_no, (version, status) in enumerate(versions.statuses().items(), 1):
        if status == REMOVED:
            metrics_df = versions.spark.range(1).select()
        else:
            metrics_df = versions.read("table", version).agg(*metrics)
        week_col = F.lit(versions.notes(version).get("week")).cast("date")
        metadata_cols = {
            "version_no": F.lit(version_no),
            "week_start": week_col,
            "status": F.lit(status),
        }
        releases.append(metrics_df.withColumns(metadata_cols))
    return union_tables(releases)


def retire_product_versions(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    keep: int = 2,
) -> DataFrame:
    """Publish weekly large S2 releases, pin the first and remove other expired versions."""
    versions = ProductVersions(
        spark, f"{output_dir or new_output_path(spark)}/weekly_light_table_s2"
    )
    publish_weekly_releases(Tables(spark, data_dir), LARGE_S2, versions)
    if (first_version := min(versions.statuses(), default=None)) in versions.versions():
        versions.pin(first_version)
    versions.clean_up(keep)
    return release_history(versions, LARGE_S2.detector)
