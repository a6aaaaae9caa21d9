"""Run certification: validate and deduplicate runs, then build a light table from accepted runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.distribution import skewed_join
from lumigrid.operators.events import event_presence
from lumigrid.operators.runs import SEED_KEY, numeric_setting, photon_counts
from lumigrid.plans import reading_audits, run_audits
from lumigrid.plans.light_tables import publish_light_table
from lumigrid.plans.production import Production
from lumigrid.session import materialize, new_output_path
from lumigrid.settings import LARGE_S2
from lumigrid.sources.tables import TableSource, Tables
from lumigrid.sources.versions import VersionedFolder

ACCEPTED = "accepted"


def _with_run_faults(tables: Tables) -> DataFrame:
    """Return each listed run's ``event_count``, ``seed`` and first failed per-run check (``fault``)."""
    events = event_presence(tables["particles"], tables["sns_response"])
    config_drift = run_audits.config_drift(tables.spark, tables)
    per_run_dfs = [
        photon_counts(tables["run_config"]),
        numeric_setting(tables["run_config"], SEED_KEY, "seed"),
        events.filter("has_particle AND has_reading").groupBy("file_id").count(),
        config_drift.groupBy("file_id").agg(F.count("*").alias("other_settings")),
        reading_audits.sensor_position_audit(tables.spark, tables),
    ]
    runs = tables["run_files"]
    for df in per_run_dfs:
        runs = runs.join(df, "file_id", "left")
    fault = (
        F.when(F.col("nphotons").isNull(), "no_photons")
        .when(F.col("count").isNull(), "no_events")
        .when(F.col("other_settings") > 0, "other_settings")
        .when(F.col("moved_sensors") > 0, "moved_sensors")
        .alias("fault")
    )
    event_count = F.coalesce("count", F.lit(0)).alias("event_count")
    return runs.select(
        "file_id", "production", "arrived_at", "seed", event_count, fault
    )


def validate_runs(tables: Tables) -> DataFrame:
    """Return each listed run's ``event_count`` and ``status``. The first matching status applies:

    - ``no_photons``: the run has no valid photon count;
    - ``no_events``: no event has both a particle and a reading;
    - ``other_settings``: its geometry, physics or simulator differs from its production's majority;
    - ``moved_sensors``: a sensor position differs from the catalogue;
    - ``resubmitted``: it duplicates ``kept_file_id``, a valid run with the same production and seed,
      chosen by most events, then earliest arrival, then smallest id;
    - ``accepted``.
    """
    runs = materialize(_with_run_faults(tables))
    dedup_keys = ["production", "seed"]
    best_file_id = F.min(
        F.struct(-F.col("event_count"), "arrived_at", "file_id")
    ).file_id.alias("best")
    is_valid = F.col("fault").isNull()
    runs = skewed_join(
        runs,
        runs.filter(is_valid).groupBy(dedup_keys).agg(best_file_id),
        dedup_keys,
        "left",
    )
    is_duplicate = is_valid & (F.col("best") != F.col("file_id"))
    return runs.select(
        "file_id",
        "production",
        "event_count",
        F.coalesce("fault", F.when(is_duplicate, "resubmitted"), F.lit(ACCEPTED)).alias(
            "status"
        ),
        F.when(is_duplicate, F.col("best")).alias("kept_file_id"),
    )


def certify_runs(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Publish each run's validation status and the large S2 light table of the accepted runs.

    The light table records its input runs in an accompanying ``runs`` table.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_output_path(spark)
    status_folder = VersionedFolder(spark, f"{output_dir}/certified_runs")
    status_folder.commit({"table": validate_runs(tables)})
    statuses = status_folder.read("table")

    accepted_runs = statuses.filter(F.col("status") == ACCEPTED)
    accepted_files = materialize(
        tables["run_files"].join(accepted_runs, "file_id", "left_semi")
    )
    production = Production.of(tables.replace(run_files=accepted_files), LARGE_S2)
    input_runs = production.listing.files.select("file_id", "file_path")
    publish_light_table(
        production, LARGE_S2, f"{output_dir}/certified_light_table_s2", runs=input_runs
    )
    return statuses
