"""Archive jobs: lossless compaction of the run tables, and a slim table of PMT charge per event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.distribution import lookup
from lumigrid.operators.events import (
    join_charges_to_points,
    emission_points,
    repeat_for_points,
)
from lumigrid.operators.runs import FileSet, parse_run_params, union_tables
from lumigrid.operators.sensors import SensorSet
from lumigrid.session import materialize, new_output_path
from lumigrid.sources.keyed_store import KeyedStore
from lumigrid.sources.schemas import EVENT_KEY, POINT_COLUMNS, RUN_TABLES
from lumigrid.sources.tables import TableSource, Tables
from lumigrid.sources.versions import VersionedFolder


def build_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Count rows and null values per table and run, for validating a copy against its source."""

    def count_rows_and_nulls(name: str, df: DataFrame) -> DataFrame:
        nulls_per_row = F.expr(
            " + ".join(f"int(`{column}` IS NULL)" for column in df.columns)
        )
        counts = df.groupBy("file_id").agg(
            F.count("*").alias("row_count"), F.sum(nulls_per_row).alias("null_cells")
        )
        return counts.select(F.lit(name).alias("table_name"), "*")

    return union_tables(count_rows_and_nulls(name, df) for name, df in tables.items())


def compact_runs(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Copy the five run tables unchanged into a compressed archive, and return its inventory.

    The copy needs no shuffle because the scan already packs many small files into each task.
    """
    tables = Tables(spark, data_dir)
    archive = VersionedFolder(spark, f"{output_dir or new_output_path(spark)}/archive")
    archive.commit({name: tables[name] for name in RUN_TABLES})
    return build_inventory({name: archive.read(name) for name in RUN_TABLES})


def write_slim_archive(tables: Tables, store: KeyedStore) -> None:
    """Upsert the listed runs' parameters and per-event PMT charge into ``store``.

    Runs without a photon count produce no charge rows and are recorded in the ``skipped`` table.
    """
    params = parse_run_params(tables["run_config"]).drop("conflicting")
    files = materialize(tables["run_files"].join(params, "file_id", "left"))
    valid_files = FileSet(files.filter(F.col("nphotons").isNotNull()))

    # Sum charge for ids that are a PMT in any detector, then filter by each run's own detector.
    pmt_catalogue = tables["sensors"].filter(F.col("kind") == "PMT")
    pmts = SensorSet(pmt_catalogue)
    points = valid_files.label(emission_points(tables["particles"]), "detector")
    readings = valid_files.prefilter(tables["sns_response"])
    response = join_charges_to_points(readings, pmts, points, repeat_for_points)
    response = lookup(
        response, pmt_catalogue, ["detector", "sensor_id"], "left_semi", pmts.size
    )
    store.put(
        entries=files.select("file_id", "nphotons", "num_events"),
        rows=response.select(*EVENT_KEY, "sensor_id", "charge", *POINT_COLUMNS),
        beside={
            "skipped": files.filter(F.col("nphotons").isNull()).select(
                "file_id", "file_path"
            )
        },
    )


def slim_response(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Write and return each run's unnormalised, time-summed PMT charge with its emission point."""
    store = KeyedStore(
        spark, f"{output_dir or new_output_path(spark)}/slim_response", "file_id"
    )
    write_slim_archive(Tables(spark, data_dir), store)
    return FileSet(store.entries()).label(store.rows(), "nphotons", "num_events")
