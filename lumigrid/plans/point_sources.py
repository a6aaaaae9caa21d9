"""Light tables from point-source runs, whose fixed emission point is encoded in the file name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.functions.numeric import charge_per_photon
from lumigrid.functions.text import parse_point_from_filename
from lumigrid.operators.cells import cell_statistics, pivot_sensors, with_pmt_total
from lumigrid.plans.production import Production
from lumigrid.session import new_output_path
from lumigrid.settings import POINT_SOURCE_PRODUCTION, SMALL
from lumigrid.sources.products import Product, read_product, write_product
from lumigrid.sources.tables import TableSource, Tables


def point_source_stats(production: Production) -> DataFrame:
    """Compute each PMT's light statistics over the events of each valid run."""
    charges = production.with_photons(production.charges(production.pmts))
    samples = charges.withColumns(
        {"light": charge_per_photon("charge"), "copies": F.lit(1)}
    )
    return cell_statistics(samples, ["file_id", "sensor_id"])


def tag_source_point(production: Production, df: DataFrame) -> DataFrame:
    """Add each run's ``x``, ``y`` and ``z``, dropping runs with no point in their file name."""
    point = parse_point_from_filename(F.col("file_path")).alias("point")
    points = production.listing.files.select("file_id", point).filter(
        F.col("point").isNotNull()
    )
    joined = production.listing.attach(df, points.select("file_id", "point.*"))
    return joined.select("file_id", "x", "y", "z", *df.drop("file_id").columns)


def _pivot_per_run(production: Production, value_col: str) -> DataFrame:
    wide = pivot_sensors(
        point_source_stats(production), ["file_id"], value_col, production.detector
    )
    return tag_source_point(production, wide)


def _skipped_runs(production: Production) -> DataFrame:
    files_without_point = production.listing.files.filter(
        parse_point_from_filename(F.col("file_path")).isNull()
    )
    return production.skipped_files().union(
        files_without_point.select("file_id", "file_path", F.lit("no_point"))
    )


def point_source_table(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Publish each PMT's mean charge per photon, with one row per point-source run."""
    production = Production(Tables(spark, data_dir), POINT_SOURCE_PRODUCTION, SMALL)
    product = Product(
        tables={
            "table": with_pmt_total(_pivot_per_run(production, "mean_light"), SMALL)
        },
        order=["file_id"],
        config=SMALL.config("S1"),
        reports={"skipped": _skipped_runs(production)},
    )
    path = f"{output_dir or new_output_path(spark)}/point_source_table"
    write_product(spark, path, product)
    return read_product(spark, path)


def point_source_errors(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Return each PMT's percent spread across the events of each point-source run."""
    return _pivot_per_run(
        Production(Tables(spark, data_dir), POINT_SOURCE_PRODUCTION, SMALL), "spread"
    )
