"""Conversion between the simulator's HDF5 files and Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from lumigrid.plans.archive import build_inventory
from lumigrid.session import map_concurrently
from lumigrid.sources import hdf5
from lumigrid.sources.products import read_product
from lumigrid.sources.schemas import RUN_TABLES
from lumigrid.sources.tables import Tables
from lumigrid.sources.versions import COMPRESSION, VersionedFolder


def convert_hdf5_runs(
    run_files: DataFrame, output_dir: str, opener: hdf5.FileOpener = hdf5.open_hdf5
) -> DataFrame:
    """Convert the five tables of the listed HDF5 runs to Parquet and return an inventory.

    Fails if a table already exists in ``output_dir``; existing tables are never overwritten.
    """
    output_tables = Tables(run_files.sparkSession, output_dir)

    def convert_table(table: str) -> None:
        rows = hdf5.read_run_table(run_files, table, opener)
        rows.write.parquet(output_tables.location(table), compression=COMPRESSION)

    map_concurrently(output_tables.spark, convert_table, RUN_TABLES)
    return build_inventory({table: output_tables[table] for table in RUN_TABLES})


def export_product(
    spark: SparkSession,
    product_dir: str,
    path: str,
    opener: hdf5.FileOpener = hdf5.open_hdf5,
) -> None:
    """Export a published product to a single new HDF5 file, under the ``PSF`` or ``LT`` group."""
    published = VersionedFolder(spark, product_dir).members()
    names = [name for name in hdf5.PRODUCT_DATASETS if name in published]
    members = {name: read_product(spark, product_dir, name) for name in names}
    group = "PSF" if "dist_xy" in members["table"].columns else "LT"
    hdf5.write_product_file(members, group, path, opener)
