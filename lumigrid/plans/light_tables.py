"""Light tables and their error tables, built directly from the runs.

A light table gives, for light emitted in a cell, each PMT's mean charge per photon over the events
in which it responds. The error table gives the spread of that value across events, in percent.
Both are sparse: a cell without a value has no row.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lumigrid.operators.cells import (
    cell_statistics,
    pivot_sensors,
    with_centres,
    with_pmt_total,
)
from lumigrid.plans.production import Production, origin, table_samples
from lumigrid.session import materialize, new_output_path
from lumigrid.settings import LARGE_S1, LARGE_S2, SMALL_S1, SMALL_S2, LightTableSettings
from lumigrid.sources.products import Product, read_product, write_product
from lumigrid.sources.tables import TableSource, Tables


def table_statistics(tables: Tables, settings: LightTableSettings) -> DataFrame:
    """Return a long-format light table with statistics for each PMT and cell that has samples."""
    return cell_statistics(table_samples(Production.of(tables, settings), settings))


def to_wide_table(
    statistics: DataFrame, value_col: str, settings: LightTableSettings
) -> DataFrame:
    """Pivot one statistic to the published layout: coordinates, a column per PMT and a total."""
    wide = pivot_sensors(statistics, ["cell"], value_col, settings.detector)
    return with_pmt_total(with_centres(wide, settings.table_grid), settings.detector)


def build_light_product(
    statistics: DataFrame,
    production: Production,
    settings: LightTableSettings,
    **reports: DataFrame,
) -> Product:
    """Build the table, config, error table and skipped-files report, computing statistics once."""
    value_cols = {"table": "mean_light"} | (
        {"error": "spread"} if settings.with_errors else {}
    )
    statistics = materialize(
        statistics.select("sensor_id", "cell", *value_cols.values())
    )
    return Product(
        tables={
            name: to_wide_table(statistics, column, settings)
            for name, column in value_cols.items()
        },
        order=list(settings.table_grid.axes),
        config=settings.config,
        reports={"skipped": production.skipped_files(), **reports},
        origin=origin(production, settings),
        axes=settings.table_grid.axes,
    )


def publish_light_table(
    production: Production,
    settings: LightTableSettings,
    path: str,
    **reports: DataFrame,
) -> None:
    """Build and publish the light product for a production's runs, with any extra ``reports``."""
    statistics = cell_statistics(table_samples(production, settings))
    product = build_light_product(statistics, production, settings, **reports)
    write_product(production.tables.spark, path, product)


def _publish_and_read(
    tables: Tables, settings: LightTableSettings, member: str, output_dir: str | None
) -> DataFrame:
    path = f"{output_dir or new_output_path(tables.spark)}/{settings.product}"
    publish_light_table(Production.of(tables, settings), settings, path)
    return read_product(tables.spark, path, member)


def light_table_s1(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Publish the large detector's 3-D table of mean charge per photon for each PMT."""
    return _publish_and_read(Tables(spark, data_dir), LARGE_S1, "table", output_dir)


def light_table_s2(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Publish the large detector's 2-D table for light from the gap, ignoring each point's z."""
    return _publish_and_read(Tables(spark, data_dir), LARGE_S2, "table", output_dir)


def error_table_s1(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Publish the large S1 product and return its percent spread across events."""
    return _publish_and_read(Tables(spark, data_dir), LARGE_S1, "error", output_dir)


def error_table_s2(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Publish the large S2 product and return its percent spread across events."""
    return _publish_and_read(Tables(spark, data_dir), LARGE_S2, "error", output_dir)


def small_light_table_s1(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Publish the small detector's 3-D light table."""
    return _publish_and_read(Tables(spark, data_dir), SMALL_S1, "table", output_dir)


def small_light_table_s2(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Publish the small detector's fine-grained 2-D light table, using only points in the gap."""
    return _publish_and_read(Tables(spark, data_dir), SMALL_S2, "table", output_dir)


def small_error_table_s1(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Publish the small S1 product with errors enabled and return its error table."""
    settings = replace(SMALL_S1, with_errors=True)
    return _publish_and_read(Tables(spark, data_dir), settings, "error", output_dir)


def small_error_table_s2(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Publish the small S2 product with errors enabled and return its error table."""
    settings = replace(SMALL_S2, with_errors=True)
    return _publish_and_read(Tables(spark, data_dir), settings, "error", output_dir)
