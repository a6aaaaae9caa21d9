"""Release jobs that build all products from their settings and record their provenance."""

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.configuration import Settings, parse_settings, get_default_settings
from lumigrid.operators.runs import FileSet, first_files, union_tables
from lumigrid.plans.light_tables import publish_light_table
from lumigrid.plans.point_spread import publish_psf
from lumigrid.plans.production import Production, origin
from lumigrid.session import map_concurrently, materialize, new_output_path
from lumigrid.settings import PsfSettings
from lumigrid.sources.products import product_coordinates, product_origin, read_product
from lumigrid.sources.tables import TableSource, Tables
from lumigrid.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

# The (detector, signal) pairs in a standard release.
RELEASE = (
    ("large", "S1"),
    ("large", "S2"),
    ("small", "S1"),
    ("small", "S2"),
    ("large", "PSF"),
)

# Coarsely binned versions of two products, which need far fewer events to fill every bin.
COARSE_PRODUCTS = (
    {
        "detector": "large",
        "signal": "S1",
        "axes": {"x": [-500, 500, 80], "y": [-500, 500, 80], "z": [0, 1190, 100]},
    },
    {
        "detector": "large",
        "signal": "PSF",
        "axes": {"distance": [0, 500, 5], "depth": [0, 10, 2]},
    },
)

_SUMMARY_SCHEMA = (
    "product string, parameter string, param_value string, table_rows bigint"
)
_VALUES_SCHEMA = (
    "member string, x double, y double, z double, column_name string, cell_value double"
)


def build_product(
    tables: Tables, settings: Settings, path: str, rebuild: bool = True
) -> bool:
    """Build and publish a product.

    If ``rebuild`` is false, skip a product already published from the same runs and settings.
    Returns True if the product is now published and up to date, or False if it was rejected.
    """
    production = Production.of(tables, settings)
    if not rebuild and product_origin(tables.spark, path) == origin(
        production, settings
    ):
        log.info("%s is up to date", settings.product)
        return True
    if isinstance(settings, PsfSettings):
        return publish_psf(production, settings, path).refusal is None
    publish_light_table(production, settings, path)
    return True


def build_release(
    tables: Tables, output_dir: str, products: Sequence[Settings], restart: bool = False
) -> list[Settings]:
    """Build products concurrently and return those that were not rejected.

    A checkpoint is committed when the release starts and when it finishes. After an interruption,
    the next call reuses the products published since the start, unless ``restart`` is set. After a
    completed release it rebuilds everything, since any input row may have changed.
    """
    spark = tables.spark
    paths = {p.product: f"{output_dir}/{p.product}" for p in products}
    if len(paths) < len(products):
        raise ValueError("each product of a release needs a name of its own")
    latest_versions = {
        name: VersionedFolder(spark, path).versions()[-1:]
        for name, path in paths.items()
    }
    checkpoint = VersionedFolder(spark, f"{output_dir}/_release")
    start_versions = latest_versions | (
        {} if restart else checkpoint.notes().get("begun_at", {})
    )
    checkpoint.commit({}, begun_at=start_versions)

    def build(settings: Settings) -> bool:
        name = settings.product
        return build_product(
            tables,
            settings,
            paths[name],
            rebuild=latest_versions[name] == start_versions[name],
        )

    published = map_concurrently(spark, build, products)
    checkpoint.commit({})
    return [
        settings for settings, is_published in zip(products, published) if is_published
    ]


def release_summary(
    spark: SparkSession, release_dir: str, products: Sequence[Settings]
) -> DataFrame:
    """Return each published product's config along with its table's row count."""

    def summarize(settings: Settings) -> DataFrame:
        path = f"{release_dir}/{settings.product}"
        return read_product(spark, path, "config").select(
            F.lit(settings.product).alias("product"),
            "parameter",
            F.col("value").alias("param_value"),
            F.lit(read_product(spark, path).count()).cast("long").alias("table_rows"),
        )

    return (
        union_tables(map(summarize, products))
        if products
        else spark.createDataFrame([], _SUMMARY_SCHEMA)
    )


def build_products(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    products: Sequence[tuple[str, str]] = RELEASE,
) -> DataFrame:
    """Build the products for the given (detector, signal) pairs, resuming any interrupted build."""
    configs = [
        get_default_settings(*product)
        for product in dict.fromkeys(map(tuple, products))
    ]
    release_dir = output_dir or new_output_path(spark)
    return release_summary(
        spark, release_dir, build_release(Tables(spark, data_dir), release_dir, configs)
    )


def _read_published_values(
    spark: SparkSession, path: str, member: str, label: str
) -> DataFrame:
    keys = product_coordinates(spark, path)
    table = VersionedFolder(spark, path).read(member)
    values = table.unpivot(keys, None, "column_name", "cell_value").filter(
        "cell_value IS NOT NULL"
    )
    padded_keys = [*map(F.col, keys), F.lit(0.0), F.lit(0.0)]
    coordinates = [value.alias(name) for name, value in zip("xyz", padded_keys)]
    return values.select(
        F.lit(label).alias("member"), *coordinates, "column_name", "cell_value"
    )


def build_from_settings(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    products: Sequence[Mapping[str, Any]] = COARSE_PRODUCTS,
) -> DataFrame:
    """Publish products with custom binning and return their values in long format.

    ``products`` holds config mappings for ``parse_settings``. A PSF's distance is returned as ``x``.
    """
    configs = list(map(parse_settings, products))
    release_dir = output_dir or new_output_path(spark)
    value_dfs = []
    for settings in build_release(Tables(spark, data_dir), release_dir, configs):
        path = f"{release_dir}/{settings.product}"
        is_psf = isinstance(settings, PsfSettings)
        value_dfs.append(
            _read_published_values(spark, path, "table", "psf" if is_psf else "light")
        )
        if not is_psf and settings.with_errors:
            value_dfs.append(_read_published_values(spark, path, "error", "error"))
    return (
        union_tables(value_dfs)
        if value_dfs
        else spark.createDataFrame([], _VALUES_SCHEMA)
    )


def copy_provenance(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Store a verbatim copy of the settings of each production's first configured run."""
    tables = Tables(spark, data_dir)
    configured_runs = tables["run_config"].select("file_id").distinct()
    first_runs = first_files(tables["run_files"].join(configured_runs, "file_id"), 1)
    settings = FileSet(materialize(first_runs)).label(
        tables["run_config"], "production", "file_path"
    )

    folder = VersionedFolder(
        spark, f"{output_dir or new_output_path(spark)}/provenance"
    )
    draft = folder.draft()
    draft.write("configuration", settings, partition_by=["production"])
    draft.commit()
    # Spark reads an empty-string partition value back as null.
    stored = folder.read("configuration").fillna("", "production")
    return stored.select(
        "production", "file_id", "file_path", "param_key", "param_value"
    )
