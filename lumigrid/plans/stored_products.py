"""Profile, compare and inspect published products by path, without reading raw run data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.functions.binning import Axis
from lumigrid.functions.numeric import is_finite
from lumigrid.operators.cells import unpivot
from lumigrid.operators.inspection import column_profile
from lumigrid.operators.runs import union_tables
from lumigrid.operators.sensors import load_sensors, join_sensor_positions
from lumigrid.plans.light_tables import publish_light_table
from lumigrid.plans.point_spread import common_photon_count, psf_table, ring_sums
from lumigrid.plans.production import Production
from lumigrid.session import new_output_path, run_concurrently
from lumigrid.settings import LARGE_PSF, LARGE_S1, LARGE_S2
from lumigrid.sources.products import (
    Product,
    product_coordinates,
    read_product,
    write_product,
)
from lumigrid.sources.tables import TableSource, Tables
from lumigrid.sources.versions import VersionedFolder


def check_product(spark: SparkSession, path: str, member: str = "table") -> DataFrame:
    """Profile the range and missing values of every column of a published table."""
    return column_profile(VersionedFolder(spark, path).read(member))


def compare_products(
    spark: SparkSession, old_path: str, new_path: str, member: str = "table"
) -> DataFrame:
    """Compare two published tables, returning coverage counts and change statistics per value column.

    Rows are matched on their coordinates, and only finite values are compared. Raises ``ValueError``
    if the products have different coordinate columns.
    """
    keys, new_keys = (
        product_coordinates(spark, path, member) for path in (old_path, new_path)
    )
    if keys != new_keys:
        raise ValueError(
            f"a product by {keys} cannot be compared with one by {new_keys}"
        )
    tables = {
        "old": VersionedFolder(spark, old_path),
        "new": VersionedFolder(spark, new_path),
    }
    tables = {side: folder.read(member) for side, folder in tables.items()}
    combined = union_tables(
        df.withColumn("side", F.lit(side)) for side, df in tables.items()
    )
    value_columns = [name for name in combined.columns if name not in (*keys, "side")]

    aggs = {}
    for side in tables:
        is_side = F.col("side") == side
        has_value = is_finite("value")
        aggs[side] = F.max(F.when(is_side & has_value, F.col("value")))
        aggs[f"{side}_missing"] = F.count_if(is_side & ~has_value)
    entries = combined.unpivot([*keys, "side"], value_columns, "column_name", "value")
    entries = entries.groupBy("column_name", *keys).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )

    old_value, new_value = F.col("old"), F.col("new")
    in_both = (new_value - old_value).isNotNull()
    counts = {
        "old_missing": F.sum("old_missing"),
        "new_missing": F.sum("new_missing"),
        "shared": F.count_if(in_both),
        "old_only": F.count_if(old_value.isNotNull() & ~in_both),
        "new_only": F.count_if(new_value.isNotNull() & ~in_both),
    }
    changes = entries.groupBy("column_name").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.avg(F.when(in_both, old_value)).alias("old_mean"),
        F.avg(F.when(in_both, new_value)).alias("new_mean"),
        F.sqrt(F.avg((new_value - old_value) ** 2)).alias("rms_change"),
        F.max(F.abs(new_value - old_value)).alias("max_change"),
    )
    all_columns = spark.tvf.explode(F.lit(value_columns)).toDF("column_name")
    return all_columns.join(changes, "column_name", "left").fillna(0, list(counts))


def product_maps(
    catalogue: DataFrame,
    path: str,
    sensor_id: int | None = None,
    height: float | None = None,
) -> DataFrame:
    """Unpivot a published light table to one row per PMT and cell, with ``spread`` and PMT position.

    ``sensor_id`` filters to one PMT. ``height`` filters a 3-D table to the z layer containing it.
    """
    spark = catalogue.sparkSession
    folder = VersionedFolder(spark, path)
    keys = product_coordinates(spark, path)
    config = dict(read_product(spark, path, "config").collect())
    suffixes = [
        name.removeprefix(f"{config['sensor']}_")
        for name in folder.read("table").columns
    ]
    sensor_ids = [int(suffix) for suffix in suffixes if suffix.isdigit()]
    z_axis = folder.notes().get("axes", {}).get("z")
    if sensor_id not in (None, *sensor_ids):
        raise ValueError(f"{path} has no PMT {sensor_id}")
    if height is not None and z_axis is None:
        raise ValueError(f"{path} has no layers in z")
    sensor_columns = {
        i: f"{config['sensor']}_{i}" for i in sensor_ids if sensor_id in (None, i)
    }

    def read_unpivoted(member: str, value_column: str) -> DataFrame:
        df = folder.read(member)
        if height is not None:
            df = df.filter(F.col("z") == Axis(**z_axis).bin_centre(f"{height}d"))
        return unpivot(df, keys, "sensor_id", value_column, sensor_columns)

    maps = read_unpivoted("table", "mean_light")
    if "error" in folder.members():
        maps = maps.join(
            read_unpivoted("error", "spread"), [*keys, "sensor_id"], "left"
        )
    else:
        maps = maps.withColumn("spread", F.lit(None).cast("double"))
    with_positions = join_sensor_positions(
        maps, load_sensors(catalogue, config["detector"], "PMT")
    )
    return with_positions.select(
        "sensor_id", *keys, "mean_light", "spread", "sensor_x", "sensor_y"
    )


def sensor_maps(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Publish the large S1 product and return the light and error maps for all PMTs and z layers."""
    tables = Tables(spark, data_dir)
    path = f"{output_dir or new_output_path(spark)}/{LARGE_S1.product}"
    publish_light_table(Production.of(tables, LARGE_S1), LARGE_S1, path)
    return product_maps(tables["sensors"], path)


def compare_published_products(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Write the released and candidate versions of the S2 table and PSF, and compare them by column."""
    tables = Tables(spark, data_dir)
    root = f"{output_dir or new_output_path(spark)}/comparison"

    def write_table(name: str, table: DataFrame, *keys: str) -> None:
        write_product(
            spark, f"{root}/{name}", Product({"table": table}, keys, {"product": name})
        )

    def write_candidate_psf() -> None:
        production = Production.of(tables, LARGE_PSF)
        nphotons = common_photon_count(production.photon_extremes)
        table = psf_table(ring_sums(production, LARGE_PSF), LARGE_PSF, nphotons)
        write_table("new_psf", table, "dist_xy")

    run_concurrently(
        spark,
        lambda: write_table("old_light", tables["old_light_table"], "x", "y"),
        lambda: write_table("old_psf", tables["old_psf"], "dist_xy"),
        lambda: publish_light_table(
            Production.of(tables, LARGE_S2), LARGE_S2, f"{root}/new_light"
        ),
        write_candidate_psf,
    )
    return union_tables(
        compare_products(spark, f"{root}/old_{name}", f"{root}/new_{name}").select(
            F.lit(name).alias("product"), "*"
        )
        for name in ("light", "psf")
    )
