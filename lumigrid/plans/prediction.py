"""Predict each sensor's charge from energy deposits using the released light table and PSF."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.distribution import lookup, skewed_join, spread
from lumigrid.functions.numeric import finite_or_zero, is_finite
from lumigrid.operators.cells import sensor_columns, unpivot
from lumigrid.operators.events import assign_grid_cells
from lumigrid.operators.rings import slice_columns
from lumigrid.operators.runs import FileSet
from lumigrid.operators.sensors import (
    event_sensor_pairs,
    filter_by_sensors,
    load_sensors,
    join_sensor_positions,
    sensor_distance,
)
from lumigrid.session import materialize, new_output_path
from lumigrid.settings import LARGE, LARGE_PSF, LARGE_S2_GRID
from lumigrid.sources.schemas import EVENT_KEY
from lumigrid.sources.tables import TableSource, Tables
from lumigrid.sources.versions import VersionedFolder

_READING_KEYS = [*EVENT_KEY, "sensor_id"]
# Light values are bucketed on a log2 scale, with the bucket index clamped to +/- _MAX_BUCKET.
_BUCKETS_PER_DOUBLING = 16
_MAX_BUCKET = 1_600


def _light_sources(tables: Tables, photons_per_mev: float) -> DataFrame:
    """Return the ``photons`` emitted per event and (x, y) position."""
    runs = FileSet(tables["run_files"].filter(F.col("detector") == LARGE.name))
    hits = tables["hits"].filter(is_finite("x") & is_finite("y") & is_finite("energy"))
    hits = hits.filter(F.col("energy") > 0)
    xy_cols = [F.col(axis).cast("double").alias(f"initial_{axis}") for axis in "xy"]
    photons = F.sum(F.col("energy").cast("double") * photons_per_mev).alias("photons")
    return materialize(
        runs.reduce(hits, lambda df: df.groupBy(*EVENT_KEY, *xy_cols).agg(photons))
    )


def _sum_charges(light_df: DataFrame, kind: str) -> DataFrame:
    charge = F.sum(F.col("photons") * F.col("light")).alias("expected_charge")
    return light_df.groupBy(*_READING_KEYS, F.lit(kind).alias("kind")).agg(charge)


def _predict_pmt_charges(tables: Tables, sources: DataFrame) -> DataFrame:
    grid = LARGE_S2_GRID
    pmts = load_sensors(tables["sensors"], LARGE.name, "PMT")
    light_table = (
        tables["old_light_table"].filter(grid.is_centre()).select("*", grid.cell())
    )
    yields = unpivot(light_table, ["cell"], "sensor_id", "light", sensor_columns(LARGE))
    yields = filter_by_sensors(yields, pmts).filter("light > 0")
    light_df = lookup(
        assign_grid_cells(sources, grid),
        yields,
        "cell",
        at_most=grid.size * len(LARGE.pmt_ids),
    )
    return _sum_charges(light_df, "PMT")


def max_light_distance(yields: DataFrame, min_light: Column) -> Column:
    """Return the distance beyond which no 1 mm ring (``dist_xy``, ``light``) reaches ``min_light``.

    A PSF need not decrease monotonically, so this uses its maximum beyond each ring. Light is
    compared in 4% buckets, which may slightly overestimate the distance but never underestimates
    it. The result is null if ``min_light`` is above the highest bucket of any ring.
    """

    def to_bucket(light: Column) -> Column:
        index = F.floor(_BUCKETS_PER_DOUBLING * F.log2(light))
        return F.least(F.greatest(index, F.lit(-_MAX_BUCKET)), F.lit(_MAX_BUCKET)).cast(
            "int"
        )

    rings_by_bucket = yields.filter(is_finite("dist_xy")).groupBy(
        to_bucket(F.col("light"))
    )
    outer_edges = dict(rings_by_bucket.agg(F.max("dist_xy") + 1).collect())
    max_bucket = max(outer_edges, default=0)
    min_bucket = min(outer_edges, default=0)
    radii = accumulate(
        (outer_edges.get(i, 0) for i in range(max_bucket, min_bucket - 1, -1)), max
    )
    radius_array = F.expr(f"array({', '.join(f'{radius!r}d' for radius in radii)})")
    return F.get(
        radius_array, max_bucket - F.greatest(to_bucket(min_light), F.lit(min_bucket))
    )


def _predict_sipm_charges(
    tables: Tables, sources: DataFrame, min_charge: float
) -> DataFrame:
    """Predict SiPM charges, pruning sensors that cannot reach ``min_charge``.

    A sensor is a candidate if it would reach the threshold with all of the event's photons emitted
    from one of its points. Each event's search radius is bounded by its own photon total.
    """
    slice_cols = slice_columns(LARGE_PSF.depth).values()
    mean = sum(F.greatest(finite_or_zero(c), F.lit(0.0)) for c in slice_cols) / len(
        slice_cols
    )
    yields = (
        tables["old_psf"].select("dist_xy", mean.alias("light")).filter("light > 0")
    )
    ring_count = yields.count()
    sipms = load_sensors(tables["sensors"], LARGE.name, "SIPM")

    def join_psf(pairs: DataFrame, distance: Column) -> DataFrame:
        ring = F.greatest(F.ceil(distance) - 1, F.lit(0)).cast("double")
        return lookup(
            pairs.withColumn("dist_xy", ring), yields, "dist_xy", at_most=ring_count
        )

    thresholds = sources.groupBy(EVENT_KEY).agg(
        (0.999 * min_charge / F.sum("photons")).alias("needed")
    )
    points = materialize(
        spread(skewed_join(sources, thresholds, EVENT_KEY), *EVENT_KEY, "initial_x")
    )
    points = points.withColumn("reach", max_light_distance(yields, F.col("needed")))
    pairs = event_sensor_pairs(points, sipms, F.col("reach"))
    meets_threshold = F.col("light") >= F.col("needed")
    candidates = (
        join_psf(pairs, F.col("distance"))
        .filter(meets_threshold)
        .select(_READING_KEYS)
        .distinct()
    )
    candidates = join_sensor_positions(
        skewed_join(candidates, sources, EVENT_KEY), sipms
    )
    return _sum_charges(join_psf(candidates, sensor_distance()), "SIPM")


def predict_sensor_charges(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    photons_per_mev: float = 5e7,
    least_charge: float = 0.01,
) -> DataFrame:
    """Write and return the charge per event and sensor predicted by the released S2 table and PSF.

    PMT yields are looked up by the deposit's grid cell. SiPM yields come from the depth-averaged
    PSF at the deposit's distance from the sensor. Invalid entries contribute no light, and totals
    below ``least_charge`` are filtered out.
    """
    tables = Tables(spark, data_dir)
    sources = _light_sources(tables, photons_per_mev)
    charges = _predict_pmt_charges(tables, sources).union(
        _predict_sipm_charges(tables, sources, least_charge)
    )
    folder = VersionedFolder(
        spark, f"{output_dir or new_output_path(spark)}/predicted_charges"
    )
    folder.commit({"table": charges.filter(F.col("expected_charge") >= least_charge)})
    return folder.read("table")
