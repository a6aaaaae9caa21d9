"""Detection of dead and dim SiPMs by comparing observed with expected charge.

A sensor's response rate depends on where light was emitted, so each sensor is evaluated only on
events for which the released point-spread function (PSF) predicts a clear signal.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.distribution import lookup, spread
from lumigrid.functions.binning import Axis
from lumigrid.functions.numeric import is_finite
from lumigrid.operators.cells import unpivot
from lumigrid.operators.events import attach_position, zero_fill_charges
from lumigrid.operators.rings import assign_depth_slices, slice_columns
from lumigrid.operators.sensors import SensorSet, event_sensor_pairs
from lumigrid.plans.production import Production
from lumigrid.session import materialize
from lumigrid.settings import LARGE_PSF, LARGE_S2
from lumigrid.sources.schemas import EVENT_KEY
from lumigrid.sources.tables import TableSource, Tables

_SLICE_PHOTON_KEYS = ["slice_no", "nphotons"]


def find_sensors_above_threshold(
    points: DataFrame,
    sipms: SensorSet,
    psf: DataFrame,
    depth_axis: Axis,
    least_charge: float,
) -> DataFrame:
    """Pair each point in the gap with sensors whose ``expected_charge`` is >= ``least_charge``.

    The expected charge is the point's ``nphotons`` times the PSF of its depth slice, in 1 mm rings.
    A point's search radius ends at the outermost ring that meets the threshold for its depth and
    photon count, so an outlier in one slice's tail does not widen the search for other slices.
    """
    if not least_charge > 0:
        raise ValueError(
            "least_charge must be positive, or every sensor would count as lit"
        )
    yields = unpivot(psf, ["dist_xy"], "slice_no", "light", slice_columns(depth_axis))
    yields = yields.filter(is_finite("dist_xy"))
    yield_count = yields.count()

    def filter_by_expected_charge(df: DataFrame, *join_keys: str) -> DataFrame:
        df = lookup(df, yields, join_keys, at_most=yield_count)
        df = df.withColumn("expected_charge", F.col("nphotons") * F.col("light"))
        return df.filter(F.col("expected_charge") >= least_charge)

    points = materialize(
        spread(assign_depth_slices(points, depth_axis), *EVENT_KEY, "initial_x")
    )
    rings = filter_by_expected_charge(
        points.select(_SLICE_PHOTON_KEYS).distinct(), "slice_no"
    )
    radii = materialize(
        rings.groupBy(_SLICE_PHOTON_KEYS).agg((F.max("dist_xy") + 1).alias("reach"))
    )
    pairs = event_sensor_pairs(
        lookup(points, radii, _SLICE_PHOTON_KEYS), sipms, F.col("reach")
    )
    ring = F.greatest(F.ceil("distance") - 1, F.lit(0)).cast("double")
    lit_pairs = filter_by_expected_charge(
        pairs.withColumn("dist_xy", ring), "slice_no", "dist_xy"
    )
    return lit_pairs.select(*EVENT_KEY, "sensor_id", "expected_charge")


def sipm_efficiency(
    spark: SparkSession,
    data_dir: TableSource,
    least_charge: float = 5.0,
    least_events: int = 3,
    dim_below: float = 0.5,
) -> DataFrame:
    """Compare each large-detector SiPM's charge in the S2 runs with the released PSF's prediction.

    Only events with a single point, inside the gap, and at least one SiPM reading are included. An
    event counts as lit for a sensor if its expected charge is at least ``least_charge``, and
    ``efficiency`` is the ratio of observed to expected charge over those events. ``status`` is
    ``unlit`` with fewer than ``least_events`` lit events, ``dead`` if none had a positive charge,
    ``dim`` if the efficiency is below ``dim_below``, and ``ok`` otherwise.
    """
    tables = Tables(spark, data_dir)
    production = Production.of(tables, LARGE_S2)
    sipms = production.sipms
    charges = materialize(production.charges(sipms))
    points = attach_position(
        charges.select(EVENT_KEY).distinct(), production.single_points()
    )
    lit_pairs = find_sensors_above_threshold(
        points, sipms, tables["old_psf"], LARGE_PSF.depth, least_charge
    )
    sensor_stats = (
        zero_fill_charges(lit_pairs, charges)
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("lit_events"),
            F.count_if(F.col("charge") <= 0).alias("silent_events"),
            F.sum("charge").alias("charge"),
            F.sum("expected_charge").alias("expected_charge"),
        )
    )
    status = (
        F.when(F.col("lit_events") < max(least_events, 1), "unlit")
        .when(F.col("silent_events") == F.col("lit_events"), "dead")
        .when(F.col("efficiency") < dim_below, "dim")
        .otherwise("ok")
    )
    return (
        sipms.table.join(sensor_stats, "sensor_id", "left")
        .fillna(0, sensor_stats.columns)
        .withColumn("efficiency", F.try_divide("charge", "expected_charge"))
        .withColumn("status", status)
    )
