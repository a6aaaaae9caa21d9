"""The point-spread function (PSF): SiPM charge per photon by distance and depth.

Unlike a light table, it counts sensors with no signal as 0 and requires all runs to have the same
photon count.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.distribution import is_broadcastable
from lumigrid.functions.binning import Axis
from lumigrid.functions.numeric import psf_value
from lumigrid.operators import rings
from lumigrid.operators.cells import pivot
from lumigrid.operators.events import attach_position, event_points
from lumigrid.operators.inspection import count_missing_values
from lumigrid.plans.production import Production, origin
from lumigrid.session import materialize, new_output_path, run_concurrently
from lumigrid.settings import LARGE_PSF, SMALL_PSF, PsfSettings
from lumigrid.sources.products import Product, read_product, write_product
from lumigrid.sources.schemas import EVENT_KEY
from lumigrid.sources.tables import TableSource, Tables
from lumigrid.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PsfResult:
    """A PSF table and, if it was not published, the rejection reason."""

    table: DataFrame
    refusal: str | None


def common_photon_count(photon_extremes: set[int]) -> int | None:
    """Return the photon count shared by all runs, or None if they differ or there are no runs."""
    return min(photon_extremes) if len(photon_extremes) == 1 else None


def psf_events(production: Production, settings: PsfSettings) -> DataFrame:
    """Return the events valid for a PSF: those with a single emission point, inside the gap."""
    return rings.assign_depth_slices(production.single_points(), settings.depth)


def ring_charges(
    production: Production, events: DataFrame, distance_axis: Axis
) -> DataFrame:
    """Return the SiPM charges of materialized ``events``, each with its slice and ring.

    Charge is additive within a ring, so the readings need no shuffle if the events can be
    broadcast. Otherwise they are first summed over time.
    """
    sipms = production.sipms
    if is_broadcastable(events.count()):
        charges = production.scan("sns_response").join(F.broadcast(events), EVENT_KEY)
    else:
        charges = attach_position(production.charges(sipms), events)
    return rings.radial_charge(charges, sipms, distance_axis)


def ring_sums(
    production: Production, settings: PsfSettings, accept: Column | None = None
) -> DataFrame:
    """Aggregate charge and counts for each ``slice_no`` and ``ring`` with an event-sensor pair."""
    events = psf_events(production, settings)
    events = materialize(events if accept is None else events.filter(accept))
    return rings.sum_by_slice_and_ring(
        ring_charges(production, events, settings.distance),
        rings.radial_entries(events, production.sipms, settings.distance),
    )


def ring_label(settings: PsfSettings) -> Column:
    """Return ``dist_xy``, the inner edge of the ring in the ``ring`` column."""
    return settings.distance.low_edge("ring").alias("dist_xy")


def psf_cells(
    sums: DataFrame, settings: PsfSettings, nphotons: int | None
) -> DataFrame:
    """Return a long-format PSF with the charge and entry count used to compute each value."""
    psf = psf_value("charge", "entries", nphotons).alias("psf")
    return sums.select("slice_no", ring_label(settings), "charge", "entries", psf)


def psf_table(
    sums: DataFrame, settings: PsfSettings, nphotons: int | None
) -> DataFrame:
    """Pivot a PSF to the published layout: one row per ring and one column per slice."""
    slice_names = rings.slice_columns(settings.depth)
    values = sums.withColumn("psf", psf_value("charge", "entries", nphotons))
    all_rings = sums.sparkSession.range(settings.distance.bins, numPartitions=1).toDF(
        "ring"
    )
    wide = all_rings.join(
        pivot(values, ["ring"], "slice_no", "psf", slice_names), "ring", "left"
    )
    return wide.select(ring_label(settings), *slice_names.values())


def publish_psf(production: Production, settings: PsfSettings, path: str) -> PsfResult:
    """Build a PSF and publish it, unless photon counts differ or a cell has no entries.

    A rejection leaves the existing product unchanged. Skipped files and events are always written
    to ``<path>_report``, with any rejection reason in its commit metadata.
    """
    spark = production.tables.spark
    provenance = origin(production, settings)
    report = VersionedFolder(spark, f"{path}_report").draft()
    production.prefetch(production.sipms)
    sums, photon_extremes, _ = run_concurrently(
        spark,
        lambda: ring_sums(production, settings),
        lambda: production.photon_extremes,
        lambda: report.write_all(_skipped_reports(production)),
    )
    table = materialize(psf_table(sums, settings, common_photon_count(photon_extremes)))
    rejection_reason = _rejection_reason(table, photon_extremes)
    report.commit(refusal=rejection_reason)
    if rejection_reason:
        log.warning("%s is not published: %s", settings.product, rejection_reason)
        return PsfResult(table.orderBy("dist_xy"), rejection_reason)
    write_product(
        spark,
        path,
        Product({"table": table}, ["dist_xy"], settings.config, {}, provenance),
    )
    return PsfResult(read_product(spark, path), None)


def _skipped_reports(production: Production) -> dict[str, DataFrame]:
    multi_particle_events = event_points(production.points()).filter(
        F.col("particle_count") > 1
    )
    return {
        "skipped": production.skipped_files(),
        "skipped_events": multi_particle_events.select(*EVENT_KEY, "particle_count"),
    }


def _rejection_reason(table: DataFrame, photon_extremes: set[int]) -> str | None:
    if len(photon_extremes) > 1:
        return (
            f"photon counts range from {min(photon_extremes)} to {max(photon_extremes)}"
        )
    missing_count = count_missing_values(table)
    return f"cells without entries: {missing_count}" if missing_count else None


def _publish_and_read(
    tables: Tables, settings: PsfSettings, output_dir: str | None
) -> DataFrame:
    path = f"{output_dir or new_output_path(tables.spark)}/{settings.product}"
    return publish_psf(Production.of(tables, settings), settings, path).table


def point_spread_function(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Build and return the large detector's PSF, publishing it only if it is valid."""
    return _publish_and_read(Tables(spark, data_dir), LARGE_PSF, output_dir)


def small_point_spread_function(
    spark: SparkSession, data_dir: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Build and return the small detector's PSF, publishing it only if it is valid."""
    return _publish_and_read(Tables(spark, data_dir), SMALL_PSF, output_dir)
