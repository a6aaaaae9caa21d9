"""Analyses of the large detector's point-spread function (PSF) and its input events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumigrid.functions.numeric import is_finite, charge_per_photon, psf_value
from lumigrid.operators import rings
from lumigrid.operators.cells import unpivot
from lumigrid.operators.events import attach_position, is_in_box, zero_fill_charges
from lumigrid.operators.profiles import fit_profile
from lumigrid.operators.rings import SLICE_RING_KEYS
from lumigrid.operators.sensors import (
    event_sensor_pairs,
    join_sensor_positions,
    sensor_distance,
)
from lumigrid.plans.point_spread import (
    common_photon_count,
    psf_cells,
    psf_events,
    ring_charges,
    ring_label,
    ring_sums,
)
from lumigrid.plans.production import Production
from lumigrid.session import materialize
from lumigrid.settings import LARGE_PSF, PSF_UNIT_CELL, BoundingBox
from lumigrid.sources.schemas import EVENT_KEY
from lumigrid.sources.tables import TableSource, Tables

_CONTAINMENT_PERCENTILES = {"r50": 50, "r90": 90, "r99": 99}
_FIT_RADIUS = 50.0
_FIT_WIDTH_BOUNDS = (1.0, 50.0)


def _all_slices(spark: SparkSession) -> DataFrame:
    slice_numbers = spark.range(1, LARGE_PSF.depth.bins + 1, numPartitions=1)
    return slice_numbers.select(F.col("id").cast("int").alias("slice_no"))


def box_cut(
    spark: SparkSession, data_dir: TableSource, box: BoundingBox = PSF_UNIT_CELL
) -> DataFrame:
    """Return the emission points inside ``box``, with x and y relative to its centre."""
    tables = Tables(spark, data_dir)
    points = Production.of(tables, LARGE_PSF).listing.keep(
        tables["particles"].filter(is_in_box(box))
    )
    return points.select(
        *EVENT_KEY,
        (F.col("initial_x") - sum(box.x_range) / 2).alias("shifted_x"),
        (F.col("initial_y") - sum(box.y_range) / 2).alias("shifted_y"),
        "initial_z",
    )


def emission_map(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Count PSF emission points per square mm to show how uniformly they are distributed."""
    production = Production.of(Tables(spark, data_dir), LARGE_PSF)
    points = production.listing.keep(production.tables["particles"])
    # Unlike ``floor``, this expression stays a double, so extreme outliers cannot overflow.
    centres = [
        f"rint(initial_{c}) - int(rint(initial_{c}) > initial_{c}) + 0.5d" for c in "xy"
    ]
    binned = points.filter(is_finite("initial_x") & is_finite("initial_y")).selectExpr(
        *centres
    )
    return (
        binned.toDF("x", "y").groupBy("x", "y").agg(F.count("*").alias("point_count"))
    )


def events_per_slice(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Count accepted events per depth slice, with a grand total row."""
    events = psf_events(Production.of(Tables(spark, data_dir), LARGE_PSF), LARGE_PSF)
    slice_names = F.lit(list(rings.slice_columns(LARGE_PSF.depth).values()))
    return (
        _all_slices(spark)
        .join(events.groupBy("slice_no").count(), "slice_no", "left")
        .withColumn("slice_name", slice_names[F.col("slice_no") - 1])
        .rollup("slice_name")
        .agg(F.sum("count").alias("event_count"))
        .fillna({"slice_name": "total", "event_count": 0})
    )


def psf_cell_statistics(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Return the charge and the entry, pair and event counts per PSF cell, including empty ones."""
    production = Production.of(Tables(spark, data_dir), LARGE_PSF)
    events = psf_events(production, LARGE_PSF)
    sipms = production.sipms
    responses = attach_position(production.charges(sipms), events)
    sums = rings.sum_by_slice_and_ring(
        rings.radial_charge(responses, sipms, LARGE_PSF.distance).withColumn(
            "responses", F.lit(1)
        ),
        rings.radial_entries(events, sipms, LARGE_PSF.distance),
    )
    all_rings = F.explode(F.sequence(F.lit(0), F.lit(LARGE_PSF.distance.bins - 1)))
    cells = (
        _all_slices(spark)
        .withColumn("ring", all_rings)
        .join(sums, SLICE_RING_KEYS, "left")
    )
    return cells.fillna(0).select(
        "slice_no",
        ring_label(LARGE_PSF),
        "charge",
        "entries",
        "pair_count",
        (F.col("pair_count") - F.col("responses")).alias("silent_pairs"),
        "event_count",
    )


def psf_unit_cell(
    spark: SparkSession, data_dir: TableSource, box: BoundingBox = PSF_UNIT_CELL
) -> DataFrame:
    """Compute the PSF from events in one unit cell, which samples the sensor lattice uniformly."""
    production = Production.of(Tables(spark, data_dir), LARGE_PSF)
    sums = ring_sums(production, LARGE_PSF, accept=is_in_box(box))
    return psf_cells(sums, LARGE_PSF, common_photon_count(production.photon_extremes))


def psf_version_ratio(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Compare each cell of the new PSF with the released PSF, returning both values and a ratio."""
    tables = Tables(spark, data_dir)
    production = Production.of(tables, LARGE_PSF)
    nphotons = common_photon_count(production.photon_extremes)
    new_psf = psf_cells(ring_sums(production, LARGE_PSF), LARGE_PSF, nphotons)
    slice_cols = rings.slice_columns(LARGE_PSF.depth)
    old_psf = unpivot(
        tables["old_psf"], ["dist_xy"], "slice_no", "old_value", slice_cols
    )
    return new_psf.join(old_psf, ["slice_no", "dist_xy"], "left").select(
        "slice_no",
        "dist_xy",
        F.col("psf").alias("new_value"),
        "old_value",
        F.try_divide("psf", "old_value").alias("ratio"),
    )


def psf_containment(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Return the integer radii that contain 50%, 90% and 99% of each slice's SiPM charge."""
    tables = Tables(spark, data_dir)
    filtered_tables = tables.replace(
        sns_response=tables["sns_response"].filter(F.col("charge") > 0)
    )
    production = Production.of(filtered_tables, LARGE_PSF)
    events = materialize(psf_events(production, LARGE_PSF))
    charges = rings.sum_by_slice_and_ring(
        ring_charges(production, events, LARGE_PSF.distance)
    )

    window = Window.partitionBy("slice_no")
    decimal_sum = F.sum(F.col("charge").cast("decimal(20)"))
    cumulative = charges.withColumns(
        {
            "inside": decimal_sum.over(window.orderBy("ring")),
            "whole": decimal_sum.over(window),
        }
    )
    radius = LARGE_PSF.distance.low_edge("ring + 1").cast("int")
    radii = [
        F.min(F.when(100 * F.col("inside") >= percent * F.col("whole"), radius)).alias(
            name
        )
        for name, percent in _CONTAINMENT_PERCENTILES.items()
    ]
    return cumulative.groupBy("slice_no").agg(F.sum("charge").alias("charge"), *radii)


def approx_psf(
    spark: SparkSession, data_dir: TableSource, resolution: float = 0.4
) -> DataFrame:
    """Compute a PSF with exact charge and estimated entries, avoiding a full event-sensor join.

    Events within a square of ``resolution`` mm have nearly the same sensor distances, so one
    weighted representative is used per square. The cost then scales with the source area rather
    than the event count. Rings reached by fewer than half of a slice's events are too sensitive to
    position to estimate, so they are counted exactly over all events, which involves only the few
    sensors near those rings.
    """
    production = Production.of(Tables(spark, data_dir), LARGE_PSF)
    sipms = production.sipms
    distance = LARGE_PSF.distance
    events = psf_events(production, LARGE_PSF)
    events = materialize(events.filter(is_finite("initial_x") & is_finite("initial_y")))

    sampled = rings.sample_representatives(events, LARGE_PSF.depth, resolution)
    sums = rings.sum_by_slice_and_ring(
        ring_charges(production, events, distance),
        rings.weighted_entries(sampled, sipms, distance),
    )
    is_reliable = 2 * F.col("event_count") >= F.col("count")
    estimate = F.when(is_reliable, F.col("entries").cast("double")).alias("estimate")
    cells = sums.filter(F.col("charge") > 0).join(
        events.groupBy("slice_no").count(), "slice_no"
    )
    cells = materialize(cells.select(*SLICE_RING_KEYS, "charge", estimate))

    entries = F.col("estimate")
    sparse_rings = cells.filter(entries.isNull()).agg(F.collect_set("ring")).first()[0]
    if sparse_rings:
        exact_entries = rings.radial_entries(events, sipms, distance, only=sparse_rings)
        cells = cells.join(
            rings.sum_by_slice_and_ring(exact_entries), SLICE_RING_KEYS, "left"
        )
        entries = F.coalesce("entries", entries)
    nphotons = common_photon_count(production.photon_extremes)
    return cells.select(
        "slice_no",
        ring_label(LARGE_PSF),
        "charge",
        entries.alias("approx_entries"),
        psf_value("charge", entries, nphotons).alias("psf"),
    )


def near_sensor_response(
    spark: SparkSession, data_dir: TableSource, radius: float = _FIT_RADIUS
) -> DataFrame:
    """Return the unbinned PSF: charge per photon for each event and SiPM within ``radius``.

    SiPMs without readings are zero-filled.
    """
    production = Production.of(Tables(spark, data_dir), LARGE_PSF)
    pairs = event_sensor_pairs(
        psf_events(production, LARGE_PSF), production.sipms, radius
    )
    return zero_fill_charges(pairs, production.charges(production.sipms)).select(
        *EVENT_KEY,
        "sensor_id",
        "slice_no",
        "distance",
        charge_per_photon("charge").alias("value"),
    )


def psf_shape_fit(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Fit the peak and width of each slice's response near the emission point."""
    production = Production.of(Tables(spark, data_dir), LARGE_PSF)
    events = materialize(psf_events(production, LARGE_PSF))
    sipms = production.sipms
    responses = (
        join_sensor_positions(attach_position(production.charges(sipms), events), sipms)
        .withColumns(
            {"distance": sensor_distance(), "value": charge_per_photon("charge")}
        )
        .filter(F.col("distance") <= _FIT_RADIUS)
    )
    pairs = event_sensor_pairs(events, sipms, _FIT_RADIUS)
    return fit_profile(pairs, responses, "slice_no", _FIT_WIDTH_BOUNDS)
