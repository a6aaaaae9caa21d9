"""Event-level operators: integrate readings over time and derive emission points."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumigrid.distribution import lookup, skewed_join
from lumigrid.functions.aggregates import total_charge
from lumigrid.functions.binning import Grid
from lumigrid.operators.runs import FileSet
from lumigrid.operators.sensors import SensorSet, filter_by_sensors
from lumigrid.settings import BoundingBox
from lumigrid.sources.schemas import EVENT_KEY, POINT_COLUMNS

EventJoin = Callable[[DataFrame, DataFrame], DataFrame]


def emission_points(particles: DataFrame) -> DataFrame:
    """Select the event key and initial coordinates of each particle."""
    return particles.select(*EVENT_KEY, *POINT_COLUMNS)


def event_points(points: DataFrame) -> DataFrame:
    """Return each event's ``particle_count`` and, if that is 1, its emission point."""
    count = F.count("*")
    coordinates = [
        F.when(count == 1, F.max(name)).alias(name) for name in POINT_COLUMNS
    ]
    return points.groupBy(EVENT_KEY).agg(count.alias("particle_count"), *coordinates)


def single_points(points: DataFrame) -> DataFrame:
    """Return the emission points of single-particle events."""
    return (
        event_points(points).filter(F.col("particle_count") == 1).drop("particle_count")
    )


def event_presence(particles: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one row per event in either table, with ``has_particle`` and ``has_reading`` flags."""
    particle_keys = particles.select(*EVENT_KEY, F.lit(True).alias("is_particle"))
    all_keys = particle_keys.union(readings.select(*EVENT_KEY, F.lit(False)))
    return all_keys.groupBy(EVENT_KEY).agg(
        F.bool_or("is_particle").alias("has_particle"),
        F.bool_or(~F.col("is_particle")).alias("has_reading"),
    )


def events_per_file(rows: DataFrame) -> DataFrame:
    """Count the distinct ``events`` in each file."""
    return rows.groupBy("file_id").agg(F.count_distinct("event_id").alias("events"))


def assign_grid_cells(points: DataFrame, grid: Grid) -> DataFrame:
    """Filter to the points inside the grid and add their ``cell`` index."""
    return points.filter(grid.contains("initial_")).withColumn(
        "cell", grid.cell("initial_")
    )


def is_in_box(box: BoundingBox) -> Column:
    """Return whether a row's emission point is inside the box, boundary included."""
    return F.col("initial_x").between(*box.x_range) & F.col("initial_y").between(
        *box.y_range
    )


def select_event_readings(readings: DataFrame, selected_events: DataFrame) -> DataFrame:
    """Return the raw readings of ``selected_events``, joined with that table's other columns."""
    files = FileSet(selected_events.select("file_id").distinct())
    return lookup(files.prefilter(readings), selected_events, EVENT_KEY)


def integrate_charge(readings: DataFrame) -> DataFrame:
    """Sum ``charge`` over time bins for each event and sensor."""
    return readings.groupBy(*EVENT_KEY, "sensor_id").agg(total_charge())


def event_charge(readings: DataFrame) -> DataFrame:
    """Sum ``charge`` over sensors and time bins for each event."""
    return readings.groupBy(EVENT_KEY).agg(total_charge())


def response_counts(readings: DataFrame) -> DataFrame:
    """Pre-aggregate ``reading_count``, ``event_count``, ``most_readings`` and ``charge`` by sensor.

    Each row covers eight consecutive events of one file, with one counter per event. Consecutive
    events hit the same sensors, so this shuffles far fewer rows than grouping by event would.
    """
    counters = [f"event_{offset}" for offset in range(8)]
    counts = (
        f"count(*) FILTER (WHERE event_id & 7 = {i}) AS {c}"
        for i, c in enumerate(counters)
    )
    blocks = readings.groupBy("file_id", "sensor_id", F.shiftright("event_id", 3))
    return blocks.agg(*map(F.expr, counts), total_charge()).selectExpr(
        "file_id",
        "sensor_id",
        f"{' + '.join(counters)} AS reading_count",
        f"{' + '.join(f'least({counter}, 1)' for counter in counters)} AS event_count",
        f"greatest({', '.join(counters)}) AS most_readings",
        "charge",
    )


def charge_vectors(readings: DataFrame, sensor_ids: Sequence[int]) -> DataFrame:
    """Pivot each event into a ``charges`` array of sensor sums, null for sensors without readings.

    The result has the same sums as ``integrate_charge`` but is much smaller, and is already
    partitioned by event for the join that usually follows.
    """
    sums = (
        f"sum(coalesce(charge, 0)) FILTER (WHERE sensor_id = {i:d})" for i in sensor_ids
    )
    charges = F.expr(f"CAST(array({', '.join(sums)}) AS array<bigint>) AS charges")
    return readings.groupBy(EVENT_KEY).agg(charges)


def explode_charges(vectors: DataFrame, sensor_ids: Sequence[int]) -> DataFrame:
    """Explode non-null ``charges`` into rows of ``place`` (index), ``charge`` and ``sensor_id``."""
    ids_sql = f"CAST(array({', '.join(map(str, sensor_ids))}) AS array<bigint>)"
    return (
        vectors.select("*", F.posexplode("charges").alias("place", "charge"))
        .filter(F.col("charge").isNotNull())
        .withColumn("sensor_id", F.expr(f"{ids_sql}[place]"))
        .drop("charges")
    )


def attach_position(
    charges: DataFrame, points: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join charges to points on the event key, assuming a bounded number of points per event.

    Both sides grow with the data and compress too well for size estimates to be reliable, so a
    sort-merge join is forced.
    """
    return charges.join(points.hint("merge"), EVENT_KEY, how)


def repeat_for_points(per_event: DataFrame, points: DataFrame) -> DataFrame:
    """Join like ``attach_position``, but handle skew from events with any number of points."""
    return skewed_join(per_event, points, EVENT_KEY)


def join_charges_to_points(
    readings: DataFrame,
    sensors: SensorSet,
    points: DataFrame,
    join_fn: EventJoin = attach_position,
) -> DataFrame:
    """Return one row per point and sensor that responded in its event, with the ``charge``."""
    readings = filter_by_sensors(readings, sensors)
    if not sensors.is_few:
        return join_fn(integrate_charge(readings), points)
    vectors = charge_vectors(readings, sensors.ids)
    return explode_charges(join_fn(vectors, points), sensors.ids).drop("place")


def zero_fill_charges(pairs: DataFrame, charges: DataFrame) -> DataFrame:
    """Left-join ``charge`` to event-sensor pairs, filling in 0 where the sensor has no readings."""
    return pairs.join(charges.hint("merge"), [*EVENT_KEY, "sensor_id"], "left").fillna(
        0, ["charge"]
    )
