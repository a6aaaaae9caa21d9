"""Sensor sets, and joins from readings or emission points to their sensors."""

from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lumigrid.distribution import lookup
from lumigrid.functions.numeric import planar_distance

# Sets up to this size are collected to the driver once (a few MB). Larger sets are only joined.
MAX_LOCAL_SENSORS = 200_000
# Maximum number of ids inlined into query plans, as filters and as one column per sensor.
MAX_INLINE_SENSORS = 96
# With a per-point radius, tile sizes are 1 mm times a power of this factor.
TILE_GROWTH = 2**0.5


class SensorSet:
    """A set of sensors, backed by a DataFrame of ``sensor_id``, ``sensor_x`` and ``sensor_y``."""

    def __init__(self, table: DataFrame) -> None:
        self.table = table.select("sensor_id", "sensor_x", "sensor_y")

    @cached_property
    def _local(self) -> list[Row] | None:
        rows = self.table.take(MAX_LOCAL_SENSORS + 1)
        return sorted(rows) if len(rows) <= MAX_LOCAL_SENSORS else None

    @cached_property
    def size(self) -> int:
        """The number of sensors."""
        return self.table.count() if self._local is None else len(self._local)

    @property
    def is_few(self) -> bool:
        """Whether the set is non-empty and small enough to inline each sensor in a query plan."""
        return 0 < self.size <= MAX_INLINE_SENSORS

    @property
    def ids(self) -> list[int]:
        """The sorted distinct ids. Safe to collect, as the catalogue does not grow with the runs."""
        rows = (
            self.table.select("sensor_id").collect()
            if self._local is None
            else self._local
        )
        return sorted({row.sensor_id for row in rows})

    def in_range(self, rows: DataFrame) -> DataFrame:
        """Drop rows outside the set's id range with a pushdown filter."""
        if not self._local:
            return rows
        min_id = self._local[0].sensor_id
        max_id = self._local[-1].sensor_id
        return rows.filter(f"sensor_id >= {min_id} AND sensor_id <= {max_id}")

    @property
    def positions(self) -> np.ndarray | None:
        """One (x, y) row per sensor, or ``None`` if the set is too large to send to every task."""
        if self._local is None:
            return None
        return np.array([(row.sensor_x, row.sensor_y) for row in self._local]).reshape(
            -1, 2
        )


def load_sensors(catalogue: DataFrame, detector: str, kind: str) -> SensorSet:
    """Load one detector's PMTs or SiPMs. Sensor ids are not unique across detectors."""
    return SensorSet(
        catalogue.filter((F.col("detector") == detector) & (F.col("kind") == kind))
    )


def filter_by_sensors(readings: DataFrame, sensors: SensorSet) -> DataFrame:
    """Filter readings to the given sensors, avoiding a join when the set is small."""
    readings = sensors.in_range(readings)
    if not sensors.is_few:
        return lookup(
            readings, sensors.table, "sensor_id", "left_semi", at_most=sensors.size
        )
    ids = sensors.ids
    has_gaps = ids[-1] - ids[0] >= len(ids)
    return (
        readings.filter(f"sensor_id IN ({', '.join(map(str, ids))})")
        if has_gaps
        else readings
    )


def join_sensor_positions(readings: DataFrame, sensors: SensorSet) -> DataFrame:
    """Filter readings to the given sensors and add ``sensor_x`` and ``sensor_y``."""
    return lookup(
        sensors.in_range(readings), sensors.table, "sensor_id", at_most=sensors.size
    )


def canonicalize_sensor_ids(readings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Replace each ``sensor_id`` with the smallest id that has the same kind in every detector.

    This lets readings be summed per kind before their detector is known. Unknown ids are dropped.
    """
    kinds = F.sort_array(F.collect_list(F.struct("detector", "kind"))).alias("kinds")
    canonical_id = F.min("sensor_id").over(Window.partitionBy("kinds")).alias("alike")
    id_mapping = (
        catalogue.groupBy("sensor_id").agg(kinds).select("sensor_id", canonical_id)
    )
    joined = lookup(readings, id_mapping, "sensor_id", at_most=catalogue.count())
    return joined.withColumn("sensor_id", F.col("alike")).drop("alike")


def sensor_distance() -> Column:
    """Return the x-y distance from a row's emission point to its sensor."""
    return planar_distance("sensor_x", "sensor_y", "initial_x", "initial_y")


def tile_mates(
    points: DataFrame, sensors: SensorSet, radius: float | Column
) -> DataFrame:
    """Join each point to the candidate sensors in the 3x3 block of tiles covering its ``radius``.

    The plane is tiled once per required tile size, and each sensor is replicated to its own tile
    and the eight adjacent ones. Each point joins on one tile, of the smallest size that covers its
    radius.
    """
    if isinstance(radius, Column):
        points = points.filter((radius >= 0) & ~F.isnan(radius))
        tile_size = F.pow(
            TILE_GROWTH, F.ceil(F.log(TILE_GROWTH, F.greatest(radius, F.lit(1.0))))
        )
        tile_sizes = [
            F.lit(row[0]) for row in points.select(tile_size).distinct().collect()
        ]
    else:
        tile_size = F.lit(float(radius))
        tile_sizes = [tile_size]

    def tile_index(coordinate: str) -> Column:
        return F.rint(F.col(coordinate) / (F.col("tile_size") * 1.001))

    def explode_adjacent_tiles(coordinate: str) -> Column:
        return F.explode(
            F.array(*(tile_index(coordinate) + offset for offset in (-1, 0, 1)))
        )

    tiled_sensors = (
        sensors.table.withColumn(
            "tile_size", F.explode(F.array(*tile_sizes).cast("array<double>"))
        )
        .withColumn("tile_x", explode_adjacent_tiles("sensor_x"))
        .withColumn("tile_y", explode_adjacent_tiles("sensor_y"))
    )
    join_keys = ["tile_size", "tile_x", "tile_y"]
    return (
        points.withColumn("tile_size", tile_size)
        .withColumns(
            {"tile_x": tile_index("initial_x"), "tile_y": tile_index("initial_y")}
        )
        .transform(
            lookup, tiled_sensors, join_keys, at_most=9 * len(tile_sizes) * sensors.size
        )
        .drop(*join_keys)
    )


def event_sensor_pairs(
    points: DataFrame, sensors: SensorSet, radius: float | Column
) -> DataFrame:
    """Join each point to every sensor within ``radius`` in the x-y plane, and add ``distance``.

    ``radius`` is a constant or a per-point column. With a column, the cost scales with each point's
    own radius rather than the maximum. A null, NaN or negative radius matches no sensors.
    """
    candidates = tile_mates(points, sensors, radius).withColumn(
        "distance", sensor_distance()
    )
    return candidates.filter(F.col("distance") <= radius)
