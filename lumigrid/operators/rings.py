"""Charge and sensor counts in rings around emission points: the two inputs to a PSF.

A *ring* is a bin of x-y distance. Summing a ring's charge needs only the sensors that responded.
Counting its entries needs every sensor but no readings, so tasks compute the counts from geometry
alone and emit histograms. This avoids shuffling thousands of event-sensor pairs per event.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumigrid.distribution import lookup, spread
from lumigrid.functions.aggregates import vector_sum
from lumigrid.functions.binning import Axis
from lumigrid.functions.numeric import is_finite
from lumigrid.operators.runs import union_tables
from lumigrid.operators.sensors import (
    SensorSet,
    event_sensor_pairs,
    join_sensor_positions,
    sensor_distance,
)
from lumigrid.sources.schemas import EVENT_KEY

SLICE_RING_KEYS = ["slice_no", "ring"]
_COUNT_COLUMNS = ["entries", "pair_count", "event_count"]

# Number of distances a task holds at once, sized to roughly fit the CPU cache.
_DISTANCES_PER_BLOCK = 60_000
_TILES_PER_RADIUS = 10
# Approximate cap on the fraction of all events that one sample represents, even in dense regions.
_MAX_REPRESENTED_FRACTION = 1 / 2000


def assign_depth_slices(events: DataFrame, depth_axis: Axis) -> DataFrame:
    """Filter to the events inside the gap and add the one-based ``slice_no`` of their depth -z."""
    in_range = events.where(depth_axis.contains("-initial_z"))
    return in_range.withColumn("slice_no", depth_axis.index("-initial_z") + 1)


def slice_columns(depth_axis: Axis) -> dict[int, str]:
    """Map each slice number to a column name based on its deeper edge in whole mm."""
    names = {
        slice_no: f"z_m{int(edge)}"
        for slice_no, edge in enumerate(depth_axis.edges[1:], start=1)
    }
    if len(set(names.values())) < len(names):
        raise ValueError(f"slices of {depth_axis.width} mm would share column names")
    return names


def radial_charge(
    charges: DataFrame, sensors: SensorSet, distance_axis: Axis
) -> DataFrame:
    """Bin charges by distance, returning ``slice_no``, ``ring`` and ``charge``.

    ``charges`` must include each event's emission point and slice.
    """
    return (
        join_sensor_positions(charges, sensors)
        .withColumn("distance", sensor_distance())
        .where(distance_axis.contains("distance"))
        .select("slice_no", distance_axis.index("distance").alias("ring"), "charge")
    )


def radial_entries(
    events: DataFrame,
    sensors: SensorSet,
    distance_axis: Axis,
    only: Sequence[int] | None = None,
) -> DataFrame:
    """Compute partial counts per ``slice_no`` and ``ring``, whether or not the sensors responded.

    ``pair_count`` counts event-sensor pairs, ``entries`` each event's distinct distances, and
    ``event_count`` the events with a sensor in the ring. Two equidistant sensors are one entry.
    ``only`` limits the output to the given rings and prunes sensors that cannot fall in them.
    """
    valid_events = events.where(is_finite("initial_x") & is_finite("initial_y"))
    valid_events = spread(
        valid_events.select(*EVENT_KEY, "slice_no", "initial_x", "initial_y"),
        *EVENT_KEY,
    )
    if sensors.positions is None:
        counts = _count_by_join(valid_events, sensors, distance_axis)
        return counts if only is None else counts.where(F.col("ring").isin(list(only)))

    positions = events.sparkSession.sparkContext.broadcast(sensors.positions)
    edges = _ring_edges(distance_axis)
    ring_mask = np.isin(
        np.arange(distance_axis.bins),
        range(distance_axis.bins) if only is None else only,
    )

    def count_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for slice_no, counts in _count_slices(
            batches, positions.value, edges, ring_mask
        ).items():
            rings = pd.DataFrame(counts.T, columns=_COUNT_COLUMNS)
            rings = rings.assign(slice_no=slice_no, ring=rings.index)
            yield rings[ring_mask & (rings.pair_count > 0)]

    schema = "entries long, pair_count long, event_count long, slice_no int, ring int"
    return valid_events.drop(*EVENT_KEY).mapInPandas(count_partition, schema)


def sample_representatives(
    events: DataFrame, depth_axis: Axis, resolution: float
) -> DataFrame:
    """Sample one pseudorandom event per x-y tile of side ``resolution``, across all depths.

    Dense tiles are salted and yield one sample per salt bucket. The ``weights`` array counts the
    events that each sample represents in each slice.
    """
    tile_cols = {
        f"square_{c}": F.rint(F.col(f"initial_{c}") / resolution) + 0.0 for c in "xy"
    }
    events, total = events.withColumns(tile_cols), events.count()
    num_salts = F.ceil(
        F.count("*") / (max(total, 1) * _MAX_REPRESENTED_FRACTION)
    ).alias("lanes")
    tiled_events = lookup(
        events,
        events.groupBy(*tile_cols).agg(num_salts),
        list(tile_cols),
        at_most=total,
    )
    sample = F.min_by(
        F.struct(*EVENT_KEY, "initial_x", "initial_y"), F.xxhash64(*EVENT_KEY)
    )
    weights = vector_sum("bigint(slice_no = {i} + 1)", depth_axis.bins)
    groups = tiled_events.groupBy(
        *tile_cols, F.pmod(F.hash(*EVENT_KEY), F.col("lanes"))
    )
    return groups.agg(sample.alias("one"), weights.alias("weights")).select(
        "one.*", "weights"
    )


def weighted_entries(
    points: DataFrame, sensors: SensorSet, distance_axis: Axis
) -> DataFrame:
    """Compute partial ``entries`` and ``event_count`` per slice and ring from weighted points.

    ``points`` is the output of ``sample_representatives``.
    """
    points = spread(points, *EVENT_KEY)
    if sensors.positions is None:
        counts = _count_by_join(points, sensors, distance_axis, "weights")
        return counts.select("*", F.posexplode("weights")).selectExpr(
            "pos + 1 AS slice_no",
            "ring",
            "entries * col AS entries",
            "event_count * col AS event_count",
        )

    positions = points.sparkSession.sparkContext.broadcast(sensors.positions)
    edges = _ring_edges(distance_axis)

    def count_ring_entries(x: float, y: float) -> np.ndarray:
        distances = np.sqrt(
            (positions.value[:, 0] - x) ** 2 + (positions.value[:, 1] - y) ** 2
        )
        return np.diff(np.unique(distances).searchsorted(edges, side="right"))

    def count_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            entries = np.array(
                list(map(count_ring_entries, batch.initial_x, batch.initial_y))
            )
            weights = np.stack(batch.weights).T
            sums = {
                "entries": weights @ entries,
                "event_count": weights @ (entries > 0),
            }
            nonzero_idx = np.nonzero(sums["entries"])
            counts = {name: matrix[nonzero_idx] for name, matrix in sums.items()}
            yield pd.DataFrame(
                {"slice_no": nonzero_idx[0] + 1, "ring": nonzero_idx[1], **counts}
            )

    return points.mapInPandas(
        count_partition, "slice_no int, ring int, entries long, event_count long"
    )


def sum_by_slice_and_ring(*partials: DataFrame) -> DataFrame:
    """Sum all non-key columns per ``slice_no`` and ``ring``, treating missing columns as 0."""
    combined = union_tables(partials)
    value_cols = [name for name in combined.columns if name not in SLICE_RING_KEYS]
    return (
        combined.groupBy(SLICE_RING_KEYS)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .fillna(0, value_cols)
    )


def _ring_edges(distance_axis: Axis) -> np.ndarray:
    edges = np.array(distance_axis.edges)
    if distance_axis.include_low:
        edges[0] = np.nextafter(edges[0], -np.inf)
    return edges


def _count_by_join(
    events: DataFrame,
    sensors: SensorSet,
    distance_axis: Axis,
    group_col: str = "slice_no",
) -> DataFrame:
    """Compute the ``radial_entries`` counts by join, for a catalogue too large to broadcast."""
    pairs = event_sensor_pairs(events, sensors, distance_axis.high)
    return (
        pairs.where(distance_axis.contains("distance"))
        .groupBy(*EVENT_KEY, group_col, distance_axis.index("distance").alias("ring"))
        .agg(
            F.count_distinct("distance").alias("entries"),
            F.count("*").alias("pair_count"),
        )
        .select(
            group_col,
            "ring",
            "entries",
            "pair_count",
            F.lit(1).cast("long").alias("event_count"),
        )
    )


def _count_slices(
    batches: Iterator[pd.DataFrame],
    sensors: np.ndarray,
    edges: np.ndarray,
    ring_mask: np.ndarray,
) -> dict[int, np.ndarray]:
    """Compute ring counts per slice, processing points by tile to prune out-of-range sensors."""
    tile_size = edges[-1] / _TILES_PER_RADIUS
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        points = batch[["initial_x", "initial_y"]].to_numpy()
        tiles = batch.groupby([batch.slice_no, *np.rint(points / tile_size).T]).indices
        for (slice_no, *centre), indices in tiles.items():
            # Every point in a tile is less than tile_size from the tile's centre.
            distances = np.hypot(*(sensors - np.multiply(centre, tile_size)).T)
            candidates = sensors[
                _overlaps_rings(
                    distances - tile_size, distances + tile_size, edges, ring_mask
                )
            ]
            totals[slice_no] = totals.get(slice_no, 0) + _count_rings(
                points[indices], candidates, edges
            )
    return totals


def _overlaps_rings(
    min_distance: np.ndarray,
    max_distance: np.ndarray,
    edges: np.ndarray,
    ring_mask: np.ndarray,
) -> np.ndarray:
    """Return whether each distance range overlaps any ring selected by ``ring_mask``."""
    num_started = edges[:-1][ring_mask].searchsorted(max_distance, side="right")
    num_ended = edges[1:][ring_mask].searchsorted(min_distance, side="left")
    return num_started > num_ended


def _count_rings(
    points: np.ndarray, sensors: np.ndarray, edges: np.ndarray
) -> np.ndarray:
    """Count the entries, pairs and events in each ring, returned as a three-row array."""
    sensor_x, sensor_y = np.ascontiguousarray(sensors.T)
    counts = np.zeros((len(_COUNT_COLUMNS), len(edges) - 1), dtype=np.int64)
    block_size = max(1, _DISTANCES_PER_BLOCK // (len(sensors) + len(edges)))
    for start in range(0, len(points), block_size):
        block = points[start : start + block_size]
        distances = np.sqrt(
            (sensor_x - block[:, :1]) ** 2 + (sensor_y - block[:, 1:]) ** 2
        )
        distances.sort(axis=1)
        pairs = np.diff([row.searchsorted(edges, side="right") for row in distances])
        duplicates = np.sort(distances[:, 1:][distances[:, 1:] == distances[:, :-1]])
        duplicate_counts = np.diff(duplicates.searchsorted(edges, side="right"))
        counts += [
            pairs.sum(axis=0) - duplicate_counts,
            pairs.sum(axis=0),
            (pairs > 0).sum(axis=0),
        ]
    return counts
