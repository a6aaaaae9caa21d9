"""Reconstruct emission points from SiPM charges using Richardson-Lucy deconvolution."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumigrid.distribution import lookup, task_count
from lumigrid.functions.numeric import is_finite
from lumigrid.operators.sensors import SensorSet, event_sensor_pairs
from lumigrid.sources.schemas import EVENT_KEY


@dataclass(frozen=True)
class DeconvolutionConfig:
    """Deconvolution parameters. Distances are in mm from the event's brightest sensor."""

    sensor_radius: float = 40.0
    pixel_offsets: tuple[float, ...] = tuple(range(-10, 11, 2))
    iterations: int = 20


def deconvolve(
    charges: DataFrame, sensors: SensorSet, psf: DataFrame, config: DeconvolutionConfig
) -> DataFrame:
    """Reconstruct ``x`` and ``y`` for each event with a positive charge.

    The position is null if no pixel can account for the observed charge.

    ``charges`` has one row per event and sensor in ``sensors``. ``psf`` has one ``value`` per
    ``dist_xy``, the inner edge of a 1 mm radial bin. An aggregated event row holds at most one
    entry per sensor. Events with the same brightest sensor share a response matrix and are solved
    together.
    """
    profile = _load_psf_profile(psf, config)
    offsets = np.array(config.pixel_offsets, dtype=float)
    iterations = config.iterations

    centres = sensors.table.toDF("brightest", "initial_x", "initial_y")
    sensor_pairs = event_sensor_pairs(centres, sensors, config.sensor_radius)
    neighbourhoods = sensor_pairs.groupBy(centres.columns).agg(
        F.sort_array(F.collect_list(F.struct(*sensors.table.columns))).alias("nearby")
    )
    hits = F.collect_list(F.struct("charge", "sensor_id")).alias("hits")
    brightest = F.min(F.struct(-F.col("charge"), "sensor_id"))["sensor_id"].alias(
        "brightest"
    )
    events = (
        charges.where(F.col("charge") > 0)
        .repartition(task_count(charges.sparkSession), *EVENT_KEY)
        .groupBy(EVENT_KEY)
        .agg(hits, brightest)
        .transform(
            lookup, neighbourhoods, "brightest", "left", at_most=sensor_pairs.count()
        )
    )

    def reconstruct_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            brightest_ids = batch["brightest"].to_numpy()
            for sensor_id in np.unique(brightest_ids):
                group = batch.filter(brightest_ids == sensor_id)
                x, y = _reconstruct_positions(group, profile, offsets, iterations)
                result = group.select(EVENT_KEY).append_column(
                    "x", pa.array(x, from_pandas=True)
                )
                yield result.append_column("y", pa.array(y, from_pandas=True))

    return events.mapInArrow(
        reconstruct_partition, "file_id long, event_id long, x double, y double"
    )


def _load_psf_profile(psf: DataFrame, config: DeconvolutionConfig) -> np.ndarray:
    """Collect the PSF for the few dozen radial bins in range; missing or invalid values are 0."""
    num_bins = int(config.sensor_radius + 2 * max(map(abs, config.pixel_offsets))) + 1
    is_valid_bin = F.col("dist_xy").between(0, num_bins - 1) & (
        F.col("dist_xy") % 1 == 0
    )
    profile = np.zeros(num_bins)
    for row in psf.where(
        is_valid_bin & is_finite("value") & (F.col("value") > 0)
    ).collect():
        profile[int(row.dist_xy)] = row.value
    return profile


def _safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, fill_value: float = 0.0
) -> np.ndarray:
    return np.divide(
        numerator,
        denominator,
        out=np.full(numerator.shape, fill_value),
        where=denominator != 0,
    )


def _reconstruct_positions(
    events: pa.RecordBatch, profile: np.ndarray, offsets: np.ndarray, iterations: int
) -> np.ndarray:
    """Return a ``(2, n)`` array of x and y for events that share the same brightest sensor."""
    if events["nearby"].null_count:
        return np.full((2, events.num_rows), np.nan)
    nearby_ids, sensor_x, sensor_y = (
        field.to_numpy() for field in events["nearby"][0].values.flatten()
    )
    pixel_x = np.repeat(events["initial_x"][0].as_py() + offsets, len(offsets))
    pixel_y = np.tile(events["initial_y"][0].as_py() + offsets, len(offsets))
    distance = np.sqrt(
        (sensor_x[:, None] - pixel_x) ** 2 + (sensor_y[:, None] - pixel_y) ** 2
    )
    response = profile[np.maximum(np.ceil(distance) - 1, 0).astype(int)]

    charge, sensor_id = (
        field.to_numpy() for field in events["hits"].flatten().flatten()
    )
    event_idx = np.repeat(np.arange(events.num_rows), events["hits"].value_lengths())
    is_nearby = np.isin(sensor_id, nearby_ids)
    observed = np.zeros((events.num_rows, len(nearby_ids)))
    observed[event_idx[is_nearby], nearby_ids.searchsorted(sensor_id[is_nearby])] = (
        charge[is_nearby]
    )

    back_projection = _safe_divide(response, response.sum(axis=0))
    weights = np.ones((events.num_rows, len(pixel_x)))
    for _ in range(iterations):
        weights *= _safe_divide(observed, weights @ response.T) @ back_projection
    return _safe_divide(
        np.stack([weights @ pixel_x, weights @ pixel_y]), weights.sum(axis=1), np.nan
    )
