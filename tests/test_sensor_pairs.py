"""Tests for the spatial join of points to sensors by per-point radius, against brute force."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumigrid import distribution
from lumigrid.operators import sensors
from lumigrid.operators.sensors import SensorSet, event_sensor_pairs, tile_mates
from lumigrid.plans.efficiency import sipm_efficiency
from lumigrid.plans.efficiency_sql import EFFICIENCY_PER_SIPM
from lumigrid.plans.prediction import max_light_distance, predict_sensor_charges
from tests.comparing import assert_same_rows, make_df, run_sql
from tests.toy_data import INF, NAN, ToyData

SENSOR_POSITIONS = [
    (15.0 * column, 15.0 * row) for column in range(-20, 21) for row in range(-20, 21)
]


def plane(spark):
    xs, ys = zip(*SENSOR_POSITIONS)
    return SensorSet(
        make_df(spark, sensor_id=range(len(SENSOR_POSITIONS)), sensor_x=xs, sensor_y=ys)
    )


def points(spark, rows):
    return make_df(
        spark, **dict(zip(["id", "initial_x", "initial_y", "reach"], zip(*rows)))
    )


@pytest.fixture
def formed(monkeypatch):
    """Capture the candidate pairs returned by each `tile_mates` call in a job."""
    candidate_dfs = []

    def record_candidates(*args):
        candidate_dfs.append(tile_mates(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(sensors, "tile_mates", record_candidates)
    return candidate_dfs


@pytest.mark.parametrize("broadcasts", [True, False])
def test_each_point_matches_exactly_the_sensors_within_its_radius(
    spark, monkeypatch, broadcasts
):
    if not broadcasts:
        monkeypatch.setattr(distribution, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(0)
    query_points = [
        (rng.uniform(-330, 330), rng.uniform(-330, 330), 1.04**n) for n in range(150)
    ]
    query_points += [
        (0.0, -0.0, radius) for radius in (0.0, 15.0, 16.0, 75.0, INF, NAN, -1.0, None)
    ]
    query_points += [(NAN, 0.0, 50.0), (0.0, None, 50.0), (1e300, 0.0, 50.0)]
    rows = [(point_id, *point) for point_id, point in enumerate(query_points)]
    expected = [
        (point_id, sensor_id)
        for point_id, x, y, radius in rows
        if None not in (y, radius)
        for sensor_id, position in enumerate(SENSOR_POSITIONS)
        if math.dist((x, y), position) <= radius
    ]
    pairs_df = event_sensor_pairs(points(spark, rows), plane(spark), F.col("reach"))
    assert sorted(pairs_df.select("id", "sensor_id").collect()) == expected


def test_outlier_radius_does_not_widen_search_for_other_points(spark):
    rng = random.Random(1)
    rows = [
        (n, rng.uniform(-250, 250), rng.uniform(-250, 250), 25.0 + n / 20)
        for n in range(300)
    ]
    points_df = points(spark, [*rows, (300, 0.0, 0.0, 500.0)])
    candidate_count = tile_mates(points_df, plane(spark), F.col("reach")).count()
    assert (
        candidate_count
        < 6 * event_sensor_pairs(points_df, plane(spark), F.col("reach")).count()
    )
    assert candidate_count < 0.05 * len(rows) * len(SENSOR_POSITIONS)


def test_max_light_distance_uses_outermost_ring_meeting_threshold(spark):
    yields_df = make_df(
        spark, dist_xy=[0.0, 1.0, 2.0, 30.0, 90.0, NAN], light=[8, 4, 0.1, 2, 0.5, 9.0]
    )
    thresholds_df = make_df(spark, light=[100.0, 8.0, 3.0, 2.0, 0.6, 0.5, 1e-300, 0.0])
    distances = thresholds_df.select(
        max_light_distance(yields_df, F.col("light"))
    ).collect()
    assert [row[0] for row in distances] == [None, 1, 2, 31, 31, 91, 91, 91]


def test_predicted_charges_are_complete_with_noisy_psf_tail(spark, tmp_path, formed):
    rng, data = np.random.default_rng(2), ToyData()
    light = 1e-4 / (1 + (np.arange(500) / 6) ** 2) ** 1.5 * rng.lognormal(0, 1, 500)
    light[[180, 420]] = 3e-7, 5e-8
    data.add(
        "old_psf", *((float(ring), *[value] * 10) for ring, value in enumerate(light))
    )
    data.run(1, "large_s2")
    for i, position in enumerate(SENSOR_POSITIONS):
        data.sensor(1000 + i, "SIPM", position)

    expected = Counter()
    for event_id in range(120):
        centre = rng.uniform(-280, 280, 2)
        scale = 10 ** rng.uniform(-5.5, -3.5) if event_id else 0.01
        for hit_no in range(1 + event_id % 3):
            x, y, energy = np.float32([*centre + rng.normal(0, 8, 2), scale]).tolist()
            data.add("hits", (1, event_id, hit_no, x, y, 0.0, 0.0, energy, None))
            for i, position in enumerate(SENSOR_POSITIONS):
                if (ring := max(math.ceil(math.dist((x, y), position)) - 1, 0)) < len(
                    light
                ):
                    expected[event_id, 1000 + i] += 5e7 * energy * light[ring]

    rows = predict_sensor_charges(spark, data.write(tmp_path)).collect()
    actual = {(row.event_id, row.sensor_id): row.expected_charge for row in rows}
    assert actual == pytest.approx(
        {key: total for key, total in expected.items() if total >= 0.01}
    )
    assert formed[0].count() < 0.1 * len(data.rows["hits"]) * len(SENSOR_POSITIONS)


def test_distinguishes_dead_and_dim_sensors_from_unlit_sensors(spark, tmp_path, formed):
    rng, data = np.random.default_rng(3), ToyData()
    light = 1e-4 / (1 + (np.arange(500)[:, None] / np.arange(6, 16)) ** 2) ** 1.5
    light[150, 9], light[3, 2] = 1e-5, NAN
    data.add("old_psf", *((float(ring), *values) for ring, values in enumerate(light)))
    for i, position in enumerate(SENSOR_POSITIONS):
        data.sensor(1000 + i, "SIPM", position)

    # Inject synthetic faults: one dead sensor and one dim sensor.
    gains = {(0.0, 0.0): 0, (30.0, -15.0): 0.3}
    for file_id, nphotons in enumerate((10**5, 10**6, 4 * 10**6)):
        data.run(file_id, "large_s2", nphotons)
        data.event(file_id, -1, (285.0, 285.0, -0.5))
        for event_id in range(80):
            point = rng.uniform(-50, 50, 2)
            depth = event_id % 9 if event_id else 9
            rings = np.ceil(np.hypot(*(SENSOR_POSITIONS - point).T)).astype(int) - 1
            means = nphotons * np.nan_to_num(light[rings, depth])
            charges = rng.poisson(
                means * [gains.get(position, 1) for position in SENSOR_POSITIONS]
            )
            readings = [(1000 + i, charges[i]) for i in np.flatnonzero(charges)]
            data.event(file_id, event_id, (*point, -0.5 - depth), readings)

    input_dir = data.write(tmp_path)
    result = sipm_efficiency(spark, input_dir).toArrow()
    assert_same_rows(result, run_sql(EFFICIENCY_PER_SIPM, input_dir))
    statuses = {
        (row["sensor_x"], row["sensor_y"]): row["status"] for row in result.to_pylist()
    }
    faulty = {
        position: status
        for position, status in statuses.items()
        if status in ("dead", "dim")
    }
    assert faulty == {(0, 0): "dead", (30, -15): "dim"}
    assert statuses[15, 15] == "ok" and statuses[285, 285] == "unlit"
    assert formed[0].count() < 0.05 * len(data.rows["particles"]) * len(
        SENSOR_POSITIONS
    )
