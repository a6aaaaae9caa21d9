"""Test approximations against exact values and trained models against held-out events."""

import math
import random

import numpy as np
import pytest

from lumigrid.operators.profiles import fit_profile
from lumigrid.plans import (
    anomalies,
    models,
    point_spread_sql,
    psf_studies,
    psf_studies_sql,
    reading_audits,
    reading_audits_sql,
    robust_tables,
    shared_sql,
)
from tests.comparing import assert_same_rows, make_df, run_sql
from tests.toy_data import ToyData

on_small_odd_and_skewed_data = pytest.mark.parametrize(
    "data_dir", ["small", "odd", "crowded"], indirect=True
)


@pytest.fixture(scope="module")
def lattice_dir(tmp_path_factory):
    """Write densely clustered events in one slice, a quarter of them on a SiPM symmetry line."""
    rng, data = random.Random(9), ToyData()
    for index in range(31 * 31):
        data.sensor(
            1000 + index, "SIPM", (15.5 * (index // 31 - 15), 15.5 * (index % 31 - 15))
        )
    data.run(1, "large_psf", nphotons=1000)
    for event_id in range(15_000):
        x = 0.0 if event_id % 4 == 0 else rng.uniform(-8, 8)
        data.event(
            1, event_id, (x, rng.uniform(-8, 8), -0.5), [(1000 + rng.randrange(961), 3)]
        )
    return data.write(tmp_path_factory.mktemp("lattice"))


def joined(actual, sql, data_dir, keys):
    """Join job output to the exact SQL result, asserting a non-empty one-to-one key match."""
    merged = actual.toPandas().merge(
        run_sql(sql, data_dir).to_pandas(),
        "outer",
        keys,
        suffixes=("", "_exact"),
        indicator=True,
    )
    assert (
        (merged._merge == "both").all()
        and not merged.duplicated(keys).any()
        and len(merged)
    )
    return merged


@on_small_odd_and_skewed_data
def test_approx_quantiles_are_samples_within_rank_tolerance(spark, data_dir):
    sql = f"""WITH {shared_sql.LARGE_S2}
        SELECT sensor_id, x, y, list(light ORDER BY light) AS lights FROM samples GROUP BY ALL"""
    actual = robust_tables.approx_charge_quantiles(spark, data_dir)
    for row in joined(actual, sql, data_dir, ["sensor_id", "x", "y"]).itertuples():
        assert row.n == len(row.lights) and row.p05 <= row.p50 <= row.p95
        for q, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            min_rank = math.floor((q - 0.01) * row.n)
            max_rank = math.ceil((q + 0.01) * row.n)
            assert value in row.lights[max(min_rank, 1) - 1 : max_rank]


@on_small_odd_and_skewed_data
def test_sketches_count_distinct_events_within_tolerance(spark, data_dir):
    actual = reading_audits.approx_sensor_reach(spark, data_dir)
    keys = ["production", "sensor_id"]
    merged = joined(actual, reading_audits_sql.EXACT_SENSOR_REACH, data_dir, keys)
    assert (merged.reading_count == merged.reading_count_exact).all()
    error = (merged.approx_events - merged.exact_events).abs()
    assert (error <= np.maximum(0.05 * merged.exact_events, 2)).all()


@on_small_odd_and_skewed_data
def test_bootstrap_errors_match_standard_error(spark, data_dir):
    sql = f"""WITH {shared_sql.LARGE_S2}
        SELECT x, y, count(*) AS n, avg(charge / nphotons) AS mean_light,
               stddev_pop(charge / nphotons) / sqrt(count(*)) AS standard_error
        FROM placed JOIN event_charges USING (file_id, event_id) GROUP BY x, y"""
    merged = joined(
        robust_tables.bootstrap_cell_errors(spark, data_dir), sql, data_dir, ["x", "y"]
    )
    assert (merged.n == merged.n_exact).all()
    np.testing.assert_allclose(merged.mean_light, merged.mean_light_exact)
    assert (merged.boot_error.isna() == (merged.n < 10)).all()
    well_sampled = merged[merged.n >= 10]
    assert len(well_sampled) > 0
    np.testing.assert_allclose(
        well_sampled.boot_error, well_sampled.standard_error, rtol=0.3
    )


def test_bootstrap_does_not_depend_on_partitioning(spark, odd_dir):
    ref = robust_tables.bootstrap_cell_errors(spark, odd_dir).toArrow()
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "13")
    assert_same_rows(
        robust_tables.bootstrap_cell_errors(session, odd_dir), ref, tolerance=1e-12
    )


@pytest.mark.parametrize("data_dir", ["small", "odd", "lattice"], indirect=True)
def test_approx_psf_has_exact_charge_and_entries_within_tolerance(
    spark, data_dir, odd_dir
):
    sql = f"WITH {point_spread_sql.psf_ctes('large', 10, 500)} FROM cells WHERE charge > 0"
    merged = joined(
        psf_studies.approx_psf(spark, data_dir), sql, data_dir, ["slice_no", "dist_xy"]
    )
    assert (merged.charge == merged.charge_exact).all() and (
        merged.approx_entries > 0
    ).all()
    error = (merged.approx_entries - merged.entries).abs()
    assert (error <= 0.05 * merged.entries + 3).all()
    assert error.any() or data_dir == odd_dir
    np.testing.assert_allclose(
        merged.psf * merged.approx_entries, merged.psf_exact * merged.entries
    )


@pytest.mark.parametrize("data_dir", ["small", "odd", "lattice"], indirect=True)
def test_shape_fit_rmse_is_no_worse_than_grid_search(spark, data_dir):
    sql = f"""SELECT slice_no, list(distance) AS distances, list(value) AS measured
        FROM ({psf_studies_sql.NEAR_SENSOR_VALUES}) GROUP BY slice_no"""
    actual = psf_studies.psf_shape_fit(spark, data_dir)

    def rmse(row, width, peak=None):
        shape = (1 + (row.distances / width) ** 2) ** -1.5
        if peak is None:
            peak = max(np.sum(shape * row.measured) / np.sum(shape * shape), 0)
        return np.sqrt(np.mean((row.measured - peak * shape) ** 2))

    for row in joined(actual, sql, data_dir, ["slice_no"]).itertuples():
        assert (
            row.pair_count == len(row.distances)
            and row.peak >= 0
            and 1 <= row.width <= 50
        )
        assert row.rmse == pytest.approx(rmse(row, row.width, row.peak), rel=1e-8)
        assert row.rmse <= min(
            rmse(row, width) for width in np.geomspace(1, 50, 200)
        ) * (1 + 1e-8)


def test_shape_fit_recovers_noiseless_profile(spark):
    distance = np.random.default_rng(0).uniform(0, 50, 3000)
    value = 2e-4 * (1 + (distance / 6.5) ** 2) ** -1.5
    pairs = make_df(spark, key=np.ones(3000, "int32"), distance=distance, value=value)
    fit = fit_profile(pairs, pairs, "key", (1.0, 50.0)).first()
    assert (fit.peak, fit.width) == pytest.approx((2e-4, 6.5), rel=1e-6)
    assert fit.rmse < 1e-12


@pytest.mark.parametrize("data_dir", ["small", "odd"], indirect=True)
def test_response_model_predicts_every_held_out_sample(spark, data_dir, small_dir):
    sql = f"""WITH {shared_sql.LARGE_S1}
        SELECT file_id, event_id, sensor_id, charge / nphotons AS observed,
               avg(observed) FILTER (event_id % 5 <> 0) OVER (PARTITION BY sensor_id) AS usual
        FROM lone_points JOIN pmt_charges USING (file_id, event_id)
        WHERE isfinite(initial_x) AND isfinite(initial_y) AND isfinite(initial_z)
        QUALIFY event_id % 5 = 0"""
    actual = models.light_response_model(spark, data_dir)
    merged = joined(actual, sql, data_dir, ["file_id", "event_id", "sensor_id"])
    assert (merged.observed == merged.observed_exact).all()
    assert np.isfinite(merged.predicted).all() and (merged.predicted >= 0).all()
    if data_dir == small_dir:
        baseline = (merged.observed - merged.usual).abs().mean()
        assert (merged.observed - merged.predicted).abs().mean() < 0.5 * baseline


@pytest.mark.parametrize("data_dir", ["small", "odd"], indirect=True)
def test_position_model_locates_every_held_out_event(spark, data_dir, small_dir):
    sql = f"""WITH {shared_sql.LARGE_S2}
        SELECT file_id, event_id, initial_x, initial_y,
               avg(initial_x) FILTER (event_id % 5 <> 0) OVER () AS usual_x,
               avg(initial_y) FILTER (event_id % 5 <> 0) OVER () AS usual_y
        FROM lone_points SEMI JOIN placed USING (file_id, event_id)
        SEMI JOIN pmt_charges USING (file_id, event_id) QUALIFY event_id % 5 = 0"""
    keys = ["file_id", "event_id", "initial_x", "initial_y"]
    merged = joined(models.position_model(spark, data_dir), sql, data_dir, keys)
    error = np.hypot(
        merged.predicted_x - merged.initial_x, merged.predicted_y - merged.initial_y
    )
    assert np.isfinite(error).all()
    if data_dir == small_dir:
        baseline = np.hypot(
            merged.usual_x - merged.initial_x, merged.usual_y - merged.initial_y
        )
        assert error.median() < 0.2 * baseline.median()


def test_position_model_uses_catalogued_pmts_and_has_sub_cell_resolution(
    spark, tmp_path
):
    rng, data = np.random.default_rng(0), ToyData()
    positions = dict(
        enumerate([(-300, -300), (-300, 300), (300, -300), (300, 300), (0, 0)], 100)
    )
    for sensor_id in positions:
        data.sensor(sensor_id)
    data.run(1, "large_s2")
    for event_id, (x, y) in enumerate(rng.uniform(-300, 300, (3000, 2)).tolist()):
        charges = {
            i: 1e6 * np.exp((x * a + y * b) / 2e5) for i, (a, b) in positions.items()
        }
        data.event(
            1,
            event_id,
            (x, y, 0.0),
            [(i, int(charge)) for i, charge in charges.items()],
        )
    actual = models.position_model(spark, data.write(tmp_path)).toPandas()
    error = np.hypot(
        actual.predicted_x - actual.initial_x, actual.predicted_y - actual.initial_y
    )
    assert len(actual) == 600 and error.median() < 2


def test_held_out_events_do_not_leak_into_response_model(spark, tmp_path):
    data = ToyData()
    data.sensor(0)
    data.sensor(1, at=(50.0, 0.0))
    data.run(1, "large_s1")
    for event_id in range(1, 30):
        readings = [(0, 9000), (1, 9000)] if event_id % 5 == 0 else [(0, 20)]
        data.event(1, event_id, (float(event_id), 0.0, 100.0), readings)
    predicted = (
        models.light_response_model(spark, data.write(tmp_path)).toPandas().predicted
    )
    assert list(predicted) == pytest.approx([0.2] * 10)


def test_models_predict_zero_without_training_events(spark, tmp_path):
    data = ToyData()
    data.sensor(0)
    for file_id, production in enumerate(("large_s1", "large_s2")):
        data.run(file_id, production)
        data.event(file_id, 5, (30.0, 40.0, 50.0), [(0, 20)])
    data_dir = data.write(tmp_path)
    assert models.light_response_model(spark, data_dir).collect() == [(0, 5, 0, 0.2, 0)]
    assert models.position_model(spark, data_dir).collect() == [(1, 5, 30, 40, 0, 0)]


def test_injected_anomalies_rank_first_with_correct_main_feature(spark, tmp_path):
    rng, data = random.Random(3), ToyData()
    for sensor_id in range(8):
        data.sensor(
            sensor_id,
            "PMT" if sensor_id % 2 else "SIPM",
            (10.0 * (sensor_id // 2), 0.0),
        )
    injected_anomalies = {7: "light", 19: "timing", 23: "pmt_share"}
    for file_id in range(60):
        data.run(file_id, "large_s2", nphotons=200 if file_id == 7 else 100)
        for event_id in range(rng.randrange(5, 15)):
            data.event(file_id, event_id, (rng.uniform(0, 50), 0.0, -1.0))
            for sensor_id in range(8):
                charge_bias = (150 if sensor_id % 2 else -150) if file_id == 23 else 0
                time_bin = rng.randrange(8, 12) + (20 if file_id == 19 else 0)
                charge = int(rng.gauss(500, 25)) + charge_bias
                data.add(
                    "sns_response", (file_id, event_id, sensor_id, time_bin, charge)
                )
    data.run(60, "large_s2")

    ranked = (
        anomalies.anomalous_runs(spark, data.write(tmp_path)).orderBy("rank").collect()
    )
    assert [row["rank"] for row in ranked] == list(range(1, 62))
    assert {row.file_id: row.main_feature for row in ranked[:3]} == injected_anomalies
    assert {row.file_id for row in ranked if row.is_anomalous} == {
        *injected_anomalies,
        60,
    }
    assert (ranked[-1].file_id, ranked[-1].main_feature) == (60, "no_charge")


def test_every_run_in_edge_case_data_is_ranked(spark, odd_dir):
    sql = "SELECT production, file_id FROM run_files"
    runs = joined(
        anomalies.anomalous_runs(spark, odd_dir),
        sql,
        odd_dir,
        ["production", "file_id"],
    )
    assert np.isfinite(runs.score[runs.event_count > 0]).all()
    for _, ranked in runs.sort_values("rank").groupby("production"):
        assert list(ranked["rank"]) == list(range(1, len(ranked) + 1))
        assert ranked.score.dropna().is_monotonic_decreasing
