"""Tests for audit and study jobs on small datasets, with hand-calculated expected rows."""

from datetime import timedelta

import pytest

from lumigrid.plans import (
    certification,
    comparisons,
    coverage,
    delivered_sums,
    point_sources,
    prediction,
    psf_studies,
    reading_audits,
    rebinning,
    robust_tables,
    run_audits,
    stored_products,
    table_studies,
)
from lumigrid.sources.products import Product, read_product, write_product
from tests.comparing import make_df
from tests.toy_data import INF, MONDAY, NAN, ToyData

HERE, THERE = (5.0, 5.0, 0.0), (25.0, 5.0, 0.0)


@pytest.fixture
def data():
    """Create two PMTs, one SiPM, and S2 runs 1, 2 and 3 with 100 photons per event."""
    data = ToyData()
    data.sensor(0)
    data.sensor(1)
    data.sensor(1000, "SIPM")
    for file_id in (1, 2, 3):
        data.run(file_id, "large_s2")
    return data


@pytest.fixture
def expect(spark, data, tmp_path):
    def assert_job_output(job, *expected_rows, columns=("*",), where="true"):
        result_df = job(spark, data.write(tmp_path)).filter(where).select(*columns)
        actual_rows = [
            tuple(row) for row in result_df.orderBy(result_df.columns).collect()
        ]
        assert actual_rows == [pytest.approx(row) for row in expected_rows]

    return assert_job_output


def add_old_light_table_row(data, x, y, *pmt_values, total=1.0):
    data.add(
        "old_light_table", (x, y, *pmt_values, *[None] * (36 - len(pmt_values)), total)
    )


def test_gain_fit_excludes_runs_without_valid_samples(data, expect):
    add_old_light_table_row(data, 10.0, 10.0, 0.1, 0.1)
    add_old_light_table_row(data, 30.0, 10.0, NAN, 0.0)
    data.event(1, 1, HERE, [(0, 10), (1, 30)])
    data.event(2, 1, HERE, [(0, 20), (1, 60)])
    data.event(3, 1, THERE, [(0, 50), (1, 50)])
    for file_id, charge in ((4, 0), (5, None), (6, -8)):
        data.run(file_id, "large_s2")
        data.event(file_id, 1, HERE, [(0, charge)])
    expect(
        comparisons.gain_fit,
        ("file", 1, 2),
        ("file", 2, 4),
        ("pmt", 0, 0.5),
        ("pmt", 1, 1.5),
    )


def test_emission_map_counts_all_finite_points(data, expect):
    data.run(9, "large_psf", nphotons=None)
    for x in (0.0, 0.9, -1e-20, 620.0, 1e300, NAN, INF, None):
        data.event(9, 1, (x, 1.0, None))
    expected = [(-0.5, 1.5, 1), (0.5, 1.5, 2), (620.5, 1.5, 1), (1e300, 1.5, 1)]
    expect(psf_studies.emission_map, *expected)


def test_emission_centroid_samples_first_501_files_by_path(data, expect):
    for index in range(503):
        data.run(1000 - index, "large_psf", path=f"{index:03}.h5")
        if index:
            data.event(1000 - index, 1, (float(index), 2.0, None))
    data.event(1000, 1, (NAN, 2.0, 0.0))
    expect(
        coverage.emission_centroid,
        ("large_psf", "all", 502, 251.5, 2),
        ("large_psf", "first_501", 500, 250.5, 2),
        ("large_s2", "all", 0, None, None),
        ("large_s2", "first_501", 0, None, None),
    )


def test_point_sources_average_over_events_with_pmt_response(data, expect):
    data.sensor(0, detector="small")
    data.sensor(1, detector="small")
    for file_id, path in enumerate(
        ["7/x-20_y4.5_z17_9.h5", "x-20_y4.5_z17.h5", "x1_y2.h5"], 11
    ):
        data.run(file_id, "small_point", path=path)
        data.event(file_id, 1, None, [(0, 4), (0, 6), (1, None)])
    data.event(11, 2, None, [(0, 30)])
    columns = ["file_id", "x", "y", "z", "pmt_0", "pmt_1", "pmt_2"]
    means = (11, -20, 4.5, 17, 0.2, 0, None, 0.2), (12, -20, 4.5, 17, 0.1, 0, None, 0.1)
    expect(point_sources.point_source_table, *means, columns=[*columns, "pmt_total"])
    relative_errors = (11, -20, 4.5, 17, 100 * 200**0.5 / 20, None, None)
    expect(point_sources.point_source_errors, relative_errors, columns=columns)


def test_adaptive_grid_splits_above_40_points_and_assigns_boundary_to_lower_cell(
    data, expect
):
    for event_id in range(40):
        data.event(1, event_id, (0.0, 0.0, None), [(0, 10), (1, 10)])
    data.event(2, 1, (500.0, 0.0, None), [(0, 50)])
    data.event(2, 2, (500.1, 0.0, None), [(0, 50)])
    data.event(2, 3, (0.0, 0.0, None), [(1000, 50)])
    for _ in range(41):
        data.event(3, 1, (500.0, 500.0, None))
    data.event(3, 1, None, [(0, None)])
    corner = 500 - 1000 / 2048
    expected = (
        (-250, -250, 1, 40, 0.2),
        (250, -250, 1, 1, 0.5),
        (corner, corner, 10, 41, 0),
    )
    expect(coverage.adaptive_grid, *expected)


def test_compare_distributions_uses_bins_from_old_value_range(data, expect):
    add_old_light_table_row(data, 10.0, 10.0, 0.0, 0.3, 0.0)
    add_old_light_table_row(data, 30.0, 10.0, 100.0, 0.3, 100.0)
    data.event(1, 1, HERE, [(0, 5000)])
    data.event(1, 2, THERE, [(0, 10_001)])
    expect(
        comparisons.compare_distributions,
        (0, 0, 0, 0.5, 0),
        (0, 50, 50, 0, 1),
        (0, 99, 99, 0.5, 0),
        (2, 0, 0, 0.5, None),
        (2, 99, 99, 0.5, None),
        where="old_density > 0 OR new_density > 0",
    )


def test_interpolated_lookup_requires_all_four_corners(data, expect):
    for x, y, total in (
        (10.0, 10.0, 1.0),
        (30.0, 10.0, 2.0),
        (10.0, 30.0, 3.0),
        (30.0, 30.0, 8.0),
    ):
        add_old_light_table_row(data, x, y, total=total)
    for event_id, x in ((1, 15.0), (2, 30.0), (3, NAN), (4, 15.0), (4, 15.0)):
        data.event(1, event_id, (x, 20.0, None), [(0, 500), (1, 50)])
    expected = (1, 1, 5.5, 2.75, 2), (1, 2, 5.5, None, None), (1, 3, 5.5, None, None)
    expect(comparisons.interpolated_lookup, *expected)


def test_cross_validation_excludes_each_run_from_its_own_prediction(data, expect):
    data.event(1, 1, HERE, [(0, 10), (1, 99)])
    data.event(1, 2, HERE, [(0, 30)])
    data.event(2, 1, HERE, [(0, None)])
    data.event(3, 1, THERE, [(0, 70)])
    expect(table_studies.table_closure_by_run, (1, 2, 0.4, 0, None), (2, 1, 0, 0.2, 0))
    fine_mae = (0.1 + 0.3 + 0.2 + (0.7 - 0.4 / 3) + 0.99) / 5
    coarse_mae = (0.25 + 0.05 + 1.1 / 3 + (0.7 - 0.4 / 3) + 0.99) / 5
    fine_rows = [(width, 5, 2, fine_mae) for width in (5, 10, 20)]
    expect(
        rebinning.choose_cell_width,
        *fine_rows,
        (50, 5, 1, coarse_mae),
        (100, 5, 1, coarse_mae),
    )


def test_seed_deduplication_keeps_earliest_run_and_breaks_ties_by_lowest_id(
    data, expect
):
    data.run(0, "large_s2", arrived=MONDAY + timedelta(days=1))
    data.run(9, "large_s1")
    seeds = {0: "7", 1: " 07", 2: "7", 3: None, 9: "7"}
    data.add(
        "run_config",
        *((file_id, "random_seed", seed) for file_id, seed in seeds.items()),
    )
    for file_id in (0, 1, 2):
        data.event(file_id, 1, HERE, [(0, 10), (0, None)])
    data.event(2, 1, None, [(0, 10)])
    for file_id, charge in ((0, 50), (1, 30), (2, 30), (3, 20)):
        data.event(file_id, 2, HERE, [(0, charge)])
    expect(
        run_audits.repeated_seed_runs,
        (0, "large_s2", 7, 1, 1, 1),
        (2, "large_s2", 7, 1, 1, 0),
    )
    expect(robust_tables.deduplicated_light_table, (0, 10, 10, 3, 0.2, 50))


def test_missing_jobs_reports_jobs_without_files_or_readings(data, expect):
    data.run(9, "large_s2")
    data.run(20, "large_s2", path="again_002.h5")
    data.run(30, "large_s2", path="other_30.H5")
    for file_id in (20, 3, 30):
        data.event(file_id, 1, None, [(0, None)])
    expect(run_audits.missing_jobs, ("large_s2", 1, 1, 1), ("large_s2", 4, 9, 6))


def test_charge_accounting_assigns_readings_to_first_matching_category(data, expect):
    data.run(4, "large_s2", nphotons=0)
    data.event(4, 1, None, [(77, 1)])
    data.event(1, 1, None, [(77, 2), (1000, 4), (0, 8)])
    data.event(1, 2, (NAN, 0.0, 0.0), [(0, 16)])
    data.event(2, 2, (NAN, 0.0, 0.0), [(0, 32), (1, None)])
    data.event(2, 2, (500.0, -500.0, None), [(0, 32)])
    expect(
        reading_audits.charge_accounting,
        ("no_particle", 1, 1, 8),
        ("no_photons", 1, 1, 1),
        ("not_pmt", 1, 1, 4),
        ("off_grid", 1, 1, 16),
        ("unknown_sensor", 1, 1, 2),
        ("used", 3, 1, 64),
    )


def test_config_drift_uses_mode_across_files_and_breaks_ties_by_sort_order(
    data, expect
):
    versions = [(1, "v3"), (2, " v3 "), (3, "V3"), (3, "V3"), (3, "V3"), (99, "V3")]
    data.add(
        "run_config", *((file_id, "sim_version", value) for file_id, value in versions)
    )
    data.add("run_config", (1, "/Geometry/gap", "a"), (2, "/Geometry/gap", None))
    data.add("run_config", (1, "/geometry/gap", "a"), (2, "/geometry/gap", "b"))
    expect(
        run_audits.config_drift,
        (1, "/Geometry/gap", "a", "large_s2", "", 1),
        (3, "sim_version", "V3", "large_s2", "v3", 2),
    )


def test_regrid_weights_archived_sums_by_overlap_volume(data, expect):
    data.add("moment_batches", (1, "S1", 1, None, MONDAY))
    data.add("moment_rows", (1, 0, 70.0, 30.0, 10.0, 80, 8.0, 1.0))
    data.add("moment_rows", (1, 0, 70.0, 30.0, 10.0, -3, 9.0, 1.0))
    data.run(9, "large_s1")
    data.event(9, 1, (30.0, 30.0, 10.0), [(0, 20), (1, 5)])
    # The 20 mm voxel has 5.305 mm below the bin edge at x = 65.305, and 15 mm below that at z = 15.
    expect(
        rebinning.regrid_archive_s1,
        (0, 32.64, 32.64, 5, 15.915, 0.1, 0.2, 2),
        (0, 32.64, 32.64, 25, 5.305, 0.1, None, None),
        (0, 97.97, 32.64, 5, 44.085, 0.1, None, None),
        (0, 97.97, 32.64, 25, 14.695, 0.1, None, None),
        (1, 32.64, 32.64, 5, 0, None, 0.05, None),
    )


def test_predicted_charge_sums_deposits_before_applying_threshold(data, expect):
    add_old_light_table_row(data, 10.0, 10.0, 1e-6, -1.0)
    data.add("old_psf", (4.0, 1.2e-9, NAN, -1.0, *[None] * 7), (0.0, *[1.2e-10] * 10))
    deposits = [
        (1, 3.0, 4.0, 1.0),
        (1, 0.0, 0.0, 1.0),
        (2, 3.0, 4.0, 1.0),
        (3, 3.0, 4.0, -1.0),
    ]
    data.add(
        "hits",
        *((1, event, 1, x, y, NAN, 0.0, mev, None) for event, x, y, mev in deposits),
    )
    expected = (1, 1, 0, "PMT", 50), (1, 1, 1000, "SIPM", 0.012), (1, 2, 0, "PMT", 50)
    expect(prediction.predict_sensor_charges, *expected)


def test_merged_product_uses_version_of_latest_batch(spark, data, tmp_path):
    batches = [(1, 1, "old"), (2, 1, "v1"), (3, 2, "v1"), (4, 3, None)]
    data.add(
        "moment_batches",
        *((i, "S2", task, version, MONDAY) for i, task, version in batches),
    )
    rows = [(1, 10.0, 9), (2, 10.0, 2), (3, 10.0, 3), (3, 30.0, 0), (3, 12.5, 9)]
    data.add("moment_rows", *((i, 0, x, 10.0, -0.5, n, 1.0, 1.0) for i, x, n in rows))
    lineage_df = delivered_sums.merged_product_lineage(
        spark, data.write(tmp_path), str(tmp_path)
    )
    expected = [("S2", "unknown", 1, 0, 0, True), ("S2", "v1", 2, 5, 1, False)]
    assert sorted(lineage_df.collect()) == expected
    config_df = read_product(spark, str(tmp_path / "merged_light_table_s2"), "config")
    assert dict(config_df.collect())["sim_version"] == "unknown"


def test_compare_products_diffs_values_only_where_both_are_finite(spark, tmp_path):
    old_df = make_df(spark, dist_xy=[-0.0, 1.0, 2.0, 3.0], v=[0.0, 1.0, 5.0, NAN])
    new_df = make_df(spark, dist_xy=[0.0, 1.0, 3.0, 4.0], v=[1.0, 8.0, 2.0, None])
    for name, df in (("old", old_df), ("new", new_df)):
        product = Product({"table": df}, ["dist_xy"], {"name": name})
        write_product(spark, str(tmp_path / name), product)
    diff_df = stored_products.compare_products(
        spark, str(tmp_path / "old"), str(tmp_path / "new")
    )
    assert diff_df.collect() == [("v", 1, 1, 2, 1, 1, 0.5, 4.5, 5, 7)]


def test_certify_runs_assigns_first_matching_rejection_reason(spark, data, tmp_path):
    def add_run(file_id, seed, num_events, charge=90, **run_kwargs):
        if file_id > 3:
            data.run(file_id, run_kwargs.pop("production", "large_s2"), **run_kwargs)
        data.add(
            "run_config", (file_id, "random_seed", seed), (file_id, "sim_version", "v3")
        )
        for event_id in range(num_events):
            data.event(file_id, event_id, HERE, [(0, charge)])

    add_run(1, "7", 1)
    add_run(2, "7", 2, charge=10)
    add_run(3, "7", 2)
    add_run(4, "7", 3, nphotons=None)
    add_run(5, "7", 0)
    add_run(6, "7", 3)
    add_run(7, "7", 3)
    add_run(8, None, 1, charge=40)
    add_run(9, "7", 1, production="large_s1")
    add_run(10, "7", 2, arrived=MONDAY + timedelta(minutes=1))
    data.event(5, 0, HERE)
    data.event(5, 1, None, [(0, 1)])
    data.add("run_config", (6, "sim_version", "v2"))
    data.add(
        "sns_positions", *((file_id, 0, "PMT", 1.0, 0.0, 0.0) for file_id in (6, 7))
    )
    status_df = certification.certify_runs(spark, data.write(tmp_path), str(tmp_path))
    assert sorted(status_df.drop("production").collect()) == [
        (1, 1, "resubmitted", 2),
        (2, 2, "accepted", None),
        (3, 2, "resubmitted", 2),
        (4, 3, "no_photons", None),
        (5, 0, "no_events", None),
        (6, 3, "other_settings", None),
        (7, 3, "moved_sensors", None),
        (8, 1, "accepted", None),
        (9, 1, "accepted", None),
        (10, 2, "resubmitted", 2),
    ]
    path = str(tmp_path / "certified_light_table_s2")
    assert read_product(spark, path).first().pmt_0 == pytest.approx(
        (0.1 + 0.1 + 0.4) / 3
    )
    assert sorted(
        row.file_id for row in read_product(spark, path, "runs").collect()
    ) == [2, 8]


def deliver(data, batch_id, task_id, *rows):
    """Add an S2 moment batch for PMT 0 at y = 10 from (x, n, sum_q, sum_q2) tuples."""
    data.add("moment_batches", (batch_id, "S2", task_id, None, MONDAY))
    data.add(
        "moment_rows", *((batch_id, 0, x, 10.0, -0.5, *moments) for x, *moments in rows)
    )


def test_coarsen_moments_weights_cells_by_event_count(data, expect):
    deliver(data, 1, 1, (10.0, 9, 9.0, 9.0))
    deliver(
        data, 2, 1, (30.0, 1, 1.0, 1.0), (50.0, 3, 9.0, 27.0), (70.0, 1, None, None)
    )
    expect(
        delivered_sums.coarsen_moments,
        *((20, x, 10, n, mean) for x, n, mean in ((30, 1, 1), (50, 3, 3), (70, 1, 0))),
        (40, 40, 0, 4, 2.5),
        (40, 80, 0, 1, 0),
        (100, 50, 50, 5, 2),
        columns=["cell_width", "x", "y", "n", "mean_light"],
    )


def test_combined_light_table_weights_archived_and_new_data_by_event_count(
    data, expect
):
    deliver(data, 1, 1, (10.0, 3, 0.3, 1.0), (50.0, 2, 1.0, 1.0), (12.5, 9, 9.0, 9.0))
    data.event(1, 1, HERE, [(0, 50), (1, 20)])
    expected = (0, 10, 10, 1, 3, 0.2), (0, 50, 10, 0, 2, 0.5), (1, 10, 10, 1, 0, 0.2)
    expect(delivered_sums.combined_light_table, *expected)


def test_batch_audit_counts_violations_independently(data, expect):
    bad_rows = (
        (12.5, -1, 1.0, 1.0),
        (12.5, 1, NAN, 1.0),
        (10.0, 2, 2.0, 1.9),
        (30.0, 2, 2.0, 1.999),
    )
    deliver(data, 1, 1, *bad_rows)
    deliver(data, 2, 1)
    expect(
        delivered_sums.audit_moment_batches,
        (1, False, 4, 2, 1, 2, 1),
        (2, True, 0, 0, 0, 0, 0),
    )


def test_event_audit_compares_declared_count_to_events_with_particles(data, expect):
    data.add("run_config", (1, "num_events", "3"), (2, "num_events", " 0"))
    for event_id, point, readings in (
        (1, HERE, [(0, 1)]),
        (1, HERE, []),
        (2, HERE, []),
    ):
        data.event(1, event_id, point, readings)
    data.event(2, 1, None, [(0, 1), (1, 1)])
    expected = (
        (1, 3, 2, 1, 0, "short"),
        (2, 0, 0, 0, 1, "ok"),
        (3, None, 0, 0, 0, "undeclared"),
    )
    expect(run_audits.audit_event_counts, *expected)


def test_arrival_time_profile_accumulates_charge_per_sensor_type(data, expect):
    data.event(1, 1, HERE, [(0, 1), (1000, 5), (1, 2)])
    data.event(2, 1, HERE, [(1, 1), (999, 7), (0, None)])
    data.add("sns_response", (1, 1, 0, None, 100))
    expected = (
        ("PMT", 0, 0, 2, 2, 0.5),
        ("PMT", 2, 50, 2, 2, 1),
        ("SIPM", 1, 25, 1, 5, 1),
    )
    expect(
        reading_audits.arrival_time_profile, *(("large_s2", *row) for row in expected)
    )


def test_missing_readings_lower_mean_only_when_counted_as_zero(data, expect):
    data.event(1, 1, HERE, [(0, 60)])
    data.event(1, 2, HERE)
    data.event(2, 1, HERE, [(1000, 5)])
    expected = (0, 10, 10, 3, 1, 0.6, 0.2), (1, 10, 10, 3, 0, None, 0)
    expect(table_studies.silent_sensor_bias, *expected)


def test_required_events_per_cell_use_pmt_with_highest_relative_error(data, expect):
    for event_id, charge in enumerate((90, 100, 110)):
        data.event(1, event_id, HERE, [(0, charge), (1, 50)])
    data.event(1, 9, THERE, [(0, 1)])
    expect(
        coverage.simulation_top_up,
        (10, 10, 2, 10 / 3**0.5, 100),
        (30, 10, 0, None, None),
    )


def test_table_version_diff_includes_unmatched_entries(data, expect):
    add_old_light_table_row(data, 10.0, 10.0, 0.25, 0.5)
    data.event(1, 1, HERE, [(0, 50)])
    data.event(1, 2, THERE, [(0, 10)])
    expect(
        comparisons.table_version_diff,
        (0, 10, 10, 0.5, 0.25, "both", 2),
        (0, 30, 10, 0.1, None, "new_only", None),
        (1, 10, 10, None, 0.5, "old_only", None),
    )


def test_psf_containment_radii_and_version_ratios(data, expect):
    data.run(4, "large_psf")
    for event_id, (distance, charge) in enumerate(
        [(3.0, 50), (7.5, 40), (20.0, 10), (501.0, 9)]
    ):
        data.event(4, event_id, (distance, 0.0, -1.0), [(1000, charge)])
    data.add("old_psf", (2.0, 0.25, *[9.0] * 9), (7.0, 0.0, *[9.0] * 9))
    expect(psf_studies.psf_containment, (1, 100, 3, 8, 20))
    ratios = (1, 2, 0.5, 0.25, 2), (1, 7, 0.4, 0, None), (1, 19, 0.1, None, None)
    expect(psf_studies.psf_version_ratio, *ratios)
