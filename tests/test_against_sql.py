"""Test every job that has an exact result against its reference SQL query."""

import pytest

from lumigrid.plans import (
    archive,
    archive_sql,
    certification,
    certification_sql,
    compaction,
    compaction_sql,
    comparisons,
    comparisons_sql,
    coverage,
    coverage_sql,
    delivered_sums,
    delivered_sums_sql,
    efficiency,
    efficiency_sql,
    incremental,
    incremental_sql,
    light_tables,
    light_tables_sql,
    point_sources,
    point_sources_sql,
    point_spread,
    point_spread_sql,
    prediction,
    prediction_sql,
    psf_studies,
    psf_studies_sql,
    reading_audits,
    reading_audits_sql,
    rebinning,
    rebinning_sql,
    reconstruction,
    reconstruction_sql,
    release,
    release_sql,
    robust_tables,
    robust_tables_sql,
    run_audits,
    run_audits_sql,
    running_totals,
    running_totals_sql,
    spreads,
    spreads_sql,
    stored_products,
    stored_products_sql,
    stored_runs,
    stored_runs_sql,
    table_studies,
    table_studies_sql,
    two_step,
    two_step_sql,
    weekly_releases,
    weekly_releases_sql,
)
from tests.comparing import assert_same_rows, run_sql

JOBS_WITH_SQL = [
    (archive.compact_runs, archive_sql.INVENTORY),
    (archive.slim_response, archive_sql.PMT_CHARGE_PER_POINT),
    (light_tables.light_table_s1, light_tables_sql.LARGE_S1_MEANS),
    (light_tables.light_table_s2, light_tables_sql.LARGE_S2_MEANS),
    (light_tables.error_table_s1, light_tables_sql.LARGE_S1_SPREADS),
    (light_tables.error_table_s2, light_tables_sql.LARGE_S2_SPREADS),
    (light_tables.small_light_table_s1, light_tables_sql.SMALL_S1_MEANS),
    (light_tables.small_light_table_s2, light_tables_sql.SMALL_S2_MEANS),
    (light_tables.small_error_table_s1, light_tables_sql.SMALL_S1_SPREADS),
    (light_tables.small_error_table_s2, light_tables_sql.SMALL_S2_SPREADS),
    (point_spread.point_spread_function, point_spread_sql.LARGE_PSF_TABLE),
    (point_spread.small_point_spread_function, point_spread_sql.SMALL_PSF_TABLE),
    (point_sources.point_source_table, point_sources_sql.MEANS_PER_RUN),
    (point_sources.point_source_errors, point_sources_sql.SPREADS_PER_RUN),
    (two_step.write_partial_moments, two_step_sql.S2_SUMS_PER_RUN),
    (two_step.two_step_light_table_s1, two_step_sql.DENSE_S1_TABLES),
    (two_step.two_step_light_table_s2, two_step_sql.DENSE_S2_TABLES),
    (delivered_sums.merged_light_table_s1, delivered_sums_sql.MERGED_S1_MEANS),
    (delivered_sums.merged_error_table_s1, delivered_sums_sql.MERGED_S1_SPREADS),
    (delivered_sums.merged_light_table_s2, delivered_sums_sql.MERGED_S2_MEANS),
    (delivered_sums.merged_error_table_s2, delivered_sums_sql.MERGED_S2_SPREADS),
    (delivered_sums.upsert_moment_batches, delivered_sums_sql.CURRENT_SUMS_PER_TASK),
    (delivered_sums.audit_moment_batches, delivered_sums_sql.FINDINGS_PER_BATCH),
    (delivered_sums.preview_cells, delivered_sums_sql.FIRST_POPULATED_CELLS),
    (delivered_sums.coarsen_moments, delivered_sums_sql.SUMS_PER_CELL_WIDTH),
    (delivered_sums.combined_light_table, delivered_sums_sql.COMBINED_MEANS),
    (incremental.incremental_light_table, incremental_sql.WEEKLY_HISTORY),
    (release.build_products, release_sql.PUBLISHED_CONFIGS),
    (release.build_from_settings, release_sql.COARSE_VALUES),
    (
        delivered_sums.merged_product_lineage,
        delivered_sums_sql.CONTRIBUTIONS_PER_VERSION,
    ),
    (
        stored_products.compare_published_products,
        stored_products_sql.CHANGES_PER_COLUMN,
    ),
    (stored_products.sensor_maps, stored_products_sql.LIGHT_AND_SPREAD_PER_SENSOR),
    (rebinning.choose_cell_width, rebinning_sql.RESIDUALS_PER_CELL_WIDTH),
    (rebinning.regrid_archive_s1, rebinning_sql.ARCHIVE_ON_CURRENT_GRID),
    (prediction.predict_sensor_charges, prediction_sql.EXPECTED_CHARGES),
    (release.copy_provenance, release_sql.FIRST_RUN_SETTINGS),
    (run_audits.run_params, run_audits_sql.RUN_PARAMETERS),
    (run_audits.parse_file_names, run_audits_sql.FILE_NAME_NUMBERS),
    (run_audits.check_uniform_photons, run_audits_sql.PHOTON_COUNTS_PER_PRODUCTION),
    (run_audits.audit_event_ids, run_audits_sql.REPEATED_EVENT_IDS),
    (run_audits.audit_event_counts, run_audits_sql.EVENT_COUNTS_PER_RUN),
    (run_audits.event_range_overlaps, run_audits_sql.OVERLAPPING_RUNS),
    (run_audits.missing_jobs, run_audits_sql.MISSING_JOB_RANGES),
    (run_audits.repeated_seed_runs, run_audits_sql.RESUBMITTED_RUNS),
    (run_audits.config_drift, run_audits_sql.UNUSUAL_SETTINGS),
    (
        reading_audits.brightest_event_response,
        reading_audits_sql.BRIGHTEST_EVENT_READINGS,
    ),
    (reading_audits.charge_accounting, reading_audits_sql.CHARGE_PER_OUTCOME),
    (
        reading_audits.sensor_position_audit,
        reading_audits_sql.MISPLACED_SENSORS_PER_RUN,
    ),
    (reading_audits.sensor_occupancy, reading_audits_sql.OCCUPANCY_PER_SENSOR),
    (reading_audits.arrival_time_profile, reading_audits_sql.CHARGE_PER_TIME_BIN),
    (coverage.emission_centroid, coverage_sql.MEAN_EMISSION_POINTS),
    (coverage.voxel_occupancy, coverage_sql.POINTS_PER_VOXEL),
    (coverage.simulation_top_up, coverage_sql.PRECISION_PER_CELL),
    (coverage.adaptive_grid, coverage_sql.ADAPTIVE_SQUARES),
    (table_studies.cell_distinct_charges, table_studies_sql.DISTINCT_VALUES_PER_ENTRY),
    (table_studies.sensor_slice, table_studies_sql.ONE_SENSOR_LAYER),
    (table_studies.projected_sensor_map, table_studies_sql.PROJECTED_SUMS),
    (table_studies.silent_sensor_bias, table_studies_sql.MEANS_WITH_AND_WITHOUT_ZEROS),
    (table_studies.light_yield_profile, table_studies_sql.LIGHT_BY_RADIUS_AND_HEIGHT),
    (table_studies.table_closure_by_run, table_studies_sql.CLOSURE_PER_RUN),
    (
        robust_tables.deduplicated_light_table,
        robust_tables_sql.DEDUPLICATED_EVENT_LIGHT,
    ),
    (comparisons.check_stored_products, comparisons_sql.COLUMN_PROFILES),
    (comparisons.edges_from_centres, comparisons_sql.BIN_EDGES),
    (comparisons.compare_distributions, comparisons_sql.DENSITY_HISTOGRAMS),
    (comparisons.table_version_diff, comparisons_sql.ENTRY_DIFFERENCES),
    (comparisons.interpolated_lookup, comparisons_sql.INTERPOLATED_LIGHT),
    (comparisons.gain_fit, comparisons_sql.SCALES_AND_GAINS),
    (psf_studies.box_cut, psf_studies_sql.POINTS_IN_BOX),
    (psf_studies.emission_map, psf_studies_sql.POINTS_PER_SQUARE_MM),
    (psf_studies.events_per_slice, psf_studies_sql.EVENTS_PER_SLICE),
    (psf_studies.psf_cell_statistics, psf_studies_sql.CELL_STATISTICS),
    (psf_studies.psf_unit_cell, psf_studies_sql.UNIT_CELL_PSF),
    (psf_studies.psf_version_ratio, psf_studies_sql.VERSION_RATIO),
    (psf_studies.psf_containment, psf_studies_sql.CONTAINMENT_RADII),
    (psf_studies.near_sensor_response, psf_studies_sql.NEAR_SENSOR_VALUES),
    (reconstruction.best_matching_cell, reconstruction_sql.MOST_LIKELY_CELLS),
    (efficiency.sipm_efficiency, efficiency_sql.EFFICIENCY_PER_SIPM),
    (
        running_totals.rolling_light_table,
        running_totals_sql.TABLES_OF_LATEST_SUBMISSIONS,
    ),
    (certification.certify_runs, certification_sql.STATUS_PER_RUN),
    (compaction.compact_moment_store, compaction_sql.WEEKLY_SNAPSHOTS),
    (
        weekly_releases.retire_product_versions,
        weekly_releases_sql.RELEASES_AFTER_CLEANUP,
    ),
    (spreads.spread_breakdown, spreads_sql.SPREAD_WITHIN_AND_BETWEEN_RUNS),
    (spreads.summarised_error_table, light_tables_sql.LARGE_S2_SPREADS),
    (stored_runs.archived_light_table, light_tables_sql.LARGE_S1_MEANS),
    (stored_runs.curate_run_archive, stored_runs_sql.ARCHIVED_ROWS_PER_RUN),
    (stored_runs.bucketed_light_table, light_tables_sql.LARGE_S2_MEANS),
]


@pytest.mark.parametrize("data_dir", ["tiny", "odd"], indirect=True)
@pytest.mark.parametrize(
    ("job", "sql"), JOBS_WITH_SQL, ids=[job.__name__ for job, _ in JOBS_WITH_SQL]
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), run_sql(sql, data_dir))
